"""Spark-native churn prediction and uplift-based outreach.

The library turns member logs (app sessions, web page views, medical claims)
into one feature row per member, fits churn and two-arm uplift forests with
Spark MLlib, ranks members by how much contact is expected to help, and finds
the list size of highest projected profit.  Every step takes and returns
Spark DataFrames, so work stays distributed from input to result.
"""

__version__ = "0.1.0"
