"""Runnable jobs: each takes a session and the folder holding the tables.

A job reads the tables it needs with their declared schemas, composes the
operators, and returns a DataFrame (or writes its outputs and returns a
summary).  Where the result can be stated in plain SQL, the module keeps that
statement beside the job as a constant ending in ``_SQL``; it is written for
DuckDB over views named like the tables and serves as an independent check.
"""
