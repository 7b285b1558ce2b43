"""DataFrame-in, DataFrame-out operators of the churn and outreach model."""
