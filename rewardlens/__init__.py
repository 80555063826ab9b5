"""Loyalty-campaign analytics on Spark.

Loads campaign, reward and web-request data, validates it, and computes
three reports: the busiest local hours of each reward campaign, weekly
redemptions with their change from the previous week, and user sessions
with the campaigns viewed, the rewards issued and whether a view accounts
for a reward.  Every step is a function from DataFrames to DataFrames
built from Spark's own column functions.
"""

__all__ = ["session", "schemas"]
