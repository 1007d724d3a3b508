"""effectlab: randomized-experiment analytics on Spark.

Batch jobs check that an experiment's randomization is intact, estimate the
treatment effect with closed-form, bootstrap and variance-reduced intervals,
rank users by estimated incremental effect, judge the ranking with Qini curves
and turn it into a budget-limited targeting policy.  Streaming jobs join
exposures to delayed outcomes, keep a running effect with an always-valid
confidence sequence, score users and watch feature drift.

All heavy work is expressed as DataFrame, SQL, Spark ML and Structured
Streaming plans; only small result tables reach the driver.
"""

__all__ = ["session"]
