"""churnwise: subscription churn analytics on Apache Spark.

The package turns four subscription tables (labelled users, member profiles,
payment events and daily listening logs) into point-in-time feature tables,
trains and evaluates churn classifiers with Spark MLlib, and ranks users by
risk for a limited outreach budget.  Every step is a DataFrame transformation
so that Catalyst plans it and the cluster runs it; nothing but one-row
summaries and model parameters reaches the Spark driver.
"""

CUTOFF = "2017-02-28"
"""Default payment cutoff: payments after this day are unknown at feature time."""

EPS = 1e-6
"""Guard added to denominators of engagement ratios, so 0 / (0 + EPS) is 0."""

SEED = 42
"""Default seed for hashing samples and fitting models."""
