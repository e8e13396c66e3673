"""uptake: product-feature adoption recommendations as Spark jobs.

Scores implicit feedback from a usage log, splits it in time, retrieves and
ranks candidate features per account, handles new accounts with curated
onboarding lists, and reports accuracy, diversity and experiment results.
"""

__version__ = "0.1.0"
