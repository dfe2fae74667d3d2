"""shoplens: catalog and review analytics on Spark.

Finds marketplace products at risk of a poor rating and explains why from
their reviews: landed search pages become a product catalog, a raw review
dump becomes a matched, cleaned and aspect-tagged review table, and both
feed rating and review-mark models whose outputs join into a ranked report.
Every step is a DataFrame -> DataFrame function that Spark plans and runs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
