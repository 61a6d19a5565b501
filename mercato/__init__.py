"""Marketplace analytics on Spark.

Raw order, line, payment, review, buyer, product, seller and geolocation loads
are deduplicated, typed, historised and modelled into a star schema, gated by
data-quality checks, and turned into revenue, retention, delivery, segment,
review-text and risk-model results. Every job is a DataFrame plan that Spark
partitions and shuffles; nothing is collected to the driver to compute.
"""

__all__ = ["session", "sources", "operators", "functions", "plans", "streaming"]
