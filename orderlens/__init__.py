"""orderlens: Spark-native analytics for a quick-commerce delivery business.

The package turns raw order, feedback, store and census feeds into cleaned
tables and answers the business questions asked of them (market share,
delivery performance, retention, category health, store expansion,
segmentation and unit economics) as DataFrame plans that Catalyst optimises
and that run unchanged from a laptop to a cluster.

Layout:
    sources/    explicit-schema readers and table writers
    functions/  Column-level helpers (rounding, bands, title case, geo)
    operators/  reusable DataFrame operators (dedup, impute, nearest place,
                shares, ranks, scores, k-means)
    plans/      the cleaning jobs and KPI queries, one module per subject
    streaming/  incremental versions of the cleaning and KPI jobs
"""

__all__ = ["session"]
