"""simrec: similar-listing recommendations from web access logs, built on Spark DataFrames.

The package turns daily page-view logs into item-to-item recommendation lists:
distinct user/listing visits, co-visit Jaccard similarity, truncated-SVD latent
factors, a hybrid same-city ranking and JSON lists published to a key-value store.
A small text job (word count) comes with it.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]
