"""DataFrame transformations. Each handles any number of series in a single query plan.

A series has at most one row per calendar month once its cells are deduplicated, and deduplication
always uses partial aggregation before the shuffle. Windows over a series therefore stay bounded
regardless of how often a region was fetched.
"""
