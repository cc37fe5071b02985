"""canopy: binary classifiers on wide, imbalanced tables, trained as Spark jobs.

The package prepares raw subscriber snapshots (bucketing, label parsing, zero
fill, deny-lists), encodes them with Spark ML stages, splits and rebalances
rows with keyed hashes, grows gradient-boosted trees from distributed
histograms, scores tables in batch or as a stream, and reports importances
and confusion metrics.  Every step is a DataFrame transformation; only small
summaries (chosen splits, per-partition totals, encoder dictionaries) reach
the Spark driver.
"""

__version__ = "0.1.0"
