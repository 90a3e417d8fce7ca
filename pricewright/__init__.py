"""pricewright: used-car price regression as composable Spark DataFrame jobs.

The package profiles and cleans listing tables, derives date, ratio, bucket
and interaction features, computes group and out-of-fold target encodings,
screens features, trains boosted-tree and neural price models, and stacks
or blends their predictions.  Every step is a DataFrame or Column
expression planned by Catalyst; only model weights, a few scalars and
per-feature summaries ever reach the Spark driver.
"""

__all__ = ["session", "presets"]
