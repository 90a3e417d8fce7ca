"""Column expressions: cleaning, dates, ratios, buckets, crosses and transforms.

All functions return native Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python on the executors.
"""

from pricewright.functions.columns import *
