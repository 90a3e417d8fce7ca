"""Used-car listing columns, labels and constants.

Everything that is specific to the used-car price task lives here, so the
operators themselves stay generic over any regression table.
"""

from __future__ import annotations

ID = "SaleID"
TARGET = "price"

# The 15 anonymised numeric measures.
MEASURES = [f"v_{i}" for i in range(15)]

# Listing columns in file order (training files add ``price`` at the end).
LISTING_COLUMNS = [
    "SaleID", "name", "regDate", "model", "brand", "bodyType", "fuelType",
    "gearbox", "power", "kilometer", "notRepairedDamage", "regionCode",
    "seller", "offerType", "creatDate", *MEASURES,
]

CATEGORY_FILL_COLUMNS = ["fuelType", "bodyType", "gearbox"]

# Cleaning thresholds: power 0 is unknown and power above 600 is an outlier.
POWER_CAP = 600
DAMAGE_PLACEHOLDER = "-"
PREDICTION_FLOOR = 1.0

# Power classes, right-closed at the edges (a missing power gets the last label).
POWER_EDGES = [60, 100, 180, 300, 500]
POWER_LABELS = ["01_Micro_Electric", "02_Economy", "03_Best_Seller",
                "04_Premium", "05_Performance", "06_Hypercar_Exotic"]

# Mileage classes in units of 10,000 km, left-closed (missing gets the last label).
KILOMETER_EDGES = [0.1, 1, 3, 6, 10, 20]
KILOMETER_LABELS = ["01_Showroom", "02_Nearly_New", "03_Prime", "04_Normal",
                    "05_Old", "06_High_Mileage", "07_Scrap_or_RideHailing"]

# Age classes in whole years, right-closed; unknown age has its own label.
AGE_EDGES = [1, 3, 5, 8, 12]
AGE_LABELS = ["01_Nearly_New", "02_Prime", "03_Normal", "04_Mature",
              "05_Aging", "06_Vintage"]
AGE_UNKNOWN = "00_Unknown"

# Yearly-mileage classes (units of 10,000 km per year), left-closed.
USAGE_EDGES = [0.5, 2, 3]
USAGE_LABELS = ["01_Low", "02_Normal", "03_Heavy", "04_Commercial"]
USAGE_UNKNOWN = "00_Unknown"

# The four named measure crosses the models use: (name, left, op, right).
NAMED_CROSSES = [
    ("v_0_plus_v_12", "v_0", "+", "v_12"),
    ("v_5_x_v_12", "v_5", "*", "v_12"),
    ("v_3_x_v_8", "v_3", "*", "v_8"),
    ("v_3_x_v_12", "v_3", "*", "v_12"),
]

# Target-encoding specs: (key columns, output prefix, price statistics).
ENCODER_SPECS = [
    (["brand"], "brand_price", ["mean", "median", "std"]),
    (["model"], "model_price", ["mean", "median", "std"]),
    (["bodyType"], "body_price", ["mean", "median"]),
    (["brand", "gearbox"], "brand_gear_price", ["mean"]),
    (["brand", "model"], "price", ["mean", "median", "std"]),
    (["brand", "car_age_year"], "brand_age_price", ["mean", "median", "std"]),
]

# Smoothing of target encodings: prior weight and the minimum count for a group std.
SMOOTHING_ALPHA = 50.0
MIN_STD_COUNT = 5

# Ridge penalties tried when stacking, in order (the first wins ties).
RIDGE_ALPHAS = [0.01, 0.1, 0.5, 1.0, 5.0, 10.0, 50.0, 100.0]

# Weight-transfer blend step sizes, largest first.
TRANSFER_STEPS = [0.20, 0.10, 0.05, 0.02, 0.01, 0.005]

# Base models of the shipped prediction table, in blending order.
MEMBERS = ["gbt_mae", "gbt_log", "mlp"]

# Fold seeds of the cross-fit ensembles.
FOLD_SEEDS = [42, 123, 2024, 666, 999]

# Probabilities reported by the price study.
PRICE_PROBS = [0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]

# Suspicious-value checks of the threshold report: (name, column, op, value).
THRESHOLD_CHECKS = [
    ("power_eq_0", "power", "==", 0),
    ("power_gt_300", "power", ">", 300),
    ("power_gt_400", "power", ">", 400),
    ("power_gt_600", "power", ">", 600),
    ("price_eq_0", "price", "==", 0),
    ("price_le_0", "price", "<=", 0),
    ("price_le_100", "price", "<=", 100),
    ("price_ge_50000", "price", ">=", 50000),
]

# Coded columns profiled by value counts, and the categorical price breakdown.
CODED_COLUMNS = ["brand", "model", "bodyType", "fuelType", "gearbox",
                 "kilometer", "regionCode", "seller", "offerType"]
CATEGORY_COLUMNS = ["brand", "bodyType", "fuelType", "gearbox"]
PROFILE_COLUMNS = ["price", "power", "kilometer", *MEASURES]

# Low-importance columns left out of the cross-validation feature set.
CV_DROP = ["seller", "offerType", "creat_year", "creat_month", "bodyType", "gearbox",
           "body_price_std", "brand_gear_price_std", "brand_age_kilometer_median",
           "brand_gear_price_median"]

# Group statistics that belong to each feature recipe:
# (key columns, output prefix, columns, statistics).
_PRICE_SPREAD = ["mean", "median", "std"]
_BRAND_PRICE = [(["brand"], "brand_", ["price"], [*_PRICE_SPREAD, "min", "max", "count"])]
_PAIR_STATS = [(["brand", "model"], "", ["price", "power", "kilometer"], _PRICE_SPREAD),
               (["brand", "car_age_year"], "brand_age_", ["price", "power", "kilometer"], _PRICE_SPREAD)]
_WIDE_STATS = [(["brand"], "brand_", ["price"], _PRICE_SPREAD), (["brand"], "brand_", ["notRepairedDamage"], ["mean"]),
               (["model"], "model_", ["price"], _PRICE_SPREAD), (["bodyType"], "body_", ["price"], _PRICE_SPREAD),
               (["brand", "gearbox"], "brand_gear_", ["price"], _PRICE_SPREAD), *_PAIR_STATS]
RECIPE_STATISTICS = {"basic": _BRAND_PRICE, "clean": _BRAND_PRICE, "audit": _BRAND_PRICE,
                     "bucketed": _BRAND_PRICE + _PAIR_STATS, "extended": _WIDE_STATS, "cv": _WIDE_STATS}
# Weak columns that a recipe's models leave out.
RECIPE_DROP = {"extended": [*CV_DROP, "usage_bucket"], "cv": CV_DROP}

# Bucket labels the models treat as categories.
CATEGORICAL_FEATURES = ["power_bucket", "kilometer_bucket", "age_bucket"]

# The five network configurations of the nested-encoding ensemble:
# (name, hidden layer sizes, dropout, learning rate, seed offset).
MLP_CONFIGS = [
    ("base_1024_512_256", (1024, 512, 256), 0.20, 5e-4, 0),
    ("small_768_384_128", (768, 384, 128), 0.20, 5e-4, 111),
    ("wide_1280_640_320", (1280, 640, 320), 0.25, 3e-4, 222),
    ("lowdrop_1024_512_256", (1024, 512, 256), 0.10, 3e-4, 333),
    ("mid_1024_768_256", (1024, 768, 256), 0.25, 5e-4, 444),
]
