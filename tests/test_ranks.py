"""Row numbers, exact quantiles and price ranges."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.operators import ranks
from pricewright.plans import common, ranges


def test_rows_are_numbered_in_order(spark):
    rows = [(None if i % 50 == 0 else float(i * 7919 % 13), i) for i in range(3000)]
    out = ranks.number_rows(spark.createDataFrame(rows, "x double, id long").repartition(6), ["x", "id"]).collect()
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0.0, r[1]))
    assert [(r.x, r.id) for r in sorted(out, key=lambda r: r.number)] == ordered
    assert sorted(r.number for r in out) == list(range(3000))


@pytest.mark.parametrize("accuracy", [10_000, 20])
def test_quantiles_are_exact(spark, monkeypatch, accuracy):
    monkeypatch.setattr(ranks, "SKETCH_ACCURACY", accuracy)
    rng = np.random.default_rng(8)
    groups = {"spread": rng.normal(size=5000), "hot": np.where(rng.random(900) < 0.5, 7.0, rng.random(900)),
              "one": np.array([3.0]), "two": np.array([1.0, 2.0])}
    rows = [(name, float(x)) for name, xs in groups.items() for x in xs] + [("none", None), ("one", None)]
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]
    values = spark.createDataFrame(rows, "name string, x double").repartition(5)
    out = {r["name"]: (r.n, r.quantiles) for r in ranks.exact_quantiles(values, "name", "x", probs).collect()}
    assert out.pop("none") == (0, None) and out.keys() == groups.keys()
    for name, xs in groups.items():
        assert out[name][0] == len(xs) and out[name][1] == pytest.approx(np.quantile(xs, probs).tolist(), rel=1e-12)


def test_ranges_hold_nine_in_ten_calibration_prices(spark, data_dir):
    points = common.predictions(spark, data_dir).where("split = 'oof'").groupBy("SaleID").agg(
        F.greatest(F.avg("prediction"), F.lit(1.0)).alias("point"), F.max("price").alias("price")).where("price is not null")
    numbered = ranks.number_rows(points, ["point", "SaleID"]).toPandas()
    bands = {r.band: r for r in ranges.calibration_bands(points).collect()}
    numbered["band"] = 10 * numbered["number"] // len(numbered)
    for band, rows in numbered.groupby("band"):
        ratio = rows["price"] / rows["point"]
        assert ratio.between(bands[band].low_ratio, bands[band].high_ratio).sum() >= 0.9 * len(rows) - 2
