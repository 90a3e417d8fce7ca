"""Jobs whose files matter as much as the table they return."""

from __future__ import annotations

import glob

import pandas as pd
from pyspark.sql import functions as F

from pricewright.plans import blending, ingest


def test_submission_has_one_csv_per_model(spark, small_dir, tmp_path):
    out = blending.submission_export(spark, small_dir, out_dir=str(tmp_path)).toPandas()
    for model, rows in out.groupby("model"):
        files = [pd.read_csv(f) for f in sorted(glob.glob(f"{tmp_path}/model={model}/*.csv"))]
        written = pd.concat(files)
        assert all(list(f.columns) == ["SaleID", "price"] for f in files)
        assert written["SaleID"].tolist() == sorted(rows["SaleID"])
        assert abs(written["price"].sum() - rows["price"].sum()) < 1e-6 * rows["price"].sum()


def test_quarantined_listings_get_their_own_table(spark, small_dir, tmp_path):
    # Every tenth price is set to 0 for this test.
    root, out_dir = str(tmp_path / "in"), str(tmp_path / "out")
    train = spark.read.parquet(f"{small_dir}/car_train.parquet")
    train.withColumn("price", F.when(F.col("SaleID") % 10 > 0, F.col("price")).otherwise(0)).write.parquet(
        f"{root}/car_train.parquet")
    spark.read.parquet(f"{small_dir}/car_test.parquet").write.parquet(f"{root}/car_test.parquet")
    out = ingest.listing_ingest_validation(spark, root, out_dir=out_dir)
    clean, bad = (spark.read.parquet(f"{out_dir}/{t}") for t in ("clean", "quarantined"))
    assert clean.where("quarantined").count() == 0 and bad.where("not quarantined").count() == 0
    assert clean.count() == out.where("not quarantined").count() > 0
    assert bad.count() == out.where("quarantined").count() >= train.where("SaleID % 10 = 0").count() > 0
