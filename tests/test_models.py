"""Model laws: trees and networks beat the median predictor; ensembles are no worse than members."""

from __future__ import annotations

import glob
import threading

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricewright.plans import common


def _median_mae(fit, valid):
    med = fit.agg(F.median("price")).first()[0]
    return valid.agg(F.avg(F.abs(F.col("price") - F.lit(med)))).first()[0]


def test_concurrent_fits_keep_task_order_and_raise(spark):
    import time

    out = common.run_concurrently(spark, [(lambda i=i: (time.sleep(0.05 * (5 - i)), i)[1]) for i in range(5)])
    assert out == list(range(5))

    def broken():
        raise ValueError("fit failed")

    with pytest.raises(ValueError):
        common.run_concurrently(spark, [lambda: 1, broken])


def test_member_output_marker(spark, tmp_path):
    path = str(tmp_path / "member")
    assert not common.output_done(spark, path)
    spark.range(3).write.parquet(path)
    assert common.output_done(spark, path)


def test_concurrent_fit_width_setting(spark):
    import threading

    seen = set()

    def task():
        seen.add(threading.get_ident())
        return 1

    spark.conf.set(common.CONCURRENT_FITS_KEY, "1")
    try:
        assert common.run_concurrently(spark, [task] * 4) == [1] * 4
        assert seen == {threading.get_ident()}
    finally:
        spark.conf.unset(common.CONCURRENT_FITS_KEY)
