"""Feed streams: batch-by-batch runs and restarts give the same tables as one pass."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pricewright.plans import feed
from pricewright.sources.tables import feed_schema
from pricewright.streaming import feed as S


def _split_feed(spark, root: str, parts: int) -> tuple[str, list[str]]:
    """Copy the feed into several files in arrival order, as a stream delivers it."""
    folder = tempfile.mkdtemp(prefix="feed-split-")
    table = pq.read_table(os.path.join(root, "car_feed.parquet"))
    order = pc.sort_indices(table, sort_keys=[("received_at", "ascending")])
    table = table.take(order)
    names = []
    for i in range(parts):
        lo, hi = i * table.num_rows // parts, (i + 1) * table.num_rows // parts
        name = os.path.join(folder, f"car_feed_{i:03d}.parquet")
        pq.write_table(table.slice(lo, hi - lo), name)
        names.append(name)
    return folder, names


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_is_batch_and_restart_invariant(spark, data_dir):
    whole = feed.feed_listing_upsert(spark, data_dir, work=tempfile.mkdtemp(prefix="up-whole-"))
    folder, names = _split_feed(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), 4)
    odd_whole = feed.feed_listing_upsert(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"),
                                         work=tempfile.mkdtemp(prefix="up-odd-"))
    work = tempfile.mkdtemp(prefix="up-batches-")
    stream = S.read_feed_stream(spark, folder, max_files_per_trigger=1)
    S.run_stream(stream, f"{work}/checkpoint", S.upsert_current_batch(f"{work}/current", f"{work}/q"))
    first = _rows(S.current_listings(spark, f"{work}/current"))
    assert first == _rows(odd_whole)
    # A restart from the checkpoint with no new input applies nothing twice.
    S.run_stream(S.read_feed_stream(spark, folder, max_files_per_trigger=1), f"{work}/checkpoint",
                 S.upsert_current_batch(f"{work}/current", f"{work}/q"))
    assert _rows(S.current_listings(spark, f"{work}/current")) == first
    assert whole.count() == whole.select("SaleID").distinct().count()


@pytest.mark.parametrize("job", [
    feed.feed_price_cut_alerts, feed.feed_comparable_prices, feed.feed_cut_depth_by_age,
    feed.feed_daily_brand_windows, feed.feed_history_append, feed.feed_late_arrival_report,
    feed.feed_listing_upsert, feed.feed_sliding_brand_activity, feed.feed_price_revisions])
def test_feed_stored_as_a_folder_of_part_files_is_read_whole(spark, small_dir, job):
    root = tempfile.mkdtemp(prefix="parts-")
    for table in ("car_feed", "car_train"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    expected, got = (job(spark, folder).drop("mean_price", "mean_depth").cache() for folder in (small_dir, root))
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0


def test_every_listing_of_a_feed_folder_is_scored(spark, small_dir):
    root = tempfile.mkdtemp(prefix="scored-")
    for table in ("car_feed", "car_train"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(3).write.parquet(f"{root}/{table}.parquet")
    scored = _rows(feed.feed_listing_scoring(spark, root, rounds=2).where("predicted_price >= 1").select("SaleID"))
    assert scored == _rows(spark.read.parquet(f"{root}/car_feed.parquet").select("SaleID").distinct())


def test_history_appends_once_across_restarts(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder, names = _split_feed(spark, odd, 3)
    work = tempfile.mkdtemp(prefix="hist-")
    hist = f"{work}/history"
    # First run sees two files; the third arrives before the restart.
    staged = tempfile.mkdtemp(prefix="hist-src-")
    for n in names[:2]:
        os.link(n, os.path.join(staged, os.path.basename(n)))
    S.run_stream(S.read_feed_stream(spark, staged, max_files_per_trigger=1), f"{work}/ck", S.append_history_batch(hist))
    os.link(names[2], os.path.join(staged, os.path.basename(names[2])))
    S.run_stream(S.read_feed_stream(spark, staged, max_files_per_trigger=1), f"{work}/ck", S.append_history_batch(hist))
    got = spark.read.parquet(hist)
    expect = spark.read.parquet(os.path.join(odd, "car_feed.parquet")).dropDuplicates()
    assert got.count() == expect.count()
    assert got.select("record_key").distinct().count() == got.count()


def test_daily_windows_match_batch_recompute(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    folder, _ = _split_feed(spark, odd, 5)
    work = tempfile.mkdtemp(prefix="daily-")
    report, hist = f"{work}/report", f"{work}/history"
    S.run_stream(S.read_feed_stream(spark, folder, max_files_per_trigger=1), f"{work}/ck",
                 S.append_history_batch(hist, S.refresh_days(report, S.daily_brand_windows, hist)))
    streamed = _rows(S.read_report(spark, report).select("day", "brand", "records", "listings", "priced", "max_price"))
    batch = S.daily_brand_windows(spark.read.parquet(os.path.join(odd, "car_feed.parquet")).dropDuplicates())
    assert streamed == _rows(batch.select("day", "brand", "records", "listings", "priced", "max_price"))


def test_quality_summary_counts_copies(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    row = feed.feed_quality_summary(spark, odd).first()
    raw = pd.read_parquet(os.path.join(odd, "car_feed.parquet"))
    assert row.records == len(raw) and row.distinct_records == len(raw.drop_duplicates())
    assert row.duplicate_copies == row.records - row.distinct_records


def test_price_cut_alerts_same_over_batches_and_reruns(spark, small_dir):
    folder, _ = _split_feed(spark, small_dir, 4)
    work = tempfile.mkdtemp(prefix="cut-alerts-")
    # One file per micro-batch, so listing state carries across batches.
    stream = S.read_feed_stream(spark, folder, max_files_per_trigger=1)
    query = (S.price_cut_alerts(stream).writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/out")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    split = spark.read.schema(S.CUT_ALERT_SCHEMA).parquet(f"{work}/out")
    one_pass_dir = tempfile.mkdtemp(prefix="cut-alerts-one-")
    whole = feed.feed_price_cut_alerts(spark, small_dir, work=one_pass_dir)
    key = ["SaleID", "event_time", "received_at"]
    a = split.toPandas().sort_values(key).reset_index(drop=True)
    b = whole.toPandas().sort_values(key).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b)
    again = feed.feed_price_cut_alerts(spark, small_dir, work=one_pass_dir)
    assert len(b) > 0 and again.count() == len(b) and (a["price"] < a["previous_price"]).all()


def _made_up_feed(spark, small_dir, records):
    """Feed rows made up for a test: one real row, with these ids, prices and times."""
    row = spark.read.parquet(os.path.join(small_dir, "car_feed.parquet")).limit(1).drop(
        "SaleID", "price", "event_time", "received_at")
    made = spark.createDataFrame(records, "SaleID long, price long, made string, received string").select(
        "SaleID", "price", F.col("made").cast("timestamp").alias("event_time"),
        F.col("received").cast("timestamp").alias("received_at"))
    order = [f.name for f in feed_schema().fields]
    return made.join(row, F.lit(True)).select(*order)


def test_price_cut_after_sixty_quiet_days_is_reported(spark, small_dir):
    rows = _made_up_feed(spark, small_dir, [
        (1, 900, "2016-03-01 10:00:00", "2016-03-01 10:01:00"), (2, 500, "2016-04-01 10:00:00", "2016-04-01 10:01:00"),
        (1, 800, "2016-04-30 10:00:00", "2016-04-30 10:01:00"), (2, 600, "2016-05-02 10:00:00", "2016-05-02 10:01:00")])
    work = tempfile.mkdtemp(prefix="quiet-")

    def take_in(landing):
        stream = S.read_feed_stream(spark, landing, "*.parquet")
        (S.price_cut_alerts(stream).writeStream.format("parquet").outputMode("append").option("path", f"{work}/out")
         .option("checkpointLocation", f"{work}/ck").trigger(availableNow=True).start().awaitTermination())

    S.replay_by_arrival_day(rows, work, take_in)
    cuts = spark.read.schema(S.CUT_ALERT_SCHEMA).parquet(f"{work}/out").collect()
    assert [(r.SaleID, r.previous_price, r.price) for r in cuts] == [(1, 900, 800)]


def test_records_behind_the_watermark_are_dropped(spark, small_dir):
    # The second record of March 1st arrives on time, the third five days late.
    rows = _made_up_feed(spark, small_dir, [
        (1, 900, "2016-03-01 10:00:00", "2016-03-01 10:01:00"), (2, None, "2016-03-01 20:00:00", "2016-03-02 01:00:00"),
        (3, 500, "2016-03-04 10:00:00", "2016-03-04 10:01:00"), (6, 500, "2016-03-05 10:00:00", "2016-03-05 10:01:00"),
        (4, 500, "2016-03-01 12:00:00", "2016-03-06 12:00:00"),
        (5, 500, "2016-03-08 10:00:00", "2016-03-08 10:01:00")])
    root = tempfile.mkdtemp(prefix="late-")
    rows.write.parquet(f"{root}/car_feed.parquet")
    days = {str(r.day): (r.records, r.priced) for r in feed.feed_watermarked_daily_counts(spark, root).collect()}
    assert days == {"2016-03-01": (2, 1), "2016-03-04": (1, 1), "2016-03-05": (1, 1)}


def test_daily_counts_of_a_small_feed_keep_little_state(spark, small_dir):
    rows = _made_up_feed(spark, small_dir, [
        (1, 900, "2016-03-01 10:00:00", "2016-03-01 10:01:00"), (2, 500, "2016-03-04 10:00:00", "2016-03-04 10:01:00")])
    root, work = tempfile.mkdtemp(prefix="state-"), tempfile.mkdtemp(prefix="state-work-")
    rows.write.parquet(f"{root}/car_feed.parquet")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    days = feed.feed_watermarked_daily_counts(spark, root, work).collect()
    assert [(str(r.day), r.records) for r in days] == [("2016-03-01", 1)]
    assert len([name for name in os.listdir(f"{work}/checkpoint/state/0") if name.isdigit()]) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_days_that_fill_several_files_lose_no_records(spark, small_dir):
    # On March 3rd a record of March 1st arrives after one that would close that day.
    rows = _made_up_feed(spark, small_dir, [
        (1, 900, "2016-03-01 10:00:00", "2016-03-01 10:01:00"), (2, 500, "2016-03-03 20:00:00", "2016-03-03 20:01:00"),
        (3, 500, "2016-03-01 22:00:00", "2016-03-03 21:00:00"), (4, 500, "2016-03-05 10:00:00", "2016-03-05 10:01:00")])
    root = tempfile.mkdtemp(prefix="files-")
    rows.write.parquet(f"{root}/car_feed.parquet")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "1")
    try:
        days = {str(r.day): r.records for r in feed.feed_watermarked_daily_counts(spark, root).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    assert days == {"2016-03-01": 2, "2016-03-03": 1}


def test_days_are_the_same_in_another_time_zone(spark, small_dir):
    jobs = (feed.feed_daily_brand_windows, feed.feed_late_arrival_report, feed.feed_listing_changes_by_region,
            feed.feed_price_drift)

    def days(job):
        column = "week" if job is feed.feed_price_drift else "day"
        return {(r.day, r.n) for r in job(spark, small_dir).groupBy(F.col(column).cast("string").alias("day"))
                .agg(F.sum("records").alias("n")).collect()}

    expected = [days(job) for job in jobs]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [days(job) for job in jobs] == expected
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
