"""The listing change feed as a Structured Streaming source and its exactly-once sinks.

The feed is read as a file stream.  Sinks run in ``foreachBatch`` and are
idempotent per batch id, so a restart from the checkpoint that replays a
batch leaves the same tables:

* the history table is append-only; every record carries a key over all
  its columns, and a batch appends only keys its event days do not yet
  hold, so a replayed batch appends nothing twice;
* the current-listings table is rewritten as version ``v=<batch id>`` from
  the latest committed version before it, so replaying batch b rebuilds
  exactly the same version;
* daily reports are recomputed from the history for just the event days a
  batch touched, and overwrite only those day partitions.

Price-cut alerts use keyed state instead (``applyInPandasWithState``) and
a file sink, which the checkpoint makes exactly-once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pricewright.sources.tables import feed_schema

# The state function's code travels with the tasks, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_COLUMNS = [f.name for f in feed_schema().fields]


def record_key(cols: Sequence[str] = RECORD_COLUMNS) -> Column:
    """A 128-bit digest of every column, nulls marked, identifying an exact record."""
    parts = [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.md5(F.concat_ws("\u0001", *parts))


def utc_day(time: Column | str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def read_feed_stream(spark: SparkSession, folder: str, pattern: str = "car_feed*.parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed tables of ``folder`` as a stream with the explicit feed schema.

    ``pattern`` names the tables; each is one file or a folder of part files.
    """
    reader = spark.readStream.schema(feed_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{pattern}")


def replay_by_arrival_day(feed: DataFrame, folder: str, process: Callable[[str], None]) -> None:
    """Replay a stored feed day by day, in the order of arrival.

    A watermark only moves between micro-batches, so a feed read at once would
    never have late records, and one read file by file would have too many if a
    day fills several files.  Each arrival day's records are therefore moved into
    the streamed folder together, as one table, and ``process`` is called with that
    folder to take them in as one batch.  A stream that already runs never sees
    a part of a day.
    """
    by_day, landing = f"{folder}/by-day", f"{folder}/landing"
    (feed.withColumn("arrived", F.coalesce(utc_day("received_at").cast("string"), F.lit("0000"))).hint("rebalance", "arrived")
     .write.partitionBy("arrived").parquet(by_day))
    fs, source, jvm = _fs(feed.sparkSession, by_day)
    target = jvm.org.apache.hadoop.fs.Path(landing)
    fs.mkdirs(target)
    # One folder per calendar day.
    for name in sorted(day.getPath().getName() for day in fs.listStatus(source) if day.isDirectory()):
        day = jvm.org.apache.hadoop.fs.Path(target, f"{name.removeprefix('arrived=')}.parquet")
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(source, name), day):
            raise OSError(f"cannot move {name} to {day}")
        process(landing)


def run_stream(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``on_batch``, then stop."""
    query = (stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def start_with_partitions(spark: SparkSession, sink: DataStreamWriter, partitions: int) -> StreamingQuery:
    """Start a stream whose state has so many partitions; a query keeps the number it starts with."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        return sink.start()
    finally:
        spark.conf.set(key, before)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Batch ids of the table's fully written versions (those with a _SUCCESS marker)."""
    fs, p, jvm = _fs(spark, table)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The latest committed version of a versioned table (optionally before a batch id)."""
    versions = [v for v in committed_versions(spark, table) if before is None or v < before]
    if not versions:
        return None
    return spark.read.parquet(f"{table}/v={versions[-1]}")


# ---------------------------------------------------------------- current listings

def _latest_key() -> Column:
    """Ordering of versions: event time, arrival time, then a present and larger price."""
    return F.struct(F.col("event_time"), F.col("received_at"),
                    F.col("price").isNotNull().alias("has_price"), F.col("price"))


def latest_versions(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per listing: its newest record and the distinct event times seen.

    Newest is the latest event_time, then received_at, then the larger price
    (nulls last); arrival order plays no part.
    """
    rec = F.struct(_latest_key().alias("k"), *[F.col(c) for c in extra])
    return (records.groupBy("SaleID")
            .agg(F.max(rec).alias("__best"), F.collect_set("event_time").alias("event_times"))
            .select("SaleID", F.col("__best.k.price").alias("price"),
                    F.col("__best.k.event_time").alias("event_time"),
                    F.col("__best.k.received_at").alias("received_at"),
                    *[F.col(f"__best.{c}").alias(c) for c in extra], "event_times"))


def merge_current(current: DataFrame | None, batch: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Fold a batch of records into the current-listings table."""
    fresh = latest_versions(batch, extra)
    if current is None:
        return fresh
    both = current.unionByName(fresh)
    rec = F.struct(_latest_key().alias("k"), *[F.col(c) for c in extra])
    return (both.groupBy("SaleID")
            .agg(F.max(rec).alias("__best"),
                 F.array_distinct(F.flatten(F.collect_list("event_times"))).alias("event_times"))
            .select("SaleID", F.col("__best.k.price").alias("price"),
                    F.col("__best.k.event_time").alias("event_time"),
                    F.col("__best.k.received_at").alias("received_at"),
                    *[F.col(f"__best.{c}").alias(c) for c in extra], "event_times"))


def upsert_current_batch(table: str, quarantine: str, extra: Sequence[str] = ()):
    """foreachBatch function that upserts a batch into the versioned current table."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.dropDuplicates()
        bad = batch.where(F.col("SaleID").isNull())
        bad.write.mode("overwrite").parquet(f"{quarantine}/batch={batch_id}")
        good = batch.where(F.col("SaleID").isNotNull())
        merged = merge_current(read_current(spark, table, before=batch_id), good, extra)
        merged.write.mode("overwrite").parquet(f"{table}/v={batch_id}")

    return apply


def current_listings(spark: SparkSession, table: str) -> DataFrame:
    """The latest committed current-listings table with its version counts."""
    cur = read_current(spark, table)
    return cur.select("SaleID", "price", "event_time", "received_at",
                      F.size("event_times").cast("bigint").alias("versions"))


# ---------------------------------------------------------------- history

def history_rows(records: DataFrame) -> DataFrame:
    return (records.withColumn("record_key", record_key())
            .withColumn("event_date", utc_day("event_time")))


def append_history_batch(history: str, after: Callable[[DataFrame, int, list], None] | None = None):
    """foreachBatch function appending the batch's new distinct records to the history.

    Only the event days of the batch are read back for the anti-join, through
    partition pruning on ``event_date``.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = history_rows(batch).dropDuplicates(["record_key"])
        rows = rows.persist()
        days = sorted({r["event_date"] for r in rows.select("event_date").distinct().collect()
                       if r["event_date"] is not None})
        new = rows
        if path_exists(spark, history):
            seen = (spark.read.parquet(history).where(F.col("event_date").isin(days))
                    .select("event_date", "record_key"))
            new = rows.join(seen, ["event_date", "record_key"], "left_anti")
        new.write.mode("append").partitionBy("event_date").parquet(history)
        rows.unpersist()
        if after is not None:
            after(spark, batch_id, days)

    return apply


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return spark.read.parquet(history)


def refresh_days(report: str, compute: Callable[[DataFrame], DataFrame], history: str,
                 day_col: str = "day", also_previous_day: bool = False):
    """After-batch hook: recompute a day-keyed report for the touched days only.

    ``also_previous_day`` covers windows that start the day before a record
    (sliding windows reaching past midnight).  History is read only for the
    neighbouring event days, through partition pruning.
    """

    def after(spark: SparkSession, batch_id: int, days: list) -> None:
        if not days:
            return
        touched = set(days)
        if also_previous_day:
            touched |= {d - timedelta(days=1) for d in days}
        lo, hi = min(touched) - timedelta(days=1), max(touched) + timedelta(days=1)
        hist = read_history(spark, history).where(F.col("event_date").between(F.lit(lo), F.lit(hi)))
        part = compute(hist).where(F.col(day_col).cast("date").isin(sorted(touched)))
        part = part.withColumn("__day", F.col(day_col).cast("date"))
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("__day").parquet(report))

    return after


def read_report(spark: SparkSession, report: str) -> DataFrame:
    return spark.read.parquet(report).drop("__day")


# ---------------------------------------------------------------- reports

def daily_brand_windows(records: DataFrame) -> DataFrame:
    """Whole-UTC-day windows per brand: distinct records, listings, priced rows, price stats."""
    w = F.window("event_time", "1 day")
    return (records.groupBy(w.alias("w"), "brand")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("SaleID").alias("listings"),
                 F.count("price").alias("priced"), F.avg("price").alias("mean_price"),
                 F.max("price").alias("max_price"))
            .select(utc_day("w.start").alias("day"), "brand", "records", "listings", "priced",
                    "mean_price", "max_price"))


def sliding_brand_activity(records: DataFrame, length: str = "6 hours", slide: str = "1 hour") -> DataFrame:
    """Sliding event-time windows per brand: distinct listings and distinct records."""
    w = F.window("event_time", length, slide)
    return (records.groupBy(w.alias("w"), "brand")
            .agg(F.count_distinct("SaleID").alias("listings"), F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("window_start"), "brand", "listings", "records"))


def delay_seconds() -> Column:
    """received_at - event_time in seconds, truncated toward zero."""
    micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (micros / F.lit(1_000_000)).cast("bigint")


def late_arrival_report(records: DataFrame, late_after: int = 3600) -> DataFrame:
    """Per event day: records, records later than ``late_after`` seconds, share and worst delay."""
    micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    return (records.groupBy(utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(micros > F.lit(late_after * 1_000_000)).alias("late"),
                 F.max(micros).alias("__max"))
            .select("day", "records", "late", (F.col("late") / F.col("records")).alias("late_share"),
                    (F.col("__max") / F.lit(1_000_000)).cast("bigint").alias("max_delay_seconds")))


def price_revisions(records: DataFrame) -> DataFrame:
    """First and latest asking price of listings whose priced versions differ."""
    priced = records.where(F.col("price").isNotNull())
    order = F.struct("event_time", "received_at", "price")
    agg = (priced.groupBy("SaleID")
           .agg(F.min(order).alias("first"), F.max(order).alias("last"),
                F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi")))
    return (agg.where((F.col("n") >= 2) & (F.col("lo") != F.col("hi")))
            .select("SaleID", F.col("first.price").alias("first_price"), F.col("last.price").alias("last_price"),
                    (F.col("last.price") - F.col("first.price")).alias("change"),
                    F.try_divide(F.col("last.price") - F.col("first.price"),
                                 F.col("first.price").cast("double")).alias("pct_change"),
                    (F.col("n") - 1).alias("revisions")))


def quality_summary(raw: DataFrame) -> DataFrame:
    """One-row health summary of a feed: copies, revisions, missing prices, out-of-order arrivals.

    Exact copies collapse in one grouping that keeps their multiplicity;
    per-listing facts come from windows over each listing's few records.
    """
    distinct = raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("__copies"))
    recv = F.unix_micros("received_at")
    earlier = Window.partitionBy("SaleID").orderBy(recv).rangeBetween(Window.unboundedPreceding, -1)
    listing = Window.partitionBy("SaleID")
    first = Window.partitionBy("SaleID").orderBy(recv, "event_time", "price")
    flagged = (distinct
               .withColumn("__prev_max", F.max("event_time").over(earlier))
               .withColumn("__times", F.size(F.collect_set("event_time").over(listing)))
               .withColumn("__first", F.row_number().over(first) == 1))
    return flagged.agg(
        F.sum("__copies").alias("records"),
        F.count(F.lit(1)).alias("distinct_records"),
        (F.sum("__copies") - F.count(F.lit(1))).alias("duplicate_copies"),
        F.count_distinct("SaleID").alias("listings"),
        F.count_if(F.col("__first") & (F.col("__times") >= 2) & F.col("SaleID").isNotNull()).alias("revised_listings"),
        F.count_if(F.col("price").isNull()).alias("null_price_records"),
        F.count_if(F.col("event_time") < F.col("__prev_max")).alias("out_of_order"))


def watermarked_daily_counts(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Daily event-time counts; records behind the watermark are dropped.

    Exact re-deliveries are removed within the watermark; each day is
    emitted once the watermark passes its end (append mode).
    """
    w = F.window("event_time", "1 day")
    deduped = stream.withWatermark("event_time", delay).dropDuplicatesWithinWatermark()
    return (deduped.groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("records"), F.count("price").alias("priced"))
            .select(utc_day("w.start").alias("day"), "records", "priced"))


# ---------------------------------------------------------------- stateful price-cut alerts

CUT_ALERT_SCHEMA = ("SaleID long, event_time timestamp, received_at timestamp, previous_price long, "
                    "price long, cut_share double")
CUT_STATE_SCHEMA = "event_us array<bigint>, received_us array<bigint>, prices array<bigint>"


def _version_order(event_us: int, received_us: int, price) -> tuple:
    """Order of versions by when they were made: event time, arrival time, price (unknown first)."""
    return (event_us, received_us, float("-inf") if price is None else price)


def _cut_alert_fn():
    """State function: flag each arriving record priced below the listing's previous version.

    The state of a listing is its versions so far, each (event time, arrival
    time, price).  Arriving records are taken in arrival order; a repeat of
    a known version is skipped.  A record is a price cut when its price is
    below the price of the latest-made priced version among those that
    arrived before it and were made before it.
    """
    import pandas as pd

    def run(key, frames, state):
        known = list(zip(*state.get)) if state.exists else []
        seen = set(known)
        arriving = []
        for pdf in frames:
            for e, r, p in zip(pdf["event_time"], pdf["received_at"], pdf["price"]):
                arriving.append((pd.Timestamp(e), pd.Timestamp(r), None if pd.isna(p) else int(p)))
        arriving.sort(key=lambda t: (t[1].value, t[0].value, float("-inf") if t[2] is None else t[2]))
        alerts = []
        for e, r, p in arriving:
            version = (e.value // 1000, r.value // 1000, p)
            if version in seen:
                continue
            before = [v for v in known if v[2] is not None and _version_order(*v) < _version_order(*version)]
            if p is not None and before:
                prev = max(before, key=lambda v: _version_order(*v))[2]
                if p < prev:
                    alerts.append((key[0], e, r, prev, p, (prev - p) / prev))
            known.append(version)
            seen.add(version)
        state.update(([v[0] for v in known], [v[1] for v in known], [v[2] for v in known]))
        if alerts:
            yield pd.DataFrame(alerts, columns=["SaleID", "event_time", "received_at", "previous_price", "price",
                                                "cut_share"])

    return run


def price_cut_alerts(stream: DataFrame) -> DataFrame:
    """Price-cut alerts from a feed stream, one per cut, emitted as the cut arrives (append mode).

    Keyed state per listing (``applyInPandasWithState``) holds that listing's
    versions and is never dropped: a listing can cut its price after any time.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    return (stream.where(F.col("SaleID").isNotNull())
            .select("SaleID", "event_time", "received_at", "price")
            .groupBy("SaleID")
            .applyInPandasWithState(_cut_alert_fn(), CUT_ALERT_SCHEMA, CUT_STATE_SCHEMA, "append",
                                    GroupStateTimeout.NoTimeout))
