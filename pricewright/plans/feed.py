"""Jobs over the listing change feed, read as a stream with exactly-once sinks.

Each streaming job runs its stream to the end of the available input
(restartable from its checkpoint) and returns the resulting table.  Work
folders are fresh subfolders of the session's checkpoint folder unless
given.  The regional change report reads the feed table as one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright import functions as X
from pricewright.plans import common
from pricewright.plans import sqlparts as SQL
from pricewright.session import scratch_path
from pricewright.streaming import feed as S


def feed_listing_upsert(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Current version of every listing after applying the whole feed."""
    work = work or scratch_path(spark, "feed-upsert")
    S.run_stream(S.read_feed_stream(spark, root), f"{work}/checkpoint",
                 S.upsert_current_batch(f"{work}/current", f"{work}/quarantine"))
    return S.current_listings(spark, f"{work}/current")


FEED_LISTING_UPSERT_SQL = """WITH d AS (SELECT DISTINCT * FROM car_feed WHERE SaleID IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY SaleID ORDER BY event_time DESC, received_at DESC,
    price DESC NULLS LAST) AS rn, count(DISTINCT event_time) OVER (PARTITION BY SaleID) AS versions FROM d)
SELECT SaleID, price, event_time::TIMESTAMP AS event_time, received_at::TIMESTAMP AS received_at,
    versions::BIGINT AS versions FROM r WHERE rn = 1"""


def _history(spark: SparkSession, root: str, work: str, after=None) -> str:
    history = f"{work}/history"
    S.run_stream(S.read_feed_stream(spark, root), f"{work}/checkpoint", S.append_history_batch(history, after))
    return history


def feed_history_append(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every distinct feed record, appended once to a history partitioned by event date."""
    work = work or scratch_path(spark, "feed-history")
    history = _history(spark, root, work)
    return S.read_history(spark, history).select("SaleID", "price", "event_time", "received_at", "event_date")


FEED_HISTORY_APPEND_SQL = """SELECT SaleID, price, event_time::TIMESTAMP AS event_time, received_at::TIMESTAMP AS received_at,
    (event_time AT TIME ZONE 'UTC')::DATE AS event_date FROM (SELECT DISTINCT * FROM car_feed)"""


def feed_daily_brand_windows(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily windows per brand, maintained for the days each batch touches."""
    work = work or scratch_path(spark, "feed-daily")
    report = f"{work}/report"
    history = f"{work}/history"
    _history(spark, root, work, S.refresh_days(report, S.daily_brand_windows, history))
    return S.read_report(spark, report)


FEED_DAILY_BRAND_WINDOWS_SQL = """SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, brand, count(*)::BIGINT AS records,
    count(DISTINCT SaleID)::BIGINT AS listings, count(price)::BIGINT AS priced, avg(price) AS mean_price,
    max(price) AS max_price FROM (SELECT DISTINCT * FROM car_feed) GROUP BY day, brand"""


def feed_sliding_brand_activity(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Six-hour windows sliding by one hour: distinct listings and records per brand."""
    work = work or scratch_path(spark, "feed-sliding")
    report = f"{work}/report"
    history = f"{work}/history"

    def compute(h: DataFrame) -> DataFrame:
        return S.sliding_brand_activity(h).withColumn("day", S.utc_day("window_start"))

    _history(spark, root, work, S.refresh_days(report, compute, history, also_previous_day=True))
    return S.read_report(spark, report).select("window_start", "brand", "listings", "records")


FEED_SLIDING_BRAND_ACTIVITY_SQL = """WITH d AS (SELECT DISTINCT * FROM car_feed),
s AS (SELECT d.*, date_trunc('hour', event_time AT TIME ZONE 'UTC') - INTERVAL (k) HOUR AS window_start
    FROM d, range(6) t(k))
SELECT window_start::TIMESTAMP AS window_start, brand, count(DISTINCT SaleID)::BIGINT AS listings,
    count(*)::BIGINT AS records FROM s GROUP BY window_start, brand"""


def feed_late_arrival_report(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Per event day: late records (over an hour) and the worst delay."""
    work = work or scratch_path(spark, "feed-late")
    report = f"{work}/report"
    history = f"{work}/history"
    _history(spark, root, work, S.refresh_days(report, S.late_arrival_report, history))
    return S.read_report(spark, report)


FEED_LATE_ARRIVAL_REPORT_SQL = """WITH d AS (SELECT DISTINCT *, epoch_us(received_at) - epoch_us(event_time) AS us FROM car_feed)
SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS records,
    count(*) FILTER (WHERE us > 3600000000)::BIGINT AS late,
    (count(*) FILTER (WHERE us > 3600000000))::DOUBLE / count(*) AS late_share,
    trunc(max(us) / 1000000)::BIGINT AS max_delay_seconds FROM d GROUP BY day"""


def feed_price_revisions(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """First and latest asking price of listings whose price changed over the feed."""
    work = work or scratch_path(spark, "feed-revisions")
    history = _history(spark, root, work)
    return S.price_revisions(S.read_history(spark, history))


FEED_PRICE_REVISIONS_SQL = """WITH d AS (SELECT DISTINCT * FROM car_feed WHERE price IS NOT NULL),
a AS (SELECT SaleID, arg_min(price, (event_time, received_at, price)) AS first_price,
    arg_max(price, (event_time, received_at, price)) AS last_price, count(*) AS n, min(price) AS lo, max(price) AS hi
    FROM d GROUP BY SaleID)
SELECT SaleID, first_price, last_price, last_price - first_price AS change,
    CASE WHEN first_price <> 0 THEN (last_price - first_price)::DOUBLE / first_price END AS pct_change,
    (n - 1)::BIGINT AS revisions FROM a WHERE n >= 2 AND lo <> hi"""


def feed_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """One-row health summary of the whole feed."""
    return S.quality_summary(common.feed(spark, root))


FEED_QUALITY_SUMMARY_SQL = """WITH d AS (SELECT DISTINCT * FROM car_feed),
o AS (SELECT d.*, (SELECT max(e.event_time) FROM d e WHERE e.SaleID = d.SaleID AND e.received_at < d.received_at) AS pm FROM d)
SELECT (SELECT count(*) FROM car_feed)::BIGINT AS records, (SELECT count(*) FROM d)::BIGINT AS distinct_records,
    ((SELECT count(*) FROM car_feed) - (SELECT count(*) FROM d))::BIGINT AS duplicate_copies,
    (SELECT count(DISTINCT SaleID) FROM d)::BIGINT AS listings,
    (SELECT count(*) FROM (SELECT SaleID FROM d WHERE SaleID IS NOT NULL GROUP BY SaleID HAVING count(DISTINCT event_time) >= 2))::BIGINT AS revised_listings,
    (SELECT count(*) FROM d WHERE price IS NULL)::BIGINT AS null_price_records,
    (SELECT count(*) FROM o WHERE event_time < pm)::BIGINT AS out_of_order"""


#: Feed records for each partition of the daily counts' state.
ROWS_PER_STATE_PARTITION = 500_000


def feed_watermarked_daily_counts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily counts behind a one-day watermark, each day written once it closes.

    The stored feed is replayed by arrival day, so that records that came more
    than a day behind the newest one are dropped as they would be live.

    The result lands in an exactly-once file sink; days still open when the
    input ends are not yet emitted.
    """
    work = work or scratch_path(spark, "feed-watermark")

    records, running = common.feed(spark, root), []

    def start(landing: str):
        counts = S.watermarked_daily_counts(S.read_feed_stream(spark, landing, "*.parquet"))
        sink = (counts.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/out"))
        # Each batch saves every partition of the state, which holds a few days only.
        return S.start_with_partitions(spark, sink, 2 + records.count() // ROWS_PER_STATE_PARTITION)

    def take_in(landing: str) -> None:
        if not running:
            running.append(start(landing))
        # Returns once the day is counted and the watermark has moved on.
        running[0].processAllAvailable()

    try:
        S.replay_by_arrival_day(records, work, take_in)
    finally:
        for query in running:
            query.stop()
    return spark.read.schema("day date, records bigint, priced bigint").parquet(f"{work}/out")


def feed_listing_scoring(spark: SparkSession, root: str, work: str | None = None, rounds: int = 40) -> DataFrame:
    """Score the current version of every feed listing with a model fitted once on car_train.

    Each batch folds its records into the current-listings table, scores
    only the listings it touched, and upserts those scores as a new version
    of the scores table.  Feed rows are cleaned with the training table's
    fill values.
    """
    from pricewright import presets
    from pricewright.models import trees
    from pricewright.plans import trees as tree_jobs

    work = work or scratch_path(spark, "feed-scoring")
    raw_train = common.train(spark, root)
    train = tree_jobs.basic_table(raw_train)
    features = tree_jobs.basic_features(train)
    model = trees.fit_price_model(train, features, [], trees.TreeSettings(loss="squared", target="log1p", step=0.2),
                                  rounds)
    listing_cols = [c for c in presets.LISTING_COLUMNS if c != "SaleID"]
    current, scores = f"{work}/current", f"{work}/scores"
    upsert = S.upsert_current_batch(current, f"{work}/quarantine", extra=listing_cols)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert(batch, batch_id)
        touched = batch.where(F.col("SaleID").isNotNull()).select("SaleID").distinct()
        rows = S.read_current(spark, current).join(touched, "SaleID", "left_semi")
        fresh = model.predict(tree_jobs.basic_table(rows.select("SaleID", *listing_cols), fit_on=raw_train),
                              keep=("SaleID",), name="predicted_price")
        previous = S.read_current(spark, scores, before=batch_id)
        table = fresh if previous is None else previous.join(touched, "SaleID", "left_anti").unionByName(fresh)
        table.write.mode("overwrite").parquet(f"{scores}/v={batch_id}")

    S.run_stream(S.read_feed_stream(spark, root), f"{work}/checkpoint", apply)
    return S.read_current(spark, scores).select("SaleID", "predicted_price")


def feed_listing_changes_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Per region and event day: new listings, revisions and price cuts in the change feed.

    Exact re-deliveries collapse first.  A listing's versions are ordered by
    event time (then arrival time and price); its first version counts as a
    new listing on its event day, and every later-made record as a revision.
    A revision is a price cut when its price is below the latest earlier
    known price of the listing; ``mean_cut_share`` is the average relative
    size of those cuts.  Each window spans one listing's few records.
    """
    records = common.feed(spark, root).where(F.col("SaleID").isNotNull()).dropDuplicates()
    order = Window.partitionBy("SaleID").orderBy("event_time", "received_at", "price")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (records.select("SaleID", "regionCode", "price", "event_time", "received_at")
               .withColumn("version", F.row_number().over(order))
               .withColumn("first_time", F.min("event_time").over(Window.partitionBy("SaleID")))
               .withColumn("prev_price", F.last("price", ignorenulls=True).over(earlier)))
    revision = F.col("event_time") > F.col("first_time")
    cut = revision & (F.col("price") < F.col("prev_price"))
    return (flagged.groupBy("regionCode", S.utc_day("event_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_if(F.col("version") == 1).alias("new_listings"),
                 F.count_if(revision).alias("revisions"), F.count_if(cut).alias("price_cuts"),
                 F.avg(F.when(cut, (F.col("prev_price") - F.col("price")) / F.col("prev_price"))).alias("mean_cut_share")))


FEED_LISTING_CHANGES_BY_REGION_SQL = """WITH d AS (SELECT DISTINCT * FROM car_feed WHERE SaleID IS NOT NULL),
f AS (SELECT regionCode, price, event_time,
    row_number() OVER (PARTITION BY SaleID ORDER BY event_time, received_at, price NULLS FIRST) AS version,
    min(event_time) OVER (PARTITION BY SaleID) AS first_time,
    last_value(price IGNORE NULLS) OVER (PARTITION BY SaleID ORDER BY event_time, received_at, price NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_price FROM d),
c AS (SELECT *, event_time > first_time AS revision, event_time > first_time AND price < prev_price AS cut FROM f)
SELECT regionCode, (event_time AT TIME ZONE 'UTC')::DATE AS day, count(*)::BIGINT AS records,
    count(*) FILTER (WHERE version = 1)::BIGINT AS new_listings, count(*) FILTER (WHERE revision)::BIGINT AS revisions,
    count(*) FILTER (WHERE cut)::BIGINT AS price_cuts,
    avg(CASE WHEN cut THEN (prev_price - price)::DOUBLE / prev_price END) AS mean_cut_share
FROM c GROUP BY regionCode, day"""


def feed_price_drift(spark: SparkSession, root: str) -> DataFrame:
    """Weekly median asking price per brand in the feed, next to the brand's median sale price.

    Exact re-deliveries collapse first; every priced record (each version
    of a listing) counts.  Weeks start on Monday (UTC).  ``asking_to_sale``
    is the weekly median asking price over the median sale price of the
    brand's labelled listings; it is null for brands without sales.
    """
    asks = (common.feed(spark, root).dropDuplicates().where(F.col("price").isNotNull())
            .groupBy("brand", F.trunc(S.utc_day("event_time"), "week").alias("week"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.median(F.col("price").cast("double")).alias("median_asking_price")))
    sales = (common.train(spark, root).where(F.col("price").isNotNull() & F.col("brand").isNotNull())
             .groupBy("brand").agg(F.median(F.col("price").cast("double")).alias("median_sale_price")))
    return (asks.join(sales, "brand", "left")
            .withColumn("asking_to_sale", F.try_divide(F.col("median_asking_price"), F.col("median_sale_price"))))


FEED_PRICE_DRIFT_SQL = """WITH a AS (SELECT brand, date_trunc('week', event_time AT TIME ZONE 'UTC')::DATE AS week,
    count(*)::BIGINT AS records, median(price::DOUBLE) AS median_asking_price
    FROM (SELECT DISTINCT * FROM car_feed) WHERE price IS NOT NULL GROUP BY ALL),
s AS (SELECT brand, median(price::DOUBLE) AS median_sale_price FROM car_train
    WHERE price IS NOT NULL AND brand IS NOT NULL GROUP BY brand)
SELECT a.brand, week, records, median_asking_price, median_sale_price,
    CASE WHEN median_sale_price <> 0 THEN median_asking_price / median_sale_price END AS asking_to_sale
FROM a LEFT JOIN s ON a.brand = s.brand"""


def feed_stale_listings(spark: SparkSession, root: str, days: int = 14) -> DataFrame:
    """Per region: listings with no new version for ``days`` days at the end of the feed.

    The end of the feed is its latest event time.  A listing is stale when
    its newest version was made more than ``days`` days before that;
    ``median_stale_price`` is the median of the stale listings' last known
    asking prices (versions sent without a price are skipped).  One
    aggregation per listing, then one per region.
    """
    records = common.feed(spark, root).where(F.col("SaleID").isNotNull())
    # The feed's end is one scalar, read once.
    feed_end = records.agg(F.max("event_time")).first()[0]
    cutoff = F.lit(feed_end).cast("timestamp") - F.expr(f"INTERVAL {int(days)} DAYS")
    last_priced = F.when(F.col("price").isNotNull(), F.struct("event_time", "received_at", "price"))
    listings = (records.groupBy("SaleID")
                .agg(F.max("regionCode").alias("regionCode"), F.max("event_time").alias("last_event"),
                     F.max(last_priced).alias("lp"))
                .withColumn("stale", F.col("last_event") < cutoff))
    return (listings.groupBy("regionCode")
            .agg(F.count(F.lit(1)).alias("listings"), F.count_if("stale").alias("stale_listings"),
                 F.median(F.when(F.col("stale"), F.col("lp.price").cast("double"))).alias("median_stale_price"))
            .withColumn("stale_share", F.col("stale_listings") / F.col("listings")))


FEED_STALE_LISTINGS_SQL = """WITH r AS (SELECT * FROM car_feed WHERE SaleID IS NOT NULL),
e AS (SELECT max(event_time) AS feed_end FROM r),
l AS (SELECT SaleID, max(regionCode) AS regionCode, max(event_time) AS last_event,
    arg_max(price, (event_time, received_at, price)) FILTER (WHERE price IS NOT NULL) AS last_price FROM r GROUP BY SaleID),
s AS (SELECT l.*, last_event < feed_end - INTERVAL 14 DAY AS stale FROM l, e)
SELECT regionCode, count(*)::BIGINT AS listings, count(*) FILTER (WHERE stale)::BIGINT AS stale_listings,
    median(CASE WHEN stale THEN last_price::DOUBLE END) AS median_stale_price,
    (count(*) FILTER (WHERE stale))::DOUBLE / count(*) AS stale_share FROM s GROUP BY regionCode"""


def feed_price_cut_alerts(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Every price cut in the feed, as an alert raised when the cut record arrives.

    A record is a cut when its price is below the latest-made priced version
    of the listing among those that arrived before it and were made before
    it; repeats of a version are ignored.  The stream keeps per-listing
    state and writes to an exactly-once file sink.
    """
    work = work or scratch_path(spark, "feed-cut-alerts")
    alerts = S.price_cut_alerts(S.read_feed_stream(spark, root))
    query = (alerts.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{work}/checkpoint").option("path", f"{work}/out")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return spark.read.schema(S.CUT_ALERT_SCHEMA).parquet(f"{work}/out")


FEED_PRICE_CUT_ALERTS_SQL = """WITH d AS (SELECT DISTINCT SaleID, event_time, received_at, price FROM car_feed
    WHERE SaleID IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY SaleID ORDER BY received_at, event_time, price NULLS FIRST) AS arr FROM d),
p AS (SELECT a.SaleID, a.event_time, a.received_at, a.price,
    (SELECT arg_max(b.price, (b.event_time, b.received_at, b.price)) FROM o b
     WHERE b.SaleID = a.SaleID AND b.arr < a.arr AND b.price IS NOT NULL
       AND (b.event_time, b.received_at, b.price) < (a.event_time, a.received_at, a.price)) AS previous_price FROM o a)
SELECT SaleID, event_time::TIMESTAMP AS event_time, received_at::TIMESTAMP AS received_at, previous_price::BIGINT AS previous_price,
    price::BIGINT AS price, (previous_price - price)::DOUBLE / previous_price AS cut_share
FROM p WHERE price < previous_price"""


def feed_time_to_first_cut(spark: SparkSession, root: str) -> DataFrame:
    """Per brand: how soon listings first cut their asking price in the feed.

    With the version order and cut rule of
    :func:`feed_listing_changes_by_region` (exact re-deliveries collapsed; a
    cut is a later-made record priced below the latest earlier known
    price), each listing's delay is the time from its first version to its
    first cut.  Per brand: listings, listings with a cut, their share, and
    the median and maximum delay in hours.
    """
    records = common.feed(spark, root).where(F.col("SaleID").isNotNull()).dropDuplicates()
    order = Window.partitionBy("SaleID").orderBy("event_time", "received_at", "price")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    flagged = (records.select("SaleID", "brand", "price", "event_time", "received_at")
               .withColumn("first_time", F.min("event_time").over(Window.partitionBy("SaleID")))
               .withColumn("prev_price", F.last("price", ignorenulls=True).over(earlier)))
    cut = (F.col("event_time") > F.col("first_time")) & (F.col("price") < F.col("prev_price"))
    hours = (F.unix_micros("event_time") - F.unix_micros("first_time")) / F.lit(3_600_000_000)
    listings = flagged.groupBy("SaleID").agg(F.max("brand").alias("brand"), F.min(F.when(cut, hours)).alias("delay"))
    return (listings.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("listings"), F.count("delay").alias("cut_listings"),
                 F.median("delay").alias("median_hours_to_cut"), F.max("delay").alias("max_hours_to_cut"))
            .withColumn("cut_share", F.col("cut_listings") / F.col("listings")))


FEED_TIME_TO_FIRST_CUT_SQL = """WITH d AS (SELECT DISTINCT * FROM car_feed WHERE SaleID IS NOT NULL),
f AS (SELECT SaleID, brand, price, event_time, min(event_time) OVER (PARTITION BY SaleID) AS first_time,
    last_value(price IGNORE NULLS) OVER (PARTITION BY SaleID ORDER BY event_time, received_at, price NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_price FROM d),
l AS (SELECT SaleID, max(brand) AS brand,
    min(CASE WHEN event_time > first_time AND price < prev_price
        THEN (epoch_us(event_time) - epoch_us(first_time)) / 3600000000.0 END) AS delay FROM f GROUP BY SaleID)
SELECT brand, count(*)::BIGINT AS listings, count(delay)::BIGINT AS cut_listings, median(delay) AS median_hours_to_cut,
    max(delay) AS max_hours_to_cut, count(delay)::DOUBLE / count(*) AS cut_share FROM l GROUP BY brand"""


def feed_cut_depth_by_age(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """How deep asking prices are cut, by the age class of the car.

    The feed is streamed into its history, where exact copies count once.  A
    cut is a priced record below the listing's previous priced record, in the
    order of event time, arrival, price and the two dates.
    """
    work = work or scratch_path(spark, "feed-cut-depth")
    priced = S.read_history(spark, _history(spark, root, work)).where("SaleID is not null and price is not null")
    before = F.lag("price").over(Window.partitionBy("SaleID").orderBy(
        "event_time", "received_at", "price", "regDate", "creatDate"))
    cuts = (priced.select("SaleID", "price", before.alias("previous"),
                          X.age_years(X.age_days("regDate", "creatDate")).alias("age"))
            .where("previous > 0 and price < previous")
            .select("SaleID", X.bucket_age("age").alias("age_bucket"), (F.col("previous") - F.col("price")).alias("cut"),
                    ((F.col("previous") - F.col("price")) / F.col("previous")).alias("depth")))
    return cuts.groupBy("age_bucket").agg(
        F.count("*").alias("cuts"), F.count_distinct("SaleID").alias("listings"), F.avg("cut").alias("mean_cut"),
        F.avg("depth").alias("mean_depth"), F.median("depth").alias("median_depth"), F.max("depth").alias("max_depth"))


FEED_CUT_DEPTH_BY_AGE_SQL = f"""WITH d AS (SELECT DISTINCT * FROM car_feed WHERE price IS NOT NULL AND SaleID IS NOT NULL),
o AS (SELECT SaleID, price, lag(price) OVER (PARTITION BY SaleID ORDER BY event_time, received_at, price,
        regDate NULLS FIRST, creatDate NULLS FIRST) AS previous,
    floor(date_diff('day', {SQL.date('regDate')}, {SQL.date('creatDate')}) / 365.0) AS age FROM d)
SELECT CASE WHEN age IS NULL THEN '00_Unknown' WHEN age <= 1 THEN '01_Nearly_New' WHEN age <= 3 THEN '02_Prime'
    WHEN age <= 5 THEN '03_Normal' WHEN age <= 8 THEN '04_Mature' WHEN age <= 12 THEN '05_Aging' ELSE '06_Vintage' END
    AS age_bucket, count(*)::BIGINT AS cuts, count(DISTINCT SaleID)::BIGINT AS listings, avg(previous - price) AS mean_cut,
    avg((previous - price)::DOUBLE / previous) AS mean_depth, median((previous - price)::DOUBLE / previous) AS median_depth,
    max((previous - price)::DOUBLE / previous) AS max_depth
FROM o WHERE previous > 0 AND price < previous GROUP BY age_bucket"""


#: Keys on which sales are comparable with a listing, best first, and how many sales a level needs.
COMPARABLE_LEVELS = {"brand_model_age": ["brand", "model", "age"], "brand_age": ["brand", "age"], "brand": ["brand"]}
MIN_SALES = 5


def feed_comparable_prices(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Each feed listing's asking price next to the median sale price of comparable cars.

    The first of the ``COMPARABLE_LEVELS`` with at least ``MIN_SALES`` sales
    counts.  An unknown model, age or brand is comparable with nothing.  Sales
    are aggregated per level before they meet the listings.
    """
    work = work or scratch_path(spark, "feed-comparable")
    records = S.read_history(spark, _history(spark, root, work)).where("SaleID is not null")

    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumns({"age": X.age_years(X.age_days("regDate", "creatDate")),
                               "model": F.when(F.col("model") != 0, F.col("model"))})

    smallest = [part for c in ("brand", "model", "regDate", "creatDate")
                for part in (F.col(c).isNotNull(), -F.col(c))]
    newest = F.struct("event_time", "received_at", F.col("price").isNotNull(), "price", *smallest)
    fields = F.struct("price", "brand", "model", "regDate", "creatDate")
    current = keyed(records.groupBy("SaleID").agg(F.max_by(fields, newest).alias("now")).select("SaleID", "now.*"))
    sales = keyed(common.train(spark, root)).select("brand", "model", "age", "price")
    for level, keys in COMPARABLE_LEVELS.items():
        found = (sales.dropna(subset=keys).groupBy(*keys)
                 .agg(F.count("*").alias("n"), F.median("price").alias("median")).where(F.col("n") >= MIN_SALES)
                 .select(*keys, F.struct(F.lit(level).alias("level"), "n", "median").alias(f"by_{level}")))
        current = current.join(found, keys, "left")
    best = F.coalesce(*[F.col(f"by_{level}") for level in COMPARABLE_LEVELS])
    return current.withColumn("best", best).select(
        "SaleID", F.col("price").alias("asking_price"), "best.level",
        F.coalesce("best.n", F.lit(0)).cast("long").alias("sales"), F.col("best.median").alias("median_price"),
        F.try_divide("price", "best.median").alias("ratio"))


_AGE = f"floor(date_diff('day', {SQL.date('regDate')}, {SQL.date('creatDate')}) / 365.0)"
FEED_COMPARABLE_PRICES_SQL = f"""WITH t AS (SELECT brand, nullif(model, 0) AS model, {_AGE} AS age, price FROM car_train),
c AS (SELECT SaleID, price, brand, nullif(model, 0) AS model, {_AGE} AS age FROM (SELECT *, row_number() OVER (
    PARTITION BY SaleID ORDER BY event_time DESC, received_at DESC, price DESC NULLS LAST, brand NULLS LAST,
    model NULLS LAST, regDate NULLS LAST, creatDate NULLS LAST) AS rn FROM car_feed WHERE SaleID IS NOT NULL) WHERE rn = 1),
a AS (SELECT brand, model, age, count(*) AS n, median(price) AS m FROM t GROUP BY ALL HAVING count(*) >= 5),
b AS (SELECT brand, age, count(*) AS n, median(price) AS m FROM t GROUP BY ALL HAVING count(*) >= 5),
d AS (SELECT brand, count(*) AS n, median(price) AS m FROM t GROUP BY ALL HAVING count(*) >= 5),
j AS (SELECT SaleID, c.price, CASE WHEN a.n > 0 THEN 'brand_model_age' WHEN b.n > 0 THEN 'brand_age'
    WHEN d.n > 0 THEN 'brand' END AS level, coalesce(a.n, b.n, d.n, 0)::BIGINT AS sales,
    CASE WHEN a.n > 0 THEN a.m WHEN b.n > 0 THEN b.m ELSE d.m END AS median_price FROM c
    LEFT JOIN a ON a.brand = c.brand AND a.model = c.model AND a.age = c.age
    LEFT JOIN b ON b.brand = c.brand AND b.age = c.age LEFT JOIN d ON d.brand = c.brand)
SELECT SaleID, price AS asking_price, level, sales, median_price, price / nullif(median_price, 0) AS ratio FROM j"""
