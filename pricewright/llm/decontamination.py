"""Find documents that contain passages of benchmark items.

An item counts by its windows of consecutive words.  A window is a set of
shingles, and a document holds the window only if it holds all of them, so one
shingle per window is enough to find every candidate: the one that the fewest
documents' positions hold.  The join on that shingle fixes where the window
would stand, positions outside the document are dropped, and the words at the
remaining places are compared one by one.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewright.llm.shared import read_table, stored, unused_name

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: What stands between words: all ASCII but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """The words of a text, with A-Z lower-cased; none if it is null."""
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), BETWEEN_WORDS)
    return F.array_remove(parts, "")


def shingles(text_words: str, size: int) -> Column:
    """A hash for each run of ``size`` words, at the position of its first."""
    return F.transform(
        F.sequence(F.lit(0), F.size(text_words) - size),
        lambda i: F.xxhash64(F.lit(size), *[F.get(F.col(text_words), i + k) for k in range(size)]))


def item_windows(items: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """Different windows ``(window_id, window)`` and who holds them ``(window_id, item_id)``."""
    split = items.where("item_id is not null").select(
        F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    held = split.select("item_id", F.explode(F.transform(
        starts, lambda i: F.slice("w", i, window))).alias("window")).distinct()
    windows = stored(held.select("window").distinct().select(
        F.monotonically_increasing_id().alias("window_id"), "window"), "windows")
    return windows, held.join(windows, "window").select("window_id", "item_id")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10,
                  shingle: int = 5) -> DataFrame:
    """How much of each document stands in windows of benchmark items.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored.  An item with fewer words than
    ``window`` is one window.  Returns one row per document: ``doc_id,
    n_words``, ``n_hit`` (words inside any occurrence), ``n_items``,
    ``item_ids`` (sorted as strings) and ``contaminated``.  Null and empty
    texts have no words; items without words or without ``item_id`` match
    nothing; repeated documents get a row each; empty tables are valid.
    """
    windows, holders = item_windows(items, window)
    # A window of few words is a shingle of its own size; one size is usual.
    sized = windows.withColumn("k", F.least(F.size("window"), F.lit(shingle)))
    sizes = sorted(r[0] for r in sized.select("k").distinct().collect())
    split = docs.select("doc_id", words(F.col("text")).alias("w"))

    def occurrences(table: DataFrame, *keep: str) -> DataFrame | None:
        parts = [table.where(F.size("w") >= k).select(*keep, F.posexplode(shingles("w", k)).alias("at", "token"))
                 for k in sizes]
        out = None
        for part in parts:
            out = part if out is None else out.unionByName(part)
        return out

    tokens = None
    for k in sizes:
        part = sized.where(F.col("k") == k).select("window_id", F.size("window").alias("length"), F.posexplode(
            shingles("window", k)).alias("inside", "token"))
        tokens = part if tokens is None else tokens.unionByName(part)
    if tokens is None:
        found = docs.select("doc_id", F.lit(None).cast(
            "array<struct<start:int,window_id:bigint,window:array<string>>>").alias("found")).limit(0)
    else:
        tokens = stored(tokens, "window-tokens")
        hits = stored(occurrences(split, "doc_id", F.size("w").alias("n_words"))
                      .join(tokens.select("token").distinct(), "token"), "token-hits")
        counts = hits.groupBy("token").agg(F.count("*").alias("n"))
        rarest = Window.partitionBy("window_id").orderBy("n", "token", "inside")
        # A window with a shingle that no document holds occurs nowhere.
        counted = tokens.join(counts, "token", "left").fillna(0, ["n"])
        prefix = (counted.withColumn("order", F.row_number().over(rarest))
                  .where("order = 1 and n > 0").select("token", "inside", "length", "window_id"))
        placed = (hits.join(prefix, "token")
                  .select("doc_id", "n_words", "length", "window_id", (F.col("at") - F.col("inside")).alias("start"))
                  .where("start >= 0 and start + length <= n_words"))
        found = placed.join(windows, "window_id").groupBy("doc_id").agg(
            F.collect_set(F.struct("start", "window_id", "window")).alias("found"))

    # The one-element array has the words split once for all places.
    real = F.transform(F.array(words(F.col("text"))), lambda w: F.filter(
        F.col("found"), lambda c: F.slice(w, c["start"] + 1, F.size(c["window"])) == c["window"]))[0]
    checked = stored(
        docs.select("doc_id", "text").join(found.withColumnRenamed("doc_id", "id"), F.expr("doc_id <=> id"), "left")
        .select(F.monotonically_increasing_id().alias("row"), "doc_id",
                F.size(F.array_remove(F.split(F.coalesce("text", F.lit("")), BETWEEN_WORDS), "")).cast("long").alias("n_words"),
                F.when(F.col("found").isNotNull(), F.transform(real, lambda c: F.struct(
                    c["start"].alias("start"), (c["start"] + F.size(c["window"])).alias("end"),
                    c["window_id"].alias("window_id")))).alias("real")), "occurrences")

    covered = F.aggregate(
        F.array_sort("real"), F.struct(F.lit(0).alias("words"), F.lit(0).alias("reach")),
        lambda acc, c: F.struct(
            (acc["words"] + F.greatest(c["end"] - F.greatest(c["start"], acc["reach"]), F.lit(0))).alias("words"),
            F.greatest(acc["reach"], c["end"]).alias("reach")),
        lambda acc: acc["words"].cast("long"))
    per_row = (checked.where("size(real) > 0")
               .select("row", F.explode(F.array_distinct("real.window_id")).alias("window_id"))
               .join(holders, "window_id").groupBy("row")
               .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    return checked.join(per_row, "row", "left").select(
        "doc_id", "n_words",
        F.when(F.size("real") > 0, covered).otherwise(F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce(F.size("real") > 0, F.lit(False)).alias("contaminated"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents, by windows of ten words."""
    found = contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any window of a benchmark item.

    Rows that share a ``doc_id`` go together; rows without one all stay.
    """
    found_id = unused_name(docs, "found_id")
    found = stored(contamination(docs, items).where("contaminated and doc_id is not null")
                   .select(F.col("doc_id").alias(found_id)).distinct(), "contaminated")
    return docs.join(found, F.col("doc_id") == F.col(found_id), "left_anti")
