"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns a DataFrame that is written out before the next stage
starts, so a failed run loses one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.decontamination import remove_contaminated
from pricewright.llm.language import keep_identified
from pricewright.llm.lines import drop_repeated_lines
from pricewright.llm.packing import pack_documents
from pricewright.llm.shared import read_table, stored
from pricewright.llm.simhash import keep_one_per_group


def language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is in no language."""
    return keep_identified(docs)


def repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents repeat out of all but one of them."""
    reduced = drop_repeated_lines(docs).select(*docs.columns)
    return reduced.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of benchmark items."""
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of the remaining documents its place in a training sequence."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", language),
    ("repeated lines", repeated_lines),
    ("near duplicates", near_duplicates),
    ("benchmark passages", benchmark_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
