"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1.  A letter trigram is the
product of its letters' vectors, each rotated by its place, and a text is the
sum of its trigrams (Joshi, Halseth and Kanerva 2016).  Summing the unit vectors
of labelled texts gives one prototype per language, and a text gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.shared import bounded_sample, read_table, unused_name

#: Length of the vectors, and the seed of the letters' vectors.
DIMENSIONS = 512
SEED = 20240
#: Characters of text that are turned into vectors at once.
CHUNK = 1 << 18
UNKNOWN = "und"


class TrigramProfiler:
    """Sums of trigram vectors for whole texts."""

    def __init__(self) -> None:
        letters = np.random.default_rng(SEED).choice(
            np.array([-1, 1], dtype=np.int8), size=(256, DIMENSIONS))
        self.places = [np.roll(letters, 2 - i, axis=1) for i in range(3)]
        # Letters share a vector only if their code points agree modulo 256; every
        # other character is the gap between words, 0.
        points = np.arange(0x110000)
        alpha = np.fromiter((chr(p).isalpha() for p in points), dtype=bool, count=len(points))
        self.symbols = np.where(alpha, np.maximum(points & 255, 1), 0).astype(np.uint8)

    def _add(self, out: np.ndarray, rows: list[int], parts: list[str]) -> None:
        """Add the trigrams around each inner letter of ``parts`` to the vectors at ``rows``."""
        joined = "".join(parts)
        s = self.symbols[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)].astype(np.int64)
        of = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        at = np.flatnonzero(s[1:-1]) + 1
        at = at[of[at - 1] == of[at + 1]]
        codes, inverse = np.unique(s[at - 1] << 16 | s[at] << 8 | s[at + 1], return_inverse=True)
        counts = np.bincount(of[at] * len(codes) + inverse, minlength=len(parts) * len(codes))
        a, b, c = self.places
        grams = (a[codes >> 16] * b[codes >> 8 & 255] * c[codes & 255]).astype(np.float32)
        np.add.at(out, rows, counts.reshape(len(parts), -1).astype(np.float32) @ grams)

    def vectors(self, texts: list[str]) -> np.ndarray:
        """One unit vector per text; zeros if it has no letter."""
        out = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
        rows, parts, size = [], [], 0
        for row, text in enumerate(texts):
            # The gaps let the first and the last letter have a trigram as well.
            text = " " + text.lower() + " "
            # Each slice has one more character on either side than the letters it counts.
            for at in range(1, len(text) - 1, CHUNK):
                rows.append(row)
                parts.append(text[at - 1:at + CHUNK + 1])
                size += len(parts[-1])
                if size >= CHUNK:
                    self._add(out, rows, parts)
                    rows, parts, size = [], [], 0
        if rows:
            self._add(out, rows, parts)
        norm = np.linalg.norm(out, axis=1, keepdims=True)
        return out / np.where(norm > 0, norm, 1)


def learn_prototypes(labelled: DataFrame, max_docs: int = 20_000) -> dict[str, np.ndarray]:
    """One unit vector per language from ``text`` and ``lang``.

    Fits on about ``max_docs`` different texts, spread evenly by their hash, or
    on all if there are fewer; copies of a text count once.  Rows without text
    or language are left out.
    """
    usable = bounded_sample(labelled.where("text is not null and lang is not null")
                            .select("text", "lang"), ["text", "lang"], max_docs)

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        profiler, sums = TrigramProfiler(), {}
        for batch in batches:
            vectors = profiler.vectors(batch["text"].tolist())
            for lang, at in batch.groupby("lang").indices.items():
                sums[lang] = sums.get(lang, 0) + vectors[at].sum(axis=0, dtype=np.float64)
        if sums:
            yield pd.DataFrame({"lang": list(sums), "vector": list(sums.values())})

    added = (usable.mapInPandas(bundle, "lang string, vector array<double>")
             .select("lang", F.posexplode("vector").alias("at", "value"))
             .groupBy("lang", "at").agg(F.sum("value").alias("value")))
    # One number per language and dimension.
    table = added.toPandas().pivot(index="lang", columns="at", values="value").sort_index()
    return {lang: v / max(np.linalg.norm(v), 1e-12) for lang, v in zip(table.index, table.to_numpy())}


def identify_language(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row of ``docs``.

    ``score`` is the cosine with the chosen prototype, from 0 to 1.  A null
    text, or one without a letter, is ``und`` with score 0, and so is every
    text if there are no prototypes.  Only ``text`` is looked at; all columns
    stay, except that ``lang_pred`` and ``score`` replace columns of those names.
    """
    names = np.array([*prototypes, UNKNOWN], dtype=object)
    matrix = np.array(list(prototypes.values()), dtype=np.float32).reshape(-1, DIMENSIONS).T

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        profiler = TrigramProfiler()
        for texts in batches:
            vectors = profiler.vectors(texts.fillna("").tolist())
            cosines = np.column_stack([vectors @ matrix, np.full(len(texts), -2)])
            cosines[~vectors.any(axis=1), -1] = 2
            best = cosines.argmax(axis=1)
            score = np.where(best < matrix.shape[1], cosines[np.arange(len(best)), best], 0)
            yield pd.DataFrame({"lang": names[best], "score": np.clip(score, 0, 1).astype(float)})

    kept = [docs[c] for c in docs.columns if c not in ("lang_pred", "score")]
    guess = unused_name(docs, "guess")
    return docs.select(*kept, predict(docs["text"]).alias(guess)).select(
        *[c for c in docs.columns if c not in ("lang_pred", "score")],
        F.col(guess)["lang"].alias("lang_pred"), F.col(guess)["score"].alias("score"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy: a quarter, by its id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, folder, "documents")
    prototypes = learn_prototypes(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text"), prototypes).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def keep_identified(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language, with ``lang`` as ``identify_language`` finds it.

    Prototypes are learned from the documents' own ``text`` and ``lang``.
    Texts without a letter and null texts go.  If no document has a language,
    there is nothing to learn from, and all other texts stay as they are.
    """
    prototypes = learn_prototypes(docs)
    if not prototypes:
        return docs.where(F.rlike("text", F.lit(r"\p{L}")))
    named = identify_language(docs, prototypes)
    return named.where(F.col("lang_pred") != UNKNOWN).select(
        *[F.col("lang_pred").alias(c) if c == "lang" else c for c in docs.columns])
