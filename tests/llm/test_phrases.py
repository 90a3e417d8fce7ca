"""Collocations against counting every phrase, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import pytest

from pricewright.llm import phrases

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted_directly(rows, max_words, threshold, top):
    times, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(ASCII_LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, max_words + 1):
                for i in range(len(words) - size + 1):
                    times[lang, tuple(words[i:i + size])] += 1
    found = {key: a for key, a in times.items() if a >= threshold and len(key[1]) > 1}
    inner = {(lang, words[i:i + size]) for (lang, words), a in found.items() for size in range(2, len(words))
             for i in range(len(words) - size + 1) if 100 * a >= 50 * times[lang, words[i:i + size]]}
    ranked = defaultdict(list)
    for (lang, words), a in found.items():
        if (lang, words) not in inner:
            score, k = min((1_000_000 * a * a // (times[lang, words[:k]] * times[lang, words[k:]]), k)
                           for k in range(1, len(words)))
            ranked[lang].append((-score, -a, " ".join(words).encode(), times[lang, words[:k]], times[lang, words[k:]]))
    return sorted((lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                  for lang, best in ranked.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1))


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["New", "york", "Éire", "ÉIRE", "a", "b", "c", " x", "漢字", "of", "the", "United", "states"]
    rows = []
    for _ in range(300):
        text = "".join(rnd.choice(["new York ", "united\tStates of ", "the ", rnd.choice(words) + " ",
                                   rnd.choice([", ", ".", "\n", "\r\n", "  ", "! "])]) for _ in range(rnd.randint(0, 30)))
        rows.append((rnd.choice(["en", "de", None]), text))
    return rows + [("en", None), ("en", ""), (None, "..."), ("x", "rare words")] + [("en", "one copied text")] * 40


@pytest.mark.parametrize("max_words, top", [(3, 2000), (4, 7)])
def test_collocations_equal_direct_counts(spark, rows, max_words, top):
    docs = spark.createDataFrame([(lang, text, "x", 1, 2) for lang, text in rows],
                                 "lang string, text string, phrase string, shard int, n int").repartition(4)
    found = phrases.collocations(docs, max_words=max_words, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == counted_directly(rows, max_words, 10, top)


def test_no_documents_give_no_phrases(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_shared_places_change_no_count(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "PLACE_BITS", 16)
    monkeypatch.setattr(phrases, "places", lambda hashes: (hashes >> 62).astype("int64"))
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(4)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == counted_directly(rows, 3, 10, 2000)
