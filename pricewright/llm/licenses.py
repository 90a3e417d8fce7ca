"""Recognise licences by their sentences.

Texts are cut into sentences, each is brought to a normal form and looked up
among known licence sentences, and the sequence of their identifiers is matched
against ordered rules, each a licence's sentences in a row (German, Manabe and
Inoue 2010).  A rule uses up the sentences it matches, so a long licence is not
found again as a shorter one inside it.  All of it is column expressions: no
join, no shuffle and no Python in the tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.llm.shared import read_table

#: Sentences of widely used licences and notices, by identifier.  ``<name>`` stands for any words.
SENTENCES = {
    "apache-title": "Apache License",
    "apache-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-compliance": "you may not use this file except in compliance with the License.",
    "apache-as-is": 'Unless required by applicable law or agreed to in writing, software distributed under the License '
                    'is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express '
                    "or implied.",
    "apache-copyright": "Subject to the terms and conditions of this License, each Contributor hereby grants to You a "
                        "perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to "
                        "reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and "
                        "distribute the Work and such Derivative Works in Source or Object form.",
    "mit-title": "MIT License",
    "mit-notice": "Released under the MIT License.",
    "mit-notice-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                 "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                 "in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-endorse": "Neither the name of <name> nor the names of its contributors may be used to endorse or promote "
                   "products derived from this software without specific prior written permission.",
    "bsd-endorse-2": "The name of the author may not be used to endorse or promote products derived from this software "
                     "without specific prior written permission.",
    "gpl-title-3": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "gpl-title-2": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl-title-3": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-title-2": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "agpl-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "gpl-notice-3": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-notice-2": "This work is licensed under the GNU General Public License, version 2.",
    "gpl-grant-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                   "any later version.",
    "gpl-grant-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                   "published by the Free Software Foundation; either version 2 of the License, or (at your option) "
                   "any later version.",
    "gpl-warranty": "See the GNU General Public License for more details.",
    "lgpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                  "as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
                  "option) any later version.",
    "lgpl-grant-3": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                    "as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
                    "any later version.",
    "agpl-grant": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                  "later version.",
    "mpl-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "unlicense": "This is free and unencumbered software released into the public domain under the Unlicense.",
    "unlicense-text": "This is free and unencumbered software released into the public domain.",
    "cc-by": "Licensed under CC BY 4.0.",
    "cc-by-sa": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc": "Licensed under CC BY-NC 4.0.",
    "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0.",
    "cc-by-nd": "Licensed under CC BY-ND 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-long": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-long": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License.",
}

#: Licence names and the sentences that show them, in the order they are tried.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse-2"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-title", "mit-grant", "mit-condition"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-grant", "apache-compliance", "apache-as-is"]),
    ("Apache-2.0", ["apache-grant", "apache-compliance"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-copyright"]),
    ("GPL-3.0-or-later", ["gpl-grant-3", "gpl-warranty"]),
    ("GPL-3.0-or-later", ["gpl-grant-3"]),
    ("GPL-2.0-or-later", ["gpl-grant-2", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl-grant-2"]),
    ("LGPL-2.1-or-later", ["lgpl-grant"]),
    ("LGPL-3.0-or-later", ["lgpl-grant-3"]),
    ("AGPL-3.0-or-later", ["agpl-grant"]),
    ("GPL-3.0", ["gpl-title-3"]),
    ("GPL-2.0", ["gpl-title-2"]),
    ("LGPL-3.0", ["lgpl-title-3"]),
    ("LGPL-2.1", ["lgpl-title-2"]),
    ("AGPL-3.0", ["agpl-title"]),
    ("GPL-3.0-only", ["gpl-notice-3"]),
    ("GPL-2.0-only", ["gpl-notice-2"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("Unlicense", ["unlicense"]),
    ("Unlicense", ["unlicense-text"]),
    ("CC-BY-NC-SA-4.0", ["cc-by-nc-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"]),
    ("CC-BY-ND-4.0", ["cc-by-nd"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-long"]),
]

#: Every known sentence holds one of these; other texts need no closer look.
CUES = "(?i)licen[sc]e|permission|redistribut|unencumbered"
#: A tag line that names licences by their identifiers, as source files have it.
TAG = r"(?i)SPDX-License-Identifier:[ \t]*([^\r\n]*)"
#: Identifiers that tags use, beside the names in the rules.
TAG_NAMES = ["GPL-2.0-only", "GPL-2.0+", "GPL-3.0-only", "GPL-3.0+", "LGPL-2.1-only", "LGPL-2.1+", "LGPL-3.0-only",
             "LGPL-3.0+", "AGPL-3.0-only", "0BSD", "BSL-1.0", "CC0-1.0", "EPL-2.0", "Zlib"]
#: Sentences end at a mark followed by white space, at an empty line, and before
#: a line that opens like a known sentence; other line ends may be wraps.
OPENINGS = "|".join(sorted({" ".join(text.split()[:2]) for text in SENTENCES.values()}))
#: Marks inside a known sentence end none when the same words stand around them,
#: as in "v. 2.0"; the sentence is then compared as a whole.
INSIDE = "|".join(rf"(?<=\b{re.escape(before)})[^A-Za-z0-9]+{after}\b" for before, after in sorted(
    {pair for text in SENTENCES.values() for pair in re.findall(r"(\w+[.!?:;])\s+(\w+)", text)}))
#: Nor does a mark at the end of a name, as in "Some Company Inc. nor the names".
AFTER_NAMES = "|".join(sorted({after for text in SENTENCES.values() for after in re.findall(r"<name> (\w+ \w+ \w+)", text)}))
SENTENCE_END = rf"(?<=[.!?:;])(?!(?i:{INSIDE}))(?!\s+[\s*/#]*(?i:{AFTER_NAMES}))\s+|\n[\s*/#]*\n|\n(?=[\s*/#]*(?:{OPENINGS})\b)"


def normal_sentence(text: str) -> str:
    """The normal form of a known sentence, as ``normalised`` has it."""
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip()


def normalised(sentence: Column) -> Column:
    """Lower case, with everything but letters and digits as single spaces.

    That removes line ends, comment marks and quotation marks alike.
    """
    return F.btrim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def known_sentences() -> dict[str, str]:
    """Normal form of each known sentence without a free place, and its identifier."""
    return {normal_sentence(text): name for name, text in SENTENCES.items() if "<name>" not in text}


def sentence_identifier(sentence: Column) -> Column:
    """Identifier of a sentence in normal form, or null."""
    found = F.element_at(F.create_map(*[F.lit(x) for pair in known_sentences().items() for x in pair]), sentence)
    for name, text in SENTENCES.items():
        if "<name>" in text:
            start, end = (normal_sentence(part) for part in text.split("<name>"))
            found = F.coalesce(found, F.when(sentence.startswith(f"{start} ") & sentence.endswith(f" {end}"), name))
    return found


def tag_identifiers(line: Column) -> Column:
    """``tag:<licence name>`` of each known licence in a tag line, in order."""
    names = {name.lower(): f"tag:{name}" for name in [*dict(RULES), *TAG_NAMES]}
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    words = F.regexp_extract_all(F.lower(line), F.lit(r"[a-z0-9][a-z0-9.+-]*[a-z0-9+]"), F.lit(0))
    return F.transform(words, lambda word: F.element_at(known, word))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the licences stated in each text.

    Adds ``license_sentences`` (identifiers in reading order), ``licenses``
    (names in the order of the rules, each once) and ``unmatched_sentences``
    (known sentences that no rule used, a sign of a licence in part), which
    replace columns of those names; all other columns and rows stay.  Null and
    empty texts, and texts without a known sentence, get empty arrays.
    """
    names = F.array().cast("array<string>")
    # A tag line becomes a paragraph of its own, so the sentences around it stay whole.
    tagged = F.when(F.col(text).rlike(TAG), F.regexp_replace(text, TAG, "\n\n<tag>$1\n\n")).otherwise(F.col(text))
    pieces = F.transform(F.split(tagged, SENTENCE_END), lambda s: F.when(s.startswith("<tag>"), s).otherwise(normalised(s)))
    found = F.filter(F.flatten(F.transform(pieces, lambda s: F.when(s.startswith("<tag>"), tag_identifiers(s)).otherwise(
        F.array(sentence_identifier(s))))), lambda name: name.isNotNull())
    sentences = F.when(F.col(text).rlike(CUES), found).otherwise(names)
    rules = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in row)).alias("row"))
                      for name, row in [*RULES, *[(name, [f"tag:{name}"]) for name in [*dict(RULES), *TAG_NAMES]]]])
    matched = F.aggregate(
        rules,
        F.struct(F.concat(F.lit(""), F.array_join(F.transform("license_sentences", lambda s: F.concat(
            F.lit("<"), s, F.lit(">"))), "")).alias("rest"), names.alias("names")),
        lambda acc, rule: F.when(acc["rest"].contains(rule["row"]), F.struct(
            F.replace(acc["rest"], rule["row"], F.lit("|")).alias("rest"),
            F.array_union(acc["names"], F.array(rule["name"])).alias("names"))).otherwise(acc))
    added = ("license_sentences", "licenses", "unmatched_sentences")
    kept = [docs[c] for c in docs.columns if c not in added]
    scanned = docs.select(*kept, sentences.alias("license_sentences"))
    scanned = scanned.withColumn("licenses", F.when(F.size("license_sentences") > 0, matched))
    return (scanned.withColumn("unmatched_sentences", F.coalesce(
                F.regexp_extract_all("licenses.rest", F.lit("<([^>]+)>"), F.lit(1)), names))
            .withColumn("licenses", F.coalesce("licenses.names", names)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in each of all documents."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
