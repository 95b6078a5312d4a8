"""Finding licence notices by their likeness to licence templates.

Lines and paragraphs of a text are normalised to lower-case words and compared
to every template by the Dice coefficient of their distinct word pairs.  Two sets
can only be alike if their sizes are, so the number of pairs rules out most
templates before anything is compared.  Notices that share their line or paragraph
with other text are found by comparing runs of words anywhere in the text, where
pairs of a template lie close together.  All of this happens inside the row that
holds the text; nothing is shuffled.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictree.llm.columns import let, without

# Notices as authors put them into texts and source files, by SPDX name.
TEMPLATES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR '
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
}


def _template_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def _template_pairs(text: str) -> list[str]:
    words = _template_words(text)
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


# Words that say little about a text.
COMMON = frozenset("a and any as by can for in is it may not of or the this to under with work you".split())


def _anchors(pairs: list[str], factor: float) -> set[str]:
    """Words of a template of which every passage alike to it has at least one.

    Such a passage shares at least ``len(pairs) / factor`` pairs, so it can't do without
    all pairs of a set that is larger than the rest.
    """
    chosen: set[str] = set()
    words = {w for p in pairs for w in p.split()}
    for word in sorted(words, key=lambda w: (w in COMMON or w.isdigit(), -len(w), w)):
        if sum(not chosen.isdisjoint(p.split()) for p in pairs) > len(pairs) * (1 - 1 / factor):
            break
        chosen.add(word)
    return chosen


def _passages(text: Column) -> Column:
    """The lines of a text, and its paragraphs of more than one line."""
    paragraphs = F.filter(F.split(text, r"\n\s*\n"), lambda p: F.contains(p, F.lit("\n")))
    return F.concat(F.split(text, "\n"), paragraphs)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"[^\p{L}\p{N}]+"), "")


def _pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order."""
    pair = F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1)))
    return F.slice(pair, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def _dice(template: Column, pairs: Column) -> Column:
    """The likeness of two sets of pairs."""
    return F.size(F.array_intersect(template, pairs)) * 2.0 / (F.size(template) + F.size(pairs))


def _runs(pairs: Column, places: Column, template: list[str], length: int, factor: float) -> Column:
    """The likeness to a template of each run of words that could be alike to it.

    A run begins and ends with a pair of the template and has at most its ``length`` in
    words.  ``places`` says where ``pairs`` has pairs of any template.
    """
    # An alike run has at least this many of the template's pairs.
    least = math.ceil(len(template) / factor - 1e-9)

    def compared(at: Column) -> Column:
        def run(first: Column, n: Column) -> Column:
            end = first + (length - 2)
            last = F.array_max(F.filter(F.slice(at, n + 1, length - 1), lambda x: x <= end))
            held = F.array_distinct(F.slice(pairs, first + 1, last - first + 1))
            return F.when(F.get(at, n + (least - 1)) <= end, let(held, lambda h: _dice(F.array(*map(F.lit, template)), h)))

        return F.array_compact(F.transform(at, run))

    return let(F.filter(places, lambda i: F.get(pairs, i).isin(template)), compared)


def find_licenses(
    docs: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES, threshold: float = 0.8
) -> DataFrame:
    """Add ``licenses``, ``license`` and ``license_dice`` to every document.

    ``licenses`` lists each licence that a line, a paragraph or a run of words within the
    text resembles with a Dice coefficient of at least ``threshold``, as (license, dice),
    best first and ties by name; the other two columns are its first entry, or null.  A
    run is no longer than the template it is compared to, and begins and ends with one
    of its word pairs.  Null, empty and unlicensed texts have an empty list.  ``docs`` needs a column text; input columns
    with the new names are replaced, all others are kept.
    """
    docs = without(docs, "licenses", "license", "license_dice")
    known = [(name, _template_pairs(t)) for name, texts in templates.items() for t in texts]
    # Alike sets differ in size by at most this factor.
    factor = (2 - threshold) / threshold
    least = min(len(p) for _, p in known) / factor
    most = max(len(p) for _, p in known) * factor
    known_pairs = sorted({p for _, pairs in known for p in pairs})
    options = F.array(
        *[F.struct(F.lit(n).alias("license"), F.array(*map(F.lit, p)).alias("pairs")) for n, p in known]
    )

    def compared(pairs: Column) -> Column:
        near = F.filter(
            options, lambda o: F.size(o["pairs"]).between(F.size(pairs) / factor, F.size(pairs) * factor)
        )
        scored = F.transform(
            near,
            lambda o: F.struct(_dice(o["pairs"], pairs).alias("dice"), o["license"].alias("license")),
        )
        return F.filter(scored, lambda s: s["dice"] >= threshold)

    anchors = sorted({w for _, p in known for w in _anchors(p, factor)})
    text = F.lower(F.col("text"))
    telling = F.regexp_like(text, F.lit(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(anchors)})(?![\p{{L}}\p{{N}}])"))
    words = F.transform(
        F.when(telling, _passages(text)).otherwise(F.array().cast("array<string>")),
        _words,
    )
    # A passage needs enough words for the smallest template, and a pair of some template.
    pairs = F.transform(F.filter(words, lambda w: F.size(w) > least), lambda w: F.array_distinct(_pairs(w)))
    pairs = F.filter(
        pairs, lambda p: F.size(p).between(least, most) & F.exists(p, lambda x: x.isin(known_pairs))
    )
    hits = F.flatten(F.transform(pairs, compared))

    def named(license: str) -> Callable[[Column], Column]:
        return lambda dice: F.struct(dice.alias("dice"), F.lit(license).alias("license"))

    def within(pairs: Column, places: Column) -> Column:
        found = [
            F.transform(_runs(pairs, places, _template_pairs(t), len(_template_words(t)), factor), named(name))
            for name, texts in templates.items()
            for t in texts
        ]
        return F.filter(F.concat(*found), lambda s: s["dice"] >= threshold)

    def anywhere(pairs: Column) -> Column:
        places = F.array_compact(F.transform(pairs, lambda p, i: F.when(p.isin(known_pairs), i)))
        return let(places, lambda at: within(pairs, at))

    whole = let(_words(F.when(telling, text).otherwise("")), _pairs)
    hits = F.concat(hits, let(whole, anywhere))

    def best(found: Column) -> Column:
        names = F.array_distinct(F.transform(found, lambda h: h["license"]))
        top = F.transform(
            names,
            lambda n: F.struct(
                (-F.array_max(F.filter(found, lambda h: h["license"] == n))["dice"]).alias("order"),
                n.alias("license"),
            ),
        )
        return F.transform(
            F.sort_array(top), lambda t: F.struct(t["license"].alias("license"), (-t["order"]).alias("dice"))
        )

    found = docs.withColumn("licenses", let(hits, best))
    first = F.get("licenses", F.lit(0))
    return found.withColumns({"license": first["license"], "license_dice": first["dice"]})


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document of a folder names."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_licenses(docs).drop("text")
