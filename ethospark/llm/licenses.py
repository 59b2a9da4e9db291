"""Finding licence notices by an exact set-similarity join with notice templates.

A text is cut into overlapping blocks of words.  A block matches a template if
it holds at least a given share of the template's distinct words.  Words are
put in one global order, rarest in the corpus first, so that a match must share
a word of the template's short prefix; the blocks without such a word, nearly
all, are never compared.  Length and position bounds drop most of the rest
before sets are intersected.  Short phrases that must stand word by word are
templates with a share of one, followed by a check of the word order.

The templates are a fixed list, so they travel as literals and no text is
shuffled.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ethospark.llm.line_quality import let

#: Phrases whose every place is reported, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: Openings of common notices, with their labels.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this work is licensed under the gnu general public license version 3": "gpl-3",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
    "public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "this is free and unencumbered software released into the public domain": "unlicense",
}

#: ASCII characters that separate words once A-Z are in lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_words(text: Column) -> Column:
    """The words of a text in lower case; a null text has none.

    The Kelvin sign is the only other character whose lower case is an ASCII
    letter, so it is replaced before.
    """
    lower = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("K"), F.lit("ĸ")))
    return F.array_remove(F.split(lower, SEPARATORS), "")


def word_order(words: DataFrame, column: str, vocabulary: list[str]) -> list[str]:
    """The vocabulary by the number of rows that hold each word, rarest first; ties by spelling."""
    found = words.select(F.explode(F.array_intersect(column, F.lit(vocabulary))).alias("w")).groupBy("w").count()
    count = {r["w"]: r["count"] for r in found.collect()}
    return sorted(vocabulary, key=lambda w: (count.get(w, 0), w))


def part(words: Column, start: Column, count: int) -> Column:
    """Up to ``count`` words from the 0-based ``start`` on; unlike slice() it leaves the rest of the array alone."""
    return F.array_compact(F.transform(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: F.get(words, start + k)))


def _strings(words: list[str]) -> Column:
    return F.lit(words) if words else F.array().cast("array<string>")


def positions_left(word: Column, template: list[str], own: Column) -> Column:
    """The most words that can be shared if ``word`` is the first shared one in the order."""
    return let(word, lambda x: 1 + F.least(
        len(template) - F.array_position(_strings(template), x), F.size(own) - F.array_position(own, x)))


def find_licenses(
    docs: DataFrame,
    text: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    share: float = 0.9,
    step: int = 32,
) -> DataFrame:
    """``docs`` with the licence notices found in each text.

    Added columns: ``n_words``; ``places``, an array of (``start``, ``label``)
    for every place of a phrase, in order; ``matches``, an array of (``block``,
    ``label``, ``containment``) for every block that holds at least ``share``
    of a notice's words.  Block ``b`` holds the words from ``b * step`` on, twice
    ``step`` of them or, for longer notices, as many more steps as it takes for
    the notice to lie whole in a block wherever it stands.  Existing columns of these names are replaced.  A null or empty text
    has no words and empty arrays.  Other columns and repeated rows pass
    through.
    """
    split = {t: t.split() for t in [*phrases, *notices]}
    words = docs.withColumn("_words", ascii_words(F.col(text)))
    order = word_order(words, "_words", sorted({w for x in split.values() for w in x}))
    rank = {w: i for i, w in enumerate(order)}

    by_steps: dict[int, list[tuple]] = {2: []}
    rare = set()
    for notice, label in notices.items():
        own = sorted(set(split[notice]), key=rank.__getitem__)
        need = math.ceil(share * len(own) - 1e-9)
        prefix = own[: len(own) - need + 1]
        rare.update(prefix)
        steps = max(2, 1 + math.ceil((len(split[notice]) - 1) / step))
        by_steps.setdefault(steps, []).append((label, own, need, prefix))
    anchors = {p: min(split[p], key=rank.__getitem__) for p in phrases}
    rare.update(anchors.values())

    def phrase_places(w: Column, at: Column) -> Column:
        """Places of each phrase: from its rarest word, checked word by word."""

        def places(phrase: str) -> Column:
            own, anchor, label = split[phrase], anchors[phrase], phrases[phrase]
            starts = F.transform(F.filter(at, lambda i: F.get(w, i) == anchor), lambda i: i - own.index(anchor))
            whole = F.filter(
                starts, lambda i: (i >= 0) & (part(w, i, len(own)) == F.lit(own))
            )
            return F.transform(whole, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

        return F.sort_array(F.concat(*map(places, phrases)))

    def block_matches(w: Column, at: Column, steps: int, templates: list[tuple]) -> Column:
        """Blocks of so many steps around rare words against the notices that need them."""
        blocks = F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(
            *[F.greatest(F.floor(i / step).cast("int") - k, F.lit(0)) for k in range(steps)]))))

        def compare(block: Column) -> Column:
            def against(own: Column) -> Column:
                """``own``: the block's template words, rarest first."""
                found = []
                for label, template, need, prefix in templates:
                    lead = F.array_intersect(_strings(prefix), F.slice(own, 1, F.greatest(F.size(own) - need + 1, F.lit(0))))
                    shared = F.size(F.array_intersect(_strings(template), own))
                    room = positions_left(lead[0], template, own)
                    found.append(F.when(
                        (F.size(own) >= need) & (F.size(lead) > 0) & (room >= need) & (shared >= need),
                        F.struct(block.cast("long").alias("block"), F.lit(label).alias("label"),
                                 (shared / float(len(template))).alias("containment")),
                    ))
                return F.array_compact(F.array(*found))

            return let(F.array_intersect(F.lit(order), part(w, block * step, steps * step)), against)

        return F.flatten(F.transform(blocks, compare))

    near = words.withColumn("_at", F.when(
        F.arrays_overlap("_words", _strings(sorted(rare))),
        F.filter(F.transform("_words", lambda x, i: F.when(x.isin(sorted(rare)), i)), lambda i: i.isNotNull()),
    ))
    w, at = F.col("_words"), F.col("_at")
    none = F.array().cast
    return near.withColumns({
        "n_words": F.size(w).cast("long"),
        "places": F.when(at.isNotNull(), phrase_places(w, at)).otherwise(none("array<struct<start:bigint,label:string>>")),
        "matches": F.when(at.isNotNull(), F.array_sort(F.concat(*[
            block_matches(w, at, steps, own) for steps, own in by_steps.items() if own or len(by_steps) == 1]))).otherwise(
            none("array<struct<block:bigint,label:string,containment:double>>")),
    }).drop("_words", "_at")


def notice_words(text: str) -> list[str]:
    """A new notice's words as the search compares them, for building templates."""
    return [w for w in re.split(SEPARATORS, re.sub("[A-Z]", lambda m: m[0].lower(), text)) if w]
