"""Licence scan: word windows compared with licence templates by the Dice coefficient of word bigrams.

Templates are paragraphs of licence texts and the usual one-line notices. A notice may stand on lines
of its own or share them with other text, so windows begin and end at bigrams of a template wherever
these occur in a paragraph. Few paragraphs hold enough of a template's bigrams to be looked at. All
work is one projection of Spark expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, functions as F

from murmur.llm.expressions import bind

# Families whose notices differ in a word or two: each member has its own, so that none passes for another.
GNU = (("GPL", "GNU General Public License", "2.0"), ("GPL", "GNU General Public License", "3.0"),
       ("AGPL", "GNU Affero General Public License", "3.0"), ("LGPL", "GNU Lesser General Public License", "2.1"),
       ("LGPL", "GNU Lesser General Public License", "3.0"))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))
CC_VERSIONS = (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"))

# Licence name and template text; one entry per paragraph or notice.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License. You may obtain a copy of the License at"),
    *((f"{name}-{version}", notice.format(full, version, version.removesuffix(".0"))) for name, full, version in GNU for notice in (
        "This work is licensed under the {0}, version {2}.",
        "Released under the {0} v{1}.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {0} as published "
        "by the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")),
    *((f"CC-{code}-{version}", notice) for code, terms in CREATIVE_COMMONS for version, kind in CC_VERSIONS for notice in (
        f"Licensed under CC {code} {version}.",
        f"This work is licensed under a Creative Commons {terms} {version} {kind} License.")),
    ("All-Rights-Reserved", "All rights reserved."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
                "MPL was not distributed with this file, You can obtain one at"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


# A word as lower-casing leaves it (the Kelvin sign becomes k, a dotted capital I ends a word), and what follows.
PIECE = "(?:[a-zA-Z0-9\\x{212A}]*\\x{130}|[a-zA-Z0-9\\x{212A}]+)[^a-zA-Z0-9\\x{212A}\\x{130}]*"


def _bigrams(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _gram(pair: str) -> Column:
    return F.xxhash64(*[F.lit(w) for w in pair.split()])


def scan(docs: DataFrame, templates=TEMPLATES, least: float = 0.8, text: str = "text",
         out: str = "licenses") -> DataFrame:
    """`docs` with `out`: an array of (license, dice, passage), best match first.

    Passages are word windows inside a paragraph that reach `least` with a template. Where windows
    overlap, the one of the highest coefficient counts, then the longest, then the first by place and
    name. Text is normalised to lower-case letters and digits. Null and empty texts match nothing;
    equal passages of a document are reported once. Other columns stay as they are.
    """
    bags = [(name, _bigrams(body)) for name, body in templates]
    # 2 * common / (a + b) >= least needs this part of a template's bigrams, and bounds a window's size.
    ratio = least / (2 - least)
    fewest = [math.ceil(ratio * len(set(bag)) - 1e-9) for _, bag in bags]
    # A match lacks fewer of a template's bigrams than are listed here; long ones are rare in other text.
    telling = {g for (_, bag), n in zip(bags, fewest) for g in sorted(set(bag), key=lambda g: (-len(g), g))[:len(set(bag)) - n + 1]}
    telling = F.array(*[_gram(g) for g in sorted(telling)])
    known = F.array(*[_gram(g) for g in sorted({g for _, bag in bags for g in bag})])
    table = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(n).alias("fewest"), F.lit(len(bag)).alias("length"),
                               F.lit(math.ceil(len(bag) / ratio)).alias("most"),
                               F.array(*[_gram(g) for g in sorted(set(bag))]).alias("grams")) for (name, bag), n in zip(bags, fewest)])

    def windows(every: Column, t: Column) -> Column:
        """For each place of a template's bigram, the best window from there on."""
        places = F.filter(F.transform(every, lambda g, i: F.when(F.array_contains(t["grams"], g), i)), lambda i: i.isNotNull())

        def best(at: Column, i: Column, k: Column) -> Column:
            ends = F.transform(F.slice(at, k + 1, t["most"]), lambda j, n: F.struct(
                (-2.0 * (n + 1) / (j - i + 1 + t["length"])).alias("order"), j.alias("end")))
            return bind(F.array_min(ends)["end"], lambda end: bind(
                F.array_distinct(F.slice(every, i + 1, end - i + 1)), lambda own: F.struct(
                    (-2.0 * F.size(F.array_intersect(own, t["grams"])) / (F.size(own) + F.size(t["grams"]))).alias("order"),
                    (i - end).alias("size"), i.alias("start"), end.alias("end"), t["license"].alias("license"))))

        return bind(places, lambda at: F.filter(F.transform(at, lambda i, k: best(at, i, k)), lambda w: w["order"] <= -least))

    def apart(found: Column) -> Column:
        """The best windows that do not overlap."""
        return F.aggregate(found, F.slice(found, 1, 0), lambda kept, w: F.when(
            F.exists(kept, lambda k: (k["start"] <= w["end"]) & (w["start"] <= k["end"])), kept).otherwise(F.concat(kept, F.array(w))))

    def match(paragraph: Column) -> Column:
        words = F.filter(F.split(F.lower(paragraph), "[^a-z0-9]+"), lambda w: w != "")
        every = bind(words, lambda w: F.slice(F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1))),
                                              1, F.greatest(F.size(w) - 1, F.lit(0))))

        def search(g: Column) -> Column:
            likely = bind(F.array_intersect(g, known), lambda common: F.filter(
                table, lambda t: F.size(F.array_intersect(common, t["grams"])) >= t["fewest"]))
            found = bind(F.array_sort(F.flatten(F.transform(likely, lambda t: windows(g, t)))), apart)
            return bind(found, lambda f: F.when(F.size(f) > 0, bind(
                F.regexp_extract_all(paragraph, F.lit(PIECE), F.lit(0)), lambda pieces: F.transform(f, lambda w: F.struct(
                    w["license"].alias("license"), (-w["order"]).alias("dice"),
                    F.rtrim(F.array_join(F.slice(pieces, w["start"] + 1, w["end"] - w["start"] + 2), ""), F.lit(" \t\r\n")).alias("passage"))))))

        return bind(every, lambda g: F.when(F.arrays_overlap(g, telling), search(g)))

    paragraphs = F.array_distinct(F.split(F.coalesce(F.col(text), F.lit("")), "\n[\\x20\\x09\\x0D]*\n"))
    found = F.array_distinct(F.flatten(F.array_compact(F.transform(paragraphs, match))))
    return docs.withColumn(out, F.reverse(F.array_sort(found, lambda a, b: F.when(
        a["dice"] != b["dice"], F.signum(a["dice"] - b["dice"]).cast("int")).when(
        a["license"] != b["license"], F.when(a["license"] < b["license"], 1).otherwise(-1)).when(
        a["passage"] < b["passage"], 1).when(a["passage"] > b["passage"], -1).otherwise(0))))
