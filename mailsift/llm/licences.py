"""Licence scan: passages that read like a known licence notice.

Every stretch of a text, over line ends and within longer lines, is compared
with licence templates by the Dice coefficient of their sets of word pairs. The
best stretch begins with a pair of the template, so only those are starts. A
similar stretch holds most of a template's pairs, so texts that lack them fall
out before any stretch is compared. Of the licences that one stretch resembles,
only the closest counts.
"""

from __future__ import annotations

import re
from collections import Counter

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from mailsift.functions.columns import fence

#: Licence (SPDX identifier) and the wording of a notice; a licence may have several.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

#: GNU licences: what stands before "General Public License", and the version.
GNU = {"GPL-1.0": ("", "1"), "GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}

#: Creative Commons licences by their short and long names, each in these versions.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
CREATIVE_COMMONS_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}

TEMPLATES += [(f"Apache-{v}", text.replace("2.0", v)) for v in ("1.0", "1.1") for name, text in TEMPLATES if name == "Apache-2.0"]
TEMPLATES += [
    (name, text)
    for name, (kind, v) in GNU.items()
    for text in (
        f"This work is licensed under the GNU {kind}General Public License, version {v}.",
        f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {v} of the License, or (at your option) any later version.",
    )
]
TEMPLATES += [
    (f"CC-{code}-{v}", text)
    for code, terms in CREATIVE_COMMONS.items()
    for v, scope in CREATIVE_COMMONS_VERSIONS.items()
    for text in (f"Licensed under CC {code} {v}.", f"This work is licensed under a Creative Commons {terms} {v} {scope} License.")
]

#: Conditions and disclaimers that full licence texts share.
_MIT_REST = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
_ISC_REST = "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
_BSD_TWO = "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
_BSD_THIRD = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
_BSD_REST = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."

# Full texts. Those of the Apache, GNU and Mozilla licences quote their notice, which is found in them.
_NOTICE = {name: text for name, text in TEMPLATES if name in ("MIT", "ISC", "BSD-2-Clause")}
TEMPLATES += [
    ("MIT", f"{_NOTICE['MIT']} {_MIT_REST}"),
    ("ISC", f"{_NOTICE['ISC']} {_ISC_REST}"),
    ("BSD-2-Clause", f"{_NOTICE['BSD-2-Clause']} {_BSD_TWO} {_BSD_REST}"),
    ("BSD-3-Clause", f"{_NOTICE['BSD-2-Clause']} {_BSD_TWO} {_BSD_THIRD} {_BSD_REST}"),
]

#: Words that most texts hold, licensed or not.
COMMON = frozenset("a all and any are as by for from in is it of on or that the this to under use with without you".split())


def _pairs(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def _marks(pairs: set[str], share: float) -> set[str]:
    """Words of which a text with ``share`` of the pairs has at least one, rare ones first."""
    left, marks = set(pairs), set()
    while left and len(left) >= share * len(pairs) - 1e-9:
        held = Counter(w for p in left for w in set(p.split()))
        word = max(held, key=lambda w: (w not in COMMON, held[w], len(w), w))
        marks.add(word)
        left = {p for p in left if word not in p.split()}
    return marks


def _closest(found: Column) -> Column:
    """Of stretches that overlap, in the order of their places, the one with most pairs in common and fewest besides."""
    shape = "struct<at:int,end:int,gain:double,name:string,dice:double>"
    none = F.struct(F.array().cast(f"array<{shape}>").alias("kept"), F.lit(None).cast(shape).alias("held"))
    with_held = lambda s: F.when(s["held"].isNull(), s["kept"]).otherwise(F.concat(s["kept"], F.array(s["held"])))

    def add(s: Column, x: Column) -> Column:
        apart = F.coalesce(x["at"] >= s["held"]["end"], F.lit(True))
        return F.struct(F.when(apart, with_held(s)).otherwise(s["kept"]).alias("kept"), F.when(apart | (x["gain"] >= s["held"]["gain"]), x).otherwise(s["held"]).alias("held"))

    return F.aggregate(F.array_sort(found), none, add, with_held)


def licences(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Add ``licence`` (the most similar one), ``similarity`` and ``licences`` (all found, sorted).

    A template counts from a Dice coefficient of ``least``, unless another
    licence fits the same stretch better. Ties go to the licence whose name
    comes last. Texts without a notice, null and empty texts have null, null
    and an empty list. Texts of any length are read whole; repeated notices
    count once. Columns of these three names are replaced, all others stay.
    """
    known = [(name, pairs) for name, text in templates if (pairs := _pairs(text))]
    # A Dice coefficient of t needs this share of the template's pairs, and at most 1 / share times as many in the stretch.
    share = least / (2 - least)
    table = F.array(*(F.struct(F.lit(n).alias("name"), F.lit(int(len(p) / share) + 1).alias("span"), F.split(F.lit("|".join(sorted(set(p)))), "[|]").alias("pairs")) for n, p in known))
    every = F.split(F.lit("|".join(sorted({x for _, p in known for x in p}))), "[|]")
    marks = "|".join(sorted({m for _, p in known for m in _marks(set(p), share)}))

    def stretches(t: Column) -> Column:
        """The stretches that are alike enough, one at most from each pair of the template on.

        A stretch is taken to be as long as the template. With ``n`` pairs in
        each and a coefficient of ``d``, the pairs in common less those that
        either has alone are ``n * (3 * d - 2)``.
        """

        def longer(s: Column, x: Column, start: Column) -> Column:
            new = F.when(x["last"] < start, 1).otherwise(0)  # a pair counts once in a stretch
            size, shared = s["size"] + new, s["shared"] + new * x["known"]
            return F.struct(size.alias("size"), shared.alias("shared"), F.greatest(s["dice"], 2.0 * shared / (size + t["size"])).alias("dice"))

        none = F.struct(F.lit(0).alias("size"), F.lit(0).alias("shared"), F.lit(0.0).alias("dice"))
        starts = F.filter(t["steps"], lambda x: x["known"] == 1)
        best = lambda a: F.aggregate(F.slice(t["steps"], a["at"] + 1, t["span"]), none, lambda s, x: longer(s, x, a["at"]), lambda s: s["dice"])
        alike = F.filter(F.transform(starts, lambda a: F.struct(a["at"].alias("at"), best(a).alias("dice"))), lambda a: a["dice"] >= least)
        return F.transform(alike, lambda a: F.struct(a["at"].alias("at"), (a["at"] + t["size"]).alias("end"), (t["size"] * (3 * a["dice"] - 2)).alias("gain"), t["name"].alias("name"), a["dice"].alias("dice")))

    text = F.lower("document.text")
    before = lambda k: F.get(F.col("ordered"), k - 1)
    last = lambda x, k: F.when(before(k)["pair"] == x["pair"], before(k)["at"]).otherwise(-1)
    steps = lambda t: F.transform("placed", lambda x: F.struct(x["at"].alias("at"), x["last"].alias("last"), F.array_contains(t["pairs"], x["pair"]).cast("int").alias("known")))
    found = (
        docs.select(F.struct("*").alias("document"))
        .withColumn("words", F.when(text.rlike(rf"(?<![a-z0-9])(?:{marks})(?![a-z0-9])"), F.filter(F.split(text, "[^a-z0-9]+"), lambda w: w != "")))
        .withColumn("pairs", F.transform(F.slice("words", 2, F.size("words")), lambda w, i: F.concat(F.get("words", i), F.lit(" "), w)))
        .withColumn("shared", F.array_intersect("pairs", every))
        .withColumn("near", F.when(F.size("shared") > 0, F.filter(table, lambda t: F.size(F.array_intersect("shared", t["pairs"])) >= share * F.size(t["pairs"]) - 1e-9)))
        .withColumn("ordered", F.when(F.size("near") > 0, F.array_sort(F.transform("pairs", lambda p, i: F.struct(p.alias("pair"), i.alias("at"))))))
        .withColumn("placed", F.array_sort(F.transform("ordered", lambda x, k: F.struct(x["at"].alias("at"), last(x, k).alias("last"), x["pair"].alias("pair")))))
        .withColumn("compared", F.when(F.size("near") > 0, F.transform("near", lambda t: F.struct(t["name"].alias("name"), t["span"].alias("span"), F.size(t["pairs"]).alias("size"), steps(t).alias("steps")))))
        .withColumn("stretches", F.flatten(F.transform("compared", stretches)))
        .withColumn("alike", F.transform(_closest(F.col("stretches")), lambda x: F.struct(x["dice"].alias("dice"), x["name"].alias("name"))))
        .select("document", F.coalesce("alike", F.array().cast("array<struct<dice:double,name:string>>")).alias("alike"))
    )
    best = F.array_max("alike")
    return fence(found).select(
        *(F.col("document")[c].alias(c) for c in docs.columns if c not in ("licence", "similarity", "licences")),
        best["name"].alias("licence"), best["dice"].alias("similarity"), F.array_sort(F.array_distinct(F.transform("alike", lambda x: x["name"]))).alias("licences"),
    )
