"""Licence notices in documents.

Documents and notices are compared by shingles of five words. A document is read
in overlapping windows, each twice as long as the notices of its size class, so
that every notice lies whole in some window. MinHash values of a window retrieve
the notices that share one. There are as many single-value bands as it takes for
a matching notice to be retrieved with near certainty. A match is then decided
exactly, by the share of the notice's shingles that stand in the window.

A document without the words that a match needs, and a window with fewer
shingles of notices than the shortest match has, can hold none and is passed over.

Known are the common notices, the usual sentences that name a licence and its
version, and the full texts in ``license_texts``.
"""

from __future__ import annotations

import re
from math import ceil, log
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.storage import prepare, stored
from strata.sources.files import read_table

SHINGLE = 5
#: Notices by which works commonly state their licence.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-3.0": "Licensed under the GNU General Public License, version 3.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice",
    "MIT": "Released under the MIT License.",
    "MIT (grant)": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: Names by which sentences refer to a licence; ``{v}`` stands for the usual ways to write a version.
NAMES = {
    "0BSD": ["Zero-Clause BSD", "BSD Zero Clause License"],
    "AGPL-3.0": ["GNU Affero General Public License{v3}", "Affero General Public License{v3}", "GNU AGPL{v3}", "AGPL{v3}", "GNU AGPLv3"],
    "Apache-2.0": ["Apache License{v2.0}", "Apache Software License{v2.0}", "Apache 2.0 license", "Apache-2.0 license", "Apache 2 license"],
    "Artistic-2.0": ["Artistic License{v2.0}"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License", "two-clause BSD license"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License", "three-clause BSD license"],
    "BSL-1.0": ["Boost Software License{v1.0}"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
    "EPL-1.0": ["Eclipse Public License{v1.0}", "EPL{v1.0}"],
    "EPL-2.0": ["Eclipse Public License{v2.0}", "EPL{v2.0}"],
    "GFDL-1.2": ["GNU Free Documentation License{v1.2}"],
    "GFDL-1.3": ["GNU Free Documentation License{v1.3}"],
    "GPL-2.0": ["GNU General Public License{v2}", "GNU GPL{v2}", "GPL{v2}", "GNU GPLv2"],
    "GPL-3.0": ["GNU General Public License{v3}", "GNU GPL{v3}", "GPL{v3}", "GNU GPLv3"],
    "ISC": ["ISC License", "ISC Licence"],
    "LGPL-2.1": ["GNU Lesser General Public License{v2.1}", "GNU LGPL{v2.1}", "LGPL{v2.1}", "GNU LGPLv2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License{v3}", "GNU LGPL{v3}", "LGPL{v3}", "GNU LGPLv3"],
    "MIT": ["MIT License", "MIT Licence", "MIT/X11 License", "Expat License"],
    "MPL-1.1": ["Mozilla Public License{v1.1}", "MPL{v1.1}"],
    "MPL-2.0": ["Mozilla Public License{v2.0}", "MPL{v2.0}"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License", "zlib/libpng License"],
}
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _part, _title in CREATIVE_COMMONS.items():
    for _version in ("2.0", "2.5", "3.0", "4.0"):
        NAMES[f"CC-{_part}-{_version}"] = [f"CC {_part} {_version}", f"Creative Commons {_title} {_version}", f"Creative Commons {_title} License {_version}"]
VERSIONS = [", version {}", " v{}", " {}"]
GRANTS = ["under", "under the", "under a", "under an", "under the terms of the", "SPDX-License-Identifier:"]
#: What stands before a grant whose name is too short to be looked for alone.
VERBS = ["licensed", "released", "distributed", "available", "published", "provided", "redistributed", "covered"]
GNU_HEADER = "terms of the GNU {} as published by the Free Software Foundation, {}version {} of the License"
GNU = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.0": ("Library General Public License", "2"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
#: Full texts that share most of their words: of each group a document holds the one it matches best.
ALIKE = [("GPL-3.0", "AGPL-3.0"), ("GPL-1.0", "GPL-2.0"), ("LGPL-2.0", "LGPL-2.1"), ("GFDL-1.2", "GFDL-1.3"), ("BSD-2-Clause", "BSD-3-Clause"), ("ISC", "0BSD"), ("EPL-1.0", "EPL-2.0")]
AFFERO_OPENING = (
    "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, "
    "specifically designed to ensure cooperation with the community in the case of network server software."
)
CREATIVE_COMMONS_OPENING = "be bound by the terms and conditions of this Creative Commons {} 4.0 International Public License"
#: Words too common to tell a document with a notice, and words that seldom stand elsewhere.
COMMON = re.compile(r"\d*|.{1,2}|the|use|must|have|all|and|any|for|that|this|with|under|terms|version|work|program|software|public|general|source|code|you|your|not|are|may|other|such")
LEGAL = re.compile(r"licen[cs]|copyright|warrant|patent|redistribut|sublicen|gnu$|gpl|spdx|unlicense|cc$|commons$")


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def naming_sentences() -> list[tuple[str, str]]:
    """(license, text) of the usual sentences that name a licence and its version."""
    found = {}
    for license_id, names in NAMES.items():
        wordings = [license_id]
        for name in names:
            stem, _, version = name.partition("{v")
            wordings += [stem + v.format(version.rstrip("}")) for v in VERSIONS] if version else [name]
        for grant in GRANTS:
            for name in wordings[:1] if grant.startswith("SPDX") else wordings:
                text = f"{grant} {name}"
                for whole in [text] if len(_plain_words(text)) >= SHINGLE else [f"{verb} {text}" for verb in VERBS]:
                    found[" ".join(_plain_words(whole))] = license_id
    for license_id, (name, version) in GNU.items():
        for choice in ("", "either "):
            found[" ".join(_plain_words(GNU_HEADER.format(name, choice, version)))] = license_id
    return [(license_id, text) for text, license_id in found.items() if len(text.split()) >= SHINGLE]


def known_notices(spark: SparkSession) -> DataFrame:
    """The notices of common licences (license, text, containment, rivals), see :func:`find_notices`.

    Sentences of fewer than twenty words name the version once, so all their
    shingles must be there.
    """
    rows = [(name, text, 1.0 if len(_plain_words(text)) < 20 else None, None) for name, text in NOTICES.items()]
    rows += [(name, text, 1.0, None) for name, text in naming_sentences()]
    group = {name: names[0] for names in ALIKE for name in names}
    texts = {path.stem: path.read_text(encoding="utf-8") for path in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    rows += [(name, text, None, group.get(name)) for name, text in texts.items() if name != "CC-BY-SA-4.0"]
    rows.append(("CC-BY-SA-4.0", texts["CC-BY-SA-4.0"], None, "CC-4.0"))
    rows.append(("AGPL-3.0", AFFERO_OPENING, None, group["AGPL-3.0"]))
    rows += [(f"CC-{part}-4.0", CREATIVE_COMMONS_OPENING.format(title), 1.0, "CC-4.0") for part, title in CREATIVE_COMMONS.items()]
    return spark.createDataFrame(rows, "license string, text string, containment double, rivals string")


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), lambda w: w != "")


def _shingles(text: Column) -> Column:
    """Hashes of all runs of five words of a text; none for fewer words."""

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - (SHINGLE - 1), F.lit(1)))
        return F.when(F.size(words) >= SHINGLE, F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, SHINGLE)))).otherwise(
            F.array().cast("array<bigint>")
        )

    return _let(_words(text), hashes)


def _minhashes(shingles: Column, bands: int) -> Column:
    each = F.sequence(F.lit(1), F.lit(bands))
    return F.transform(each, lambda k: F.array_min(F.transform(shingles, lambda h: F.xxhash64(k, h))))


def bands_needed(containment: float, miss: float = 1e-5) -> int:
    """Bands of one MinHash value that retrieve a matching notice but for a chance of ``miss``.

    A window has twice the shingles of its class, the shortest notice of a class
    half of them, so the window and a matching notice are at least this alike.
    """
    alike = containment * 0.5 / (2 + (1 - containment) * 0.5)
    return ceil(log(miss) / log(1 - alike))


def telling_words(notices: list[tuple[list[str], float]]) -> list[str]:
    """Words of which every text that matches one of the notices (words, containment) has at least one."""
    chosen: set[str] = set()
    for words, containment in notices:
        holders: dict[str, set[tuple[str, ...]]] = {}
        shingles = {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}
        for shingle in shingles:
            for word in shingle:
                holders.setdefault(word, set()).add(shingle)
        # A match may lack this many shingles; one more than that cannot all be missing.
        spare, covered = (1 - containment) * len(shingles) + 1e-9, set()
        for word in sorted(holders, key=lambda w: (COMMON.fullmatch(w) is not None, LEGAL.match(w) is None, w not in chosen, -len(holders[w]), w)):
            if len(covered) > spare:
                break
            covered |= holders[word]
            chosen.add(word)
    return sorted(chosen)


def find_notices(docs: DataFrame, notices: DataFrame, containment: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and licence whose notice it holds: the id, ``license`` and ``containment``.

    ``notices`` has the columns license and text. ``containment`` is the share of
    the notice's five-word shingles in the best window; a column of that name
    asks for another share of single notices. Of notices with the same value in
    a column ``rivals`` a document holds those it matches best. NULL and empty
    texts hold none; notices of fewer than five words are not looked for; rows
    that repeat under one id give one row.
    """
    least = F.coalesce("containment", F.lit(containment)) if "containment" in notices.columns else F.lit(containment)
    rivals = F.col("rivals") if "rivals" in notices.columns else F.lit(None).cast("string")
    bands = bands_needed(containment)
    known = notices.select(
        "license", least.alias("least"), rivals.alias("rivals"), _words(F.col("text")).alias("words"), F.array_distinct(_shingles(F.col("text"))).alias("notice")
    ).where(F.size("words") >= SHINGLE)
    width = F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int")
    known = stored(known.withColumn("width", width).withColumn("number", F.xxhash64("license", "notice")), "notices")
    # As small as the list of notices.
    needed = telling_words([(r.words, r.least) for r in known.select("words", "least").collect()])
    wanted = known.select("number", "width", F.posexplode(_minhashes(F.col("notice"), bands)).alias("band", "value"))
    fewest = F.ceil(F.col("least") * F.size("notice") - 1e-9)
    marks = known.select("width", fewest.alias("fewest"), F.explode("notice").alias("h"))
    marks = marks.withColumn("fewest", F.min("fewest").over(Window.partitionBy("width"))).distinct()

    likely = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.lower("text").rlike("(?<![\\p{L}\\p{N}])(?:" + "|".join(needed) + ")(?![\\p{L}\\p{N}])" if needed else "^$")
    )
    numbered = likely.withColumn("row", F.monotonically_increasing_id())  # before the explosion: one number for each text
    shingled = numbered.select("id", "row", F.posexplode(_shingles(F.col("text"))).alias("at", "h"))
    hits = shingled.join(F.broadcast(marks), "h")
    # Window k covers the shingles from k * width on, twice as many as the width; a hit lies in two windows.
    last = F.floor(F.col("at") / F.col("width"))
    placed = hits.select("id", "row", "width", "fewest", "h", F.explode(F.array(last, last - 1)).alias("k")).where("k >= 0")
    windows = placed.groupBy("id", "row", "width", "k").agg(F.collect_set("h").alias("window"), F.first("fewest").alias("fewest"))
    windows = stored(windows.where(F.size("window") >= F.col("fewest")).drop("fewest"), "notice-windows")
    banded = windows.select("row", "width", "k", F.posexplode(_minhashes(F.col("window"), bands)).alias("band", "value"))
    alike = banded.join(F.broadcast(wanted), ["width", "band", "value"]).select("row", "width", "k", "number").distinct()
    share = F.size(F.array_intersect("notice", "window")) / F.size("notice")
    compared = windows.join(alike, ["row", "width", "k"]).join(F.broadcast(known.drop("width", "words")), "number")
    found = compared.withColumn("share", share).where(F.col("share") >= F.col("least"))
    # A licence without rivals is compared with itself alone.
    found = found.groupBy("id", "license", F.coalesce("rivals", "license").alias("group"), F.isnull("rivals").alias("alone")).agg(F.max("share").alias("share"))
    best = found.withColumn("best", F.max("share").over(Window.partitionBy("id", "group", "alone"))).where("share = best")
    return best.groupBy("id", "license").agg(F.max("share").alias("containment")).withColumnRenamed("id", id_col)


def find_notices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices that stand in each document."""
    prepare(spark)
    return find_notices(read_table(spark, tables_dir, "documents"), known_notices(spark))
