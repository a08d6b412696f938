"""Finding license notices in documents by MinHash bands, with Spark's own functions only.

Texts and notices are seen as runs of five words. Overlapping windows of a
few runs slide over each text; in every band one hash function picks the
window's smallest run. A window that shares a run with a notice agrees with
one of the notice's windows in some band almost surely; all others, nearly
every window of a text, end here. Notices of a single run are looked up by
that run itself, so none is missed. The runs of the windows that stay are
gathered by document, notice and place, and the notice counts if they hold
enough of its runs, those included that tell it from the notices of related
licenses.

A window's row carries eight word hashes, never the text, so long texts
cost no more per word than short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_WORDS = 5
CONTAINED = 0.8
# A window has WINDOW runs and the next one starts STEP runs later, so each run is in two windows. The first or last
# run of a notice of several is missed if neither agrees in any band: (1/4) ** BANDS * (3/4) ** BANDS or less, and for
# a notice of two runs (1/2) ** BANDS * (3/4) ** BANDS, under one in a million.
WINDOW, STEP, BANDS = 4, 2, 16

# What the two BSD licenses begin with, and what only the longer one has.
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_END = "THIS SOFTWARE IS PROVIDED BY"

# Licenses by identifier: the short ones as a whole, of the others the notice that files carry and the opening of the full text.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ "
                   "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
                 "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation"),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library "
                 "General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.0", "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1991 Free Software Foundation"),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-2.1", "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999 Copyright (C) 1991, 1999 Free Software Foundation"),
    ("LGPL-3.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
                 "General Public License as published by the Free Software Foundation; either version 3 of the License"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation"),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 International"),
)
# Of the runs that a notice doesn't share with a relative, this much must be found.
OWN_RUNS = 0.5


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits."""
    return F.split(F.lower(text), r"[^\p{L}\p{N}]+")


def _windows(texts: DataFrame, step: int) -> DataFrame:
    """The windows of ``texts`` (column ``words``, replaced) by ``band``: ``at``, the first word's place, its runs and ``low``.

    A band's ``low`` is the smallest hash of a run and the band's number. Two
    more bands hold the window's first two runs as they are; every run of a
    text is among them. The first windows begin before the text, so its first
    runs are in as many windows as all others.
    """
    before = WINDOW - step
    hashes = F.concat(F.array_repeat(F.lit(None).cast("bigint"), before), F.transform("words", lambda word: F.xxhash64(word)))
    starts = F.sequence(F.lit(0), F.greatest(F.size("hashes") - RUN_WORDS, F.lit(0)), F.lit(step))
    cut = F.transform(starts, lambda at: F.struct((at - before).alias("at"), F.slice("hashes", at + 1, WINDOW + RUN_WORDS - 1).alias("held")))
    others = [c for c in texts.columns if c != "words"]
    placed = texts.select(*others, hashes.alias("hashes")).select(*others, F.inline(cut))
    runs = []
    for k in range(WINDOW):
        parts = [F.get("held", F.lit(k + n)) for n in range(RUN_WORDS)]
        runs.append(F.when(parts[0].isNotNull() & parts[-1].isNotNull(), F.xxhash64(*parts)))
    placed = placed.select(*others, "at", *[run.alias(f"run{k}") for k, run in enumerate(runs)])
    # A window over an end of a text is filled up with its first run.
    placed = placed.withColumn("fill", F.coalesce(*[f"run{k}" for k in range(WINDOW)])).where(F.col("fill").isNotNull())
    placed = placed.select(*others, "at", *[F.coalesce(f"run{k}", "fill").alias(f"run{k}") for k in range(WINDOW)])
    placed = placed.withColumn("band", F.explode(F.array(*map(F.lit, range(BANDS + 2)))))
    low = F.least(*[F.xxhash64(f"run{k}", "band") for k in range(WINDOW)])
    return placed.withColumn("low", F.when(F.col("band") < BANDS, low).when(F.col("band") == BANDS, F.col("run0")).otherwise(F.col("run1")))


def _with_marks(wanted: DataFrame) -> DataFrame:
    """``wanted`` (notice, license, runs) with ``marks``: for each relative of another license, the runs that it doesn't have."""
    runs = wanted.select("notice", "license", F.explode("runs").alias("run"))
    others = runs.toDF("other", "other_license", "run")
    shared = runs.join(others, "run").where("license != other_license").groupBy("notice", "other").agg(F.collect_set("run").alias("shared"))
    marks = wanted.join(shared, "notice").select("notice", F.array_except("runs", "shared").alias("marks")).where(F.size("marks") > 0)
    return wanted.join(marks.groupBy("notice").agg(F.collect_set("marks").alias("marks")), "notice", "left")


def _without_lookalikes(found: DataFrame) -> DataFrame:
    """``found`` without the places whose runs all belong to a more complete notice of another license in the same text."""
    notices = found.groupBy("id", "own", "license", "notice").agg(
        F.array_distinct(F.flatten(F.collect_set("matched"))).alias("seen"), F.max("share").alias("top"),
        F.collect_set(F.struct("at_word", "share", "matched")).alias("places"),
    )
    texts = notices.groupBy("id", "own").agg(F.collect_list(F.struct("license", "seen", "top", "places")).alias("notices"))
    rivals = F.transform("notices", lambda n: F.struct(n["license"].alias("license"), n["seen"].alias("seen"), n["top"].alias("top")))
    places = texts.select("id", rivals.alias("rivals"), F.explode("notices").alias("one"))
    places = places.select("id", "rivals", "one.license", F.explode("one.places").alias("place")).select("id", "rivals", "license", "place.*")
    better = F.exists("rivals", lambda n: (n["license"] != F.col("license")) & (n["top"] > F.col("share")) & (F.size(F.array_except("matched", n["seen"])) == 0))
    return places.where(~better).select("id", "license", "at_word", "share")


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: Sequence[tuple[str, str]] = NOTICES,
    contained: float = CONTAINED,
) -> DataFrame:
    """Licenses of ``docs``: id, ``license``, ``at_word`` (about where the notice begins) and ``share`` of its runs found.

    One row per document and license, for its most complete notice, the
    first if equal. Where notices of several licenses share their wording, a
    place counts for the one with the largest share there; equal ones all
    count. Null, empty and short texts have none, and notices under
    five words find nothing. Where a relative's notice differs in a few words
    only, such as a version, at least half of the runs around them must be
    there, so a license isn't taken for its relative. Equal rows count once. The notices are a short
    list given in code; it is shared with all tasks.
    """
    given = docs.sparkSession.createDataFrame([(k, *n) for k, n in enumerate(notices)], "notice int, license string, wording string")
    known = _windows(given.select("notice", "license", _words(F.col("wording")).alias("words")), 1)
    wanted = _with_marks(known.groupBy("notice", "license").agg(F.collect_set("run0").alias("runs")))
    single = wanted.where(F.size("runs") == 1).select("notice")
    looked_up = known.where(F.col("band") < BANDS).unionByName(known.where(F.col("band") >= BANDS).join(single, "notice", "left_semi"))
    templates = looked_up.groupBy("low", "notice").agg(F.max("at").alias("there"))

    words = _words(F.col(text_col)).alias("words")
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("own"), words)
    near = _windows(texts, STEP).join(F.broadcast(templates), "low")
    runs = F.array(*[f"run{k}" for k in range(WINDOW)]).alias("held")
    pairs = near.select("id", "own", "at", runs, "notice", "there").join(F.broadcast(wanted), "notice")
    # Windows of one copy agree on where it begins, up to edits; stretches of twice the notice's length overlap by half.
    length = F.size("runs") + RUN_WORDS + WINDOW
    begin = F.greatest(F.col("at") - F.col("there"), F.lit(0))
    stretch = F.floor(begin / length)
    gathered = (
        pairs.select("id", "own", "license", "notice", "runs", "marks", "held", begin.alias("begin"), F.explode(F.array(stretch, stretch + 1)).alias("stretch"))
        .groupBy("id", "own", "license", "notice", "stretch")
        .agg(F.min("begin").alias("at_word"), F.first("runs").alias("runs"), F.first("marks").alias("marks"), F.flatten(F.collect_set("held")).alias("held"))
    )
    matched = F.array_intersect("runs", "held").alias("matched")
    found = gathered.select("id", "own", "license", "notice", "at_word", matched, "marks", F.size("runs").alias("size"))
    own = F.forall("marks", lambda marks: F.size(F.array_intersect("matched", marks)) >= OWN_RUNS * F.size(marks))
    found = found.withColumn("share", F.size("matched") / F.col("size")).where((F.col("share") >= contained) & F.coalesce(own, F.lit(True)))
    best = _without_lookalikes(found).groupBy("id", "license").agg(F.max_by(F.struct("at_word", "share"), F.struct("share", -F.col("at_word"))).alias("best"))
    return best.select(F.col("id").alias(id_col), "license", "best.*")


def document_licenses_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses whose notices every document holds."""
    return find_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
