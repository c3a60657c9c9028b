"""Finds license notices in texts by MinHash over windows, with DataFrame functions only.

Texts and templates are lists of five-word shingles. A template is looked for in
windows of up to 2.7 times its length that overlap by three quarters, so one window
holds it whole and at least 3 of 10 shingles in either are shared. With 24 bands of
one hash each, such a window and its template agree in one with a chance of 0.9998.
Agreeing means that the template's least shingle is in the window and is the least
there too. So only places where some template's least shingle stands are looked at;
windows elsewhere cannot agree. What agrees is verified by the exact share of the
template's shingles that the window holds. A template of under five words is one
shingle of its own length and is looked for as it is.

Notices of one license family are nearly equal, so several templates may match one
place. The one that has most in common with the text there counts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHINGLE = 5
BANDS = 24
MIN_CONTAINMENT = 0.8
MAX_WINDOW = 512
_TEMPLATES_AT_ONCE = 100

# Opening or standard notices of common licenses.
NOTICES = {
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0-only": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License version 2 as published by the Free Software Foundation.",
    "GPL-2.0-or-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "LGPL-2.1-or-later": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL-3.0-or-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "MIT": "Released under the MIT License.",
    "MIT-permission": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files, to deal in the Software without restriction.",
    "BSD-redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "All-rights-reserved": "All rights reserved.",
}


def notices(spark: SparkSession) -> DataFrame:
    """``NOTICES`` as a table of ``license`` and ``text``."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("text")) for name, text in NOTICES.items()))
    return spark.range(1).select(F.inline(rows))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def shingles(text: Column, size: int = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` lower-cased words; shorter texts have none."""
    count = lambda w: F.greatest(F.size(w) - (size - 1), F.lit(0))
    run = lambda w, i: [F.get(w, i + k) for k in range(1, size)]
    return F.transform(F.array(_words(text)), lambda w: F.transform(F.slice(w, 1, count(w)), lambda x, i: F.xxhash64(x, *run(w, i))))[0]


def _banded(templates: DataFrame, name_col: str, text_col: str) -> DataFrame:
    """Per template and band: its least shingle, its shingles and the step between windows."""
    own = templates.select(F.col(name_col).alias("license"), F.array_distinct(shingles(F.col(text_col))).alias("template"))
    own = own.where("size(template) > 0").distinct()
    size = F.least(F.size("template"), F.lit(MAX_WINDOW * 3 // 4))
    step = F.ceil(F.pow(F.lit(2.0), F.ceil(F.log2(size / F.lit(3.0))))).cast("int")
    bands = own.withColumn("step", F.greatest(step, F.lit(1))).withColumn("band", F.explode(F.sequence(F.lit(1), F.lit(BANDS))))
    least = F.array_min(F.transform("template", lambda x: F.struct(F.xxhash64(x, "band").alias("hash"), x.alias("shingle"))))
    return bands.withColumn("least", least).select("license", "template", "step", "band", "least.*")


def scan(
    docs: DataFrame, templates: DataFrame, min_containment: float = MIN_CONTAINMENT,
    id_col: str = "doc_id", text_col: str = "text", name_col: str = "license", template_col: str = "text",
) -> DataFrame:
    """The licenses of each text: id, ``license``, ``containment``, ``first_word``, ``end_word``.

    One row for each text and template found, at the place that holds most of the
    template, or the first of them. Where several templates match one place, only the one
    with most shingles in common counts. Of a template over ``MAX_WINDOW`` shingles the
    share is that of its best window. Templates without words are never found. Null and
    empty texts have no rows, nor has any text if there are no templates. Repeated ids come
    out once.
    """
    count = templates.count()
    parts = math.ceil(count / _TEMPLATES_AT_ONCE) or 1
    part = F.pmod(F.xxhash64(name_col, template_col), F.lit(parts))
    found = [_scan_for(docs, _banded(templates.where(part == k), name_col, template_col), min_containment, id_col, text_col) for k in range(parts)]
    n_words = F.size(_words(F.col(template_col)))
    short = [row[0] for row in templates.select(n_words).where(n_words.between(1, SHINGLE - 1)).distinct().collect()]
    found += [_scan_for_short(docs, templates.where(n_words == n), n, id_col, text_col, name_col, template_col) for n in short]
    best = F.max_by(F.struct("containment", "first_word", "end_word"), F.struct("containment", -F.col("first_word"), -F.col("end_word")))
    return _best_fitting(reduce(DataFrame.unionAll, found)).groupBy("id", "license").agg(best.alias("best")).select(F.col("id").alias(id_col), "license", "best.*")


def _best_fitting(found: DataFrame) -> DataFrame:
    """``found`` without matches of which half or more is a better match of another license."""
    order = F.struct(-F.col("shared"), -F.col("containment"), "begin", "end", "license", "containment", "first_word", "end_word")
    both = lambda a, b: F.least(a["end"], b["end"]) - F.greatest(a["begin"], b["begin"])
    shorter = lambda a, b: F.least(a["end"] - a["begin"], b["end"] - b["begin"])
    taken = lambda kept, m: F.exists(kept, lambda k: (k["license"] != m["license"]) & (2 * both(k, m) >= shorter(k, m)))
    matches = found.groupBy("id").agg(F.sort_array(F.collect_set(order)).alias("matches"))
    kept = F.aggregate("matches", F.slice("matches", 1, 0), lambda kept, m: F.when(taken(kept, m), kept).otherwise(F.concat(kept, F.array(m))))
    return matches.select("id", F.inline(kept)).select("id", "license", "containment", "first_word", "end_word")


def _scan_for_short(docs: DataFrame, templates: DataFrame, size: int, id_col: str, text_col: str, name_col: str, template_col: str) -> DataFrame:
    """Every place of templates that are all ``size`` words long."""
    own = templates.select(F.col(name_col).alias("license"), shingles(F.col(template_col), size)[0].alias("shingle")).distinct()
    sought = [row.shingle for row in own.select("shingle").distinct().collect()]
    read = docs.select(F.col(id_col).alias("id"), shingles(F.col(text_col).cast("string"), size).alias("own"))
    read = read.where(F.exists("own", lambda x: x.isin(sought)))
    places = F.filter(F.transform("own", lambda x, i: F.struct(x.alias("shingle"), i.cast("long").alias("at"))), lambda p: p["shingle"].isin(sought))
    hits = read.select("id", F.inline(places)).join(F.broadcast(own), "shingle")
    at, end = F.col("at"), F.col("at") + size
    return hits.select(
        "id", "license", F.lit(1.0).alias("containment"), at.alias("first_word"), end.alias("end_word"),
        F.lit(1).alias("shared"), at.alias("begin"), end.alias("end"),
    )


def _scan_for(docs: DataFrame, banded: DataFrame, min_containment: float, id_col: str, text_col: str) -> DataFrame:
    sought = [row.shingle for row in banded.select("shingle").distinct().collect()] or [0]
    read = docs.select(F.col(id_col).alias("id"), shingles(F.col(text_col).cast("string")).alias("own"))
    read = read.where(F.exists("own", lambda x: x.isin(sought)))
    places = F.filter(F.transform("own", lambda x, i: F.struct(x.alias("shingle"), i.alias("at"))), lambda p: p["shingle"].isin(sought))
    from_ = lambda p: F.greatest(p["at"] - MAX_WINDOW, F.lit(0))
    around = lambda p: F.slice("own", from_(p) + 1, F.lit(2 * MAX_WINDOW))
    near = F.transform(places, lambda p: F.struct(p["shingle"].alias("shingle"), p["at"].alias("at"), from_(p).alias("base"), around(p).alias("near")))
    hits = read.select("id", F.inline(near)).join(F.broadcast(banded), "shingle")
    hits = hits.withColumn("start", F.explode(F.transform(F.sequence(F.lit(0), F.lit(3)), lambda j: (F.floor(F.col("at") / F.col("step")) - j) * F.col("step"))))
    hits = hits.withColumn("start", F.greatest("start", "base")).withColumn("window", F.slice("near", (F.col("start") - F.col("base") + 1).cast("int"), F.col("step") * 4))
    agree = hits.where(F.array_min(F.transform("window", lambda x: F.xxhash64(x, "band"))) == F.col("hash"))
    agree = agree.select("id", "license", "template", "start", "window").distinct()
    held = F.filter(F.transform("window", lambda x, i: F.when(F.array_contains("template", x), i)), lambda i: i.isNotNull())
    agree = agree.withColumn("held", held).withColumn("shared", F.size(F.array_intersect("window", "template")))
    # Where the template would begin for most of the shingles held: a notice beside it may share some too.
    begins = F.sort_array(F.transform("held", lambda i: i - F.array_position("template", F.get("window", i)) + 1))
    agree = agree.withColumn("begins", begins).withColumn("begin", F.get("begins", F.floor(F.size("begins") / 2).cast("int")))
    in_place = F.size(F.filter("begins", lambda x: 2 * F.abs(x - F.col("begin")) <= F.size("template")))
    begin = F.col("start") + F.col("begin")
    return agree.select(
        "id",
        "license",
        (F.col("shared") / F.least(F.size("template"), F.lit(MAX_WINDOW))).alias("containment"),
        (F.col("start") + F.array_min("held")).alias("first_word"),
        (F.col("start") + F.array_max("held") + SHINGLE).alias("end_word"),
        in_place.alias("shared"),
        begin.alias("begin"),
        (begin + F.size("template") + SHINGLE - 1).alias("end"),
    ).where(F.col("containment") >= min_containment)
