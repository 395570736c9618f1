"""Find licence notices in texts by their likeness to templates."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.llm.storage import written

BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_CONDITIONS = (
    f"{BSD_GRANT} 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)
BSD_NAMES = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission."
)
BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
MIT_GRANT = (
    'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
    "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"
)
ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
# Licences of the GNU family: identifier, name, version and what their headers call the work.
GNU = [
    ("GPL-1.0", "General", "1", "program"),
    ("GPL-2.0", "General", "2", "program"),
    ("GPL-3.0", "General", "3", "program"),
    ("LGPL-2.0", "Library General", "2", "library"),
    ("LGPL-2.1", "Lesser General", "2.1", "library"),
    ("LGPL-3.0", "Lesser General", "3", "library"),
    ("AGPL-3.0", "Affero General", "3", "program"),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Notices of common licences, by SPDX identifier and as their texts state them, with the clauses that tell relatives apart.
# The opening grant of the BSD licences is the same, so that it alone names both.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "MIT": ["Released under the MIT License.", f"{MIT_GRANT}, subject to the following conditions:"],
    "MIT-0": [f'{MIT_GRANT}. THE SOFTWARE IS PROVIDED "AS IS"'],
    "ISC": [f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."],
    "0BSD": [f'{ISC_GRANT}. THE SOFTWARE IS PROVIDED "AS IS"'],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", BSD_GRANT, f"{BSD_CONDITIONS} {BSD_DISCLAIMER}"],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", BSD_GRANT, f"{BSD_CONDITIONS} {BSD_NAMES} {BSD_DISCLAIMER}"],
    "MPL-1.1": ["The contents of this file are subject to the Mozilla Public License Version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0-1.0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    **{
        license: [
            f"This work is licensed under the GNU {name} Public License, version {version}.",
            f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by "
            f"the Free Software Foundation, either version {version} of the License, or (at your option) any later version.",
            f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License version {version} "
            "as published by the Free Software Foundation.",
        ]
        for license, name, version, work in GNU
    },
    **{
        f"CC-{short}-{version}": [f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {name} {version} {scope} License."]
        for short, name in CREATIVE_COMMONS.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    },
}
# Steps into which a template's length is cut to place word pairs, so that one window fits templates of any length.
STEPS = 1_000_000


def plain_words(text: Column) -> Column:
    """A text's words in lower case with single spaces between them, without punctuation."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def word_pairs(plain: Column) -> Column:
    """All pairs of neighbouring words, in order."""
    words = F.split(plain, " ")
    return F.filter(F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b)), F.isnotnull)


def template_pairs(spark: SparkSession, templates: Mapping[str, list[str]]) -> DataFrame:
    """One row per template and distinct word pair: license, template (a number), template_pairs (how many it has), pair."""
    texts = [(name, text) for name, all_of in templates.items() for text in all_of]
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(i).alias("template"), F.lit(text).alias("text")) for i, (name, text) in enumerate(texts)])
    pairs = spark.range(1).select(F.inline(rows)).withColumn("pairs", F.array_distinct(word_pairs(plain_words(F.col("text")))))
    return pairs.select("license", "template", F.size("pairs").alias("template_pairs"), F.explode("pairs").alias("pair"))


def telling_pairs(known: DataFrame, least: float) -> str:
    """A pattern that every text with a likeness of `least` to some template matches.

    Such a text shares so many of a template's pairs that it cannot lack all of the few longest ones, which are
    rare in other texts.
    """
    pairs, endings = defaultdict(list), defaultdict(set)
    for row in known.collect():
        pairs[row["template"]].append(row["pair"])
    for own in pairs.values():
        shared = math.ceil(len(own) * least / (2 - least) - 1e-9)
        for pair in sorted(own, key=lambda pair: (-len(pair), pair))[: len(own) - shared + 1]:
            endings[pair[0]].add(pair[1:])
    return r"\b(?:" + "|".join(f"{first}(?:{'|'.join(sorted(rest))})" for first, rest in sorted(endings.items())) + r")\b"


def likest_run(run: Column) -> Column:
    """Of the runs of words from `place` to each shared pair in `run`, the likest to the template: dice, end and matched.

    Pairs that the template has count once, and any others each time.
    """
    start = F.col("place")

    def extend(best: Column, pair: Column) -> Column:
        held, shared = best["held"] + 1, best["shared"] + F.when(pair["earlier"] >= start, 0).otherwise(1)
        dice = 2 * shared / (F.col("template_pairs") + pair["place"] - start + 1 - held + shared)
        longer = dice > best["dice"]
        return F.struct(
            held.alias("held"),
            shared.alias("shared"),
            F.greatest(dice, best["dice"]).alias("dice"),
            F.when(longer, pair["place"]).otherwise(best["end"]).alias("end"),
            F.when(longer, shared).otherwise(best["matched"]).alias("matched"),
        )

    nothing = F.struct(*[F.lit(0.0 if name == "dice" else 0).alias(name) for name in ("held", "shared", "dice", "end", "matched")])
    return F.aggregate(run, nothing, extend)


def likest_of_overlapping(matches: DataFrame) -> DataFrame:
    """Leave out matches that overlap a likelier one: one that shares more word pairs, or as many at a higher likeness.

    Matches that are equally likely all stay.
    """
    before = Window.partitionBy("row").orderBy("place", "end", "license", "dice")
    reached = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = matches.withColumn("begins", F.when(F.col("place") <= reached, 0).otherwise(1))
    passages = apart.withColumn("passage", F.sum("begins").over(before.rowsBetween(Window.unboundedPreceding, 0)))
    match = F.struct((-F.col("matched")).alias("fewer"), (-F.col("dice")).alias("unlike"), "license", "place", "end")
    ranked = passages.groupBy("row", "passage").agg(F.sort_array(F.collect_set(match)).alias("ranked"))

    def add(chosen: Column, match: Column) -> Column:
        likelier = F.exists(
            chosen,
            lambda other: (other["place"] <= match["end"])
            & (match["place"] <= other["end"])
            & ((other["fewer"] < match["fewer"]) | (other["unlike"] < match["unlike"])),
        )
        return F.when(likelier, chosen).otherwise(F.concat(chosen, F.array(match)))

    chosen = ranked.select("row", F.explode(F.aggregate("ranked", F.slice("ranked", 1, 0), add)).alias("match"))
    return chosen.select("row", "match.license", (-F.col("match.unlike")).alias("dice"))


def license_notices(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """Compare every run of words of whole texts with licence templates, wherever in a line or comment it stands.

    The likeness is the Dice coefficient of the sets of word pairs.  The likest run begins and ends with a pair of the
    template, and is not longer than `least` allows, so only such runs are compared.  Where runs overlap, only the
    likeliest counts, so that a notice is not taken for a related licence as well.

    Takes `doc_id` and `text`; other columns are ignored.  Returns one row per input row: doc_id, license (the
    likest, of equals the first by name; null if none reaches `least`), dice and licenses (all found).
    Null and empty texts have none; every row has its own findings, also where rows share a doc_id or have none.
    """
    known = template_pairs(docs.sparkSession, templates)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"), plain_words(F.col("text")).alias("plain"))
    # Written, rows keep their numbers; of the texts, only the few that a licence may be in go along.
    telling = F.when(F.col("plain").rlike(telling_pairs(known, least)), F.col("plain"))
    rows = written(texts.withColumn("plain", telling), "licensed-texts")
    placed = rows.filter("plain is not null").select("row", F.posexplode(word_pairs(F.col("plain"))).alias("place", "pair"))
    # The templates are a fixed list of a few thousand word pairs.
    shared = placed.join(F.broadcast(known), "pair").repartition("row")
    earlier = F.lag("place").over(Window.partitionBy("row", "template", "pair").orderBy("place"))
    step = (F.col("place") * F.lit(STEPS).cast("long") / F.col("template_pairs")).cast("long")
    ahead = Window.partitionBy("row", "template").orderBy("step").rangeBetween(0, math.ceil(STEPS * (2 - least) / least))
    runs = shared.withColumns({"earlier": earlier, "step": step}).withColumn("run", F.collect_list(F.struct("place", "earlier")).over(ahead))
    enough = runs.filter(F.size("run") * (2 - least) >= F.col("template_pairs") * least - 1e-6)
    likeness = enough.select("row", "license", "place", likest_run(F.col("run")).alias("likest")).select("row", "license", "place", "likest.*")
    matches = likest_of_overlapping(likeness.filter(F.col("dice") >= least))
    best = matches.groupBy("row", "license").agg(F.max("dice").alias("dice"))
    found = best.groupBy("row").agg(F.min(F.struct((-F.col("dice")).alias("unlike"), "license")).alias("best"), F.sort_array(F.collect_set("license")).alias("licenses"))
    return rows.join(found, "row", "left").select("doc_id", F.col("best.license").alias("license"), (-F.col("best.unlike")).alias("dice"), "licenses")
