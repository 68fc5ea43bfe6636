"""Licences of files: notices by text similarity, and what a directory's licence file says for the rest."""

from __future__ import annotations

import re
from collections import Counter
from math import log, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiwave.llm.batches import map_texts

_GPL = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, " \
       "either version {} of the License, or (at your option) any later version."
_BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: " \
       "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. " \
       "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the " \
       "documentation and/or other materials provided with the distribution."
_CC = "This work is licensed under a Creative Commons {} 4.0 International License."

#: Usual notices of common licences, by SPDX identifier: short references and the standard headers or conditions.
TEMPLATES = {
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3", "GNU Affero General Public License Version 3", _GPL.format("Affero General Public License", 3)],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "Apache License Version 2.0",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", _BSD],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
                     _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
                            "from this software without specific prior written permission."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", _CC.format("Attribution")],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", _CC.format("Attribution-NonCommercial")],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0", _CC.format("Attribution-NonCommercial-ShareAlike")],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0", _CC.format("Attribution-NoDerivatives")],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", _CC.format("Attribution-ShareAlike")],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0 Universal"],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.", "GNU General Public License Version 2", _GPL.format("General Public License", 2)],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.", "GNU General Public License Version 3", _GPL.format("General Public License", 3)],
    "ISC": ["Licensed under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
                                              "provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License Version 2.1", _GPL.format("Lesser General Public License", 2.1)],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", "GNU Lesser General Public License Version 3", _GPL.format("Lesser General Public License", 3)],
    "MIT": ["Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the "
            "Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software."],
    "MPL-2.0": ["Licensed under the Mozilla Public License, version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Every template has one of these words; passages without them aren't compared.
CUES = re.compile(r"licen[cs]e|\bcc0\b|public domain|permission (?:is|to)\b|redistribut", re.IGNORECASE)
WORDS = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")
#: Words that tell one variant of a licence from another; a notice must have the same ones as its template.
VARIANTS = {"affero": "affero", "lesser": "lesser", "library": "lesser", "noncommercial": "nc", "nc": "nc", "sharealike": "sa", "sa": "sa", "noderivatives": "nd", "nd": "nd"}
MARKS = re.compile(r"^[\s#*/;%!<>|-]+|[\s*/>-]+$")  # of comments, around a line
BLOCK = re.compile(r"\n[^\w\n]*\n(?![^\w\n]*(?:[0-9]|neither)\b)", re.IGNORECASE)  # a line without words, unless a condition follows
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicen[cs]e)[^/]*$"


def _traits(words: Counter) -> tuple[frozenset[str], frozenset[str]]:
    """The variant words and the numbers (versions and numbered conditions) of a passage."""
    return frozenset(VARIANTS[w] for w in words if w in VARIANTS), frozenset(w.removesuffix(".0") for w in words if w[0].isdigit())


class NoticeMatcher:
    """Cosine between the TF-IDF vectors of a passage and of each template, over shared words only.

    A template counts only if the passage has its version and other numbers, and the same variant words.
    """

    def __init__(self, templates: dict[str, list[str]]):
        texts = [(name, Counter(WORDS.findall(t.lower()))) for name, ts in templates.items() for t in ts]
        seen = Counter(w for _, words in texts for w in words)
        self.weight = {w: log((1 + len(texts)) / (1 + n)) + 1 for w, n in seen.items()}
        self.rare = log(1 + len(texts)) + 1  # of words that no template has
        self.index: dict[str, list] = {}
        for i, (_, words) in enumerate(texts):
            norm = self._norm(words)
            for w, n in words.items():
                self.index.setdefault(w, []).append((i, n * self.weight[w] / norm))
        self.names = [name for name, _ in texts]
        self.traits = [_traits(words) for _, words in texts]

    def _norm(self, words: Counter) -> float:
        return sqrt(sum((n * self.weight.get(w, self.rare)) ** 2 for w, n in words.items())) or 1.0

    def best(self, passage: str) -> tuple[str | None, float]:
        words = Counter(WORDS.findall(passage.lower()))
        variants, numbers = _traits(words)
        dots: dict[int, float] = {}
        for w, n in words.items():
            for i, x in self.index.get(w, ()):
                dots[i] = dots.get(i, 0.0) + n * self.weight[w] * x
        fitting = [i for i in dots if self.traits[i][0] == variants and self.traits[i][1] <= numbers]
        if not fitting:
            return None, 0.0
        i = max(fitting, key=lambda k: (dots[k], -k))
        return self.names[i], min(1.0, dots[i] / self._norm(words))

    def find(self, text: str | None, least: float) -> tuple[str | None, float]:
        """The licence of the most similar passage: a line, two in a row, a sentence, or a whole block of lines; the first of equal ones."""
        found: tuple[str | None, float] = (None, 0.0)
        if not text or not CUES.search(text):
            return found
        for block in BLOCK.split(text):
            if not CUES.search(block):
                continue
            lines = [MARKS.sub("", line) for line in block.split("\n")]
            passages = dict.fromkeys([" ".join(lines)])  # in order, once each
            for i, line in enumerate(lines):
                if CUES.search(line):
                    passages |= dict.fromkeys([line, " ".join(lines[i:i + 2]), " ".join(lines[max(0, i - 1):i + 1]), *re.split(r"(?<=[a-z)][.:]) ", line)])
            for passage in passages:
                if CUES.search(passage):
                    name, score = self.best(passage)
                    if score >= least and score > found[1] + 1e-9:
                        found = name, score
        return found


def scan_licenses(files: DataFrame, *, path_col: str = "path", text_col: str = "text", carry=(), least: float = 0.6,
                  templates: dict[str, list[str]] | None = None) -> DataFrame:
    """The licence of every file: license, similarity, and the directory it comes from if not from the file.

    A notice anywhere in the whole text counts first. Otherwise the licence file in the nearest
    directory above decides; of several in one directory the most similar, then the first by
    path. Files without either, without a path or with a null text and no such directory have a null
    license. Repeated rows stay. Directories meet their ancestors by joins on paths; the
    tables joined have one row a directory and level.
    """
    matcher = NoticeMatcher(templates or TEMPLATES)

    def start():
        return lambda texts: list(zip(*(matcher.find(t, least) for t in texts), strict=True)) or [[], []]

    own = map_texts(files, start, "license string, similarity double", text_col=text_col, carry=[path_col, *carry])
    path = F.col(path_col)
    own = own.withColumn("__dir", F.regexp_replace(path, "/?[^/]*$", "")).checkpoint()
    named = (own.filter(path.rlike(LICENSE_FILE) & F.col("license").isNotNull()).groupBy(F.col("__dir").alias("__above"))
             .agg(F.min_by(F.struct("license", "similarity"), F.struct(-F.col("similarity"), path)).alias("__theirs")))
    parts = F.split("__dir", "/")
    above = (own.filter(F.col("license").isNull()).select("__dir").distinct().filter("__dir is not null")
             .select("__dir", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("__above")))
    nearest = above.join(named, "__above").groupBy("__dir").agg(F.max_by(F.struct("__theirs", "__above"), F.length("__above")).alias("__found"))
    inherited = F.col("license").isNull()
    return own.join(nearest, "__dir", "left").select(
        path, *[F.col(f"`{c}`") for c in carry], F.coalesce("license", "__found.__theirs.license").alias("license"),
        F.when(inherited, F.col("__found.__theirs.similarity")).otherwise(F.col("similarity")).alias("similarity"),
        F.when(inherited, F.col("__found.__above")).alias("inherited_from"))
