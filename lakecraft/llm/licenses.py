"""Licence texts and notices inside documents.

Every sentence, line and paragraph and the whole of a document are compared with
known licence wordings by the Dice coefficient of their word bigrams.  Dice
cannot reach the threshold if the sizes differ too much, so passages whose
length suits no template are dropped before any bigram is built, and each
remaining one meets only the templates of a suitable size.  The same bound
says how many of its bigrams a template can be missing, hence a few words of
which a match must hold at least one; texts without any are not split at all.
Numbers must agree as well, since versions of a licence often differ in nothing else.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Notices and licence texts by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License v3.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "Licensed under the GNU General Public License v2.0.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
        "later version.",
    ],
    "LGPL-2.1": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
        "any later version.",
    ],
    "LGPL-3.0": [
        "Licensed under the GNU Lesser General Public License v3.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ],
    "AGPL-3.0": [
        "Licensed under the GNU Affero General Public License v3.0.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
        "any later version.",
    ],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
        "which is available at https://www.eclipse.org/legal/epl-2.0/",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Licensed under CC0 1.0.",
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
}

WORD = "[a-z0-9]+"


def template_bigrams(text: str) -> list[str]:
    words = re.findall(WORD, text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def numbers_in(bigrams: list[str]) -> list[str]:
    return sorted({word for pair in bigrams for word in pair.split() if any(map(str.isdigit, word))})


def telling_words(bigrams: list[str], reach: float) -> set[str]:
    """Words, the longest first, that take part in more bigrams than a match can lack."""
    chosen, covered = set(), set()
    for word in sorted({w for b in bigrams for w in b.split()}, key=lambda w: (-len(w), w)):
        if len(covered) > (1 - reach) * len(bigrams):
            break
        chosen.add(word)
        covered |= {b for b in bigrams if word in b.split()}
    return chosen


def find_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8,
                  templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """Passages that match a licence: ``key``, ``license``, ``similarity`` and ``passage``.

    A passage appears once per document, with its most similar template (the
    first by identifier if several tie).  Documents without a match have no
    row, nor have null and empty texts.  No row leaves its partition.
    """
    known = [(name, template_bigrams(wording)) for name in sorted(templates) for wording in templates[name]]
    # 2 * min(a, b) / (a + b) >= threshold bounds one size by the other.
    reach = threshold / (2 - threshold)
    sizes = sorted({len(bigrams) for _, bigrams in known})

    def suits(n: Column, size: int) -> Column:
        return n.between(size * reach, size / reach)

    content = F.col(text)
    telling = "|".join(sorted(set().union(*[telling_words(bigrams, reach) for _, bigrams in known])))
    possible = rf"(?i)(?<![a-z0-9])(?:{telling})(?![a-z0-9])"
    # Lines without a letter or number part paragraphs, those of a comment included.
    passages = F.array_distinct(F.concat(*[F.split(content, ends) for ends in (
        r"[\r\n]+", r"[\r\n]+|(?<=[.:;!?])\s+", r"\r?\n[^\p{L}\p{N}]*\n")], F.array(content)))
    units = docs.where(content.rlike(possible)).select(F.col(key).alias("key"), F.explode(passages).alias("passage"))
    units = units.where(F.col("passage").rlike(possible))
    # Repeated bigrams count once, so a passage has at most as many as it has words less one.
    spaced = units.withColumn("n", F.regexp_count("passage", F.lit("[A-Za-z0-9]+")) - 1).where(
        F.col("n").between(sizes[0] * reach, 2 * sizes[-1] / reach))
    words = spaced.withColumn("words", F.regexp_extract_all(F.lower("passage"), F.lit(WORD), F.lit(0)))
    pairs = F.greatest(F.size("words") - 1, F.lit(0))
    bigrams = words.withColumn("bigrams", F.array_distinct(F.zip_with(
        F.slice("words", 1, pairs), F.slice("words", 2, pairs), lambda a, b: F.concat_ws(" ", a, b))))
    n = F.size("bigrams")
    # Spark would repeat the comparison inside the filter below; the running number keeps it from doing so.
    scored = bigrams.select("key", "passage", F.monotonically_increasing_id().alias("unit"), F.greatest(*[
        F.when(suits(n, len(own)) & (F.size(F.array_except(F.array(*map(F.lit, numbers_in(own))).cast("array<string>"), "words")) == 0), F.struct(
            (2 * F.size(F.array_intersect("bigrams", F.array(*map(F.lit, own)))) / (n + len(own))).alias("similarity"),
            F.lit(-rank).alias("rank"), F.lit(name).alias("license"))) for rank, (name, own) in enumerate(known)]).alias("best"))
    return scored.where(F.col("best.similarity") >= threshold).select(
        F.col("key").alias(key), "best.license", "best.similarity", "passage")
