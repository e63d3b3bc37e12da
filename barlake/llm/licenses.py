"""Licence notices in text, found by their likeness to templates.

Each sentence is normalised to its words and compared with licence templates by
the Dice coefficient over distinct word bigrams. Only a template whose number of
bigrams lies within the bounds that the threshold allows is a candidate.
Everything is built from Spark SQL functions: the sentences' bigrams are joined
with those of the templates, and shared ones counted.

Defined results: a NULL or empty text has no notices. A sentence ends at a line
break, unless the next line goes on in lower case or with a word such as
"License", or after a full stop; indentation and comment markers do not count. Of
several alike templates the most alike one is reported, then the first by name.
Where a wording names its licence, one of the name's own bigrams must be there, so
that an unknown licence is not taken for a known one. "All rights reserved" is only
reported for texts without another licence, since it stands in copyright lines.
Rows that repeat a document are reported each. Other columns are ignored.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESERVED = "Proprietary"

# Licences with the same wordings but for their names, versions and dates.
GNU = (("AGPL-3.0", "Affero General", "3", "19 November 2007"), ("GPL-2.0", "General", "2", "June 1991"),
       ("GPL-3.0", "General", "3", "29 June 2007"), ("LGPL-2.0", "Library General", "2", "June 1991"),
       ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"))
GNU_WORDINGS = (
    "GNU {name} Public License Version {version}, {date}",
    "This work is licensed under the GNU {name} Public License, version {version}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License as published by the Free Software Foundation, either version {version} of the License, or (at your option) "
    "any later version",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public "
    "License version {version} as published by the Free Software Foundation",
)

# Usual wordings of licence notices, and headings and sentences of the standard texts, one each.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
                   "in compliance with the License"),
    ("Apache-2.0", "Apache License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("BSD", "BSD License"),
    ("BSD", "BSD 2-Clause License"),
    ("BSD", "BSD 3-Clause License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("ISC", "ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", "MIT License"),
    ("MIT", "The MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    (RESERVED, "All rights reserved"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((license, wording.format(name=name, version=version, date=date))
      for license, name, version, date in GNU for wording in GNU_WORDINGS),
    *((f"CC-{short}-4.0", wording.format(short=short, name=name)) for short, name in (
        ("BY-NC-ND", "NonCommercial-NoDerivatives"), ("BY-NC-SA", "NonCommercial-ShareAlike"), ("BY-ND", "NoDerivatives"))
      for wording in ("Licensed under CC {short} 4.0",
                      "This work is licensed under a Creative Commons Attribution-{name} 4.0 International License")),
)


# How short notices name a licence, and the wordings that they use.
NAMES = (
    ("AGPL-3.0", "AGPL v3"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 License"), ("BSD", "BSD License"),
    ("BSD", "BSD 3-Clause License"), ("BSD", "BSD 2-Clause License"), ("BSL-1.0", "Boost Software License, Version 1.0"),
    ("EPL-2.0", "Eclipse Public License 2.0"), ("GPL-2.0", "GPL v2"), ("GPL-2.0", "GPLv2"), ("GPL-3.0", "GPL v3"), ("GPL-3.0", "GPLv3"),
    ("ISC", "ISC License"), ("LGPL-3.0", "LGPL v3"), ("MIT", "MIT License"), ("MPL-2.0", "Mozilla Public License 2.0"))
NAME_WORDINGS = ("Licensed under the {name}", "Released under the {name}", "Distributed under the {name}",
                 "This project is licensed under the {name} - see the LICENSE file for details")
IDENTIFIERS = ("AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later Apache-2.0 BSL-1.0 CC-BY-4.0 CC-BY-SA-4.0 CC0-1.0 EPL-2.0 GPL-2.0 GPL-2.0-only "
               "GPL-2.0-or-later GPL-3.0 GPL-3.0-only GPL-3.0-or-later ISC LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 "
               "LGPL-3.0-only LGPL-3.0-or-later MIT MPL-2.0 Unlicense").split()
CREATIVE_COMMONS_3 = (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-ND", "Attribution-NoDerivs"),
                      ("BY-SA", "Attribution-ShareAlike"))

# (licence, text, the part of the text that names the licence)
NAMED = (
    *((license, wording.format(name=name), name) for license, name in NAMES for wording in NAME_WORDINGS),
    *((re.sub("-only|-or-later", "", i), f"SPDX-License-Identifier: {i}", i) for i in IDENTIFIERS),
    *(("BSD", f"SPDX-License-Identifier: BSD-{n}-Clause", "BSD") for n in (2, 3)),
    *((f"CC-{short}-3.0", f"This work is licensed under a Creative Commons {name} 3.0 Unported License", "3.0")
      for short, name in CREATIVE_COMMONS_3),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0", "Eclipse"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003", "Boost"),
)
GENERAL_WORDS = ["license", "public", "software", "version"]


# A line break inside a sentence, with the indentation and comment marker of the next line. A star or dash at the very
# start of a line is a list's.
WRAP = (r"(?<![.!?: \t*])[ \t*]*\r?\n(?:[ \t]+\*+|[ \t]*(?://+|#+|--+|;+|%+|>+))?[ \t]*[(\"]?"
        r"(?=\p{Ll}|(?:GNU|Lesser|Affero|General|Public|License|Free|Software|Foundation|Version)\b)")


def plain_words(sentence: Column) -> Column:
    """The words in order, without case and punctuation."""
    return F.split(F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " ")), " ")


def telling_words(least_dice: float) -> list[str]:
    """Words of which every sentence that is alike enough to a template has one.

    Such a sentence lacks less than a fixed part of the template's bigrams, so
    words that occur in more of them than that cannot all be missing. Long words
    are taken first, as they are rare in other text."""
    chosen = set()
    for _, text, *_ in TEMPLATES + NAMED:
        words = re.findall(r"[^\W_]+", text.lower())
        pairs = set(zip(words, words[1:]))
        may_lack = len(pairs) * (1 - least_dice / (2 - least_dice))
        for word in sorted(set(words), key=lambda w: (-len(w), w)):
            if sum(not chosen.isdisjoint(pair) for pair in pairs) > may_lack + 1e-9:
                break
            chosen.add(word)
    return sorted(chosen)


def bigrams(words: Column) -> Column:
    """Distinct pairs of successive words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.filter(pairs, lambda pair: pair.isNotNull()))


def find_licenses(docs: DataFrame, least_dice: float = 0.8, id_column: str = "doc_id", text_column: str = "text"
                  ) -> DataFrame:
    """One row per notice: doc_id, the number of its sentence, license and dice."""
    spark = docs.sparkSession
    rows = [(i, *t, None)[:4] for i, t in enumerate(TEMPLATES + NAMED)]
    templates = spark.createDataFrame(rows, "template int, license string, text string, name string")
    telling_name = F.array_except(plain_words(F.col("name")), F.array(*map(F.lit, GENERAL_WORDS)))
    known = templates.select("template", "license", telling_name.alias("name"), bigrams(plain_words(F.col("text"))).alias("pairs"))
    known = known.select("template", "license", "name", F.size("pairs").alias("known"), F.explode("pairs").alias("pair"))
    known = known.withColumn("names_it", F.coalesce(F.arrays_overlap(F.split("pair", " "), "name"), F.lit(True))).drop("name")

    joined = F.regexp_replace(docs[text_column], WRAP, " ")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].alias("doc_id"), joined.alias("text"))
    sentences = rows.select("row", "doc_id", F.posexplode(F.split("text", r"[\r\n]+|(?<=[.!?]) +")).alias("sentence", "text"))
    worded = sentences.select("row", "doc_id", "sentence", plain_words(F.col("text")).alias("words"))
    telling = F.array(*map(F.lit, telling_words(least_dice)))
    own = worded.where(F.arrays_overlap("words", telling)).select("row", "doc_id", "sentence", bigrams(F.col("words")).alias("pairs"))
    own = own.select("row", "doc_id", "sentence", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))

    # 2 * shared / (size + known) can only reach the threshold if neither side is too long for the other.
    fits = ((F.col("size") * (2 - least_dice) >= F.col("known") * least_dice)
            & (F.col("known") * (2 - least_dice) >= F.col("size") * least_dice))
    dice = 2 * F.count(F.lit(1)) / (F.col("size") + F.col("known"))
    alike = (own.join(F.broadcast(known), "pair").where(fits)  # the templates are a fixed list
             .groupBy("row", "doc_id", "sentence", "template", "license", "size", "known").agg(
                 dice.alias("dice"), F.max("names_it").alias("named"))
             .where("named").where(F.col("dice") >= least_dice))
    best = F.min(F.struct((-F.col("dice")).alias("unlike"), "license")).alias("best")
    found = alike.groupBy("row", "doc_id", "sentence").agg(best)
    others = F.count_if(F.col("best.license") != RESERVED).over(Window.partitionBy("row"))
    return found.withColumn("others", others).where((F.col("best.license") != RESERVED) | (F.col("others") == 0)).select(
        "doc_id", "sentence", F.col("best.license").alias("license"), (-F.col("best.unlike")).alias("dice"))
