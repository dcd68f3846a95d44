"""Licence recognition by sentence rules, with DataFrame operations only.

Each sentence of a text is normalised and looked up among known licence sentences. The identifiers found,
in order, are then matched against rules: a licence is its sentences in their order, with others allowed
between. Sentences are read in three ways: line by line, with wrapped lines joined, and so that colons and
semicolons end them too, since notices stand alone on a line, wrapped in comments, or without line breaks.
"""

from __future__ import annotations

import functools
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.store import id_and_text

# Known sentences; their identifiers are used in RULES.
SENTENCES = {
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "mit-warranty": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "gpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "gpl2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version",
    "mpl-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "lgpl21-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "agpl3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "unlicense-release": "This is free and unencumbered software released into the public domain",
    "zlib-warranty": "This software is provided 'as-is', without any express or implied warranty",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions",
    "boost-grant": 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following',
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
}

# Names under which short notices state a licence: "licensed under <name>".
NAMES = {
    "MIT": ("MIT", "MIT License"),
    "Apache-2.0": ("Apache 2.0", "Apache-2.0 License", "Apache License 2.0", "Apache License, Version 2.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "ISC": ("ISC License",),
    "MPL-2.0": ("MPL 2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0"),
    "GPL-2.0": ("GPL v2", "GPLv2", "GNU General Public License, version 2", "GNU General Public License v2.0"),
    "GPL-3.0": ("GPL v3", "GPLv3", "GNU General Public License, version 3", "GNU General Public License v3.0"),
    "Unlicense": ("Unlicense",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
}

# A licence and sentences that, in this order, tell it.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "mit-warranty")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Apache-2.0", ("apache-header", "apache-comply")),
    ("GPL-3.0-or-later", ("gpl3-grant",)),
    ("GPL-2.0-or-later", ("gpl2-grant",)),
    ("LGPL-2.1-or-later", ("lgpl21-grant",)),
    ("LGPL-3.0-or-later", ("lgpl3-grant",)),
    ("AGPL-3.0-or-later", ("agpl3-grant",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("Unlicense", ("unlicense-release",)),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("BSL-1.0", ("boost-grant",)),
    *((license_id, (f"named-{license_id}",)) for license_id in NAMES),
)
CONTAINED = {"BSD-2-Clause": "BSD-3-Clause"}  # the first is told only where the second isn't

# Wordings that vary between files, in normalised words, and the one that the known sentences have.
VARIANTS = (
    (r"^neither the names? of .+ nor the names of (?:its|their|any|the) contributors (?=may be used )",
     "neither the name of the copyright holder nor the names of its contributors "),
    (r"^the names? of .+ may not be used (?=to endorse or promote )",
     "neither the name of the copyright holder nor the names of its contributors may be used "),
    (r"^(?:(?:this|the|all) (?:[a-z0-9]+ ){1,4}(?:is|are) )?(?:(?:dual )?licensed|released|distributed|made available|available) "
     r"under (?:the terms of )?(?:the |a |an )?", "licensed under "),
)
# The expression after an SPDX tag: identifiers joined by OR, AND and WITH, in brackets or not.
SPDX_TERM = r"\(*[A-Za-z0-9][\w.+-]*[\w+]\)*"
SPDX = rf"SPDX-License-Identifier:[ \t]*({SPDX_TERM}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{SPDX_TERM})*)"

# Every known sentence has one of these; a text without them needs no closer look.
CUES = ("licens", "software", "permission", "redistribution", "under")

COMMENT_MARK = r"(?m)^[ \t]*(?://+|#+|/?\*+/?|--|;+|%+)[ \t]*"
SENTENCE_END = r"(?<!\bv)[.!?]+(?=\s|$)(?!\s+nor the names )|[:;][ \t]*(?=\n|$)"
BLANK_LINE = r"\n[ \t\r]*(?=\n)"
COPYRIGHT_LINE = r"(?m)^[ \t]*(?:(?:copyright|\(c\)|©)[^\n]*\b(?:19|20)\d\d\b|copyright[ \t]*(?:\(c\)|©))[^\n]*$"
# Known sentences have a colon or semicolon after these words only; there it ends no sentence.
INNER_COLON = r"(?<!\bsoftware|\bfoundation)[:;](?=\s)"
LIST_MARK = r"^(?:\d+|[a-z]) "


def normalised(sentence: str) -> str:
    """A sentence as lower-case words of a-z and 0-9 with single spaces."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def _usual(sentence: str) -> str:
    """A known sentence in normalised words and usual wording, as those of texts are looked up."""
    plain = normalised(sentence)
    for variant, usual in VARIANTS:
        plain = re.sub(variant, usual, plain)
    return plain


def _grant_begins() -> str:
    """Where a long known sentence begins, in normalised words: what stands before it is another sentence.

    A copyright notice has no full stop, so without line breaks it runs into the grant.
    """
    known = [normalised(s) for s in SENTENCES.values()]
    openings = {" ".join(s.split()[:10]) for s in known if len(s.split()) >= 10}
    alone = sorted(x for x in openings if not any(f" {x} " in s for s in known))
    return rf"\b(?=(?:{'|'.join(alone)}) )"


def _known(sentences: Column) -> Column:
    """Identifiers of the known sentences among ``sentences``, in order."""
    texts = {_usual(text): name for name, text in SENTENCES.items()}
    texts |= {_usual(f"licensed under {x}"): f"named-{license_id}" for license_id, names in NAMES.items() for x in names}
    table = F.create_map(*[F.lit(x) for pair in texts.items() for x in pair])

    def identifier(sentence: Column) -> Column:
        plain = F.regexp_replace(F.trim(sentence), LIST_MARK, "")
        for variant, usual in VARIANTS:
            plain = F.regexp_replace(plain, variant, usual)
        return F.try_element_at(table, plain)

    found = F.transform(sentences, identifier)
    return F.filter(found, lambda name: name.isNotNull())


def _matched(names: Column) -> Column:
    """Licences whose rule the identifiers follow."""
    line = F.concat(F.lit(","), F.array_join(names, ","), F.lit(","))
    hits = [F.when(line.rlike("," + ",(?:[^,]+,)*".join(rule) + ","), F.lit(name)) for name, rule in RULES]
    return F.array_compact(F.array(*hits))


def _tagged(text: Column) -> Column:
    """Licences named in SPDX tags; exceptions after WITH are none."""
    terms = F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)),
            lambda x: F.split(F.regexp_replace(x, r"[()]|[ \t]+WITH[ \t]+[^ \t]+", ""), r"[ \t]+(?:OR|AND)[ \t]+"),
        )
    )
    return F.when(F.contains(text, F.lit("SPDX-License-Identifier:")), terms).otherwise(F.array().cast("array<string>"))


def find_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, licenses (sorted names), sentences (identifiers found, in order).

    ``licenses`` also has the identifiers that SPDX tags name, whatever they are. Both are empty where
    nothing is found, as in null and empty texts. Repeated rows are scanned each;
    an empty table gives an empty result.
    """
    plain = id_and_text(documents, id_col, text_col)
    low = F.lower("text")
    cued = F.when(functools.reduce(Column.__or__, (F.contains(low, F.lit(cue)) for cue in CUES)), F.col("text"))
    plain = plain.withColumn("text", F.coalesce(cued, F.lit("")))
    bare = F.lower(F.regexp_replace("text", COMMENT_MARK, ""))
    lines = F.regexp_replace(F.regexp_replace(bare, COPYRIGHT_LINE, "$0\u0001"), BLANK_LINE, "\n\u0001")
    marked = F.regexp_replace(lines, SENTENCE_END, "\u0001")

    def words(text: Column) -> Column:
        return F.regexp_replace(text, "[^a-z0-9\u0001\n]+", " ")

    def joined(text: Column) -> Column:
        whole = F.regexp_replace(words(text), " *\n *", " ")
        return _known(F.split(F.regexp_replace(whole, _grant_begins(), "\u0001"), "\u0001"))

    views = plain.select("doc_id", marked.alias("marked"), _tagged(F.col("text")).alias("tagged")).select(
        "doc_id",
        _known(F.split(words(F.col("marked")), "[\u0001\n]+")).alias("by_line"),
        joined(F.col("marked")).alias("joined"),
        joined(F.regexp_replace("marked", INNER_COLON, "\u0001")).alias("by_colon"),
        "tagged",
    )
    ways = [F.col(c) for c in ("by_line", "joined", "by_colon")]
    most = F.greatest(*[F.size(w) for w in ways])
    found = views.select(
        "doc_id",
        F.coalesce(*[F.when(F.size(w) == most, w) for w in ways]).alias("sentences"),
        F.array_distinct(F.concat(*[_matched(w) for w in ways], F.col("tagged"))).alias("licenses"),
    )
    licenses = F.col("licenses")
    for inner, outer in CONTAINED.items():
        licenses = F.when(F.array_contains(licenses, outer), F.array_remove(licenses, inner)).otherwise(licenses)
    return found.select("doc_id", F.sort_array(licenses).alias("licenses"), "sentences")
