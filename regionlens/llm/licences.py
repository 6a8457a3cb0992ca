"""Licence notices in texts, recognised sentence by sentence.

Texts are cut into sentences, sentences are normalised (lower case, letters and
digits only, an owner's name in them left out), and those of a fixed list get
their identifier.  A licence is present where the identifiers of its rule follow
each other in a text and no longer rule takes them.  The work
on a row needs no other row, so a scan is one pass without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of licence notices, as people write them, by identifier.  None holds a
# sentence end: what a colon or semicolon divides has an identifier for each part.
SENTENCES = {
    "mit-release": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    "mit-notice": (
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software"),
    "isc-grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies"),
    "apache-licensed": "Licensed under the Apache License, Version 2.0",
    "apache-header": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3",
    "gpl-program": "This program is free software",
    "gpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    "gpl2-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation"),
    "gpl2-version": "either version 2 of the License, or (at your option) any later version",
    "bsd-grant": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met"),
    "bsd-source": (
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer"),
    "bsd-binary": (
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution"),
    "bsd-names": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission"),
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by": "Licensed under CC BY 4.0",
    "cc-by-sa": "Licensed under CC BY-SA 4.0",
    "cc-by-nc-work": (
        "This work is licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"),
    "cc-by-work": "This work is licensed under the Creative Commons Attribution 4.0 International License",
    "cc-by-sa-work": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0": "To the extent possible under law, the author has waived all copyright to this work",
    "cc0-software": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
        "to this software to the public domain worldwide"),
    "gpl-library": "This library is free software",
    "lgpl21-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation"),
    "lgpl21-version": "either version 2.1 of the License, or (at your option) any later version",
    "lgpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    "agpl3-terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published "
        "by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    "title-apache": "Apache License",
    "title-gpl": "GNU General Public License",
    "title-lgpl": "GNU Lesser General Public License",
    "title-library-gpl": "GNU Library General Public License",
    "title-agpl": "GNU Affero General Public License",
    "title-mpl2": "Mozilla Public License Version 2.0",
    "title-cc0": "CC0 1.0 Universal",
    "dated-2004": "Version 2.0, January 2004",
    "dated-1991": "Version 2, June 1991",
    "dated-1999": "Version 2.1, February 1999",
    "dated-june-2007": "Version 3, 29 June 2007",
    "dated-november-2007": "Version 3, 19 November 2007",
    "spdx": "SPDX-License-Identifier",
    "unlicense": "This is free and unencumbered software released into the public domain",
}

# Identifiers that follow each other in a notice of the licence.
RULES = [
    ("MIT", ["mit-release"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("GPL-3.0", ["gpl3-work"]),
    ("GPL-3.0-or-later", ["gpl-program", "gpl3-terms"]),
    ("GPL-2.0-or-later", ["gpl-program", "gpl2-terms", "gpl2-version"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("MPL-2.0", ["mpl-form"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC0-1.0", ["cc0"]),
    ("CC0-1.0", ["cc0-software"]),
    ("Unlicense", ["unlicense"]),
    ("LGPL-2.1-or-later", ["gpl-library", "lgpl21-terms", "lgpl21-version"]),
    ("LGPL-2.1-or-later", ["gpl-program", "lgpl21-terms", "lgpl21-version"]),
    ("LGPL-3.0-or-later", ["gpl-library", "lgpl3-terms"]),
    ("LGPL-3.0-or-later", ["gpl-program", "lgpl3-terms"]),
    ("AGPL-3.0-or-later", ["gpl-program", "agpl3-terms"]),
    # The first lines of whole licences.
    ("Apache-2.0", ["title-apache", "dated-2004"]),
    ("GPL-2.0", ["title-gpl", "dated-1991"]),
    ("GPL-3.0", ["title-gpl", "dated-june-2007"]),
    ("LGPL-2.0", ["title-library-gpl", "dated-1991"]),
    ("LGPL-2.1", ["title-lgpl", "dated-1999"]),
    ("LGPL-3.0", ["title-lgpl", "dated-june-2007"]),
    ("AGPL-3.0", ["title-agpl", "dated-november-2007"]),
    ("MPL-2.0", ["title-mpl2"]),
    ("CC0-1.0", ["title-cc0"]),
]

# Names that may follow "SPDX-License-Identifier:".
SPDX = ("0BSD", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0",
        "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
        "GPL-3.0-or-later", "ISC", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT",
        "MPL-2.0", "Unlicense", "Zlib")
SENTENCES |= {f"spdx-{name}": name for name in SPDX}
RULES += [(name, ["spdx", f"spdx-{name}"]) for name in SPDX]

# A notice's lines may be wrapped anywhere, and a notice may follow a line that
# doesn't end in a full stop: texts are cut both at sentence ends and at lines.
# The full stop of "v. 2.0" ends no sentence.  In a comment of source code, a line
# without letters and digits is an empty one.
STOP = r"(?!(?<=\b[vV])\.\s+\d)[.:;!?]+(?:\s+|$)"
SENTENCE_END = STOP + r"|\n[^\p{L}\p{N}\n]*\n"
LINE_END = r"[.:;!?]*\s*\n\s*|" + STOP


# Where a sentence names the owner, whoever it is.
OWNER = r"(?<=^neither the name of ).+(?= nor the names of )"


def _normal(sentence: Column) -> Column:
    plain = F.btrim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.regexp_replace(plain, OWNER, "owner")


def _identifiers(text: Column, ends: str, known: Column) -> Column:
    """Identifiers of the known sentences of a text, in order."""
    found = F.transform(F.split(text, ends), lambda s: F.element_at(known, _normal(s)))
    return F.filter(found, lambda i: i.isNotNull())


def with_licences(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``licences``, the sorted names of the licences whose notices
    stand in the text, and ``licence_sentences``, the identifiers found in order.
    A null or empty text has none.  Both columns are replaced where they exist."""
    # The same normal form as the texts'.  Spark folds it into a constant when it plans the
    # query; it wouldn't fold a transform, and would build the map again for every sentence.
    known = F.map_from_arrays(
        F.array(*[_normal(F.lit(sentence)) for sentence in SENTENCES.values()]), F.array(*map(F.lit, SENTENCES)))
    text = F.coalesce(F.col(text_col), F.lit(""))
    by_sentence, by_line = (_identifiers(text, ends, known) for ends in (SENTENCE_END, LINE_END))

    def matched(found: Column) -> Column:
        joined = F.concat(F.lit(" "), F.array_join(found, " "), F.lit(" "))
        keys = [f" {' '.join(rule)} " for _, rule in RULES]

        def left(key: str) -> Column:
            """What is left for a rule when longer ones have taken their sentences."""
            rest = joined
            for longer in keys:
                if key in longer and key != longer:
                    rest = F.replace(rest, F.lit(longer), F.lit(" - "))
            return rest

        names = [F.when(F.contains(left(key), F.lit(key)), F.lit(name)) for key, (name, _) in zip(keys, RULES)]
        return F.array_compact(F.array(*names))

    docs = docs.withColumn("_by_sentence", by_sentence).withColumn("_by_line", by_line)
    by_sentence, by_line = F.col("_by_sentence"), F.col("_by_line")
    return docs.withColumns({
        "licences": F.array_sort(F.array_union(matched(by_sentence), matched(by_line))),
        "licence_sentences": F.when(F.size(by_sentence) >= F.size(by_line), by_sentence).otherwise(by_line),
    }).drop("_by_sentence", "_by_line")
