"""Licence notices: single lines, wrapped notices, order of sentences, odd rows."""

import re

from regionlens.llm.licences import RULES, SENTENCES, STOP, with_licences

# As their publishers word them.
PUBLISHED = {
    "MIT": """Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.""",
    "ISC": """Copyright <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "Apache-2.0": """Copyright [yyyy] [name of copyright owner]

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at""",
    "GPL-3.0-or-later": """Copyright (C) <year>  <name of author>

This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,""",
    "GPL-2.0-or-later": """Copyright (C) <year>  <name of author>

This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
the following disclaimer in the documentation and/or other materials provided with the distribution.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "CC-BY-NC-4.0": """This work is licensed under the Creative Commons Attribution-NonCommercial 4.0
International License. To view a copy of this license, visit""",
    "CC-BY-4.0": """This work is licensed under the Creative Commons Attribution 4.0 International License.
To view a copy of this license, visit""",
    "CC-BY-SA-4.0": """This work is licensed under the Creative Commons Attribution-ShareAlike 4.0
International License. To view a copy of this license, visit""",
    "CC0-1.0": """To the extent possible under law, the author(s) have dedicated all copyright and related and
neighboring rights to this software to the public domain worldwide. This software is distributed without
any warranty.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.\n\nAnyone is free to copy,",
}
PUBLISHED |= {
    "LGPL-2.1-or-later": """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU Affero General Public License as published
by the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
    "LGPL-3.0": """                   GNU LESSER GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc.""",
    "Zlib": "SPDX-License-Identifier: Zlib",
}
PUBLISHED["BSD-3-Clause"] = PUBLISHED["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""


def wrapped(*keys):
    words = ". ".join(SENTENCES[k] for k in keys).split(" ")
    return "\n".join(" ".join(words[i:i + 9]) for i in range(0, len(words), 9)) + "."


def test_notices(spark):
    cases = [
        ("Some text\nReleased under the MIT License.\nMore", ["MIT"]),
        ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("x. This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
        ("LICENSED under the Apache License, version 2.0.\nReleased under the MIT License.", ["Apache-2.0", "MIT"]),
        (wrapped("mit-grant", "mit-notice"), ["MIT"]),
        (wrapped("mit-notice", "mit-grant"), []),
        (wrapped("bsd-grant", "bsd-source", "bsd-binary"), ["BSD-2-Clause"]),
        ("We were licensed to sell.", []), ("", []), (None, []), (". " * 100_000, []),
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, (t, _) in enumerate(cases)], "doc_id long, text string, licences int")
    got = {r.doc_id: r.licences for r in with_licences(docs).collect()}
    assert [got[i] for i in range(len(cases))] == [names for _, names in cases]
    assert with_licences(docs.limit(0)).count() == 0


def test_published_notices(spark):
    comments = {name: "/*\n" + "\n".join(f" * {line}".rstrip() for line in text.split("\n")) + "\n */"
                for name, text in PUBLISHED.items()}
    rows = [*PUBLISHED.items(), *comments.items()]
    for r in with_licences(spark.createDataFrame(rows, "name string, text string")).collect():
        # The notice of two clauses stands in that of three, which takes it.
        assert r.licences == [r.name], r.text


def test_every_rule_can_match(spark):
    assert not [key for key, sentence in SENTENCES.items() if re.search(STOP, sentence)]
    docs = spark.createDataFrame([(name, wrapped(*rule)) for name, rule in RULES], "name string, text string")
    assert all(r.name in r.licences for r in with_licences(docs).collect())


def test_longest_rule_takes_its_sentences_and_names_vary(spark):
    named = PUBLISHED["BSD-3-Clause"].replace("the copyright holder", "the NumPy Developers")
    both = PUBLISHED["BSD-3-Clause"] + "\n\n" + PUBLISHED["BSD-2-Clause"]
    rows = [(named, ["BSD-3-Clause"]), (both, ["BSD-2-Clause", "BSD-3-Clause"]), ("Apache License\nVersion 2.0, January 2004", ["Apache-2.0"]),
            ("// SPDX-License-Identifier: GPL-2.0-only\nint x;", ["GPL-2.0-only"]), ("MIT", [])]
    for r in with_licences(spark.createDataFrame(rows, "text string, expected array<string>")).collect():
        assert r.licences == r.expected, r.text
