"""Tokenisation against the tokenizers library, and licences."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parley.llm import bpe, license_scan
from tests.llm.conftest import ODD


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_encoding_equals_the_library(vocabulary_path):
    encoder, library = bpe.Encoder(bpe.read_vocabulary(vocabulary_path)), Tokenizer.from_file(vocabulary_path)
    rng, letters = random.Random(1), "aAbz'sSt re ll VE 019é É ñ ß İı Σσς ﬁ ǅ \t\n\x85\xa0 中文 ①½٣ 👍🏽 é \x00 !?.,-_ हिन्दी"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(16))) for _ in range(5000)]
    texts += ["a <|endoftext|>B<|startoftext|>", "<|endoftext|>", "internationalisation's", "", "x" * 5000]
    for text, (ids, decoded) in zip(texts, encoder.encode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, ascii(text)
        assert decoded == library.decode(want, skip_special_tokens=False)


def test_words_may_be_forgotten(vocabulary_path, monkeypatch):
    monkeypatch.setattr(bpe, "_CACHE_SIZE", 20)
    monkeypatch.setattr(bpe, "_TOGETHER", 50)
    texts = [f"some words {i % 7} repeated {i}" for i in range(200)]
    encoder, fresh = bpe.Encoder(bpe.read_vocabulary(vocabulary_path)), bpe.Encoder(bpe.read_vocabulary(vocabulary_path))
    assert list(encoder.encode(texts)) == [next(fresh.encode([t])) for t in texts]


def test_encoding_odd_documents(documents, vocabulary_path):
    docs = documents(ODD, repeat=2)
    rows = docs.select("doc_id", bpe.encode(F.col("text"), bpe.read_vocabulary(vocabulary_path)).alias("e")).collect()
    assert len(rows) == 2 * len(ODD)
    assert all((len(r.e.ids), r.e.decoded) == (0, "") for r in rows if r.doc_id < 3)


def test_licences(documents):
    bsd = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met"""
    texts = {
        "Fine.\nLicensed under the Apache License, Version 2.0.\nEnd": ["Apache-2.0"],
        "Released under the MIT License. Licensed under CC BY-NC 4.0.": ["MIT", "CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0"],
        "# SPDX-License-Identifier: MIT": ["MIT"],
        "I have no licence to speak of. A license is a license": [],
        bsd.replace("\n", " ") + ": Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.": ["BSD-2-Clause"],
    }
    got = {r.doc_id: r.licences for r in license_scan.scan(documents([*texts, *ODD])).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())
    assert all(got[i + len(texts)] == [] for i in range(len(ODD)))


MIT = """MIT License

Copyright (c) <year> <copyright holders>

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE.
"""
ISC = """Copyright <year> <owner>

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
AND FITNESS.
"""
BSD_2 = """Copyright <year> <copyright holder>

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_3 = BSD_2 + """
3. Neither the name of the copyright holder nor the names of its contributors
   may be used to endorse or promote products derived from this software
   without specific prior written permission.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""


def test_wrapped_licence_texts(documents):
    published = {MIT: "MIT", MIT.partition("\n\n")[2]: "MIT", ISC: "ISC", BSD_2: "BSD-2-Clause", BSD_3: "BSD-3-Clause", MPL: "MPL-2.0"}
    cases = {}
    for text, name in published.items():
        cases[text] = cases[text.replace("\n", "\r\n")] = cases[text.replace("\n\n", "\n")] = name
        for mark in ("# ", " * ", "// ", ";; "):
            cases["".join(f"{mark}{line}\n" for line in text.splitlines())] = name
    got = {r.doc_id: r.licences for r in license_scan.scan(documents(list(cases))).collect()}
    assert [got[i] for i in range(len(cases))] == [[name] for name in cases.values()]


def test_every_known_sentence_is_found(documents):
    known = [(p, name) for name, plain in license_scan.SENTENCES.items() for p in plain]
    got = {r.doc_id: r.sentence_ids for r in license_scan.scan(documents([f"Fine.\n{p.capitalize()}.\nEnd" for p, _ in known])).collect()}
    assert [got[i] for i in range(len(known))] == [[name] for _, name in known]


def test_licence_tags_notices_and_headings(documents):
    notice = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation, either version {} of the License, or
(at your option) any later version."""
    cases = {
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "/* SPDX-License-Identifier: GPL-2.0+ */": ["GPL-2.0"],
        "SPDX-License-Identifier: LGPL-3.0-only": ["LGPL-3.0"],
        "# SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR BSL-1.0": ["GPL-2.0", "BSL-1.0"],
        notice.format("", 3): ["GPL-3.0"],
        notice.format("Lesser ", 3): ["LGPL-3.0"],
        "        Apache License\n   Version 2.0, January 2004\n  http://www.apache.org/licenses/": ["Apache-2.0"],
        "    GNU GENERAL PUBLIC LICENSE\n      Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "License: MIT": ["MIT"],
        "Released under the MIT license (see LICENSE).": ["MIT"],
        "License: see below": [],
        "License: MIT is what others chose": [],
    }
    got = {r.doc_id: r.licences for r in license_scan.scan(documents(list(cases))).collect()}
    assert [got[i] for i in range(len(cases))] == list(cases.values())
