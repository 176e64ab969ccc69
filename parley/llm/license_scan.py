"""Licences named or quoted in texts, recognised sentence by sentence.

A text is brought to a plain form and searched for known licence sentences,
whether they stand on one line or are wrapped over several. What remains of a text is a short sequence of sentence
identifiers, which is matched against ordered rules: a rule holds when its
identifiers appear in that order, whatever stands between. Longer rules come
first, so a quoted BSD text with three clauses isn't taken for one with two.
Licence tags, such as SPDX expressions, are read by their own form.

Everything happens within a row, as DataFrame expressions; no rows move.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Identifier -> sentences in plain form (lower case, single spaces, no punctuation but inner points).
SENTENCES = {
    "mit-name": ["released under the mit license", "licensed under the mit license", "this project is licensed under the mit license",
                 "the mit license", "mit license", "spdx license identifier mit"],
    "mit-grant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"],
    "mit-notice": ["the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"],
    "as-is": ["the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement"],
    "isc-grant": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
                  "released under the isc license", "licensed under the isc license", "isc license", "spdx license identifier isc"],
    "apache-name": ["licensed under the apache license version 2.0", "licensed under the apache license version 2.0 the license",
                    "released under the apache license version 2.0", "released under the apache license 2.0", "apache license version 2.0 january 2004", "spdx license identifier apache 2.0"],
    "apache-use": ["you may not use this file except in compliance with the license"],
    "bsd-grant": ["redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"],
    "bsd-source": ["redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"],
    "bsd-binary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution"],
    "bsd-endorse": ["neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "bsd-2-name": ["licensed under the bsd 2 clause license", "released under the bsd 2 clause license", "bsd 2 clause license", "spdx license identifier bsd 2 clause"],
    "bsd-3-name": ["licensed under the bsd 3 clause license", "released under the bsd 3 clause license", "bsd 3 clause license", "spdx license identifier bsd 3 clause"],
    "gpl-3-name": ["this work is licensed under the gnu general public license version 3", "licensed under the gnu general public license version 3",
                   "released under the gnu general public license version 3", "spdx license identifier gpl 3.0 only", "spdx license identifier gpl 3.0 or later",
                   "gnu general public license version 3 29 june 2007",
                   "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "gpl-2-name": ["this work is licensed under the gnu general public license version 2", "licensed under the gnu general public license version 2",
                   "released under the gnu general public license version 2", "spdx license identifier gpl 2.0 only", "spdx license identifier gpl 2.0 or later",
                   "gnu general public license version 2 june 1991",
                   "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version"],
    "lgpl-3-name": ["gnu lesser general public license version 3 29 june 2007", "licensed under the gnu lesser general public license version 3",
                    "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "lgpl-2.1-name": ["gnu lesser general public license version 2.1 february 1999", "licensed under the gnu lesser general public license version 2.1",
                      "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2.1 of the license or at your option any later version"],
    "agpl-3-name": ["gnu affero general public license version 3 19 november 2007", "licensed under the gnu affero general public license version 3",
                    "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version"],
    "unlicense": ["this is free and unencumbered software released into the public domain"],
    "mpl-name": ["this source code form is subject to the terms of the mozilla public license v. 2.0", "licensed under the mozilla public license version 2.0", "mozilla public license version 2.0",
                 "spdx license identifier mpl 2.0"],
    "cc-by-name": ["licensed under cc by 4.0", "this work is licensed under cc by 4.0", "this work is licensed under a creative commons attribution 4.0 international license"],
    "cc-by-sa-name": ["licensed under cc by sa 4.0", "this work is licensed under cc by sa 4.0", "this work is licensed under a creative commons attribution sharealike 4.0 international license"],
    "cc-by-nc-name": ["licensed under cc by nc 4.0", "this work is licensed under cc by nc 4.0", "this work is licensed under a creative commons attribution noncommercial 4.0 international license"],
    "cc0-name": ["licensed under cc0 1.0", "released under cc0 1.0", "cc0 1.0 universal", "spdx license identifier cc0 1.0"],
}

#: (licence, identifiers in order, licences that this rule rules out); the first rules are the most specific.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"], []),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"], ["BSD-3-Clause"]),
    ("MIT", ["mit-grant", "mit-notice"], []),
    ("Apache-2.0", ["apache-name"], []),
    ("MIT", ["mit-name"], []),
    ("ISC", ["isc-grant"], []),
    ("BSD-2-Clause", ["bsd-2-name"], []),
    ("BSD-3-Clause", ["bsd-3-name"], []),
    ("GPL-3.0", ["gpl-3-name"], []),
    ("GPL-2.0", ["gpl-2-name"], []),
    ("LGPL-3.0", ["lgpl-3-name"], []),
    ("LGPL-2.1", ["lgpl-2.1-name"], []),
    ("AGPL-3.0", ["agpl-3-name"], []),
    ("Unlicense", ["unlicense"], []),
    ("MPL-2.0", ["mpl-name"], []),
    ("CC-BY-4.0", ["cc-by-name"], []),
    ("CC-BY-SA-4.0", ["cc-by-sa-name"], []),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"], []),
    ("CC0-1.0", ["cc0-name"], []),
]


#: Between two words of a sentence: a space or one line break, with the comment mark of the next line.
_BETWEEN = r"(?: ?\n[ ;:]*| )"
#: Any known sentence from the beginning of a line or sentence to the end of one; the longest goes first.
_KNOWN = (
    r"(?:^|\n|[.;:][ \n]) ?("
    + "|".join(
        p.replace(".", r"\.").replace(" ", _BETWEEN)
        for p in sorted((p for plain in SENTENCES.values() for p in plain), key=len, reverse=True)
    )
    + r")(?=(?: see [a-z0-9. ]{1,80}?)? ?(?:\n|\z|[.;:]+(?:[ \n]|\z)))"  # "(see LICENSE)" may follow
)

_ID = r"[A-Za-z0-9][A-Za-z0-9.+-]*"
#: One or more identifiers joined by operators, with or without brackets.
_EXPRESSION = rf"(\(*{_ID}\)*(?:[ \t]+(?i:and|or|with)[ \t]+\(*{_ID}\)*)*)"


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a whole text, in order.

    A sentence may be wrapped over lines, as in licence files and source
    headers, but not run across an empty line.
    """
    names = F.create_map(*[F.lit(x) for name, plain in SENTENCES.items() for p in plain for x in (p, name)])
    plain = F.replace(F.regexp_replace(F.lower(text), r"[^a-z0-9.;:\n]+", " "), F.lit("identifier: "), F.lit("identifier "))
    return F.transform(F.regexp_extract_all(plain, F.lit(_KNOWN), F.lit(1)), lambda s: F.element_at(names, F.regexp_replace(s, _BETWEEN, " ")))


def licences(ids: Column) -> Column:
    """Licences whose rule the sequence of sentence identifiers meets, in the order of the rules."""
    sequence = F.concat(F.lit(" "), F.array_join(ids, " "), F.lit(" "))
    met: dict[str, Column] = {}
    found = []
    for name, rule, unless in RULES:
        holds = sequence.rlike(".*".join(f" {i}(?= )" for i in rule))
        for other in unless:
            holds = holds & ~met[other]
        met[name] = met[name] | holds if name in met else holds
        found.append(F.when(holds, F.lit(name)))
    return F.array_distinct(F.filter(F.array(*found), lambda x: x.isNotNull()))


def tagged(text: Column) -> Column:
    """Licences in ``SPDX-License-Identifier:`` expressions, and known ones on lines ``License: ...``.

    All alternatives of an expression are listed, exceptions are not. Versions
    count without ``+``, ``-only`` and ``-or-later``.
    """
    spellings = {name.lower(): name for name, _, _ in RULES}
    known = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])

    def names(tag: str, end: str) -> Column:
        plain = F.regexp_replace(
            F.array_join(F.regexp_extract_all(text, F.lit(tag + r"[ \t]*:[ \t]*" + _EXPRESSION + end), F.lit(1)), " or "),
            rf"(?i)[ \t]with[ \t]+\(*{_ID}|[()]", "",
        )
        ids = F.filter(F.split(plain, r"(?i)[ \t]+(?:(?:and|or)[ \t]+)?"), lambda i: i != "")
        return F.transform(ids, lambda i: F.regexp_replace(i, r"(?i)(?:\+|-only|-or-later)$", ""))

    spdx = F.transform(names("(?i:SPDX-License-Identifier)", ""), lambda i: F.coalesce(F.try_element_at(known, F.lower(i)), i))
    lines = F.transform(names(r"(?m)^[^A-Za-z0-9\n]*(?i:licen[sc]e)", r"(?=[^A-Za-z0-9\n]*$)"), lambda i: F.try_element_at(known, F.lower(i)))
    return F.concat(spdx, F.filter(lines, lambda i: i.isNotNull()))


def scan(docs: DataFrame) -> DataFrame:
    """One row per document: (doc_id, licences, sentence_ids).

    Null and empty texts, and texts without a known sentence, have empty
    lists. Repeated sentences stay repeated in ``sentence_ids``; licences are
    listed once.
    """
    found = docs.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentence_ids"),
                        F.coalesce(tagged(F.col("text")), F.array().cast("array<string>")).alias("tagged"))
    both = F.array_distinct(F.concat(licences(F.col("sentence_ids")), "tagged"))
    return found.select("doc_id", both.alias("licences"), "sentence_ids")
