"""Secrets in texts: known forms, and random-looking strings of any form.

Three patterns find the usual forms (assignments, access keys, hexadecimal
strings). Strings without a known form are judged by two Markov models over
characters, one of random strings and one of ordinary identifiers: a string
is reported when its letters follow each other as random ones do.

Both models learn from labelled strings of the corpus itself, a bounded
sample: what the patterns found counts as random, words without digits as
ordinary. A model is a fixed table of character pairs. All work on texts is
done by DataFrame expressions.
"""

import json
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
LEAST_VALUE = 12
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}"
KINDS = ["assign", "access", "hex", "random"]

#: Matches that are gathered together.
BLOCK = 256

MAX_TRAINING_DOCS = 5_000
#: Weight of how common a character is by itself, beside its counts after the one before it.
BACK_OFF = 4.0
CHARACTERS = 128
#: Log-likelihood ratio a string needs per character pair and in all.
LEAST_PER_PAIR, LEAST_IN_ALL = 0.7, 16.0


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, pattern: str, kind: int, accept=None) -> Column:
    """Non-overlapping matches from the left as sorted structs (start, kind, end), in code points.

    Adding to an array copies it, so matches are gathered in blocks and only blocks are added to the whole.
    """
    pieces = F.regexp_extract_all(text, F.lit(rf"\G(?s:.*?)(?:{pattern})"), F.lit(0))  # each ends with its match

    def add(state: Column, piece: Column) -> Column:
        end = state["end"] + F.length(piece)
        match = F.regexp_extract(piece, pattern, 0)
        span = F.struct((end - F.length(match)).alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        good = accept(piece, match) if accept else None
        spans = F.concat(state["spans"], F.array(span))
        return F.struct(end.alias("end"), (F.when(good, spans).otherwise(state["spans"]) if accept else spans).alias("spans"))

    span_type = "struct<start:int,kind:int,end:int>"

    def add_block(state: Column, block: Column) -> Column:
        begun = F.struct(state["end"].alias("end"), F.array().cast(f"array<{span_type}>").alias("spans"))
        return _with(F.reduce(block, begun, add), lambda b: F.struct(
            b["end"].alias("end"), F.concat(state["blocks"], F.array(b["spans"])).alias("blocks")
        ))

    def in_blocks(all_pieces: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(all_pieces) / F.lit(BLOCK)).cast("int"))
        blocks = F.transform(numbers, lambda i: F.slice(all_pieces, i * BLOCK + 1, BLOCK))
        begun = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{span_type}>>").alias("blocks"))
        return F.reduce(blocks, begun, add_block, lambda s: F.flatten(s["blocks"]))

    return _with(pieces, in_blocks)


def known_forms(text: Column) -> Column:
    """Spans of assignments with a value of 12 or more characters, access keys and hexadecimal strings."""
    return F.array_sort(F.concat(
        _spans(text, ASSIGNMENT, 0, lambda piece, _: F.length(F.regexp_extract(piece, ASSIGNMENT, 2)) >= LEAST_VALUE),
        _spans(text, ACCESS_KEY, 1),
        _spans(text, HEX, 2),
    ))


def _pairs(string: Column) -> Column:
    """Character pairs of an ASCII string as numbers."""
    codes = F.transform(F.split(string, ""), lambda c: F.ascii(c))
    codes = F.filter(codes, lambda c: c > 0)
    return F.zip_with(
        F.slice(codes, 1, F.greatest(F.size(codes) - 1, F.lit(0))), F.slice(codes, 2, F.greatest(F.size(codes), F.lit(0))),
        lambda a, b: a * CHARACTERS + b,
    )


def labelled_strings(docs: DataFrame) -> DataFrame:
    """(string, is_random) from at most about ``MAX_TRAINING_DOCS`` documents."""
    usable = docs.where(F.col("text").isNotNull())
    rate = MAX_TRAINING_DOCS / max(1, usable.count())
    sample = usable.where(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1_000_000)) < rate * 1_000_000)
    known = F.concat(*[F.regexp_extract_all("text", F.lit(p), F.lit(0)) for p in (ACCESS_KEY, HEX)])
    ordinary = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_-])[A-Za-z]{6,}(?![A-Za-z0-9+/_-])"), F.lit(0))
    return sample.select(F.explode(known).alias("string"), F.lit(True).alias("is_random")).union(
        sample.select(F.explode(ordinary), F.lit(False))
    )


def fit(labelled: DataFrame) -> list[float]:
    """Log-likelihood ratio, random against ordinary, of every character pair given its first character."""
    counts = labelled.select("is_random", F.explode(_pairs(F.col("string"))).alias("pair")).groupBy("is_random", "pair").count()
    letters = [c for c in range(CHARACTERS) if chr(c).isalnum() or chr(c) in "+/_-"]
    tables = {True: [0] * CHARACTERS**2, False: [0] * CHARACTERS**2}
    for r in counts.collect():  # at most two rows for each pair of characters
        tables[r["is_random"]][r["pair"]] = r["count"]

    def likelihood(table: list[int]) -> dict[tuple[int, int], float]:
        single = {b: 0.5 + sum(table[a * CHARACTERS + b] for a in letters) for b in letters}
        every = sum(single.values())
        after = {a: sum(table[a * CHARACTERS : (a + 1) * CHARACTERS]) for a in letters}
        return {
            (a, b): log((table[a * CHARACTERS + b] + BACK_OFF * single[b] / every) / (after[a] + BACK_OFF))
            for a in letters for b in letters
        }

    random, ordinary = likelihood(tables[True]), likelihood(tables[False])
    ratio = [0.0] * CHARACTERS**2
    for (a, b), value in random.items():
        ratio[a * CHARACTERS + b] = value - ordinary[a, b]
    return ratio


def random_strings(text: Column, ratio: list[float]) -> Column:
    """Spans of strings of 16 or more characters that look random to the models."""
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in ratio])), "array<double>")

    def looks_random(_: Column, string: Column) -> Column:
        total = F.reduce(_pairs(string), F.lit(0.0), lambda s, pair: s + F.get(table, pair))
        return (total >= LEAST_IN_ALL) & (total >= LEAST_PER_PAIR * (F.length(string) - 1))

    return _spans(text, CANDIDATE, 3, looks_random)


def scan(docs: DataFrame, ratio: list[float]) -> DataFrame:
    """(doc_id, known, added): spans (start, kind, end) by place in the whole text, ``kind`` as in ``KINDS``.

    ``added`` has the random-looking strings that are not already a known
    span. Null and empty texts have no spans; every row is returned.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", known_forms(text).alias("known"), random_strings(text, ratio).alias("random"))
    place = lambda s: s["start"].cast("long") * (1 << 31) + s["end"]
    new = F.array_except(F.transform("random", place), F.transform("known", place))
    return found.select("doc_id", "known", F.transform(new, lambda p: F.struct(
        F.shiftright(p, 31).cast("int").alias("start"), F.lit(3).alias("kind"), p.bitwiseAND((1 << 31) - 1).cast("int").alias("end")
    )).alias("added"))


def describe(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
