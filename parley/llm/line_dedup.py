"""Removing passages that repeat across documents, by winnowing over line hashes.

A window is a run of consecutive lines that holds at least ``MIN_WORDS``
words and no more lines than that takes. The smallest line hash of a window
is its fingerprint: equal windows always choose equal fingerprints, so only
windows whose fingerprint occurs at several positions can repeat, and just
those are compared. Each repeated window is joined with its first occurrence
in (doc_id, line) order and the lines of every later one go. Neighbouring
windows overlap, so a match extends both ways as far as the run repeats.

The first occurrence of every line stays somewhere, and no two occurrences
are ever paired with each other, only with the first.
"""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from xxhash import xxh64_intdigest

from parley.llm.store import stored

MIN_WORDS = 10


def _hash(data: bytes) -> int:
    return xxh64_intdigest(data) - (1 << 63)


def windows(text: str | None, min_words: int = MIN_WORDS) -> set[tuple[int, int, int, int, int]]:
    """(fingerprint, its line, window hash, first line, last line) of every window of a whole text.

    Lines are compared without surrounding white space; blank lines count
    for nothing. From each line one window goes forwards and one backwards.
    """
    lines = [(i, x) for i, line in enumerate((text or "").encode("utf-8", "replace").split(b"\n")) if (x := line.strip())]
    hashes, words = [_hash(x) for _, x in lines], [len(x.split()) for _, x in lines]
    spans, low, held = set(), 0, 0
    for high, n in enumerate(words):  # the window from each line forwards, for all whose window ends here
        held += n
        while held >= min_words:
            spans.add((low, high))
            held -= words[low]
            low += 1
    high, held = len(words) - 1, 0
    for low in range(len(words) - 1, -1, -1):
        held += words[low]
        while held >= min_words:
            spans.add((low, high))
            held -= words[high]
            high -= 1
    found = set()
    for low, high in spans:
        at = min(range(low, high + 1), key=hashes.__getitem__)
        key = hashes[low] if low == high else _hash(b"\n".join(x for _, x in lines[low : high + 1]))
        found.add((hashes[at], lines[at][0], key, lines[low][0], lines[high][0]))
    return found


def _window_rows(docs: DataFrame, min_words: int) -> DataFrame:
    fields = [("print", LongType()), ("at", IntegerType()), ("key", LongType()), ("low", IntegerType()), ("high", IntegerType())]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32()]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, found = [], []
            for i, text in enumerate(batch.column(1)):
                own = windows(text.as_py(), min_words)
                owner.extend([i] * len(own))
                found.extend(own)
            columns = zip(*found) if found else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, columns, kinds)],
                names=["doc_id", *(n for n, _ in fields)],
            )

    schema = StructType([docs.schema["doc_id"], *(StructField(*f) for f in fields)])
    return docs.select("doc_id", "text").where(F.col("doc_id").isNotNull()).mapInArrow(rows, schema)


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(doc_id, cuts): for each document with a repeated passage, the line ranges to remove."""
    found = stored(_window_rows(docs, min_words), "line-windows")
    several = found.groupBy("print").agg(
        (F.min("doc_id") != F.max("doc_id")).alias("docs"), (F.min("at") != F.max("at")).alias("lines")
    ).where("docs or lines").select("print")
    may_repeat = found.join(several, "print", "left_semi").select("key", "doc_id", "low", "high")
    first = may_repeat.groupBy("key").agg(F.min(F.struct("doc_id", "low")).alias("first"))
    later = may_repeat.join(first, "key").where(F.struct("doc_id", "low") != F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set(F.struct("low", "high")).alias("cuts"))


def _without(text: Column, cuts: Column) -> Column:
    @F.pandas_udf("text string, n_removed_lines int")
    def cleaned(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for t, cut in zip(texts, ranges):
            if t is None or cut is None:
                out.append((t, 0))
                continue
            gone = {i for c in cut for i in range(c["low"], c["high"] + 1)}
            out.append(("\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone), len(gone)))
        return pd.DataFrame(out, columns=["text", "n_removed_lines"])

    return cleaned(text, cuts)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with later repeats of passages cut from ``text``, and ``n_removed_lines``.

    Every row stays, one without anything new with an empty text. Null and
    empty texts and rows without a doc_id pass unchanged; rows that share a
    doc_id count as one document and lose the same lines.
    """
    cuts = repeated_lines(docs, min_words).toDF("cut_id", "cuts").hint("shuffle_hash")
    joined = docs.join(cuts, docs["doc_id"] == cuts["cut_id"], "left")
    others = F.struct(*[docs[c] for c in docs.columns if c not in ("text", "n_removed_lines")])
    return joined.select(others.alias("row"), _without(docs["text"], cuts["cuts"]).alias("new")).select(
        *[F.col("new.text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c != "n_removed_lines"],
        "new.n_removed_lines",
    )
