"""Quality rules whose limits follow each language and source.

Fixed cutoffs treat a forum like a newspaper. Here the limit of each measure
comes from how that measure is spread among the documents of the same
language and source: KLL quantile sketches are built per (lang, source) and
merged per language. A document is rejected when a measure lies far outside
the middle half of its group, so a group without outliers loses nothing.

Sketches merge, so a source holding a third of all rows is summarised in
parallel and no group is ever gathered in one place.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.store import stored

SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(0x80, 0xC0))

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A group of so many documents has as much say in its limits as its whole language; more documents, more say.
EVEN_GROUP = 200
#: How many interquartile ranges beyond the upper quartile a measure may lie.
FENCE = 4.0
#: Measure -> the least spread assumed, so that near-constant groups keep slightly odd documents.
LEAST_SPREAD = {"symbol_rate": 0.01, "capital_rate": 0.03, "duplicate_rate": 0.05, "repeat_rate": 0.05, "word_length": 0.75}


def _repeated_words(words: list[bytes]) -> int:
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen, again = set(), set()
    for w in windows:
        (again if w in seen else seen).add(w)
    n = end = 0
    for i, w in enumerate(windows):
        if w in again:
            n += i + 3 - max(i, end)
            end = i + 3
    return n


def _measure(text: str | None) -> tuple[int, ...]:
    data = (text or "").encode("utf-8", "replace")
    words = data.split()  # for bytes: runs without space, \t, \n, \v, \f or \r
    lines = [x for x in data.split(b"\n") if x.strip()]
    return (
        len(words),
        len(data.translate(None, _SPACE + _CONTINUATION)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        _repeated_words(words),
        len(data) - len(data.translate(None, _CAPITALS)),
        len(lines),
    )


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]


def text_counts(text: Column) -> Column:
    """Word, symbol, line and repetition counts of a whole text (null counts as empty)."""

    @F.pandas_udf(", ".join(f"{c} long" for c in _COUNTS))
    def counts(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_measure(t) for t in texts], columns=_COUNTS)

    return counts(text)


def _rates() -> dict[str, Column]:
    chars, words, lines = (F.greatest(F.col(c), F.lit(1)) for c in ("word_chars", "n_words", "n_lines"))
    return {
        "symbol_rate": F.col("n_symbols") / chars,
        "capital_rate": F.col("n_capitals") / chars,
        "duplicate_rate": F.col("n_dup_lines") / lines,
        "repeat_rate": F.col("n_repeat_words") / words,
        "word_length": F.col("word_chars") / words,
    }


def group_limits(measured: DataFrame) -> DataFrame:
    """Upper limit of every measure per (lang, source), from mergeable quantile sketches.

    The sketch of a few documents says little, so a group's own limit is mixed
    with that of its language, by a weight that rises steadily with its size.
    """
    names = list(LEAST_SPREAD)
    sketches = measured.where(~F.col("base_failed")).groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in names]
    )
    merged = sketches.groupBy(F.col("lang").alias("of_lang")).agg(
        *[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in names]
    )

    def fence(sketch: str, m: str) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
        return high + FENCE * F.greatest(high - low, F.lit(LEAST_SPREAD[m]))

    def limit(m: str) -> Column:
        own = F.col("n") / (F.col("n") + EVEN_GROUP)
        return own * fence(m, m) + (1 - own) * fence(f"lang_{m}", m)

    return sketches.join(merged, F.col("lang").eqNullSafe(F.col("of_lang"))).select(
        F.col("lang").alias("g_lang"), F.col("source").alias("g_source"), *[limit(m).alias(f"max_{m}") for m in names]
    )


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    ``base_failed`` is true under 50 words or when over half the words lie in
    repeated three-word windows. ``kept`` is false for those and for
    documents with a measure beyond their group's limit. Null texts count as
    empty; null languages and sources form groups of their own. Ties and
    repeated rows are judged row by row; other columns are ignored.
    """
    counted = docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("c")).select(
        "doc_id", "lang", "source", "c.*"
    )
    measured = stored(
        counted.withColumn(
            "base_failed",
            (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        ).withColumns(_rates()),
        "quality-measures",
    )
    limits = group_limits(measured)
    joined = measured.join(
        limits, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left"
    )
    broken = F.filter(
        F.array(*[F.when(F.col(m) > F.col(f"max_{m}"), F.lit(m)) for m in LEAST_SPREAD]), lambda x: x.isNotNull()
    )
    return joined.withColumn("broken_rules", broken).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules",
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns.

    Rejected ids are anti-joined, so a row without an id (which no join can
    match) stays.
    """
    rejected = judge(docs).where(~F.col("kept")).select("doc_id").distinct().hint("shuffle_hash")  # no sort of texts
    return docs.join(rejected, "doc_id", "left_anti")
