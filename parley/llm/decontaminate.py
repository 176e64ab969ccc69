"""Benchmark passages in training documents, by a positional inverted index.

Every window of consecutive benchmark words is a phrase to look for. The
index stores where training documents hold the two rarest words of each
window (document, position, nearby words). Shifted by the word's place in the
window, both lists hold the positions where the phrase would begin; where
they meet, the nearby words decide between an exact phrase and a near match.
Common words are never stored, whatever share of the corpus they make up.

Phrases are taken in blocks of at most ``BLOCK`` windows, so what is
broadcast to the document scan is bounded for any benchmark. All steps are
DataFrame expressions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parley.llm.store import stored

WINDOW = 10
#: Words by which a near match may be longer or shorter, and the share of its window's words that it must hold.
SLACK, CLOSE = 2, 0.8
BLOCK = 200_000
STRETCH = 32

_BETWEEN = r"\x00-\x2F\x3A-\x60\x7B-\x7F"  # what stands between words, once A-Z are in lower case
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(text: Column) -> Column:
    """Words of a whole text: runs of ASCII letters and digits and of any other script, A-Z in lower case."""
    ascii_only = F.octet_length(text) == F.length(text)
    lower = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    spaced = F.trim(F.regexp_replace(lower, rf"[{_BETWEEN}]{{2,}}|[{_BETWEEN}&&[^ ]]", " "))
    return F.when(spaced != "", F.split(spaced, " ")).otherwise(F.array().cast("array<string>"))


def windows(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Distinct windows of all items: (phrase, n, item_ids); an item of fewer words is one window."""
    spelled = items.select(F.col("item_id").cast("string").alias("item_id"), words(F.col("text")).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    phrases = spelled.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, size))).alias("terms"))
    return phrases.groupBy("terms").agg(F.collect_set("item_id").alias("item_ids")).select(
        F.concat_ws(" ", "terms").alias("phrase"), "terms", "item_ids"
    )


def _anchored(phrases: DataFrame, docs: DataFrame, slack: int) -> DataFrame:
    """Each window with the two rarest of its words that the corpus has, and their places in it."""
    terms = phrases.select("phrase", F.posexplode("terms").alias("at", "term"))
    vocabulary = F.broadcast(terms.select("term").distinct())
    counts = docs.select(F.explode(words(F.col("text"))).alias("term")).join(vocabulary, "term").groupBy("term").count()
    ranked = terms.join(F.broadcast(counts), "term").groupBy("phrase").agg(
        F.count(F.lit(1)).alias("known"), F.array_sort(F.collect_list(F.struct("count", "term", "at"))).alias("rare")
    )
    # A window with a word that the corpus lacks occurs nowhere as it is.
    least = F.ceil(F.size("terms") * F.lit(CLOSE)) if slack else F.size("terms")
    return phrases.join(ranked, "phrase").where(F.col("known") >= least).select(
        "phrase", F.size("terms").alias("n"), F.col("rare")[0].alias("first"),
        F.get("rare", F.least(F.size("rare"), F.lit(2)) - 1).alias("second"),
    )


def _postings(anchors: DataFrame, docs: DataFrame, size: int) -> DataFrame:
    """Where documents hold the anchor words: (term, doc_id, at, from, near), ``near`` beginning at word ``from``.

    The empty term stands behind the last word of every document, so its
    place is the document's length.
    """
    terms = anchors.select("first.term", F.lit(True).alias("rarest")).union(anchors.select("second.term", F.lit(False)))
    terms = terms.union(docs.sparkSession.createDataFrame([("", False)], terms.schema))
    terms = terms.groupBy("term").agg(F.max("rarest").alias("rarest"))
    spelled = docs.select("doc_id", words(F.col("text")).alias("w"))
    placed = spelled.select("doc_id", "w", F.posexplode(F.concat("w", F.array(F.lit("")))).alias("at", "term"))
    start = F.greatest(F.col("at") - size + 1, F.lit(0))
    return placed.join(F.broadcast(terms), "term").select(
        "term", "doc_id", "at", start.alias("from"), F.when(F.col("rarest"), F.slice("w", start + 1, 2 * size - 1)).alias("near")
    )


def _meet(anchors: DataFrame, postings: DataFrame, slack: int) -> DataFrame:
    """Where both shifted lists of a window agree on its start, give or take ``slack`` words, and enough words are there.

    Starts meet in stretches of ``STRETCH`` words; only those near the border of one are looked for in two.
    """

    def starts(anchor: str) -> DataFrame:
        place = anchors.select("phrase", "n", F.col(f"{anchor}.term").alias("term"), F.col(f"{anchor}.at").alias("place"))
        return postings.join(F.broadcast(place), "term").withColumn("start", F.col("at") - F.col("place"))

    stretch = lambda start: F.floor(start / F.lit(STRETCH))
    second = starts("second").select("phrase", "doc_id", F.col("start").alias("other"), F.explode(F.array_distinct(
        F.array(stretch(F.col("start") - slack), stretch(F.col("start") + slack))
    )).alias("stretch"))
    first = starts("first").where(F.col("start") >= -slack).withColumn("stretch", stretch(F.col("start")))
    found = first.join(second, ["phrase", "doc_id", "stretch"]).where(F.abs(F.col("start") - F.col("other")) <= slack)

    def words_from(start: Column, n: Column) -> Column:
        before = F.least(start - F.col("from"), F.lit(0))  # words of the stretch that lie before those at hand
        return F.slice("near", F.greatest(start - F.col("from"), F.lit(0)) + 1, F.greatest(n + before, F.lit(0)))

    exact = (F.col("start") >= 0) & (F.concat_ws(" ", words_from(F.col("start"), F.col("n"))) == F.col("phrase"))
    terms = F.array_distinct(F.split("phrase", " "))
    around = words_from(F.col("start") - slack, F.col("n") + 2 * slack)
    close = F.size(F.array_intersect(terms, around)) >= F.ceil(F.size(terms) * F.lit(CLOSE))
    return found.select("doc_id", "phrase", "start", "n", exact.alias("exact"), close.alias("close")).where(
        "exact or close" if slack else "exact"
    ).drop("close").distinct()


def _search(docs: DataFrame, items: DataFrame, size: int, slack: int) -> tuple[DataFrame, DataFrame]:
    """(matches as described below, length of each document in words)."""
    phrases = stored(windows(items, size), "phrases")
    blocks = -(-phrases.count() // BLOCK) or 1
    found, lengths = [], None
    for b in range(blocks):
        anchors = stored(_anchored(phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == b), docs, slack), "phrase-anchors")
        postings = stored(_postings(anchors, docs, size), "postings")
        found.append(_meet(anchors, postings, slack))
        lengths = lengths or postings.where("term = ''").select("doc_id", F.col("at").cast("long").alias("n_words"))
    return reduce(DataFrame.union, found).join(phrases.select("phrase", "item_ids"), "phrase").drop("phrase"), lengths


def matches(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = 0) -> DataFrame:
    """Where documents hold windows of the items: (doc_id, start, n, item_ids, exact).

    ``start`` counts words from 0. With ``slack``, near matches are found as
    well, with ``exact`` false: the window's two rarest words stand at their
    distance, give or take ``slack`` words, and at least ``CLOSE`` of its words
    are there in any order. Null and empty texts match nothing; rows without
    a doc_id are not searched.
    """
    return _search(docs, items, size, slack)[0]


def contamination(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Per document: (doc_id, n_words, n_hit, item_ids, near_item_ids).

    ``n_hit`` counts the words inside an exact occurrence of any window, each
    once, and ``item_ids`` lists the items it comes from as sorted strings.
    ``near_item_ids`` lists further items that have only near matches.
    Every row of ``docs`` is returned; rows that share a doc_id share hits.
    """
    found, lengths = _search(docs, items, size, slack)
    found = stored(found, "phrase-matches")
    spans = found.where("exact").groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("start", "n"))).alias("spans"))
    covered = F.reduce(
        "spans",
        F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda a, s: F.struct(
            (a["hit"] + F.greatest(s["start"] + s["n"] - F.greatest(a["end"], s["start"]), F.lit(0))).alias("hit"),
            F.greatest(a["end"], s["start"] + s["n"]).alias("end"),
        ),
        lambda a: a["hit"],
    )
    from_items = found.select("doc_id", "exact", F.explode("item_ids").alias("item_id")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id")))).alias("item_ids"),
        F.sort_array(F.collect_set(F.when(~F.col("exact"), F.col("item_id")))).alias("near_item_ids"),
    )
    hits = from_items.join(spans.select("doc_id", covered.alias("n_hit")), "doc_id", "left")
    none = F.array().cast("array<string>")
    return lengths.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", none).alias("item_ids"),
        F.coalesce(F.array_except("near_item_ids", "item_ids"), none).alias("near_item_ids"),
    )


def remove_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents that hold no window of any item, with all their columns."""
    found = matches(docs, items, size).where("exact").select("doc_id").distinct()
    return docs.join(found.hint("shuffle_hash"), "doc_id", "left_anti")
