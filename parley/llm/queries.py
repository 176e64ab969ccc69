"""The text operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and reads whole tables:
``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding). The tokeniser's vocabulary lies in the folder
that the environment variable ``TOKENIZER_DIR`` names. Models learn from one part of the
rows only; ``held_out`` marks the others.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import bpe, decontaminate, language_id, lexical_search, license_scan, line_dedup, near_dup
from parley.llm import quality_model, secret_scan, sharding, toxicity, whitening
from parley.llm import quality_rules as rules

VOCABULARY = "word_bpe_49k.json"
#: Words per shingle and differing bits allowed between near-duplicate documents.
SHINGLE, RADIUS = 4, 4
SHARDS = 24


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def _held_out(folds: int, fold: int) -> Column:
    return F.coalesce(_fold(folds) == fold, F.lit(False))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts per document and whether the adaptive quality rules keep it."""
    return rules.judge(table(spark, tables_dir, "documents"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from training."""
    docs, held = table(spark, tables_dir, "documents"), _held_out(5, 0)
    weights = quality_model.fit(docs, table(spark, tables_dir, "labels").where(~held))
    return docs.select("doc_id", held.alias("held_out"), quality_model.score(F.col("text"), weights).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.3).cast("int")
    )


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out from training."""
    docs, held = table(spark, tables_dir, "documents"), _held_out(3, 1)
    model = language_id.fit(docs.where(~held))
    return docs.select("doc_id", held.alias("held_out"), language_id.predict(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*"
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out from training."""
    docs, held = table(spark, tables_dir, "documents"), _held_out(3, 1)
    model = toxicity.fit(docs, table(spark, tables_dir, "labels").where(~held))
    return docs.select("doc_id", held.alias("held_out"), toxicity.score(F.col("text"), model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int")
    )


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the known forms, and all spans."""
    docs = table(spark, tables_dir, "documents")
    found = secret_scan.scan(docs, secret_scan.fit(secret_scan.labelled_strings(docs)))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(secret_scan.describe(F.col("known")), 256).alias("base_sha256"),
        secret_scan.describe(F.concat("known", "added")).alias("spans"),
    )


def licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_scan.scan(table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_dup.groups(table(spark, tables_dir, "documents"), SHINGLE, RADIUS)


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the passages that an earlier document or line has."""
    return line_dedup.remove_repeats(table(spark, tables_dir, "documents").select("doc_id", "text"))


def contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items."""
    found = decontaminate.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        "near_item_ids",
    )


def vocabulary() -> str:
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document and digests of its ids and of what they decode to."""
    encoded = table(spark, tables_dir, "documents").select("doc_id", bpe.encode(F.col("text"), vocabulary()).alias("e"))
    return encoded.select(
        "doc_id", F.floor(F.octet_length("e.ids") / 4).alias("n_tokens"),
        F.sha2("e.ids", 256).alias("ids_sha256"), F.sha2("e.decoded", 256).alias("decoded_sha256"),
    )


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading directions of all, one row per direction."""
    vectors = table(spark, tables_dir, "embeddings")
    columns = "component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = whitening.fit(vectors)
    if model is None:
        return vectors.select("vec_id", *[F.lit(None).cast(c.split()[1]).alias(c.split()[0]) for c in columns.split(", ")]).limit(0)
    usable = vectors.where(whitening.usable(F.col("embedding"), len(model.sums)))
    rows = usable.select("vec_id", whitening.whiten(F.col("embedding"), model).alias("w"))
    explained = F.array(*[F.lit(float(v)) for v in model.variances / model.total_variance]).cast("array<double>")
    return rows.select("vec_id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("at")).alias("explained"), F.lit(model.identity_error).alias("identity_error"),
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that best match each benchmark item."""
    return lexical_search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and slot in a shuffled corpus of equally many rows per shard."""
    text = F.coalesce("text", F.lit(""))
    rows = table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.into_shards(rows, SHARDS, ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
