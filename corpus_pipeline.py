"""Clean a corpus of documents and encode it, stage by stage.

``run`` applies the stages to the ``documents`` table of a folder. Every
stage reads what the one before it kept, as Parquet in the cluster's shared
folder, so a lost executor or a restart costs no earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm import bpe, decontaminate, line_dedup, near_dup, quality_rules
from parley.llm.queries import RADIUS, SHINGLE, table, vocabulary
from parley.llm.store import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.keep_good(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the passages that an earlier one has."""
    cleaned = line_dedup.remove_repeats(docs).drop("n_removed_lines")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cleaned


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_dup.keep_first(docs, SHINGLE, RADIUS)


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and what they decode to."""
    return docs.select("doc_id", bpe.encode(F.col("text"), vocabulary()).alias("e")).select("doc_id", "e.*")


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", unrepeated_lines),
    ("near dedup", one_of_each_group),
    ("decontamination", unseen_by_benchmarks),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The encoded corpus: the result of all stages on ``documents``."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
