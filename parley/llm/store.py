"""Intermediate tables in the cluster's shared folder, and bounded labelled samples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.sources import workspace


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Costly rows that several later steps read are then computed once, and a
    lost executor costs a re-read, not a recomputation.
    """
    path = workspace.fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_docs: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``max_docs`` labelled documents as (id, text, label), the same ones on every run.

    The labels with the smallest id hashes are taken first, so the id list
    is bounded by ``max_docs`` and can be broadcast to the document scan.
    Rows without an id, a label or a text are left out.
    """
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_docs)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col("text")).dropna()
    return texts.join(F.broadcast(chosen), "id")
