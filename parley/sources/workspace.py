"""Where jobs put the tables and state they write.

Jobs that write take an explicit target folder. When a caller gives none,
they use a fresh subfolder of the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), never a machine-local temporary folder, so the
output survives the loss of any executor or of the driver host.
"""

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this Spark application."""
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "No shared folder to write to: pass a target path, or set spark.checkpoint.dir "
            "(SparkContext.setCheckpointDir) to a folder every node can reach."
        )
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/parley/{purpose}-{uuid.uuid4().hex}"
