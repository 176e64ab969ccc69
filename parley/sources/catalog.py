"""Chat tables in the catalog, which any session can query by name.

The tables are ordinary Parquet tables. Each batch is written beside a table's
rows, where readers do not look, and then moved in as one folder named after
the batch. So a batch appears whole or not at all, and one that is run again
after a stop finds its folder and adds nothing. A session that has read a table
before sees new batches after ``REFRESH TABLE``.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.schemas import MESSAGE_SCHEMA, MESSAGES_TABLE, ORDER_SCHEMA, ORDERS_TABLE, QUARANTINE_TABLE
from parley.sources import files
from parley.sources.parquet_io import utc_micros_timestamps

REJECT_SCHEMA = T.StructType(
    [
        T.StructField("event_seq", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
TABLES = {MESSAGES_TABLE: MESSAGE_SCHEMA, ORDERS_TABLE: ORDER_SCHEMA, QUARANTINE_TABLE: REJECT_SCHEMA}


def name_of(database: str, table: str) -> str:
    return f"`{database}`.`{table}`"


def create_if_needed(spark: SparkSession, database: str) -> None:
    """Create missing chat tables; existing ones keep their columns and rows, and take batches from now on."""
    for table, schema in TABLES.items():
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name_of(database, table)} ({columns}) USING parquet")
        # Have readers look into the batches' folders.
        spark.sql(f"ALTER TABLE {name_of(database, table)} SET SERDEPROPERTIES ('recursiveFileLookup' = 'true')")


def _location(spark: SparkSession, database: str, table: str) -> str:
    described = spark.sql(f"DESCRIBE TABLE EXTENDED {name_of(database, table)}")
    return described.where("col_name = 'Location'").first()["data_type"].rstrip("/")


def append(df: DataFrame, database: str, table: str, batch: str, number: int) -> bool:
    """Add ``df`` as batch ``number`` of the writer named ``batch``; false, with nothing added, if it is there already."""
    spark = df.sparkSession
    location = _location(spark, database, table)
    target, draft = f"{location}/{batch}-{number:010d}", f"{location}/_unfinished-{uuid.uuid4().hex}"
    if files.exists(spark, target):
        return False
    fields = spark.table(name_of(database, table)).schema.fields
    columns = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    with utc_micros_timestamps(spark):
        df.select(*columns).write.parquet(draft)
    added = files.move_new(spark, draft, target)
    if not added:
        files.discard(spark, draft)
    spark.catalog.refreshTable(name_of(database, table))
    return added
