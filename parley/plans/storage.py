"""Jobs that move chat data between storage forms: JSON Lines, tables, views, partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions import timeutil
from parley.operators import summary as S
from parley.schemas import (
    MESSAGE_SCHEMA,
    MESSAGES_TABLE,
    ORDER_SCHEMA,
    ORDERS_TABLE,
    SUMMARY_COLUMNS,
    SUMMARY_VIEW,
)
from parley.sources import catalog, jsonl, tables, warehouse, workspace
from parley.sources.parquet_io import utc_micros_timestamps
from parley.streaming.ingest import start_catalog_ingest


def jsonl_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported JSON Lines as one record per non-blank cleaned line."""
    return jsonl.scan_lines(tables.archive_lines(spark, tables_dir))


def export_tables(messages: DataFrame, orders: DataFrame, target: str, rows_per_file: int | None = None) -> dict:
    """Write both chat tables as JSON Lines folders under ``target``; returns the folders."""
    out = {}
    for name, df in ((MESSAGES_TABLE, messages), (ORDERS_TABLE, orders)):
        folder = f"{target.rstrip('/')}/{name}"
        jsonl.write_json_lines(df, folder, rows_per_file)
        out[name] = folder
    return out


def read_exported(spark: SparkSession, folders: dict) -> DataFrame:
    """Exported lines read back with the table they came from."""
    parts = [spark.read.text(path).select(F.lit(name).alias("table_name"), "value") for name, path in folders.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def jsonl_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export chat_messages and chat_orders as compact JSON Lines; returns the lines written."""
    target = target or workspace.fresh_folder(spark, "export")
    folders = export_tables(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir), target)
    return read_exported(spark, folders)


def stream_publish(spark: SparkSession, tables_dir: str, watched: str | None = None,
                   rows_per_file: int = 10_000) -> DataFrame:
    """Publish every stored chat row as a payload line into new files of ``watched``.

    Each call writes a fresh subfolder of complete files (committed by
    Spark's file commit protocol), never touching existing files; a stream
    ingest watching ``watched`` recursively picks them up.
    """
    import uuid

    watched = watched or workspace.fresh_folder(spark, "landing")
    target = f"{watched.rstrip('/')}/publish-{uuid.uuid4().hex}"
    folders = export_tables(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir), target, rows_per_file)
    return read_exported(spark, folders)


def _columns(spark: SparkSession, schemas: dict[str, T.StructType]) -> DataFrame:
    """One row per column of each table, with Spark SQL type names."""
    rows = [(t, i, f.name, f.dataType.simpleString()) for t, s in schemas.items() for i, f in enumerate(s.fields, start=1)]
    return spark.createDataFrame(rows, "table_name string, position int, column_name string, data_type string")


def describe_tables(spark: SparkSession, target: str) -> DataFrame:
    """One row per column of the two chat tables of a warehouse, with Spark SQL type names."""
    return _columns(spark, {t: warehouse.stored_schema(spark, target, t) for t in (MESSAGES_TABLE, ORDERS_TABLE)})


def create_if_needed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Create missing chat tables in ``target`` (existing ones are kept) and list their columns."""
    target = target or workspace.fresh_folder(spark, "warehouse")
    warehouse.create_if_needed(spark, target, MESSAGES_TABLE, MESSAGE_SCHEMA)
    warehouse.create_if_needed(spark, target, ORDERS_TABLE, ORDER_SCHEMA)
    return describe_tables(spark, target)


def compact_messages(spark: SparkSession, target: str) -> DataFrame:
    """Rewrite ``chat_messages`` of warehouse ``target`` keeping each distinct row once.

    Rows are equal when all columns are equal (nulls equal). Readers see the
    old rows or the new ones; batches that arrive meanwhile stay as they are.
    When the table has no repeated rows nothing is written, so a second run
    changes nothing. Returns the table's contents.
    """
    current = warehouse.read(spark, target, MESSAGES_TABLE)
    if current.count() != current.distinct().count():
        warehouse.rewrite(spark, target, MESSAGES_TABLE, lambda rows: rows.dropDuplicates(current.columns))
    return warehouse.read(spark, target, MESSAGES_TABLE)


def merge_files(spark: SparkSession, target: str, fan_in: int = 8) -> int:
    """Merge the small parts that many batches left in the chat tables, also while others write; returns the merges."""
    return sum(warehouse.merge(spark, target, name, fan_in) for name in (MESSAGES_TABLE, ORDERS_TABLE))


# Spark SQL of the summary over two table sources, for a view that re-reads
# its sources on every query. Same rules as parley.operators.summary.
SUMMARY_VIEW_SQL = """
SELECT m.orderId AS order_id, o.cityCode AS city_code,
       m.first_courier_message, m.first_customer_message,
       m.n_courier * o.k AS num_messages_courier,
       m.n_customer * o.k AS num_messages_customer,
       CASE WHEN m.starter IS NULL THEN 'Unknown'
            WHEN contains(m.starter, 'Customer') THEN 'Customer'
            ELSE 'Courier' END AS first_message_by,
       m.conversation_started_at,
       abs((unix_micros(m.first_customer_message) - unix_micros(m.first_courier_message)) div 1000000)
           AS first_responsetime_delay_seconds,
       m.last_message_time,
       m.last_message_order_stage
FROM (
    SELECT orderId,
           min(CASE WHEN contains(senderAppType, 'Courier') THEN messageSentTime END) AS first_courier_message,
           min(CASE WHEN contains(senderAppType, 'Customer') THEN messageSentTime END) AS first_customer_message,
           count_if(contains(senderAppType, 'Courier')) AS n_courier,
           count_if(contains(senderAppType, 'Customer')) AS n_customer,
           min(CASE WHEN coalesce(chatStartedByMessage, false)
                     AND (contains(senderAppType, 'Courier') OR contains(senderAppType, 'Customer'))
                    THEN senderAppType END) AS starter,
           min(messageSentTime) AS conversation_started_at,
           max(messageSentTime) AS last_message_time,
           max(named_struct('t', messageSentTime, 's', orderStage)).s AS last_message_order_stage
    FROM {messages}
    GROUP BY orderId
) m
JOIN (
    SELECT orderId, cityCode, count(*) AS k FROM {orders} GROUP BY orderId, cityCode
) o ON m.orderId = o.orderId
"""


def register_summary_view(spark: SparkSession, messages_path: str, orders_path: str,
                          name: str = SUMMARY_VIEW) -> None:
    """Register the summary as temporary view ``name`` over two Parquet paths.

    The view is stored as SQL text over path sources, so every query of it
    lists the files again and sees rows appended since it was created.
    """
    sql = SUMMARY_VIEW_SQL.format(messages=f"parquet.`{messages_path}`", orders=f"parquet.`{orders_path}`")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS {sql}")


def summary_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register customer_courier_conversations over the folder's tables and read it."""
    register_summary_view(
        spark, tables.table_path(spark, tables_dir, MESSAGES_TABLE), tables.table_path(spark, tables_dir, ORDERS_TABLE)
    )
    return spark.table(SUMMARY_VIEW)


def summary_partitioned_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write the summary as Parquet partitioned by UTC start date (null dates in their own folder).

    Dynamic partition overwrite replaces only the dates present in this run
    and keeps other date folders as they were, so a rerun is idempotent.
    """
    target = target or workspace.fresh_folder(spark, "summary_by_date")
    summary = S.summarize(tables.messages(spark, tables_dir), tables.orders(spark, tables_dir))
    dated = summary.withColumn("start_date", timeutil.utc_date("conversation_started_at"))
    with utc_micros_timestamps(spark):
        (
            dated.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("start_date")
            .parquet(target)
        )
    schema = T.StructType(dated.schema.fields)
    back = spark.read.schema(schema).parquet(target)
    return back.select(*SUMMARY_COLUMNS, "start_date")


def create_catalog_tables(spark: SparkSession, database: str) -> DataFrame:
    """Create the chat tables in catalog database ``database`` unless they exist.

    Existing tables and their rows are left untouched. Returns one row per
    column of the two chat tables (table_name, position, column_name, data_type).
    """
    catalog.create_if_needed(spark, database)
    return _columns(spark, {t: spark.table(catalog.name_of(database, t)).schema for t in (MESSAGES_TABLE, ORDERS_TABLE)})


def store_summary_view(spark: SparkSession, database: str, name: str = SUMMARY_VIEW) -> None:
    """Keep the summary of the database's chat tables as a view that every session can query by name."""
    sql = SUMMARY_VIEW_SQL.format(messages=catalog.name_of(database, MESSAGES_TABLE), orders=catalog.name_of(database, ORDERS_TABLE))
    spark.sql(f"CREATE OR REPLACE VIEW {catalog.name_of(database, name)} AS {sql}")


def load_catalog(streams: dict[str, DataFrame], database: str, checkpoints: str) -> None:
    """Ingest payload streams, all at once, into the chat tables of a catalog database and store the summary view.

    ``streams`` names each stream; its checkpoint is the folder of that name
    under ``checkpoints``, from which a later call goes on. Returns when
    everything that the streams hold by now is in the tables.
    """
    spark = next(iter(streams.values())).sparkSession
    catalog.create_if_needed(spark, database)
    store_summary_view(spark, database)
    running = [
        start_catalog_ingest(stream, database, f"{checkpoints.rstrip('/')}/{name}", name) for name, stream in streams.items()
    ]
    for query in running:
        query.awaitTermination()
