"""JSON Lines: reading exported lines and writing tables as JSON Lines.

Export writes one compact JSON object per line with every column present:
nulls are written as JSON null (``ignoreNullFields=false``), integers as
numbers, and times in UTC as ``YYYY-MM-DDTHH:MM:SS.ffffffZ`` with six
fraction digits, so that decoding a line gives back exactly the row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# JSON options for export: keep nulls, write instants in UTC with microseconds.
EXPORT_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def clean_line(value: Column) -> Column:
    """Drop one leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(value, "\\A\\x{FEFF}", "")
    return F.regexp_replace(no_bom, "\\r\\z", "")


def is_blank(text: Column) -> Column:
    """Empty, or only spaces and tabs."""
    return text.rlike("\\A[ \\t]*\\z")


def scan_lines(lines: DataFrame) -> DataFrame:
    """Non-blank cleaned lines of exported files, keeping file and line number."""
    cleaned = lines.select("file_path", "line_no", clean_line(F.col("value")).alias("value"))
    return cleaned.where(~is_blank(F.col("value")))


def to_json_lines(df: DataFrame) -> Column:
    """Compact JSON text of each row with all of ``df``'s columns."""
    return F.to_json(F.struct(*[F.col(c) for c in df.columns]), EXPORT_OPTIONS)


def write_json_lines(df: DataFrame, path: str, rows_per_file: int | None = None) -> None:
    """Write ``df`` as UTF-8 JSON Lines text files under ``path`` (a new folder).

    Spark's file commit protocol writes into a temporary folder and moves
    whole files into place at commit, so readers never see partial files.
    """
    text = df.select(to_json_lines(df).alias("value"))
    writer = text.write.mode("errorifexists")
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    writer.text(path)


def read_json_lines(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Rows of folders that :func:`write_json_lines` wrote, with exactly the values they had."""
    return spark.read.schema(schema).options(**EXPORT_OPTIONS, mode="FAILFAST").json(paths) if paths else spark.createDataFrame([], schema)
