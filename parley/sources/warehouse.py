"""Chat tables in a warehouse folder, safe for several writers at once.

A table is a folder ``<warehouse>/<table>`` of Parquet parts, each written by
one batch, and of manifests. A manifest lists the parts that make up the
table, so whatever is not listed (half-written, merged or replaced parts)
does not count. A writer first writes its part and then creates the next
manifest, which only one writer can do; the others take the new manifest and
try again. So readers see every finished batch once, never a table without
rows or a part of a change, and no writer undoes another's work.

The manifest also names the finished batches. A batch that is run again after
a stop finds its name there and adds nothing, even if its rows lie in a merged
part by then. Writers that number their batches, such as streams, need one
entry for all of them.

Parts that are no longer listed stay on disk for readers that began before;
:func:`replaced_folders` lists them for deletion. Manifests lie in folders of a
thousand, so finding the newest takes two short listings.
"""

import json
import math
import uuid
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from parley.functions.once import where_computed
from parley.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA, MESSAGES_TABLE, ORDER_SCHEMA, ORDERS_TABLE
from parley.sources import files
from parley.sources.parquet_io import utc_micros_timestamps

#: Column that holds the name of the batch a row came with; :func:`read` leaves it out.
BATCH = "ingest_batch"

CHAT_TABLES = {MESSAGES_TABLE: MESSAGE_SCHEMA, ORDERS_TABLE: ORDER_SCHEMA}

_MANIFESTS, _PARTS = "_manifests", "parts"
#: How the folders begin that hold one batch each of those staged together.
_NUMBER = "__number="
#: Parts beyond this size are not merged any further.
LARGEST_PART = 64 << 30


@dataclass(frozen=True)
class Manifest:
    """What a table consists of: parts (folder name to bytes) and finished batches (name to last number)."""

    schema: T.StructType
    parts: dict[str, int] = field(default_factory=dict)
    done: dict[str, int] = field(default_factory=dict)
    replaced: tuple[str, ...] = ()
    version: int = 0

    def has(self, batch: str, number: int) -> bool:
        return self.done.get(batch, -1) >= number


def table_dir(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def _part_dir(warehouse: str, table: str, part: str) -> str:
    return f"{table_dir(warehouse, table)}/{_PARTS}/{part}"


def manifest(spark: SparkSession, warehouse: str, table: str) -> Manifest | None:
    """The table's newest manifest, or None when the table is missing."""
    root = f"{table_dir(warehouse, table)}/{_MANIFESTS}"
    for folder in reversed(files.names(spark, root)):
        found = [n for n in files.names(spark, f"{root}/{folder}") if n.endswith(".json") and not n.startswith(".")]
        if found:
            text = json.loads(files.read_text(spark, f"{root}/{folder}/{found[-1]}"))
            schema = T.StructType.fromJson(text["schema"])
            return Manifest(schema, text["parts"], text["done"], tuple(text["replaced"]), int(found[-1][:-5]))
    return None


def _commit(spark: SparkSession, warehouse: str, table: str, change: Callable[[Manifest | None], Manifest | None],
            known: Manifest | None = None) -> Manifest | None:
    """Switch the table to what ``change`` makes of its newest manifest and return that; None if it makes nothing of it.

    ``known`` is a manifest read before, which saves looking for the newest as long as no other writer made one since.
    """
    now = known
    while True:
        now = now or manifest(spark, warehouse, table)
        new = change(now)
        if new is None:
            return None
        version = now.version + 1 if now else 1
        text = {"schema": new.schema.jsonValue(), "parts": new.parts, "done": new.done, "replaced": new.replaced}
        path = f"{table_dir(warehouse, table)}/{_MANIFESTS}/{version // 1000:09d}/{version:012d}.json"
        if files.create_text(spark, path, json.dumps(text)):
            return replace(new, version=version)
        now = None


def stored_schema(spark: SparkSession, warehouse: str, table: str) -> T.StructType | None:
    """The declared schema of an existing table, or None when it is missing."""
    found = manifest(spark, warehouse, table)
    return found.schema if found else None


def create_if_needed(spark: SparkSession, warehouse: str, table: str, schema: T.StructType) -> bool:
    """Create an empty table with ``schema`` unless it exists. True if created."""
    return _commit(spark, warehouse, table, lambda now: None if now else Manifest(schema)) is not None


def ensure_chat_tables(spark: SparkSession, warehouse: str) -> None:
    for name, schema in CHAT_TABLES.items():
        create_if_needed(spark, warehouse, name, schema)


def add_column(spark: SparkSession, warehouse: str, table: str, column: T.StructField) -> bool:
    """Give a table another column, null in the rows it has; false if it has one of that name already."""

    def wider(now: Manifest | None) -> Manifest | None:
        if now is None:
            raise FileNotFoundError(f"no table {table} in {warehouse}")
        taken = {f.name.lower() for f in now.schema.fields}
        return None if column.name.lower() in taken else replace(now, schema=T.StructType([*now.schema.fields, column]))

    return _commit(spark, warehouse, table, wider) is not None


def adopted_keys(spark: SparkSession, warehouse: str) -> tuple[str, ...]:
    """Payload keys that ``chat_messages`` stores besides its declared columns."""
    schema = stored_schema(spark, warehouse, MESSAGES_TABLE)
    return tuple(f.name for f in schema.fields if f.name not in MESSAGE_COLUMNS) if schema else ()


def read_with_batch(spark: SparkSession, warehouse: str, table: str, parts: list[str] | None = None) -> DataFrame:
    """Rows of a table, or of some of its parts, plus the ``ingest_batch`` each came with."""
    found = manifest(spark, warehouse, table)
    if found is None:
        raise FileNotFoundError(f"no table {table} in {warehouse}")
    full = T.StructType([*found.schema.fields, T.StructField(BATCH, T.StringType())])
    paths = [_part_dir(warehouse, table, p) for p in (found.parts if parts is None else parts)]
    return spark.read.schema(full).parquet(*paths) if paths else spark.createDataFrame([], full)


def read(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Current rows of a table, in its declared column order."""
    return read_with_batch(spark, warehouse, table).drop(BATCH)


def _write_part(rows: DataFrame, warehouse: str, table: str) -> tuple[str, int]:
    part = uuid.uuid4().hex
    folder = _part_dir(warehouse, table, part)
    with utc_micros_timestamps(rows.sparkSession):
        rows.write.parquet(folder)
    return part, files.size(rows.sparkSession, folder)


def append(df: DataFrame, warehouse: str, table: str, batch: str, number: int | None = None,
           expected: int | None = None) -> bool:
    """Add ``df`` to the table as one batch; false, with nothing added, if that batch is in it already.

    ``number`` counts the batches that a writer named ``batch`` adds in turn;
    one with a number up to its last is in the table already. Columns that
    ``df`` lacks are null. ``expected`` is the manifest version that ``df`` was
    computed from: if the table has changed since, :class:`Changed` is raised.
    """
    spark, last = df.sparkSession, 0 if number is None else number
    now = _ensured(df, warehouse, table)
    if now.has(batch, last):
        return False
    label = batch if number is None else f"{batch}-{number:010d}"
    part, size = _write_part(df.select(*_declared(df, now), F.lit(label).alias(BATCH)), warehouse, table)
    return _add_part(spark, warehouse, table, {part: size}, batch, last, expected) is not None


def _ensured(df: DataFrame, warehouse: str, table: str) -> Manifest:
    """The table's newest manifest, after creating the table with ``df``'s schema if it is missing."""
    spark = df.sparkSession
    now = manifest(spark, warehouse, table)
    if now is None:
        create_if_needed(spark, warehouse, table, df.schema)
        now = manifest(spark, warehouse, table)
    return now


def _declared(df: DataFrame, now: Manifest) -> list[Column]:
    """The table's columns, taken from ``df`` or null."""
    return [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in now.schema.fields]


def _add_part(spark: SparkSession, warehouse: str, table: str, part: dict[str, int], batch: str, last: int,
               expected: int | None = None, known: Manifest | None = None) -> Manifest | None:
    """List a written ``part`` (name to bytes; none if the batch has no rows) as batch ``last``, or discard it."""

    def added(now: Manifest) -> Manifest | None:
        if expected is not None and now.version != expected:
            raise Changed(table)
        return None if now.has(batch, last) else replace(now, parts={**now.parts, **part}, done={**now.done, batch: last})

    kept = None
    try:
        kept = _commit(spark, warehouse, table, added, known)
    finally:
        if not kept:
            for name in part:
                files.discard(spark, _part_dir(warehouse, table, name))
    return kept


def stage(df: DataFrame, warehouse: str, table: str, batch: str, number: str) -> dict[int, dict[str, int]]:
    """Write the rows of many small batches in one job, to be added later by :func:`append_staged`.

    The column ``number`` of ``df`` says which batch of the writer ``batch`` a
    row belongs to. Returns each batch's part; none of them counts as long as
    it is not added. One job for all takes far less time than one for each.
    """
    spark, name = df.sparkSession, uuid.uuid4().hex
    now = _ensured(df.drop(number), warehouse, table)
    label = F.concat(F.lit(f"{batch}-"), F.lpad(F.col(number).cast("string"), 10, "0")).alias(BATCH)
    folder = _part_dir(warehouse, table, name)
    with utc_micros_timestamps(spark):
        df.select(*_declared(df, now), label, F.col(number).alias("__number")).write.partitionBy("__number").parquet(folder)
    parts = [n for n in files.names(spark, folder) if n.startswith(_NUMBER)]
    return {int(n.removeprefix(_NUMBER)): {f"{name}/{n}": files.size(spark, f"{folder}/{n}")} for n in parts}


def append_staged(spark: SparkSession, warehouse: str, table: str, staged: dict[int, dict[str, int]], batch: str, number: int,
                  known: Manifest | None = None) -> Manifest | None:
    """Add one batch that :func:`stage` wrote, under the rules of :func:`append`.

    Returns the manifest to pass as ``known`` with the next batch, which saves reading it again.
    """
    return _add_part(spark, warehouse, table, staged.get(number, {}), batch, number, known=known) or known


class Changed(Exception):
    """Another writer changed what a result was computed from."""


def rewrite(spark: SparkSession, warehouse: str, table: str, change: Callable[[DataFrame], DataFrame],
            parts: list[str] | None = None) -> None:
    """Replace the table's rows by what ``change`` makes of them (with their ``ingest_batch``), in one step.

    Batches that arrive meanwhile stay as they are. If another writer replaces
    some of the rows first, it starts again with the new ones. With ``parts``
    only their rows are replaced, and then :class:`Changed` is raised instead.
    """
    while True:
        old = list(manifest(spark, warehouse, table).parts) if parts is None else parts
        try:
            return _replace(change(read_with_batch(spark, warehouse, table, old)), warehouse, table, old)
        except Changed:
            if parts is not None:
                raise


def _replace(rows: DataFrame, warehouse: str, table: str, old: list[str], batch: str | None = None) -> None:
    """Switch from the parts ``old`` to ``rows``; ``batch`` names what this finishes, if anything."""
    spark = rows.sparkSession
    part, size = _write_part(rows, warehouse, table)

    def swapped(now: Manifest) -> Manifest:
        if not now.parts.keys() >= set(old):
            raise Changed(table)
        kept = {p: s for p, s in now.parts.items() if p not in old}
        gone = _still_there(spark, warehouse, table, (*now.replaced, *old))
        done = {**now.done, batch: 0} if batch else now.done
        return replace(now, parts={**kept, part: size}, done=done, replaced=gone)

    kept = None
    try:
        kept = _commit(spark, warehouse, table, swapped)
    finally:
        if not kept:
            files.discard(spark, _part_dir(warehouse, table, part))


def _still_there(spark: SparkSession, warehouse: str, table: str, replaced: tuple[str, ...]) -> tuple[str, ...]:
    """The replaced parts that are still on disk.

    Parts that :func:`stage` wrote together share a folder. Once all of them
    are replaced, that folder stands for them, so manifests stay short.
    """
    folders = defaultdict(set)
    for part in replaced:
        folder, _, batch = part.partition("/")
        folders[folder].add(batch)
    left = []
    for folder, batches in folders.items():
        path = _part_dir(warehouse, table, folder)
        found = {n for n in files.names(spark, path) if n.startswith(_NUMBER)}
        if "" in batches or found <= batches:
            left += [folder] if found or ("" in batches and files.exists(spark, path)) else []
        else:
            left += [f"{folder}/{n}" for n in sorted(found & batches)]
    return tuple(left)


def _marked_per_part(spark: SparkSession, warehouse: str, table: str, now: Manifest, mark: Callable[[DataFrame], DataFrame], hit: Column) -> list:
    """Per part with rows: its name ``__part``, marked rows ``n`` and ``total``."""
    rows = read_with_batch(spark, warehouse, table, list(now.parts))
    located = rows.withColumn("__part", F.regexp_extract("_metadata.file_path", f"/{_PARTS}/(.+)/[^/]+$", 1))
    return mark(located).groupBy("__part").agg(F.count_if(hit).alias("n"), F.count(F.lit(1)).alias("total")).collect()


def move_out(spark: SparkSession, warehouse: str, table: str, mark: Callable[[DataFrame], DataFrame], chosen: str,
             write: Callable[[DataFrame, str], None], batch: str) -> None:
    """Take the rows for which ``mark`` sets the column ``chosen`` out of the table, once they are written elsewhere.

    ``write(rows, name)`` writes them under a new name that begins with
    ``batch`` and a slash. The same step that removes the rows lists that
    name in the manifest, so :func:`moved` tells which written rows count: a
    stopped or overtaken attempt leaves files that are not listed and a table
    that still has the rows. A batch that is finished does nothing.
    """
    hit = F.coalesce(F.col(chosen), F.lit(False))
    while (now := manifest(spark, warehouse, table)) and not moved(now, batch):
        found = _marked_per_part(spark, warehouse, table, now, mark, hit) if now.parts else []
        parts, name = [r["__part"] for r in found if r["n"]], f"{batch}/{uuid.uuid4().hex}"
        if not parts:
            return
        marked = lambda: mark(read_with_batch(spark, warehouse, table, parts))
        write(where_computed(marked(), hit).drop(chosen, BATCH), name)
        try:
            return _replace(where_computed(marked(), ~hit).drop(chosen), warehouse, table, parts, name)
        except Changed:
            continue


def moved(now: Manifest, batch: str) -> list[str]:
    """Names under which :func:`move_out` wrote the rows of finished batches called ``batch`` or below it."""
    return sorted(name for name in now.done if name.startswith(f"{batch}/"))


def delete(spark: SparkSession, warehouse: str, table: str, mark: Callable[[DataFrame], DataFrame], chosen: str) -> tuple[int, int]:
    """Delete the rows for which ``mark`` sets the column ``chosen`` that it adds; returns (rows deleted, rows left).

    Only parts that hold such rows are rewritten. The table is looked through
    again until none is left, so rows that arrive or move meanwhile go as well.
    A missing table has none.
    """
    deleted = 0
    hit = F.coalesce(F.col(chosen), F.lit(False))
    while (now := manifest(spark, warehouse, table)) and now.parts:
        found = _marked_per_part(spark, warehouse, table, now, mark, hit)
        parts = [r["__part"] for r in found if r["n"]]
        if not parts:
            return deleted, sum(r["total"] for r in found)
        try:
            rewrite(spark, warehouse, table, lambda old: where_computed(mark(old), ~hit).drop(chosen), parts)
            deleted += sum(r["n"] for r in found)
        except Changed:
            continue
    return deleted, 0


def merge(spark: SparkSession, warehouse: str, table: str, fan_in: int = 8,
          combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> int:
    """Merge parts of like size wherever there are ``fan_in`` of them; returns how many merges it took.

    A merged part is about ``fan_in`` times as large, so a row is rewritten
    only as often as the table has grown by that factor, and a table has few
    parts however many batches it took. No row changes unless ``combine``
    changes it. Batches may arrive, and others may merge, at the same time.
    """
    merges = 0
    while True:
        levels = defaultdict(list)
        for part, size in manifest(spark, warehouse, table).parts.items():
            if size < LARGEST_PART:
                levels[int(math.log(max(size, 1 << 16), fan_in))].append(part)
        full = [parts for _, parts in sorted(levels.items()) if len(parts) >= fan_in]
        if not full:
            return merges
        try:
            rewrite(spark, warehouse, table, combine, full[0])
            merges += 1
        except Changed:
            continue  # another merge was faster


def replaced_folders(spark: SparkSession, warehouse: str, table: str) -> list[str]:
    """Folders whose rows were merged or replaced; delete them once no reader from before is left."""
    return [f for p in manifest(spark, warehouse, table).replaced if files.exists(spark, f := _part_dir(warehouse, table, p))]
