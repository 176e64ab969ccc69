"""Small files and folder listings, on any file system that Spark can write to.

Local paths are reached directly: through Spark's file system every small file
costs several calls into the JVM and often a process that sets its permissions.
"""

import os
import re
import uuid

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _local(spark: SparkSession, path: str) -> str | None:
    """``path`` as a path of the local file system, or None if it is on another one."""
    if path.startswith("/"):
        default = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
        return path if (default or "file:").startswith("file:") else None
    return "/" + path[5:].lstrip("/") if re.match("file:(/|///)[^/]", path) else None


def _is_checksum(name: str) -> bool:
    """Spark's local file system keeps such a file beside each of its own and does not list it."""
    return name.startswith(".") and name.endswith(".crc")


def exists(spark: SparkSession, path: str) -> bool:
    if local := _local(spark, path):
        return os.path.exists(local)
    p, fs = _at(spark, path)
    return fs.exists(p)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder, sorted; none if it is missing."""
    if local := _local(spark, folder):
        return sorted(n for n in os.listdir(local) if not _is_checksum(n)) if os.path.exists(local) else []
    p, fs = _at(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def size(spark: SparkSession, folder: str) -> int:
    """Bytes in a folder and those below."""
    if local := _local(spark, folder):
        return sum(os.path.getsize(f"{at}/{n}") for at, _, found in os.walk(local) for n in found if not _is_checksum(n))
    p, fs = _at(spark, folder)
    return fs.getContentSummary(p).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    if local := _local(spark, path):
        with open(local, encoding="utf-8", newline="") as file:
            return file.read()
    p, fs = _at(spark, path)
    stream = fs.open(p)
    try:
        return bytes(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()


def _create_local(path: str, text: str) -> bool:
    folder, name = path.rsplit("/", 1)
    os.makedirs(folder, exist_ok=True)
    draft = f"{folder}/.{name}.{uuid.uuid4().hex}"
    try:
        with open(draft, "x", encoding="utf-8", newline="") as file:
            file.write(text)
        os.link(draft, path)  # a rename would replace the file
        return True
    except FileExistsError:
        return False
    finally:
        if os.path.exists(draft):
            os.unlink(draft)


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a whole new file in one step; false, with nothing changed, if ``path`` exists.

    Of several writers exactly one succeeds. That takes a store which refuses
    to link or rename onto an existing file, as local disks and HDFS do.
    """
    if local := _local(spark, path):
        return _create_local(local, text)
    folder, name = path.rsplit("/", 1)
    draft, fs = _at(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    target, _ = _at(spark, path)
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    real = fs.resolvePath(draft)
    if real.toUri().getScheme() != "file":
        created = fs.rename(draft, target)
    else:  # a local rename would replace the file
        jvm = spark.sparkContext._jvm
        local = lambda p: jvm.java.io.File(p.toUri().getPath()).toPath()
        try:
            jvm.java.nio.file.Files.createLink(local(jvm.org.apache.hadoop.fs.Path(real.getParent(), name)), local(real))
            created = True
        except Exception:
            if not fs.exists(target):
                raise
            created = False
    if not created or fs.exists(draft):
        fs.delete(draft, False)
    return created


def move_new(spark: SparkSession, folder: str, target: str) -> bool:
    """Move a folder to the new path ``target`` in one step; false, with nothing moved, if ``target`` exists."""
    p, fs = _at(spark, folder)
    to, _ = _at(spark, target)
    jvm = spark.sparkContext._jvm
    if fs.exists(to):
        return False
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    keep = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)  # never onto an existing one
    context.rename(fs.makeQualified(p), fs.makeQualified(to), keep)
    return True


def discard(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller has just written itself."""
    p, fs = _at(spark, folder)
    fs.delete(p, True)
