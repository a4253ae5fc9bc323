"""Named tables under storage roots.

A *landed* table is one Parquet dataset at ``<root>/<name>.parquet``.  A
*managed* table is a directory ``<root>/<name>/`` of immutable snapshots; a
snapshot counts only once its completion marker exists, so readers always see
the last complete contents, even while a new snapshot is being written or after
a failed write.  Rows appended later lie in snapshots of their own, under
``<root>/<name>_deltas/``, and are read with the snapshot they follow.  Roots are any Hadoop filesystem URI (local, HDFS, object stores).
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from balancete.schemas import TABLES

_MARKER = "_COMPLETE"

# Snapshots that this process has written.
_written: set[str] = set()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def _touch(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.create(jpath, True).close()


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return "/".join([base.rstrip("/"), *parts])


def work_dir(spark: SparkSession, root: str, job: str) -> str:
    """Shared work folder of ``job`` for the tables under ``root``; each root has its own."""
    key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return shared_dir(spark, "balancete", job, key)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def scan_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Every row of a table, read with its declared schema (no inference).

    Jobs write snapshots, so a complete one comes before a landed table.
    """
    return read_table(spark, root, name) if latest_snapshot(spark, root, name) else _landed(spark, root, name)


def find_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The table at ``root`` in either layout, or None where it has neither.

    A landed path that cannot be read, or holds no Parquet file, raises.
    """
    if latest_snapshot(spark, root, name):
        return read_table(spark, root, name)
    if not path_exists(spark, table_path(root, name)):
        return None
    df = _landed(spark, root, name)
    if not df.inputFiles():
        raise ValueError(f"no Parquet file in {table_path(root, name)}")
    return df


def scan_with_fallback(spark: SparkSession, name: str, roots: Sequence[str]) -> DataFrame:
    """The table at the first root that has it, else zero rows with its declared columns."""
    for root in roots:
        df = find_table(spark, root, name)
        if df is not None:
            return df
    return spark.createDataFrame([], TABLES[name])


def file_version(spark: SparkSession, root: str, name: str) -> str:
    """Time and length of a landed table stored as one file; empty for a folder, which grows by new files."""
    fs, jpath = _fs(spark, table_path(root, name))
    if not fs.exists(jpath) or fs.getFileStatus(jpath).isDirectory():
        return ""
    status = fs.getFileStatus(jpath)
    return f"{status.getModificationTime()}-{status.getLen()}"


def _version(snapshot: str) -> int:
    """The version number of a snapshot path or name ('v<20 digits>-<tag>'); 0 when it has none."""
    tail = snapshot.rstrip("/").rsplit("/", 1)[-1]
    digits = tail[1:21]
    return int(digits) if tail.startswith("v") and digits.isdigit() else 0


def write_table(df: DataFrame, root: str, name: str, partition_by: Sequence[str] = (),
                after: str | None = None) -> str:
    """Replace a managed table with ``df`` by writing a new snapshot, then marking it complete.

    Readers keep seeing the previous snapshot until the marker exists, so the
    table is never empty or half written, and ``df`` may be derived from the
    table itself.  The version is the clock time, raised above every snapshot
    already in the table and above snapshot path ``after`` when given, so
    versions only grow even when runs come from machines whose clocks differ.
    Returns the snapshot path.
    """
    spark = df.sparkSession
    floor = max([_version(d) for d in _list_dirs(spark, f"{root.rstrip('/')}/{name}")] + [_version(after or "")])
    version = max(time.time_ns(), floor + 1)
    snapshot = f"{root.rstrip('/')}/{name}/v{version:020d}-{uuid.uuid4().hex[:8]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(snapshot)
    _touch(spark, f"{snapshot}/{_MARKER}")
    _written.add(snapshot)
    return snapshot


def deltas_of(name: str) -> str:
    """Name of the table that holds the rows appended to managed table ``name``."""
    return f"{name}_deltas"


def append_table(df: DataFrame, root: str, name: str) -> str:
    """Add the rows of ``df`` to a managed table without rewriting it; the first rows make the table."""
    base = latest_snapshot(df.sparkSession, root, name)
    return write_table(df, root, deltas_of(name), after=base) if base else write_table(df, root, name)


def retire_snapshots(spark: SparkSession, root: str, name: str, keep: int = 2) -> list[str]:
    """Remove the older complete snapshots of a managed table, all but the newest ``keep``; return their paths.

    What readers get stays the same.  Keep at least two where jobs may still read
    the snapshot before the newest.  Only snapshots that this process wrote are
    removed: those of other runs may be in use there, and unfinished ones may
    still be written.
    """
    if keep < 1:
        raise ValueError("at least one snapshot has to stay")
    retired = [path for path in snapshots_after(spark, root, name)[:-keep] if path in _written]
    for path in retired:
        fs, snapshot = _fs(spark, path)
        # without its marker the snapshot is out of use, even if the removal stops halfway
        fs.delete(_fs(spark, f"{path}/{_MARKER}")[1], False)
        fs.delete(snapshot, True)
        _written.discard(path)
    return retired


def materialize(df: DataFrame, root: str, name: str) -> DataFrame:
    """Write ``df`` as a new snapshot of a managed table and read exactly that snapshot back.

    Used where one costly computation (HTML parsing) feeds several outputs: it
    runs once, and the outputs read the written rows.  The write also cuts the
    lineage, so a lost executor recomputes from the snapshot, not from the pages.
    """
    snapshot = write_table(df, root, name)
    return df.sparkSession.read.schema(df.schema).parquet(snapshot)


def latest_snapshot(spark: SparkSession, root: str, name: str) -> str | None:
    """Path of the newest complete snapshot of a managed table, or None."""
    base = f"{root.rstrip('/')}/{name}"
    for snap in reversed(_list_dirs(spark, base)):
        if path_exists(spark, f"{base}/{snap}/{_MARKER}"):
            return f"{base}/{snap}"
    return None


def snapshots_after(spark: SparkSession, root: str, name: str, after: str | None = None) -> list[str]:
    """Paths of the complete snapshots of a managed table written after snapshot path ``after``, oldest first.

    Snapshot names start with their write time, so name order is write order.
    """
    base = f"{root.rstrip('/')}/{name}"
    floor = after.rstrip("/").rsplit("/", 1)[-1] if after else ""
    return [f"{base}/{snap}" for snap in _list_dirs(spark, base)
            if snap > floor and path_exists(spark, f"{base}/{snap}/{_MARKER}")]


def read_table(spark: SparkSession, root: str, name: str, schema=None) -> DataFrame:
    """The newest complete snapshot of a managed table and what was appended to it; empty with the schema when none exists."""
    schema = schema if schema is not None else TABLES.get(name)
    snap = latest_snapshot(spark, root, name)
    if snap is None:
        if schema is None:
            raise FileNotFoundError(f"no complete snapshot of {name} under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(snap, *snapshots_after(spark, root, deltas_of(name), after=snap))


def mirror_table(spark: SparkSession, name: str, source_root: str, target_root: str) -> DataFrame:
    """Copy a table to another root as a managed snapshot and return the copy.

    The source may have either layout, so a copy can be mirrored back.  The copy
    holds exactly the source rows, repeats included, with the same columns and
    types; the source is not touched.
    """
    source = find_table(spark, source_root, name)
    if source is None:
        raise FileNotFoundError(f"no table {name} under {source_root}")
    return materialize(source, target_root, name)
