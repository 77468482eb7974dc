"""Stored tables: atomic replacement, layouts for selective reads, and the work folder.

A stored table is a folder of numbered versions, ``<path>/v=0000000001`` and
so on.  A version is written under a hidden name and renamed when it is
complete, so readers, who take the newest version, never see a half-written or
empty table, and a failed or stopped write leaves the previous contents.  A
write that fails removes what it wrote; one whose process is killed leaves a
hidden folder that nothing reads.  File-system calls go through Hadoop's
``FileSystem`` API, so the same code works on a local disk, HDFS or any store
that renames a folder in one step.
"""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_VERSION_PREFIX = "v="

#: Least number of ranges that a grid table cuts each of its two keys into.
GRID_SIDE = 8
#: Rows of a grid cell, on average, in a large table.
CELL_ROWS = 2_000_000


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def folder_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs_and_path(spark, path)
    return fs.exists(hpath)


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored marts and checkpoints.

    It is the session's ``spark.checkpoint.dir``.  Only a local session may
    run without one; it then gets a fresh private folder, which is also made
    the checkpoint folder.  A cluster session must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        configured = current.get() if current.isDefined() else None
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    local = tempfile.mkdtemp(prefix="dailypanel-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work root for one run's outputs."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_and_reread(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the work root and read back.

    Later steps read only the columns they need and don't compute ``df`` again.
    """
    folder = fresh_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _versions(spark: SparkSession, path: str) -> list[int]:
    fs, hpath, _ = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath) if status.isDirectory()]
    return sorted(int(n[len(_VERSION_PREFIX):]) for n in names if n.startswith(_VERSION_PREFIX))


def _version_path(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{_VERSION_PREFIX}{number:010d}"


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the newest version, or None if there is none."""
    numbers = _versions(spark, path)
    return _version_path(path, numbers[-1]) if numbers else None


class Draft:
    """A version that is being written; it counts once it is published.

    Use it as a context: what is left unpublished at its end is removed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = f"{path.rstrip('/')}/_draft-{uuid.uuid4().hex}"
        self.published = False

    def publish(self, path: str) -> str:
        """Makes the draft the newest version of the table at ``path``; returns its folder."""
        numbers = _versions(self.spark, path)
        target = _version_path(path, numbers[-1] + 1 if numbers else 1)
        fs, parent, jvm = _fs_and_path(self.spark, path)
        fs.mkdirs(parent)
        if not fs.rename(jvm.org.apache.hadoop.fs.Path(self.folder), jvm.org.apache.hadoop.fs.Path(target)):
            raise OSError(f"could not publish {target}")
        self.published = True
        return target

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, *failure) -> None:
        if not self.published:
            fs, folder, _ = _fs_and_path(self.spark, self.folder)
            fs.delete(folder, True)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Store ``df`` as the new version of the table at ``path``; return its folder."""
    with Draft(df.sparkSession, path) as draft:
        df.write.partitionBy(*partition_by or []).parquet(draft.folder)
        return draft.publish(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a stored table."""
    version = current_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no version of {path}")
    return spark.read.parquet(version)


def has_table(spark: SparkSession, path: str) -> bool:
    return current_version(spark, path) is not None


def write_grid(df: DataFrame, folder: str, keys: tuple[str, str], values: DataFrame) -> None:
    """Write ``df`` in cells of a grid over two keys, so that a read by either key opens few files.

    Each key's distinct values are cut into ranges of nearly equal number, and
    each pair of ranges is one file.  A read by one key opens one row or column
    of the grid, the square root of all files; a read by both opens one cell or
    a few.  The ranges' edges are stored beside the rows.

    ``values`` holds at least the keys that ``df`` has, in a form that is cheap
    to read, so that ``df`` itself is computed once.  Its distinct values are
    ranked in one task: use entities, dates and the like as keys.
    """
    side = max(GRID_SIDE, math.ceil(math.sqrt(values.count() / CELL_ROWS)))
    placed, edges = df, []
    for axis, key in enumerate(keys):
        ranked = values.select(F.col(key).alias("_key")).distinct().withColumn(f"_range{axis}", F.ntile(side).over(Window.orderBy("_key")) - 1)
        ranked = write_and_reread(ranked, "key-ranges")
        placed = placed.join(ranked, F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
        edges.append(ranked.select(F.lit(axis).alias("axis"), F.col(f"_range{axis}").alias("range"), F.col("_key").cast("string").alias("value")))
    cell = F.coalesce(F.col("_range0") * side + F.col("_range1"), F.lit(0))
    placed = placed.withColumn("cell", cell).drop("_range0", "_range1")
    placed.repartition("cell").sortWithinPartitions("cell", *keys).write.partitionBy("cell").parquet(f"{folder}/rows")
    ends = edges[0].unionByName(edges[1]).groupBy("axis", "range").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    ends.withColumn("side", F.lit(side)).write.parquet(f"{folder}/edges")


def grid_read(
    spark: SparkSession, folder: str, schema: StructType, keys: tuple[str, str], first: tuple | None = None, second: tuple | None = None
) -> DataFrame:
    """Rows of a grid table with each key in its range (low, high), both inclusive; None takes all values.

    Only files of cells that can hold such rows are opened.  Keys are texts or
    dates: their ranges are compared as texts to find the cells.
    """
    edges = spark.read.schema("axis int, range int, low string, high string, side int").parquet(f"{folder}/edges").collect()
    wanted = []
    for axis, bounds in enumerate((first, second)):
        inside = lambda e: bounds is None or (str(bounds[0]) <= str(bounds[1]) and (e["low"] or "") <= str(bounds[1]) and (e["high"] or "") >= str(bounds[0]))
        wanted.append([e for e in edges if e["axis"] == axis and inside(e)])
    fs, _, jvm = _fs_and_path(spark, folder)
    cells = [f"{folder}/rows/cell={a['range'] * a['side'] + b['range']}" for a in wanted[0] for b in wanted[1]]
    cells = [c for c in cells if fs.exists(jvm.org.apache.hadoop.fs.Path(c))]
    rows = spark.read.schema(schema).parquet(*cells) if cells else spark.createDataFrame([], schema)
    for key, bounds in zip(keys, (first, second)):
        if bounds is not None:
            low, high = (F.lit(b).cast(schema[key].dataType) for b in bounds)
            rows = rows.where((F.col(key) >= low) & (F.col(key) <= high))
    return rows


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions of ``path`` that ``df`` has rows for.

    Spark's dynamic partition overwrite stages the new files and swaps each
    touched partition at job commit; partitions ``df`` does not mention keep
    their files.  ``df`` must not read ``path`` lazily (checkpoint it first).

    Each partition is written by one task as one file, so partitions should be
    small, such as the months of a panel.
    """
    (
        df.repartition(partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )


def overwrite_all(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the whole partitioned table at ``path`` with ``df``, one file for each partition."""
    (
        df.repartition(partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(partition_col)
        .parquet(path)
    )
