"""Landing daily dumps as committed snapshot tables.

A snapshot is written under ``{root}/{table}/dump_date={date}`` through a
temporary folder and a rename, with a ``_COMMITTED`` marker, so a rerun skips
tables already landed and a stopped run leaves nothing half-written.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_COMMITTED"
DUMP_TABLES = ("posts", "tags", "pools")


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def committed(spark: SparkSession, path: str) -> bool:
    fs, p, jvm = _fs(spark, path)
    return bool(fs.exists(jvm.org.apache.hadoop.fs.Path(p, MARKER)))


def committed_parts(spark: SparkSession, folder: str, prefix: str) -> set[int]:
    """The numbers ``n`` for which ``{folder}/{prefix}{n}`` is committed."""
    fs, p, _ = _fs(spark, folder)
    names = [s.getPath().getName() for s in fs.listStatus(p)] if fs.exists(p) else []
    numbers = [name[len(prefix):] for name in names if name.startswith(prefix)]
    return {int(n) for n in numbers if n.isdigit() and committed(spark, f"{folder}/{prefix}{n}")}


def commit_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as Parquet at ``path`` atomically (temporary folder, marker, rename)."""
    spark = df.sparkSession
    tmp = f"{path.rstrip('/')}.tmp-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(tmp)
    fs, tmp_p, jvm = _fs(spark, tmp)
    fs.create(jvm.org.apache.hadoop.fs.Path(tmp_p, MARKER)).close()
    _, final_p, _ = _fs(spark, path)
    parent = final_p.getParent()
    if parent is not None:
        fs.mkdirs(parent)
    if not fs.rename(tmp_p, final_p):
        raise OSError(f"could not commit {path}")


def has_dump(df: DataFrame, date: dt.date) -> bool:
    """True when the table holds rows of ``date`` (pruned to that partition on partitioned data)."""
    return len(df.where(F.col("dump_date") == F.lit(date)).select("dump_date").limit(1).collect()) > 0


def choose_dump(df: DataFrame, run_date: dt.date, name: str) -> dt.date:
    """The run date's dump if present, else the day before; fails when neither exists."""
    for d in (run_date, run_date - dt.timedelta(days=1)):
        if has_dump(df, d):
            return d
    raise FileNotFoundError(f"no {name} dump for {run_date} or the day before")


def snapshot_path(root: str, table: str, date: dt.date) -> str:
    return f"{root.rstrip('/')}/{table}/dump_date={date.isoformat()}"


def land(spark: SparkSession, sources: dict, root: str, run_date: dt.date, repartition: int | None = None) -> DataFrame:
    """Land each table's chosen dump as a snapshot. Returns ``table_name, dump_date, rows``.

    ``sources`` maps a table name to its raw DataFrame (with ``dump_date``).
    Each table falls back on its own; a committed snapshot is not rewritten.
    """
    report = []
    for name, df in sources.items():
        date = choose_dump(df, run_date, name)
        path = snapshot_path(root, name, date)
        if not committed(spark, path):
            rows = df.where(F.col("dump_date") == F.lit(date))
            if repartition:
                rows = rows.repartition(repartition)
            commit_table(rows.drop("dump_date"), path)
        report.append((name, date, path))
    out = None
    for name, date, path in report:
        counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(date).alias("dump_date"), F.col("rows").cast("long"))
        out = counted if out is None else out.unionByName(counted)
    return out


def read_snapshot(spark: SparkSession, root: str, table: str, date: dt.date) -> DataFrame:
    """A landed snapshot with its ``dump_date`` column restored."""
    return spark.read.parquet(snapshot_path(root, table, date)).withColumn("dump_date", F.lit(date))
