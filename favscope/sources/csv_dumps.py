"""Daily dumps as they are downloaded: one CSV file per table and day, named ``TABLE-yyyy-MM-dd.csv.gz`` or ``.csv``.

:func:`land` turns them into Parquet tables ``{root}/{TABLE}.parquet``, partitioned by
``dump_date``. Every job that takes a folder of dump tables runs on ``root`` as it is.
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from favscope.sources.csv_files import read_csv
from favscope.sources.landing import DUMP_TABLES, commit_table, committed

_TYPES = {"long": T.LongType(), "string": T.StringType(), "double": T.DoubleType()}
SCHEMAS = {name: T.StructType([T.StructField(c, _TYPES[kind]) for c, kind in map(str.split, columns.split(","))]) for name, columns in {
    "posts": """
        id long, uploader_id long, created_at string, md5 string, source string, rating string, image_width long,
        image_height long, tag_string string, fav_count long, file_ext string, parent_id long, file_size long,
        comment_count long, description string, duration double, updated_at string, is_deleted string,
        is_pending string, is_flagged string, score long, up_score long, down_score long""",
    "tags": "id long, name string, category long, post_count long",
    "pools": """
        id long, name string, created_at string, updated_at string, creator_id long, description string,
        is_active string, category string, post_ids string""",
}.items()}
#: A post without tags has an empty field here, which means no tags and not an unknown value.
NEVER_NULL = ("tag_string",)
#: A gzip file is read by a single task. Its rows are then spread over one task for every so many compressed bytes.
BYTES_PER_TASK = 32 << 20


def files(spark: SparkSession, folder: str, table: str) -> dict[dt.date, str]:
    """The files of a table by their dump date."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    named = re.compile(rf"{re.escape(table)}-(\d{{4}}-\d{{2}}-\d{{2}})\.csv(\.gz)?")
    listed = [s.getPath() for s in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)]
    return {dt.date.fromisoformat(m[1]): p.toString() for p in listed if (m := named.fullmatch(p.getName()))}


def read_dump(spark: SparkSession, path: str, table: str, date: dt.date) -> DataFrame:
    """One file with the table's types, every record as it stands, and its ``dump_date``."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    size = place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).getLen()
    rows = read_csv(spark, path, SCHEMAS[table], NEVER_NULL)
    return (rows.repartition(-(-size // BYTES_PER_TASK)) if size > BYTES_PER_TASK else rows).withColumn("dump_date", F.lit(date))


def read_dumps(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All dumps of a table; each file is read by its own header."""
    found = files(spark, folder, table)
    if not found:
        raise FileNotFoundError(f"no {table} dump in {folder}")
    return reduce(DataFrame.union, [read_dump(spark, path, table, date) for date, path in sorted(found.items())])


def land(spark: SparkSession, folder: str, root: str, run_date: dt.date) -> dict[str, dt.date]:
    """Land each table's file of the run date, or else of the day before, and tell which date each table used.

    Fails before anything is landed if a table has neither file. A dump that is landed already is not read
    again. The dates are also kept as the table ``{root}/landings``, one partition per run date.
    """
    chosen = {}
    for table in DUMP_TABLES:
        found = files(spark, folder, table)
        chosen[table] = next((d for d in (run_date, run_date - dt.timedelta(days=1)) if d in found), None)
        if chosen[table] is None:
            raise FileNotFoundError(f"no {table} dump for {run_date} or the day before in {folder}")
    for table, date in chosen.items():
        target = f"{root}/{table}.parquet/dump_date={date}"
        if not committed(spark, target):
            commit_table(read_dump(spark, files(spark, folder, table)[date], table, date).drop("dump_date"), target)
    used = spark.createDataFrame(list(chosen.items()), "table_name string, dump_date date")
    used.coalesce(1).write.mode("overwrite").parquet(f"{root}/landings/run_date={run_date}")
    return chosen


def landed_posts(spark: SparkSession, folder: str, root: str, run_date: dt.date) -> DataFrame:
    """Land a day's dumps and return the landed posts, one row per record of the file."""
    date = land(spark, folder, root, run_date)["posts"]
    return spark.read.parquet(f"{root}/posts.parquet").where(F.col("dump_date") == F.lit(date))
