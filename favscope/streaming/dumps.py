"""Structured Streaming jobs over the landing area.

Dump rows arrive as files in any order and batching. Each job reads them with
``readStream``, keeps a checkpoint so that a restart neither loses nor repeats
rows, and writes through ``foreachBatch`` into folders named by batch id, so a
replayed batch overwrites its own output instead of adding to it. A run takes
in all files that are there and stops.

* :func:`ingest` lands the rows of every table and then makes the newest dump
  its snapshot.
* :func:`upsert_posts` keeps a stored table with one row per post id.
* :func:`score_new_posts` scores new or changed live rows with a committed
  model. A narrow stored table tells what each post's newest row was, and every
  batch is joined with it once.

Rows of one post are ranked as in :mod:`favscope.sources.dumps`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from favscope.functions.timestamps import sortable_dump_time
from favscope.sources.dumps import ORDER_COLUMNS, live, one_row_per_post
from favscope.sources.landing import commit_table, committed_parts

UPSERT_COLUMNS = ("id", "updated_at", "tag_string", "fav_count", "is_deleted", "dump_date")
#: After so many batches their rows are merged into the stored table.
MERGE_EVERY = 8
CONTENT = ("created_at", "rating", "tag_string", "fav_count", "up_score", "down_score", "comment_count", "is_deleted", "file_ext")


def dump_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of a dump table with the schema of its files.

    ``path`` is a folder of dump files, or one file, which is then watched
    in its folder through a file-name filter.
    """
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(p):
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def _run(stream: DataFrame, take, checkpoint: str) -> None:
    """Hand every batch of the stream to ``take(batch, batch_id)`` until nothing new is left."""
    query = stream.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def ingest(spark: SparkSession, sources: dict, out_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every table's rows into the landing area; report the newest dump per table.

    Returns ``table_name, dump_date, rows`` with the greatest date seen for each table and the rows landed
    with it, repeats included. The table ``current`` names each table's snapshot. It changes only after a
    run has landed all files that are there, so it never points to a dump of which half is still to be read.
    """
    reports = []
    for name, path in sources.items():
        rows = f"{out_root}/{name}/rows"

        def land(batch: DataFrame, batch_id: int, rows=rows) -> None:
            batch.write.mode("overwrite").partitionBy("dump_date").parquet(f"{rows}/batch={batch_id:010d}")

        _run(dump_stream(spark, path, max_files_per_trigger), land, f"{out_root}/{name}/_checkpoint")
        newest = spark.read.parquet(rows).groupBy("dump_date").agg(F.count("*").alias("rows")).orderBy(F.desc("dump_date")).limit(1)
        newest.select(F.lit(name).alias("table_name"), "dump_date", "rows").write.mode("overwrite").parquet(f"{out_root}/{name}/current")
        reports.append(f"{out_root}/{name}/current")
    return spark.read.parquet(*reports)


def snapshot(spark: SparkSession, out_root: str, table: str) -> DataFrame:
    """Rows of a table's current dump."""
    current = spark.read.parquet(f"{out_root}/{table}/current").first()["dump_date"]
    return spark.read.parquet(f"{out_root}/{table}/rows").where(F.col("dump_date") == F.lit(current)).drop("batch")


def upsert_posts(spark: SparkSession, posts_path: str, out_root: str, columns=UPSERT_COLUMNS,
                 max_files_per_trigger: int | None = None, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Keep one row per post id as dump rows stream in; returns the current table.

    A batch adds its own best row of each post. Every ``merge_every`` batches these rows are merged into the
    stored table, whose next version is committed under the number of the last batch it holds.
    """
    kept = list(dict.fromkeys([*columns, *ORDER_COLUMNS, "dump_date"]))

    def add(batch: DataFrame, batch_id: int) -> None:
        one_row_per_post(batch.select(*kept), newest_dump_first=True).write.mode("overwrite").parquet(
            f"{out_root}/updates/batch={batch_id:010d}")
        if (batch_id + 1) % merge_every == 0 and batch_id not in committed_parts(spark, f"{out_root}/table", "upto="):
            commit_table(stored_posts(spark, out_root), f"{out_root}/table/upto={batch_id:010d}")

    _run(dump_stream(spark, posts_path, max_files_per_trigger), add, f"{out_root}/_checkpoint")
    return stored_posts(spark, out_root).select(*columns)


def stored_posts(spark: SparkSession, out_root: str) -> DataFrame:
    """The newest version of the stored table with the updates since."""
    upto = max(committed_parts(spark, f"{out_root}/table", "upto="), default=-1)
    rows = spark.read.parquet(f"{out_root}/updates").where(F.col("batch") > upto).drop("batch")
    if upto >= 0:
        rows = rows.unionByName(spark.read.parquet(f"{out_root}/table/upto={upto:010d}"))
    return one_row_per_post(rows, newest_dump_first=True)


def newest_rows(rows: DataFrame) -> DataFrame:
    """Each post's newest row, with its ``place`` among the post's rows and a fingerprint of its ``content``."""
    # Text that sorts as the rows of a post rank: dump date, then update time (null lowest), then favourites.
    place = F.concat_ws("|", F.date_format("dump_date", "yyyy-MM-dd"),
                        F.coalesce(F.date_format(sortable_dump_time(F.col("updated_at")), "yyyy-MM-dd HH:mm:ss.SSSSSS"), F.lit("")),
                        F.lpad(F.greatest(F.coalesce("fav_count", F.lit(0)), F.lit(0)).cast("string"), 19, "0"))
    named = rows.select("id", "uploader_id", "updated_at", "dump_date", *CONTENT, place.alias("place"), F.xxhash64(*CONTENT).alias("content"))
    newest_first = Window.partitionBy("id").orderBy(F.desc("place"), "content")
    return named.withColumn("_rn", F.row_number().over(newest_first)).where("_rn = 1").drop("_rn")


def last_seen(spark: SparkSession, out_root: str, before: int) -> DataFrame:
    """``id, last_place, last_content`` of every post's newest row in the batches before one."""
    merged = [number for number in committed_parts(spark, f"{out_root}/seen-merged", "upto=") if number < before]
    upto = max(merged, default=-1)
    rows = spark.read.parquet(f"{out_root}/seen").where((F.col("batch") > upto) & (F.col("batch") < before)).select("id", "place", "content", "batch")
    if merged:
        rows = rows.unionByName(spark.read.parquet(f"{out_root}/seen-merged/upto={upto:010d}"))
    # Of rows with the same place the one that came first counts.
    last = rows.groupBy("id").agg(F.max(F.struct("place", (-F.col("batch")).alias("age"), "content")).alias("last"))
    return last.select("id", F.col("last.place").alias("last_place"), F.col("last.content").alias("last_content"), (-F.col("last.age")).alias("batch"))


def changed_posts(newest: DataFrame, seen: DataFrame) -> DataFrame:
    """The newest rows that are new or changed for their post. Older rows that arrive late change nothing."""
    changed = (F.col("place") > F.col("last_place")) & (F.col("content") != F.col("last_content"))
    return newest.join(seen, "id", "left").where(F.col("last_place").isNull() | changed).select(*newest.columns)


def score_new_posts(spark: SparkSession, posts_path: str, out_root: str, weights, spec, vocab: DataFrame,
                    codes: dict, stats: dict, max_files_per_trigger: int | None = None,
                    merge_every: int = MERGE_EVERY) -> DataFrame:
    """Append scores of new or changed live rows, using a committed model's weights and inputs.

    Rows are prepared with the model's vocabulary, codes and scaler; a creation time missing in the
    batch is filled from the batch's next post. Returns ``id, dump_date, fav_score`` of all scores so far.

    Place and fingerprint of each post's newest row are stored with every batch, and merged every ``merge_every``
    batches, so that the next batches know what changed.
    """
    from favscope.operators import training
    from favscope.plans.scoring import build_features

    def score(batch: DataFrame, batch_id: int) -> None:
        newest = newest_rows(batch).persist()
        newest.select("id", "place", "content").write.mode("overwrite").parquet(f"{out_root}/seen/batch={batch_id:010d}")
        rows = live(changed_posts(newest, last_seen(spark, out_root, batch_id))).persist()
        features, _, _ = build_features(rows, vocab, codes, stats, persist=False)
        scores = training.predict(features, weights, spec).join(rows.select("id", "dump_date"), "id")
        scores.write.mode("overwrite").parquet(f"{out_root}/scores/batch={batch_id:010d}")
        rows.unpersist()
        newest.unpersist()
        if (batch_id + 1) % merge_every == 0 and batch_id not in committed_parts(spark, f"{out_root}/seen-merged", "upto="):
            seen = last_seen(spark, out_root, batch_id + 1).select("id", F.col("last_place").alias("place"), F.col("last_content").alias("content"), "batch")
            commit_table(seen, f"{out_root}/seen-merged/upto={batch_id:010d}")

    _run(dump_stream(spark, posts_path, max_files_per_trigger), score, f"{out_root}/_checkpoint")
    return spark.read.parquet(f"{out_root}/scores").select("id", "dump_date", "fav_score")
