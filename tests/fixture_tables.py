"""A small made-up dump with known answers, shared by the unit tests.

All rows below are invented for the tests: eight posts, five tags (in file
order), four pools and eight scores. Expected values are stated in the tests.
"""

import datetime as dt

DUMP = dt.date(2026, 12, 1)

POSTS = [
    # id, created_at, updated_at, rating, tag_string, file_ext, fav_count, up_score, down_score, comment_count, is_deleted
    (1, "2007-02-10 05:59:59.999", "2007-02-11 00:00:00", "s", "tree sky", "png", 10, 12, -1, 2, "f"),
    (2, None, None, "q", "sky", "jpg", 0, 1, 0, 0, "f"),
    (3, "2007-02-10 12:00:00", None, "s", "tree", "png", 999, 999, -9, 9, "t"),
    (4, "2007-02-11 00:30:00.5", None, "s", "sky comical lake", "jpg", 30, 25, -2, 4, "f"),
    (5, "2007-02-12 00:00:00", None, "e", "lake unlisted tree", "webm", 20, 18, -3, 1, "f"),
    (6, "2007-02-13 00:00:00", None, "s", "sky tree lake", "webp", 40, 44, 0, 6, "f"),
    (7, "2007-02-14 00:00:00", None, "s", "retired sky", "png", 5, 4, 0, 0, "f"),
    (8, None, None, "s", "lake", "jpg", 15, 9, -1, 3, "f"),
]
POST_SCHEMA = ("id long, created_at string, updated_at string, rating string, tag_string string, file_ext string, "
               "fav_count long, up_score long, down_score long, comment_count long, is_deleted string")

TAGS = [(1, "sky", 50), (2, "tree", 30), (3, "retired", 0), (4, "lake", 10), (5, "comical", 5)]
POOLS = [(1, "{6,100}"), (2, "{}"), (3, "{6}"), (4, None)]
SCORES = [(1, 0.5), (2, 0.1), (4, 2.0), (5, 1.0), (6, 3.0), (7, -0.2), (8, 0.25), (99, 9.0)]


def posts(spark, uploader: bool = True):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(POSTS, POST_SCHEMA).withColumn("dump_date", F.lit(DUMP))
    return df.withColumn("uploader_id", F.lit(1).cast("long")) if uploader else df


def tags(spark):
    from pyspark.sql import functions as F
    return spark.createDataFrame(TAGS, "id long, name string, post_count long").withColumn("dump_date", F.lit(DUMP))


def pools(spark):
    from pyspark.sql import functions as F
    return spark.createDataFrame(POOLS, "id long, post_ids string").withColumn("dump_date", F.lit(DUMP))


def scores(spark):
    return spark.createDataFrame(SCORES, "id long, fav_score double")
