"""Dumps that arrive as CSV files land with nothing lost, and tables written as CSV read back unchanged."""

import csv
import datetime as dt
import gzip
import os
import tempfile

import pytest
from pyspark.sql import types as T

from conftest import sf_dir
from favscope.plans import jobs
from favscope.sources import csv_dumps, csv_files, dumps

DAY = dt.date(2026, 12, 1)


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def write_dump(path, rows, columns):
    """A CSV file as downloaded: null is an empty field, an empty text ``""``, and only tag texts may be empty fields."""
    def field(name, value):
        if value is None or (name == "tag_string" and value == ""):
            return ""
        text = str(value)
        return '"' + text.replace('"', '""') + '"' if text == "" or any(c in text for c in ',"\r\n') else text

    with gzip.open(path, "wt", newline="") as out:
        out.write(",".join(columns) + "\n")
        out.writelines(",".join(field(c, row[c]) for c in columns) + "\n" for row in rows)


@pytest.fixture(scope="module")
def downloaded(spark):
    """The sample tables as files; the posts' columns in another order and one more of them."""
    out = folder()
    for table in csv_dumps.SCHEMAS:
        rows = [r.asDict() | {"further": "x,y"} for r in dumps.load(spark, sf_dir("odd"), table).collect()]
        columns = [c for c in reversed(rows[0]) if c != "dump_date"]
        for date in {r["dump_date"] for r in rows}:
            write_dump(f"{out}/{table}-{date}.csv.gz", [r for r in rows if r["dump_date"] == date], columns)
    return out


def test_landed_posts_equal_the_dump(spark, downloaded):
    root = folder()
    for _ in range(2):  # a rerun finds the tables landed
        got = csv_dumps.landed_posts(spark, downloaded, root, DAY)
        want = dumps.latest_dump(dumps.load(spark, sf_dir("odd"), "posts"))
        assert got.dtypes == want.dtypes and got.count() == want.count()
        assert got.exceptAll(want).isEmpty()
    used = {r.table_name: r.dump_date for r in spark.read.parquet(f"{root}/landings").collect()}
    assert used == {"posts": DAY, "tags": dt.date(2026, 11, 30), "pools": DAY}


def test_jobs_run_from_landed_tables(spark, downloaded):
    root = folder()
    csv_dumps.land(spark, downloaded, root, DAY)
    for job in (jobs.current_posts, jobs.exclude_pooled, jobs.post_tag_ids):
        got, want = job(spark, root), job(spark, sf_dir("odd"))
        assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_all_dumps_are_read_by_their_own_headers(spark):
    out = folder()
    row = {"id": 1, "name": "a", "category": 0, "post_count": 3}
    write_dump(f"{out}/tags-2026-01-01.csv.gz", [row], list(row))
    write_dump(f"{out}/tags-2026-01-02.csv.gz", [row], list(reversed(row)))
    assert sorted(map(tuple, csv_dumps.read_dumps(spark, out, "tags").collect())) == [
        (1, "a", 0, 3, dt.date(2026, 1, 1)), (1, "a", 0, 3, dt.date(2026, 1, 2))]


def test_a_missing_dump_or_column_is_an_error(spark):
    out = folder()
    with pytest.raises(FileNotFoundError, match="posts"):
        csv_dumps.land(spark, out, folder(), DAY)
    write_dump(f"{out}/tags-2026-01-01.csv.gz", [{"name": "a"}], ["name"])
    with pytest.raises(ValueError, match="post_count"):
        csv_dumps.read_dumps(spark, out, "tags")


ODD_TEXTS = [None, "", " ", " a ", '"', '""', "a,b", 'say "x", then', "one\ntwo", "one\r\ntwo", "\r", "\\", '\\"', "#", "é漢\U0001f600", "null", "\t", "NaN", "'"]


def test_csv_round_trip(spark):
    schema = T.StructType.fromDDL("id long, text string, number double, day date, last string")
    rows = [(k, text, [None, 0.1, -1e-300, 1e22][k % 4], [None, DAY][k % 2], ODD_TEXTS[-k - 1]) for k, text in enumerate(ODD_TEXTS)]
    path = folder() + "/table"
    for part in (rows, rows[:3]):  # the second replaces the first
        csv_files.write_csv(spark.createDataFrame(part, schema), path)
        assert sorted(csv_files.read_csv(spark, path, schema).collect()) == [tuple(r) for r in part]
    with open(next(e.path for e in os.scandir(path) if e.name.startswith("part-")), newline="") as f:
        assert next(csv.reader(f)) == schema.names


def test_malformed_values_become_null(spark):
    out = folder()
    with open(f"{out}/pools-2026-01-01.csv", "w") as f:
        f.write('post_ids,id\n"{1,\n2}",7\n{},seven\n,""\n')
    rows = csv_files.read_csv(spark, out, T.StructType.fromDDL("id long, post_ids string")).collect()
    assert [tuple(r) for r in rows] == [(7, "{1,\n2}"), (None, "{}"), (None, None)]
