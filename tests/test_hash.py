"""The Bloom-embedding hash in Spark and NumPy against known bucket vectors."""

import numpy as np
from pyspark.sql import functions as F

from favscope.functions.hashing import bucket_of, buckets_np, with_hash_rounds

KNOWN = {
    0: (0, 4095, 0, 4095),
    1: (2983, 1772, 2618, 549),
    2: (664, 140, 3699, 516),
    3: (581, 2898, 3778, 3122),
    4: (1329, 1188, 3891, 2907),
    65536: (2874, 4079, 3381, 221),
    2147483647: (375, 2147, 2665, 3635),
}


def test_numpy_buckets():
    got = buckets_np(np.array(list(KNOWN)))
    for row, key in zip(got, KNOWN):
        assert tuple(row) == KNOWN[key]


def test_spark_buckets(spark):
    df = spark.createDataFrame([(k,) for k in KNOWN], "v int")
    hashed = with_hash_rounds(df, "v")
    rows = hashed.select("v", *[bucket_of(F.col(f"_h{r}"), r).alias(f"b{r}") for r in range(1, 5)]).collect()
    assert {r["v"]: (r["b1"], r["b2"], r["b3"], r["b4"]) for r in rows} == KNOWN


def test_spark_and_numpy_agree_on_many_ids(spark):
    ids = np.concatenate([np.arange(0, 5000), np.array([2**31 - 1, 123456789, 99999])])
    df = spark.createDataFrame([(int(v),) for v in ids], "v int")
    hashed = with_hash_rounds(df, "v")
    rows = hashed.select("v", *[bucket_of(F.col(f"_h{r}"), r, 16).alias(f"b{r}") for r in range(1, 5)]).collect()
    want = dict(zip(ids.tolist(), map(tuple, buckets_np(ids, 16))))
    assert {r["v"]: (r["b1"], r["b2"], r["b3"], r["b4"]) for r in rows} == want
