"""Laws of seeded sampling, batching and shuffling."""

from pyspark.sql import functions as F

from favscope.operators.sampling import assign_batches, sample, shuffle_positions, with_heldout


def test_sample_laws(spark):
    df = spark.range(1, 10_001).select(F.col("id"))
    a = [r["id"] for r in sample(df, 500, seed=1).collect()]
    b = [r["id"] for r in sample(df.repartition(13), 500, seed=1).collect()]
    c = [r["id"] for r in sample(df, 500, seed=2).collect()]
    assert len(a) == 500 and len(set(a)) == 500
    assert sorted(a) == sorted(b)
    assert sorted(a) != sorted(c)
    assert len(sample(df.limit(30), 500, seed=1).collect()) == 30


def test_batches_cover_everything_once(spark):
    df = spark.range(1, 1001).select(F.col("id"))
    got = assign_batches(df, 64, seed=5, max_rows=100)
    sizes = {r["batch"]: r["count"] for r in got.groupBy("batch").count().collect()}
    assert sorted(sizes) == list(range(16))
    assert all(sizes[b] == 64 for b in range(15)) and sizes[15] == 1000 - 15 * 64
    again = {r["id"]: r["batch"] for r in assign_batches(df.repartition(7), 64, seed=5, max_rows=37).collect()}
    assert again == {r["id"]: r["batch"] for r in got.collect()}


def test_permutation(spark):
    df = spark.range(1, 501).select(F.col("id"))
    pos = [r["position"] for r in shuffle_positions(df, seed=9, max_rows=40).collect()]
    assert sorted(pos) == list(range(1, 501))


def test_heldout_size_is_exact(spark):
    df = spark.range(1, 2856).select(F.col("id"))
    held = with_heldout(df, 0.1, seed=0).where(F.col("_held")).count()
    assert held == round(0.1 * 2855)


def test_heldout_rows_come_first_in_the_permutation_without_sorting(spark):
    df = spark.range(1, 60_001).select(F.col("id"))
    marked = with_heldout(df, 0.1, seed=3)
    assert "Window" not in marked._jdf.queryExecution().toString()
    first = shuffle_positions(df, seed=3).where("position <= 6000").select("id")
    held = marked.where("_held").select("id")
    assert held.count() == 6000 and held.exceptAll(first).count() == 0
