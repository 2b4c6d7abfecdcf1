"""Order-dependent operators without single-task windows.

A window with no ``partitionBy`` runs in one task, and a window partitioned by
a key runs each key in one task. Both break when one key (or the whole table)
holds a large share of the rows. The operators here cut every key holding
more than ``max_rows`` rows into contiguous ranges of the order column
("chunks"), work inside each chunk with partitioned windows, and then stitch
chunks together through a small per-chunk table:

* a backward or forward fill takes, per chunk, the first or last non-null
  value and hands it to the neighbouring chunks;
* a position (row number) adds the sizes of the earlier chunks;
* an exponential moving average carries the state at the end of each chunk.

The per-chunk tables hold at most about ``2 * rows / max_rows`` entries for the
split keys, which is the bound that makes broadcasting them safe.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_MAX_ROWS = 1_000_000
CHUNK = "_chunk"
# Cuts are read from a sample of so many rows for each chunk, which puts chunk sizes within about a tenth of each
# other. The number of chunks is limited, so that the driver never holds more than their product of sampled values.
SAMPLED_PER_CHUNK, MOST_CHUNKS = 100, 2_000


def ordered_chunks(df: DataFrame, order_col: str, keys=(), max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    return _chunked(df, order_col, keys, max_rows)[0]


def _number_of_cuts_below(value, cuts: list):
    """How many of the ascending ``cuts`` are at most ``value``, looked up in two levels."""
    width = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[at:at + width] for at in range(0, len(cuts), width)]

    def passed(values):
        return F.size(F.filter(values, lambda cut: cut <= value))

    group = passed(F.array(*[g[0] for g in groups]))
    inner = F.element_at(F.array(*[F.array(*g) for g in groups]), F.greatest(group, F.lit(1)))
    return F.when(group == 0, 0).otherwise((group - 1) * width + passed(inner)).cast("long")


def chunks_by_count(df: DataFrame, order: list[str], max_rows: int = DEFAULT_MAX_ROWS):
    """Add ``_chunk``, a contiguous range of the rows in ascending ``order``, and return the number of chunks too.

    Ranges are cut by row count, so heavy tails do not crowd one chunk. Rows equal in all of ``order`` share a
    chunk; a last column that differs between rows lets a common value be cut as well. The cuts become part of
    the plan, so every use of the result and every retried task sees the same chunks.
    """
    n = df.count()
    if n <= max_rows:
        return df.withColumn(CHUNK, F.lit(0).cast("long")), 1
    wanted = min(-(-n // max_rows), MOST_CHUNKS)
    sample = df.select(*order).sample(min(1.0, 1.2 * SAMPLED_PER_CHUNK * wanted / n), seed=0).orderBy(*order).collect()
    picked = [sample[len(sample) * k // wanted] for k in range(1, wanted)] if sample else []
    types = [df.schema[c].dataType for c in order]
    cuts = [F.struct(*[F.lit(v).cast(t).alias(c) for v, t, c in zip(row, types, order)]) for row in dict.fromkeys(picked)]
    if not cuts:
        return df.withColumn(CHUNK, F.lit(0).cast("long")), 1
    return df.withColumn(CHUNK, _number_of_cuts_below(F.struct(*order), cuts)), len(cuts) + 1


def _chunked(df: DataFrame, order_col: str, keys=(), max_rows: int = DEFAULT_MAX_ROWS, tiebreak: str | None = None):
    """Add ``_chunk``: 0 for keys with at most ``max_rows`` rows, else a range index of ``order_col``.

    Chunks are contiguous and increasing in ``order_col`` within a key. Without keys they are cut by row
    count. Within a key the split uses the key's min and max, so it assumes the order column is spread
    roughly evenly there, as ids are, and equal order values share a chunk.
    """
    keys = list(keys)
    o = F.col(order_col).cast("double")
    if not keys:
        return chunks_by_count(df, list(dict.fromkeys([order_col, tiebreak or order_col])), max_rows)
    stats = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(order_col).cast("double").alias("_lo"),
        F.max(order_col).cast("double").alias("_hi"),
    )
    # At most rows / max_rows keys qualify, so this side is small by construction.
    hot = stats.where(F.col("_n") > max_rows).select(
        *keys, F.ceil(F.col("_n") / F.lit(max_rows)).cast("long").alias("_nchunks"), "_lo", "_hi"
    )
    joined = df.join(F.broadcast(hot), on=keys, how="left")
    idx = F.floor((o - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(1.0)) * F.col("_nchunks")).cast("long")
    chunk = F.when(F.col("_nchunks").isNull(), F.lit(0).cast("long")).otherwise(F.least(idx, F.col("_nchunks") - 1))
    return joined.withColumn(CHUNK, chunk).drop("_nchunks", "_lo", "_hi"), None


def _carry_join(df: DataFrame, carry: DataFrame, part) -> DataFrame:
    # Carry rows exist only for chunks of split keys: at most ~2 * rows / max_rows of them.
    return df.join(F.broadcast(carry), on=part, how="left")


def fill_backward(df: DataFrame, value_col: str, order_col: str, keys=(), max_rows: int = DEFAULT_MAX_ROWS,
                  out_col: str | None = None) -> DataFrame:
    """A null ``value_col`` takes the next non-null value in ``order_col`` order (within ``keys``).

    Trailing nulls stay null. Adds ``out_col`` (default: replaces ``value_col``).
    """
    return _fill(df, value_col, order_col, list(keys), max_rows, out_col or value_col, backward=True)


def fill_forward(df: DataFrame, value_col: str, order_col: str, keys=(), max_rows: int = DEFAULT_MAX_ROWS,
                 out_col: str | None = None) -> DataFrame:
    """A null ``value_col`` takes the previous non-null value in ``order_col`` order; leading nulls stay null."""
    return _fill(df, value_col, order_col, list(keys), max_rows, out_col or value_col, backward=False)


def _fill(df, value_col, order_col, keys, max_rows, out_col, backward):
    chunked, nchunks = _chunked(df, order_col, keys, max_rows)
    part = keys + [CHUNK]
    v, o = F.col(value_col), F.col(order_col)
    # last(ignorenulls) over a growing frame is linear; first() over a shrinking one is not.
    order = o.desc() if backward else o.asc()
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = F.last(v, ignorenulls=True).over(w)
    if nchunks == 1:
        # The whole order fits one chunk (at most max_rows rows): no carry between chunks.
        return chunked.withColumn(out_col, F.coalesce(v, within)).drop(CHUNK)
    edge = F.min_by(v, F.when(v.isNotNull(), o)) if backward else F.max_by(v, F.when(v.isNotNull(), o))
    edges = chunked.groupBy(*part).agg(edge.alias("_edge"))
    w_next = Window.partitionBy(*keys).orderBy(F.col(CHUNK).desc() if backward else F.col(CHUNK).asc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = edges.select(*part, F.last("_edge", ignorenulls=True).over(w_next).alias("_carry")) \
        .where(F.col("_carry").isNotNull())
    out = _carry_join(chunked.withColumn("_within", within), carry, part)
    return out.withColumn(out_col, F.coalesce(v, F.col("_within"), F.col("_carry"))).drop("_within", "_carry", CHUNK)


def positions(df: DataFrame, order_col: str, tiebreak: str, keys=(), max_rows: int = DEFAULT_MAX_ROWS,
              out_col: str = "position") -> DataFrame:
    """1-based row number within ``keys`` by ``(order_col, tiebreak)`` ascending."""
    keys = list(keys)
    chunked, nchunks = _chunked(df, order_col, keys, max_rows, tiebreak)
    part = keys + [CHUNK]
    w = Window.partitionBy(*part).orderBy(F.col(order_col).asc(), F.col(tiebreak).asc())
    if nchunks == 1:
        return chunked.withColumn(out_col, F.row_number().over(w).cast("long")).drop(CHUNK)
    sizes = chunked.groupBy(*part).agg(F.count(F.lit(1)).alias("_size"))
    w_before = Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*part, F.sum("_size").over(w_before).alias("_offset")).where(F.col("_offset").isNotNull())
    out = _carry_join(chunked.withColumn("_local", F.row_number().over(w)), offsets, part)
    return out.withColumn(out_col, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("long")) \
        .drop("_local", "_offset", CHUNK)


def ema_scan(x: np.ndarray, decay: float, init: float = 0.0, block: int = 256) -> np.ndarray:
    """``s_t = decay * s_(t-1) + (1 - decay) * x_t`` from ``s_0 = init``, vectorised in blocks."""
    n = len(x)
    out = np.empty(n, dtype=np.float64)
    state = float(init)
    k = np.arange(1, block + 1, dtype=np.float64)
    grow = decay ** (-k)
    shrink = decay ** k
    for start in range(0, n, block):
        xs = np.asarray(x[start:start + block], dtype=np.float64)
        m = len(xs)
        acc = np.cumsum((1.0 - decay) * xs * grow[:m])
        vals = shrink[:m] * (state + acc)
        out[start:start + m] = vals
        state = vals[-1]
    return out


def smoothed_series(df: DataFrame, value_col: str, order_col: str, keys, decay: float = 0.9,
                    max_rows: int = DEFAULT_MAX_ROWS) -> DataFrame:
    """Bias-corrected exponential moving average of ``value_col`` along ``order_col`` within ``keys``.

    Adds ``t`` (1-based position within the key) and ``smoothed`` =
    ``s_t / (1 - decay^t)`` with ``s_0 = 0``. Keys with more than ``max_rows``
    rows are split into chunks; each chunk is scanned by its own task, seeded
    with the state carried from the chunks before it.
    """
    keys = list(keys)
    if not keys:
        one = smoothed_series(df.withColumn("_all", F.lit(0)), value_col, order_col, ["_all"], decay, max_rows)
        return one.drop("_all")
    chunked = ordered_chunks(df.select(*keys, order_col, value_col), order_col, keys, max_rows)
    part = keys + [CHUNK]
    key_schema = chunked.select(*part).schema

    summary_schema = T.StructType(key_schema.fields + [
        T.StructField("_n", T.LongType()), T.StructField("_end", T.DoubleType())])

    def chunk_end(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order_col, kind="mergesort")
        xs = pdf[value_col].astype("float64").to_numpy()
        end = ema_scan(xs, decay)[-1] if len(xs) else 0.0
        row = {c: [pdf[c].iloc[0]] for c in part}
        row.update({"_n": [len(xs)], "_end": [end]})
        return pd.DataFrame(row)

    # Only split keys need carried state; their chunk list is small by construction.
    multi = chunked.where(F.col(CHUNK) > 0).select(*keys).distinct()
    summaries = chunked.join(multi, on=keys, how="left_semi").groupBy(*part).applyInPandas(chunk_end, summary_schema)

    carry_schema = T.StructType(key_schema.fields + [
        T.StructField("_s0", T.DoubleType()), T.StructField("_t0", T.LongType()),
        T.StructField("_s0_null", T.BooleanType())])

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(CHUNK, kind="mergesort")
        s0, t0 = [], []
        state, count = 0.0, 0
        for n, end in zip(pdf["_n"].to_numpy(), pdf["_end"].to_numpy()):
            s0.append(state)
            t0.append(count)
            state = end + (decay ** n) * state
            count += int(n)
        out = pdf[part].copy()
        out["_s0"] = s0
        out["_t0"] = np.asarray(t0, dtype=np.int64)
        # A null value in an earlier chunk makes the carried state null; say so
        # apart from "no carry", which a missing join row also reads as.
        out["_s0_null"] = np.isnan(np.asarray(s0, dtype=np.float64))
        return out

    carried = summaries.groupBy(*keys).applyInPandas(carry, carry_schema)
    seeded = _carry_join(chunked, carried, part)

    out_schema = T.StructType(chunked.select(*keys, order_col).schema.fields + [
        T.StructField("t", T.LongType()), T.StructField("smoothed", T.DoubleType())])
    scan = _segment_scanner(part, keys, order_col, value_col, decay)
    # Hash-partition by (key, chunk) and sort inside partitions: each segment is
    # contiguous, and the scan streams Arrow batches, so no group is ever held
    # whole in memory and small keys cost no per-group call.
    return seeded.repartition(*part).sortWithinPartitions(*part, order_col).mapInPandas(scan, out_schema)


def _same_as_previous(pdf: pd.DataFrame, cols, previous) -> np.ndarray:
    """Per row: do ``cols`` equal the row before (nulls equal nulls)? Row 0 compares with ``previous``."""
    same = np.ones(len(pdf), dtype=bool)
    for i, c in enumerate(cols):
        cur = pdf[c]
        before = cur.shift(1)
        if previous is not None:
            before.iloc[0] = previous[i]
        eq = (cur == before).to_numpy(dtype=bool) | (cur.isna() & before.isna()).to_numpy(dtype=bool)
        same &= eq
    if previous is None and len(same):
        same[0] = False
    return same


def segmented_ema(x: np.ndarray, starts: np.ndarray, init: np.ndarray, decay: float) -> np.ndarray:
    """``s = decay * s_prev + (1 - decay) * x`` per segment; a segment begins where ``starts`` is true.

    At a start the previous state is ``init`` of that row. The recurrence is an
    affine map per row, composed by a log-depth doubling scan, so the work is a
    few dozen vectorised passes whatever the number of segments. A null value
    makes the rest of its segment null, as the sequential recurrence does.
    """
    n = len(x)
    a = np.full(n, decay, dtype=np.float64)
    b = (1.0 - decay) * x
    a[starts] = 0.0
    b[starts] = decay * init[starts] + (1.0 - decay) * x[starts]
    bad = np.isnan(b)
    b = np.where(bad, 0.0, b)
    k = 1
    while k < n:
        carry = a[k:] * b[:-k]
        b = np.concatenate([b[:k], b[k:] + carry])
        a = np.concatenate([a[:k], a[k:] * a[:-k]])
        k *= 2
    seg = np.cumsum(starts) - 1
    bad_seen = np.cumsum(bad)
    before = np.concatenate([[0], bad_seen[:-1]])
    first_bad = before[np.flatnonzero(starts)][seg] if n else bad_seen
    b[bad_seen - first_bad > 0] = np.nan
    return b


def _segment_scanner(part, keys, order_col, value_col, decay):
    def scan(batches):
        previous = None
        state, count = 0.0, 0
        for pdf in batches:
            if len(pdf) == 0:
                continue
            same = _same_as_previous(pdf, part, previous)
            starts = ~same
            s0 = pdf["_s0"].astype("float64").fillna(0.0).to_numpy()
            t0 = pdf["_t0"].astype("float64").fillna(0.0).to_numpy().astype(np.int64)
            init = np.where(pdf["_s0_null"].eq(True).to_numpy(), np.nan, s0)
            if not starts[0]:
                # The first segment continues from the previous Arrow batch.
                init[0] = state
                starts[0] = True
                t0[0] = count
            x = pdf[value_col].astype("float64").to_numpy()
            smoothed_state = segmented_ema(x, starts, init, decay)
            idx = np.arange(len(pdf))
            seg_first = np.maximum.accumulate(np.where(starts, idx, 0))
            t = t0[seg_first] + (idx - seg_first) + 1
            out = pdf[keys + [order_col]].copy()
            out["t"] = t.astype(np.int64)
            out["smoothed"] = smoothed_state / (1.0 - np.power(decay, t.astype(np.float64)))
            previous = [pdf[c].iloc[-1] for c in part]
            state, count = float(smoothed_state[-1]), int(t[-1])
            yield out

    return scan
