"""Batch plans against a brute-force greedy walk over small tables with repeated keys."""

from pyspark.sql import functions as F

from ferry.operators.batches import approx_batch_boundaries, batch_boundaries
from ferry.operators.rows import next_batch


def greedy(keys, size):
    """Reference walk: take `size` rows in key order, then every row sharing the last key."""
    keys = sorted(keys)
    out, i = [], 0
    while i < len(keys):
        j = min(i + size, len(keys)) - 1
        while j + 1 < len(keys) and keys[j + 1] == keys[j]:
            j += 1
        out.append((keys[i], keys[j], j - i + 1))
        i = j + 1
    return out


def test_batches_match_the_greedy_walk(spark):
    # Keys repeat (some three times) and straddle batch edges; NULL keys never load.
    keys = [1, 2, 2, 3, 4, 4, 4, 5, 7, 8, 8, 9, 10, 11, 11, 12, -3, 0]
    rows = [(k, "x") for k in keys] + [(None, "x")]
    df = spark.createDataFrame(rows, "k BIGINT, v STRING")
    for size in (1, 2, 3, 5, 50):
        got = sorted((r.part, r.batch, r.first_key, r.last_key, r.rows)
                     for r in batch_boundaries(df, "k", 2, None, {0: 0, 1: 0}, size).collect())
        want = []
        for p in (0, 1):
            part_keys = [k for k in keys if k > 0 and k % 2 == p]
            want += [(p, b, lo, hi, n) for b, (lo, hi, n) in enumerate(greedy(part_keys, size), start=1)]
        assert got == sorted(want), size


def test_next_batch_keeps_ties_and_numbers_in_key_order(spark):
    keys = [5, 1, 3, 3, 3, 9, 2, 7]
    df = spark.createDataFrame([(k,) for k in keys], "k BIGINT")
    got = next_batch(df, "k", 1, 2).orderBy("position").collect()
    assert [r.k for r in got] == [2, 3, 3, 3]
    assert [r.position for r in got] == [1, 2, 3, 4]


def test_approximate_bounds_stay_within_one_percent(spark):
    df = spark.range(1, 20001).select((F.col("id") * 3).alias("k"))
    got = {r.batch: r.upper_key for r in approx_batch_boundaries(df, "k", 1, None, {0: 0}, 3000).collect()}
    assert sorted(got) == list(range(1, 8))
    assert got[7] == 60000
    for b in range(1, 7):
        assert abs(got[b] // 3 - b * 3000) <= 200
