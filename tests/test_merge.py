"""Upsert semantics: golden cases, brute-force comparison, both join plans."""

from __future__ import annotations

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.operators.merge import compose_batches, plan_upsert

SCHEMA = "pk int, ik int, v string"


def two_deletes(target, batch):
    """Brute force: delete target rows with a batch row at least as new, then
    batch rows with a surviving target row at least as new; NULL never matches."""
    def newer_or_equal(a, b):
        return a is not None and b is not None and a >= b

    kept = [t for t in target if not any(s[0] is not None and s[0] == t[0] and newer_or_equal(s[1], t[1])
                                         for s in batch)]
    fresh = [s for s in batch if not any(k[0] is not None and k[0] == s[0] and newer_or_equal(k[1], s[1])
                                         for k in kept)]
    return kept, fresh


def run(spark, target, batch, broadcast):
    t = spark.createDataFrame(target, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    f = plan_upsert(t, b, ["pk"], "ik", broadcast_keys=broadcast)
    return bag(f.survivors), bag(f.entering), bag(f.superseded), bag(f.rejected)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


TARGET = [(1, 1, "t1"), (2, 5, "t2"), (3, 3, "t3"), (4, 1, "t4"), (6, 6, "t6"), (7, 6, "t7"),
          (8, 3, "t8a"), (8, 9, "t8b"), (9, None, "t9"), (10, 2, "t10"), (None, 1, "tn")]
BATCH = [(1, 2, "s1"), (2, 4, "s2"), (3, 3, "s3"), (5, 1, "s5"), (6, 5, "s6a"), (6, 7, "s6b"),
         (7, 4, "s7a"), (7, 5, "s7b"), (8, 5, "s8"), (9, 2, "s9"), (10, None, "s10"), (11, 1, "s11"),
         (11, 1, "s11"), (None, 2, "sn")]


def test_edge_cases(spark):
    for broadcast in (True, False):
        kept, fresh, _, _ = run(spark, TARGET, BATCH, broadcast)
        values = sorted(v for (_, _, v) in list(kept.elements()) + list(fresh.elements()))
        assert values == sorted(["s1", "t2", "s3", "t4", "s5", "s6a", "s6b", "t7", "t8b", "t9", "s9",
                                 "t10", "s10", "s11", "s11", "tn", "sn"])


def test_replay_adds_only_null_rows(spark):
    kept, fresh, _, _ = run(spark, TARGET, BATCH, True)
    first = list(kept.elements()) + list(fresh.elements())
    kept2, fresh2, _, _ = run(spark, first, BATCH, True)
    second = Counter(list(kept2.elements()) + list(fresh2.elements()))
    assert sum(second.values()) == 19
    assert second - Counter(first) == Counter({(10, None, "s10"): 1, (None, 2, "sn"): 1})


def test_newer_batch_row_wins_and_stale_one_is_dropped(spark):
    import datetime as dt

    d1, d2 = dt.datetime(2017, 1, 1), dt.datetime(2017, 1, 2)
    for target, batch in (([(1, d1)], [(1, d2)]), ([(1, d2)], [(1, d1)])):
        t = spark.createDataFrame(target, "id int, updated_at timestamp_ntz")
        b = spark.createDataFrame(batch, "id int, updated_at timestamp_ntz")
        f = plan_upsert(t, b, ["id"], "updated_at", broadcast_keys=True)
        assert [tuple(r) for r in f.result(["id", "updated_at"]).collect()] == [(1, d2)]


def test_empty_sides(spark):
    kept, fresh, _, _ = run(spark, [], BATCH, True)
    assert sum(fresh.values()) == len(BATCH) and not kept
    kept, fresh, _, _ = run(spark, TARGET, [], False)
    assert sum(kept.values()) == len(TARGET) and not fresh


rows = st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 6)), st.one_of(st.none(), st.integers(0, 5)),
                          st.sampled_from(["a", "b"])), max_size=25)


@settings(max_examples=25, deadline=None)
@given(rows, rows)
def test_matches_two_deletes(spark, target, batch):
    kept, fresh = two_deletes(target, batch)
    for broadcast in (True, False):
        got_kept, got_fresh, superseded, rejected = run(spark, target, batch, broadcast)
        assert got_kept == Counter(kept)
        assert got_fresh == Counter(fresh)
        assert got_kept + superseded == Counter(target)
        assert got_fresh + rejected == Counter(batch)


def test_plans_have_no_nested_loops_or_python(spark):
    t = spark.createDataFrame(TARGET, SCHEMA)
    b = spark.createDataFrame(BATCH, SCHEMA)
    for broadcast in (True, False):
        plan = plan_upsert(t, b, ["pk"], "ik", broadcast_keys=broadcast).result()._jdf.queryExecution() \
            .executedPlan().toString()
        assert "NestedLoop" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        if broadcast:
            assert "BroadcastHashJoin" in plan


batches_st = st.lists(rows, min_size=1, max_size=4)


@settings(max_examples=20, deadline=None)
@given(rows, batches_st)
def test_sequence_in_one_pass_matches_sequential_upserts(spark, target, batches):
    from quayside.operators.merge import compose_batches

    state = list(target)
    for batch in batches:
        kept, fresh = two_deletes(state, batch)
        state = kept + fresh
    t = spark.createDataFrame(target, SCHEMA)
    flat = [(i, *r) for i, batch in enumerate(batches) for r in batch]
    b = spark.createDataFrame(flat, "run int, " + SCHEMA)
    for broadcast in (True, False):
        one = compose_batches(b, ["pk"], "ik", "run")
        got = plan_upsert(t, one, ["pk"], "ik", broadcast_keys=broadcast).result()
        assert bag(got) == Counter(state)


def test_full_rows_are_joined_by_a_shuffle_without_a_sort(spark):
    """A sort would hold all rows of a frequent key in one task's memory."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t, b = spark.createDataFrame(TARGET, SCHEMA), spark.createDataFrame(BATCH, SCHEMA)
        f = plan_upsert(t, b, ["pk"], "ik", broadcast_keys=False)
        composed = compose_batches(b, ["pk"], "ik", "v")
        plans = [df._jdf.queryExecution().executedPlan().toString()
                 for df in (f.survivors, f.superseded, f.entering, f.rejected, composed)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert all("ShuffledHashJoin" in p and "SortMergeJoin" not in p for p in plans)


@pytest.fixture()
def fixed_plans(spark):
    """Plans that are run as planned, by shuffles."""
    options = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in options}
    for k, v in options.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def measured(df, operator, metric):
    """A metric of each such operator in the plan of a DataFrame that was collected."""
    def walk(node):
        if node.nodeName() == operator:
            yield node.metrics().apply(metric).value()
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i))
    return list(walk(df._jdf.queryExecution().executedPlan()))


def test_memory_of_an_upsert_follows_the_batch_not_the_target(spark, fixed_plans):
    """Only keys of the batch are held in memory, however many keys the target has."""
    hashed = []
    for size in (1_000, 200_000):
        t = spark.range(size).select(F.col("id").cast("int").alias("pk"), F.lit(5).alias("ik"), F.lit("t").alias("v"))
        f = plan_upsert(t, spark.createDataFrame([(1, 4, "old"), (2, 6, "new"), (-1, 1, "first")], SCHEMA), ["pk"], "ik", broadcast_keys=False)
        assert bag(f.entering) == Counter([(2, 6, "new"), (-1, 1, "first")])
        hashed.append(sum(measured(f.entering, "ShuffledHashJoin", "buildDataSize")))
    assert 0 < hashed[1] <= hashed[0]


def test_wide_order_values_are_not_shuffled_with_each_row(spark, fixed_plans):
    """A batch can be told by a file's path, which is much wider than a key and a version."""
    width, n = 2_000, 5_000
    rows = spark.range(n).select((F.col("id") % 1_000).cast("int").alias("pk"), F.col("id").cast("int").alias("ik"), F.lit("v").alias("v"),
                                 F.concat(F.lit("p" * width), F.floor(F.col("id") / 1_000)).alias("path"))
    one = compose_batches(rows, ["pk"], "ik", "path")
    assert len(one.collect()) == 1_000
    assert sum(measured(one, "Exchange", "dataSize")) < n * width / 10
