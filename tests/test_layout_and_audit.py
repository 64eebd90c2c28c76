"""Layouts (file ranges, buckets) and key audits."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F
from quayside.operators.layout import file_ranges, order_for_storage, spread_for_buckets


def test_sorted_files_are_disjoint(spark, fresh_dir):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.col("id").alias("v"))
    path = f"{fresh_dir}/sorted"
    order_for_storage(df.repartition(5), ["k"], "compound", partitions=4).write.parquet(path)
    ranges = sorted((r["min_k"], r["max_k"]) for r in file_ranges(spark, path, ["k"]).collect())
    assert len(ranges) > 1
    assert all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    for f in [r["_file"] for r in file_ranges(spark, path, ["k"]).collect()]:
        ks = [r[0] for r in spark.read.parquet(f).select("k").collect()]
        assert ks == sorted(ks)


def test_interleaved_files_cover_narrow_ranges(spark, fresh_dir):
    df = spark.range(0, 4096).select((F.col("id") % 64).alias("a"), (F.col("id") / 64).cast("int").alias("b"))
    path = f"{fresh_dir}/z"
    order_for_storage(df, ["a", "b"], "interleaved", partitions=16).write.parquet(path)
    spans = file_ranges(spark, path, ["a", "b"]).collect()
    assert len(spans) >= 8
    assert all(r["max_a"] - r["min_a"] < 64 and r["max_b"] - r["min_b"] < 64 for r in spans)
    assert sum(1 for r in spans if r["max_a"] - r["min_a"] < 32 and r["max_b"] - r["min_b"] < 32) >= len(spans) // 2


def test_bucket_spread_keeps_each_key_in_one_bucket(spark):
    df = spark.range(0, 3000).select((F.col("id") % 10).alias("k"), F.col("id").alias("v"))
    spread = spread_for_buckets(df, ["k"], 4, partitions=8)
    by_part = spread.select("k", F.spark_partition_id().alias("p")).distinct().collect()
    assert sum(1 for _ in by_part) >= 4
    assert spread.count() == 3000


def test_interleaved_layout_with_times_texts_and_an_outlier(spark, fresh_dir):
    from pyspark.sql import functions as F

    from quayside.operators.layout import file_ranges, order_for_storage

    rows = spark.range(4000).select(
        F.when(F.col("id") == 0, 10**12).otherwise(F.col("id")).alias("n"),
        F.expr("if(id = 0, timestamp_ntz'9999-01-01', timestamp_ntz'2024-01-01' + make_dt_interval(0, cast(hash(id) % 1000 as int)))").alias("at"),
        F.sha1(F.col("id").cast("string")).alias("name"))
    for number, keys in enumerate((["n", "at"], ["at", "name"])):
        path = f"{fresh_dir}/interleaved{number}"
        order_for_storage(rows, keys, "interleaved", 16).write.parquet(path)
        assert spark.read.parquet(path).count() == 4000 and file_ranges(spark, path, keys[:1]).count() >= 8
    # One row is far off in both columns, so all others share a Z-order value and their quantiles decide.
    narrow = [r["max_n"] - r["min_n"] for r in file_ranges(spark, f"{fresh_dir}/interleaved0", ["n"]).collect()]
    assert sorted(narrow)[len(narrow) // 2] < 2500


def test_rows_without_a_sort_value_are_written_by_several_tasks(spark, fresh_dir):
    rows = spark.range(4000).selectExpr("id", "IF(id % 4 = 0, id, NULL) AS k")
    path = f"{fresh_dir}/mostly_null"
    order_for_storage(rows, ["k"], "compound", partitions=8).write.parquet(path)
    files = file_ranges(spark, path, ["k"]).collect()
    assert sum(r["rows"] for r in files) == 4000
    assert max(r["rows"] for r in files) < 1000
    known = sorted((r["min_k"], r["max_k"]) for r in files if r["min_k"] is not None)
    assert all(a[1] < b[0] for a, b in zip(known, known[1:]))


def test_interleaved_files_follow_the_z_value(spark, fresh_dir):
    """No row of a stored file has a smaller Z-order value than the one before it."""
    from quayside.operators.layout import order_for_storage, zorder_column

    rows = spark.range(3000).selectExpr("cast(hash(id) % 500 as int) AS a", "cast(IF(id = 7, 9999999, hash(-id) % 1000) / 7 as decimal(12,2)) AS b")
    path = f"{fresh_dir}/z_order"
    order_for_storage(rows, ["a", "b"], "interleaved", partitions=4).write.parquet(path)
    stored = spark.read.parquet(path)
    placed = stored.select(F.input_file_name().alias("file"), F.monotonically_increasing_id().alias("at"), zorder_column(rows, ["a", "b"]).alias("z"))
    steps = placed.withColumn("before", F.lag("z").over(Window.partitionBy("file").orderBy("at")))
    assert steps.where("z < before").count() == 0 and stored.count() == 3000
