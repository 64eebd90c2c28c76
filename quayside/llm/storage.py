"""Intermediate tables and numbering that hold on a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from quayside.session import freed_shuffles, work_dir

NUMBER_BUCKETS = 4096


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage: a lost executor costs no recomputation, and later
    steps read only the columns they need.  The files lie beside Spark's own
    checkpoints and expire with them.
    """
    spark: SparkSession = df.sparkSession
    path = work_dir(spark, label)
    with freed_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, within: str, by: list[str], name: str) -> DataFrame:
    """Number the rows of each ``within`` value from 0 without gaps, in column ``name``.

    The order is that of the ``by`` columns within hashed buckets of the first
    one, which must be near unique, so no task gets a whole group; a small
    table of bucket sizes (at most the number of groups times 4096 rows) turns
    numbers within a bucket into numbers within the group.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(by[0]), F.lit(NUMBER_BUCKETS)).cast("int"))
    sizes = bucketed.groupBy(within, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select(F.col(within).alias("_within"), F.col("_bucket").alias("_at"),
                         F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))
    place = F.row_number().over(Window.partitionBy(within, "_bucket").orderBy(*by)) - 1
    ranked = bucketed.withColumn("_place", place)
    joined = ranked.join(bases, ranked[within].eqNullSafe(bases["_within"]) & (ranked["_bucket"] == bases["_at"]))
    return (joined.withColumn(name, (F.col("_base") + F.col("_place")).cast("long"))
            .drop("_bucket", "_at", "_within", "_base", "_place"))
