"""Making foreign keys hold: rows without a parent are set aside, and those they orphan in turn.

An audit reports broken keys; this job removes them.  A key of the table to itself
(an account's parent account) can break further rows with every row that goes, so
the rows go in rounds until none is left without its parent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.load import replace_rows
from quayside.operators.repair import ensure_side_table
from quayside.operators.runs import Run
from quayside.session import delete_own_path, run_token, work_dir
from quayside.sources.schema_files import quote_name


def _missing(rows: DataFrame, column: str, parents: DataFrame, parent_column: str) -> DataFrame:
    """The distinct values of a column that no parent row holds."""
    value = lambda df, name, alias: df.select(F.col(quote_name(name)).alias(alias)).where(F.col(alias).isNotNull()).distinct()
    return value(rows, column, "_lost").join(value(parents, parent_column, "_held"), F.col("_lost") == F.col("_held"), "left_anti")


def judge_rows(spark: SparkSession, rows: DataFrame, key: str, parent: str, foreign: list[tuple[str, DataFrame, str]],
               folder: str, round_column: str = "round") -> DataFrame:
    """``rows`` with the round in which each loses its place, NULL for those that stay.

    Round 1 takes rows whose value in a ``foreign`` key (column, parent rows, parent
    column) or in ``parent`` is held by no row; later rounds take rows whose parent has
    no row left.  A key value goes with the last of its rows.  NULL breaks no key, and
    rows that are each other's parents stay.

    The rounds work on distinct pairs of key and parent, stored once in ``folder``, and
    look only at the children of what went last.  There is a Spark job for each level of
    a chain of orphans.
    """
    judged, broken = rows, F.lit(False)
    for i, (column, parents, parent_column) in enumerate(foreign):
        lost = _missing(rows, column, parents, parent_column).withColumnRenamed("_lost", f"_lost{i}")
        judged = judged.join(lost, F.col(quote_name(column)) == F.col(f"_lost{i}"), "left")
        broken = broken | F.col(f"_lost{i}").isNotNull()
    judged = judged.select(*[quote_name(c) for c in rows.columns], broken.alias("_broken"))
    judged.select(F.col(quote_name(key)).alias("_key"), F.col(quote_name(parent)).alias("_parent"), "_broken") \
        .distinct().write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    gone = [f"{folder}/gone-0"]
    _missing(links, "_parent", links, "_key").select(F.col("_lost").alias("_gone"), F.lit(0).alias("_round")).write.parquet(gone[0])
    while True:
        so_far, last = spark.read.parquet(*gone), spark.read.parquet(gone[-1])
        touched = links.join(last, F.col("_parent") == F.col("_gone"), "left_semi")
        if len(gone) == 1:
            touched = touched.unionByName(links.where("_broken"))
        touched = touched.select("_key").distinct().join(so_far, F.col("_key") == F.col("_gone"), "left_anti")
        fallen = (links.join(touched, "_key", "left_semi").join(so_far, F.col("_parent") == F.col("_gone"), "left")
                  .groupBy("_key").agg(F.min(F.col("_broken") | F.col("_gone").isNotNull()).alias("_all")).where("_all"))
        path = f"{folder}/gone-{len(gone)}"
        fallen.select(F.col("_key").alias("_gone"), F.lit(len(gone)).alias("_round")).write.parquet(path)
        if spark.read.parquet(path).isEmpty():
            break
        gone.append(path)
    at = F.when(F.col("_broken"), 1).otherwise(F.col("_round") + 1)
    return judged.join(spark.read.parquet(*gone), F.col(quote_name(parent)) == F.col("_gone"), "left") \
        .select(*[quote_name(c) for c in rows.columns], at.alias(round_column))


def enforce_foreign_keys(spark: SparkSession, name: str, key: str, parent: str, foreign: list[tuple[str, DataFrame, str]],
                         side_table: str, run: str | None = None, round_column: str = "round") -> None:
    """Leave only rows in a table whose foreign keys hold (``judge_rows``).

    The others are kept in ``side_table``, made if absent, with their round.  They are
    stored first and the table is published in one step, so a failure loses nothing;
    repeated under the same ``run``, the job stores and publishes each once.
    """
    run = run or f"keys-{run_token().replace('_', '-')}"
    rows = spark.table(name)
    ensure_side_table(spark, name, side_table, rows.withColumn(round_column, F.lit(None).cast("int")))
    table, side = Run(spark, name, run), Run(spark, side_table, run)
    if table.done():
        return
    folder = work_dir(spark, "keys")
    try:
        judged = judge_rows(spark, rows, key, parent, foreign, folder, round_column)
        leaves = F.col(quote_name(round_column)).isNotNull()
        if not side.done():
            side.append(judged.where(leaves), None)
        replace_rows(spark, name, judged.where(~leaves).drop(round_column), table)
        table.mark_done()
    finally:
        delete_own_path(spark, folder)
