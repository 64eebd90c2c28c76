"""Cleaning a table of repeated keys that appends and late versions left behind."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import tables
from quayside.operators.load import replace_rows
from quayside.operators.runs import Run
from quayside.session import run_token
from quayside.sources.schema_files import quote_name

REMOVED = "_copies_removed"


def surplus_rows(rows: DataFrame, keys: list[str], newest: list[str]) -> DataFrame:
    """Each different row with how many of its copies go, in column ``REMOVED``, and how many there are, in ``_copies``.

    Of a key's rows those stay that are largest in the ``newest`` columns, compared in
    turn with NULL as smallest.  Of equal rows one stays, of other ties all.  Rows with
    a NULL key part name nothing, so all of them stay.  Equal rows are counted before
    anything is shuffled by key.
    """
    columns = [F.col(quote_name(c)) for c in rows.columns]
    names = [F.col(quote_name(k)) for k in keys]
    keyless: Column = reduce(lambda a, b: a | b, [k.isNull() for k in names])
    counted = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    order = F.struct(*[quote_name(c) for c in newest])
    best = rows.where(~keyless).groupBy(*names).agg(F.max(order).alias("_best"))
    joined = counted.join(best, keys, "left")
    stay = F.when(keyless, F.col("_copies")).when(order.eqNullSafe(F.col("_best")), 1).otherwise(0)
    return joined.select(*columns, "_copies", (F.col("_copies") - stay).alias(REMOVED))


def ensure_side_table(spark: SparkSession, name: str, side_table: str, like: DataFrame) -> None:
    """Make the table for rows taken out of ``name``, with the columns of ``like``, if it is absent."""
    if not tables.table_exists(spark, side_table):
        folder = f"{tables.table_location(spark, name).rsplit('/', 1)[0]}-removed/v-{run_token()}"
        tables.adopt_rows(spark, side_table, like.limit(0), folder, name.split(".")[0])


def repair_keys(spark: SparkSession, name: str, keys: list[str], newest: list[str], removed_table: str,
                run: str | None = None) -> int:
    """Leave only the newest rows of each key in a table; return how many rows went.

    The rows that go are kept in ``removed_table``, made if absent.  They are stored
    first and the repaired table is published in one step, so a failure loses nothing;
    repeated under the same ``run``, the repair stores and publishes each once.  A table
    without repeated keys is left untouched.
    """
    run = run or f"repair-{run_token().replace('_', '-')}"
    rows = spark.table(name)
    ensure_side_table(spark, name, removed_table, rows)
    repair, side = Run(spark, name, run), Run(spark, removed_table, run)
    if repair.done():
        return 0
    judged = surplus_rows(rows, keys, newest)
    count = judged.agg(F.coalesce(F.sum(REMOVED), F.lit(0))).first()[0]
    if not count:
        return 0
    times = lambda n: judged.withColumn("_n", F.explode(F.array_repeat(F.lit(0), n.cast("int")))).select(*[quote_name(c) for c in rows.columns])
    if not side.done():
        side.append(times(F.col(REMOVED)), None)
    replace_rows(spark, name, times(F.col("_copies") - F.col(REMOVED)), repair)
    repair.mark_done()
    return count
