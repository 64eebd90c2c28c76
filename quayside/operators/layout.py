"""Storage layout: distribution (buckets), compound sort and interleaved sort.

Layout changes where rows are stored, never their values.

* Distribution key: rows are written in ``n`` hash buckets of the key, so
  every row of one key lies in one bucket and a join with a table bucketed
  alike needs no exchange.  The write rebalances rows on the bucket id: each
  task covers few buckets (few files), and adaptive execution splits a
  bucket that holds a third of the table across many tasks.
* Compound sort key: range-partition on the key, then sort each partition,
  so every file is sorted and file ranges do not overlap.  Within buckets
  the writer sorts each bucket file.
* Interleaved sort key: the same on the Z-order value of the key columns
  (``quayside.functions.zorder``); rows of one value are ordered by their quantiles.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.zorder import BITS, as_number, bin_value, interleave, quantile_bin
from quayside.sources.schema_files import quote_name

Z = ["_zorder_value", "_zorder_of_quantiles"]
#: Shares of the rows that are told apart within one Z-order value, for each column.
QUANTILES = 32


def bucket_id(keys: list[str], buckets: int) -> Column:
    """The bucket a row is written to (Spark's Murmur3 bucketing hash)."""
    return F.pmod(F.hash(*[F.col(quote_name(k)) for k in keys]), F.lit(buckets))


def spread_for_buckets(df: DataFrame, keys: list[str], buckets: int, partitions: int | None = None) -> DataFrame:
    """Group rows by bucket across tasks, letting adaptive execution split hot buckets.

    A ``REBALANCE`` on the bucket id sends each bucket's rows together, so a
    task writes few bucket files; adaptive execution splits a partition that
    holds a hot bucket and merges small ones.  A bucket may be written by
    several tasks (one file each), so a bucket holding a third of the table
    never lands in one task.  Unlike a range partitioning, no sampling pass
    reads the input twice.
    """
    bid = "_bucket_id"
    tagged = df.withColumn(bid, bucket_id(keys, buckets))
    hinted = tagged.hint("rebalance", partitions, bid) if partitions else tagged.hint("rebalance", bid)
    return hinted.drop(bid)


def column_bounds(df: DataFrame, columns: list[str]) -> dict[str, tuple]:
    """Smallest and largest non-NULL value of each column (one aggregation)."""
    aggs = []
    for c in columns:
        aggs += [F.min(quote_name(c)).alias(f"lo_{len(aggs)}"), F.max(quote_name(c)).alias(f"hi_{len(aggs) + 1}")]
    row = df.agg(*aggs).first()
    return {c: (row[2 * i], row[2 * i + 1]) for i, c in enumerate(columns)}


def zorder_column(df: DataFrame, columns: list[str], bounds: dict[str, tuple] | None = None) -> Column:
    """Z-order value of the given columns over min/max bins."""
    bounds = bounds or column_bounds(df, columns)
    bins = [bin_value(quote_name(c), *bounds[c]) for c in columns]
    return interleave(bins)


def clustering_columns(df: DataFrame, columns: list[str]) -> list[Column]:
    """What rows are ordered by under an interleaved key, for columns of any ordered type.

    First the Z-order value over equal-width bins, as ``zorder_column`` gives it; then
    that over quantile bins, which divides the rows where an outlier leaves most of
    them in one equal-width bin.  One aggregation finds all bounds.
    """
    kinds = {f.name.lower(): f.dataType for f in df.schema.fields}
    plain = [quote_name(c) if isinstance(kinds[c.lower()], T.NumericType) else None for c in columns]
    numbers = [as_number(F.col(quote_name(c)), kinds[c.lower()]) for c in columns]
    shares = [i / QUANTILES for i in range(1, QUANTILES)]
    aggregates = []
    for i, (name, number) in enumerate(zip(plain, numbers)):
        value = F.col(name) if name else number
        aggregates += [F.min(value).alias(f"lo{i}"), F.max(value).alias(f"hi{i}"), F.percentile_approx(number, shares, 4096).alias(f"q{i}")]
    found = df.agg(*aggregates).first()

    def equal_width(i: int) -> Column:
        low, high = found[f"lo{i}"], found[f"hi{i}"]
        if plain[i]:
            return bin_value(plain[i], low, high)
        if low is None or low == high:
            return F.lit(0)
        share = F.floor((numbers[i] - low) * (1 << BITS) / (high - low)).cast("int")
        return F.coalesce(F.least(share, F.lit((1 << BITS) - 1)), F.lit(0))

    several = range(len(columns))
    return [interleave([equal_width(i) for i in several]),
            interleave([quantile_bin(numbers[i], sorted(set(found[f"q{i}"] or []))) for i in several])]


def order_for_storage(df: DataFrame, sortkey: list[str], sort_type: str,
                      partitions: int | None = None) -> DataFrame:
    """Rows arranged so that each written file is sorted and file ranges are disjoint."""
    if not sortkey:
        return df
    if sort_type == "interleaved" and len(sortkey) > 1:
        z = df.withColumns(dict(zip(Z, clustering_columns(df, sortkey))))
        # The hash of the row lets many rows of one value be dealt to several tasks.
        by = [*Z, F.xxhash64(*[F.col(quote_name(c)) for c in df.columns])]
        ranged = z.repartitionByRange(partitions, *by) if partitions else z.repartitionByRange(*by)
        return ranged.sortWithinPartitions(*Z).drop(*Z)
    cols = [F.col(quote_name(k)) for k in sortkey]
    # Rows without a key value have no range to keep apart, so their hash deals them to several tasks.
    keyless = reduce(or_, [c.isNull() for c in cols])
    by = [*cols, F.when(keyless, F.xxhash64(*[F.col(quote_name(c)) for c in df.columns]))]
    ranged = df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by)
    return ranged.sortWithinPartitions(*cols)


def sort_within(df: DataFrame, sortkey: list[str], sort_type: str, spread_of: DataFrame | None = None) -> DataFrame:
    """Sort each partition only, without a shuffle, so that each written file is sorted.

    An interleaved key takes its quantiles from ``spread_of`` where given: stored
    rows of the same table, cheaper to read than ``df`` is to compute.
    """
    if not sortkey:
        return df
    if sort_type == "interleaved" and len(sortkey) > 1:
        z = clustering_columns(df if spread_of is None else spread_of, sortkey)
        return df.withColumns(dict(zip(Z, z))).sortWithinPartitions(*Z).drop(*Z)
    return df.sortWithinPartitions(*[F.col(quote_name(k)) for k in sortkey])


def file_ranges(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Per stored file: row count and min/max of the given columns (layout checks)."""
    df = spark.read.parquet(path).withColumn("_file", F.input_file_name())
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in columns:
        aggs += [F.min(quote_name(c)).alias(f"min_{c}"), F.max(quote_name(c)).alias(f"max_{c}")]
    return df.groupBy("_file").agg(*aggs)
