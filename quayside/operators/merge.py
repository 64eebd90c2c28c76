"""Version-aware upsert: which target rows stay and which batch rows enter.

For each key let ``ms`` be the largest non-NULL batch version and ``mt`` the
largest non-NULL target version.  Rows with a NULL key part or a NULL
version always stay (target) or enter (batch).  Any other target row stays
if ``ms`` is NULL or its version is greater than ``ms``; any other batch row
enters if ``mt`` is NULL or ``mt <= ms``.  Ties go to the batch, a stale
batch row enters beside a newer batch row of its key, and a rejected batch
row still removes older target rows.  This equals deleting target rows that
have a batch row at least as new, then deleting batch rows that have a
surviving target row at least as new.

Plan shape.  The batch is reduced to one ``(key, ms)`` row per key with a
partial (map-side) aggregation, so a key that holds a third of the batch
costs no more than any other.  When the staged batch is small enough that
its key table provably fits the broadcast limit, the key table is broadcast
and the target is streamed through a hash join with no shuffle at all.
Otherwise both sides are joined by a shuffle on the key; a target stored in
buckets by the key is joined without any exchange.  There the small tables of one
row per batch key are hashed and the full rows pass by them unsorted, so a task's
memory follows its number of batch keys, however many rows a key has or the target
holds.  Whether ``mt > ms`` is found by passing the target's key and version columns
by the batch's maxima: only keys for which it holds are kept, never a table of all
target keys.  Rows with NULL keys or versions never enter a join, so they cannot
pile up in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.sources.schema_files import quote_name

MS = "_batch_max_version"


@dataclass
class UpsertFrames:
    """The four outcomes of one upsert, each with its side's own columns."""

    survivors: DataFrame
    superseded: DataFrame
    entering: DataFrame
    rejected: DataFrame

    def result(self, columns: list[str] | None = None) -> DataFrame:
        """Bag union of survivors and entering rows, matched by column name."""
        out = self.survivors.unionByName(self.entering, allowMissingColumns=True)
        return out.select(*[quote_name(c) for c in columns]) if columns else out


def _col(name: str) -> Column:
    return F.col(quote_name(name))


def matchable(keys: list[str], version: str) -> Column:
    """True for rows whose key parts and version are all non-NULL."""
    conds = [_col(k).isNotNull() for k in keys] + [_col(version).isNotNull()]
    return reduce(lambda a, b: a & b, conds)


def batch_max_versions(batch: DataFrame, keys: list[str], version: str) -> DataFrame:
    """One row per batch key with its largest version (partial aggregation)."""
    return batch.where(matchable(keys, version)).groupBy(*[_col(k) for k in keys]).agg(
        F.max(_col(version)).alias(MS)
    )


def _fixed_width(dtype: T.DataType) -> int | None:
    widths = {
        T.ByteType: 1, T.ShortType: 2, T.IntegerType: 4, T.LongType: 8, T.FloatType: 4,
        T.DoubleType: 8, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
        T.BooleanType: 1, T.DecimalType: 16,
    }
    for cls, w in widths.items():
        if isinstance(dtype, cls):
            return w
    return None


def broadcast_limit_bytes(spark: SparkSession) -> int:
    """The session's broadcast size limit in bytes (-1 disables broadcasts)."""
    text = spark.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760").strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if text.endswith(suffix):
            return int(float(text[: -len(suffix)]) * units[suffix])
    return int(text)


def key_bound_metrics(schema: T.StructType, keys: list[str], version: str) -> list[Column]:
    """Aggregates that bound the size of a batch's (key, max version) table.

    They can ride along any pass over the batch (``DataFrame.observe``):
    the row count and, for variable-width keys, the longest key text.
    """
    fields = {f.name.lower(): f for f in schema.fields}
    metrics = [F.count(F.lit(1)).alias("_n")]
    for i, name in enumerate(keys + [version]):
        if _fixed_width(fields[name.lower()].dataType) is None:
            metrics.append(F.max(F.octet_length(_col(name).cast("string"))).alias(f"_w{i}"))
    return metrics


def fits_broadcast(spark: SparkSession, metrics: dict, schema: T.StructType, keys: list[str], version: str) -> bool:
    """Whether the key table, bounded by ``key_bound_metrics`` values, fits the broadcast limit."""
    limit = broadcast_limit_bytes(spark)
    if limit <= 0:
        return False
    fields = {f.name.lower(): f for f in schema.fields}
    fixed = sum(_fixed_width(fields[n.lower()].dataType) or 0 for n in keys + [version])
    variable = sum((v or 0) for k, v in metrics.items() if k.startswith("_w"))
    per_row = 8 * (len(keys) + 2) + fixed + variable + 32
    return (metrics.get("_n") or 0) * per_row <= limit


def key_table_fits(spark: SparkSession, batch: DataFrame, keys: list[str], version: str) -> bool:
    """Prove that the batch's (key, max version) table fits the broadcast limit.

    The bound is the batch row count times the widest possible key row (fixed
    widths, or the longest key string in the batch) plus row overhead.  It
    costs one aggregation over the batch; ``stage_batch`` computes the same
    values while staging, at no extra pass.
    """
    row = batch.agg(*key_bound_metrics(batch.schema, keys, version)).first()
    return fits_broadcast(spark, row.asDict(), batch.schema, keys, version)


def _hashed(per_key: DataFrame) -> DataFrame:
    """A table of one row per key, to be the hashed side of its next join by a shuffle."""
    return per_key.hint("shuffle_hash")


def plan_upsert(target: DataFrame, batch: DataFrame, keys: list[str], version: str,
                *, broadcast_keys: bool) -> UpsertFrames:
    """The survivors, superseded, entering and rejected rows of one upsert."""
    t_ok = matchable(keys, version)
    t_match, t_always = target.where(t_ok), target.where(~t_ok)
    b_match, b_always = batch.where(t_ok), batch.where(~t_ok)
    key_cols = [quote_name(k) for k in keys]

    small_side = F.broadcast if broadcast_keys else _hashed
    ms = batch_max_versions(b_match, keys, version)
    newer = _col(version) > F.col(MS)
    # Keys of which the target holds a version newer than all of the batch.
    ahead = t_match.select(*key_cols, quote_name(version)).join(small_side(ms), keys).where(newer).select(*key_cols).distinct()

    t_cols = [quote_name(c) for c in target.columns]
    b_cols = [quote_name(c) for c in batch.columns]
    t_join = t_match.join(small_side(ms), keys, "left")
    stays = F.col(MS).isNull() | newer
    survivors = t_join.where(stays).select(*t_cols).unionByName(t_always)
    superseded = t_join.where(~stays).select(*t_cols)

    entering = b_match.join(small_side(ahead), keys, "left_anti").select(*b_cols).unionByName(b_always)
    rejected = b_match.join(small_side(ahead), keys, "left_semi").select(*b_cols)
    return UpsertFrames(survivors, superseded, entering, rejected)


def compose_batches(batches: DataFrame, keys: list[str], version: str, order: str) -> DataFrame:
    """One batch whose upsert equals upserting each of ``batches`` in ``order`` sequence.

    ``batches`` holds the rows of all batches, told apart by the ``order``
    column, which the result lacks.  Let ``M_i`` be a key's largest version in
    batch ``i``.  The rows that outlast the sequence come from the last batch
    whose ``M_i`` is the largest of all, and only those newer than every
    ``M_j`` of a later batch (a later, rejected batch still removes older
    rows).  Rows with a NULL key part or version always remain.

    The maxima are a partial aggregation to one row per key and batch, so a key
    that fills many batches costs one small row for each.  There a batch is known by
    its place in the sequence: the order value itself, for example a file's path, can be
    many times wider than key and version.
    """
    value, source, largest, later, overall = "_order", "_batch", "_largest", "_later_largest", "_overall"
    # Inside a struct a NULL order is a value like any other, the smallest.
    tagged = batches.withColumn(value, F.struct(_col(order).alias("o"))).drop(order)
    ok = matchable(keys, version)
    # One row per batch, however many rows the batches have.
    places = tagged.where(ok).select(value).distinct().withColumn(source, F.row_number().over(Window.orderBy(value)))
    placed = tagged.where(ok).join(F.broadcast(places), value).drop(value)
    names = [quote_name(k) for k in keys]
    per_key = Window.partitionBy(*names)
    after = per_key.orderBy(F.col(source).desc()).rowsBetween(Window.unboundedPreceding, -1)
    last_best = (placed.groupBy(*names, source).agg(F.max(_col(version)).alias(largest))
                 .select(*names, source, largest, F.max(largest).over(after).alias(later),
                         F.max(largest).over(per_key).alias(overall))
                 .where((F.col(largest) == F.col(overall))
                        & (F.col(later).isNull() | (F.col(largest) > F.col(later))))
                 .select(*names, source, later))
    kept = placed.join(_hashed(last_best), [*keys, source]).where(
        F.col(later).isNull() | (_col(version) > F.col(later)))
    columns = [quote_name(c) for c in batches.columns if c != order]
    return kept.select(*columns).unionByName(tagged.where(~ok).select(*columns))
