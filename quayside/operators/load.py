"""Loading a batch into a table: append, truncate, rebuild or upsert.

``load`` runs the whole sequence for one batch:

1. create the namespace and table if absent (declared columns, keys, layout);
2. add declared columns the table lacks (no rewrite of old rows);
3. type the batch by the declared schema (cut widths if asked; a value that
   does not convert, an over-wide string or a NULL in a NOT NULL column fails
   the job before anything is published);
4. write the new rows, then publish them in one step:

   * append -- new files are committed into the table's folder by Spark's
     commit protocol; a failed job leaves no files behind.
   * truncate -- the batch, shaped to the table's columns, is written as a new
     version and the table is pointed at it; columns, keys and layout stay.
   * rebuild -- a new table with the declared columns and layout is written
     under a temporary name, then replaces the old one.
   * upsert -- the batch is staged once in the shared work folder, the
     survivors and entering rows (``quayside.operators.merge``) are written as
     a new version, the table is pointed at it, and the stage is removed,
     also on failure.

5. refresh column statistics unless the load says ``STATUPDATE OFF``.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.operators import tables
from quayside.operators.conform import batch_to_declared, fill_target
from quayside.operators.layout import order_for_storage, sort_within, spread_for_buckets
from quayside.operators.merge import (
    UpsertFrames,
    compose_batches,
    fits_broadcast,
    key_bound_metrics,
    plan_upsert,
)
from quayside.operators.runs import BASE_NOTE, Run, remove_version, write_note
from quayside.plans.spec import LoadSpec
from quayside.session import delete_own_path, freed_shuffles, run_token, work_dir
from quayside.sources.schema_files import quote_name


@dataclass
class LoadResult:
    table: str
    created: bool
    added_columns: list[str]
    mode: str
    repeated: bool = False
    rejected: int = 0
    version: str | None = None


@contextmanager
def stage_batch(spark: SparkSession, batch: DataFrame, namespace: str,
                bucketing: tuple[int, list[str], list[str]] | None = None,
                observation: Observation | None = None, metrics: list[Column] | None = None):
    """Materialise a batch once in the shared work folder; remove it afterwards.

    The batch's source is read exactly once.  The staged copy survives lost
    executors and cuts the lineage back to the source.  With ``bucketing``
    the stage is a temporary table bucketed like the target, so joins with
    the target need no exchange.  ``metrics`` are computed by the staging
    write itself and read from ``observation`` afterwards.
    """
    path = work_dir(spark, "stage")
    name = None
    if observation is not None and metrics:
        batch = batch.observe(observation, *metrics)
    try:
        if bucketing is None:
            with freed_shuffles(spark):
                batch.write.parquet(path)
            staged = spark.read.parquet(path)
        else:
            tables.ensure_namespace(spark, namespace, path.rsplit("/", 1)[0])
            name = f"{quote_name(namespace)}.{quote_name('_stage_' + run_token())}"
            n, cols, _ = bucketing
            with freed_shuffles(spark):
                batch.write.format("parquet").option("path", path).bucketBy(n, *cols).saveAsTable(name)
            staged = spark.table(name)
        yield staged
    finally:
        if name is not None:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
        delete_own_path(spark, path)


def write_table_version(spark: SparkSession, name: str, df: DataFrame, *, full_layout: bool,
                        info: tables.TableInfo | None = None, run: Run | None = None) -> str:
    """Write ``df`` as the table's next version with the table's layout; return its path.

    With ``full_layout`` rows are arranged by the layout (spread by bucket, or
    range-partitioned on the sort key); otherwise the rows keep their current
    partitioning and order, so an upsert sorts each file without another shuffle.
    """
    info = info or tables.describe(spark, name)
    namespace = name.split(".")[0].strip("`")
    if info.bucketing is not None and full_layout:
        n, cols, _ = info.bucketing
        df = spread_for_buckets(df, cols, n)
    elif full_layout:
        df = order_for_storage(df, info.sortkey, info.sort_type)
    path = run.version_path() if run else f"{info.location.rsplit('/', 1)[0]}/v-{run_token()}"
    tables.write_version(df, path, info.bucketing, spark, namespace)
    write_note(spark, f"{path}/{BASE_NOTE}", info.location)
    return path


def append_rows(spark: SparkSession, name: str, batch: DataFrame, run: Run | None = None) -> None:
    """Add the batch's rows to the table, matched by name."""
    info = tables.describe(spark, name)
    shaped = fill_target(batch, spark.table(name).schema, info.defaults)
    if info.bucketing is None and info.sortkey:
        shaped = order_for_storage(shaped, info.sortkey, info.sort_type)
    if run:
        run.append(shaped, info.bucketing)
    else:
        shaped.write.insertInto(name)


def replace_rows(spark: SparkSession, name: str, batch: DataFrame, run: Run | None = None) -> None:
    """Replace the table's rows with the batch; keep columns, keys and layout."""
    info = tables.describe(spark, name)
    shaped = fill_target(batch, spark.table(name).schema, info.defaults)
    path = write_table_version(spark, name, shaped, full_layout=True, info=info, run=run)
    tables.publish_location(spark, name, path)


def rebuild_table(spark: SparkSession, spec: LoadSpec, batch: DataFrame, run: Run | None = None) -> None:
    """Replace the table, its columns, keys and layout with the spec's and the batch's rows.

    The new table is completely written before it takes the old one's place.
    """
    name = spec.qualified
    tmp_table = "_rebuild_" + run_token()
    tmp = f"{quote_name(spec.namespace)}.{quote_name(tmp_table)}"
    root = tables.default_table_root(spark, spec)
    path = run.version_path() if run else f"{root}/v-{run_token()}"
    df = batch
    bucketing = (spec.buckets, [spec.distkey], spec.sortkey if spec.sort_type == "compound" else []) \
        if spec.distkey else None
    if bucketing:
        df = spread_for_buckets(df, [spec.distkey], spec.buckets)
    else:
        df = order_for_storage(df, spec.sortkey, spec.sort_type)
    tables.write_version(df, path, bucketing, spark, spec.namespace)
    if tables.table_exists(spark, name):
        write_note(spark, f"{path}/{BASE_NOTE}", tables.table_location(spark, name))
    tables.create_table(spark, spec, name=tmp, location=path)
    tables.publish_table(spark, tmp, name)


def upsert_rows(spark: SparkSession, name: str, batch: DataFrame, keys: list[str], version: str,
                *, broadcast_keys: bool | None = None, run: Run | None = None, onto: DataFrame | None = None) -> tuple[int, str]:
    """Merge the batch into the table by key and version, publishing in one step.

    Returns the number of rows left out as stale and the folder of the new version.

    The batch meets the table's present rows, or those of ``onto``, an earlier version.
    """
    info = tables.describe(spark, name)
    bucketing = info.bucketing
    namespace = name.split(".")[0].strip("`")
    stage_layout = None
    if bucketing is not None and [c.lower() for c in bucketing[1]] == [k.lower() for k in keys]:
        stage_layout = bucketing
    observation = Observation(f"stage_bounds_{run_token()}")
    with stage_batch(spark, batch, namespace, stage_layout, observation,
                     key_bound_metrics(batch.schema, keys, version)) as staged:
        if broadcast_keys is None:
            broadcast_keys = fits_broadcast(spark, observation.get, staged.schema, keys, version)
        target = spark.table(name) if onto is None else onto
        frames = upsert_frames(spark, target, staged, keys, version, broadcast_keys=broadcast_keys)
        entered = Observation(f"entering_{run_token()}")
        entering = fill_target(frames.entering, target.schema, info.defaults).observe(entered, F.count(F.lit(1)).alias("n"))
        result = UpsertFrames(frames.survivors, frames.superseded, entering, frames.rejected).result(target.columns)
        if bucketing is None:
            result = sort_within(result, info.sortkey, info.sort_type, spread_of=target)
        path = write_table_version(spark, name, result, full_layout=False, info=info, run=run)
        tables.publish_location(spark, name, path)
        return (observation.get.get("_n") or 0) - (entered.get.get("n") or 0), path


def upsert_frames(spark: SparkSession, target: DataFrame, batch: DataFrame, keys: list[str], version: str,
                  *, broadcast_keys: bool | None = None) -> UpsertFrames:
    """Plan one upsert, choosing the broadcast plan only when its size is proven."""
    if broadcast_keys is None:
        from quayside.operators.merge import key_table_fits

        broadcast_keys = key_table_fits(spark, batch, keys, version)
    return plan_upsert(target, batch, keys, version, broadcast_keys=broadcast_keys)


def analyze(spark: SparkSession, name: str) -> None:
    spark.sql(f"ANALYZE TABLE {name} COMPUTE STATISTICS FOR ALL COLUMNS")


def load(spark: SparkSession, spec: LoadSpec, batch: DataFrame, *, typed: bool = False,
         run: str | None = None) -> LoadResult:
    """Run one load of ``batch`` into ``spec``'s table and return what happened.

    A load named by ``run`` is published once, however often it is repeated after
    failures (``quayside.operators.runs``); a repeat reports ``repeated``.

    ``batch`` may be raw text columns (typed here by the declared schema) or
    already typed rows; with ``typed`` only widths, defaults and NOT NULL
    rules are applied.
    """
    name = spec.qualified
    created = tables.create_table(spark, spec)
    added = tables.evolve_schema(spark, name, spec.schema, spec.default_old_rows) if spec.load_type != "rebuild" else []
    rows = batch_to_declared(
        batch, spec.schema, truncate=spec.options.truncate_columns,
        timeformat_auto=spec.options.timeformat_auto or not typed, strict=True,
    )
    named = Run(spark, name, run) if run else None
    if named and named.done():
        return LoadResult(name, created, added, spec.load_type, repeated=True)
    rejected, version = 0, None
    if spec.load_type == "append":
        append_rows(spark, name, rows, named)
    elif spec.load_type == "truncate":
        replace_rows(spark, name, rows, named)
    elif spec.load_type == "rebuild":
        rebuild_table(spark, spec, rows, named)
    else:
        rejected, version = upsert_rows(spark, name, rows, spec.primary_key, spec.incremental_key, run=named)
    if named:
        named.mark_done()
    if spec.options.stat_update:
        analyze(spark, name)
    return LoadResult(name, created, added, spec.load_type, rejected=rejected, version=version)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """The table's current rows."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def count_rows(df: DataFrame) -> int:
    return df.select(F.lit(1)).count()


def upsert_sequence(spark: SparkSession, spec: LoadSpec, batches: DataFrame, order: str, run: str | None = None,
                    onto: DataFrame | None = None) -> None:
    """Apply many ordered batches to the table as one upsert run: one write, one publish.

    The result equals upserting each batch (told apart by ``order``) in
    order, but the table is rewritten once instead of once per batch.
    """
    name = spec.qualified
    tables.create_table(spark, spec)
    tables.evolve_schema(spark, name, spec.schema, spec.default_old_rows)
    rows = batch_to_declared(batches, spec.schema, truncate=spec.options.truncate_columns,
                             timeformat_auto=spec.options.timeformat_auto, keep=(order,))
    keys, version = spec.primary_key, spec.incremental_key
    named = Run(spark, name, run) if run else None
    if named and named.done():
        return
    with stage_batch(spark, rows, spec.namespace) as staged:
        upsert_rows(spark, name, compose_batches(staged, keys, version, order), keys, version, run=named, onto=onto)
    if named:
        named.mark_done()


def run_by_date(spark: SparkSession, spec: LoadSpec, rows: DataFrame, date_column: str,
                start: str, end: str, drop: tuple[str, ...] = (), *, typed: bool = True,
                publish_each_run: bool = True, run: str | None = None, keep_versions: bool = True) -> list[str]:
    """Rerun a daily load for every date from ``start`` to ``end`` in date order.

    Each date's batch is the rows whose ``date_column`` equals it; a date
    without rows changes nothing and is skipped.  By default each run
    publishes one table state, so a failed run leaves the previous date's
    state.  With ``publish_each_run=False`` an upsert backfill is computed in
    one pass (``upsert_sequence``) and published once.  With ``run`` each date's
    load is named ``<run>-<date>``.  Each upsert writes the table anew; without
    ``keep_versions`` only the version from before the first date and the last two
    stay, the older of these for readers that began before the newer was published.
    Returns the dates
    that were loaded.  (The list of dates is read to the driver; it has at
    most one entry per day of the range.)
    """
    in_range = rows.where(F.col(date_column).between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    if not publish_each_run and spec.load_type == "upsert":
        upsert_sequence(spark, spec, in_range.drop(*[c for c in drop if c != date_column]), date_column)
        return [str(r[0]) for r in in_range.select(date_column).distinct().orderBy(date_column).collect()]
    dates = [r[0] for r in in_range.select(date_column).distinct().orderBy(date_column).collect()]
    done, own = [], []
    for d in dates:
        batch = in_range.where(F.col(date_column) == F.lit(d)).drop(*drop)
        version = load(spark, spec, batch, typed=typed, run=f"{run}-{d}" if run else None).version
        if version and not keep_versions:
            own.append(version)
            if len(own) > 2:
                remove_version(spark, own.pop(0), newer=own[0])
        done.append(str(d))
    return done
