"""Run every configured load of a landing zone, and log each run.

For each configured load (a ``load_specs`` row): check it; read what lies under
its bucket and key prefix, once for all run dates of a ``{{ ds }}`` placeholder;
find the worst fault of every run's batch in the same pass; and load the batches
without fault, oldest first, with the load's schema, mode, keys and layout.  Loads
that read the same objects under the same schema and options share one reading.  A
faulty run leaves its table as it was, and the others still run.  Tables are
loaded side by side, the runs of one table in order.

Runs are named loads (``quayside.operators.runs``): when a whole job is repeated
under its old name, runs that were published stay as they are.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass, replace
from functools import reduce
from threading import Lock

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quayside.jobs.zone import Zone
from quayside.operators import tables
from quayside.operators.conform import typed_value
from quayside.operators.ingest import RUN_DATE
from quayside.operators.load import load, stage_batch
from quayside.operators.runs import Run
from quayside.plans.catalog import spec_from_row, validate_specs
from quayside.plans.spec import LoadSpec
from quayside.session import freed_shuffles, run_token
from quayside.sources import landing
from quayside.sources.schema_files import quote_name

#: The faults of a batch, worst first: no JSON object or a wrong field count, a value that does not convert, an over-wide string.
FAULTS = ("bad_line", "bad_value", "too_wide")
OUTCOMES = "spec_id bigint, run_date date, outcome string, reason string, rows_read bigint"
LOG = ("spec_id bigint, run_date date, attempt int, mode string, rows_read bigint, rows_rejected bigint, "
       "rows_written bigint, table_rows bigint, table_version bigint, table_name string")
#: So many tables are loaded at the same time.
SIDE_BY_SIDE = 8


@dataclass
class Batch:
    """One run's batch: its date, its rows and the worst fault among them."""

    run_date: dt.date | None
    rows: int
    fault: str | None


def too_wide(spec: LoadSpec) -> Column:
    """Whether a typed row holds a string over its declared width, where the load does not cut it."""
    wide = [F.octet_length(quote_name(c.name)) > c.byte_limit for c in spec.schema.columns if c.byte_limit]
    found = reduce(lambda a, b: a | b, [F.coalesce(w, F.lit(False)) for w in wide], F.lit(False))
    return F.lit(False) if spec.options.truncate_columns else found


def judged_rows(z: Zone, spec: LoadSpec, bucket: str, key: str) -> DataFrame:
    """Every row under a configured key with its run_date and fault (0 worst, NULL for none), typed by the schema."""
    head, *tail = RUN_DATE.split(key)
    names = [quote_name(n) for n in spec.schema.names]
    if spec.options.fmt == "parquet":
        objects = landing.objects_with_prefix(z.files, head, bucket).select("file_key").distinct()
        raw = z.staged.where(F.startswith("file_key", F.lit(head))).join(objects, "file_key", "left_semi")
        known = {c.lower(): c for c in raw.columns}
        value = lambda c: F.col(known[c.name.lower()]) if c.name.lower() in known else F.lit(None)
        typed = [typed_value(value(c), c).alias(c.name) for c in spec.schema.columns]
        lost = [value(c).isNotNull() & typed_value(value(c), c).isNull() for c in spec.schema.columns]
        rows = raw.select("file_key", F.when(reduce(lambda a, b: a | b, lost), 1).alias("fault"), *typed)
    else:
        lines = z.text_lines(bucket, head)
        if spec.options.fmt == "json":
            parsed = landing.parse_json_lines(lines, spec.schema, truncate=spec.options.truncate_columns)
        else:
            parsed = landing.judged_delimited(landing.parse_delimited_lines(
                lines, spec.schema, sep=spec.options.reader_options.get("sep", ","),
                header_lines=0, truncate=spec.options.truncate_columns), spec.schema)
            header = F.col("line_no") <= spec.options.header_lines
            parsed = parsed.withColumn("outcome", F.when(header, "blank").otherwise(F.col("outcome")))
        fault = F.when(F.col("outcome") == "blank", -1).when(F.col("reason") == "bad_value", 1).when(F.col("outcome") == "bad", 0)
        rows = parsed.select("file_key", fault.alias("fault"), *names)
    date = F.substring("file_key", len(head) + 1, 10).try_cast("date") if tail else F.lit(None).cast("date")
    judged = rows.select(date.alias("_run_date"), F.when(F.col("fault").isNotNull(), F.col("fault")).when(too_wide(spec), 2).alias("_fault"),
                         "file_key", *names)
    if tail:
        judged = judged.where(F.startswith("file_key", F.concat(F.lit(head), F.col("_run_date").cast("string"), F.lit(tail[0]))))
    return judged.drop("file_key")


def batches(judged: DataFrame, first: dt.date, last: dt.date) -> list[Batch]:
    """The runs that have anything to read, in date order: at most one for each day."""
    found = judged.groupBy("_run_date").agg(F.count_if(F.coalesce(F.col("_fault"), F.lit(0)) >= 0).alias("rows"),
                                            F.min(F.when(F.col("_fault") >= 0, F.col("_fault"))).alias("fault"))
    inside = F.col("_run_date").isNull() | F.col("_run_date").between(F.lit(first), F.lit(last))
    return [Batch(r["_run_date"], r["rows"], None if r["fault"] is None else FAULTS[r["fault"]])
            for r in found.where(inside).orderBy("_run_date").collect()]


class Readings:
    """The judged rows of every source, staged once for all loads that read it alike and removed after the last."""

    def __init__(self, z: Zone, loads: list[Row]):
        self.z = z
        self.left = Counter(map(self.source, loads))
        self.locks = {source: Lock() for source in self.left}
        self.staged: dict[tuple, tuple[ExitStack, DataFrame]] = {}

    @staticmethod
    def source(row: Row) -> tuple:
        """All that decides what a configured load reads and how."""
        return (row["s3_bucket"], row["s3_key"], row["schema_location"], row["origin_schema"], tuple(row["copy_params"] or []))

    @contextmanager
    def of(self, row: Row, spec: LoadSpec) -> Iterator[DataFrame]:
        source = self.source(row)
        with self.locks[source]:
            if source not in self.staged:
                stage = ExitStack()
                rows = judged_rows(self.z, spec, row["s3_bucket"], row["s3_key"])
                self.staged[source] = stage, stage.enter_context(stage_batch(self.z.spark, rows, spec.namespace))
        try:
            yield self.staged[source][1]
        finally:
            with self.locks[source]:
                self.left[source] -= 1
                if not self.left[source]:
                    self.staged.pop(source)[0].close()

    def close(self) -> None:
        """Remove what loads that never ran have left."""
        while self.staged:
            self.staged.popitem()[1][0].close()


class LoadLog:
    """A table with one row for every run of a load, failed ones too; each run is written once."""

    def __init__(self, spark: SparkSession, name: str, warehouse_dir: str):
        self.spark, self.name = spark, name
        if not tables.table_exists(spark, name):
            namespace, table = name.split(".")
            tables.adopt_rows(spark, name, spark.createDataFrame([], LOG), f"{warehouse_dir}/{namespace}.db/{table}/v-1", namespace,
                              warehouse_dir=warehouse_dir)
        published = spark.table(name).where("rows_read IS NOT NULL").groupBy("table_name").agg(F.max("table_version").alias("n"))
        self.versions = defaultdict(int, {r["table_name"]: r["n"] for r in published.collect()})

    def add(self, run: str, spec_id: int, spec: LoadSpec, batch: Batch, attempt: int, rejected: int | None) -> None:
        """Log a run: ``rejected`` is None if it failed."""
        entry = Run(self.spark, self.name, run)
        if entry.done():
            return
        name, loaded = spec.qualified, rejected is not None
        self.versions[name] += loaded
        exists = tables.table_exists(self.spark, name)
        row = (spec_id, batch.run_date, attempt, spec.load_type, batch.rows if loaded else None, rejected,
               batch.rows - rejected if loaded else 0, self.spark.table(name).count() if exists else 0, self.versions[name], name)
        entry.append(self.spark.createDataFrame([row], LOG).coalesce(1), None)


def run_load_specs(spark: SparkSession, zone_dir: str, warehouse_dir: str, *, log_table: str | None = None,
                   repeat_first: bool = False, job: str | None = None,
                   first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 3, 31)) -> DataFrame:
    """Run every configured load for every run date from ``first`` to ``last`` that has data.

    Returns spec_id, run_date, outcome (``invalid``, ``no_data``, ``failed`` or ``loaded``),
    reason (the failed check, or the worst fault of the batch) and rows_read.  Runs are
    logged in ``log_table`` where one is named; with ``repeat_first`` each load with a
    run date then repeats its earliest run.  ``job`` names the job, for a repeat of all of it.
    """
    z = Zone(spark, zone_dir)
    job = job or run_token().replace("_", "-")
    checks = {r["spec_id"]: r["error"] for r in validate_specs(z.specs, z.schemas).collect()}
    log = LoadLog(spark, log_table, warehouse_dir) if log_table else None
    by_table: dict[tuple[str, str], list[Row]] = defaultdict(list)
    for row in z.specs.orderBy("spec_id").collect():
        by_table[row["namespace"].lower(), row["table_name"].lower()].append(row)
    readings = Readings(z, [row for rows in by_table.values() for row in rows if checks[row["spec_id"]] is None])

    def run_one(row: Row) -> list[tuple]:
        sid = row["spec_id"]
        if checks[sid] is not None:
            return [(sid, None, "invalid", checks[sid], None)]
        spec = spec_from_row(spark, row, z.schemas, warehouse_dir)
        out = []
        with readings.of(row, spec) as judged:
            found = batches(judged, first, last)
            again = found[:1] if repeat_first and RUN_DATE.search(row["s3_key"]) else []
            for attempt, batch in [(1, b) for b in found] + [(2, b) for b in again]:
                run = f"{job}-{sid}-{batch.run_date or 'all'}-{attempt}"
                rejected = None
                if batch.fault is None:
                    rows = judged.where(F.col("_run_date").eqNullSafe(F.lit(batch.run_date)) & F.col("_fault").isNull()).drop("_run_date", "_fault")
                    try:
                        rejected = load(spark, spec, rows, typed=True, run=run).rejected
                    except Exception as exc:
                        batch = replace(batch, fault=str(exc)[:200])
                if log:
                    log.add(run, sid, spec, batch, attempt, rejected)
                if attempt == 1:
                    out.append((sid, batch.run_date, "failed", batch.fault, None) if batch.fault else
                               (sid, batch.run_date, "loaded", None, batch.rows))
        return out or [(sid, None, "no_data", None, None)]

    # Made before the loads, which would otherwise race to make them.
    for namespace in {n for n, _ in by_table}:
        tables.ensure_namespace(spark, namespace, warehouse_dir)
    # Held around all loads: it is an option of the session that they share.
    with freed_shuffles(spark), closing(readings), ThreadPoolExecutor(SIDE_BY_SIDE) as pool:
        results = pool.map(lambda rows: [r for row in rows for r in run_one(row)], by_table.values())
        return spark.createDataFrame([r for part in results for r in part], OUTCOMES)
