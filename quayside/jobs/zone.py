"""Jobs over a landing zone of account exports and its warehouse table.

A zone folder holds the zone's tables as ``<name>.parquet``: the object
listing (``landed_files``), the lines of text objects (``landed_lines``), the
typed rows of Parquet objects (``staged_rows``), schema files
(``declared_schemas``), configured loads (``load_specs``), the current
warehouse table (``warehouse_rows``) and the ``sites`` parent table.

Every job here reads those tables and returns a DataFrame; none writes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.text import cut_to_bytes
from quayside.functions.timeparse import parse_time_instant, parse_time_local
from quayside.operators import audit
from quayside.operators.conform import batch_to_declared, fill_target as shape_to_target
from quayside.operators.layout import column_bounds, zorder_column
from quayside.operators.load import upsert_frames
from quayside.session import path_exists
from quayside.sources import landing
from quayside.sources.schema_files import (
    map_declared_types as map_types,
    parsed_schema_entries,
    read_schema_files as read_schemas,
    resolve_schema,
)

ACCOUNTS_BUCKET = "lake-landing-01"
JSON_PREFIX = "exports/accounts/"
CSV_PREFIX = "exports/accounts_csv/"
PARQUET_PREFIX = "exports/accounts_parquet/"
JSON_SUFFIXES = (".json", ".json.gz")
ACCOUNTS_SCHEMA = "schemas/accounts.json"
BATCH_ONLY = ("ds", "file_key")
KEY, VERSION = "id", "updated_at"


class Zone:
    """The tables of one landing-zone folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def files(self) -> DataFrame:
        return self.table("landed_files")

    @property
    def lines(self) -> DataFrame:
        return self.table("landed_lines")

    @property
    def staged(self) -> DataFrame:
        return self.table("staged_rows")

    @property
    def warehouse(self) -> DataFrame:
        return self.table("warehouse_rows")

    @property
    def schemas(self) -> DataFrame:
        return self.table("declared_schemas")

    @property
    def specs(self) -> DataFrame:
        return self.table("load_specs")

    def batch(self) -> DataFrame:
        """The incoming typed batch: every staged row without its object columns."""
        return self.staged.drop(*BATCH_ONLY)

    def schema(self, key: str = ACCOUNTS_SCHEMA):
        return resolve_schema(self.schemas, key)

    def json_lines(self, bucket: str = ACCOUNTS_BUCKET, prefix: str = JSON_PREFIX) -> DataFrame:
        objects = landing.objects_with_prefix(self.files, prefix, bucket, JSON_SUFFIXES)
        return landing.lines_of(objects, self.lines, prefix)

    def text_lines(self, bucket: str, prefix: str) -> DataFrame:
        """All lines of one bucket's text objects under a key prefix, from every table that holds lines."""
        lines = landing.lines_of(landing.objects_with_prefix(self.files, prefix, bucket), self.lines, prefix)
        if path_exists(self.spark, f"{self.folder}/ops_lines.parquet"):
            lines = lines.unionByName(landing.objects_with_prefix(self.table("ops_lines"), prefix, bucket), allowMissingColumns=True)
        return lines.select("file_key", "line_no", "line")

    def json_objects(self, bucket: str = ACCOUNTS_BUCKET, prefix: str = JSON_PREFIX) -> DataFrame:
        return landing.objects_with_prefix(self.files, prefix, bucket, JSON_SUFFIXES)

    def parsed_json(self, truncate: bool = False) -> DataFrame:
        return landing.parse_json_lines(self.json_lines(), self.schema(), truncate=truncate)

    def csv_rows(self, prefix: str = CSV_PREFIX, truncate: bool = False, bucket: str | None = None) -> DataFrame:
        objects = landing.objects_with_prefix(self.files, prefix, bucket)
        lines = landing.lines_of(objects, self.lines, prefix)
        return landing.parse_delimited_lines(lines, self.schema(), sep="|", header_lines=1, truncate=truncate)


# ---------------------------------------------------------------- scans


def scan_prefix(spark: SparkSession, zone_dir: str, bucket: str = ACCOUNTS_BUCKET,
                prefix: str = "exports/accounts") -> DataFrame:
    """Every line of every text object whose key starts with ``prefix`` in ``bucket``."""
    z = Zone(spark, zone_dir)
    objects = landing.objects_with_prefix(z.files, prefix, bucket)
    return landing.lines_of(objects, z.lines, prefix).select("file_key", "line_no", "line")


def scan_json_auto(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Good JSON-lines rows of the account exports, typed by the declared schema."""
    z = Zone(spark, zone_dir)
    parsed = z.parsed_json()
    return parsed.where(F.col("outcome") == "good").select("file_key", "line_no", *z.schema().names)


def quarantine_bad_lines(spark: SparkSession, zone_dir: str) -> DataFrame:
    """JSON-lines rows a load would reject, with the reason and first bad column."""
    parsed = Zone(spark, zone_dir).parsed_json()
    return parsed.where(F.col("outcome") == "bad").select("file_key", "line_no", "line", "reason", "column")


def load_reconciliation(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Per JSON export object: all lines, skipped blank lines, good and bad lines."""
    z = Zone(spark, zone_dir)
    counts = z.parsed_json().groupBy("file_key").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("outcome") == "blank").alias("n_blank"),
        F.count_if(F.col("outcome") == "good").alias("n_good"),
        F.count_if(F.col("outcome") == "bad").alias("n_bad"),
    )
    objects = z.json_objects().select("file_key").distinct()
    out = objects.join(counts, "file_key", "left")
    return out.select("file_key", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                    for c in ("n_lines", "n_blank", "n_good", "n_bad")])


def parse_time_auto(spark: SparkSession, zone_dir: str) -> DataFrame:
    """``updated_at`` text of JSON-lines exports as zone-less time and as an instant."""
    z = Zone(spark, zone_dir)
    lines = z.json_lines()
    parsed = F.from_json(F.col("line"), "updated_at string, _corrupt_record string", landing.STRICT_JSON)
    variant = F.try_parse_json(F.col("line"))
    is_string = F.schema_of_variant(F.variant_get(variant, "$.updated_at", "variant")) == "STRING"
    rows = lines.select("file_key", "line_no", "line", parsed.alias("_j"), is_string.alias("_is_string"))
    rows = rows.where(landing.is_single_object(F.col("line"), F.col("_j")) & F.col("_is_string"))
    raw = F.col("_j.updated_at")
    return rows.select("file_key", "line_no", raw.alias("raw"),
                       parse_time_local(raw).alias("ts"), parse_time_instant(raw).alias("ts_utc"))


def scan_with_options(spark: SparkSession, zone_dir: str, on_malformed: str = "empty") -> DataFrame:
    """Pipe-delimited exports with a header, fields mapped by position.

    A row with the wrong number of fields or a value that does not convert
    fails the read.  With ``on_malformed="fail"`` evaluating the result
    raises; with ``"empty"`` the read is checked first (it stops at the first
    malformed row) and a failed read yields no rows.
    """
    z = Zone(spark, zone_dir)
    rows = z.csv_rows()
    names = ["file_key", "line_no", *z.schema().names]
    if on_malformed == "empty" and rows.where(F.col("malformed").isNotNull()).limit(1).count() > 0:
        return rows.select(*names).limit(0)
    return landing.fail_on_malformed(rows).select(*names)


def scan_declared_schema(spark: SparkSession, zone_dir: str, schema_key: str = "schemas/accounts_tz.json") -> DataFrame:
    """Parquet export rows read into the names and types of a declared schema."""
    z = Zone(spark, zone_dir)
    return batch_to_declared(z.staged, z.schema(schema_key), truncate=False, strict=True)


def scan_run_partition(spark: SparkSession, zone_dir: str, run_date: str = "2024-02-15") -> DataFrame:
    """Parquet export rows of the objects that belong to one run date."""
    prefix = f"{PARQUET_PREFIX}ds={run_date}/"
    return Zone(spark, zone_dir).staged.where(F.startswith(F.col("file_key"), F.lit(prefix)))


def detect_new_files(spark: SparkSession, zone_dir: str, checkpoint: str = "2024-03-01 00:00:00") -> DataFrame:
    """Parquet export objects that arrived after the last processed arrival time."""
    files = Zone(spark, zone_dir).files
    cond = ((F.col("bucket") == ACCOUNTS_BUCKET) & (F.col("fmt") == "parquet")
            & F.startswith(F.col("file_key"), F.lit(PARQUET_PREFIX))
            & (F.col("arrived_at") > F.lit(checkpoint).cast("timestamp_ntz")))
    return files.where(cond).select("file_key", "ds", "arrived_at")


def late_arrivals(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Export objects that landed more than a day after their run date ended."""
    files = Zone(spark, zone_dir).files.where(F.col("ds").isNotNull() & (F.col("fmt") != "marker"))
    late_us = F.expr("timestampdiff(MICROSECOND, CAST(date_add(ds, 1) AS TIMESTAMP_NTZ), arrived_at)")
    day_us = 86_400_000_000
    out = files.withColumn("_late_us", late_us).where(F.col("_late_us") > day_us)
    return out.select("file_key", "fmt", "ds", "arrived_at",
                      F.floor(F.col("_late_us") / F.lit(day_us)).cast("int").alias("days_late"))


# ---------------------------------------------------------------- schemas


def read_schema_files(spark: SparkSession, zone_dir: str) -> DataFrame:
    return read_schemas(Zone(spark, zone_dir).schemas)


def map_declared_types(spark: SparkSession, zone_dir: str) -> DataFrame:
    return map_types(Zone(spark, zone_dir).schemas)


def schema_diff(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Declared schemas against the warehouse table's columns: new, missing, both.

    Names compare in lower case; a repeated declared name counts once, at
    its first position.  An unknown declared type counts as different.
    """
    z = Zone(spark, zone_dir)
    readable = parsed_schema_entries(z.schemas).where("ok").select("schema_key")
    declared = map_types(z.schemas).select(
        "schema_key", F.lower("name").alias("column_name"), "position", "engine_type")
    first = (declared.groupBy("schema_key", "column_name")
             .agg(F.min_by("engine_type", "position").alias("declared_type"))
             .withColumn("in_decl", F.lit(True)))
    table_cols = F.array(*[F.struct(F.lit(f.name.lower()).alias("column_name"),
                                    F.lit(f.dataType.simpleString()).alias("table_type"))
                           for f in z.warehouse.schema.fields])
    table = (readable.select("schema_key", F.explode(table_cols).alias("c"))
             .select("schema_key", "c.*").withColumn("in_table", F.lit(True)))
    both = first.join(table, ["schema_key", "column_name"], "full")
    in_decl, in_table = F.coalesce("in_decl", F.lit(False)), F.coalesce("in_table", F.lit(False))
    status = F.when(in_decl & in_table, "both").when(in_decl, "new").otherwise("missing")
    differs = (status == "both") & F.coalesce(F.col("declared_type") != F.col("table_type"), F.lit(True))
    return both.select("schema_key", "column_name", status.alias("status"), "declared_type", "table_type",
                       differs.alias("type_differs"))


# ---------------------------------------------------------------- batch checks


def truncate_columns(spark: SparkSession, zone_dir: str, width: int = 256) -> DataFrame:
    """Labels cut to ``width`` UTF-8 bytes at a character boundary, with byte lengths."""
    label = F.col("label")
    cut = cut_to_bytes(label, width)
    return Zone(spark, zone_dir).staged.select(
        label.alias("label"), cut.alias("label_cut"),
        F.octet_length(label).alias("bytes_before"), F.octet_length(cut).alias("bytes_after"))


def check_varchar_widths(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Batch values over their declared byte width, per declared string column."""
    z = Zone(spark, zone_dir)
    widths = [(c.name, c.byte_limit) for c in z.schema().columns if c.byte_limit]
    return audit.width_report(z.staged, widths)


def enforce_not_null(spark: SparkSession, zone_dir: str, schema_key: str = "schemas/accounts_defaults.json") -> DataFrame:
    """NULL rows per NOT NULL column; a load under this schema fails if any is above 0."""
    z = Zone(spark, zone_dir)
    cols = [c.name for c in z.schema(schema_key).columns if not c.nullable]
    return audit.null_counts(z.staged, cols)


def truncate_document_text(spark: SparkSession, data_dir: str, width: int = 256) -> DataFrame:
    """Document texts cut to ``width`` UTF-8 bytes at character boundaries."""
    docs = spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
    return docs.select("doc_id", cut_to_bytes(F.col("text"), width).alias("text"))


def fill_target(spark: SparkSession, zone_dir: str) -> DataFrame:
    """The Parquet batch shaped to the warehouse table's columns by name."""
    z = Zone(spark, zone_dir)
    return shape_to_target(z.staged, z.warehouse.schema)


# ---------------------------------------------------------------- audits


def audit_primary_key(spark: SparkSession, zone_dir: str) -> DataFrame:
    return audit.audit_key(Zone(spark, zone_dir).warehouse, [KEY])


def audit_composite_key(spark: SparkSession, zone_dir: str) -> DataFrame:
    return audit.audit_key(Zone(spark, zone_dir).staged, [KEY, VERSION])


def audit_lineitem_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    lineitem = spark.read.parquet(f"{data_dir.rstrip('/')}/lineitem.parquet")
    return audit.audit_key(lineitem, ["l_orderkey"])


def audit_foreign_keys(spark: SparkSession, zone_dir: str, table_name: str = "Accounts") -> DataFrame:
    """Orphan child values for each foreign key declared by the accounts load spec."""
    from quayside.plans.spec import parse_foreign_keys

    z = Zone(spark, zone_dir)
    spec = z.specs.where(F.col("table_name") == table_name).select("foreign_key").first()
    keys = []
    for fk in parse_foreign_keys(spec["foreign_key"]):
        keys.append((fk.column_name, fk.reftable, fk.ref_column, z.table(fk.reftable)))
    return audit.audit_foreign_keys(z.warehouse, keys)


def collect_stats(spark: SparkSession, zone_dir: str) -> DataFrame:
    return audit.column_profile(Zone(spark, zone_dir).warehouse)


def approx_column_stats(spark: SparkSession, zone_dir: str) -> DataFrame:
    return audit.approx_distinct_counts(Zone(spark, zone_dir).staged)


# ---------------------------------------------------------------- layout values


def zorder_value(spark: SparkSession, zone_dir: str, columns: tuple[str, str] = ("site_id", "credit")) -> DataFrame:
    """Z-order value of two sort columns for each warehouse row (min/max bins)."""
    wh = Zone(spark, zone_dir).warehouse
    bounds = column_bounds(wh, list(columns))
    return wh.select("id", *columns, zorder_column(wh, list(columns), bounds).alias("z"))


def quantile_bins(spark: SparkSession, zone_dir: str, columns: tuple[str, str] = ("site_id", "credit"),
                  buckets: int = 16, accuracy: int = 10000) -> DataFrame:
    """Approximate q/16 quantile boundaries of each sort column (one aggregation)."""
    wh = Zone(spark, zone_dir).warehouse
    qs = [q / buckets for q in range(1, buckets)]
    agg = wh.agg(*[F.percentile_approx(F.col(c).cast("double"), qs, accuracy).alias(f"p{i}")
                   for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"p{i}").alias("b")) for i, c in enumerate(columns)]
    exploded = agg.select(F.explode(F.array(*rows)).alias("s")).select("s.column_name", F.posexplode("s.b"))
    return exploded.select("column_name", (F.col("pos") + 1).cast("int").alias("q"),
                           F.col("col").cast("double").alias("boundary"))


# ---------------------------------------------------------------- upsert outcomes


def _frames(spark: SparkSession, zone_dir: str):
    z = Zone(spark, zone_dir)
    return upsert_frames(spark, z.warehouse, z.batch(), [KEY], VERSION)


def delete_superseded(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Target rows that survive the upsert of the Parquet batch."""
    return _frames(spark, zone_dir).survivors


def superseded_target_rows(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Target rows the upsert removes: the batch holds a version at least as new."""
    return _frames(spark, zone_dir).superseded


def drop_stale(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Batch rows that enter the upsert."""
    return _frames(spark, zone_dir).entering


def rejected_stale_rows(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Batch rows the upsert leaves out: the target holds a version at least as new."""
    return _frames(spark, zone_dir).rejected


def append_staged(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Survivors plus entering rows by column name (the upserted table's rows)."""
    z = Zone(spark, zone_dir)
    frames = _frames(spark, zone_dir)
    columns = z.warehouse.columns + [c for c in z.batch().columns if c not in z.warehouse.columns]
    return frames.result(columns)


def upsert_outcome_counts(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Row counts of each outcome of one upsert, computed in one job."""
    f = _frames(spark, zone_dir)
    tagged = (f.survivors.select(F.lit("survivors").alias("o"))
              .unionByName(f.superseded.select(F.lit("superseded").alias("o")))
              .unionByName(f.entering.select(F.lit("entering").alias("o")))
              .unionByName(f.rejected.select(F.lit("rejected").alias("o"))))
    c = {k: F.count_if(F.col("o") == k) for k in ("survivors", "superseded", "entering", "rejected")}
    agg = tagged.agg(*[v.alias(k) for k, v in c.items()])
    return agg.select(
        (F.col("survivors") + F.col("superseded")).alias("target_rows"),
        "survivors", "superseded",
        (F.col("entering") + F.col("rejected")).alias("batch_rows"),
        "entering", "rejected",
        (F.col("survivors") + F.col("entering")).alias("result_rows"),
    )


def find_missed_updates(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Accounts whose newest exported version never reached the warehouse table.

    Every export is reduced to one version per id before it is compared, so no full
    rows are shuffled.  ``formats`` names the exports that hold that version.
    """
    z = Zone(spark, zone_dir)
    exports = {"json": z.parsed_json().where(F.col("outcome") == "good"),
               "csv": z.csv_rows(bucket=ACCOUNTS_BUCKET).where(F.col("malformed").isNull()), "parquet": z.staged}
    newest = None
    for fmt, rows in exports.items():
        part = (rows.where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()).groupBy(KEY)
                .agg(F.max(VERSION).alias("version")).withColumn("format", F.lit(fmt)))
        newest = part if newest is None else newest.unionByName(part)
    exported = (newest.groupBy(KEY).agg(F.max("version").alias("export_version"), F.collect_list(F.struct("format", "version")).alias("found"))
                .withColumn("found", F.filter("found", lambda f: f["version"] == F.col("export_version"))))
    table = (z.warehouse.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max(VERSION).alias("table_version"))
             .withColumn("known", F.lit(True)))
    behind = F.col("table_version").isNull() | (F.col("table_version") < F.col("export_version"))
    return exported.join(table, KEY, "left").where(behind).select(
        KEY, "export_version", "table_version", F.col("known").isNull().alias("missing"),
        F.array_join(F.sort_array("found.format"), ",").alias("formats"))


def build_account_history(spark: SparkSession, zone_dir: str) -> DataFrame:
    """Every version of every account, from the warehouse and all exports, with the time in which it held.

    Equal versions count once.  ``valid_to`` is the account's next later version, NULL
    for the newest.  The intervals are found on ids and version times alone, so an
    account with very many versions brings only two small columns into one task.
    """
    z = Zone(spark, zone_dir)
    columns = [c for c in z.warehouse.columns if c in z.staged.columns]
    versions = (z.warehouse.select(*columns).unionByName(z.staged.select(*columns))
                .where(F.col(KEY).isNotNull() & F.col(VERSION).isNotNull()).distinct())
    times = versions.select(KEY, VERSION).distinct().withColumn("valid_to", F.lead(VERSION).over(Window.partitionBy(KEY).orderBy(VERSION)))
    rest = [c for c in columns if c not in (KEY, VERSION)]
    return versions.join(times, [KEY, VERSION]).select(KEY, F.col(VERSION).alias("valid_from"), "valid_to", *rest)


# ---------------------------------------------------------------- configured loads


def validate_load_specs(spark: SparkSession, zone_dir: str) -> DataFrame:
    """The first failed check of every configured load (NULL error when valid)."""
    from quayside.plans.catalog import validate_specs

    z = Zone(spark, zone_dir)
    return validate_specs(z.specs, z.schemas)
