"""Catalog tables: create if absent, add new columns, describe, publish.

Every table has an explicit location, so dropping a catalog entry never
deletes data.  A table's rows are replaced by writing a complete new version
into a fresh folder and then pointing the table at it with ``ALTER TABLE ..
SET LOCATION`` -- one metadata step.  A write that fails never reaches that
step, so the previous rows stay readable.  Old versions are left in place, except
those that a backfill made itself and is told not to keep; expiring the others is a
storage-retention decision outside the load.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.plans.spec import LoadSpec
from quayside.session import freed_shuffles, make_folder, run_token
from quayside.sources.schema_files import DeclaredSchema, quote_name

PROP_PREFIX = "quayside."


def ensure_namespace(spark: SparkSession, namespace: str, root: str | None = None) -> None:
    """Create a namespace if absent, with its folder under ``root`` when given.

    Without a location the catalog would place the namespace under the
    session's default warehouse folder.
    """
    where = f" LOCATION '{root.rstrip('/')}/{namespace}.db'" if root else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_name(namespace)}{where}")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    rows = spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
    return {r["key"]: r["value"] for r in rows}


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    raise ValueError(f"table {name} has no location")


def bucket_spec(spark: SparkSession, name: str) -> tuple[int, list[str], list[str]] | None:
    """``(buckets, bucket columns, sort columns)`` of a bucketed table, else None."""
    return describe(spark, name).bucketing


class TableInfo:
    """Catalog facts of one table, read once: location, bucketing and properties."""

    def __init__(self, spark: SparkSession, name: str):
        rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
        info = {r["col_name"]: r["data_type"] for r in rows}
        self.name = name
        self.location = info.get("Location")
        self.bucketing = _bucketing(info)
        self.properties = table_properties(spark, name)

    def prop_json(self, key: str, default: str):
        return json.loads(self.properties.get(PROP_PREFIX + key, default))

    @property
    def sortkey(self) -> list[str]:
        return self.prop_json("sortkey", "[]")

    @property
    def sort_type(self) -> str:
        return self.properties.get(PROP_PREFIX + "sort_type", "compound")

    @property
    def defaults(self) -> dict[str, str]:
        return self.prop_json("defaults", "{}")


def describe(spark: SparkSession, name: str) -> TableInfo:
    return TableInfo(spark, name)


def _bucketing(info: dict) -> tuple[int, list[str], list[str]] | None:
    if "Num Buckets" not in info:
        return None

    def names(text: str | None) -> list[str]:
        if not text:
            return []
        return [n.strip().strip("`") for n in text.strip("[]").split(",") if n.strip()]

    return int(info["Num Buckets"]), names(info.get("Bucket Columns")), names(info.get("Sort Columns"))


def spec_properties(spec: LoadSpec) -> dict[str, str]:
    """Keys, layout and column widths recorded with a table."""
    props = {
        "primary_key": json.dumps(spec.primary_key),
        "foreign_keys": json.dumps([fk.__dict__ for fk in spec.foreign_keys]),
        "distkey": spec.distkey or "",
        "sortkey": json.dumps(spec.sortkey),
        "sort_type": spec.sort_type,
        "byte_limits": json.dumps({c.name: c.byte_limit for c in spec.schema.columns if c.byte_limit}),
        "defaults": json.dumps({c.name: c.default_value for c in spec.schema.columns if c.default_value is not None}),
        "not_null": json.dumps([c.name for c in spec.schema.columns if not c.nullable]),
    }
    return {PROP_PREFIX + k: v for k, v in props.items()}


def _props_sql(props: dict[str, str]) -> str:
    def q(s: str) -> str:
        return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"

    return ", ".join(f"{q(k)} = {q(v)}" for k, v in props.items())


def default_table_root(spark: SparkSession, spec: LoadSpec) -> str:
    base = spec.warehouse_dir or spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/{spec.namespace}.db/{spec.table}"


def new_version_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A fresh folder for the next version of a table, beside the current one."""
    if root is None:
        current = table_location(spark, name)
        root = current.rsplit("/", 1)[0]
    return f"{root.rstrip('/')}/v-{run_token()}"


def layout_clause(spec: LoadSpec) -> str:
    if not spec.distkey:
        return ""
    clause = f" CLUSTERED BY ({quote_name(spec.distkey)})"
    if spec.sortkey and spec.sort_type == "compound":
        clause += " SORTED BY (" + ", ".join(quote_name(k) for k in spec.sortkey) + ")"
    return clause + f" INTO {spec.buckets} BUCKETS"


def create_table(spark: SparkSession, spec: LoadSpec, schema: DeclaredSchema | None = None,
                 name: str | None = None, location: str | None = None) -> bool:
    """Create the namespace and table if absent; leave an existing table alone.

    Columns come from the declared schema in declared order.  Keys, layout,
    widths, defaults and NOT NULL columns are recorded as table properties.
    Returns True if the table was created.
    """
    schema = schema or spec.schema
    name = name or spec.qualified
    ensure_namespace(spark, spec.namespace, spec.warehouse_dir)
    finish_swap(spark, name)
    if table_exists(spark, name):
        return False
    location = location or f"{default_table_root(spark, spec)}/v-{run_token()}"
    make_folder(spark, location)  # so that the empty table is a version that can be read again
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({schema.ddl()}) USING parquet"
        f"{layout_clause(spec)} LOCATION '{location}' TBLPROPERTIES ({_props_sql(spec_properties(spec))})"
    )
    return True


def evolve_schema(spark: SparkSession, name: str, schema: DeclaredSchema, default_old_rows: bool = False) -> list[str]:
    """Add declared columns the table lacks, in declared order, in one statement.

    Names compare without regard to case.  Nothing is dropped, renamed or
    retyped, and no rows are rewritten: old rows read NULL in new columns, or
    with ``default_old_rows`` the column's declared default.
    The new columns' defaults, widths and NOT NULL marks are recorded with the
    table, so later loads that lack a column store its default.  Returns the
    added names.
    """
    existing = {f.name.lower() for f in spark.table(name).schema.fields}
    new = [c for c in schema.columns if c.name.lower() not in existing]
    if new:
        literal = lambda c: "CAST('" + c.default_value.replace("\\", "\\\\").replace("'", "\\'") + f"' AS {c.engine_type})"
        default = lambda c: f" DEFAULT {literal(c)}" if default_old_rows and c.default_value is not None else ""
        cols = ", ".join(f"{quote_name(c.name)} {c.engine_type}{default(c)}" for c in new)
        have = describe(spark, name)
        widths = have.prop_json("byte_limits", "{}") | {c.name: c.byte_limit for c in new if c.byte_limit}
        defaults = have.defaults | {c.name: c.default_value for c in new if c.default_value is not None}
        required = sorted({*have.prop_json("not_null", "[]"), *(c.name for c in new if not c.nullable)})
        set_properties(spark, name, {PROP_PREFIX + "byte_limits": json.dumps(widths), PROP_PREFIX + "defaults": json.dumps(defaults),
                                     PROP_PREFIX + "not_null": json.dumps(required)})
        # Last, so that a stop in between leaves the columns new and the next load records them again.
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    return [c.name for c in new]


def describe_columns(spark: SparkSession, name: str) -> DataFrame:
    """Position, name, Spark type and declared byte width of each table column."""
    fields = spark.table(name).schema.fields
    props = table_properties(spark, name)
    limits = {k.lower(): v for k, v in json.loads(props.get(PROP_PREFIX + "byte_limits", "{}")).items()}
    rows = [(i + 1, f.name, f.dataType.simpleString(), limits.get(f.name.lower())) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, engine_type string, byte_limit int")


def publish_location(spark: SparkSession, name: str, path: str) -> None:
    """Point a table at a fully written new version in one metadata step."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def _aside(name: str) -> str:
    """Where a table waits while another takes its place."""
    namespace, _, table = name.rpartition(".")
    return f"{namespace}.{quote_name('_replaced_' + table.strip('`'))}"


def finish_swap(spark: SparkSession, name: str) -> None:
    """Put right what a stopped ``publish_table`` left: a table without its name, or one too many."""
    if table_exists(spark, _aside(name)):
        if table_exists(spark, name):
            spark.sql(f"DROP TABLE {_aside(name)}")
        else:
            spark.sql(f"ALTER TABLE {_aside(name)} RENAME TO {name}")


def publish_table(spark: SparkSession, new: str, name: str) -> None:
    """Put the table ``new`` in the place of ``name``; if that fails, ``name`` is as it was.

    The old entry steps aside under another name and is dropped only after the
    new one has taken its place.  After a stop in between, the next load of the
    table finishes or undoes the swap (``finish_swap``).
    """
    finish_swap(spark, name)
    if table_exists(spark, name):
        spark.sql(f"ALTER TABLE {name} RENAME TO {_aside(name)}")
    try:
        spark.sql(f"ALTER TABLE {new} RENAME TO {name}")
    finally:
        finish_swap(spark, name)
    spark.catalog.refreshTable(name)


def write_version(df: DataFrame, path: str, bucketing: tuple[int, list[str], list[str]] | None,
                  spark: SparkSession, namespace: str) -> None:
    """Write a complete table version to ``path`` with the given bucket layout."""
    if bucketing is None:
        with freed_shuffles(spark):
            df.write.mode("errorifexists").parquet(path)
        return
    n, cols, sort_cols = bucketing
    tmp = f"{quote_name(namespace)}.{quote_name('_write_' + run_token())}"
    writer = df.write.format("parquet").option("path", path).bucketBy(n, *cols)
    if sort_cols:
        writer = writer.sortBy(*sort_cols)
    try:
        with freed_shuffles(spark):
            writer.saveAsTable(tmp)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {tmp}")


def register_version(spark: SparkSession, name: str, schema: StructType, path: str,
                     bucketing: tuple[int, list[str], list[str]] | None, props: dict[str, str]) -> None:
    """Create a table over a version that ``write_version`` has written."""
    columns = ", ".join(f"{quote_name(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    layout = ""
    if bucketing:
        n, cols, sort_cols = bucketing
        names = lambda some: ", ".join(quote_name(c) for c in some)
        layout = f" CLUSTERED BY ({names(cols)})" + (f" SORTED BY ({names(sort_cols)})" if sort_cols else "") + f" INTO {n} BUCKETS"
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{layout} LOCATION '{path}'")
    if props:
        set_properties(spark, name, props)


def set_properties(spark: SparkSession, name: str, props: dict[str, str]) -> None:
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({_props_sql(props)})")


def adopt_rows(spark: SparkSession, name: str, df: DataFrame, location: str, namespace: str,
               props: dict[str, str] | None = None,
               bucketing: tuple[int, list[str], list[str]] | None = None,
               warehouse_dir: str | None = None) -> None:
    """Create a table holding ``df``'s rows at ``location`` (for existing warehouse tables)."""
    ensure_namespace(spark, namespace, warehouse_dir)
    writer = df.write.format("parquet").option("path", location)
    if bucketing:
        writer = writer.bucketBy(bucketing[0], *bucketing[1])
        if bucketing[2]:
            writer = writer.sortBy(*bucketing[2])
    writer.saveAsTable(name)
    if props:
        set_properties(spark, name, props)


def column_list(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields]


def select_like(df: DataFrame, names: list[str]) -> DataFrame:
    """Columns of ``df`` in the given order, matched without regard to case."""
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[F.col(quote_name(by_lower[n.lower()])).alias(n) for n in names])
