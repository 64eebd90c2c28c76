"""Moving a filled table to a declared schema whose column types have changed."""

from __future__ import annotations

import json

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators import tables
from quayside.operators.load import write_table_version
from quayside.session import run_token
from quayside.sources.schema_files import ColumnDecl, DeclaredSchema, quote_name


def retyped(field: T.StructField, declared: ColumnDecl) -> Column:
    """A stored column in its declared type; a value that doesn't fit fails the job.

    Times without a zone are read as UTC, whatever the session's time zone is.
    Numbers become the nearest floating-point number, or must be kept exactly.
    """
    column, kind = F.col(quote_name(field.name)), declared.engine_type
    source = column
    if isinstance(field.dataType, T.TimestampNTZType) and kind == "timestamp":
        source = F.concat(column.cast("string"), F.lit("+00:00"))
    elif isinstance(field.dataType, T.TimestampType) and kind == "timestamp_ntz":
        seconds = (F.unix_micros(column).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
        source = F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    value = source.try_cast(kind)
    fits = value.isNotNull()
    if isinstance(field.dataType, T.NumericType) and kind not in ("float", "double", "string"):
        fits = fits & (value.try_cast(field.dataType) == column)
    if declared.byte_limit:
        fits = fits & (F.octet_length(value.cast("string")) <= declared.byte_limit)
    message = F.lit(f"a value of column {field.name} does not fit {kind}")
    return F.when(column.isNull() | fits, value).otherwise(F.raise_error(message).cast(kind)).alias(field.name)


def migrate_types(spark: SparkSession, name: str, schema: DeclaredSchema) -> bool:
    """Give a table's columns their declared types, in old rows too; return whether anything changed.

    Declared columns that the table lacks are added last and are NULL in all rows;
    columns that the declaration lacks stay.  Keys and layout stay.  The retyped table is
    written completely before it takes the old one's place, so a value that doesn't fit
    leaves the table as it was.
    """
    tables.finish_swap(spark, name)
    declared = {c.name.lower(): c for c in schema.columns}
    fields = spark.table(name).schema.fields
    have = {f.name.lower() for f in fields}
    new = [c for c in schema.columns if c.name.lower() not in have]
    changed = {f.name for f in fields if f.name.lower() in declared and declared[f.name.lower()].engine_type != f.dataType.simpleString()}
    if not new and not changed:
        return False
    info = tables.describe(spark, name)
    rows = spark.table(name).select(
        *[retyped(f, declared[f.name.lower()]) if f.name in changed else F.col(quote_name(f.name)) for f in fields],
        *[F.lit(None).cast(c.engine_type).alias(c.name) for c in new])
    path = write_table_version(spark, name, rows, full_layout=True, info=info)
    recorded = {k: v for k, v in info.properties.items() if k.startswith(tables.PROP_PREFIX)}
    for key, values in (("byte_limits", {c.name: c.byte_limit for c in schema.columns if c.byte_limit}),
                        ("defaults", {c.name: c.default_value for c in new if c.default_value is not None})):
        recorded[tables.PROP_PREFIX + key] = json.dumps(info.prop_json(key, "{}") | values)
    other = f"{name.rpartition('.')[0]}.{quote_name('_retyped_' + run_token())}"
    tables.register_version(spark, other, rows.schema, path, info.bucketing, recorded)
    tables.publish_table(spark, other, name)
    return True
