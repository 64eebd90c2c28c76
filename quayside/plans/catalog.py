"""Configured loads: a table of load specs, checked and turned into ``LoadSpec``s.

A configured load is one row: ``spec_id, namespace, table_name, s3_bucket,
s3_key, origin_schema, schema_location, load_type, primary_key,
incremental_key, distkey, sortkey, sort_type, foreign_key, copy_params``.
``sortkey`` and ``foreign_key`` are JSON text; ``primary_key`` is a name or a
JSON list; ``s3_key`` may hold a ``{{ ds }}`` run-date placeholder.

``validate_specs`` checks every configured load in one Spark job and reports
the first failed check per spec, in this order: ``load_type``,
``schema_location``, ``sortkey``, ``foreign_key``, ``distkey``,
``sort_type``, ``schema``, ``keys``, ``sortkey_column``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quayside.plans.spec import (
    LOAD_TYPES,
    SCHEMA_LOCATIONS,
    SORT_TYPES,
    LoadOptions,
    LoadSpec,
    SpecError,
    parse_foreign_keys,
    parse_key_list,
    parse_sortkey,
)
from quayside.sources.schema_files import parsed_schema_entries, read_schema_files, resolve_schema, schema_body_from_text

FK_ARRAY = "array<struct<column_name:string,reftable:string,ref_column:string>>"


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def sortkey_list(sortkey: Column) -> Column:
    """Sort key names of JSON text holding a string or a list of strings (NULL if neither)."""
    v = F.try_parse_json(sortkey)
    kind = F.schema_of_variant(v)
    names = (F.when(kind == "STRING", F.array(F.variant_get(v, "$", "string")))
             .when(kind.isin("ARRAY<STRING>", "ARRAY<VOID>"), F.variant_get(v, "$", "array<string>")))
    return F.filter(names, lambda n: n != "")


def foreign_keys_ok(fk: Column) -> Column:
    """JSON text of an object or list of objects with all three fields, or empty."""
    kind = F.schema_of_variant(F.try_parse_json(fk))
    entries = F.from_json(fk, FK_ARRAY)
    empty = _blank(fk) | kind.isin("OBJECT<>", "ARRAY<VOID>")
    shaped = (F.startswith(kind, F.lit("OBJECT<")) | F.startswith(kind, F.lit("ARRAY<OBJECT<")))
    complete = F.forall(entries, lambda e: e["column_name"].isNotNull() & e["reftable"].isNotNull()
                        & e["ref_column"].isNotNull())
    return empty | (shaped & F.coalesce(complete, F.lit(False)))


def validate_specs(specs: DataFrame, schema_bodies: DataFrame) -> DataFrame:
    """``spec_id, valid, error`` for every configured load."""
    local = F.lower(F.col("schema_location")) == "local"
    lookup = F.when(local, F.concat(F.lit("spec:"), F.col("spec_id").cast("string"))).otherwise(F.col("origin_schema"))
    inline = specs.where(local & F.col("origin_schema").isNotNull()).select(
        F.concat(F.lit("spec:"), F.col("spec_id").cast("string")).alias("schema_key"),
        F.col("origin_schema").alias("body"))
    bodies = schema_bodies.select("schema_key", "body").unionByName(inline)
    readable = parsed_schema_entries(bodies).select("schema_key", F.col("ok").alias("_schema_ok"))
    names = (read_schema_files(bodies).where("ok").groupBy("schema_key")
             .agg(F.collect_set(F.lower("name")).alias("_names")))
    info = readable.join(names, "schema_key", "left").withColumnRenamed("schema_key", "_lookup")
    joined = specs.withColumn("_lookup", lookup).join(info, "_lookup", "left")

    sk = sortkey_list(F.col("sortkey"))
    checks = [
        ("load_type", F.lower(F.col("load_type")).isin(*LOAD_TYPES)),
        ("schema_location", F.lower(F.col("schema_location")).isin(*SCHEMA_LOCATIONS)),
        ("sortkey", sk.isNotNull()),
        ("foreign_key", foreign_keys_ok(F.col("foreign_key"))),
        ("distkey", F.col("distkey").isNull() | ~F.col("distkey").contains(",")),
        ("sort_type", F.lower(F.col("sort_type")).isin(*SORT_TYPES)),
        ("schema", F.col("origin_schema").isNotNull() & F.coalesce(F.col("_schema_ok"), F.lit(False))),
        ("keys", (F.lower(F.col("load_type")) != "upsert")
         | (~_blank(F.col("primary_key")) & ~_blank(F.col("incremental_key")))),
        ("sortkey_column", F.forall(sk, lambda k: F.coalesce(
            F.array_contains(F.col("_names"), F.lower(k)), F.lit(False)))),
    ]
    error = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        error = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(error)
    return joined.select("spec_id", error.isNull().alias("valid"), error.alias("error"))


def spec_from_row(spark, row: Row, schema_bodies: DataFrame, warehouse_dir: str | None = None,
                  buckets: int = 8) -> LoadSpec:
    """A ``LoadSpec`` for one configured load; raises ``SpecError`` on the first problem."""
    load_type = (row["load_type"] or "").lower()
    if load_type not in LOAD_TYPES:
        raise SpecError("load_type", f"unknown load type {row['load_type']!r}")
    location = (row["schema_location"] or "").lower()
    if location not in SCHEMA_LOCATIONS:
        raise SpecError("schema_location", f"unknown schema location {row['schema_location']!r}")
    sortkey = parse_sortkey(row["sortkey"])
    fks = parse_foreign_keys(row["foreign_key"])
    if row["origin_schema"] is None:
        raise SpecError("schema", "no schema")
    try:
        if location == "local":
            schema = resolve_schema(schema_body_from_text(spark, row["origin_schema"]), "inline")
        else:
            schema = resolve_schema(schema_bodies, row["origin_schema"])
    except ValueError as exc:
        raise SpecError("schema", str(exc)) from exc
    return LoadSpec(
        namespace=row["namespace"], table=row["table_name"], schema=schema, load_type=load_type,
        primary_key=parse_key_list(row["primary_key"]), incremental_key=row["incremental_key"] or None,
        foreign_keys=fks, distkey=row["distkey"] or None, buckets=buckets, sortkey=sortkey,
        sort_type=row["sort_type"], options=LoadOptions.from_copy_params(list(row["copy_params"] or [])),
        warehouse_dir=warehouse_dir,
    )
