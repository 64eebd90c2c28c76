"""Declared schema files: a JSON array of ``{"name": .., "type": ..}`` entries.

Bodies are parsed with Spark's JSON functions, so a whole folder or table of
schema files is checked in one job.  A body is first read as strict JSON;
only if that fails is every ``'`` replaced by ``"`` and the text read again
(files written with Python-style quotes).  A file is readable when it is an
array whose elements are all objects with a ``name`` and a ``type``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.types import declared_type_columns

ENTRY_ARRAY = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("type", T.StringType())])
)
STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_entries(text: Column) -> Column:
    """Entry array of a strictly valid JSON array text, else NULL.

    The array's inferred variant schema must give ``name`` and ``type`` as
    strings (a number or object there makes the file unreadable).
    """
    is_array = F.json_array_length(text).isNotNull()
    kind = F.schema_of_variant(F.try_parse_json(text))
    strings = (kind == "ARRAY<VOID>") | (
        kind.rlike(r"^ARRAY<OBJECT<(.*, )?name: STRING[,>]") & kind.rlike(r"^ARRAY<OBJECT<(.*, )?type: STRING[,>]"))
    return F.when(is_array & strings, F.from_json(text, ENTRY_ARRAY, STRICT_JSON))


def parsed_schema_entries(bodies: DataFrame) -> DataFrame:
    """One row per schema file: ``schema_key``, ``entries`` (array or NULL), ``ok``."""
    body = F.col("body")
    first = _parse_entries(body)
    repaired = _parse_entries(F.replace(body, F.lit("'"), F.lit('"')))
    entries = F.coalesce(first, repaired)
    complete = F.forall(entries, lambda e: e.isNotNull() & e["name"].isNotNull() & e["type"].isNotNull())
    ok = entries.isNotNull() & F.coalesce(complete, F.lit(False))
    return bodies.select("schema_key", F.when(ok, entries).alias("entries"), ok.alias("ok"))


def read_schema_files(bodies: DataFrame) -> DataFrame:
    """Ordered column entries of every schema file.

    Readable files give one row per entry (position from 1, name and type
    verbatim, ``ok`` true); an empty array gives no rows.  An unreadable file
    gives one row with NULL position, name and type and ``ok`` false.
    """
    parsed = parsed_schema_entries(bodies)
    good = parsed.where("ok").select(
        "schema_key", F.posexplode("entries").alias("pos", "entry"), "ok"
    ).select(
        "schema_key",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("entry.name").alias("name"),
        F.col("entry.type").alias("type"),
        "ok",
    )
    bad = parsed.where(~F.col("ok")).select(
        "schema_key",
        F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("string").alias("name"),
        F.lit(None).cast("string").alias("type"),
        "ok",
    )
    return good.unionByName(bad)


def map_declared_types(bodies: DataFrame) -> DataFrame:
    """Engine type, byte width, nullability and default of every readable entry."""
    entries = read_schema_files(bodies).where("ok")
    mapped = declared_type_columns(F.col("type"))
    return entries.select(
        "schema_key",
        "position",
        "name",
        F.col("type").alias("declared"),
        mapped["engine_type"].alias("engine_type"),
        mapped["byte_limit"].alias("byte_limit"),
        mapped["nullable"].alias("nullable"),
        mapped["default_value"].alias("default_value"),
    )


def schema_bodies_from_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Schema files on any Hadoop file system as ``(schema_key, body)`` rows."""
    df = spark.read.option("wholetext", "true").text(paths)
    return df.select(F.input_file_name().alias("schema_key"), F.col("value").alias("body"))


def schema_body_from_text(spark: SparkSession, text: str, key: str = "inline") -> DataFrame:
    """A schema given inline (location ``local``) as a one-row body table."""
    return spark.createDataFrame([(key, text)], "schema_key string, body string")


@dataclass(frozen=True)
class ColumnDecl:
    """One declared column, resolved to its Spark type."""

    name: str
    declared: str
    engine_type: str | None
    byte_limit: int | None = None
    nullable: bool = True
    default_value: str | None = None


@dataclass
class DeclaredSchema:
    """An ordered declared schema.  Repeated names keep their first entry."""

    columns: list[ColumnDecl] = field(default_factory=list)
    key: str | None = None

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnDecl | None:
        for c in self.columns:
            if c.name.lower() == name.lower():
                return c
        return None

    def ddl(self) -> str:
        """Spark DDL of the declared columns (names quoted)."""
        return ", ".join(f"{quote_name(c.name)} {c.engine_type}" for c in self.columns)

    def struct(self) -> T.StructType:
        return T.StructType.fromDDL(self.ddl()) if self.columns else T.StructType([])

    @classmethod
    def from_struct(cls, struct: T.StructType, byte_limits: dict[str, int] | None = None) -> "DeclaredSchema":
        """The schema of already typed rows (for example a Parquet export)."""
        limits = {k.lower(): v for k, v in (byte_limits or {}).items()}
        cols = [
            ColumnDecl(f.name, f.dataType.simpleString(), f.dataType.simpleString(), limits.get(f.name.lower()))
            for f in struct.fields
        ]
        return cls(cols, None)

    def without(self, *names: str) -> "DeclaredSchema":
        drop = {n.lower() for n in names}
        return DeclaredSchema([c for c in self.columns if c.name.lower() not in drop], self.key)

    def string_struct(self) -> T.StructType:
        """All declared columns as strings, for reading text sources before typing."""
        return T.StructType([T.StructField(c.name, T.StringType()) for c in self.columns])


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def resolve_schema(bodies: DataFrame, schema_key: str) -> DeclaredSchema:
    """Collect one declared schema's entries (schema metadata, not data rows), in one job.

    Raises ``ValueError`` if the file is missing, unreadable, declares an
    unknown type, or is empty.
    """
    wanted = parsed_schema_entries(bodies.where(F.col("schema_key") == schema_key))
    entry = F.col("entry")
    mapped = declared_type_columns(entry["type"])
    rows = wanted.select("ok", F.posexplode_outer("entries").alias("pos", "entry")).select(
        "ok", "pos", entry["name"].alias("name"), entry["type"].alias("declared"),
        *[v.alias(k) for k, v in mapped.items()]).collect()
    if not rows:
        raise ValueError(f"schema file {schema_key!r} not found")
    if not rows[0]["ok"]:
        raise ValueError(f"schema file {schema_key!r} is not a readable schema")
    rows = sorted((r for r in rows if r["pos"] is not None), key=lambda r: r["pos"])
    if not rows:
        raise ValueError(f"schema file {schema_key!r} declares no columns")
    seen: set[str] = set()
    cols: list[ColumnDecl] = []
    for r in rows:
        if r["engine_type"] is None:
            raise ValueError(f"column {r['name']!r} has an unknown type {r['declared']!r}")
        if r["name"].lower() in seen:
            continue
        seen.add(r["name"].lower())
        cols.append(
            ColumnDecl(r["name"], r["declared"], r["engine_type"], r["byte_limit"], r["nullable"], r["default_value"])
        )
    return DeclaredSchema(cols, schema_key)


def schema_from_pairs(spark: SparkSession, pairs: list[tuple[str, str]]) -> DeclaredSchema:
    """A declared schema built in code from ``(name, declared type)`` pairs.

    The pairs are resolved by the same Spark expressions as schema files.
    """
    text = json.dumps([{"name": n, "type": t} for n, t in pairs])
    return resolve_schema(schema_body_from_text(spark, text), "inline")
