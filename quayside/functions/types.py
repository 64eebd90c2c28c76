"""Declared (Postgres-style) column types mapped to Spark types.

A declared type is text such as ``int4``, ``VARCHAR(16) DEFAULT 'x'`` or
``timestamp NOT NULL``.  The mapping is written once, as Spark column
expressions, so it can run over a whole table of schema files
(``declared_type_columns``) and also resolve the schema of a single load.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Declared type names (lower case, single spaces) and the Spark type each maps to.
SIMPLE_TYPES = {
    "int2": "smallint",
    "smallint": "smallint",
    "int4": "int",
    "int": "int",
    "integer": "int",
    "int8": "bigint",
    "bigint": "bigint",
    "float4": "float",
    "real": "float",
    "float8": "double",
    "float": "double",
    "double precision": "double",
    "bool": "boolean",
    "boolean": "boolean",
    "text": "string",
    "varchar": "string",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "timestamptz": "timestamp",
}

_NOT_NULL = r"(?i)\s+not\s+null\b"
_DEFAULT = r"(?i)\s+default\s+(.*?)\s*$"


def split_declared_type(declared: Column) -> dict[str, Column]:
    """Split declared type text into base type, nullability and default.

    ``NOT NULL`` makes the column non-nullable; ``DEFAULT v`` gives the
    default text with surrounding quotes removed.  The base type is lower
    case with single spaces.
    """
    text = F.trim(declared)
    nullable = ~text.rlike(_NOT_NULL)
    no_null = F.regexp_replace(text, _NOT_NULL, "")
    default_raw = F.when(no_null.rlike(_DEFAULT), F.regexp_extract(no_null, _DEFAULT, 1))
    default = F.regexp_replace(default_raw, r"^'(.*)'$|^\"(.*)\"$", "$1$2")
    base = F.trim(F.regexp_replace(no_null, r"(?i)\s+default\s+.*$", ""))
    base = F.lower(F.regexp_replace(base, r"\s+", " "))
    return {"base": base, "nullable": nullable, "default_value": default}


def engine_type_of(base: Column) -> Column:
    """Spark type name for a normalised base type, or NULL if unknown."""
    compact = F.regexp_replace(base, r"\s+", "")
    mapping = F.create_map(*[x for k, v in SIMPLE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    dec = r"^(?:numeric|decimal)\((\d+),(\d+)\)$"
    width = r"^(?:varchar|char)\((\d+)\)$"
    p = F.regexp_extract(compact, dec, 1).try_cast("int")
    s = F.regexp_extract(compact, dec, 2).try_cast("int")
    return (
        F.when(
            compact.rlike(dec) & (p >= 1) & (p <= 38) & (s <= p),
            F.format_string("decimal(%d,%d)", p, s),
        )
        .when(compact.rlike(width), F.lit("string"))
        .otherwise(F.element_at(mapping, base))
    )


def byte_limit_of(base: Column) -> Column:
    """Declared byte width of ``varchar(n)`` or ``char(n)``, else NULL."""
    compact = F.regexp_replace(base, r"\s+", "")
    width = r"^(?:varchar|char)\((\d+)\)$"
    return F.when(compact.rlike(width), F.regexp_extract(compact, width, 1).try_cast("int"))


def declared_type_columns(declared: Column) -> dict[str, Column]:
    """All mapped attributes of a declared type as named columns."""
    parts = split_declared_type(declared)
    return {
        "engine_type": engine_type_of(parts["base"]),
        "byte_limit": byte_limit_of(parts["base"]),
        "nullable": parts["nullable"],
        "default_value": parts["default_value"],
    }
