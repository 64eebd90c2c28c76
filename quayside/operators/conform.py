"""Shaping a batch to a declared schema or to a target table's columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.functions.text import cut_to_bytes
from quayside.functions.timeparse import parse_time_instant, parse_time_local
from quayside.sources.schema_files import ColumnDecl, DeclaredSchema, quote_name


def typed_value(raw: Column, decl: ColumnDecl, timeformat_auto: bool = True) -> Column:
    """Convert text (or an already typed value) to a declared column's type.

    Values that do not convert become NULL; callers decide whether that is
    an error (see ``bad_value_column``).
    """
    if decl.engine_type == "timestamp_ntz" and timeformat_auto:
        return parse_time_local(raw.cast("string"))
    if decl.engine_type == "timestamp" and timeformat_auto:
        return parse_time_instant(raw.cast("string"))
    if decl.engine_type == "string":
        return raw.cast("string")
    return raw.try_cast(decl.engine_type)


def cut_width(value: Column, decl: ColumnDecl) -> Column:
    """Cut a string to its declared byte width at a character boundary."""
    if decl.byte_limit and decl.engine_type == "string":
        return cut_to_bytes(value, decl.byte_limit)
    return value


def fail_on_overwidth(value: Column, decl: ColumnDecl) -> Column:
    """Fail the job when a string exceeds its declared byte width."""
    if decl.byte_limit and decl.engine_type == "string":
        too_long = F.octet_length(value) > decl.byte_limit
        msg = f"value too long for column {decl.name} ({decl.declared})"
        return F.when(too_long, F.raise_error(F.lit(msg)).cast("string")).otherwise(value)
    return value


def enforce_not_null(value: Column, decl: ColumnDecl) -> Column:
    """Fail the job when a NOT NULL column holds NULL."""
    if decl.nullable:
        return value
    msg = f"NULL in NOT NULL column {decl.name}"
    return F.when(value.isNull(), F.raise_error(F.lit(msg)).cast(value_type(decl))).otherwise(value)


def value_type(decl: ColumnDecl) -> str:
    return decl.engine_type or "string"


def batch_to_declared(df: DataFrame, schema: DeclaredSchema, *, truncate: bool,
                      timeformat_auto: bool = True, strict: bool = True,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Select the declared columns of a batch by name and give them the declared types.

    Names match without regard to case; undeclared columns are not read;
    declared columns the batch lacks are NULL (or their default).  With
    ``strict`` a value that does not convert fails the job.  Over-wide strings
    are cut when ``truncate`` is set and fail the job otherwise.  Columns named
    in ``keep`` are passed through first, unchanged.
    """
    by_lower = {f.name.lower(): f for f in df.schema.fields}
    out = []
    for decl in schema.columns:
        src = by_lower.get(decl.name.lower())
        if src is None:
            value = default_value(decl)
        else:
            raw = F.col(quote_name(src.name))
            if _same_type(src.dataType, decl):
                value = raw
            else:
                value = typed_value(raw, decl, timeformat_auto)
                if strict:
                    msg = f"value does not convert to {decl.engine_type} in column {decl.name}"
                    value = F.when(raw.isNotNull() & value.isNull(),
                                   F.raise_error(F.lit(msg)).cast(value_type(decl))).otherwise(value)
        value = cut_width(value, decl) if truncate else fail_on_overwidth(value, decl)
        value = enforce_not_null(value, decl)
        out.append(value.cast(value_type(decl)).alias(decl.name))
    return df.select(*[F.col(quote_name(k)) for k in keep], *out)


def _same_type(dtype: T.DataType, decl: ColumnDecl) -> bool:
    return dtype.simpleString() == (decl.engine_type or "")


def default_value(decl: ColumnDecl) -> Column:
    if decl.default_value is None:
        return F.lit(None).cast(value_type(decl))
    return F.lit(decl.default_value).cast(value_type(decl))


def fill_target(df: DataFrame, target_schema: T.StructType,
                defaults: dict[str, str] | None = None) -> DataFrame:
    """Shape a batch to a target's columns, in the target's order, by name.

    Columns in both keep the batch's values (cast to the target's type);
    target columns the batch lacks get their default or NULL; batch-only
    columns are dropped.
    """
    defaults = {k.lower(): v for k, v in (defaults or {}).items()}
    by_lower = {f.name.lower(): f.name for f in df.schema.fields}
    cols = []
    for f in target_schema.fields:
        src = by_lower.get(f.name.lower())
        if src is not None:
            value = F.col(quote_name(src))
        elif f.name.lower() in defaults:
            value = F.lit(defaults[f.name.lower()])
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def truncate_to_widths(df: DataFrame, widths: dict[str, int]) -> DataFrame:
    """Cut the named string columns to their byte widths; other columns unchanged."""
    lw = {k.lower(): v for k, v in widths.items()}
    cols = []
    for f in df.schema.fields:
        w = lw.get(f.name.lower())
        c = F.col(quote_name(f.name))
        cols.append(cut_to_bytes(c, w).alias(f.name) if w and isinstance(f.dataType, T.StringType) else c)
    return df.select(*cols)
