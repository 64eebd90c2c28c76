"""A landing zone held as tables: object listing, object lines, typed rows.

An export bucket is described by three tables:

* ``files`` -- one row per object: ``file_key, bucket, fmt, compression, ds,
  size_bytes, arrived_at, etag``;
* ``lines`` -- one row per line of each text object: ``file_key, line_no, line``;
* ``rows``  -- typed rows of the columnar objects, with ``ds`` and ``file_key``.

The functions here select objects by key prefix and turn lines into typed
rows under a declared schema.  All of it is column expressions, so a
landing zone of any size is processed in parallel with no Python per row.

JSON lines (``JSON 'auto'``): a line holding only white space, carriage
returns or a byte-order mark is skipped.  Every other line must be exactly
one JSON object (white space around it allowed).  Keys match declared names
exactly, case included; other keys are ignored; a missing key or JSON null
gives NULL; numbers may be quoted.  A line is bad if it is not one object
(``not_json``) or if a declared column's value does not convert to its type
(``bad_value``, naming the first such column in declared order).

Delimited lines: fields are split on the delimiter and mapped by position;
an empty field is NULL; a row with the wrong number of fields or a value that
does not convert is malformed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayside.operators.conform import cut_width, typed_value
from quayside.sources.schema_files import DeclaredSchema, quote_name

STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "columnNameOfCorruptRecord": "_corrupt_record"}


def objects_with_prefix(files: DataFrame, prefix: str, bucket: str | None = None,
                        suffixes: tuple[str, ...] = ()) -> DataFrame:
    """Objects whose key starts with ``prefix`` (a plain prefix, compared byte for byte)."""
    cond = F.startswith(F.col("file_key"), F.lit(prefix))
    if bucket is not None:
        cond = cond & (F.col("bucket") == bucket)
    if suffixes:
        cond = cond & reduce(lambda a, b: a | b, [F.endswith(F.col("file_key"), F.lit(s)) for s in suffixes])
    return files.where(cond)


def lines_of(objects: DataFrame, lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """The lines of the given objects, unchanged.

    The prefix (when given) is applied to the lines table too, so the Parquet
    scan skips row groups of other keys before the join.
    """
    if prefix is not None:
        lines = lines.where(F.startswith(F.col("file_key"), F.lit(prefix)))
    keys = objects.select("file_key").distinct()
    return lines.join(keys, "file_key", "left_semi")


def is_blank_line(line: Column) -> Column:
    return line.rlike("^[\\s\\x{FEFF}]*$")


def is_single_object(line: Column, parsed: Column) -> Column:
    """True when the line is exactly one JSON object with optional white space."""
    trimmed = F.btrim(line, F.lit(" \t\r\n"))
    one_value = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return (
        F.startswith(trimmed, F.lit("{")) & F.endswith(trimmed, F.lit("}")) & one_value
        & parsed.isNotNull() & parsed["_corrupt_record"].isNull()
    )


def evaluated_once(df: DataFrame) -> DataFrame:
    """The same rows, behind a boundary that filters above cannot be pushed through.

    Spark pushes a filter below a projection by substituting the projected
    expressions into it, which would re-run every parse and conversion inside
    the filter.  A one-row generator (``inline`` of a one-element array) is
    not crossed by that rewrite, so the expressions below are computed once.
    """
    return df.select(F.inline(F.array(F.struct(*[quote_name(c) for c in df.columns]))))


def first_bad_column(raws: list[tuple[str, Column, Column]]) -> Column:
    """Name of the first column whose non-NULL raw value did not convert."""
    return F.coalesce(*[F.when(raw.isNotNull() & val.isNull(), F.lit(name)) for name, raw, val in raws],
                      F.lit(None).cast("string"))


def parse_json_lines(lines: DataFrame, schema: DeclaredSchema, *, truncate: bool = False,
                     timeformat_auto: bool = True) -> DataFrame:
    """Classify and type JSON lines.

    Output: ``file_key, line_no, line, outcome`` (``blank``, ``good`` or
    ``bad``), ``reason`` (``not_json`` / ``bad_value``), ``column`` (first bad
    column) and the declared columns typed (NULL on bad lines).

    The work is split into three steps -- parse, convert, classify -- with a
    boundary after the conversion (``evaluated_once``), so each line is parsed
    once and each value converted once, however many checks and filters refer
    to it.
    """
    fields = [T.StructField(c.name, T.StringType()) for c in schema.columns]
    struct = T.StructType(fields + [T.StructField("_corrupt_record", T.StringType())])
    parsed = lines.select("file_key", "line_no", "line",
                          F.from_json(F.col("line"), struct, STRICT_JSON).alias("_json"))
    j = F.col("_json")
    raw_names = [f"_raw{i}" for i in range(len(schema.columns))]
    val_names = [f"_val{i}" for i in range(len(schema.columns))]
    converted = evaluated_once(parsed.select(
        "file_key", "line_no", "line",
        is_blank_line(F.col("line")).alias("_blank"),
        is_single_object(F.col("line"), j).alias("_single"),
        *[j[c.name].alias(r) for c, r in zip(schema.columns, raw_names)],
        *[typed_value(j[c.name], c, timeformat_auto).alias(v) for c, v in zip(schema.columns, val_names)],
    ))
    raws = [(c.name, F.col(r), F.col(v)) for c, r, v in zip(schema.columns, raw_names, val_names)]
    blank, single = F.col("_blank"), F.col("_single")
    bad_col = first_bad_column(raws)
    outcome = F.when(blank, "blank").when(~single | bad_col.isNotNull(), "bad").otherwise("good")
    reason = F.when(blank, None).when(~single, "not_json").when(bad_col.isNotNull(), "bad_value")
    classified = converted.select(
        "file_key", "line_no", "line", *val_names,
        outcome.alias("outcome"), reason.alias("reason"), F.when(single & ~blank, bad_col).alias("column"))
    good = F.col("outcome") == "good"
    typed_cols = []
    for c, v in zip(schema.columns, val_names):
        value = cut_width(F.col(v), c) if truncate else F.col(v)
        typed_cols.append(F.when(good, value).alias(c.name))
    return classified.select("file_key", "line_no", "line", "outcome", "reason", "column", *typed_cols)


def parse_delimited_lines(lines: DataFrame, schema: DeclaredSchema, *, sep: str = "|",
                          header_lines: int = 1, truncate: bool = False,
                          timeformat_auto: bool = True) -> DataFrame:
    """Split delimited lines into declared columns by position.

    The first ``header_lines`` lines of each object are skipped.  Output:
    ``file_key, line_no``, the typed declared columns, ``malformed``
    (``field_count`` or the first column whose value does not convert) and ``line``.
    """
    body = lines.where(F.col("line_no") > header_lines)
    parts = F.split(F.col("line"), "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep, -1)
    n = len(schema.columns)
    with_parts = body.select("file_key", "line_no", "line", parts.alias("_fields"))
    count_ok = F.size("_fields") == n
    raw_names = [f"_raw{i}" for i in range(n)]
    val_names = [f"_val{i}" for i in range(n)]
    raw_cols = []
    for i in range(n):
        field = F.element_at(F.col("_fields"), i + 1)
        raw_cols.append(F.when(count_ok, F.when(field != "", field)).alias(raw_names[i]))
    split = with_parts.select("file_key", "line_no", "line", count_ok.alias("_count_ok"), *raw_cols)
    converted = evaluated_once(split.select(
        "file_key", "line_no", "line", "_count_ok", *raw_names,
        *[typed_value(F.col(r), c, timeformat_auto).alias(v)
          for c, r, v in zip(schema.columns, raw_names, val_names)]))
    raws = [(c.name, F.col(r), F.col(v)) for c, r, v in zip(schema.columns, raw_names, val_names)]
    malformed = F.when(~F.col("_count_ok"), F.lit("field_count")).otherwise(first_bad_column(raws))
    cols = [(cut_width(F.col(v), c) if truncate else F.col(v)).alias(c.name) for c, v in zip(schema.columns, val_names)]
    return converted.select("file_key", "line_no", *cols, malformed.alias("malformed"), "line")


def judged_delimited(rows: DataFrame, schema: DeclaredSchema) -> DataFrame:
    """Parsed delimited lines in the form of parsed JSON lines: with outcome, reason and column."""
    bad = F.col("malformed")
    count = bad == "field_count"
    return rows.select(
        "file_key", "line_no", "line", F.when(bad.isNull(), "good").otherwise("bad").alias("outcome"),
        F.when(count, "field_count").when(bad.isNotNull(), "bad_value").alias("reason"),
        F.when(~count, bad).alias("column"), *[quote_name(c) for c in schema.names])


def fail_on_malformed(rows: DataFrame, flag: str = "malformed") -> DataFrame:
    """Rows unchanged, but evaluating them fails the job if any row is flagged."""
    msg = F.concat(F.lit("malformed row: "), F.col("file_key"), F.lit(" line "),
                   F.col("line_no").cast("string"), F.lit(" ("), F.col(flag), F.lit(")"))
    guard = F.when(F.col(flag).isNotNull(), F.raise_error(msg))
    return rows.where(guard.isNull()).drop(flag)


def declared_select(df: DataFrame, schema: DeclaredSchema, extra: list[str] = ()) -> DataFrame:
    return df.select(*[quote_name(c) for c in list(extra) + schema.names])
