"""Equivalent SQL for the landing-zone jobs, runnable in DuckDB over the same tables.

Each constant states what one job returns, written independently of the
Spark plan: upsert outcomes, for instance, are written as the two sequential
deletes of a staging-table merge rather than as the per-key closed form.
"""

from __future__ import annotations

ACCOUNT_LINES_UNDER_PREFIX_SQL = """
SELECT l.file_key, l.line_no, l.line FROM landed_lines l
WHERE l.file_key IN (SELECT file_key FROM landed_files
                     WHERE bucket = 'lake-landing-01' AND starts_with(file_key, 'exports/accounts'))
"""

RUN_DATE_ROWS_SQL = """
SELECT * FROM staged_rows WHERE starts_with(file_key, 'exports/accounts_parquet/ds=2024-02-15/')
"""

NEW_PARQUET_OBJECTS_SQL = """
SELECT file_key, ds, arrived_at FROM landed_files
WHERE bucket = 'lake-landing-01' AND fmt = 'parquet'
  AND starts_with(file_key, 'exports/accounts_parquet/')
  AND arrived_at > TIMESTAMP '2024-03-01 00:00:00'
"""

LATE_OBJECTS_SQL = """
WITH f AS (
  SELECT file_key, fmt, ds, arrived_at,
         date_diff('microsecond', CAST(ds AS TIMESTAMP) + INTERVAL 1 DAY, arrived_at) AS late_us
  FROM landed_files WHERE ds IS NOT NULL AND fmt <> 'marker')
SELECT file_key, fmt, ds, arrived_at, CAST(late_us // 86400000000 AS INTEGER) AS days_late
FROM f WHERE late_us > 86400000000
"""


def _cut_sql(expr: str, width: int) -> str:
    return (f"CASE WHEN {expr} IS NULL THEN NULL WHEN strlen({expr}) <= {width} THEN {expr} "
            f"ELSE left({expr}, list_max(list_filter(range(0, {width + 1}), "
            f"lambda n: strlen(left({expr}, n)) <= {width}))) END")


DOCUMENT_TEXT_CUT_SQL = f"SELECT doc_id, {_cut_sql('text', 256)} AS text FROM documents"

LABEL_CUT_SQL = f"""
SELECT label, {_cut_sql('label', 256)} AS label_cut,
       CAST(strlen(label) AS INTEGER) AS bytes_before,
       CAST(strlen({_cut_sql('label', 256)}) AS INTEGER) AS bytes_after
FROM staged_rows
"""

OVERWIDTH_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {w} AS byte_limit, "
    f"count(*) FILTER (WHERE strlen({c}) > {w}) AS n_over, CAST(max(strlen({c})) AS INTEGER) AS max_bytes "
    f"FROM staged_rows"
    for c, w in (("status", 16), ("plan", 16), ("country", 2), ("label", 256))
)

NOT_NULL_VIOLATIONS_SQL = """
SELECT 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_rows FROM staged_rows
UNION ALL
SELECT 'updated_at', count(*) FILTER (WHERE updated_at IS NULL) FROM staged_rows
"""

BATCH_AS_TARGET_COLUMNS_SQL = """
SELECT id, updated_at, status, plan, country, parent_id, site_id, credit, label,
       CAST(NULL AS VARCHAR) AS legacy_code, CAST(NULL AS TIMESTAMP) AS loaded_at
FROM staged_rows
"""

REPEATED_ACCOUNT_IDS_SQL = """
SELECT id, count(*) AS n_rows FROM warehouse_rows GROUP BY id HAVING count(*) > 1 OR id IS NULL
"""

REPEATED_BATCH_VERSIONS_SQL = """
SELECT id, updated_at, count(*) AS n_rows FROM staged_rows GROUP BY id, updated_at
HAVING count(*) > 1 OR id IS NULL OR updated_at IS NULL
"""

REPEATED_LINEITEM_ORDERS_SQL = """
SELECT l_orderkey, count(*) AS n_rows FROM lineitem GROUP BY l_orderkey
HAVING count(*) > 1 OR l_orderkey IS NULL
"""

ACCOUNT_ORPHANS_SQL = """
SELECT 'site_id' AS column_name, 'sites' AS reftable, 'site_id' AS ref_column,
       CAST(site_id AS BIGINT) AS value, count(*) AS n_rows
FROM warehouse_rows w
WHERE site_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sites s WHERE s.site_id = w.site_id)
GROUP BY site_id
UNION ALL
SELECT 'parent_id', 'warehouse_rows', 'id', parent_id, count(*)
FROM warehouse_rows w
WHERE parent_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM warehouse_rows p WHERE p.id = w.parent_id)
GROUP BY parent_id
"""


def _zorder_sql() -> str:
    bits = " + ".join(
        f"(((sb >> {i}) & 1) << {2 * i + 1}) + (((cb >> {i}) & 1) << {2 * i})" for i in range(8)
    )
    return f"""
WITH b AS (SELECT min(site_id) AS slo, max(site_id) AS shi,
                  CAST(min(credit) * 100 AS HUGEINT) AS clo, CAST(max(credit) * 100 AS HUGEINT) AS chi
           FROM warehouse_rows),
bins AS (
  SELECT id, site_id, credit,
    CASE WHEN site_id IS NULL OR shi = slo THEN 0
         ELSE least(255, (256 * (CAST(site_id AS HUGEINT) - slo)) // (shi - slo)) END AS sb,
    CASE WHEN credit IS NULL OR chi = clo THEN 0
         ELSE least(255, (256 * (CAST(credit * 100 AS HUGEINT) - clo)) // (chi - clo)) END AS cb
  FROM warehouse_rows, b)
SELECT id, site_id, credit, CAST({bits} AS INTEGER) AS z FROM bins
"""


ZORDER_OF_SITE_AND_CREDIT_SQL = _zorder_sql()

# The upsert of the Parquet batch into the warehouse table, as two deletes.
_UPSERT_STEPS = """
WITH b AS (SELECT * EXCLUDE (ds, file_key) FROM staged_rows),
survivors AS (
  SELECT * FROM warehouse_rows t
  WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.id = t.id AND b.updated_at >= t.updated_at)),
superseded AS (
  SELECT * FROM warehouse_rows t
  WHERE EXISTS (SELECT 1 FROM b WHERE b.id = t.id AND b.updated_at >= t.updated_at)),
entering AS (
  SELECT * FROM b
  WHERE NOT EXISTS (SELECT 1 FROM survivors k WHERE k.id = b.id AND k.updated_at >= b.updated_at)),
rejected AS (
  SELECT * FROM b
  WHERE EXISTS (SELECT 1 FROM survivors k WHERE k.id = b.id AND k.updated_at >= b.updated_at))
"""

UPSERT_SURVIVORS_SQL = _UPSERT_STEPS + "SELECT * FROM survivors"
UPSERT_SUPERSEDED_SQL = _UPSERT_STEPS + "SELECT * FROM superseded"
UPSERT_ENTERING_SQL = _UPSERT_STEPS + "SELECT * FROM entering"
UPSERT_REJECTED_SQL = _UPSERT_STEPS + "SELECT * FROM rejected"
UPSERT_RESULT_SQL = _UPSERT_STEPS + "SELECT * FROM survivors UNION ALL BY NAME SELECT * FROM entering"
UPSERT_COUNTS_SQL = _UPSERT_STEPS + """
SELECT (SELECT count(*) FROM warehouse_rows) AS target_rows,
       (SELECT count(*) FROM survivors) AS survivors,
       (SELECT count(*) FROM superseded) AS superseded,
       (SELECT count(*) FROM b) AS batch_rows,
       (SELECT count(*) FROM entering) AS entering,
       (SELECT count(*) FROM rejected) AS rejected,
       (SELECT count(*) FROM survivors) + (SELECT count(*) FROM entering) AS result_rows
"""


# JSON-lines verdicts for the account exports, written with DuckDB's own JSON
# reader: one row per line of the selected objects with its outcome, reason,
# first bad column and typed values.
_ACCOUNT_COLUMNS = [
    ("id", "BIGINT"), ("updated_at", "TIMESTAMP"), ("status", "VARCHAR"), ("plan", "VARCHAR"),
    ("country", "VARCHAR"), ("parent_id", "BIGINT"), ("site_id", "INTEGER"), ("credit", "DECIMAL(12,2)"),
    ("label", "VARCHAR"), ("tier", "SMALLINT"),
]
_ISO = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?([+-]\d{2}:\d{2}|Z)?)?$"


def _time_sql(u: str) -> str:
    return (
        f"CASE WHEN regexp_matches({u}, '{_ISO}') THEN TRY_CAST(regexp_extract({u}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1)"
        f" || ' ' || coalesce(nullif(regexp_extract({u}, '[ T](\\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?)', 1), ''),"
        f" '00:00:00') AS TIMESTAMP)"
        f" WHEN regexp_matches({u}, '^\\d{{2}}/\\d{{2}}/\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')"
        f" THEN TRY_STRPTIME({u}, '%m/%d/%Y %H:%M:%S')"
        f" WHEN regexp_matches({u}, '^\\d{{8}} \\d{{6}}$') THEN TRY_STRPTIME({u}, '%Y%m%d %H%M%S') END"
    )


def _typed_sql(name: str, sql_type: str) -> str:
    raw = f"r_{name}"
    if sql_type == "TIMESTAMP":
        return _time_sql(raw)
    if sql_type == "VARCHAR":
        return raw
    return f"TRY_CAST({raw} AS {sql_type})"


def _json_verdicts_sql() -> str:
    raws = ", ".join(f"CASE WHEN is_obj THEN line ->> '{n}' END AS r_{n}" for n, _ in _ACCOUNT_COLUMNS)
    typed = ", ".join(f"{_typed_sql(n, t)} AS {n}" for n, t in _ACCOUNT_COLUMNS)
    first_bad = " ".join(f"WHEN r_{n} IS NOT NULL AND {n} IS NULL THEN '{n}'" for n, _ in _ACCOUNT_COLUMNS)
    return f"""
WITH obj AS (
  SELECT file_key FROM landed_files
  WHERE bucket = 'lake-landing-01' AND starts_with(file_key, 'exports/accounts/')
    AND (ends_with(file_key, '.json') OR ends_with(file_key, '.json.gz'))),
l AS (SELECT file_key, line_no, line,
             regexp_matches(line, '^[\\s\\x{{FEFF}}\\x0B]*$') AS blank,
             CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj
      FROM landed_lines WHERE file_key IN (SELECT file_key FROM obj)),
r AS (SELECT *, {raws} FROM l),
t AS (SELECT *, {typed} FROM r),
v AS (SELECT *, CASE {first_bad} END AS bad_col FROM t)
SELECT file_key, line_no, line,
       CASE WHEN blank THEN 'blank' WHEN NOT is_obj OR bad_col IS NOT NULL THEN 'bad' ELSE 'good' END AS outcome,
       CASE WHEN blank THEN NULL WHEN NOT is_obj THEN 'not_json' WHEN bad_col IS NOT NULL THEN 'bad_value' END AS reason,
       CASE WHEN blank OR NOT is_obj THEN NULL ELSE bad_col END AS "column",
       {", ".join(n for n, _ in _ACCOUNT_COLUMNS)}
FROM v
"""


JSON_LINE_VERDICTS_SQL = _json_verdicts_sql()
_NAMES = ", ".join(n for n, _ in _ACCOUNT_COLUMNS)
GOOD_JSON_ROWS_SQL = f"SELECT file_key, line_no, {_NAMES} FROM ({JSON_LINE_VERDICTS_SQL}) WHERE outcome = 'good'"
BAD_JSON_LINES_SQL = (f'SELECT file_key, line_no, line, reason, "column" FROM ({JSON_LINE_VERDICTS_SQL}) '
                      f"WHERE outcome = 'bad'")
JSON_OBJECT_RECONCILIATION_SQL = f"""
WITH v AS ({JSON_LINE_VERDICTS_SQL})
SELECT f.file_key, count(v.line_no) AS n_lines,
       count(*) FILTER (WHERE v.outcome = 'blank') AS n_blank,
       count(*) FILTER (WHERE v.outcome = 'good') AS n_good,
       count(*) FILTER (WHERE v.outcome = 'bad') AS n_bad
FROM (SELECT DISTINCT file_key FROM landed_files
      WHERE bucket = 'lake-landing-01' AND starts_with(file_key, 'exports/accounts/')
        AND (ends_with(file_key, '.json') OR ends_with(file_key, '.json.gz'))) f
LEFT JOIN v ON v.file_key = f.file_key
GROUP BY f.file_key
"""

UPDATED_AT_READINGS_SQL = f"""
WITH obj AS (
  SELECT file_key FROM landed_files
  WHERE bucket = 'lake-landing-01' AND starts_with(file_key, 'exports/accounts/')
    AND (ends_with(file_key, '.json') OR ends_with(file_key, '.json.gz'))),
l AS (SELECT file_key, line_no, line ->> 'updated_at' AS raw
      FROM landed_lines
      WHERE file_key IN (SELECT file_key FROM obj) AND json_valid(line) AND json_type(line) = 'OBJECT'
        AND json_type(line, 'updated_at') = 'VARCHAR')
SELECT file_key, line_no, raw, {_time_sql('raw')} AS ts,
       CASE WHEN {_time_sql('raw')} IS NULL THEN NULL
            WHEN regexp_matches(raw, '[+-]\\d{{2}}:\\d{{2}}$')
            THEN {_time_sql('raw')} - to_seconds(
                   (CASE WHEN substr(raw, -6, 1) = '-' THEN -1 ELSE 1 END)
                   * (CAST(substr(raw, -5, 2) AS INTEGER) * 3600 + CAST(substr(raw, -2, 2) AS INTEGER) * 60))
            ELSE {_time_sql('raw')} END AS ts_utc
FROM l
"""


def _csv_rows_sql() -> str:
    n = len(_ACCOUNT_COLUMNS)
    raws = ", ".join(f"CASE WHEN nf = {n} THEN nullif(f[{i + 1}], '') END AS r_{c}"
                     for i, (c, _) in enumerate(_ACCOUNT_COLUMNS))
    typed = ", ".join(f"{_typed_sql(c, t)} AS {c}" for c, t in _ACCOUNT_COLUMNS)
    first_bad = " ".join(f"WHEN r_{c} IS NOT NULL AND {c} IS NULL THEN '{c}'" for c, _ in _ACCOUNT_COLUMNS)
    return f"""
WITH l AS (SELECT file_key, line_no, line, string_split(line, '|') AS f FROM landed_lines
           WHERE starts_with(file_key, 'exports/accounts_csv/') AND line_no > 1
             AND file_key IN (SELECT file_key FROM landed_files WHERE starts_with(file_key, 'exports/accounts_csv/'))),
s AS (SELECT *, len(f) AS nf FROM l),
r AS (SELECT *, {raws} FROM s),
t AS (SELECT *, {typed} FROM r)
SELECT file_key, line_no, {_NAMES},
       CASE WHEN nf <> {n} THEN 'field_count' ELSE CASE {first_bad} END END AS malformed, line
FROM t
"""


CSV_ROWS_SQL = _csv_rows_sql()
DELIMITED_EXPORT_ROWS_SQL = f"""
WITH c AS ({CSV_ROWS_SQL})
SELECT file_key, line_no, {_NAMES} FROM c WHERE NOT EXISTS (SELECT 1 FROM c WHERE malformed IS NOT NULL)
"""

# The delimited lines of one bucket's objects.
BUCKET_CSV_ROWS_SQL = f"""
SELECT * FROM ({CSV_ROWS_SQL}) WHERE file_key IN (SELECT file_key FROM landed_files WHERE bucket = 'lake-landing-01')
"""

MISSED_UPDATES_SQL = f"""
WITH exported AS (
  SELECT id, updated_at, 'json' AS fmt FROM ({GOOD_JSON_ROWS_SQL})
  UNION ALL SELECT id, updated_at, 'csv' FROM ({BUCKET_CSV_ROWS_SQL}) WHERE malformed IS NULL
  UNION ALL SELECT id, updated_at, 'parquet' FROM staged_rows),
newest AS (SELECT id, max(updated_at) AS export_version FROM exported WHERE id IS NOT NULL GROUP BY id HAVING max(updated_at) IS NOT NULL),
known AS (SELECT id, max(updated_at) AS table_version, true AS known FROM warehouse_rows WHERE id IS NOT NULL GROUP BY id)
SELECT n.id, n.export_version, k.table_version, k.known IS NULL AS missing,
       (SELECT string_agg(DISTINCT e.fmt, ',' ORDER BY e.fmt) FROM exported e WHERE e.id = n.id AND e.updated_at = n.export_version) AS formats
FROM newest n LEFT JOIN known k ON k.id = n.id
WHERE k.table_version IS NULL OR k.table_version < n.export_version
"""

ACCOUNT_HISTORY_SQL = """
WITH v AS (SELECT * EXCLUDE (legacy_code, loaded_at) FROM warehouse_rows
           UNION SELECT * EXCLUDE (tier, ds, file_key) FROM staged_rows)
SELECT id, updated_at AS valid_from, (SELECT min(n.updated_at) FROM v n WHERE n.id = v.id AND n.updated_at > v.updated_at) AS valid_to,
       status, plan, country, parent_id, site_id, credit, label
FROM v WHERE id IS NOT NULL AND updated_at IS NOT NULL
"""

DECLARED_TZ_BATCH_SQL = """
SELECT id, CAST(updated_at AS TIMESTAMPTZ) AS updated_at, status, CAST(credit AS DOUBLE) AS credit, tier, label
FROM staged_rows
"""

# Schema files: strict JSON first, quotes swapped only if that fails; readable
# when an array whose elements are all objects with string name and type.
def _schema_entries_sql(bodies: str) -> str:
    return _SCHEMA_ENTRIES_TEMPLATE.replace("{bodies}", bodies)


_SCHEMA_ENTRIES_TEMPLATE = """
WITH p AS (
  SELECT schema_key,
         CASE WHEN json_valid(body) THEN body
              WHEN json_valid(replace(body, '''', '"')) THEN replace(body, '''', '"') END AS j
  FROM ({bodies})),
q AS (
  SELECT schema_key, j,
         CASE WHEN j IS NOT NULL AND json_type(j) = 'ARRAY' THEN
           coalesce(list_bool_and(list_transform(CAST(json_extract(j, '$[*]') AS JSON[]),
             lambda e: json_type(e) = 'OBJECT' AND json_type(e, '$.name') = 'VARCHAR'
                  AND json_type(e, '$.type') = 'VARCHAR')), true)
           ELSE false END AS ok
  FROM p),
good AS (SELECT schema_key, CAST(json_extract(j, '$[*]') AS JSON[]) AS arr FROM q WHERE ok),
rows AS (SELECT schema_key, unnest(range(1, len(arr) + 1)) AS position, arr FROM good)
SELECT schema_key, CAST(position AS INTEGER) AS position, arr[position] ->> 'name' AS name,
       arr[position] ->> 'type' AS type, true AS ok
FROM rows
UNION ALL
SELECT schema_key, NULL, NULL, NULL, false FROM q WHERE NOT ok
"""

SCHEMA_ENTRIES_SQL = _schema_entries_sql("SELECT schema_key, body FROM declared_schemas")

_TYPE_CASES = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in [
    ("int2", "smallint"), ("smallint", "smallint"), ("int4", "int"), ("int", "int"), ("integer", "int"),
    ("int8", "bigint"), ("bigint", "bigint"), ("float4", "float"), ("real", "float"), ("float8", "double"),
    ("float", "double"), ("double precision", "double"), ("bool", "boolean"), ("boolean", "boolean"),
    ("text", "string"), ("varchar", "string"), ("date", "date"), ("timestamp", "timestamp_ntz"),
    ("timestamptz", "timestamp")])

DECLARED_TYPE_MAPPING_SQL = f"""
WITH e AS ({SCHEMA_ENTRIES_SQL}),
a AS (SELECT schema_key, position, name, type,
             NOT regexp_matches(trim(type), '(?i)\\s+not\\s+null\\b') AS nullable,
             regexp_replace(trim(type), '(?i)\\s+not\\s+null\\b', '', 'g') AS t1
      FROM e WHERE ok),
b AS (SELECT *,
             CASE WHEN regexp_matches(t1, '(?i)\\s+default\\s+') THEN
               regexp_replace(regexp_extract(t1, '(?i)\\s+default\\s+(.*?)\\s*$', 1), '^''(.*)''$|^"(.*)"$', '\\1\\2')
             END AS default_value,
             lower(regexp_replace(trim(regexp_replace(t1, '(?i)\\s+default\\s+.*$', '')), '\\s+', ' ', 'g')) AS base
      FROM a),
c AS (SELECT *, replace(base, ' ', '') AS compact FROM b),
d AS (SELECT *,
             TRY_CAST(regexp_extract(compact, '^(?:numeric|decimal)\\((\\d+),(\\d+)\\)$', 1) AS INTEGER) AS p,
             TRY_CAST(regexp_extract(compact, '^(?:numeric|decimal)\\((\\d+),(\\d+)\\)$', 2) AS INTEGER) AS s
      FROM c)
SELECT schema_key, position, name, type AS declared,
       CASE WHEN regexp_matches(compact, '^(numeric|decimal)\\(\\d+,\\d+\\)$') AND p BETWEEN 1 AND 38 AND s <= p
              THEN 'decimal(' || p || ',' || s || ')'
            WHEN regexp_matches(compact, '^(varchar|char)\\(\\d+\\)$') THEN 'string'
            ELSE CASE base {_TYPE_CASES} END END AS engine_type,
       CASE WHEN regexp_matches(compact, '^(varchar|char)\\(\\d+\\)$')
            THEN CAST(regexp_extract(compact, '^(?:varchar|char)\\((\\d+)\\)$', 1) AS INTEGER) END AS byte_limit,
       nullable, default_value
FROM d
"""

_WAREHOUSE_COLUMNS = ("('id', 'bigint'), ('updated_at', 'timestamp_ntz'), ('status', 'string'), "
                      "('plan', 'string'), ('country', 'string'), ('parent_id', 'bigint'), ('site_id', 'int'), "
                      "('credit', 'decimal(12,2)'), ('label', 'string'), ('legacy_code', 'string'), "
                      "('loaded_at', 'timestamp_ntz')")

SCHEMA_AGAINST_WAREHOUSE_SQL = f"""
WITH e AS ({SCHEMA_ENTRIES_SQL}),
readable AS (SELECT DISTINCT schema_key FROM e WHERE ok
             UNION SELECT schema_key FROM declared_schemas
             WHERE schema_key NOT IN (SELECT schema_key FROM e)),
m AS ({DECLARED_TYPE_MAPPING_SQL}),
d AS (SELECT schema_key, lower(name) AS column_name, engine_type AS declared_type FROM m
      QUALIFY row_number() OVER (PARTITION BY schema_key, lower(name) ORDER BY position) = 1),
t AS (SELECT r.schema_key, v.column_name, v.table_type
      FROM readable r, (VALUES {_WAREHOUSE_COLUMNS}) AS v(column_name, table_type))
SELECT coalesce(d.schema_key, t.schema_key) AS schema_key, coalesce(d.column_name, t.column_name) AS column_name,
       CASE WHEN d.column_name IS NOT NULL AND t.column_name IS NOT NULL THEN 'both'
            WHEN d.column_name IS NOT NULL THEN 'new' ELSE 'missing' END AS status,
       d.declared_type, t.table_type,
       d.column_name IS NOT NULL AND t.column_name IS NOT NULL
         AND coalesce(d.declared_type <> t.table_type, true) AS type_differs
FROM d FULL JOIN t ON d.schema_key = t.schema_key AND d.column_name = t.column_name
"""

_HAS_FK_FIELDS = ("(x ->> 'column_name') IS NOT NULL AND (x ->> 'reftable') IS NOT NULL "
                  "AND (x ->> 'ref_column') IS NOT NULL")

_SPEC_BODIES = """
  SELECT schema_key, body FROM declared_schemas
  UNION ALL
  SELECT 'spec:' || spec_id, origin_schema FROM load_specs
  WHERE lower(schema_location) = 'local' AND origin_schema IS NOT NULL
"""

LOAD_SPEC_CHECKS_SQL = f"""
WITH bodies AS ({_SPEC_BODIES}),
e AS ({_schema_entries_sql("SELECT * FROM bodies")}),
okf AS (SELECT schema_key, bool_and(ok) AS ok FROM e GROUP BY schema_key
        UNION ALL SELECT schema_key, true FROM bodies WHERE schema_key NOT IN (SELECT schema_key FROM e)),
names AS (SELECT schema_key, list(lower(name)) AS names FROM e WHERE ok GROUP BY schema_key),
s AS (SELECT *, CASE WHEN lower(schema_location) = 'local' THEN 'spec:' || spec_id ELSE origin_schema END AS lookup
      FROM load_specs),
j AS (SELECT s.*, okf.ok AS schema_ok, coalesce(names.names, []) AS names
      FROM s LEFT JOIN okf ON okf.schema_key = s.lookup LEFT JOIN names ON names.schema_key = s.lookup),
k AS (SELECT *,
        CASE WHEN json_valid(sortkey) AND json_type(sortkey) = 'VARCHAR' THEN [sortkey ->> '$']
             WHEN json_valid(sortkey) AND json_type(sortkey) = 'ARRAY'
                  AND coalesce(list_bool_and(list_transform(CAST(json_extract(sortkey, '$[*]') AS JSON[]),
                                                            lambda x: json_type(x) = 'VARCHAR')), true)
             THEN list_transform(CAST(json_extract(sortkey, '$[*]') AS JSON[]), lambda x: x ->> '$') END AS sk,
        coalesce(trim(foreign_key), '') = '' OR (json_valid(foreign_key) AND (
          (json_type(foreign_key) = 'OBJECT' AND (len(json_keys(foreign_key)) = 0
             OR ((foreign_key ->> 'column_name') IS NOT NULL AND (foreign_key ->> 'reftable') IS NOT NULL
                 AND (foreign_key ->> 'ref_column') IS NOT NULL)))
          OR (json_type(foreign_key) = 'ARRAY' AND coalesce(list_bool_and(list_transform(
             CAST(json_extract(foreign_key, '$[*]') AS JSON[]),
             lambda x: json_type(x) = 'OBJECT' AND {_HAS_FK_FIELDS})), true)))) AS fk_ok
      FROM j)
SELECT spec_id, error IS NULL AS valid, error FROM (
  SELECT spec_id, CASE
    WHEN lower(load_type) NOT IN ('append', 'rebuild', 'truncate', 'upsert') THEN 'load_type'
    WHEN lower(schema_location) NOT IN ('s3', 'local') THEN 'schema_location'
    WHEN sk IS NULL THEN 'sortkey'
    WHEN NOT fk_ok THEN 'foreign_key'
    WHEN distkey IS NOT NULL AND contains(distkey, ',') THEN 'distkey'
    WHEN lower(sort_type) NOT IN ('compound', 'interleaved') THEN 'sort_type'
    WHEN origin_schema IS NULL OR NOT coalesce(schema_ok, false) THEN 'schema'
    WHEN lower(load_type) = 'upsert' AND (coalesce(trim(primary_key), '') = ''
                                         OR coalesce(trim(incremental_key), '') = '') THEN 'keys'
    WHEN NOT coalesce(list_bool_and(list_transform(list_filter(sk, lambda x: x <> ''),
                                                   lambda x: list_contains(names, lower(x)))), true)
      THEN 'sortkey_column'
  END AS error FROM k)
"""
