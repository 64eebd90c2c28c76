"""Landing-zone jobs against their equivalent SQL (DuckDB) on the shared tables."""

from __future__ import annotations

import os

import pytest

from quayside.jobs import zone, zone_sql
from tests.bags import bag, duck

PAIRS = [
    (zone.scan_prefix, zone_sql.ACCOUNT_LINES_UNDER_PREFIX_SQL),
    (zone.scan_json_auto, zone_sql.GOOD_JSON_ROWS_SQL),
    (zone.quarantine_bad_lines, zone_sql.BAD_JSON_LINES_SQL),
    (zone.load_reconciliation, zone_sql.JSON_OBJECT_RECONCILIATION_SQL),
    (zone.parse_time_auto, zone_sql.UPDATED_AT_READINGS_SQL),
    (zone.scan_run_partition, zone_sql.RUN_DATE_ROWS_SQL),
    (zone.detect_new_files, zone_sql.NEW_PARQUET_OBJECTS_SQL),
    (zone.find_missed_updates, zone_sql.MISSED_UPDATES_SQL),
    (zone.build_account_history, zone_sql.ACCOUNT_HISTORY_SQL),
    (zone.late_arrivals, zone_sql.LATE_OBJECTS_SQL),
    (zone.truncate_document_text, zone_sql.DOCUMENT_TEXT_CUT_SQL),
    (zone.truncate_columns, zone_sql.LABEL_CUT_SQL),
    (zone.check_varchar_widths, zone_sql.OVERWIDTH_COUNTS_SQL),
    (zone.enforce_not_null, zone_sql.NOT_NULL_VIOLATIONS_SQL),
    (zone.fill_target, zone_sql.BATCH_AS_TARGET_COLUMNS_SQL),
    (zone.audit_primary_key, zone_sql.REPEATED_ACCOUNT_IDS_SQL),
    (zone.audit_composite_key, zone_sql.REPEATED_BATCH_VERSIONS_SQL),
    (zone.audit_lineitem_keys, zone_sql.REPEATED_LINEITEM_ORDERS_SQL),
    (zone.audit_foreign_keys, zone_sql.ACCOUNT_ORPHANS_SQL),
    (zone.zorder_value, zone_sql.ZORDER_OF_SITE_AND_CREDIT_SQL),
    (zone.delete_superseded, zone_sql.UPSERT_SURVIVORS_SQL),
    (zone.superseded_target_rows, zone_sql.UPSERT_SUPERSEDED_SQL),
    (zone.drop_stale, zone_sql.UPSERT_ENTERING_SQL),
    (zone.rejected_stale_rows, zone_sql.UPSERT_REJECTED_SQL),
    (zone.append_staged, zone_sql.UPSERT_RESULT_SQL),
    (zone.upsert_outcome_counts, zone_sql.UPSERT_COUNTS_SQL),
    (zone.scan_declared_schema, zone_sql.DECLARED_TZ_BATCH_SQL),
    (zone.scan_with_options, zone_sql.DELIMITED_EXPORT_ROWS_SQL),
    (zone.read_schema_files, zone_sql.SCHEMA_ENTRIES_SQL),
    (zone.map_declared_types, zone_sql.DECLARED_TYPE_MAPPING_SQL),
    (zone.schema_diff, zone_sql.SCHEMA_AGAINST_WAREHOUSE_SQL),
    (zone.validate_load_specs, zone_sql.LOAD_SPEC_CHECKS_SQL),
]


def folders(data_dir: str) -> list[str]:
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        out.append(os.path.join(data_dir, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_job_matches_sql(spark, data_dir, job, sql):
    for folder in folders(data_dir):
        got = bag(tuple(r) for r in job(spark, folder).collect())
        expected = bag(duck(folder).execute(sql).fetchall())
        assert got == expected, folder


def test_approximate_jobs_are_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    con = duck(folder)
    for r in zone.approx_column_stats(spark, folder).collect():
        exact = con.execute(f'SELECT count(DISTINCT "{r["column_name"]}") FROM staged_rows').fetchone()[0]
        assert abs(r["approx_distinct"] - exact) <= 0.05 * max(exact, 1)
    for r in zone.quantile_bins(spark, folder).collect():
        values = [v[0] for v in con.execute(
            f'SELECT CAST("{r["column_name"]}" AS DOUBLE) v FROM warehouse_rows '
            f'WHERE "{r["column_name"]}" IS NOT NULL ORDER BY v').fetchall()]
        n, q = len(values), r["q"]
        lo = values[max(0, int((q / 16 - 0.01) * n))]
        hi = values[min(n - 1, -(-int((q / 16 + 0.01) * n * 1000) // 1000))]
        assert lo <= r["boundary"] <= hi


def test_scan_with_options_fails_on_malformed_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    assert zone.scan_with_options(spark, folder).count() == 0
    with pytest.raises(Exception):
        zone.scan_with_options(spark, folder, on_malformed="fail").collect()


def test_delimited_rows_match_sql(spark, data_dir):
    for folder in folders(data_dir) + [os.path.join(data_dir, "sf0.01")]:
        got = bag(tuple(r) for r in zone.Zone(spark, folder).csv_rows().collect())
        expected = bag(duck(folder).execute(zone_sql.CSV_ROWS_SQL).fetchall())
        assert got == expected, folder
