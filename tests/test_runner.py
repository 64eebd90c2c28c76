"""The configured-load runner on a small hand-made landing zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quayside.jobs import runner
from quayside.jobs.runner import run_load_specs
from quayside.operators.load import read_table

SCHEMA = '[{"name": "id", "type": "int8"}, {"name": "updated_at", "type": "timestamp"}, {"name": "name", "type": "varchar(4)"}]'
SPEC_COLUMNS = ("spec_id bigint, namespace string, table_name string, s3_bucket string, s3_key string, "
                "origin_schema string, schema_location string, load_type string, primary_key string, "
                "incremental_key string, distkey string, sortkey string, sort_type string, "
                "foreign_key string, copy_params array<string>")


def write_zone(spark, folder):
    t = dt.datetime(2024, 1, 2, 3, 0, 0)
    files = [("in/json/ds=2024-01-01/a.json", "b1", "json", None, dt.date(2024, 1, 1), 10, t, "e1"),
             ("in/json/ds=2024-01-02/b.json", "b1", "json", None, dt.date(2024, 1, 2), 10, t, "e2"),
             ("in/csv/c.csv", "b1", "csv", None, None, 10, t, "e3"),
             ("in/pq/p.parquet", "b1", "parquet", None, None, 10, t, "e4")]
    spark.createDataFrame(files, "file_key string, bucket string, fmt string, compression string, ds date, "
                          "size_bytes bigint, arrived_at timestamp_ntz, etag string") \
        .write.parquet(f"{folder}/landed_files.parquet")
    # Made-up export lines for the test.
    lines = [("in/json/ds=2024-01-01/a.json", 1, '{"id": 1, "updated_at": "2024-01-01", "name": "alpha"}'),
             ("in/json/ds=2024-01-02/b.json", 1, '{"id": 2, "updated_at": "2024-01-02 00:00:00", "name": "b"}'),
             ("in/json/ds=2024-01-02/b.json", 2, "   "),
             ("in/csv/c.csv", 1, "id|updated_at|name"),
             ("in/csv/c.csv", 2, "1|2024-01-05 00:00:00|new"),
             ("in/csv/c.csv", 3, "3|2024-01-01 00:00:00|c")]
    spark.createDataFrame(lines, "file_key string, line_no int, line string").write.parquet(
        f"{folder}/landed_lines.parquet")
    staged = [(7, t, "pq", "in/pq/p.parquet", None)]
    spark.createDataFrame(staged, "id bigint, updated_at timestamp_ntz, name string, file_key string, ds date") \
        .write.parquet(f"{folder}/staged_rows.parquet")
    spark.createDataFrame([("s.json", SCHEMA)], "schema_key string, body string").write.parquet(
        f"{folder}/declared_schemas.parquet")
    base = dict(namespace="z", s3_bucket="b1", origin_schema="s.json", schema_location="s3", primary_key=None,
                incremental_key=None, distkey=None, sortkey='""', sort_type="COMPOUND", foreign_key="{}")
    specs = [
        dict(base, spec_id=1, table_name="j", s3_key="in/json/ds={{ ds }}/", load_type="append",
             copy_params=["JSON 'auto'", "TIMEFORMAT 'auto'", "TRUNCATECOLUMNS"]),
        dict(base, spec_id=2, table_name="j", s3_key="in/csv/", load_type="upsert", primary_key="id",
             incremental_key="updated_at", copy_params=["DELIMITER '|'", "IGNOREHEADER 1", "TIMEFORMAT 'auto'"]),
        dict(base, spec_id=3, table_name="p", s3_key="in/pq/", load_type="rebuild",
             copy_params=["FORMAT AS PARQUET"]),
        dict(base, spec_id=4, table_name="bad", s3_key="in/", load_type="merge", copy_params=[]),
        dict(base, spec_id=5, table_name="none", s3_key="in/none/ds={{ ds }}/", load_type="append",
             copy_params=["JSON 'auto'"]),
        dict(base, spec_id=6, table_name="strict", s3_key="in/csv/", load_type="append", copy_params=["JSON 'auto'"]),
    ]
    names = [c.split()[0] for c in SPEC_COLUMNS.split(", ")]
    spark.createDataFrame([tuple(s[n] for n in names) for s in specs], SPEC_COLUMNS).write.parquet(
        f"{folder}/load_specs.parquet")


def test_runner_loads_every_configured_load(spark, fresh_dir):
    write_zone(spark, f"{fresh_dir}/zone")
    day = lambda n: dt.date(2024, 1, n)
    for _ in range(2):
        # The second time the whole job is repeated under its name, which changes nothing.
        out = run_load_specs(spark, f"{fresh_dir}/zone", f"{fresh_dir}/wh", log_table="z.load_log", repeat_first=True, job="nightly")
        assert {(r["spec_id"], r["run_date"]): (r["outcome"], r["reason"], r["rows_read"]) for r in out.collect()} == {
            (1, day(1)): ("loaded", None, 1), (1, day(2)): ("loaded", None, 1), (2, None): ("loaded", None, 2),
            (3, None): ("loaded", None, 1), (4, None): ("invalid", "load_type", None), (5, None): ("no_data", None, None),
            (6, None): ("failed", "bad_line", None)}
        got = sorted((r["id"], r["name"]) for r in read_table(spark, "z.j").collect())
        assert got == [(1, "new"), (2, "b"), (3, "c")]
        assert [(r["id"], r["name"]) for r in read_table(spark, "z.p").collect()] == [(7, "pq")]
        log = read_table(spark, "z.load_log").drop("table_name").collect()
        assert sorted(map(tuple, log), key=str) == sorted([
            (1, day(1), 1, "append", 1, 0, 1, 1, 1), (1, day(2), 1, "append", 1, 0, 1, 2, 2), (1, day(1), 2, "append", 1, 0, 1, 3, 3),
            (2, None, 1, "upsert", 2, 0, 2, 3, 4), (3, None, 1, "rebuild", 1, 0, 1, 1, 1), (6, None, 1, "append", None, None, 0, 0, 0)], key=str)


def test_loads_of_one_source_share_its_reading(spark, fresh_dir, monkeypatch):
    write_zone(spark, f"{fresh_dir}/zone")
    specs = f"{fresh_dir}/zone/load_specs.parquet"
    twin = spark.createDataFrame(spark.read.parquet(specs).where("spec_id = 2").collect(), SPEC_COLUMNS)
    twin.withColumn("spec_id", F.lit(7).cast("long")).withColumn("table_name", F.lit("twin")).write.mode("append").parquet(specs)
    read, judged_rows = [], runner.judged_rows
    monkeypatch.setattr(runner, "judged_rows", lambda z, spec, bucket, key: read.append(key) or judged_rows(z, spec, bucket, key))
    for name in ("z.j", "z.p", "z.strict", "z.twin"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    out = run_load_specs(spark, f"{fresh_dir}/zone", f"{fresh_dir}/wh")
    assert {r["spec_id"]: (r["outcome"], r["rows_read"]) for r in out.where("spec_id IN (2, 7)").collect()} == {
        2: ("loaded", 2), 7: ("loaded", 2)}
    assert sorted((r["id"], r["name"]) for r in read_table(spark, "z.twin").collect()) == [(1, "new"), (3, "c")]
    # Once for both loads with a delimiter, and once for the one that reads the same objects as JSON.
    assert read.count("in/csv/") == 2
