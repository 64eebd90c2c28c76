"""Load modes end to end on small tables, including failed loads."""

from __future__ import annotations

import datetime as dt

import pytest

from quayside.operators import load as loader
from quayside.operators import tables
from quayside.operators.runs import list_paths
from quayside.plans.spec import LoadOptions, LoadSpec, SpecError
from quayside.sources.schema_files import schema_from_pairs

PAIRS = [("id", "int4"), ("updated_at", "timestamp"), ("name", "varchar(4)"), ("tier", "int2")]


def spec_for(spark, fresh_dir, table, load_type, pairs=PAIRS, **kw):
    if load_type == "upsert":
        kw.setdefault("primary_key", ["id"])
        kw.setdefault("incremental_key", "updated_at")
    return LoadSpec("t_load", table, schema_from_pairs(spark, pairs), load_type,
                    options=LoadOptions(truncate_columns=kw.pop("truncate", True), stat_update=False),
                    warehouse_dir=fresh_dir, **kw)


def text_batch(spark, rows):
    return spark.createDataFrame(rows, "id string, updated_at string, name string, tier string")


def rows_of(spark, name):
    return sorted(tuple(r) for r in loader.read_table(spark, name).collect())


def test_append_then_upsert(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "a1", "append")
    loader.load(spark, spec, text_batch(spark, [("1", "2017-01-01", "abcdef", "1"), ("2", "2017-01-01", "x", None)]))
    up = spec_for(spark, fresh_dir, "a1", "upsert")
    loader.load(spark, up, text_batch(spark, [("1", "2017-01-02 00:00:00", "new", "2"),
                                              ("2", "2016-12-31", "old", "3")]))
    got = rows_of(spark, spec.qualified)
    assert [(r[0], r[2]) for r in got] == [(1, "new"), (2, "x")]


def test_failed_load_keeps_rows(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "a2", "append")
    loader.load(spark, spec, text_batch(spark, [("1", "2017-01-01", "a", "1")]))
    before = rows_of(spark, spec.qualified)
    for mode in ("append", "truncate", "upsert", "rebuild"):
        bad = spec_for(spark, fresh_dir, "a2", mode)
        with pytest.raises(Exception):
            loader.load(spark, bad, text_batch(spark, [("x", "2017-01-01", "a", "1")]))
        assert rows_of(spark, spec.qualified) == before


def test_overwidth_fails_without_truncation(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "a3", "append", truncate=False)
    with pytest.raises(Exception):
        loader.load(spark, spec, text_batch(spark, [("1", "2017-01-01", "abcdef", "1")]))


def test_not_null_fails_load(spark, fresh_dir):
    pairs = [("id", "int4 NOT NULL"), ("updated_at", "timestamp"), ("name", "text"), ("tier", "int2 DEFAULT 7")]
    spec = spec_for(spark, fresh_dir, "a4", "append", pairs=pairs)
    with pytest.raises(Exception):
        loader.load(spark, spec, text_batch(spark, [(None, "2017-01-01", "a", "1")]))
    assert rows_of(spark, spec.qualified) == []


def test_truncate_keeps_columns_and_rebuild_replaces_them(spark, fresh_dir):
    first = spec_for(spark, fresh_dir, "a5", "append")
    loader.load(spark, first, text_batch(spark, [("1", "2017-01-01", "a", "1")]))
    narrow = [("id", "int4"), ("extra", "text")]
    batch = spark.createDataFrame([("2", "e")], "id string, extra string")
    loader.load(spark, spec_for(spark, fresh_dir, "a5", "truncate", pairs=narrow), batch)
    assert spark.table(first.qualified).columns == ["id", "updated_at", "name", "tier", "extra"]
    assert rows_of(spark, first.qualified) == [(2, None, None, None, "e")]
    loader.load(spark, spec_for(spark, fresh_dir, "a5", "rebuild", pairs=narrow), batch)
    assert spark.table(first.qualified).columns == ["id", "extra"]


def test_schema_evolution_is_by_name_and_case_insensitive(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "a6", "append")
    loader.load(spark, spec, text_batch(spark, [("1", "2017-01-01", "a", "1")]))
    pairs = [("NAME", "text"), ("ID", "int4"), ("note", "text")]
    batch = spark.createDataFrame([("b", "2", "n")], "name string, id string, note string")
    result = loader.load(spark, spec_for(spark, fresh_dir, "a6", "append", pairs=pairs), batch)
    assert result.added_columns == ["note"]
    assert rows_of(spark, spec.qualified) == [(1, dt.datetime(2017, 1, 1), "a", 1, None),
                                              (2, None, "b", None, "n")]


def test_spec_checks(spark):
    schema = schema_from_pairs(spark, PAIRS)
    for kw, field in ((dict(load_type="merge"), "load_type"), (dict(load_type="upsert"), "keys"),
                      (dict(distkey="a,b"), "distkey"), (dict(sort_type="zorder"), "sort_type"),
                      (dict(sortkey=["nope"]), "sortkey_column")):
        with pytest.raises(SpecError) as err:
            LoadSpec("n", "t", schema, **kw)
        assert err.value.field == field
    assert LoadSpec("N", "T", schema, "UPSERT", primary_key="id", incremental_key="updated_at").load_type == "upsert"


def test_create_table_records_keys_and_widths(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "a7", "upsert", distkey="id", buckets=4, sortkey=["updated_at"])
    assert tables.create_table(spark, spec) is True
    assert tables.create_table(spark, spec) is False
    props = tables.table_properties(spark, spec.qualified)
    assert props["quayside.primary_key"] == '["id"]' and props["quayside.distkey"] == "id"
    cols = {r["column_name"]: r["byte_limit"] for r in tables.describe_columns(spark, spec.qualified).collect()}
    assert cols == {"id": None, "updated_at": None, "name": 4, "tier": None}
    assert tables.bucket_spec(spark, spec.qualified)[0] == 4


def test_added_column_keeps_its_default_in_later_loads(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "defaults", "append", PAIRS[:3])
    loader.load(spark, spec, text_batch(spark, [("1", "2017-01-01", "old", None)]).drop("tier"))
    wider = spec_for(spark, fresh_dir, "defaults", "append", PAIRS[:3] + [("level", "int4 DEFAULT 7")])
    loader.load(spark, wider, text_batch(spark, [("2", "2017-01-01", "new", None)]).drop("tier"))
    loader.load(spark, spec, text_batch(spark, [("3", "2017-01-01", "late", None)]).drop("tier"))
    assert [(r[0], r[3]) for r in rows_of(spark, spec.qualified)] == [(1, None), (2, 7), (3, 7)]


def test_failed_rebuild_publish_keeps_the_old_table(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "kept", "append")
    loader.load(spark, spec, text_batch(spark, [("1", "2017-01-01", "old", "1")]))
    with pytest.raises(Exception):
        tables.publish_table(spark, "t_load.no_such_table", spec.qualified)
    assert [r[2] for r in rows_of(spark, spec.qualified)] == ["old"]


def test_upsert_keeps_every_file_sorted(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "sorted_upsert", "append", sortkey=["updated_at"])
    day = dt.date(2020, 1, 1)
    old = [(str(i), str(day + dt.timedelta(days=i * 37 % 500)), "a", "1") for i in range(500)]
    new = [(str(i), str(day + dt.timedelta(days=600 + i * 13 % 90)), "b", "2") for i in range(0, 600, 3)]
    loader.load(spark, spec, text_batch(spark, old))
    for broadcast in (True, False):
        batch = loader.batch_to_declared(text_batch(spark, new), spec.schema, truncate=True, strict=True,
                                         timeformat_auto=True)
        loader.upsert_rows(spark, spec.qualified, batch, ["id"], "updated_at", broadcast_keys=broadcast)
        assert loader.read_table(spark, spec.qualified).count() == 533
        for file in spark.table(spec.qualified).inputFiles():
            times = [r[0] for r in spark.read.parquet(file).coalesce(1).select("updated_at").collect()]
            assert times == sorted(times)


def test_option_words_are_honoured_or_refused():
    assert LoadOptions.from_copy_params(["DELIMITER '|'", "IGNOREHEADER 3"]).header_lines == 3
    assert LoadOptions.from_copy_params(["COMPUPDATE OFF"]).header_lines == 0
    for words in (["BLANKSASNULL"], ["IGNOREHEADER"]):
        with pytest.raises(SpecError):
            LoadOptions.from_copy_params(words)


def test_old_rows_read_the_default_of_an_added_column(spark, fresh_dir):
    old = spec_for(spark, fresh_dir, "rollout", "append", PAIRS[:3])
    loader.load(spark, old, spark.createDataFrame([("1", None, "a")], "id string, updated_at string, name string"))
    new = spec_for(spark, fresh_dir, "rollout", "append", [*PAIRS[:3], ("tier", "int2 DEFAULT 5")], default_old_rows=True)
    loader.load(spark, new, text_batch(spark, [("2", None, "b", None), ("3", None, "c", "7")]))
    loader.load(spark, old, spark.createDataFrame([("4", None, "d")], "id string, updated_at string, name string"))
    assert {r["id"]: r["tier"] for r in loader.read_table(spark, new.qualified).collect()} == {1: 5, 2: None, 3: 7, 4: 5}


def test_a_stopped_swap_is_put_right_by_the_next_load(spark, fresh_dir):
    spec = spec_for(spark, fresh_dir, "swapped", "append", PAIRS[:1])
    loader.load(spark, spec, spark.createDataFrame([("1",)], "id string"))
    spark.sql(f"ALTER TABLE {spec.qualified} RENAME TO {tables._aside(spec.qualified)}")
    loader.load(spark, spec, spark.createDataFrame([("2",)], "id string"))
    assert rows_of(spark, spec.qualified) == [(1,), (2,)]


def test_repairing_repeated_keys_keeps_the_newest_rows(spark, fresh_dir):
    from quayside.operators.repair import repair_keys

    schema = "id int, updated_at timestamp, name string, tier int"
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, day(1), "old", 1), (1, day(2), "new", 1), (1, day(2), "new", 1), (1, day(2), "New", 1), (1, day(2), "low", 0),
            (1, None, "undated", 9), (2, None, "only", None), (2, None, "only", None), (None, day(1), "x", 1), (None, day(1), "x", 1)]
    location = f"{fresh_dir}/repair/v-1"
    tables.adopt_rows(spark, "t_load.repaired", spark.createDataFrame(rows, schema), location, "t_load", warehouse_dir=fresh_dir)
    assert repair_keys(spark, "t_load.repaired", ["id"], ["updated_at", "tier"], "t_load.repaired_removed") == 5
    kept = [(1, day(2), "new", 1), (1, day(2), "New", 1), (2, None, "only", None), rows[8], rows[9]]
    found = lambda name: sorted(map(str, map(tuple, loader.read_table(spark, name).collect())))
    assert found("t_load.repaired") == sorted(map(str, kept))
    assert sorted(found("t_load.repaired") + found("t_load.repaired_removed")) == sorted(map(str, rows))
    assert repair_keys(spark, "t_load.repaired", ["id"], ["updated_at", "tier"], "t_load.repaired_removed") == 0


def test_a_backfill_leaves_few_table_versions(spark, fresh_dir):
    """However many dates it loads, a backfill leaves the version from before it and its last two."""
    spec = LoadSpec("t_load", "few_versions", schema_from_pairs(spark, [("id", "int4"), ("updated_at", "timestamp")]), "upsert",
                    primary_key=["id"], incremental_key="updated_at", options=LoadOptions(stat_update=False), warehouse_dir=fresh_dir)
    rows = spark.sql("SELECT DATE'2024-01-01' + CAST(id AS INT) AS ds, CAST(id % 3 AS INT) AS id, TIMESTAMP_NTZ'2024-01-01' + make_dt_interval(CAST(id AS INT)) AS updated_at FROM range(5)")
    loader.run_by_date(spark, spec, rows, "ds", "2024-01-01", "2024-01-31", drop=("ds",), keep_versions=False)
    assert len(list_paths(spark, f"{fresh_dir}/t_load.db/few_versions/v-*")) == 3
    assert sorted((r["id"], r["updated_at"].day) for r in loader.read_table(spark, spec.qualified).collect()) == [(0, 4), (1, 5), (2, 3)]
