"""Corrections of a loaded table: enforced foreign keys, withdrawn loads, changed column types."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quayside.operators import load as loader
from quayside.operators import tables
from quayside.operators.integrity import enforce_foreign_keys
from quayside.operators.retype import migrate_types
from quayside.sources.schema_files import schema_from_pairs


def found(spark, name):
    return sorted(map(str, map(tuple, loader.read_table(spark, name).collect())))


def orphans_by_round(rows, sites):
    """Rows (id, parent, site) and the round in which each goes, by plain repetition."""
    left, out, n = list(rows), [], 0
    while True:
        ids, n = {r[0] for r in left}, n + 1
        gone = [r for r in left if (r[1] is not None and r[1] not in ids) or (r[2] is not None and r[2] not in sites)]
        if not gone:
            return left, out
        out += [(*r, n) for r in gone]
        left = [r for r in left if r not in gone]


@pytest.mark.parametrize("seed", [0, 1])
def test_orphans_go_in_rounds(spark, fresh_dir, seed):
    chosen = random.Random(seed)
    chain = [(100 + i, 99 + i, 1) for i in range(6)]
    circle = [(200, 201, 1), (201, 200, None), (202, 202, 1), (203, 200, 1)]
    rows = chain + circle + [(None, 104, 1), (None, None, None), (103, None, 1), (5, None, 9), (5, None, 1), (6, 5, 1), (6, 5, 1)]
    rows += [(chosen.randrange(30, 60), chosen.choice([None, *range(30, 64)]), chosen.choice([1, 1, 1, 2, 9])) for _ in range(30)]
    name, side = f"t_fix.rows{seed}", f"t_fix.orphans{seed}"
    tables.adopt_rows(spark, name, spark.createDataFrame(rows, "id int, parent int, site int"), f"{fresh_dir}/rows/v-1", "t_fix", warehouse_dir=fresh_dir)
    sites = spark.createDataFrame([(1,), (2,), (None,)], "site int")
    for _ in range(2):
        enforce_foreign_keys(spark, name, "id", "parent", [("site", sites, "site")], side, run="keys-1")
    kept, gone = orphans_by_round(rows, {1, 2})
    assert found(spark, name) == sorted(map(str, kept)) and found(spark, side) == sorted(map(str, gone))
    assert max(g[3] for g in gone) >= 3


def test_columns_take_their_declared_types(spark, fresh_dir):
    name = "t_fix.retyped"
    rows = spark.sql("""SELECT * FROM VALUES (1L, TIMESTAMP_NTZ'2024-03-31 02:30:00.123456', 1.10BD, 'é'), (2L, NULL, NULL, NULL), (2L, NULL, NULL, NULL)
                        AS t(id, at, credit, extra)""")
    tables.adopt_rows(spark, name, rows, f"{fresh_dir}/retyped/v-1", "t_fix", {tables.PROP_PREFIX + "sortkey": '["id"]'}, warehouse_dir=fresh_dir)
    declared = schema_from_pairs(spark, [("id", "int4"), ("at", "timestamptz"), ("credit", "float8"), ("tier", "int2")])
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        # This local time does not exist in Berlin.
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        assert migrate_types(spark, name, declared) and not migrate_types(spark, name, declared)
        got = loader.read_table(spark, name)
        assert [f.dataType.simpleString() for f in got.schema] == ["int", "timestamp", "double", "string", "smallint"]
        values = sorted(map(tuple, got.selectExpr("id", "unix_micros(at)", "credit", "extra", "tier").collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert values == [(1, 1711852200123456, 1.1, "é", None), (2, None, None, None, None), (2, None, None, None, None)]
    assert tables.describe(spark, name).sortkey == ["id"]


def test_a_value_that_does_not_fit_leaves_the_table(spark, fresh_dir):
    name = "t_fix.unfit"
    tables.adopt_rows(spark, name, spark.sql("SELECT 1L AS id UNION ALL SELECT 3000000000L"), f"{fresh_dir}/unfit/v-1", "t_fix", warehouse_dir=fresh_dir)
    with pytest.raises(Exception, match="does not fit int"):
        migrate_types(spark, name, schema_from_pairs(spark, [("id", "int4")]))
    assert found(spark, name) == ["(1,)", "(3000000000,)"]
