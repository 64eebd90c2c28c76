"""Configured-load checks and incremental file loads across restarts."""

from __future__ import annotations

import pytest

from quayside.operators import load as loader
from quayside.plans.catalog import validate_specs
from quayside.plans.spec import LoadOptions, LoadSpec
from quayside.sources.schema_files import DeclaredSchema

SPEC_COLUMNS = ("spec_id bigint, namespace string, table_name string, s3_bucket string, s3_key string, "
                "origin_schema string, schema_location string, load_type string, primary_key string, "
                "incremental_key string, distkey string, sortkey string, sort_type string, "
                "foreign_key string, copy_params array<string>")


def test_validate_specs_reports_first_problem(spark):
    schemas = spark.createDataFrame([("s.json", '[{"name": "id", "type": "int8"}, {"name": "ts", "type": "timestamp"}]')],
                                    "schema_key string, body string")
    base = dict(namespace="n", table_name="t", s3_bucket="b", s3_key="k/", origin_schema="s.json",
                schema_location="s3", load_type="append", primary_key=None, incremental_key=None, distkey=None,
                sortkey='"ts"', sort_type="COMPOUND", foreign_key="{}", copy_params=[])
    cases = {
        1: {}, 2: {"load_type": "merge"}, 3: {"schema_location": "gcs"}, 4: {"sortkey": "42"},
        5: {"foreign_key": '"site_id"'}, 6: {"distkey": "a,b"}, 7: {"sort_type": "zorder"},
        8: {"origin_schema": "missing.json"}, 9: {"load_type": "UPSERT"}, 10: {"sortkey": '["nope"]'},
        11: {"schema_location": "Local", "origin_schema": '[{"name": "id", "type": "int8"}]', "sortkey": '""'},
        12: {"foreign_key": '[{"column_name": "a", "reftable": "r", "ref_column": "c"}]'},
        13: {"foreign_key": '{"column_name": "a"}'},
    }
    rows = [tuple({**base, **v, "spec_id": k}[c.split()[0]] for c in SPEC_COLUMNS.split(", ")) for k, v in cases.items()]
    specs = spark.createDataFrame(rows, SPEC_COLUMNS)
    got = {r["spec_id"]: r["error"] for r in validate_specs(specs, schemas).collect()}
    assert got == {1: None, 2: "load_type", 3: "schema_location", 4: "sortkey", 5: "foreign_key", 6: "distkey",
                   7: "sort_type", 8: "schema", 9: "keys", 10: "sortkey_column", 11: None, 12: None,
                   13: "foreign_key"}


def test_named_loads_count_once_in_every_mode(spark, fresh_dir):
    """A repeat is recognised even after another load replaced the table's rows."""
    schema = spark.createDataFrame([], "id bigint, v bigint").schema
    rows = lambda *r: spark.createDataFrame(list(r), schema)
    for mode in ("append", "truncate", "rebuild", "upsert"):
        spec = LoadSpec("t_stream", f"named_{mode}", DeclaredSchema.from_struct(schema), mode, options=LoadOptions(stat_update=False),
                        warehouse_dir=f"{fresh_dir}/named", primary_key=["id"], incremental_key="v")
        loader.load(spark, spec, rows((1, 1)), typed=True)
        assert not loader.load(spark, spec, rows((2, 2)), typed=True, run="first").repeated
        after = sorted(map(tuple, loader.read_table(spark, spec.qualified).collect()))
        assert loader.load(spark, spec, rows((2, 2)), typed=True, run="first").repeated
        assert sorted(map(tuple, loader.read_table(spark, spec.qualified).collect())) == after
        other = LoadSpec("t_stream", spec.table, spec.schema, "truncate", options=spec.options, warehouse_dir=spec.warehouse_dir)
        loader.load(spark, other, rows((3, 3)), typed=True)
        assert loader.load(spark, spec, rows((2, 2)), typed=True, run="first").repeated
        assert [tuple(r) for r in loader.read_table(spark, spec.qualified).collect()] == [(3, 3)]
