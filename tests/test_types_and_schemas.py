"""Declared types and schema files."""

from __future__ import annotations

import pytest

from quayside.sources.schema_files import map_declared_types, read_schema_files, resolve_schema, schema_from_pairs


def bodies(spark, items):
    return spark.createDataFrame(items, "schema_key string, body string")


def test_type_mapping(spark):
    pairs = [("a", "int2"), ("b", "INT4 NOT NULL"), ("c", "bigint"), ("d", "real"), ("e", "double precision"),
             ("f", "float"), ("g", "numeric(12, 2)"), ("h", "VARCHAR(16) DEFAULT 'active'"), ("i", "char(2)"),
             ("j", "text"), ("k", "varchar"), ("l", "date"), ("m", "timestamp"), ("n", "timestamptz"),
             ("o", "bool"), ("p", "int2 DEFAULT 0"), ("q", "geometry"), ("r", "decimal(40,2)")]
    text = "[" + ", ".join(f'{{"name": "{n}", "type": "{t}"}}' for n, t in pairs) + "]"
    rows = {r["name"]: r for r in map_declared_types(bodies(spark, [("s", text)])).collect()}
    expect = {"a": "smallint", "b": "int", "c": "bigint", "d": "float", "e": "double", "f": "double",
              "g": "decimal(12,2)", "h": "string", "i": "string", "j": "string", "k": "string", "l": "date",
              "m": "timestamp_ntz", "n": "timestamp", "o": "boolean", "p": "smallint", "q": None, "r": None}
    assert {k: rows[k]["engine_type"] for k in expect} == expect
    assert rows["b"]["nullable"] is False and rows["a"]["nullable"] is True
    assert rows["h"]["byte_limit"] == 16 and rows["h"]["default_value"] == "active"
    assert rows["i"]["byte_limit"] == 2 and rows["k"]["byte_limit"] is None
    assert rows["p"]["default_value"] == "0"


def test_schema_file_reading(spark):
    items = [
        ("good", '[{"name": "_id", "type": "int4"}, {"name": "ts", "type": "timestamp"}]'),
        ("single", "[{'name': 'id', 'type': 'int8'}]"),
        ("apostrophe", "[{'name': 'owner's_note', 'type': 'text'}]"),
        ("json_apostrophe", '[{"name": "owner\'s_note", "type": "text"}]'),
        ("dup", '[{"name": "a", "type": "int4"}, {"name": "a", "type": "text"}]'),
        ("object", '{"name": "id", "type": "int4"}'),
        ("broken", '[{"name": "id", "type": '),
        ("empty", "[]"),
        ("missing_type", '[{"name": "id"}]'),
    ]
    rows = read_schema_files(bodies(spark, items)).collect()
    by_key = {}
    for r in rows:
        by_key.setdefault(r["schema_key"], []).append(r)
    assert [(r["position"], r["name"], r["type"]) for r in sorted(by_key["good"], key=lambda r: r["position"])] == \
        [(1, "_id", "int4"), (2, "ts", "timestamp")]
    assert by_key["single"][0]["ok"] and by_key["single"][0]["name"] == "id"
    assert by_key["json_apostrophe"][0]["name"] == "owner's_note"
    assert len(by_key["dup"]) == 2
    for bad in ("apostrophe", "object", "broken", "missing_type"):
        assert [(r["position"], r["name"], r["ok"]) for r in by_key[bad]] == [(None, None, False)]
    assert "empty" not in by_key


def test_resolve_schema_keeps_first_repeated_name(spark):
    df = bodies(spark, [("k", '[{"name": "a", "type": "int4"}, {"name": "A", "type": "text"}]')])
    schema = resolve_schema(df, "k")
    assert schema.names == ["a"] and schema.columns[0].engine_type == "int"


def test_resolve_schema_rejects_unknown_type(spark):
    with pytest.raises(ValueError):
        schema_from_pairs(spark, [("shape", "geometry")])
