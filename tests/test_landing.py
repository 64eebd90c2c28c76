"""Landed lines: JSON-lines rules and positional delimited rows."""

from __future__ import annotations

import gzip
import os

import pytest
from quayside.sources.landing import fail_on_malformed, parse_delimited_lines, parse_json_lines
from quayside.sources.schema_files import schema_from_pairs

PAIRS = [("id", "int8"), ("updated_at", "timestamp"), ("status", "varchar(4)"), ("credit", "numeric(12,2)")]


def lines(spark, texts, key="k.json"):
    return spark.createDataFrame([(key, i + 1, t) for i, t in enumerate(texts)],
                                 "file_key string, line_no int, line string")


def test_json_line_rules(spark):
    # Made-up export lines covering the accepted and rejected shapes.
    texts = [
        '{"id": 1, "updated_at": "2024-01-15 03:04:05", "status": "active", "credit": "1.50"}',
        '  {"credit": 2, "id": "2", "extra": true}\r',
        '{"id": 3, "Status": "x", "updated_at": null}',
        "   ", "﻿", "",
        '{"id": 4',
        '{"id": 5} trailing',
        "[]", "null", "<html><body>503</body></html>",
        '{"id": "abc", "updated_at": "2024-01-01"}',
        '{"id": 7, "updated_at": "n/a"}',
        '{"id": 8, "updated_at": ""}',
        '{"id": 9, "status": "toolong"}',
    ]
    schema = schema_from_pairs(spark, PAIRS)
    got = {r["line_no"]: r for r in parse_json_lines(lines(spark, texts), schema).collect()}
    outcome = {n: (got[n]["outcome"], got[n]["reason"], got[n]["column"]) for n in got}
    assert outcome[1] == ("good", None, None)
    assert outcome[2] == ("good", None, None) and got[2]["id"] == 2 and float(got[2]["credit"]) == 2.0
    assert outcome[3] == ("good", None, None) and got[3]["status"] is None
    assert [outcome[n][0] for n in (4, 5, 6)] == ["blank"] * 3
    assert [outcome[n] for n in (7, 8, 9, 10, 11)] == [("bad", "not_json", None)] * 5
    assert outcome[12] == ("bad", "bad_value", "id")
    assert outcome[13] == ("bad", "bad_value", "updated_at")
    assert outcome[14] == ("bad", "bad_value", "updated_at")
    assert outcome[15] == ("good", None, None) and got[15]["status"] == "toolong"
    cut = {r["line_no"]: r for r in parse_json_lines(lines(spark, texts), schema, truncate=True).collect()}
    assert cut[15]["status"] == "tool"


def test_delimited_rows(spark):
    schema = schema_from_pairs(spark, PAIRS)
    texts = ["id|updated_at|status|credit", "1|2024-01-15|ok|1.5", "2||x|", "3|2024-01-15|short"]
    parsed = parse_delimited_lines(lines(spark, texts, "k.csv"), schema, sep="|", header_lines=1)
    got = {r["line_no"]: r for r in parsed.collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2]["malformed"] is None and got[3]["updated_at"] is None and got[3]["credit"] is None
    assert got[4]["malformed"] == "field_count"
    with pytest.raises(Exception):
        fail_on_malformed(parsed).collect()
    assert fail_on_malformed(parsed.where("line_no < 4")).count() == 2
