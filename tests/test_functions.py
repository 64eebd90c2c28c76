"""Column functions: automatic time formats, byte-width cuts, Z-order values."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.functions.text import cut_to_bytes
from quayside.functions.timeparse import parse_time_instant, parse_time_local
from quayside.functions.zorder import interleave


def test_time_formats(spark):
    cases = [
        ("2017-01-02 03:04:05", dt.datetime(2017, 1, 2, 3, 4, 5)),
        ("2017-01-02T03:04:05.123456", dt.datetime(2017, 1, 2, 3, 4, 5, 123456)),
        ("2017-01-02", dt.datetime(2017, 1, 2)),
        ("01/02/2017 03:04:05", dt.datetime(2017, 1, 2, 3, 4, 5)),
        ("20170102 030405", dt.datetime(2017, 1, 2, 3, 4, 5)),
        ("2017-01-02T03:04:05+02:00", dt.datetime(2017, 1, 2, 3, 4, 5)),
        ("junk", None), ("", None), ("2017-02-30", None), ("2017-01-02 25:00:00", None),
        ("2017-01-02T03:04:05.1234567", None), ("2017-1-2", None), (None, None),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(parse_time_local(F.col("s"))).collect()]
    assert got == [e for _, e in cases]


def test_time_instant_applies_offset(spark):
    df = spark.createDataFrame([("2017-01-02T03:04:05+02:00",), ("2017-01-02 03:04:05",),
                                ("2017-01-02T03:04:05-01:30",)], "s string")
    got = [r[0] for r in df.select(F.date_format(parse_time_instant(F.col("s")), "yyyy-MM-dd HH:mm:ss")).collect()]
    assert got == ["2017-01-02 01:04:05", "2017-01-02 03:04:05", "2017-01-02 04:34:05"]


def cut_brute_force(text: str | None, width: int) -> str | None:
    """Brute force: the longest prefix of whole characters within ``width`` bytes."""
    if text is None:
        return None
    out = ""
    for ch in text:
        if len((out + ch).encode("utf-8")) > width:
            break
        out += ch
    return out


def test_cut_examples(spark):
    # "�" at the cut is a real replacement character, kept when it fits.
    values = ["abcdef", "aéé", "日本語", "ab", None, "abc�", "ab�", "a😀b"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(cut_to_bytes(F.col("s"), 4)).collect()]
    assert got == ["abcd", "aé", "日", "ab", None, "abc", "ab", "a"]
    assert got == [cut_brute_force(v, 4) for v in values]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.text(max_size=40), min_size=1, max_size=30), st.integers(min_value=1, max_value=24))
def test_cut_matches_brute_force(spark, texts, width):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(cut_to_bytes(F.col("s"), width)).collect()]
    assert got == [cut_brute_force(t, width) for t in texts]


def test_zorder_examples(spark):
    df = spark.createDataFrame([(0, 1), (1, 0), (2, 3), (3, 3), (255, 255)], "a int, b int")
    got = [r[0] for r in df.select(interleave([F.col("a"), F.col("b")])).collect()]
    assert got == [1, 2, 13, 15, 65535]


FORMATS = [
    lambda d: d.strftime("%Y-%m-%d %H:%M:%S"),
    lambda d: d.strftime("%Y-%m-%dT%H:%M:%S.%f"),
    lambda d: d.strftime("%Y-%m-%dT%H:%M:%S.%f") + "+05:30",
    lambda d: d.strftime("%m/%d/%Y %H:%M:%S"),
    lambda d: d.strftime("%Y%m%d %H%M%S"),
    lambda d: d.strftime("%Y-%m-%d"),
]
EXPECT = [
    lambda d: d.replace(microsecond=0),
    lambda d: d,
    lambda d: d,
    lambda d: d.replace(microsecond=0),
    lambda d: d.replace(microsecond=0),
    lambda d: d.replace(hour=0, minute=0, second=0, microsecond=0),
]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.datetimes(min_value=dt.datetime(1000, 1, 1), max_value=dt.datetime(9999, 12, 31)),
                min_size=1, max_size=10))
def test_time_formats_round_trip(spark, stamps):
    texts, expected = [], []
    for d in stamps:
        for fmt, exp in zip(FORMATS, EXPECT):
            texts.append(fmt(d))
            expected.append(exp(d))
        texts.append(d.strftime("%Y-%m-%d") + " 24:00:00")
        expected.append(None)
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_time_local(F.col("s"))).collect()]
    assert got == expected


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.datetimes(min_value=dt.datetime(1900, 1, 2), max_value=dt.datetime(2100, 12, 30)),
                          st.integers(-14 * 60, 14 * 60)), min_size=1, max_size=10))
def test_time_instant_applies_random_offsets(spark, cases):
    texts, expected = [], []
    for d, minutes in cases:
        sign = "+" if minutes >= 0 else "-"
        offset = f"{sign}{abs(minutes) // 60:02d}:{abs(minutes) % 60:02d}"
        texts.append(d.strftime("%Y-%m-%dT%H:%M:%S.%f") + offset)
        expected.append((d - dt.timedelta(minutes=minutes)).strftime("%Y-%m-%d %H:%M:%S.%f"))
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    utc = F.date_format(F.from_utc_timestamp(parse_time_instant(F.col("s")), "UTC"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = [r[0] for r in df.select(utc).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == expected
