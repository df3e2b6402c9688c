"""Column functions against plain-Python equivalents on generated values."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import ROUND_HALF_EVEN, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakeworks.functions.keys import hash_key, surrogate_key
from lakeworks.functions.parsing import decimal_number, digits_to_long, strict_date
from lakeworks.functions.timeparts import round_half_even_div, utc_date


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=10**15), min_size=1, max_size=200), st.sampled_from([2, 3, 7, 100, 36_000_000]))
def test_round_half_even_division(spark, values, d):
    df = spark.createDataFrame([(v,) for v in values], "n BIGINT")
    got = [r.q for r in df.select(round_half_even_div(F.col("n"), d).alias("q")).collect()]
    want = [int((Decimal(v) / Decimal(d)).quantize(Decimal(1), rounding=ROUND_HALF_EVEN)) for v in values]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-(10**15), max_value=4 * 10**15), min_size=1, max_size=200))
def test_utc_date_of_instants(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "us BIGINT")
    got = [r.d for r in df.select(utc_date(F.timestamp_micros("us")).alias("d")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    assert got == [(epoch + dt.timedelta(microseconds=m)).date() for m in micros]


def _strict(text):
    if text is None or len(text) != 10 or text[4] != "-" or text[7] != "-":
        return None
    if not (text[:4] + text[5:7] + text[8:]).isdigit():
        return None
    try:
        return dt.date(int(text[:4]), int(text[5:7]), int(text[8:]))
    except ValueError:
        return None


DATE_TEXT = st.one_of(
    st.none(),
    st.dates(min_value=dt.date(1000, 1, 1)).map(lambda d: d.isoformat()),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.text(alphabet="0123456789-/ ", max_size=12),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=100))
def test_strict_dates(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.d for r in df.select(strict_date("t").alias("d")).collect()]
    assert got == [_strict(t) for t in texts]


NUMBER_TEXT = st.one_of(
    st.none(),
    st.decimals(min_value=-(10**6), max_value=10**6, places=3, allow_nan=False).map(str),
    st.sampled_from(["", " ", "n/a", "NaN", "1e3", "1.", ".5", " 12.5 ", "+4", "--1", "1.2.3"]),
)


def _number(text):
    import re

    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
        return None
    return Decimal(t)


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=100))
def test_decimal_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    got = [r.v for r in df.select(decimal_number("t").alias("v")).collect()]
    assert [None if g is None else Decimal(g) for g in got] == [_number(t) for t in texts]


def test_digits_to_long_rejects_overflow_and_signs(spark):
    rows = [(" 42 ",), ("9223372036854775807",), ("9223372036854775808",), ("-1",), ("4 2",), (None,)]
    got = [r.v for r in spark.createDataFrame(rows, "t STRING").select(digits_to_long("t").alias("v")).collect()]
    assert got == [42, 9223372036854775807, None, None, None, None]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(max_size=30), min_size=1, max_size=50))
def test_hash_keys_match_sha256(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    rows = df.select(hash_key("t").alias("h"), surrogate_key("t", F.lit("x")).alias("s")).collect()
    assert [r.h for r in rows] == [hashlib.sha256(t.encode("utf-8")).hexdigest() for t in texts]
    assert [r.s for r in rows] == [hashlib.sha256(f"{t}|x".encode("utf-8")).hexdigest() for t in texts]
