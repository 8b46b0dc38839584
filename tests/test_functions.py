import datetime as dt

import pytest
from pyspark.sql import functions as F

from quibble.functions import (
    day_start,
    epoch_or_text_timestamp,
    extension,
    hours_crossed,
    lenient_date,
    lenient_timestamp,
    normalized_label,
    path_segment,
    strict_date,
    strict_timestamp,
    strict_whole_number,
    title_case,
)


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_title_case_delimiters_and_apostrophe(spark):
    cases = {
        "mary-jane o'NEIL": "Mary-Jane O'neil",
        "billing/PAYMENT_issue": "Billing/Payment_Issue",
        " EFE OGUNLEYE  ": " Efe Ogunleye  ",
        "łucja müller": "Łucja Müller",
        "a.b,c(d)e[f]g{h}i<j>k|l": "A.B,C(D)E[F]G{H}I<J>K|L",
        "1st floor": "1st Floor",
        "": "",
    }
    df = one_column(spark, list(cases) + [None])
    got = dict(df.select("v", title_case(F.col("v")).alias("t")).collect())
    assert got.pop(None) is None
    assert got == cases


def test_title_case_is_idempotent(spark):
    df = one_column(spark, ["mary-jane o'NEIL", "SIM CARD issue"])
    once = df.select(title_case(F.col("v")).alias("v"))
    twice = once.select(title_case(F.col("v")).alias("v"))
    assert once.collect() == twice.collect()


def test_lenient_timestamp(spark):
    cases = {
        "2024-01-01 07:12:33": dt.datetime(2024, 1, 1, 7, 12, 33),
        "2024-01-01T07:26:32": dt.datetime(2024, 1, 1, 7, 26, 32),
        "2024-01-01T17:12:35.000Z": dt.datetime(2024, 1, 1, 17, 12, 35),
        "": None,
        "not a date": None,
        "N/A": None,
        "2025-02-30 00:00:00": None,
        "01/31/2025 10:00": None,
        " 2024-01-01 07:12:33": None,
    }
    df = one_column(spark, list(cases))
    got = dict(df.select("v", lenient_timestamp(F.col("v")).alias("t")).collect())
    assert got == cases


def test_lenient_date(spark):
    df = one_column(spark, ["2024-01-05", "05/01/2024", "2024-02-30", ""])
    got = [r.d for r in df.select(lenient_date(F.col("v")).alias("d")).collect()]
    assert got == [dt.date(2024, 1, 5), None, None, None]


def test_epoch_digits_by_magnitude(spark):
    expected = dt.datetime(2025, 1, 1, 10, 0)
    values = ["1735725600", "1735725600000", "1735725600000000", "1735725600000000000"]
    df = one_column(spark, values + ["2024-06-20 02:00:10.624763"])
    got = [r.t for r in df.select(epoch_or_text_timestamp(F.col("v")).alias("t")).collect()]
    assert got[:4] == [expected] * 4
    assert got[4] == dt.datetime(2024, 6, 20, 2, 0, 10, 624763)


def test_whole_number_rounds_half_away_from_zero(spark):
    df = one_column(spark, ["7.5", "-7.5", "1234.0", "12", None])
    got = [r.n for r in df.select(strict_whole_number(F.col("v"), "n").alias("n")).collect()]
    assert got == [8, -8, 1234, 12, None]


@pytest.mark.parametrize(
    "expr",
    [
        lambda c: strict_whole_number(c, "agent_id"),
        lambda c: strict_date(c, "signup_date"),
        lambda c: strict_timestamp(c, "call_start_time"),
    ],
)
def test_strict_casts_fail_the_job(spark, expr, scratch):
    df = one_column(spark, ["abc"])
    with pytest.raises(Exception, match="cannot cast value"):
        df.select(expr(F.col("v")).alias("x")).write.mode("overwrite").parquet(scratch)


def test_strict_empty_string_fails(spark, scratch):
    df = one_column(spark, [""])
    with pytest.raises(Exception, match="cannot cast value"):
        df.select(strict_timestamp(F.col("v"), "t").alias("x")).write.mode("overwrite").parquet(scratch)


def test_hours_crossed_counts_boundaries(spark):
    rows = [
        ("2024-01-01 10:59:00", "2024-01-01 11:01:00", 1),
        ("2024-01-01 10:01:00", "2024-01-01 10:59:00", 0),
        ("2024-01-01 10:00:00", "2024-01-02 10:59:00", 24),
        ("2024-01-01 10:59:00", "2024-01-02 11:00:00", 25),
        ("2024-01-02 11:01:00", "2024-01-02 10:59:00", -1),
        ("2024-01-02 11:01:00", None, None),
    ]
    df = spark.createDataFrame(rows, "a string, b string, h long").select(
        F.col("a").cast("timestamp_ntz").alias("a"), F.col("b").cast("timestamp_ntz").alias("b"), "h"
    )
    for r in df.select(hours_crossed(F.col("a"), F.col("b")).alias("got"), "h").collect():
        assert r.got == r.h


def test_day_start_keeps_ntz(spark):
    df = spark.createDataFrame([("2024-01-01 10:59:00",)], "a string").select(F.col("a").cast("timestamp_ntz").alias("a"))
    out = df.select(day_start(F.col("a")).alias("d"))
    assert out.schema["d"].dataType.typeName() == "timestamp_ntz"
    assert out.first().d == dt.datetime(2024, 1, 1)


def test_path_helpers_and_labels(spark):
    df = spark.createDataFrame([("raw/customers/2024-01-02/dc001/a.PARQUET", "  Billing ")], "p string, s string")
    r = df.select(path_segment(F.col("p"), 2).alias("src"), extension(F.col("p")).alias("ext"),
                  normalized_label(F.col("s")).alias("lab")).first()
    assert (r.src, r.ext, r.lab) == ("customers", "parquet", "billing")
