import datetime as dt

from pyspark.sql import functions as F

from hirewright.functions import normalize_null, parse_utc_timestamp, truncate_to_long, unquote_field


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_exact_and_case_sensitive(spark):
    values = ["", "NA", "N/A", "null", "None", "NaN", "#N/A", "<NA>", " NA", "na", "Null", "x", None, "0"]
    out = _one_col(spark, values, normalize_null)
    assert out == [None, None, None, None, None, None, None, None, " NA", "na", "Null", "x", None, "0"]


def test_numbers_truncate_toward_zero(spark):
    values = ["12", "12.0", "12.7", "-3.5", "+5", "abc", "x12", "1e3", " 12", "12.", "99999999999999999999", "-0.5", None]
    out = _one_col(spark, values, truncate_to_long)
    assert out == [12, 12, 12, -3, 5, None, None, None, None, None, None, 0, None]


def test_iso_timestamps_to_utc(spark):
    values = [
        "2021-12-31T23:30:00-05:00",
        "2021-03-01T10:00:00Z",
        "2021-03-01 10:00",
        "2021-03-01",
        "2021-03-01T10:00:00.123456Z",
        "2021-02-30T00:00:00Z",
        "20210105",
        "03/01/2021 10:00",
        "INVALID_DATE",
        "2021-01-01T24:00:00",
        "10:00:00",
    ]
    out = _one_col(spark, values, parse_utc_timestamp)
    assert out[:5] == [
        dt.datetime(2022, 1, 1, 4, 30),
        dt.datetime(2021, 3, 1, 10, 0),
        dt.datetime(2021, 3, 1, 10, 0),
        dt.datetime(2021, 3, 1),
        dt.datetime(2021, 3, 1, 10, 0, 0, 123456),
    ]
    assert out[5:] == [None] * 6


def test_timestamps_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        out = _one_col(spark, ["2021-06-01T10:00:00+02:00", "2021-06-01"], parse_utc_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out == [dt.datetime(2021, 6, 1, 8, 0), dt.datetime(2021, 6, 1, 0, 0)]


def test_unquote(spark):
    values = ['"a, b"', '"say ""hi"""', '""', 'plain', ' spaced ', '"', '']
    out = _one_col(spark, values, unquote_field)
    assert out == ["a, b", 'say "hi"', None, "plain", " spaced ", '"', None]
