import datetime as dt

from pyspark.sql import functions as F

from adlake.functions import localtime as lt
from adlake.functions.instants import parse_iso_instant
from adlake.functions.jsonline import is_blank, is_json_object
from adlake.operators.shape import as_instant
from adlake.sources.landing import scan_insight_lines


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_json_object_check(spark):
    cases = {
        '{"a":1}': True,
        '  {"a":1}  \r': True,
        '{"a":1} x': False,
        '{"a":1}{"b":2}': False,
        '{"a":1},{"b":2}': False,
        "[1,2]": False,
        "5": False,
        '{"a":': False,
        '{"a":1}]': False,
        '{"a":1}],[{"b":2}': False,
        '{"a":"}],[{"}': True,
        '{"a":1}} x': False,
        '{"a":1},"b":{"c":2}': False,
        '{"a":1},"line":{"c":2}': False,
        '{"a":1},"quoted":null} x': False,
        '{"a":"tab\t"}': True,
        "{}": True,
        "null": False,
        '"a"': False,
        "": False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r["line"]: r["ok"] for r in df.select("line", is_json_object(F.col("line")).alias("ok")).collect()}
    assert got == cases


def test_blank(spark):
    df = spark.createDataFrame([("",), ("  \t\r",), (" x ",)], "line string")
    assert [r[0] for r in df.select(is_blank(F.col("line"))).collect()] == [True, True, False]


def test_iso_instant_vectors(spark):
    cases = {
        "2025-11-15": dt.datetime(2025, 11, 15),
        "2025-11-15 00:00:00": dt.datetime(2025, 11, 15),
        "2025-11-15T10:00:00+0700": dt.datetime(2025, 11, 15, 3),
        "2025-11-15T10:00:00+07:00": dt.datetime(2025, 11, 15, 3),
        "2025-11-15T10:00:00.5+07:00": dt.datetime(2025, 11, 15, 3, 0, 0, 500000),
        "2025-11-15 10:00:00": dt.datetime(2025, 11, 15, 10),
        "bad": None,
        "1763175600000": None,
        "2025-13-01": None,
        "2025-02-30": None,
        " 2025-11-15": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r["s"]: r["t"] for r in df.select("s", parse_iso_instant("s").alias("t")).collect()}
    assert got == cases


X = "2024-06-02T10:06:55.179Z"


def test_local_time_vectors(spark):
    x = as_instant(X)
    loc = lt.local(x)
    assert one(spark, F.date_format(loc, lt.ISO6)) == "2024-06-02T17:06:55.179000"
    assert one(spark, F.date_format(lt.local(F.timestamp_seconds(F.lit(1717322815))), lt.ISO6)) == "2024-06-02T17:06:55.000000"
    day = lt.day_start(loc)
    assert one(spark, lt.epoch_ms(lt.instant(day))) == 1717261200000
    assert one(spark, lt.epoch_ms(lt.instant(lt.add_units("DAY", 1, day))) - 1) == 1717347599999
    h = lt.hour_start(loc)
    assert one(spark, lt.epoch_ms(lt.instant(h))) == 1717322400000
    assert one(spark, F.date_format(lt.add_units("DAY", -1, h), lt.DAY_FIRST)) == "01/06/2024 17:00:00"
    assert one(spark, F.date_format(lt.add_units("SECOND", 3599, h), lt.DAY_FIRST)) == "02/06/2024 17:59:59"
    assert one(spark, F.date_format(loc, lt.HOUR_KEY)) == "2024/06/02/17"
    assert one(spark, lt.epoch_ms(x)) == 1717322815179
    assert one(spark, F.date_format(lt.utc_wall(x), lt.ZULU)) == "2024-06-02T10:06:55Z"
    assert one(spark, F.date_format(loc, lt.SQL)) == "2024-06-02 17:06:55"


def test_month_bounds_and_shift(spark):
    w = F.lit("2024-02-10 10:00:00").cast("timestamp_ntz")
    assert one(spark, lt.month_first(w)) == dt.datetime(2024, 2, 1, 10)
    assert one(spark, lt.month_last(w)) == dt.datetime(2024, 2, 29, 10)
    jan30 = F.lit("2024-01-30 00:00:00").cast("timestamp_ntz")
    mar31 = F.lit("2024-03-31 00:00:00").cast("timestamp_ntz")
    assert one(spark, lt.shift(jan30, months=1, days=1, plus=True)) == dt.datetime(2024, 3, 1)
    assert one(spark, lt.shift(mar31, months=1, days=1)) == dt.datetime(2024, 2, 28)


def test_off_hours(spark):
    df = spark.createDataFrame([(7,), (8,), (21,), (22,)], "h int")
    assert [r[0] for r in df.select(lt.off_hours(F.col("h"))).collect()] == [True, False, False, True]


def test_numbers_keep_their_text(spark):
    line = r'{"spend":1.50,"clicks":1e3,"reach":10000000.5,"cpm":12345678901234567890.12,"ctr":-0,"campaign_name":"a \"2.50\", [3.10","actions":[{"value":1.10,"t":"x: 4.0"}],"cpc":"7.70"}'
    got = scan_insight_lines(spark.createDataFrame([("o", 1, line)], "object_path string, line_no int, line string")).first()
    assert (got.spend, got.clicks, got.reach, got.cpm, got.ctr, got.cpc) == ("1.50", "1e3", "10000000.5", "12345678901234567890.12", "-0", "7.70")
    assert got.campaign_name == 'a "2.50", [3.10' and got.actions == '[{"value":1.10,"t":"x: 4.0"}]'
