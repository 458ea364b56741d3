"""The landing's archive against the objects it was made of."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adlake.sinks import archive

T = [dt.datetime(2026, 10, d) for d in (1, 2, 3)]


@pytest.fixture()
def landing(spark):
    # Equal but for a carriage return, a space, the order of keys and the Unicode form.
    lines = [("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 2, "x\r"), ("b", 3, ""), ("c", 1, " x"), ("gone", 1, "x"), ("gone", 2, "y"), ("c", 2, "é"), ("c", 3, "é")]
    listing = [("b", 1, T[0], T[1]), ("a", 1, T[0], T[1]), ("c", 1, T[0], T[2]), ("empty", 0, T[0], T[0])]
    return (spark.createDataFrame(listing, "object_path string, size_bytes long, created_at timestamp, updated_at timestamp"),
            spark.createDataFrame(lines, "object_path string, line_no int, line string"))


def test_each_line_once_and_every_object_restored(spark, scratch, landing):
    listing, lines = landing
    got = {r.line: tuple(r)[2:] for r in archive.write_archive(listing, lines, f"{scratch}/a").collect()}
    assert got == {
        "x": (4, "a", T[1], T[1]), "x\r": (1, "b", T[1], T[1]), "": (1, "b", T[1], T[1]), " x": (1, "c", T[2], T[2]),
        "y": (1, None, None, None), "é": (1, "c", T[2], T[2]), "é": (1, "c", T[2], T[2]),
    }
    back = archive.restore_objects(spark, f"{scratch}/a")
    assert sorted(map(tuple, back.collect()), key=str) == sorted([*map(tuple, lines.collect()), ("empty", None, None)], key=str)


def test_a_lost_line_is_noticed(spark, scratch, landing):
    listing, lines = landing
    archive.write_archive(listing, lines, f"{scratch}/a")
    with pytest.raises(RuntimeError, match="lacks lines"):
        archive.check_archive(lines.union(lines.limit(1)), spark, f"{scratch}/a")
    with pytest.raises(RuntimeError, match="lacks lines"):
        archive.check_archive(lines.withColumn("line", F.concat("line", F.lit("!"))), spark, f"{scratch}/a")


def test_an_empty_landing(spark, scratch, landing):
    listing, lines = landing
    assert archive.write_archive(listing.limit(0), lines.limit(0), f"{scratch}/a").count() == 0
