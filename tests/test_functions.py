"""Column functions on hand-made values, including malformed ones."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import (
    as_decimal,
    as_integer,
    checksum_key,
    file_number,
    full_name,
    is_export_file,
    mean_half_up,
    money,
    normal_form,
    parse_date,
    record_key,
    wide_key,
)


def one_column(spark, values, fn, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_as_integer_truncates_plain_numbers_only(spark):
    values = ["abc", " 12 ", "12.7", "-3.9", "34.0", "unknown", "n/a", ".5", "+5", "1e3", "1 000",
              "99999999999", "", None]
    assert one_column(spark, values, as_integer) == [
        None, 12, 12, -3, 34, None, None, 0, 5, None, None, None, None, None,
    ]


def test_as_decimal_rounds_half_up_and_rejects_out_of_range(spark):
    values = ["1.005", "123456789.00", "40.985", " 7 ", "99999999.994", "99999999.995", "12,5", None]
    assert one_column(spark, values, lambda c: as_decimal(c, 10, 2)) == [
        Decimal("1.01"), None, Decimal("40.99"), Decimal("7.00"), Decimal("99999999.99"), None,
        None, None,
    ]


def test_rating_decimal_has_one_place_below_100(spark):
    assert one_column(spark, ["4.35", "99.9", "99.95", "abc"], lambda c: as_decimal(c, 3, 1)) == [
        Decimal("4.4"), Decimal("99.9"), None, None,
    ]


def test_parse_date_accepts_month_day_four_digit_year(spark):
    values = ["2/3/2021", "02/03/2021", "2/30/2021", "2/3/21", "2021-02-03", " 12/31/2023 ", None]
    assert one_column(spark, values, parse_date) == [
        datetime.date(2021, 2, 3), datetime.date(2021, 2, 3), None, None, None,
        datetime.date(2023, 12, 31), None,
    ]


def test_file_number_and_export_file_names(spark):
    names = ["MOCK_DATA.csv", "MOCK_DATA (10).csv", "a (3).CSV", "a (13).csv.bak", "x(2)(5).csv"]
    assert one_column(spark, names, file_number) == [0, 10, 3, 13, 2]
    assert one_column(spark, names, is_export_file) == [True, True, True, False, True]


def test_record_key_collides_past_the_stride(spark):
    df = spark.createDataFrame([(0, 1001), (1, 1), (None, 4), (2, None)], "f int, i int")
    keys = [r[0] for r in df.select(record_key(F.col("f"), F.col("i"))).collect()]
    assert keys == [1001, 1001, None, None]


def test_checksum_key_values(spark):
    df = spark.createDataFrame(
        [
            (None,) * 7,
            ("",) * 7,
            ("a", "b", "c", None, None, None, None),
            ("plumless", None, None, None, None, None, None),
            ("buckeroo", None, None, None, None, None, None),
        ],
        ", ".join(f"c{i} string" for i in range(7)),
    )
    cols = [f"c{i}" for i in range(7)]
    keys = [r[0] for r in df.select(checksum_key(*cols)).collect()]
    assert keys[0] == keys[1] == 1463542826
    # Three values and four empty ones: 'a|b|c||||'.
    three = spark.createDataFrame([("a|b|c||||",)], "s string").select(F.crc32("s")).first()[0]
    assert keys[2] == three
    assert keys[3] == keys[4] == 1287503269
    wide = [r[0] for r in df.select(wide_key(*cols)).collect()]
    assert wide[3] != wide[4]
    assert all(0 <= w < 2**60 for w in wide)


def test_checksum_of_three_values(spark):
    df = spark.createDataFrame([("a", "b", "c")], "x string, y string, z string")
    assert df.select(checksum_key("x", "y", "z")).first()[0] == 1610330002


def test_full_name_skips_nulls(spark):
    df = spark.createDataFrame([(None, "B"), (None, None), ("A", "B")], "f string, l string")
    assert [r[0] for r in df.select(full_name("f", "l")).collect()] == ["B", "", "A B"]


def test_mean_is_rounded_once_half_up(spark):
    df = spark.createDataFrame(
        [(Decimal("1.00"),), (Decimal("1.01"),)], "x decimal(10,2)"
    )
    r = df.agg(mean_half_up(F.sum("x"), F.count("x")).alias("m"), money(F.sum("x")).alias("s")).first()
    assert r["m"] == 1.01 and r["s"] == 2.01
    empty = spark.createDataFrame([(None,)], "x decimal(10,2)")
    assert empty.agg(mean_half_up(F.sum("x"), F.count("x"))).first()[0] is None


@pytest.mark.parametrize(
    "raw, expected",
    [("  Harbour   View  Store ", "harbour view store"), ("ÉLAN\tPets", "élan pets"), (None, None)],
)
def test_normal_form(spark, raw, expected):
    assert one_column(spark, [raw], normal_form) == [expected]
