"""Column functions on small literal rows, including blank, null and odd values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from jobsync.functions import (
    billing_address_compact,
    billing_address_full,
    contact_email,
    contact_phone,
    format_address,
    full_name,
    is_blank,
    job_number,
    parse_address_text,
    pick,
    split_name,
    suburb_city_from_text,
    text_utc_day,
)
from jobsync.functions.jsonval import first_positive, vpick

ADDR = ("struct<id:string,first_name:string,last_name:string,position:string,address_1:string,address_2:string,"
        "address_suburb:string,address_city:string,address_region:string,address_country:string,"
        "address_postcode:string,contact_items:array<struct<contact_type:string,contact_val:string>>>")


def one(spark, expr, schema="x int", row=(1,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).first()["v"]


def test_pick_skips_null_and_empty_but_not_zero_text(spark):
    df = spark.createDataFrame([("", None, "0", "x")], "a string, b string, c string, d string")
    assert df.select(pick("a", "b", "c", "d")).first()[0] == "0"


def test_is_blank_counts_tabs_and_line_breaks(spark):
    df = spark.createDataFrame([(" \t\n",), ("a",), (None,), ("",)], "s string")
    assert [r[0] for r in df.select(is_blank("s")).collect()] == [True, False, True, True]


def test_format_address_styles(spark):
    df = spark.createDataFrame(
        [(("1", None, None, None, "1 Test St", "", None, "Alpha", None, "NZ", "0100", None),)], f"a {ADDR}")
    full, compact = df.select(format_address("a", "full"), format_address("a", "compact")).first()
    assert full == "1 Test St, Alpha, NZ, 0100"
    assert compact == "1 Test St Alpha 0100"


def test_format_address_trim_style_drops_whitespace_line(spark):
    df = spark.createDataFrame([((None, None, None, None, "1 Test St", " ", None, "Alpha", None, None, None, None),)],
                               f"a {ADDR}")
    assert df.select(format_address("a", "compact"), format_address("a", "compact_trim")).first() == \
        ("1 Test St   Alpha", "1 Test St Alpha")


def test_billing_address_policies(spark):
    empty = tuple([None] * 12)
    only_postcode = (None,) * 10 + ("0100", None)
    physical = (None, None, None, None, "9 Far Rd", None, None, "Beta", None, None, None, None)
    schema = f"c struct<billing_contact:{ADDR},postal_address:{ADDR},physical_address:{ADDR}>"
    df = spark.createDataFrame([((only_postcode, empty, physical),)], schema)
    full, compact = df.select(billing_address_full("c"), billing_address_compact("c")).first()
    assert full == ""          # postal is present though empty, so it wins
    assert compact == "0100"


def test_suburb_city_from_text(spark):
    df = spark.createDataFrame([("1 Test St, Northside, New Town 0100",), ("1 Test St, Northside",),
                                ("1 Test St",), ("  ",), (None,)], "t string")
    sub, city = suburb_city_from_text("t")
    got = [tuple(r) for r in df.select(sub, city).collect()]
    assert got == [("Northside", "New"), ("Northside", "Northside"), ("Unknown", "Unknown"), ("N/A", "N/A"),
                   (None, None)]


def test_parse_address_known_single_words(spark):
    df = spark.createDataFrame([("1 Test St Mount Beta Alpha",)], "t string")
    street, sub, city = parse_address_text("t", ["Mount Beta"], ["Alpha"])
    assert df.select(street, sub, city).first() == ("1 Test St Mount Beta Alpha", "Unknown", "Alpha")


def _contact(items):
    return (None, "Ann", "van Test", None, None, None, None, None, None, None, None, items)


def test_email_policies(spark):
    items = [("email", ""), ("email", "a@example.com"), ("email", "b@example.com")]
    df = spark.createDataFrame([(_contact(items),)], f"c {ADDR}")
    got = df.select(contact_email("c", "first"), contact_email("c", "first_nonblank"), contact_email("c", "last")).first()
    assert tuple(got) == ("", "a@example.com", "b@example.com")


def test_phone_policies(spark):
    items = [("phone_mob", "111"), ("phone", "222"), ("phone", " "), ("phone", "333")]
    df = spark.createDataFrame([(_contact(items),)], f"c {ADDR}")
    got = df.select(contact_phone("c", "all", mobiles=True), contact_phone("c", "all"),
                    contact_phone("c", "first")).first()
    assert tuple(got) == ("111, 222, 333", "222, 333", "222")


def test_names(spark):
    df = spark.createDataFrame([(_contact([]), "Ann van Test", "Acme")], f"c {ADDR}, a string, b string")
    fa, la = split_name("a")
    fb, lb = split_name("b")
    assert tuple(df.select(full_name("c"), fa, la, fb, lb).first()) == ("Ann van Test", "Ann", "van Test", "Acme", "")


def test_utc_day_of_offset_and_junk(spark):
    df = spark.createDataFrame([("2023-04-03T09:09:52.000+13:00",), ("2025-03-03 23:04:54",), ("2025-07-20",),
                                ("0000-00-00 00:00:00",), ("not set",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(text_utc_day("s")).collect()]
    assert got == [dt.date(2023, 4, 2), dt.date(2025, 3, 3), dt.date(2025, 7, 20), None, None, None, None]


def test_job_number_forms(spark):
    df = spark.createDataFrame([("NW-12", None), (None, "13"), ("", "14"), ("X-NW-15", None), (None, None)],
                               "a string, b string")
    assert [r[0] for r in df.select(job_number("a", "b")).collect()] == ["NW-12", "NW-13", "NW-14", "NW-X-15", None]


def test_first_positive_number_ignores_numeric_text(spark):
    df = spark.createDataFrame([('{"a":0,"b":"80","c":120}',), ('{"a":0,"b":"5"}',)], "j string")
    v = F.parse_json("j")
    got = [r[0] for r in df.select(first_positive(v, ["a", "b", "c"])).collect()]
    assert got == [Decimal("120.00"), Decimal("0.01")]


def test_vpick_truthiness_of_json_values(spark):
    df = spark.createDataFrame([('{"a":0,"b":"","c":false,"d":7}',), ('{"a":"0"}',)], "j string")
    got = [r[0] for r in df.select(vpick(F.parse_json("j"), "a", "b", "c", "d")).collect()]
    assert got == ["7", "0"]
