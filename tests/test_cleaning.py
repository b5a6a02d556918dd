"""Cleaning expressions on awkward values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wellflow.functions import (
    date_from_mdy, date_from_ymd, decode_slant, digits_long, format_mdy, format_month_slash, format_month_text,
    is_blank, is_decimal_text, month_from_mdy, month_from_my, months_between_months, normalize_api,
    normalize_name, report_number,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_dates(spark):
    d = dt.date
    cases = {"3/9/2015": d(2015, 3, 9), "03/09/2015": d(2015, 3, 9), "12/31/1999 00:00:00": d(1999, 12, 31),
             "02/30/2011": None, "00/00/0000": None, "13/01/2011": None, "Confidential": None, "": None,
             " 3/9/2015": None, None: None}
    for text, want in cases.items():
        assert one(spark, date_from_mdy("v"), text) == want, text
    assert one(spark, month_from_mdy("v"), "01/31/2015") == d(2015, 1, 1)
    for text, want in {"03-2015": d(2015, 3, 1), "3-2015": d(2015, 3, 1), "13-2015": None, "junk": None,
                       None: None}.items():
        assert one(spark, month_from_my("v"), text) == want, text
    assert one(spark, date_from_ymd("v"), "1998-04-05 00:00:00") == d(1998, 4, 5)
    assert one(spark, date_from_ymd("v"), "1998-02-30") is None


def test_date_formats(spark):
    day = "v date"
    assert one(spark, format_mdy("v"), dt.date(2015, 3, 9), day) == "3/9/2015"
    assert one(spark, format_mdy("v"), None, day) == ""
    assert one(spark, format_month_slash("v"), dt.date(2015, 3, 1), day) == "2015/3/1"
    assert one(spark, format_month_text("v"), dt.date(2015, 1, 1), day) == "01/2015"
    df = spark.createDataFrame([(dt.date(2016, 2, 1), dt.date(2014, 11, 1))], "a date, b date")
    assert df.select(months_between_months("a", "b")).first()[0] == 15


def test_numbers(spark):
    for text, want in {"12": 12, " 12 ": 12, "1,200": None, "1.5": None, "n/a": None, "": None, None: None,
                       "-3": None}.items():
        assert one(spark, digits_long("v"), text) == want, text
    for text, want in {"1,200": 1200, " 1680 ": 1680, "NO RPT": 0, "1.5": 0, "": 0, None: 0}.items():
        assert one(spark, report_number(F.col("v")), text) == want, text
    assert one(spark, report_number(F.col("v"), drop_commas=False), "1,234") == 0
    assert one(spark, report_number(F.col("v"), drop_commas=False), "000123") == 123


def test_text(spark):
    assert one(spark, normalize_api("v"), "25-001-00001 ") == "2500100001 "
    assert one(spark, decode_slant("v"), "R") == "HORIZONTAL RE-DRILL/RE-ENTRY"
    assert one(spark, decode_slant("v"), "h") == "h"
    assert one(spark, decode_slant("v"), None) is None
    assert one(spark, normalize_name("v"), "  acme \t oil   co ") == "ACME OIL CO"
    assert one(spark, is_blank("v"), "") is True and one(spark, is_blank("v"), None) is True
    assert one(spark, is_blank("v"), "x") is False and one(spark, is_blank("v"), "  ") is False  # spaces are text
    for text, want in {"-102.55": True, "47": True, ".5": True, "47.1.2": False, "": False, None: False,
                       "N/A": False}.items():
        assert one(spark, is_decimal_text("v"), text) is want, text
