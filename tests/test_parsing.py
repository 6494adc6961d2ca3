"""Parsers and the CSV record splitter, on small hand-made values including odd ones."""

import datetime as dt
from decimal import Decimal
from hypothesis import strategies as st
from pyspark.sql import functions as F

from revcycle.functions import parse


def _eval(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_null_tokens_and_trim(spark):
    # 'Null' in mixed case is ordinary text; tabs are not trimmed.
    got = _eval(spark, ["", " NULL ", "null", "NaN", "Null", " a ", "\tb ", None], parse.clean_text)
    assert got == [None, None, None, None, "Null", "a", "\tb", None]


def test_dates_are_day_first_and_strict(spark):
    got = _eval(spark, ["05-03-2025", "5-3-2025", " 31-01-2025 ", "31-02-2025", "05-03-25",
                        "2025-03-05", "05/03/2025", "pending", "TBD", "\t05-03-2025"],
                parse.parse_date)
    assert got == [dt.date(2025, 3, 5), dt.date(2025, 3, 5), dt.date(2025, 1, 31),
                   None, None, None, None, None, None, None]


def test_money_rounds_half_away_from_zero(spark):
    got = _eval(spark, ["1234.50", "1234", "12.345", "-12.345", "1e3", "$12.00", "1,234.50",
                        "n/a", "12\t", "12345678901234567", "-7.5"], parse.parse_money)
    assert got == [Decimal("1234.50"), Decimal("1234.00"), Decimal("12.35"), Decimal("-12.35"),
                   Decimal("1000.00"), None, None, None, None, None, Decimal("-7.50")]


def test_whole_numbers(spark):
    got = _eval(spark, ["12.0", "7.5", "-7.5", "ten", "unknown", "42", " 3 "], parse.parse_whole)
    assert got == [12, 8, -8, None, None, 42, 3]


def test_booleans(spark):
    got = _eval(spark, ["Yes", "no", "TRUE", "f", "Y", "N", "1", "0", "on", "OFF", "maybe", "2",
                        "1.0", None], parse.parse_bool)
    assert got == [True, False, True, False, True, False, True, False, True, False,
                   None, None, None, None]


def _encode(field):
    if field is None:
        return ""
    if any(ch in field for ch in ',"') or field != field.strip(" ") or field == "":
        return '"' + field.replace('"', '""') + '"'
    return field


FIELD = st.one_of(st.none(), st.text(alphabet="ab ,\"x1é", min_size=0, max_size=8))
