"""Column functions on small rows built here, odd values included."""

import pytest
from pyspark.sql import functions as F

from regframe.functions import (
    clean_text,
    is_continuation,
    quantity_number,
    quantity_unit,
    to_integer,
    to_number,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_clean_text(spark):
    values = ["  a \n\t b ", "a\u00a0b", "a&nbsp;b", None, "", " \t\n ", "x\u3000y", "a\u200bb", "\x1cz\x1d"]
    got = [r[0] for r in one_column(spark, values).select(clean_text("v")).collect()]
    assert got == ["a b", "ab", "ab", None, None, None, "x y", "a\u200bb", "z"]


QUANTITIES = [
    ("1,250.5 kW", 1250.5, "kW"),
    ("330Wp", 330.0, "Wp"),
    ("45 t/h", 45.0, "t/h"),
    ("5. MW", 5.0, "MW"),
    ("2 x 500 kW", 2.0, "x"),
    ("10 m3/h", 10.0, "m"),
    ("1e3 W", 1.0, "e"),
    ("1,5 MW", 15.0, "MW"),
    ("500 กิโลวัตต์", 500.0, None),
    ("1.2.3 MW", 1.2, None),
    ("10-20 MW", 10.0, None),
    (", kW", None, "kW"),
    (".5 MW", None, None),
    ("-5 MW", None, None),
    ("", None, None),
    (None, None, None),
    ("  3,469.24 kW ", 3469.24, "kW"),
]


def test_quantity_split(spark):
    df = one_column(spark, [q[0] for q in QUANTITIES])
    got = df.select(quantity_number("v"), quantity_unit("v")).collect()
    assert [(r[0], r[1]) for r in got] == [(n, u) for _, n, u in QUANTITIES]


def test_continuation_pattern(spark):
    dropped = ["12.5", "4.200 4,200.00", "๓.๙"]
    kept = ["125", "1,200.50", "PPA-1.5", "1.0 2.0 3.0", None]
    got = [r[0] for r in one_column(spark, dropped + kept).select(is_continuation(F.col("v"))).collect()]
    assert got == [True, True, True, False, False, False, False, False]


@pytest.mark.parametrize(
    "text,number",
    [("1,200.50", 1200.5), ("37.888", 37.888), ("334,027.88 kW", None), ("NaN", None), ("1d", None),
     ("", None), (None, None), (" 5 ", 5.0), ("-2.5e2", -250.0)],
)
def test_to_number(spark, text, number):
    assert one_column(spark, [text]).select(to_number("v")).first()[0] == number


@pytest.mark.parametrize("text,number", [("18", 18), (" 7 ", 7), ("nan", None), ("12.0", None), ("", None), (None, None)])
def test_to_integer(spark, text, number):
    assert one_column(spark, [text]).select(to_integer("v")).first()[0] == number


def test_cleaning_each_text_of_an_array(spark):
    # Made-up texts: white space of several kinds, both fillers, and values that come out empty.
    texts = ["  a \n\t b c ", " x ", "&nbsp;", "&nb sp;", "", " 　 ", None, "\x1cz", "plain"]
    rows = spark.createDataFrame([(1, texts), (2, []), (3, None)], "id int, texts array<string>")
    got = {r.id: r.cleaned for r in rows.select("id", clean_text("texts", each=True).alias("cleaned")).collect()}
    assert got == {1: ["a b c", "x", None, None, None, None, None, "z", "plain"], 2: [], 3: None}
    single = rows.where("id = 1").selectExpr("posexplode(texts) AS (i, t)").select("i", clean_text("t").alias("t")).collect()
    assert [r.t for r in sorted(single)] == got[1]
