"""Bracket rules at their edges."""

import pytest
from pyspark.sql import functions as F

from promolens.functions.brackets import (discount_bracket, discount_bracket_from_text,
                                          discount_bracket_lenient)

NUMERIC_CASES = [
    (0.0, "0%", "0%"), (0.5, "31-50%", "0%"), (-0.5, "31-50%", "0%"), (1.0, "1-10%", "1-10%"),
    (10.5, "31-50%", "1-10%"), (20.9, "31-50%", "11-20%"), (30.0, "21-30%", "21-30%"),
    (-5.0, "31-50%", "31-50%"), (80.0, "31-50%", "31-50%"), (None, "31-50%", "Unknown"),
    (float("nan"), "31-50%", "Unknown"),
]


def test_numeric_edges(spark):
    df = spark.createDataFrame([(v,) for v, _, _ in NUMERIC_CASES], "p double")
    got = df.select(discount_bracket(F.col("p")), discount_bracket_lenient(F.col("p"))).collect()
    assert [(r[0], r[1]) for r in got] == [(plain, lenient) for _, plain, lenient in NUMERIC_CASES]


@pytest.mark.parametrize("text,expected", [
    ("0.5", "0%"), ("-0.5", "0%"), ("10.5", "1-10%"), ("20.9", "11-20%"), ("30.0", "21-30%"),
    ("-5", "31-50%"), ("80", "31-50%"), ("ten", "Unknown"), ("", "Unknown"), ("NaN", "Unknown"),
    ("nan", "Unknown"), (None, "Unknown"), (" 12 ", "11-20%"), ("12 ", "11-20%"),
    ("1e1", "Unknown"), ("1,5", "Unknown"), ("discount_percent", "Unknown"), ("+7", "1-10%"),
    ("99999999999999999999", "31-50%"),
])
def test_text_edges(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(discount_bracket_from_text(F.col("t"))).collect()[0][0] == expected
