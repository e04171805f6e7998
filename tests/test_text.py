import math

import pytest
from pyspark.sql import functions as F

from telemetra.functions import text
import plain_python as pp

ODD_NUMBERS = ["0", "+5", "-0", "7e2", "1.5", ".5", "5.", "1e400", "-1e400", "1e-400", "nan", "-NaN", "Inf",
               "-infinity", "INFINITY", "1_000", "1__000", "_1", "1_", "1._5", "1_0.5_0", "1e1_0",
               "١٢٣", "١٢٣.٥", "𝟏𝟐", "1d", "1.5f", "0x10", "0x1p3", "1,2", "", "+", "-", ".", "e5", "1e",
               "N/A", "null", "--", "nan1", "infinityx", "٧٠٠", "9" * 30, "1" + "0" * 799, "0" * 25 + "7"]


@pytest.mark.parametrize("s", ODD_NUMBERS)
def test_parse_number_matches_python_grammar(spark, s):
    got = spark.createDataFrame([(s,)], "s string").select(text.parse_number(F.col("s")).alias("v")).first().v
    want = pp.parse_float(s)
    if want is None:
        assert got is None
    elif math.isnan(want):
        assert got is not None and math.isnan(got)
    else:
        assert got == want


@pytest.mark.parametrize("s", ["0", "+5", "-1", "1_000", "١٢", "1.0", "1e3", "", "12345678901234567890123",
                               "0001772411716225", "1__0", " 5", "5d"])
def test_parse_integer_matches_python_grammar(spark, s):
    got = spark.createDataFrame([(s,)], "s string").select(text.parse_integer(F.col("s")).alias("v")).first().v
    want = pp.parse_int(s)
    if want is not None and not (-(2 ** 63) <= want < 2 ** 63):
        want = None
    assert got == want


TWO_DECIMALS = [(0.125, "0.12"), (0.375, "0.38"), (1.005, "1.00"), (2.675, "2.67"), (-0.001, "-0.00"),
                (1234.5, "1234.50"), (float("-inf"), "-inf"), (float("inf"), "inf"), (float("nan"), "nan"),
                (-0.0, "-0.00"), (1e16, "10000000000000000.00"), (2.0 ** 60, "1152921504606846976.00")]


def test_two_decimals_fixed_cases(spark):
    df = spark.createDataFrame([(x,) for x, _ in TWO_DECIMALS], "x double")
    got = [r.p for r in df.select(text.two_decimals(F.col("x")).alias("p")).collect()]
    assert got == [p for _, p in TWO_DECIMALS]


def test_two_decimals_matches_python_on_many_values(spark):
    import random
    rng = random.Random(7)
    xs = [rng.randint(-10 ** 6, 10 ** 6) / 8 for _ in range(2000)]          # exact ties
    xs += [rng.uniform(-1e4, 1e4) for _ in range(2000)]
    xs += [float(f"1e{e}") for e in range(15, 309, 7)] + [-3.3e250, 123456789012.345]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.p for r in df.select(text.two_decimals(F.col("x")).alias("p")).collect()]
    assert got == [pp.two_decimals(x) for x in xs]


def test_strip_whitespace_uses_python_rules(spark):
    samples = ["\t a b \r\n", "　x ", "﻿bom ", "\x1cq\x1f", "  "]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.t for r in df.select(text.strip_whitespace(F.col("s")).alias("t")).collect()]
    assert got == [s.strip() for s in samples]


def test_utf8_text_rejects_invalid_bytes(spark):
    rows = [(bytearray(b"ok"),), (bytearray(b"\xff"),), (bytearray(b"\xed\xa0\x80"),), (None,),
            (bytearray("é€𝄞".encode()),)]
    df = spark.createDataFrame(rows, "b binary")
    got = [r.t for r in df.select(text.utf8_text(F.col("b")).alias("t")).collect()]
    assert got == ["ok", None, None, None, "é€𝄞"]
