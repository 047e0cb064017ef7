"""Property tests: Spark column functions against plain-Python statements of the rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import text as T

SPACES = [" ", "\t", "\n", "\x0b", "\x0c", "\r", "\x1c", "\x1f", "\x85", "\xa0", " ",
          "　", " ", " "]
TEXT = st.lists(st.one_of(st.sampled_from(SPACES), st.sampled_from(list("ab1.,-+eE9 ")),
                          st.characters(codec="utf-8")), max_size=12).map("".join)
NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def python_number(text: str | None) -> float | None:
    if text is None:
        return None
    t = " ".join(text.split())
    if not NUMBER.fullmatch(t):
        return None
    value = float(t)
    return value if math.isfinite(value) else None


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), min_size=1, max_size=40))
def test_collapse_matches_python_split(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.collapse_whitespace(F.col("v"))).collect()]
    assert got == [None if v is None else " ".join(v.split()) for v in values]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT, st.floats(allow_nan=False).map(repr)),
                min_size=1, max_size=40))
def test_lenient_number_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(T.lenient_number(F.col("v"))).collect()]
    assert got == [python_number(v) for v in values]
