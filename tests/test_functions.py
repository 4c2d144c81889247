"""Scalar column functions against hand-worked values."""

from __future__ import annotations

from pyspark.sql import functions as F

from clinicspark.functions import tokens
from clinicspark.functions.text import contains_pattern, like_fragment, strip_param


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_medication_tokens(spark):
    cases = {
        "12:3": ("OK", 12, 3), " 12 : 2 ": ("OK", 12, 2), "+5:-1": ("OK", 5, -1), "none": ("NONE", None, None),
        "12:x": ("MALFORMED", None, None), "12": ("MALFORMED", None, None), "1:2:3": ("MALFORMED", None, None),
        "1:99999999999": ("MALFORMED", None, None), "": ("MALFORMED", None, None),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: (r["p"]["status"], r["p"]["item_id"], r["p"]["quantity"])
           for r in df.select("t", tokens.parse_medication_token(F.col("t")).alias("p")).collect()}
    for k, v in cases.items():
        assert got[k] == v, k
    assert got[None][0] == "MALFORMED"


def test_check_tokens(spark):
    cases = {"7": ("OK", 7, 1), "7:anything": ("OK", 7, 1), " 7 :x": ("OK", 7, 1), "x:7": ("MALFORMED", None, None),
             "none": ("NONE", None, None)}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: (r["p"]["status"], r["p"]["item_id"], r["p"]["quantity"])
           for r in df.select("t", tokens.parse_check_token(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_search_patterns_keep_wildcards(spark):
    assert like_fragment("a%b") == "%a%b%"
    assert like_fragment("a\\b") == "%a\\\\b%"
    df = spark.createDataFrame([("张三",), ("李_四",), ("ABC",), (None,)], "n string")
    assert df.filter(contains_pattern(F.col("n"), "_")).count() == 3
    assert df.filter(contains_pattern(F.col("n"), "b", ignore_case=True)).count() == 1
    assert strip_param("　 张 ") == "张"
    assert strip_param("  ") is None
