"""Tests for ID parsing, null tokens, bucketing and row comparisons."""

from pyspark.sql import functions as F

from readdress import functions
from tests.made_up import INVALID_IDS
from tests.support import frame, rows


def evaluate_expression(spark, data_type, values, expression):
    df = frame(spark, f"n int, v {data_type}", enumerate(values))
    return [result for _, result in rows(df.select("n", expression.alias("result")))]


def test_parse_id_accepts_signed_padded_and_64_bit_values(spark):
    values = [
        "7",
        "007",
        "+7 ",
        "\t7\r\n",
        "\x0b7\x0c",
        "-0",
        "0" * 40 + "7",
        str(-(2**63)),
    ]
    expected = [7, 7, 7, 7, 7, 0, 7, -(2**63)]
    assert (
        evaluate_expression(spark, "string", values, functions.parse_id("v"))
        == expected
    )


def test_parse_id_returns_null_for_invalid_input(spark):
    assert set(
        evaluate_expression(spark, "string", INVALID_IDS, functions.parse_id("v"))
    ) == {None}


def test_only_exact_null_tokens_are_converted_to_null(spark):
    values = [None, "", "NULL", "null", "NULL ", " "]
    expected = [None, None, None, "null", "NULL ", " "]
    assert (
        evaluate_expression(spark, "string", values, functions.null_if_missing("v"))
        == expected
    )


def test_case_folding_preserves_accents_tabs_and_inner_spaces(spark):
    values = ["  CÓRDOBA  Sur ", "\tA"]
    assert evaluate_expression(spark, "string", values, functions.folded("v")) == [
        "córdoba  sur",
        "\ta",
    ]


def test_bucketing_matches_floor_division_for_negative_and_large_keys(spark):
    values = [0, 999, 1000, -1, -1000, -1001, 2**63 - 1, -(2**63)]
    buckets = evaluate_expression(
        spark, "bigint", values, functions.bucket_of("v", 1000)
    )
    assert buckets == [value // 1000 for value in values]


def test_verdict_treats_null_condition_as_false(spark):
    verdicts = evaluate_expression(
        spark, "boolean", [True, False, None], functions.verdict(F.col("v"))
    )
    assert verdicts == ["True", "False", "False"]


def test_row_hash_is_sensitive_to_null_position(spark):
    df = frame(
        spark, "a string, b string", [("x", None), (None, "x"), ("x", ""), ("", "x")]
    )
    assert len(set(rows(df.select(functions.row_hash(["a", "b"]))))) == 4
