import json as python_json
import random

import pytest
from pyspark.sql import functions as F

from axlework.execution import create_local_df
from axlework.functions import boxes, decisions, hashing, json, numbers, text
from axlework.plans.requests import with_parsed_body

BOX_SCHEMA = "struct<x: int, y: int, w: int, h: int>"


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"v {data_type}")
    return [row[0] for row in df.select(function(F.col("v"))).collect()]


def test_first_number_parses_strings_with_units(spark):
    cases = {
        "23.4 kmpl": 23.4,
        "1248 CC": 1248,
        "1,461 CC": 1,
        "about -.5": -0.5,
        " bhp": None,
        "": None,
        None: None,
    }
    assert apply_column_function(spark, numbers.first_number, cases) == list(
        cases.values()
    )


def test_torque_is_converted_from_kilogram_metres(spark):
    texts = ["190Nm@ 2000rpm", "22.4 KGM at 1750", "12.7@ 2,700(kgm@ rpm)"]
    result = apply_column_function(spark, numbers.torque_in_newton_metres, texts)
    assert result == pytest.approx([190, 22.4 * 9.80665, 12.7 * 9.80665])


def test_plain_decimal_is_stricter_than_cast(spark):
    invalid_values = [
        "1e3",
        "NaN",
        "Infinity",
        " 1",
        "1\n",
        "1d",
        "14,5",
        "?",
        ".",
        "",
        None,
    ]
    result = apply_column_function(
        spark, numbers.plain_decimal, ["2870.", "-.5", "+3", *invalid_values]
    )
    assert result == [2870, -0.5, 3] + [None] * len(invalid_values)


def test_non_finite_values_become_null_and_clipping_preserves_null(spark):
    values = [float("nan"), float("inf"), float("-inf"), None, -7.0]
    assert apply_column_function(spark, numbers.finite_or_null, values, "double") == [
        None,
        None,
        None,
        None,
        -7,
    ]
    df = create_local_df(spark, [(-1.0,), (0.5,), (2.0,), (None,)], "v double")
    assert [
        clipped
        for (clipped,) in df.selectExpr(numbers.clip_sql("v", "0", "1")).collect()
    ] == [0, 0.5, 1, None]


def test_strip_and_split_use_same_whitespace_characters(spark):
    padded = [f"{space}a{space}b{space}" for space in text.WHITESPACE_CHARS]
    assert apply_column_function(spark, text.strip, padded) == [
        value[1:-1] for value in padded
    ]
    assert apply_column_function(spark, text.words, padded) == [["a", "b"]] * len(
        padded
    )
    assert apply_column_function(
        spark, text.first_word, ["\xa0Alpha\xa0One", " \t", None]
    ) == ["Alpha", None, None]


def test_normalize_removes_urls_before_html_tags(spark):
    cases = {
        "  Great  PRODUCT!! ": "great product!!",
        "See http://example.com/x and <b\n>bold</b> claim": "see and bold claim",
        "<a href=www.example.com>not</a> good": "<a href= good",
        "WWW.EXAMPLE.COM <> ÉTÉ": "www.example.com <> été",
        "<br>": "",
    }
    assert apply_column_function(spark, text.normalize, cases) == list(cases.values())


def test_tokens_split_at_ascii_punctuation_but_not_at_apostrophes(spark):
    assert apply_column_function(
        spark, text.tokens, ["don't o-ring a_b 12v größe… [x]", "..."]
    ) == [
        ["don't", "o", "ring", "a", "b", "12v", "größe…", "x"],
        [],
    ]


def test_most_probable_class_breaks_ties_by_lowest_index(spark):
    assert apply_column_function(
        spark,
        decisions.most_probable_class,
        [[0.1, 0.45, 0.45], [1.0, 0.0]],
        "array<double>",
    ) == [1, 0]


@pytest.mark.parametrize(
    ("a", "b", "expected"),
    [
        ((0, 0, 100, 50), (60, 0, 100, 50), 0.25),
        ((0, 0, 10, 10), (10, 0, 10, 10), 0),
        ((0, 0, 10, 10), (5, 5, -3, -3), 0),
        ((0, 0, 0, 0), (0, 0, 0, 0), 0),
        ((2**31 - 1,) * 4, (2**31 - 1,) * 4, 1),
    ],
)
def test_intersection_over_union(spark, a, b, expected):
    df = create_local_df(spark, [(a, b)], f"a {BOX_SCHEMA}, b {BOX_SCHEMA}")
    assert df.selectExpr(boxes.iou_sql("a", "b")).first()[0] == expected


def test_shrink_box_rounds_half_to_even_and_truncates_corners(spark):
    assert apply_column_function(
        spark,
        lambda _: boxes.shrink_box("v", 0.65),
        [(-9, 3, 10, 30), (-9, 0, 20, 0)],
        BOX_SCHEMA,
    ) == [
        (-7, 8, 6, 20),
        (-5, 0, 13, 0),
    ]
    assert apply_column_function(
        spark, lambda _: boxes.shrink_box("v", 1.5), [(1, 2, 3, 4)], BOX_SCHEMA
    ) == [(1, 2, 3, 4)]


def test_hash_based_samples_have_expected_moments_and_are_uncorrelated(spark):
    samples_df = spark.range(100_000).select(
        hashing.normal("id", "a", 5, 2).alias("a"),
        hashing.uniform("id", "b").alias("b"),
    )
    result = samples_df.selectExpr(
        "avg(a)", "stddev(a)", "avg(b)", "corr(a, b)"
    ).first()
    assert result == pytest.approx((5, 2, 0.5, 0), abs=0.02)


def _is_strict_json_object(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return isinstance(
            python_json.loads(payload, parse_constant=reject_constant), dict
        )
    except (ValueError, TypeError):
        return False


def test_strict_json_parsing_matches_standard_library(spark):
    # Synthetic payloads, deliberately corrupted.
    payloads = [
        None,
        "",
        "null",
        "3",
        '"a"',
        "[{}]",
        "{}",
        " {} \n",
        "{}{}",
        "{},{}",
        "{} x",
        "{'a': 1}",
        '{"a": NaN}',
    ]
    payloads += [
        '{"a": 1},{"_seal": 0}]}',
        '{"a": 1}]}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": {"k": 1, "k": 2}}',
    ]
    rng = random.Random(1)
    for _ in range(3000):
        characters = list(
            '{"a": -1.5e2, "b": "x\\n", "c": [true, {"d": null}], "a": {"e": [1]}}'
        )
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(characters))
            characters[index : index + rng.randint(0, 1)] = rng.choice(
                [*'{}[]",:\\ 0e\t', ""]
            )
        payloads.append("".join(characters))
    parsed_df = with_parsed_body(
        create_local_df(spark, [(p,) for p in payloads], "payload string"), ["a", "b"]
    )
    result = parsed_df.selectExpr("payload", "body IS NOT NULL").collect()
    assert [
        payload
        for payload, is_parsed in result
        if is_parsed != _is_strict_json_object(payload)
    ] == []


def test_json_fields_preserve_their_type(spark):
    values = ["6.0", "1e2", '"7"', '"1e2"', "true", "null", "[3]", '1, "a": 2']
    df = with_parsed_body(
        create_local_df(
            spark, [(f'{{"a": {value}}}',) for value in values], "payload string"
        ),
        ["a"],
    )
    field = F.col("body.a")
    assert [
        tuple(row)
        for row in df.select(json.as_decimal(field), json.as_string(field)).collect()
    ] == [
        (6, None),
        (100, None),
        (7, "7"),
        (None, "1e2"),
        (None, None),
        (None, None),
        (None, None),
        (2, None),
    ]
