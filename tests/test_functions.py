"""Edge-case tests for column expressions."""

import math

import pytest

from cytotally.functions import categories, composition, parsing, probability
from cytotally.workspace import create_local_table
from tests.brute_force import student_t_p_value


@pytest.fixture
def evaluate(spark):
    """Return a function that maps each input (a scalar or a tuple) to the result of a column expression."""

    def evaluate_expression(expression, schema, inputs):
        rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
        result_rows = (
            create_local_table(spark, rows, schema).select(expression).collect()
        )
        return {value: result for value, (result,) in zip(inputs, result_rows)}

    return evaluate_expression


def test_parse_integer_accepts_only_exact_integers(evaluate):
    valid = {
        "12": 12,
        " 12 ": 12,
        "+12": 12,
        "0012": 12,
        "12.": 12,
        "-12.000": -12,
        str(2**63 - 1): 2**63 - 1,
    }
    invalid = dict.fromkeys(
        [
            "12.5",
            "1,204",
            "<50",
            "1e3",
            ".0",
            "",
            " ",
            "\t12",
            "12\n",
            "４２",
            str(2**63),
            None,
        ]
    )
    invalid |= dict.fromkeys(["1 2", "1\t2", "12\x7f", "12L", "0x12", "1_000", "12 .0"])
    assert (
        evaluate(parsing.parse_integer("x"), "x string", valid | invalid)
        == valid | invalid
    )


def test_null_if_missing_matches_only_exact_markers(evaluate):
    missing = dict.fromkeys(["", "NA", "n/a", "#N/A N/A", "None", "-1.#QNAN", None])
    non_missing = {text: text for text in ("none", "na", " ", "NA ")}
    assert (
        evaluate(parsing.null_if_missing("x"), "x string", missing | non_missing)
        == missing | non_missing
    )


def test_percent_of_total_multiplies_before_dividing(evaluate):
    expected = {
        (1, 3): 33.333333333333336,
        (-1, 4): -25.0,
        (5, 0): None,
        (2**62, 2**62): 100.0,
    }
    assert (
        evaluate(composition.percent_of_total("a", "b"), "a bigint, b bigint", expected)
        == expected
    )


def test_rounded_ratio_rounds_half_away_from_zero(evaluate):
    expected = {
        (201, 200): 1.01,
        (-201, 200): -1.01,
        (1, 8): 0.13,
        (1, 3): 0.33,
        (1, 0): None,
    }
    assert (
        evaluate(composition.rounded_ratio("a", "b"), "a bigint, b bigint", expected)
        == expected
    )


def test_floor_percent_clamps_to_bin_range(evaluate):
    expected = {
        (29, 100): 29,
        (1, 1): 99,
        (3, 2): 99,
        (-1, 2): 0,
        (-1, -2): 50,
        (10**17 - 1, 10**18): 9,
    }
    assert (
        evaluate(composition.floor_percent("a", "b"), "a bigint, b bigint", expected)
        == expected
    )


def test_is_in_propagates_null_input(evaluate):
    expected = {"yes": False, "Yes": True, None: None}
    assert (
        evaluate(~categories.is_in("x", ["yes", None]), "x string", expected)
        == expected
    )


def test_category_position_is_null_for_unknown_categories(evaluate):
    expected = {"b": 1, "a": 2, "c": None, None: None}
    assert (
        evaluate(categories.category_position("x", ["b", "a"]), "x string", expected)
        == expected
    )


def test_normalize_spelling_affects_only_ascii_case_and_spaces(evaluate):
    expected = {" MÉLANOME ": "mÉlanome", "\tPBMC": "\tpbmc"}
    assert (
        evaluate(categories.normalize_spelling("x"), "x string", expected) == expected
    )


def test_p_value_is_null_for_null_inputs(evaluate):
    assert evaluate(probability.normal_p_value("z"), "z double", [None]) == {None: None}
    expected = dict.fromkeys([(None, 3.0), (1.0, None)])
    assert (
        evaluate(
            probability.student_p_value("t", "df"), "t double, df double", expected
        )
        == expected
    )


def test_p_values_are_accurate_in_extreme_tails(evaluate):
    normal = {z: math.erfc(abs(z) / math.sqrt(2)) for z in (0.0, -1.96, 8.0, 30.0)} | {
        38.0: 0.0
    }
    assert evaluate(
        probability.normal_p_value("z"), "z double", normal
    ) == pytest.approx(normal, rel=1e-9, abs=0)

    student_t = {
        args: student_t_p_value(*args)
        for args in [(0.0, 5.0), (1e-6, 900.0), (-2.5, 1.3), (20.0, 150.0)]
    }
    student_t[90.0, 5000.0] = 0.0
    actual = evaluate(
        probability.student_p_value("t", "df"), "t double, df double", student_t
    )
    assert actual == pytest.approx(student_t, rel=1e-9, abs=0)
