"""Test column expressions on literal inputs."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from cohortloom.functions import (
    codes,
    dates,
    demographics,
    logic,
    measures,
    rates,
    text,
)
from cohortloom.sources.literals import literal_table
from tests.building import parse_timestamp


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type, cases):
        pairs = list(cases.items()) if isinstance(cases, dict) else cases
        df = literal_table(
            spark, [(value,) for value, _ in pairs], f"value {data_type}"
        )
        assert [row[0] for row in df.select(column_fn(col("value"))).collect()] == [
            expected for _, expected in pairs
        ]

    return assert_cases


def test_zip5_strips_extension_and_pads_leading_zero(check):
    valid = {
        "12345": "12345",
        "12345-6789": "12345",
        "1234-5678": "01234",
        "1234": "01234",
    }
    invalid = dict.fromkeys(
        ["123", "", None, "abcd-efgh", "123456", " 1234", "1234\n", "١٢٣٤٥"]
    )
    check(codes.zip5, "string", valid | invalid)


def test_phecodes_are_normalized_to_canonical_form(check):
    valid = {
        "041": "41.0",
        "269.30": "269.3",
        "000": "0.0",
        "100": "100.0",
        "1.000": "1.0",
        "0.05": "0.05",
    }
    high_precision = {
        "12345678901234567890.12345678901234567890": "12345678901234567890.1234567890123456789"
    }
    invalid = dict.fromkeys(
        ["phecode", "", "1.", ".5", "1e3", "1.2.0", " 41", "41\n", None]
    )
    check(codes.canonical_phecode, "string", valid | high_precision | invalid)


def test_code_parsing_and_prefixing(check):
    check(
        codes.bare_code,
        "string",
        {"DEM|RACE:05": "05", "a:b: c": " c", "F": "F", "ICD10CM:": "", None: None},
    )
    check(
        codes.code_stem,
        "string",
        {"ICD10CM:I10.1.2": "ICD10CM:I10", "ICD9CM:401": "ICD9CM:401"},
    )
    check(codes.rxcui, "string", {"RXNORM: 12\t": "12", "34": "34"})
    check(
        codes.prefixed_loinc,
        "string",
        {"1-2": "LOINC:1-2", "LOINC:1-2": "LOINC:1-2", None: None},
    )


def test_trimming_preserves_inner_and_non_ascii_whitespace(check):
    check(text.trimmed, "string", {" \ta b\r\n": "a b", " a": " a"})


def test_ingredient_names_preserve_order(check):
    cases = [
        (["b", None, "a"], "b_a"),
        ([""], ""),
        ([None], None),
        ([], None),
        (None, None),
    ]
    check(codes.joined_ingredients, "array<string>", cases)
    check(
        codes.ingredient_from_name,
        "string",
        {"B / a": "B_a", "a//b/": "a__b_", "": "", None: None},
    )


def test_add_years_preserves_time_of_day(check):
    cases = {
        parse_timestamp("2016-02-29 09:30"): parse_timestamp("2017-02-28 09:30"),
        parse_timestamp("2016-03-12 02:30"): parse_timestamp("2017-03-12 02:30"),
    }
    check(lambda timestamp: dates.add_years(timestamp, 1), "timestamp_ntz", cases)
    check(
        dates.year_month,
        "timestamp_ntz",
        {
            parse_timestamp("2016-09-30 23:59"): "2016-09",
            parse_timestamp("2016-10-01"): "2016-10",
        },
    )


def test_age_groups_include_upper_bound(check):
    check(
        demographics.age_group,
        "int",
        {-1: 0, 17: 0, 34: 0, 35: 1, 44: 1, 64: 3, 74: 4, 75: 5, None: None},
    )
    check(demographics.age_band, "int", {0: "18-34", 5: "75_older", None: None})


def test_strict_recoding_raises_on_unmapped_value(check):
    with pytest.raises(SparkRuntimeException, match="no mapping for value c"):
        check(
            lambda value: logic.recode_strictly(value, {"a": 1}), "string", {"c": None}
        )


def test_plausible_range_bounds_are_exclusive(check):
    check(
        lambda value: measures.is_in_plausible_range(value, "weight"),
        "double",
        {65.0: False, 65.1: True, 600.0: False},
    )


def test_probability_at_threshold_predicts_negative(check):
    check(rates.predicted, "double", {0.5: 0, 0.5000001: 1})


def test_mean_and_vote_treat_ties_differently(check):
    check(
        lambda p: rates.predict_by_mean([p[0], p[1]]),
        "array<double>",
        [([0.25, 0.75], 1), ([0.25, 0.7], 0)],
    )
    check(
        lambda p: rates.predict_by_vote([p[0], p[1]]),
        "array<double>",
        [([0.25, 0.75], 0), ([0.6, 0.7], 1)],
    )
