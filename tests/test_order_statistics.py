"""Test exact quantiles over many small groups."""

import math
import random

from cohortloom.operators.order_statistics import exact_quantiles
from cohortloom.operators.sizing import SMALL_INPUT_SETTING
from cohortloom.sources.literals import literal_table
from tests.building import session_settings
from tests.comparing import get_query_plan


def test_large_input_plan_returns_same_quantiles_without_collect_list(spark):
    rng = random.Random(4)
    edge_values = [None, math.nan, math.inf, -math.inf, 1.0, 1.0]
    keys = [
        (rng.choice([None, 2**60, 2**60 + 1, *range(15)]), rng.choice([None, "", "a"]))
        for _ in range(250)
    ]
    rows = [
        (*key, rng.choice(edge_values) if rng.random() < 0.3 else rng.random())
        for key in keys
    ]
    df = literal_table(spark, rows, "person long, code string, value double")
    args = df, ["person", "code"], "value", {"third": 1 / 3, "median": 0.5, "high": 1.0}
    expected = sorted(map(repr, exact_quantiles(*args).collect()))
    with session_settings(
        spark,
        {SMALL_INPUT_SETTING: "0", "spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    ):
        actual_df = exact_quantiles(*args)
        assert "collect_list" not in get_query_plan(actual_df)
        assert sorted(map(repr, actual_df.collect())) == expected
