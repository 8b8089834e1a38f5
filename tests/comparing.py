"""Helpers for comparing Spark results with expected rows, reference SQL and brute-force implementations."""

from __future__ import annotations

import contextlib
import io
import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
from pyspark.sql import DataFrame

from cohortloom.plans import sql
from cohortloom.sources.schemas import SCHEMAS


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return _sort_rows(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and floating-point rounding."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(query: str, folder: Path) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query on the tables in ``folder`` and return the connection to fetch results from."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection.execute(query)


def assert_matches_reference_sql(df: DataFrame, name: str, folder: Path) -> None:
    expected = run_sql(sql.definition(name), folder)
    assert df.columns == [column[0] for column in expected.description]
    assert_rows(df, expected.fetchall())


def pairwise_auc(outcomes: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs, counting ties as 0.5."""
    outcomes = np.asarray(outcomes)
    scores = np.asarray(scores, dtype=float)
    positive = scores[outcomes == 1][:, np.newaxis]
    negative = scores[outcomes == 0]
    return float(np.mean((positive > negative) + (positive == negative) / 2))


def fit_reference_logistic(
    features: np.ndarray, outcomes: np.ndarray, c: float
) -> np.ndarray:
    """Fit a class-balanced, L2-regularized logistic regression and return the coefficients, intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = c * len(outcomes) / (2 * np.bincount(outcomes)[outcomes])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    coefs = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ coefs))
        hessian = (
            design.T @ (design * (weights * probs * (1 - probs))[:, np.newaxis])
            + penalty
        )
        coefs -= np.linalg.solve(
            hessian, design.T @ (weights * (probs - outcomes)) + penalty @ coefs
        )
    return coefs


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return type(got) is type(wanted) and got == wanted
