"""Tests that streaming and incremental loads match batch results regardless of arrival order or interruptions."""

import os
import shutil
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.pandas.types import to_arrow_schema

from cohortloom.plans import updates
from cohortloom.sources.formats import MissingColumnsError
from cohortloom.sources.keyed import KeyedTable
from cohortloom.sources.schemas import SCHEMAS
from tests.building import parse_timestamp, make_fact, run_job, visit, write_tables
from tests.comparing import assert_matches_reference_sql, assert_rows

STREAMS = ["stream_cohort_labels", "stream_latest_labs", "stream_vital_checks"]


class IncrementalFactSource:
    """A source directory that receives a full dataset's facts incrementally, shuffled and split into three files."""

    def __init__(self, dataset_dir, source_dir):
        self.facts = source_dir / "observation_fact.parquet"
        self.facts.mkdir(parents=True)
        for name in ("index_visit.parquet", "patient_dimension.parquet"):
            shutil.copyfile(dataset_dir / name, source_dir / name)
        table = pq.read_table(dataset_dir / "observation_fact.parquet")
        shuffled_indices = np.random.default_rng(2).permutation(len(table))
        self.waiting = [
            table.take(indices) for indices in np.array_split(shuffled_indices, 3)
        ]

    def deliver(self):
        path = self.facts / f"load-{len(self.waiting)}.parquet"
        pq.write_table(self.waiting.pop(), path)
        return path


def stored_rows(directory):
    return sum(
        pq.read_metadata(path).num_rows for path in directory.rglob("part-*.parquet")
    )


def fail_after_merge():
    """Patch KeyedTable.merge to fail after publishing its rows but before the stream commits the micro-batch."""
    original_merge = KeyedTable.merge

    def merge_then_fail(table, rows, version=None):
        previous_version = table.version
        original_merge(table, rows, version)
        if table.version > previous_version:
            raise RuntimeError("stopped for the test")

    return mock.patch.object(KeyedTable, "merge", merge_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, small_data, tmp_path, name
):
    source = tmp_path / "source"
    output = tmp_path / "output"
    fact_source = IncrementalFactSource(small_data, source)
    fact_source.deliver()
    run_job(name, spark, source, output)

    fact_source.deliver()
    with fail_after_merge(), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        run_job(name, spark, source, output)

    # A late-arriving file may have an old modification time.
    os.utime(fact_source.deliver(), (1e9, 1e9))
    result_df = run_job(name, spark, source, output, files_per_batch=1)
    assert_matches_reference_sql(result_df, name, small_data)
    if name == "stream_vital_checks":
        invalid_count = sum(
            row.n_missing + row.n_out_of_range for row in result_df.collect()
        )
        assert (
            spark.read.parquet(str(output / "streamed_vitals/quarantine")).count()
            == invalid_count
            > 0
        )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_fails_to_start_when_fact_column_is_missing(
    spark, small_data, tmp_path, name
):
    path = IncrementalFactSource(small_data, tmp_path / "source").deliver()
    pq.write_table(pq.read_table(path).drop_columns("units_cd"), path)
    with pytest.raises(MissingColumnsError, match="units_cd"):
        run_job(name, spark, tmp_path / "source", tmp_path / "output")
    assert stored_rows(tmp_path / "output") == 0


@pytest.mark.parametrize("name", ["stream_cohort_labels", "stream_latest_labs"])
def test_incremental_load_writes_only_affected_rows(spark, small_data, tmp_path, name):
    fact_source = IncrementalFactSource(small_data, tmp_path / "source")
    output = tmp_path / "output"
    fact_source.deliver()
    run_job(name, spark, tmp_path / "source", output)
    initial_row_count = stored_rows(output)
    patients = (
        pq.read_table(small_data / "index_visit.parquet")["patient_num"]
        .unique()
        .to_pylist()[:50]
    )
    lab_facts = [
        make_fact(patient, "LOINC:4548-4", "2018-01-01", 8.0, "%")
        for patient in patients
    ]
    fact_source.waiting[-1] = pa.Table.from_pylist(
        lab_facts, to_arrow_schema(SCHEMAS["observation_fact"])
    )
    fact_source.deliver()
    run_job(name, spark, tmp_path / "source", output)
    assert stored_rows(output) - initial_row_count == 50 < initial_row_count


def test_cohort_includes_index_patients_before_any_fact_arrives(
    spark, small_data, tmp_path
):
    IncrementalFactSource(small_data, tmp_path / "source")
    cohort = updates.stream_cohort_labels(spark, tmp_path / "source").toPandas()
    assert (
        len(cohort) > 100
        and not cohort["outcome"].any()
        and cohort["death_date"].isna().all()
    )


def test_merge_applies_inserts_updates_and_deletes_idempotently(spark, tmp_path):
    early = {"import_date": parse_timestamp("2019-12-31 23:59")}
    late = {"import_date": parse_timestamp("2020-01-01")}
    source = write_tables(
        tmp_path / "source",
        index_visit=map(visit, range(1, 6)),
        patient_dimension=[
            {"patient_num": 1, "death_date": parse_timestamp("2022-01-01")}
        ],
        observation_fact=[
            make_fact(1, "ICD10CM:E11", "2020-01-01", **late),
            make_fact(2, "ICD10CM:E11", "2019-01-01", **early),
            make_fact(2, "ICD10CM:E11", "2018-01-01"),
            make_fact(3, "ICD10CM:E11", "2015-01-01", **late),
            make_fact(4, "ICD10CM:E11", "2019-01-01", **early),
            make_fact(4, "ICD10CM:E11", "2020-01-01", **late),
            make_fact(5, "ICD10CM:E10", "2019-01-01", **early),
            make_fact(5, "ICD10CM:E11", "2020-01-01", **late),
        ],
    )
    assert_rows(
        updates.cohort_refresh_merge(spark, source, tmp_path / "output"),
        [
            (1, "inserted", None, 1, None, parse_timestamp("2020-01-01")),
            (
                2,
                "updated",
                1,
                1,
                parse_timestamp("2019-01-01"),
                parse_timestamp("2018-01-01"),
            ),
            (3, "deleted", 0, None, None, None),
            (
                4,
                "unchanged",
                1,
                1,
                parse_timestamp("2019-01-01"),
                parse_timestamp("2019-01-01"),
            ),
        ],
    )
    initial_row_count = stored_rows(tmp_path / "output")
    rerun_df = updates.cohort_refresh_merge(spark, source, tmp_path / "output")
    assert_rows(
        rerun_df.select("patient_num", "change_type"),
        [(patient, "unchanged") for patient in (1, 2, 4)],
    )
    assert stored_rows(tmp_path / "output") == initial_row_count
