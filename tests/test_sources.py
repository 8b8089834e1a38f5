"""Test input readers, output storage, and the shared scratch directory."""

import os
import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import (
    assert_true,
    col,
    expr,
    raise_error,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DoubleType, IntegerType

from cohortloom.operators.reshape import Feature, FeatureColumn, pivot_cells, to_cells
from cohortloom.plans.cohort import diabetes_cohort
from cohortloom.sources import keyed, scratch, wide
from cohortloom.sources.code_files import parse_code_maps, read_code_files
from cohortloom.sources.formats import MissingColumnsError
from cohortloom.sources.keyed import ReplacingTable
from cohortloom.sources.literals import literal_table
from cohortloom.sources.locations import Location
from cohortloom.sources.schemas import LONG, SCHEMAS, TEXT, columns
from cohortloom.sources.store import Store
from cohortloom.sources.tables import CatalogTables, FolderTables, JdbcTables
from tests.building import parse_timestamp, session_settings
from tests.comparing import (
    assert_matches_reference_sql,
    assert_rows,
    collect_sorted_rows,
)


def test_csv_columns_resolve_by_name_ignoring_case_and_order(spark, tmp_path):
    (tmp_path / "i2b2_cvs.csv").write_text(
        "FACT,note,PATIENT_NUM,Indicator\r\n1.5,x,7,ACS_GINI\r\n,y,8,\r\n"
    )
    df = FolderTables(spark, tmp_path, "csv")["i2b2_cvs"]
    assert df.schema == SCHEMAS["i2b2_cvs"]
    assert_rows(df, [(7, "ACS_GINI", 1.5), (8, None, None)])


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_missing_columns_error_lists_column_names(spark, tmp_path, file_format):
    Store(spark, tmp_path).write(
        f"i2b2_cvs.{file_format}", spark.range(1).toDF("patient_num"), file_format
    )
    with pytest.raises(MissingColumnsError, match="indicator, fact"):
        FolderTables(spark, tmp_path, file_format).require(["i2b2_cvs"])


def test_malformed_csv_value_raises_instead_of_becoming_null(spark, tmp_path):
    (tmp_path / "i2b2_cvs.csv").write_text(
        "patient_num,indicator,fact\n7,ACS_GINI,high\n"
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        FolderTables(spark, tmp_path, "csv")["i2b2_cvs"].collect()


def test_csv_round_trip_preserves_edge_case_strings(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'say "x", twice',
        "line\nend",
        "tail\r",
        "a\r\nb",
        "back\\slash\\",
        "\\N",
        "#é",
    ]
    rows = [(i, text, i / 3) for i, text in enumerate(texts)]
    df = literal_table(spark, rows, "id long, text string, value double")
    assert_rows(Store(spark, tmp_path).write("texts", df, "csv"), rows)


def test_csv_without_multiline_fields_is_split_into_partitions(spark, tmp_path):
    quoted_lines = '2,"say ""x"", twice"\n3,""\n4,5" tall\n'
    (tmp_path / "i2b2_diagnoses.csv").write_text(
        "patient_num,concept_cd\n" + "1,ICD10CM:I10\n" * 997 + quoted_lines
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = FolderTables(spark, tmp_path, "csv")["i2b2_diagnoses"]
        assert (
            df.count() == 1000
            and df.select(spark_partition_id()).distinct().count() == 4
        )
        assert_rows(
            df.filter("patient_num > 1"),
            [(2, 'say "x", twice'), (3, ""), (4, '5" tall')],
        )


def test_multiline_csv_field_is_detected_and_read_as_one_row(spark, tmp_path, caplog):
    (tmp_path / "i2b2_diagnoses.csv").write_text(
        "patient_num,concept_cd\n" + "1,I10\n" * 2000 + '2,"a\n3,b"\n'
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        df = FolderTables(spark, tmp_path, "csv")["i2b2_diagnoses"]
        assert_rows(df.distinct(), [(1, "I10"), (2, "a\n3,b")])
    assert "single task" in caplog.text


def test_jobs_read_from_and_write_to_catalog(spark, small_data):
    spark.sql("CREATE DATABASE clinic")
    file_tables = FolderTables(spark, small_data)
    for name in ("observation_fact", "index_visit", "patient_dimension"):
        int_id_df = file_tables[name].withColumn(
            "patient_num", col("patient_num").cast("int")
        )
        int_id_df.toDF(*map(str.upper, int_id_df.columns)).write.saveAsTable(
            f"clinic.{name}"
        )
    catalog_tables = CatalogTables(spark, "clinic")
    diabetes_cohort(spark, catalog_tables, catalog_table="clinic.cohort")
    assert catalog_tables.names() == [
        "index_visit",
        "observation_fact",
        "patient_dimension",
    ]
    assert_matches_reference_sql(
        spark.table("clinic.cohort"), "diabetes_cohort", small_data
    )


def test_jdbc_reads_are_partitioned_by_patient_range(spark):
    visits_df = literal_table(
        spark, [(3, parse_timestamp("2016-06-01"), 40)], SCHEMAS["index_visit"]
    )
    mock_spark = mock.Mock()
    mock_spark.read.jdbc.side_effect = [
        literal_table(spark, [(3, 900)], "low_id int, high_id int"),
        visits_df,
    ]
    # The JDBC URL is a placeholder; no connection is opened.
    assert_rows(
        JdbcTables(mock_spark, "jdbc:made-up", "ehr", partitions=5)["index_visit"],
        collect_sorted_rows(visits_df),
    )
    jdbc_call = mock_spark.read.jdbc.call_args
    assert jdbc_call.args == ("jdbc:made-up", "ehr.index_visit")
    assert (
        jdbc_call.kwargs.items()
        >= dict(
            column="patient_num", lowerBound=3, upperBound=900, numPartitions=5
        ).items()
    )


def test_code_files_are_parsed_with_format_specific_rules(spark, tmp_path):
    files = {
        "icd10_phecode": 'code,phecode\r\nA1,041,"x, y"\r\nA1,5.10\nA1,bad\nA2,\nA3\n,7\n\n A4 ,1',
        "icd9_phecode_v2": "1,x\n1,2\n1,3",
        "icd9_to_icd10": "1|A1|label\n1|A2,x\n2|",
        "expert_labs": " 1-1,x \n\t\n",
        "unrelated": "1,2",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    assert_rows(
        parse_code_maps(
            read_code_files(spark, {name: str(tmp_path / name) for name in files})
        ),
        [
            ("icd10_phecode", "A1", "5.1"),
            ("icd10_phecode", "A4 ", "1.0"),
            ("icd9_phecode_v2", "1", "2.0"),
            ("icd9_to_icd10", "1", "A2,x"),
            ("expert_labs", "1-1,x", None),
        ],
    )


def test_stored_table_is_reused_only_for_same_inputs(spark, tmp_path):
    assert (
        Store(spark, tmp_path, "monday").keep("ids", lambda: spark.range(1)).count()
        == 1
    )
    assert (
        Store(spark, tmp_path, "monday").keep("ids", lambda: spark.range(2)).count()
        == 1
    )
    assert (
        Store(spark, tmp_path, "tuesday").keep("ids", lambda: spark.range(3)).count()
        == 3
    )
    assert (
        Store(spark, tmp_path, "monday").keep("ids", lambda: spark.range(4)).count()
        == 4
    )


def test_same_size_part_file_rewrite_changes_input_state(spark, tmp_path):
    table_dir = tmp_path / "index_visit.parquet"
    tables = FolderTables(spark, tmp_path)
    (table_dir / "year=2018").mkdir(parents=True)
    for name in ("part-0", "part-1"):
        (table_dir / "year=2018" / name).write_text("2018")
        os.utime(table_dir / "year=2018" / name, (1e9, 1e9))
    state_before = tables.state(["index_visit"])
    assert tables.state(["index_visit"]) == state_before
    (table_dir / "year=2018/part-1").write_text("2019")
    assert tables.state(["index_visit"]) != state_before


def test_table_is_rebuilt_after_failed_write(spark, tmp_path):
    failing_df = spark.range(0, 8, numPartitions=8).filter(
        assert_true(col("id") < 7).isNull()
    )
    with pytest.raises(Exception, match="is not true"):
        Store(spark, tmp_path).keep("ids", lambda: failing_df)
    assert Store(spark, tmp_path).keep("ids", lambda: spark.range(8)).count() == 8


def test_empty_partitioned_table_is_reused_with_its_schema(spark, tmp_path):
    empty_df = literal_table(spark, [], "part string, id long")
    Store(spark, tmp_path).keep("ids", lambda: empty_df, ["part"])
    assert (
        Store(spark, tmp_path).keep("ids", pytest.fail, ["part"]).dtypes
        == empty_df.dtypes
    )


def test_store_rejects_output_directory_with_unmanaged_files(spark, tmp_path):
    (tmp_path / "cohort").write_text("someone's notes")
    with pytest.raises(FileExistsError):
        Store(spark, tmp_path)


def test_intermediate_tables_are_written_to_shared_directory(spark):
    shared_dir = spark.conf.get(scratch.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in file for file in scratch.materialize(spark.range(3)).inputFiles()
    )
    assert str(Store(spark).folder).startswith(shared_dir)


def test_shared_directory_defaults_to_temp_directory_in_local_mode(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch.tempfile, "gettempdir", lambda: str(tmp_path))
    mock_spark = mock.Mock(_jvm=spark._jvm, _jsc=spark._jsc)
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "local[2]"
    shared_dir = scratch.get_shared_folder(mock_spark)
    assert shared_dir.is_folder() and str(shared_dir).startswith(tmp_path.as_uri())
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with(str(shared_dir))


def test_shared_directory_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(mock_spark)


def test_write_wide_fills_missing_values_and_overwrites_existing_table(spark, tmp_path):
    rows = [
        (1, "dx", "a", 1.0),
        (1, "lab", "b", 0.0),
        (2, "lab", "c", 2.5),
        (9, "dx", "a", 1.0),
    ]
    cells_df = literal_table(
        spark, rows, "id long, block string, feature string, value double"
    )
    base_df = literal_table(
        spark,
        [(1, parse_timestamp("2020-03-08 02:30")), (2, None), (3, None)],
        "id long, onset timestamp_ntz",
    )
    feature_columns = [
        FeatureColumn("phe_1.0 `é`, x", Feature("dx", "a"), IntegerType(), 0),
        FeatureColumn("LOINC:1-1", Feature("lab", "b"), DoubleType(), -100.0),
        FeatureColumn("c", Feature("lab", "c"), DoubleType(), None),
    ]
    store = Store(spark, tmp_path / "out put")
    wide.write_wide(store, "wide", cells_df, spark.range(50), "id", feature_columns[:1])
    wide.write_wide(store, "wide", cells_df, base_df, "id", feature_columns)

    wide_df = spark.read.parquet(store.path("wide"))
    assert wide_df.columns == [
        "id",
        "onset",
        *(column.name for column in feature_columns),
    ]
    expected = [
        (1, parse_timestamp("2020-03-08 02:30"), 1, 0.0, None),
        (2, None, 0, -100.0, 2.5),
        (3, None, 0, -100.0, None),
    ]
    assert_rows(wide_df, expected)
    assert pq.read_table(store.path("wide")).num_rows == 3
    assert (tmp_path / "out put/wide/_SUCCESS").exists()


def test_pivot_fills_selected_columns_without_grouping_by_cell(spark, capsys):
    cells_df, feature_columns = make_diagonal_flags(spark, 3)
    wide_df = pivot_cells(cells_df, spark.range(4), "id", feature_columns)
    wide_df.explain()
    assert not re.search(r"keys=\[[^\]]*position", capsys.readouterr().out)
    assert_rows(wide_df, [(0, 1, 0, 0), (1, 0, 1, 0), (2, 0, 0, 1), (3, 0, 0, 0)])


def make_diagonal_flags(spark, size):
    """Return long-format cells in which row n has feature n, plus a FeatureColumn for each feature."""
    cells_df = to_cells(spark.range(size), "id", "dx", col("id").cast("string"))
    return cells_df, [
        FeatureColumn(f"f{n}", Feature("dx", str(n)), IntegerType(), 0)
        for n in range(size)
    ]


def test_very_wide_table_is_split_into_column_groups(spark, tmp_path):
    cells_df, feature_columns = make_diagonal_flags(spark, 7)
    wide.write_wide(
        Store(spark, tmp_path),
        "wide",
        cells_df,
        spark.range(7),
        "id",
        feature_columns,
        group_columns=3,
    )
    first_df, second_df, third_df = (
        spark.read.parquet(str(tmp_path / f"wide-{i}-of-3")) for i in (1, 2, 3)
    )
    assert third_df.columns == ["id", "f6"]
    expected = [(row, *(int(row == column) for column in range(7))) for row in range(7)]
    assert_rows(first_df.join(second_df, "id").join(third_df, "id"), expected)


def test_task_failure_in_row_wise_write_leaves_no_partial_output(
    spark, tmp_path, monkeypatch
):
    original_widened = wide._widened
    failing_id = when(col("id") == 149, raise_error("failed for the test")).otherwise(
        col("id")
    )
    monkeypatch.setattr(
        wide,
        "_widened",
        lambda *args: original_widened(*args).withColumn("id", failing_id),
    )
    cells_df, feature_columns = make_diagonal_flags(spark, 150)
    with pytest.raises(Exception, match="failed for the test"):
        wide.write_wide(
            Store(spark, tmp_path),
            "wide",
            cells_df,
            spark.range(150),
            "id",
            feature_columns,
        )
    assert {entry.name for entry in tmp_path.glob("wide/*")} <= {"_temporary"}


def test_columnar_write_matches_row_wise_write(spark, tmp_path, monkeypatch):
    cells_df, feature_columns = make_diagonal_flags(spark, 210)
    feature_columns[0] = FeatureColumn(
        "phe_1.0 `é`, x", feature_columns[0].feature, DoubleType(), -100.0
    )
    feature_columns[1] = feature_columns[1]._replace(fill=None)
    base_df = spark.range(300).withColumn(
        "onset", expr("IF(id = 1, TIMESTAMP_NTZ '2020-03-08 02:30', NULL)")
    )
    store = Store(spark, tmp_path / "out put")
    with monkeypatch.context() as patch:
        patch.setattr(wide, "ROW_WISE_COLUMNS", len(feature_columns))
        wide.write_wide(store, "by_row", cells_df, base_df, "id", feature_columns)
    monkeypatch.setattr(
        wide,
        "_widened",
        lambda *_: pytest.fail("wide rows went through Spark's row writer"),
    )
    monkeypatch.setattr(wide, "VALUES_PER_ROW_GROUP", 2000)
    monkeypatch.setattr(wide, "ROW_GROUPS_PER_FILE", 2)
    wide.write_wide(
        store, "by_column", cells_df, base_df.filter("id = 1"), "id", feature_columns
    )
    assert pq.read_table(store.path("by_column")).num_rows == 1
    wide.write_wide(store, "by_column", cells_df, base_df, "id", feature_columns)

    actual_df, expected_df = (
        spark.read.parquet(store.path(name)) for name in ("by_column", "by_row")
    )
    assert actual_df.schema == expected_df.schema and sorted(
        actual_df.collect()
    ) == sorted(expected_df.collect())
    footers = [
        pq.read_metadata(file) for file in tmp_path.glob("out put/by_column/*.parquet")
    ]
    assert (
        sum(footer.num_rows for footer in footers) == 300
        and max(footer.num_row_groups for footer in footers) == 2
    )


def test_task_failure_in_columnar_write_leaves_no_partial_output(
    spark, tmp_path, monkeypatch
):
    original_encoded = wide._encoded
    failing_content = when(
        spark_partition_id() == 3, raise_error("failed for the test")
    ).otherwise(col("content"))
    monkeypatch.setattr(wide, "task_count", lambda _: 4)
    monkeypatch.setattr(
        wide,
        "_encoded",
        lambda *args: original_encoded(*args).withColumn("content", failing_content),
    )
    cells_df, feature_columns = make_diagonal_flags(spark, 210)
    with pytest.raises(Exception, match="failed for the test"):
        wide.write_wide(
            Store(spark, tmp_path),
            "wide",
            cells_df,
            spark.range(210),
            "id",
            feature_columns,
        )
    assert {entry.name for entry in tmp_path.glob("wide/*")} <= {"_temporary"}


class TestKeyedTable:
    SCHEMA = columns(id=LONG, name=TEXT)

    def table(self, spark, table_dir):
        return ReplacingTable(Location(spark, table_dir), self.SCHEMA, ["id"])

    def replace(self, table, keys, rows, version=None):
        changed_keys_df = literal_table(
            table.spark, [(key,) for key in keys], "id long"
        )
        table.replace(
            literal_table(table.spark, rows, self.SCHEMA), changed_keys_df, version
        )

    def stored_rows(self, table_dir):
        return sum(
            pq.read_metadata(file).num_rows for file in table_dir.rglob("*.parquet")
        )

    def test_rows_are_inserted_updated_and_deleted(self, spark, tmp_path):
        table = self.table(spark, tmp_path)
        assert table.read().isEmpty()
        self.replace(table, [1, 2, 3], [(1, "a"), (2, "b"), (3, "c")])
        self.replace(self.table(spark, tmp_path), [2, 3, 4], [(2, "B"), (4, "d")])
        assert_rows(table.read(), [(1, "a"), (2, "B"), (4, "d")])
        self.replace(table, [1, 2, 4], [])
        assert table.read().isEmpty()

    def test_replayed_merge_is_skipped(self, spark, tmp_path):
        table = self.table(spark, tmp_path)
        self.replace(table, [1], [(1, "first")], version=1)
        self.replace(table, [1], [(1, "again")], version=1)
        assert_rows(table.read(), [(1, "first")])

    def test_write_amplification_is_bounded_across_runs(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed, "MAX_PARTS", 4)
        self.replace(
            self.table(spark, tmp_path), [], [(key, "old") for key in range(5000)]
        )
        for run in range(1, 8):
            self.replace(
                self.table(spark, tmp_path),
                range(50),
                [(key, f"run {run}") for key in range(1, 50)],
            )
            assert 5000 + 50 * run <= self.stored_rows(tmp_path) <= 5000 + 70 * run
        table = self.table(spark, tmp_path)
        assert_rows(
            table.read().groupBy("name").count(), [("old", 4950), ("run 7", 49)]
        )
        assert len(list((tmp_path / "data").iterdir())) - len(table.superseded()) == 2

    def test_compaction_removes_only_parts_from_current_run(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(keyed, "MAX_PARTS", 1)
        self.replace(self.table(spark, tmp_path), [], [(1, "old"), (2, "old")])
        table = self.table(spark, tmp_path)
        for name in "abcd":
            self.replace(table, [1], [(1, name)])
        assert sorted(
            int(part.name[:10]) for part in (tmp_path / "data").iterdir()
        ) == [1, 4, 5]
        assert_rows(table.read(), [(1, "d"), (2, "old")])

    def test_merge_failure_before_commit_leaves_table_unchanged(self, spark, tmp_path):
        table = self.table(spark, tmp_path)
        self.replace(table, [1], [(1, "a")])
        with mock.patch.object(
            Location, "create_text", side_effect=OSError
        ), pytest.raises(OSError):
            self.replace(table, [1], [(1, "lost")])
        assert table.version == 1
        assert_rows(table.read(), [(1, "a")])
