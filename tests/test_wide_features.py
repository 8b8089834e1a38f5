"""Tests for the transformations that build a wide feature table from a site's records."""

from pyspark.sql.functions import col

from cohortloom.functions.codes import ingredient_from_name
from cohortloom.operators.reshape import Feature, sparse_rows
from cohortloom.sources.literals import literal_table
from tests.building import session_settings
from tests.comparing import get_query_plan


def test_sparse_rows_merges_runs_across_batches_and_partitions(spark):
    coordinates = [
        (1, 4),
        (1, 0),
        (1, 3),
        (2, 1),
        (None, 1),
        (1, 2),
        (4, 0),
        (2, 0),
        (2, 4),
        (1, 1),
    ]
    records = [(person, "lab", str(index), index / 2) for person, index in coordinates]
    cells_df = literal_table(
        spark, records, "person long, block string, feature string, value double"
    ).coalesce(2)
    persons_df = spark.range(1, 4).toDF("person")
    features = [Feature("lab", str(index)) for index in range(5)]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        rows = sorted(
            sparse_rows(
                cells_df, persons_df, "person", features, in_runs=True
            ).collect()
        )
    assert rows == [
        (1, [0, 1, 2, 3, 4], [0, 0.5, 1, 1.5, 2]),
        (2, [0, 1, 4], [0, 0.5, 2]),
        (3, [], []),
    ]


def test_ingredient_from_name_avoids_higher_order_functions(spark):
    drug_names = ["a", " a b\t", "a / b/c\n", "a/ /b", " / ", "", "/a", "a /\x0bb"]
    names_df = literal_table(
        spark, [(name,) for name in [*drug_names, None]], "name string"
    ).repartition(2)
    result_df = names_df.select("name", ingredient_from_name(col("name")))
    expected = {
        name: "_".join(part.strip(" \t\r\n") for part in name.split("/"))
        for name in drug_names
    }
    assert dict(result_df.collect()) == {**expected, None: None}
    assert "lambdafunction" not in get_query_plan(result_df)
