"""Tests for extracting facts from multiple domains in a single pass."""

from cohortloom.clinical import domains
from cohortloom.sources.tables import open_tables
from tests.building import INDEX_TIME, concept, make_fact, visit, write_tables
from tests.comparing import assert_rows, get_query_plan


def test_visit_join_condition_does_not_reference_concept_codes(spark, tmp_path):
    codes = ("ICD10CM:I10", "ICD10CM:E11", "RXNORM:1", "LOINC:1-1")
    time_by_patient = {1: "2016-01-01", 2: INDEX_TIME, 3: "2010-01-01"}
    facts = [
        make_fact(patient, code, time)
        for patient, time in time_by_patient.items()
        for code in codes
    ]
    tables = open_tables(
        spark,
        write_tables(
            tmp_path, observation_fact=facts, index_visit=[*map(visit, time_by_patient)]
        ),
    )
    records = domains.extract_patient_records(
        tables["observation_fact"], tables["index_visit"], domains.CLINICAL_DOMAINS
    )
    join_nodes = [
        line
        for line in get_query_plan(records.frame).splitlines()
        if "Join" in line and "lookback_start" in line
    ]
    assert join_nodes and not any("concept_cd" in line for line in join_nodes)
    actual_df = records.frame.select(
        "patient_num", "concept_cd", domains.DOMAIN_BITMASK_COLUMN
    )
    assert_rows(
        actual_df, [(1, "ICD10CM:I10", 1), (1, "RXNORM:1", 2), (2, "RXNORM:1", 2)]
    )


def test_concept_path_codes_are_pushed_down_within_limit_and_joined_otherwise(
    spark, tmp_path, monkeypatch
):
    facts = [
        make_fact(1, code, "2010-01-01") for code in ("VIT|HT", "VIT|HT", "VIT|WT")
    ]
    child_concepts = [
        concept(code, f"{domains.HEIGHT.path}{i}")
        for i, code in enumerate([None, "VIT|HT", "VIT|HT"])
    ]
    source = write_tables(
        tmp_path,
        observation_fact=facts,
        index_visit=[visit(1)],
        concept_dimension=child_concepts,
    )
    tables = open_tables(spark, source)
    facts_df, visits_df, concepts_df = tables.require(
        ["observation_fact", "index_visit", "concept_dimension"]
    )
    for max_codes in (1, 0):
        monkeypatch.setattr(domains, "MAX_NAMED_CODES", max_codes)
        actual_df = domains.extract_patient_records(
            facts_df, visits_df, [domains.HEIGHT], concepts=concepts_df
        ).frame
        assert any(
            "PushedFilters" in line and "VIT|HT" in line
            for line in get_query_plan(actual_df).splitlines()
        ) == bool(max_codes)
        assert_rows(actual_df.select("patient_num", "concept_cd"), [(1, "VIT|HT")] * 2)
