"""Read and parse code maps and code lists from text files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, posexplode, split, split_part, when

from cohortloom.functions.codes import canonical_phecode
from cohortloom.functions.text import trimmed
from cohortloom.operators.sets import union_all

ICD10_PHECODES = "icd10_phecode"
ICD9_PHECODES_V1 = "icd9_phecode_v1"
ICD9_PHECODES_V2 = "icd9_phecode_v2"
ICD9_TO_ICD10 = "icd9_to_icd10"
EXPERT_LABS = "expert_labs"
DIABETES_DRUGS = "diabetes_drugs"

PHECODE_FILES = (ICD10_PHECODES, ICD9_PHECODES_V1, ICD9_PHECODES_V2)
LIST_FILES = (EXPERT_LABS, DIABETES_DRUGS)


def read_code_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Build the ``code_file_line`` table from text files, given as a mapping of file name to path.

    Each file is read whole because deduplicating its codes depends on line order.
    """
    exploded_lines = posexplode(split("value", "\n")).alias("position", "line_text")
    file_dfs = [
        spark.read.text(path, wholetext=True).withColumn("file_name", lit(name))
        for name, path in paths.items()
    ]
    lines = union_all(file_dfs).select("file_name", exploded_lines)
    return lines.select(
        "file_name", (col("position") + 1).cast("long").alias("line_no"), "line_text"
    )


def parse_code_maps(lines: DataFrame) -> DataFrame:
    """Parse lines into one (file_name, source_code, target_code) row per file and code. Code lists have a null target.

    Headers and incomplete lines are skipped. Codes are deduplicated by keeping the last occurrence, except in the
    v2 ICD-9 map, where the first is kept.
    """
    file_name = col("file_name")
    line = trimmed(col("line_text"))
    is_list = file_name.isin(*LIST_FILES)
    is_crosswalk = file_name == ICD9_TO_ICD10
    source_field, target_field = (
        split_part(line, when(is_crosswalk, "|").otherwise(","), lit(position))
        for position in (1, 2)
    )
    entries = lines.filter(
        file_name.isin(*PHECODE_FILES, ICD9_TO_ICD10, *LIST_FILES)
    ).select(
        "file_name",
        when(is_list, line).otherwise(source_field).alias("source_code"),
        when(is_crosswalk, target_field)
        .when(~is_list, canonical_phecode(target_field))
        .alias("target_code"),
        when(file_name == ICD9_PHECODES_V2, -col("line_no"))
        .otherwise(col("line_no"))
        .alias("priority"),
    )
    valid_entries = entries.filter(
        (col("source_code") != "") & (is_list | (col("target_code") != ""))
    )
    return valid_entries.groupBy("file_name", "source_code").agg(
        max_by("target_code", "priority").alias("target_code")
    )


def get_source_codes(code_maps: DataFrame, file_name: str) -> DataFrame:
    """Return the ``source_code`` values for the given file."""
    return code_maps.filter(col("file_name") == file_name).select("source_code")
