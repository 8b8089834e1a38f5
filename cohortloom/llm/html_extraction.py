"""Extract the main text from web pages. Pages are independent, so this runs in one pass without a shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortloom.llm.batches import prepare_workers
from cohortloom.llm.corpus import null_to_empty, repartition_if_small
from cohortloom.llm.tag_paths import extract_main_text


def with_main_text(
    pages_df: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Add or replace ``text_column`` with the article's text blocks in document order, joined by newlines.

    A tag path counts as content if it scores at least ``threshold`` times the page's best score (see ``tag_paths``).
    Null, empty and boilerplate-only pages produce an empty string. Duplicate rows produce the same text.
    """
    prepare_workers(pages_df.sparkSession)

    @arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_main_text(page.as_py().decode(errors="replace"), threshold)
                for page in markup
            ],
            pa.string(),
        )

    return repartition_if_small(pages_df).withColumn(
        text_column, extract(null_to_empty(html_column).cast("binary"))
    )
