import pytest
from pyspark.sql import DataFrame, SparkSession

from matchlens.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    """Documents from ``make_edge_case_rows``, with extra columns that collide with the operators' column names."""
    return materialize(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows()))
    )


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return make_documents(spark, [])
