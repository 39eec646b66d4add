import pytest

from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def make_docs(spark: SparkSession):
    """Documents from texts (made up for the tests), in several partitions, with columns that operators ignore."""
    def make(texts, first_id=1):
        rows = [(i, t, "src", 7, "x") for i, t in enumerate(texts, first_id)]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, shard int, n_words string").repartition(3)
    return make
