from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark: SparkSession) -> Iterator[None]:
    """Use fewer shuffle partitions to reduce task overhead on the tiny test corpora."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
