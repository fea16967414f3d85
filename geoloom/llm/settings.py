"""Session settings of jobs over texts."""

from __future__ import annotations

from pyspark.sql import SparkSession

from geoloom.session import configure

# Texts are long rows: a batch that goes to a Python worker holds so many of them, and so many bytes.
ROWS_PER_BATCH, BYTES_PER_BATCH = 1000, 4 << 20


def configure_texts(spark: SparkSession) -> SparkSession:
    """The library's settings, and batches that keep the memory of Python workers small."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_PER_BATCH))
    return spark
