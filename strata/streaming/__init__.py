"""Structured Streaming jobs: incremental ingestion of arriving feed files and change logs."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_query(spark: SparkSession, writer: DataStreamWriter, state_partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query, optionally with its own number of state partitions.

    A stateful query fixes its partition count at its first start (later restarts
    take it from the checkpoint). The session setting is changed only while the
    query starts, since the query keeps its own copy of the configuration.
    """
    if state_partitions is None:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
