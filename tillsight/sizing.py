"""Size and partition estimates from plan statistics and session config, without running a Spark job."""

from pyspark.sql import DataFrame, SparkSession


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a stored table, this is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planned size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(df: DataFrame, partition_bytes: int) -> int:
    """Estimate a partition count: one per ``partition_bytes`` of source data, and at least one per core.

    Intended for steps that fan out rows, where AQE would size partitions from the small input.
    Falls back to the session's shuffle partition count if a source table's size is unknown.
    """
    spark = df.sparkSession
    leaf_nodes = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    input_bytes = sum(
        int(str(leaf_nodes.apply(i).stats().sizeInBytes()))
        for i in range(leaf_nodes.size())
    )
    if input_bytes >= spark._jsparkSession.sessionState().conf().defaultSizeInBytes():
        return get_shuffle_partitions(spark)
    return max(input_bytes // partition_bytes, spark.sparkContext.defaultParallelism)


def partition_size_settings(df: DataFrame, partition_bytes: int) -> dict[str, str]:
    """Return config overrides that limit file splits and coalesced shuffle partitions to ``partition_bytes``.

    Uses one shuffle partition per ``partition_bytes`` of source data.
    Session values that already specify smaller or more partitions are preserved.
    """
    spark = df.sparkSession
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    limits = {
        key: str(min(parse_bytes(spark.conf.get(key)), partition_bytes))
        for key in size_keys
    }
    return limits | {
        "spark.sql.shuffle.partitions": str(
            max(
                get_shuffle_partitions(spark),
                estimate_num_partitions(df, partition_bytes),
            )
        )
    }
