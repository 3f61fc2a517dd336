"""Session settings sized for the hotel jobs.

These are the settings to start a session with. In a running one, reading stored
tables lowers the size of splits and that up to which shuffle partitions are merged,
and raises the number of partitions with the size of the tables. Shuffle partitions are sized so that each holds roughly
``target_partition_bytes`` of shuffled data, adaptive execution coalesces
small partitions and splits skewed ones (a guest or room holding a large share
of rows), and a task reads at most ``SPLIT_BYTES`` of a table.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from staylake.sources.tables import PARTITION_BYTES, PARTITION_SETTING, SPLIT_BYTES, SPLIT_SETTING

MB = 1 << 20


def recommended_settings(total_cores: int, shuffle_bytes: int = 0, target_partition_bytes: int = 256 * MB) -> dict:
    partitions = max(total_cores * 3, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        PARTITION_SETTING: str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        SPLIT_SETTING: str(SPLIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Skip recording the Python call site of every column expression; plans with many
        # expressions (the nightly integrity report) build noticeably faster.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }


def build_session(app_name: str, total_cores: int, shuffle_bytes: int = 0, **overrides: str) -> SparkSession:
    """A session with the recommended settings; ``overrides`` win (use underscores for dots)."""
    builder = SparkSession.builder.appName(app_name)
    settings = recommended_settings(total_cores, shuffle_bytes)
    settings.update({k.replace("_", "."): v for k, v in overrides.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
