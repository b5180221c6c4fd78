"""Session settings for running the jobs on a large cluster.

None of the jobs changes the session's configuration; these are the settings they are designed
for, to be passed to ``SparkSession.builder.config`` or ``spark-submit --conf``.
"""

from __future__ import annotations

RECOMMENDED = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed join partitions and
    # switch joins to broadcast only when the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Scan splits that fit comfortably in executor memory.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state that outgrows memory (distinct pairs, deduplication keys).
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Event times and load days are wall-clock values.
    "spark.sql.session.timeZone": "UTC",
}


def shuffle_partitions(input_bytes: int, target_bytes: int = 256 * 1024 ** 2,
                       minimum: int = 200) -> int:
    """Initial shuffle partition count for ``input_bytes`` of input, about ``target_bytes`` each.

    Adaptive execution coalesces from there, so erring high is cheap; too few partitions spill.
    """
    return max(minimum, -(-input_bytes // target_bytes))
