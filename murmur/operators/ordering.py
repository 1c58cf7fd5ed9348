"""Exact per-group positions without putting a whole group in one task.

Range partitioning on (group, order columns) splits a hot group across many
tasks; rows are numbered inside each sorted partition, and a small table of
per-(group, partition) block sizes turns local numbers into global
positions. No task ever holds more than one partition's rows, however
skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def positions_within(df: DataFrame, group: str | list[str], order: list[str],
                     partitions: int | None = None, out: str = "position") -> DataFrame:
    """`df` with a 1-based `out` column: each row's rank in its `group` (one or
    more columns) by `order` (a total order is required: the last order
    columns must break all ties)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = [group] if isinstance(group, str) else list(group)
    keys = [F.col(c) for c in groups] + [F.col(c) for c in order]
    ranged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id()))
    # Materialise once so both uses below see the same partitioning and ids.
    ranged = ranged.checkpoint(eager=True)
    blocks = ranged.groupBy(*groups, "_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                                 F.min("_mid").alias("_first"))
    w = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    # One row per (group, partition), at most groups + partitions rows: small
    # next to the data, so adaptive execution broadcasts it when it fits.
    joined = ranged.join(blocks.select(*groups, "_pid", "_first", "_before"), [*groups, "_pid"])
    pos = F.col("_before") + (F.col("_mid") - F.col("_first")) + 1
    return joined.withColumn(out, pos.cast("long")).drop("_pid", "_mid", "_first", "_before")
