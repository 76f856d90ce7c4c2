"""Dense sequential ids in a total order, computed without a single-task sort.

Rows are range-partitioned and sorted on the order columns, each row gets its
position inside its partition, and a small table of per-partition row counts
(one row per partition) turns positions into global ranks. The ranks depend
only on the data, not on how it was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from comptoir.session import ensure_checkpoint_dir


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    id_col: str,
    start: int | Column = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` = start, start+1, ... following ``order``, which must be a total order.

    The sorted rows are checkpointed to the shared folder first, so the counts
    and the positions come from the same partitioning even if a task reruns.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    # Positions restart in each partition; the lowest position of a partition is its base.
    sizes = ranged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_pos").alias("_base"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        ranged.join(F.broadcast(offsets.select("_part", "_before", "_base")), "_part")
        .withColumn(id_col, (start_col + F.col("_before") + F.col("_pos") - F.col("_base")).cast("bigint"))
        .drop("_part", "_pos", "_before", "_base")
    )
