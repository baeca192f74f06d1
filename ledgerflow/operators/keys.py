"""Keys: consecutive surrogate numbers and insert-if-absent.

``consecutive_numbers`` gives rows the numbers ``start + 1, start + 2, ...`` in a
total order without a global window (which would run on one task). The rows
are range-partitioned on the order and sorted within partitions; each row's
position inside its partition comes from ``monotonically_increasing_id``, and
the offset of each partition is the running total of the partition sizes,
a table with one row per partition. The ranged rows are checkpointed to
reliable storage first, so a lost executor cannot renumber anything.

``first_per_key`` and ``insert_absent`` implement an insert that skips rows
whose key is already taken, in the target or earlier in the batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.dedupe import earliest_per_key

PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def consecutive_numbers(df: DataFrame, order: list[str], name: str, start: int = 0) -> DataFrame:
    """Add column ``name`` = ``start + k`` for the k-th row (from 1) in ``order``.

    ``order`` must be a total order over the rows, or ties get an arbitrary
    but consistent sequence.
    """
    from ledgerflow.session import run_dir

    spark = df.sparkSession
    run_dir(spark, "keys")  # makes sure a reliable checkpoint folder is set
    ranged = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a running total over it is small by construction.
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    ).select("_pid", F.coalesce("_before", F.lit(0)).alias("_before"))
    within = F.col("_pos") - F.shiftleft(F.col("_pid").cast("bigint"), PARTITION_SHIFT)
    numbered = ranged.join(F.broadcast(offsets), "_pid").withColumn(
        name, (F.lit(start) + F.col("_before") + within + 1).cast("bigint")
    )
    return numbered.drop("_pid", "_pos", "_before")


def first_per_key(batch: DataFrame, key: str, order_by: str) -> DataFrame:
    """For each non-null key, the batch row with the smallest ``order_by``; rows with a NULL
    key are all kept, since NULL never conflicts."""
    others = [c for c in batch.columns if c not in (key, order_by)]
    keyed = earliest_per_key(batch.where(F.col(key).isNotNull()), key, order_by, others)
    return keyed.select(*batch.columns).unionByName(batch.where(F.col(key).isNull()))


def insert_absent(target: DataFrame, batch: DataFrame, key: str, order_by: str) -> DataFrame:
    """Rows of ``batch`` to append so that no non-null ``key`` is taken twice."""
    first = first_per_key(batch, key, order_by)
    taken = target.select(key).where(F.col(key).isNotNull())
    return first.join(taken, key, "left_anti").select(*batch.columns)
