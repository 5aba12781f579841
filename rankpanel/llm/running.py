"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankpanel.llm.common import settled

COMBINE = {F.sum: lambda a, b: a + b, F.bit_xor: lambda a, b: a.bitwiseXOR(b)}


def in_ranges(df: DataFrame, group: str, order: list[Column], **more: Column) -> DataFrame:
    """Write ``df`` in ranges of group and order, numbered in the new column ``part``.

    A large group lies in several ranges. ``more`` are columns to add on the
    way, each computed once.
    """
    ranged = df.repartitionByRange(F.col(group), *order).withColumns(more)
    return settled(ranged.withColumn("part", F.spark_partition_id()), "ranges")


def running(rows: DataFrame, group: str, order: list[Column], total: Callable[[Column], Column],
            **values: Column) -> DataFrame:
    """Add running totals of ``values`` over each group of ``rows`` made by ``in_ranges``.

    Each total takes in its own row and those before it. Totals run within one
    range of a group at a time, then those of the group's earlier ranges are
    added, so that no task reads a whole large group. ``total`` is ``F.sum`` or
    ``F.bit_xor``. Groups are compared by equality, so a key that may be null
    has to lie in a struct.
    """
    within = Window.partitionBy(group, "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy(group, "part").agg(*[total(v).alias(k) for k, v in values.items()])
    before = parts.select(group, "part", *[F.coalesce(total(k).over(earlier), F.lit(0)).alias(f"before_{k}") for k in values])
    return (rows.withColumns({k: total(v).over(within) for k, v in values.items()})
            .join(before, [group, "part"])
            .withColumns({k: COMBINE[total](F.col(k), F.col(f"before_{k}")) for k in values})
            .drop(*[f"before_{k}" for k in values]))
