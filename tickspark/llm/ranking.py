"""Running totals over groups of any size, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that each group is cut into.
PARTS = 1024


def running_total(df: DataFrame, keys: list[str], amount: str | Column, order: list[str], name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows of the same ``keys`` that come before.

    Rows come in the order of a hash of ``order``, so it is the same in every run. A group is
    cut into parts by that hash; only the parts' totals, at most ``PARTS`` a group, are summed
    in one place. ``df`` is read twice, so it should be a stored table or cheap to compute.
    """
    df = df.withColumns({"_hash": F.xxhash64(*order, F.lit(7)), "_amount": F.lit(amount) if isinstance(amount, int) else F.col(amount) if isinstance(amount, str) else amount})
    df = df.withColumns({"_part": F.pmod("_hash", F.lit(PARTS)).cast("int"), **{f"_key{k}": F.col(key) for k, key in enumerate(keys)}})
    own = [f"_key{k}" for k in range(len(keys))]
    earlier = Window.partitionBy(*own).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = df.groupBy(*own, "_part").agg(F.sum("_amount").alias("_total"))
    parts = parts.select(*[F.col(k).alias(f"{k}_") for k in own], F.col("_part").alias("_part_"), F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(*own, "_part").orderBy("_hash", *order).rowsBetween(Window.unboundedPreceding, -1)
    match = F.col("_part") == F.col("_part_")
    for k in own:
        match &= F.col(k).eqNullSafe(F.col(f"{k}_"))
    ranked = df.withColumn("_inside", F.coalesce(F.sum("_amount").over(inside), F.lit(0))).join(parts, match)
    return ranked.withColumn(name, F.col("_before") + F.col("_inside")).drop("_hash", "_amount", "_part", "_part_", "_before", "_inside", *own, *[f"{k}_" for k in own])
