"""Mixing of sources to target weights that change over the course of training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickspark.llm.ranking import running_total
from tickspark.llm.storage import row_key, stored
from tickspark.sources.tables import table_path

#: Weights of the sources in order, repeating, and how far each falls from the start of training to its end, as a part of its mean: above 0 a source fades out, below 0 it fades in.
WEIGHTS = (5.0, 2.0, 1.0)
SLOPES = (-0.4, 0.0, 0.4)
#: Times that a document is taken at most.
MOST = 3


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES, most: int = MOST) -> DataFrame:
    """(source, source_size, target, slope) from (source, size) rows.

    The sources share the sum of all sizes by weight, in order of code points, null last. None
    gets more than ``most`` times its size; what is over goes to the others by weight. Only
    one row for each source comes together in one task.
    """
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    sources = sources.withColumn("place", F.pmod(place, F.lit(len(weights))))
    sources = sources.withColumns({
        "weight": F.array(*map(F.lit, weights))[F.col("place")],
        "slope": F.array(*map(F.lit, slopes))[F.col("place")],
        "limit": (most * F.col("source_size")).cast("double"),
    }).withColumn("full_at", F.col("limit") / F.col("weight"))
    # Sources fill up in the order of full_at. The words for each unit of weight follow from those that are full.
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    fuller = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(fuller), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0)))
    sources = sources.withColumns({"level": level, "nth": F.row_number().over(order)})
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("nth", "level"))).over(everything)
    target = F.least("limit", F.coalesce(first["level"] * F.col("weight"), "limit"))
    return sources.select("source", "source_size", target.alias("target"), "slope")


def training_positions(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, slopes: tuple[float, ...] = SLOPES, most: int = MOST) -> DataFrame:
    """(doc_id, row_key, size, source_size, target, taken, positions) for every row of ``docs`` (doc_id, text, source).

    A source's documents stand in a fixed random order and are read again from the start until
    the source has its target. Its weight runs in a straight line from
    ``weight * (1 + slope)`` to ``weight * (1 - slope)``; the integral of that line says what
    share of the target is due at each moment from 0 to 1, and its inverse gives the moment
    for a document's middle word. ``taken`` is the document's size times its moments. A text
    that is null or has no words has size 0 and takes no words. Repeated rows are documents of
    their own.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")
    sized = stored(docs.select(F.col("doc_id"), F.col("source").cast("string").alias("source"), row_key().alias("row_key"), size.alias("size")), "mixing")
    targets = source_targets(sized, weights, slopes, most).withColumnRenamed("source", "source_")
    placed = running_total(sized, ["source"], "size", ["row_key"], "before")
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("source_")))
    middle = F.col("before") + F.col("size") / 2
    shares = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: (middle + k * F.col("source_size")) / F.col("target")), lambda share: share < 1
    )
    slope = F.col("slope")

    def moment(share):
        bent = ((1 + slope) - F.sqrt((1 + slope) * (1 + slope) - 4 * slope * share)) / (2 * slope)
        return F.when(slope == 0, share).otherwise(bent)

    placed = placed.withColumn("positions", F.when((F.col("target") > 0) & (F.col("size") > 0), shares).otherwise(F.array().cast("array<double>")))
    placed = placed.withColumn("positions", F.transform("positions", moment))
    taken = (F.col("size") * F.size("positions")).cast("long")
    return placed.select("doc_id", "row_key", "size", "source_size", "target", taken.alias("taken"), "positions")


def in_training_order(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them, sorted by their position in training."""
    places = training_positions(docs).where("taken > 0").groupBy(F.col("row_key").alias("_row"))
    places = places.agg(F.collect_list("positions").alias("_copies"))
    copy = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    joined = docs.withColumn("_own", row_key()).join(places, F.col("_own") == F.col("_row")).withColumn("_copy", copy)
    taken = joined.withColumn("_position", F.explode(F.expr("get(_copies, _copy - 1)")))
    return taken.orderBy("_position", "_row").drop("_own", "_row", "_copies", "_copy", "_position")


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """What the mix takes of each of all ``documents``, in training order."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return training_positions(docs).drop("row_key").orderBy(F.expr("get(positions, 0)").asc_nulls_last(), "doc_id")
