"""Trade journal: closing fills matched with the fills that they close, oldest first."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.operators.positions import ledger

BOOK = ["strategy_id", "broker_id", "run_counter", "deployment_type", "instrument", "product_type"]


def opened_and_closed(positions: DataFrame) -> DataFrame:
    """Fills with the quantity that each closes of the opposite side's open position, and what it then opens."""
    fills = ledger(positions.filter(F.trim("txn_type").isin("B", "S") & (F.col("quantity") > 0)))
    quantity = F.col("quantity").cast("bigint")
    signed = F.when(F.col("txn_type") == "B", quantity).otherwise(-quantity)
    earlier = Window.partitionBy(*BOOK).orderBy("entry_date", "id").rowsBetween(Window.unboundedPreceding, -1)
    held = F.coalesce(F.sum(signed).over(earlier), F.lit(0))
    against = F.when(F.col("txn_type") == "B", -held).otherwise(held)
    closes = F.least(quantity, F.greatest(against, F.lit(0)))
    return fills.withColumn("closes", closes).withColumn("opens", quantity - F.col("closes"))


def trade_round_trips(positions: DataFrame) -> DataFrame:
    """One row for each opening fill and fill that closes some of it, and for what stays open.

    Bought and sold quantities of one book lie on a line each, in the order of opening. Closing
    fills cover the same line in their own order, so a round trip is a stretch between two
    neighbouring ends of either kind. No fill is compared with all others.
    """
    fills = opened_and_closed(positions)
    fill = F.struct("id", F.col("entry_date").alias("at"), F.col("traded_price").alias("price"))
    nothing = F.lit(None).cast("struct<id:bigint,at:timestamp_ntz,price:decimal(10,2)>")
    line = [*BOOK, "side"]
    before = Window.partitionBy(*line).orderBy("entry_date", "id").rowsBetween(Window.unboundedPreceding, -1)

    def starts(amount: str, side: F.Column) -> DataFrame:
        part = fills.filter(F.col(amount) > 0).withColumn("side", side)
        return part.withColumn("_at", F.coalesce(F.sum(amount).over(before), F.lit(0)))

    opening = starts("opens", F.col("txn_type"))
    closing = starts("closes", F.when(F.col("txn_type") == "B", F.lit("S")).otherwise(F.lit("B")))
    # A closing fill is wrapped, so that "closed by nobody" from the last one's end on differs from "no change here".
    ends = closing.groupBy(*line).agg(F.sum("closes").alias("_at")).select(*line, "_at", nothing.alias("_open"), F.struct(nothing.alias("by")).alias("_close"))
    points = opening.select(*line, "_at", fill.alias("_open"), F.lit(None).cast("struct<by:struct<id:bigint,at:timestamp_ntz,price:decimal(10,2)>>").alias("_close"))
    points = points.unionByName(closing.select(*line, "_at", nothing.alias("_open"), F.struct(fill.alias("by")).alias("_close"))).unionByName(ends)
    total = opening.groupBy(*line).agg(F.sum("opens").alias("_at"))
    points = points.unionByName(total.select(*line, "_at", nothing.alias("_open"), F.lit(None).cast(points.schema["_close"].dataType).alias("_close")))

    order = Window.partitionBy(*line).orderBy("_at")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = points.select(
        *line, F.last("_open", ignorenulls=True).over(upto).alias("o"), F.last("_close", ignorenulls=True).over(upto)["by"].alias("c"),
        (F.lead("_at").over(order) - F.col("_at")).alias("quantity"),
    ).filter(F.col("quantity") > 0)
    gain = (F.col("c.price") - F.col("o.price")) * F.when(F.col("side") == "B", 1).otherwise(-1).cast("decimal(1,0)")
    return parts.select(
        F.col("o.id").alias("open_id"), F.col("c.id").alias("close_id"), "strategy_id", "instrument", "side", "quantity",
        F.col("o.at").alias("opened_at"), F.col("c.at").alias("closed_at"),
        (gain * F.col("quantity").cast("decimal(12,0)")).cast("decimal(24,2)").alias("profit"),
    )
