"""Exact medians of large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def medians(values: DataFrame, keys: list[str], width: float = 0.001) -> DataFrame:
    """The exact median of the column `value` per group; an even count averages the middle two.

    Values are first counted by ranges of `width`. Only the range that holds the middle is then
    looked at value by value, so no group is sorted whole.
    """
    placed = values.withColumn("range", F.floor(F.col("value") / width))
    group = Window.partitionBy(*keys)
    middle = "before < total div 2 + 1 and before + n >= (total + 1) div 2"
    before = lambda order: F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")

    ranges = placed.groupBy(*keys, "range").agg(F.count("*").alias("n"))
    ranges = ranges.withColumns({"before": before(group.orderBy("range")), "total": F.sum("n").over(group)}).where(middle)
    chosen = placed.join(ranges.withColumnRenamed("before", "first").drop("n"), [*keys, "range"])
    chosen = chosen.groupBy(*keys, "range", "first", "total", "value").agg(F.count("*").alias("n"))
    ranked = chosen.withColumn("before", F.col("first") + before(Window.partitionBy(*keys, "range").orderBy("value")))
    return ranked.where(middle).groupBy(*keys).agg(((F.min("value") + F.max("value")) / 2).alias("median"))
