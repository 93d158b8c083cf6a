"""Exact medians and percentiles of groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.workspace import materialize

#: Values are first counted in steps of two to this power.
_STEP_BITS = 20


def values_at_ranks(
    rows: DataFrame, keys: Sequence[str], value: str, ranks: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Per group, the values at given places of the ascending order, one column for each.

    ``value`` holds whole numbers; its NULLs don't count. ``ranks`` maps each
    result to a function from the group's size to the place, from 1 on. Equal
    rows are counted, not sorted, and so are steps of about a million values;
    only the step that holds a place is looked at value by value. So no task
    handles more rows of a group than there are steps, or values in one.
    NULL keys form groups; groups without a value are absent.
    """
    counted = materialize(rows.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count(F.lit(1)).alias("_times")))
    counted = counted.withColumn("_step", F.shiftright("_value", _STEP_BITS))
    group = Window.partitionBy(*keys)
    up_to = F.sum("_times").over(group.orderBy("_step").rowsBetween(Window.unboundedPreceding, 0))
    steps = counted.groupBy(*keys, "_step").agg(F.sum("_times").alias("_times"))
    steps = steps.select("*", (up_to - F.col("_times")).alias("_before"), F.sum("_times").over(group).alias("_size"))
    places = [F.struct(F.lit(name).alias("_name"), (rank(F.col("_size")) - F.col("_before")).alias("_place")) for name, rank in ranks.items()]
    wanted = steps.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("_step").alias("_in"), "_times", F.inline(F.array(*places)))
    wanted = wanted.where(F.col("_place").between(1, F.col("_times"))).drop("_times")

    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    inside = counted.join(wanted, [*same, F.col("_step") == F.col("_in")])
    by_value = Window.partitionBy(*keys, "_name").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    reached = inside.withColumn("_reached", F.sum("_times").over(by_value)).where(F.col("_reached") >= F.col("_place"))
    return reached.groupBy(*keys).agg(*[F.min(F.when(F.col("_name") == name, F.col("_value"))).alias(name) for name in ranks])
