"""Load and snapshot monitoring: reloaded lines, repeated lines, snapshot changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARED = ("is_fulfilled", "fulfillment_create_date", "net_order", "net_item", "nmv", "gmv")


def reload_duplicates(lines: DataFrame, key: str = "order_item_id") -> DataFrame:
    """Ids stored on more than one row, with their copy count."""
    return (
        lines.groupBy(key)
        .agg(F.count(F.lit(1)).alias("copies"), F.max("order_create_date").alias("order_create_date"))
        .where(F.col("copies") > 1)
    )


def repeated_snapshot_lines(lines: DataFrame) -> DataFrame:
    """(ds, line) pairs stored more than once, with the line's values."""
    return (
        lines.groupBy("ds", "order_item_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("nmv").alias("nmv"), F.max("gmv").alias("gmv"))
        .where(F.col("copies") > 1)
    )


def snapshot_changes(lines: DataFrame, before: str, after: str) -> DataFrame:
    """Lines whose fulfilment or net values differ between two snapshots.

    One pass over both snapshots grouped by line id, with each side's values
    taken by conditional aggregates (copies of a line within a snapshot are
    identical), so the comparison needs no join and no sort. A presence
    flag per side keeps a NULL value apart from a missing line. NULL equals
    NULL; NULL differs from a value.
    """
    sides = {"b": before, "a": after}
    aggs = []
    for tag, key in sides.items():
        on_side = F.col("ds") == F.lit(key)
        aggs.append(F.max(F.when(on_side, F.lit(1))).alias(f"{tag}_present"))
        aggs += [F.max(F.when(on_side, F.col(c))).alias(f"{tag}_{c}") for c in COMPARED]
    both = lines.where(F.col("ds").isin(before, after)).groupBy("order_item_id").agg(*aggs)
    changed = F.lit(False)
    for c in COMPARED:
        changed = changed | ~F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
    return both.where(F.col("b_present").isNotNull() & F.col("a_present").isNotNull() & changed).select(
        "order_item_id",
        F.col("b_is_fulfilled").alias("is_fulfilled_before"),
        F.col("a_is_fulfilled").alias("is_fulfilled_after"),
        F.col("a_fulfillment_create_date").alias("fulfillment_create_date_after"),
        F.col("b_nmv").alias("nmv_before"),
        F.col("a_nmv").alias("nmv_after"),
    )
