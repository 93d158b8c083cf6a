"""What changes from one daily snapshot of order lines to the next.

A snapshot repeats all lines, though only few of them change from day to day.
Lines are compared by a digest of their content: only ids and digests are
shuffled, and the content is fetched for the changed lines alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import year_month
from marketlens.functions.money import convert_currency
from marketlens.operators.sales import CATEGORY_PATH
from marketlens.sources.kept import KeptTable
from marketlens.workspace import materialize

LINE = "order_item_id"
_DIGEST = "digest STRUCT<a: BIGINT, b: BIGINT>"


def content_digest(columns: Sequence[str]) -> Column:
    """128 bits that differ if any of the columns does; NULL equals only NULL."""
    # Hashing skips NULLs, so whether a value is one is hashed as well.
    content = [part for c in columns for part in (F.col(c), F.col(c).isNull())]
    return F.struct(F.xxhash64(*content).alias("a"), F.xxhash64(F.lit("b"), *content).alias("b")).alias("digest")


def changed_lines(before: DataFrame, after: DataFrame) -> DataFrame:
    """Lines that differ between two states, or are in one only: ``was`` and ``now``, NULL where absent.

    Both states have the line's id, ``digest`` and what else it takes to find
    the line; copies of a line count once.
    """
    states = [df.where(F.col(LINE).isNotNull()).select(LINE, F.struct(*[c for c in df.columns if c != LINE]).alias("s")) for df in (before, after)]
    both = states[0].select(LINE, F.col("s").alias("was"), F.lit(None).cast(states[1].schema["s"].dataType).alias("now")).unionByName(
        states[1].select(LINE, F.lit(None).cast(states[0].schema["s"].dataType).alias("was"), F.col("s").alias("now"))
    )
    compared = both.groupBy(LINE).agg(F.min("was").alias("was"), F.min("now").alias("now"))
    return compared.where(~F.col("was.digest").eqNullSafe(F.col("now.digest")))


# --- Versions of every line -------------------------------------------------


def add_snapshot(history: KeptTable, snapshot: DataFrame, day: str) -> None:
    """Fold the snapshot of a new ``day`` into the history of line versions.

    ``versions`` gets the content of lines that are new or changed, ``ended``
    the versions that are over and the last day they held. Lines that stay as
    they are cost no space. Days must be added in order; rows without a line
    id are left out.
    """
    known = history.days
    columns = [c for c in snapshot.columns if c != LINE]
    open_versions = history.read("versions", f"{LINE} BIGINT, {_DIGEST}").withColumnRenamed("day", "valid_from")
    ended = history.read("ended", f"{LINE} BIGINT, valid_from STRING").select(LINE, "valid_from")
    open_versions = open_versions.join(ended, [LINE, "valid_from"], "left_anti").select(LINE, "digest", "valid_from")
    dated = snapshot.select("*", content_digest(columns))
    changed = materialize(changed_lines(open_versions, dated.select(LINE, "digest")))
    over = changed.where("was is not null").select(LINE, "was.valid_from", F.lit(known[-1] if known else None).cast("string").alias("valid_to"))
    history.write(over, "ended", day)
    history.write(_content_of(changed.where("now is not null").select(LINE, "now.digest"), dated), "versions", day)
    history.commit(day)


def _content_of(lines: DataFrame, dated: DataFrame) -> DataFrame:
    """The row of ``dated`` for each of the ``lines``, which have one digest each."""
    # As plain columns the digests can be keys of both steps, so copies are
    # dropped where the join has brought them, without another shuffle.
    halves = {f"digest_{half}": F.col(f"digest.{half}") for half in ("a", "b")}
    dated, lines = (df.withColumns(halves).drop("digest") for df in (dated, lines))
    found = dated.join(lines, [LINE, *halves], "left_semi").dropDuplicates([LINE, *halves])
    return found.withColumn("digest", F.struct(F.col("digest_a").alias("a"), F.col("digest_b").alias("b"))).drop(*halves)


def line_versions(history: KeptTable, schema: str) -> DataFrame:
    """Every version of every line, with the first and the last day it held (NULL: it still does).

    ``schema`` is that of the snapshots that were added.
    """
    versions = history.read("versions", schema).withColumnRenamed("day", "valid_from")
    ended = history.read("ended", f"{LINE} BIGINT, valid_from STRING, valid_to STRING").drop("day")
    # What began on the newest day still holds, so it needs no join.
    newest = F.col("valid_from").isin(history.days[-1:])
    found = versions.where(~newest).join(ended, [LINE, "valid_from"], "left")
    found = found.unionByName(versions.where(newest).withColumn("valid_to", F.lit(None).cast("string")))
    return found.select(LINE, "valid_from", "valid_to", *[c for c in versions.columns if c not in (LINE, "valid_from")])


# --- Category sales kept up to date -----------------------------------------

_FIGURES = {"lines": "BIGINT", "orders": "DECIMAL(20,4)", "net_items": "BIGINT", "nmv": "DECIMAL(36,11)", "gmv": "DECIMAL(36,11)"}
_REPORTED = [name for name in _FIGURES if name != "lines"]
_KEYS = [*CATEGORY_PATH, "month"]


def _sales(lines: DataFrame, excluded: str) -> DataFrame:
    """Category, month and amounts of the lines that count as sales."""
    counted = lines.where(
        (F.col("is_fulfilled") == 1)
        & F.col("payment_method").isNotNull()
        & F.col("fulfillment_create_date").isNotNull()
        & ~F.col("category1").contains(excluded)
    )
    return counted.select(
        *[c for c in ("ds", LINE) if c in lines.columns],
        *CATEGORY_PATH,
        year_month("fulfillment_create_date").alias("month"),
        F.lit(1).alias("lines"),
        F.col("net_order").alias("orders"),
        F.col("net_item").alias("net_items"),
        convert_currency("nmv").alias("nmv"),
        convert_currency("gmv").alias("gmv"),
    )


def restate_sales(figures: KeptTable, snapshots: DataFrame, day: str, excluded: str = "Test") -> None:
    """Bring the stored category sales per month from the last stored day to ``day``.

    Only lines that changed between the two snapshots are summed: as they were
    with a minus sign, as they are with a plus. A day that is stored already
    is left as it is.
    """
    known = figures.days
    if day in known:
        return
    last = known[-1] if known else ""
    sales = _sales(snapshots.where(F.col("ds").isin(last, day)), excluded)
    dated = sales.select("*", content_digest([*_KEYS, *_FIGURES]))
    side = dated.select(LINE, "digest", "ds")
    changed = changed_lines(side.where(F.col("ds") == last), side.where(F.col("ds") == day))
    signed = changed.select(LINE, F.inline(F.array(F.struct("was.ds", F.lit(-1).alias("sign")), F.struct("now.ds", F.lit(1).alias("sign")))))
    lines = dated.dropDuplicates(["ds", LINE]).join(signed.where("ds is not null"), ["ds", LINE])
    moves = lines.select(*_KEYS, *[(F.col(name) * F.col("sign")).alias(name) for name in _FIGURES], F.lit(True).alias("moved"))
    before = _stored(figures).where((F.col("day") == last) & (F.col("lines") > 0)).select(*_KEYS, *_FIGURES, F.lit(False).alias("moved"))

    def total(name: str, rows: Column) -> Column:
        return F.coalesce(F.sum(F.when(rows, F.col(name))), F.lit(0)).cast(_FIGURES[name])

    now = before.unionByName(moves).groupBy(*_KEYS).agg(
        *[total(name, F.lit(True)).alias(name) for name in _FIGURES],
        *[(total(name, F.col("moved")) if known else F.lit(None)).cast(_FIGURES[name]).alias(f"{name}_change") for name in _REPORTED],
        F.max(~F.col("moved")).alias("was_there"),
    )
    figures.write(now.where("lines > 0 or was_there").drop("was_there"), "figures", day)
    figures.commit(day)


def _stored(figures: KeptTable) -> DataFrame:
    columns = [f"{k} STRING" for k in _KEYS] + [f"{name} {kind}" for name, kind in _FIGURES.items()]
    return figures.read("figures", ", ".join(columns + [f"{name}_change {_FIGURES[name]}" for name in _REPORTED]))


def restated_sales(figures: KeptTable) -> DataFrame:
    """The stored figures of every day, and how they changed from the day before."""
    return _stored(figures).select(F.col("day").alias("ds"), *_KEYS, *_REPORTED, *[f"{name}_change" for name in _REPORTED])
