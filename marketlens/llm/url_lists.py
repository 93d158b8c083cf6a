"""Filtering web captures by lists of hosts as they stood when each page was fetched.

List entries are dated: a host is blocked or allowed from a day on, until a
later entry for it says otherwise. The entries become validity intervals, and
each capture is judged by the entries valid at its fetch time. Everything here is a Spark
SQL operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: The host of a URL, without user and port. The rest of the URL may hold any characters.
_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]*?)\s*(?:[:/?#]|$)"


def _plain(host: Column) -> Column:
    return F.rtrim(F.lower(host), F.lit("."))


def url_host(url: Column) -> Column:
    """The host of each URL in lower case, null if it has none."""
    return F.nullif(_plain(F.regexp_extract(url, _HOST, 1)), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Rows (``listed``, ``action``, ``valid_from``, ``valid_to``) from dated entries.

    ``entries`` has ``host``, ``action`` (``block``, ``allow`` or ``remove``)
    and ``since``. An entry is valid until the next one for its host; of
    entries of the same time the strictest holds (block, allow, remove). The
    last interval is open. Entries without host, action or time are void.
    """
    strict = F.when(F.col("action") == "block", 2).when(F.col("action") == "allow", 1).when(F.col("action") == "remove", 0)
    known = entries.select(_plain(F.col("host")).alias("listed"), strict.alias("strict"), F.col("since").alias("valid_from"))
    # Repeated and outdone entries are dropped before hosts meet in one window.
    latest = known.where("strict is not null and listed is not null and valid_from is not null").groupBy("listed", "valid_from").agg(F.max("strict").alias("strict"))
    until = F.lead("valid_from").over(Window.partitionBy("listed").orderBy("valid_from"))
    action = F.when(F.col("strict") == 2, "block").otherwise("allow")
    return latest.select("listed", "strict", "valid_from", until.alias("valid_to")).where("strict > 0").select("listed", action.alias("action"), "valid_from", "valid_to")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with the verdict of the lists at their fetch time.

    Adds (replacing columns of the same names) ``host``, ``verdict`` (``block``
    or ``allow``) and ``listed``, the entry that decides: the one for the host
    itself, else for the closest domain above it. Without a valid entry the
    verdict is ``allow`` and ``listed`` null; so it is for captures without a
    fetch time or a URL with a host. Each row of repeated captures is returned.
    """
    own = [c for c in captures.columns if c not in ("host", "verdict", "listed")]
    located = captures.withColumn("_host", url_host(F.col(url))).withColumn("_at", F.col(fetched_at)).select(*own, "_host", "_at")

    # Captures of one host and time share a verdict, so each is looked up once.
    looks = located.where("_host is not null and _at is not null").select("_host", "_at").distinct()
    labels = F.split("_host", "\\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    valid = (F.col("_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_at") < F.col("valid_to")))
    found = looks.select("_host", "_at", F.explode(domains).alias("listed")).join(validity_intervals(entries), "listed").where(valid)
    decided = found.groupBy("_host", "_at").agg(F.max(F.struct(F.length("listed").alias("n"), "listed", "action")).alias("_by"))
    judged = located.join(decided, ["_host", "_at"], "left")
    return judged.select(
        *own, F.col("_host").alias("host"), F.coalesce("_by.action", F.lit("allow")).alias("verdict"), F.col("_by.listed").alias("listed")
    )
