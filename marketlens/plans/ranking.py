"""Deal ranking: sellable SKUs of the last 60 days scored on 11 metrics.

Plan shape: the order lines are aggregated to SKU groups first (one
shuffle, partially aggregated, so the hot SKU collapses before it moves),
then joined to per-SKU traffic, the sellable SKU set and the approved
campaign entries. Those joins are keyed by SKU and Spark's adaptive
execution broadcasts a side only when its measured size is under the
broadcast threshold, and sort-merges otherwise. Moments of the scored
metrics are one more aggregate, a single row applied to the rows as literals.
"""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.money import average_item_value, average_order_value, gross_to_net
from marketlens.operators.filters import day_range, exclude_categories
from marketlens.operators.frames import label_missing
from marketlens.operators.sales import SKU_KEYS, campaign_entries, join_campaign, sku_sales, traffic_totals
from marketlens.operators.scoring import column_moments, composite_score, grouped_weighted_zscores, weighted_zscores
from marketlens.settings import NOT_IN_CAMPAIGN, RunSettings

METRICS = ("orders", "items_sold", "nmv", "gmv", "cart", "coupon", "pageview", "cr", "aiv", "aov", "g2n")
LABEL_COLUMNS = ("child_campaign_name", "campaign_price")
RANKING_KEYS = LABEL_COLUMNS + SKU_KEYS


def sales_lines(snapshot: DataFrame, settings: RunSettings) -> DataFrame:
    """Fulfilled consumer lines of the sales window (fulfilled on or after run day - 60)."""
    return snapshot.where(
        day_range("fulfillment_create_date", settings.sales_start)
        & (F.col("is_fulfilled") == 1)
        & (F.col("b2b") == 0)
    )


def trailing_views(traffic: DataFrame, settings: RunSettings) -> DataFrame:
    """Page views per SKU from run day - 7 on, with no upper bound."""
    return traffic_totals(traffic.where(F.col("ds") >= F.lit(settings.traffic_start_key)))


def ranking_sales(
    snapshot: DataFrame, traffic: DataFrame, catalog: DataFrame, settings: RunSettings, catalog_join: str = "left_semi"
) -> DataFrame:
    """SKU-level sales of the ranking, before campaign labels."""
    return sku_sales(
        sales_lines(snapshot, settings),
        trailing_views(traffic, settings),
        catalog,
        catalog_join=catalog_join,
        min_items=settings.min_items_sold,
        min_orders=settings.min_orders,
    )


def ranking_rows(
    snapshot: DataFrame,
    traffic: DataFrame,
    catalog: DataFrame,
    campaigns: DataFrame,
    settings: RunSettings,
    catalog_join: str = "left_semi",
) -> DataFrame:
    """The rows the ranking scores: labelled, with ratios, after the category exclusion.

    A SKU in several approved entries gets one row per distinct campaign
    name and price, and each of those rows counts in the moments.
    """
    sales = ranking_sales(snapshot, traffic, catalog, settings, catalog_join)
    entries = (
        campaign_entries(campaigns, settings.master_campaign_id, settings.approved_status)
        .select("sku", "child_campaign_name", "campaign_price")
        .distinct()
    )
    labelled = join_campaign(sales, entries).select(
        label_missing("child_campaign_name", NOT_IN_CAMPAIGN).alias("child_campaign_name"),
        label_missing("campaign_price", NOT_IN_CAMPAIGN).alias("campaign_price"),
        *SKU_KEYS,
        "orders",
        "items_sold",
        "nmv",
        "gmv",
        "cart",
        "coupon",
        F.coalesce(F.col("pageview"), F.lit(0)).cast("bigint").alias("pageview"),
        F.coalesce(F.col("cr"), F.lit(0.0)).alias("cr"),
        F.coalesce(average_item_value("nmv", "items_sold"), F.lit(0.0)).alias("aiv"),
        F.coalesce(average_order_value("nmv", "orders"), F.lit(0.0)).alias("aov"),
        F.coalesce(gross_to_net("nmv", "gmv"), F.lit(0.0)).alias("g2n"),
    )
    return exclude_categories(labelled, "category1", settings.ranking_excluded_category1)


def _weights(settings: RunSettings) -> dict[str, float]:
    w = settings.ranking_weights
    missing = [m for m in METRICS if m not in w]
    if missing:
        raise ValueError(f"no weight for {missing}")
    return {m: w[m] for m in METRICS}


def score_rows(rows: DataFrame, settings: RunSettings, within: tuple[str, ...] = ()) -> DataFrame:
    """Add the 11 weighted z-scores and their sum ``score``.

    Whole-table moments are computed immediately from ``rows``, which are
    then read again for the scores; at scale pass rows that were written
    once (:func:`marketlens.workspace.materialize`), as the jobs do.
    """
    weights = _weights(settings)
    scored = grouped_weighted_zscores(rows, weights, within) if within else weighted_zscores(rows, weights)
    return composite_score(scored, [f"{m}_score" for m in METRICS])


def deal_ranking(
    snapshot: DataFrame,
    traffic: DataFrame,
    catalog: DataFrame,
    campaigns: DataFrame,
    settings: RunSettings | None = None,
    catalog_join: str = "left_semi",
    within: tuple[str, ...] = (),
) -> DataFrame:
    """The ranking, sorted by score descending (SKU and labels break ties).

    ``within=("category1",)`` takes the moments per top category instead
    of over all rows. ``catalog_join="inner"`` counts each line once per
    sellable catalogue listing, as a plain join does.
    """
    s = settings or RunSettings()
    rows = ranking_rows(snapshot, traffic, catalog, campaigns, s, catalog_join)
    return sort_ranking(score_rows(rows, s, within))


def sort_ranking(scored: DataFrame) -> DataFrame:
    """Score descending; SKU, campaign name and price break ties."""
    return scored.orderBy(
        F.col("score").desc(), F.col("sku").asc(), F.col("child_campaign_name").asc(), F.col("campaign_price").asc()
    )


def metric_moments(rows: DataFrame) -> DataFrame:
    """Mean and sample deviation of the 11 metrics over the scored rows, and their count."""
    return column_moments(rows, METRICS)


def top_per_group(ranked: DataFrame, by: str = "category1", k: int = 10) -> DataFrame:
    """The ``k`` best rows of each group, ``rank`` 1..k.

    Spark keeps at most ``k`` rows per group in each task before the
    shuffle, so a large group never lands whole in one task.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(by).orderBy(
        F.col("score").desc(), F.col("sku").asc(), F.col("child_campaign_name").asc(), F.col("campaign_price").asc()
    )
    return ranked.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def not_in_campaign(ranked: DataFrame, min_score: float = 0.0) -> DataFrame:
    """Well-scoring ranked rows without a campaign entry."""
    return ranked.where((F.col("child_campaign_name") == NOT_IN_CAMPAIGN) & (F.col("score") > min_score))


def stock_cover(entries: DataFrame, catalog: DataFrame, lines: DataFrame, settings: RunSettings) -> DataFrame:
    """Days that the stock of each SKU in ``entries`` lasts at its pace of sales.

    The stock is that of the SKU's best sellable listing, 0 if it has none.
    Copies of a line count once. Without net sales there is no pace.
    """
    sellable = catalog.where((F.col("is_visible") == 1) & (F.col("is_purchasable") == 1) & (F.col("stock_available") > 0))
    stock = sellable.groupBy("sku").agg(F.max("stock_available").cast("bigint").alias("stock"))
    sold = lines.select("order_item_id", "sku", "net_item").dropDuplicates(["order_item_id"])
    items = sold.groupBy("sku").agg(F.sum("net_item").alias("items"))
    found = entries.select("sku").where("sku is not null").distinct().join(stock, "sku", "left").join(items, "sku", "left")
    found = found.select("sku", F.coalesce("stock", F.lit(0)).alias("stock"), F.coalesce("items", F.lit(0)).alias(f"items_{settings.sales_days}d"))
    pace = F.col(f"items_{settings.sales_days}d") / settings.sales_days
    return found.withColumn("days_left", F.when(pace > 0, F.col("stock") / pace))
