"""Jobs of the deal ranking and the SKU and campaign reports around it."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import convert_currency, safe_ratio
from marketlens.jobs.common import publish, settings_for, snapshot, table
from marketlens.operators.filters import day_range
from marketlens.operators.sales import campaign_entries, sellable_skus as sellable_set
from marketlens.plans import missed_sales
from marketlens.plans import ranking as plan
from marketlens.workspace import materialize


def _inputs(spark: SparkSession, data_dir: str):
    return (
        snapshot(spark, data_dir, settings_for(spark)),
        table(spark, data_dir, "sku_traffic"),
        table(spark, data_dir, "sku_catalog"),
        table(spark, data_dir, "campaign_skus"),
    )


def traffic_trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page views per SKU over the trailing week, with no upper date bound."""
    return plan.trailing_views(table(spark, data_dir, "sku_traffic"), settings_for(spark))


def sellable_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs with a visible, purchasable, in-stock catalogue listing."""
    return sellable_set(table(spark, data_dir, "sku_catalog"))


def approved_campaign_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct approved entries of the ranking's master campaign, price in major units."""
    s = settings_for(spark)
    return campaign_entries(table(spark, data_dir, "campaign_skus"), s.master_campaign_id, s.approved_status)


def sku_sales_60d(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU-level sales of the ranking window for sellable SKUs with traffic."""
    lines, traffic, catalog, _ = _inputs(spark, data_dir)
    return plan.ranking_sales(lines, traffic, catalog, settings_for(spark))


def ranked_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the deal ranking, sorted by score, without publishing them."""
    return plan.sort_ranking(_unsorted_ranking(spark, data_dir))


def deal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deal ranking, sorted by score; published as the dated report ``MegaL3_special``."""
    # The scores are a projection of rows already written: publish them directly.
    return publish(spark, ranked_deals(spark, data_dir), "MegaL3_special", settings_for(spark).run_day, copy_first=False)


def _unsorted_ranking(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    s = settings_for(spark)
    rows = materialize(plan.ranking_rows(*_inputs(spark, data_dir), s, kw.get("catalog_join", "left_semi")))
    return plan.score_rows(rows, s, kw.get("within", ()))


def deal_ranking_catalog_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking with sums multiplied by the number of sellable listings of a SKU."""
    return _unsorted_ranking(spark, data_dir, catalog_join="inner")


def deal_ranking_within_category1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking with z-scores taken within each top category."""
    return _unsorted_ranking(spark, data_dir, within=("category1",))


def top_deals_per_category1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-scoring ranking rows in each top category."""
    ranked = plan.top_per_group(_unsorted_ranking(spark, data_dir), "category1", 10)
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def deals_not_in_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positively scored ranking rows with no approved campaign entry."""
    return plan.not_in_campaign(_unsorted_ranking(spark, data_dir))


def deal_metric_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample deviation of the 11 metrics over the rows the ranking scores."""
    s = settings_for(spark)
    return plan.metric_moments(plan.ranking_rows(*_inputs(spark, data_dir), s))


def campaign_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each approved campaign price against the SKU's average paid price over 60 days."""
    s = settings_for(spark)
    entries = campaign_entries(table(spark, data_dir, "campaign_skus"), s.master_campaign_id, s.approved_status).where(
        F.col("campaign_price").isNotNull()
    )
    sales = plan.sales_lines(snapshot(spark, data_dir, s), s).where(F.col("net_item") > 0)
    paid = sales.groupBy("sku").agg(
        F.sum(F.col("paid_price") * F.col("net_item")).alias("_paid"), F.sum("net_item").alias("_items")
    )
    avg_paid = safe_ratio("_paid", "_items")
    return (
        entries.join(paid, on="sku", how="left")
        .withColumn("avg_paid", avg_paid)
        .select(
            "sku",
            "child_campaign_id",
            "child_campaign_name",
            "campaign_price",
            "avg_paid",
            safe_ratio("campaign_price", "avg_paid").alias("ratio"),
        )
    )


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs approved in two or more child campaigns of the master campaign."""
    s = settings_for(spark)
    approved = table(spark, data_dir, "campaign_skus").where(
        (F.col("master_campaign_id") == s.master_campaign_id) & (F.col("campaign_sku_status") == s.approved_status)
    )
    return (
        approved.groupBy("sku")
        .agg(
            F.countDistinct("child_campaign_id").alias("children"),
            F.array_sort(F.collect_set("child_campaign_name")).alias("names"),
        )
        .where(F.col("children") >= 2)
    )


def unsellable_top_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs sold in the last 60 days that cannot be bought now, by lost sales value."""
    s = settings_for(spark)
    catalog = table(spark, data_dir, "sku_catalog")
    sold = plan.sales_lines(snapshot(spark, data_dir, s), s).groupBy("sku").agg(
        F.sum("net_item").alias("items"), F.sum(convert_currency("nmv")).alias("_nmv")
    )
    listed = catalog.select("sku").distinct().withColumn("in_catalog", F.lit(True))
    return (
        sold.join(sellable_set(catalog), on="sku", how="left_anti")
        .join(listed, on="sku", how="left")
        .select(
            "sku",
            "items",
            F.col("_nmv").cast("double").alias("nmv"),
            F.coalesce(F.col("in_catalog"), F.lit(False)).alias("in_catalog"),
        )
        .orderBy(F.col("nmv").desc_nulls_last(), F.col("sku"))
    )


def viewed_not_sold(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs viewed in the last week with no fulfilled sale in 60 days."""
    s = settings_for(spark)
    views = plan.trailing_views(table(spark, data_dir, "sku_traffic"), s).where(F.col("pageview") > 0)
    sold = snapshot(spark, data_dir, s).where(
        day_range("fulfillment_create_date", s.sales_start) & (F.col("is_fulfilled") == 1)
    )
    # Distinct sold SKUs are collapsed per task first, so a hot SKU's lines
    # never meet in one task.
    return views.join(sold.select("sku").distinct(), on="sku", how="left_anti")


def campaign_invites_by_shop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops to invite to the mega campaign: their well-scoring SKUs not yet entered.

    Takes the positively scored ranking rows without a campaign entry,
    attaches each SKU's shops from the catalogue (a SKU listed by several
    shops counts for each), and per shop gives the number of such SKUs,
    their net merchandise value and the best score. SKUs without a
    catalogue listing are grouped under a NULL shop.
    """
    candidates = plan.not_in_campaign(_unsorted_ranking(spark, data_dir)).select("sku", "nmv", "score")
    # One row per candidate SKU: value summed over its groups, best score.
    per_sku = candidates.groupBy("sku").agg(F.sum("nmv").alias("nmv"), F.max("score").alias("score"))
    shops = table(spark, data_dir, "sku_catalog").select("sku", "shop_account_name").distinct()
    return (
        per_sku.join(shops, on="sku", how="left")
        .groupBy("shop_account_name")
        .agg(
            F.count(F.lit(1)).alias("skus"),
            F.sum("nmv").cast("decimal(38,2)").alias("nmv"),
            F.max("score").alias("best_score"),
        )
    )


def campaign_stock_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days that the stock of each approved mega-campaign SKU lasts at its sales pace of 60 days."""
    s = settings_for(spark)
    entries = campaign_entries(table(spark, data_dir, "campaign_skus"), s.master_campaign_id, s.approved_status)
    consumer = (F.col("is_fulfilled") == 1) & (F.col("b2b") == 0)
    lines = snapshot(spark, data_dir, s).where(consumer & day_range("fulfillment_create_date", s.sales_start, s.snapshot_day))
    return plan.stock_cover(entries, table(spark, data_dir, "sku_catalog"), lines, s)


def campaign_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether approved mega-campaign SKUs sold more after their entry than the market did, per child campaign."""
    s = settings_for(spark)
    first_day = s.run_day - timedelta(days=s.complete_days)
    consumer = snapshot(spark, data_dir, s).where(F.col("b2b") == 0)
    campaigns = table(spark, data_dir, "campaign_skus")
    return missed_sales.campaign_uplift(campaigns, consumer, s.master_campaign_id, s.approved_status, first_day, s.snapshot_day)
