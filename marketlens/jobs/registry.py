"""Every job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketlens.jobs import alerts, history, models, monitoring, publication, ranking, sales, streams, targets

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {}


def _register(module, names):
    for n in names:
        JOBS[n] = getattr(module, n)


_register(
    alerts,
    [
        "deep_discount_alert",
        "deep_discount_alert_history",
        "alert_shop_day_summary",
        "alert_recurring_skus",
        "shop_deep_discount_rate",
        "voucher_deep_discount_share",
        "alert_export_scrubbed",
        "scrubbed_alert_retyped",
        "sampled_alert_audit",
        "mispriced_lines_alert",
        "shop_alert_daily_digest",
    ],
)
_register(
    targets,
    [
        "category_targets_cat1",
        "category_targets_cat2",
        "category_targets_cat3",
        "category_targets_cat2_leaf_totals",
        "category_targets_cat3_leaf_totals",
        "category_targets_formatted_cat1",
        "category_month_sales",
        "category_month_grid",
        "category_rollup",
        "category_mix_month_over_month",
        "b2b_share_by_category1",
        "distinct_orders_by_category_month_approx",
        "category_targets_growth",
    ],
)
_register(
    ranking,
    [
        "traffic_trailing_totals",
        "sellable_skus",
        "approved_campaign_entries",
        "sku_sales_60d",
        "deal_ranking",
        "deal_ranking_catalog_fanout",
        "deal_ranking_within_category1",
        "top_deals_per_category1",
        "deals_not_in_campaign",
        "deal_metric_moments",
        "campaign_price_check",
        "campaign_overlap",
        "unsellable_top_sellers",
        "viewed_not_sold",
        "campaign_invites_by_shop",
        "campaign_stock_cover",
        "campaign_uplift",
    ],
)
_register(
    sales,
    [
        "sku_daily_sales",
        "weekly_category_sales",
        "shop_month_sales",
        "payment_method_mix_month",
        "voucher_month_usage",
        "discount_amounts_by_category_month",
        "return_rate_by_category_month",
        "sku_price_daily",
        "sku_first_last_sale",
        "order_totals",
        "sku_conversion_daily",
        "paid_ratio_quantiles_by_category1",
        "distinct_viewed_skus_per_day_approx",
        "top_viewed_skus_approx",
        "shop_service_scorecard",
        "products_bought_together",
        "cheaper_at_other_shops",
        "stockout_lost_sales",
        "discount_response_by_category1",
    ],
)
_register(
    monitoring,
    [
        "latest_snapshot_lines",
        "snapshot_line_changes",
        "hourly_reload_duplicates",
        "snapshot_repeated_lines",
        "csv_roundtrip_hourly",
        "skip_leading_row",
    ],
)
_register(
    history,
    [
        "order_line_versions",
        "category_sales_restated",
        "category_trailing_30d_approx",
    ],
)
_register(
    streams,
    [
        "deep_discount_alert_stream",
        "hourly_lines_dedup_stream",
        "traffic_daily_totals_stream",
        "category_day_sales_stream",
        "shop_alert_hourly_windows_stream",
        "price_collapse_stream",
    ],
)
_register(
    models,
    ["sku_segments_kmeans", "return_risk_model", "category_gmv_forecast", "deal_score_history", "deal_weights_learned"],
)
_register(publication, ["run_day_reports"])
