"""Declared schemas of the input tables.

Tables are always read with these schemas rather than inferred ones: the
day key ``ds`` must stay text (partition discovery would turn it into an
integer), and money must stay exact decimals from scan to sink.
"""

from __future__ import annotations

def _ddl(text: str) -> str:
    """One-line DDL column list, as accepted by ``DataFrameReader.schema``."""
    return " ".join(text.split())


_AMOUNTS = """
    unit_price DECIMAL(18,5), paid_price DECIMAL(18,5), list_price DECIMAL(18,5),
    promotion_amount DECIMAL(18,5), voucher_discount_amount DECIMAL(18,5),
    discount_amount_by_platform DECIMAL(18,5), collectible_discount_amount_seller DECIMAL(18,5),
    collectible_discount_amount_platform DECIMAL(18,5), cart_rule_discount_amount DECIMAL(18,5),
    bundle_discount_amount DECIMAL(18,5)
"""

ORDER_LINES = _ddl(
    """
    order_item_id BIGINT, sales_order_id BIGINT, ds STRING, sku STRING, product_id BIGINT,
    product_name STRING, category1 STRING, category2 STRING, category3 STRING, category4 STRING,
    business_type STRING, shop_account_name STRING, payment_method STRING, voucher_code STRING,
    order_create_date TIMESTAMP, fulfillment_create_date TIMESTAMP, is_fulfilled INT, b2b INT,
    """
    + _AMOUNTS
    + """,
    net_order DECIMAL(10,4), net_item BIGINT, nmv DECIMAL(18,5), gmv DECIMAL(18,5),
    exchange_rate_current DECIMAL(10,6)
    """
)

ORDER_LINES_HOURLY = _ddl(
    """
    order_item_id BIGINT, sales_order_id BIGINT, sku STRING, product_name STRING,
    category1 STRING, category2 STRING, category3 STRING, shop_account_name STRING,
    voucher_code STRING, order_create_date TIMESTAMP, is_fulfilled INT, b2b INT,
    """
    + _AMOUNTS
)

SKU_TRAFFIC = _ddl("sku STRING, ds STRING, terminal STRING, ipv BIGINT, uv BIGINT")

SKU_CATALOG = _ddl(
    """
    sku STRING, product_id BIGINT, shop_account_name STRING, is_visible INT,
    is_purchasable INT, stock_available INT, updated_at TIMESTAMP
    """
)

CAMPAIGN_SKUS = _ddl(
    """
    master_campaign_id BIGINT, child_campaign_id BIGINT, child_campaign_name STRING, sku STRING,
    campaign_sku_status INT, campaign_promotion_price BIGINT, created_at TIMESTAMP
    """
)

ORDER_LINES_ARCHIVE = _ddl(
    """
    order_item_id BIGINT, sales_order_id BIGINT, sku STRING, category1 STRING, category2 STRING,
    category3 STRING, payment_method STRING, fulfillment_create_date TIMESTAMP, is_fulfilled INT, b2b INT,
    net_order DECIMAL(10,4), net_item BIGINT, nmv DECIMAL(18,5), gmv DECIMAL(18,5),
    exchange_rate_current DECIMAL(10,6)
    """
)

ORDER_LINES_OUTLET = _ddl(
    """
    order_item_id BIGINT, sales_order_id BIGINT, ds STRING, sku STRING, product_id BIGINT, product_name STRING,
    category1 STRING, category2 STRING, category3 STRING, category4 STRING, business_type STRING,
    payment_method STRING, order_create_date TIMESTAMP, fulfillment_create_date TIMESTAMP, is_fulfilled INT,
    b2b INT, voucher_discount_amount DECIMAL(18,5), cart_rule_discount_amount DECIMAL(18,5),
    net_order DECIMAL(10,4), net_item BIGINT, nmv DECIMAL(18,5), gmv DECIMAL(18,5),
    exchange_rate_current DECIMAL(10,6)
    """
)

# The catalogue as it stood at the end of each day.
SKU_CATALOG_DAILY = _ddl("sku STRING, ds STRING, is_visible INT, is_purchasable INT, stock_available INT")

TABLE_SCHEMAS: dict[str, str] = {
    "order_lines": ORDER_LINES,
    "order_lines_hourly": ORDER_LINES_HOURLY,
    "sku_traffic": SKU_TRAFFIC,
    "sku_catalog": SKU_CATALOG,
    "campaign_skus": CAMPAIGN_SKUS,
    "order_lines_archive": ORDER_LINES_ARCHIVE,
    "order_lines_outlet": ORDER_LINES_OUTLET,
    "sku_catalog_daily": SKU_CATALOG_DAILY,
}

# The seven promotion and discount amounts of an order line, in the order
# reports list them.
DISCOUNT_AMOUNTS = (
    "promotion_amount",
    "voucher_discount_amount",
    "discount_amount_by_platform",
    "collectible_discount_amount_seller",
    "collectible_discount_amount_platform",
    "cart_rule_discount_amount",
    "bundle_discount_amount",
)


def schema_of(table: str) -> str:
    """The declared schema of a table as a DDL column list."""
    try:
        return TABLE_SCHEMAS[table]
    except KeyError:
        raise ValueError(f"unknown table {table!r}; known: {sorted(TABLE_SCHEMAS)}") from None
