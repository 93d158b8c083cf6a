"""Small hand-built order lines for tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import Decimal

from marketlens.sources.schemas import schema_of

UTC = timezone.utc

_LINE_DEFAULTS = {
    "order_item_id": 1,
    "sales_order_id": 100,
    "ds": "20250831",
    "sku": "SKU-1",
    "product_id": 10,
    "product_name": "Widget",
    "category1": "Home",
    "category2": "Kitchen",
    "category3": "gear",
    "category4": "Cups",
    "business_type": "retail",
    "shop_account_name": "Shop A",
    "payment_method": "card",
    "voucher_code": "V1",
    "order_create_date": datetime(2025, 9, 1, 10, 0, tzinfo=UTC),
    "fulfillment_create_date": datetime(2025, 8, 20, 10, 0, tzinfo=UTC),
    "is_fulfilled": 1,
    "b2b": 0,
    "unit_price": Decimal("100"),
    "paid_price": Decimal("39"),
    "list_price": Decimal("120"),
    "promotion_amount": Decimal("0"),
    "voucher_discount_amount": Decimal("61"),
    "discount_amount_by_platform": Decimal("0"),
    "collectible_discount_amount_seller": Decimal("0"),
    "collectible_discount_amount_platform": Decimal("0"),
    "cart_rule_discount_amount": Decimal("0"),
    "bundle_discount_amount": Decimal("0"),
    "net_order": Decimal("1"),
    "net_item": 1,
    "nmv": Decimal("39"),
    "gmv": Decimal("100"),
    "exchange_rate_current": Decimal("1"),
}



def order_lines(spark, *changes: dict):
    """One order line per dict of changes from the defaults."""
    rows = []
    for ch in changes:
        unknown = set(ch) - set(_LINE_DEFAULTS)
        assert not unknown, unknown
        r = dict(_LINE_DEFAULTS, **ch)
        for k in ("unit_price", "paid_price", "list_price", "voucher_discount_amount", "nmv", "gmv", "net_order"):
            if r[k] is not None and not isinstance(r[k], Decimal):
                r[k] = Decimal(str(r[k]))
        rows.append(tuple(r[c] for c in _LINE_DEFAULTS))
    return spark.createDataFrame(rows, schema_of("order_lines"))


def traffic(spark, rows):
    return spark.createDataFrame(rows, schema_of("sku_traffic"))


def catalog(spark, rows):
    return spark.createDataFrame(rows, schema_of("sku_catalog"))


def campaigns(spark, rows):
    return spark.createDataFrame(rows, schema_of("campaign_skus"))
