"""The run day drives every snapshot key, window and report name."""

import os
from datetime import date

from marketlens.jobs import alerts, monitoring
from marketlens.settings import RunSettings
from marketlens.workspace import report_root


def test_derived_days():
    s = RunSettings(run_day=date(2025, 3, 1))
    assert s.snapshot_key == "20250228"
    assert s.target_start == date(2024, 11, 1)
    assert s.sales_start == date(2024, 12, 31)
    assert s.traffic_start_key == "20250222"


def test_run_day_from_session(spark, sf001):
    spark.conf.set("marketlens.run_day", "2025-08-31")
    try:
        assert RunSettings.from_session(spark).run_day == date(2025, 8, 31)
        lines = monitoring.latest_snapshot_lines(spark, sf001)
        from marketlens.sources.tables import read_table

        expected = read_table(spark, sf001, "order_lines").where("ds = '20250830'").count()
        assert lines.count() == expected
        alerts.deep_discount_alert(spark, sf001)
        assert os.path.isdir(os.path.join(report_root(spark), "20250831_Alert"))
    finally:
        spark.conf.unset("marketlens.run_day")
    assert RunSettings.from_session(spark).run_day == RunSettings().run_day


def test_other_settings_from_session(spark):
    keys = {
        "marketlens.master_campaign_id": "10300",
        "marketlens.alert_max_ratio": "0.35",
        "marketlens.ranking_excluded_category1": "Groceries, Motors",
        "marketlens.history_days": "3",
    }
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        s = RunSettings.from_session(spark)
        assert s.master_campaign_id == 10300 and s.alert_max_ratio == 0.35 and s.history_days == 3
        assert s.ranking_excluded_category1 == ("Groceries", "Motors")
        assert s.run_day == RunSettings().run_day
    finally:
        for k in keys:
            spark.conf.unset(k)


def test_empty_text_clears_a_list(spark):
    spark.conf.set("marketlens.ranking_excluded_category1", "")
    try:
        assert RunSettings.from_session(spark).ranking_excluded_category1 == ()
    finally:
        spark.conf.unset("marketlens.ranking_excluded_category1")
