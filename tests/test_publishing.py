"""Jobs that publish reports write them where and how they say."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlens.jobs import alerts, publication, ranking, targets
from marketlens.sources.files import csv_source, latest_edition_path, report_set_sink
from marketlens.workspace import report_root


def test_alert_report_and_csv_copy(spark, sf001):
    df = alerts.deep_discount_alert(spark, sf001)
    root = report_root(spark)
    published = spark.read.parquet(os.path.join(root, "20250901_Alert"))
    assert sorted(map(tuple, published.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    copy = csv_source(spark, os.path.join(root, "20250901_Alert.csv"), published.schema)
    assert sorted(map(tuple, copy.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    # A rerun the same day replaces the report rather than adding to it.
    alerts.deep_discount_alert(spark, sf001)
    assert spark.read.parquet(os.path.join(root, "20250901_Alert")).count() == df.count()


def test_target_report_sections(spark, sf001):
    cat2 = targets.category_targets_cat2(spark, sf001)
    base = os.path.join(report_root(spark), "20250901_TargetFile")
    assert sorted(os.listdir(base)) == ["cat1", "cat2", "cat3"]
    assert spark.read.parquet(os.path.join(base, "cat2")).count() == cat2.count()


def test_ranking_is_published_and_sorted(spark, sf001):
    rows = ranking.deal_ranking(spark, sf001).collect()
    scores = [r.score for r in rows]
    assert scores == sorted(scores, reverse=True)
    published = spark.read.parquet(os.path.join(report_root(spark), "20250901_MegaL3_special"))
    assert published.count() == len(rows)


def test_formatted_sheet_matches_python_formatting(spark, sf001):
    plain = {r.category1: r for r in targets.category_targets_cat1(spark, sf001).collect()}
    text = {r.category1: r for r in targets.category_targets_formatted_cat1(spark, sf001).collect()}
    assert plain.keys() == text.keys()
    for key, p in plain.items():
        t = text[key]
        for c in p.__fields__:
            if c in ("category1", "net_items", "orders"):
                assert t[c] == p[c]
            elif p[c] is None:
                assert t[c] is None
            elif c in ("gmv_catmix", "nmv_catmix", "g2n", "nis_catmix"):
                assert t[c] == "{:.2%}".format(p[c])
            else:
                assert t[c] == "{:,.2f}".format(p[c])
    ordered = [r.category1 for r in targets.category_targets_formatted_cat1(spark, sf001).collect()]
    assert ordered == sorted(ordered)


def test_reports_are_published_together_or_not_at_all(spark, tmp_path):
    root, day = str(tmp_path), date(2025, 9, 1)

    def publish(first, second):
        report_set_sink(spark, {"A": {"x": first}, "B": {"y": second, "z": second}}, root, "Reports", day)

    def published():
        edition = latest_edition_path(spark, root, "Reports", day)
        return [spark.read.parquet(f"{edition}/20250901_{part}").count() for part in ("A/x", "B/y", "B/z")]

    publish(spark.range(3), spark.range(4))
    assert published() == [3, 4, 4]
    with pytest.raises(Exception, match="stopped on purpose"):
        publish(spark.range(5), spark.range(1).select(F.raise_error(F.lit("stopped on purpose")).cast("int").alias("n")))
    assert published() == [3, 4, 4]
    publish(spark.range(1), spark.range(0))
    assert published() == [1, 0, 0]
    assert publication.control_totals(spark.createDataFrame([], "gmv double"), "A", "x").collect() == [("A", "x", 0, 0.0)]
