"""Results do not depend on how the input is partitioned."""

import pytest

from marketlens.jobs.common import snapshot, table
from marketlens.plans import ranking, targets
from marketlens.plans.alert import alert_history
from marketlens.settings import RunSettings
from tests.oracle import rows_of_spark

S = RunSettings()


@pytest.mark.parametrize("parts", [1, 7, 23])
def test_ranking_and_targets_ignore_partitioning(spark, sf0001, parts):
    lines = snapshot(spark, sf0001, S)
    traffic = table(spark, sf0001, "sku_traffic")
    catalog = table(spark, sf0001, "sku_catalog")
    camps = table(spark, sf0001, "campaign_skus")

    def results(l, t):
        r = ranking.score_rows(ranking.ranking_rows(l, t, catalog, camps, S), S)
        sheets = targets.category_targets(l, S.run_day, S)
        return (
            sorted(rows_of_spark(r, 9), key=str),
            sorted(rows_of_spark(sheets["cat3"], 9), key=str),
            sorted(rows_of_spark(alert_history(l), 9), key=str),
        )

    base = results(lines, traffic)
    shuffled = results(lines.repartition(parts), traffic.repartition(parts))
    assert base == shuffled
