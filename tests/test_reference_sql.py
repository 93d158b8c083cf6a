"""Every job with reference SQL returns the same rows as that SQL.

Checked on the sf0.01 tables and on the small tables salted with NULLs,
repeated rows and repeated keys.
"""

import os

import pytest

from marketlens.jobs.reference import reference_names, reference_sql
from marketlens.jobs.registry import JOBS
from tests.oracle import assert_same_rows, duck, rows_of_duck, rows_of_spark

DATASETS = ("sf0.01", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    cons = {name: duck(os.path.join(data_root, name)) for name in DATASETS}
    yield cons
    for c in cons.values():
        c.close()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", reference_names())
def test_job_matches_reference_sql(spark, data_root, connections, dataset, name):
    df = JOBS[name](spark, os.path.join(data_root, dataset))
    assert_same_rows(rows_of_spark(df), rows_of_duck(connections[dataset], reference_sql(name)))
