"""Physical-plan checks: no cartesian products or Python evaluation, pruning reaches the scan."""

from __future__ import annotations

import inspect
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tickspark import catalog
from tickspark.sources.tables import Tables

BATCH_JOBS = sorted(
    name for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == catalog.__name__ and not name.startswith(("_", "stream_"))
)
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


@pytest.fixture(scope="module")
def smallest():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_cartesian_product_or_python_evaluation(spark, smallest, name):
    plan = getattr(catalog, name)(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    assert not [f for f in FORBIDDEN if f in plan]


def test_filters_and_columns_reach_the_parquet_scan(spark, smallest):
    bars = Tables(spark, smallest).option_bars
    df = bars.filter(F.col("datetime") >= F.lit("2024-02-01").cast("timestamp_ntz")).select("name", "close")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan
    assert "ReadSchema: struct<name:string,datetime:timestamp_ntz,close:decimal(7,2)>" in plan


@pytest.mark.parametrize("name", ["fo_lookup", "contract_resolve", "instruments_by_id", "index_option_chain", "instrument_search", "live_derivatives"])
def test_one_snapshot_is_read(spark, smallest, name):
    plan = getattr(catalog, name)(spark, smallest)._jdf.queryExecution().executedPlan().toString()
    scans = [x for x in plan.split("\n") if "FileScan" in x and "snapshot_date" in x]
    assert scans and all("EqualTo(snapshot_date" in x for x in scans)
