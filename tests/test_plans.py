"""Physical plan shape of the main statistics jobs."""

from __future__ import annotations

import re

from logsignal.operators import rollup
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_service_stats_plan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    entries = spark.read.parquet(f"{sf_dir('sf0.01')}/log_entries.parquet")
    plan = _plan(rollup.service_stats(entries))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2
    assert "Join" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan
    assert "partial_sum" in plan
    assert "PushedFilters: [IsNotNull(time_usec), GreaterThan(time_usec,0)]" in plan
    schema = re.search(r"ReadSchema: (struct<.*?>)(,|\n|$)", plan).group(1)
    assert "operation_name" not in schema and "internal_debug_info" not in schema and "labels" not in schema


def test_entity_intervals_use_one_shuffle(spark):
    entries = spark.read.parquet(f"{sf_dir('sf0.01')}/log_entries.parquet")
    plan = _plan(rollup.entity_intervals(entries))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert len(re.findall(r"FileScan parquet", plan)) == 1
