"""The four-table batch jobs and the legacy exports."""

from __future__ import annotations

import pytest

from logsignal import batch
from logsignal.operators import rollup
from logsignal.plans import exports
from logsignal.session import scratch_path
from tests.conftest import normalized_rows, sf_dir


def _rows(df):
    return normalized_rows(df.collect())


def java_double(v: float) -> str:
    """Java's Double.toString for the values used here (shortest round trip)."""
    if v != v:
        return "NaN"
    if v in (float("inf"), float("-inf")):
        return "Infinity" if v > 0 else "-Infinity"
    if v == 0:
        return "0.0"
    if 1e-3 <= abs(v) < 1e7:
        s = repr(v)
        return s if "e" not in s else format(v, "f")
    mant, exp = f"{v:e}".split("e")
    digits = repr(v).replace("-", "").replace(".", "").split("e")[0].lstrip("0").rstrip("0") or "0"
    m = digits[0] + "." + (digits[1:] or "0")
    return ("-" if v < 0 else "") + m + "E" + str(int(exp))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_legacy_service_stats_export(spark, scale):
    base = sf_dir(scale)
    got = exports.legacy_service_stats_export(spark, base, scratch_path(spark, "legacy"))
    assert got.columns == ["service", "querySum", "checkErrorSum", "quotaErrorSum", "statusErrorSum",
                           "queryPerInterval", "queryDev", "checkErrorRatio", "quotaErrorRatio", "statusErrorRatio"]
    assert all(f.dataType.simpleString() == "string" for f in got.schema.fields)
    typed = {r.service: r for r in rollup.service_stats(spark.read.parquet(f"{base}/log_entries.parquet")).collect()}
    for r in got.collect():
        t = typed[r.service]
        assert r.querySum == java_double(float(t.query_sum))
        assert r.queryDev == java_double(t.query_dev)
        assert r.statusErrorRatio == java_double(t.status_error_ratio)


def test_legacy_entity_interval_export(spark):
    got = exports.legacy_entity_interval_export(spark, sf_dir("sf0.001"), scratch_path(spark, "legacy-long"))
    labels = {(r.entityType, r.fieldName) for r in got.select("entityType", "fieldName").distinct().collect()}
    assert labels == {("service_", "query_"), ("service_", "check_"), ("service_", "quota_"),
                      ("service_", "status"), ("consumer", "query_")}
    assert all(r.fieldValue.endswith(".0") or "E" in r.fieldValue for r in got.limit(200).collect())


def test_append_keyed_metric_appends(spark):
    target = scratch_path(spark, "keyed")
    first = exports.append_keyed_metric(spark, sf_dir("sf0.001"), target)
    n = first.count()
    exports.append_keyed_metric(spark, sf_dir("sf0.001"), target)
    stored = spark.read.parquet(target)
    assert stored.columns == ["destination", "aggResponseTime"]
    assert stored.count() == 2 * n > 0


def made_up_log(folder, services):
    folder.mkdir(exist_ok=True)
    lines = ['{"timeUsec": "%d", "protoContent": {"serviceName": "%s", "operations": [{"consumerProjectId": "c"}]}}' % (10**12 + i, s)
             for i, s in enumerate(services)]
    for i, line in enumerate(lines):
        (folder / f"{i}.json").write_text(line + "\n")


@pytest.mark.parametrize("wrong", [["--interval", "0"], ["--count", "-1"], ["--interval", "x"]])
def test_command_refuses_wrong_numbers(wrong):
    with pytest.raises(SystemExit):
        batch.arguments(["*.json", "out", *wrong])
