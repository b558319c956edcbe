"""Interval counters and statistics of a drawn series, computed again in plain Python.

The series is made up for the tests: a seeded generator draws, for three services
and 25 seconds, how many operations each entry has, which consumers call, and
which entries fail.
"""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from logsignal.operators import rollup
from logsignal.schema import ENTRY_SCHEMA

START = 1_700_000_000
WIDTH, COUNT = 5, 6
FIELDS = ("query", "check", "quota", "status")


def drawn_entries():
    rng = random.Random(41)
    for second in range(25):
        for service in ("alpha", "beta", ""):
            for _ in range(rng.randrange(4)):
                callers = [rng.choice(["p1", "p2", "p3"]) for _ in range(rng.randrange(5))]
                yield (START + second, service, callers, rng.choice([0, 0, 0, 7, 14]), rng.randrange(3), rng.randrange(2))


@pytest.fixture(scope="module")
def entries(spark):
    rows = [(t * 1_000_000 + 17, (service, [(c,) for c in callers], (status,), [("A",)] * checks, [("B",)] * quotas))
            for t, service, callers, status, checks, quotas in drawn_entries()]
    return spark.createDataFrame(rows, ENTRY_SCHEMA)


@pytest.fixture(scope="module")
def expected():
    """Counts by (entity type, entity, field) and interval."""
    table = defaultdict(Counter)
    for t, service, callers, status, checks, quotas in drawn_entries():
        interval = t - t % WIDTH
        for field, n in zip(FIELDS, (len(callers), checks, quotas, int(status != 0)), strict=True):
            table["service", service, field][interval] += n
        for c in callers:
            table["consumer", c, "query"][interval] += 1
    return table


def test_interval_rows(entries, expected):
    long_table = rollup.entity_interval_long(rollup.entity_intervals(entries, WIDTH)).collect()
    found = {(r.entity_type, r.entity_name, r.field_name, r.seconds): r.field_value for r in long_table}
    assert found == {(*key, t): n for key, by_time in expected.items() for t, n in by_time.items()}


def test_field_summary(entries, expected):
    rows = rollup.entity_field_summary(rollup.entity_intervals(entries, WIDTH), COUNT).collect()
    assert len(rows) == len(expected)
    for r in rows:
        values = list(expected[r.entity_type, r.entity_name, r.field_name].values())
        spread = (max(values) - min(values)) / sum(values) if sum(values) else 0.0
        assert (r.min_value, r.max_value, r.sum_value) == (min(values), max(values), sum(values))
        assert (r.mean_value, r.deviation) == pytest.approx((sum(values) / COUNT, spread))


def test_service_stats_and_ratios(entries, expected):
    totals = {(s, f): sum(v.values()) for (kind, s, f), v in expected.items() if kind == "service"}
    for r in rollup.service_stats(entries, WIDTH, COUNT).collect():
        sums = [totals[r.service, f] for f in FIELDS]
        assert [r.query_sum, r.check_error_sum, r.quota_error_sum, r.status_error_sum] == sums
        assert [r.check_error_ratio, r.quota_error_ratio, r.status_error_ratio] == pytest.approx([n / sums[0] for n in sums[1:]])
    for r in rollup.service_error_ratios(entries).collect():
        assert r.ratio == pytest.approx(totals[r.service, r.field_name] / totals[r.service, "query"])


def test_edge_cases(spark):
    # Made-up entries: a service without operations, more errors than operations, one consumer
    # twice in an entry, entries on both sides of an interval boundary, and uncounted times.
    edge = 1_700_000_002
    rows = [
        (edge * 1_000_000 - 1, ("idle", None, (14,), None, None)),
        (edge * 1_000_000, ("noisy", [("p1",)], None, [("A",), ("B",), ("C",)], None)),
        (edge * 1_000_000 + 1, (None, [("p2",), ("p2",)], (0,), [], [])),
        (0, ("zero-time", [("p3",)], None, None, None)),
        (None, ("no-time", [("p3",)], None, None, None)),
    ]
    df = spark.createDataFrame(rows, ENTRY_SCHEMA)
    stats = {r.service: r for r in rollup.service_stats(df, 2, 5).collect()}
    assert set(stats) == {"idle", "noisy", ""}
    assert stats["idle"].query_dev == 0.0 and stats["idle"].status_error_ratio == float("inf")
    assert stats["idle"].check_error_ratio != stats["idle"].check_error_ratio  # NaN
    assert stats["noisy"].check_error_ratio == 3.0
    assert {r.service: r.seconds for r in rollup.service_interval_table(df, 2).collect()} == {
        "idle": edge - 2, "noisy": edge, "": edge}
    assert {r.consumer: r.query_sum for r in rollup.consumer_stats(df, 2, 5).collect()} == {"p1": 1, "p2": 2}


def test_silent_interval_is_not_zero(spark):
    rows = [(20_000_000, ("s", [("c",)] * 5, None, None, None)), (26_000_000, ("s", [("c",)] * 3, None, None, None))]
    r = rollup.service_stats(spark.createDataFrame(rows, ENTRY_SCHEMA), 2, 4).first()
    assert (r.query_sum, r.query_per_interval, r.query_dev) == (8, 2.0, 0.25)


def test_select_entity_field_and_drop_interval(entries, expected):
    long_table = rollup.entity_interval_long(rollup.entity_intervals(entries, WIDTH))
    checks = rollup.select_entity_field(long_table, "service", "check")
    assert checks.columns == ["seconds", "entity_name", "field_value"]
    assert {r.seconds: r.field_value for r in checks.filter("entity_name = 'alpha'").collect()} == expected["service", "alpha", "check"]
    series = rollup.drop_interval_key(long_table)
    assert "seconds" not in series.columns and series.count() == long_table.count()
