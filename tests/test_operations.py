"""Operation details of log lines, response times, and groups of daily rhythm. All lines are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
from logsignal.operators.operations import grouped_quantiles

COLUMNS = ["line_id", "operation_no", "service", "consumer", "operation_id", "operation_name", "method", "status_code", "status_message"]


def test_quantiles_match_numpy(spark):
    rng = random.Random(4)
    groups = {"many": [int(10 ** rng.uniform(0, 9)) for _ in range(3000)], "one": [7], "two": [0, 10], "equal": [5] * 100}
    rows = spark.createDataFrame([(k, v) for k, values in groups.items() for v in values], "k string, v long")
    asked = {"low": 0.0, "mid": 0.5, "high": 0.95, "top": 1.0}
    for row in grouped_quantiles(rows, ["k"], "v", asked).collect():
        np.testing.assert_allclose([row[name] for name in asked], np.quantile(groups[row["k"]], list(asked.values())))
