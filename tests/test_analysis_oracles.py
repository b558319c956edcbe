"""Profiling, features and density jobs against their reference SQL."""

from __future__ import annotations

import pytest

from logsignal.plans import analysis

STATS = ["exported_service_stats"]
JOBS = {
    "feature_histograms": (analysis.feature_histograms, STATS),
    "log_histograms": (analysis.log_histograms, STATS),
    "minmax_normalize": (analysis.minmax_normalize, STATS),
    "describe_features": (analysis.describe_features, STATS),
    "correlation_matrix": (analysis.correlation_matrix, STATS),
    "log_features": (analysis.log_features, STATS),
    "rule_labels": (analysis.rule_labels, STATS),
    "training_subsets": (analysis.training_subsets, STATS),
    "gaussian_fit": (analysis.gaussian_fit, STATS),
    "gaussian_density": (analysis.gaussian_density, STATS),
    "gaussian_outliers": (analysis.gaussian_outliers, STATS),
    "stats_table_to_outliers": (analysis.stats_table_to_outliers, STATS),
    "gmm_single_fit": (analysis.gmm_single_fit, STATS),
    "gmm_single_score": (analysis.gmm_single_score, STATS),
    "logs_to_anomalous_services": (analysis.logs_to_anomalous_services, ["log_entries"]),
    "vote_with_saved_models": (analysis.vote_with_saved_models, ["log_entries"] + STATS),
    "score_with_saved_model": (analysis.score_with_saved_model, ["log_entries"] + STATS),
}


def test_exact_quantiles_with_many_duplicates(spark):
    import numpy as np

    from logsignal.operators.profile import exact_quantiles

    rng = np.random.default_rng(4)
    vals = np.concatenate([np.zeros(30000), rng.normal(5, 2, 20000), [7.5] * 3000])
    df = spark.createDataFrame([("f", float(v)) for v in vals], "feature string, v double")
    got = exact_quantiles(df, [0.25, 0.5, 0.75, 0.9], accuracy=1000)["f"]
    srt = np.sort(vals)

    def ref(p):
        h = (len(srt) - 1) * p
        lo, hi = int(np.floor(h)), int(np.ceil(h))
        return srt[lo] + (h - lo) * (srt[hi] - srt[lo])

    assert got == pytest.approx([ref(p) for p in (0.25, 0.5, 0.75, 0.9)], abs=1e-12)
