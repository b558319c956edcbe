"""Jobs of the anomaly analysis: profiling, features, density outliers.

The points of every model are the log features of named services with
queries, built from the exported statistics table (or, for the end-to-end
jobs, from statistics computed over the log entries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logsignal.operators import features as feat
from logsignal.operators import detectors, profile, rollup
from logsignal.operators.density import GaussianModel, single_gaussian_fit
from logsignal.plans.stats import frame
from logsignal.session import cut_lineage, scratch_path
from logsignal.sources.tables import read_table

WEEK_OF_FIVE_MINUTES = (300, 2016)


def points(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(service, x, y)`` of the exported statistics."""
    return feat.log_features(frame(spark, base_dir))


def labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    return feat.rule_labels(points(spark, base_dir))


def feature_histograms(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """Twenty equal-width bins of the query count and the six error columns."""
    return profile.histograms(frame(spark, base_dir), profile.HISTOGRAM_FEATURES, bins)


def log_histograms(spark: SparkSession, base_dir: str, bins: int = 20) -> DataFrame:
    """The same histograms on ``log10(v + 1)``."""
    return profile.histograms(frame(spark, base_dir), profile.HISTOGRAM_FEATURES, bins, log1p10=True)


def minmax_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five features of every service scaled to [0, 1] by column min and max."""
    return profile.minmax_normalize(frame(spark, base_dir), profile.SCALED_FEATURES)


def describe_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of the five scaled features."""
    return profile.describe_features(minmax_normalize(spark, base_dir), profile.SCALED_FEATURES)


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations of the five scaled features, strict lower triangle."""
    return profile.correlation_matrix(minmax_normalize(spark, base_dir), profile.SCALED_FEATURES)


def log_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """``x = log10(query count)``, ``y = log10(status errors + 1)`` per named service with queries."""
    return points(spark, base_dir)


def rule_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manual anomaly rule on the log features."""
    return labelled(spark, base_dir)


def training_subsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normal, anomalous, nonzero-y and nonzero-y-normal subsets of the points."""
    return feat.training_subsets(labelled(spark, base_dir))


def gaussian_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean and population variance of x and of y."""
    return GaussianModel.fit(points(spark, base_dir)).parameters(spark)


def gaussian_density(spark: SparkSession, base_dir: str) -> DataFrame:
    """Density of every point under the fitted independent-feature Gaussian."""
    pts = points(spark, base_dir)
    return GaussianModel.fit(pts).transform(pts).select("service", "x", "y", "density")


def gaussian_outliers(spark: SparkSession, base_dir: str, epsilon: float = 3e-4) -> DataFrame:
    """Named services whose density is below ``epsilon``."""
    pts = points(spark, base_dir)
    scored = GaussianModel.fit(pts).transform(pts, epsilon)
    return scored.filter("is_outlier").select("service", "x", "y", "density")


def _outlier_report(pts: DataFrame, epsilon: float = 3e-4) -> DataFrame:
    scored = GaussianModel.fit(pts).transform(pts, epsilon)
    return scored.select("service", "x", "y", feat.rule_label(F.col("x"), F.col("y")).alias("rule_label"),
                         "density", "is_outlier")


def stats_table_to_outliers(spark: SparkSession, base_dir: str, epsilon: float = 3e-4) -> DataFrame:
    """Exported statistics to log features, rule labels and Gaussian outliers."""
    return _outlier_report(points(spark, base_dir), epsilon)


def entry_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log features of service statistics over a week of five-minute intervals of log_entries."""
    i, n = WEEK_OF_FIVE_MINUTES
    stats = rollup.service_stats(read_table(spark, base_dir, "log_entries"), i, n)
    return feat.log_features(stats, query_col="query_sum", status_col="status_error_sum")


def logs_to_anomalous_services(spark: SparkSession, base_dir: str, epsilon: float = 3e-4) -> DataFrame:
    """From raw entries to named services with rule labels and Gaussian outlier flags."""
    return _outlier_report(entry_points(spark, base_dir), epsilon)


def score_with_saved_model(spark: SparkSession, base_dir: str, model_table: str | None = None,
                           epsilon: float = 3e-4) -> DataFrame:
    """Fit on statistics over log_entries, save the parameters, score the exported statistics from them."""
    model_table = model_table or scratch_path(spark, "gaussian-model")
    GaussianModel.fit(entry_points(spark, base_dir)).save(spark, model_table)
    return score_saved(spark, base_dir, model_table, epsilon)


def score_saved(spark: SparkSession, base_dir: str, model_table: str, epsilon: float = 3e-4) -> DataFrame:
    """The scoring job: reads only the saved parameters and the points to score."""
    model = GaussianModel.load(spark, model_table)
    return model.transform(points(spark, base_dir), epsilon).select("service", "x", "y", "density", "is_outlier")


def vote_with_saved_models(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Train the detectors on statistics over log_entries, store them, and let the stored ones judge the exported services."""
    store = store or scratch_path(spark, "detectors")
    detectors.store_detectors(cut_lineage(entry_points(spark, base_dir)), store)
    return detectors.detector_votes(spark, points(spark, base_dir), store)


def gmm_single_fit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The one-component full-covariance mixture: weight 1, mean vector, covariance (+1e-6 diagonal)."""
    g = single_gaussian_fit(points(spark, base_dir))
    return spark.createDataFrame(
        [(1.0, g.mean_x, g.mean_y, g.cov_xx, g.cov_xy, g.cov_yy)],
        "weight DOUBLE, mean_x DOUBLE, mean_y DOUBLE, cov_xx DOUBLE, cov_xy DOUBLE, cov_yy DOUBLE",
    )


def gmm_single_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative log-likelihood of every point under the one-component mixture."""
    pts = points(spark, base_dir)
    g = single_gaussian_fit(pts)
    return pts.select("service", "x", "y", g.nll(F.col("x"), F.col("y")).alias("nll"))
