"""Forecast compaction duration and data volume growth from run history."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarnworks.catalog.partitions import LAYOUT_GIB, STATIC_SIZING_GIB
from tarnworks.functions.clock import DAY, timestamp_literal, seconds_between
from tarnworks.functions.numbers import all_positive
from tarnworks.runs.kinds import IS_HOURLY_COMPACTION
from tarnworks.sources.outputs import save_once

log = logging.getLogger(__name__)

# A run's duration consists of fixed startup overhead, work parallelized across executors, and
# sequential waves of file groups when concurrency is limited.
DURATION_TERMS = {
    "per_executor": "size_gb / executors",
    "per_concurrent_group": "size_gb / max_concurrent",
    "size": "size_gb",
    "waves": "1 / max_concurrent",
}
# L2 penalty, as a fraction of the mean duration. Keeps the fit defined when a setting is constant.
RIDGE_PENALTY = 1e-4


@dataclass(frozen=True)
class DurationModel:
    """A linear model of ``app_seconds`` with `DURATION_TERMS` as features."""

    intercept: float
    weights: dict[str, float]
    mean_seconds: float
    least_seconds: float

    @classmethod
    def fit(cls, runs: DataFrame) -> "DurationModel | None":
        """Fit the model on runs with a positive duration, or return None if there are none."""
        training_runs = runs.filter(all_positive("app_seconds"))
        mean_seconds, min_seconds = training_runs.agg(
            F.avg("app_seconds"), F.min("app_seconds")
        ).first()
        if mean_seconds is None:
            return None
        features = training_runs.withColumns(
            {name: F.expr(sql) for name, sql in DURATION_TERMS.items()}
        )
        assembler = VectorAssembler(
            inputCols=list(DURATION_TERMS), outputCol="features"
        )
        regression = LinearRegression(
            labelCol="app_seconds",
            solver="normal",
            regParam=RIDGE_PENALTY * mean_seconds,
        )
        model = regression.fit(assembler.transform(features))
        weights = dict(zip(DURATION_TERMS, model.coefficients.toArray().tolist()))
        return cls(model.intercept, weights, mean_seconds, min_seconds)

    def predict(self) -> Column:
        """Predict duration in seconds, with a lower bound for inputs far from the training data."""
        weighted_sum = sum(
            F.expr(DURATION_TERMS[name]) * weight
            for name, weight in self.weights.items()
        )
        return F.greatest(weighted_sum + self.intercept, F.lit(self.least_seconds / 2))


def predict_durations(
    runs: DataFrame, training_cutoff: datetime, report_dir: str
) -> DataFrame:
    """Predict hourly compaction durations from ``training_cutoff`` on, training on earlier runs.

    Write the mean absolute errors of the model and of a predict-the-mean baseline to ``report_dir``.
    """
    has_valid_features = all_positive("size_gb", "executors", "max_concurrent")
    compactions = runs.filter(IS_HOURLY_COMPACTION).filter(has_valid_features)
    is_holdout = F.col("started_at") >= timestamp_literal(training_cutoff)
    model = DurationModel.fit(compactions.filter(~is_holdout))
    predictions = compactions.filter(is_holdout).select(
        "run_id",
        "table_name",
        F.col("app_seconds").alias("actual_seconds"),
        (model.predict() if model else F.lit(None).cast("double")).alias(
            "predicted_seconds"
        ),
    )
    if model:
        error_metrics = predictions.filter(all_positive("actual_seconds")).agg(
            F.count("*").alias("runs"),
            F.expr("avg(abs(actual_seconds - predicted_seconds)) AS model_error"),
            F.avg(F.abs(F.col("actual_seconds") - model.mean_seconds)).alias(
                "mean_guess_error"
            ),
        )
        log.info(
            "duration model: %s", save_once(error_metrics, report_dir).first().asDict()
        )
    return predictions


def forecast_volume(runs: DataFrame, now: datetime) -> DataFrame:
    """Estimate each table's trend in GB per compacted hour and the days until each size limit."""
    days_from_now = (
        seconds_between(timestamp_literal(now), F.col("started_at")).cast("double")
        / DAY.total_seconds()
    )
    trends = (
        runs.filter(IS_HOURLY_COMPACTION)
        .filter(all_positive("size_gb"))
        .groupBy("table_name")
        .agg(
            F.count("*").alias("runs"),
            F.regr_slope("size_gb", days_from_now).alias("gb_per_day"),
            F.regr_intercept("size_gb", days_from_now).alias("current_gb"),
            F.expr("min(started_at) < max(started_at) AS has_trend"),
        )
    )
    days_to_limit_exprs = [f"""
        CASE WHEN current_gb >= {limit} THEN 0
             WHEN gb_per_day > 1e-6 THEN ({limit} - current_gb) / gb_per_day END AS days_to_{limit}
        """ for limit in (STATIC_SIZING_GIB, LAYOUT_GIB)]
    return trends.filter("has_trend").selectExpr(
        "* EXCEPT (has_trend)", *days_to_limit_exprs
    )
