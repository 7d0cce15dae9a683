"""Forecast each listing's occupancy rate for the next month."""

import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.jobs.models import scoring
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

DEFAULT_MONTH = datetime.date(2017, 2, 1)

_RECENT_DAYS = 7
# The penalty is divided by the training row count, so it only matters for small datasets.
_RIDGE_PENALTY = 2.0

_FEATURES = {
    "level": "past_share",
    "momentum": "coalesce(recent_share - past_share, 0)",
    "never_free": "int(past_share = 1)",
    "never_booked": "int(past_share = 0)",
    "reviewed": "ln(1 + greatest(reviews_per_month, 0))",
}


def build_occupancy_histories(
    calendar: DataFrame, month_start: datetime.date
) -> DataFrame:
    """Compute each listing's historical, recent and next-month occupancy at two cutoff dates.

    The forecast cutoff is ``month_start``. The training cutoff is one month earlier and is flagged
    by ``is_rehearsal``. The training window ends before the forecast month to prevent data leakage.
    """
    forecast_cutoff = f"DATE '{month_start.isoformat()}'"
    train_cutoff = f"add_months({forecast_cutoff}, -1)"

    def build_occupancy_sql(condition: str) -> str:
        return f"avg(if({condition}, booked, NULL))"

    def build_history_sql(is_training: bool, cutoff: str, end: str) -> str:
        recent_condition = (
            f"date < {cutoff} AND date >= date_sub({cutoff}, {_RECENT_DAYS})"
        )
        return f"""struct(
            {is_training} AS is_rehearsal,
            {build_occupancy_sql(f"date < {cutoff}")} AS past_share,
            {build_occupancy_sql(recent_condition)} AS recent_share,
            {build_occupancy_sql(f"date >= {cutoff} AND date < {end}")} AS actual_share)"""

    histories_sql = f"{build_history_sql(True, train_cutoff, forecast_cutoff)}, {build_history_sql(False, forecast_cutoff, f'add_months({forecast_cutoff}, 1)')}"
    return (
        calendar.selectExpr("listing_id AS id", "date", "int(NOT available) AS booked")
        .groupBy("id")
        .agg(F.expr(f"array({histories_sql}) AS histories"))
        .selectExpr("id", "inline(histories)")
        .filter("past_share IS NOT NULL")
    )


def forecast_shares(
    listings: DataFrame, calendar: DataFrame, month_start: datetime.date = DEFAULT_MONTH
) -> DataFrame:
    """Return ``past_share``, ``actual_share`` and ``predicted_share`` for listings with history.

    Fits a ridge regression on the previous month's change from historical occupancy and applies it
    to the forecast month. Falls back to ``past_share`` when there is no training data.
    """
    histories = stage(
        build_occupancy_histories(calendar, month_start).join(listings, "id"),
        "histories",
    )
    features_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(
        histories.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in _FEATURES.items())
        )
    )
    train_df = features_df.filter("is_rehearsal AND actual_share IS NOT NULL")
    forecast_df = features_df.filter("NOT is_rehearsal")
    if train_count := train_df.count():
        regression = LinearRegression(
            predictionCol="change",
            solver="normal",
            regParam=_RIDGE_PENALTY / train_count,
        )
        model = regression.fit(
            train_df.selectExpr("features", "actual_share - past_share AS label")
        )
        forecast_df = model.transform(forecast_df)
    else:
        forecast_df = forecast_df.withColumn("change", F.lit(0.0))
    return forecast_df.selectExpr(
        "id AS listing_id",
        "past_share",
        "actual_share",
        "round(least(greatest(past_share + change, 0), 1), 6) AS predicted_share",
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return a single row with the MSE of the forecast and of a mean ``past_share`` baseline."""
    return (
        predictions.filter("actual_share IS NOT NULL")
        .withColumn("constant", predictions.agg(F.avg("past_share")).scalar())
        .selectExpr(
            "count(*) AS scored_listings",
            "avg(pow(predicted_share - actual_share, 2)) AS error",
            "avg(pow(constant - actual_share, 2)) AS constant_error",
        )
    )


def occupancy_forecast(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    month_start: datetime.date = DEFAULT_MONTH,
) -> DataFrame:
    """Forecast each listing's occupancy rate for a month from its prior calendar history."""
    sinks.require_new_path(spark, output)
    inputs = Inputs.of(spark, source)
    predictions = forecast_shares(
        inputs.listings("reviews_per_month"), inputs.calendar(), month_start
    )
    return scoring.publish_model_results(
        "occupancy forecast", predictions, forecast_errors, output
    )
