"""Predict a fair nightly price from listing features and location."""

from dataclasses import dataclass
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.figures import POSITIVE_PRICE_SQL
from staylens.jobs.models import scoring
from staylens.jobs.models.terms import build_term_encoder
from staylens.operators.joins import lookup_join
from staylens.plans.staging import stage
from staylens.sources import sinks
from staylens.sources.inputs import Inputs, Source

FEATURE_COLUMNS = (
    "city",
    "latitude",
    "longitude",
    "room_type",
    "property_type",
    "accommodates",
    "beds",
    "square_feet",
    "amenities",
)

_SIZE_COLUMNS = ("accommodates", "beds", "square_feet")
# The normal equation solver needs only one pass, but its memory is quadratic in the term count.
_MAX_DIRECT_SOLVER_TERMS = 1024
# Both priors are pseudo-counts, measured in listings, that shrink effects towards zero.
_TERM_PRIOR = 3.0
_LOCATION_PRIOR = 3.0

# Ordered coarse to fine; each level is fitted on the residuals of the previous levels.
_LOCATION_LEVELS = {
    "area": "concat(floor(latitude * 4), ' ', floor(longitude * 4))",
    "city": r"nullif(regexp_replace(lower(city), r'[^\p{L}\p{N}]', ''), '')",
    "block": "concat(floor(latitude * 80), ' ', floor(longitude * 80))",
}
_LOCATION_KEYS = [f"{level}_key" for level in _LOCATION_LEVELS]


@dataclass(frozen=True)
class PriceModel:
    """Ridge regression of log price on listing features, with additive location effects.

    Each amenity, room type and property type is a regression term. Location cardinality grows with
    the data, so location effects are joined from a lookup table (``level``, ``place``, ``effect``).
    """

    traits: PipelineModel
    places: DataFrame

    @classmethod
    def fit(cls, priced_listings: DataFrame) -> "PriceModel | None":
        """Fit the model on listings with positive prices. Return None if the input is empty."""
        train_df = _with_features(priced_listings).withColumn(
            "log_price", F.log("price")
        )
        train_count, label_stddev = train_df.selectExpr(
            "count(*)", "stddev_pop(log_price)"
        ).first()
        if train_count == 0:
            return None
        encoder, num_terms = build_term_encoder(train_df, "terms", "has_term")
        # Compensate for Spark dividing the penalty by the label's standard deviation.
        reg_param = _TERM_PRIOR * max(round(label_stddev, 3), 0.001) / train_count
        pipeline_model = _build_regression_pipeline(encoder, num_terms, reg_param).fit(
            train_df
        )
        estimates = pipeline_model.transform(train_df).select(
            *_LOCATION_KEYS, "log_price", "estimate"
        )
        estimates = stage(estimates, "estimates")
        location_effects = []
        for level in _LOCATION_LEVELS:
            location_effects.append(
                stage(_compute_location_effects(estimates, level), "place-effects")
            )
            estimates = _apply_location_effect(estimates, location_effects[-1], level)
        return cls(pipeline_model, reduce(DataFrame.union, location_effects))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        return cls(
            PipelineModel.load(f"{path}/traits"), spark.read.parquet(f"{path}/places")
        )

    def save(self, path: str) -> None:
        self.traits.save(f"{path}/traits")
        sinks.write_table(self.places, f"{path}/places")

    def predict(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price``. Missing features and unseen locations have no effect."""
        estimates = self.traits.transform(_with_features(listings)).select(
            *listings.columns, *_LOCATION_KEYS, "estimate"
        )
        for level in _LOCATION_LEVELS:
            estimates = _apply_location_effect(estimates, self.places, level)
        price_sql = (
            "round(least(greatest(exp(estimate), 0.01), 1e10), 2) AS predicted_price"
        )
        return estimates.selectExpr(*listings.columns, price_sql)


def price_errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the held-out mean absolute log error of the model and median baseline."""
    train_df = predictions.filter("NOT held_out")
    median_price = train_df.selectExpr("percentile_approx(price, 0.5, 100000)").scalar()
    return (
        predictions.filter("held_out AND price IS NOT NULL")
        .withColumn("median_price", median_price)
        .selectExpr(
            "count(*) AS held_out_listings",
            "avg(abs(ln(predicted_price) - ln(price))) AS error",
            "avg(abs(ln(median_price) - ln(price))) AS median_error",
        )
    )


def price_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Predict a fair nightly price for every listing, including those with a missing price.

    Ids divisible by 5 are held out for evaluation. The fitted model is saved to ``<output>/model``;
    pass that path as ``model`` to score other listings without retraining.
    """
    sinks.require_new_path(spark, output)
    listings = Inputs.of(spark, source).listings("price", *FEATURE_COLUMNS)
    listings = stage(
        listings.selectExpr(
            "id",
            scoring.HELD_OUT_SQL,
            f"{POSITIVE_PRICE_SQL} AS price",
            *FEATURE_COLUMNS,
        ),
        "listings",
    )
    if model:
        fitted_model = PriceModel.load(spark, model)
    else:
        fitted_model = PriceModel.fit(
            listings.filter("price IS NOT NULL AND NOT held_out")
        )
        if fitted_model and output:
            fitted_model.save(f"{output}/model")

    null_predictions = listings.selectExpr("*", "double(NULL) AS predicted_price")
    predictions = (
        fitted_model.predict(listings) if fitted_model else null_predictions
    ).selectExpr(
        "id AS listing_id", "held_out", "double(price) AS price", "predicted_price"
    )
    return scoring.publish_model_results(
        "price model", predictions, price_errors, output
    )


def _with_features(listings: DataFrame) -> DataFrame:
    # Amenity names never contain a colon, so these prefixed terms cannot collide with them.
    category_terms = [
        "'room:' || lower(trim(room_type))",
        "'property:' || lower(trim(property_type))",
    ]
    missing_indicators = [
        f"if({column} > 0, NULL, 'unknown:{column}')" for column in _SIZE_COLUMNS
    ]
    return listings.selectExpr(
        "*",
        f"concat(amenities, array_compact(array({', '.join(category_terms + missing_indicators)}))) AS terms",
        *(
            f"if({column} > 0, ln({column}), 0) AS log_{column}"
            for column in _SIZE_COLUMNS
        ),
        *(f"{key_sql} AS {level}_key" for level, key_sql in _LOCATION_LEVELS.items()),
    )


def _build_regression_pipeline(
    encoder: Transformer, num_terms: int, reg_param: float
) -> Pipeline:
    log_size_columns = [f"log_{column}" for column in _SIZE_COLUMNS]
    return Pipeline(
        stages=[
            encoder,
            VectorAssembler(
                inputCols=["has_term", *log_size_columns], outputCol="features"
            ),
            LinearRegression(
                labelCol="log_price",
                predictionCol="estimate",
                solver="normal" if num_terms <= _MAX_DIRECT_SOLVER_TERMS else "l-bfgs",
                tol=1e-9,
                regParam=reg_param,
                standardization=False,
            ),
        ]
    )


def _compute_location_effects(estimates: DataFrame, level: str) -> DataFrame:
    return (
        estimates.filter(f"{level}_key IS NOT NULL")
        .groupBy(F.lit(level).alias("level"), F.expr(f"{level}_key AS place"))
        .agg(
            F.expr(
                f"sum(log_price - estimate) / (count(*) + {_LOCATION_PRIOR}) AS effect"
            )
        )
    )


def _apply_location_effect(
    estimates: DataFrame, location_effects: DataFrame, level: str
) -> DataFrame:
    level_effects = location_effects.filter(f"level = '{level}'").selectExpr(
        f"place AS {level}_key", "effect"
    )
    joined = lookup_join(estimates, level_effects, [f"{level}_key"], "left")
    return joined.withColumn("estimate", F.expr("estimate + coalesce(effect, 0)")).drop(
        "effect"
    )
