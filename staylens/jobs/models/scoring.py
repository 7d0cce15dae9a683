"""Shared train/test split and metrics reporting for model jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from staylens.plans.staging import stage
from staylens.reporting import report
from staylens.sources import sinks

HELD_OUT_SQL = "id % 5 = 0 AS held_out"


def publish_model_results(
    model_name: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output: str | None,
) -> DataFrame:
    """Report the single row of metrics computed by ``evaluate`` and return the predictions.

    If ``output`` is set, also writes the ``predictions`` and ``scores`` tables to that directory.
    """
    if output:
        predictions = sinks.write_table(predictions, f"{output}/predictions")
        metrics = sinks.write_table(evaluate(predictions), f"{output}/scores")
    else:
        predictions = stage(predictions, "predictions")
        metrics = evaluate(predictions)
    report(f"{model_name}: {metrics.first().asDict()}")
    return predictions
