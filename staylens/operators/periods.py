"""Validity periods and as-of joins over timestamped observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import has_hot_key
from staylens.plans.staging import stage


def build_state_periods(
    observations: DataFrame, key: str, time_col: str, state_col: str
) -> DataFrame:
    """Collapse consecutive observations with the same state into validity periods.

    Returns ``key``, ``state_col``, ``valid_from`` and ``valid_to`` (null for a key's last period).

    Requires at most one observation per key and timestamp. Periods are first built within each
    hour. Interior periods are then final, and only an hour's first and last are merged with their
    neighbours, so even a heavily skewed key is never sorted in full.
    """
    hour_window = (
        f"OVER (PARTITION BY {key}, date_trunc('HOUR', {time_col}) ORDER BY {time_col})"
    )
    hourly_periods = (
        observations.selectExpr(
            key,
            time_col,
            state_col,
            f"lag({time_col}) {hour_window} IS NULL AS opens",
            f"lag({state_col}) {hour_window} AS previous",
        )
        .filter(f"opens OR NOT {state_col} <=> previous")
        .selectExpr(
            key,
            state_col,
            f"{time_col} AS valid_from",
            f"lead({time_col}) {hour_window} AS valid_to",
            "opens",
        )
    )

    is_boundary = "opens OR valid_to IS NULL"
    key_window = f"OVER (PARTITION BY {key} ORDER BY valid_from)"
    merged = (
        hourly_periods.filter(is_boundary)
        .selectExpr(
            key,
            state_col,
            "valid_from",
            f"coalesce(valid_to, lead(valid_from) {key_window}) AS valid_to",
            f"opens AND {state_col} <=> lag({state_col}) {key_window} AS continues",
        )
        .selectExpr("*", f"count_if(NOT continues) {key_window} AS period")
        .groupBy(key, state_col, "period")
        .agg(
            F.expr("min(valid_from) AS valid_from"),
            F.expr("max_by(valid_to, valid_from) AS valid_to"),
        )
    )
    return (
        hourly_periods.filter(f"NOT ({is_boundary})")
        .drop("opens")
        .unionByName(merged.drop("period"))
    )


def state_as_of(
    events: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    time_col: str,
    state_col: str,
) -> DataFrame:
    """As-of join each event to its key's latest state at or before the event time, or null.

    Requires at most one observation per key and timestamp. Events and observations are unioned and
    forward-filled in one shuffle, so no event is joined to a key's full history. To avoid sorting a
    hot key in full, it is bucketed by hour and each bucket is seeded with the preceding state.
    State is not carried across hours for null keys, and null timestamps match only each other.
    """
    keys_sql = ", ".join(keys)
    timeline = stage(
        events.withColumn("is_event", F.lit(True)).unionByName(
            observations.withColumn("is_event", F.lit(False)), allowMissingColumns=True
        ),
        "timeline",
    )
    is_hot = has_hot_key(timeline, keys)
    has_null = F.expr(" OR ".join(f"{name} IS NULL" for name in (*keys, time_col)))
    hour = F.expr(f"timestampdiff(HOUR, TIMESTAMP_NTZ '0001-01-01', {time_col})")
    timeline = timeline.withColumn("hour", F.when(is_hot | has_null, hour).otherwise(0))

    initial_state_sql = (
        f"lag(closing) IGNORE NULLS OVER (PARTITION BY {keys_sql} ORDER BY hour)"
    )
    initial_states = (
        timeline.filter(is_hot & ~has_null)
        .groupBy(*keys, "hour")
        .agg(
            F.expr(
                f"max_by({state_col}, {time_col}) FILTER (WHERE {state_col} IS NOT NULL) AS closing"
            )
        )
        .selectExpr(
            *keys, "hour", "false AS is_event", f"{initial_state_sql} AS {state_col}"
        )
    )
    fill_window = (
        f"PARTITION BY {keys_sql}, hour ORDER BY {time_col} NULLS FIRST, is_event"
    )
    return (
        timeline.unionByName(initial_states, allowMissingColumns=True)
        .withColumn(state_col, F.expr(f"last({state_col}, true) OVER ({fill_window})"))
        .filter("is_event")
        .select(*events.columns, state_col)
    )
