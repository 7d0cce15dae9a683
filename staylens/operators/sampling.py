"""Reproducible sampling."""

from pyspark.sql import DataFrame

from staylens.errors import InvalidArgumentError

DEFAULT_SEED = 7


def sample_rows(df: DataFrame, fraction: float, seed: int = DEFAULT_SEED) -> DataFrame:
    """Sample each row independently, including duplicate rows.

    The sample is reproducible given the same files and input splits. Apply it directly to a scan:
    after a shuffle the row order, and therefore the sample, could change when a task is retried.
    """
    _require_fraction(fraction)
    return df.sample(float(fraction), seed)


def sample_keys(
    df: DataFrame, key: str, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample by key hash, keeping all rows of each selected key. Null keys are dropped.

    Selection depends only on the key and the seed, so it is consistent across tables, under any
    partitioning and in any system that supports MD5.
    """
    _require_fraction(fraction)
    key_hash = f"bigint(conv(left(md5(concat('{seed:d}:', {key})), 8), 16, 10))"
    return df.filter(f"{key_hash} < {fraction * 2**32!r}D")


def _require_fraction(fraction: float) -> None:
    if not 0 <= fraction <= 1:
        raise InvalidArgumentError(f"the fraction must be from 0 to 1, not {fraction}")
