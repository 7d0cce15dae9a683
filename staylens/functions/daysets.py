"""Date sets encoded as bitmaps, with one 64-bit word per 64-day block.

Grouping a calendar by block and aggregating with bitwise OR deduplicates days before the shuffle
and reduces up to 64 rows to one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def day_block_index(date: str) -> Column:
    """Return the index of the 64-day block containing the date."""
    return F.expr(_day_block_index_sql(date))


def day_bitmap_agg(date: str, condition: str = "true") -> Column:
    """Aggregate one block into a bitmap of the days with a row matching ``condition``."""
    return F.expr(f"bit_or(if({condition}, shiftleft(1L, unix_date({date}) & 63), 0L))")


def explode_days(df: DataFrame, block: str, bitmap: str) -> DataFrame:
    """Explode each bitmap into one row per set bit, with ``day`` as days since the Unix epoch."""
    days_df = df.selectExpr(
        "*", f"explode(sequence({block} * 64, {block} * 64 + 63)) AS day"
    )
    return days_df.filter(f"getbit({bitmap}, day & 63) = 1")


def run_length(bitmap: str, epoch_day: str) -> Column:
    """Count consecutive set bits starting at ``epoch_day``, up to the end of its block."""
    shifted = f"shiftrightunsigned({bitmap}, {epoch_day} & 63)"
    # Adding 1 clears only the trailing ones, and overflows only for a run of 63.
    return F.expr(f"coalesce(bit_count({shifted} & ~try_add({shifted}, 1)), 63)")


def contains_day(blocks: str, bitmaps: str, date: str) -> Column:
    """Check whether the date is in a set stored as parallel arrays of block indices and bitmaps."""
    bitmap = f"get({bitmaps}, cast(array_position({blocks}, {_day_block_index_sql(date)}) AS int) - 1)"
    return F.expr(f"getbit({bitmap}, unix_date({date}) & 63) <=> 1")


def _day_block_index_sql(date: str) -> str:
    return f"shiftright(unix_date({date}), 6)"
