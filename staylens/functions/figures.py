"""Price and demand aggregates that use exact arithmetic and round only once, at the end."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.errors import InvalidArgumentError

# Default assumptions: the fraction of stays that get a review, and the length of a stay.
REVIEW_RATE = 0.7
NIGHTS_PER_STAY = 3.0

# A distinct-count sketch with 2^14 registers has a standard error below 1 percent.
SKETCH_BITS = 14

POSITIVE_PRICE_SQL = "if(price > 0, price, NULL)"


def rounded_ratio(numerator: str, denominator: str) -> Column:
    """Return the ratio rounded half-up to 2 decimal places, or null if the denominator is 0.

    The numerator may have up to four decimal places and the denominator is a count. Spark's
    decimal ``avg`` and ``/`` round to six places first, so double rounding would turn 1.0049996
    into 1.01. Subtracting the remainder before dividing keeps the division exact.
    """
    dividend = f"(200 * abs(cast({numerator} AS decimal(34,4))) + {denominator})"
    divisor = f"(2 * ({denominator}))"
    hundredths = f"try_divide({dividend} - try_mod({dividend}, {divisor}), {divisor})"
    return F.expr(
        f"cast({hundredths} AS decimal(32,0)) * if({numerator} < 0, -0.01, 0.01)"
    )


def rounded_mean(value: str) -> Column:
    """Return the group mean of a decimal column, rounded half-up to 2 decimal places."""
    return rounded_ratio(f"sum({value})", f"count({value})")


def exact_mean(value: str) -> Column:
    """Return the group mean of a decimal column as a double, independent of row order."""
    return F.expr(f"try_divide(cast(sum({value}) AS double), count({value}))")


@dataclass(frozen=True)
class StayModel:
    """Estimates booked nights from review counts, given a review rate and a length of stay."""

    review_rate: float = REVIEW_RATE
    nights_per_stay: float = NIGHTS_PER_STAY

    def __post_init__(self) -> None:
        if not (0 < self.review_rate <= 1 and self.nights_per_stay >= 1):
            raise InvalidArgumentError(
                "review_rate must be above 0 and at most 1, and nights_per_stay at least 1"
            )

    @property
    def nights_per_review(self) -> Fraction:
        ratio = Fraction(str(self.nights_per_stay)) / Fraction(str(self.review_rate))
        return ratio.limit_denominator()

    def nights(self, review_count: str) -> Column:
        """Estimate booked nights from a review count, without rounding."""
        factor = self.nights_per_review
        return F.expr(
            f"cast({review_count} AS double) * {factor.numerator} / {factor.denominator}"
        )

    def yearly_nights(self, monthly_reviews: str) -> Column:
        """Estimate the group's annual booked nights, rounded to 2 decimal places."""
        factor = 12 * self.nights_per_review
        return rounded_ratio(
            f"sum({monthly_reviews}) * {factor.numerator}", str(factor.denominator)
        )

    def yearly_spend(self, monthly_reviews: str, price: str) -> Column:
        """Estimate the group's annual spend (nights times mean price) to 2 decimal places."""
        factor = 12 * self.nights_per_review
        return rounded_ratio(
            f"sum({monthly_reviews}) * {factor.numerator} * sum({price})",
            f"{factor.denominator} * count({price})",
        )
