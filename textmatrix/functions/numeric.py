"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    shiftrightunsigned,
    transform,
    xxhash64,
    zeroifnull,
)

MICROS_PER_DAY = 86_400_000_000


def is_finite(value_col: str) -> Column:
    """Return true for finite values, false for NaN or infinity, and null for null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.abs(value_col) < float("inf")


def ceil_div(dividend: str, divisor: str) -> Column:
    """The quotient of two positive integer expressions, rounded up without overflow."""
    # The optimizer may evaluate this before the filter that removes a zero divisor.
    return expr(f"(({dividend}) - 1) div nullifzero({divisor}) + 1")


def prefix_sums(array_col: str) -> Column:
    """Compute the prefix sums of an integer array within each row.

    Step k adds the partial sum 2^k positions to the left (Hillis and Steele, 1986). This takes
    O(n log n) additions, whereas appending to an array is O(n^2) and a window requires a shuffle.
    """
    steps = expr(f"sequence(0, int(log2(greatest(size({array_col}), 1))))")
    strides = transform(steps, lambda k: F.pow(2, k).cast("int"))

    def add_shifted(acc: Column, stride: Column) -> Column:
        return transform(acc, lambda x, i: x + zeroifnull(get(acc, i - stride)))

    return aggregate(strides, col(array_col), add_shifted)


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    micros = f"unix_micros({timestamp_col})"
    days = f"({micros} - pmod({micros}, {MICROS_PER_DAY})) div {MICROS_PER_DAY}"
    return expr(f"date_from_unix_date(int({days}))")


def uniform_hash(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(2**53)
