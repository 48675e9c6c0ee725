"""Row-level expressions for array columns."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``.

    Inside a higher-order function's lambda, Spark would otherwise re-evaluate it per element.
    """
    return F.transform(F.array(value), func)[0]


def prefix_scan(
    numbers: Column, combine: Callable[..., Column] = operator.add
) -> Column:
    """Compute the inclusive prefix scan of an array of non-negative numbers in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - offset)))
        )

    def scan(values: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1)
        return F.aggregate(exponents, values, scan_step)

    return bind_once(numbers, scan)
