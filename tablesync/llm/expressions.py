"""Column expressions that supplement Spark's built-in functions."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Pass ``value`` to ``body``, evaluating it once even if it is used for every array element."""
    return F.transform(F.array(value), body)[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which is exact for all 64-bit integers."""
    return F.call_function("div", dividend, F.lit(divisor))


def binomial_cdf(successes: Column, trials: Column, p: float) -> Column:
    """Return the exact probability of at most ``successes`` in ``trials``, summed in log space."""

    def add_term(acc: Column, k: Column) -> Column:
        log_pmf = acc["term"] + F.log((trials - k + 1) / k * (p / (1 - p)))
        log_sum = F.greatest(acc["total"], log_pmf) + F.log1p(
            F.exp(-F.abs(acc["total"] - log_pmf))
        )
        return F.struct(log_pmf.alias("term"), log_sum.alias("total"))

    log_pmf_zero = trials * math.log1p(-p)
    initial = F.struct(log_pmf_zero.alias("term"), log_pmf_zero.alias("total"))
    log_cdf = F.aggregate(F.sequence(F.lit(1), successes), initial, add_term)["total"]
    return F.exp(F.when(successes == 0, log_pmf_zero).otherwise(log_cdf))
