"""A keyed pseudorandom permutation of 0 to n - 1, as a column expression.

Implements the generalised Feistel cipher with cycle walking from Black and Rogaway ("Ciphers with
Arbitrary Finite Domains", 2002).
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.llm.expressions import let, integer_divide

_FEISTEL_ROUNDS = 8


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of 0 to ``size`` - 1 determined by ``key``.

    The cipher's domain is a grid just large enough for ``size`` values. Out-of-range results are
    re-encrypted until they are in range. The domain has fewer than sqrt(size) extra values and a
    cycle walk visits each at most once, so few rows need one, and that many steps always suffice.
    """
    height = F.greatest(F.ceil(F.sqrt(size)), F.lit(1))
    width = F.greatest(integer_divide(size + height - 1, height), F.lit(1))

    def apply_feistel_round(value: Column, round_number: Column) -> Column:
        left = integer_divide(value, width)
        right = value % width
        return (
            right * height
            + (left + F.pmod(F.xxhash64(key, round_number, right), height)) % height
        )

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, apply_feistel_round
        )

    def encrypt_if_out_of_range(value: Column, _: Column) -> Column:
        return F.when(value < size, value).otherwise(encrypt(value))

    def cycle_walk(value: Column) -> Column:
        steps = F.sequence(F.lit(1), height * width - size)
        return F.when(value < size, value).otherwise(
            F.aggregate(steps, value, encrypt_if_out_of_range)
        )

    return let(encrypt(index.cast("long")), cycle_walk)
