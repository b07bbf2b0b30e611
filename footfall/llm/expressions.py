"""Array algorithms implemented as column expressions that scale to very long arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and reuse it in ``body``, even in nested higher-order functions."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def count_leading(size: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the leading indices in ``0 .. size - 1`` that satisfy ``predicate``.

    Uses binary search, so once the predicate is false it must stay false.
    """

    def try_set_bit(count: Column, bit: Column) -> Column:
        candidate = count + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(
            (candidate <= size) & predicate(candidate - 1), candidate
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.log2(size + 1).cast("int"), F.lit(0)), F.lit(0), try_set_bit
    )


def running_totals(numbers: Column) -> Column:
    """Return the cumulative sums of an array.

    Appending to an array copies it, so the totals are built in blocks.
    """

    def append_total(totals: Column, number: Column) -> Column:
        return F.array_append(totals, F.element_at(totals, -1) + number)

    def accumulate_blocks(values: Column) -> Column:
        def append_block(totals: Column, offset: Column) -> Column:
            initial = F.array(F.coalesce(F.try_element_at(totals, F.lit(-1)), F.lit(0)))
            block = F.aggregate(
                F.slice(values, offset + 1, _BLOCK_SIZE), initial, append_total
            )
            return F.concat(totals, F.slice(block, 2, _BLOCK_SIZE))

        block_offsets = F.sequence(F.lit(0), F.size(values), F.lit(_BLOCK_SIZE))
        return F.aggregate(block_offsets, F.array().cast("array<bigint>"), append_block)

    return let(numbers, accumulate_blocks)
