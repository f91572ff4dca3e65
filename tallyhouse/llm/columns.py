"""Column expressions for binary search over sorted arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BINARY_SEARCH_STRIDES = (
    f"array({', '.join(str(2**power) for power in reversed(range(31)))})"
)


def lower_bound(sorted_array: Column, value: Column) -> Column:
    """Return the number of elements in a sorted array less than `value`, using binary search."""
    num_steps = F.length(F.bin(F.size(sorted_array)))
    return F.aggregate(
        F.slice(F.expr(BINARY_SEARCH_STRIDES), -num_steps, num_steps),
        F.lit(0),
        lambda idx, stride: F.when(
            F.get(sorted_array, idx + stride - 1) < value, idx + stride
        ).otherwise(idx),
    )
