"""Window functions for parsing many documents in parallel, each in row order."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import ColumnOrName, to_column


class DocumentWindows:
    """Window expressions partitioned by document and ordered by row position.

    A partition is one file or worksheet, so its size is bounded by a single upload. All windows
    from one instance share a single shuffle and sort.
    """

    def __init__(self, *partition_cols: str, order: str):
        self._ordered = Window.partitionBy(*partition_cols).orderBy(order)
        frame_start = Window.unboundedPreceding
        self.above = self._ordered.rowsBetween(frame_start, -1)
        self.so_far = self._ordered.rowsBetween(frame_start, Window.currentRow)
        self.whole = self._ordered.rowsBetween(frame_start, Window.unboundedFollowing)

    def carry(self, value: ColumnOrName, condition: Column | None = None) -> Column:
        """Forward-fill the last non-null value, e.g. to propagate a heading to the rows below."""
        value = (
            to_column(value)
            if condition is None
            else F.when(condition, to_column(value))
        )
        return F.last(value, ignorenulls=True).over(self.so_far)

    def latest_above(self, value: ColumnOrName) -> Column:
        return F.last(value, ignorenulls=True).over(self.above)

    def first_above(self, value: ColumnOrName) -> Column:
        return F.first(value, ignorenulls=True).over(self.above)

    def first(self, value: ColumnOrName) -> Column:
        """Return the first non-null value in the entire document."""
        return F.first(value, ignorenulls=True).over(self.whole)

    def count(self, marker: ColumnOrName) -> Column:
        """Return the running count of marker rows, which numbers the blocks that they start."""
        return F.count(F.when(to_column(marker), 1)).over(self.so_far)

    def anywhere(self, condition: Column) -> Column:
        return F.count(F.when(condition, 1)).over(self.whole) > 0

    def previous(self, value: ColumnOrName) -> Column:
        return F.lag(value).over(self._ordered)

    def next(self, value: ColumnOrName) -> Column:
        return F.lead(value).over(self._ordered)
