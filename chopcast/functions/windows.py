"""Window expressions over the rows of a price series."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SeriesSpec:
    """The key columns and ordering column that define each time series in a table."""

    keys: tuple[str, ...] = ("coin",)
    order: str = "date"

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that the window is partitioned by."""
        return self.keys

    @cached_property
    def window(self) -> WindowSpec:
        return Window.partitionBy(*self.partition).orderBy(self.order)

    def position(self) -> Column:
        """Return consecutive row numbers within each series."""
        return F.row_number().over(self.window)

    def lag(self, value: Column | str, offset: int = 1) -> Column:
        return F.lag(value, offset).over(self.window)

    def lead(self, value: Column | str, offset: int = 1) -> Column:
        return F.lead(value, offset).over(self.window)

    def last_known(self, value: Column | str, min_lag: int = 0) -> Column:
        """Return the latest non-null value at least ``min_lag`` rows before the current row."""
        frame = self.window.rowsBetween(Window.unboundedPreceding, -min_lag)
        return F.last(value, ignorenulls=True).over(frame)

    def rolling(
        self,
        agg_func: Callable[[Column | str], Column],
        value: Column | str,
        window_size: int,
    ) -> Column:
        """Aggregate the last ``window_size`` values, returning null if any is missing or null."""
        frame = self.window.rowsBetween(1 - window_size, Window.currentRow)
        return F.when(
            F.count(value).over(frame) == window_size, agg_func(value).over(frame)
        )


DAILY_SERIES = SeriesSpec()
CANDLE_SERIES = SeriesSpec(order="timestamp_ms")
