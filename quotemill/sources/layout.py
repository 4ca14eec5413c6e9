"""How a table's rows are typed, ordered and divided into folders."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quotemill.functions.dates import shift_date

# A first and a last day, both included.
DateRange = tuple[date, date]


@dataclass(frozen=True)
class PartitionSpec:
    """One folder, named `folder=<first day>`, per day, month or year of a date column."""

    folder: str
    column: str
    grain: Literal["day", "month", "year"]

    def period(self) -> Column:
        """The first day of each row's period."""
        return (
            F.col(self.column)
            if self.grain == "day"
            else F.trunc(self.column, self.grain)
        )

    def period_of(self, value: date) -> date:
        """The first day of the period that holds `value`."""
        if self.grain == "day":
            return value
        return value.replace(month=1 if self.grain == "year" else value.month, day=1)

    def spans_of(self, periods: Iterable[date]) -> list[DateRange]:
        """Exactly the days of the periods that hold these dates."""
        months = {"day": 0, "month": 1, "year": 12}[self.grain]
        firsts = map(self.period_of, periods)
        return _merged(
            ((first, max(first, shift_date(first, months, -1))) for first in firsts), 1
        )

    def within(self, spans: Iterable[DateRange]) -> Column:
        """Whether a row lies in any of the spans, in a form that reaches the scan."""
        tests = [
            f"({self.column} >= DATE'{a}' AND {self.column} <= DATE'{b}')"
            for a, b in spans
        ]
        return F.expr(" OR ".join(tests) or "false")


@dataclass(frozen=True)
class TableLayout:
    """A table's declared columns and its arrangement on disk.

    `split` is the unit in which rows are added and rewritten. `coarse_split` is a larger unit
    for rows that rarely change; a later rewrite breaks the folders it touches up by `split`.
    With `rebuild_coarse`, a write of the whole table uses that larger unit.
    """

    columns: str | StructType
    order: tuple[str, ...] = ()
    split: PartitionSpec | None = None
    coarse_split: PartitionSpec | None = None
    rebuild_coarse: bool = False
    compression: str = "snappy"

    def schema(self) -> StructType:
        return (
            StructType.fromDDL(self.columns)
            if isinstance(self.columns, str)
            else self.columns
        )

    def range_key(self) -> list[Column | str]:
        """The order within a folder, and a hash that divides a series too large for one task.

        Doubles are left out: a retried task may sum them to other last bits.
        """
        exact = [
            field.name
            for field in self.schema()
            if "double" not in field.simpleString()
        ]
        return [*self.order, F.xxhash64(*exact)]

    def split_named(self, folder: str) -> PartitionSpec:
        return self.split if folder == self.split.folder else self.coarse_split


def group_dates_into_ranges(days: Iterable[date]) -> list[DateRange]:
    """Few spans that hold these days: days up to a fortnight apart share one."""
    return _merged(((value, value) for value in days), 14)


def _merged(spans: Iterable[DateRange], max_gap_days: int) -> list[DateRange]:
    merged = []
    for first, last in sorted(spans):
        if merged and (first - merged[-1][1]).days <= max_gap_days:
            first = merged.pop()[0]
        merged.append((first, last))
    return merged
