"""A versioned Parquet table with atomic commits.

Most jobs read the table that they overwrite, and Parquet has no transactions. Each write therefore
goes to a new directory, and a small commit file then lists the directories that make up the table:

    lake_quotes/write=000001-5f0c/load_date=2024-08-30/part-*.gz.parquet
    lake_quotes/write=000002-a41e/load_date=2024-08-31/part-*.gz.parquet
    lake_quotes/_commits/000002.json

Files are never overwritten or deleted, so a DataFrame is a snapshot of the table at read time.
A table supports one writer at a time; a write fails if another writer commits first.
"""

import json
import logging
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.execution import collect_scalar, get_partition_count
from quotemill.functions.dates import day
from quotemill.operators.joins import anti_join
from quotemill.sources.layout import (
    TableLayout,
    DateRange,
    PartitionSpec,
    group_dates_into_ranges,
)
from quotemill.sources.paths import StoragePath

logger = logging.getLogger(__name__)


class Table:
    """A versioned table at `path`. Before the first commit, reads return `initial` or no rows."""

    def __init__(
        self, path: StoragePath, layout: TableLayout, initial: DataFrame | None = None
    ):
        self.path = path
        self.layout = layout
        self._schema = layout.schema()
        self._initial = initial
        self.commits = path / "_commits"

    def exists(self) -> bool:
        return self._commit_file(1).exists()

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._current()[0]

    def folders(self) -> list[str]:
        """Return the current version's data directories, relative to the table path."""
        return self._current()[1]

    def superseded(self) -> list[str]:
        """Return stale directories from old versions and aborted writes, for retention cleanup."""
        active_dirs = set(self.folders())
        all_dirs = (
            data_dir
            for write_dir in self.path.names()
            for data_dir in self._folders_of(write_dir)
        )
        return [data_dir for data_dir in all_dirs if data_dir not in active_dirs]

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read the current snapshot, pruned to the inclusive date range if one is given."""
        if first or last:
            return self._read_spans([(first or date.min, last or date.max)])
        version, data_dirs = self._current()
        return self._scan(data_dirs) if version else self._initial_rows()

    def last_day(self) -> date | None:
        """Return the latest date in the table, scanning only the latest partitions."""
        latest_period = max(
            (self._period(data_dir)[1] for data_dir in self.folders()), default=None
        )
        return collect_scalar(
            self.read(first=latest_period), F.max(self.layout.split.column)
        )

    def periods(self) -> set[date]:
        """Return the start dates of the table's current partitions."""
        return {self._period(data_dir)[1] for data_dir in self.folders()}

    def periods_of(self, df: DataFrame) -> list[date]:
        """Collect the distinct partition periods in `df`.

        The result size is bounded by the date range rather than the row count.
        """
        return [
            row[0] for row in df.select(self.layout.split.period()).distinct().collect()
        ]

    def read_periods(self, periods: Collection[date]) -> DataFrame:
        """Read the current rows for the given periods."""
        return self._read_spans(self.layout.split.spans_of(periods))

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read the current rows for all dates in `df`. The result may include other dates."""
        is_empty = self._initial is None and not self.exists()
        if is_empty or not self.layout.split:
            return self.read()
        dates = df.select(self.layout.split.column).distinct().collect()
        return self._read_spans(group_dates_into_ranges(value for (value,) in dates))

    def written_by(self, versions: Iterable[int]) -> DataFrame:
        """Read the rows these commits wrote, including unchanged rows in rewritten partitions."""
        return self._scan(
            [
                data_dir
                for version in versions
                for data_dir in json.loads(self._commit_file(version).read_text())
                if data_dir.startswith(f"write={version:06d}-")
            ]
        )

    def create(self) -> None:
        """Create the table with its initial rows if it does not exist."""
        if not self.exists():
            self.replace(self._initial_rows())

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`."""
        version, _ = self._current()
        spec = (
            self.layout.coarse_split
            if self.layout.rebuild_coarse
            else self.layout.split
        )
        self._commit(version + 1, self._write(version + 1, df, spec))

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` without modifying existing files, and return the rows as written."""
        if self._initial is not None:
            self.create()
        version, data_dirs = self._current()
        new_dirs = self._write(version + 1, df, self.layout.split)
        self._commit(version + 1, data_dirs + new_dirs)
        return self._scan(new_dirs)

    def append_new(
        self, df: DataFrame, keys: Sequence[str], absent_at: int | None = None
    ) -> DataFrame:
        """Idempotently append rows whose keys are not in the table. `df` must be unique on `keys`.

        `absent_at` is a version known to contain none of the keys; if set, only later writes are read.
        """
        if absent_at is None:
            existing_df = self.read_around(df)
        else:
            existing_df = self.written_by(range(absent_at + 1, self.version() + 1))
        existing_keys = existing_df.select(*keys).distinct()
        return self.append(df.join(existing_keys, list(keys), "left_anti"))

    def rewrite(
        self, periods: Collection[date], transform_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions containing `periods` by applying `transform_fn` to their rows.

        A coarse partition also covers other periods, so `transform_fn` must pass unrelated rows
        through. Partitions that end up empty are dropped; unaffected ones are not rewritten.
        """
        version, data_dirs = self._current()
        if not version:
            self.replace(transform_fn(self._initial_rows()))
            return
        affected_dirs = self._holding(data_dirs, periods)
        new_dirs = self._write(
            version + 1, transform_fn(self._scan(affected_dirs)), self.layout.split
        )
        self._commit(
            version + 1, sorted(set(data_dirs) - set(affected_dirs)) + new_dirs
        )

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions affected by `df` with the result of `merge_fn(existing_df, df)`."""
        if self.layout.split and self.exists():
            self.rewrite(
                self.periods_of(df), lambda existing_df: merge_fn(existing_df, df)
            )
        else:
            self.replace(merge_fn(self.read(), df))

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing any existing rows with the same key."""
        self.merge(
            self._conform(df),
            lambda existing_df, new_df: anti_join(
                existing_df, new_df, keys
            ).unionByName(new_df),
        )

    def expire(self, cutoff: date) -> None:
        """Drop rows dated before `cutoff`. Only the partition containing the cutoff is rewritten."""
        version, data_dirs = self._current()
        affected_dirs = [
            data_dir
            for data_dir in data_dirs
            if self._overlaps(data_dir, date.min, cutoff)
        ]
        is_retained = F.col(self.layout.split.column) >= day(cutoff)
        retained_df = self._scan(self._holding(affected_dirs, [cutoff])).filter(
            is_retained
        )
        new_dirs = self._write(version + 1, retained_df, self.layout.split)
        self._commit(
            version + 1, sorted(set(data_dirs) - set(affected_dirs)) + new_dirs
        )

    def compact(self, df: DataFrame, validate_fn: Callable[[DataFrame], None]) -> None:
        """Overwrite the table with `df` using coarse partitions.

        Nothing is committed if `validate_fn` raises on the written data.
        """
        version, _ = self._current()
        new_dirs = self._write(version + 1, df, self.layout.coarse_split)
        validate_fn(self._scan(new_dirs))
        self._commit(version + 1, new_dirs)

    def _current(self) -> tuple[int, list[str]]:
        """Return the latest version and its data directories.

        Uses exponential search to avoid listing the many commits that a streaming job produces.
        """
        upper_bound = 1
        while self._commit_file(upper_bound).exists():
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda candidate: not self._commit_file(candidate).exists(),
        )
        return version, (
            json.loads(self._commit_file(version).read_text()) if version else []
        )

    def _read_spans(self, date_ranges: Sequence[DateRange]) -> DataFrame:
        """Read the date ranges, pruning partitions and pushing the filter down to skip row groups."""
        version, data_dirs = self._current()
        data_dirs = [
            name
            for name in data_dirs
            if any(self._overlaps(name, *bounds) for bounds in date_ranges)
        ]
        df = self._scan(data_dirs) if version else self._initial_rows()
        return df.filter(self.layout.split.within(date_ranges))

    def _commit_file(self, version: int) -> StoragePath:
        return self.commits / f"{version:06d}.json"

    def _commit(self, version: int, data_dirs: list[str]) -> None:
        self.commits.publish(f"{version:06d}.json", json.dumps(data_dirs, indent=0))
        logger.info("Committed version %d of %s", version, self.path)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in self._schema]
        )

    def _write(
        self, version: int, df: DataFrame, spec: PartitionSpec | None
    ) -> list[str]:
        df, partition_columns = self._conform(df), []
        if spec:
            df = df.withColumn(spec.folder, spec.period())
            partition_columns = [spec.folder]
            # Range partitioning writes at most one file per task plus one per directory, with tight
            # min/max statistics. Hash the partition value so that a single task does not have to
            # create all the sparse early partitions.
            keys = [F.xxhash64(spec.folder), *self.layout.range_key()]
            df = df.repartitionByRange(get_partition_count(df), *keys)
        if self.layout.order:
            df = df.sortWithinPartitions(*partition_columns, *self.layout.order)
        write_dir = f"write={version:06d}-{uuid4().hex[:12]}"
        df.write.partitionBy(*partition_columns).parquet(
            f"{self.path}/{write_dir}", compression=self.layout.compression
        )
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.layout.split:
            return [write_dir]
        return [f"{write_dir}/{name}" for name in (self.path / write_dir).names()]

    def _initial_rows(self) -> DataFrame:
        if self._initial is None:
            return self._scan([])
        return self._initial.select(*self._schema.names)

    def _scan(self, data_dirs: Sequence[str]) -> DataFrame:
        spark = self.path.spark
        if not data_dirs:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            ]
            return spark.range(0).select(*null_columns).filter(F.lit(False))
        paths_by_spec = defaultdict(list)
        for data_dir in data_dirs:
            paths_by_spec[self.layout.split and self._period(data_dir)[0]].append(
                f"{self.path}/{data_dir}"
            )
        reader = spark.read.schema(self._schema).option("basePath", str(self.path))
        scans = [
            reader.parquet(*paths).select(*self._schema.names)
            for paths in paths_by_spec.values()
        ]
        return reduce(DataFrame.unionByName, scans)

    def _period(self, data_dir: str) -> tuple[PartitionSpec, date]:
        partition_column, _, period_start = data_dir.partition("/")[2].partition("=")
        return self.layout.split_named(partition_column), date.fromisoformat(
            period_start
        )

    def _overlaps(self, data_dir: str, first: date, last: date) -> bool:
        spec, period_start = self._period(data_dir)
        return spec.period_of(first) <= period_start <= last

    def _holding(self, data_dirs: Sequence[str], dates: Collection[date]) -> list[str]:
        specs = filter(None, [self.layout.split, self.layout.coarse_split])
        target_partitions = {
            (spec, spec.period_of(value)) for spec in specs for value in dates
        }
        return [
            data_dir
            for data_dir in data_dirs
            if self._period(data_dir) in target_partitions
        ]
