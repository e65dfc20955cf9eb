"""A store of Parquet tables in which each run commits atomically.

::

    <root>/<table>/run=<run id>/...     a part: the output of one run for one table
    <root>/_committed/<version>         a commit marker, written last, listing each table's parts

Readers use only the latest commit marker, and parts are compacted as they accumulate, so the cost
of reads and runs does not grow with the history. Parts are never modified or deleted, and output
from aborted runs is never read. Each store supports only one writer at a time.
"""

from __future__ import annotations

import bisect
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kassebog.errors import ConcurrentRunError
from kassebog.session import create_local_df
from kassebog.storage import Location

# Number of a table's parts at the same level that triggers compaction into one part.
MAX_PARTS = 32


@dataclass(frozen=True)
class Table:
    """A table's schema, partitioning and strategy for merging rows across runs.

    Rows are appended by default. They are upserted if the table has a ``key``, or merged by its
    ``combine`` function if it has one.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None
    partition_by: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass
class CommitMarker:
    """The last committed micro-batch ID and each table's ordered parts with compaction levels."""

    batch_id: int = -1
    parts: dict[str, dict[str, int]] = field(default_factory=dict)


@dataclass(frozen=True)
class Run:
    """A set of writes committed as one transaction."""

    store: Store
    run_id: str
    marker: CommitMarker
    extended: list[Table] = field(default_factory=list)

    def add(self, table: Table, df: DataFrame) -> DataFrame:
        """Append, upsert or combine rows per the table's strategy and return the written rows."""
        self.extended.append(table)
        return self._write(table, df, self.run_id)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` and return the written rows."""
        self.marker.parts[table.name] = {}
        return self._write(table, df, self.run_id)

    def compact(self, table: Table) -> None:
        """Compact the latest parts once ``MAX_PARTS`` of them share a compaction level.

        Each row is therefore rewritten once whenever the history grows ``MAX_PARTS``-fold.
        """
        parts, level = self.marker.parts[table.name], 0
        while (
            len(level_parts := [name for name in parts if parts[name] == level])
            >= MAX_PARTS
        ):
            level += 1
            for name in level_parts:
                del parts[name]
            self._write(
                table,
                self.store.merged(table, level_parts),
                f"{self.run_id}-{level}",
                level,
            )

    def _write(
        self, table: Table, df: DataFrame, part: str, level: int = 0
    ) -> DataFrame:
        writer = df.select(*table.columns).write.partitionBy(*table.partition_by)
        writer.parquet(f"{self.store.root}/{table.name}/run={part}")
        self.marker.parts.setdefault(table.name, {})[part] = level
        return self.store.merged(table, [part])


class Store:
    """A collection of versioned tables in one output folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version(self) -> int:
        """Return the number of committed runs, using binary search to avoid a directory listing."""

        def is_missing(version: int) -> bool:
            return not self._marker_file(version).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def marker(self, version: int | None = None) -> CommitMarker:
        """Return the commit marker for ``version``, defaulting to the latest."""
        version = self.version() if version is None else version
        return (
            CommitMarker(**json.loads(self._marker_file(version).read()))
            if version
            else CommitMarker()
        )

    @contextmanager
    def run(self, label: str = "run") -> Iterator[Run]:
        """Start a run and commit its writes if the ``with`` block exits without an exception."""
        version = self.version() + 1
        run = Run(
            self,
            f"{version:08d}-{uuid.uuid4().hex[:12]}-{label}",
            self.marker(version - 1),
        )
        yield run
        for table in run.extended:
            run.compact(table)
        if not self._marker_file(version).create(
            json.dumps(asdict(run.marker)).encode()
        ):
            raise ConcurrentRunError(
                f"another job has written to {self.root}; run this one again"
            )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df`` in a separate run and return the written rows."""
        with self.run() as run:
            return run.replace(table, df)

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        return self.merged(table, list(self.marker(version).parts.get(table.name, ())))

    def merged(self, table: Table, parts: Sequence[str]) -> DataFrame:
        """Read and merge the given parts of a table, whether or not they are committed."""
        if not parts:
            return create_local_df(self.spark, [], table.schema)
        if len(parts) == 1 or not (table.key or table.combine):
            return self._scan(table, parts).select(*table.columns)
        if table.combine:
            return table.combine(self._scan(table, parts).select(*table.columns))
        # The first part is usually the bulk of the table, so only later parts are deduplicated.
        dedup_window = Window.partitionBy(*table.key).orderBy(F.desc("run"))
        changes = self._scan(table, parts[1:])
        latest = changes.withColumn("age", F.row_number().over(dedup_window)).filter(
            "age = 1"
        )
        unchanged = self._scan(table, parts[:1]).join(
            changes, list(table.key), "left_anti"
        )
        return unchanged.select(*table.columns).union(latest.select(*table.columns))

    def _marker_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.root}/_committed/{version:08d}")

    def _scan(self, table: Table, parts: Sequence[str]) -> DataFrame:
        folder = f"{self.root}/{table.name}"
        reader = self.spark.read.schema(f"{table.schema}, run string").option(
            "basePath", folder
        )
        return reader.parquet(*(f"{folder}/run={part}" for part in parts))
