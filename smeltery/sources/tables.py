"""Typed Parquet tables with atomic writes.

Plain Parquet has no transactions: a failed overwrite leaves an empty table and a failed append leaves
partial data. Every change is therefore written to a new folder, then committed with a single commit
log entry. Files are never overwritten or deleted, so in-flight reads can finish. A table supports
only one writer at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from smeltery.functions.expressions import any_of
from smeltery.operators.joins import Lookup, enrich, semi_join, anti_join
from smeltery.operators.membership import may_occur_in
from smeltery.operators.quality import key_violations, enforce_max_length
from smeltery.operators.shaping import labelled_union
from smeltery.runtime.paths import SharedPath, unique_name
from smeltery.runtime.scratch import (
    PARQUET_WRITE_OPTIONS,
    materialize,
    create_scratch_folder,
)
from smeltery.runtime.session import overriding
from smeltery.runtime.sizing import check_broadcast, materialize_if_expensive
from smeltery.sources.catalog import CatalogName, expression_to_sql, build_parquet_query
from smeltery.sources.journal import CommitLog

COMMIT_LOG_FOLDER = "_journal"

Transform = Callable[[DataFrame], DataFrame]


class ConstraintError(ValueError):
    """Raised before any data is written when a change would violate a table constraint."""


class BatchId(NamedTuple):
    """Idempotency key for an append. Batch numbers must increase within each source."""

    source: str
    number: int = 0


@dataclass
class Snapshot:
    """A point-in-time view of a table, for callers that reuse its ``rows`` or row count."""

    rows: DataFrame
    known_count: int | None = None

    def count(self) -> int:
        """Return the row count, computing and caching it if it is not already known."""
        if self.known_count is None:
            self.known_count = self.rows.count()
        return self.known_count


class _WriteResult(NamedTuple):
    paths: list[str]
    rows: int


@dataclass(frozen=True)
class _TableState:
    """A table's data folders (relative paths, oldest first) and the last committed batch per source.

    Rows in a ``merged`` folder supersede all older rows with the same value of the SQL ``merge_key``.
    ``rows`` is the total row count, including superseded rows, or None if it is unknown without a scan.
    """

    version: int = 0
    paths: Sequence[str] = ()
    batches: Mapping[str, int] = field(default_factory=dict)
    merged: Sequence[str] = ()
    merge_key: str | None = None
    rows: int | None = None

    def holds(self, batch: BatchId | None) -> bool:
        return batch is not None and self.batches.get(batch.source, -1) >= batch.number

    def generations(self) -> list[Sequence[str]]:
        """Split the folders into generations, starting a new one at each merged folder."""
        boundaries = [0, *map(self.paths.index, self.merged), len(self.paths)]
        return [self.paths[start:stop] for start, stop in pairwise(boundaries)]

    def replaced_by(self, result: _WriteResult) -> _TableState:
        return _TableState(self.version, result.paths, self.batches, rows=result.rows)

    def extended_by(
        self, result: _WriteResult, batch: BatchId | None = None
    ) -> _TableState:
        batches = (
            {**self.batches, batch.source: batch.number} if batch else self.batches
        )
        row_count = None if self.rows is None else self.rows + result.rows
        return replace(
            self, paths=[*self.paths, *result.paths], batches=batches, rows=row_count
        )


class Table:
    """A Parquet table at ``location``, empty until the first write.

    Incoming columns are matched to ``schema`` by name; missing columns are filled from the SQL
    expressions in ``defaults``. ``required`` columns must be non-null and ``primary_key`` must be
    unique. Strings longer than ``max_text_length`` characters fail the write. Rows matching the SQL
    predicate ``keep_apart`` go to a separate partition, so updating them later rewrites no other
    rows. If ``catalog_name`` is set, the current rows can be queried in SQL under that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | SharedPath,
        schema: StructType,
        *,
        defaults: Mapping[str, str] | None = None,
        required: Sequence[str] = (),
        primary_key: str | None = None,
        max_text_length: int | None = None,
        keep_apart: str | None = None,
        catalog_name: CatalogName | None = None,
    ):
        self.spark = spark
        self.location = SharedPath(spark, location).absolute()
        self.schema = schema
        self.defaults = defaults or {}
        self.required = tuple(required)
        self.primary_key = primary_key
        self.max_text_length = max_text_length
        self.keep_apart = keep_apart
        self.catalog_name = catalog_name
        self._journal = CommitLog(self.location / COMMIT_LOG_FOLDER)

    @classmethod
    def open(cls, spark: SparkSession, location: str | SharedPath) -> Table:
        """Open an existing table for reading, using its last committed schema."""
        _, entry = CommitLog(SharedPath(spark, location) / COMMIT_LOG_FOLDER).latest()
        if entry is None:
            raise FileNotFoundError(f"no table at {location}")
        return cls(spark, location, StructType.fromJson(entry["schema"]))

    def declare(self) -> None:
        """Register the table in the catalog with its current contents."""
        self._announce(self._state())

    def read(self) -> DataFrame:
        """Return the current rows. Later writes do not affect the returned DataFrame."""
        return self._rows(self._state())

    def count(self) -> int:
        """Return the row count. Commits track it, so only merged or rewritten tables need a scan."""
        state = self._state()
        return (
            self._snapshot(state).count()
            if state.merged or state.rows is None
            else state.rows
        )

    def snapshot(self) -> Snapshot:
        """Return a snapshot that combines ``read`` and ``count``, resolving superseded rows only once."""
        return self._snapshot(self._state())

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._commit(
            self._state().replaced_by(self._write(rows, lambda: self._scan([])))
        )

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append ``rows`` without modifying existing files. Idempotent if ``batch`` is given."""
        state = self._state()
        if state.holds(batch):
            return self.declare()
        self._commit(
            state.extended_by(self._write(rows, lambda: self._rows(state)), batch)
        )

    def load_or_divert(
        self,
        rows: DataFrame,
        condition: Column,
        other: Table,
        batch: BatchId | None = None,
    ) -> None:
        """Route rows matching ``condition`` to ``other`` and the rest to this table, computing them once.

        ``rows`` must have the columns of both tables. Both are overwritten, or appended to if ``batch``
        is given. This table commits last, so retrying an interrupted call completes it.
        """
        if self.required or self.primary_key:
            raise ValueError(
                "rows for a table with constraints must be checked before they are written"
            )
        state = self._state()
        if state.holds(batch):
            return self.declare()
        extra_fields = [
            column for column in other.schema if column.name not in self.schema.names
        ]
        masked = {
            column.name: F.when(condition, F.col(column.name))
            for column in extra_fields
        }
        flagged = enforce_max_length(
            rows.withColumns(masked | {"_divert": condition}),
            self.schema,
            self.max_text_length,
        )
        retained, diverted = self._write_apart(
            flagged, StructType([*self.schema, *extra_fields]), F.col("_divert")
        )
        if batch:
            other.append(self._scan(diverted.paths, other.schema), batch)
            self._commit(state.extended_by(retained, batch))
        else:
            other.replace(self._scan(diverted.paths, other.schema))
            self._commit(state.replaced_by(retained))

    def merge(self, rows: DataFrame, key: Column, most_merges: int = 16) -> None:
        """Upsert ``rows``, replacing all existing rows with a matching non-null ``key``.

        Uses merge-on-read: only ``rows`` are written, and readers filter out superseded rows. To keep reads
        cheap, the table is compacted first if it already has ``most_merges`` merges or any on a different key.
        """
        key_sql, state = expression_to_sql(self._scan([]), key), self._state()
        if state.merged and (
            len(state.merged) >= most_merges or state.merge_key != key_sql
        ):
            self.fold()
            state = self._state()
        result = self._write_folder(
            self._checked(rows, lambda: anti_join(self._rows(state), rows, key, key))
        )
        merged_paths = [*state.merged, *result.paths]
        self._commit(
            replace(state.extended_by(result), merged=merged_paths, merge_key=key_sql)
        )

    def fold(self) -> None:
        """Compact the table by rewriting its current rows in a single write."""
        self.replace(self.read())

    def update(
        self, assignments: Mapping[str, Column], where: Column | None = None
    ) -> None:
        """Update the rows matching ``where``. All assignments are evaluated against the original values."""
        condition = F.lit(True) if where is None else where
        values = {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
        self.rewrite(lambda df: df.filter(condition), lambda df: df.withColumns(values))

    def rewrite(self, affected: Transform, change: Transform) -> None:
        """Apply ``change`` to the folders containing ``affected`` rows, leaving other folders untouched.

        ``affected`` must filter rows without dropping columns. ``change`` receives all rows in those folders.
        """
        state = self._state()
        # Commit logs from earlier releases may list individual files, which cannot be identified by folder.
        if (
            state.merged
            or not state.paths
            or any(path.endswith(".parquet") for path in state.paths)
        ):
            return self.replace(change(self._rows(state)))
        folder = F.regexp_extract("_metadata.file_path", r".*/(data_.*)/", 1)
        affected_df = affected(self._scan(state.paths).withColumn("_folder", folder))
        touched = [
            path for (path,) in affected_df.select("_folder").distinct().collect()
        ]
        untouched = replace(
            state,
            paths=[path for path in state.paths if path not in touched],
            rows=None,
        )
        self._commit(
            untouched.extended_by(
                self._write(change(self._scan(touched)), lambda: self._rows(untouched))
            )
        )

    def holds(self, batch: BatchId) -> bool:
        """Return whether ``batch`` has already been committed."""
        return self._state().holds(batch)

    def pieces(self) -> int:
        """Return the number of data folders a reader has to scan."""
        return len(self._state().paths)

    def superseded_folders(self) -> list[str]:
        """List data folders that are no longer referenced, for a retention job to delete between loads."""
        in_use = {path.partition("/")[0] for path in self._state().paths}
        return [
            uri
            for uri in self.location.glob("data_*")
            if uri.rpartition("/")[2] not in in_use
        ]

    def _state(self) -> _TableState:
        version, entry = self._journal.latest()
        if entry is None:
            return _TableState(rows=0)
        return _TableState(
            version,
            **{name: value for name, value in entry.items() if name != "schema"},
        )

    def _rows(self, state: _TableState) -> DataFrame:
        return self._snapshot(state).rows

    def _snapshot(self, state: _TableState) -> Snapshot:
        *older_dfs, latest_df = map(self._scan, state.generations())
        if not older_dfs:
            return Snapshot(latest_df, state.rows)
        key = F.expr(state.merge_key)
        merged_df = labelled_union(
            "_by",
            {index: self._scan([path]) for index, path in enumerate(state.merged)},
        )
        last_merge_by_key = merged_df.groupBy(key.alias("key")).agg(
            F.max("_by").alias("_hidden_until")
        )
        history_df = labelled_union("_generation", dict(enumerate(older_dfs)))
        is_visible = F.isnull("_hidden_until") | (
            F.col("_generation") > F.col("_hidden_until")
        )

        def join_last_merge(rows: DataFrame) -> DataFrame:
            return enrich(
                rows, Lookup(last_merge_by_key, F.col("key"), key, ["_hidden_until"])
            )

        def filter_visible(rows: DataFrame) -> DataFrame:
            return rows.filter(is_visible).drop("_generation", "_hidden_until")

        _, can_broadcast = check_broadcast(last_merge_by_key)
        if can_broadcast:
            return Snapshot(
                filter_visible(join_last_merge(history_df)).union(latest_df)
            )
        # Shuffle only the rows that a merge may have superseded. All other rows bypass the join.
        may_match = may_occur_in(merged_df, key)
        superseded = Observation()
        candidates = join_last_merge(history_df.filter(may_match)).observe(
            superseded, F.count_if(~is_visible).alias("rows")
        )
        visible_df = materialize(filter_visible(candidates))
        current_df = (
            history_df.filter(~may_match)
            .drop("_generation")
            .union(visible_df)
            .union(latest_df)
        )
        return Snapshot(
            current_df,
            None if state.rows is None else state.rows - superseded.get["rows"],
        )

    def _query(self, state: _TableState) -> str:
        """Build the SQL equivalent of ``_rows`` for the catalog."""

        def build_union_sql(
            path_groups: Sequence[Sequence[str]], index_col: str
        ) -> str:
            scans = enumerate(
                build_parquet_query(self.location, paths, self.schema)
                for paths in path_groups
            )
            return " UNION ALL ".join(
                f"SELECT *, {index} AS {index_col} FROM ({scan})"
                for index, scan in scans
            )

        if not state.merged:
            return build_parquet_query(self.location, state.paths, self.schema)
        merged_sql = build_union_sql([[path] for path in state.merged], "_by")
        return f"""
            SELECT * EXCEPT (_generation) FROM ({build_union_sql(state.generations(), "_generation")})
            LEFT ANTI JOIN (SELECT {state.merge_key} AS _key, max(_by) AS _hidden_until FROM ({merged_sql}) GROUP BY ALL)
            ON {state.merge_key} = _key AND _generation <= _hidden_until"""

    def _scan(
        self, paths: Sequence[str], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not paths:
            return self.spark.range(0).drop("id").to(schema)
        return self.spark.read.schema(schema).parquet(
            *(str(self.location / path) for path in paths)
        )

    def _checked(self, rows: DataFrame, staying: Callable[[], DataFrame]) -> DataFrame:
        """Conform ``rows`` to the schema and enforce constraints. ``staying`` returns the retained rows."""
        missing = set(self.schema.names) - set(rows.columns)
        if without_default := missing - set(self.defaults):
            raise ValueError(
                f"rows for {self.location} lack the columns {sorted(without_default)}"
            )
        rows = rows.withColumns(
            {name: F.expr(self.defaults[name]) for name in missing}
        ).to(self.schema)
        if self.required or self.primary_key:
            rows = materialize_if_expensive(rows)
            self._enforce_constraints(rows, staying())
        return enforce_max_length(rows, self.schema, self.max_text_length)

    def _write(self, rows: DataFrame, staying: Callable[[], DataFrame]) -> _WriteResult:
        rows = self._checked(rows, staying)
        if not self.keep_apart:
            return self._write_folder(rows)
        unmatched, matched = self._write_apart(
            rows, self.schema, F.expr(self.keep_apart)
        )
        return _WriteResult(
            unmatched.paths + matched.paths, unmatched.rows + matched.rows
        )

    def _write_folder(self, rows: DataFrame) -> _WriteResult:
        folder = unique_name("data")
        return _WriteResult(
            [folder], write_and_count(rows, str(self.location / folder))
        )

    def _write_apart(
        self, rows: DataFrame, schema: StructType, condition: Column
    ) -> list[_WriteResult]:
        """Write ``rows`` partitioned by ``condition`` in one pass and return ``[unmatched, matched]``."""
        folder = unique_name("data")
        counts = Observation()
        flagged = rows.withColumn("apart", condition.eqNullSafe(True))
        flagged = flagged.to(StructType(list(schema)).add("apart", "boolean")).observe(
            counts,
            F.count_if(~F.col("apart")).alias("false"),
            F.count_if("apart").alias("true"),
        )
        # Without concurrent output writers, Spark first sorts each task's rows by the partition column.
        with overriding(
            rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4"
        ):
            flagged.write.options(**PARQUET_WRITE_OPTIONS).parquet(
                str(self.location / folder), partitionBy="apart"
            )
        row_counts = {
            f"{folder}/apart={flag}": count for flag, count in counts.get.items()
        }
        return [
            _WriteResult(
                [path] if (self.location / path).exists() else [], row_counts[path]
            )
            for path in sorted(row_counts)
        ]

    def _enforce_constraints(self, new_df: DataFrame, staying: DataFrame) -> None:
        incomplete_df = new_df.filter(
            any_of([F.isnull(name) for name in self.required])
        )
        checks = {"a null in a required column": incomplete_df.select()}
        if key := self.primary_key:
            checks[f"a null or repeated {key}"] = key_violations(new_df, [key]).select()
            checks[f"a stored {key}"] = semi_join(
                staying, new_df, F.col(key), F.col(key)
            ).select()
        if violations := [
            row.fault for row in labelled_union("fault", checks).distinct().collect()
        ]:
            raise ConstraintError(
                f"rows for {self.location} have {' and '.join(violations)}"
            )

    def _commit(self, state: _TableState) -> None:
        entry = asdict(state) | {"schema": self.schema.jsonValue()}
        self._journal.add(entry.pop("version"), entry)
        self._announce(state)

    def _announce(self, state: _TableState) -> None:
        if self.catalog_name:
            self.catalog_name.define(self.spark, self._query(state))


def write_and_count(rows: DataFrame, path: str) -> int:
    """Write ``rows`` to a new Parquet folder and return the row count observed during the write."""
    observation = Observation()
    rows.observe(observation, F.count("*").alias("rows")).write.options(
        **PARQUET_WRITE_OPTIONS
    ).parquet(path)
    return observation.get["rows"]


def create_working_copy(rows: DataFrame, location: str | None = None) -> Table:
    """Copy ``rows`` into an independent, mutable table, in a scratch folder by default."""
    spark = rows.sparkSession
    table = Table(spark, location or create_scratch_folder(spark, "copy"), rows.schema)
    table.replace(rows)
    return table
