"""Atomically publish related tables, such as a fact table and the dimensions it references."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.runtime.parallel import run_in_parallel
from smeltery.runtime.paths import SharedPath, unique_name
from smeltery.runtime.scratch import PARQUET_WRITE_OPTIONS
from smeltery.runtime.session import overriding
from smeltery.sources.catalog import CatalogName, create_database, quote_literal
from smeltery.sources.journal import CommitLog
from smeltery.sources.tables import COMMIT_LOG_FOLDER, write_and_count


@dataclass
class Release:
    """A snapshot of a group's tables. It is not visible to readers until published."""

    group: "TableGroup"
    name: str = field(default_factory=lambda: unique_name("r"))
    tables: list[str] = field(default_factory=list)

    def write(self, table: str, rows: DataFrame) -> int:
        """Write ``rows`` to ``table`` in this release and return the row count."""
        row_count = write_and_count(
            rows.to(self.group.schemas[table]), self.folder(table)
        )
        self.tables.append(table)
        return row_count

    def write_or_divert(
        self, table: str, rows: DataFrame, condition: Column, diverted_table: str
    ) -> None:
        """Write rows matching ``condition`` to ``diverted_table`` and the rest to ``table``, in a single pass.

        ``diverted_table`` must have all columns of ``table`` and may have more. The files of both
        tables are written with the schema of ``diverted_table``.
        """
        flagged_df = rows.withColumn("diverted", condition.eqNullSafe(True))
        flagged_df = flagged_df.to(
            StructType(list(self.group.schemas[diverted_table])).add(
                "diverted", "boolean"
            )
        )
        with self.group.location.short_lived_folder("landing") as staging_folder:
            staging_path = staging_folder / "rows"
            # Allow concurrent writers; otherwise each task first sorts its rows by the partition column.
            with overriding(
                rows.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "4"
            ):
                flagged_df.write.options(**PARQUET_WRITE_OPTIONS).parquet(
                    str(staging_path), partitionBy="diverted"
                )
            for name, partition_path in (
                (table, staging_path / "diverted=false"),
                (diverted_table, staging_path / "diverted=true"),
            ):
                if partition_path.exists():
                    partition_path.move_to(
                        SharedPath(self.group.spark, self.folder(name))
                    )
                    self.tables.append(name)
                else:
                    self.write(name, rows.limit(0))

    def read(self, table: str) -> DataFrame:
        """Read ``table`` from this release."""
        return self.group.spark.read.schema(self.group.schemas[table]).parquet(
            self.folder(table)
        )

    def folder(self, table: str) -> str:
        """Return the storage path of ``table`` in this release."""
        return str(self.group.location / table / f"release={self.name}")


class TableGroup:
    """A set of tables at ``location`` that switch atomically from one release to the next."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | SharedPath,
        schemas: Mapping[str, StructType],
        database: str | None = None,
    ):
        self.spark = spark
        self.location = SharedPath(spark, location).absolute()
        self.schemas = schemas
        self.database = database
        self._journal = CommitLog(self.location / COMMIT_LOG_FOLDER)

    def draft(self) -> Release:
        """Create a new, unpublished release."""
        return Release(self)

    def current(self) -> Release:
        """Return the current release, a consistent snapshot that is unaffected by later releases."""
        _, entry = self._journal.latest()
        if entry is None:
            raise FileNotFoundError(f"nothing is published at {self.location}")
        return Release(self, entry["release"], entry["tables"])

    def publish(self, release: Release) -> None:
        """Commit ``release`` as the current release and update the catalog if the group has a database."""
        version, _ = self._journal.latest()
        self._journal.add(
            version, {"release": release.name, "tables": sorted(release.tables)}
        )
        if self.database:
            self._announce(release)

    def replace(
        self, tables: Mapping[str, DataFrame], draft: Release | None = None
    ) -> Release:
        """Write ``tables`` in parallel and publish them as the next release, along with any in ``draft``."""
        release = draft or self.draft()
        run_in_parallel(
            self.spark,
            [partial(release.write, name, df) for name, df in tables.items()],
        )
        self.publish(release)
        return release

    def declare(self) -> None:
        """Register the group's database and its current release, if any, in the catalog."""
        if self.database:
            create_database(self.spark, self.database, self.location)
            if self._journal.latest()[1]:
                self._announce(self.current())

    def by_name(self, table: str) -> DataFrame:
        """Read ``table`` through its catalog view, as a SQL user would."""
        return self.spark.table(str(CatalogName(self.database, table)))

    def superseded_folders(self) -> list[str]:
        """List the folders of all non-current releases, for a retention job to delete between loads."""
        current_name = self.current().name
        return [
            uri
            for uri in self.location.glob("*/release=*")
            if not uri.endswith(current_name)
        ]

    def _announce(self, release: Release) -> None:
        """Register the partitions of ``release`` in the catalog and point the views at them.

        Each table's view filters on the shared ``current_release`` view, so a single statement
        switches all tables.
        """
        create_database(self.spark, self.database, self.location)
        current_release_view = CatalogName(self.database, "current_release")
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {current_release_view} AS SELECT '' AS name"
        )
        for table in release.tables:
            releases_table = CatalogName(self.database, f"{table}_releases")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {releases_table} "
                f"({self.schemas[table].toDDL()}, release STRING) USING parquet "
                f"PARTITIONED BY (release) LOCATION {quote_literal(str(self.location / table))}"
            )
            self.spark.sql(
                f"ALTER TABLE {releases_table} ADD IF NOT EXISTS PARTITION (release = '{release.name}') "
                f"LOCATION {quote_literal(release.folder(table))}"
            )
            self.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {CatalogName(self.database, table)} AS "
                f"SELECT * EXCEPT (release) FROM {releases_table} "
                f"WHERE release = (SELECT name FROM {current_release_view})"
            )
        current_release_view.define(self.spark, f"SELECT '{release.name}' AS name")
