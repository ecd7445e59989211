"""Storage layout and catalog names for the warehouse's layers and tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.runtime.paths import SharedPath, unique_name
from smeltery.runtime.scratch import create_scratch_folder
from smeltery.schemas import (
    BRONZE_SCHEMAS,
    GOLD_SCHEMAS,
    LOAD_TIME,
    MAX_TEXT_LENGTH,
    REJECTED_LINES_SCHEMA,
    SILVER_SCHEMAS,
)
from smeltery.sources.catalog import CatalogName, create_database
from smeltery.sources.releases import TableGroup
from smeltery.sources.tables import Snapshot, Table

# Returns a snapshot of a layer's table by name.
SnapshotReader = Callable[[str], Snapshot]


class Layer(Mapping[str, Table]):
    """Independent tables in one folder and, optionally, one catalog database."""

    def __init__(
        self,
        spark: SparkSession,
        location: SharedPath,
        schemas: Mapping[str, StructType],
        database: str | None = None,
        max_text_length: int | None = None,
    ):
        self.location = location
        self._max_text_length = max_text_length
        self._spark = spark
        self._schemas = schemas
        self._database = database
        if database:
            create_database(spark, database, location)

    def __getitem__(self, name: str) -> Table:
        return Table(
            self._spark,
            self.location / name,
            self._schemas[name],
            defaults={LOAD_TIME: "localtimestamp()"},
            max_text_length=self._max_text_length,
            catalog_name=self.catalog_name(name),
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of table ``name``."""
        return self[name].read()

    def snapshots(self) -> SnapshotReader:
        """Return a reader that pins each table's snapshot on first access, for the steps of a load to share."""
        return cache(lambda name: self[name].snapshot())

    def catalog_name(self, name: str) -> CatalogName | None:
        """Qualify a table or view ``name`` with this layer's database; return ``None`` if it has none."""
        return CatalogName(self._database, name) if self._database else None


class Warehouse:
    """A warehouse rooted at ``location``; tables that were never loaded are empty.

    The layers are registered in the catalog as the databases ``<catalog_prefix>bronze``, ``...silver``
    and ``...gold``. Pass ``catalog_prefix=None`` to skip registration. Bronze and silver tables
    reject strings longer than ``max_text_length`` characters.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | SharedPath,
        catalog_prefix: str | None = "",
        max_text_length: int | None = MAX_TEXT_LENGTH,
    ):
        def get_db_name(layer: str) -> str | None:
            return None if catalog_prefix is None else catalog_prefix + layer

        self.spark = spark
        self.location = SharedPath(spark, location).absolute()
        self.bronze = Layer(
            spark,
            self.location / "bronze",
            BRONZE_SCHEMAS,
            get_db_name("bronze"),
            max_text_length,
        )
        self.silver = Layer(
            spark,
            self.location / "silver",
            SILVER_SCHEMAS,
            get_db_name("silver"),
            max_text_length,
        )
        self.gold = TableGroup(
            spark, self.location / "gold", GOLD_SCHEMAS, get_db_name("gold")
        )
        self.quarantine = Layer(
            spark,
            self.location / "quarantine",
            dict.fromkeys(BRONZE_SCHEMAS, REJECTED_LINES_SCHEMA),
        )

    @classmethod
    def temporary(cls, spark: SparkSession, *, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse in a scratch folder, with a unique catalog prefix if ``in_catalog``.

        Intended for jobs that read an input folder; it accepts strings of any length.
        """
        prefix = unique_name("trial") + "_" if in_catalog else None
        return cls(
            spark,
            create_scratch_folder(spark, "warehouse"),
            prefix,
            max_text_length=None,
        )

    def declare(self) -> None:
        """Register every table in the catalog, for a session where this warehouse is not yet registered."""
        for table in (*self.bronze.values(), *self.silver.values()):
            table.declare()
        self.gold.declare()

    def control_table(
        self, name: str, schema: StructType, keep_apart: str | None = None
    ) -> Table:
        """Return a control table used by the load process, such as a report or a key map."""
        return Table(
            self.spark, self.location / "control" / name, schema, keep_apart=keep_apart
        )
