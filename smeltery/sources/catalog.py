"""Stable catalog names for SQL access to tables whose data files change with every load."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from smeltery.runtime.paths import SharedPath


@dataclass(frozen=True)
class CatalogName:
    """The qualified name of a view or external table in the session catalog."""

    database: str
    name: str

    def __str__(self) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(self.name)}"

    def define(self, spark: SparkSession, query: str) -> None:
        """Create or replace a view with this name from ``query``, in a single statement."""
        spark.sql(f"CREATE OR REPLACE VIEW {self} AS {query}")


def build_parquet_query(
    folder: SharedPath, paths: Sequence[str], schema: StructType
) -> str:
    """Build a query over the Parquet ``paths`` under ``folder``. It returns no rows if ``paths`` is empty."""
    names = [quote_identifier(column.name) for column in schema]
    if paths:
        path_glob = quote_identifier(
            str(folder / ("{" + ",".join(paths) + "}" if paths[1:] else paths[0]))
        )
        return f"SELECT {', '.join(names)} FROM parquet.{path_glob}"
    null_exprs = (
        f"CAST(NULL AS {column.dataType.simpleString()}) AS {name}"
        for name, column in zip(names, schema)
    )
    return f"SELECT {', '.join(null_exprs)} WHERE false"


def expression_to_sql(df: DataFrame, expr: Column) -> str:
    """Resolve ``expr`` against ``df`` and serialize it as a SQL string."""
    return (
        df.select(expr.alias("value"))
        ._jdf.queryExecution()
        .analyzed()
        .expressions()
        .head()
        .child()
        .sql()
    )


def create_database(spark: SparkSession, name: str, folder: SharedPath) -> None:
    """Create the database if it does not exist."""
    location = quote_literal(str(folder.absolute()))
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_identifier(name)} LOCATION {location}"
    )


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
