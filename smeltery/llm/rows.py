"""Late materialization: select on narrow rows, then join back the full documents, even if ids are not unique."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.operators.skew import find_hot_keys

_FULL_PRECISION_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


def row_digest() -> Column:
    """Return a digest of all columns. Rows with the same digest are treated as identical."""
    return F.sha2(F.to_json(F.struct("*"), _FULL_PRECISION_OPTIONS), 224)


def fetch_rows(selected: DataFrame, documents: DataFrame) -> DataFrame:
    """Add a ``row`` struct to ``selected`` holding the document whose ``row_digest`` matches its ``digest``."""
    full_rows = documents.select(
        row_digest().alias("digest"), F.struct("*").alias("row")
    ).dropDuplicates(["digest"])
    hot_keys = find_hot_keys(selected, F.col("digest"))
    if not hot_keys:
        return selected.join(full_rows, "digest")
    # Safe to broadcast: there are at most ``MAX_HOT_KEYS`` hot digests, each deduplicated to one row.
    is_hot = hot_keys.include(F.col("digest"))
    hot_rows = selected.filter(is_hot).join(
        F.broadcast(full_rows.filter(is_hot)), "digest"
    )
    return selected.filter(~is_hot).join(full_rows, "digest").union(hot_rows)
