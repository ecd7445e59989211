"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet and read back
as the next stage's ``docs``. ``sf_dir`` contains ``documents.parquet`` and ``labels.parquet``.
All stages but the last return only the document columns. Null text is treated as empty, ids may be
null or duplicated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm import queries
from smeltery.llm.credentials import scan_credentials, redact_credentials
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.runtime.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality model trained on the labelled documents in ``sf_dir``."""
    model = queries.corpus_quality_model(spark, sf_dir)
    return model.keep_good(docs.select(DOCUMENT_COLUMNS), queries.QUALITY_THRESHOLD)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. Rows without credentials are unchanged."""
    scanned_df = scan_credentials(docs, keep=DOCUMENT_COLUMNS)
    redacted_df = scanned_df.withColumn(
        "text", redact_credentials(F.col("text"), F.col("secrets"))
    )
    n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, and sort the documents into training order."""
    return queries.corpus_curriculum(docs).arrange(docs.select(DOCUMENT_COLUMNS))


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into sequences and return their pieces with token ids.

    Training steps follow the input file order, which matches the curriculum order.
    """
    file_order = F.struct(
        # File numbers are only padded to five digits, so longer names must sort last.
        F.length(F.input_file_name()).alias("name_length"),
        F.input_file_name().alias("file"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )
    return queries.build_piece_table(docs, order=file_order, with_ids=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_per_group),
    ("secrets", mask_credentials),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the cluster's shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
