"""Queries that run each operator with its production settings on the corpus tables in a folder.

The folder contains ``documents.parquet``, plus ``labels.parquet`` or ``embeddings.parquet`` for the
two reports that need them. Reports contain digests instead of raw text, so they are safe to share.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.credentials import HIGH_CONFIDENCE_KINDS, scan_credentials
from smeltery.llm.curriculum import Curriculum, assign_schedules_round_robin
from smeltery.llm.embedding_duplicates import cluster_embeddings
from smeltery.llm.language_model.model import train_language_model
from smeltery.llm.packing import balance_steps, pack_sequences
from smeltery.llm.personal_data import SEED_KINDS, scan_personal_data
from smeltery.llm.quality import QualityModel, fit_quality_model
from smeltery.llm.repeated_spans import remove_repeated_spans
from smeltery.llm.simhash import near_duplicate_groups
from smeltery.runtime.scratch import materialize, create_scratch_folder

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4

# Average weights of 1, 2 and 3. Over training, weight shifts from the lowest-weighted sources to the highest.
WEIGHT_SCHEDULES = [[1.5, 1.0, 0.5], [2.0, 2.0, 2.0], [2.5, 3.0, 3.5]]

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_SIZES = (256, 512, 1024)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing all 50-byte substrings that occur in an earlier document."""
    return remove_repeated_spans(
        read_table(spark, data_dir, "documents"), window=50
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels for a fifth of the ids are held out for evaluation."""
    score = corpus_quality_model(spark, data_dir).score("text")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out(5, 0), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def credential_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, treating sources as owners and documents as repositories."""
    scanned = scan_credentials(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    secrets = F.col("secrets")
    return scanned.select(
        "doc_id",
        *_span_digests(secrets, HIGH_CONFIDENCE_KINDS, by_kind=False),
        *(_count_equal(secrets["verdict"], verdict) for verdict in ("live", "example")),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 1/7 of the corpus held out."""
    documents = read_table(spark, data_dir, "documents")
    held_out = _is_held_out(7, 2)
    model = train_language_model(
        documents.filter(~held_out), str(create_scratch_folder(spark, "model")), order=3
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the training mix, and where it first appears."""
    documents = read_table(spark, data_dir, "documents")
    first_use_cols = [
        F.array_min("turns").alias("first_turn"),
        F.array_min("positions").alias("first_position"),
    ]
    usage = corpus_curriculum(documents).account(documents)
    return usage.select(
        "doc_id", "size", "source_size", "target", "taken", *first_use_cols
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's personal data (PII) spans."""
    scanned = scan_personal_data(
        read_table(spark, data_dir, "documents"), keep=["doc_id"]
    )
    return scanned.select(
        "doc_id", *_span_digests(F.col("personal_data"), SEED_KINDS, by_kind=True)
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document's token ranges to their positions in the packed training sequences."""
    return build_piece_table(read_table(spark, data_dir, "documents"))


def embedding_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count and cluster at a cosine similarity of at least 0.9."""
    return cluster_embeddings(read_table(spark, data_dir, "embeddings"), threshold=0.9)


def corpus_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on the documents in ``data_dir``, excluding held-out labels."""
    train_labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(5, 0))
    return fit_quality_model(read_table(spark, data_dir, "documents"), train_labels)


def corpus_curriculum(documents: DataFrame) -> Curriculum:
    """Build a curriculum with a budget equal to the corpus size and at most three epochs per document."""
    return Curriculum(
        assign_schedules_round_robin(documents, WEIGHT_SCHEDULES),
        budget=1.0,
        max_epochs=3,
    )


def build_piece_table(
    documents: DataFrame,
    *,
    order: Column | None = None,
    with_ids: bool = False,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one row per packed piece with its position, training assignment, checksum and, optionally, token ids."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_FILE
    )

    def add_token_fields(piece: Column) -> Column:
        token_ids = F.substring("ids", 4 * piece.offset + 1, 4 * piece.length)
        with_checksum = piece.withField("ids_crc32", F.crc32(token_ids))
        return with_checksum.withField("ids", token_ids) if with_ids else with_checksum

    packed = pack_sequences(
        documents, tokenizer_file, CONTEXT_SIZES, end_id=0, order=order
    )
    sequences = materialize(
        packed.withColumn("pieces", F.transform("pieces", add_token_fields)).drop("ids")
    )
    pieces = sequences.select("sequence_id", "tier", F.inline("pieces")).join(
        balance_steps(sequences), "sequence_id"
    )
    leading_cols = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    return pieces.select(*leading_cols, *pieces.drop(*leading_cols).columns)


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` as a string maps to ``fold``. Null ids are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _count_equal(values: Column, target: str) -> Column:
    return (
        F.size(F.filter(values, lambda value: value == target))
        .cast("long")
        .alias(f"n_{target}")
    )


def _span_digests(spans: Column, kinds: Sequence[str], by_kind: bool) -> list[Column]:
    """Return a count for each of ``kinds``, a digest of their spans, and all spans as ``kind:start:end`` text."""

    def to_sort_struct(span: Column) -> Column:
        rank = F.coalesce(
            F.nullifzero(F.array_position(F.lit(list(kinds)), span.kind)),
            F.lit(len(kinds) + 1),
        )
        major, minor = (rank, span.start) if by_kind else (span.start, rank)
        label = F.concat_ws(":", span.kind, span.start, span.end)
        return F.struct(
            major.alias("major"), minor.alias("minor"), label.alias("label")
        )

    def format_spans(selected_spans: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(selected_spans, to_sort_struct))["label"], ","
        )

    return [
        *(_count_equal(spans["kind"], kind) for kind in kinds),
        F.sha2(
            format_spans(F.filter(spans, lambda span: span.kind.isin(*kinds))), 256
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
