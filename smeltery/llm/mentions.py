"""Shared helpers for credential and PII scanning: find, collect and mask spans.

A span has a ``kind``, a ``start`` and an exclusive ``end``, counted in code points.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.llm.batches import apply_batch_udf, encode_utf8
from smeltery.runtime.scratch import materialize


def find_spans(
    text: Column | str,
    detector: Callable[[str], Iterable[dict]],
    prefilter: str,
    extra_fields: str,
) -> Column:
    """Return an array column of the spans that ``detector`` yields for ``text``, including ``extra_fields``.

    ``prefilter`` is an RE2 pattern that must match every text with a span. It rules out other texts in linear time.
    """

    def scan_texts(texts: pa.Array) -> Iterator[list[dict]]:
        for value, is_candidate in zip(
            texts, pc.match_substring_regex(texts, prefilter).to_pylist()
        ):
            yield (
                list(detector(value.as_py().decode(errors="replace")))
                if is_candidate
                else []
            )

    return apply_batch_udf(
        scan_texts,
        f"array<struct<start: long, end: long, kind: string, {extra_fields}>>",
        encode_utf8(text),
    )


class Mentions:
    """The candidate spans of a corpus, found in one scan and materialized with the ``keep`` columns.

    ``context`` defines additional per-row columns used to validate the candidates.
    """

    def __init__(
        self,
        documents: DataFrame,
        candidate_spans: Column,
        keep: Sequence[str],
        **context: Column,
    ):
        self._context = list(context)
        context_cols = [column.alias(name) for name, column in context.items()]
        scanned_df = documents.select(
            F.struct(*keep).alias("row"), candidate_spans.alias("found"), *context_cols
        )
        self._rows = materialize(
            scanned_df.withColumn("row_id", F.monotonically_increasing_id())
        )

    def candidates(self) -> DataFrame:
        """Return one row per candidate span, with its ``row_id`` and context columns."""
        return self._rows.select("row_id", *self._context, F.inline("found"))

    def listed(
        self, accepted_df: DataFrame, extra_fields: Sequence[str], output_col: str
    ) -> DataFrame:
        """Return every row's ``keep`` columns, with its accepted spans in text order as ``output_col``.

        Rows without a candidate are not shuffled.
        """
        span = F.struct("start", "end", "kind", *extra_fields)
        spans_df = accepted_df.groupBy("row_id").agg(
            F.sort_array(F.collect_list(span)).alias("spans")
        )
        has_candidates = F.size("found") > 0
        joined_df = (
            self._rows.filter(has_candidates)
            .join(spans_df, "row_id", "left")
            .select("row", "spans")
        )
        combined_df = joined_df.unionByName(
            self._rows.filter(~has_candidates).select("row"), allowMissingColumns=True
        )
        keep_cols = [
            column
            for column in combined_df.schema["row"].dataType.names
            if column.lower() != output_col
        ]
        spans = F.coalesce("spans", F.array())
        return combined_df.select(
            *(F.col("row")[column].alias(column) for column in keep_cols),
            spans.alias(output_col),
        )


def mask_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each of the ``spans`` in ``text`` with that span's ``marker``.

    Overlapping spans are merged and replaced with the first one's marker. A text without spans,
    including null, is returned unchanged and never leaves the JVM.
    """
    replacements = F.transform(
        spans, lambda span: F.struct(span.start, span.end, marker(span).alias("marker"))
    )

    def mask_texts(texts: pa.Array, span_lists: pa.Array) -> Iterator[str | None]:
        for value, row_spans in zip(texts, span_lists):
            yield (
                _replace_spans(
                    value.as_py().decode(errors="replace"), row_spans.as_py()
                )
                if value.is_valid
                else None
            )

    masked = apply_batch_udf(
        mask_texts,
        "string",
        F.when(F.size(spans) > 0, encode_utf8(text)),
        F.sort_array(replacements),
    )
    return F.coalesce(masked, text)


def _replace_spans(text: str, replacements: list[dict]) -> str:
    parts, cursor = [], 0
    for start, end, marker in map(dict.values, replacements):
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
