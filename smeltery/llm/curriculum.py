"""Sample sources by mixture weights that vary over a training run, and sort the documents into training order.

A source's *schedule* lists its weight at evenly spaced points of the run, linearly interpolated in
between. Its integral is the source's overall weight, which determines its target word count. The
cumulative integral gives the fraction of that target to be consumed by each point. Each source's
documents are shuffled deterministically and repeated for as many epochs as its target requires.
Inverting the integral at a document's word offset in that sequence gives its position in the run.
Everything is implemented with native Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smeltery.functions.expressions import collection_literal
from smeltery.llm.rows import fetch_rows, row_digest
from smeltery.operators.joins import Lookup, enrich
from smeltery.operators.windows import number_rows, with_preceding_sum
from smeltery.runtime.scratch import materialize

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_schedules_round_robin(
    documents: DataFrame, schedules: Sequence[Sequence[float]], source: str = "source"
) -> DataFrame:
    """Assign each ``source`` a ``schedule`` by cycling through ``schedules``, in code point order with nulls last."""
    sources = materialize(documents.select(F.col(source).alias("source")).distinct())
    numbered = number_rows(sources, [F.asc_nulls_last("source")], "turn", start=0)
    schedule_array = collection_literal(schedules, "array<array<double>>")
    return numbered.select(
        "source", schedule_array[F.col("turn") % len(schedules)].alias("schedule")
    )


@dataclass(frozen=True)
class Curriculum:
    """A mix by ``schedules``, a table with one ``schedule`` of non-negative weights per ``source``.

    The sources share ``budget`` times the corpus's words by weight. No target exceeds ``max_epochs``
    times its source's words; the excess is shared again among the others. Documents are taken whole,
    the last of a source by best fit, so its taken words miss the target by at most half a document and
    usually by a few words.

    Null is a source like any other, and a source without a schedule gets nothing. Null and empty texts
    have no words and are never taken. Every row is a document of its own, whatever its id. The outcome
    depends on the rows and the ``seed``, not on their order or partitioning.
    """

    schedules: DataFrame
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    key: str = "doc_id"
    text: str = "text"
    source: str = "source"

    def account(self, documents: DataFrame) -> DataFrame:
        """Return sampling statistics for each input row.

        The columns are ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and ``target``,
        the words sampled (``taken``), and the row's training indices (``turns``, from 0) and ``positions`` (0 to 1).
        """
        entries = self._line_up(documents, F.lit(""))
        occurrences = F.sort_array(F.collect_list(F.struct("turn", "position"))).alias(
            "uses"
        )
        joined = entries.join(
            self._draws(entries).groupBy("entry").agg(occurrences), "entry", "left"
        )
        occurrences = F.coalesce("uses", F.array())
        return joined.select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            (F.size(occurrences) * F.col("size")).alias("taken"),
            occurrences["turn"].alias("turns"),
            occurrences["position"].alias("positions"),
        )

    def arrange(self, documents: DataFrame) -> DataFrame:
        """Return each input row, unchanged, as many times as it is sampled, range-sorted into training order."""
        samples = self._draws(self._line_up(documents, row_digest())).select(
            "turn", "digest"
        )
        return fetch_rows(samples, documents).orderBy("turn").select("row.*")

    def _line_up(self, documents: DataFrame, digest: Column) -> DataFrame:
        """Return narrow rows with per-source statistics and their word offset (``ahead``) in the shuffled source."""
        doc_sizes = materialize(
            documents.select(
                F.col(self.key).alias("doc_id"),
                F.col(self.source).alias("source"),
                F.regexp_count(F.coalesce(self.text, F.lit("")), F.lit(_WORD_PATTERN))
                .cast("long")
                .alias("size"),
                F.xxhash64(F.lit(self.seed), self.key, self.text).alias("lot"),
                digest.alias("digest"),
            )
        )
        with_offsets = with_preceding_sum(
            doc_sizes, ["source"], ["lot", "doc_id", "digest"], ahead=F.col("size")
        )
        entries = materialize(
            with_offsets.withColumn("entry", F.monotonically_increasing_id())
        )
        stat_columns = ["source_size", "target", "schedule", "integral"]
        return enrich(
            entries,
            Lookup(
                self._targets(doc_sizes),
                _source_join_key(),
                _source_join_key(),
                stat_columns,
            ),
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        source_sizes = doc_sizes.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        schedules = self.schedules.groupBy(F.col("source").alias("scheduled")).agg(
            _validated_schedule()
        )
        sources = materialize(
            source_sizes.join(
                schedules, F.col("source").eqNullSafe(F.col("scheduled")), "left"
            )
            .withColumn("integral", _cumulative_integral(F.col("schedule")))
            .withColumn("weight", F.zeroifnull(F.element_at("integral", -1)))
        )
        weight = F.col("weight")
        size = F.col("source_size")
        words_per_weight = 0.0
        while True:
            is_capped = (weight > 0) & (
                words_per_weight * weight >= self.max_epochs * size
            )
            remaining_budget = self.budget * F.sum(size) - self.max_epochs * F.sum(
                F.when(is_capped, size).otherwise(0)
            )
            # Sum as decimal so the result does not depend on row order.
            uncapped_weight = F.sum(
                F.when(~is_capped, weight).cast("decimal(38, 18)")
            ).cast("double")
            next_words_per_weight = sources.agg(
                F.try_divide(remaining_budget, uncapped_weight)
            ).first()[0]
            if (
                next_words_per_weight is None
                or next_words_per_weight <= words_per_weight
            ):
                return sources.withColumn(
                    "target", F.least(words_per_weight * weight, self.max_epochs * size)
                )
            words_per_weight = next_words_per_weight

    def _draws(self, entries: DataFrame) -> DataFrame:
        """Return one row per sampled occurrence: all that fit within the target, plus at most one top-up per source."""
        non_empty = entries.filter(F.col("size") > 0)
        last_epoch = F.floor(F.try_divide("target", "source_size"))
        offset = F.col("epoch") * F.col("source_size") + F.col("ahead")
        fits_target = offset + F.col("size") <= F.col("target")
        selected = non_empty.withColumn(
            "epoch", F.explode(F.sequence(F.lit(0), last_epoch))
        ).filter(fits_target)
        excluded = non_empty.withColumn("epoch", last_epoch).filter(~fits_target)
        samples = selected.withColumn("due", offset).unionByName(
            _select_top_up_documents(excluded.withColumn("due", offset))
        )
        position = _position(
            (F.col("due") + F.col("size") / 2) / F.col("target")
        ).alias("position")
        return number_rows(
            samples.select("entry", "digest", "source", position),
            ["position", "source"],
            "turn",
            start=0,
        )


def _select_top_up_documents(excluded: DataFrame) -> DataFrame:
    """Select the excluded document closest in size to each source's shortfall, if adding it reduces the error."""
    gap = F.col("gap")
    gaps = (
        excluded.withColumn("gap", F.col("target") - F.col("due"))
        .filter(gap > 0)
        .select("source", gap)
    )
    candidates = enrich(
        excluded,
        Lookup(materialize(gaps), _source_join_key(), _source_join_key(), ["gap"]),
    )
    best_fit = F.min_by(
        F.struct(*candidates.columns), F.struct(F.abs(F.col("size") - gap), "due")
    )
    top_ups = (
        candidates.filter(F.col("size") < 2 * gap)
        .groupBy("source")
        .agg(best_fit.alias("best"))
        .select("best.*")
    )
    return top_ups.withColumn("due", F.col("target") - gap).drop("gap")


def _source_join_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return F.to_json(F.struct("source"))


def _validated_schedule() -> Column:
    """Return a source's schedule, padded to at least two points. Raise unless it has one distinct, valid schedule."""
    schedule = F.min("schedule").cast("array<double>")
    is_valid = (
        (F.min("schedule") == F.max("schedule"))
        & (F.size(schedule) > 0)
        & F.forall(schedule, lambda weight: (weight >= 0) & (weight < float("inf")))
    )
    points = F.when(F.size(schedule) == 1, F.concat(schedule, schedule)).otherwise(
        schedule
    )
    validation_error = F.raise_error(
        "each source needs one schedule of finite, non-negative weights"
    )
    return F.when(is_valid, points).otherwise(validation_error).alias("schedule")


def _cumulative_integral(schedule: Column) -> Column:
    """Integrate the schedule up to each of its points with the trapezoidal rule, for a run of length 1."""
    num_segments = F.size(schedule) - 1

    def integrate_to(weight: Column, index: Column) -> Column:
        prefix_sum = F.aggregate(
            F.slice(schedule, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (prefix_sum - (schedule[0] + weight) / 2) / num_segments

    return F.transform(schedule, integrate_to)


def _position(target_fraction: Column) -> Column:
    """Return the position in the run at which the source reaches ``target_fraction`` of its target.

    The integral is quadratic on each segment. This form of the quadratic formula also handles a zero slope.
    """
    schedule = F.col("schedule")
    integral = F.col("integral")
    num_segments = F.size(schedule) - 1
    target_area = target_fraction * F.element_at(integral, -1)
    segment = (
        F.least(
            F.size(F.filter(integral, lambda area: area <= target_area)), num_segments
        )
        - 1
    )
    remaining_area = (target_area - integral[segment]) * num_segments
    start_weight = schedule[segment]
    slope = schedule[segment + 1] - schedule[segment]
    weight_at_position = F.sqrt(
        F.greatest(start_weight * start_weight + 2 * slope * remaining_area, F.lit(0.0))
    )
    return (
        segment
        + F.zeroifnull(
            F.try_divide(2 * remaining_area, start_weight + weight_at_position)
        )
    ) / num_segments
