"""Market basket analysis: find frequently co-occurring item pairs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.operators.joins import Lookup, enrich
from smeltery.runtime.scratch import materialize


def frequent_pairs(
    df: DataFrame, min_baskets: int, size_threshold: int = 64
) -> DataFrame:
    """Return all item pairs that co-occur in at least ``min_baskets`` baskets, with their counts and ``lift``.

    ``df`` must have non-null ``basket``, ``item`` and ``label`` columns; duplicates are ignored. Each item is
    reported by its minimum label, and the smaller label of a pair comes first.

    Baskets of at most ``size_threshold`` rows are collected into arrays and paired without a join. For larger
    baskets, infrequent items are pruned first. Pair generation then skips each item's ``min_baskets - 1``
    largest baskets above ``size_threshold``, since a frequent pair is still found in its smallest shared basket.
    Skipped baskets are checked afterwards for the candidate pairs. Very large baskets therefore have linear
    cost, except for items that occur in ``min_baskets`` of them. ``size_threshold`` never changes the result.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    basket, item = F.col("basket"), F.col("item")
    sizes = materialize(df.groupBy(basket).count())
    large_lookup = Lookup(
        materialize(sizes.filter(F.col("count") > size_threshold)),
        basket,
        basket,
        ["count"],
    )
    flagged = enrich(df.select(basket, item), large_lookup)
    # Repartition first so that tasks do not have to sort their entire input.
    small_baskets = (
        flagged.filter(F.isnull("count")).repartition(basket).groupBy(basket)
    )
    itemsets = materialize(
        small_baskets.agg(F.collect_set(item).alias("items")).select("items")
    )
    large_df = materialize(
        flagged.filter(F.isnotnull("count")).select(basket, item).distinct()
    )
    small_df = itemsets.select(F.explode("items").alias("item"), "items")
    frequent_items = materialize(
        small_df.select(item)
        .union(large_df.select(item))
        .groupBy(item)
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .join(
            df.select(item, "label")
            .distinct()
            .groupBy(item)
            .agg(F.min("label").alias("label")),
            "item",
        )
    )
    skipped = materialize(
        _largest_baskets_per_item(large_df, size_threshold, min_baskets - 1)
    )
    (max_skipped,) = skipped.agg(F.zeroifnull(F.max(F.array_size("spared")))).first()

    def make_lookups(table: DataFrame, value: Column) -> list[Lookup]:
        return [
            Lookup(table, item, F.col(on), [value.alias(side)])
            for on, side in (("item", "a"), ("partner", "b"))
        ]

    pairs = (
        small_df.select(item, F.explode("items").alias("partner"))
        .union(_cooccurrences(large_df, frequent_items, skipped))
        .filter(item < F.col("partner"))
        .groupBy(item, "partner")
        .count()
        .filter(F.col("count") + max_skipped >= min_baskets)
    )
    frequent = materialize(
        _filter_by_min_support(
            enrich(pairs, *make_lookups(skipped, F.col("spared"))),
            large_df,
            min_baskets,
        )
    )
    first = F.least("a", "b")
    second = F.greatest("a", "b")
    support = F.col("shared")
    return enrich(
        frequent, *make_lookups(frequent_items, F.struct("label", "baskets"))
    ).select(
        first["label"].alias("item_a"),
        second["label"].alias("item_b"),
        support.alias("pair_baskets"),
        first["baskets"].alias("baskets_a"),
        second["baskets"].alias("baskets_b"),
        (support / F.col("a.baskets") * sizes.count() / F.col("b.baskets")).alias(
            "lift"
        ),
    )


def _largest_baskets_per_item(
    large_df: DataFrame, size_threshold: int, limit: int
) -> DataFrame:
    """Collect each item's ``limit`` largest baskets above ``size_threshold`` into ``spared``, smallest first."""
    sizes = large_df.groupBy("basket").count().filter(F.col("count") > size_threshold)
    rank = Lookup(
        materialize(sizes),
        F.col("basket"),
        F.col("basket"),
        [F.struct("count", "basket").alias("rank")],
    )
    # Spark applies the row number limit before the shuffle, so popular items do not cause skew.
    row_number = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("rank")))
    largest = (
        enrich(large_df, rank)
        .dropna()
        .withColumn("place", row_number)
        .filter(F.col("place") <= limit)
    )
    return largest.groupBy("item").agg(
        F.sort_array(F.collect_list("rank")).alias("spared")
    )


def _cooccurrences(
    large_df: DataFrame, frequent_items: DataFrame, skipped: DataFrame
) -> DataFrame:
    """Return (``item``, ``partner``) pairs of ``frequent_items``, once per shared basket that neither skips."""
    basket, item = F.col("basket"), F.col("item")
    joined = enrich(
        large_df,
        Lookup(frequent_items, item, item, ["baskets"]),
        Lookup(skipped, item, item, ["spared"]),
    )
    is_skipped = F.array_contains("spared.basket", basket).eqNullSafe(True)
    members = materialize(
        joined.filter(F.isnotnull("baskets") & ~is_skipped).select(basket, item)
    )
    return enrich(
        members, Lookup(members, basket, basket, [item.alias("partner")])
    ).select(item, "partner")


def _filter_by_min_support(
    pairs: DataFrame, large_df: DataFrame, min_baskets: int
) -> DataFrame:
    """Keep pairs whose support ``shared`` (``count`` plus shared skipped baskets) is at least ``min_baskets``.

    Every uncounted shared basket is in whichever list of skipped baskets, ``a`` or ``b``, starts with the smaller one.
    """

    def make_probe(side: str, other: str) -> Column:
        return F.when(
            F.isnotnull(side),
            F.struct(F.col(side).alias("spared"), F.col(other).alias("other")),
        )

    uncounted = F.least(make_probe("a", "partner"), make_probe("b", "item"))
    viable = pairs.filter(
        F.col("count") + F.zeroifnull(F.array_size(uncounted["spared"])) >= min_baskets
    )
    probes = viable.select(
        "*",
        uncounted["other"].alias("other"),
        F.explode_outer(uncounted["spared"]).alias("rank"),
    )
    membership = Lookup(
        large_df,
        _basket_item_key("basket", "item"),
        _basket_item_key("rank.basket", "other"),
        [F.lit(True).alias("held")],
    )
    return (
        enrich(probes, membership)
        .groupBy("item", "partner", "count")
        .agg((F.col("count") + F.count("held")).alias("shared"))
        .filter(F.col("shared") >= min_baskets)
        .drop("count")
    )


def _basket_item_key(basket: str, item: str) -> Column:
    return F.to_json(F.struct(F.col(basket).alias("basket"), F.col(item).alias("item")))
