"""Resample sources to target mixture weights, with a cap on epochs per source."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    sequence,
    shiftright,
    struct,
    try_divide,
    when,
)

from kioskledger.llm.columns import (
    RANDOM_BITS,
    seeded_random,
    text_or_empty,
    word_count,
)
from kioskledger.llm.runtime import stored, unique_column_name, with_lookup
from kioskledger.operators.joins import broadcast_if_small
from kioskledger.operators.ordering import with_global_row_number

# The threshold search buckets sampling hashes by their top 12 bits, then 24, then all bits.
_SEARCH_SHIFTS = (RANDOM_BITS - 12, RANDOM_BITS - 24, 0)


@dataclass(frozen=True)
class MixBudget:
    """A budget of ``share`` times the corpus word count, capped at ``max_epochs`` per source."""

    share: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign weights to sources round-robin, in code point order with nulls last."""
    sources = with_global_row_number(
        docs.select("source").distinct(), asc_nulls_last("source")
    )
    weight_index = ((col("position") - 1) % len(weight_cycle)).cast("int")
    return sources.select(
        "source", get(lit(list(weight_cycle)), weight_index).alias("weight")
    )


def with_sampling_plan(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Add ``copies`` and the word counts ``size``, ``source_size``, ``target`` and ``taken``.

    The budget is split across sources by ``weights`` (``source``, ``weight``), as described in
    :func:`allocate_budget`. Every document is included once per full epoch of its source. For the
    remaining fractional epoch, documents are sampled in a seeded random order until the source is
    closest to its target. No text is truncated, and a target is missed by at most half a document.
    The result depends on the seed and the rows, not on row order or partitioning.

    Null sources are treated as one source. A source without a positive weight is not sampled, and
    multiple weights for a source are summed. A null or empty text has size 0. Duplicate rows each
    count, and are sampled together.
    """

    def build_output_columns(plan: Column) -> dict[str, Column]:
        copies = _num_copies(plan, budget)
        return {
            "source_size": plan["source_size"],
            "target": plan["target"],
            "taken": copies * col("size"),
            "copies": copies,
        }

    docs_with_size = docs.withColumn("size", word_count(text_or_empty()))
    return with_lookup(
        docs_with_size,
        col("source"),
        _build_sampling_plans(docs, weights, budget),
        build_output_columns,
    )


def build_mixed_corpus(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Resample rows according to :func:`with_sampling_plan`, shuffled to spread out the copies."""
    copy_col = unique_column_name(docs, "copy")
    plans = _build_sampling_plans(docs, weights, budget)
    docs_with_copies = with_lookup(
        docs, col("source"), plans, lambda plan: {copy_col: _num_copies(plan, budget)}
    )
    exploded = docs_with_copies.withColumn(
        copy_col, explode(sequence(lit(0), col(copy_col)))
    )
    shuffle_key = seeded_random(budget.seed, copy_col, "doc_id", text_or_empty())
    resampled = exploded.filter(col(copy_col) > 0).withColumn(copy_col, shuffle_key)
    return (
        resampled.hint("rebalance", copy_col)
        .sortWithinPartitions(copy_col)
        .drop(copy_col)
    )


def _sampling_hash(budget: MixBudget) -> Column:
    return seeded_random(budget.seed, "doc_id", text_or_empty())


def _num_copies(plan: Column, budget: MixBudget) -> Column:
    return plan["epochs"] + when(_sampling_hash(budget) < plan["cut"], 1).otherwise(0)


def _build_sampling_plans(
    docs: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Return the size, target, full ``epochs`` and hash threshold ``cut`` per source (``key``)."""
    source = struct(col("source").alias("name")).alias("source")
    size = word_count(text_or_empty()).alias("size")
    doc_hashes = stored(docs.select(source, _sampling_hash(budget).alias("draw"), size))

    source_weights = weights.groupBy(source).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_sizes = doc_hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = allocate_budget(
        stored(source_sizes.join(source_weights, "source", "left")), budget
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    remainder = col("target") - epochs * col("source_size")
    thresholds = _find_sampling_thresholds(
        doc_hashes,
        targets.filter(remainder > 0).select("source", remainder.alias("wanted")),
    )
    plans = targets.join(thresholds, "source", "left").select(
        col("source.name").alias("key"),
        "source_size",
        "target",
        epochs.alias("epochs"),
        "cut",
    )
    return broadcast_if_small(stored(plans))


def allocate_budget(sources: DataFrame, budget: MixBudget) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and ``weight``.

    The budget is allocated by weighted water-filling. Sources that would exceed ``max_epochs``
    times their size are capped, and the excess is redistributed until none is over its cap. If all
    sources are capped, part of the budget is left unused. Each iteration is a single aggregation,
    so this scales to as many sources as there are web hosts.
    """
    weight = col("weight")
    cap = col("source_size") * float(budget.max_epochs)
    scale, prev_num_capped = 0.0, None
    while scale < math.inf:
        is_capped = (weight > 0) & (scale * weight >= cap)
        corpus_size, num_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when((weight > 0) & ~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped:
            break
        next_scale = (
            (budget.share * corpus_size - capped_size) / uncapped_weight
            if uncapped_weight
            else math.inf
        )
        scale = max(scale, next_scale)
        prev_num_capped = num_capped
    target = when(weight > 0, least(cap, scale * weight)).otherwise(0.0)
    return sources.withColumn("target", target)


def _find_sampling_thresholds(doc_hashes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find each source's hash threshold ``cut`` that selects closest to ``wanted`` words.

    Sorting a source would send all its rows through one task. Instead, sizes are summed per hash
    range, and only the range where the running total crosses the target is refined.
    """
    for shift in _SEARCH_SHIFTS:
        doc_hashes = doc_hashes.withColumn("range", shiftright("draw", shift))
        range_sizes = doc_hashes.groupBy("source", "range").agg(
            F.sum("size").alias("size")
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy("source").orderBy("range")
        ) - col("size")
        targets = stored(
            range_sizes.join(targets.select("source", "wanted"), "source")
            .withColumn("wanted", col("wanted") - preceding_size)
            .filter((col("wanted") >= 0) & (col("wanted") < col("size")))
        )
        doc_hashes = doc_hashes.join(targets, ["source", "range"], "left_semi")
    include_boundary = (2 * col("wanted") >= col("size")).cast("int")
    return targets.select("source", (col("range") + include_boundary).alias("cut"))
