"""Mix sources to target weights, with a cap on the number of epochs per source.

Targets are computed by capped water-filling. Each source is then repeated for its full epochs,
and a seeded sample of its documents covers the fractional epoch. The source table is never
collected to the driver, since sources may be as fine-grained as individual web hosts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tremorline.operators.totals import with_running_total
from tremorline.session import materialize, release

MAX_EPOCHS = 3.0

# Unsampled documents are hashed into this many buckets; the first of each may fill the gap.
_MAX_FILL_CANDIDATES = 256


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def compute_document_sizes(documents_df: DataFrame) -> DataFrame:
    """Materialize `doc_id`, `source` and `size` in words, so planning does not rescan the text."""
    size = word_count(col("text")).alias("size")
    return materialize(documents_df.select("doc_id", "source", size))


def assign_round_robin_weights(df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign `weights` round-robin to each `source`, ordered by code point with nulls last."""
    sources_df = df.select("source").distinct()
    ranked_df = with_running_total(sources_df, [col("source").asc_nulls_last()], lit(1))
    weight_index = ((col("running_total") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source",
        lit([float(weight) for weight in weights])[weight_index].alias("weight"),
    )


def allocate_budget(
    sources_df: DataFrame, budget: float | None = None, max_epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Allocate `budget` across materialized rows of `source_size` and `weight`, adding `target`.

    Allocations are capped at `max_epochs` times the source size, and the excess is redistributed
    by weight until no source exceeds its cap. The budget defaults to the total size. If it
    exceeds the capacity of the weighted sources, each of them is allocated its cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_clamped_count = 0.0, -1
    while True:
        is_clamped = (weight > 0) & (weight * level >= cap)
        totals = sources_df.agg(
            count_if(is_clamped).alias("clamped"),
            F.sum(when(is_clamped, cap).otherwise(0.0)).alias("spent"),
            F.sum(when(~is_clamped, weight)).alias("open_weight"),
            F.sum("source_size").alias("size"),
        ).first()
        if totals.clamped == prev_clamped_count or not totals.open_weight:
            return sources_df.withColumn("target", least(cap, weight * level))
        remaining_budget = (totals.size if budget is None else budget) - totals.spent
        level = max(level, remaining_budget / totals.open_weight)
        prev_clamped_count = totals.clamped


def plan_mix(
    sizes_df: DataFrame,
    weights_df: DataFrame,
    budget: float | None = None,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute the copy count for each row of `compute_document_sizes` from its source's `weight`.

    Returns `doc_id`, `source`, `size`, `source_size`, `target` and `copies`. Each source's word
    count is within half a document of its target, and no document has more than
    `ceil(max_epochs)` copies. The same rows and seed give the same mix regardless of partitioning.

    A null source is treated as a regular source. Sources without a positive weight and documents
    without words get zero copies. Duplicate rows each count, other columns are ignored, and
    empty input gives empty output.
    """
    if max_epochs <= 0 or (budget is not None and budget < 0):
        raise ValueError("max_epochs must be positive and the budget not negative")
    # Wrap the source in a struct to make the join key null-safe.
    join_key = struct("source").alias("key")
    keyed_df = sizes_df.select(
        join_key, "doc_id", coalesce("size", lit(0)).alias("size")
    )
    sources_df = materialize(
        keyed_df.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_df.groupBy(join_key).agg(F.sum("weight").alias("weight")),
            "key",
            "left",
        )
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0)))
    )
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets_df = allocate_budget(sources_df, budget, max_epochs).withColumns(
        {"epochs": epochs, "remainder": col("target") - epochs * col("source_size")}
    )

    sample_order = [xxhash64(lit(seed), "doc_id"), col("doc_id"), col("size")]
    cumulative_df = with_running_total(keyed_df, sample_order, col("size"), ["key"])
    cumulative_df = materialize(cumulative_df.join(targets_df, "key"))
    release(sources_df)
    has_words = col("size") > 0
    within_budget = col("running_total") <= col("remainder")
    is_gap_filler = array_contains("closing", col("running_total")).eqNullSafe(True)
    copies = when(
        has_words, col("epochs") + (within_budget | is_gap_filler).cast("long")
    ).otherwise(0)
    return cumulative_df.join(
        _select_gap_fillers(cumulative_df.filter(has_words), within_budget),
        "key",
        "left",
    ).select(
        "doc_id", "key.source", "size", "source_size", "target", copies.alias("copies")
    )


def _select_gap_fillers(cumulative_df: DataFrame, within_budget: Column) -> DataFrame:
    """Select documents past the sampling cutoff to fill the gap to each source's target.

    Documents are identified by their running totals, which are unique even for duplicate rows.
    """
    gap = col("remainder") - when(within_budget, col("running_total")).otherwise(0)
    gaps_df = materialize(cumulative_df.groupBy("key").agg(F.min(gap).alias("gap")))
    candidates_df = (
        cumulative_df.filter(~within_budget)
        .join(gaps_df, "key")
        .filter(col("size") < 2 * col("gap"))
        .groupBy(
            "key", "gap", pmod(xxhash64("running_total"), lit(_MAX_FILL_CANDIDATES))
        )
        .agg(F.min(struct("running_total", "size")).alias("first"))
        .groupBy("key", "gap")
        .agg(sort_array(collect_list("first")).alias("reserve"))
    )

    def fill_gap(state: Column, gap_multiplier: int) -> Column:
        def add_if_fits(acc: Column, document: Column) -> Column:
            is_new = ~array_contains(acc.taken, document.running_total)
            selected = array_append(acc.taken, document.running_total)
            updated = struct(
                (acc.gap - document.size).alias("gap"), selected.alias("taken")
            )
            return when(
                is_new & (document.size <= gap_multiplier * acc.gap), updated
            ).otherwise(acc)

        return aggregate("reserve", state, add_if_fits)

    # First add documents that fit, then one that overshoots by no more than the remaining gap.
    initial_state = struct("gap", array().cast("array<long>").alias("taken"))
    fillers_df = materialize(
        candidates_df.select(
            "key", fill_gap(fill_gap(initial_state, 1), 2).taken.alias("closing")
        )
    )
    release(gaps_df)
    return fillers_df


def apply_mix(documents_df: DataFrame, plan_df: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to the plan's `copies`.

    Rows with the same `doc_id` and `source` are indistinguishable in the plan, so each gets
    their mean copy count, rounded.
    """
    join_key = struct("doc_id", "source").alias("key")
    copies_df = plan_df.groupBy(join_key).agg(
        F.round(avg("copies")).cast("int").alias("copies")
    )
    return (
        documents_df.select(join_key, struct("*").alias("document"))
        .join(copies_df.filter(col("copies") > 0), "key")
        .select(inline(array_repeat("document", col("copies"))))
    )
