"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents, repeated for a number of epochs. A document's virtual
finish time is the cumulative word count within its source, divided by the source's weight. Sorting
by that time interleaves the sources proportionally throughout the stream, which is truncated at
the budget. When a source is exhausted, its share is redistributed to the remaining sources.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rooftally.llm.corpus import (
    WORD_PATTERN,
    broadcast_if_few_rows,
    assign_row_keys,
    add_running_total,
)
from rooftally.operators.joins import null_safe_join
from rooftally.operators.ranking import add_group_row_number
from rooftally.scratch import Scratch


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin in code-point order, null last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    numbered = add_group_row_number(
        sources.withColumn("corpus", F.lit(0)),
        ["corpus"],
        ["unnamed", "source"],
        "number",
    )
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    return numbered.select(
        "source", weights[(F.col("number") - 1) % len(cycle)].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Mix sources, returning ``doc_id, size, source_size, target, taken, offsets`` per row.

    Sizes are word counts, and the budget is ``budget_fraction`` of the total. ``weights`` has one
    ``source, weight`` row per source, with null treated as its own source; sources without a
    positive weight are not sampled. ``target`` is the source's allocation, capped at
    ``max_epochs`` times its size. ``offsets`` lists the word offset of each copy of the document
    in the mixed stream, and ``taken`` is the total word count of those copies. Documents are never
    split, so a source can miss its target by about one document. Null and blank texts are never
    sampled, and duplicate rows are treated as separate documents. The result depends on ``seed``
    but not on the partitioning.
    """
    if budget_fraction < 0 or max_epochs < 1:
        raise ValueError("Expected a budget of zero or more and at least one epoch")
    with Scratch(docs.sparkSession) as scratch:
        keyed_docs = assign_row_keys(
            docs.select("doc_id", "text", "source"), scratch.store
        )
        word_count = (
            F.regexp_count("text", F.lit(WORD_PATTERN)).cast("long").alias("size")
        )
        doc_sizes = scratch.store(
            keyed_docs.select("key", "doc_id", "row.source", word_count)
        )
        budget = budget_fraction * (doc_sizes.agg(F.sum("size")).first()[0] or 0)
        allocations = broadcast_if_few_rows(
            _allocate_source_budgets(doc_sizes, weights, budget, max_epochs, scratch)
        )
        eligible_docs = null_safe_join(doc_sizes, allocations, ["source"]).filter(
            "size > 0 AND weight > 0"
        )
        finish_times = _virtual_finish_times(eligible_docs, max_epochs, seed, scratch)
        stream = add_running_total(finish_times, ["finish", "key"], scratch).filter(
            F.col("total") <= budget
        )
        doc_offsets = stream.groupBy("key").agg(
            F.sort_array(F.collect_list(F.col("total") - F.col("size"))).alias(
                "offsets"
            )
        )
        offsets = F.coalesce("offsets", F.array())
        return scratch.keep(
            null_safe_join(
                doc_sizes.join(doc_offsets, "key", "left"), allocations, ["source"]
            ).select(
                "doc_id",
                "size",
                "source_size",
                "target",
                (F.col("size") * F.array_size(offsets)).alias("taken"),
                offsets.alias("offsets"),
            )
        )


def _allocate_source_budgets(
    doc_sizes: DataFrame,
    weights: DataFrame,
    budget: float,
    max_epochs: int,
    scratch: Scratch,
) -> DataFrame:
    """Allocate to each source the words it emits by the virtual time the budget is reached.

    Newton's method converges to that time from below. Each iteration divides the remaining budget
    among the active sources, and the result is exact once no further source is exhausted.
    """
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = null_safe_join(
        source_sizes, weights.select("source", "weight"), ["source"], "left"
    )
    sources = scratch.store(weighted)
    weight = F.when(F.col("weight") > 0, F.col("weight").cast("double"))
    capacity = F.when(F.col("weight") > 0, F.col("source_size") * max_epochs)
    virtual_time, prev_allocated = 0.0, -1
    while True:
        is_exhausted = capacity <= weight * virtual_time
        exhausted_capacity = F.coalesce(F.sum(F.when(is_exhausted, capacity)), F.lit(0))
        allocated, active_weight = sources.agg(
            exhausted_capacity, F.sum(F.when(~is_exhausted, weight))
        ).first()
        if active_weight is None or allocated <= prev_allocated:
            break
        virtual_time = (budget - allocated) / active_weight
        prev_allocated = allocated
    return sources.withColumn(
        "target", F.coalesce(F.least(capacity, weight * virtual_time), F.lit(0.0))
    )


def _virtual_finish_times(
    docs: DataFrame, max_epochs: int, seed: int, scratch: Scratch
) -> DataFrame:
    """Return ``key, size, finish`` per document copy, shuffling each epoch independently."""
    epoch = F.explode(F.sequence(F.lit(1), F.lit(max_epochs))).alias("epoch")
    copies = docs.select("key", "source", "size", "weight", epoch)
    sort_hash = F.xxhash64("key", "epoch", F.lit(seed))
    running_totals = scratch.store(
        add_running_total(copies, ["source", "epoch", sort_hash, "key"], scratch)
    )
    source_offsets = running_totals.groupBy("source").agg(
        F.min(F.col("total") - F.col("size")).alias("start")
    )
    finish_time = (F.col("total") - F.col("start")) / F.col("weight")
    return null_safe_join(running_totals, source_offsets, ["source"]).select(
        "key", "size", finish_time.alias("finish")
    )
