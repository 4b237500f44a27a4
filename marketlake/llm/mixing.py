"""Source mixing to target weights by upsampling and downsampling documents.

A source's sampling rate is its target divided by its size. Each document is emitted ``floor(rate)``
times, plus once more with probability equal to the fractional part. Sampling uses a hash of the
document id, so it is deterministic across reruns and task retries, and the text is not shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from marketlake.llm.frames import WORD_PATTERN, pack_rows, text_or_empty, unpack_rows
from marketlake.operators.skew import join_lookup
from marketlake.runtime import materialize

MAX_EPOCHS = 3.0
NUM_SEED_TRIALS = 16


def weights_by_source(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    """Look up weights by source name. The ``None`` key matches documents with a null source."""
    cases = (
        when(col("source").eqNullSafe(name), float(w)) for name, w in weights.items()
    )
    return coalesce(*cases, lit(float(default)))


def cyclic_weights(cycle: Sequence[float]) -> Column:
    """Assign the weights in ``cycle`` round-robin to sources sorted by name, nulls last."""
    source_index = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return get(lit([float(weight) for weight in cycle]), source_index % len(cycle))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
    seeds_tried: int = NUM_SEED_TRIALS,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies`` to documents with a ``source``.

    Sizes are word counts. The budget, ``budget_share`` of all words, is allocated by ``weight``, an
    expression over ``source``. Targets are capped at ``max_epochs`` times the source size, and any
    excess is redistributed to the other sources by weight. A single sample of a small source can be
    far off target, so each source tries ``seeds_tried`` seeds and uses the one with the least error.

    Documents with a null source are treated as one source. Sources with no words or no weight get
    zero copies. Duplicate rows are counted separately, and rows with the same id get the same
    random draw. Rows with a null id are sampled by a hash of their text.
    """
    packed = pack_rows(
        docs,
        draw_key=coalesce(col("doc_id").cast("long"), xxhash64("text")),
        source=col("source"),
        source_key=coalesce(concat(lit("="), col("source")), lit("")),
        size=regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long"),
    )
    doc_sizes = materialize(packed.drop("row"))
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    rates = materialize(
        _compute_sampling_rates(
            sources.withColumn("weight", weight), budget_share, max_epochs
        )
    )
    seeds = range(seed * seeds_tried, (seed + 1) * seeds_tried)
    plan = materialize(_with_best_seed(doc_sizes, rates, seeds))
    planned = join_lookup(packed, plan, ["source_key"], "draw_key")
    planned = planned.withColumn("copies", _sample_copy_count(col("seed")))
    return unpack_rows(planned, "size", "source_size", "target", "copies")


def explode_copies(planned: DataFrame) -> DataFrame:
    """Repeat each row of :func:`plan_mix` ``copies`` times, adding a 1-based ``copy`` index."""
    copy_indices = when(col("copies") > 0, sequence(lit(1), col("copies")))
    return planned.withColumn("copy", explode(copy_indices))


def _compute_sampling_rates(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` and ``rate`` by water-filling.

    Sources reach their caps in order of cap / weight. Assuming all preceding sources are capped,
    ``level`` is the remaining word budget per unit of remaining weight. It rises while that
    assumption holds and falls afterwards, so its maximum is the correct level.

    The unpartitioned windows only process one row per source.
    """
    cap = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(0.0)
    window = Window.orderBy(try_divide(cap, col("weight")), "source_key")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    budget = F.sum("source_size").over(full_window) * float(budget_share)
    remaining_budget = budget - zeroifnull(F.sum(cap).over(preceding_window))
    remaining_weight = F.sum("weight").over(full_window) - zeroifnull(
        F.sum("weight").over(preceding_window)
    )
    with_level = sources.withColumn(
        "level", try_divide(remaining_budget, remaining_weight)
    )
    target = least(cap, F.max("level").over(full_window) * col("weight"))
    rate = least(
        zeroifnull(try_divide("target", "source_size")), lit(float(max_epochs))
    )
    targets = with_level.select("source_key", "source_size", target.alias("target"))
    return targets.withColumn("rate", rate)


def _with_best_seed(doc_sizes: DataFrame, rates: DataFrame, seeds: range) -> DataFrame:
    def evaluate_seed(seed: int) -> Column:
        sampled_words = F.sum(col("size") * _sample_copy_count(lit(seed)))
        return struct(
            F.abs(sampled_words - col("target")).alias("miss"), lit(seed).alias("seed")
        )

    best_seed = array_min(array(*map(evaluate_seed, seeds)))["seed"]
    with_rates = join_lookup(doc_sizes, rates, ["source_key"], "draw_key")
    return with_rates.groupBy(*rates.columns).agg(best_seed.alias("seed"))


def _sample_copy_count(seed: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64("draw_key", seed), 11) / float(2**53)
    return floor("rate") + (uniform < col("rate") - floor("rate")).cast("long")
