"""Five-stage pipeline that builds a training mix from a dataset's raw documents.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory.
Its output is written as Parquet to the shared checkpoint directory and read back as the next
stage's ``docs``, so losing an executor recomputes at most one stage. All stages except the last
only filter rows: they preserve any extra columns and return an empty result for empty input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import mixing, queries
from marketlake.llm.decontamination import drop_contaminated
from marketlake.llm.exact_dedup import drop_exact_duplicates
from marketlake.llm.near_dedup import drop_near_duplicates
from marketlake.llm.toxicity import drop_toxic
from marketlake.runtime import stored_result

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the dataset. Null and empty texts are kept."""
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Null and blank texts compare equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Null and empty texts are kept."""
    return drop_contaminated(docs, queries.table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents by source weight; ``copy`` indexes each repetition."""
    weight = mixing.cyclic_weights(queries.SOURCE_WEIGHTS)
    return mixing.explode_copies(mixing.plan_mix(docs, weight))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the training mix.

    Each checkpoint is released once the next is written, so at most two are stored at a time.
    """
    return _run_stages(spark, sf_dir, STAGES)


@stored_result
def _run_stages(
    spark: SparkSession, sf_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    *upstream_stages, (_, last_stage) = stages
    if upstream_stages:
        return last_stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)
    return last_stage(spark, queries.table(spark, sf_dir, "documents"), sf_dir)
