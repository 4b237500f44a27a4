"""Evaluate sentiment scorers against human labels."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from marketlake.functions.labels import TONES
from marketlake.models.tone import filter_valid_examples

# Adds a ``sentiment_label`` to distinct rows that have a ``headline``.
Labeller = Callable[[DataFrame], DataFrame]


def evaluate_scorers(
    labelled_df: DataFrame, scorers: Mapping[str, Labeller]
) -> DataFrame:
    """Return confusion matrix counts, recall, precision and accuracy for each scorer and tone.

    All labels count, including duplicate and conflicting ones, but each headline is scored once.
    Metrics with a zero denominator are null.
    """
    label_counts = (count_if(col("tone") == tone).alias(tone) for tone in TONES)
    headlines_df = (
        filter_valid_examples(labelled_df).groupBy("headline").agg(*label_counts)
    )
    reports = (
        _build_classification_report(name, scorer(headlines_df))
        for name, scorer in scorers.items()
    )
    return reduce(DataFrame.union, reports)


def _build_classification_report(scorer_name: str, scored_df: DataFrame) -> DataFrame:
    def count(actual: str, predicted: str) -> Column:
        return zeroifnull(F.sum(when(col("sentiment_label") == predicted, col(actual))))

    support = {tone: sum(count(tone, label) for label in TONES) for tone in TONES}
    accuracy = try_divide(
        sum(count(tone, tone) for tone in TONES), sum(support.values())
    )
    report_rows = (
        struct(
            lit(scorer_name).alias("scorer"),
            lit(tone).alias("tone"),
            support[tone].alias("judged"),
            *(count(tone, label).alias(f"as_{label}") for label in TONES),
            try_divide(count(tone, tone), support[tone]).alias("recall"),
            try_divide(count(tone, tone), sum(count(t, tone) for t in TONES)).alias(
                "precision"
            ),
            accuracy.alias("accuracy"),
        )
        for tone in TONES
    )
    return scored_df.agg(array(*report_rows).alias("lines")).select(inline("lines"))
