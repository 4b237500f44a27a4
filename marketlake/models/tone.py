"""Headline tone classifier trained on human labels to capture jargon that a lexicon misses.

The model is naive Bayes over hashed word features. Training only sums integers, so it
scales like an aggregation and produces the same model regardless of partitioning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    ceil,
    col,
    concat_ws,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    lower,
    transform,
    when,
)

from marketlake.functions.labels import TONES
from marketlake.functions.parsing import evaluate_once
from marketlake.functions.text import matches
from marketlake.operators.sentiment import CONTRAST_WORD
from marketlake.runtime import create_local_dataframe

NUM_FEATURES = 2**16
SMOOTHING = 0.1

_WORD_PATTERN = r"\p{L}+(?:'\p{L}+)?"
_NEGATION_PATTERN = r"\A(?:no|not|never|cannot|hardly|without|\p{L}+n't)\z"
_NEGATION_WINDOW = 3


@dataclass(frozen=True)
class ToneModel:
    """A fitted tone classifier that uses only the ``headline`` column as input."""

    classifier: NaiveBayesModel

    @classmethod
    def train(
        cls, labelled_df: DataFrame, sublinear_weights: bool = False
    ) -> ToneModel:
        """Fit on the rows that have a headline and a ``tone``.

        Duplicate and conflicting labels all get full weight. With ``sublinear_weights``, counts are
        log-scaled so that a heavily duplicated headline cannot dominate training.
        """
        label_counts_df = (
            filter_valid_examples(labelled_df).groupBy("headline", "tone").count()
        )

        # Add one empty example per tone to keep every class in the model, in a fixed order.
        placeholders_df = create_local_dataframe(
            label_counts_df.sparkSession,
            [("", tone, 1) for tone in TONES],
            label_counts_df.schema,
        )
        training_df = label_counts_df.union(placeholders_df).select(
            "headline",
            (array_position(lit(list(TONES)), col("tone")) - 1).alias("label"),
            (ceil(1 + log2("count")) if sublinear_weights else col("count")).alias(
                "weight"
            ),
        )
        classifier = NaiveBayes(smoothing=SMOOTHING, weightCol="weight")
        return cls(classifier.fit(_with_features(training_df, NUM_FEATURES)))

    @classmethod
    def load(cls, path: str) -> ToneModel:
        return cls(NaiveBayesModel.load(path))

    def save(self, path: str) -> None:
        self.classifier.save(path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add each headline's ``predicted_tone`` and its probability as ``confidence``."""
        scored_df = self.classifier.transform(
            _with_features(df, self.classifier.numFeatures)
        )
        return scored_df.select(
            *df.columns,
            lit(list(TONES))[col("prediction").cast("int")].alias("predicted_tone"),
            array_max(vector_to_array(col("probability"))).alias("confidence"),
        )


def filter_valid_examples(labelled_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null headline and a valid tone for training or evaluation."""
    return labelled_df.filter(isnotnull("headline") & col("tone").isin(*TONES))


def with_holdout_flag(labelled_df: DataFrame, holdout_start: dt.date) -> DataFrame:
    """Drop null headlines and flag ``held_out`` rows by date to prevent train/test leakage."""
    headlines_df = labelled_df.filter("headline IS NOT NULL")
    return headlines_df.withColumn("held_out", col("published_on") >= holdout_start)


def held_out_accuracy(predictions_df: DataFrame) -> float | None:
    """Return accuracy on the holdout set, or ``None`` if it has no valid examples."""
    is_correct = (col("predicted_tone") == col("tone")).cast("double")
    return (
        filter_valid_examples(predictions_df)
        .filter("held_out")
        .select(avg(is_correct))
        .collect()[0][0]
    )


def _with_features(df: DataFrame, num_features: int) -> DataFrame:
    tokenized_df = (
        df.withColumn("_words", matches(lower("headline"), _WORD_PATTERN))
        .withColumn(
            "_negates", transform("_words", lambda word: word.rlike(_NEGATION_PATTERN))
        )
        .withColumn(
            "_contrast_at", evaluate_once(array_position("_words", CONTRAST_WORD))
        )
    )
    hashing_tf = HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=num_features, binary=True
    )
    return hashing_tf.transform(
        tokenized_df.withColumn("_terms", transform("_words", _tag_word_context))
    )


def _tag_word_context(word: Column, index: Column) -> Column:
    """Tag a word that is negated or precedes a "but", since either context changes its meaning."""
    negation_flags = (
        get("_negates", index - lag) for lag in range(1, _NEGATION_WINDOW + 1)
    )
    return concat_ws(
        " ",
        when(index < col("_contrast_at"), "overruled"),
        when(greatest(*negation_flags), "negated"),
        word,
    )
