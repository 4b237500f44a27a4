"""Model training and inference queries over the lake's tables."""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from marketlake.models import next_return
from marketlake.models.evaluation import evaluate_scorers
from marketlake.models.pretrained import get_stored_onnx_loader, with_model_sentiment
from marketlake.models.profiles import cluster_profiles
from marketlake.operators.news import aggregate_daily_sentiment, get_distinct_headlines
from marketlake.operators.sentiment import with_sentiment
from marketlake.operators.skew import shuffle_partition_count
from marketlake.plans.tone import learn_tone
from marketlake.queries.comparison import profile_scores
from marketlake.queries.inputs import (
    lexicon,
    market,
    create_scratch_lake,
    silver,
    table,
)

HOLDOUT_START_DATE = dt.date(2025, 4, 1)


def headline_tone_model(
    spark: SparkSession, data_dir: str, first_held_out: dt.date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train a sentiment model on reader labels and return predictions for all labelled headlines."""
    labelled = table(spark, data_dir, "labelled_headlines")
    run = learn_tone(
        create_scratch_lake(spark), labelled, first_held_out, silver(spark, data_dir)
    )
    return run.predictions.select(
        "label_id", "held_out", "predicted_tone", "confidence"
    )


def next_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of the next return on sentiment, news volume and the same-day return."""
    gold = market(spark, data_dir)
    return next_return.fit(
        next_return.build_observations(
            aggregate_daily_sentiment(gold.headlines), gold.returns
        )
    )


def ticker_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all tickers into five clusters by return, volatility, news volume and price."""
    return cluster_profiles(profile_scores(spark, data_dir))


def pretrained_headline_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct headline from -1 to 1 with the dataset's pretrained classifier."""
    return _score_with_model(
        spark, data_dir, get_distinct_headlines(silver(spark, data_dir))
    )


def sentiment_scorer_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lexicon and pretrained scorers against reader labels, per sentiment class."""
    scorers = {
        "lexicon": partial(with_sentiment, lexicon=lexicon(spark, data_dir)),
        "pretrained": partial(_score_with_model, spark, data_dir),
    }
    return evaluate_scorers(table(spark, data_dir, "labelled_headlines"), scorers)


def _score_with_model(
    spark: SparkSession, data_dir: str, headlines: DataFrame
) -> DataFrame:
    """Score headlines, setting the partition count explicitly as rows are small but inference is costly."""
    loader = get_stored_onnx_loader(table(spark, data_dir, "sentiment_model"))
    return with_model_sentiment(
        headlines.repartition(shuffle_partition_count(headlines), "headline"), loader
    )
