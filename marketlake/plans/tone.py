"""Job that trains a headline sentiment model on reader labels and scores the lake's news."""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from marketlake.models.tone import ToneModel, held_out_accuracy, with_holdout_flag
from marketlake.operators.news import get_distinct_headlines
from marketlake.plans.lake import Lake
from marketlake.sources import metrics
from marketlake.sources.metrics import MetricSample

log = logging.getLogger(__name__)

HEADLINE_TONES = "headline_tones"


@dataclass(frozen=True)
class SentimentModelRun:
    """Result of a training run: model path, predictions for the labelled rows and holdout accuracy."""

    model_path: str
    predictions: DataFrame
    held_out_accuracy: float | None


def learn_tone(
    lake: Lake,
    labelled: DataFrame,
    holdout_start: dt.date,
    silver: DataFrame | None = None,
) -> SentimentModelRun:
    """Train on labels before ``holdout_start``, evaluate on the rest and write every headline's sentiment.

    Each run saves its model to a separate directory and reloads it for all scoring.
    """
    flagged = with_holdout_flag(labelled, holdout_start)
    model_path = f"{lake.root}/models/tone/{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}"
    ToneModel.train(flagged.filter("NOT held_out")).save(model_path)
    model = ToneModel.load(model_path)

    predictions = model.predict(flagged)
    accuracy = held_out_accuracy(predictions)
    if accuracy is not None:
        log.info("tone model: %.1f%% of held-out labels predicted", accuracy * 100)
        lake.metrics.push("tone", [MetricSample(metrics.TONE_ACCURACY, accuracy)])

    headlines = get_distinct_headlines(lake.silver.read() if silver is None else silver)
    model.predict(headlines).write.parquet(
        lake.table_path(HEADLINE_TONES), mode="overwrite"
    )
    return SentimentModelRun(model_path, predictions, accuracy)
