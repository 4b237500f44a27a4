"""Score headlines with a pretrained sentiment model.

A scorer is any function that maps a list of texts to one score in [-1, 1] per text. Callers pass a
loader for the scorer so that the model is initialized inside each task.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, pandas_udf

from marketlake.errors import LakeError, NoInputError
from marketlake.functions.labels import sentiment_label
from marketlake.runtime import register_module_by_value
from marketlake.schemas import SCORE

register_module_by_value(__name__)

LABELS = ("positive", "negative", "neutral")
MAX_SEQUENCE_LENGTH = 512
MAX_STORED_MODEL_BYTES = 128 * 2**20

Scorer = Callable[[list[str]], Sequence[float]]


def with_model_sentiment(
    df: DataFrame, load_scorer: Callable[[], Scorer], batch_size: int = 64
) -> DataFrame:
    """Add ``sentiment`` (null for empty text) and ``sentiment_label`` for each ``headline``.

    Inference is expensive, so deduplicate the texts first. Texts of similar length are batched
    together to minimize padding.
    """

    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = load_scorer()
        for headlines in batches:
            lengths = headlines.fillna("").str.len()
            sorted_index = lengths[lengths > 0].sort_values(kind="stable").index
            scores = pd.Series(np.nan, index=headlines.index)
            for start in range(0, len(sorted_index), batch_size):
                batch_index = sorted_index[start : start + batch_size]
                scores[batch_index] = np.asarray(
                    scorer(headlines[batch_index].tolist()), dtype=float
                )
            yield scores.clip(-1, 1)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    sentiment = (
        pandas_udf(score_batches, "double").asNondeterministic()("headline").cast(SCORE)
    )
    return df.withColumn("sentiment", sentiment).withColumn(
        "sentiment_label", sentiment_label(col("sentiment"))
    )


def get_stored_onnx_loader(
    models_df: DataFrame, name: str | None = None
) -> Callable[[], Scorer]:
    """Return a loader for the named classifier in a models table, defaulting to the first by name.

    The ``network`` and ``tokenizer`` are serialized with the tasks, so their size is checked. For
    larger models, use :func:`distribute_onnx_model` so that executors fetch the files directly.
    """
    candidates_df = (
        models_df if name is None else models_df.where(col("model_name") == name)
    )
    size_bytes = length("network").cast("long") + octet_length("tokenizer")
    metadata = (
        candidates_df.select("model_name", size_bytes.alias("size"))
        .orderBy("model_name")
        .first()
    )
    if metadata is None:
        raise NoInputError(f"the table of models holds no {name or 'model'}")
    if metadata.size > MAX_STORED_MODEL_BYTES:
        raise LakeError(
            f"{metadata.model_name} is too large to send with tasks; supply it as files"
        )
    model = models_df.where(col("model_name") == metadata.model_name).first()
    network = bytes(model.network)
    labels = list(model.labels)
    return partial(onnx_scorer, network, model.tokenizer, labels, model.max_tokens)


def distribute_onnx_model(
    spark: SparkSession,
    model_path: str,
    tokenizer_path: str,
    labels: Sequence[str] = LABELS,
    window: int = MAX_SEQUENCE_LENGTH,
) -> Callable[[], Scorer]:
    """Distribute the model and tokenizer files once per executor and return a scorer loader."""
    paths = (model_path, tokenizer_path)
    for path in paths:
        spark.sparkContext.addFile(path)

    def load_scorer() -> Scorer:
        model_file, tokenizer_file = (
            SparkFiles.get(posixpath.basename(path)) for path in paths
        )
        return onnx_scorer(
            model_file, Path(tokenizer_file).read_text(encoding="utf-8"), labels, window
        )

    return load_scorer


def onnx_scorer(
    network: str | bytes,
    tokenizer_json: str,
    labels: Sequence[str] = LABELS,
    window: int = MAX_SEQUENCE_LENGTH,
) -> Scorer:
    """Build a scorer that returns P(``positive``) - P(``negative``) from an ONNX text classifier.

    ``network`` is the model's path or bytes, and ``labels`` names its outputs in order. Texts over
    ``window`` tokens are split into chunks and get the length-weighted average of the chunk scores.
    """
    try:
        import onnxruntime
        from tokenizers import Tokenizer
    except ImportError as error:
        raise ImportError(
            "install onnxruntime and tokenizers on every executor"
        ) from error

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    max_content_tokens = window - tokenizer.num_special_tokens_to_add(False)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    model = onnxruntime.InferenceSession(network, options)
    polarity = np.array(
        [{"positive": 1, "negative": -1}.get(label, 0) for label in labels]
    )
    fields = {
        "input_ids": "ids",
        "attention_mask": "attention_mask",
        "token_type_ids": "type_ids",
    }

    def score_texts(texts: list[str]) -> np.ndarray:
        chunks, text_indices = [], []
        for text_index, text in enumerate(texts):
            tokens = tokenizer.encode(text, add_special_tokens=False)
            tokens.truncate(max_content_tokens)
            for chunk in (tokens, *tokens.overflowing):
                chunks.append(tokenizer.post_process(chunk))
                text_indices.append(text_index)
        input_feed = {
            spec.name: _pad_sequences(
                [getattr(chunk, fields[spec.name]) for chunk in chunks]
            )
            for spec in model.get_inputs()
        }
        logits = model.run(None, input_feed)[0].astype(float)
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        lengths = np.maximum([len(chunk) for chunk in chunks], 1)
        weighted_scores = lengths * (exp_logits @ polarity) / exp_logits.sum(axis=1)
        return np.bincount(text_indices, weighted_scores) / np.bincount(
            text_indices, lengths
        )

    return score_texts


def _pad_sequences(sequences: list[list[int]]) -> np.ndarray:
    matrix = np.zeros((len(sequences), max(1, *map(len, sequences))), dtype=np.int64)
    for row, sequence in zip(matrix, sequences, strict=True):
        row[: len(sequence)] = sequence
    return matrix
