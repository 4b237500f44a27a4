"""Score documents for toxicity on their deobfuscated text.

Obfuscated words are first restored by :mod:`marketlake.llm.deobfuscation`. The score is then a
logistic regression on *terms*: whole words and their byte prefixes, which act as stems so that the
model generalises to other word forms. Only terms that are more frequent in toxic examples are used,
and weights are non-negative. A text's score is the maximum over its overlapping windows, so benign
padding cannot dilute a toxic passage beyond the window that contains it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    desc,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from marketlake.llm import arrays
from marketlake.llm.deobfuscation import CharacterModel
from marketlake.llm.frames import map_batches, batched_text_udf
from marketlake.llm.words import ALPHANUMERIC, Words
from marketlake.runtime import materialize

MAX_EXAMPLES = 30_000
MAX_TERMS = 2_000
THRESHOLD = 0.5

_STEM_BYTES = (4, 5, 6, 7)
# Feature values scale with 1 / sqrt(word count + this prior), so that a single word cannot
# dominate the score of a very short or very long text.
_LENGTH_PRIOR = 100
# Window sizes start at this many words and double up to the full text length.
_MIN_WINDOW_SIZE = 256
_L1_PENALTY, _L2_PENALTY = 0.3, 0.02
_TRAINING_STEPS = 400


@dataclass(frozen=True)
class ToxicityModel:
    """A character model and at most ``max_terms`` weights; about 4 MB regardless of corpus size."""

    characters: CharacterModel
    terms: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        max_terms: int = MAX_TERMS,
    ) -> ToxicityModel:
        """Fit the character model on all ``docs`` and the term weights on the labelled ones.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1) columns. At most ``max_examples`` labels
        are sampled, by a hash of the id. Null labels and labels without a document are ignored,
        and a document with conflicting labels counts as toxic. Duplicates and near-duplicates
        count as one example. With no examples, every text scores below the threshold.
        """
        char_model = CharacterModel.fit(docs)
        examples = materialize(
            _sample_training_examples(docs, labels, char_model, max_examples)
        )
        n_toxic, n_clean = examples.selectExpr(
            "count_if(toxic)", "count_if(NOT toxic)"
        ).first()
        terms = _select_predictive_terms(examples, n_toxic, n_clean, max_terms)
        weights = np.zeros(0)
        bias = math.log((n_toxic + 1) / (n_clean + 2))
        if len(terms):
            vectorize_udf = batched_text_udf(
                partial(_vectorize_texts, terms),
                "array<struct<term: long, value: double>>",
            )
            training_data = examples.select(
                "doc_id", "toxic", vectorize_udf("text").alias("vector")
            ).toArrow()
            weights, bias = _fit_logistic_regression(
                training_data.sort_by("doc_id"), len(terms), bias
            )
        return cls(char_model, terms, weights, bias)

    def scores(self, texts: pa.Array) -> pa.Array:
        words = Words.of(self.characters.restore(texts), ALPHANUMERIC)
        text_indices, starts, sizes = _build_windows(words)
        window_indices, term_indices, values = _extract_sparse_features(
            self.terms, words, starts, sizes
        )
        max_scores = np.zeros(len(texts))
        np.maximum.at(
            max_scores,
            text_indices,
            np.bincount(
                window_indices, self.weights[term_indices] * values, len(text_indices)
            ),
        )
        return pa.array(_sigmoid(self.bias + max_scores))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and the ``restored`` text it was computed on.

    The score depends only on the text. Null and empty texts get the lowest score.
    """
    score_udf = batched_text_udf(model.scores, "double")
    restore_udf = batched_text_udf(model.characters.restore, "string")
    return docs.withColumns(
        {"score": score_udf("text"), "restored": restore_udf("text")}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below the threshold, unchanged."""
    scored = score_toxicity(docs.select(struct("*").alias("row"), "text"), model)
    return scored.filter(col("score") < threshold).select("row.*")


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, char_model: CharacterModel, max_examples: int
) -> DataFrame:
    """Sample restored ``text`` and ``toxic`` labels, keeping one per near-duplicate group."""
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    preprocess_udf = batched_text_udf(
        lambda texts: _with_minhash_keys(char_model.restore(texts)),
        "text string, family long",
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "toxic", preprocess_udf("text").alias("prepared"))
        .groupBy("prepared.family", "toxic")
        .agg(F.min(struct("doc_id", "prepared.text")).alias("first"))
        .select("toxic", "first.*")
    )


def _with_minhash_keys(texts: pa.Array) -> pa.StructArray:
    """Pair each text with a unigram and trigram MinHash key, which near-duplicates often share."""
    words = Words.of(texts, ALPHANUMERIC)
    hashes = words.hashes()
    text_indices = words.owners()
    remaining = words.remaining()
    minhash_keys = np.zeros(len(texts), np.uint64)
    for ngram_size in (1, 3):
        is_ngram_start = remaining >= ngram_size
        min_hashes = np.full(len(texts), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(
            min_hashes,
            text_indices[is_ngram_start],
            arrays.ngram_hashes(hashes, ngram_size)[is_ngram_start],
        )
        minhash_keys = arrays.combine_hashes(minhash_keys, min_hashes)
    return pa.StructArray.from_arrays(
        [texts, pa.array(minhash_keys.view(np.int64))], ["text", "family"]
    )


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and term hash of every term occurrence."""
    prefixes = words.beginnings()
    lengths = words.ends - words.starts
    word_indices = [np.arange(len(words))]
    terms = [words.hashes()]
    for size in _STEM_BYTES:
        eligible_indices = np.flatnonzero(lengths >= size)
        word_indices.append(eligible_indices)
        terms.append(prefixes[eligible_indices] & np.uint64(2 ** (8 * size) - 1))
    return np.concatenate(word_indices), np.concatenate(terms).view(np.int64)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency in toxic and clean examples, per batch slice."""
    for batch in batches:
        for row_slice in arrays.iter_row_slices(batch["text"]):
            words = Words.of(batch["text"][row_slice], ALPHANUMERIC)
            word_indices, terms = _terms(words)
            encoded = pa.array(terms).dictionary_encode()
            pairs = np.sort(
                words.owners()[word_indices] << 32 | encoded.indices.to_numpy()
            )
            text_indices, term_indices = np.divmod(
                pairs[arrays.run_start_mask(pairs)], 2**32
            )
            is_toxic = batch["toxic"][row_slice].to_numpy(zero_copy_only=False)[
                text_indices
            ]
            toxic_counts = np.bincount(
                term_indices[is_toxic], minlength=len(encoded.dictionary)
            )
            clean_counts = np.bincount(
                term_indices[~is_toxic], minlength=len(encoded.dictionary)
            )
            yield pa.record_batch(
                {
                    "term": encoded.dictionary,
                    "toxic": toxic_counts,
                    "clean": clean_counts,
                }
            )


def _select_predictive_terms(
    examples: DataFrame, n_toxic: int, n_clean: int, max_terms: int
) -> np.ndarray:
    """Select the terms most predictive of toxicity, using a likelihood-ratio test.

    More examples produce more chance correlations, so the cutoff grows with the sample size.
    """

    def log_likelihood(toxic: Column, clean: Column) -> Column:
        parts = (
            when(n > 0, n * log(n / (toxic + clean))).otherwise(0)
            for n in (toxic, clean)
        )
        return sum(parts)

    toxic = col("toxic")
    clean = col("clean")
    min_evidence = math.log1p(n_toxic + n_clean)
    split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
        n_toxic - toxic, n_clean - clean
    )
    ranked_terms = (
        map_batches(examples, _count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .withColumn(
            "evidence",
            split_log_likelihood - log_likelihood(lit(n_toxic), lit(n_clean)),
        )
        .filter((toxic * n_clean > clean * n_toxic) & (col("evidence") >= min_evidence))
        .orderBy(desc("evidence"), "term")
    )
    return ranked_terms.limit(max_terms).toArrow()["term"].to_numpy()


def _build_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, starting word offset and size of every window.

    Windows of the same size overlap by half and cover their text. The largest is the full text.
    """
    word_counts = words.counts()
    size = _MIN_WINDOW_SIZE
    windows = []
    while len(long_text_indices := np.flatnonzero(word_counts > size)):
        stride = size // 2
        n_windows = (word_counts[long_text_indices] - 1) // stride
        text_indices = np.repeat(long_text_indices, n_windows)
        relative_starts = stride * arrays.expand_ranges(
            np.zeros_like(long_text_indices), n_windows
        )
        starts = np.minimum(
            words.offsets[text_indices] + relative_starts,
            words.offsets[text_indices + 1] - size,
        )
        windows.append((text_indices, starts, np.full(len(text_indices), size)))
        size *= 2
    windows.append((np.arange(len(word_counts)), words.offsets[:-1], word_counts))
    return tuple(map(np.concatenate, zip(*windows, strict=True)))


def _extract_sparse_features(
    terms: np.ndarray, words: Words, starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window index, term index and value of every non-zero feature."""
    word_indices, term_hashes = _terms(words)
    vocab_indices = pc.index_in(term_hashes, pa.array(terms)).fill_null(-1).to_numpy()
    matches = np.flatnonzero(vocab_indices >= 0)
    matches = matches[np.argsort(word_indices[matches])]
    lower, upper = np.searchsorted(word_indices[matches], [starts, starts + sizes])
    match_windows = np.repeat(np.arange(len(starts)), upper - lower)
    occurrences = matches[arrays.expand_ranges(lower, upper - lower)]
    pairs, counts = np.unique(
        match_windows << 32 | vocab_indices[occurrences], return_counts=True
    )
    window_indices, term_indices = np.divmod(pairs, 2**32)
    return (
        window_indices,
        term_indices,
        (1 + np.log(counts)) / np.sqrt(1 + sizes[window_indices] / _LENGTH_PRIOR),
    )


def _vectorize_texts(terms: np.ndarray, texts: pa.Array) -> pa.ListArray:
    words = Words.of(texts, ALPHANUMERIC)
    text_indices, term_indices, values = _extract_sparse_features(
        terms, words, words.offsets[:-1], words.counts()
    )
    entries = pa.StructArray.from_arrays([term_indices, values], ["term", "value"])
    return arrays.to_list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), entries
    )


def _fit_logistic_regression(
    examples: pa.Table, n_terms: int, bias: float
) -> tuple[np.ndarray, float]:
    """Fit an elastic-net logistic regression with non-negative weights, using projected AdaGrad."""
    vectors = examples["vector"].combine_chunks()
    example_indices = pc.list_parent_indices(vectors).to_numpy()
    term_indices, values = (field.to_numpy() for field in vectors.flatten().flatten())
    labels = examples["toxic"].to_numpy()
    params = np.append(np.zeros(n_terms), bias)
    sum_squared_gradients = np.full(n_terms + 1, 1e-9)
    for _ in range(_TRAINING_STEPS):
        weights = params[:-1]
        logits = params[-1] + np.bincount(
            example_indices, weights[term_indices] * values, len(labels)
        )
        residuals = _sigmoid(logits) - labels
        gradients = np.bincount(
            term_indices, residuals[example_indices] * values, n_terms
        )
        gradients = np.append(
            gradients + _L1_PENALTY + _L2_PENALTY * weights, residuals.sum()
        )
        sum_squared_gradients += gradients**2
        params -= gradients / np.sqrt(sum_squared_gradients)
        np.maximum(params[:-1], 0, out=params[:-1])
    return params[:-1], float(params[-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
