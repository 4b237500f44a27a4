"""Count tokens with a cache keyed by text digest, to avoid encoding the same text twice.

The cache is a Parquet table of ``digest`` and ``n_tokens``, partitioned by tokenizer version. Each
run looks up its distinct digests, encodes one text per cache miss, appends those counts, and joins
all counts to the documents. The cache is append-only, and a digest appended by two runs has the
same count in both rows, so concurrent and interrupted runs are safe.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from importlib.metadata import version

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, sha2, struct, unhex, xxhash64

from marketlake.errors import LakeError
from marketlake.llm import arrays
from marketlake.llm.frames import text_or_empty
from marketlake.operators.skew import join_lookup, shuffle_partition_count
from marketlake.runtime import broadcast_if_small, materialize
from marketlake.sources.filesystem import HadoopFileSystem

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
# Bytes of text per batch when deduplicating segments, and per call to the tokenizer library.
_PRETOKENIZE_MIN_BYTES = 32 * 2**20
_ENCODE_BATCH_BYTES = 2**16

TokenCounter = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer file's contents, shipped to the executors, and the library that loads it."""

    library: str
    content: bytes

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenizerSpec:
        """Read a tokenizers ``.json`` or sentencepiece ``.model`` file from a path or URI."""
        library = _LIBRARY_BY_EXTENSION.get(os.path.splitext(path)[1])
        if library is None:
            raise LakeError(
                f"a tokenizer file must end in {' or '.join(_LIBRARY_BY_EXTENSION)}: {path}"
            )
        uri = path if "://" in path else f"file://{os.path.abspath(path)}"
        return cls(library, HadoopFileSystem(spark).read(uri))

    def digest(self) -> str:
        """Return a hash of the file contents and the library name and version."""
        library_version = f"{self.library} {version(self.library)}\n".encode()
        return hashlib.sha256(library_version + self.content).hexdigest()

    def counter(self) -> TokenCounter:
        """Build a per-text token counter with no added special tokens, truncation or padding."""
        if self.library == "sentencepiece":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=self.content)
            return partial(
                _count_full_text_tokens, partial(processor.encode, num_threads=1)
            )

        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
        count = partial(_count_full_text_tokens, encode)
        return (
            partial(_count_pretokenized, count)
            if _splits_at_spaces(self.content)
            else count
        )


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, the text's ``digest``, UTF-8 ``n_bytes`` and ``n_tokens`` for each row.

    Null texts are treated as empty. No other normalisation is applied, as it could change a count.
    Duplicate rows and rows with a null id are counted too; other columns are ignored.
    ``cache_dir`` must be shared by all executors, and is created if it is missing.
    """
    spark = docs.sparkSession
    tokenizer_spec = TokenizerSpec.read(spark, tokenizer_path)
    partition_path = f"{cache_dir}/tokenizer={tokenizer_spec.digest()}"
    n_bytes = octet_length(text_or_empty()).cast("long").alias("n_bytes")
    digests = materialize(docs.select("doc_id", _text_digest(), n_bytes))

    uncached = _select_representatives(digests).join(
        _read_cached_counts(spark, partition_path), "digest", "left_anti"
    )
    cache_misses = materialize(uncached.drop("digest"))
    if not cache_misses.isEmpty():
        texts = _fetch_representative_texts(docs, cache_misses)
        count_batches = partial(_count_batch_tokens, tokenizer_spec)
        texts.mapInArrow(count_batches, "digest binary, n_tokens long").write.parquet(
            partition_path, "append"
        )

    distinct_digests = digests.select("digest").distinct()
    cached_counts = _read_cached_counts(spark, partition_path).join(
        distinct_digests, "digest", "left_semi"
    )
    counts = materialize(
        cached_counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    )
    return join_lookup(digests, counts, ["digest"], "doc_id").select(
        *digests.columns, "n_tokens"
    )


def _text_digest() -> Column:
    return unhex(sha2(text_or_empty(), 256)).alias("digest")


def _select_representatives(digests: DataFrame) -> DataFrame:
    """Select one ``owner`` join key per digest, with the number of ``rows`` that share it.

    The key is used to fetch the text. It hashes one document's id and digest, so heavily
    duplicated texts do not skew the join.
    """
    return (
        digests.groupBy("digest", xxhash64("doc_id", "digest").alias("owner"))
        .agg(F.count("*").alias("rows"))
        .groupBy("digest")
        .agg(F.min(struct("rows", "owner")).alias("rarest"))
        .select("digest", "rarest.*")
    )


def _fetch_representative_texts(
    docs: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return one ``digest`` and ``text`` per representative, evenly partitioned.

    Duplicates with the same id, or a null id, share an ``owner`` key. If there are any, each task
    deduplicates them first, as they would otherwise all be shuffled to the same task.
    """
    join_key = xxhash64("doc_id", _text_digest()).alias("owner")
    texts = docs.select(join_key, text_or_empty().alias("text"))
    if not representatives.filter("rows > 1").isEmpty():
        texts = texts.distinct()
    selected_texts = texts.join(
        broadcast_if_small(representatives), "owner", "left_semi"
    )
    return selected_texts.repartition(shuffle_partition_count(docs), "owner").select(
        _text_digest(), "text"
    )


def _read_cached_counts(spark: SparkSession, partition_path: str) -> DataFrame:
    if not HadoopFileSystem(spark).exists(partition_path):
        return (
            spark.range(0)
            .selectExpr("binary(NULL) AS digest", "id AS n_tokens")
            .limit(0)
        )
    return spark.read.schema("digest binary, n_tokens long").parquet(partition_path)


def _count_batch_tokens(
    vocabulary: TokenizerSpec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    count = None
    for batch in batches:
        count = count or vocabulary.counter()
        yield pa.record_batch(
            {"digest": batch["digest"], "n_tokens": count(batch["text"])}
        )


def _count_full_text_tokens(
    encode: Callable[[list[str]], list], texts: pa.Array
) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for row_slice in arrays.iter_row_slices(texts, _ENCODE_BATCH_BYTES):
        counts[row_slice] = list(map(len, encode(texts[row_slice].to_pylist())))
    return counts


def _count_pretokenized(count: TokenCounter, texts: pa.Array) -> np.ndarray:
    """Count tokens per text, encoding each distinct segment once per batch.

    Texts are split into segments before every space that follows a visible ASCII character.
    """
    counts = np.zeros(len(texts), np.int64)
    for row_slice in arrays.iter_row_slices(texts, _PRETOKENIZE_MIN_BYTES):
        data, text_offsets = arrays.to_utf8_buffer(texts[row_slice])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = data[1:] == ord(" ")
        is_boundary[1:] &= data.view(np.int8) > ord(" ")
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)
        segments = arrays.strings(data, segment_offsets).dictionary_encode()
        cumulative_counts = arrays.lengths_to_offsets(
            count(segments.dictionary)[segments.indices.to_numpy()]
        )
        counts[row_slice] = np.diff(
            cumulative_counts[np.searchsorted(segment_offsets, text_offsets)]
        )
    return counts


def _splits_at_spaces(content: bytes) -> bool:
    """Check for a byte-level tokenizer whose tokens never cross a ``_count_pretokenized`` split."""
    config = json.loads(content)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    )
