import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from marketlake.errors import LakeError
from marketlake.llm import queries
from marketlake.llm.token_counts import TokenizerSpec, count_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows

TEXT_FRAGMENTS = [*" \n\t \x7f\x1ca1.é😀'", "'s", "  ", "<|endoftext|>"]


def get_tokenizer_path(name):
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


def make_reference_counter(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=get_tokenizer_path(name))
        return lambda text: len(processor.encode(text or ""))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counters(spark):
    name = queries.TOKENIZER_FILE
    return TokenizerSpec.read(
        spark, get_tokenizer_path(name)
    ).counter(), make_reference_counter(name)


def test_query_matches_reference_tokenizer(spark, sample_dir, counters):
    records = read_documents(sample_dir)
    counts = [(i, len(text.encode()), counters[1](text)) for i, text in records]
    assert_rows(
        queries.token_counts(spark, sample_dir), [(*c, c[2] > 1024) for c in counts]
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1)
)
def test_piecewise_counts_match_full_text_counts(counters, texts):
    piecewise_counter, reference_counter = counters
    assert piecewise_counter(pa.array(texts)).tolist() == list(
        map(reference_counter, texts)
    )


def test_handles_edge_case_rows_with_tokenizers_sharing_a_cache(spark, tmp_path):
    records = [
        *assign_ids([*EDGE_CASE_TEXTS, "a <|endoftext|> b <s>"]),
        (3, "one"),
        (None, "nameless"),
    ]
    docs = with_conflicting_columns(
        documents(spark, records), "digest", "n_tokens", "owner"
    )
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"):
        counts_df, reference_counter = count_tokens(
            docs, get_tokenizer_path(name), str(tmp_path)
        ), make_reference_counter(name)
        assert_rows(
            counts_df.select("doc_id", "n_tokens"),
            [(i, reference_counter(text)) for i, text in records],
        )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def get_counts_and_cache_size(*texts):
        docs = documents(spark, assign_ids(texts))
        counts_df = count_tokens(
            docs, get_tokenizer_path(queries.TOKENIZER_FILE), str(tmp_path)
        )
        return [n for _, n in rows(counts_df, "doc_id", "n_tokens")], len(
            pq.read_table(tmp_path)
        )

    assert get_counts_and_cache_size() == ([], 0)
    assert get_counts_and_cache_size("a b", "a b", None, "") == ([2, 2, 0, 0], 2)
    assert get_counts_and_cache_size("a b", "a b c", "a b c") == ([2, 3, 3], 3)
    cache_files = sorted(tmp_path.rglob("*"))
    assert get_counts_and_cache_size("a b c", "") == ([3, 0], 3)
    assert sorted(tmp_path.rglob("*")) == cache_files


def test_heavily_duplicated_rows_are_encoded_once(spark, tmp_path):
    docs = spark.range(50_000).selectExpr(
        "IF(id % 2 = 0, 7L, NULL) AS doc_id", "IF(id % 2 = 0, 'a b', 'a b c') AS text"
    )
    counts_df = count_tokens(
        docs, get_tokenizer_path(queries.TOKENIZER_FILE), str(tmp_path)
    )
    assert rows(counts_df.groupBy("n_tokens").count()) == [(2, 25_000), (3, 25_000)]
    assert len(pq.read_table(tmp_path)) == 2


def test_rejects_unsupported_tokenizer_format(spark, tmp_path):
    with pytest.raises(LakeError, match="must end in"):
        count_tokens(documents(spark, []), "ranks.txt", str(tmp_path))
