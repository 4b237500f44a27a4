import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import queries
from marketlake.llm.fm_index import FMIndex, WaveletTree
from marketlake.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    generate_words,
    sha256,
    read_documents,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows, rows

PASSAGES_STRATEGY = st.lists(
    st.lists(st.integers(1, 4), min_size=1, max_size=12), min_size=1, max_size=8
)


def brute_force(records, window=20):
    seen, results = set(), []
    for doc_id, text in sorted(
        records, key=lambda r: (r[0] is None, r[0] or 0, r[1] or "")
    ):
        words, removed = tokenize(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        deduplicated_text = " ".join(
            word for position, word in enumerate(words) if position not in removed
        )
        results.append((doc_id, len(words), len(removed), deduplicated_text))
    return results


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.just(7), min_size=1, max_size=200))
def test_wavelet_tree_counts_occurrences(values):
    symbols = np.unique(values, return_inverse=True)[1]
    tree = WaveletTree(symbols, np.bincount(symbols))
    positions = np.arange(len(symbols) + 1)
    for symbol in set(symbols):
        ranks = tree.rank(np.full(len(positions), symbol), positions[None])[0]
        assert ranks.tolist() == [0, *np.cumsum(symbols == symbol)]


@settings(deadline=None, database=None)
@given(PASSAGES_STRATEGY)
def test_matching_statistics_against_earlier_text(passages):
    text = np.unique(
        [s for passage in passages for s in (*passage, 0)], return_inverse=True
    )[1]
    ends = np.flatnonzero(text) + 1
    max_lengths = np.array(
        [length + 1 for passage in passages for length in range(len(passage))]
    )
    text_bytes = bytes(text.tolist())
    expected = [
        max(
            n
            for n in range(max_length + 1)
            if text_bytes[end - n : end] in text_bytes[: end - 1]
        )
        for end, max_length in zip(ends, max_lengths, strict=True)
    ]
    assert (
        FMIndex(text).matching_statistics(text, ends, max_lengths, ends).tolist()
        == expected
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = [
        (*row[:3], sha256(row[3])) for row in brute_force(read_documents(sample_dir))
    ]
    assert_rows(queries.repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    ("window", "plan"),
    [
        (20, {}),
        (20, {"block_bytes": 9_000, "shard_bytes": 900, "passages_per_anchor": 4}),
        (6, {"shard_bytes": 300}),
        (1, {}),
    ],
)
def test_handles_edge_case_rows_and_shared_passages(spark, window, plan):
    rng = random.Random(1)
    shared = generate_words("shared", 80)
    overlapping = [
        generate_words(n, 9)
        + shared[(start := rng.randrange(60)) : start + rng.randrange(15, 45)]
        for n in range(60)
    ]
    periodic = [
        ["same"] * 21,
        ["up", "down"] * 11,
        generate_words("a", 19) * 2,
        generate_words("b", 20) * 2,
    ]
    small_vocab_texts = [generate_words(n, 150, vocabulary=2) for n in range(6)]
    records = assign_ids(
        [
            *EDGE_CASE_TEXTS,
            *overlapping,
            *periodic,
            *small_vocab_texts,
            shared[:19],
            shared[:19],
        ]
    )
    records += [records[10], (None, " ".join(shared)), (-1, "\t".join(shared[50:]))]
    deduplicated_df = remove_repeated_passages(
        documents(spark, records), window, **plan
    )
    assert_rows(deduplicated_df.drop("removed"), brute_force(records, window))


def test_reports_removed_spans_with_conflicting_columns(spark):
    docs = documents(spark, [(1, "a b c d"), (2, "x a b c y b c d")])
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(docs, "block", "anchor"), window=3
    )
    spans = [{"start": 1, "end": 4}, {"start": 5, "end": 8}]
    assert rows(deduplicated_df.filter("doc_id = 2")) == [(2, 8, 6, spans, "x y")]


def test_empty_table(spark):
    assert rows(remove_repeated_passages(documents(spark, []))) == []
