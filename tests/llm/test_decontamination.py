from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import arrays, queries
from marketlake.llm.decontamination import drop_contaminated, find_contamination
from marketlake.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    get_physical_plan,
    generate_words,
    sha256,
    read_documents,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows, make_df, rows, read_records

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id long, text string"
SYMBOL_STRATEGY = st.integers(0, 2)


def brute_force(records, items):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize(text, True, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[tuple(words[start : start + 10])].add(item_id)
    lengths, results = set(map(len, ngram_index)), []
    for doc_id, text in records:
        words = tokenize(text, True, WORD_PATTERN)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids - {None}
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids)),
            )
        )
    return results


@settings(deadline=None, database=None)
@given(st.integers(1, 8), st.data())
def test_search_finds_every_occurrence(min_length, data):
    pattern_strategy = st.lists(
        SYMBOL_STRATEGY, min_size=min_length, max_size=min_length + 3
    )
    patterns = data.draw(st.lists(pattern_strategy, min_size=1, max_size=6))
    segments = data.draw(
        st.lists(st.sampled_from(patterns) | st.lists(SYMBOL_STRATEGY), max_size=40)
    )
    text = sum(segments, [])
    lengths = np.array([len(pattern) for pattern in patterns])
    matcher = WuManber(
        np.concatenate(patterns), arrays.lengths_to_offsets(lengths)[:-1], lengths
    )
    assert sorted(zip(*matcher.search(np.array(text, int)), strict=True)) == [
        (start, pattern_index)
        for start in range(len(text))
        for pattern_index, pattern in enumerate(patterns)
        if text[start : start + len(pattern)] == pattern
    ]


def test_query_matches_brute_force_without_shuffle(spark, sample_dir):
    items = [
        (row["item_id"], row["text"]) for row in read_records(sample_dir, "benchmark")
    ]
    overlap_df = queries.benchmark_overlap(spark, sample_dir)
    assert_rows(
        overlap_df,
        [
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                sha256(",".join(item_ids)),
                n_hit > 0,
            )
            for doc_id, n_words, n_hit, item_ids in brute_force(
                read_documents(sample_dir), items
            )
        ],
    )
    assert "Exchange" not in get_physical_plan(overlap_df)


@pytest.mark.parametrize("bytes_per_pass", [2**20, 400])
def test_handles_edge_case_items_and_documents(spark, bytes_per_pass):
    item = generate_words("item", 40)
    texts = [
        item,
        item[5:25],
        "Short, ÄÖ!",
        "one",
        "ab " * 12,
        generate_words(1, 30, 2),
        item[:7],
        "?!",
    ]
    items = (
        assign_ids([*texts, None, ""], first=8)
        + [(None, "nul byte"), (8, "no break")] * 2
    )
    overlapping_texts = [
        generate_words(n, 5) + item[n : n + 8 + n % 5] for n in range(25)
    ]
    split_match_texts = [item[20:26], item[26:32]]
    other_texts = [
        "SHORT_ÄÖ short äö",
        "-".join(item).upper(),
        generate_words(2, 3_000, 2),
    ]
    records = (
        assign_ids(
            [*EDGE_CASE_TEXTS, *overlapping_texts, *split_match_texts, *other_texts]
        )
        + [(None, "one")] * 2
    )
    docs = make_df(spark, "doc_id long, text string", records).coalesce(1)
    result_df = find_contamination(
        docs, make_df(spark, ITEM_SCHEMA, items), bytes_per_pass=bytes_per_pass
    )
    assert_rows(
        result_df.select("doc_id", "n_words", "n_hit", "items"),
        brute_force(records, items),
    )


def test_reports_match_spans_and_preserves_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, [(1, "x a b y"), (2, "b a")]), "n_hit", "found"
    )
    benchmark = make_df(spark, ITEM_SCHEMA, [(1, "a b")])
    hits = rows(find_contamination(docs, benchmark), "doc_id", "hits", "found")
    assert hits == [(1, [{"start": 1, "end": 3}], "mine"), (2, [], "mine")]
    assert rows(drop_contaminated(docs, benchmark)) == [(2, "b a", "mine", "mine", 7)]


def test_empty_tables(spark):
    assert (
        rows(
            find_contamination(
                documents(spark, []), make_df(spark, ITEM_SCHEMA, [(1, "a")])
            )
        )
        == []
    )
    empty_benchmark = make_df(spark, ITEM_SCHEMA, [])
    assert rows(drop_contaminated(documents(spark, [(1, "a")]), empty_benchmark)) == [
        (1, "a")
    ]
