import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import queries
from marketlake.llm.near_dedup import (
    HammingIndex,
    _compute_minhash_signatures,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    generate_words,
    read_documents,
    with_conflicting_columns,
    tokenize,
)
from tests.support import assert_rows, rows


def get_shingles(text):
    words = tokenize(text, lower=True)
    return {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}


def brute_force(records):
    shingles = {doc_id: get_shingles(text) for doc_id, text in records}
    component = {doc_id: {doc_id} for doc_id in shingles}
    for (a, left), (b, right) in combinations(shingles.items(), 2):
        if 0 < 3 * max(len(left), len(right)) <= 4 * min(len(left), len(right)):
            if 7 * len(left & right) >= 3 * (len(left) + len(right)):
                component.update(
                    dict.fromkeys(merged := component[a] | component[b], merged)
                )
    return [
        (i, len(shingles[i]), min(component[i]), i == min(component[i]))
        for i, _ in records
    ]


def replace_random_words(words, seed, num_edits):
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [f"{seed}-{n}" if n in positions else word for n, word in enumerate(words)]


def test_query_matches_brute_force(spark, sample_dir):
    assert_rows(
        queries.near_copies(spark, sample_dir), brute_force(read_documents(sample_dir))
    )


@pytest.mark.parametrize("plan", [{}, {"docs_per_tile": 12, "links_per_task": 150}])
def test_handles_large_clusters_chains_and_borderline_pairs(spark, plan):
    base_words = generate_words("flood", 120)
    chain_words = generate_words("chain", 500)
    dense_cluster = [replace_random_words(base_words, n, n % 6) for n in range(70)]
    loosely_similar = [
        replace_random_words(generate_words("loose", 120), n, 2) for n in range(40)
    ]
    chain = [chain_words[start : start + 100] for start in range(0, 400, 10)]
    random.Random(0).shuffle(chain)
    borderline = [
        generate_words(n, 44)[:length] for n in range(20) for length in (44, 34 - n % 2)
    ]
    short_texts = [
        "Two words",
        "two\tWORDS",
        "two words more",
        "É",
        "é",
        "a b c d",
        "a b c d a",
    ]
    records = assign_ids(
        [
            *loosely_similar,
            *dense_cluster[::-1],
            *chain,
            *borderline,
            *short_texts,
            *EDGE_CASE_TEXTS * 2,
        ]
    )
    assert_rows(
        find_near_duplicates(documents(spark, records), **plan), brute_force(records)
    )


def test_finds_near_duplicates_with_distant_signatures(spark):
    """Check pairs with a similarity of exactly 0.75 that exceed the guaranteed Hamming distance."""
    index = HammingIndex()
    word_lists = ([f"{pair}w{n}" for n in range(44)] for pair in range(25_000))
    texts = pa.array(
        " ".join(words[:length]) for words in word_lists for length in (44, 34)
    )
    signatures = b"".join(
        _compute_minhash_signatures(5, index.length, texts).field("payload").to_pylist()
    )
    symbols = np.frombuffer(signatures, np.uint16).reshape(-1, 2, index.length)
    exceeds_distance = (symbols[:, 0] != symbols[:, 1]).sum(axis=1) > index.max_distance
    records = assign_ids(texts.filter(np.repeat(exceeds_distance, 2)).to_pylist())
    actual = rows(
        find_near_duplicates(documents(spark, records)), "doc_id", "component_id"
    )
    assert records and actual == [(n, n - n % 2) for n, _ in records]


@pytest.mark.parametrize(
    ("similarity", "chunk_size"), [(1, 5), (0.75, 5), (0.55, 4), (0.3, 2)]
)
def test_lower_similarity_uses_smaller_chunks(similarity, chunk_size):
    assert HammingIndex.for_similarity(similarity) == HammingIndex(
        120 // chunk_size, chunk_size
    )


def test_rejects_similarity_too_low_for_signature_length(spark):
    with pytest.raises(ValueError, match="longer signature"):
        find_near_duplicates(documents(spark, []), similarity=0.05)


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(6, 4, 0), HammingIndex(4, 7, 2)]
)
def test_signatures_within_max_distance_share_a_key(index):
    rng = np.random.default_rng(0)
    for _ in range(100):
        base_signature = rng.integers(
            0, 2**16, (index.chunks, index.chunk_size), np.uint16
        )
        # The worst case spreads the differences evenly, with one fewer in a single chunk.
        diff_mask = (
            rng.permuted(np.indices(base_signature.shape)[1], axis=1) <= index.errors
        )
        far_signature = base_signature ^ diff_mask
        diff_mask.flat[rng.choice(np.flatnonzero(diff_mask))] = False
        signatures = pa.array(
            [
                base_signature.tobytes(),
                (base_signature ^ diff_mask).tobytes(),
                far_signature.tobytes(),
            ]
        )
        base_keys, near_keys, far_keys = map(set, index.keys(signatures).to_pylist())
        assert base_keys & near_keys and not base_keys & far_keys
        assert index.within_distance(signatures)(0, np.array([1, 2])).tolist() == [
            True,
            False,
        ]


def test_drop_handles_duplicate_rows_null_ids_and_conflicting_columns(spark):
    expected = [(1, "a b c"), (1, "a b c"), (3, None), (4, None), (None, "a b c")]
    docs = documents(spark, [*expected, (2, "A b c"), (2, "A b c")])
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(docs, "kept", "payload", "component")
    )
    assert_rows(
        deduplicated_df, [(*row, "mine", "mine", "mine", 7) for row in expected]
    )


def test_empty_table(spark):
    assert rows(find_near_duplicates(documents(spark, []))) == []
