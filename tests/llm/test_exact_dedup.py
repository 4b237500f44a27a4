import re
from collections import defaultdict

import pytest

from marketlake import runtime
from marketlake.llm import queries
from marketlake.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    sha256,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows

RESULT_COLUMNS = ["doc_id", "keep_id", "group_size", "kept"]


def normalize_text(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def brute_force(records):
    groups = defaultdict(list)
    for doc_id, text in records:
        groups[normalize_text(text)].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    keep_ids = {
        key: min(group, key=lambda rank: rank[:3])[3] for key, group in groups.items()
    }
    dedup_keys = [(doc_id, normalize_text(text)) for doc_id, text in records]
    return [
        (doc_id, keep_ids[key], len(groups[key]), doc_id == keep_ids[key])
        for doc_id, key in dedup_keys
    ]


def test_query_matches_brute_force(spark, sample_dir):
    records = read_documents(sample_dir)
    digests = [(sha256(normalize_text(text)),) for _, text in records]
    expected = [
        row + digest for row, digest in zip(brute_force(records), digests, strict=True)
    ]
    assert_rows(queries.exact_copies(spark, sample_dir), expected)


@pytest.mark.parametrize("plan", [{}, {"bucket_bytes": 20_000, "first_digit_bytes": 3}])
def test_handles_edge_cases_and_skew_at_every_bucket_level(spark, plan):
    prefix = "é" * 500
    skewed_texts = (
        ["abc"] * 250
        + ["ab"] * 90
        + [f"{prefix} {n % 7}" for n in range(90)]
        + [prefix, "abcd"]
    )
    length_cases = ["😀 😀", "😀😀   ", " 😀 😀 ", "a b", "x" * 69_999 + "y"]
    records = assign_ids(
        [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *skewed_texts, *length_cases]
    )
    records += [records[3], (None, "one"), (None, "nameless"), (-5, "a b")]
    marked_df = mark_exact_duplicates(documents(spark, records), **plan)
    assert_rows(marked_df.select(RESULT_COLUMNS), brute_force(records))


def test_handles_skewed_buckets_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", -1)
    records = assign_ids(["flood"] * 300 + ["other", "o ther"])
    assert_rows(
        mark_exact_duplicates(documents(spark, records)).select(RESULT_COLUMNS),
        brute_force(records),
    )


def test_drop_preserves_columns_and_deduplicates_identical_rows(spark):
    records = [(1, "a b"), (1, "a b"), (2, "ab"), (3, None), (4, "c")]
    records += [(None, "d"), (None, "d"), (None, "e"), (None, "e")]
    docs = with_conflicting_columns(documents(spark, records), "kept", "digit", "row")
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(1, "a b"), (3, None), (4, "c"), (None, "d"), (None, "e")]
    assert_rows(
        deduplicated_df, [(*row, "mine", "mine", "mine", 7) for row in expected]
    )
    assert mark_exact_duplicates(docs).columns.count("kept") == 1


def test_empty_table(spark):
    assert rows(mark_exact_duplicates(documents(spark, []))) == []
