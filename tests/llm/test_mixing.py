import math
from collections import Counter

import pytest

from marketlake.llm import queries
from marketlake.llm.mixing import (
    cyclic_weights,
    explode_copies,
    weights_by_source,
    plan_mix,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, tokenize
from tests.support import assert_rows, make_df, rows, read_records

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_targets(sizes):
    """Compute per-source targets, redistributing the excess until none exceeds its cap."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    capped = {}
    while True:
        uncapped = [name for name in names if name not in capped]
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        newly_capped = {
            name: 3.0 * sizes[name]
            for name in uncapped
            if scale * weights[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {name: scale * weights[name] for name in uncapped}
        capped |= newly_capped


def expected_plan(records):
    sizes = Counter()
    for _, text, source in records:
        sizes[source] += len(tokenize(text))
    targets = compute_targets(sizes)
    return [
        (i, len(tokenize(text)), sizes[name], targets[name])
        for i, text, name in records
    ]


def test_query_meets_targets_and_is_deterministic(spark, sample_dir):
    input_rows = read_records(sample_dir, "documents")
    records = [(row["doc_id"], row["text"], row["source"]) for row in input_rows]
    mixture_df = queries.source_mixture(spark, sample_dir)
    assert_rows(mixture_df.drop("taken", "copies"), expected_plan(records))
    sampled_words = Counter()
    for _, size, source_size, target, words, copies in rows(mixture_df):
        assert (
            copies - math.floor(target / source_size) in (0, 1)
            and words == size * copies
        )
        sampled_words[source_size, target] += words
    assert all(
        words == pytest.approx(target, rel=0.1)
        for (_, target), words in sampled_words.items()
    )
    assert rows(queries.source_mixture(spark, sample_dir)) == rows(mixture_df)


def test_caps_cascade_across_edge_case_sources(spark):
    sizes = {"Z": 900, "a": 2, "": 10, "😀": 150, "￿": 60, None: 30, "empty": 0}
    records = [(n, "w " * size, name) for n, (name, size) in enumerate(sizes.items())]
    records += [(20 + n, text, "Z") for n, text in enumerate(EDGE_CASE_TEXTS[:-1])]
    records += [records[0], (None, "no id", None)]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, records), "size", "rate", "seed"
    )
    plan_df = plan_mix(docs, cyclic_weights([1, 2, 3]))
    assert_rows(
        plan_df.select("doc_id", "size", "source_size", "target"),
        expected_plan(records),
    )
    assert all(
        copies <= 3 and rate == "mine"
        for copies, rate in rows(plan_df, "copies", "rate")
    )


def test_fractional_rate_is_probability_of_extra_copy(spark):
    docs = spark.range(9_000).selectExpr(
        "id AS doc_id", "'w' AS text", "string(id % 3) AS source"
    )
    plan_df = plan_mix(docs, weights_by_source({"0": 3, "1": 1}), seeds_tried=1)
    counts = Counter(rows(explode_copies(plan_df), "source", "copy"))
    assert counts.keys() == {("0", 1), ("0", 2), ("0", 3), ("1", 1)}
    assert counts["0", 1] == counts["0", 2] == 3_000
    assert (counts["0", 3], counts["1", 1]) == pytest.approx((750, 2_250), abs=80)


def test_documents_with_null_ids_are_sampled_independently(spark):
    docs = spark.range(4_000).selectExpr(
        "bigint(NULL) AS doc_id", "concat('w', id) AS text", "string(id % 2) AS source"
    )
    counts = Counter(
        rows(
            explode_copies(plan_mix(docs, weights_by_source({"0": 3, "1": 1}))),
            "source",
        )
    )
    assert counts == pytest.approx({("0",): 3_000, ("1",): 1_000}, abs=40)


@pytest.mark.parametrize("records", [[], [(1, None, None), (2, "", "a")]])
def test_input_without_words_yields_empty_mix(spark, records):
    assert (
        rows(
            explode_copies(
                plan_mix(make_df(spark, DOCUMENT_SCHEMA, records), cyclic_weights([1]))
            )
        )
        == []
    )
