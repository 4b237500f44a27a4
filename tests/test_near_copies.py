import itertools
import math
import random
import re
from fractions import Fraction

import pytest
from pyspark.sql.functions import concat_ws, format_string, lit, udf

from marketlake.operators import prefix_filter
from marketlake.operators.minhash import estimate_similar_pairs
from marketlake.operators.near_copies import NearDuplicateIndex
from marketlake.queries import cleaning
from tests.brute_force import components
from tests.support import assert_rows, make_df, rows, get_sql_rows

SCHEMA = "day int, id string, text string"


def shingles(text):
    tokens = re.findall(r"\w+", text.lower())
    return {
        tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
    } or set(tokens)


def compute_jaccard_similarities(texts):
    shingle_sets = sorted(
        (day, doc_id, shingles(text)) for day, doc_id, text in texts if shingles(text)
    )
    return {
        (day, left_id, right_id): Fraction(len(a & b), len(a | b))
        for (day, left_id, a), (other_day, right_id, b) in itertools.combinations(
            shingle_sets, 2
        )
        if day == other_day
    }


def find_expected_pairs(texts, threshold="0.8"):
    return {
        pair: j
        for pair, j in compute_jaccard_similarities(texts).items()
        if j >= Fraction(threshold)
    }


@pytest.fixture(scope="module")
def texts():
    """Generate truncated, extended and duplicated texts, with many pairs near 0.8 similarity."""
    rng = random.Random(3)
    documents = ["", "…", "Écu up", "UP, écu!", "ecu up", "a b c d", "a b c"]
    for length in (9, 14, 22, 40, 60):
        words = [f"w{rng.randrange(12)}" for _ in range(length)]
        for _ in range(60):
            trimmed_words = words[
                rng.randrange(length // 4) : length - rng.randrange(length // 4)
            ]
            documents.append(
                " ".join(trimmed_words + [f"x{rng.randrange(9)}"] * rng.randrange(3))
            )
    rng.shuffle(documents)
    return [
        (index % 2, f"id{index}", text)
        for index, text in enumerate(documents + documents[:9])
    ]


@pytest.fixture(scope="module", params=[10_000, 1], ids=["sparse", "crowded"])
def index(request, spark, texts):
    return NearDuplicateIndex(
        make_df(spark, SCHEMA, texts), ["day"], crowded_bucket=request.param
    )


@pytest.mark.parametrize("threshold", ["0.8", "0.5"])
def test_pairs_match_brute_force(spark, texts, threshold):
    expected = find_expected_pairs(texts, threshold)
    assert Fraction(threshold) in expected.values()
    pairs_df = NearDuplicateIndex(
        make_df(spark, SCHEMA, texts), ["day"], float(threshold)
    ).pairs()
    assert_rows(
        pairs_df, [(*pair, float(jaccard)) for pair, jaccard in expected.items()]
    )


def test_redundant_ids_reference_near_duplicate_with_smaller_id(index, texts):
    pairs = find_expected_pairs(texts)
    actual = rows(index.redundant_ids())
    assert [(day, doc_id) for day, doc_id, _ in actual] == sorted(
        {(day, b) for day, _, b in pairs}
    )
    assert all(
        (day, original_id, doc_id) in pairs for day, doc_id, original_id in actual
    )


def test_originals_are_near_duplicates_with_smallest_id(index, texts):
    original_ids = {
        (day, b): a for day, a, b in sorted(find_expected_pairs(texts), reverse=True)
    }
    assert_rows(
        index.originals(),
        [(*key, original_id) for key, original_id in original_ids.items()],
    )


def test_stories_match_connected_components(index, texts):
    pairs = find_expected_pairs(texts)
    duplicate_keys = {(day, b) for day, _, b in pairs}
    expected = [
        (*member, min(component)[1], len(component), member not in duplicate_keys)
        for component in components(((day, a), (day, b)) for day, a, b in pairs)
        for member in component
    ]
    assert_rows(index.stories(), expected)


def test_large_cluster_is_deduplicated_without_enumerating_pairs(spark):
    """Deduplicate 20,000 variants of a synthetic story without generating all 200 million pairs."""
    base_text = (
        "the same long story is told again and again with only a serial number added"
    )
    variants_df = spark.range(20_000).select(
        format_string("%05d", "id").alias("id"),
        concat_ws(" ", lit(base_text), "id").alias("text"),
    )
    index = NearDuplicateIndex(variants_df)
    assert rows(index.originals().groupBy("duplicate_of").count()) == [
        ("00000", 19_999)
    ]
    assert rows(
        index.stories().groupBy("story_id", "story_size", "survives").count()
    ) == [
        ("00000", 20_000, False, 19_999),
        ("00000", 20_000, True, 1),
    ]


def test_text_without_tokens_returns_no_rows(spark):
    index = NearDuplicateIndex(make_df(spark, SCHEMA, [(1, "a", "?")]), ["day"])
    assert rows(index.pairs()) == rows(index.originals()) == rows(index.stories()) == []


def test_minhash_estimates_approximate_exact_jaccard(spark, texts):
    exact = compute_jaccard_similarities(texts)
    estimates = {
        row[:3]: row[3]
        for row in rows(estimate_similar_pairs(make_df(spark, SCHEMA, texts), ["day"]))
    }
    similar_pairs = [pair for pair, jaccard in exact.items() if jaccard >= 0.9]

    assert all(0.8 <= estimate <= 1 for estimate in estimates.values())
    assert all(estimates[pair] == 1 for pair in similar_pairs if exact[pair] == 1)
    assert sum(pair not in estimates for pair in similar_pairs) <= 0.05 * len(
        similar_pairs
    )
    assert sum(exact[pair] < 0.6 for pair in estimates) <= 0.02 * len(estimates)
    assert sum(
        abs(exact[pair] - estimates[pair]) > 0.15 for pair in estimates
    ) <= 0.02 * len(estimates)


def test_minhash_finds_near_duplicate_bronze_headlines(spark, sample_dir):
    estimated_pairs = {
        row[:3] for row in rows(cleaning.near_duplicate_estimates(spark, sample_dir))
    }
    similar_pairs = {
        row[:3]
        for row in get_sql_rows(sample_dir, "near_duplicate_pairs")
        if row[3] >= 0.9
    }
    assert similar_pairs and len(similar_pairs - estimated_pairs) <= math.ceil(
        0.05 * len(similar_pairs)
    )


def test_bucket_join_runs_once_without_broadcast(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    joined_row_count = spark.sparkContext.accumulator(0)
    original_join = prefix_filter.bucket_join
    count_rows_udf = udf(
        lambda: joined_row_count.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        prefix_filter,
        "bucket_join",
        lambda *args: original_join(*args).filter(count_rows_udf()),
    )
    near_duplicates = [(0, "a", "a b c d e f g h"), (0, "b", "a b c d e f g h i")]
    edge_cases = [(0, "copy", "a b c d e f g h"), (0, "null", None), (0, "empty", "")]
    duplicates_df = NearDuplicateIndex(
        make_df(spark, SCHEMA, near_duplicates + edge_cases), ["day"]
    ).redundant_ids()
    assert rows(duplicates_df) == [(0, "b", "a"), (0, "copy", "a")]
    assert joined_row_count.value == 1
