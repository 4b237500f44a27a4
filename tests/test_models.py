import datetime as dt
import math
from types import SimpleNamespace

import numpy as np
import pytest

from marketlake.errors import NoInputError
from marketlake.models import next_return, pretrained, profiles
from marketlake.models.evaluation import evaluate_scorers
from marketlake.models.pretrained import onnx_scorer, with_model_sentiment
from marketlake.models.profiles import AXES, cluster_profiles
from marketlake.models.tone import ToneModel
from marketlake.plans.tone import HEADLINE_TONES, learn_tone
from marketlake.queries import models
from marketlake.sources.dataset import Dataset
from tests.support import (
    DAY,
    assert_rows,
    make_df,
    make_input_table,
    rows,
    get_sql_rows,
    read_records,
    story,
)

OBSERVATIONS_SCHEMA = (
    "tone double, log_headlines double, same_day_return double, next_return double"
)
SCORES_SCHEMA = "ticker string, " + ", ".join(f"{axis} double" for axis in AXES)


def test_next_return_model_matches_least_squares(spark, data_dir):
    daily_returns = get_sql_rows(data_dir, "daily_returns")
    returns = sorted((ticker, day, value) for day, ticker, value in daily_returns)
    next_returns = {
        a[:2]: b[2] for a, b in zip(returns, returns[1:], strict=False) if a[0] == b[0]
    }
    data = np.array(
        [
            (
                1,
                float(tone),
                math.log(count),
                same_day_return,
                next_returns[ticker, day],
            )
            for day, ticker, tone, count, _, _, same_day_return in get_sql_rows(
                data_dir, "news_sentiment_daily"
            )
            if tone is not None and (ticker, day) in next_returns
        ]
    )
    data = data[np.abs(data[:, 3:]).max(axis=1) <= 50]
    coefficients, (residual,), *_ = np.linalg.lstsq(data[:, :4], data[:, 4])
    r_squared = 1 - residual / (len(data) * data[:, 4].var())
    terms = zip(("intercept", *next_return.FEATURES), coefficients, strict=True)
    expected = [(term, value, len(data), r_squared) for term, value in terms]
    assert_rows(models.next_return_model(spark, data_dir), expected)


@pytest.mark.parametrize(
    "observed",
    [
        [],
        [(0.1, 0.0, 1.0, 2.0), (0.2, 1.0, 3.0, 1.0), (0.4, 0.5, 2.0, 0.0)],
        [(0.1 * n, 0.7, n * n, 1.0 / n) for n in range(1, 9)],
        [(0.1 * n, 3.0 * n + 1, n * n, 1.0 / n) for n in range(1, 9)],
    ],
    ids=["empty", "too few", "constant feature", "collinear"],
)
def test_rank_deficient_fit_returns_no_rows(spark, observed):
    assert rows(next_return.fit(make_df(spark, OBSERVATIONS_SCHEMA, observed))) == []


def test_constant_target_has_null_r_squared(spark):
    coefficients_df = next_return.fit(
        make_df(spark, OBSERVATIONS_SCHEMA, [(n, n**2, n**3, 0.3) for n in range(6)])
    )
    zero_coefficients = [(term, 0.0, 6, None) for term in next_return.FEATURES]
    assert_rows(coefficients_df, [("intercept", 0.3, 6, None), *zero_coefficients])


def test_profile_clusters_are_compact_and_match_nearest_centroids(spark, data_dir):
    scores = sorted(get_sql_rows(data_dir, "profile_scores"))
    assignments = rows(models.ticker_profile_clusters(spark, data_dir))
    tickers, labels, distances = zip(*assignments, strict=True)
    assert list(tickers) == [row[0] for row in scores]
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3, 4]

    points, labels = np.array([row[1:] for row in scores]), np.array(labels)
    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    distance_matrix = np.linalg.norm(points[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        distance_matrix[np.arange(len(points)), labels], abs=1e-9
    )
    assert np.mean(distance_matrix.argmin(axis=1) == labels) >= 0.98
    assert np.square(distances).sum() <= 0.45 * len(points) * points.var(axis=0).sum()

    shuffled_df = make_df(spark, SCORES_SCHEMA, scores[::-1]).repartition(5)
    assert_rows(
        cluster_profiles(shuffled_df),
        zip(tickers, labels.tolist(), distances, strict=True),
    )


@pytest.mark.parametrize(("different", "expected"), [(0, 0), (1, 1), (3, 3), (7, 5)])
def test_close_distinct_points_get_separate_clusters_up_to_limit(
    spark, different, expected
):
    scores = [
        (f"T{n}", 0.51 + n % different / 1e4, 0.1, 0.1, 0.1)
        for n in range(3 * different)
    ]
    assert (
        len(
            set(
                rows(cluster_profiles(make_df(spark, SCORES_SCHEMA, scores)), "cluster")
            )
        )
        == expected
    )


@pytest.mark.parametrize(("scale", "floor"), [("sf0.01", 0.7), ("sf0.1", 0.88)])
def test_tone_model_generalises_to_later_headlines(
    spark, lake, data_root, scale, floor
):
    labelled_df = Dataset(spark, f"{data_root}/{scale}").table("labelled_headlines")
    headlines = [
        "ACME misses estimates after the vote",
        "ACME raises guidance after the vote",
        None,
    ]
    stories = [story("ACME", DAY, text) for text in headlines * 2]
    silver_df = make_input_table(spark, "silver_records", stories)

    run = learn_tone(lake, labelled_df, dt.date(2025, 4, 1), silver_df)

    assert run.held_out_accuracy >= floor
    assert rows(lake.metrics.read(), "reading") == [(run.held_out_accuracy,)]
    tones = rows(
        spark.read.parquet(lake.table_path(HEADLINE_TONES)),
        "headline",
        "predicted_tone",
    )
    assert tones == [(headlines[0], "negative"), (headlines[1], "positive")]


def test_tone_model_handles_edge_case_labels(spark, awkward_dir):
    predictions = rows(models.headline_tone_model(spark, awkward_dir))
    assert [row[:2] for row in predictions] == [
        (n, n < 4) for n in (0, 1, 2, 4, 5, 6, 7, 9)
    ]
    assert predictions[0][2:] == predictions[1][2:] == predictions[4][2:]
    assert all(1 / 3 - 1e-9 <= confidence <= 1 for *_, confidence in predictions)


def test_tone_model_predicts_majority_label(spark):
    training_rows = [("gains", "negative")] * 8 + [("gains", "positive")] * 5
    labelled_df = make_df(spark, "headline string, tone string", training_rows)
    predictions_df = ToneModel.train(labelled_df).predict(labelled_df)
    assert set(rows(predictions_df, "predicted_tone")) == {("negative",)}


def test_clustering_converges_from_poor_initial_centroids(spark, monkeypatch):
    monkeypatch.setattr(
        profiles, "_seeds", lambda *_: np.outer(np.arange(5) / 200, [1, 0, 0, 0])
    )
    points = np.linspace(0, 1, 200)
    scores_df = make_df(
        spark, SCORES_SCHEMA, [(f"T{n:03}", x, 0, 0, 0) for n, x in enumerate(points)]
    )
    labels = np.array([cluster for _, cluster, _ in rows(cluster_profiles(scores_df))])
    centroids = np.array([points[labels == cluster].mean() for cluster in range(5)])
    assert np.mean(abs(points[:, None] - centroids).argmin(axis=1) == labels) >= 0.98


def test_tone_model_without_training_data_predicts_uniform_probabilities(spark):
    model = ToneModel.train(make_input_table(spark, "labelled_headlines", []))
    predictions_df = model.predict(make_df(spark, "headline string", [("anything",)]))
    assert_rows(predictions_df.select("confidence"), [(1 / 3,)])


def test_custom_scorer_scores_texts_in_bounded_batches(spark):
    def load_scorer():
        def score(texts):
            assert 0 < len(texts) <= 2
            return [(text.count("+") - text.count("-")) / 4 for text in texts]

        return score

    headlines_df = make_df(
        spark, "headline string", [(t,) for t in ["+++", None, "-" * 9, "", "+-", "+"]]
    )
    scored_df = with_model_sentiment(
        headlines_df.coalesce(1), load_scorer, batch_size=2
    )
    assert rows(scored_df) == [
        (None, None, "neutral"),
        ("", None, "neutral"),
        ("+", 0.25, "positive"),
        ("+++", 0.75, "positive"),
        ("+-", 0, "neutral"),
        ("-" * 9, -1, "negative"),
    ]


def test_onnx_scorer_does_not_truncate_long_text(monkeypatch):
    runtime, tokenizers = map(pytest.importorskip, ("onnxruntime", "tokenizers"))
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "up": 1, "down": 2}, "?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()

    def fake_run(_outputs, feed):
        assert feed["input_ids"].shape == feed["attention_mask"].shape
        assert feed["input_ids"].shape[1] <= 4
        return [
            np.array([[0, 0, 0], [50, 0, 0], [0, 50, 0]])[feed["input_ids"]].sum(axis=1)
        ]

    inputs = [SimpleNamespace(name=name) for name in ("input_ids", "attention_mask")]
    fake_session = SimpleNamespace(run=fake_run, get_inputs=lambda: inputs)
    monkeypatch.setattr(runtime, "InferenceSession", lambda *_: fake_session)
    score = onnx_scorer("model.onnx", tokenizer.to_str(), window=4)
    assert score(["up", " ", "x " * 11 + "down"]) == pytest.approx([1, 0, -1 / 3])


def test_pretrained_model_scores_identically_from_table_and_files(
    spark, sample_dir, tmp_path
):
    (model,) = read_records(sample_dir, "sentiment_model")
    paths = tmp_path / "supplied.onnx", tmp_path / "supplied.json"
    paths[0].write_bytes(model["network"])
    paths[1].write_text(model["tokenizer"], encoding="utf-8")
    model_config = model["labels"], model["max_tokens"]
    file_loader = pretrained.distribute_onnx_model(
        spark, *map(str, paths), *model_config
    )

    scored_df = models.pretrained_headline_sentiment(spark, sample_dir)
    assert rows(scored_df) == rows(
        with_model_sentiment(scored_df.select("headline"), file_loader)
    )
    assert scored_df.count() == len(get_sql_rows(sample_dir, "headline_sentiment"))
    with pytest.raises(NoInputError):
        pretrained.get_stored_onnx_loader(
            Dataset(spark, sample_dir).table("sentiment_model"), "other"
        )


def test_scorer_metrics_match_hand_computed_values(spark):
    label_pairs = [("positive", "positive")] * 3 + [
        ("positive", "negative"),
        ("negative", "negative"),
    ]
    label_pairs += [(None, "neutral"), ("neutral", "Neutral"), ("neutral", None)]
    labelled_df = make_df(spark, "headline string, tone string", label_pairs)
    scorers = {"parrot": lambda df: df.selectExpr("*", "headline AS sentiment_label")}
    assert rows(evaluate_scorers(labelled_df, scorers)) == [
        ("parrot", "negative", 2, 1, 0, 1, 0.5, 1.0, 0.8),
        ("parrot", "neutral", 0, 0, 0, 0, None, None, 0.8),
        ("parrot", "positive", 3, 3, 0, 0, 1.0, 0.75, 0.8),
    ]
    assert (
        rows(evaluate_scorers(labelled_df.limit(0), scorers), "judged", "accuracy")
        == [(0, None)] * 3
    )


def test_both_scorers_outperform_random_baseline(spark, sample_dir):
    report = rows(
        models.sentiment_scorer_accuracy(spark, sample_dir), "scorer", "accuracy"
    )
    assert len(report) == 6 and all(accuracy > 0.5 for _, accuracy in report)
