import datetime as dt
import itertools

import numpy as np
import pytest

from marketlake.operators import correlation
from marketlake.queries import prices
from tests.brute_force import components
from tests.support import DAY, assert_rows, make_df, rows, get_sql_rows


@pytest.fixture(scope="module")
def market():
    """Generate sector-correlated stock and coin returns with varied end dates, plus edge cases."""
    rng = np.random.default_rng(11)
    sector_returns = rng.standard_normal((12, 400))
    series = {}
    for index in range(150):
        day_offsets = range(rng.choice([0, 0, 0, 20, 70, 200]), 400)
        if index % 4:
            day_offsets = [
                days_ago
                for days_ago in day_offsets
                if (DAY - dt.timedelta(days_ago)).weekday() < 5
            ]
        beta = rng.choice([1, 1, -1])
        noise_std = rng.uniform(0.2, 0.7)
        returns = beta * sector_returns[index % 12] + rng.normal(0, noise_std, 400)
        series[f"T{index}"] = {
            days_ago: returns[days_ago]
            for days_ago in day_offsets[: rng.choice([29, 45, 90, 90])]
        }

    series["FLAT"] = dict.fromkeys(range(90), 0.1)
    series["FROZEN"] = {
        days_ago: 0.3 if days_ago < 85 else 1.0 for days_ago in range(90)
    }
    series["SPIKED"] = {
        days_ago: sector_returns[0, days_ago] if days_ago < 89 else 1e12
        for days_ago in range(90)
    }
    series |= {f"TWIN{n}": dict(enumerate(sector_returns[1, :90])) for n in range(8)}
    return series


@pytest.fixture(scope="module")
def recent(spark, market):
    records = [
        (ticker, DAY - dt.timedelta(int(days_ago)), float(value))
        for ticker, series in market.items()
        for days_ago, value in series.items()
    ]
    return make_df(spark, "ticker string, date date, return_pct double", records)


@pytest.fixture(scope="module")
def comparable(market):
    pair_stats = {}
    for ticker_a, ticker_b in itertools.permutations(market, 2):
        overlap = market[ticker_a].keys() & market[ticker_b].keys()
        x, y = (
            [market[ticker][days_ago] for days_ago in overlap]
            for ticker in (ticker_a, ticker_b)
        )
        if len(overlap) >= 30 and len(set(x)) > 1 and len(set(y)) > 1:
            pair_stats[ticker_a, ticker_b] = (
                len(overlap),
                round(float(np.corrcoef(x, y)[0, 1]), 4),
            )
    return pair_stats


def test_top_peers_match_brute_force_across_many_blocks(recent, market, comparable):
    sorted_pairs = sorted(
        comparable, key=lambda pair: (pair[0], -comparable[pair][1], pair[1])
    )
    expected = [
        (ticker, rank, pair[1], *comparable[pair])
        for ticker, pairs in itertools.groupby(sorted_pairs, key=lambda pair: pair[0])
        for rank, pair in zip(range(1, 6), pairs, strict=False)
    ]
    assert_rows(correlation.find_top_peers(recent, block_tickers=16), expected)


def test_clusters_match_brute_force_across_many_blocks(recent, market, comparable):
    edges = [pair for pair, (_, corr) in comparable.items() if corr >= 0.8]
    expected = [
        (ticker, min(cluster), len(cluster), sum(ticker == src for src, _ in edges))
        for cluster in components([*edges, *zip(market, market, strict=True)])
        for ticker in cluster
    ]
    assert_rows(correlation.cluster_by_correlation(recent, block_tickers=16), expected)


@pytest.mark.parametrize(("bits", "block_tickers"), [(2, 12), (5, 1_024)])
def test_lsh_has_high_recall_and_no_false_positives(
    recent, comparable, bits, block_tickers
):
    expected = {
        (a, b, r) for (a, b), (_, r) in comparable.items() if a < b and abs(r) >= 0.8
    }
    actual = rows(
        correlation.find_correlated_pairs_approx(
            recent, bits=bits, block_tickers=block_tickers
        )
    )
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)
    assert set(actual) <= expected


@pytest.mark.parametrize("bits", [None, 8, 10])
def test_lsh_finds_near_threshold_pairs_with_minimal_overlap(spark, bits):
    rng, records = np.random.default_rng(5), []
    for pair_id in range(200):
        days = (DAY - dt.timedelta(days_ago) for days_ago in range(pair_id % 14, 90))
        shared_days = [day for day in days if pair_id % 3 == 0 or day.weekday() < 5][
            : 30 + pair_id % 4
        ]
        samples = rng.standard_normal((len(shared_days), 2))
        returns_a, orthogonal_noise = np.linalg.qr(samples - samples.mean(axis=0))[0].T
        target_corr = rng.uniform(0.8001, 0.82) * rng.choice([1, -1])
        returns_b = (
            target_corr * returns_a + np.sqrt(1 - target_corr**2) * orthogonal_noise
        )
        prior_days = [shared_days[-1] - dt.timedelta(offset) for offset in range(1, 30)]
        prior_returns = rng.normal(0, returns_a.std(), len(prior_days))
        records += zip(
            itertools.repeat(f"{pair_id}a"),
            shared_days + prior_days,
            [*returns_a, *prior_returns],
        )
        records += zip(itertools.repeat(f"{pair_id}b"), shared_days, returns_b)
    returns_df = make_df(spark, "ticker string, date date, return_pct double", records)
    assert (
        correlation.find_correlated_pairs_approx(returns_df, bits=bits).count()
        >= 0.93 * 200
    )


def test_lsh_reaches_90_percent_recall_on_largest_sample(spark, data_root):
    pairs = get_sql_rows(f"{data_root}/sf0.1", "comparable_pairs")
    expected = {(a, b): r for a, b, _, r in pairs if a < b and abs(r) >= 0.8}
    actual = rows(prices.correlated_pairs_approx(spark, f"{data_root}/sf0.1"))
    assert len(actual) >= 0.9 * len(expected)
    assert all(expected[a, b] == pytest.approx(r) for a, b, r in actual)


def test_constant_series_has_no_peers_and_forms_singleton_cluster(recent):
    constant_df = recent.filter("ticker = 'FLAT'")
    assert rows(correlation.find_top_peers(constant_df)) == []
    assert rows(correlation.cluster_by_correlation(constant_df)) == [
        ("FLAT", "FLAT", 1, 0)
    ]
