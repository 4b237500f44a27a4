"""Pairwise correlation of two blocks of return series within a single task.

Each tile of the correlation matrix is computed with a few matrix products, and the task emits only
the requested results. The full set of ticker pairs is never materialized as rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.operators.graph import find_component_roots
from marketlake.runtime import register_module_by_value

register_module_by_value(__name__)

DECIMAL_PLACES = 4

# Below this fraction of the raw sum of squares, catastrophic cancellation makes a variance unreliable.
_CANCELLATION_TOLERANCE = 1e-6


@dataclass(frozen=True)
class CorrelationTile:
    """Correlations between the ``rows`` tickers and the ``columns`` tickers, both sorted by name.

    Pairs that are not comparable are NaN. When a block is correlated with itself, everything on
    and below the diagonal is also NaN.
    """

    rows: np.ndarray
    columns: np.ndarray
    shared_days: np.ndarray
    correlation: np.ndarray


def correlate(series: pa.Table, min_shared_days: int) -> CorrelationTile:
    """Correlate the series flagged ``is_row`` with those flagged ``is_column`` on shared days."""
    series = series.sort_by("ticker")
    rows = series.filter(series["is_row"])
    columns = series.filter(series["is_column"])
    calendar = np.intersect1d(
        _flatten_column(rows, "days"), _flatten_column(columns, "days")
    )
    x, x_raw, has_x = _align_to_calendar(rows, calendar)
    y, y_raw, has_y = _align_to_calendar(columns, calendar)

    shared_days = has_x @ has_y.T
    comparable = shared_days >= min_shared_days
    if len(rows) == len(columns) == len(series):
        comparable = np.triu(comparable, 1)

    with np.errstate(all="ignore"):
        sum_x, sum_y = x @ has_y.T, has_x @ y.T
        sum_sq_x = (x * x) @ has_y.T
        sum_sq_y = has_x @ (y * y).T
        sq_dev_x = sum_sq_x - sum_x**2 / shared_days
        sq_dev_y = sum_sq_y - sum_y**2 / shared_days
        correlation = (x @ y.T - sum_x * sum_y / shared_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
        is_stable = (sq_dev_x > _CANCELLATION_TOLERANCE * sum_sq_x) & (
            sq_dev_y > _CANCELLATION_TOLERANCE * sum_sq_y
        )
        needs_two_pass = comparable & ~is_stable
        for row in np.flatnonzero(needs_two_pass.any(axis=1)):
            correlation[row, needs_two_pass[row]] = _two_pass_correlation(
                x_raw[row], y_raw[needs_two_pass[row]]
            )

    correlation = np.where(comparable, correlation.round(DECIMAL_PLACES) + 0.0, np.nan)
    tickers = (block["ticker"].to_numpy() for block in (rows, columns))
    return CorrelationTile(*tickers, shared_days.astype(np.int64), correlation)


def closest_peers(tile: CorrelationTile, count: int) -> pa.Table:
    """Return each ticker's ``count`` most correlated peers on the opposite axis of the tile."""
    transposed = CorrelationTile(
        tile.columns, tile.rows, tile.shared_days.T, tile.correlation.T
    )
    return pa.concat_tables(_top_k_per_row(view, count) for view in (tile, transposed))


def strong_pairs(tile: CorrelationTile, threshold: float) -> pa.Table:
    """Return the pairs whose absolute correlation is at least ``threshold``."""
    return _cells_to_table(tile, *np.nonzero(np.abs(tile.correlation) >= threshold))


def linked_groups(tile: CorrelationTile, threshold: float) -> pa.Table:
    """Return each linked ticker's degree (``links``) and connected component ``root`` in the tile."""
    tickers, node_ids = np.unique(
        np.concatenate([tile.rows, tile.columns]), return_inverse=True
    )
    row_idx, col_idx = np.nonzero(tile.correlation >= threshold)
    src = node_ids[row_idx]
    dst = node_ids[len(tile.rows) + col_idx]
    degrees = np.bincount(np.concatenate([src, dst]), minlength=len(tickers))
    roots = tickers[find_component_roots(len(tickers), src, dst)]
    components = pa.table(
        {"ticker": _text(tickers), "root": _text(roots), "links": degrees}
    )
    return components.filter(degrees > 0)


def _flatten_column(series: pa.Table, column: str) -> np.ndarray:
    return pc.list_flatten(series[column]).to_numpy()


def _align_to_calendar(
    series: pa.Table, calendar: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Build ticker-by-day matrices of centred returns, raw returns and a 1/0 presence mask.

    Missing values are 0 in the centred matrix and NaN in the raw matrix.
    """
    ticker_idx = np.repeat(
        np.arange(len(series)), pc.list_value_length(series["days"]).to_numpy()
    )
    days = _flatten_column(series, "days")
    in_calendar = np.isin(days, calendar)
    raw = np.full((len(series), len(calendar)), np.nan)
    raw[ticker_idx[in_calendar], np.searchsorted(calendar, days[in_calendar])] = (
        _flatten_column(series, "returns")[in_calendar]
    )
    present = np.isfinite(raw)
    return _mean_centre(raw, present), raw, present.astype(float)


def _mean_centre(values: np.ndarray, present: np.ndarray) -> np.ndarray:
    values = np.where(present, values, 0.0)
    means = values.sum(axis=1, keepdims=True) / np.maximum(
        present.sum(axis=1, keepdims=True), 1
    )
    return np.where(present, values - means, 0.0)


def _two_pass_correlation(x: np.ndarray, ys: np.ndarray) -> np.ndarray:
    """Correlate ``x`` with each series in ``ys``, centring each pair on its shared days only.

    The result is NaN if either series is constant. Each series is first shifted by one of its own
    values so that equal returns become exact zeros.
    """
    shared_mask = np.isfinite(x) & np.isfinite(ys)
    first_idx = shared_mask.argmax(axis=1)[:, None]
    dx = _mean_centre(x - x[first_idx], shared_mask)
    dy = _mean_centre(ys - np.take_along_axis(ys, first_idx, axis=1), shared_mask)
    return (dx * dy).sum(axis=1) / np.sqrt(
        (dx * dx).sum(axis=1) * (dy * dy).sum(axis=1)
    )


def _top_k_per_row(tile: CorrelationTile, count: int) -> pa.Table:
    width = len(tile.columns)
    sort_key = np.arange(width) - np.rint(tile.correlation * 10**DECIMAL_PLACES) * width
    top_k_mask = np.isfinite(sort_key)
    if width > count:
        top_k_mask &= ~(
            sort_key > np.partition(sort_key, count - 1, axis=1)[:, [count - 1]]
        )
    return _cells_to_table(tile, *np.nonzero(top_k_mask))


def _cells_to_table(
    tile: CorrelationTile, row_idx: np.ndarray, col_idx: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "ticker": _text(tile.rows[row_idx]),
            "peer": _text(tile.columns[col_idx]),
            "shared_days": tile.shared_days[row_idx, col_idx],
            "correlation": tile.correlation[row_idx, col_idx],
        }
    )


def _text(values: np.ndarray) -> pa.Array:
    return pa.array(values, pa.string())
