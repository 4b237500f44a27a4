"""Correlation of recent returns across the whole market.

Two tickers are comparable if they have enough overlapping dates and neither is constant on them.
Tickers are partitioned into blocks of bounded size. Each pair of blocks that could contain a
comparable pair forms a tile, processed by one task; see :mod:`marketlake.operators.tiles`.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    least,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    unix_date,
    xxhash64,
)

from marketlake.functions.stats import varies
from marketlake.operators.graph import connected_components
from marketlake.operators.ranking import top_per_group
from marketlake.operators.skew import shuffle_partition_count, with_group_stats
from marketlake.operators.tiles import (
    CorrelationTile,
    closest_peers,
    correlate,
    linked_groups,
    strong_pairs,
)
from marketlake.runtime import (
    create_local_dataframe,
    materialize,
    materialize_with_metrics,
    register_module_by_value,
)
from marketlake.schemas import INT, struct_of

register_module_by_value(__name__)

MIN_SHARED_DAYS = 30
STRONG_CORRELATION = 0.8
BLOCK_TICKERS = 1_024
MIN_BLOCKS = 4

# LSH hashes each series in four-week sliding windows with a two-week stride, so two series that
# overlap by a month share nearly a full window. Weekends are down-weighted because they would
# otherwise separate a cryptocurrency from a stock that it tracks on weekdays.
WINDOW_DAYS = 28
WINDOW_STRIDE = 14
WEEKEND_WEIGHT = 0.25
BUCKET_TICKERS = 256
MIN_HASH_BITS = 2

_PAIR_SCHEMA = "ticker string, peer string, shared_days long, correlation double"


def find_top_peers(
    recent_returns: DataFrame,
    num_peers: int = 5,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find each ticker's most correlated peers by exact market-wide search, breaking ties by name."""
    tiles = _build_all_pair_tiles(
        *_materialize_series(recent_returns, min_shared_days),
        min_shared_days,
        block_tickers,
    )
    candidates = _apply_per_tile(
        tiles, min_shared_days, partial(closest_peers, count=num_peers), _PAIR_SCHEMA
    )
    ranked = top_per_group(
        candidates, ["ticker"], [desc("correlation"), "peer"], num_peers
    )
    return ranked.select("ticker", "rank", "peer", "shared_days", "correlation")


def cluster_by_correlation(
    recent_returns: DataFrame,
    threshold: float = STRONG_CORRELATION,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Assign every ticker to its connected component in the graph of strong positive correlations.

    Each tile emits its local components and node degrees instead of individual edges, so a highly
    correlated market does not cause a quadratic shuffle.
    """
    series, count = _materialize_series(recent_returns, min_shared_days)
    tile_components = materialize(
        _apply_per_tile(
            _build_all_pair_tiles(series, count, min_shared_days, block_tickers),
            min_shared_days,
            partial(linked_groups, threshold=threshold),
            "ticker string, root string, links long",
        )
    )
    components = connected_components(
        tile_components.selectExpr("ticker AS a", "root AS b")
    )
    assignments = (
        series.select("ticker")
        .join(components.withColumnRenamed("node", "ticker"), "ticker", "left")
        .join(
            tile_components.groupBy("ticker").agg(F.sum("links").alias("links")),
            "ticker",
            "left",
        )
        .selectExpr(
            "ticker",
            "coalesce(component, ticker) AS component",
            "nvl(links, 0) AS links",
        )
    )
    return with_group_stats(
        assignments,
        ["component"],
        "ticker",
        cluster_id=F.min("ticker"),
        cluster_size=F.count("*"),
    ).select("ticker", "cluster_id", "cluster_size", "links")


def find_correlated_pairs_approx(
    recent_returns: DataFrame,
    threshold: float = STRONG_CORRELATION,
    miss_rate: float = 0.05,
    bits: int | None = None,
    min_shared_days: int = MIN_SHARED_DAYS,
    block_tickers: int = BLOCK_TICKERS,
) -> DataFrame:
    """Find strongly correlated or anticorrelated pairs using locality-sensitive hashing (LSH).

    A few false negatives are possible, but there are no false positives.

    Only tickers that share a random-hyperplane hash bucket are compared (Charikar,
    "Similarity estimation techniques from rounding algorithms", 2002). By default the number of
    hash ``bits`` grows with the ticker count, which keeps the cost well below quadratic. The number
    of hash tables is chosen so that a pair exactly at the threshold is missed at ``miss_rate`` in a
    single window, which is all the minimum overlap provides. Longer overlaps are missed far less often.
    """
    series, count = _materialize_series(recent_returns, min_shared_days)
    bits = bits or max((count // BUCKET_TICKERS).bit_length(), MIN_HASH_BITS)
    tiles = _build_lsh_tiles(
        series, bits, _required_hash_tables(bits, threshold, miss_rate), block_tickers
    )
    return (
        _apply_per_tile(
            tiles,
            min_shared_days,
            partial(strong_pairs, threshold=threshold),
            _PAIR_SCHEMA,
        )
        .groupBy(
            least("ticker", "peer").alias("ticker_a"),
            greatest("ticker", "peer").alias("ticker_b"),
        )
        .agg(F.max("correlation").alias("correlation"))
    )


def _materialize_series(
    recent_returns: DataFrame, min_shared_days: int
) -> tuple[DataFrame, int]:
    """Materialize ``days`` and ``returns`` arrays per ticker and count the ``usable`` series."""
    points = sort_array(
        collect_list(struct(unix_date("date").alias("day"), "return_pct"))
    )
    series, metrics = materialize_with_metrics(
        recent_returns.groupBy("ticker").agg(
            points["day"].alias("days"),
            points["return_pct"].alias("returns"),
            ((F.count("*") >= min_shared_days) & varies("return_pct")).alias("usable"),
        ),
        usable=count_if("usable"),
    )
    return series, metrics["usable"]


def _build_all_pair_tiles(
    series: DataFrame, count: int, min_shared_days: int, block_tickers: int
) -> DataFrame:
    """Build tiles that cover every comparable pair exactly once.

    Series are range-partitioned into blocks by last date. This keeps each block's date range short
    and lets it skip blocks that end before any of its own series has ``min_shared_days`` days.
    """
    num_blocks = max(math.ceil(count / block_tickers), MIN_BLOCKS)
    partitioned = materialize(
        series.filter("usable")
        .repartitionByRange(num_blocks, array_max("days"), "ticker")
        .select("ticker", "days", "returns", spark_partition_id().alias("block"))
    )
    spans = sorted(
        partitioned.groupBy("block")
        .agg(F.min(col("days")[min_shared_days - 1]), F.max(array_max("days")))
        .collect()
    )
    last_days = [last_day for _, _, last_day in spans]
    block_ranges = [
        (block, spans[bisect_left(last_days, min_end_day)][0])
        for block, min_end_day, _ in spans
    ]
    grid = (
        create_local_dataframe(
            series.sparkSession, block_ranges, struct_of(row_block=INT, earliest=INT)
        )
        .selectExpr(
            "0L AS bucket", "row_block", "explode(sequence(earliest, row_block)) AS col"
        )
        .withColumnRenamed("col", "column_block")
        .withColumn(
            "block", expr("explode(array_distinct(array(row_block, column_block)))")
        )
    )

    # Prevent a broadcast join: Spark underestimates the grid, which is quadratic in the block count.
    return partitioned.join(grid.hint("shuffle_hash"), "block")


def _build_lsh_tiles(
    series: DataFrame, bits: int, num_tables: int, block_tickers: int
) -> DataFrame:
    """Build tiles covering the pairs in each LSH bucket, splitting large buckets into blocks."""

    @arrow_udf("array<long>")
    def compute_buckets(days: pa.Array, returns: pa.Array) -> pa.Array:
        return _hash_windows(days, returns, bits, num_tables)

    usable = series.filter("usable").drop("usable")
    hashed = materialize(
        usable.select(
            "ticker", explode(compute_buckets("days", "returns")).alias("bucket")
        )
    )
    return (
        with_group_stats(
            hashed, ["bucket"], "ticker", having="tickers > 1", tickers=F.count("*")
        )
        .join(usable, "ticker")
        .withColumn("blocks", ceil(col("tickers") / block_tickers))
        .withColumn("block", pmod(xxhash64("ticker", "bucket"), "blocks"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumn("row_block", greatest("block", "other"))
        .withColumn("column_block", least("block", "other"))
    )


def _required_hash_tables(bits: int, threshold: float, miss_rate: float) -> int:
    """Return the table count that caps the false negative rate at the threshold to ``miss_rate``."""
    collision_prob = 1 - math.acos(min(threshold, 0.99)) / math.pi
    return math.ceil(math.log(miss_rate, 1 - collision_prob ** (bits + 1)))


def _hash_windows(
    days: pa.Array, returns: pa.Array, bits: int, num_tables: int
) -> pa.Array:
    """Compute each series' LSH bucket for every hash table and non-empty window."""
    overlaps = np.arange(WINDOW_DAYS // WINDOW_STRIDE)
    series_idx = np.repeat(pc.list_parent_indices(days).to_numpy(), len(overlaps))
    day = days.flatten().to_numpy().astype(np.int64)[:, None]
    window_idx = (day // WINDOW_STRIDE - overlaps).ravel()
    day_offset = (day % WINDOW_STRIDE + overlaps * WINDOW_STRIDE).ravel()
    segments, segment_idx = np.unique(
        np.stack([series_idx, window_idx], axis=1), axis=0, return_inverse=True
    )
    values = np.nan_to_num(returns.flatten().to_numpy(), posinf=0.0, neginf=0.0)
    values = np.repeat(values, len(overlaps))
    vectors = np.zeros((len(segments), WINDOW_DAYS))
    vectors[segment_idx, day_offset] = (
        values
        - (np.bincount(segment_idx, values) / np.bincount(segment_idx))[segment_idx]
    )

    weights = np.where(
        np.is_busday(np.arange(WINDOW_DAYS).astype("M8[D]")), 1.0, WEEKEND_WEIGHT
    )
    hyperplanes = np.random.default_rng(0).standard_normal(
        (WINDOW_DAYS, num_tables * (bits + 1))
    )
    signs = ((vectors * weights) @ hyperplanes > 0).reshape(
        len(segments), num_tables, bits + 1
    )

    # XOR with the first sign bit so that a series and its negation hash to the same bucket.
    codes = (signs[:, :, 1:] ^ signs[:, :, :1]) @ (1 << np.arange(bits))
    buckets = ((segments[:, 1:] * num_tables + np.arange(num_tables)) << bits) + codes
    offsets = np.searchsorted(segments[:, 0], np.arange(len(days) + 1)) * num_tables
    return pa.ListArray.from_arrays(offsets.astype(np.int32), buckets.ravel())


def _apply_per_tile(
    tiles: DataFrame,
    min_shared_days: int,
    tile_fn: Callable[[CorrelationTile], pa.Table],
    schema: str,
) -> DataFrame:
    def process_tile(series: pa.Table) -> pa.Table:
        return tile_fn(correlate(series, min_shared_days))

    key = ["bucket", "row_block", "column_block"]
    axis_flags = ["block = row_block AS is_row", "block = column_block AS is_column"]
    members = tiles.selectExpr(*key, *axis_flags, "ticker", "days", "returns")

    # Tiles are small but compute-heavy, so fix the partition count to avoid size-based coalescing.
    return (
        members.repartition(shuffle_partition_count(tiles), *key)
        .groupBy(*key)
        .applyInArrow(process_tile, schema)
    )
