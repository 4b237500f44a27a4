"""Top-k selection, overall and per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, xxhash64

from marketlake.operators.skew import SALT_COLUMN, join_lookup, salt_bucket_count
from marketlake.runtime import materialize_with_metrics

ROWS_PER_RANKING_TASK = 200_000

Order = Sequence[Column | str]


def top_n_rows(
    rows: DataFrame, order: Order, limit: int, place: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows overall, ranked from 1 in the column named by ``place``.

    Each task keeps a heap of ``limit`` rows, so only the top rows reach the unpartitioned window.
    """
    top_rows = rows.orderBy(*order).limit(limit)
    return top_rows.withColumn(place, row_number().over(Window.orderBy(*order)))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, place: str = "rank"
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1 in the column named by ``place``.

    Use this for groups of bounded size, such as one row per day, or for a small limit, which Spark
    applies in every task before the shuffle. Otherwise use :func:`top_per_large_group`.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return rows.withColumn(place, row_number().over(window)).filter(
        f"{place} <= {limit}"
    )


def top_per_large_group(
    rows: DataFrame, keys: Sequence[str], order: Order, limit: int, place: str = "rank"
) -> DataFrame:
    """Apply :func:`top_per_group` to groups of any size, first per salt bucket and then per group.

    The salt is derived from the input partition id, so large runs of identical rows are split too.
    """
    salted = rows.withColumn(
        SALT_COLUMN, spark_partition_id() % salt_bucket_count(rows)
    )
    candidates = top_per_group(salted, [*keys, SALT_COLUMN], order, limit, place).drop(
        SALT_COLUMN, place
    )
    return top_per_group(candidates, keys, order, limit, place)


def latest_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    date_col: Column,
    order: Order,
    limit: int,
    place: str = "rank",
    rows_per_task: int = ROWS_PER_RANKING_TASK,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Return the latest ``limit`` rows per group, like :func:`top_per_group` but for any limit.

    ``order`` must start with ``date_col`` descending. Daily counts determine each group's cutoff
    date first, so older rows are never shuffled or sorted. To skip that scan, pass a precomputed
    ``count`` per group and date as ``counts``. Keys and dates must not be null.
    """
    dated = rows.withColumn("_day", date_col)
    if counts is None:
        daily_counts = dated.groupBy(*keys, "_day").count()
    else:
        daily_counts = counts.withColumn("_day", date_col)
    running_total = F.sum("count").over(Window.partitionBy(*keys).orderBy(desc("_day")))
    cumulative_counts = daily_counts.withColumn("_kept", running_total)
    cutoff_days = cumulative_counts.filter(
        f"_kept >= {limit} AND _kept - count < {limit}"
    )
    cutoffs, metrics = materialize_with_metrics(
        cutoff_days.select(*keys, col("_day").alias("_oldest"), "_kept"),
        most=F.max("_kept"),
    )
    hashed = dated.withColumn("_spread", xxhash64(*rows.columns))
    with_cutoffs = join_lookup(hashed, cutoffs, keys, "_spread", "left")
    recent = with_cutoffs.filter("_oldest IS NULL OR _day >= _oldest").select(
        *rows.columns
    )
    select_top = (
        top_per_large_group if (metrics["most"] or 0) > rows_per_task else top_per_group
    )
    return select_top(recent, keys, order, limit, place)


def rerank_oldest_first(
    ranked: DataFrame, keys: Sequence[str], place: str
) -> DataFrame:
    """Reverse the newest-first ranks of a top-k selection into chronological order for charts."""
    max_rank = F.max(place).over(Window.partitionBy(*keys))
    return ranked.withColumn(place, max_rank - col(place) + 1)


def clamp_limit(limit: int, max_limit: int) -> int:
    """Clamp a user-supplied row limit to the range 1 to ``max_limit``."""
    return max(1, min(limit, max_limit))
