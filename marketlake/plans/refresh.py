"""Pipeline orchestration across the layers, from raw inputs to the warehouse.

Each layer reads only the persisted output of the previous one, so a run can be restarted at any
layer, and running the layers separately gives the same result as running them together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, lit

from marketlake.plans.bronze import RawInputs, build_bronze, land_polls
from marketlake.plans.gold import RowCounts, build_gold
from marketlake.plans.lake import Lake
from marketlake.plans.silver import build_silver
from marketlake.sources.bronze import bronze_records

LAYERS = ("bronze", "silver", "gold", "all")


def refresh(
    lake: Lake,
    day: dt.date,
    layer: str = "all",
    inputs: RawInputs = RawInputs(),
    lexicon: DataFrame | None = None,
) -> dict[str, RowCounts]:
    """Run one layer, or all three in order, for ``day`` and return row counts per published table.

    The run stops at the first layer that fails. Silver processes the ingest dates loaded by the
    Bronze runs for ``day``, which for polled sources are the fetch dates. Gold is rebuilt from all
    of Silver.
    """
    selected_layers = _resolve_layers(layer)
    if "bronze" in selected_layers:
        load_results = build_bronze(lake, inputs, day)
        lake.note_landed_days(
            day, {ingest_date for result in load_results for ingest_date in result.days}
        )
    if "silver" in selected_layers:
        build_silver(lake, lake.landed_days(day) or {day})
    return build_gold(lake, lexicon) if "gold" in selected_layers else {}


def refresh_days(
    lake: Lake,
    days: Collection[dt.date],
    layer: str = "all",
    polled_inputs: RawInputs = RawInputs(),
    lexicon: DataFrame | None = None,
) -> dict[str, RowCounts]:
    """Run the scheduled incremental refresh of an existing lake.

    Ingest the responses polled on ``days``, build Silver for those dates and reload Gold. An empty
    feed or date is logged and does not stop the run. Other ingest dates are left unchanged.
    """
    selected_layers = _resolve_layers(layer)
    if "bronze" in selected_layers:
        land_polls(lake, polled_inputs, days)
    if "silver" in selected_layers:
        build_silver(lake, days, keep_rejects=True, allow_empty=True)
    return build_gold(lake, lexicon) if "gold" in selected_layers else {}


def compute_layer_counts(lake: Lake) -> DataFrame:
    """Count rows and distinct tickers per Bronze feed, Silver source type and Gold table."""
    count_exprs = count("*").alias("row_count"), count_distinct("ticker").alias(
        "tickers"
    )
    bronze_counts = (
        bronze_records(lake.bronze.lines()).groupBy("feed").agg(*count_exprs)
    )
    silver_counts = lake.silver.read().groupBy("source_type").agg(*count_exprs)
    gold_counts = (
        rows.agg(*count_exprs).select(lit("gold"), lit(name), "*")
        for name, rows in lake.gold.tables().items()
    )
    layer_counts = (
        bronze_counts.select(lit("bronze"), "*"),
        silver_counts.select(lit("silver"), "*"),
        *gold_counts,
    )
    return reduce(DataFrame.union, layer_counts).toDF(
        "layer", "name", "row_count", "tickers"
    )


def _resolve_layers(layer: str) -> tuple[str, ...]:
    if layer not in LAYERS:
        raise ValueError(f"the layer must be one of {', '.join(LAYERS)}")
    return LAYERS if layer == "all" else (layer,)
