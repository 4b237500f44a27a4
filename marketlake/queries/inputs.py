"""Shared helpers for loading query inputs and creating scratch lakes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marketlake.functions.text import normalize_tickers
from marketlake.plans.lake import Lake
from marketlake.plans.market import DerivedMarket
from marketlake.runtime import scratch_folder
from marketlake.sources.dataset import Dataset
from marketlake.sources.warehouse import Warehouse


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).table(name)


def read_raw_text(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return Dataset(spark, data_dir).to_decode(name)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "silver_records")


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sentiment_lexicon")


def market(
    spark: SparkSession, data_dir: str, tickers: Iterable[str] | None = None
) -> DerivedMarket:
    records = silver(spark, data_dir)
    if tickers is not None:
        records = records.filter(col("ticker").isin(normalize_tickers(tickers)))
    return DerivedMarket(records, lexicon(spark, data_dir))


def create_scratch_lake(
    spark: SparkSession, warehouse: Warehouse | None = None, gzip_bronze: bool = False
) -> Lake:
    return Lake(spark, scratch_folder(spark, "lake"), warehouse, gzip_bronze)
