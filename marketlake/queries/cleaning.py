"""Queries for each Bronze-to-Silver cleaning stage and the jobs that write the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from marketlake.operators import cleaning, dedup, minhash
from marketlake.plans import silver as jobs
from marketlake.queries.inputs import create_scratch_lake, read_raw_text, silver, table
from marketlake.runtime import create_local_dataframe, materialize, stored_result
from marketlake.schemas import DATE, REQUIRED_FIELDS, TEXT, struct_of
from marketlake.sources.bronze import bronze_records, preview_records
from marketlake.sources.silver import PARTITION_COLUMNS


def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all six Bronze feeds into one typed DataFrame."""
    return bronze_records(read_raw_text(spark, data_dir, "bronze_lines"))


def bronze_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first records of each Bronze file, including malformed lines."""
    return preview_records(table(spark, data_dir, "bronze_lines"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate Bronze records by dedup hash and ingest date."""
    return dedup.exact_dedup(bronze_scan(spark, data_dir))


@stored_result
def near_duplicate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of near-duplicate archive headlines within each ingest date."""
    return cleaning.build_headline_index(_load_archive_news(spark, data_dir)).pairs()


@stored_result
def near_duplicate_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate headlines and estimate their similarity from MinHash signatures."""
    texts = cleaning.get_archive_texts(_load_archive_news(spark, data_dir))
    return minhash.estimate_similar_pairs(texts, cleaning.DAY_SCOPE)


@stored_result
def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster headlines into stories, the connected components of the near-duplicate graph."""
    stories = cleaning.build_headline_index(
        _load_archive_news(spark, data_dir)
    ).stories()
    return stories.withColumnRenamed("id", "external_id")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records rejected after exact deduplication and return them with their reasons."""
    rejected = jobs.quarantine_rejects(
        create_scratch_lake(spark), bronze=bronze_scan(spark, data_dir)
    )
    return rejected.select(
        "ingest_date", "dedup_hash", *REQUIRED_FIELDS, "reason", "duplicate_of"
    )


@stored_result
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count input records, records dropped at each stage and output records per ingest date."""
    return cleaning.compute_cleaning_stats(
        cleaning.validate_records(materialize(exact_dedup(spark, data_dir)))
    )


def build_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver from all ingest dates and return the stored table."""
    lake = create_scratch_lake(spark)
    jobs.build_silver(lake, bronze=bronze_scan(spark, data_dir))
    return lake.silver.read()


def rerun_silver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process new and previously loaded ingest dates into existing Silver and summarize its partitions."""
    lake = create_scratch_lake(spark)
    lake.silver.write(silver(spark, data_dir))
    run = jobs.build_silver(lake, bronze=bronze_scan(spark, data_dir))
    written = create_local_dataframe(
        spark, run.partitions, struct_of(source_type=TEXT, partition_date=DATE)
    )
    return (
        lake.silver.read()
        .groupBy(*PARTITION_COLUMNS)
        .agg(
            count("*").alias("records"),
            count_distinct("external_id").alias("distinct_ids"),
            F.min("ingested_at").alias("first_stamp"),
            F.max("ingested_at").alias("last_stamp"),
        )
        .join(
            written.withColumn("rewritten", lit(True)), list(PARTITION_COLUMNS), "left"
        )
        .fillna({"rewritten": False})
    )


def upsert_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert Silver and then Bronze into the current records table and return it."""
    lake = create_scratch_lake(spark)
    jobs.merge_silver_versions(lake, silver(spark, data_dir))
    jobs.merge_bronze_versions(lake, bronze=bronze_scan(spark, data_dir))
    return jobs.current_records_table(lake).read()


def _load_archive_news(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedup.exact_dedup_where(
        bronze_scan(spark, data_dir), cleaning.is_archive_news()
    )
