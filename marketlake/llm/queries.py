"""Queries that run the corpus operators on full tables, as functions of ``(spark, data_dir)``.

A dataset directory contains ``documents``, ``labels``, ``benchmark`` and ``pages`` as
``NAME.parquet``. Each query returns one row per document or page, with long outputs replaced by
digests.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)
from pyspark.sql.types import StructType

from marketlake.llm import mixing, secrets, toxicity
from marketlake.llm.decontamination import find_contamination
from marketlake.llm.exact_dedup import mark_exact_duplicates, remove_whitespace
from marketlake.llm.html_extraction import extract_main_text
from marketlake.llm.near_dedup import find_near_duplicates
from marketlake.llm.substring_dedup import remove_repeated_passages
from marketlake.llm.token_counts import count_tokens
from marketlake.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from marketlake.runtime import create_local_dataframe, scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)
NUM_FOLDS = 5
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the holdout fold: the fifth of ids excluded from training labels."""
    return crc32(col("doc_id").cast("string")) % NUM_FOLDS == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the dataset's documents, excluding held-out labels."""
    labels = table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.ToxicityModel.fit(table(spark, data_dir, "documents"), labels)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace, and flag the document to keep in each group."""
    digest = sha2(remove_whitespace(col("text")), 256).alias("text_sha256")
    marked = mark_exact_duplicates(
        table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return marked.select("doc_id", "keep_id", "group_size", "kept", digest)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 20-gram seen earlier in the corpus."""
    deduped = remove_repeated_passages(table(spark, data_dir, "documents"))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mixture the same size as the corpus."""
    weight = mixing.cyclic_weights(SOURCE_WEIGHTS)
    planned = mixing.plan_mix(table(spark, data_dir, "documents"), weight)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return planned.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    verdicts = apply_url_rules(
        table(spark, data_dir, "pages"),
        create_local_dataframe(spark, URL_RULES, schema),
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    model = train_toxicity_model(spark, data_dir)
    scored = toxicity.score_toxicity(table(spark, data_dir, "documents"), model)
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, excluding the site template."""
    extracted = extract_main_text(table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return find_near_duplicates(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    docs = table(spark, data_dir, "documents")
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of regex matches.

    Regex spans cover the whole match, so the span of an assignment includes the variable name.
    """

    def count_secrets(kind: str) -> Column:
        findings = F.filter("secrets", lambda secret: secret.kind == kind)
        return size(findings).cast("long").alias(f"n_{kind}")

    def format_spans(findings: Column) -> Column:
        formatted = transform(
            findings, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    regex_findings = F.filter(
        "secrets", lambda secret: secret.kind != secrets.ENTROPY_KIND
    )
    patterns = [
        replace(pattern, whole_match=True) for pattern in secrets.SECRET_PATTERNS
    ]
    return secrets.scan_secrets(table(spark, data_dir, "documents"), patterns).select(
        "doc_id",
        *(count_secrets(pattern.kind) for pattern in patterns),
        sha2(format_spans(regex_findings), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document, starting from an empty cache, and flag context length overflows.

    The tokenizer is loaded from the directory set in the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    cache_dir = scratch_folder(spark, "token-counts")
    counts = count_tokens(
        table(spark, data_dir, "documents"), tokenizer_path, cache_dir
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit)
