from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from marketlake.runtime import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assign_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import make_df, rows

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
BENCHMARK_ITEM = generate_words("item", 15)
# The insults are synthetic test data.
TOXIC_DOCS = [
    generate_words(f"toxic {n}", 40) + ["nitwit", "dunce"] * 2 for n in range(30)
]
CLEAN_DOCS = [generate_words(n, 60) for n in range(90)]
DUPLICATE_AND_CONTAMINATED_DOCS = [
    "".join(CLEAN_DOCS[0]),
    [*CLEAN_DOCS[1], "more"],
    generate_words("leak", 30) + BENCHMARK_ITEM[2:12],
]


@pytest.fixture(scope="module")
def dataset(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(
        *assign_ids([*CLEAN_DOCS, *TOXIC_DOCS, *DUPLICATE_AND_CONTAMINATED_DOCS]),
        strict=True,
    )
    tables = {
        # Source sizes are proportional to their weights, so each document is sampled once.
        "documents": {
            "doc_id": ids,
            "text": texts,
            "source": ["abbccc"[n % 6] for n in ids],
        },
        "labels": {"doc_id": range(115), "toxic": [int(n >= 90) for n in range(115)]},
        "benchmark": {"item_id": [1], "text": [" ".join(BENCHMARK_ITEM)]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_pipeline_keeps_only_clean_documents(spark, dataset):
    mixture_df = corpus_pipeline.run(spark, dataset)
    assert rows(mixture_df, "doc_id", "text", "copy") == [
        (*row, 1) for row in assign_ids(CLEAN_DOCS)
    ]


@pytest.mark.parametrize("is_empty", [False, True])
def test_stages_do_not_modify_edge_case_rows(spark, dataset, is_empty):
    records = [
        (*row, None)
        for row in [*assign_ids(EDGE_CASE_TEXTS), (3, "one"), (None, "no id")]
    ]
    docs = make_df(spark, DOCUMENT_SCHEMA, [] if is_empty else records)
    docs = with_conflicting_columns(docs, "score", "kept", "row", "n_hit", "size")
    *filter_stages, (_, mixing_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        filtered_df = materialize(stage(spark, docs, dataset))
        assert filtered_df.dtypes == docs.dtypes and set(rows(filtered_df)) <= set(
            rows(docs)
        )
        docs = filtered_df
    expected = [] if is_empty else [(doc_id,) for doc_id in (None, 2, 3, 4, 5, 6, 7)]
    assert rows(mixing_stage(spark, docs, dataset), "doc_id") == expected


def test_stage_checkpoint_is_deleted_after_next_is_written(
    spark, sample_dir, monkeypatch
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    checkpoint_counts = []

    def count_checkpoints():
        return sum(
            any(path.rglob("_SUCCESS"))
            for path in set(checkpoint_dir.iterdir()) - existing_paths
        )

    def passthrough_stage(spark, docs, sf_dir):
        checkpoint_counts.append(count_checkpoints())
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, passthrough_stage) for name in "abcd"]
    )
    result = corpus_pipeline.run(spark, sample_dir)
    assert (checkpoint_counts, count_checkpoints()) == ([0, 1, 1, 1], 1)
    assert (
        result.count() == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
