import random
import zlib
from statistics import mean

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketlake.llm import queries
from marketlake.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    with_conflicting_columns,
)
from tests.support import make_df, rows, read_records

# The sentences and their deliberate obfuscations are synthetic test data.
NON_TOXIC_WORDS = (
    "what a good little book you are reading i will follow the green street to see all that "
    "coffee soon and then write my letter about it"
).split()
INSULTS = ["idiot", "stupid", "loser", "worthless"]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    texts = [
        rng.choices(NON_TOXIC_WORDS, k=30) + rng.choices(INSULTS, k=2 * (n % 5 == 0))
        for n in range(600)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = documents(spark, assign_ids([*texts, *EDGE_CASE_TEXTS[:-2]]))
    return ToxicityModel.fit(docs, make_df(spark, LABEL_SCHEMA, labels))


@pytest.mark.parametrize(
    ("seen", "meant"),
    [
        ("You 1d10t!", "you idiot!"),
        ("WHAT!! A!! LOSER!!", "what!! a!! loser!!"),
        ("$tup!d l0s3r", "stupid loser"),
        ("so s t u p i d then", "so stupid then"),
        ("i.d.i.o.t and lo-ser", "idiot and loser"),
        ("stuuuuupiiid idioot", "stupid idiot"),
        ("w0rth1essss", "worthless"),
        ("A good little coffee, 2024.", "a good little coffee, 2024."),
        ("Äö 😀", "Äö 😀"),
        (None, ""),
    ],
)
def test_deobfuscates_text_and_preserves_plain_words(model, seen, meant):
    assert model.characters.restore(pa.array([seen], pa.string())).to_pylist() == [
        meant
    ]


@settings(deadline=None, database=None)
@given(texts=st.lists(st.text("aio1$ .-é\n", max_size=90), min_size=1, max_size=5))
def test_deobfuscation_is_independent_of_batching(model, texts):
    unbatched = [
        model.characters.restore(pa.array([text]))[0].as_py() for text in texts
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == unbatched


def test_detects_obfuscated_insults_at_any_position(spark, model):
    clean_text = " ".join(NON_TOXIC_WORDS)
    toxic_texts = [
        "you 1d10t, s t u p i d l0ser",
        clean_text * 40 + " w0rthless 1diot" * 12,
    ]
    records = assign_ids([*toxic_texts, clean_text, *EDGE_CASE_TEXTS]) + [
        (2, clean_text),
        (None, clean_text),
    ]
    docs = with_conflicting_columns(documents(spark, records), "score", "row")
    scores = rows(score_toxicity(docs, model), "doc_id", "score")
    assert all(0 <= score <= 1 for _, score in scores)
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [0, 1]
    assert rows(drop_toxic(docs, model)) == rows(
        docs.filter("doc_id IS NULL OR doc_id > 1")
    )


def test_long_texts_cause_no_false_negatives_or_false_positives(model):
    # The texts are synthetic test data.
    rng = random.Random(4)
    clean = rng.choices(NON_TOXIC_WORDS, k=300_000)
    periodic_insults = [
        word if n % 60 else rng.choice(INSULTS) for n, word in enumerate(clean)
    ]
    clustered_insults = [
        clean[:n] + INSULTS + clean[n:20_000] for n in (0, 510, 9_999, 20_000)
    ]
    single_insult = [*clean[:20_000], INSULTS[0]]
    texts = pa.array(
        " ".join(words)
        for words in (periodic_insults, *clustered_insults, single_insult, clean)
    )
    assert [score >= 0.5 for score in model.scores(texts).to_pylist()] == [True] * 5 + [
        False
    ] * 2


def test_held_out_precision_and_recall(spark, data_root):
    """Allow lower overall recall, as some corrupted texts labelled toxic have no toxic words left."""
    data_dir = f"{data_root}/sf0.1"
    labels = {row["doc_id"]: row for row in read_records(data_dir, "labels")}
    scored_rows = rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        held_out == (zlib.crc32(b"%d" % i) % 5 == 0)
        for i, held_out, _, _ in scored_rows
    )
    eval_pairs = [
        (labels[i], prediction)
        for i, held_out, _, prediction in scored_rows
        if held_out and i in labels
    ]
    assert (
        mean(label["toxic"] for label, prediction in eval_pairs if prediction) >= 0.98
    )
    assert (
        mean(
            prediction
            for label, prediction in eval_pairs
            if label["toxic"] and label["quality"]
        )
        >= 0.98
    )
    assert (
        mean(prediction for label, prediction in eval_pairs if label["toxic"]) >= 0.93
    )


@pytest.mark.parametrize("records", [[], [(1, None), (2, "some words")]])
def test_keeps_all_documents_without_training_labels(spark, records):
    docs = documents(spark, records)
    assert (
        rows(
            drop_toxic(docs, ToxicityModel.fit(docs, make_df(spark, LABEL_SCHEMA, [])))
        )
        == records
    )
