"""Small test corpora. All texts, keys and offensive language in this directory are synthetic."""

import hashlib
import random
import re

from tests.support import make_df, read_records

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "ÄÖ ß no-break 😀   İ",
    "nul\x00byte \x1c\x85 end",
    "x" * 70_000,
    "ab " * 20_000,
]


def tokenize(text, lower=False, word_pattern=r"[^\x20\x09-\x0D]+"):
    text = text or ""
    return re.findall(word_pattern, text.encode().lower().decode() if lower else text)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def generate_words(seed, length, vocabulary=5_000):
    """Generate seeded random words. Repeats are rare unless the vocabulary is small."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]


def assign_ids(texts, first=0):
    texts = (" ".join(text) if isinstance(text, list) else text for text in texts)
    return list(enumerate(texts, first))


def documents(spark, records):
    """Create a multi-partition DataFrame from ``(doc_id, text)`` pairs."""
    return make_df(spark, "doc_id long, text string", records).repartition(3)


def read_documents(data_dir):
    return [(row["doc_id"], row["text"]) for row in read_records(data_dir, "documents")]


def with_conflicting_columns(docs, *column_names):
    """Add columns whose names collide with an operator's, plus one whose name needs quoting."""
    return docs.selectExpr(
        "*", *(f"'mine' AS {name}" for name in column_names), "7 AS `odd.name`"
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
