import math
import random
import re
import string
from collections import Counter

import pytest

from marketlake.llm import queries
from marketlake.llm.secrets import CHARACTER_CLASSES, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_ids,
    get_physical_plan,
    sha256,
    read_documents,
    with_conflicting_columns,
)
from tests.support import assert_rows, rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}

# All keys and passwords in this file are synthetic test data.
RANDOM_KEY = "q7Zx2LmV9tRb4KcW8nYd1HsJ6gFp"


def find_secrets_by_regex(text, whole_match=False):
    findings = [
        (match.start(0 if whole_match else group), rank, kind, match.end(group))
        for rank, (kind, (regex, group, min_length)) in enumerate(SECRET_RULES.items())
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(findings)]


def entropy(text):
    return -sum(
        n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
    )


def collect_secrets(spark, texts, **options):
    scanned_df = scan_secrets(documents(spark, assign_ids(texts)), **options).orderBy(
        "doc_id"
    )
    return [
        list(map(tuple, row.secrets)) for row in scanned_df.select("secrets").collect()
    ]


def test_query_matches_brute_force_without_python_udf_or_shuffle(spark, sample_dir):
    expected = []
    for doc_id, text in read_documents(sample_dir):
        findings = find_secrets_by_regex(text, whole_match=True)
        counts = Counter(kind for kind, _, _ in findings)
        serialized_spans = ",".join(":".join(map(str, span)) for span in findings)
        expected.append(
            (doc_id, *(counts[kind] for kind in SECRET_RULES), sha256(serialized_spans))
        )
    findings_df = queries.secret_findings(spark, sample_dir)
    assert_rows(findings_df.drop("spans"), expected)
    assert not re.search("Python|Exchange", get_physical_plan(findings_df))


def test_query_assignment_span_starts_at_variable_name(spark, tmp_path):
    # The credentials are synthetic test data.
    text = f"😀 Token = '{'ab' * 12}' password=short secret:AKIA{'B' * 16}"
    documents(spark, [(1, text)]).write.parquet(f"{tmp_path}/documents.parquet")
    serialized_spans = "assign:2:35,hex:11:35,assign:52:79,access:59:79"
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert rows(findings_df) == [
        (1, 2, 1, 1, sha256(serialized_spans), serialized_spans)
    ]


def test_pattern_offsets_are_in_code_points(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀 é Token' = \"{'ab12' * 8}\" 😀 API_KEY:AKIA{'B' * 16}",
        "password=short secret=token=abcdef paſſword=abcdefgh toKen=abcdefgh",
        f"AKIA{'C' * 15} AKIAAKIA{'C' * 12} {'f' * 23} x{'f' * 24}",
        "passwd:aaaaaa " * 3_000,
    ]
    assert collect_secrets(spark, texts, classes=()) == [
        find_secrets_by_regex(text) for text in texts
    ]


def test_sliding_window_entropy_matches_brute_force(spark):
    rng = random.Random(5)
    for char_class in CHARACTER_CLASSES:
        texts, expected = [], []
        for _ in range(40):
            alphabets = (
                char_class.alphabet[: rng.choice([2, 12, 70])] for _ in range(3)
            )
            text = "".join(
                c for a in alphabets for c in rng.choices(a, k=rng.randrange(45))
            )
            starts = range(len(text) - char_class.window + 1)
            min_entropy = char_class.threshold - 1e-9
            hits = [
                n
                for n in starts
                if entropy(text[n : n + char_class.window]) >= min_entropy
            ]
            texts.append(f"é {text}.")
            expected.append(
                [("entropy", 2 + hits[0], 2 + hits[-1] + char_class.window)]
                if hits
                else []
            )
        assert any(expected) and not all(expected)
        assert (
            collect_secrets(
                spark, texts, patterns=(), classes=[char_class], allow_list=()
            )
            == expected
        )


@pytest.mark.parametrize(
    "letters", [string.ascii_lowercase, string.ascii_uppercase, string.ascii_letters]
)
def test_detects_random_keys_regardless_of_letter_case(spark, letters):
    # The keys are synthetic test data.
    rng = random.Random(7)
    min_hits_by_length = {20: 180, 23: 190, 24: 190, 32: 196, 40: 196}
    alphabet = letters + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=n))
        for n in min_hits_by_length
        for _ in range(200)
    ]
    spans = collect_secrets(spark, keys, patterns=())
    hits_by_length = Counter(
        len(key) for key, span in zip(keys, spans, strict=True) if span
    )
    assert hits_by_length >= Counter(min_hits_by_length)


def test_allow_list_suppresses_entropy_findings_but_not_pattern_matches(spark):
    non_secrets = [
        "123e4567-e89b-42d3-a456-9f26c14174b0",
        string.ascii_letters,
        "TheQuickBrownFoxJumpsOverLazyDogs",
        f"{RANDOM_KEY}EXAMPLE",
    ]
    findings = collect_secrets(
        spark, [f"use {RANDOM_KEY}", f"token: {RANDOM_KEY}EXAMPLE", *non_secrets]
    )
    assert findings == [[("entropy", 4, 32)], [("assign", 7, 42)], [], [], [], []]
    assert collect_secrets(spark, [f"secret={RANDOM_KEY}"]) == [[("assign", 7, 35)]]


def test_handles_edge_case_rows(spark):
    records = [*assign_ids(EDGE_CASE_TEXTS), (3, "one"), (None, "one")]
    docs = with_conflicting_columns(documents(spark, records), "secrets", "x", "start")
    scanned_df = scan_secrets(docs)
    assert_rows(
        scanned_df.select("doc_id", "secrets", "x"),
        [(i, [], "mine") for i, _ in records],
    )
    assert rows(scan_secrets(documents(spark, []))) == []
