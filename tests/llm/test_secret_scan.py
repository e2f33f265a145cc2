"""Test secret scanning. All credentials here are fake and grant no access."""

import hashlib
import random
import re

from aeromart.llm.queries import secret_spans
from aeromart.llm.secret_scan import scan_secrets
from tests.compare import assert_same_rows, rows_of
from tests.llm.corpus import documents, edge_case_documents, random_text, stored_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = [
    ("assign", re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
TEXT_FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
        "é",
    ],
    *[
        "abc",
        "token=",
        "AKIA",
        "QRSTUV12",
        "0a1b2c3d4e5f",
        "9f8e7d6c5b4a",
        "secret = '",
    ],
]


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(BASE_RULES)
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def run_secret_scan(spark, rows):
    return scan_secrets(
        documents(spark, rows), repository="doc_id", owner="source"
    ).collect()


def test_query_matches_regex_reference(spark, sample_dir, tmp_path, either_size):
    rng = random.Random(1)
    rows = [
        *stored_rows(sample_dir, "documents", "doc_id", "text", "source"),
        *(
            (2_000 + i, "".join(rng.choices(TEXT_FRAGMENTS, k=60)), "a")
            for i in range(300)
        ),
        (3_000, f"{random_text(1, 50_000)} " + "token=abcdefg " * 5_000, "a"),
        *edge_case_documents(),
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text, _ in rows:
        spans = base_spans(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind, *_ in BASE_RULES)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )

    def filter_base_spans(spans: str) -> str:
        return ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", spans))

    result = rows_of(secret_spans(spark, str(tmp_path)))
    assert_same_rows(
        [(*row[:5], filter_base_spans(row[5])) for row in result], expected
    )


def test_assignment_span_includes_name_but_classification_uses_value(spark):
    rows = [
        (1, "😀 Token = 'k3J9xQ2mZ7pL' password=short", "a"),
        (2, "secret:k3J9xQ2mZ7pL", "b"),
    ]
    findings = {doc_id: finding for doc_id, (finding,) in run_secret_scan(spark, rows)}
    actual = {
        doc_id: (f.start, f.value_start, f.end, f.owners)
        for doc_id, f in findings.items()
    }
    assert actual == {1: (2, 11, 23, 2), 2: (0, 7, 19, 2)}


def test_owner_count_distinguishes_examples_from_live_credentials(spark, either_size):
    live_secret = "password=k3J9xQ2mZ7pL"
    example_secret = "password=t8Hq4Lw9Vb2N"
    rows = [
        *((doc_id, live_secret, "one") for doc_id in range(40)),
        (0, live_secret, "one"),
        *(
            (100 + i, example_secret, owner)
            for i, owner in enumerate(["one", "two", None])
        ),
        (200, "password=changeme12345", "one"),
        (201, "secret=r5Tg8Yh2Ku6M", "one"),
        (202, "secret=r5Tg8Yh2Ku6M", "two"),
    ]
    findings = {doc_id: finding for doc_id, (finding,) in run_secret_scan(spark, rows)}
    verdicts = {
        doc_id: (f.repositories, f.owners, f.verdict) for doc_id, f in findings.items()
    }
    assert verdicts[0] == (40, 1, "live")
    assert verdicts[102] == (3, 3, "example")
    assert verdicts[200] == (1, 1, "unclear")
    assert verdicts[201] == (2, 2, "unclear")


def test_extended_rule_matches_are_reported_only_if_live(spark):
    live_token = "ghp_" + "a1B2c3D4e5F6g7H8i9J0k1"
    example_token = "ghp_" + "z9Y8x7W6v5U4t3S2r1Q0p9"
    text = f"é {live_token} {example_token} db://me:p4Xw7Rz1Qm@host {'xy1' * 15}"
    findings = dict(
        run_secret_scan(
            spark, [(1, text, "a"), (2, example_token, "b"), (3, example_token, "c")]
        )
    )
    values = [(f.kind, text[f.start : f.end]) for f in findings[1]]
    assert values == [("vendor", live_token), ("url", "p4Xw7Rz1Qm")]
    assert findings[2] == []


def test_empty_table(spark):
    assert run_secret_scan(spark, []) == []
