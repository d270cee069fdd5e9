"""Tests for secret scanning. All passwords, keys and tokens are fake and grant no access."""

import re
from hashlib import sha256
from random import Random

from orderloom.llm import queries
from orderloom.llm.secret_scan import find_secrets, redact_secrets
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents
from tests.support import collect_sorted_rows

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}
FRAGMENTS = [
    "token",
    "PassWD",
    "ſecret",
    "api_key",
    "=",
    " : ",
    '"',
    "AKIA",
    "Q7" * 3,
    "0af9" * 4,
]
FRAGMENTS += ["secret=", "🙂", "é", " ", "\n", "x"]
HIGH_ENTROPY_TOKEN = "Zq8Lm2Xv7Rt4Nb9Kc3Wd6Hy1"


def reference_regex_scan(text):
    spans = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(PATTERNS.items())
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = [sum(span[2] == kind for span in spans) for kind in PATTERNS]
    return *counts, sha256(serialized_spans.encode()).hexdigest(), serialized_spans


def test_base_spans_match_reference_regex_scan(spark, tmp_path):
    rng = Random(0)
    texts = [None, "", *("".join(rng.choices(FRAGMENTS, k=n % 90)) for n in range(900))]
    texts.append(f"{LONG_TEXT} AKIA{'Q7' * 6} AKIA{'Q7' * 5}Q")
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    actual = collect_sorted_rows(queries.secrets_by_document(spark, tmp_path))
    assert all(sum(row[column] for row in actual) > 5 for column in (1, 2, 3))
    for text, row in zip(texts, actual, strict=True):
        base_spans = ",".join(
            span for span in row[5].split(",") if span.split(":")[0] in PATTERNS
        )
        assert (*row[1:5], base_spans) == reference_regex_scan(text)


def test_secret_verdict_depends_on_owner_count(spark):
    owners_by_secret = {
        "token=copied12345": ["a", "b", "c", "d", None],
        "token=own1234567": ["a"] * 7,
        "token=forked12345": ["a", "b"],
        "token=your_key_here": ["a"],
        "token=aaaaaaaaaa": [None, None],
        HIGH_ENTROPY_TOKEN: ["c"],
        HIGH_ENTROPY_TOKEN[::-1]: ["c", "d"],
    }
    occurrences = [
        (text, owner) for text, owners in owners_by_secret.items() for owner in owners
    ]
    docs = documents(
        spark, [(doc_id, *occurrence) for doc_id, occurrence in enumerate(occurrences)]
    )
    actual = collect_sorted_rows(
        find_secrets(docs), "doc_id", "kind", "n_owners", "n_repositories", "verdict"
    )
    assert {occurrences[doc_id][0]: tuple(fields) for doc_id, *fields in actual} == {
        "token=copied12345": ("assign", 5, 5, "example"),
        "token=own1234567": ("assign", 1, 7, "live"),
        "token=forked12345": ("assign", 2, 2, "shared"),
        "token=your_key_here": ("assign", 1, 1, "example"),
        "token=aaaaaaaaaa": ("assign", 1, 2, "weak"),
        HIGH_ENTROPY_TOKEN: ("random", 1, 1, "live"),
    }


def test_detects_vendor_tokens_jwts_and_private_keys(spark):
    texts = [
        "ghp_" + "made_up_1" * 3,
        ".".join(["eyJmade-up-1"] * 3),
        "-----BEGIN TEST PRIVATE KEY-----\nmade\nup1\n-----END TEST PRIVATE KEY-----",
    ]
    docs = documents(spark, [f"a {text} b" for text in texts])
    assert collect_sorted_rows(
        find_secrets(docs), "doc_id", "kind", "start", "end"
    ) == [
        (doc_id, kind, 2, 2 + len(texts[doc_id]))
        for doc_id, kind in enumerate(["vendor", "web_token", "private_key"])
    ]


def test_redacts_many_secrets_in_single_document(spark):
    docs = documents(spark, ["é ".join(f"{number:032x}" for number in range(60_000))])
    redacted_df = redact_secrets(docs, find_secrets(docs), marker="#")
    assert collect_sorted_rows(redacted_df, "text") == [("é ".join("#" * 60_000),)]


def test_redaction_masks_overlapping_secrets_once_and_preserves_other_data(spark):
    text = f"🙂 token = \"{'0af9b3' * 6}\" and\npasswd:own1234567, token=example123"
    docs = documents(
        spark, [*EDGE_CASE_ROWS, (7, text), (7, text), (None, text)], clashing=True
    )
    redacted_df = redact_secrets(docs, find_secrets(docs))
    assert redacted_df.dtypes == docs.dtypes
    assert collect_sorted_rows(redacted_df, "doc_id", "text", "kept") == [
        (-5, "twice 🙂", "own"),
        (1, None, "own"),
        (2, "", "own"),
        (3, " \t\r\n", "own"),
        (6, "second version", "own"),
        (7, '🙂 token = "[SECRET]" and\npasswd:[SECRET], token=example123', "own"),
        (2**62, LONG_TEXT, "own"),
    ]
