"""Tests for credential scanning. Every key, token and password here is fake."""

from hashlib import sha1

from pyspark.sql import functions as F

from holdgraph.llm.credentials import STRICT_DETECTORS, CredentialScanner
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, check_passthrough_columns
from tests.support import assert_rows_equal, table

OWNED_DOCS_SCHEMA = "doc_id bigint, owner string, repository string, text string"
BY_DOCUMENT = {"owner": "doc_id", "repository": "doc_id"}


def fake_secret(name: str) -> str:
    return sha1(name.encode()).hexdigest()


def test_detects_known_patterns_with_code_point_offsets(spark):
    cases = [
        ('\U0001f600é Api_Key\' = "abc.de"', [(3, 21, "assign")]),
        ("token=abcde password:\n123456 to\u212aen=123456", []),
        ("token=token=abcdef", [(0, 18, "assign")]),
        ("secret:token:abcdef", []),
        ("AKIA" + "Q" * 15 + " xAKIA" + "Q" * 16, [(21, 41, "access")]),
        ("a" * 23 + "g" + "b" * 24, [(24, 48, "hex")]),
        (
            "x " * 100_000 + f"passwd={fake_secret('far')}",
            [(200_000, 200_047, "assign"), (200_007, 200_047, "hex")],
        ),
        *((text, []) for text in EDGE_CASE_TEXTS),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    report = (
        CredentialScanner(**BY_DOCUMENT, detectors=STRICT_DETECTORS)
        .report(docs)
        .collect()
    )
    actual = {
        doc_id: [finding[:3] for finding in findings] for doc_id, findings in report
    }
    assert actual == {doc_id: spans for doc_id, (_, spans) in enumerate(cases)}


def test_ownership_distinguishes_examples_from_live_credentials(spark, either_join):
    cases = {
        ("tutorial", 3, 3, "example"): [(f"user{n}", f"repo{n}") for n in range(3)],
        ("forked", 2, 11, "example"): [(f"user{n % 2}", f"repo{n}") for n in range(11)],
        ("deployed", 1, 30, "live"): [("firm", f"repo{n}") for n in range(30)],
        ("repeated", 1, 1, "live"): [("user", "repo")] * 40 + [(None, None)],
    }
    rows = [
        (None, *repo, fake_secret(name))
        for (name, *_), repos in cases.items()
        for repo in repos
    ]
    docs = table(
        spark, OWNED_DOCS_SCHEMA, [*rows, (1, "user", "repo", "password=changeme")]
    )
    findings = (
        CredentialScanner(detectors=STRICT_DETECTORS)
        .report(docs)
        .select(F.inline("findings"))
    )
    assert_rows_equal(
        findings.groupBy("n_owners", "n_repositories", "verdict").count(),
        [
            (1, 1, "weak", 1),
            *((*expected, len(repos)) for (_, *expected), repos in cases.items()),
        ],
    )


def test_only_live_credentials_are_redacted(spark):
    example = f"token={fake_secret('copied')}"
    cases = [
        (
            f"é token='{fake_secret('a')}' and {fake_secret('b')}.",
            "é token='***' and ***.",
        ),
        (
            f"db://app:{fake_secret('c')[:16]}@host {example}",
            f"db://app:***@host {example}",
        ),
        *(
            (text, text)
            for text in (example, example, "password=changeme", *EDGE_CASE_TEXTS)
        ),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    redacted = check_passthrough_columns(
        CredentialScanner(**BY_DOCUMENT).redact(docs, "***")
    )
    assert_rows_equal(
        redacted, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )


def test_empty_input(spark):
    assert CredentialScanner().report(table(spark, OWNED_DOCS_SCHEMA, [])).isEmpty()
