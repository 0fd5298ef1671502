"""Tests for secret detection and redaction. All credentials are randomly generated or fake."""

from random import Random
from string import ascii_letters, digits

import pytest

from shelfline.llm.secret_scan import SecretScanner, find_candidates
from tests.helpers import make_df, collect_sorted_tuples
from tests.llm.corpus import documents, prose

FINDINGS_SCHEMA = (
    "path string, before string, value string, after string, is_secret boolean"
)
PLACEHOLDER_WORDS = ("your", "token", "here", "example", "service", "value", "replace")


def random_token(random, alphabet=ascii_letters + digits):
    return "".join(random.choices(alphabet, k=random.randint(24, 40)))


def generate_labelled_documents(seed, count):
    """Yield (doc_id, text, path) rows. Even IDs contain a secret; odd IDs contain a false positive."""
    random = Random(seed)
    for n in range(count):
        path, finding = random.choice(
            [
                ("src/app.py", f"commit {random_token(random, '0123456789abcdef')}"),
                (
                    "src/app.py",
                    f'token = "{"_".join(random.sample(PLACEHOLDER_WORDS, 4))}"',
                ),
                ("tests/fixtures.py", f"api_key={random_token(random)}"),
            ]
            if n % 2
            else [
                ("src/app.py", f'token = "{random_token(random, "0123456789abcdef")}"'),
                ("src/app.py", f"api_key={random_token(random)}"),
            ]
        )
        yield n, f"{prose(random, 10)} {finding} {prose(random, 10)}", path


@pytest.fixture(scope="module")
def scanner(spark):
    candidates = find_candidates(
        documents(spark, generate_labelled_documents(18, 900)), path="source"
    )
    return SecretScanner.fit(
        candidates.selectExpr("*", "doc_id % 2 = 0 AS is_secret"), max_rows=700
    )


def test_find_candidates_returns_values_and_offsets(spark):
    text = "é PASSWORD: 'hunter22' at db://app:s3cr3t@host, id 0123456789abcdef0123; Incomprehensibilities token=abc"
    candidates = collect_sorted_tuples(
        find_candidates(documents(spark, [(1, text)])), "value", "start", "end"
    )
    assert [value for value, _, _ in candidates] == [
        "0123456789abcdef0123",
        "hunter22",
        "s3cr3t",
    ]
    assert all(text[start:end] == value for value, start, end in candidates)


def test_rejects_false_positives_by_format_context_and_path(spark, scanner):
    predictions = scanner.scan(
        documents(spark, generate_labelled_documents(19, 400)), path="source"
    )
    assert predictions.count() == 400
    assert predictions.where("is_secret = (doc_id % 2 = 0)").count() >= 392


def test_edge_case_rows_are_scanned_and_redacted(spark, scanner):
    random = Random(20)
    secret_text = f"é api_key={random_token(random)} end"
    long_text = prose(random, 300_000)
    rows = [
        (2, ""),
        (3, secret_text),
        (3, secret_text),
        (3, "clean"),
        (None, f"{long_text} {secret_text}"),
    ]
    docs = documents(spark, [(1, None, None), *((*row, "src/app.py") for row in rows)])
    assert collect_sorted_tuples(
        scanner.scan(docs, "source"), "doc_id", "is_secret"
    ) == [(3, True), (3, True), (None, True)]
    masked = "é api_key=[SECRET] end"
    assert collect_sorted_tuples(scanner.redact(docs, "source")) == [
        (1, ""),
        (2, ""),
        (3, "clean"),
        (3, masked),
        (3, masked),
        (None, f"{long_text} {masked}"),
    ]
    assert scanner.scan(docs.limit(0)).count() == 0


@pytest.mark.parametrize(
    ("findings", "verdict"),
    [
        ([], True),
        (
            [
                (None, None, "changeme", None, False),
                ("a", "b", None, "c", True),
                ("a", "b", "c", "d", None),
            ],
            False,
        ),
    ],
)
def test_empty_or_single_class_labels_give_constant_prediction(
    spark, findings, verdict
):
    scanner = SecretScanner.fit(make_df(spark, FINDINGS_SCHEMA, findings))
    assert collect_sorted_tuples(
        scanner.scan(documents(spark, [(1, "pwd=hunter22")])), "is_secret"
    ) == [(verdict,)]
