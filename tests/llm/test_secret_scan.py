"""Test secret candidate extraction, features and the random forest. All keys, tokens and passwords are fake."""

import random
import string

import pytest

from panelkit.llm import secret_scan
from panelkit.operators.columns import create_small_df
from tests.llm.made_up import make_documents_df, random_text
from tests.support import assert_same_rows, collect_rows

FINDING_SCHEMA = (
    "path string, before string, candidate string, after string, is_secret boolean"
)


def _random_finding(rng: random.Random) -> tuple:
    """Generate a labeled finding. Each false positive differs from a true secret in only one feature group."""
    token = "".join(rng.choices(string.ascii_letters + string.digits, k=31)) + "7"
    identifier = (
        "".join(map(str.capitalize, rng.choices(secret_scan.CODE_WORDS, k=9)))[:31]
        + "7"
    )
    return rng.choice(
        [
            *[("src/app.py", 'api_key = "', token, '"', True)] * 3,
            ("tests/fixtures.py", 'api_key = "', token, '"', False),
            ("src/app.py", 'checksum = "', token, '"', False),
            ("src/app.py", 'api_key = "', identifier, '"', False),
            ("src/app.py", 'api_key = "', rng.choice("xX0") * 32, '"', False),
            ("src/app.py", 'api_key = "', token * 40, '"', False),
        ]
    )


@pytest.fixture(scope="module")
def secret_filter(spark):
    rng = random.Random(19)
    rows = [_random_finding(rng) for _ in range(400)] + [
        (None,) * 5,
        (None, None, "abcdef", None, False),
    ]
    return secret_scan.train_secret_filter(create_small_df(spark, rows, FINDING_SCHEMA))


def test_candidates_have_exact_spans(spark):
    key_block = (
        "-----BEGIN RSA PRIVATE KEY-----\nbWFkZSB1cA==\n-----END RSA PRIVATE KEY-----"
    )
    secrets = ["a1" * 10, "hunter2!", "s3cret", key_block, "Z9" * 100_000]
    text = (
        "{} \N{ROCKET} PASSWORD: '{}' db://me:{}@host {} "
        + random_text(random.Random(20), 50_000)
        + " {}"
    )
    text = text.format(*secrets)
    docs_df = make_documents_df(
        spark,
        [(1, text), (1, text), (2, None), (3, ""), (4, "plain words")],
        clashing=["path", "gap"],
    )
    candidates = sorted(
        secret_scan.find_candidates(docs_df).collect(), key=lambda row: row.start
    )
    assert (
        [row.candidate for row in candidates]
        == [text[row.start : row.end] for row in candidates]
        == secrets
    )
    assert (candidates[1].before, candidates[1].after) == (
        " \N{ROCKET} PASSWORD: '",
        "' db://me:",
    )


def test_dictionary_coverage_counts_overlapping_words_once(spark):
    texts_df = create_small_df(
        spark, [["xxPassWordsmith9"], ["q9\nz"], [""]], "text string"
    )
    coverage_expr = secret_scan.count_covered_characters(
        "text", ["pass", "password", "wordsmith"]
    )
    assert collect_rows(texts_df.selectExpr(coverage_expr)) == [(13,), (0,), (0,)]


def test_corpus_dictionary_ranks_words_by_document_frequency(spark):
    docs_df = make_documents_df(
        spark, [(1, "rare rare rare Common"), (2, "common a1bcde"), (3, None)]
    )
    assert set(secret_scan.build_corpus_dictionary(docs_df, 1)) - set(
        secret_scan.CODE_WORDS
    ) == {"common"}


def test_redacts_held_out_secrets_but_not_false_positives(spark, secret_filter, capsys):
    rng = random.Random(21)
    findings = [_random_finding(rng) for _ in range(200)]
    rows = [
        (doc_id, path, before + value + after)
        for doc_id, (path, before, value, after, _) in enumerate(findings)
    ]
    docs_df = create_small_df(
        spark,
        [*rows, (200, None, None), (201, None, "")],
        "doc_id long, path string, text string",
    )
    redacted_df = secret_scan.redact(
        docs_df, secret_filter.judge(secret_scan.find_candidates(docs_df))
    )

    texts = [row.text for row in sorted(redacted_df.collect())]
    expected = [
        before + ("[SECRET]" if is_secret else value) + after
        for _, before, value, after, is_secret in findings
    ]
    assert texts[200:] == [None, ""] and sum(map(str.__eq__, texts, expected)) >= 196
    redacted_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_untrained_filter_redacts_multiple_secrets_per_document(spark):
    untrained_filter = secret_scan.train_secret_filter(
        create_small_df(spark, [], FINDING_SCHEMA)
    )
    docs_df = make_documents_df(
        spark, [(1, f"{'a1' * 8} é {'b2' * 8}")], clashing=["path", "secrets"]
    )
    redacted_df = secret_scan.redact(
        docs_df, untrained_filter.judge(secret_scan.find_candidates(docs_df))
    )
    assert_same_rows(
        redacted_df, [(1, "[SECRET] é [SECRET]", [(0, 16, 1.0), (19, 35, 1.0)], [])]
    )


def test_handles_single_class_training_data_and_empty_input(spark):
    finding_df = create_small_df(
        spark, [("p", "", "abcdef", "", False)], FINDING_SCHEMA
    )
    single_class_filter = secret_scan.train_secret_filter(finding_df)
    assert collect_rows(
        single_class_filter.judge(finding_df).select("score", "is_secret")
    ) == [(0.0, False)]
    assert single_class_filter.judge(
        secret_scan.find_candidates(make_documents_df(spark, [], clashing=["path"]))
    ).isEmpty()
