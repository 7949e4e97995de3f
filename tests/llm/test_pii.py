"""All addresses, accounts, card numbers, passwords and keys in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import random
import re

import pandas as pd
import pytest

from holdfast.llm import queries
from holdfast.llm.pii import find_personal_data, redact_personal_data
from holdfast.sources.tables import table_path
from tests.llm.corpus import make_documents_df, make_edge_case_rows
from tests.support import assert_same_rows

CARD_NUMBER = "4111 1111 1111 1111"
FAKE_API_KEY = "m4d3up0k3y9f0r7t3st5x2z8"

REDACTIONS = {
    "😀 mail a.b@example.com.": "😀 mail [EMAIL].",
    "a@b.c_d@e.f": "[EMAIL][EMAIL]",
    "from 192.0.2.1 and 192.0.2.256": "from [IP] and 192.0.2.256",
    f"order {CARD_NUMBER}, not 4111 1111 1111 1112": "order [CARD], not 4111 1111 1111 1112",
    "+1 (202) 555-0143": "[PHONE]",
    "+1 (202) 555-0143 4111111111111111": "[GROUPED_PHONE] [GROUPED_CARD]",
    "GB82 WEST 1234 5698 7654 32 or GB83WEST12345698765432": "[IBAN] or GB83WEST12345698765432",
    "ES91 2100 0418 4502 0005 1332 BIC TESTESBB": "[IBAN] BIC TESTESBB",
    "BE68 5390 0754 7034 ES91 2100 0418 4502 0005 1332 2024": "[IBAN] [IBAN] 2024",
    "Amex 378282246310005": "Amex [SHORT_CARD]",
    "parcel 378282246310005": "parcel 378282246310005",
    "SSN: 123-45-6789": "SSN: [SSN]",
    "part 123-45-6789": "part 123-45-6789",
    "call 020 7946 0018": "call [LOCAL_PHONE]",
    "call about order 020 7946 0018": "call about order 020 7946 0018",
    "at 2001:db8::1 since 2024:12:31": "at [IPV6] since 2024:12:31",
    "password=s3cr3tw0rd and Password: forgotten": "password=[PASSWORD] and Password: forgotten",
    "root@192.0.2.1": "[EMAIL]",
    f'token = "{FAKE_API_KEY}".': 'token = "[SECRET]".',
    f'{{"clientSecret":"{FAKE_API_KEY}=="}} API_KEY={FAKE_API_KEY}': '{"clientSecret":"[SECRET]"} API_KEY=[SECRET]',
    f"Authorization: Bearer {FAKE_API_KEY}": "Authorization: Bearer [SECRET]",
    f"cache key: {FAKE_API_KEY}, or just {FAKE_API_KEY}": f"cache key: {FAKE_API_KEY}, or just {FAKE_API_KEY}",
    "token = read_from_the_environment_2": "token = read_from_the_environment_2",
    "key: a1a1a1a1a1a1a1a1a1a1": "key: a1a1a1a1a1a1a1a1a1a1",
    f"ghp_{FAKE_API_KEY} AKIA{FAKE_API_KEY[:16].upper()} eyJ{FAKE_API_KEY}.{FAKE_API_KEY}.{FAKE_API_KEY}": "[ACCESS_KEY] [ACCESS_KEY] [ACCESS_KEY]",
    "a task-that-nobody-finished-in-2020": "a task-that-nobody-finished-in-2020",
    f"-----BEGIN TEST PRIVATE KEY-----\n{FAKE_API_KEY}\n-----END TEST PRIVATE KEY-----": "[PRIVATE_KEY]",
}


def reference_base_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_luhn_valid(digits):
        return (
            sum(
                n if i % 2 == 0 else 2 * n - 9 * (n > 4)
                for i, n in enumerate(reversed(digits))
            )
            % 10
            == 0
        )

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and is_luhn_valid(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in detectors.items()
    ]


def test_base_spans_match_regex_reference_on_sample_and_random_texts(
    spark, sample_dir, tmp_path
):
    rng = random.Random(0)
    fragments = [
        *"@.+- (_é\n",
        "a",
        "b.c",
        "0001",
        "25",
        "1.2.",
        "256",
        "+49 30",
        CARD_NUMBER,
        "٣",
        "order ",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(5000)
    ]
    texts = [
        None,
        *random_texts,
        *pd.read_parquet(table_path(sample_dir, "documents")).text,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        table_path(str(tmp_path), "documents")
    )
    actual = sorted(queries.personal_data_spans(spark, str(tmp_path)).collect())
    for row, text in zip(actual, texts, strict=True):
        spans = reference_base_spans(text)
        serialized_spans = ",".join(sum(spans, []))
        assert row[1:6] == (
            *map(len, spans),
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
        assert row.spans.startswith(serialized_spans)


def test_spans_are_validated_scored_and_redacted(spark):
    actual = (
        redact_personal_data(make_documents_df(spark, enumerate(REDACTIONS)))
        .select("doc_id", "text")
        .collect()
    )
    assert [text for _, text in sorted(actual)] == list(REDACTIONS.values())


def test_redacts_all_secret_tokens_in_sample_documents(spark, large_dir):
    docs = queries.read_documents(spark, large_dir)
    contains_token = "text RLIKE '[0-9a-f]{40}'"
    assert (
        docs.where(contains_token).count() > 100
        and redact_personal_data(docs).where(contains_token).count() == 0
    )


def test_only_nearby_context_words_affect_score(spark):
    texts = [
        f"visa {CARD_NUMBER}",
        CARD_NUMBER,
        f"{CARD_NUMBER} invoice",
        f"visa{' ' * 50}{CARD_NUMBER}",
    ]
    actual = sorted(
        find_personal_data(make_documents_df(spark, enumerate(texts)))
        .select("doc_id", "spans")
        .collect()
    )
    assert [span.score for _, (span,) in actual] == pytest.approx([1.0, 0.8, 0.55, 0.8])


def test_scans_long_character_runs_in_linear_time(spark):
    text = f"{'a' * 1_000_000} {'7' * 1_000_000} {'0' * 5000}1.2.3.4 a@example.com"
    (row,) = (
        find_personal_data(make_documents_df(spark, [(1, text)]))
        .select("spans")
        .collect()
    )
    assert [(span.kind, span.end) for span in row.spans] == [
        ("email", len(text)),
        ("ip", len(text) - 14),
    ]


def test_edge_case_rows_without_pii_are_unchanged(odd_docs, no_docs):
    assert_same_rows(redact_personal_data(odd_docs).collect(), odd_docs.collect())
    assert find_personal_data(odd_docs).select("spans").collect() == [([],)] * len(
        make_edge_case_rows()
    )
    assert find_personal_data(no_docs).collect() == []
