"""Tests for secret scanning. All credentials in this module are fake."""

from __future__ import annotations

import hashlib
import re
from random import Random
from string import ascii_letters, digits

from staylake.llm.queries import secret_spans
from staylake.llm.secret_scan import find_secrets
from tests.llm.corpus import with_conflicting_columns, make_documents
from tests.rows import row_multiset

TEXT_FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "ſecret",
        "TOKEN",
        "toKen",
        "api_key",
        "APIKEY",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        "=",
        ":",
        " = ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
        "abc",
        "0123456789ab",
        "deadbeef" * 2,
        "QWERTY12",
        "f" * 31,
    ),
]
NON_SECRET_TEXTS = [
    "Donaudampfschifffahrtsgesellschaft internationalization",
    "AbstractSingletonProxyFactoryBean MAX_CONNECTION_RETRY_COUNT_V2 get_user_by_id_or_email",
    "https://example.com/docs/latest/api/python/reference/index.html",
    "order-123e4567-e89b-12d3-a456-426614174000 01ARZ3NDEKTSV4RRFFQ69G5FAV 507f1f77bcf86cd799439011",
    "9233A8ECF7C5B09FE5949719B6B82BC439E9329B sha256-47DEQpj8HBSa+/TImW+5JCeuQeRkm5NMpJWZG3hSuFU=",
    "1234-5678-9012-3456-7890-1234 ------------------------ xqxqxqxqxqxqxqxqxqxqxqxq",
    "data:image/png;base64,iVBORw0KGgoZk3qXv8LmT2pWq9RzYc4NbVx7",
]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 8
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 16
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def test_pattern_rules_match_reference_on_random_texts(spark, tmp_path):
    rng = Random(1)
    texts = ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(2000)]
    make_documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(secret_spans(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        spans = find_reference_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
    assert all(sum(row[column] for row in rows) > 30 for column in (1, 2, 3))


def test_detects_random_strings_but_ignores_digests_and_identifiers(spark):
    rng = Random(2)
    keys = [
        "".join(rng.choices(ascii_letters + digits, k=rng.randint(24, 60)))
        for _ in range(100)
    ]
    texts = [f"é use {key}, please" for key in keys] + NON_SECRET_TEXTS
    actual = dict(
        find_secrets(make_documents(spark, enumerate(texts)))
        .select("doc_id", "secrets")
        .collect()
    )
    expected = [[("random", 6, 6 + len(key), 6)] for key in keys] + [[]] * len(
        NON_SECRET_TEXTS
    )
    assert actual == dict(enumerate(expected))


def test_detects_key_inside_path_or_after_prefix(spark):
    rng = Random(3)
    # These keys and URLs are fake.
    keys = ["".join(rng.choices(ascii_letters + digits, k=24)) for _ in range(20)]
    keys += [f"{key[:8]}-{key[8:16]}/{key[16:]}" for key in keys]
    contexts = [
        ("é https://example.com/docs/latest/api/python/reference/", ""),
        ("https://example.com/services/incoming/", "/messages/general/index.html"),
        ("production_payment_service_signing_", "-rotated-yesterday"),
    ]
    cases = [(prefix, key, suffix) for prefix, suffix in contexts for key in keys]
    secrets_df = find_secrets(
        make_documents(spark, enumerate(map("".join, cases)))
    ).select("doc_id", "secrets")
    expected = [
        [("random", len(prefix), len(prefix + key), len(prefix))]
        for prefix, key, _ in cases
    ]
    assert dict(secrets_df.collect()) == dict(enumerate(expected))


def test_redaction_handles_edge_case_rows(spark):
    padding = "word " * 600_000
    secret_text = f"token = '{'ab12' * 10}' end"
    docs_df = with_conflicting_columns(
        make_documents(
            spark,
            [
                (1, None),
                (2, ""),
                (None, secret_text),
                (None, secret_text),
                (3, padding + secret_text),
            ],
        )
    )
    secrets_df = find_secrets(docs_df).selectExpr(
        "doc_id", "get(secrets, 1).start", "right(redacted, 54)", "rank"
    )
    redacted = f"token = '{'*' * 40}' end"
    expected = [
        (1, None, None),
        (2, None, None),
        (None, 9, redacted),
        (None, 9, redacted),
        (3, len(padding) + 9, redacted),
    ]
    assert row_multiset(secrets_df.collect()) == row_multiset(
        (*row, "theirs") for row in expected
    )
    assert find_secrets(docs_df.limit(0)).isEmpty()
