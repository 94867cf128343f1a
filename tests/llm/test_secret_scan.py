"""Test the secret scanner against hand-written cases and a brute-force reference. All credentials here are fake."""

import hashlib
import random
import re

from pyspark.sql.functions import length

from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, create_docs_df, read_parquet_rows
from tillsight.llm import queries
from tillsight.llm.secret_scan import (
    PROXIMITY_WINDOW,
    SCOPE_BREAK_RULE,
    SECRET,
    WEAK_DETECTION_RULES,
    redact_secrets,
    scan_secrets,
)

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_TOKEN = "MadeUp0" * 5
FAKE_HEX_SECRET = "0123456789abcdef" * 2

BASE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
KIND_ORDER = [*BASE_RULES, *(rule.name for rule in WEAK_DETECTION_RULES)]
SECRET_KINDS = {
    "assign",
    "hex",
    *(rule.name for rule in WEAK_DETECTION_RULES if rule.role == SECRET),
}


def brute_force_spans(text):
    text = text or ""
    base_spans = [
        (name, *match.span())
        for name, (pattern, group, min_length) in BASE_RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    weak_spans = [
        (rule.name, *match.span())
        for rule in WEAK_DETECTION_RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
    ]
    scope_breaks = [
        match.start() for match in re.finditer(SCOPE_BREAK_RULE.pattern, text)
    ]

    def is_credential_pair(left, right):
        same_scope = not any(
            (offset <= left[1]) != (offset <= right[1]) for offset in scope_breaks
        )
        within_window = (
            0 <= max(left[1] - right[2], right[1] - left[2]) <= PROXIMITY_WINDOW
        )
        return (
            same_scope
            and within_window
            and (left[0] in SECRET_KINDS) != (right[0] in SECRET_KINDS)
        )

    reported_spans = base_spans + [
        span
        for span in weak_spans
        if any(is_credential_pair(span, other) for other in base_spans + weak_spans)
    ]
    return sorted(reported_spans, key=lambda span: (span[1], KIND_ORDER.index(span[0])))


def test_weak_matches_require_nearby_complementary_match(spark):
    cases = {
        f"see {FAKE_OPAQUE_TOKEN}": [],
        "user=alice host=db.example.com": [],
        f"pwd=abcd {FAKE_OPAQUE_TOKEN}": [],
        f"https://example.com/{FAKE_OPAQUE_TOKEN}": [],
        f"{FAKE_ACCESS_KEY} {FAKE_OPAQUE_TOKEN}": [FAKE_ACCESS_KEY, FAKE_OPAQUE_TOKEN],
        "user=alice\npwd=open!\nhost=db.example.com": [
            "user=alice",
            "pwd=open!",
            "host=db.example.com",
        ],
        "https://api.example.com/v1 Token: 'abcdef'": [
            "https://api.example.com/v1",
            "Token: 'abcdef",
        ],
        "user=alice\n \npwd=open!": [],
        "[one]\nuser=alice\n[two]\npwd=open!": [],
        FAKE_ACCESS_KEY
        + " " * PROXIMITY_WINDOW
        + FAKE_OPAQUE_TOKEN: [FAKE_ACCESS_KEY, FAKE_OPAQUE_TOKEN],
        FAKE_ACCESS_KEY
        + " " * (PROXIMITY_WINDOW + 1)
        + FAKE_OPAQUE_TOKEN: [FAKE_ACCESS_KEY],
        "token: token: abcdefgh": [],
        f"secret=abcde {FAKE_ACCESS_KEY[:19]} {FAKE_HEX_SECRET[:23]}": [],
        f"\N{SHOPPING TROLLEY}\N{SHOPPING TROLLEY} APIKEY={FAKE_HEX_SECRET}": [
            f"APIKEY={FAKE_HEX_SECRET}",
            FAKE_HEX_SECRET,
        ],
    }
    texts = list(cases)
    actual = scan_secrets(create_docs_df(spark, enumerate(texts))).collect()
    assert {
        texts[doc_id]: [texts[doc_id][start:end] for _, start, end in spans]
        for doc_id, spans in actual
    } == cases


def test_scan_matches_brute_force_on_edge_case_and_random_rows(
    spark, without_broadcasts
):
    rng = random.Random(0)
    fragments = [
        FAKE_ACCESS_KEY,
        FAKE_OPAQUE_TOKEN,
        FAKE_HEX_SECRET,
        "password",
        "pwd",
        "user",
        "=",
        ": ",
        '"',
        "abc",
        "ftp://",
        " ",
        "\n",
        "\xe9 " * 40,
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *("".join(rng.choices(fragments, k=60)) for _ in range(150)),
            ]
        )
    )
    rows += [
        (None, FAKE_HEX_SECRET),
        (None, f"x {FAKE_ACCESS_KEY}"),
        (500, f"{FAKE_HEX_SECRET} {FAKE_HEX_SECRET}"),
        (500, f"{FAKE_HEX_SECRET} {FAKE_HEX_SECRET}"),
        (501, f"\xe9{FAKE_HEX_SECRET} " * 20_000),
    ]
    actual = scan_secrets(create_docs_df(spark, rows, clashing=True)).collect()
    assert_same_rows(
        [(doc_id, list(map(tuple, spans))) for doc_id, spans in actual],
        [(doc_id, brute_force_spans(text)) for doc_id, text in rows],
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        f"﻿a \N{SHOPPING TROLLEY} token={FAKE_HEX_SECRET}﻿ b {FAKE_ACCESS_KEY}": "﻿a \N{SHOPPING TROLLEY} #﻿ b #",
        f"{FAKE_HEX_SECRET} user=alice.": "# #",
        f"\xe9{FAKE_HEX_SECRET} " * 20_000: "\xe9# " * 20_000,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    docs_df = create_docs_df(spark, enumerate(cases), clashing=True).withColumn(
        "n_chars", length("text").cast("long")
    )
    redacted_df = redact_secrets(docs_df, replacement="#")
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, text, None if text is None else len(text), "extra")
        for doc_id, text in enumerate(cases.values())
    ]
    assert_same_rows(redacted_df.select("doc_id", "text", "n_chars", "key"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(create_docs_df(spark, [])).collect()
        == redact_secrets(create_docs_df(spark, [])).collect()
        == []
    )


def test_secret_spans_query_matches_reference_on_sample_corpus(spark, medium_data):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)

    expected = []
    for doc_id, text in read_parquet_rows(medium_data, "documents", "doc_id", "text"):
        spans = brute_force_spans(text)
        digest = hashlib.sha256(
            format_spans(span for span in spans if span[0] in BASE_RULES).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(sum(span[0] == kind for span in spans) for kind in BASE_RULES),
                digest,
                format_spans(spans),
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_spans(spark, medium_data), expected)
