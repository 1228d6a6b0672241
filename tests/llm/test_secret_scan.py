import hashlib
import random
import re
import string

import pytest

from batchlens.llm import queries
from batchlens.llm.secret_scan import is_digest_or_identifier, scan_secrets
from batchlens.llm.tokenizer import Vocabulary
from tests.llm.corpora import EDGE_CASE_DOCS, VERY_LONG_TEXT, make_docs_df, load_docs

# All keys and passwords in this file are fake test values.
FAKE_SECRET = "q7Zk2Xv9Lw4Rb8Tn3Yc6Jm1Hd5Gf0PsA"
PATTERN_SAMPLES = [
    f'😀é token = "{"ab12" * 10}" PassWD:hunter22, api_key=short secret=token=abcdefg',
    f"AKIA{'A1' * 8} AKIA{'B' * 15} {'f' * 23} x{'0' * 24}y",
    "paſſword=abcdefgh toKen=abcdefgh apikey' :  'a+b/c_d.e=f-g token\t=abcdefgh",
    f"{VERY_LONG_TEXT} password={FAKE_SECRET}",
]
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
SINGLE_CASE_ALPHABETS = [
    letters + digits
    for letters in (string.ascii_lowercase, string.ascii_uppercase)
    for digits in ("", "234567", string.digits)
]


def generate_random_keys(alphabet: str) -> list[str]:
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(300)]


def find_pattern_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def scan(spark):
    vocabulary = Vocabulary.read("byte_bpe_50k.tiktoken")
    return lambda docs, **options: scan_secrets(
        make_docs_df(spark, docs), vocabulary, **options
    ).collect()


def test_detects_patterns_in_edge_case_rows(scan):
    docs = [*EDGE_CASE_DOCS, *enumerate(PATTERN_SAMPLES, start=100)]
    actual = [(row.doc_id, [tuple(span) for span in row.spans]) for row in scan(docs)]
    assert actual == [(doc_id, find_pattern_spans(text)) for doc_id, text in docs]
    assert all(spans for _, spans in actual[len(EDGE_CASE_DOCS) :])


def test_detects_random_strings_by_token_density(scan):
    rng = random.Random(0)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(24, 64))) for _ in range(300)]
    results = scan((doc_id, f"é uses {key}.") for doc_id, key in enumerate(keys))
    n_detected = sum(
        row.spans == [("random", 7, 7 + len(key))] for row, key in zip(results, keys)
    )
    assert n_detected >= 0.97 * len(keys)


@pytest.mark.parametrize("alphabet", SINGLE_CASE_ALPHABETS)
def test_single_case_keys_are_not_classified_as_identifiers(alphabet):
    vocabulary = Vocabulary.read("byte_bpe_50k.tiktoken")
    assert not any(
        is_digest_or_identifier(key, vocabulary)
        for key in generate_random_keys(alphabet)
    )


@pytest.mark.parametrize("alphabet", SINGLE_CASE_ALPHABETS)
def test_detects_single_case_keys_by_token_density(scan, alphabet, request):
    if alphabet == string.ascii_lowercase:
        reason = "About 7% of these keys have more than 1.9 characters per token."
        request.applymarker(pytest.mark.xfail(reason=reason, strict=True))
    keys = generate_random_keys(alphabet)
    results = scan((doc_id, f"é uses {key}.") for doc_id, key in enumerate(keys))
    n_detected = sum(
        row.spans == [("random", 7, 7 + len(key))] for row, key in zip(results, keys)
    )
    assert n_detected >= 0.97 * len(keys)


def test_uppercase_names_and_numbers_are_not_flagged(scan):
    non_secrets = [
        "MAX_PARTITION_BYTES_PER_WORKER",
        "order_2024_0131_000123456",
        "9081726354" * 2,
    ]
    assert not any(row.spans for row in scan(enumerate(non_secrets)))


def test_digests_and_identifiers_are_not_flagged(scan):
    non_secrets = [
        "550e8400-e29b-41d4-a716-446655440000",
        hashlib.sha256(b"x").hexdigest().upper(),
        f"sha256-{FAKE_SECRET}{FAKE_SECRET[:11]}=",
        "01ARZ3NDEKTSV4RRFFQ69G5FAV",
        "AbstractSingletonProxyFactoryBean max_partition_bytes_2024 usr/local/share/python3/site",
        "Donaudampfschifffahrtsgesellschaft " + "-" * 40,
    ]
    assert not any(row.spans for row in scan(enumerate(non_secrets)))


def test_overlapping_spans_are_redacted_once(scan):
    docs = [(1, f"token=x{'ab' * 12}y and {FAKE_SECRET}."), (2, "clean"), (3, None)]
    redacted = [row.text for row in scan(docs, redact=True)]
    assert redacted == ["token=[SECRET] and [SECRET].", "clean", ""]


def test_reports_full_assignment_but_redacts_only_value(scan):
    [row] = scan([(1, "é password: 'hunter22'")], redact=True)
    assert (row.spans, row.text) == ([("assign", 2, 21)], "é password: '[SECRET]'")


def test_empty_input_returns_no_rows(scan):
    assert scan([]) == []


def test_query_returns_spans_with_counts_and_digest(spark, medium_data):
    corpus = load_docs(medium_data)
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, medium_data).collect()
    }
    assert len(rows_by_id) == len(corpus) and any(
        row.spans for row in rows_by_id.values()
    )
    for doc_id, text in corpus:
        spans = find_pattern_spans(text)
        labels = [":".join(map(str, span)) for span in spans]
        counts = [
            sum(span[0] == pattern[0] for span in spans) for pattern in SECRET_PATTERNS
        ]
        digest = hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert rows_by_id[doc_id][1:5] == (*counts, digest)
        assert set(labels) <= set(rows_by_id[doc_id].spans.split(","))
