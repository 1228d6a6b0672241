"""Secret detection using regex rules and a characters-per-token heuristic.

A BPE vocabulary encodes natural text with long tokens and random strings with short ones. A long
string with few characters per token is therefore likely to be a key, unless it matches a known
harmless format such as a checksum or a UUID.
"""

import base64
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from batchlens.llm.batches import Batches, iter_chunks, map_batches, worker_cache
from batchlens.llm.corpus import select_texts
from batchlens.llm.tokenizer import Vocabulary


class _Rule(NamedTuple):
    """A detection rule. The last capture group is the secret, of at least ``min_length`` chars."""

    kind: str
    pattern: str
    min_length: int = 0


class _Finding(NamedTuple):
    kind: str
    start: int
    end: int
    secret_start: int


_RULES = (
    _Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    _Rule("access", r"(AKIA[A-Z0-9]{16,})"),
    _Rule("hex", r"([0-9a-f]{24,})"),
    _Rule("random", r"([A-Za-z0-9+/_-]{20,}={0,2})"),
)
KINDS = tuple(rule.kind for rule in _RULES)

# High-entropy strings that are not secrets: hex digests from MD5 to SHA-512, Subresource Integrity
# hashes, ULIDs, and anything containing a UUID.
_ALLOWLIST_PATTERN = re.compile(
    r"(?:0x)?(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|sha(?:1|256|384|512)-.+"
    r"|[0-7][0-9A-HJKMNP-TV-Z]{25}"
    r"|.*(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}).*"
)
# Splits snake_case, camelCase, paths, etc. into words and numbers. Mixed-case random strings give
# much shorter parts. Single-case random strings give long parts, but those encode as short tokens.
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")
_MEAN_NAME_PART = 3.5
_MEAN_NAME_TOKEN = 2.5

# Pre-tokenization pattern expected by the byte-level BPE rank files.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# BPE merging takes superlinear time, so long strings are tokenized in chunks of this length.
_TOKENIZE_CHUNK_SIZE = 1024

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def scan_secrets(
    docs: DataFrame,
    ranks: Vocabulary,
    max_chars_per_token: float = 1.9,
    redact: bool = False,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for each row, plus the redacted ``text`` if ``redact`` is set.

    ``ranks`` is a tiktoken rank file. Each span has a ``kind``, a ``start`` and an exclusive
    ``end``, measured in code points. Spans are sorted by start, then by kind in ``KINDS`` order:

    - ``assign``: a name such as ``password`` assigned a value of six or more characters (only the
      value is redacted);
    - ``access``: a cloud access key id;
    - ``hex``: 24 or more lowercase hex digits;
    - ``random``: 20 or more characters flagged by the characters-per-token check and not fully
      covered by spans of the other kinds.

    Spans of the same kind never overlap. Null or empty text has no spans; null and duplicate ids
    are passed through. Does not trigger a shuffle.
    """
    schema = (
        "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    options = {
        "ranks": ranks,
        "max_chars_per_token": max_chars_per_token,
        "redact": redact,
    }
    return map_batches(
        select_texts(docs), _scan_batches, schema + ", text string" * redact, **options
    )


def chars_per_token(string: str, ranks: Vocabulary) -> float:
    return len(string) / _count_tokens(string, ranks)


def is_digest_or_identifier(string: str, ranks: Vocabulary) -> bool:
    return _ALLOWLIST_PATTERN.fullmatch(string) is not None or _is_identifier(
        string, ranks
    )


def _is_identifier(string: str, ranks: Vocabulary) -> bool:
    """Check if the parts resemble words in length and token count. A number counts as one token."""

    def count_min_tokens(part: str) -> int:
        # Most words are in the vocabulary only in their prose form: lowercase with a leading space.
        variants = part, f" {part.lower()}"
        return (
            1
            if part.isdigit()
            else min(_count_tokens(variant, ranks) for variant in variants)
        )

    parts = _NAME_PARTS.findall(string)
    n_chars = sum(map(len, parts))
    has_long_parts = n_chars >= _MEAN_NAME_PART * len(parts)
    return has_long_parts and n_chars >= _MEAN_NAME_TOKEN * sum(
        map(count_min_tokens, parts)
    )


def _count_tokens(string: str, ranks: Vocabulary) -> int:
    starts = range(0, len(string), _TOKENIZE_CHUNK_SIZE)
    chunks = (string[start : start + _TOKENIZE_CHUNK_SIZE] for start in starts)
    return sum(len(_load_encoding(ranks).encode_ordinary(chunk)) for chunk in chunks)


def _scan_batches(
    batches: Batches, ranks: Vocabulary, max_chars_per_token: float, redact: bool
) -> Batches:
    def is_random(string: str) -> bool:
        if is_digest_or_identifier(string, ranks):
            return False
        return chars_per_token(string, ranks) <= max_chars_per_token

    for chunk in iter_chunks(batches):
        # Prefilter with Arrow's regex engine to cheaply find the few texts that match each rule.
        matches = [
            pc.match_substring_regex(chunk["text"], rule.pattern) for rule in _RULES
        ]
        matches = np.column_stack(
            [column.to_numpy(zero_copy_only=False) for column in matches]
        )
        spans = [[]] * chunk.num_rows
        redacted = [None] * chunk.num_rows
        for row in np.flatnonzero(matches.any(axis=1)):
            text = chunk["text"][row].as_buffer().to_pybytes().decode(errors="replace")
            rules = [
                rule for rule, is_matched in zip(_RULES, matches[row]) if is_matched
            ]
            findings = sorted(
                _find_secrets(text, rules, is_random), key=lambda finding: finding.start
            )
            spans[row] = [
                (finding.kind, finding.start, finding.end) for finding in findings
            ]
            redacted[row] = _redact(text, findings) if redact else None
        columns = {
            "doc_id": chunk["doc_id"],
            "spans": pa.array(spans, pa.list_(_SPAN_TYPE)),
        }
        if redact:
            columns["text"] = pc.coalesce(
                pa.array(redacted, chunk["text"].type), chunk["text"]
            )
        yield pa.record_batch(columns)


def _find_secrets(text: str, rules: list[_Rule], is_random) -> Iterator[_Finding]:
    covered = np.zeros(len(text), bool)
    for rule in rules:
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex)
            if rule.kind == "random":
                is_secret = not covered[start:end].all() and is_random(text[start:end])
            else:
                is_secret = end - start >= rule.min_length
            if is_secret:
                covered[match.start() : end] = True
                yield _Finding(rule.kind, match.start(), end, secret_start=start)


def _redact(text: str, findings: list[_Finding]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (finding.secret_start, finding.end) for finding in findings
    ):
        if start >= cursor:
            parts += [text[cursor:start], "[SECRET]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


@worker_cache
def _load_encoding(ranks: Vocabulary) -> tiktoken.Encoding:
    lines = map(bytes.split, ranks.content.splitlines())
    token_ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        ranks.name,
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=token_ranks,
        special_tokens={},
    )
