"""Detect credentials in text using regex rules and a token-efficiency heuristic.

A BPE vocabulary encodes natural language and code at three to five characters per token, but random
strings at only one or two. A long string with few characters per token is therefore flagged as a
secret, unless it matches a known hash or identifier format.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from staylake.llm.texts import Chunks, add_columns_with_arrow, read_vocabulary

# Regex rules as (kind, pattern, minimum length of the captured value).
RULES = (
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)

# Pre-tokenization pattern for byte-level BPE.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Allowlist of formats that look random but are public by design.
_NON_SECRET_PATTERNS = {
    "integrity hash": r"sha(?:1|256|384|512)-[A-Za-z0-9+/]{27,86}=*",
    "UUID": r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "object id, MD5 or SHA": "|".join(
        f"[0-9A-Fa-f]{{{size}}}" for size in (24, 32, 40, 56, 64, 96, 128)
    ),
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "content id": r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    "number or time": r"[0-9]+(?:T[0-9]+)?Z?",
}
_NON_SECRET_REGEX = re.compile(
    f"(?<![A-Za-z0-9])(?:{'|'.join(_NON_SECRET_PATTERNS.values())})(?![A-Za-z0-9])"
)
_IDENTIFIER_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_SEGMENT = re.compile(r"[A-Za-z0-9]+=*")

# A segment with at least this many characters per token is treated as a word, not part of a key.
_WORD_CHARS_PER_TOKEN = 3

# Excludes separator lines, padding and placeholders, which repeat a few characters and also tokenize poorly.
_MIN_DISTINCT_CHARS = 7

Span = tuple[str, int, int, int]


class _SecretScanner:
    def __init__(self, bpe_ranks: str, min_length: int, max_chars_per_token: float):
        merges = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, bpe_ranks.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "secret-scan",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=merges,
            special_tokens={},
        )
        self._limit = max_chars_per_token
        self._word_limit = max(max_chars_per_token, _WORD_CHARS_PER_TOKEN)
        self._rules = [
            (kind, re.compile(pattern, re.ASCII), min_value_length)
            for kind, pattern, min_value_length in RULES
        ]
        self._runs = re.compile(f"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}")
        self.any_candidate = "|".join(
            [self._runs.pattern, *(pattern for _, pattern, _ in RULES)]
        )

    def _chars_per_token(self, candidate: str) -> float:
        """Return the higher of the raw and word-split ratios, as `getUserId` only tokenizes well when split."""
        words = "".join(
            f" {word.lower()}" for word in _IDENTIFIER_PART.findall(candidate)
        )
        return len(candidate) / min(
            len(self._encoding.encode_ordinary(text)) for text in (candidate, words)
        )

    def _is_random(self, candidate: str) -> bool:
        return any(
            len(set(part)) >= _MIN_DISTINCT_CHARS
            and self._chars_per_token(part) < self._limit
            for part in self._runs.findall(_NON_SECRET_REGEX.sub(" ", candidate))
        )

    def _random_parts(self, candidate: str) -> Iterator[tuple[int, int]]:
        """Yield the candidate's full range if it looks random, otherwise the random ranges between its words.

        Words can mask a key by raising the average ratio. Keys may contain separators, so consecutive
        non-word segments are tested together before falling back to individual segments.
        """
        if self._is_random(candidate):
            yield 0, len(candidate)
            return
        masked = _NON_SECRET_REGEX.sub(_replace_with_spaces, candidate)
        for match in self._runs.finditer(_SEGMENT.sub(self._unless_word, masked)):
            segments = [
                segment.span() for segment in _SEGMENT.finditer(masked, *match.span())
            ]
            if len(segments) > 1 and self._is_random(
                candidate[segments[0][0] : segments[-1][1]]
            ):
                yield segments[0][0], segments[-1][1]
            else:
                yield from (
                    (start, end)
                    for start, end in segments
                    if self._is_random(candidate[start:end])
                )

    def _unless_word(self, segment: re.Match) -> str:
        return (
            _replace_with_spaces(segment)
            if self._chars_per_token(segment[0]) >= self._word_limit
            else segment[0]
        )

    def spans(self, text: str) -> list[Span]:
        findings = [
            (kind, *match.span(), match.start(1))
            for kind, pattern, min_value_length in self._rules
            for match in pattern.finditer(text)
            if len(match[1]) >= min_value_length
        ]
        unmatched_text = _redact_ranges(
            text, [(start, end) for _, start, end, _ in findings]
        )
        for candidate in self._runs.finditer(unmatched_text):
            if not text.endswith(";base64,", 0, candidate.start()):
                offset = candidate.start()
                findings += [
                    ("random", offset + start, offset + end, offset + start)
                    for start, end in self._random_parts(candidate[0])
                ]
        return sorted(findings, key=lambda span: span[1])


def _replace_with_spaces(match: re.Match) -> str:
    return " " * len(match[0])


def _redact_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    parts, cursor = [], 0
    for start, end in sorted(ranges):
        parts += [text[cursor:start], "*" * (end - max(start, cursor))]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def find_secrets(
    docs: DataFrame,
    vocabulary_path: str | None = None,
    min_length: int = 20,
    max_chars_per_token: float = 1.9,
) -> DataFrame:
    """Add `secrets` (spans detected in `text`) and `redacted` (the text with their values masked by `*`).

    Each span has a `kind` (from `RULES`, or 'random') and `start`, `end` and `value_start` as zero-based
    code point offsets, with `end` exclusive. `start` precedes `value_start` only for assignments, where
    it points at the keyword. Spans from different rules may overlap; they are sorted by start, then by
    rule order. Candidates of at least `min_length` characters that match no rule are tested for token
    efficiency using the tiktoken rank file at `vocabulary_path`. Parts of that length delimited by '/',
    '_', '-' or '+' are also tested, to catch keys inside a path or after a prefix.

    Rows are scanned independently without a shuffle, so duplicate rows give duplicate results, and other
    columns may be null. Null or empty text has no spans. `redacted` is null when no spans are found.
    """
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary_path, "byte_bpe_50k.tiktoken")
    )

    def scan(chunks: Chunks) -> Iterator[tuple]:
        scanner = _SecretScanner(ranks_broadcast.value, min_length, max_chars_per_token)
        for texts in chunks:
            secrets = [[]] * len(texts)
            redacted = [None] * len(texts)
            for row_idx in pc.indices_nonzero(
                pc.match_substring_regex(texts, scanner.any_candidate)
            ).to_pylist():
                text = texts[row_idx].as_py()
                if spans := scanner.spans(text):
                    secrets[row_idx] = spans
                    redacted[row_idx] = _redact_ranges(
                        text, [(value_start, end) for _, _, end, value_start in spans]
                    )
            yield secrets, redacted

    span_type = "struct<kind: string, start: bigint, end: bigint, value_start: bigint>"
    return add_columns_with_arrow(
        docs, f"secrets array<{span_type}>, redacted string", scan
    )
