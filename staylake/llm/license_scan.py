"""Detect license notices and SPDX tags in text and score how restrictive they are.

An Aho-Corasick automaton matches all phrases in a single pass over a text's words, ignoring case,
punctuation and line breaks. The expression following an SPDX tag is parsed from the original text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import ahocorasick
from pyspark.sql import DataFrame

from staylake.llm.license_expressions import (
    NO_GRANT,
    RESTRICTIONS,
    UNKNOWN,
    MalformedExpression,
    evaluate,
    to_postfix,
)
from staylake.llm.texts import WORD_BYTE_TABLE, Chunks, add_columns_with_arrow

# License notice phrases, normalized to lowercase words, mapped to their labels.
BASE_NOTICES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
NOTICES = BASE_NOTICES | {
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "cc0",
    "creative commons zero": "cc0",
    "creative commons attribution": "cc-by",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution sharealike": "cc-by-sa",
    "creativecommons org licenses by": "cc-by",
    "creativecommons org licenses by nc": "cc-by-nc",
    "creativecommons org licenses by nd": "cc-by-nd",
    "creativecommons org licenses by sa": "cc-by-sa",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "boost",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "general public licence": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "european union public licence": "eupl",
    "open database license": "odbl",
}
_TAG = "spdx license identifier"
_AFTER_TAG = re.compile(r"""["']?[ \t]*[:=][ \t]*["']?""")

_SCHEMA = (
    "n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, "
    "tags array<struct<word: bigint, expression: string, labels: array<string>, restriction: double>>, "
    "licenses array<string>, restriction double"
)


def _find_phrase_matches(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> list[tuple[int, str]]:
    """Return (start word index, phrase) for each match, sorted by position and then longest phrase first."""
    text = b" ".join([b"", *words, b""]).decode("latin-1")
    matches, prev_end, word_count = [], 0, 0
    for match_end, phrase in automaton.iter(text):
        word_count += text.count(" ", prev_end, match_end)
        prev_end = match_end
        matches.append((word_count - len(phrase.split()), phrase))
    return sorted(matches, key=lambda match: (match[0], -len(match[1])))


def _parse_spdx_tags(text: bytes, tag_word_indices: list[int]) -> Iterator[tuple]:
    word_ends = [
        match.end() for match in re.finditer(rb"[^ ]+", text.translate(WORD_BYTE_TABLE))
    ]
    decoded = text.decode("latin-1")
    for word_index in tag_word_indices:
        if separator := _AFTER_TAG.match(
            decoded, word_ends[word_index + _TAG.count(" ")]
        ):
            try:
                postfix, end = to_postfix(decoded, separator.end())
                labels, restriction = evaluate(postfix)
                yield word_index, decoded[separator.end() : end].strip(), sorted(
                    labels
                ), restriction
            except MalformedExpression:
                yield word_index, None, [UNKNOWN], NO_GRANT


def _scan_text(
    automaton: ahocorasick.Automaton, phrases: Mapping[str, str], text: bytes
) -> tuple:
    words = text.lower().translate(WORD_BYTE_TABLE).split()
    matches = _find_phrase_matches(automaton, words)
    notices = [
        (word_index, phrase, phrases[phrase])
        for word_index, phrase in matches
        if phrase != _TAG
    ]
    tag_word_indices = [word_index for word_index, phrase in matches if phrase == _TAG]
    tags = list(_parse_spdx_tags(text, tag_word_indices)) if tag_word_indices else []

    licenses = {label for *_, label in notices}.union(
        *(labels for _, _, labels, _ in tags)
    )
    restriction = max((tag[-1] for tag in tags), default=0.0)
    max_end = 0
    for word_index, phrase, label in notices:
        if (end := word_index + len(phrase.split())) > max_end:
            restriction = max(restriction, RESTRICTIONS.get(label, NO_GRANT))
            max_end = end
    return len(words), notices, tags, sorted(licenses), restriction


def find_licenses(docs: DataFrame, phrases: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan `text` for licenses and add the `n_words`, `notices`, `tags`, `licenses` and `restriction` columns.

    Words are runs of ASCII letters, digits and non-ASCII characters, ASCII-lowercased and indexed from 0.
    Every phrase match is reported as a notice, even if nested in a longer one. `restriction` is the highest
    score among tags and outermost notices, from 0 (no matches, or unrestricted) to 1 (no rights granted).
    A malformed tag has a null `expression`; like an unrecognized identifier, it is 'unknown' and scores 1.

    Rows are processed independently without a shuffle, so duplicates are preserved and other columns
    may be null. Null or empty text has no words and no matches.
    """

    def scan(chunks: Chunks) -> Iterator[tuple]:
        automaton = ahocorasick.Automaton()
        for phrase in (*phrases, _TAG):
            automaton.add_word(f" {phrase} ".encode().decode("latin-1"), phrase)
        automaton.make_automaton()
        for texts in chunks:
            yield tuple(
                zip(
                    *(
                        _scan_text(automaton, phrases, text)
                        for text in texts.cast("binary").to_pylist()
                    )
                )
            )

    return add_columns_with_arrow(docs, _SCHEMA, scan)
