"""Detect candidate secrets in text and extract the features used to classify them."""

import re
from collections import Counter
from collections.abc import Container, Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

# Publicly known formats of provider-issued access keys and tokens.
_PROVIDER_TOKEN_PATTERNS = (
    r"(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    r"gh[pousr]_[A-Za-z0-9]{36,}",
    r"(?:github_pat_|glpat-|xox[abprs]-|[sr]k_(?:live|test)_|sk-|AIza)[\w-]{20,}",
    r"eyJ[\w-]{8,1000}\.[\w-]{8,}\.[\w-]{8,}",
)
_SECRET_NAME_PATTERN = "pass(?:word|wd|phrase)|pwd|secret|token|credential|(?:api|access|auth|private)[_ -]?key"
_ASSIGNMENT_PATTERN = " {0,8}(?:=>|:=|[:=]) {0,8}"
_KEY_MARKER_PATTERN = "[A-Z ]{0,20}PRIVATE KEY[A-Z ]{0,6}-----"

# Ordered from most to least specific. Each pattern captures the candidate and behaves the same in RE2 and Python.
RULES = {
    "private_key": rf"(-----BEGIN {_KEY_MARKER_PATTERN}(?:(?:-?[^-])+-----END {_KEY_MARKER_PATTERN}|(?:\s+[A-Za-z0-9+/=]{{16,}})+))",
    "issued_token": rf"\b({'|'.join(_PROVIDER_TOKEN_PATTERNS)})",
    "url_password": r"://[^\s/:@]{1,100}:([^\s/@]{3,})@",
    "assignment": rf"""(?i)(?:(?:{_SECRET_NAME_PATTERN})\w{{0,32}}["']?{_ASSIGNMENT_PATTERN}|bearer )["']?([^\s"']{{6,}})""",
    "long_string": r"([\w+/-]{20,}={0,2})",
}

# Context and file path keywords that suggest either a real credential or a false positive.
SECRET_WORDS = (
    "password",
    "passwd",
    "pwd",
    "secret",
    "token",
    "key",
    "auth",
    "bearer",
    "credential",
    "login",
)
HARMLESS_WORDS = (
    "example",
    "sample",
    "placeholder",
    "dummy",
    "sha",
    "md",
    "hash",
    "checksum",
    "commit",
    "id",
    "uuid",
)
SECRET_PATHS = ("env", "config", "settings", "credentials", "secrets", "deploy", "prod")
HARMLESS_PATHS = (
    "test",
    "tests",
    "fixtures",
    "examples",
    "docs",
    "readme",
    "lock",
    "vendor",
)

_CONTEXT_CHARS = 48
SHORTEST_WORD, LONGEST_WORD = 4, 16

_CHARACTER_CLASSES = "aA0-"


class Candidate(NamedTuple):
    """A candidate secret and its surrounding context. Character offsets are zero-based, and ``end`` is exclusive."""

    start: int
    end: int
    kind: str
    value: str
    before: str
    after: str


def may_hold_candidates(texts: pa.Array) -> pa.Array:
    """Return a mask of the texts that match any rule, computed in one linear pass."""
    return pc.match_substring_regex(
        texts, "|".join(f"(?:{pattern})" for pattern in RULES.values())
    ).fill_null(False)


def find_candidates(text: str) -> Iterator[Candidate]:
    """Yield the matches of all rules, skipping those fully covered by matches of higher-priority rules."""
    covered = bytearray(len(text))
    for kind, pattern in RULES.items():
        for match in re.finditer(pattern, text, re.ASCII):
            start, end = match.span(1)
            if covered.find(0, start, end) >= 0:
                covered[start:end] = b"\1" * (end - start)
                before = text[max(0, start - _CONTEXT_CHARS) : start]
                after = text[end : end + _CONTEXT_CHARS]
                yield Candidate(start, end, kind, match[1], before, after)


def features(
    kind: str,
    value: str,
    before: str,
    after: str,
    path: str,
    dictionary: Container[str],
) -> list[float]:
    """Build the feature vector: rule, length, character transitions, dictionary coverage, path and context keywords."""
    num_pairs = max(1, len(value) - 1)
    transitions = Counter(pairwise(map(_character_class, value)))
    codepoint_deltas = Counter(
        ord(second) - ord(first) for first, second in pairwise(value)
    )
    preceding_words = _extract_words(before)
    path_words = _extract_words(path)
    contexts = preceding_words[-1:], preceding_words[-4:], _extract_words(after)[:3]
    return [
        *(kind == rule for rule in RULES),
        len(value),
        *(
            transitions[first, second] / num_pairs
            for first in _CHARACTER_CLASSES
            for second in _CHARACTER_CLASSES
        ),
        sum(count for (first, second), count in transitions.items() if first != second)
        / num_pairs,
        (codepoint_deltas[0] + codepoint_deltas[1]) / num_pairs,
        _dictionary_coverage(value, dictionary),
        *(
            sum(word in keywords for word in path_words)
            for keywords in (SECRET_PATHS, HARMLESS_PATHS)
        ),
        *(
            sum(word in keywords for word in context)
            for context in contexts
            for keywords in (SECRET_WORDS, HARMLESS_WORDS)
        ),
    ]


def _character_class(character: str) -> str:
    return (
        "A"
        if character.isupper()
        else "a" if character.isalpha() else "0" if character.isdigit() else "-"
    )


def _extract_words(text: str) -> list[str]:
    return re.findall(r"[^\W\d_]+", text.lower())


def _dictionary_coverage(value: str, dictionary: Container[str]) -> float:
    """Return the fraction of characters covered by dictionary words, using greedy longest matching."""
    covered = 0
    for token in _extract_words(value):
        offset = 0
        while offset + SHORTEST_WORD <= len(token):
            sizes = range(min(LONGEST_WORD, len(token) - offset), SHORTEST_WORD - 1, -1)
            size = next(
                (size for size in sizes if token[offset : offset + size] in dictionary),
                0,
            )
            covered, offset = covered + size, offset + max(size, 1)
    return covered / max(1, len(value))
