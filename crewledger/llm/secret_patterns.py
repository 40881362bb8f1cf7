"""Regex patterns for secret detection: fixed rules, and candidates for a model to score."""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CONTEXT_CHARS = 24


class Pattern(NamedTuple):
    """A regex whose matches are kept only if their ``value`` group contains a ``telling`` match.

    ``screen`` is a prefilter regex that skips most texts cheaply. It must match part of every
    valid match.
    """

    kind: str
    expression: str
    telling: str
    screen: str

    def matches(self, texts: pa.Array) -> Iterator[tuple[int, re.Match[str]]]:
        """Yield ``(row index, match)`` for the leftmost non-overlapping matches in each text."""
        raw = texts.cast(pa.large_binary()).fill_null(b"")
        regex = re.compile(self.expression, re.ASCII)
        value_regex = re.compile(self.telling)
        for row in np.flatnonzero(pc.match_substring_regex(raw, self.screen)).tolist():
            for match in regex.finditer(raw[row].as_py().decode(errors="replace")):
                if value_regex.search(match["value"]):
                    yield row, match


_ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
_NON_WORD_HINT = "[0-9]|[a-z][A-Z]"

RULES = (
    Pattern(
        "assign", _ASSIGNMENT + "(?P<value>[A-Za-z0-9+/_.=-]+)", ".{6}", _ASSIGNMENT
    ),
    Pattern("access", "(?P<value>AKIA[A-Z0-9]+)", ".{20}", "AKIA"),
    Pattern("hex", "(?P<value>[0-9a-f]{24,})", ".{24}", "[0-9a-f]{24}"),
)

_CREDENTIAL = (
    r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?|authorization"
    r"|(?:\b|_|api|access|private|secret)(?:key|pass|auth|pin|pw))"
)
_CUE = (
    rf"""(?i:{_CREDENTIAL}["']?(?:[ \t]*(?::=|=>|[:=])|[ \t]+(?:is|was)[: \t])"""
    rf"|(?:bearer|--{_CREDENTIAL})[ \t])[ \t]*"
)
# Match a quoted value, or an unquoted one up to whitespace, excluding trailing ".", "," and ";".
_ANY_VALUE = r"""(?P<quote>["'])?(?P<value>(?(quote)(?:\\.|[^\\\n])*?(?=(?P=quote))|\S*[^\s.,;]))"""

KEY_LIKE_PATTERN = Pattern(
    "model",
    "(?P<value>[A-Za-z0-9][A-Za-z0-9+/_.~!$-]{6,}[A-Za-z0-9]={0,2})",
    _NON_WORD_HINT,
    _NON_WORD_HINT,
)
CUED_PATTERN = Pattern("model", f"(?:{_CUE})+{_ANY_VALUE}", ".", _CUE)
CANDIDATE_PATTERNS = (KEY_LIKE_PATTERN, CUED_PATTERN)


def extract_with_context(match: re.Match[str]) -> tuple[str, str, str]:
    """Return ``(before, value, after)``, with up to ``CONTEXT_CHARS`` characters on each side."""
    start, end = match.span("value")
    text, value = match.string, match["value"]
    return (
        text[max(start - CONTEXT_CHARS, 0) : start],
        value,
        text[end : end + CONTEXT_CHARS],
    )
