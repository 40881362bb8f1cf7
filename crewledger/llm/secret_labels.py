"""Labelled findings that bootstrap the secret model until human-reviewed ones are available."""

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline

from crewledger.llm.frames import map_texts
from crewledger.llm.secret_patterns import (
    CUED_PATTERN,
    KEY_LIKE_PATTERN,
    RULES,
    extract_with_context,
)

FINDING_SCHEMA = "before string, value string, after string, label int"

_FINDING_TYPE = pa.struct(
    {
        "before": pa.string(),
        "value": pa.string(),
        "after": pa.string(),
        "label": pa.int32(),
    }
)

# Addresses, dates, versions, paths and names consist of numbers and words with optional end digits.
_PLAIN_PART = re.compile(r"\d+|(?:[A-Z]?[a-z]+(?:[A-Z][a-z]{2,})*|[A-Z]+)\d{0,4}")

# Inputs for synthetic examples: key alphabets and prefixes, cues that precede keys and non-secret
# values, and filler words.
_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "_-",
    string.ascii_lowercase + string.digits,
    string.ascii_uppercase + string.digits,
)
_KEY_PREFIXES = (
    "",
    "",
    "",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "AIza",
    "eyJ",
)
_KEY_CUES = (
    "Bearer ",
    "auth: ",
    'credential = "',
    "key ",
    "pass: ",
    "pwd=",
    "the password is ",
)
_OTHER_CUES = (
    "call ",
    "file: ",
    "id=",
    'name = "',
    "on ",
    "order ",
    "see ",
    "version ",
)
_FILLER_WORDS = """
    about account after build client config data der every file first get handler index item les
    list long manager model name network number open page para queue read report request result
    server set string table test that the through update user value view window with work zone
    """.split()

# Cues that precede user-chosen passwords, and non-secret values that appear in the same position.
_PASSWORD_NAMES = """
    password Password DB_PASSWORD passwd passphrase pass pwd PWD secret token api_key key auth
    credential pin
    """.split()
_PASSWORD_SEPARATORS = (
    "=",
    "=",
    ": ",
    " = ",
    ' = "',
    "='",
    '": "',
    " is ",
    " is ",
    " was ",
)
_NON_PASSWORD_WORDS = """
    a an the not no in to too being now only also always never that your this still then used set
    required optional incorrect invalid valid wrong correct missing empty expired stored changed
    reset hashed encrypted generated automatically sent saved shared needed important essential
    simple strong weak hidden unknown available case-sensitive consistency understanding something
    true false null None nil undefined string str yes enabled disabled
    [SECRET] [REDACTED] <hidden> *** ******** xxxxxxxx %s {} ?
    """.split()


def build_seed_findings(docs: DataFrame, *, n_synthetic: int = 6_000) -> DataFrame:
    """Build high-confidence labelled findings in the schema that ``fit_secret_model`` expects.

    Candidates in ``docs`` are positive if a fixed rule confirms them, and negative if they contain
    only words and numbers and follow no cue. Another ``n_synthetic`` examples cover keys and
    passwords that no rule matches. Each appears once with surrounding words and once with only its
    cue, as in a config file.
    """
    schema = f"findings array<struct<{FINDING_SCHEMA}>>"
    corpus_findings = map_texts(docs.select("text"), _label_candidates, schema).select(
        inline("findings")
    )
    synthetic_findings = pa.Table.from_struct_array(
        pa.array(_generate_findings(n_synthetic), _FINDING_TYPE)
    )
    return corpus_findings.union(docs.sparkSession.createDataFrame(synthetic_findings))


def _label_candidates(texts: pa.Array) -> Sequence[pa.Array]:
    confirmed_spans = defaultdict(set)
    for rule in RULES:
        for row, match in rule.matches(texts):
            confirmed_spans[row].add(match.span("value"))
    cued_offsets = defaultdict(set)
    for row, match in CUED_PATTERN.matches(texts):
        cued_offsets[row].update(range(*match.span("value")))
    findings = [[] for _ in range(len(texts))]
    for row, match in KEY_LIKE_PATTERN.matches(texts):
        is_secret = match.span() in confirmed_spans[row]
        is_plain = all(map(_PLAIN_PART.fullmatch, re.findall("[A-Za-z0-9]+", match[0])))
        if is_secret or (is_plain and match.start() not in cued_offsets[row]):
            findings[row].append((*extract_with_context(match), int(is_secret)))
    return [pa.array(findings, pa.list_(_FINDING_TYPE))]


def _generate_findings(count: int) -> Iterator[tuple[str, str, str, int]]:
    rng = random.Random(0)
    context_rng = random.Random(1)
    for i in range(count):
        context_words = (
            rng.choices(_FILLER_WORDS, k=rng.randint(0, 6)) for _ in range(2)
        )
        before, after = (
            _generate_context(context_rng, words) for words in context_words
        )
        label = i % 2
        if i % 20 == 0:
            # Some passwords are all digits, so only the cue distinguishes them from other numbers.
            name = "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 12)))
            cue = name + rng.choice((" ", " ", rng.choice(_PASSWORD_SEPARATORS)))
            value = "".join(rng.choices(string.digits, k=rng.randint(8, 20)))
        elif i % 5 < 2:
            cue = rng.choice(_PASSWORD_NAMES) + rng.choice(_PASSWORD_SEPARATORS)
            value = _generate_password(rng) if label else _generate_non_password(rng)
        else:
            cue = rng.choice(("", rng.choice(_KEY_CUES if label else _OTHER_CUES)))
            value = (
                _generate_key(rng, 8 if cue else 20)
                if label
                else _generate_non_secret(rng)
            )
        terminator = (
            cue[-1]
            if cue.endswith(('"', "'"))
            else rng.choice(("", "", ".", ",", "\n"))
        )
        yield f"{before} {cue}".lstrip(), value, f"{terminator} {after}".rstrip(), label
        yield cue, value, terminator.rstrip(), label


def _generate_context(rng: random.Random, words: list[str]) -> str:
    """Replace about half the words with random letters, so unknown words predict neither label."""
    random_words = (
        "".join(rng.choices(string.ascii_lowercase, k=len(word))) for word in words
    )
    return " ".join(map(rng.choice, zip(words, random_words)))


def _generate_key(rng: random.Random, min_length: int) -> str:
    body = rng.choices(rng.choice(_ALPHABETS), k=rng.randint(min_length, 48))
    return rng.choice(_KEY_PREFIXES) + "".join(body)


def _generate_password(rng: random.Random) -> str:
    def generate_word() -> str:
        syllable_parts = (
            "bcdfghklmnprrssttvwy",
            "aeeiou",
            ("", "", "", "c", "l", "n", "r", "s", "t"),
        )
        pseudoword = "".join(map(rng.choice, syllable_parts * 2))
        return rng.choice((pseudoword, rng.choice(_FILLER_WORDS)))

    first_word = rng.choice((str.lower, str.title))(generate_word())
    number, symbol = str(rng.randrange(10 ** rng.randint(1, 4))), rng.choice(
        "@#%&*!$?^"
    )
    alphabet = string.ascii_letters + string.digits + "@#%&*!$?^" * 2
    return rng.choice(
        (
            "".join(generate_word() for _ in range(rng.randint(3, 5))),
            rng.choice(("", "-")).join([first_word, generate_word(), generate_word()]),
            first_word
            + rng.choice(
                (number, number + symbol, symbol + number, symbol + generate_word())
            ),
            (first_word + generate_word()).translate(str.maketrans("aoe", "@03"))
            + symbol
            + number,
            "".join(rng.choices(alphabet, k=rng.randint(6, 20))),
            rng.choice(
                (first_word + number, str(rng.randrange(1000, 10 ** rng.randint(4, 9))))
            ),
        )
    )


def _generate_non_password(rng: random.Random) -> str:
    word = rng.choice(_FILLER_WORDS)
    name = rng.choice(_PASSWORD_NAMES)
    placeholders = (
        f"<{name}>",
        f"${{{name.upper()}}}",
        f"{word}.{name}",
        f"{word}_{name}()",
        "[SECRET]",
    )
    return rng.choice(
        rng.choice(
            (_NON_PASSWORD_WORDS, _NON_PASSWORD_WORDS, _FILLER_WORDS, placeholders)
        )
    )


def _generate_non_secret(rng: random.Random) -> str:
    def generate_digits(
        *lengths: int, separator: str = "-", alphabet: str = string.digits
    ) -> str:
        return separator.join(
            "".join(rng.choices(alphabet, k=length)) for length in lengths
        )

    words = rng.choices(_FILLER_WORDS, k=rng.randint(2, 5))
    number = generate_digits(rng.randint(1, 4))
    return rng.choice(
        (
            words[0] + "".join(map(str.title, words[1:])) + rng.choice(("", number)),
            "".join(map(str.title, words)),
            rng.choice("_-./").join([*words, number]),
            "_".join([*words, number]).upper(),
            "".join(words[:2]) + number,
            "".join(rng.choices(string.ascii_lowercase, k=7))
            + rng.choice("._-")
            + number,
            generate_digits(4, 2, 2),
            generate_digits(rng.randint(8, 18)),
            generate_digits(*rng.choices((1, 2, 3), k=4), separator="."),
            generate_digits(8, 4, 4, 4, 12, alphabet="0123456789abcdef"),
        )
    )
