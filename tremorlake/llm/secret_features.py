"""Candidate secrets in a text, and what a classifier gets to know about each. Built-in functions only."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

# Parts of the names that secrets are assigned to.
SECRET_NAMES = "password|passwd|passphrase|pwd|secret|token|key|credential|auth|bearer"
# Words that announce a random-looking value which is no secret.
NON_SECRET_NAMES = "commit|checksum|digest|hash|sha1|sha256|sha512|md5|etag|revision|version|order|request|trace|id"
# Words that mark a value as an example, and parts of values that only stand in for a secret.
EXAMPLE_WORDS = "example|sample|dummy|placeholder"
PLACEHOLDERS = rf"{EXAMPLE_WORDS}|changeme|redacted|your[_-]|xxxxxx|00000000|12345678|^[<\[{{*]|^\$[{{(]"
# The published formats of common access keys: cloud, code hosting, chat, payment and JSON web tokens.
KEY_FORMATS = (
    r"A[KS]IA[0-9A-Z]{16}",
    r"AIza[\w-]{35}",
    r"gh[pousr]_[0-9A-Za-z]{36}",
    r"glpat-[\w-]{20}",
    r"xox[abpr]-[0-9A-Za-z-]{20,}",
    r"[sr]k_live_[0-9A-Za-z]{20,}",
    r"eyJ[\w-]{10,}\.[\w-]{10,}\.[\w-]{10,}",
)
# Words in the paths of files that rarely hold a real secret, and of those that often do.
EXAMPLE_PATHS = "test|spec|example|sample|fixture|mock|docs?/|readme|lock"
CONFIG_PATHS = "env|conf|setting|secret|credential|deploy|prod"

MIN_WORD, MAX_WORD = 3, 8
CONTEXT_CHARS = 40

_PRIVATE_KEY = r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[\w\s+/=:,\\]++(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?"
_ASSIGNED_VALUE = r"(?<=[=:]|[=:][ \"']|[=:] [\"'])(?!/)[!#-&(-+\--:<>?@-_a-~]{7,}[\w!#$%&*+/>@\]^}~]={0,2}"
_LONG_TOKEN = r"[\w+/-]{16,}+(?:\.[\w-]{10,}+){0,2}+(?:={1,2}+(?![\w\"']))?"
# A private key, a value of 8 characters or more after '=' or ':', or any token of 16 or more.
CANDIDATE_PATTERN = (
    rf"(?<![\w+/-])(?=[!-~]{{8}})(?:{_PRIVATE_KEY}|{_ASSIGNED_VALUE}|{_LONG_TOKEN})"
)


def split_on_candidates(text: Column | str) -> Column:
    """struct(values, gaps): the candidates, and the text before, between and after them."""
    values = F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
    return F.struct(
        values.alias("values"), F.split(text, CANDIDATE_PATTERN).alias("gaps")
    )


def candidates(parts: Column, path: Column) -> Column:
    """An array of struct(value, before, after, path), from the result of `dissect`."""

    def candidate(value: Column, number: Column) -> Column:
        reach = F.lit(CONTEXT_CHARS)
        before = F.right(parts["gaps"][number], reach)
        after = F.left(parts["gaps"][number + 1], reach)
        return F.struct(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            path.alias("path"),
        )

    return F.transform(parts["values"], candidate)


def _count_matches(value: Column, pattern: str) -> Column:
    return F.regexp_count(value, F.lit(pattern))


def _matches(value: Column, pattern: str) -> Column:
    return F.coalesce(value.rlike(pattern), F.lit(False))


def _preceded_by_name(before: Column, names: str) -> Column:
    """Whether the last word before a candidate ends in one of `names`."""
    return _matches(before, rf"(?i)(?:{names})s?(?: is)?[\W_]{{1,6}}$")


def class_changes(value: Column) -> Column:
    """How often a small letter, capital, digit or other character is followed by one of another kind."""
    return _count_matches(
        value, r"[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|\d(?=\D)|[^a-zA-Z\d](?=[a-zA-Z\d])"
    )


def dictionary_coverage(value: Column, dictionary: Collection[str]) -> Column:
    """How many characters of `value` lie within a word of `dictionary`, whatever their case."""
    letters_from_each = F.regexp_extract_all(
        F.lower(value), F.lit(rf"(?s)(?=([a-z]{{0,{MAX_WORD}}}))."), 1
    )

    def longest_word(letters: Column) -> Column:
        beginnings = F.transform(
            F.lit(list(range(MIN_WORD, MAX_WORD + 1))),
            lambda length: F.left(letters, length),
        )
        return F.length(
            F.array_max(
                F.filter(beginnings, lambda beginning: beginning.isin(*dictionary))
            )
        )

    def advance(so_far: Column, letters: Column) -> Column:
        ahead = F.greatest(so_far["ahead"] - 1, longest_word(letters))
        return F.struct(ahead.alias("ahead"), covered(so_far).alias("covered"))

    def covered(so_far: Column) -> Column:
        return so_far["covered"] + (so_far["ahead"] > 0).cast("int")

    return F.aggregate(
        letters_from_each, F.expr("struct(0 AS ahead, 0 AS covered)"), advance, covered
    )


def has_key_format(value: Column) -> Column:
    return _matches(value, rf"^(?:{'|'.join(KEY_FORMATS)})$|^-----BEGIN ")


def features(finding: Column, dictionary: Collection[str]) -> Column:
    """A struct of numbers that describe a struct(value, before, after, path). None of them is ever null."""
    value, before, after, path = (
        F.coalesce(finding[name], F.lit(""))
        for name in ("value", "before", "after", "path")
    )
    length = F.greatest(F.length(value), F.lit(1))
    numbers = {
        "length": length,
        "class_changes": class_changes(value) / length,
        "consonant_pairs": _count_matches(
            value, r"(?i)[b-df-hj-np-tv-xz](?=[b-df-hj-np-tv-xz])"
        )
        / length,
        "repeated_characters": _count_matches(value, r"(.)(?=\1)") / length,
        "digits": _count_matches(value, r"\d") / length,
        "capitals": _count_matches(value, "[A-Z]") / length,
        "separators": _count_matches(value, "[-_./]") / length,
        "key_format": has_key_format(value),
        "dictionary_coverage": dictionary_coverage(value, dictionary) / length,
        "placeholder": _matches(value, f"(?i){PLACEHOLDERS}"),
        "example_path": _matches(path, f"(?i){EXAMPLE_PATHS}"),
        "config_path": _matches(path, f"(?i){CONFIG_PATHS}"),
        "named_secret": _preceded_by_name(before, SECRET_NAMES),
        "named_harmless": _preceded_by_name(before, NON_SECRET_NAMES),
        "secret_words_nearby": _count_matches(
            F.concat_ws(" ", before, after), f"(?i){SECRET_NAMES}"
        ),
        "example_words_nearby": _count_matches(
            F.concat_ws(" ", before, after), f"(?i){EXAMPLE_WORDS}"
        ),
    }
    return F.struct(
        *[number.cast("double").alias(name) for name, number in numbers.items()]
    )


def heuristic_label(finding: Column) -> Column:
    """True or false where plain rules leave no doubt about a finding, and null for all others.

    A key in a published format, or a jumbled value assigned to a secret's name, is a secret. Placeholders,
    numbers, plain words and values announced as harmless are not.
    """
    value = finding["value"]
    named_secret = _preceded_by_name(finding["before"], SECRET_NAMES)
    changes = class_changes(F.regexp_replace(value, r"[\W_]", ""))
    return (
        F.when(_matches(value, f"(?i){PLACEHOLDERS}"), False)
        .when(
            has_key_format(value) | (named_secret & (5 * changes >= F.length(value))),
            True,
        )
        .when(
            ~named_secret
            & ((changes <= 1) | _preceded_by_name(finding["before"], NON_SECRET_NAMES)),
            False,
        )
    )
