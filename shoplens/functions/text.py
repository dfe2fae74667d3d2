"""Text normalisation and tokenisers for Russian review text.

All of these are native Spark expressions (Java regular expressions), so they
run inside whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that Python's str.isspace() treats as white space: ASCII
# controls 9-13 and 28-31, space, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
WS = f"[{WHITESPACE_CLASS}]"

# Characters kept by normalisation: Cyrillic а-я, Latin a-z, digits, white
# space and the punctuation . , ! ? ( ) : ; % + - /
KEPT_PUNCTUATION = ".,!?():;%+\\-/"
DEFAULT_ALPHABET = "а-яa-z0-9"

# Punctuation whose runs of one repeated character are squeezed to one.
SQUEEZED_PUNCTUATION = ".,!?:;"

URL_PATTERN = f"(https?://|www\\.)[^{WHITESPACE_CLASS}]*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: str | Column) -> Column:
    """Remove white space (as Python's str.strip sees it) at both ends."""
    return F.regexp_replace(_col(c), f"^{WS}+|{WS}+$", "")


def normalize_text(c: str | Column, alphabet: str = DEFAULT_ALPHABET) -> Column:
    """Normalise review text for text models.

    In order: lower case; ё to е; every http://, https:// or www. URL up to
    the next white space to a space; every character outside ``alphabet``,
    white space and the kept punctuation to a space; a run of one repeated
    character among . , ! ? : ; to one; white-space runs to one space; trim.
    Null stays null.
    """
    s = F.lower(_col(c))
    s = F.translate(s, "ё", "е")
    s = F.regexp_replace(s, URL_PATTERN, " ")
    s = F.regexp_replace(s, f"[^{alphabet}{WHITESPACE_CLASS}{KEPT_PUNCTUATION}]", " ")
    s = F.regexp_replace(s, f"([{SQUEEZED_PUNCTUATION}])\\1+", "$1")
    s = F.regexp_replace(s, f"{WS}+", " ")
    return F.btrim(s, F.lit(" "))


def word_count(c: str | Column) -> Column:
    """Number of single-space separated tokens of normalised text (0 if empty)."""
    s = _col(c)
    return F.when(s == "", F.lit(0)).otherwise(F.size(F.split(s, " "))).cast("int")


def letter_tokens(c: str | Column) -> Column:
    """Maximal runs of the letters а-я and a-z, in order."""
    return F.regexp_extract_all(_col(c), F.lit("([а-яa-z]+)"), 1)


def space_tokens(c: str | Column) -> Column:
    """Tokens of normalised text split on single spaces (empty text: none)."""
    s = _col(c)
    return F.when(s == "", F.array().cast("array<string>")).otherwise(F.split(s, " "))


def content_tokens(c: str | Column) -> Column:
    """Space tokens with leading and trailing kept punctuation removed."""
    edge = f"^[{KEPT_PUNCTUATION}]+|[{KEPT_PUNCTUATION}]+$"
    return F.transform(space_tokens(c), lambda t: F.regexp_replace(t, edge, ""))


def word_runs(c: str | Column, min_len: int = 2) -> Column:
    """Runs of ``min_len`` or more word characters (letters and digits).

    On normalised text the word characters are exactly а-я, a-z and 0-9.
    """
    return F.regexp_extract_all(_col(c), F.lit(f"([а-яa-z0-9_]{{{min_len},}})"), 1)


def cyrillic_terms(c: str | Column, min_len: int = 3) -> Column:
    """Word-character runs made only of а-я with at least ``min_len`` letters."""
    runs = F.regexp_extract_all(_col(c), F.lit("([а-яa-z0-9_]+)"), 1)
    return F.filter(runs, lambda t: t.rlike(f"^[а-я]{{{min_len},}}$"))


def with_bigrams(tokens: Column) -> Column:
    """Tokens followed by every adjacent pair joined by one space."""
    def extended(t: Column) -> Column:
        n = F.greatest(F.size(t) - 1, F.lit(0))
        return F.concat(t, F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.concat_ws(" ", a, b)))

    # Within the outer function the tokens are a value; used as an expression, they would be found anew for every pair.
    return F.transform(F.array(tokens), extended)[0]
