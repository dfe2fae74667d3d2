"""Replace personal values by keyed pseudonyms of the same format.

A Feistel network permutes all values of one format, for instance all dates or all card numbers that pass their check
digit. The result is again a valid value of that format, and under one key equal values get equal pseudonyms in every
document, so records stay linked while the value itself is gone.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from datetime import date, timedelta
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049  # to 2099-12-31

#: What each kind of value looks like; the order is that of preference where two could match.
PATTERNS = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}",
    "access_key": r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
    "secret": r"(?i:\b(?:token|password|passwd|secret|api[_-]?key)\b)\s*[=:]\s*[\"']?[A-Za-z0-9+/_-]{8,}",
    "date": r"(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\d-]|\.\d)",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\d|\.\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<![\d-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)",
}
FIND = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in PATTERNS.items()))
#: The groups in which card numbers are printed. Among other numbers only these count as a card.
PRINTED_CARD = re.compile(r"\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?:\1\d{3})?|\d{4}([ -])\d{6}\2\d{4,5}")
#: Where a card or phone number may end and another number begin.
NUMBER_END = re.compile(r"(?<=\d)(?=[ -]\d)")
#: Every match holds one of these characters.
HINT = re.compile(r"[0-9@=:]")
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX = "0123456789abcdef"


def permute(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 to size - 1, with one permutation for each kind.

    The network works on an even number of bits that holds `size`; a result outside is permuted again.
    """
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for i in range(ROUNDS):
            data = f"{kind}/{size}/{i}/{right}".encode()
            wide = b"".join(blake2b(data, key=key, salt=bytes([n])).digest() for n in range(half // 512 + 1))
            left, right = right, left ^ (int.from_bytes(wide, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, kind: str, alphabets: Sequence[str] = ALPHABETS) -> str:
    """Permute letters and digits among all texts with the same kinds of characters in the same places."""
    places = [(i, a) for i, c in enumerate(text) for a in alphabets if c in a]
    value, size = 0, 1
    for i, a in places:
        value, size = value * len(a) + a.index(text[i]), size * len(a)
    value = permute(value, size, key, kind) if places else 0
    out = list(text)
    for i, a in reversed(places):
        value, at = divmod(value, len(a))
        out[i] = a[at]
    return "".join(out)


def check_digit(digits: str) -> str:
    """The digit that makes `digits` pass the Luhn check when it follows them."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _lay_out(digits: str, like: str) -> str:
    """Put digits where `like` has some."""
    rest = iter(digits)
    return "".join(next(rest) if c.isdigit() else c for c in like)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if check_digit(digits[:-1]) != digits[-1] or len(set(digits)) == 1:
        return None
    body = permute_text(digits[:-1], key, "card")
    return _lay_out(body + check_digit(body), text)


def _date(text: str, key: bytes) -> str | None:
    a, b, c = (int(x) for x in re.split(r"\D", text))
    year_first = len(text.split("-")[0]) == 4
    try:
        day = date(a, b, c) if year_first else date(c, b, a)
    except ValueError:
        return None
    if not 0 <= (day - FIRST_DAY).days < DAYS:
        return None
    new = FIRST_DAY + timedelta(permute((day - FIRST_DAY).days, DAYS, key, "date"))
    return _lay_out(new.strftime("%Y%m%d" if year_first else "%d%m%Y"), text)


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, permute(int.from_bytes(parts, "big"), 1 << 32, key, "ip").to_bytes(4, "big")))


def _ssn(text: str, key: bytes) -> str | None:
    if text[:3] in ("000", "666") or text[0] == "9" or text[4:6] == "00" or text[7:] == "0000":
        return None
    return permute_text(text, key, "ssn")


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    country = re.match(r"\+\d{1,3}(?=\D)", text)
    keep = len(country[0]) - 1 if country else 1
    return _lay_out(digits[:keep] + permute_text(digits[keep:], key, "phone"), text) if 8 <= len(digits) <= 15 else None


def _secret(text: str, key: bytes) -> str:
    name = re.match(r".*?[=:]\s*[\"']?", text)[0]
    value = text[len(name):]
    return name + permute_text(value, key, "secret", (HEX,) if set(value) <= set(HEX) else ALPHABETS)


def _email(text: str, key: bytes) -> str:
    name, _, host = text.rpartition("@")
    return f"{permute_text(name.lower(), key, 'email/' + host.lower())}@{host}"


def _access_key(text: str, key: bytes) -> str:
    return text[:4] + permute_text(text[4:], key, "access_key")


REPLACE: dict[str, Callable[[str, bytes], str | None]] = {
    "email": _email, "access_key": _access_key, "secret": _secret, "date": _date, "ip": _ip, "ssn": _ssn, "card": _card,
    "phone": _phone}


def _card_at(text: str, match: re.Match, key: bytes, among_numbers: bool) -> tuple[int, str | None]:
    """End and pseudonym of the card number that a match begins with: the longest printed form, or else all of it."""
    start, end = match.span()
    for cut in [end, *(m.start() for m in reversed([*NUMBER_END.finditer(text, start, end)]))]:
        if PRINTED_CARD.fullmatch(text, start, cut) and (new := _card(text[start:cut], key)):
            return cut, new
    return end, None if among_numbers else _card(match[0], key)


def _phone_at(text: str, match: re.Match, key: bytes) -> tuple[int, str | None]:
    """End and pseudonym of the phone number that a match begins with.

    It ends where another value begins, or else as late as it can without cutting a number.
    """
    start, end = match.span()
    cuts = [m.start() for m in NUMBER_END.finditer(text, start, end) if text[m.start()] == " "]
    valid = [(cut, new) for cut in cuts if (new := _phone(text[start:cut], key))]
    for cut, new in valid:
        after = FIND.match(text, cut + 1)
        if after and _value_at(text, after, key, False)[1] is not None:
            return cut, new
    whole = _phone(match[0], key)
    return valid[-1] if valid and (not whole or re.match(r"[.-]\d", text[end : end + 2])) else (end, whole)


def _value_at(text: str, match: re.Match, key: bytes, among_numbers: bool) -> tuple[int, str | None]:
    """Where the value that a match begins with ends, and its pseudonym; None if there is no valid one."""
    if match.lastgroup == "card":
        return _card_at(text, match, key, among_numbers)
    if match.lastgroup == "phone":
        return _phone_at(text, match, key)
    return match.end(), REPLACE[match.lastgroup](match[0], key)


def pseudonymise_text(text: str, key: bytes) -> tuple[str, int]:
    """The text with every valid value replaced, and their number.

    The search goes on right after a value, and within a match that holds none.
    """
    if not HINT.search(text):
        return text, 0
    parts, n, done, refused = [], 0, 0, 0
    match = FIND.search(text)
    while match:
        start = match.start()
        end, new = _value_at(text, match, key, start < refused)
        if new is None:
            refused, after = max(refused, end), start + 1
        else:
            parts += text[done:start], new
            n, done, after = n + 1, end, end
        match = FIND.search(text, after)
    return "".join([*parts, text[done:]]), n


def pseudonymise(docs: DataFrame, key: bytes, text_col: str = "text") -> DataFrame:
    """Replace e-mail names, phone, card and social security numbers, IP addresses, dates and credentials in a column.

    `n_replaced` is added. Numbers and dates that fail their check (Luhn digit, calendar, address range) are no
    personal values and stay. A null text stays null with 0 replaced; rows and other columns pass through.
    A column named `n_replaced` is replaced.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([(None, 0) if t is None else pseudonymise_text(t, key) for t in texts],
                               columns=["text", "n"])

    new = F.pandas_udf(run, "text string, n long")
    return (docs.withColumn("__new", new(F.col(text_col).cast("string")))
            .withColumns({text_col: F.col("__new.text"), "n_replaced": F.col("__new.n")}).drop("__new"))
