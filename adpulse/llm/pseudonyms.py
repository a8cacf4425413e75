"""Format-preserving pseudonyms for personal numbers, addresses and dates in texts.

A value that passes its kind's checks (Luhn, mod 97, calendar, number ranges) is replaced
by another valid value of the same kind and layout. The replacement is a keyed permutation
of the kind's values (a Feistel network over two halves), so equal values get equal
pseudonyms in every document, however they are punctuated, and different values never meet.

Defined cases: null stays null, texts without such values stay as they are, and repeated rows give
equal rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.text import read_corpus

ROUNDS = 8
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

_EMAIL = re.compile(r"(?<![\w.+%-])[\w.+%-]{1,64}@(?:[\w-]{1,63}\.){1,8}[A-Za-z]{2,24}\b")
#: Anything that may be one of the numbers below starts and ends with a digit or sign.
_NUMBER = re.compile(
    r"(?<![\w.@/-])(?:"
    r"(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"
    r"|(?P<iso>\d{4}-\d{2}-\d{2})(?=T\d|\b)"
    r"|(?P<day>\d{1,2}([./])\d{1,2}\4\d{4})"
    r"|(?P<ip>\d{1,3}(?:\.\d{1,3}){3})"
    r"|(?P<ssn>\d{3}-\d{2}-\d{4})"
    r"|(?P<card>\d(?:[ -]?\d){12,18})"
    r"|(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})"
    r")(?![\w@]|[./-]\d)"
)
_PHONE = re.compile(r"(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w@])")
#: The usual layouts of card numbers, which tell one from the numbers beside it.
_CARD = re.compile(
    r"(?<!\d)(?:\d{13,19}|\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}|\d{6}[ -]\d{10}|\d{8}[ -]\d{8})"
    r"(?![\w@]|[./]\d)"
)
#: A phone or social security number or a date, which is no part of a card number.
_SHAPED = re.compile(r"(?<![\d-])(?:\d{3}-\d{3}-\d{4}|\d{3}-\d{2}-\d{4}|\d{4}-\d{2}-\d{2})(?![\d-])")
#: Letters and digits of an IBAN, by country.
_IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS", 23: "AE GI IL IQ", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT",
        26: "IS TR", 27: "FR GR IT MC SM", 28: "AL AZ BY CY DO GT HU LB PL", 29: "BR EG PS QA UA", 30: "JO KW MU",
        31: "MT SC", 32: "LC",
    }.items()
    for country in countries.split()
}
#: Most digits of a phone number with its country code, where that is below 15.
_PHONE_SIZES = {
    "1": 11, "7": 11, "20": 12, "27": 11, "30": 12, "31": 11, "32": 11, "33": 11, "34": 11, "351": 12, "353": 12,
    "36": 11, "380": 12, "40": 11, "41": 11, "420": 12, "421": 12, "44": 12, "45": 10, "46": 11, "47": 10, "48": 11,
    "52": 12, "55": 13, "61": 11, "65": 10, "81": 12, "82": 12, "852": 11, "86": 13, "90": 12, "91": 12, "971": 12,
}


def _mask(source: bytes, key: bytes, size: int) -> int:
    """A keyed number that exceeds ``size`` by far, so that its remainder is even over all of 0 .. size - 1."""
    width = 16 + size.bit_length() // 8 // 8 * 8
    if width <= 64:
        return int.from_bytes(hashlib.blake2b(source, key=key, digest_size=width).digest(), "big")
    blocks = (hashlib.blake2b(b"%d|" % k + source, key=key).digest() for k in range(-(-width // 64)))
    return int.from_bytes(b"".join(blocks), "big")


def feistel(value: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size - 1; ``kind`` chooses an independent one."""
    if size < 2:
        return value
    right_size = 1
    while right_size * right_size < size:
        right_size *= 2 if size > 10**6 else 1
        right_size += size <= 10**6
    left_size = -(-size // right_size)
    while True:
        left, right = divmod(value, right_size)
        for step in range(ROUNDS):
            source = right if step % 2 == 0 else left
            mask = _mask(f"{kind}|{size}|{step}|{source}".encode(), key, max(left_size, right_size))
            if step % 2 == 0:
                left = (left + mask) % left_size
            else:
                right = (right + mask) % right_size
        value = left * right_size + right
        if value < size:  # else walk on until the value is inside again
            return value


def _with_digits(shape: str, digits: str) -> str:
    """``shape`` with its letters and digits replaced, in order."""
    new = iter(digits)
    return "".join(next(new) if c.isalnum() else c for c in shape)


def _permuted(digits: str, key: bytes, kind: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Digits of the same length that are ``valid`` too."""
    for _ in count():
        digits = str(feistel(int(digits), 10 ** len(digits), key, kind)).zfill(len(digits))
        if valid(digits):
            return digits


def _luhn_digit(body: str) -> str:
    total = sum(sum(divmod(int(c) * (2 - i % 2), 10)) for i, c in enumerate(reversed(body)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if len(set(digits)) == 1 or digits[0] == "0" or _luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = digits[0] + _permuted(digits[1:-1], key, "card")
    return _with_digits(text, body + _luhn_digit(body))


def _iban_check(country: str, account: str) -> str:
    number = "".join(str(int(c, 36)) for c in account + country + "00")
    return str(98 - int(number) % 97).zfill(2)


def _iban(text: str, key: bytes) -> str | None:
    plain = text.replace(" ", "")
    country, account = plain[:2], plain[4:]
    if not 15 <= len(plain) <= 34 or _iban_check(country, account) != plain[2:4]:
        return None
    digits = "".join(c for c in account if c.isdigit())
    new = iter(_permuted(digits, key, "iban") if digits else "")
    account = "".join(next(new) if c.isdigit() else c for c in account)
    return _with_digits(text, country + _iban_check(country, account) + account)


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not (10 if text[0] != "+" else 8) <= len(digits) <= 15:
        return None
    if text[0] != "+":
        digits = "1" + digits
    code = 1 if digits[0] in "17" else 2
    american = digits[0] == "1" and len(digits) == 11
    valid = (lambda d: d[0] > "1" and d[3] > "1") if american else (lambda d: True)
    if not valid(digits[code:]):
        valid = lambda d: d[0] <= "1" or d[3] <= "1"
    new = digits[:code] + _permuted(digits[code:], key, "phone", valid)
    return _with_digits(text, new if text[0] == "+" else new[1:])


def _ssn(text: str, key: bytes) -> str | None:
    valid = lambda d: d[:3] not in ("000", "666") and d[0] != "9" and d[3:5] != "00" and d[5:] != "0000"
    digits = text.replace("-", "")
    return _with_digits(text, _permuted(digits, key, "ssn", valid)) if valid(digits) else None


def _ip(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    return ".".join(map(str, feistel(int.from_bytes(bytes(parts), "big"), 2**32, key, "ip").to_bytes(4, "big")))


def _date(text: str, key: bytes) -> str | None:
    sign = re.search(r"\D", text)[0]
    parts = [int(p) for p in text.split(sign)]
    year, month, day = parts if sign == "-" else reversed(parts)
    if sign == "/" and month > 12:  # month first
        month, day = day, month
        order = lambda d: (d.month, d.day)
    else:
        order = lambda d: (d.day, d.month)
    try:
        number = dt.date(year, month, day).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= number <= LAST_DAY:
        return None
    while True:
        new = dt.date.fromordinal(FIRST_DAY + feistel(number - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date"))
        # A day above 12 tells which part is the month, so it stays above, and others below. This
        # holds in every format, so that a date has one pseudonym in all of them.
        if (new.day > 12) == (day > 12):
            break
        number = new.toordinal()
    if sign == "-":
        return new.isoformat()
    width = 2 if len(text) == 10 else 1
    first, second = order(new)
    return f"{first:0{width}d}{sign}{second:0{width}d}{sign}{new.year}"


def _email(text: str, key: bytes) -> str:
    """Letters and digits of everything but the last label, each within its own alphabet."""
    head, last = text.rsplit(".", 1)
    value, size, alphabets = 0, 1, []
    for c in head.lower():
        if c.isascii() and c.isalnum():
            base = 10 if c.isdigit() else 26
            value, size = value * base + (int(c) if base == 10 else ord(c) - 97), size * base
            alphabets.append(base)
    value, new = feistel(value, size, key, "email" + "".join("d" if b == 10 else "a" for b in alphabets)), []
    for base in reversed(alphabets):
        value, part = divmod(value, base)
        new.append(str(part) if base == 10 else chr(97 + part))
    letters = reversed(new)
    return "".join(next(letters) if c.isascii() and c.isalnum() else c for c in head) + "." + last


_KINDS = {"iban": _iban, "iso": _date, "day": _date, "ip": _ip, "ssn": _ssn, "card": _card, "phone": _phone}


def _shorter(text: str, size: int) -> list[str]:
    """``text`` cut behind its first ``size`` letters and digits if a token ends there, then whole, then ever shorter."""
    ends = [m.end() for m in re.finditer(r"[^\W_]+\)?(?![^\W_])", text)][::-1]
    first = [end for end in ends if sum(c.isalnum() for c in text[:end]) == size]
    return [text[:end] for end in first + ends]


def _value(match: re.Match, key: bytes) -> tuple[str, str] | None:
    """The valid value that begins where ``match`` does, and its pseudonym."""
    kind, found = match.lastgroup, match[0]
    parts = [found]
    if kind == "iban":
        parts = _shorter(found, _IBAN_SIZES.get(found[:2], 0))
    elif kind == "phone" and found[0] == "+":
        digits = re.sub(r"\D", "", found)
        most = next((_PHONE_SIZES[digits[:n]] for n in (1, 2, 3) if digits[:n] in _PHONE_SIZES), 15)
        parts = [part for part in _shorter(found, most) if sum(c.isdigit() for c in part) <= most] or parts
    for part in parts:
        if new := _KINDS[kind](part, key):
            return part, new
    return None


def _numbers(text: str, key: bytes, at: int, end: int) -> Iterator[tuple[int, str, str]]:
    """(place, value, pseudonym) of the valid numbers in a part of the text, also of those beside other numbers."""
    failed = at  # up to here, digits in any grouping have been tried as a card
    while match := _NUMBER.search(text, at, end):
        start, value = match.start(), None
        if match.lastgroup == "card":
            look, stop = start, min(end, match.end() + 25)
            while (card := _CARD.search(text, look, stop)) and card.start() < match.end():
                if new := _card(card[0], key):
                    yield from _numbers(text, key, start, card.start())
                    start, value = card.start(), (card[0], new)
                    break
                look = card.start() + 1
        mixed = match.lastgroup == "card" and (start < failed or _SHAPED.search(text, start, match.end()))
        if value is None and not mixed:
            value = _value(match, key)
        if value is None and match.lastgroup == "card" and (phone := _PHONE.match(text, start, end)):
            value = phone[0], _phone(phone[0], key)
        if value:
            yield start, *value
            at = start + len(value[0])
        else:
            failed = max(failed, match.end())
            at = start + re.match(r"[^ -]*[ -]?", match[0]).end()


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, int]:
    """The text with pseudonyms, and how many values were replaced."""
    if not text:
        return text, 0
    parts, at, replaced = [], 0, 0
    for start, value, new in _numbers(text, key, 0, len(text)):
        parts += [text[at:start], new]
        at, replaced = start + len(value), replaced + 1
    text = "".join([*parts, text[at:]])

    def email(match: re.Match) -> str:
        nonlocal replaced
        replaced += 1
        return _email(match[0], key)

    return (_EMAIL.sub(email, text) if "@" in text else text), replaced


def pseudonyms(text: Column, key: bytes) -> Column:
    """Column of struct (text, replaced). Null stays null; texts without such values stay as they are."""

    @F.pandas_udf("text string, replaced int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([pseudonymise(t, key) for t in texts], columns=["text", "replaced"])

    return replace(text)


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal values replaced.

    The key is taken from the setting ``spark.adpulse.pseudonymKey``; without it the
    pseudonyms are repeatable but no secret.
    """
    key = spark.conf.get("spark.adpulse.pseudonymKey", "public").encode()[:64]
    docs = read_corpus(spark, data_dir, "documents")
    return docs.select("doc_id", pseudonyms(F.col("text"), key).alias("new")).select(
        "doc_id", F.col("new.text").alias("text"), F.col("new.replaced").alias("n_replaced")
    )
