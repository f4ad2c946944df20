"""Replace personal numbers in texts by pseudonyms of the same format.

Each kind of value has a numbered set of valid values: payment cards with a
right check digit, calendar dates, and so on.  A keyed Feistel network permutes
the numbers, with cycle walking where the set's size is no product of the two
halves.  So a pseudonym is a valid value of the same kind in the same notation,
different values stay different, and one value has one pseudonym in all
documents that were treated with the same key.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from hashlib import blake2b
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.sources.tables import read_table

KEY_CONF = "spark.encore.pseudonymKey"
_ROUNDS = 8


def permute(x: int, size: int, key: bytes, kind: str) -> int:
    """A keyed permutation of 0 .. size-1; each ``kind`` has its own."""
    a = isqrt(max(size - 1, 0)) + 1
    b = -(-size // a)
    while True:
        left, right = divmod(x, b)
        for i in range(0, _ROUNDS, 2):
            left = (left + _round(key, kind, i, right)) % a
            right = (right + _round(key, kind, i + 1, left)) % b
        x = left * b + right
        if x < size:
            return x


def _round(key: bytes, kind: str, i: int, half: int) -> int:
    return int.from_bytes(blake2b(f"{kind}:{i}:{half}".encode(), key=key, digest_size=16).digest())


def _luhn(digits: str) -> int:
    """The digit that completes ``digits`` to a valid card number."""
    odd, even = digits[::-2], digits[-2::-2]
    return -(sum(sum(divmod(2 * int(d), 10)) for d in odd) + sum(map(int, even))) % 10


def _refill(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in shape)


def _card(value: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", value)
    if not 13 <= len(digits) <= 19 or digits[0] == "0" or _luhn(digits[:-1]) != int(digits[-1]):
        return None
    n = len(digits) - 2
    body = digits[0] + f"{permute(int(digits[1:-1]), 10**n, key, f'card{n}'):0{n}d}"
    return _refill(value, body + str(_luhn(body)))


def _phone(value: str, key: bytes) -> str | None:
    """North American numbers: area and exchange codes start with 2 to 9."""
    digits = re.sub(r"\D", "", value)
    country, (area, exchange, line) = digits[:-10], (int(digits[-10:-7]), int(digits[-7:-4]), int(digits[-4:]))
    if area < 200 or exchange < 200 or country not in ("", "1"):
        return None
    x = permute(((area - 200) * 800 + exchange - 200) * 10_000 + line, 800 * 800 * 10_000, key, "phone")
    return _refill(value, f"{country}{x // 8_000_000 + 200}{x // 10_000 % 800 + 200}{x % 10_000:04d}")


def _social(value: str, key: bytes) -> str | None:
    """Social security numbers: no part is zero, the area is not 666 or above 899."""
    area, group, serial = map(int, value.split("-"))
    if area in (0, 666) or area > 899 or not group or not serial:
        return None
    x = permute(((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1, 898 * 99 * 9999, key, "social")
    area = x // (99 * 9999) + 1
    return f"{area + (area >= 666):03d}-{x // 9999 % 99 + 1:02d}-{x % 9999 + 1:04d}"


def _address(value: str, key: bytes) -> str | None:
    """IPv4 addresses; the first part stays, so that the address class does."""
    parts = [int(p) for p in value.split(".")]
    if max(parts) > 255 or any(p != str(int(p)) for p in value.split(".")):
        return None
    x = permute((parts[1] << 16) + (parts[2] << 8) + parts[3], 1 << 24, key, "address")
    return f"{parts[0]}.{x >> 16}.{x >> 8 & 255}.{x & 255}"


_FIRST_DAY, _DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days


def _date(value: str, key: bytes) -> str | None:
    """Days of 1900 to 2099 as y-m-d, or d-m-y and m-d-y, with ``-``, ``/`` or ``.``.

    Where both day first and month first would be valid, the day counts as first.
    Days of the month above 12 change among themselves, and so do the others: a date
    has one pseudonym in all notations, and each can be read as the original could.
    """
    parts = re.split(r"\D", value)
    order = ("ymd",) if len(parts[0]) == 4 else ("dmy", "mdy")
    for names in order:
        at = dict(zip(names, map(int, parts), strict=True))
        try:
            day = (date(at["y"], at["m"], at["d"]) - _FIRST_DAY).days
        except ValueError:
            continue
        if not 0 <= day < _DAYS:
            return None
        while True:
            day = permute(day, _DAYS, key, "date")
            new = _FIRST_DAY + timedelta(day)
            if (new.day > 12) == (at["d"] > 12):
                break
        text = {"y": f"{new.year:04d}", "m": f"{new.month:02d}", "d": f"{new.day:02d}"}
        return re.search(r"\D", value)[0].join(text[n] for n in names)
    return None


def _account(value: str, key: bytes) -> str | None:
    """International bank account numbers: the digits after the check digits change."""
    flat = value.replace(" ", "")
    if not 15 <= len(flat) <= 34 or _mod97(flat[4:] + flat[:4]) != 1:
        # The last part may be the next word of the text; then the result is shorter.
        value, space, _ = value.rpartition(" ")
        return _account(value, key) if space else None
    digits = re.sub(r"\D", "", flat[4:])
    n = len(digits)
    body = _refill(flat[4:], f"{permute(int(digits), 10**n, key, f'account{n}'):0{n}d}") if n else flat[4:]
    new = iter(flat[:2] + f"{98 - _mod97(body + flat[:2] + '00'):02d}" + body)
    return "".join(c if c == " " else next(new) for c in value)


def _mod97(text: str) -> int:
    return int("".join(str(int(c, 36)) for c in text)) % 97


def _mail(value: str, key: bytes) -> str | None:
    """The letters and digits before the ``@`` change, each for one of its sort."""
    name, _, host = value.partition("@")
    sizes = [10 if c.isdigit() else 26 if c.isalpha() else 1 for c in name]
    x, size = 0, 1
    for c, n in zip(name.lower(), sizes, strict=True):
        x, size = x * n + (int(c, 36) % 10 if n == 10 else ord(c) - 97 if n == 26 else 0), size * n
    x, out = permute(x, size, key, "mail" + "".join(map(str, sizes))), []
    for c, n in zip(reversed(name), reversed(sizes), strict=True):
        x, digit = divmod(x, n)
        new = str(digit) if n == 10 else chr(97 + digit) if n == 26 else c
        out.append(new.upper() if c.isupper() else new)
    return "".join(reversed(out)) + "@" + host


#: How each kind of value is written, and what replaces it (None: not valid).
KINDS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "mail": (r"[A-Za-z0-9._%+-]*[A-Za-z0-9]@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _mail),
    "account": (r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?", _account),
    "address": (r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    "date": (r"(?:\d{4}(?P<sep1>[-/.])\d{2}(?P=sep1)\d{2}|\d{2}(?P<sep2>[-/.])\d{2}(?P=sep2)\d{4})", _date),
    "social": (r"\d{3}-\d{2}-\d{4}", _social),
    "phone": (r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", _phone),
    "card": (r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){2}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})", _card),
}


def _finder() -> re.Pattern:
    """All kinds at once; a value stands alone, not within a longer word."""
    parts = [f"(?P<{name}>{pattern})" for name, (pattern, _) in KINDS.items()]
    return re.compile(r"(?<![A-Za-z0-9])(?:" + "|".join(parts) + r")(?![A-Za-z0-9])", re.ASCII)


_FIND = _finder()
#: What any value contains: a digit run, digits around a dot, or an ``@``.  Most texts lack all.
_HINT = re.compile(r"\d\d|\d\.\d|@", re.ASCII)


def pseudonymize(text: str, key: bytes) -> tuple[str, int]:
    """The text with all valid values replaced, and their number."""
    out, done, changed = [], 0, 0
    match = _FIND.search(text)
    while match:
        start, end = match.span()
        value = KINDS[match.lastgroup][1](match[0], key)
        if value is None:
            # Another value may start inside.
            end = start + 1
        else:
            if match.lastgroup == "account":  # keeps its length; what follows is searched too
                end = start + len(value)
            out += [text[done:start], value]
            done, changed = end, changed + 1
        match = _FIND.search(text, end)
    return "".join([*out, text[done:]]), changed


def pseudonymize_documents(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs(doc_id, text)`` with ``text`` pseudonymized, and ``n_replaced``.

    NULL texts stay NULL.  Values that fail their check (a wrong check digit, a
    31st of June) are left as they are.
    """

    def replace(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts, counts = [], []
            for text in part.column(1).to_pylist():
                text, n = pseudonymize(text, key) if text and _HINT.search(text) else (text, 0)
                texts.append(text)
                counts.append(n)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int32())], ["doc_id", "text", "n_replaced"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(replace, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, n_replaced int")


def pseudonyms_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses pseudonymized.

    The key is the session's ``spark.encore.pseudonymKey``.  Without one, each
    call draws its own, and pseudonyms link documents within that call only.
    """
    key = spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)
    return pseudonymize_documents(read_table(spark, source_dir, "documents"), key.encode()[:64])
