"""Replace personal data by pseudonyms of the same format.

Card and account numbers, social security numbers, telephone numbers, IP addresses, dates,
e-mail addresses, access keys and secret tokens are recognised and checked (check digits,
calendar dates, number ranges).  The characters of a value that carry information are read as
one number below ``size``; a keyed Feistel network permutes the numbers below
``size``, and the result is written back in the same format.  A permutation
gives equal values equal pseudonyms and different values different ones, so
records stay linked across documents; whoever holds the key can undo it.

Digits are a card number only if they pass the Luhn check, and digits in groups only if they
are grouped like one; the pseudonym passes the check too.  International account numbers
(IBAN) keep their country and get new check digits.  Telephone numbers are found in North
American, international, French, German, British and Spanish grouping; nine digits in
threes without a country read as a number with thousands, and stay.  Digits of any script are read by their value and
written back in their script.  Null text stays null; text without personal
data is returned unchanged.
"""

from __future__ import annotations

import datetime as dt
import ipaddress
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from flowlens.llm.shared import table
from flowlens.llm.words import release_memory

ROUNDS = 8
# Pseudonyms of a public data set need a secret key; this one only makes runs repeatable.
DEMO_KEY = "flowlens"

DIGITS = "0123456789"
LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()
HEX = DIGITS + "abcdef"
ACCENTED = "àáâãäåæçèéêëìíîïñòóôõöøùúûüýÿœß"

# Telephone numbers without a country code, or with groups of other sizes than 3-3-4.
OTHER_PHONES = "|".join([
    r"(?<!\w)\+3[34](?:[ .-]?\(0\))?(?:[ .-]?\d){9}(?![\w@])",  # France and Spain: nine digits
    # Not a decimal fraction and not a number with thousands.
    r"(?<!\w)\+(?!\d+\.\d+(?![\d.])|\d{1,3}(?:[ .]\d{3}){1,2}(?![ .-]?\d))(?=\d+[ ./(-])"
    r"[1-9]\d{0,2}(?:[ .-]?\(0\))?(?:[ ./-]?\(?\d\)?){7,11}(?![\w@]|/\d)",
    # 06 12 34 56 78, but no list of numbers
    r"(?<![\w.])(?<!\b0\d[ .-])0[1-9](?:[ .-]\d\d){4}(?![\w@])(?!(?:[ .-]\d\d){2}(?!\d))",
    r"(?<![\w(.])\(?0[1-9]\d{1,3}\)?[ /-](?:\d{6,8}|\d{2,3}(?:[ -]\d\d){2,3})(?![\w@])",
    r"(?<![\w(.])(?<!\d{4}[ -])\(?0[1-9]\d{1,3}\)?[ /-]\d{3,4}[ -]\d{3,4}(?![\w@])",
    r"(?<![\w.])(?<!\d[ .-])[6-9]\d\d(?:[ .-]\d\d){3}(?![\w@])",  # 612 34 56 78
])
# What may be personal data, by kind.  Numbers stand alone: no digit or letter touches them.
PATTERNS = {
    "email": r"(?<![\w.+%-])[\w.+%-]+@(?:[^\W_](?:[\w-]*[^\W_])?\.)+[A-Za-z]{2,}",
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    # Access keys with the marks of their issuers.
    "key": r"(?<![A-Za-z0-9_-])(?:A[KS]IA[A-Z0-9]{16}|sk-[A-Za-z0-9_-]{20,}|gh[opsu]_[A-Za-z0-9]{36}|xox[abp]-[A-Za-z0-9-]{10,})"
           r"(?![A-Za-z0-9_-])",
    "long_address": r"(?<![\w:.])(?=[0-9A-Fa-f:]{4,39}(?![\w:]))(?:[0-9A-Fa-f]{1,4}:){2,7}(?::?[0-9A-Fa-f]{1,4}){1,6}(?![\w:])",
    "security": r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])",
    "address": r"(?<![\w.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\.?\w)",
    "date": r"(?<![\w.-])(?:\d{4}-\d\d-\d\d(?=[Tt]\d\d:?\d\d)|(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})(?![\w-]))",
    "phone": r"(?<![\w(])(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}(?![\w@])|(?<!\w)\+\d{9,14}(?![\w@])|" + OTHER_PHONES,
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}",
    "card": r"(?<![\w.])(?:\d{13,19}(?![\w@])|\d{4}[ -]\d{4,6}[ -]\d{4}|\d{6}[ -]\d{13}(?![\w@]))",
}
# How card numbers are printed; the first that passes the Luhn check counts.
CARD_GROUPS = [re.compile("[ -]".join(rf"\d{{{n}}}" for n in sizes) + r"(?![\w@])") for sizes in (
    (4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (4, 5, 6), (4, 4, 5), (6, 13))]
FREE_PHONE = re.compile(r"(?:\+\d{1,3}[ .-]?)?\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\+\d{9,14}")
# Characters of an international account number by country.
ACCOUNT_LENGTHS = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DK18 DO28 EE20 EG29 ES24 FI18 "
    "FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 "
    "LU20 LV21 LY25 MC27 MD24 ME22 MK19 MR27 MT31 MU30 NL18 NO15 PK24 PL28 PS29 PT25 QA29 RO24 RS22 SA24 SC31 SE24 "
    "SI19 SK24 SM27 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20").split()}
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


class Permutation:
    """A keyed one-to-one mapping of the numbers below any ``size``."""

    def __init__(self, key: str):
        self.key = blake2b(key.encode(), digest_size=32).digest()

    def _round(self, kind: str, size: int, turn: int, half: int, limit: int) -> int:
        text = f"{kind}/{size}/{turn}/{half}".encode()
        return int.from_bytes(blake2b(text, key=self.key, digest_size=32).digest()) % limit

    def _feistel(self, kind: str, size: int, value: int, forward: bool) -> int:
        bits = max(2, (size - 1).bit_length() + 1) // 2
        limit = 1 << bits
        left, right = value >> bits, value & (limit - 1)
        for turn in range(ROUNDS) if forward else reversed(range(ROUNDS)):
            if forward:
                left, right = right, left ^ self._round(kind, size, turn, right, limit)
            else:
                left, right = right ^ self._round(kind, size, turn, left, limit), left
        return left << bits | right

    def apply(self, kind: str, size: int, value: int, forward: bool = True) -> int:
        """The partner of ``value``; values outside the range are permuted again until one falls inside."""
        if size < 2:
            return value
        value = self._feistel(kind, size, value, forward)
        while value >= size:
            value = self._feistel(kind, size, value, forward)
        return value


def luhn_digit(digits: str) -> int:
    """The check digit that completes a card number."""
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return -sum(d - 9 * (d > 9) for d in doubled) % 10


def _permute_characters(permutation: Permutation, kind: str, text: str, alphabets: list[str], forward: bool) -> str:
    """Permute ``text`` whose i-th character is taken from the i-th alphabet ("" keeps it)."""
    value, size = 0, 1
    for char, alphabet in zip(text, alphabets):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(char), size * len(alphabet)
    value = permutation.apply(kind, size, value, forward)
    out = []
    for char, alphabet in zip(reversed(text), reversed(alphabets)):
        if alphabet:
            value, at = divmod(value, len(alphabet))
            char = alphabet[at]
        out.append(char)
    return "".join(reversed(out))


def _alphabets(text: str) -> list[str]:
    return [next((a for a in (DIGITS, LOWER, UPPER, ACCENTED) if c in a), "") for c in text]


def _is_grouped_card(text: str) -> bool:
    groups = re.split("[ -]", text)
    digits = "".join(groups)
    return (digits[0] != "0"  # no issuer has it, but telephone numbers do
            and int(digits[-1]) == luhn_digit(digits[:-1])
            and not all(1900 <= int(group) < 2100 for group in groups)  # a list of years
            and not (len(groups) == 5 and _is_grouped_card(text[:19])))  # a shorter card and its security code


def _card(p: Permutation, text: str, forward: bool) -> str | None:
    if text.isdecimal():
        return _card_digits(p, text, forward) if int(text[-1]) == luhn_digit(text[:-1]) else None
    if not _is_grouped_card(text):
        return None
    text = _card_digits(p, text, forward)
    while not _is_grouped_card(text):  # else the pseudonym would not read as the card that it stands for
        text = _card_digits(p, text, forward)
    return text


def _card_digits(p: Permutation, text: str, forward: bool) -> str:
    body = re.sub(r"\D", "", text)[:-1]
    body = _permute_characters(p, "card", body, [DIGITS] * len(body), forward)
    new = iter(body + str(luhn_digit(body)))
    return "".join(next(new) if c.isdigit() else c for c in text)


def _date(p: Permutation, text: str, forward: bool) -> str | None:
    iso = text[4] == "-"
    first, second, last = re.split("[-./]", text)
    year, month, day = (first, second, last) if iso else (last, second, first)
    month_first = not iso and int(month) > 12  # 12/31/2024
    if month_first:
        month, day = day, month
    short = not iso and min(len(first), len(second)) == 1  # 3/7/1985
    if short and any(len(part) == 2 and part[0] == "0" for part in (first, second)):
        return None
    try:
        number = dt.date(int(year), int(month), int(day)).toordinal()
    except ValueError:
        return None
    if not FIRST_DAY <= number <= LAST_DAY:
        return None

    def permuted(number: int) -> dt.date:
        return dt.date.fromordinal(
            FIRST_DAY + p.apply("date", LAST_DAY - FIRST_DAY + 1, number - FIRST_DAY, forward))

    new = permuted(number)
    # Else it would read as day first, or as a date of two digits each.
    while month_first and new.day <= 12 or short and min(new.day, new.month) > 9:
        new = permuted(new.toordinal())
    if iso:
        return new.isoformat()
    parts = (new.month, new.day) if month_first else (new.day, new.month)
    first_mark, second_mark = re.findall("[./]", text)
    size = 1 if short else 2
    return f"{parts[0]:0{size}}{first_mark}{parts[1]:0{size}}{second_mark}{new.year:04}"


def _address(p: Permutation, text: str, forward: bool) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    new = p.apply("address", 1 << 32, int.from_bytes(bytes(parts)), forward)
    return ".".join(map(str, new.to_bytes(4)))


def _long_address(p: Permutation, text: str, forward: bool) -> str | None:
    try:
        address = ipaddress.IPv6Address(text)
    except ValueError:
        return None
    if int(address) < 1 << 64:  # the address of no network: a time of day or a list of numbers
        return None
    number = p.apply("long address", 1 << 128, int(address), forward)
    while number < 1 << 64:
        number = p.apply("long address", 1 << 128, number, forward)
    return str(ipaddress.IPv6Address(number))


def _security(p: Permutation, text: str, forward: bool) -> str | None:
    """A social security number; areas 000, 666 and from 900 on and zero groups are never given out."""
    def valid(text: str) -> bool:
        area, group, serial = map(int, text.split("-"))
        return 0 < area < 900 and area != 666 and group > 0 and serial > 0

    if not valid(text):
        return None
    text = _permute_characters(p, "security", text, _alphabets(text), forward)
    while not valid(text):
        text = _permute_characters(p, "security", text, _alphabets(text), forward)
    return text


def _key(p: Permutation, text: str, forward: bool) -> str:
    kept = 4 if text[0] in "Ag" else text.index("-") + 1
    return text[:kept] + _permute_characters(p, "key", text[kept:], _alphabets(text[kept:]), forward)


def _email(p: Permutation, text: str, forward: bool) -> str:
    # Only the top-level domain stays: a short host name may name its owner.
    kept = text.rindex(".")
    return _permute_characters(p, "email", text[:kept], _alphabets(text[:kept]), forward) + text[kept:]


def _secret(p: Permutation, text: str, forward: bool) -> str:
    alphabet = HEX if text == text.lower() else HEX.upper()
    return _permute_characters(p, "secret", text, [alphabet] * len(text), forward)


def _phone(p: Permutation, text: str, forward: bool) -> str:
    plus = re.match(r"\+\d{1,3}(?=[ .(/-])", text)
    kept = plus.end() if plus else 0  # the country stays
    alphabets = [""] * kept + _alphabets(text[kept:])
    if not FREE_PHONE.fullmatch(text):
        # The pseudonym has to read as a number of the same form, so its first digits are less free.
        trunk = text.find("(0)", kept)
        if trunk >= 0:
            alphabets[trunk + 1] = ""
        spanish = text[:kept] == "+34" or text[0] in "6789"
        for i, alphabet in enumerate(alphabets):
            if alphabet and text[i] != "0":
                groups = ("6789", "12345") if spanish else ("123456789",)
                alphabets[i] = next(group for group in groups if text[i] in group)
                break
            alphabets[i] = ""
    return _permute_characters(p, "phone", text, alphabets, forward)


def _account(p: Permutation, text: str, forward: bool) -> str | None:
    def check_digits(text: str) -> str:
        moved = text[4:].replace(" ", "") + text[:2] + "00"
        return f"{98 - int(''.join(str(int(c, 36)) for c in moved)) % 97:02}"

    if text[2:4] != check_digits(text):
        return None
    body = _permute_characters(p, "account", text[4:], _alphabets(text[4:]), forward)
    return text[:2] + check_digits(text[:4] + body) + body


MAPPINGS: dict[str, Callable[[Permutation, str, bool], str | None]] = {
    "email": _email, "secret": _secret, "key": _key, "long_address": _long_address, "security": _security,
    "address": _address, "date": _date, "phone": _phone,
    "account": _account, "card": _card}
# One pattern finds numbers of every kind; text without a longer run of digits is skipped.
# The look ahead rules out most places before any pattern is tried.
_NUMBERS = re.compile(r"(?=[\d+(]|[A-Z]{2}[0-9])(?:" + "|".join(
    f"(?P<{k}>{PATTERNS[k]})" for k in ("address", "security", "date", "phone", "account", "card")) + ")")
_EMAILS = re.compile(f"(?P<email>{PATTERNS['email']})")
_SECRETS = re.compile(f"(?P<secret>{PATTERNS['secret']})")
_KEYS = re.compile(f"(?P<key>{PATTERNS['key']})")
_LONG_ADDRESSES = re.compile(f"(?P<long_address>{PATTERNS['long_address']})")
_MAY_HOLD_KEY = re.compile("A[KS]IA|sk-|gh[opsu]_|xox[abp]-")
_MAY_HOLD_ADDRESS = re.compile("[0-9A-Fa-f]:[0-9A-Fa-f:]")
_MAY_HOLD_NUMBER = re.compile(r"\d[\d./ ()-]{6}|[A-Z]{2}\d\d ?[A-Z0-9]{4}")


def _plain_digits(text: str) -> str:
    return text if text.isascii() else re.sub(r"\d", lambda digit: str(int(digit[0])), text)


def _in_script(new: str, old: str) -> str:
    """``new`` with every run of digits in the script of the same run of ``old``."""
    if old.isascii():
        return new
    runs = iter(re.findall(r"\d+", old))

    def write(match: re.Match) -> str:
        run = next(runs)
        like = run + run[-1] * len(match[0])  # a number of an address may get longer
        return "".join(chr(ord(c) - int(c) + int(digit)) for digit, c in zip(match[0], like))

    return re.sub(r"\d+", write, new)


def pseudonymise(text: str, key: str = DEMO_KEY, forward: bool = True) -> tuple[str, dict[str, int]]:
    """``text`` with pseudonyms, and the number of values replaced by kind."""
    permutation, counts = _permutation(key), {}

    def replace(pattern: re.Pattern, text: str) -> str:
        out, done, at = [], 0, 0
        while match := pattern.search(text, at):
            at = match.start() + 1  # another value may begin inside one that is none
            for value in _readings(match):
                new = MAPPINGS[match.lastgroup](permutation, _plain_digits(value), forward)
                if new is not None:
                    counts[match.lastgroup] = counts.get(match.lastgroup, 0) + 1
                    out += [text[done:match.start()], _in_script(new, value)]
                    done = at = match.start() + len(value)
                    break
        return "".join(out) + text[done:]

    if _MAY_HOLD_NUMBER.search(text):
        text = replace(_NUMBERS, text)
    if "@" in text:
        text = replace(_EMAILS, text)
    if _MAY_HOLD_KEY.search(text):
        text = replace(_KEYS, text)
    if _MAY_HOLD_ADDRESS.search(text):
        text = replace(_LONG_ADDRESSES, text)
    return replace(_SECRETS, text), counts


def _readings(match: re.Match) -> list[str]:
    """What the value found may be: characters in groups may go on with another number or word."""
    if match.lastgroup == "account":
        size = ACCOUNT_LENGTHS.get(match[0][:2], 0)
        found = re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{size - 1}}}(?![A-Za-z0-9])").match(
            match.string, match.start()) if size else None
        return [found[0]] if found else []
    if match.lastgroup != "card" or match[0].isdecimal():
        return [match[0]]
    return [found[0] for groups in CARD_GROUPS if (found := groups.match(match.string, match.start()))]


@lru_cache(maxsize=4)
def _permutation(key: str) -> Permutation:
    return Permutation(key)


@F.arrow_udf(T.StructType().add("text", "string").add("replaced", T.MapType(T.StringType(), T.LongType())))
def _pseudonyms(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for texts, keys in batches:
        done = [pseudonymise(t.as_py(), k.as_py()) if t.is_valid else (None, {}) for t, k in zip(texts, keys)]
        yield pa.StructArray.from_arrays(
            [pa.array([text for text, _ in done], pa.string()),
             pa.array([list(counts.items()) for _, counts in done], pa.map_(pa.string(), pa.int64()))],
            ["text", "replaced"])
        del done
        release_memory()


def replace_personal_data(docs: DataFrame, key: str = DEMO_KEY, text: str = "text",
                          counts: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in ``text``; ``counts`` names a new column of values replaced by kind."""
    new = _pseudonyms(F.col(text), F.lit(key))
    return docs.withColumns({text: new["text"]} | ({counts: new["replaced"]} if counts else {}))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values of each kind that took."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(docs, counts="replaced")
