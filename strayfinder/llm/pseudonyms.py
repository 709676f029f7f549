"""Replace personally identifiable information (PII) with keyed, format-preserving pseudonyms.

A value is replaced only if it passes validation for its format, and its pseudonym is also valid.
Equal values map to equal pseudonyms across documents, with no lookup table or shuffle. Anyone with
the key can restore the original values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from datetime import date
from ipaddress import IPv6Address

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from strayfinder.llm.corpus import add_batch_columns
from strayfinder.llm.feistel import FeistelCipher

_MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()
_MONTH_PATTERN = "|".join(_MONTH_NAMES)
_FIRST_DAY = date(1900, 1, 1).toordinal()
_LAST_DAY = date(2099, 12, 31).toordinal()
# Value range of an IPv4 octet, keyed by its number of digits.
_OCTET_RANGES_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SECRET_NAME_PATTERN = "password|passwd|secret|token|api_key|apikey"
# The letters of the Latin, Greek and Cyrillic scripts.
_LETTERS = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u0386-\u04ff"
_MIN_IBAN_LENGTH = 15

# One pattern per PII kind. The group named after the kind captures the part to replace.
_PII_CANDIDATE_REGEX = re.compile(
    rf"""(?<![A-Za-z0-9])(?:
        (?<![{_LETTERS}])(?P<email>[{_LETTERS}0-9][{_LETTERS}\w.%+-]{{0,63}}+
            @(?:[{_LETTERS}0-9-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}})
      | (?:AKIA(?=[A-Z0-9]{{16}}\b)
          | (?i:{_SECRET_NAME_PATTERN})["']?[ ]?(?:=[ ]?["']?|:[ ]?(?:["']|(?=[\w+/-]{{0,511}}\d))))
        (?P<secret>[\w+/-]{{8,512}})
      | (?P<iban>[A-Z]{{2}}\d\d
            (?:[A-Z0-9]{{11,30}}|(?:[ ][A-Z0-9]{{4}}){{2,7}}(?:[ ][A-Z0-9]{{1,3}})?))
      | (?P<ipv6>[0-9A-Fa-f]{{1,4}}(?:::?[0-9A-Fa-f]{{1,4}}){{2,7}})(?!\.\d)
      | (?<!\d\.)(?:
            (?P<phone>(?:\+1[ .-]?)?(?:\(\d{{3}}\)[ ]?|\d{{3}}[.-])\d{{3}}[ .-]\d{{4}}
                | [2-9]\d\d[ ][2-9]\d\d[ -]\d{{4}} | \+\d(?:[ .-]?\d){{7,14}})
          | (?P<card>\d{{13,19}}|\d{{4}}(?:[ -]\d{{4}}){{3}}|\d{{4}}[ -]\d{{6}}[ -]\d{{4,5}})
          | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
          | (?P<ipv4>\d{{1,3}}(?:\.\d{{1,3}}){{3}})
          | (?P<date>\d{{4}}-\d\d-\d\d|\d{{4}}/\d\d/\d\d|\d\d?/\d\d?/\d{{4}}|\d\d?\.\d\d?\.\d{{4}}
                | (?:{_MONTH_PATTERN})[ ]\d\d?,[ ]\d{{4}}|\d\d?[ ](?:{_MONTH_PATTERN})[ ]\d{{4}})(?:T\d\d)?
        )(?!\.\d)
    )(?![A-Za-z0-9])""",
    re.ASCII | re.VERBOSE,
)
# Every candidate contains a match for this pattern, so texts without one skip the full search.
_PREFILTER_PATTERN = rf"[0-9@]|:[A-Fa-f]{{0,4}}:|AKIA|(?i:{_SECRET_NAME_PATTERN})"
_RESULT_SCHEMA = (
    "text string, replaced array<struct<kind: string, start: int, end: int>>"
)

# A Span is (kind, start, end). A Replacement also includes the new value.
Span = tuple[str, int, int]
Replacement = tuple[str, int, int, str]


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and record their spans in ``replaced``.

    Supported kinds are ``card`` (Luhn check; first digit preserved), ``iban`` (mod 97; country code
    preserved), ``ssn``, ``phone``, ``ipv4``, ``ipv6``, ``date`` (valid dates from 1900 to 2099),
    ``email`` (top-level domain preserved) and ``secret`` (password and token assignments, access
    key ids). Numbers and dates map consistently regardless of grouping or format, and are also
    detected next to other numbers. ``start`` and ``end`` are zero-based character offsets into the
    output text. A null text stays null and has no spans.

    Duplicate rows produce identical output, empty input produces no rows, and an existing
    ``replaced`` column is overwritten.
    """
    return _rewrite_documents(docs, _build_cipher(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse :func:`pseudonymize` using the same key.

    With an unmodified ``replaced`` column, every text is restored exactly. Without that column,
    pseudonyms are detected by pattern, which can misidentify one inside a longer run of numbers.
    """
    cipher = _build_cipher(key, direction=-1)
    if "replaced" not in docs.columns:
        return _rewrite_documents(docs, cipher)

    def restore_batch(texts: pa.Array, replaced: pa.Array) -> list[list]:
        rows = [
            (
                rewrite_spans(text, map(dict.values, spans), cipher)
                if text and spans
                else (text, [])
            )
            for text, spans in zip(texts.to_pylist(), replaced.to_pylist())
        ]
        return [list(column) for column in zip(*rows)]

    return add_batch_columns(docs, _RESULT_SCHEMA, restore_batch, "text", "replaced")


def _build_cipher(key: bytes, direction: int = 1) -> FeistelCipher:
    if not key:
        raise ValueError("the key must not be empty")
    return FeistelCipher(key, direction)


def _rewrite_documents(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    def rewrite_batch(texts: pa.Array) -> list[list]:
        prefilter_mask = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_pylist()
        rows = [
            rewrite_text(text, cipher) if may_contain_pii else (text, [])
            for text, may_contain_pii in zip(texts.to_pylist(), prefilter_mask)
        ]
        return [list(column) for column in zip(*rows)]

    return add_batch_columns(
        docs, _RESULT_SCHEMA, rewrite_batch, make_valid_utf8("text")
    )


def rewrite_text(text: str, cipher: FeistelCipher) -> tuple[str, list[Span]]:
    """Permute each valid PII value and return the new text with the spans of the replacements."""
    return _apply_replacements(text, _find_replacements(text, cipher))


def rewrite_spans(
    text: str, spans: Iterable[Span], cipher: FeistelCipher
) -> tuple[str, list[Span]]:
    """Like :func:`rewrite_text`, but permute only the given spans, which must hold valid values."""
    replacements = [
        (kind, start, end, _PERMUTERS[kind](text[start:end], cipher))
        for kind, start, end in spans
    ]
    if any(new_value is None for *_, new_value in replacements):
        raise ValueError("a text was edited after its pseudonyms were listed")
    return _apply_replacements(text, replacements)


def _find_replacements(text: str, cipher: FeistelCipher) -> Iterator[Replacement]:
    """Yield a replacement for each valid PII value.

    An invalid candidate may overlap a valid value, so the search resumes inside it.
    """
    pos = 0
    while match := _PII_CANDIDATE_REGEX.search(text, pos):
        kind, pos = match.lastgroup, match.start() + 1
        for value in _iter_candidate_variants(kind, match[kind]):
            if (pseudonym := _PERMUTERS[kind](value, cipher)) is not None:
                pos = match.start(kind) + len(value)
                yield kind, match.start(kind), pos, pseudonym
                break


def _iter_candidate_variants(kind: str, value: str) -> Iterator[str]:
    """Yield the candidate, then shorter IBAN prefixes in case the match includes trailing words."""
    yield value
    while kind == "iban":
        value = value.rpartition(" ")[0]
        if len(value.replace(" ", "")) < _MIN_IBAN_LENGTH:
            return
        yield value


def _apply_replacements(
    text: str, replacements: Iterable[Replacement]
) -> tuple[str, list[Span]]:
    parts, spans, prev_end, shift = [], [], 0, 0
    for kind, start, end, new_value in replacements:
        parts += [text[prev_end:start], new_value]
        spans.append((kind, start + shift, start + shift + len(new_value)))
        prev_end = end
        shift = shift + len(new_value) - (end - start)
    return "".join(parts) + text[prev_end:], spans


def _luhn_check_digit(payload: str) -> str:
    digits = [int(char) for char in reversed(payload) if char.isdigit()]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def _permute_card(value: str, cipher: FeistelCipher) -> str | None:
    if _luhn_check_digit(value[:-1]) != value[-1]:
        return None
    payload = value[0] + cipher.permute_text(value[1:-1], f"card {value[0]}")
    return payload + _luhn_check_digit(payload)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00" if char != " "
    )
    return f"{98 - int(number) % 97:02}"


def _permute_iban(value: str, cipher: FeistelCipher) -> str | None:
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(country, account) != check_digits:
        return None
    account = cipher.permute_text(account, f"iban {country}")
    return country + _iban_check_digits(country, account) + account


def _is_ssn(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _permute_ssn(value: str, cipher: FeistelCipher) -> str | None:
    return cipher.permute_text(value, "ssn", _is_ssn) if _is_ssn(value) else None


def _is_north_american(number: str) -> bool:
    return re.fullmatch(r"[2-9]\d\d[2-9]\d{6}", re.sub(r"\D", "", number)) is not None


def _permute_phone(value: str, cipher: FeistelCipher) -> str | None:
    zone = value[:2] if value.startswith("+") else ""
    if zone == "+0":
        return None
    number = value[len(zone) :]
    is_nanp = _is_north_american(number)
    return zone + cipher.permute_text(
        number, "phone", lambda candidate: _is_north_american(candidate) == is_nanp
    )


def _permute_ipv4(value: str, cipher: FeistelCipher) -> str | None:
    parts = value.split(".")
    octets = [int(part) for part in parts]
    if max(octets) > 255:
        return None
    octets = cipher.permute_fields(
        octets, [_OCTET_RANGES_BY_WIDTH[len(str(octet))] for octet in octets], "ipv4"
    )
    return ".".join(str(octet).zfill(len(part)) for octet, part in zip(octets, parts))


def _permute_ipv6(value: str, cipher: FeistelCipher) -> str | None:
    """Permute an IPv6 address, or return None if it is invalid.

    Colons and leading zeros are preserved so that compressed and expanded forms map consistently.
    """
    try:
        IPv6Address(value)
    except ValueError:
        return None
    alphabets, is_leading = [], True
    for char in value:
        if char == ":" or (is_leading and char == "0"):
            alphabets.append(char)
        elif char.isdigit():
            alphabets.append("123456789" if is_leading else "0123456789")
        else:
            alphabets.append("abcdef" if char.islower() else "ABCDEF")
        is_leading = alphabets[-1] == char
    return "".join(cipher.permute_fields(value, alphabets, "ipv6"))


def _date_shape(value: date) -> tuple[bool, ...]:
    """Return the properties a pseudonym must match to keep field widths and day/month order."""
    return value.month > 9, value.day > 9, value.day > 12


def _permute_date(value: str, cipher: FeistelCipher) -> str | None:
    parts = re.split(r"(\W+)", value)
    fields = parts[::2]
    numbers = [
        _MONTH_NAMES.index(field) + 1 if field in _MONTH_NAMES else int(field)
        for field in fields
    ]
    if fields[0] in _MONTH_NAMES or (
        "/" in value and len(fields[0]) < 4 and numbers[0] <= 12
    ):
        order = ("month", "day", "year")
    else:
        order = (
            ("year", "month", "day")
            if len(fields[0]) == 4
            else ("day", "month", "year")
        )
    try:
        old_date = date(**dict(zip(order, numbers)))
    except ValueError:
        return None
    if not _FIRST_DAY <= old_date.toordinal() <= _LAST_DAY:
        return None
    day_offset = cipher.permute(
        old_date.toordinal() - _FIRST_DAY,
        _LAST_DAY - _FIRST_DAY + 1,
        "date",
        lambda offset: _date_shape(date.fromordinal(_FIRST_DAY + offset))
        == _date_shape(old_date),
    )
    new_date = date.fromordinal(_FIRST_DAY + day_offset)
    parts[::2] = [
        (
            _MONTH_NAMES[new_date.month - 1]
            if field in _MONTH_NAMES
            else str(getattr(new_date, unit)).zfill(len(field))
        )
        for field, unit in zip(fields, order)
    ]
    return "".join(parts)


def _permute_email(value: str, cipher: FeistelCipher) -> str:
    address, _, tld = value.rpartition(".")
    return f"{cipher.permute_text(address, 'email')}.{tld}"


def _permute_secret(value: str, cipher: FeistelCipher) -> str:
    return cipher.permute_text(value, "secret")


_PERMUTERS: dict[str, Callable[[str, FeistelCipher], str | None]] = {
    "card": _permute_card,
    "date": _permute_date,
    "email": _permute_email,
    "iban": _permute_iban,
    "ipv4": _permute_ipv4,
    "ipv6": _permute_ipv6,
    "phone": _permute_phone,
    "secret": _permute_secret,
    "ssn": _permute_ssn,
}
