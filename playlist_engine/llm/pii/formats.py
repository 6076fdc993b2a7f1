"""Detection patterns, validation and format-preserving permutations for each PII type.

A converter returns None for an invalid match. Otherwise it returns another valid value of the same
type and format. The replacement depends only on the value, not on its separators.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable
from datetime import date
from string import ascii_lowercase, digits
from typing import NamedTuple

from playlist_engine.llm.pii.feistel import KeyedPermutation

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

MONTHS = (
    "January February March April May June July August September October November December"
).split()

_DATE_ORDINALS = range(FIRST_DATE.toordinal(), LAST_DATE.toordinal() + 1)
_OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SOCIAL_SECURITY_FIELDS = (
    [n for n in range(1, 900) if n != 666],
    range(1, 100),
    range(1, 10_000),
)
_LOCAL_PART_BLOCK_SIZE = 64


class PiiFormat(NamedTuple):
    pattern: str
    convert: Callable[[str, KeyedPermutation], str | None]


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _replace_matches(text: str, pattern: str, replacements: Iterable[str]) -> str:
    """Replace each match of `pattern` with the next value from `replacements`."""
    replacement_iter = iter(replacements)
    return re.sub(pattern, lambda _: next(replacement_iter), text)


def _permute_digits(number: str, permutation: KeyedPermutation, tweak: str) -> str:
    return "".join(permutation.choices(number, [digits] * len(number), tweak))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - index % 2) for index, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _permute_card_number(text: str, permutation: KeyedPermutation) -> str | None:
    """Permute a card number, preserving its first digit (the network) and Luhn validity."""
    number = _extract_digits(text)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(
        number[1:-1], permutation, f"card {number[0]}"
    )
    return _replace_matches(text, "[0-9]", payload + _luhn_check_digit(payload))


def _permute_iban(text: str, permutation: KeyedPermutation) -> str | None:
    """Permute an IBAN, preserving the country code and letters and recomputing check digits."""

    def build_iban(account: str) -> str:
        rotated = f"{account}{text[:2]}00".replace(" ", "")
        remainder = int("".join(str(int(symbol, 36)) for symbol in rotated)) % 97
        return f"{text[:2]}{98 - remainder:02}{account}"

    if build_iban(text[4:]) != text:
        return None
    number = _permute_digits(_extract_digits(text[4:]), permutation, f"iban {text[:2]}")
    return build_iban(_replace_matches(text[4:], "[0-9]", number))


def _permute_ssn(text: str, permutation: KeyedPermutation) -> str | None:
    fields = [int(field) for field in text.split("-")]
    if not all(
        field in allowed for field, allowed in zip(fields, _SOCIAL_SECURITY_FIELDS)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(
        *permutation.choices(fields, _SOCIAL_SECURITY_FIELDS, "ssn")
    )


def _permute_phone_number(text: str, permutation: KeyedPermutation) -> str | None:
    """Permute a phone number, preserving the leading digits of the country code.

    Numbers without a country code are treated as North American.
    """
    number = _extract_digits(text)
    prefix_length = (
        (1 if number[0] in "17" else 2) if text.startswith("+") else len(number) - 10
    )
    national_number = _permute_digits(
        number[prefix_length:], permutation, f"phone {number[:prefix_length] or 1}"
    )
    return _replace_matches(text, "[0-9]", number[:prefix_length] + national_number)


def _permute_ip_address(text: str, permutation: KeyedPermutation) -> str | None:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    fields = text.split(".")
    octets = [int(f) for f in fields]
    octet_ranges = [_OCTETS_BY_WIDTH[len(f)] for f in fields]
    if not all(octet in allowed for octet, allowed in zip(octets, octet_ranges)):
        return None
    return ".".join(map(str, permutation.choices(octets, octet_ranges, "ip")))


def _permute_date(text: str, permutation: KeyedPermutation) -> str | None:
    """Permute a date. Slash-separated dates are month-first unless the first number exceeds 12."""
    fields = re.findall(r"\w+", text)
    numbers = [
        MONTHS.index(field) + 1 if field in MONTHS else int(field) for field in fields
    ]
    if len(fields[0]) == 4 and fields[0].isdigit():
        field_order = ("year", "month", "day")
    elif fields[0] in MONTHS or ("/" in text and numbers[0] <= 12):
        field_order = ("month", "day", "year")
    else:
        field_order = ("day", "month", "year")
    try:
        date_value = date(**dict(zip(field_order, numbers)))
    except ValueError:
        return None
    if date_value.toordinal() not in _DATE_ORDINALS:
        return None
    min_day = 13 if "/" in text and field_order[0] == "day" else 1
    while True:
        date_value = date.fromordinal(
            *permutation.choices([date_value.toordinal()], [_DATE_ORDINALS], "date")
        )
        if date_value.day >= min_day:
            break
    is_padded = all(field.isdigit() and len(field) > 1 for field in fields)
    formatted_fields = [
        (
            MONTHS[date_value.month - 1]
            if field in MONTHS
            else str(getattr(date_value, unit)).zfill(2 * is_padded)
        )
        for field, unit in zip(fields, field_order)
    ]
    return _replace_matches(text, r"\w+", formatted_fields)


def _permute_email(text: str, permutation: KeyedPermutation) -> str:
    """Permute only the local part, preserving punctuation and each character's script and case."""
    local_part, _, domain = text.rpartition("@")
    normalized = [char.lower() if char.isascii() else char for char in local_part]
    permuted = []
    for start in range(0, len(normalized), _LOCAL_PART_BLOCK_SIZE):
        block = normalized[start : start + _LOCAL_PART_BLOCK_SIZE]
        permuted += permutation.choices(
            block, [*map(_get_substitution_alphabet, block)], f"email {domain.lower()}"
        )
    case_restored = (
        new.upper() if "A" <= old <= "Z" else new
        for old, new in zip(local_part, permuted)
    )
    return f"{''.join(case_restored)}@{domain}"


def _get_substitution_alphabet(char: str) -> str:
    """Return the letters or digits in the same Unicode category and 128-code-point block."""
    if not char.isalnum():
        return char
    if char.isascii():
        return digits if char.isdigit() else ascii_lowercase
    block = map(chr, range(ord(char) & ~127, (ord(char) | 127) + 1))
    return "".join(
        c for c in block if unicodedata.category(c) == unicodedata.category(char)
    )


_MONTH_PATTERN = f"(?:{'|'.join(MONTHS)})"

# If several formats match at the same position, the first valid one takes precedence.
FORMATS = {
    "email": PiiFormat(
        r"(?<![\w.%+-])[\w.%+-]+@[\w-]+(?:\.[\w-]+)*\.[A-Za-z]{2,}", _permute_email
    ),
    "iban": PiiFormat(
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b", _permute_iban
    ),
    "phone": PiiFormat(
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:\)?[ .-]?\(?[0-9]){7,14}",
        _permute_phone_number,
    ),
    "card": PiiFormat(
        r"[0-9]{14,19}|4[0-9]{12}"
        r"|[0-9]{4}(?:(?: [0-9]{4}){3}|(?:-[0-9]{4}){3}|[ -][0-9]{6}[ -][0-9]{4,5})",
        _permute_card_number,
    ),
    "ssn": PiiFormat(r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _permute_ssn),
    "ip": PiiFormat(r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}", _permute_ip_address),
    "date": PiiFormat(
        r"[0-9]{4}(?:-[0-9]{2}-|/[0-9]{2}/)[0-9]{2}"
        r"|[0-9]{1,2}(?:/[0-9]{1,2}/|\.[0-9]{1,2}\.)[0-9]{4}"
        rf"|{_MONTH_PATTERN} [0-9]{{1,2}},? [0-9]{{4}}|[0-9]{{1,2}} {_MONTH_PATTERN} [0-9]{{4}}",
        _permute_date,
    ),
}
