"""Supported PII formats: how each is detected, validated and permuted into another valid value of the same format.

Each replacement function takes a regex match and returns the pseudonym, or None if the value fails validation. The
pseudonym depends only on the normalised value; the original separators and letter case are preserved.
"""

import re
from collections.abc import Callable
from datetime import date
from ipaddress import AddressValueError, IPv4Address
from itertools import pairwise
from math import ceil, prod
from string import ascii_lowercase, digits
from typing import NamedTuple

from matchlens.llm.feistel import FeistelCipher

FIRST_DAY = date(1900, 1, 1).toordinal()
LAST_DAY = date(2099, 12, 31).toordinal()
MONTH_NAMES = "January February March April May June July August September October November December".split()
HEX_LETTERS = "abcdef"
# Permutation cost is quadratic in the input length, so longer secrets are permuted in chunks.
MAX_CHUNK_LENGTH = 256


def _extract_alphanumerics(value: str) -> str:
    return re.sub("[^0-9A-Za-z]", "", value).lower()


def _apply_original_format(value: str, symbols: str) -> str:
    """Replace the ASCII letters and digits in ``value`` with ``symbols``, preserving separators and letter case."""
    symbol_iter = iter(symbols)
    return re.sub(
        "[0-9A-Za-z]",
        lambda match: (
            next(symbol_iter).upper() if match[0].isupper() else next(symbol_iter)
        ),
        value,
    )


def _permute_symbols(
    cipher: FeistelCipher,
    domain: str,
    symbols: str,
    is_allowed: Callable[[str], bool] = lambda _: True,
    letters: str = ascii_lowercase,
) -> str:
    """Map ``symbols`` to a string that satisfies ``is_allowed``. Digits map to digits, and letters to ``letters``."""
    alphabets = [digits if symbol in digits else letters for symbol in symbols]

    def unrank(number: int) -> str:
        chars = []
        for alphabet in reversed(alphabets):
            number, index = divmod(number, len(alphabet))
            chars.append(alphabet[index])
        return "".join(reversed(chars))

    rank = 0
    for symbol, alphabet in zip(symbols, alphabets, strict=True):
        rank = rank * len(alphabet) + alphabet.index(symbol)
    return unrank(
        cipher.apply(
            domain,
            prod(map(len, alphabets)),
            rank,
            lambda number: is_allowed(unrank(number)),
        )
    )


def _luhn_check_digit(payload: str) -> str:
    """Compute the Luhn check digit for the preceding digits of a card number."""
    total = sum(
        sum(divmod(int(digit) * (2 - position % 2), 10))
        for position, digit in enumerate(reversed(payload))
    )
    return str(-total % 10)


def _iban_check_digits(country: str, account: str) -> str:
    """Compute the two mod-97 check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(symbol, 36)) for symbol in account + country)) * 100 % 97:02d}"


def _pseudonymise_card(cipher: FeistelCipher, found: re.Match) -> str | None:
    number = _extract_alphanumerics(found[0])
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_symbols(cipher, f"card {number[0]}", number[1:-1])
    return _apply_original_format(found[0], payload + _luhn_check_digit(payload))


def _pseudonymise_iban(cipher: FeistelCipher, found: re.Match) -> str | None:
    number = _extract_alphanumerics(found[0])
    country = number[:2]
    check_digits = number[2:4]
    account = number[4:]
    if len(number) < 15 or _iban_check_digits(country, account) != check_digits:
        return None
    account = _permute_symbols(cipher, f"iban {country}", account)
    return _apply_original_format(
        found[0], country + _iban_check_digits(country, account) + account
    )


def _pseudonymise_ssn(cipher: FeistelCipher, found: re.Match) -> str | None:
    def is_valid_ssn(number: str) -> bool:
        return re.fullmatch(r"(?!000|666|9)...(?!00)..(?!0000)....", number) is not None

    number = _extract_alphanumerics(found[0])
    return (
        _apply_original_format(
            found[0], _permute_symbols(cipher, "ssn", number, is_valid_ssn)
        )
        if is_valid_ssn(number)
        else None
    )


def _pseudonymise_us_phone(cipher: FeistelCipher, found: re.Match) -> str:
    number = _extract_alphanumerics(found[0])
    return _apply_original_format(
        found[0], number[:-10] + _permute_symbols(cipher, "phone 1", number[-10:])
    )


def _pseudonymise_international_phone(cipher: FeistelCipher, found: re.Match) -> str:
    number = _extract_alphanumerics(found[0])
    return _apply_original_format(
        found[0],
        number[:2] + _permute_symbols(cipher, f"phone {number[:2]}", number[2:]),
    )


def _pseudonymise_ip_address(cipher: FeistelCipher, found: re.Match) -> str | None:
    try:
        address = IPv4Address(found[0])
    except AddressValueError:
        return None
    return str(IPv4Address(cipher.apply("ip", 2**32, int(address))))


def _pseudonymise_email(cipher: FeistelCipher, found: re.Match) -> str:
    prefix, dot, tld = found[0].rpartition(".")
    return (
        _apply_original_format(
            prefix, _permute_symbols(cipher, "email", _extract_alphanumerics(prefix))
        )
        + dot
        + tld
    )


def _pseudonymise_secret_chunk(cipher: FeistelCipher, domain: str, chunk: str) -> str:
    def is_hex(symbols: str) -> bool:
        return set(symbols) <= set(digits + HEX_LETTERS)

    if is_hex(chunk):
        return _permute_symbols(cipher, domain, chunk, letters=HEX_LETTERS)
    return _permute_symbols(cipher, domain, chunk, lambda symbols: not is_hex(symbols))


def _pseudonymise_credential(cipher: FeistelCipher, found: re.Match) -> str:
    """Pseudonymise a secret. Long secrets are split into near-equal chunks so that none is short enough to guess."""
    secret = _extract_alphanumerics(found["secret"])
    num_chunks = ceil(len(secret) / MAX_CHUNK_LENGTH)
    pseudonym = "".join(
        _pseudonymise_secret_chunk(
            cipher, f"credential {start}" if start else "credential", secret[start:end]
        )
        for start, end in pairwise(
            len(secret) * i // num_chunks for i in range(num_chunks + 1)
        )
    )
    return found[0].removesuffix(found["secret"]) + _apply_original_format(
        found["secret"], pseudonym
    )


def _pseudonymise_date(
    cipher: FeistelCipher, found: re.Match, first_day: int = 1
) -> str | None:
    month = found["month"]
    has_month_name = not found["month"].isdigit()
    try:
        original_date = date(
            int(found["year"]),
            MONTH_NAMES.index(month.title()) + 1 if has_month_name else int(month),
            int(found["day"]),
        )
    except ValueError:
        return None

    def offset_to_date(offset: int) -> date:
        return date.fromordinal(FIRST_DAY + offset)

    num_days = LAST_DAY - FIRST_DAY + 1
    new_date = offset_to_date(
        cipher.apply(
            "date",
            num_days,
            original_date.toordinal() - FIRST_DAY,
            lambda n: offset_to_date(n).day >= first_day,
        )
    )
    month_name = MONTH_NAMES[new_date.month - 1]
    month_name = (
        month_name.upper()
        if month.isupper()
        else month_name.lower() if month.islower() else month_name
    )
    width = (
        2 if found["day"].startswith("0") or len(found["day"]) == len(month) == 2 else 1
    )
    parts = {
        "year": str(new_date.year),
        "month": month_name if has_month_name else f"{new_date.month:0{width}}",
        "day": f"{new_date.day:0{width}}",
    }
    text = found[0]
    for part in sorted(parts, key=found.start, reverse=True):
        text = (
            text[: found.start(part) - found.start()]
            + parts[part]
            + text[found.end(part) - found.start() :]
        )
    return text


def _pseudonymise_month_first_date(
    cipher: FeistelCipher, found: re.Match
) -> str | None:
    """Map an unambiguously month-first date (day 13 or later) to another unambiguously month-first date."""
    return _pseudonymise_date(cipher, found, first_day=13)


class PiiFormat(NamedTuple):
    """A PII type, the regex for one of its formats, and the function that pseudonymises a match."""

    kind: str
    pattern: str
    replace: Callable[[FeistelCipher, re.Match], str | None]


_YEAR = r"(?P<year>(?:19|20)\d\d)"
_MONTH = r"(?P<month>\d\d?)"
_DAY = r"(?P<day>\d\d?)"
_MONTH_NAME_PATTERN = rf"(?P<month>(?i:{'|'.join(MONTH_NAMES)}))"
_SECRET_NAME_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
_EMAIL_PATTERN = (
    r"[\wÀ-ɏ][\w.%+À-ɏ-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
)
# Eight or more characters, including a digit, with no leading or trailing dot. Email addresses use their own format.
# The shortest IP addresses also match: pseudonymised as addresses, they could grow long enough to parse as secrets.
_SECRET_PATTERN = (
    rf"(?!{_EMAIL_PATTERN}(?![0-9A-Za-z]))"
    + r"(?P<secret>(?=[\w+/.-]*?\d)[\w+/-][\w+/.-]{6,}[\w+/-]|\d(?:\.\d){3})"
)

# Order matters: when several formats match at the same position, the first valid one takes precedence.
PII_FORMATS = (
    PiiFormat("email", _EMAIL_PATTERN, _pseudonymise_email),
    PiiFormat("credential", r"AKIA(?P<secret>[A-Z0-9]{16})", _pseudonymise_credential),
    PiiFormat(
        "credential", _SECRET_NAME_PATTERN + _SECRET_PATTERN, _pseudonymise_credential
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat("card", r"\d{16}|\d{4}(?:[ -]\d{4}){3}", _pseudonymise_card),
    PiiFormat(
        "card", r"[2-6]\d{3}(?:\d{9,15}|[ -]\d{6}[ -]\d{4,5})", _pseudonymise_card
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat(
        "phone",
        r"\+1 ?\d{10}|(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}",
        _pseudonymise_us_phone,
    ),
    PiiFormat(
        "phone",
        r"(?:\+1 \d{3}|(?:\+1 ?)?\(\d{3}\)) \d{3}[ -]\d{4}",
        _pseudonymise_us_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ .-]?\(?\d\)?){6,13}[ .-]?\d",
        _pseudonymise_international_phone,
    ),
    PiiFormat(
        "ip", r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)", _pseudonymise_ip_address
    ),
    PiiFormat("date", rf"{_YEAR}[-/]{_MONTH}[-/]{_DAY}(?:T\d\d)?", _pseudonymise_date),
    PiiFormat("date", rf"{_DAY}[./-]{_MONTH}[./-]{_YEAR}", _pseudonymise_date),
    PiiFormat(
        "date", rf"{_MONTH}[/-]{_DAY}[/-]{_YEAR}", _pseudonymise_month_first_date
    ),
    PiiFormat("date", rf"{_DAY} {_MONTH_NAME_PATTERN} {_YEAR}", _pseudonymise_date),
    PiiFormat("date", rf"{_MONTH_NAME_PATTERN} {_DAY},? {_YEAR}", _pseudonymise_date),
)
