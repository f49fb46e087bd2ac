"""Small parsers that expand an anchor match into a PII span.

Each takes the text, the anchor's ``start`` and ``end`` offsets, and ``floor``, the offset up to which the text has
already been scanned for the same pattern. It returns the matched span and whether it passed validation, or ``None``.
"""

import ipaddress
import string
from typing import NamedTuple

DIGITS = frozenset(string.digits)
LETTERS = frozenset(string.ascii_letters)
ALPHANUMERIC = DIGITS | LETTERS
UPPERCASE_AND_DIGITS = DIGITS | set(string.ascii_uppercase)
LOCAL_PART_CHARS = ALPHANUMERIC | set("._%+-")
DOMAIN_LABEL_CHARS = ALPHANUMERIC | {"-"}
PHONE_CHARS = DIGITS | set(" ().-")
IPV6_CHARS = frozenset(string.hexdigits + ":.")
USER_INFO_CHARS = ALPHANUMERIC | set("-._~%!$&'()*+,;=:")
SECRET_CHARS = ALPHANUMERIC | set(string.punctuation) - set("\"'`,;")
KEYWORD_SEPARATOR_CHARS = frozenset(" \t:#.=")
ASSIGNMENT_PADDING_CHARS = frozenset(" \t\"'")
DOT_VARIANTS = (".", "[dot]", " [dot] ", "(dot)", " (dot) ")


class ParseResult(NamedTuple):
    start: int
    end: int
    valid: bool = True


def _scan_forward(text: str, pos: int, allowed: frozenset[str]) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_backward(text: str, pos: int, floor: int, allowed: frozenset[str]) -> int:
    while pos > floor and text[pos - 1] in allowed:
        pos -= 1
    return pos


def _find_group_ends(
    text: str, pos: int, allowed: frozenset[str], separators, most: int | None = None
) -> list[int]:
    """Return the end offsets of up to ``most`` groups of ``allowed`` characters from ``pos``, one separator apart."""
    ends: list[int] = []
    while len(ends) != most and (end := _scan_forward(text, pos, allowed)) > pos:
        ends.append(end)
        pos = end + next(
            (
                len(separator)
                for separator in separators
                if text.startswith(separator, end)
            ),
            0,
        )
    return ends


def _extract_digits(text: str) -> list[int]:
    return [int(char) for char in text if char in DIGITS]


def _is_card_number(text: str) -> bool:
    """Return whether the text contains 14 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return 14 <= len(digits) <= 19 and (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _starts_word(text: str, pos: int) -> bool:
    return pos == 0 or not text[pos - 1].isalpha()


def email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an email address: a local part before the at-sign and two or more domain labels after it."""
    span_start = _scan_backward(text, start, floor, LOCAL_PART_CHARS)
    label_ends = _find_group_ends(text, end, DOMAIN_LABEL_CHARS, ".")
    return (
        ParseResult(span_start, label_ends[-1])
        if span_start < start and len(label_ends) > 1
        else None
    )


def spelled_email(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse an obfuscated email address with the at-sign, and optionally the dots, spelled out in brackets."""
    local_part_end = start - text.endswith(" ", 0, start)
    span_start = _scan_backward(text, local_part_end, floor, LOCAL_PART_CHARS)
    label_ends = _find_group_ends(
        text, end + text.startswith(" ", end), DOMAIN_LABEL_CHARS, DOT_VARIANTS
    )
    return (
        ParseResult(span_start, label_ends[-1])
        if span_start < local_part_end and len(label_ends) > 1
        else None
    )


def ipv4(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse four dot-separated octets; valid if none exceeds 255."""
    span_start = _scan_backward(text, start, floor, DIGITS)
    octet_ends = _find_group_ends(text, span_start, DIGITS, ".", most=4)
    if len(octet_ends) < 4:
        return None
    octets = (part.lstrip("0") for part in text[span_start : octet_ends[-1]].split("."))
    return ParseResult(
        span_start,
        octet_ends[-1],
        all(len(octet) < 4 and int(octet or 0) <= 255 for octet in octets),
    )


def ipv6(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse an IPv6 address; valid if it has three or more groups and is not part of a word such as ``std::face``."""
    span_start = _scan_backward(text, start, floor, IPV6_CHARS)
    scan_end = _scan_forward(text, end, IPV6_CHARS)
    address = text[span_start:scan_end].rstrip(".")
    try:
        ipaddress.IPv6Address(address)
    except ValueError:
        return ParseResult(span_start, scan_end, False)
    is_standalone = (
        _starts_word(text, span_start) and not text[scan_end : scan_end + 1].isalpha()
    )
    return ParseResult(
        span_start,
        span_start + len(address),
        is_standalone and sum(map(bool, address.split(":"))) > 2,
    )


def card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse digit groups separated by single spaces or hyphens; valid if together they form a card number."""
    span_end = _find_group_ends(text, start, DIGITS, " -")[-1]
    return ParseResult(start, span_end, _is_card_number(text[start:span_end]))


def listed_card(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a card number without separators that :func:`card` misses because another number is adjacent to it."""
    span_end = _scan_forward(text, start, DIGITS)
    adjacent_chars = (
        text[max(start - 2, 0) : start][::-1],
        text[span_end : span_end + 2],
    )
    has_adjacent_number = any(
        side.startswith((" ", "-")) and side[1:] in DIGITS for side in adjacent_chars
    )
    return ParseResult(
        start, span_end, has_adjacent_number and _is_card_number(text[start:span_end])
    )


def _find_phone_end(text: str, pos: int) -> int:
    return _scan_backward(
        text, _scan_forward(text, pos, PHONE_CHARS), pos, PHONE_CHARS - DIGITS
    )


def phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a phone number that starts with a plus and a digit and ends in a digit; valid with 10 to 15 digits."""
    span_end = _find_phone_end(text, end)
    return (
        ParseResult(
            start, span_end, 10 <= len(_extract_digits(text[start:span_end])) <= 15
        )
        if span_end >= end + 2
        else None
    )


def listed_phone(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a space-terminated phone number that :func:`phone` misses because trailing digits make it too long."""
    scan_end = _find_phone_end(text, end)
    digit_offsets = [pos for pos in range(start, scan_end) if text[pos] in DIGITS]
    ends = [pos + 1 for pos in digit_offsets[9:15] if text.startswith(" ", pos + 1)]
    return (
        ParseResult(start, ends[-1], not _is_card_number(text[start:scan_end]))
        if ends and len(digit_offsets) > 15
        else None
    )


def local_phone(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a phone number of 7 to 15 digits, without a country code, after a keyword such as ``tel:``."""
    span_start = _scan_forward(text, end, KEYWORD_SEPARATOR_CHARS)
    span_end = _find_phone_end(text, span_start)
    return ParseResult(
        span_start,
        span_end,
        _starts_word(text, start)
        and 7 <= len(_extract_digits(text[span_start:span_end])) <= 15,
    )


def url_login(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the username and optional password between a URL's scheme and host."""
    span_end = _scan_forward(text, end, USER_INFO_CHARS)
    return (
        ParseResult(end, span_end)
        if span_end > end and text.startswith("@", span_end)
        else None
    )


def iban(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the longest run of groups after the keyword that is a well-formed IBAN and passes the mod-97 check."""
    span_start = _scan_forward(text, end, KEYWORD_SEPARATOR_CHARS)
    for span_end in reversed(
        _find_group_ends(text, span_start, UPPERCASE_AND_DIGITS, " ", most=9)
    ):
        code = text[span_start:span_end].replace(" ", "")
        well_formed = (
            15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()
        )
        if (
            well_formed
            and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97
            == 1
        ):
            return ParseResult(span_start, span_end)
    return ParseResult(
        span_start, _scan_forward(text, span_start, UPPERCASE_AND_DIGITS), False
    )


def account(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse a number of 6 to 20 digits after an account or national ID keyword."""
    span_start = _scan_forward(text, end, KEYWORD_SEPARATOR_CHARS)
    ends = _find_group_ends(text, span_start, DIGITS, " -")
    if not ends:
        return None
    return ParseResult(
        span_start,
        ends[-1],
        _starts_word(text, start)
        and 6 <= len(_extract_digits(text[span_start : ends[-1]])) <= 20,
    )


def assigned_secret(text: str, start: int, end: int, floor: int) -> ParseResult | None:
    """Parse the value assigned to a keyword such as ``password``; valid with 8 or more characters including a digit."""
    operator_pos = _scan_forward(text, end, ASSIGNMENT_PADDING_CHARS)
    if not text.startswith(("=", ":"), operator_pos):
        return None
    span_start = _scan_forward(text, operator_pos + 1, ASSIGNMENT_PADDING_CHARS)
    span_end = _scan_backward(
        text, _scan_forward(text, span_start, SECRET_CHARS), span_start, frozenset(".")
    )
    return ParseResult(
        span_start,
        span_end,
        span_end - span_start >= 8 and not DIGITS.isdisjoint(text[span_start:span_end]),
    )


def access_key(text: str, start: int, end: int, floor: int) -> ParseResult:
    """Parse a cloud access key: a fixed prefix followed by 16 uppercase letters or digits."""
    span_end = _scan_forward(text, start, UPPERCASE_AND_DIGITS)
    return ParseResult(
        start, span_end, _starts_word(text, start) and span_end - start == 20
    )
