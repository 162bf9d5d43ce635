"""Parsers that expand an anchor match into a PII span and validate it.

Each parser takes the ASCII text, the anchor's `start` and `end` offsets, and `floor`, the end
offset of the previous match of the same kind. It returns `(start, end, is_valid)`, or None if there
is no match. No parser backtracks, so a scan runs in linear time on any input.
"""

import ipaddress
import re
from collections.abc import Callable
from string import ascii_letters, digits, hexdigits

Match = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], Match]


def _make_skipper(pattern: str) -> Callable[[str, int], int]:
    """Build a function that advances an offset past `pattern`, which must match the empty string."""
    match = re.compile(pattern, re.IGNORECASE).match
    return lambda text, pos: match(text, pos).end()


_skip_digits = _make_skipper("[0-9]*")
_skip_alphanumerics = _make_skipper("[a-z0-9]*")
_skip_domain_label = _make_skipper("[a-z0-9-]*")
_skip_phone_chars = _make_skipper("[ ().0-9-]*")
_skip_hex_groups = _make_skipper("[0-9a-f:]*")
_skip_user_info = _make_skipper("[a-z0-9._~%!$&*+=:-]*")
_skip_obfuscated_dot = _make_skipper(r"(?:\.| ?\[dot\] ?| ?\(dot\) ?)?")
_skip_keyword_filler = _make_skipper(
    r"(?: (?:number|no|nr|id)\b)?(?: is\b)?[ .:#=]{0,4}"
)

_EMAIL_LOCAL_PART_CHARS = ascii_letters + digits + "._%+-"
_MAX_STREET_NAME_WORDS = 4
_IBAN_LENGTHS = range(15, 35)


def email(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an email address: a local part, an at sign, and two or more domain labels."""
    return _parse_email_address(
        text, start, end, floor, lambda text, pos: pos + text.startswith(".", pos)
    )


def disguised_email(text: str, start: int, end: int, floor: int) -> Match:
    """An address written like "name [at] example [dot] org"."""
    start = start - text.endswith(" ", 0, start)
    end = end + text.startswith(" ", end)
    return _parse_email_address(text, start, end, floor, _skip_obfuscated_dot)


def ip(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a dotted-quad IPv4 address; valid if no octet exceeds 255."""
    span_start, span_end = _scan_backward(text, start, floor, digits), end - 1
    for _ in range(3):
        if (
            not text.startswith(".", span_end)
            or (octet_end := _skip_digits(text, span_end + 1)) == span_end + 1
        ):
            return None
        span_end = octet_end
    octets = [octet.lstrip("0") for octet in text[span_start:span_end].split(".")]
    return (
        span_start,
        span_end,
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def ipv6(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an IPv6 address; valid if well formed, on word boundaries and with three or more groups."""
    span_start = _scan_backward(text, start, floor, hexdigits + ":")
    span_end = _skip_hex_groups(text, end)
    groups = [group for group in text[span_start:span_end].split(":") if group]
    if len(groups) < 3 or not _has_word_boundaries(text, span_start, span_end):
        return span_start, span_end, False
    try:
        ipaddress.IPv6Address(text[span_start:span_end])
    except ValueError:
        return span_start, span_end, False
    return span_start, span_end, True


def card(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a card number grouped by single spaces or hyphens; valid if its 16 to 19 digits pass Luhn."""
    span_end = _skip_digit_groups(text, start)
    number = _extract_digits(text[start:span_end])
    return start, span_end, 16 <= len(number) <= 19 and _passes_luhn(number)


def phone(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an international phone number from plus sign to last digit; valid with 8 to 15 digits."""
    span_end = _skip_phone_number(text, end)
    return (
        (start, span_end, 8 <= len(_extract_digits(text[start:span_end])) <= 15)
        if span_end > end + 1
        else None
    )


def local_phone(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a phone number of 7 to 15 digits, without a country code, after a keyword or `tel:`."""
    span_start = _skip_keyword_filler(text, end)
    span_end = _skip_phone_number(text, span_start)
    return (
        span_start,
        span_end,
        _starts_at_word_boundary(text, start)
        and 7 <= len(_extract_digits(text[span_start:span_end])) <= 15,
    )


def url_login(text: str, start: int, end: int, floor: int) -> Match:
    """Parse the credentials between a URL's scheme and its host."""
    span_end = _skip_user_info(text, end)
    return end, span_end, span_end > end and text.startswith("@", span_end)


def iban(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an IBAN after a keyword, consuming alphanumeric groups until the ISO 7064 checksum passes."""
    span_start = pos = _skip_keyword_filler(text, end)
    candidate = ""
    while (
        len(candidate) < _IBAN_LENGTHS.stop
        and (group_end := _skip_alphanumerics(text, pos)) > pos
    ):
        candidate += text[pos:group_end]
        if (
            len(candidate) in _IBAN_LENGTHS
            and candidate[:2].isalpha()
            and candidate[2:4].isdigit()
        ):
            if (
                int(
                    "".join(
                        str(int(char, 36)) for char in candidate[4:] + candidate[:4]
                    )
                )
                % 97
                == 1
            ):
                return span_start, group_end, True
        pos = group_end + text.startswith(" ", group_end)
    return span_start, _skip_alphanumerics(text, span_start), False


def social_security(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a nine-digit SSN after a keyword; valid if its area, group and serial are issuable."""
    span_start, span_end, number = _parse_number_after_keyword(text, start, end)
    area = number[:3]
    group = number[3:5]
    serial = number[5:]
    is_issuable = (
        "000" < area < "900" and area != "666" and group != "00" and serial != "0000"
    )
    return span_start, span_end, len(number) == 9 and is_issuable


def account(text: str, start: int, end: int, floor: int) -> Match:
    """Parse an account number after a keyword; valid with 8 to 17 digits."""
    span_start, span_end, number = _parse_number_after_keyword(text, start, end)
    return span_start, span_end, 8 <= len(number) <= 17


def street(text: str, start: int, end: int, floor: int) -> Match:
    """Parse a house number and a capitalized street name before a suffix such as " Street"."""
    pos = start
    for n_name_words in range(_MAX_STREET_NAME_WORDS + 1):
        word_start = _scan_backward(text, pos, floor, ascii_letters + digits)
        word = text[word_start:pos]
        if n_name_words and word[:1].isdigit() and len(word.lstrip(digits)) <= 1:
            return (
                word_start,
                end,
                len(word) <= 6 and _has_word_boundaries(text, word_start, end),
            )
        if not word or word[0].islower() or not text.endswith(" ", floor, word_start):
            return None
        pos = word_start - 1
    return None


def _scan_backward(text: str, pos: int, floor: int, allowed_chars: str) -> int:
    while pos > floor and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _parse_email_address(
    text: str, start: int, end: int, floor: int, skip_dot: Callable[[str, int], int]
) -> Match:
    span_start = _scan_backward(text, start, floor, _EMAIL_LOCAL_PART_CHARS)
    span_end = first_label_end = _skip_domain_label(text, end)
    while (label_start := skip_dot(text, span_end)) > span_end and (
        label_end := _skip_domain_label(text, label_start)
    ) > label_start:
        span_end = label_end
    return (
        (span_start, span_end, True)
        if span_start < start and end < first_label_end < span_end
        else None
    )


def _skip_digit_groups(text: str, start: int) -> int:
    pos = _skip_digits(text, start)
    while (
        pos > start
        and text.startswith((" ", "-"), pos)
        and text[pos + 1 : pos + 2].isdigit()
    ):
        pos = _skip_digits(text, pos + 1)
    return pos


def _skip_phone_number(text: str, start: int) -> int:
    return _scan_backward(text, _skip_phone_chars(text, start), start, " ().-")


def _parse_number_after_keyword(
    text: str, start: int, end: int
) -> tuple[int, int, str]:
    span_start = _skip_keyword_filler(text, end)
    span_end = _skip_digit_groups(text, span_start)
    is_delimited = (
        _starts_at_word_boundary(text, start)
        and not text[span_end : span_end + 1].isalpha()
    )
    return (
        span_start,
        span_end,
        _extract_digits(text[span_start:span_end]) if is_delimited else "",
    )


def _starts_at_word_boundary(text: str, start: int) -> bool:
    return start == 0 or not text[start - 1].isalnum()


def _has_word_boundaries(text: str, span_start: int, span_end: int) -> bool:
    return (
        _starts_at_word_boundary(text, span_start)
        and not text[span_end : span_end + 1].isalnum()
    )


def _extract_digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def _passes_luhn(number: str) -> bool:
    undoubled_sum = sum(map(int, number[-1::-2]))
    doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (undoubled_sum + doubled_sum) % 10 == 0
