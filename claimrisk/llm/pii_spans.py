"""Extract PII spans from a single text: strict base patterns, plus loose candidates and their features."""

import ipaddress
import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone")
# Every base span and candidate contains a match for this pattern, so texts without one can be skipped.
PREFILTER_PATTERN = r"[0-9@]|(?i)[\[({] ?at ?[\])}]| at [^ ]+( dot |\.\pL| ?[\[({])"

# Keywords that often precede each kind of PII, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "mail",
        "mailto",
        "contact",
        "write",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": (
        "ip",
        "host",
        "server",
        "client",
        "address",
        "adresse",
        "dirección",
        "login",
    ),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
}
# Keywords that precede non-PII numbers in the same formats.
NEGATIVE_KEYWORDS = (
    "version",
    "release",
    "section",
    "order",
    "invoice",
    "isbn",
    "serial",
    "total",
    "ref",
    "id",
    "sku",
)

# The lookbehind does not affect the matches; it prevents quadratic time on long runs of digits.
_BASE_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_BASE_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_BASE_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_BASE_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_CHARS = frozenset(ascii_letters + digits + "._%+-")

_DOT = r"(?:\.| ?[\[({] ?(?:dot|\.) ?[\])}] ?| dot )"
_LOOSE_DOMAIN = re.compile(
    rf"(?: ?@ ?| ?[\[({{] ?at ?[\])}}] ?| at )[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,6}}",
    re.I,
)
_LOOSE_LOCAL = re.compile(rf"[\w%+-]+(?:{_DOT}[\w%+-]+)*\Z", re.I)
_LOOSE_IPV4 = re.compile(rf"(?<![0-9])[0-9]{{1,3}}(?:{_DOT}[0-9]{{1,3}}){{3}}(?![0-9])")
_LOOSE_IPV6 = re.compile(
    r"(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])", re.I
)
_NUMBER_RUN = re.compile(r"[0-9]++(?:[ ()./-]{1,2}[0-9]++)*+")
_DIGITS = re.compile(r"[0-9]+")
_LETTERS = re.compile(r"[^\W\d_]+")
_DATE = re.compile(
    r"(?:19|20)\d\d[./-][01]?\d[./-][0-3]?\d\b|\b[0-3]?\d[./-][0-3]?\d[./-](?:19|20)\d\d\b"
)
_NUMBER_BEFORE = re.compile(r"[0-9][ ()./,:-]{1,2}\Z")
_NUMBER_AFTER = re.compile(r"[ ()./,:-]{1,2}[0-9]")
_FILE_EXTENSIONS = ("png", "jpg", "gif", "svg", "js", "css")

_CANDIDATE_DIGITS = {"card": range(12, 20), "phone": range(7, 16)}
_MAX_GROUPS = 7
_MAX_LOCAL_CHARS = 64
_CONTEXT_CHARS = 32


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind's strict pattern that pass validation."""
    rules = (
        ("ip", _BASE_IP, _are_valid_octets),
        (
            "card",
            _BASE_CARD,
            lambda groups: 12 <= sum(map(len, groups)) <= 19
            and passes_luhn("".join(groups)),
        ),
        ("phone", _BASE_PHONE, lambda groups: 9 <= sum(map(len, groups)) <= 15),
    )
    numeric_spans = (
        Span(kind, *match.span())
        for kind, pattern, is_valid in rules
        for match in pattern.finditer(text)
        if is_valid(_DIGITS.findall(match[0]))
    )
    return [*_find_base_emails(text), *numeric_spans]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that could be PII. Candidates may overlap, and most are false positives."""
    for domain in _LOOSE_DOMAIN.finditer(text):
        if local_part := _LOOSE_LOCAL.search(
            text, max(0, domain.start() - _MAX_LOCAL_CHARS), domain.start()
        ):
            yield Span("email", local_part.start(), domain.end())
    for pattern in (_LOOSE_IPV4, _LOOSE_IPV6):
        yield from (
            Span("ip", *match.span())
            for match in pattern.finditer(text)
            if _DIGITS.search(match[0])
        )
    for run in _NUMBER_RUN.finditer(text):
        yield from _iter_digit_group_spans(
            text, [group.span() for group in _DIGITS.finditer(text, *run.span())]
        )


def extract_span_features(text: str, span: Span) -> dict[str, float]:
    """Return the format and context features used to score a candidate."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS]
    groups = _DIGITS.findall(value) or [""]
    number = "".join(groups)
    lengths = [len(group) for group in groups]
    last_word = (_LETTERS.findall(value) or [""])[-1].lower()
    preceding_words = _LETTERS.findall(before)[-2:]
    number_before = _NUMBER_BEFORE.search(before)
    number_after = _NUMBER_AFTER.match(after)
    return {
        **{f"is_{kind}": span.kind == kind for kind in PII_KINDS},
        **{f"count {char}": value.count(char) for char in " .-/:@+["},
        "length": len(value),
        "digits": len(number),
        "groups": len(groups),
        "first_group": lengths[0],
        "last_group": lengths[-1],
        "shortest_group": min(lengths),
        "longest_group": max(lengths),
        "first_digit": int(number[:1] or -1),
        "parentheses": value.count("("),
        "unbalanced": value.count("(") != value.count(")"),
        "luhn": span.kind == "card" and passes_luhn(number),
        "valid_address": span.kind == "ip" and _is_valid_ip(value, groups),
        "date": bool(_DATE.search(value)),
        "domain_ending": value[-1].isalpha()
        and len(last_word) > 1
        and last_word not in _FILE_EXTENSIONS,
        "spelled_dot": "dot" in value.lower(),
        "bare_at": " at " in value.lower(),
        "touches_word": before[-1:].isalnum() or after[:1].isalnum(),
        "after_sign": before.endswith(("$", "€", "£", "#", "=")),
        "inside_number": any(
            match and " " not in match[0] for match in (number_before, number_after)
        ),
        "number_before": bool(number_before),
        "number_after": bool(number_after),
        "digits_around": sum(map(len, _DIGITS.findall(before + after))),
        "cue": any(word in CONTEXT_KEYWORDS[span.kind] for word in preceding_words),
        "counter_cue": any(word in NEGATIVE_KEYWORDS for word in preceding_words),
    }


def passes_luhn(number: str) -> bool:
    """Return whether a digit string passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _find_base_emails(text: str) -> Iterator[Span]:
    """Yield email spans by scanning outwards from the @, since matching from the local part is quadratic on long words."""
    last_end = 0
    for domain in _BASE_DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < domain.start():
            last_end = domain.end()
            yield Span("email", start, last_end)


def _iter_digit_group_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield each run of consecutive digit groups whose digit count fits a card or phone number."""
    for index, (start, _) in enumerate(groups):
        start -= text[start - 1 : start] == "+"
        num_digits = 0
        for group_start, end in groups[index : index + _MAX_GROUPS]:
            num_digits += end - group_start
            include_paren = (
                text[start - 1 : start] == "(" and text.find(")", start, end) >= 0
            )
            yield from (
                Span(kind, start - include_paren, end)
                for kind, lengths in _CANDIDATE_DIGITS.items()
                if num_digits in lengths
            )


def _are_valid_octets(groups: list[str]) -> bool:
    return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)


def _is_valid_ip(value: str, groups: list[str]) -> bool:
    if ":" not in value:
        return _are_valid_octets(groups)
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
