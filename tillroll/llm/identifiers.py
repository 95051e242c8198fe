"""Pattern-based PII detection. Every scan runs in linear time in the length of the text."""

import re
import string
from collections.abc import Iterator, Sequence

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

# Emails and codes are matched from an anchor character ("@" or a digit) and then extended to the left. A pattern
# starting with the letters would be retried at every letter of a long word.
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_NAME = string.ascii_letters + string.digits + "._%+-"
_CODE_TAIL = re.compile(r"[0-9@][A-Za-z0-9._/@+-]*")
_CODE_PUNCTUATION = "._/+-"
_CODE_HEAD = string.ascii_letters + _CODE_PUNCTUATION
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PHONE_BEFORE_NUMBER = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?=[.,]? [0-9])")

# A code of any length, optionally followed by space-separated groups. Matching starts only at the start of a word.
_SHORT_CODE = r"(?<![A-Za-z0-9._/@+-])[A-Za-z._/+-]*[0-9@][A-Za-z0-9._/@+-]*"
_CODE_GROUPS = (
    r"(?:(?<=[A-Za-z0-9])[ \xa0](?:[A-Za-z]{0,4}[0-9][A-Za-z0-9./-]*|[A-Z]{2,4}\b))*"
)
_QUOTED_VALUE = r""""((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|“([^“”\n]+)”"""
_GROUPED_CODE = re.compile(f"({_SHORT_CODE}{_CODE_GROUPS})")
_ASSIGNED_VALUE = re.compile(rf"[=:][ \t]*(?:{_QUOTED_VALUE}|([^\s=:&;,]+))")
_VALUE_AFTER_CUE = (
    rf"""["'”\]]*[ \t]*(?:=>|:=|=+|:)[ \t]*(?:{_QUOTED_VALUE}|((?:[A-Z]{{1,4}} )?{_SHORT_CODE}{_CODE_GROUPS}\S*|\S+))"""
    rf"|[ \t#]+(?:{_QUOTED_VALUE}|((?:[A-Z]{{1,4}} )?{_SHORT_CODE}{_CODE_GROUPS}\S*))"
)
_TRAILING_PUNCTUATION = ".,;:)]}\"'”"

MIN_CODE_CHARS = 6


def find_verified_spans(text: str) -> list[tuple[str, int, int]]:
    """Return validated ``(kind, start, end)`` spans as code point offsets, ordered by kind and start.

    Each kind uses its leftmost non-overlapping matches and drops those that fail validation. Spans of different
    kinds may overlap.
    """
    spans = [("email", *span) for span in _find_email_spans(text)]
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            (kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def find_candidate_spans(text: str) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, end, certain)`` for candidate identifiers: codes containing ``@`` or at least two digits.

    ``certain`` marks card and phone numbers that `find_verified_spans` can miss when they adjoin another number.
    """
    yield from ((*match.span(), True) for match in _PHONE_BEFORE_NUMBER.finditer(text))
    min_start = 0
    for match in _CODE_TAIL.finditer(text):
        code = text[
            _find_run_start(text, min_start, match.start(), _CODE_HEAD) : match.end()
        ].lstrip(_CODE_PUNCTUATION)
        start = match.end() - len(code)
        min_start = match.end()
        code = code.rstrip(_CODE_PUNCTUATION)
        if len(code) >= MIN_CODE_CHARS and (
            "@" in code or len(_extract_digits(code)) >= 2
        ):
            yield start, start + len(code), bool(_CARD.fullmatch(code)) and _is_card(
                code
            )


def find_filler_spans(
    text: str, cues: Sequence[str]
) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, end, cued)`` for values that can be identified as PII only from context. Spans may overlap.

    Matches codes of any length (including grouped codes), values after ``=`` or ``:``, and quoted values after a cue
    keyword. A plain word separated from a cue only by whitespace is treated as prose, as in "password policy".
    """
    if cues:
        cue_pattern = "|".join(
            "[ _.-]+".join(map(re.escape, cue.split())) for cue in cues
        )
        for match in re.finditer(
            rf"(?<![A-Za-z0-9])(?i:{cue_pattern})(?:{_VALUE_AFTER_CUE})", text
        ):
            yield *_value_span(match), True
    for pattern in (_GROUPED_CODE, _ASSIGNED_VALUE):
        yield from ((*_value_span(match), False) for match in pattern.finditer(text))


def is_distinctive(value: str) -> bool:
    """Check for a minimum length and a digit or ``@``, which rules out ordinary words and short numbers."""
    return len(value) >= MIN_CODE_CHARS and (
        "@" in value or bool(_extract_digits(value))
    )


def _value_span(match: re.Match) -> Span:
    """Return the span inside the quotes or, for an unquoted value, the span without trailing punctuation."""
    start, end = match.span(match.lastindex)
    return start, (
        end
        if end < match.end()
        else start + len(match[match.lastindex].rstrip(_TRAILING_PUNCTUATION))
    )


def _find_email_spans(text: str) -> Iterator[Span]:
    min_start = 0
    for match in _EMAIL_DOMAIN.finditer(text):
        start = _find_run_start(text, min_start, match.start(), _EMAIL_NAME)
        if start < match.start():
            yield start, match.end()
        min_start = match.end() if start < match.start() else match.start()


def _find_run_start(text: str, min_start: int, end: int, characters: str) -> int:
    """Return the start of the run of ``characters`` ending at ``end``, no earlier than ``min_start``."""
    return min_start + len(text[min_start:end].rstrip(characters))


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in text.split("."))


def _is_card(text: str) -> bool:
    """Return whether the text has 13 to 19 digits that pass the Luhn check."""
    digits = _extract_digits(text)
    terms = (
        sum(divmod(int(digit) * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits))
    )
    return 13 <= len(digits) <= 19 and sum(terms) % 10 == 0


def _is_phone(text: str) -> bool:
    return 9 <= len(_extract_digits(text)) <= 15
