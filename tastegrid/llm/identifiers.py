"""Extract rule-based PII matches, candidate identifiers and their surrounding context from a text."""

from __future__ import annotations

from collections.abc import Iterator

import regex


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdigit()]


def _is_ip(value: str) -> bool:
    return all(
        len(octet) < 4 and int(octet or "0") < 256
        for octet in (part.lstrip("0") for part in value.split("."))
    )


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_secret(value: str) -> bool:
    return len(set(value)) >= 10 and 0 < len(_extract_digits(value)) < len(value)


# Credentials: a long value that is assigned to a sensitive key name or has a well-known provider prefix.
SECRET_PATTERN = r"""(?i: token | secret | passw(?:or)?d | api[_-]?key ) ["']? \ ?[:=]\ ? ["']? \K [A-Za-z0-9_+/-]{20,}+
           | (?<![\w-]) (?: AKIA | gh[pousr]_ | sk[-_] | xox[abp]- ) [A-Za-z0-9_-]{16,}+"""

# Pattern and validator for each kind. A leading character run is tried only from its start or from the end of
# the previous match, which finds the same matches as trying every position, but in linear time.
RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
        ),
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9]++(?:[ -][0-9]++)*+"), _is_card),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
    "secret": (regex.compile(SECRET_PATTERN, regex.VERBOSE), _is_secret),
}

# Candidate identifiers by shape: a possibly obfuscated email address, seven or more digits, or an alphanumeric code.
CANDIDATE_PATTERN = regex.compile(
    r"""(?<![\w.%+-]) (?P<address> [\w.%+-]++ (?:@|\ ?[\[(]at[\])]\ ?)
                                   [\w-]++ (?: (?:\.|\ ?[\[(]dot[\])]\ ?) [\w-]++ )*+ )
      | (?<![\w+-])   (?P<number>  \+?\(?[0-9] (?:[\ ().-]{0,2}[0-9]){6,40} (?!\w) )
      | (?<![\w-])    (?P<code>    (?=[A-Za-z_-]*+[0-9]) (?=[0-9_-]*+[A-Za-z])
                                   [A-Za-z0-9][A-Za-z0-9_-]{5,}+ (?!\w) )""",
    regex.VERBOSE,
)
SHAPE_BY_KIND = {
    "email": "address",
    "ip": "number",
    "card": "number",
    "phone": "number",
    "secret": "code",
}

# A text that does not match this pattern has no rule matches or candidates.
PREFILTER_PATTERN = r"[0-9@]|[\[(]at[\])]"

CONTEXT_CHARACTERS = 64
WORD_THEN_GAP = regex.compile(r"\w+\W*")
GAP_THEN_WORD = regex.compile(r"\W*+\w+")
DIGITS_OR_WHITESPACE = regex.compile(r"[0-9]+|(\s+)")


def find_mentions(text: str) -> Iterator[dict]:
    """Yield rule matches with their ``kind``, then candidates that overlap no rule match, with a null kind."""
    matched_mask = bytearray(len(text))
    for kind, (pattern, is_valid) in RULES.items():
        for match in pattern.finditer(text):
            if is_valid(match[0]):
                matched_mask[match.start() : match.end()] = b"\1" * len(match[0])
                yield _build_mention(text, match, kind, SHAPE_BY_KIND[kind])
    for match in CANDIDATE_PATTERN.finditer(text):
        if matched_mask.find(1, *match.span()) < 0:
            yield _build_mention(text, match, None, match.lastgroup)


def _build_mention(text: str, match: regex.Match, kind: str | None, shape: str) -> dict:
    """Build a mention with lexical patterns: its shape plus one or two words before, two after, or one on each side."""
    start, end = match.span()
    before = WORD_THEN_GAP.findall(
        _normalize_context(text[max(0, start - CONTEXT_CHARACTERS) : start])
    )
    after = GAP_THEN_WORD.findall(
        _normalize_context(text[end : end + CONTEXT_CHARACTERS])
    )
    patterns = [
        "".join([*before[len(before) - n_before :], f"<{shape}>", *after[:n_after]])
        for n_before, n_after in ((1, 0), (2, 0), (1, 1), (0, 2))
        if n_before <= len(before) and n_after <= len(after)
    ]
    return {
        "start": start,
        "end": end,
        "kind": kind,
        "value": match[0],
        "patterns": patterns,
    }


def _normalize_context(context: str) -> str:
    return DIGITS_OR_WHITESPACE.sub(
        lambda match: " " if match[1] else "0", context.lower()
    )
