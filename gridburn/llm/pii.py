"""PII detection: patterns find candidate spans, validators check them, and context words adjust the score.

Each text is scanned independently in linear time, with no shuffle.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gridburn.llm.spans import Span, redacted_column, spans_column

MIN_SCORE = 0.4
CONTEXT_CHARS = 48
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IBAN = re.compile(
    r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"
)
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class Recognizer:
    """Detector for one type of PII.

    Texts that contain none of the `clues` characters are skipped. A validated span has the base `score`,
    plus `CONTEXT_BOOST` if a `supporting` word is nearby and minus `CONTEXT_PENALTY` if a `doubting` word is.
    """

    kind: str
    clues: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting: Sequence[str] = ()
    doubting: Sequence[str] = ()

    def scan(self, text: str) -> Iterator[Span]:
        """Yield the validated spans in a text, from left to right."""
        if any(char in text for char in self.clues):
            for start, end in self.propose(text):
                if self.confirm(text[start:end]):
                    yield Span(self.kind, start, end, self._score(text, start, end))

    def _score(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
        words = set(_WORD.findall(context.lower()))
        has_boost = not words.isdisjoint(self.supporting)
        has_penalty = not words.isdisjoint(self.doubting)
        return round(
            min(
                self.score + CONTEXT_BOOST * has_boost - CONTEXT_PENALTY * has_penalty,
                1.0,
            ),
            2,
        )


def regex_matcher(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    """Return a function that yields the offsets of a pattern's leftmost non-overlapping matches."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan backward for the local part. A forward search is quadratic on long words."""
    cursor = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()
        else:
            cursor = domain.start()


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN offsets, trimming trailing groups until the checksum passes or one group remains."""
    for match in _IBAN.finditer(text):
        value = match[0]
        while " " in value and not passes_mod_97(value):
            value = value.rpartition(" ")[0]
        yield match.start(), match.start() + len(value)


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in string.digits]


def passes_luhn(value: str) -> bool:
    """Return whether a value has a payment card's length (13 to 19 digits) and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    return (
        13 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


def passes_mod_97(value: str) -> bool:
    """Return whether a value has a valid IBAN length and mod-97 checksum."""
    compact = value.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97
        == 1
    )


def _is_routing_number(value: str) -> bool:
    return (
        sum(
            digit * weight
            for digit, weight in zip(_extract_digits(value), (3, 7, 1) * 3)
        )
        % 10
        == 0
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_phone_number(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return not ipaddress.IPv6Address(value).is_reserved
    except ValueError:
        return False


_PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "call",
    "fax",
    "telefon",
    "teléfono",
    "téléphone",
)
_HOST_WORDS = ("ip", "ipv", "host", "server", "address", "client")

RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        _find_email_candidates,
        bool,
        0.85,
        ("email", "mail", "contact", "correo", "courriel"),
    ),
    Recognizer(
        "ip",
        string.digits,
        regex_matcher(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _HOST_WORDS,
        ("version", "release", "section"),
    ),
    Recognizer(
        "card",
        string.digits,
        regex_matcher(r"[0-9](?:[ -]?[0-9])++"),
        passes_luhn,
        0.65,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "kreditkarte",
            "tarjeta",
            "carte",
        ),
        ("isbn", "order", "tracking", "serial"),
    ),
    Recognizer(
        "phone",
        "+",
        regex_matcher(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone_number,
        0.6,
        _PHONE_WORDS,
    ),
    Recognizer(
        "iban",
        string.digits,
        _find_iban_candidates,
        passes_mod_97,
        0.8,
        ("iban", "account", "bank", "konto"),
    ),
    Recognizer(
        "ipv6",
        ":",
        regex_matcher(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?:::?[0-9A-Fa-f]{1,4}){1,7}(?!\w|:\w)"
        ),
        _is_ipv6,
        0.6,
        _HOST_WORDS,
    ),
    Recognizer(
        "ssn",
        "-",
        regex_matcher(r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.45,
        ("ssn", "social", "security", "taxpayer"),
        ("order", "part", "serial", "invoice"),
    ),
    Recognizer(
        "routing",
        string.digits,
        regex_matcher(r"[0-9](?<![\w-].)[0-9]{8}(?![\w-])"),
        _is_routing_number,
        0.15,
        ("routing", "aba", "bank"),
    ),
    Recognizer(
        "local_phone",
        string.digits,
        regex_matcher(
            r"[(0-9](?<![\w+(.-].)(?<![0-9)] .)[0-9]{2,3}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}(?![\w-])"
        ),
        _is_phone_number,
        0.2,
        _PHONE_WORDS,
    ),
)


def scan_text(
    text: str,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> list[Span]:
    """Return the spans that score at least `min_score`, ordered by recognizer and then by start offset."""
    return [
        span
        for recognizer in recognizers
        for span in recognizer.scan(text)
        if span.score >= min_score
    ]


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a `pii` column with the (kind, start, end, score) of each PII match in `text`.

    Spans of the same kind never overlap; spans of different kinds may. At the default `min_score`, a
    valid email, ip, card or phone is reported regardless of context, while a routing number or a phone
    number without a country code is reported only near a supporting context word.

    Each input row, including duplicates, produces one output row. Null or empty text has no spans.
    Other columns pass through, including nulls, and an existing `pii` column is overwritten. Empty
    input produces empty output.
    """
    return docs.withColumn(
        "pii", spans_column(lambda text: scan_text(text, recognizers, min_score))
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace the spans detected by `find_pii` with placeholders such as `[EMAIL]`. Null text becomes empty."""
    return docs.withColumn(
        "text", redacted_column(lambda text: scan_text(text, recognizers, min_score))
    )
