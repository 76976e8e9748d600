"""Detect and mask personally identifiable information (PII) and secrets.

A regex finds candidate spans, a validator checks them (by checksum where available), and context words raise or lower
their scores. Every regex runs in time linear in the text length, and no shuffle is needed.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldframe.llm.batches import iter_strings
from yieldframe.llm.documents import TEXTS_SCHEMA, select_and_cast
from yieldframe.runtime import spread

CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
CONTEXT_SHIFT = 0.3
# Context words that suggest a span is a non-personal identifier.
NON_PII_WORDS = frozenset(
    "build checksum commit dummy invoice isbn order placeholder serial sku version".split()
)

_NON_DIGIT_PATTERN = regex.compile(r"[^0-9]")
_WORD_PATTERN = regex.compile(r"\p{L}+")
_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn checksum of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Validate the length and mod-97 checksum of an IBAN."""
    iban = account.replace(" ", "")
    return (
        15 <= len(iban) <= 34
        and int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1
    )


def _extract_digits(span: str) -> str:
    return _NON_DIGIT_PATTERN.sub("", span)


def _is_ip_address(span: str) -> bool:
    octets = [octet.lstrip("0") for octet in span.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(span: str) -> bool:
    return 16 <= len(digits := _extract_digits(span)) <= 19 and passes_luhn(digits)


def _is_short_card(span: str) -> bool:
    return (
        13 <= len(digits := _extract_digits(span)) <= 15
        and digits[0] in "34"
        and passes_luhn(digits)
    )


def _is_phone(span: str) -> bool:
    return 8 <= len(_extract_digits(span)) <= 15


def _is_social_security_number(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_high_entropy(span: str) -> bool:
    entropy = -sum(
        count / len(span) * math.log2(count / len(span))
        for count in Counter(span).values()
    )
    return entropy >= 3 and bool(_extract_digits(span))


@dataclass(frozen=True)
class Detector:
    """Detection rule for one kind of span. ``pattern`` runs only on text containing a character from ``marks``.

    A validated span has a base ``score``, raised by a nearby ``context`` word and lowered by one from
    ``NON_PII_WORDS``. If ``certain`` is set, spans are reported regardless of score.
    """

    kind: str
    pattern: str
    confirm: Callable[[str], bool]
    score: float
    context: str
    certain: bool = False
    marks: str = "0123456789"


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
        0.8,
        "contact email mail mailto reply write",
        certain=True,
        marks="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.6,
        "address client host ip server",
        True,
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card,
        0.7,
        "card credit debit mastercard payment visa",
        True,
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _is_phone,
        0.7,
        "call cell fax mobile phone tel",
        True,
        "+",
    ),
    Detector(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        passes_mod_97,
        0.8,
        "account bank iban transfer",
    ),
    Detector(
        "short_card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_short_card,
        0.3,
        "amex card credit diners payment visa",
    ),
    Detector(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_social_security_number,
        0.3,
        "security ssn",
    ),
    Detector(
        "local_phone",
        r"(?<![\w+-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])",
        bool,
        0.3,
        "call cell fax mobile phone tel",
    ),
    Detector(
        "secret",
        r"""\b(?:AKIA|ASIA)[A-Z0-9]{16}\b|\bgh[oprsu]_[A-Za-z0-9]{36}\b""",
        bool,
        0.8,
        "access credential key secret token",
        marks="A_",
    ),
    Detector(
        "credential",
        r"""[=:] ?["']?\K[A-Za-z0-9+/_-]{20,}+""",
        _is_high_entropy,
        0.3,
        "apikey bearer key passwd password secret token",
        marks="=:",
    ),
)


@dataclass(frozen=True)
class PiiScanner:
    """Reports spans from ``certain`` detectors, plus others that reach ``min_score`` and overlap no prior result."""

    detectors: Sequence[Detector] = DETECTORS
    min_score: float = 0.5

    def find(self, text: str) -> list[tuple[str, int, int, float]]:
        """Return ``(kind, start, end, score)`` spans with code point offsets, ordered by detector, then position."""
        spans, covered = [], None
        for detector in self.detectors:
            for start, end, score in _find_validated_spans(detector, text):
                covered = covered or bytearray(len(text))
                if detector.certain or (
                    score >= self.min_score and not any(covered[start:end])
                ):
                    spans.append((detector.kind, start, end, score))
                    covered[start:end] = b"\1" * (end - start)
        return spans

    def mask(self, text: str) -> str:
        """Replace each span with ``<KIND>``. Overlapping spans are merged and use the first span's kind."""
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(self.find(text), key=lambda span: span[1]):
            if start >= cursor:
                parts += [text[cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def spans(self, text: Column) -> Column:
        """Apply ``find`` to a column, returning an array of structs (empty for null or empty text)."""

        @F.arrow_udf(
            "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
        )
        def find_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.find(value) for value in iter_strings(texts)],
                pa.list_(_SPAN_TYPE),
            )

        return find_spans(text)

    def masked(self, text: Column) -> Column:
        """Apply ``mask`` to a column. Nulls become empty strings."""

        @F.arrow_udf("string")
        def mask_spans(texts: pa.Array) -> pa.Array:
            return pa.array(
                [self.mask(value) for value in iter_strings(texts)], pa.string()
            )

        return mask_spans(text)


def find_personal_data(
    docs: DataFrame, scanner: PiiScanner = PiiScanner()
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates and rows with a null id.

    Text is scanned without truncation; null or empty text has no spans. Each detector takes the leftmost
    non-overlapping matches. A match that fails validation is dropped, not shortened.
    Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    return spread(select_and_cast(docs, TEXTS_SCHEMA)).select(
        "doc_id", scanner.spans(F.col("text")).alias("spans")
    )


def _find_validated_spans(
    detector: Detector, text: str
) -> Iterator[tuple[int, int, float]]:
    if not any(char in text for char in detector.marks):
        return
    for match in regex.finditer(detector.pattern, text):
        if detector.confirm(match[0]):
            start, end = match.span()
            context = f"{text[max(start - CONTEXT_BEFORE, 0) : start]} {text[end : end + CONTEXT_AFTER]}"
            words = set(_WORD_PATTERN.findall(context.lower()))
            adjustment = bool(words.intersection(detector.context.split())) - bool(
                words & NON_PII_WORDS
            )
            yield start, end, round(
                min(max(detector.score + CONTEXT_SHIFT * adjustment, 0.0), 1.0), 2
            )
