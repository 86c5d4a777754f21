"""Detect and redact PII: match candidate spans with regular expressions, validate them, and score them by context.

The job is a scan with no shuffle. Arrow's linear-time regex engine prefilters the texts for each recognizer, and
only the matching texts are searched for spans.
"""

from __future__ import annotations

import base64
import ipaddress
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, make_valid_utf8

from tillflow.llm.arrays import to_struct_array
from tillflow.llm.frames import blockwise_arrow_udf, with_struct_fields

# Context window around a span, and the factor by which context words raise or lower its odds (once per direction).
CONTEXT_CHARS = 40
CONTEXT_ODDS = 4.0

_SPAN_TYPE = pa.struct(
    {"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "score": pa.float64()}
)
_FINDINGS_SCHEMA = "struct<spans: array<struct<kind: string, start: bigint, end: bigint, score: double>>, redacted: string>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    `pattern` finds candidate spans as non-overlapping matches, left to right. If it defines a `value` group, that
    group is the span and matches without it are skipped. Spans can overlap only if the group is inside a lookahead.
    `trigger` is an RE2 prefilter that must match every text containing a span. A span that passes `is_valid` starts
    with probability `prior`, which is raised by nearby `cues` and lowered by nearby `counter_cues`.
    """

    kind: str
    pattern: str
    trigger: str
    is_valid: Callable[[str], bool]
    prior: float
    cues: tuple[str, ...] = ()
    counter_cues: tuple[str, ...] = ()


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def passes_mod97(iban: str) -> bool:
    """Validate the ISO 7064 check digits in the third and fourth characters of an IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _extract_digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def _is_ipv4(span: str) -> bool:
    octets = (octet.lstrip("0") for octet in span.split("."))
    return all(len(octet) < 3 or len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(span: str) -> bool:
    return 12 <= len(digits := _extract_digits(span)) <= 19 and passes_luhn(digits)


def _is_phone(span: str) -> bool:
    return 9 <= len(_extract_digits(span)) <= 15


def _is_iban(span: str) -> bool:
    return 15 <= len(iban := span.replace(" ", "")) <= 34 and passes_mod97(iban)


def _is_ipv6(span: str) -> bool:
    try:
        return (
            ipaddress.IPv6Address(span).is_global and len(span.partition(":")[0]) == 4
        )
    except ValueError:
        return False


def _is_us_social_security(span: str) -> bool:
    area, group, serial = map(int, span.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _is_french_social_security(span: str) -> bool:
    number, check_digits = divmod(int(_extract_digits(span)), 100)
    return check_digits == 97 - number % 97


def _is_spanish_id(span: str) -> bool:
    # Check letters, indexed by the number modulo 23.
    return span[-1] == "TRWAGMYFPDXBNJZSQVHLCKE"[int(span[:8]) % 23]


def _has_high_entropy(span: str) -> bool:
    """Check for at least three bits of entropy per character, to exclude placeholder keys."""
    frequencies = [count / len(span) for count in Counter(span).values()]
    return -sum(frequency * math.log2(frequency) for frequency in frequencies) >= 3


def _is_likely_secret(span: str) -> bool:
    """Check for high entropy and at least one digit, to exclude ordinary words."""
    return bool(_extract_digits(span)) and _has_high_entropy(span)


def _is_jwt(span: str) -> bool:
    """Check that the first segment decodes to a header with an `alg` field, as required by RFC 7515."""
    header = span.partition(".")[0]
    return len(header) % 4 != 1 and b'"alg"' in base64.urlsafe_b64decode(header + "==")


# Country codes by IBAN length, from the ISO 13616 registry.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
# Match by country-specific length so a trailing year or bank code is excluded. Other IBANs end at their last group.
_IBAN_PATTERN = "|".join(
    [
        *(
            f"(?:{codes})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
        ),
        "[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?(?<![A-Z]{3}))",
    ]
)
# Standard card number formats: 4-4-4-4 or 4-6-5 digits.
_FORMATTED_CARD_PATTERN = r"(?:[2-6][0-9]{3}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5})(?![0-9])"

# Context words in English, German, French and Spanish.
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "handy",
    "téléphone",
    "tél",
    "teléfono",
    "móvil",
)
_IP_CONTEXT_WORDS = (
    "ip",
    "ipv4",
    "ipv6",
    "address",
    "host",
    "client",
    "login",
    "adresse",
    "dirección",
)
_NUMBER_NEGATIVE_CONTEXT_WORDS = (
    "isbn",
    "ean",
    "imei",
    "serial",
    "sku",
    "order",
    "invoice",
    "tracking",
)

EMAIL = Recognizer(
    "email",
    # The second alternative consumes a non-address run of any length in one step, so it is not rescanned.
    r"(?P<value>[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)|[A-Za-z0-9._%+-]++",
    r"@[A-Za-z0-9-]+\.[A-Za-z0-9-]",
    bool,
    0.9,
    ("email", "mailto", "contact", "write", "kontakt", "courriel", "correo"),
    ("git", "ssh", "scp"),
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    r"[0-9](\.[0-9]+){3}",
    _is_ipv4,
    0.7,
    _IP_CONTEXT_WORDS,
    ("version", "release", "build", "section", "chapter", "versión"),
)
CARD = Recognizer(
    "card",
    r"[0-9]++(?:[ -][0-9]++)*",
    r"[0-9]([ -]?[0-9]){11}",
    _is_card,
    0.7,
    (
        "card",
        "credit",
        "debit",
        "visa",
        "mastercard",
        "amex",
        "cvv",
        "karte",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    _NUMBER_NEGATIVE_CONTEXT_WORDS,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    r"\+[0-9][ ().0-9-]{8}",
    _is_phone,
    0.7,
    _PHONE_CONTEXT_WORDS,
    _NUMBER_NEGATIVE_CONTEXT_WORDS,
)
BASE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)
RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    # `CARD` validates a whole run of digits, so it misses card numbers adjacent to an expiry date or another number.
    Recognizer(
        "embedded_card",
        rf"(?<![0-9])(?=(?P<value>{_FORMATTED_CARD_PATTERN}))(?:(?<=[0-9][ -])|(?=(?P=value)[ -][0-9]))",
        r"[0-9]([ -]?[0-9]){15}",
        _is_card,
        0.25,
        CARD.cues,
        _NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "spelled_email",
        r"(?ai)(?<![\w.%+-])[\w.%+-]++ ?[\[(]at[\])] ?[a-z0-9-]++(?:(?: ?[\[(]dot[\])] ?|\.)[a-z0-9-]++)+",
        r"[\[(][Aa][Tt][\])]",
        bool,
        0.7,
        EMAIL.cues,
    ),
    Recognizer(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9])(?:{_IBAN_PATTERN})\b",
        r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]){8}",
        _is_iban,
        0.9,
        ("iban", "bank", "account", "transfer", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        r"[0-9A-Fa-f]{4}:[0-9A-Fa-f]{0,4}:",
        _is_ipv6,
        0.8,
        _IP_CONTEXT_WORDS,
    ),
    Recognizer(
        "national_phone",
        r"(?<![\w+.)-])(?<![0-9)] )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        r"[0-9]{3}[ .-][0-9]{4}",
        _is_phone,
        0.25,
        _PHONE_CONTEXT_WORDS,
        _NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "us_ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        _is_us_social_security,
        0.25,
        ("ssn", "social", "security", "taxpayer"),
        _NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "fr_nir",
        r"\b[12](?: ?[0-9]{2}){3}(?: ?[0-9]{3}){2} ?[0-9]{2}\b",
        r"[12]( ?[0-9]){14}",
        _is_french_social_security,
        0.6,
        ("nir", "insee", "sécurité", "sociale", "vitale"),
        _NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "es_dni",
        r"\b[0-9]{8}-?[A-Z]\b",
        r"[0-9]{8}-?[A-Z]",
        _is_spanish_id,
        0.5,
        ("dni", "nif", "documento", "identidad"),
        _NUMBER_NEGATIVE_CONTEXT_WORDS,
    ),
    Recognizer(
        "secret",
        r"""(?i:token|secret|password|key)["']? {0,2}[:=] {0,2}["']?(?P<value>[A-Za-z0-9_+/-]{16,}+={0,2})""",
        r"""[:=] {0,2}["']?[A-Za-z0-9_+/-]{16}""",
        _is_likely_secret,
        0.6,
        ("api", "access", "auth", "bearer", "private"),
        ("public", "checksum", "cache"),
    ),
    # Keys with a documented vendor prefix, which can be detected without a preceding field name.
    Recognizer(
        "access_key",
        r"\b(?:A[KS]IA[A-Z0-9]{16}\b|(?:gh[opsur]_|[rs]k_live_)[A-Za-z0-9]{24,}+|xox[abprs]-[A-Za-z0-9-]{20,}+)",
        r"A[KS]IA|gh[opsur]_|[rs]k_live_|xox[abprs]-",
        _has_high_entropy,
        0.9,
    ),
    Recognizer(
        "web_token", r"(?a)(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]++", "eyJ", _is_jwt, 0.9
    ),
    Recognizer(
        "private_key",
        r"-----BEGIN ([A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))++-----END \1-----",
        "PRIVATE KEY",
        bool,
        0.95,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.35,
) -> DataFrame:
    """Detect and redact PII by running each recognizer independently over the full, untruncated `text`.

    Preserves all rows, including duplicates, and all other columns. Adds or overwrites these columns:

    - `spans`: `kind`, `start`, `end` and `score` of each valid span scoring at least `min_score`. Offsets are
      zero-based, end-exclusive code point indices. Spans are sorted by start, with ties in `recognizers` order. At
      the default threshold, context never suppresses an address, card or international phone number, while national
      phone numbers and cards adjacent to other numbers require a context word.
    - `redacted`: the text with each span replaced by a placeholder such as `<EMAIL>`. Overlapping spans are merged
      under the first span's placeholder.

    Null or empty texts have no spans and are left unchanged. Empty input returns no rows.
    """

    def detect_and_redact(texts: pa.Array) -> pa.Array:
        recognizers_by_row = defaultdict(list)
        for recognizer in recognizers:
            triggered = pc.match_substring_regex(texts, recognizer.trigger).fill_null(
                False
            )
            for row in np.flatnonzero(
                triggered.to_numpy(zero_copy_only=False)
            ).tolist():
                recognizers_by_row[row].append(recognizer)
        spans = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row, row_recognizers in recognizers_by_row.items():
            text = texts[row].as_py()
            detected_spans = (
                span
                for recognizer in row_recognizers
                for span in _find_spans(text, recognizer)
                if span["score"] >= min_score
            )
            spans[row] = sorted(detected_spans, key=lambda span: span["start"])
            redacted[row] = _redact_spans(text, spans[row]) if spans[row] else None
        return to_struct_array(
            spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
            redacted=pa.array(redacted, pa.string()),
        )

    findings_df = with_struct_fields(
        docs,
        blockwise_arrow_udf(detect_and_redact, _FINDINGS_SCHEMA)(
            make_valid_utf8("text")
        ),
    )
    # The UDF returns null for texts without spans, to avoid sending them back from Python.
    return findings_df.withColumn("redacted", coalesce("redacted", "text"))


def _find_spans(text: str, recognizer: Recognizer) -> Iterator[dict]:
    pattern = re.compile(recognizer.pattern)
    group = pattern.groupindex.get("value", 0)
    for match in pattern.finditer(text):
        if match[group] and recognizer.is_valid(match[group]):
            start, end = match.span(group)
            yield {
                "kind": recognizer.kind,
                "start": start,
                "end": end,
                "score": _score(text, start, end, recognizer),
            }


def _score(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    context = f"{text[max(start - CONTEXT_CHARS, 0) : start]} {text[end : end + CONTEXT_CHARS]}"
    context_words = set(re.findall(r"[^\W_]+", context.lower()))
    evidence = context_words.isdisjoint(
        recognizer.counter_cues
    ) - context_words.isdisjoint(recognizer.cues)
    odds = recognizer.prior / (1 - recognizer.prior) * CONTEXT_ODDS**evidence
    return odds / (1 + odds)


def _redact_spans(text: str, spans: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
