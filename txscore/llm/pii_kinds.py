"""PII kind definitions: regex patterns, validators and context keywords.

The patterns use possessive quantifiers and start only at the beginning of a run of their
characters. They match the same text as the backtracking forms, in linear time and constant stack
space on runs of any length.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, forall, lit, split

from txscore.llm.checksums import (
    digit_count,
    passes_luhn,
    passes_mod97,
    passes_routing_check,
)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Attributes:
        name: label assigned to its spans.
        pattern: regex for leftmost, non-overlapping candidates. Never matches an empty string.
        confirm: validates a candidate. Invalid ones are dropped without retrying their substrings.
        score: base confidence of a validated span, before context scoring.
        cues: context keywords that raise the score when found near a span.
        needs: cheap prefilter regex found in every text with a match; other texts are skipped.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    cues: tuple[str, ...]
    needs: str = "[0-9]"


# Maps each IBAN length to the country codes that use it.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "AD CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_LENGTHS.items()
)
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_PAN_PATTERN = "[2-6][0-9]{3}(?:[0-9]{12}|(?: [0-9]{4}){3}|(?:-[0-9]{4}){3})"
_CARD_KEYWORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "cvv",
    "expires",
)
_PHONE_KEYWORDS = ("phone", "telephone", "tel", "call", "mobile", "cell", "fax")


def _is_valid_ipv4(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


EMAIL = PiiKind(
    "email",
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    lambda value: lit(True),
    0.9,
    ("email", "mail", "contact", "write"),
    needs="@",
)
IP = PiiKind(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    _is_valid_ipv4,
    0.6,
    ("ip", "host", "server", "address", "client"),
)
CARD = PiiKind(
    "card",
    "[0-9](?:[ -]?[0-9])++",
    lambda value: digit_count(value).between(14, 19) & passes_luhn(value),
    0.7,
    _CARD_KEYWORDS,
)
PHONE = PiiKind(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    lambda value: digit_count(value).between(10, 15),
    0.7,
    _PHONE_KEYWORDS,
)
IBAN = PiiKind(
    "iban",
    f"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
    passes_mod97,
    0.9,
    ("iban", "account", "bank", "transfer"),
)
# A card number adjacent to another number, such as its expiry date.
PAN = PiiKind(
    "pan",
    f"(?<=[0-9] ){_PAN_PATTERN}(?![0-9])|(?<![0-9]){_PAN_PATTERN}(?= [0-9])",
    passes_luhn,
    0.6,
    _CARD_KEYWORDS,
)
ROUTING = PiiKind(
    "routing",
    "(?<![A-Za-z0-9])[0-9]{9}(?![A-Za-z0-9])",
    passes_routing_check,
    0.3,
    ("routing", "aba", "bank"),
)
SSN = PiiKind(
    "ssn",
    "(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    lambda value: ~value.rlike("^(?:000|666|9)|-00-|-0000"),
    0.4,
    ("ssn", "social security", "taxpayer"),
)
# A telephone number without its country code.
TEL = PiiKind(
    "tel",
    r"(?<![0-9+])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    lambda value: value.rlike(r"^\(?[2-9]"),
    0.4,
    _PHONE_KEYWORDS,
)

# Validated spans of base kinds are always reported; other kinds must meet the score threshold.
BASE_KINDS = (EMAIL, IP, CARD, PHONE)
ALL_KINDS = (*BASE_KINDS, IBAN, PAN, ROUTING, SSN, TEL)

# Context keywords that lower the score of a span of any kind.
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "serial",
    "tracking",
    "isbn",
    "sku",
    "version",
    "dummy",
    "sample",
)
