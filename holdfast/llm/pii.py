"""Detect and redact PII: regexes find candidate spans, checksums validate them, and context words adjust their score."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from ipaddress import AddressValueError, IPv6Address
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from holdfast.llm.text import to_python_strings, make_text_udf

Span = tuple[str, int, int, float]

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("score", pa.float64()),
    ]
)

# Context window in characters on each side of a span, and the score adjustment for context words found in it.
CONTEXT_CHARS, CONTEXT_SHIFT = 40, 0.25

# Context words suggesting that a number is a non-personal identifier.
_NON_PII_CONTEXT_WORDS = "version build order invoice serial isbn imei sku tracking"
_CARD_CONTEXT_WORDS = (
    "card credit debit visa mastercard amex karte kreditkarte carte tarjeta"
)
_PHONE_CONTEXT_WORDS = "phone telephone tel call mobile cell fax telefon handy téléphone portable teléfono móvil"
_SECRET_CONTEXT_WORDS = "secret token api apikey access auth authorization bearer credential credentials private"
_NON_SECRET_CONTEXT_WORDS = "checksum commit digest hash cache public"

# Minimum digit/non-digit transitions and minimum entropy (bits per character) for a string to count as a key.
_MIN_KEY_CHANGES, _MIN_KEY_BITS = 3, 2.8


@dataclass(frozen=True)
class Recogniser:
    """A detector for one kind of PII.

    `hint` is an RE2 prefilter that must match every text containing a match; it skips most texts at native speed.
    `pattern` finds leftmost, non-overlapping candidates, and those that fail `confirm` are dropped. Set `may_overrun`
    if the pattern can extend into the following words; only then is a rejected match retried without its trailing words.
    """

    kind: str
    hint: str
    pattern: str
    score: float
    supporting: str = ""
    opposing: str = ""
    confirm: Callable[[str], bool] = bool
    may_overrun: bool = False

    def spans(self, text: str) -> Iterator[Span]:
        for start, end in self._confirmed(text):
            context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
            context_words = set(regex.findall(r"\p{L}+", context.lower()))
            support = context_words.isdisjoint(
                self.opposing.split()
            ) - context_words.isdisjoint(self.supporting.split())
            yield self.kind, start, end, min(1.0, self.score + CONTEXT_SHIFT * support)

    def _confirmed(self, text: str) -> Iterator[tuple[int, int]]:
        pattern, pos = regex.compile(self.pattern), 0
        while pos < len(text) and (match := pattern.search(text, pos)):
            start, end = match.span()
            pos = max(end, pos + 1)
            while end > start and not self.confirm(text[start:end]):
                end = text.rfind(" ", start, end) if self.may_overrun else start
            if end > start:
                pos = end
                yield start, end


def passes_luhn(digits: str) -> bool:
    """Validate the Luhn check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def passes_mod_97(iban: str) -> bool:
    """Validate the length and mod-97 check digits of an IBAN."""
    compact = iban.replace(" ", "")
    return (
        15 <= len(compact) <= 34
        and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    )


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _is_long_card(match: str) -> bool:
    return 16 <= len(digits := _extract_digits(match)) <= 19 and passes_luhn(digits)


def _is_card(match: str) -> bool:
    return passes_luhn(_extract_digits(match))


def _is_phone(match: str) -> bool:
    return 8 <= len(_extract_digits(match)) <= 15


def _is_ipv4(match: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in match.split(".")
    )


def _is_ipv6(match: str) -> bool:
    try:
        IPv6Address(match)
    except AddressValueError:
        return False
    return True


def _is_high_entropy(match: str) -> bool:
    """Check whether a string looks like a generated key: interleaved letters and digits, and high Shannon entropy."""
    char_freqs = np.unique(list(match), return_counts=True)[1] / len(match)
    n_transitions = sum(
        prev.isdigit() != curr.isdigit() for prev, curr in pairwise(match)
    )
    return (
        n_transitions >= _MIN_KEY_CHANGES
        and -(char_freqs @ np.log2(char_freqs)) >= _MIN_KEY_BITS
    )


def _is_ssn(match: str) -> bool:
    area, group, serial = map(int, match.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


# Unambiguous formats, which meet the default score threshold regardless of context. The lookbehinds do not change the
# matches: they only prevent a long run of letters or digits from being rescanned from each of its characters.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        score=0.9,
        supporting="email mail contact courriel correo",
    ),
    Recogniser(
        "ip",
        hint=r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        score=0.75,
        supporting="ip address host server client login",
        opposing=_NON_PII_CONTEXT_WORDS,
        confirm=_is_ipv4,
    ),
    Recogniser(
        "card",
        hint="[0-9](?:[ -]?[0-9]){15}",
        pattern="[0-9](?:[ -]?[0-9])++",
        score=0.8,
        supporting=_CARD_CONTEXT_WORDS,
        opposing=_NON_PII_CONTEXT_WORDS,
        confirm=_is_long_card,
    ),
    Recogniser(
        "phone",
        hint=r"\+[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        score=0.75,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_NON_PII_CONTEXT_WORDS,
        confirm=_is_phone,
    ),
)

# Additional formats. Those scoring below 0.5 need a supporting context word. Grouped card and phone numbers are
# detected even when adjacent to other digits.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        hint="[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        score=0.8,
        supporting="iban account bank konto compte cuenta",
        confirm=passes_mod_97,
        may_overrun=True,
    ),
    Recogniser(
        "grouped_card",
        hint="[0-9](?:[ -]?[0-9]){15}",
        pattern=r"\b[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}\b",
        score=0.6,
        supporting=_CARD_CONTEXT_WORDS,
        opposing=_NON_PII_CONTEXT_WORDS,
        confirm=_is_card,
    ),
    Recogniser(
        "short_card",
        hint="[0-9](?:[ -]?[0-9]){12}",
        pattern=r"\b[3-6][0-9]{3}([ -]?)[0-9]{6}\1[0-9]{3,5}\b",
        score=0.4,
        supporting=_CARD_CONTEXT_WORDS,
        opposing=_NON_PII_CONTEXT_WORDS,
        confirm=_is_card,
    ),
    Recogniser(
        "grouped_phone",
        hint=r"\([0-9]{3}\)",
        pattern=r"(?:\+1 ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}\b",
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_NON_PII_CONTEXT_WORDS,
    ),
    Recogniser(
        "ssn",
        hint="[0-9]{3}-[0-9]{2}-[0-9]{4}",
        pattern=r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        score=0.4,
        supporting="ssn social security taxpayer",
        opposing=_NON_PII_CONTEXT_WORDS,
        confirm=_is_ssn,
    ),
    Recogniser(
        "local_phone",
        hint="[0-9](?:[ ./-]?[0-9]){7}",
        pattern="[0-9](?:[ ./-]?[0-9])++",
        score=0.3,
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_NON_PII_CONTEXT_WORDS,
        confirm=_is_phone,
    ),
    Recogniser(
        "ipv6",
        hint="[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        pattern=r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])",
        score=0.6,
        supporting="ip address host server client login",
        opposing=_NON_PII_CONTEXT_WORDS,
        confirm=_is_ipv6,
    ),
    Recogniser(
        "password",
        hint="(?i)passw(?:or[dt]|d) ?[=:]",
        pattern=r"""(?i)\bpassw(?:or[dt]|d) ?[=:] ?["']?\K(?=[^\s"']{0,64}[0-9])[^\s"']{6,}""",
        score=0.7,
    ),
    Recogniser(
        "private_key",
        hint="PRIVATE KEY-----",
        pattern=r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----",
        score=0.9,
    ),
    Recogniser(
        "access_key",
        hint="AKIA|ASIA|gh[pousr]_|xox[abprs]-|sk[-_]|AIza|eyJ",
        pattern=(
            r"(?<![\w-])(?:A[KS]IA(?=[A-Z]{0,15}[0-9])[A-Z0-9]{16}\b|eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"
            r"|(?:gh[pousr]_|xox[abprs]-|sk[-_]|AIza)(?=[\w-]*?[0-9])[\w-]{20,}+)"
        ),
        score=0.8,
        supporting=_SECRET_CONTEXT_WORDS,
    ),
    Recogniser(
        "secret",
        hint="(?i)[=:] {0,3}[\"']?[a-z0-9_+/-]{16}|bearer ",
        pattern=(
            r"""(?i)(?:(?:token|secret|key|credentials?)["']? {0,3}[=:] {0,3}["']?|\bbearer )"""
            r"\K[a-z0-9_+/-]{16,}+={0,2}"
        ),
        score=0.6,
        supporting=_SECRET_CONTEXT_WORDS,
        opposing=_NON_SECRET_CONTEXT_WORDS,
        confirm=_is_high_entropy,
    ),
)

RECOGNISERS = BASE_RECOGNISERS + EXTENDED_RECOGNISERS


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add a `spans` column of kind, start, end (in code points, exclusive) and score, ordered by recogniser, then start.

    Null and empty texts have no spans. Spans of the kinds in `BASE_RECOGNISERS` may overlap. Any other span is dropped
    if earlier spans fully cover it. Each row is scanned independently and in full. An existing `spans` column is
    overwritten. Empty input returns no rows.
    """
    find_spans_udf = make_text_udf(
        lambda texts: pa.array(
            _find_spans(texts, min_score, recognisers), pa.list_(_SPAN_TYPE)
        ),
        SPANS_SCHEMA,
    )
    return docs.withColumn("spans", find_spans_udf("text"))


def redact_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Replace each span that `find_personal_data` detects in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, using the kind of the span that starts first. Texts without
    spans, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        spans_per_text = _find_spans(texts, min_score, recognisers)
        has_spans = pa.array(list(map(bool, spans_per_text)))
        redacted = map(
            _redact,
            to_python_strings(texts.filter(has_spans)),
            filter(None, spans_per_text),
        )
        return pc.replace_with_mask(texts, has_spans, pa.array(redacted, texts.type))

    return docs.withColumn("text", make_text_udf(redact_batch, "string")("text"))


def _find_spans(
    texts: pa.Array, min_score: float, recognisers: Sequence[Recogniser]
) -> list[list[Span]]:
    spans_per_text: list[list[Span]] = [[] for _ in range(len(texts))]
    candidate_indices = _matching_indices(
        texts, "|".join(f"(?:{recogniser.hint})" for recogniser in recognisers)
    )
    candidate_texts = texts.take(candidate_indices)
    strings = to_python_strings(candidate_texts)
    covered = [np.zeros(len(text), bool) for text in strings]
    base_kinds = {recogniser.kind for recogniser in BASE_RECOGNISERS}
    for recogniser in recognisers:
        for idx in _matching_indices(candidate_texts, recogniser.hint):
            for kind, start, end, score in recogniser.spans(strings[idx]):
                if score >= min_score and (
                    kind in base_kinds or not covered[idx][start:end].all()
                ):
                    spans_per_text[candidate_indices[idx]].append(
                        (kind, start, end, score)
                    )
                    covered[idx][start:end] = True
    return spans_per_text


def _matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, pattern).fill_null(False))


def _redact(text: str, spans: list[Span]) -> str:
    parts, pos = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= pos:
            parts += [text[pos:start], f"[{kind.upper()}]"]
        pos = max(pos, end)
    return "".join(parts) + text[pos:]
