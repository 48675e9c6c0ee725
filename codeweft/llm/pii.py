"""Detect and redact personally identifiable information (PII) using built-in Spark expressions.

A regex finds candidate spans, a validator such as a checksum confirms them, and nearby context
keywords raise or lower their score. No step requires a shuffle. The patterns use possessive
quantifiers and match only from the start of a character run, which keeps run time and stack usage
low on any input.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from codeweft.llm.arrays import bind_once, prefix_scan

# Context window size on each side of a span, and the score adjustments for keywords found in it.
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.35
CONTEXT_PENALTY = 0.2
DEFAULT_THRESHOLD = 0.5

_SPANS_SCHEMA = "array<struct<kind string, start int, end int, score double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one type of PII.

    ``pattern`` finds leftmost non-overlapping matches; those that fail the ``confirm`` validator
    are dropped without a retry. Context keywords in ``signs`` raise ``score``, and those in
    ``doubts`` lower it. ``needs`` is a cheap prefilter regex that must match every text in which
    ``pattern`` matches.
    """

    kind: str
    pattern: str
    score: float
    needs: str = ""
    confirm: Callable[[Column], Column] = F.isnotnull
    signs: Sequence[str] = ()
    doubts: Sequence[str] = ()


def passes_luhn(digits: Column) -> Column:
    """Validate the Luhn checksum of a payment card number."""
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 1, doubled[digit]).otherwise(digit),
    )
    return F.aggregate(terms, F.lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Validate the ISO 7064 checksum of an IBAN without spaces, mapping A-Z to 10-35."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = F.position(character, F.lit(string.digits + string.ascii_uppercase)) - 1
        return (remainder * F.when(value < 10, 10).otherwise(100) + value) % 97

    rearranged = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rearranged, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_card(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    iban = F.translate(match, " ", "")
    return F.length(iban).between(15, 34) & passes_mod97(iban)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


# PII types identified by format alone: context never lowers them below the default threshold.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        needs="@",
        signs=("mail", "email", "contact"),
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        needs=r"[0-9]\.[0-9]",
        confirm=_is_ip_address,
        signs=("ip", "address", "host", "client", "server"),
        doubts=("version", "release", "section"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        0.8,
        needs="[0-9]",
        confirm=_is_card,
        signs=("card", "credit", "debit", "visa", "mastercard", "amex"),
        doubts=("order", "tracking", "serial", "imei"),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        0.75,
        needs=r"\+",
        confirm=_is_phone,
        signs=("phone", "tel", "call", "mobile", "fax"),
    ),
)

RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        0.85,
        needs="[0-9]{2}",
        confirm=_is_iban,
        signs=("iban", "account", "bank", "transfer"),
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        needs="-",
        confirm=_is_ssn,
        signs=("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "national_phone",
        r"(?<![0-9+][\x20.-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        0.35,
        needs="[0-9]{4}",
        signs=("phone", "tel", "call", "mobile", "fax"),
    ),
    Recognizer(
        "access_key", r"AKIA(?<![A-Za-z0-9]AKIA)[A-Z0-9]{16}\b", 0.9, needs="AKIA"
    ),
    # An assigned value with both letters and digits, reported only near a context keyword.
    Recognizer(
        "secret",
        r"""(?<=[=:]\x20?["']?)[A-Za-z0-9/+_-]{8,}+""",
        0.3,
        needs="[=:]",
        confirm=lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        signs=("password", "passwd", "pwd", "token", "secret", "key", "apikey"),
    ),
)


def find_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_THRESHOLD,
) -> Column:
    """Return the spans (``kind``, ``start``, ``end``, ``score``) scoring at least ``threshold``.

    Offsets are zero-based code points, and ``end`` is exclusive. Spans are sorted by start, then
    by the order of ``recognizers``; spans of different kinds may overlap. Null text has no spans.
    """
    candidates = F.concat(
        *[
            _find_recognizer_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        ]
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= threshold)
    )
    fields = ("kind", "start", "end", "score")
    return F.transform(
        accepted, lambda span: F.struct([span[name] for name in fields])
    ).cast(_SPANS_SCHEMA)


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's tag. Null text stays null.
    """

    def replace_spans(characters: Column, spans: Column, max_ends: Column) -> Column:
        def substring(start: Column, end: Column) -> Column:
            indices = F.when(start < end, F.sequence(start, end - 1))
            return F.concat_ws("", F.transform(indices, lambda i: characters[i]))

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.zeroifnull(F.get(max_ends, i - 1))
            tag = F.format_string("<%s>", F.upper(span["kind"]))
            return F.when(
                span["start"] >= prev_end,
                F.concat(substring(prev_end, span["start"]), tag),
            )

        suffix = substring(F.element_at(max_ends, -1), F.size(characters))
        return F.concat_ws("", F.transform(spans, render_segment), suffix)

    def apply_redactions(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], F.greatest)
        redacted = bind_once(
            F.split(text, ""),
            lambda chars: bind_once(
                max_ends, lambda ends: replace_spans(chars, spans, ends)
            ),
        )
        return F.when(F.size(spans) > 0, redacted).otherwise(text)

    return bind_once(spans, apply_redactions)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Add or replace the ``pii`` column with :func:`find_pii_spans` of each row's full ``text``."""
    return docs.withColumn("pii", find_pii_spans(F.col("text"), recognizers, threshold))


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Replace PII in ``text`` with tags, keeping all rows and leaving everything else unchanged."""
    text = F.col("text")
    return docs.withColumn(
        "text", redact(text, find_pii_spans(text, recognizers, threshold))
    )


def _find_recognizer_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return spans for validated matches, with offsets from a running sum of match and gap lengths."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            span = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[i]), span)

        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.array_compact(F.transform(prefix_scan(segment_lengths), build_span))

    def matches_to_spans(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, spans)

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return F.coalesce(
        F.when(text.rlike(recognizer.needs), bind_once(matches, matches_to_spans)),
        F.array(),
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))
    score = F.lit(recognizer.score)
    for keywords, adjustment in (
        (recognizer.signs, CONTEXT_BONUS),
        (recognizer.doubts, -CONTEXT_PENALTY),
    ):
        if keywords:
            has_keyword = context.rlike(
                rf"(?i)(?<!\p{{L}})(?:{'|'.join(keywords)})(?!\p{{L}})"
            )
            score += F.when(has_keyword, adjustment).otherwise(0.0)
    return F.round(F.least(score, F.lit(1.0)), 6)
