"""PII detection and redaction using only built-in Spark expressions.

A regex finds candidate spans, a validator confirms them, and context words adjust the score.
Rows are processed independently, so there is no shuffle. Runtime is roughly linear in text length,
even for long runs of letters or digits and for texts with many spans.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_sort,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from shelftally.llm.columns import bind, prefix_scan, sanitize_text

_SPAN_ARRAY_TYPE = "array<struct<kind:string,start:int,end:int,score:double>>"
_CONTEXT_BEFORE, _CONTEXT_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.35


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _validate_with_length(
    value: Column,
    min_length: int,
    max_length: int,
    validator: Callable[[Column], Column],
) -> Column:
    return bind(
        value, lambda col: length(col).between(min_length, max_length) & validator(col)
    )


def is_card_number(match: Column) -> Column:
    """Check that the match contains 13 to 19 digits that pass the Luhn check."""

    def luhn_value(digit: Column, index: Column) -> Column:
        scaled = digit.cast("int") * (1 + index % 2)
        return when(scaled > 9, scaled - 9).otherwise(scaled)

    def passes_luhn(digits: Column) -> Column:
        values = transform(split(reverse(digits), ""), luhn_value)
        return aggregate(values, lit(0), lambda total, value: total + value) % 10 == 0

    return _validate_with_length(_extract_digits(match), 13, 19, passes_luhn)


def is_iban(match: Column) -> Column:
    """Check for 15 to 34 uppercase letters and digits, ignoring spaces, that pass mod 97."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    def passes_mod97(iban: Column) -> Column:
        rotated = concat(substring(iban, 5, 30), substring(iban, 1, 4))
        return aggregate(split(rotated, ""), lit(0), update_remainder) == 1

    return _validate_with_length(replace(match, lit(" ")), 15, 34, passes_mod97)


def is_ip_address(match: Column) -> Column:
    """Check that every octet is at most 255."""
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def is_phone_number(match: Column) -> Column:
    """Check that the match contains the 9 to 15 digits of an international phone number."""
    return length(_extract_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """Reject US SSNs with an area, group or serial number that is never issued."""
    return ~match.rlike("^(000|666|9)|-00-|0000$")


def is_random_key(match: Column) -> Column:
    """Check that the match mixes letters and digits, which separates generated keys from words."""
    return match.rlike("[0-9][A-Za-z]") & match.rlike("[A-Za-z][0-9]")


@dataclass(frozen=True)
class Recognizer:
    """Detects one ``kind`` of PII as the leftmost matches of ``pattern`` that pass ``validator``.

    ``hint`` is a cheap prefilter regex that must match every text containing a match. ``score`` is
    the base confidence: a nearby ``supporting`` word raises it; otherwise a ``contrary`` word
    lowers it. Spans from a ``certain`` recognizer are always reported. Other spans must reach the
    minimum score and extend past the preceding spans.
    """

    kind: str
    pattern: str
    hint: str
    validator: Callable[[Column], Column] | None
    score: float
    supporting: str
    contrary: str = "example sample dummy"
    certain: bool = False


# Context words that indicate a card number, a phone number, or an unrelated reference number.
_CARD_WORDS = "card credit debit visa mastercard amex carte karte kreditkarte tarjeta"
_PHONE_WORDS = "phone telephone tel mobile cell fax call téléphone telefon teléfono"
_REFERENCE_WORDS = "order invoice serial tracking isbn sku batch example"

# Possessive quantifiers avoid recursion in Java's regex engine, and lookbehinds stop it from
# retrying at every character of a long run. Neither changes which spans match.
EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    hint="@",
    validator=None,
    score=0.8,
    supporting="email mail mailto contact courriel correo",
    certain=True,
)
IP_ADDRESS = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    hint=r"\.[0-9]++\.[0-9]",
    validator=is_ip_address,
    score=0.6,
    supporting="ip address host server client login",
    contrary="version release build section",
    certain=True,
)
CARD = Recognizer(
    "card",
    r"[0-9](?:[ -]?[0-9])++",
    hint=r"[0-9](?:[ -]?[0-9]){12}",
    validator=is_card_number,
    score=0.65,
    supporting=_CARD_WORDS,
    contrary=_REFERENCE_WORDS,
    certain=True,
)
PHONE = Recognizer(
    "phone",
    r"\+[0-9][ ().0-9-]+[0-9]",
    hint=r"\+[0-9]",
    validator=is_phone_number,
    score=0.6,
    supporting=_PHONE_WORDS,
    contrary=_REFERENCE_WORDS,
    certain=True,
)
# A primary account number (PAN) next to other digits, which CARD would match as a single run.
ACCOUNT_NUMBER = Recognizer(
    "pan",
    r"(?<![0-9A-Za-z.])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9A-Za-z])",
    hint=CARD.hint,
    validator=is_card_number,
    score=0.55,
    supporting=_CARD_WORDS,
    contrary=_REFERENCE_WORDS,
)
# A phone number with a bracketed area code, even without a country code or next to other digits.
BRACKETED_PHONE = Recognizer(
    "telephone",
    r"(?:\+[0-9]{1,3} ?)?\([0-9]{2,4}\) ?[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
    hint=r"\([0-9]",
    validator=is_phone_number,
    score=0.55,
    supporting=_PHONE_WORDS,
    contrary=_REFERENCE_WORDS,
)
IBAN = Recognizer(
    "iban",
    r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}"
    r"| [A-Z0-9]{4}(?: (?=[A-Z]{0,3}[0-9])[A-Z0-9]{1,4}){2,7})\b",
    hint="[A-Z][A-Z][0-9][0-9]",
    validator=is_iban,
    score=0.85,
    supporting="iban bank account transfer konto compte cuenta",
)
SOCIAL_SECURITY = Recognizer(
    "ssn",
    r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    hint="-[0-9][0-9]-",
    validator=is_social_security_number,
    score=0.4,
    supporting="ssn social security taxpayer",
    contrary=_REFERENCE_WORDS,
)
SECRET = Recognizer(
    "secret",
    r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
    hint="[0-9][A-Za-z]",
    validator=is_random_key,
    score=0.3,
    supporting="token key apikey secret password passwd bearer",
    contrary="commit checksum digest sha md5 example",
)

HIGH_CONFIDENCE_RECOGNIZERS = (EMAIL, IP_ADDRESS, CARD, PHONE)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    ACCOUNT_NUMBER,
    BRACKETED_PHONE,
    IBAN,
    SOCIAL_SECURITY,
    SECRET,
)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``personal_data``, the ``(kind, start, end, score)`` spans found in each full text.

    Offsets are zero-based code points with an exclusive end. Spans of different kinds may overlap.
    They are sorted by start offset, longest first on ties. Null or empty text has no spans. All
    rows are kept, including duplicates, and an existing ``personal_data`` column is overwritten.
    Empty input returns an empty result.
    """
    return documents.withColumn(
        "personal_data", _detect_spans(sanitize_text(text_col), recognizers, min_score)
    )


def redact_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Replace the spans detected by :func:`find_personal_data` with tags such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's tag. Text without spans, including null, is
    left unchanged. All rows and other columns are preserved.
    """

    def redact(spans: Column) -> Column:
        return when(
            size(spans) > 0, _redact_spans(sanitize_text(text_col), spans)
        ).otherwise(F.col(text_col))

    return documents.withColumn(
        text_col,
        bind(_detect_spans(sanitize_text(text_col), recognizers, min_score), redact),
    )


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    def is_high_confidence(span: Column) -> Column:
        return span.kind.isin(
            [recognizer.kind for recognizer in recognizers if recognizer.certain]
        )

    def find_candidates(full_text: Column) -> Column:
        span_arrays = (
            when(
                full_text.rlike(recognizer.hint),
                _find_valid_matches(full_text, recognizer),
            )
            for recognizer in recognizers
        )
        return concat(
            *(spans.otherwise(array().cast(_SPAN_ARRAY_TYPE)) for spans in span_arrays)
        )

    def compare_spans(left: Column, right: Column) -> Column:
        longer_first = when(left.start == right.start, right.end - left.end)
        return longer_first.otherwise(left.start - right.start)

    def drop_covered_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: is_high_confidence(span) | (span.end > max_ends[i])
        )

    def is_accepted(span: Column) -> Column:
        return is_high_confidence(span) | (span.score >= min_score)

    accepted_spans = F.filter(bind(text, find_candidates), is_accepted)
    return bind(
        array_sort(accepted_spans, compare_spans),
        lambda spans: bind(
            _prefix_max_ends(spans),
            lambda max_ends: drop_covered_spans(spans, max_ends),
        ),
    )


def _find_valid_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return one recognizer's validated spans, deriving offsets from match and gap lengths."""

    def build_spans(matches: Column, gaps: Column, ends: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            before = F.right(gaps[i], lit(_CONTEXT_BEFORE))
            after = F.left(gaps[i + 1], lit(_CONTEXT_AFTER))
            fields = struct(
                lit(recognizer.kind).alias("kind"),
                (ends[i] - length(match)).alias("start"),
                ends[i].alias("end"),
                _score_with_context(
                    lower(concat_ws(" ", before, after)), recognizer
                ).alias("score"),
            )
            return (
                when(recognizer.validator(match), fields)
                if recognizer.validator
                else fields
            )

        return F.filter(transform(matches, build_span), lambda span: span.isNotNull())

    def locate_matches(parts: Column) -> Column:
        lengths = transform(
            parts.matches, lambda match, i: length(parts.gaps[i]) + length(match)
        )
        return bind(
            prefix_scan(lengths, operator.add),
            partial(build_spans, parts.matches, parts.gaps),
        )

    matches = regexp_extract_all(text, lit(recognizer.pattern), 0).alias("matches")
    return bind(
        struct(matches, split(text, recognizer.pattern).alias("gaps")), locate_matches
    )


def _score_with_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})")

    supported = when(contains_any(recognizer.supporting), 1)
    evidence = supported.when(contains_any(recognizer.contrary), -1).otherwise(0)
    score = F.round(recognizer.score + _CONTEXT_WEIGHT * evidence, 2)
    return least(greatest(score, lit(0.0)), lit(1.0))


def _prefix_max_ends(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum."""
    return prefix_scan(concat(array(lit(0)), spans.end), greatest)


def _redact_spans(text: Column, spans: Column) -> Column:
    def build_redacted_text(precomputed: Column) -> Column:
        # UTF-32 uses four bytes per code point, so slicing needs no scan from the start. The
        # decoder strips one leading byte order mark, so prepend one to preserve any in the text.
        def slice_text(start: Column, stop: Column) -> Column:
            encoded = substring(precomputed.points, 4 * start + 1, 4 * (stop - start))
            return decode(concat(lit(b"\x00\x00\xfe\xff"), encoded), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            before = slice_text(precomputed.reach[i], span.start)
            tagged = format_string("%s<%s>", before, upper(span.kind))
            return when(span.start >= precomputed.reach[i], tagged)

        tail = slice_text(element_at(precomputed.reach, -1), length(text))
        return concat(array_join(transform(spans, render_segment), ""), tail)

    code_points = encode(text, "UTF-32").alias("points")
    return bind(
        struct(code_points, _prefix_max_ends(spans).alias("reach")), build_redacted_text
    )
