"""Detects and redacts PII using regex matching, validation and context-based scoring.

Uses only row-level built-in Spark functions, so there is no shuffle. The patterns run in linear time
and do not recurse, even on very long runs of digits or letters.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastemill.llm.columns import let, prefix_scan, text_or_empty

# Scores are percentages. Context words within CONTEXT_CHARS of a span raise or lower its score.
MIN_SCORE = 50
CONTEXT_CHARS = 40
SUPPORT, DOUBT = 30, 20

# Words suggesting that a nearby number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = "order|invoice|serial|version|isbn|sku|tracking|build"
CARD_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
PHONE_WORDS = "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"


class Recognizer(NamedTuple):
    """A detection rule for one kind of PII.

    ``pattern`` finds leftmost, non-overlapping candidates in texts that contain ``marker``. Candidates that
    pass ``is_valid`` get the base ``score``, which nearby ``context`` words increase.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    score: int
    context: str
    marker: str = ""


def passes_luhn(number: Column) -> Column:
    """Check that a card number has 12 to 19 digits and a valid Luhn checksum."""

    def weight_digit(digit: Column, idx: Column) -> Column:
        return (
            F.when(idx % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    def validate_digits(digits: Column) -> Column:
        checksum = F.aggregate(
            F.transform(F.split(F.reverse(digits), ""), weight_digit), F.lit(0), _add
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(_extract_digits(number), validate_digits)


def passes_mod_97(account: Column) -> Column:
    """Check that an IBAN has 15 to 34 characters and a valid mod-97 checksum."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            remainder * F.when(character <= "9", 10).otherwise(100)
            + F.conv(character, 36, 10).cast("int")
        ) % 97

    rotated = F.regexp_replace(F.replace(account, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.length(rotated).between(15, 34) & (
        F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1
    )


def has_byte_parts(address: Column) -> Column:
    """Check that no octet of an IPv4 address exceeds 255."""
    return F.forall(F.split(address, r"\."), lambda octet: octet.cast("double") <= 255)


def has_phone_length(number: Column) -> Column:
    """Check that a phone number has 9 to 15 digits."""
    return F.length(_extract_digits(number)).between(9, 15)


def can_be_issued(number: Column) -> Column:
    """Check that a US Social Security number (SSN) is outside the ranges that are never issued."""
    return ~number.rlike("^(?:000|666|9)|-00-|-0000")


# Negative context cannot lower these scores below MIN_SCORE, so valid matches are always reported by default.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        85,
        "email|mail|contact|courriel|correo",
        marker="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        has_byte_parts,
        70,
        "ip|address|host|server|client",
    ),
    Recognizer("card", r"[0-9](?:[ -]?[0-9])++", passes_luhn, 80, CARD_WORDS),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        has_phone_length,
        75,
        PHONE_WORDS,
        marker="+",
    ),
)

# IBANs, card and phone numbers adjacent to other digits, and numbers identifiable only from context.
WITH_WORD_BOUNDARIES = r"(?<![A-Za-z0-9])(?:{})(?![A-Za-z0-9])".format
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        WITH_WORD_BOUNDARIES(
            r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?(?!BIC)[A-Z0-9]{1,3})?"
        ),
        passes_mod_97,
        90,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "pan",
        WITH_WORD_BOUNDARIES(r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}"),
        passes_luhn,
        60,
        CARD_WORDS,
    ),
    Recognizer(
        "tel",
        WITH_WORD_BOUNDARIES(r"(?:\+[0-9]{1,3} ?)?\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}"),
        has_phone_length,
        55,
        PHONE_WORDS,
    ),
    Recognizer(
        "tel",
        WITH_WORD_BOUNDARIES(r"[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}"),
        has_phone_length,
        30,
        PHONE_WORDS,
    ),
    Recognizer(
        "ssn",
        WITH_WORD_BOUNDARIES(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        can_be_issued,
        30,
        "ssn|social security",
        marker="-",
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS
BASE_KINDS = tuple(recognizer.kind for recognizer in BASE_RECOGNIZERS)

# Every recognizer requires one of these characters, so texts without them are scanned only once.
PREFILTER_PATTERN = "[0-9@]"


def mark_personal_data(
    documents: DataFrame, min_score: int = MIN_SCORE, output_col: str = "spans"
) -> DataFrame:
    """Add an array column ``output_col`` with the PII spans found in each row's full ``text``.

    A span has ``kind``, ``score``, ``start`` and ``end`` in code points, and ``byte_start`` and ``byte_end``;
    end offsets are exclusive. Spans are sorted by start, then by recognizer order. Spans of the base
    kinds may overlap; any other span is dropped if it is contained in an earlier one.

    Null or empty text has no spans. Rows are processed independently, so ids may be null or duplicated.
    Other columns are preserved, but an existing ``output_col`` is overwritten.
    """
    return documents.withColumn(
        output_col,
        let(
            F.make_valid_utf8(text_or_empty()), lambda text: find_spans(text, min_score)
        ),
    )


def redact_personal_data(documents: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged and use the first span's placeholder. Null text stays null.
    """

    def redact(text: Column) -> Column:
        return let(
            find_spans(text, min_score), lambda spans: _replace_spans(text, spans)
        )

    return documents.withColumn("text", let(F.make_valid_utf8("text"), redact))


def find_spans(text: Column, min_score: int = MIN_SCORE) -> Column:
    """Run all recognizers on a text and return the spans described in :func:`mark_personal_data`."""

    def drop_nested(spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            return F.filter(
                spans,
                lambda span, idx: span["kind"].isin(*BASE_KINDS)
                | (span["end"] > max_ends[idx]),
            )

        return let(_max_preceding_ends(spans["end"]), filter_spans)

    candidates = F.concat(
        *(
            _recognize(text, recognizer, recognizer_idx)
            for recognizer_idx, recognizer in enumerate(RECOGNIZERS)
        )
    )
    accepted = F.sort_array(
        F.filter(candidates, lambda span: span["score"] >= min_score)
    )
    return F.when(text.rlike(PREFILTER_PATTERN), let(accepted, drop_nested)).otherwise(
        F.array()
    )


def format_spans(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, optionally filtered by ``kinds``."""
    selected_spans = (
        spans
        if kinds is None
        else F.filter(spans, lambda span: span["kind"].isin(*kinds))
    )
    return F.array_join(
        F.transform(
            selected_spans,
            lambda span: F.concat_ws(":", span.kind, span.start, span.end),
        ),
        ",",
    )


def _add(left: Column, right: Column) -> Column:
    return left + right


def _extract_digits(number: Column) -> Column:
    return F.regexp_replace(number, "[^0-9]+", "")


def _max_preceding_ends(ends: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return prefix_scan(F.array_prepend(ends, 0), F.greatest)


def _recognize(text: Column, recognizer: Recognizer, recognizer_idx: int) -> Column:
    """Return a span for each valid match and null for each invalid one.

    Spark does not return match offsets, so they are derived from the lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        segments = F.transform(matches, lambda match, idx: F.concat(gaps[idx], match))
        lengths = F.transform(
            segments,
            lambda segment: F.array(F.length(segment), F.octet_length(segment)),
        )
        ends = prefix_scan(lengths, lambda left, right: F.zip_with(left, right, _add))
        return let(
            ends,
            lambda ends: F.transform(
                matches, lambda match, idx: match_to_span(match, ends[idx], gaps, idx)
            ),
        )

    def match_to_span(match: Column, end: Column, gaps: Column, idx: Column) -> Column:
        context = F.concat_ws(
            " ",
            F.substring(gaps[idx], -CONTEXT_CHARS, CONTEXT_CHARS),
            gaps[idx + 1][1:CONTEXT_CHARS],
        )
        score_delta = SUPPORT * _has_context_word(
            context, recognizer.context
        ) - DOUBT * _has_context_word(context, NEGATIVE_CONTEXT_WORDS)
        fields = {
            "start": end[0] - F.length(match),
            "recognizer": F.lit(recognizer_idx),
            "end": end[0],
            "kind": F.lit(recognizer.kind),
            "score": F.least(recognizer.score + score_delta, F.lit(100)),
            "byte_start": end[1] - F.octet_length(match),
            "byte_end": end[1],
        }
        return F.when(
            recognizer.is_valid(match),
            F.struct(*(value.alias(name) for name, value in fields.items())),
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            F.split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.array_size(matches) > 0, spans).otherwise(F.array())

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return let(F.when(text.contains(recognizer.marker), candidates), locate_matches)


def _has_context_word(context: Column, words: str) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, using byte offsets to avoid recounting code points for every span."""

    def build_redacted_text(text_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.substring(text_bytes, start + 1, end - start).cast("string")

        def redact_segment(span: Column, idx: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span.kind))
            return F.when(
                span.byte_start >= max_ends[idx],
                F.concat(slice_text(max_ends[idx], span.byte_start), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text_bytes)),
        )

    max_byte_ends = _max_preceding_ends(spans["byte_end"])
    redacted = let(
        text.cast("binary"),
        lambda text_bytes: let(
            max_byte_ends, lambda max_ends: build_redacted_text(text_bytes, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
