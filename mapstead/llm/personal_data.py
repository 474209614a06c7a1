"""Column expressions for detecting PII in text and replacing spans.

Uses only built-in Spark SQL functions. A span is a struct of ``start``, ``end`` (exclusive) and
``value``, with offsets in code points. Runtime is linear in the text length, up to a logarithmic
factor, regardless of the number of spans.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# PII patterns. The possessive quantifiers and lookbehinds do not affect what matches; they prevent
# excessive backtracking and stack overflows in the regex engine on long runs of letters or
# digits.
EMAIL_PATTERN = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP_PATTERN = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_PATTERN = r"[0-9](?:[ -]?[0-9])++"
PHONE_PATTERN = r"\+[0-9][ ().0-9-]+[0-9]"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def with_slicer(text: Column, func: Callable[[Callable], Column]) -> Column:
    """Call ``func`` with a function that slices ``text`` by (start, end).

    Encodes the text as UTF-32 for random access; ``substring`` rescans UTF-8 on every call.
    """

    def make_slicer(utf32: Column) -> Callable[[Column, Column], Column]:
        return lambda start, end: F.decode(
            F.concat(
                F.lit(BOM_UTF32_BE), utf32.substr(4 * start + 1, 4 * (end - start))
            ),
            "UTF-32",
        )

    return evaluate_once(
        F.encode(text, "UTF-32"), lambda utf32: func(make_slicer(utf32))
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, doubling the stride on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i < stride, x).otherwise(combine(x, acc[i - stride])),
        )

    def scan(array: Column) -> Column:
        exponents = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(
            F.transform(exponents, lambda e: F.pow(2, e).cast("int")), array, scan_step
        )

    return evaluate_once(values, scan)


def matches(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the spans of leftmost, non-overlapping regex matches that satisfy ``predicate``."""

    def to_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        strides = F.zip_with(
            gaps, values, lambda gap, value: F.length(gap) + F.length(value)
        )
        spans = F.zip_with(
            values,
            _prefix_scan(strides, lambda x, y: x + y),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        spans = F.filter(spans, lambda span: predicate(span["value"]))
        return F.when(F.exists(values, predicate), spans).otherwise(F.array())

    return evaluate_once(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    passes_luhn = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(16, 19), passes_luhn
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(8, 15)


# PII kind -> (pattern, validator, prefilter). The cheap prefilter lets most texts skip the search.
PII_DETECTORS = {
    "email": (
        EMAIL_PATTERN,
        lambda value: value.isNotNull(),
        lambda text: text.contains("@"),
    ),
    "ip": (IP_PATTERN, _is_ip, lambda text: text.rlike(r"\.[0-9]")),
    "card": (CARD_PATTERN, _is_card, lambda text: text.isNotNull()),
    "phone": (PHONE_PATTERN, _is_phone, lambda text: text.contains("+")),
}


def find_pii_spans(text: Column) -> Column:
    """Return the spans of emails, IP addresses, and card and phone numbers, tagged by ``kind``.

    Each kind is detected independently, so spans of different kinds may overlap. IP octets must not
    exceed 255, card numbers need 16 to 19 digits that pass the Luhn check, and phone numbers need
    8 to 15 digits. Invalid matches are dropped entirely. Null text yields an empty array.
    """

    def detect(kind: str) -> Column:
        pattern, is_valid, prefilter = PII_DETECTORS[kind]
        spans = F.when(prefilter(text), matches(text, pattern, is_valid)).otherwise(
            F.array()
        )
        return F.transform(spans, lambda span: span.withField("kind", F.lit(kind)))

    return F.concat(*map(detect, PII_DETECTORS))


def with_previous_max_end(spans: Column) -> Column:
    """Sort spans by start and add ``reach``, the maximum end of all preceding spans."""

    def add_max_end(sorted_spans: Column) -> Column:
        previous_ends = F.slice(
            F.array_prepend(sorted_spans["end"], 0), 1, F.size(sorted_spans)
        )
        max_ends = _prefix_scan(previous_ends, F.greatest)
        return F.zip_with(
            sorted_spans, max_ends, lambda span, end: span.withField("reach", end)
        )

    return evaluate_once(F.sort_array(spans), add_max_end)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span of ``text`` with its ``replacement``. Spans may overlap."""

    def rewrite(slice_text: Callable) -> Column:
        def render_span(span: Column) -> Column:
            prefix = slice_text(span["reach"], F.greatest(span["reach"], span["start"]))
            return F.when(
                span["end"] > span["reach"], F.concat(prefix, span["replacement"])
            )

        rewritten = F.array_join(
            F.transform(with_previous_max_end(spans), render_span), ""
        )
        return F.concat(
            rewritten, slice_text(F.array_max(spans["end"]), F.length(text))
        )

    return F.when(F.size(spans) > 0, with_slicer(text, rewrite)).otherwise(text)
