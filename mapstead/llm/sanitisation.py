"""Redact PII and the nearby terms that could be used to re-identify it.

Each identifier is a protected entity c. If it occurs in a fraction p(c) of all documents, its
information content is -log p(c), and its pointwise mutual information (PMI) with a term t is
log(p(c | t) / p(c)). The ratio of PMI to information content is the term's *disclosure*
(Sánchez and Batet, 2016). It is 1 for a term that occurs only near the entity, such as its
owner's name, and about 0 for a common word. A term that reaches the disclosure threshold is
replaced by its generalisation, or removed if the generalisation also reaches it.

All probabilities are computed over the whole corpus, using only built-in DataFrame functions.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.functions.batch import with_column_once
from mapstead.llm.corpus import deduplicate_documents
from mapstead.llm.findings import Findings
from mapstead.llm.personal_data import (
    find_pii_spans,
    matches,
    evaluate_once,
    replace_spans,
    with_slicer,
)
from mapstead.operators.skew import Lookup
from mapstead.workspace import materialize

_TERM_CHAR_PATTERN = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{_TERM_CHAR_PATTERN}+"

# Matches a possibly truncated term at either end of an excerpt.
_PARTIAL_TERM_PATTERN = (
    rf"\A{_TERM_CHAR_PATTERN}+|(?<!{_TERM_CHAR_PATTERN}){_TERM_CHAR_PATTERN}++\z"
)

REDACTION_MARKER = "[REMOVED]"


def stem(term: Column) -> Column:
    """Generalise a term to its first three characters followed by an asterisk."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for detecting and generalising terms that reveal an entity.

    A term co-occurs with an entity if it is within ``context`` characters of it. The pair must
    co-occur in at least ``min_support`` documents, since accepting a single co-occurrence would
    flag every rare word.
    """

    max_disclosure: float = 0.9
    min_support: int = 2
    context: int = 100
    generalise: Callable[[Column], Column] = stem


def _extract_terms(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0))


def _with_generalisations(terms: Column, policy: SanitisationPolicy) -> Column:
    return evaluate_once(
        terms, lambda arr: F.array_union(arr, F.transform(arr, policy.generalise))
    )


def _mask_identifiers() -> Column:
    """Mask identifiers with spaces so their contents are not counted as context terms."""

    def mask_span(span: Column) -> Column:
        return span.withField(
            "replacement", F.repeat(F.lit(" "), span["end"] - span["start"])
        )

    return replace_spans(F.col("text"), F.transform("found", mask_span))


def _entity_term_cooccurrences(
    pii_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return distinct (``doc_id``, ``entity``, ``term``) for context terms and generalisations."""
    padding = F.lit(" " * (policy.context + 1))

    def extract_contexts(slice_text: Callable) -> Column:
        def extract_span_context(span: Column) -> Column:
            excerpt = slice_text(span["start"], span["end"] + 2 * (policy.context + 1))
            terms = _extract_terms(F.regexp_replace(excerpt, _PARTIAL_TERM_PATTERN, ""))
            terms = _with_generalisations(terms, policy)
            return F.struct(span["value"].alias("entity"), terms.alias("terms"))

        return F.transform("found", extract_span_context)

    contexts = with_slicer(F.concat(padding, "blanked", padding), extract_contexts)
    return (
        pii_docs.select("doc_id", F.inline(contexts))
        .select("doc_id", "entity", F.explode("terms").alias("term"))
        .distinct()
    )


def _term_frequencies(
    documents: DataFrame, candidates: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return the document frequency of each candidate ``term``. Other terms may be included."""
    candidates = Lookup(candidates.select("term").distinct())
    terms = _with_generalisations(_extract_terms(F.col("text")), policy)
    terms = documents.select(F.explode(terms).alias("term"))
    if candidates.is_small:
        terms = candidates.join(terms, ["term"], "left_semi")
    return terms.groupBy("term").agg(F.count("*").alias("with_term"))


def _find_revealing_terms(
    documents: DataFrame,
    num_documents: int,
    pii_docs: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Collect the terms and generalisations that disclose a document's entities, per ``doc_id``."""
    entities = Lookup(
        pii_docs.selectExpr("explode(array_distinct(found.value)) AS entity")
        .groupBy("entity")
        .agg(F.count("*").alias("with_entity"))
        .where(F.col("with_entity") >= policy.min_support)
    )
    cooccurrences = materialize(
        entities.join(_entity_term_cooccurrences(pii_docs, policy), ["entity"])
    )
    pairs = materialize(
        cooccurrences.groupBy("entity", "with_entity", "term")
        .agg(F.count("*").alias("together"))
        .where(F.col("together") >= policy.min_support)
    )
    information_content = F.log(num_documents / F.col("with_entity"))
    pmi = information_content + F.log(F.col("together") / F.col("with_term"))
    is_revealing = (information_content > 0) & (
        pmi >= policy.max_disclosure * information_content
    )
    frequencies = Lookup(_term_frequencies(documents, pairs, policy))
    revealing_pairs = frequencies.join(pairs, ["term"], "inner", is_revealing)
    return (
        Lookup(revealing_pairs.select("entity", "term"))
        .join(cooccurrences, ["entity", "term"], "left_semi")
        .groupBy("doc_id")
        .agg(F.collect_set("term").alias("revealing"))
    )


def _redaction_spans(policy: SanitisationPolicy) -> Column:
    """Build the redaction spans for a document's identifiers, followed by its revealing terms."""

    def is_revealing(term: Column) -> Column:
        return F.array_contains("revealing", term)

    def redact(span: Column, kind: Column, replacement: Column) -> Column:
        start = span["start"].alias("start")
        end = span["end"].alias("end")
        return F.struct(
            start, end, kind.alias("kind"), replacement.alias("replacement")
        )

    def redact_identifier(span: Column) -> Column:
        return redact(
            span, span["kind"], F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        )

    def redact_term(span: Column) -> Column:
        replacement = policy.generalise(span["value"])
        removed = redact(span, F.lit("removed"), F.lit(REDACTION_MARKER))
        generalised = redact(span, F.lit("generalised"), replacement)
        return F.when(
            replacement.isNull() | is_revealing(replacement), removed
        ).otherwise(generalised)

    term_spans = F.transform(
        matches(F.col("blanked"), TERM_PATTERN, is_revealing), redact_term
    )
    term_spans = F.when(F.col("revealing").isNotNull(), term_spans).otherwise(F.array())
    return F.concat(F.transform("found", redact_identifier), term_spans)


def sanitise(
    documents: DataFrame,
    *carried: str,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> DataFrame:
    """Redact personal identifiers and any terms in the same document that reveal them.

    Returns ``doc_id``, the sanitised ``text``, the ``carried`` passthrough columns, and the
    replaced ``spans`` of the original text (``start``, ``end``, ``kind``, ``replacement``).
    Identifier spans come first, ordered by kind and start; see
    :func:`mapstead.llm.personal_data.find_pii_spans`. Term spans follow, with kind ``generalised``
    or ``removed``. The disclosure threshold is inclusive.

    Documents without identifiers are unchanged, and null text stays null. Rows with a null id are
    dropped, rows are deduplicated by id, and other columns are ignored. Empty input yields an empty
    result.
    """
    documents = deduplicate_documents(documents, *carried)
    scanned = with_column_once(
        documents.select("doc_id", "text"), "found", find_pii_spans(F.col("text"))
    )
    pii_docs = materialize(
        scanned.where("size(found) > 0").select(
            "doc_id", "found", _mask_identifiers().alias("blanked")
        )
    )
    revealing_terms = Lookup(
        _find_revealing_terms(documents, documents.count(), pii_docs, policy)
    )
    pii_docs = revealing_terms.join(pii_docs, ["doc_id"], "left")
    spans = pii_docs.select("doc_id", _redaction_spans(policy).alias("_spans"))
    return (
        Findings(spans)
        .join(documents, "left")
        .withColumn("text", replace_spans(F.col("text"), F.col("_spans")))
        .withColumn("spans", F.coalesce("_spans", F.array()))
        .drop("_spans")
    )
