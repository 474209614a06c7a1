"""Reports that run each operator on a folder of tables and summarise the result in scalar columns.

The folder contains ``documents.parquet``, ``pages.parquet`` and ``benchmark.parquet``. Reports are
small enough to store and compare across runs; call the operators directly for the full texts.
Reports that can be expressed in plain SQL are followed by an equivalent DuckDB query.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.llm.decontamination import find_contamination
from mapstead.llm.language import fit_identifier
from mapstead.llm.near_duplicates import find_near_duplicates
from mapstead.llm.packing import pack
from mapstead.llm.personal_data import PII_DETECTORS
from mapstead.llm.repeated_bytes import remove_repeated_bytes
from mapstead.llm.repeated_words import remove_repeated_words
from mapstead.llm.sanitisation import sanitise
from mapstead.llm.scoring import score_documents
from mapstead.llm.tokens import token_pieces, resolve_tokenizer_path
from mapstead.llm.urls import classify_urls

# URL filtering rules for the crawl, as (verdict, host, path).
URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_held_out(num_folds: int) -> Column:
    """Flag one in ``num_folds`` documents as held out, based on the CRC32 of the id."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == 2, F.lit(False)
    )


def _lowercase_sql(text: str) -> str:
    return f"translate(coalesce({text}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


def _words_sql(text: str, separators: str = r"\x20\x09-\x0D") -> str:
    return f"regexp_extract_all({text}, '[^{separators}]+')"


def _ngrams_sql(size: str) -> str:
    """Build a DuckDB expression listing all n-grams of length ``size`` in the ``words`` column."""
    ngram = f"array_to_string(words[i + 1 : i + {size}], ' ')"
    return f"[{ngram} FOR i IN range(len(words) - {size} + 1)]"


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = table(spark, folder, "documents")
    model = fit_identifier(documents.where(~_is_held_out(4)))
    prediction = model.identify("text").alias("found")
    return documents.select(
        "doc_id", _is_held_out(4).alias("held_out"), prediction
    ).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.family"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's PII counts by kind, a hash of its PII spans and all redacted spans."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        def format_span(span: Column) -> Column:
            return F.concat_ws(":", span["kind"], span["start"], span["end"])

        return F.array_join(
            F.transform(F.concat(*map(filter_spans, kinds)), format_span), ","
        )

    return sanitise(table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PII_DETECTORS
        ),
        F.sha2(format_spans(*PII_DETECTORS), 256).alias("base_sha256"),
        format_spans(*PII_DETECTORS, "generalised", "removed").alias("spans"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each page's host, path, applied rule and verdict. Unmatched pages are allowed."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return classify_urls(table(spark, folder, "pages"), rules)


URL_VERDICTS_SQL = f"""
    WITH rules(verdict, domain, prefix) AS (VALUES {", ".join(map(str, URL_RULES))}),
    addresses AS (
        SELECT page_id, {_lowercase_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages)
    SELECT page_id, host, path, domain || prefix AS rule, coalesce(verdict, 'allow') AS verdict
    FROM addresses LEFT JOIN rules
        ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""


def likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document under both language models, holding out a seventh from training."""
    scored = score_documents(table(spark, folder, "documents"), ~_is_held_out(7))
    return scored.withColumn("learned", ~F.col("learned")).withColumnRenamed(
        "learned", "held_out"
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using an 85% similarity threshold."""
    return find_near_duplicates(table(spark, folder, "documents"), threshold=0.85)


DUPLICATE_GROUPS_SQL = f"""
    WITH RECURSIVE
    texts AS (SELECT doc_id, {_words_sql(_lowercase_sql("text"))} AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest({_ngrams_sql("least(5, len(words))")}) AS shingle
        FROM texts WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
        GROUP BY one, other, a.size, b.size
        HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
    reach(doc_id, reached) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT doc_id, other FROM reach JOIN links ON reached = one)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
           min(reached) AS component_id, doc_id = component_id AS kept
    FROM reach GROUP BY doc_id"""


def packing_plan(documents: DataFrame) -> DataFrame:
    """Return each document piece's placement in the training sequences and its token id CRC32."""
    pieces = token_pieces(
        documents, resolve_tokenizer_path(), SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Report the packing plan for all documents."""
    return packing_plan(table(spark, folder, "documents"))


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing all repeated 200-byte substrings."""
    return remove_repeated_bytes(
        table(spark, folder, "documents"), length=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for deduplicating 20-word sequences, keeping the first."""
    return remove_repeated_words(
        table(spark, folder, "documents"), window=20
    ).selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")


REPEATED_WORDS_SQL = f"""
    WITH texts AS (SELECT doc_id, {_words_sql("coalesce(text, '')")} AS words FROM documents),
    windows AS (
        SELECT doc_id, unnest({_ngrams_sql("20")}) AS run, unnest(range(1, len(words) - 18)) AS start
        FROM texts),
    later AS (FROM windows QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1),
    removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM (SELECT doc_id, unnest(words) word, generate_subscripts(words, 1) place FROM texts)
        ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, n_words - coalesce(n_kept, 0) AS n_removed,
           sha256(coalesce(text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)"""


def contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words and benchmark items in verbatim matches (10-word window)."""
    documents = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return (
        find_contamination(documents, benchmark, window=10)
        .withColumn(
            "items",
            F.expr("sort_array(array_distinct(array_compact(matches.item_id)))"),
        )
        .selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "bigint(size(items)) AS n_items",
            "sha2(array_join(items, ','), 256) AS items_sha256",
            "n_hit > 0 AS contaminated",
        )
    )


_ALPHANUMERIC_WORDS = _words_sql(_lowercase_sql("text"), r"\x00-\x2F\x3A-\x60\x7B-\x7F")

CONTAMINATION_SQL = f"""
    WITH texts AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
    items AS (
        SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(10, len(words)) size
        FROM benchmark WHERE size > 0),
    windows AS (SELECT DISTINCT item, unnest({_ngrams_sql("size")}) AS run FROM items),
    runs AS (
        SELECT doc_id, size, unnest({_ngrams_sql("size")}) AS run,
               unnest(range(len(words) - size + 1)) AS start
        FROM texts JOIN (SELECT DISTINCT size FROM items) ON size <= len(words)),
    places AS (
        SELECT doc_id, item, unnest(range(start, start + size)) AS place
        FROM runs JOIN windows USING (run)),
    hits AS (
        SELECT doc_id, count(DISTINCT place) AS hit, count(DISTINCT item) AS found,
               string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM places GROUP BY doc_id)
    SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(found, 0) AS n_items,
           sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM texts LEFT JOIN hits USING (doc_id)"""
