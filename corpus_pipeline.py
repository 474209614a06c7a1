"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, processes the previous stage's full output, and is
written to Parquet before the next stage reads it. All but the last return the ``documents`` schema.

Every stage drops rows with a null id and deduplicates by id. Other columns are nullable, extra
columns are dropped, texts are never truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mapstead.functions.batch import with_column_once
from mapstead.llm.corpus import deduplicate_documents
from mapstead.llm.decontamination import drop_contaminated
from mapstead.llm.language import fit_identifier
from mapstead.llm.near_duplicates import drop_near_duplicates
from mapstead.llm.reports import packing_plan, table
from mapstead.llm.sanitisation import sanitise
from mapstead.session import build_session
from mapstead.workspace import new_folder

# Columns of the documents table other than doc_id and text.
METADATA_COLUMNS = "lang", "source", "n_chars"

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labels and drop documents with a low language score.

    Texts that are null, empty or have no letters are dropped. If no document is labelled, no
    language can be identified.
    """
    docs = deduplicate_documents(docs, *METADATA_COLUMNS)
    scored_df = with_column_once(
        docs, "score", fit_identifier(docs).identify("text")["score"]
    )
    return scored_df.where(F.col("score") >= MIN_LANGUAGE_SCORE).drop("score")


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the lowest id in each cluster.

    Documents are linked at 80% similarity of five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs, *METADATA_COLUMNS, threshold=0.8, shingle_words=5)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a ten-word n-gram of a benchmark item, or a whole shorter item."""
    return drop_contaminated(
        docs, table(spark, sf_dir, "benchmark"), *METADATA_COLUMNS, window=10
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and the terms that reveal them, keeping every document."""
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return (
        sanitise(docs, *METADATA_COLUMNS).withColumn("n_chars", n_chars).drop("spans")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence, treating null text as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan.

    Each stage writes ``<name>.parquet`` to ``output_dir``, which defaults to a new folder under the
    cluster's shared folder. The plan references the texts in ``pii.parquet``.
    """
    output_dir = output_dir or new_folder(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}.parquet")
        docs = table(spark, output_dir, name)
    return docs


def main() -> None:
    """Run the pipeline from the command line, or with spark-submit."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result of every stage")
    args = parser.parse_args()
    run_pipeline(build_session(), args.tables, args.output)


if __name__ == "__main__":
    main()
