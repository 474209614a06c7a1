"""Small test corpora. All text, including any personal data, is synthetic."""

import os
import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "spans",
    "score",
    "kept",
    "count",
    "found",
    "group",
    "node",
    "positions",
    "word",
    "learn",
    "length",
    "size",
    "key",
    "host",
    "best",
    "matches",
    "term",
    "start",
    "digest",
    "ids",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É ß 語 😀\x00\xa0é",
    "\ufeffone\x0btwo\x0cthree\x1cfour",
]


def lower(text):
    return (text or "").translate(str.maketrans(UPPER, UPPER.lower()))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text, width=5):
    words = split_words(lower(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def random_words(seed, count, vocabulary=5000):
    """Return a list of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [f"{rng.choice('wWé')}{rng.randrange(vocabulary)}" for _ in range(count)]


def with_edge_case_rows(texts):
    """Return rows with sparse random IDs and added edge cases, plus the expected text per ID."""
    ids = random.Random(0).sample(
        range(-50, 10**12, 997), len(texts) + len(EDGE_CASE_TEXTS)
    )
    texts_by_id = dict(zip(ids, [*texts, *EDGE_CASE_TEXTS]))
    duplicate_rows = [
        (ids[0], texts[0]),
        (ids[0], None),
        (ids[1], texts[1][:-1]),
        (None, texts[0]),
    ]
    return [*texts_by_id.items(), *duplicate_rows], texts_by_id


def make_documents_df(spark, rows):
    """Build a three-partition DataFrame of (doc_id, text), plus columns that test name collisions."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(["clash"] * len(ids), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def collect_by_doc_id(df):
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def sample_folder(scale_factor="sf0.01"):
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def sample_rows(table_name):
    return pq.read_table(f"{sample_folder()}/{table_name}.parquet").to_pylist()


def sample_texts():
    return {row["doc_id"]: row["text"] for row in sample_rows("documents")}
