"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mapstead.functions.ragged import indices_to_mask, offsets, expand_ranges
from mapstead.llm.corpus import deduplicate_documents
from mapstead.llm.text import Texts, binary_column, chunks

CHUNK_BYTES = 1 << 21

# A task clears its cache of token ids per word once the cache exceeds this size.
WORD_CACHE_BYTES = 1 << 25

# Maximum number of words per tokenizer call.
WORDS_PER_CALL = 512

_WORD_IDS_SCHEMA = pa.schema({"word": pa.string(), "ids": pa.list_(pa.uint32())})


def resolve_tokenizer_path(
    name: str = "byte_bpe_50k.json", directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _flatten_ids(encodings: Iterator[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(encodings), np.uint32)


class _TextEncoder:
    """Encodes texts with any tokenizer."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them."""
        strings = texts.fill_null("").to_pylist()
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in strings
        ]
        return _flatten_ids(encoded), offsets([len(ids) for ids in encoded])


def _word_bounds(texts: Texts) -> np.ndarray:
    """Return the byte offsets where a byte-level tokenizer always splits, regardless of context.

    It splits at whitespace after a visible character, after a single line feed, and at a comma or
    period after an ASCII letter. Non-ASCII whitespace has the UTF-8 lead byte C2 or E1 to E3, so
    characters with those lead bytes are never treated as visible.
    """
    padded = np.pad(texts.data, (3, 1))
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    current = padded[3:]
    after_visible = (prev1 > ord(" ")) & (prev2 != 0xC2) & (prev3 - 0xE1 > 2)
    is_visible = (current > ord(" ")) & (current != 0xC2) & (current - 0xE1 > 2)
    is_line_end = after_visible & (current == ord("\n"))
    after_letter = (prev1 | 0x20) - ord("a") < 26
    is_boundary = is_line_end | after_visible & (current == ord(" "))
    is_boundary |= after_letter & ((current == ord(",")) | (current == ord(".")))
    is_boundary[1:] |= is_line_end[:-1] & is_visible[1:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


class _CachingWordEncoder(_TextEncoder):
    """Produces the same ids as ``_TextEncoder`` several times faster by caching them per word."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self.remembered: list[pa.RecordBatch] = []

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether the tokenizer splits at ``_word_bounds`` and leaves the text unmodified."""
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and all(
                token["content"].isascii()
                and set(token["content"]).isdisjoint(" \n,.")
                and not (token["lstrip"] or token["rstrip"])
                for token in config["added_tokens"]
            )
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = Texts.of(texts)
        word_offsets = _word_bounds(texts)
        words = (
            binary_column(texts.data, word_offsets)
            .view(pa.string())
            .dictionary_encode()
        )
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, texts.bounds)],
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words in the cache, tokenizing any cache misses."""
        if sum(batch.nbytes for batch in self.remembered) > WORD_CACHE_BYTES:
            self.remembered = []
        cache = pa.Table.from_batches(self.remembered, _WORD_IDS_SCHEMA)
        hit_idx = pc.index_in(cache["word"], words)
        cached_ids = cache["ids"].filter(hit_idx.is_valid())
        hit_idx = hit_idx.drop_null().to_numpy()
        miss_idx = np.flatnonzero(~indices_to_mask(hit_idx, len(words)))
        self.remembered.append(self._encode(words.take(miss_idx)))
        ids = pa.concat_arrays([*cached_ids.chunks, self.remembered[-1]["ids"]])
        return ids.take(np.argsort(np.append(hit_idx, miss_idx)))

    def _encode(self, words: pa.Array) -> pa.RecordBatch:
        encode = partial(
            self.tokenizer.encode_batch_fast,
            is_pretokenized=True,
            add_special_tokens=False,
        )
        batches = (
            words.slice(i, WORDS_PER_CALL) for i in range(0, len(words), WORDS_PER_CALL)
        )
        ids = _flatten_ids(encode([batch.to_pylist()])[0].ids for batch in batches)
        id_offsets = np.searchsorted(
            offsets(self.token_bytes[ids]), Texts.of(words).bounds
        )
        return pa.record_batch(
            [words, pa.ListArray.from_arrays(id_offsets, ids)], _WORD_IDS_SCHEMA
        )


def _encode_pieces(
    batches: Iterator[pa.RecordBatch], new_encoder: partial, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for documents in chunks(batches, CHUNK_BYTES):
        encoder = encoder or new_encoder()
        ids, doc_offsets = encoder(documents["text"])
        # Otherwise Arrow retains the word table's memory for the lifetime of the worker.
        pa.default_memory_pool().release_unused()
        doc_lengths = np.diff(doc_offsets).astype(np.int64) + 1
        row_idx, piece_idx = expand_ranges(
            np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
        )
        ends = (doc_lengths[row_idx] - 1) % capacity + 1 + piece_idx * capacity
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"].take(row_idx),
                "piece": piece_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": binary_column(
                    np.insert(ids, doc_offsets[1:], end_id), offsets(lengths)
                ),
            }
        )


def token_pieces(
    documents_df: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, the 0-based ``piece`` index, its ``start`` offset in the document, its
    ``length`` and its ``ids`` as little-endian uint32 values. Only a document's first piece can be
    shorter than ``capacity``. A null or empty text produces one piece containing only ``end_id``.

    Rows with a null id are dropped and the rest are deduplicated by id. Other columns are ignored.
    Empty input produces empty output. The tokenizer file is read once, on the driver.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_cls = (
        _CachingWordEncoder
        if _CachingWordEncoder.suits(tokenizer_json)
        else _TextEncoder
    )
    encode_partition = partial(
        _encode_pieces,
        new_encoder=partial(encoder_cls, tokenizer_json),
        capacity=capacity,
        end_id=end_id,
    )
    return deduplicate_documents(documents_df).mapInArrow(
        encode_partition, "doc_id long, piece int, start long, length long, ids binary"
    )
