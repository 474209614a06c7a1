"""Framing drawings as the protocol buffer messages of a vector tile (MVT 2.1)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from mapstead.functions import ragged
from mapstead.functions.batch import BINARY, LONG, arrow_struct_type
from mapstead.functions.portions import group_starts, split_batches_by_key

# Units along a tile's side.
EXTENT = 4096

# The keys of the fields of a tile, a layer, a feature and a value.
TILE_LAYER = b"\x1a"
LAYER_NAME = b"\x0a"
LAYER_FEATURE = b"\x12"
LAYER_KEY = b"\x1a"
LAYER_VALUE = b"\x22"
LAYER_EXTENT, LAYER_VERSION = b"\x28", b"\x78"
FEATURE_TAGS = b"\x12"
FEATURE_TYPE = b"\x18"
FEATURE_GEOMETRY = b"\x22"
VALUE_TEXT = b"\x0a"

FORMAT_VERSION = b"\x02"

PROPERTIES = ("id", "kind", "name")

ENCODED_FEATURES_TYPE = arrow_struct_type(drawings=LONG, vertices=LONG, encoded=BINARY)


def encode_varints(numbers: np.ndarray) -> pa.Array:
    """Each number below 2 ** 35 as bytes of seven bits, the lowest first."""
    size = 1 + np.searchsorted(128 ** np.arange(1, 5), numbers, "right")
    number, place = ragged.expand_ranges(np.zeros_like(size), size)
    data = numbers[number] >> 7 * place & 127 | 128 * (place < size[number] - 1)
    buffers = [
        None,
        pa.py_buffer(ragged.offsets(size)),
        pa.py_buffer(data.astype(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(numbers), buffers).cast(BINARY)


def concat_by_group(owner: np.ndarray, parts: pa.Array, count: int) -> pa.Array:
    """For each of ``count`` owners, its parts one after the other."""
    return pc.binary_join(ragged.list_array(owner, parts, count), b"")


def _concat(*parts: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*parts, b"")


def _encode_field(key: bytes, contents: pa.Array) -> pa.Array:
    """Each value as a field of its own: the key, the length, then the bytes."""
    contents = contents.cast(BINARY)
    return _concat(key, encode_varints(pc.binary_length(contents).to_numpy()), contents)


def _tags_and_values(
    layer: np.ndarray, features: pa.RecordBatch, first_value: np.ndarray
) -> tuple[pa.Array, pa.Array]:
    """Each feature's tags, and each layer's table of the distinct values that these point into."""
    texts = pa.concat_arrays([features[name] for name in PROPERTIES])
    key, feature = np.divmod(np.flatnonzero(texts.is_valid()), len(features))
    texts = texts.drop_null()
    same, first = ragged.factorize(
        layer[feature], texts.dictionary_encode().indices.to_numpy()
    )
    # Numbering by first use makes a layer's bytes independent of the rest of the batch.
    number, first = ragged.factorize(layer[feature], first[same])
    value_layer = layer[feature[first]]
    position = (
        number
        - np.searchsorted(value_layer, layer[feature])
        + first_value[layer[feature]]
    )
    values = _encode_field(LAYER_VALUE, _encode_field(VALUE_TEXT, texts.take(first)))
    return (
        concat_by_group(
            feature,
            _concat(encode_varints(key), encode_varints(position)),
            len(features),
        ),
        concat_by_group(value_layer, values, len(first_value)),
    )


def encoded_features(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """The ``key`` and a ``PART`` of a layer for each run of features with an equal key.

    Features are rows with ``PROPERTIES``, ``dimension``, ``commands`` and ``vertex_count``. Their
    distinct property values follow them, and take the layer's numbers from ``first_value`` on.
    """
    for features in split_batches_by_key(batches, key):
        starts = group_starts(features, key)
        sizes = np.diff(starts, append=len(features))
        layer = np.repeat(np.arange(len(starts)), sizes)
        tags, values = _tags_and_values(
            layer, features, features["first_value"].to_numpy()[starts]
        )
        messages = _concat(
            _encode_field(FEATURE_TAGS, tags),
            FEATURE_TYPE,
            encode_varints(features["dimension"].to_numpy() + 1),
            _encode_field(FEATURE_GEOMETRY, features["commands"]),
        )
        encoded = _concat(
            concat_by_group(layer, _encode_field(LAYER_FEATURE, messages), len(starts)),
            values,
        )
        vertices = np.add.reduceat(
            features["vertex_count"].to_numpy(), starts, dtype=np.int64
        )
        columns = [*features.select(key).take(starts).columns, sizes, vertices, encoded]
        yield pa.record_batch(columns, [*key, *ENCODED_FEATURES_TYPE.names])


def _varint_column(number: Column) -> Column:
    """Like :func:`varints`, for a column of integers."""
    rests = F.array(*(F.shiftright(number, 7 * place) for place in range(5)))
    rests = F.filter(rests, lambda rest, place: (rest > 0) | (place == 0))
    data = F.transform(
        rests, lambda rest: F.when(rest > 127, rest % 128 + 128).otherwise(rest)
    )
    return F.unhex(
        F.array_join(F.transform(data, lambda byte: F.lpad(F.hex(byte), 2, "0")), "")
    )


def encode_tile(name: str, features: str) -> Column:
    """A tile with one layer, from all its :func:`encoded_features` one after the other.

    A tile can be of any size, so it is framed without passing through Python.
    """
    keys = b"".join(_encode_field(LAYER_KEY, pa.array(PROPERTIES)).to_pylist())
    tail = keys + LAYER_EXTENT + encode_varints(np.array([EXTENT]))[0].as_py()
    head = F.concat(
        F.lit(LAYER_VERSION + FORMAT_VERSION + LAYER_NAME),
        _varint_column(F.octet_length(name)),
        F.col(name).cast("binary"),
    )
    size = F.octet_length(head) + F.octet_length(features) + len(tail)
    return F.concat(
        F.lit(TILE_LAYER), _varint_column(size), head, features, F.lit(tail)
    )
