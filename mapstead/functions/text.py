"""Name normalization and timestamp parsing for free-text columns."""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from mapstead.functions.batch import arrow_batch_udf

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]"

# An ISO 8601 date, or a date and time with optional fractional seconds and a required time zone.
TIMESTAMP_PATTERN = rf"\A{_DATE_PATTERN}(?:T{_TIME_PATTERN}:[0-5][0-9](?:\.[0-9]+)?(?:Z|[+-]{_TIME_PATTERN}))?\z"


@arrow_batch_udf(pa.string())
def normalized_name(names: pa.Array) -> pa.Array:
    """Normalize to NFC, lowercase, and collapse and trim whitespace. Blank names become null.

    Uses a UDF because Spark has no Unicode normalization. Each distinct name is processed once
    per batch.
    """
    encoded = names.dictionary_encode()
    normalized = [
        " ".join(unicodedata.normalize("NFC", name).lower().split()) or None
        for name in encoded.dictionary.to_pylist()
    ]
    return pa.array(normalized, pa.string()).take(encoded.indices)


def parse_timestamp(column: str) -> Column:
    """Parse strings matching ``TIMESTAMP_PATTERN``, else return null. Date-only values use UTC."""
    local_time = F.expr(f"""try_cast(
            IF(length({column}) = 10, {column} || 'T00:00:00Z',
               IF(endswith({column}, 'Z'), {column}, left({column}, length({column}) - 6) || 'Z'))
            AS TIMESTAMP)""")
    utc_offset = F.expr(
        f"""IF(length({column}) = 10 OR endswith({column}, 'Z'), INTERVAL '0:0' HOUR TO MINUTE,
               try_cast(right({column}, 6) AS INTERVAL HOUR TO MINUTE))"""
    )
    return F.when(F.col(column).rlike(TIMESTAMP_PATTERN), local_time - utc_offset)
