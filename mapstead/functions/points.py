"""Reading WKB points with built-in functions, so that point layers never leave the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapstead.functions.batch import with_struct_fields

POINT_BYTES = 21

# Byte order mark and type code of a little-endian and of a big-endian point.
POINT_HEADERS = "X'0101000000', X'0000000001'"


def is_valid_position(lon: str = "lon", lat: str = "lat") -> Column:
    """Whether a position is within range. Null and NaN are not."""
    return F.expr(f"{lon} BETWEEN -180 AND 180 AND {lat} BETWEEN -90 AND 90")


def wrap_coordinates(rows: DataFrame) -> DataFrame:
    """Bring any finite ``lon`` and ``lat`` into range, keeping their position on the sphere."""
    turned = "pmod(lat + 90, 360)"
    lon = f"pmod(lon + IF({turned} > 180, 0, 180), 360) - 180"
    in_range = F.expr(f"struct({lon} AS lon, 90 - abs({turned} - 180) AS lat)")
    position = F.when(is_valid_position(), F.struct("lon", "lat")).otherwise(in_range)
    return rows.select(*rows.drop("lon", "lat").columns, F.inline(F.array(position)))


def _read_bits_sql(geometry: str, position: int) -> str:
    """The eight bytes from ``position`` of a point as one integer; null for other geometry."""
    backwards = ", ".join(
        f"substring({geometry}, {position + i}, 1)" for i in reversed(range(8))
    )
    return f"""
        CASE WHEN length({geometry}) = {POINT_BYTES}
                  AND substring({geometry}, 1, 5) IN ({POINT_HEADERS})
        THEN bigint(conv(hex(IF(substring({geometry}, 1, 1) = X'01',
                                concat({backwards}),
                                substring({geometry}, {position}, 8))), 16, -10)) END"""


def _bits_to_double_sql(bits: str) -> str:
    """The IEEE 754 number with these bits, exactly. NaN comes out as an infinity."""
    exponent = f"(shiftright({bits}, 52) & 2047)"
    significand = f"(({bits} & {2**52 - 1}) + IF({exponent} = 0, 0, {2**52}))"
    return f"IF({bits} < 0, -1, 1) * {significand} * pow(2, greatest({exponent}, 1) - 1075)"


def with_position(features: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Add ``lon`` and ``lat`` of well-formed points, null for all other geometry."""
    bits = f"struct({_read_bits_sql(geometry, 6)} AS _x_bits, {_read_bits_sql(geometry, 14)} AS _y_bits)"
    position = f"struct({_bits_to_double_sql('_x_bits')} AS lon, {_bits_to_double_sql('_y_bits')} AS lat)"
    decoded = with_struct_fields(
        with_struct_fields(features, F.expr(bits)), F.expr(position)
    )
    return decoded.drop("_x_bits", "_y_bits")


def extract_valid_points(features: DataFrame) -> DataFrame:
    """The features whose geometry is a point on the globe, with ``lon`` and ``lat`` instead."""
    return with_position(features).where(is_valid_position()).drop("geometry")
