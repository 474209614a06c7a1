"""Web Mercator tile coordinates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_LATITUDE = 85

TILE_KEY_COLUMNS = ("zoom", "tile_x", "tile_y")


def in_map_bounds(lon: str = "lon", lat: str = "lat") -> Column:
    """Check whether a position is within the bounds of the tile grid."""
    return F.expr(f"{lon} >= -180 AND {lon} < 180 AND abs({lat}) <= {MAX_LATITUDE}")


def map_x_sql(lon: str) -> str:
    """Build SQL to project a longitude to a fraction of the map width, from the west edge."""
    return f"(({lon} + 180) / 360)"


def map_y_sql(lat: str) -> str:
    """Build SQL to project a latitude to a fraction of the map height, from the north edge."""
    return f"((1 - asinh(tan(radians({lat}))) / pi()) / 2)"


def position_to_tile(zoom: int, lon: str = "lon", lat: str = "lat") -> list[Column]:
    """Return the ``tile_x`` and ``tile_y`` columns for a position within the map bounds."""
    return [
        F.expr(f"int(floor({2**zoom} * {map_x_sql(lon)})) AS tile_x"),
        F.expr(f"int(floor({2**zoom} * {map_y_sql(lat)})) AS tile_y"),
    ]


def ancestor_tile(levels_up: str) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` of the tile ``levels_up`` zoom levels above the row's tile."""
    return {
        axis: F.expr(f"shiftright({axis}, {levels_up})")
        for axis in ("tile_x", "tile_y")
    }
