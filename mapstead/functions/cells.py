"""Hierarchical square grid that provides the join keys for spatial joins.

Each level's cells are a quarter as wide as those of the level above. Widths are powers of two, so
coordinates map to cells without rounding error. A box is assigned to the finest level whose cells
are at least as wide as the box, where it intersects at most four cells.
"""

SPLIT_FACTOR = 4
ROOT_DEGREES = 512.0

# Cells of the finest level are about 200 metres high, the size of a city block.
FINEST_LEVEL = 9

# Level assigned to points and to boxes much smaller than the finest cell.
POINT_LEVEL = FINEST_LEVEL + 1

LEVELS = range(POINT_LEVEL + 1)


def width(level):
    """Return the cell width in degrees for a level or an array of levels."""
    return ROOT_DEGREES / SPLIT_FACTOR**level


def extent_sql(box: str) -> str:
    """Return SQL for the length of a valid box's longer side."""
    return f"greatest(double({box}.xmax) - {box}.xmin, double({box}.ymax) - {box}.ymin)"


def level_sql(box: str, max_level: int) -> str:
    """Return SQL for the grid level of a valid box, capped at ``max_level``."""
    clamped = (
        f"least({ROOT_DEGREES}D, greatest({extent_sql(box)}, {width(max_level) / 2}D))"
    )
    return f"int(log({SPLIT_FACTOR}D, {ROOT_DEGREES}D / {clamped}))"


def cell_sql(coordinate: str, level: int = FINEST_LEVEL) -> str:
    """Return SQL for a coordinate's grid column or row. Values outside the grid are clamped."""
    clamped = (
        f"least({ROOT_DEGREES / 2}D, greatest({-ROOT_DEGREES / 2}D, {coordinate}))"
    )
    return f"floor({clamped} * {1 / width(level)}D)"


def parent_cell_sql(finest_cell: str, level: str) -> str:
    """Return SQL that maps a finest-level grid column or row to its ancestor at ``level``."""
    return f"shiftright({finest_cell}, shiftleft({FINEST_LEVEL} - {level}, 1))"


def partition_key_sql(lon: str, lat: str, level: int) -> str:
    """Return SQL that hashes a point's cell into a partition key to co-locate nearby rows."""
    return f"hash({cell_sql(lon, level)}, {cell_sql(lat, level)})"
