"""SQL fragments shared by the DuckDB queries that define the jobs' expected results."""

from mapstead.functions.boxes import BBOX_FIELDS, Box
from mapstead.model.layers import LAYERS


def is_valid_box(bbox: str) -> str:
    """Build a predicate that checks the bbox is finite, with min <= max on both axes."""
    is_finite = " AND ".join(f"isfinite({bbox}.{field})" for field in BBOX_FIELDS)
    return (
        f"({is_finite} AND {bbox}.xmin <= {bbox}.xmax AND {bbox}.ymin <= {bbox}.ymax)"
    )


def overlaps_window(bbox: str, window: Box | str) -> str:
    """Build the four range comparisons that test a bbox against a query window, rejecting NaN."""
    bounds = (
        window
        if isinstance(window, Box)
        else [f"{window}.{field}" for field in BBOX_FIELDS]
    )
    west, south, east, north = bounds
    return (
        f"({bbox}.xmax >= {west} AND {bbox}.xmin <= {east} AND {bbox}.ymax >= {south} "
        f"AND {bbox}.ymin <= {north} AND NOT isnan({bbox}.xmax) AND NOT isnan({bbox}.ymax))"
    )


def flat_box_columns(bbox: str) -> str:
    """Build a select list that flattens the bbox into four double columns."""
    return ", ".join(f"{bbox}.{field}::DOUBLE AS {field}" for field in BBOX_FIELDS)


def box_centre(bbox: str) -> str:
    """Build a select list with the bbox centre as ``lon`` and ``lat``."""
    lon, lat = (f"({bbox}.{axis}min::DOUBLE + {bbox}.{axis}max) / 2" for axis in "xy")
    return f"{lon} AS lon, {lat} AS lat"


def all_features(columns: str) -> str:
    """Build a subquery of ``layer``, ``id`` and ``columns`` from each layer, deduplicated by id."""
    layer_queries = (
        f"SELECT DISTINCT ON (id) '{layer.name}' AS layer, id, {columns} FROM raw_{layer.name}"
        for layer in LAYERS
    )
    return f"({' UNION ALL '.join(layer_queries)})"
