"""Bounding box literals and predicates on bounding box columns.

A box column is a struct with the fields in ``BBOX_FIELDS``. The predicates are plain comparisons,
so those against a literal are pushed down to the Parquet reader.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

BBOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")


class Box(NamedTuple):
    """A rectangle in degrees, with inclusive bounds."""

    xmin: float
    ymin: float
    xmax: float
    ymax: float

    @property
    def sql(self) -> str:
        """The box as a SQL struct literal, for use in place of a column name."""
        return box_sql(*(f"double('{float(bound)}')" for bound in self))


def box_sql(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Return SQL that builds a box struct from four expressions."""
    return (
        f"named_struct('xmin', {xmin}, 'ymin', {ymin}, 'xmax', {xmax}, 'ymax', {ymax})"
    )


# Box struct built from the four top-level bounds columns of an ingested table.
FLAT_BOX_SQL = box_sql(*BBOX_FIELDS)

# Zero-extent box built from the ``lon`` and ``lat`` columns.
POINT_BOX_SQL = box_sql("lon", "lat", "lon", "lat")


def intersects(a: str, b: str) -> Column:
    """Check whether two valid boxes overlap or touch."""
    return F.expr(
        f"{a}.xmax >= {b}.xmin AND {a}.xmin <= {b}.xmax "
        f"AND {a}.ymax >= {b}.ymin AND {a}.ymin <= {b}.ymax"
    )


def intersects_unvalidated(box: str, window: str) -> Column:
    """Apply :func:`intersects` to a possibly invalid box. Null or NaN bounds never match."""
    return intersects(box, window) & F.expr(
        f"NOT isnan({box}.xmax) AND NOT isnan({box}.ymax)"
    )


def contains(outer: str, inner: str, tolerance: float = 0.0) -> Column:
    """Check whether ``outer`` contains ``inner``, allowing ``tolerance`` on each side."""
    min_checks = (
        f"{inner}.{field} >= {outer}.{field} - {tolerance}D"
        for field in ("xmin", "ymin")
    )
    max_checks = (
        f"{inner}.{field} <= {outer}.{field} + {tolerance}D"
        for field in ("xmax", "ymax")
    )
    return F.expr(" AND ".join((*min_checks, *max_checks)))


def is_complete(box: str) -> Column:
    """Check that none of the four bounds is null or NaN. Never returns null."""
    condition = " AND ".join(f"{box}.{field} <= double('inf')" for field in BBOX_FIELDS)
    return F.expr(f"coalesce({condition}, false)")


def is_finite(box: str) -> Column:
    """Check that all four bounds are finite. Never returns null."""
    condition = " AND ".join(
        f"abs({box}.{field}) < double('inf')" for field in BBOX_FIELDS
    )
    return F.expr(f"coalesce({condition}, false)")


def is_ordered(box: str) -> Column:
    """Check that min <= max on both axes."""
    return F.expr(f"{box}.xmin <= {box}.xmax AND {box}.ymin <= {box}.ymax")


def is_valid(box: str) -> Column:
    """Check that a box is finite and ordered. Never returns null."""
    return is_finite(box) & is_ordered(box)


def to_columns(box: str) -> list[Column]:
    """Return the bounds as four columns, losslessly cast to double."""
    return [F.expr(f"double({box}.{field}) AS {field}") for field in BBOX_FIELDS]


def centre_columns(box: str) -> list[Column]:
    """Return the box centre as ``lon`` and ``lat`` columns."""
    return [
        F.expr(f"(double({box}.xmin) + {box}.xmax) / 2 AS lon"),
        F.expr(f"(double({box}.ymin) + {box}.ymax) / 2 AS lat"),
    ]


def bounds_aggregates(box: str = FLAT_BOX_SQL) -> list[Column]:
    """Return aggregate expressions for a group's overall bounding box, as four double columns."""
    return [
        F.expr(f"{field[1:]}(double({box}.{field})) AS {field}")
        for field in BBOX_FIELDS
    ]
