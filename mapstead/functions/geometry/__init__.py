"""Arrow UDFs for WKB geometry, which is opaque to Spark SQL.

Each UDF is vectorised over an Arrow batch with one feature, or one candidate pair, per row.
Selecting, grouping and sorting rows is left to the operators.

Geometry is planar, in degrees. A shape includes its boundary, and polygon interiors follow the
even-odd rule. A geometry is *usable* if it is well-formed, non-empty and within lon/lat range.

``wkb`` decodes a batch into the flat arrays of ``shapes``, and ``segments`` provides exact
predicates on them. Jobs call the functions in ``describe`` (single geometries), ``relate`` and
``overlay`` (pairs), and ``pieces``, ``repair``, ``rings``, ``simplify`` and ``tiling`` (geometry
construction).
"""
