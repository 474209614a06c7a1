"""Global Hilbert curve index: rows with nearby index values are spatially close."""

from functools import cache

from pyspark.sql import DataFrame

# Number of bits of each coordinate encoded per step.
STEP_BITS = 4
STEP_VALUES = 1 << STEP_BITS

# Bit flags for the curve's orientation within a cell.
SWAPPED, MIRRORED = 1, 2


def _compute_curve_step(orientation: int, x: int, y: int) -> int:
    """Encode ``STEP_BITS`` bits of x and y as Hilbert digits followed by the next orientation."""
    digits = 0
    for bit in reversed(range(STEP_BITS)):
        x_bit, y_bit = (
            (value >> bit & 1) ^ bool(orientation & MIRRORED) for value in (x, y)
        )
        if orientation & SWAPPED:
            x_bit, y_bit = y_bit, x_bit
        digits = digits << 2 | (3 * x_bit) ^ y_bit
        if not y_bit:
            orientation ^= SWAPPED | MIRRORED * x_bit
    return digits << 2 | orientation


@cache
def _step_lookup_sql() -> str:
    """Return a lookup table for :func:`_compute_curve_step` as a quick-to-parse SQL array."""
    values = range(STEP_VALUES)
    steps = ",".join(
        str(_compute_curve_step(orientation, x, y))
        for orientation in range(4)
        for x in values
        for y in values
    )
    return f"CAST(split('{steps}', ',') AS ARRAY<BIGINT>)"


def with_curve_index(
    df: DataFrame, name: str, lon: str, lat: str, bits: int = 28
) -> DataFrame:
    """Add a column with each point's Hilbert index. Out-of-range coordinates are clamped.

    ``bits`` is the precision per axis and must be a multiple of ``STEP_BITS``: 16 resolves about
    600 metres and 28 about 15 centimetres. Each step is one array lookup in generated code.
    """

    def quantise(degrees: str) -> str:
        return f"int(least({2**bits - 1}D, greatest(0D, ({degrees} + 180) * {2**bits / 360}D)))"

    # Each step's column holds the accumulated digits, with the orientation in its two lowest bits.
    steps = {"_x": quantise(lon), "_y": quantise(lat)}
    state = "0L"
    for shift in range(bits - STEP_BITS, -1, -STEP_BITS):
        x, y = (
            f"shiftright({axis}, {shift}) & {STEP_VALUES - 1}" for axis in ("_x", "_y")
        )
        lookup_idx = f"shiftleft(shiftleft(int({state} & 3), {STEP_BITS}) | {x}, {STEP_BITS}) | {y}"
        prefix = f"shiftleft(shiftright({state}, 2), {2 * STEP_BITS + 2})"
        state = f"_above_{shift}"
        steps[state] = f"{prefix} | {_step_lookup_sql()}[{lookup_idx}]"
    columns = (f"{expr} AS {step}" for step, expr in steps.items())
    return df.selectExpr("*", *columns, f"shiftright({state}, 2) AS {name}").drop(
        *steps
    )
