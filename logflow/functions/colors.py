"""Color palette generation for legends."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit, lpad, pmod

# Legend palette: hues spaced by the golden ratio conjugate, with fixed saturation and value.
HUE_STEP = 0.618033988749895
SATURATION = 0.95
VALUE = 0.95


def hsv_to_hex(hue: Column, saturation: float, value: float) -> Column:
    """Convert HSV to ``RRGGBB``, with hue on a 0-1 scale. Channels are truncated, not rounded."""

    def compute_channel(phase: int) -> Column:
        sector = (hue * 6 + phase) % 6
        ramp = greatest(least(sector, 4 - sector, lit(1.0)), lit(0.0))
        return floor(value * (1 - saturation * ramp) * 255)

    return lpad(
        F.hex(
            compute_channel(5) * 65536 + compute_channel(3) * 256 + compute_channel(1)
        ),
        6,
        "0",
    )


def palette_color(index: Column, start_hue: float = 0.0) -> Column:
    """Return the color for the legend key at the given 1-based index."""
    return hsv_to_hex(pmod(index * HUE_STEP + start_hue, lit(1.0)), SATURATION, VALUE)
