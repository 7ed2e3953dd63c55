"""Unit and currency conversions. All amounts are normalized to millions of US dollars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lower, try_divide, when

from tidemark.functions.numbers import finite

# Multiplier to millions for each scale keyword in a units description. The first match is used.
MILLIONS_PER_UNIT = {"billions": 1000.0, "millions": 1.0, "thousands": 0.001}

# The Bank of Japan reports in units of 100 million yen.
MILLIONS_PER_YEN_LOT = 100.0


def units_multiplier(units: Column) -> Column:
    """Return the factor that converts `units` to millions, or null for an unrecognized scale."""
    units_lower = lower(units)
    return coalesce(
        *(
            when(units_lower.contains(scale), factor)
            for scale, factor in MILLIONS_PER_UNIT.items()
        )
    )


def euros_to_usd(eur_millions: str, usd_per_eur: str) -> Column:
    """Convert EUR millions to USD millions."""
    return finite(col(eur_millions) * col(usd_per_eur))


def yen_to_usd(jpy_100_millions: str, jpy_per_usd: str) -> Column:
    """Convert units of 100 million JPY to USD millions. A zero exchange rate returns null."""
    return finite(try_divide(col(jpy_100_millions) * MILLIONS_PER_YEN_LOT, jpy_per_usd))
