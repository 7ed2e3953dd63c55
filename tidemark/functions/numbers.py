"""Numeric expressions. Missing values are always null; NaN and infinity are never written."""

from __future__ import annotations

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

_DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def is_finite(value: Column | str) -> Column:
    """Check whether `value` is finite. NaN is excluded because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def all_finite(columns: Iterable[Column | str]) -> Column:
    """Check whether all `columns` are finite."""
    return reduce(operator.and_, map(is_finite, columns))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), value)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal, or return null. A plain cast would accept `12d` and `inf`."""
    return when(text.rlike(_DECIMAL_PATTERN), finite(text.try_cast("double")))


def signed_sum(added: Iterable[str], subtracted: Iterable[str] = ()) -> Column:
    """Add, then subtract, the named columns from left to right. Non-finite results become null."""
    total = reduce(operator.add, map(col, added))
    return finite(reduce(operator.sub, map(col, subtracted), total))
