"""The return flag of an order from all of its return rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The one value that marks a returned order; compared byte for byte.
RETURNED = "Yes"


def combined_return_flag(flag: str = "return_flag") -> Column:
    """Aggregate: 'Yes' if any row holds exactly 'Yes', else the greatest non-null value."""
    any_yes = F.max((F.col(flag) == F.lit(RETURNED)).cast("int")) == F.lit(1)
    return F.when(any_yes, F.lit(RETURNED)).otherwise(F.max(flag))


def is_returned(flag: str = "return_flag") -> Column:
    """True only for exactly 'Yes' ('yes', 'Yes ' and 'Y' do not count)."""
    return F.coalesce(F.col(flag) == F.lit(RETURNED), F.lit(False))
