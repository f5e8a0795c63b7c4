"""Customer id normalisation for the consent registry.

The registry stores the customer number without the ``CUST_`` prefix,
sometimes padded, sometimes not, sometimes with stray spaces.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CUSTOMER_PREFIX = "CUST_"
ID_DIGITS = 6


def prefixed_id(raw: Column) -> Column:
    """Trim spaces and add the prefix; ``42`` becomes ``CUST_42``. NULL stays NULL."""
    return F.concat(F.lit(CUSTOMER_PREFIX), F.trim(raw))


def padded_id(raw: Column, width: int = ID_DIGITS) -> Column:
    """Trim, left-pad with zeros to ``width`` (never truncate), add the prefix.

    ``lpad`` alone would cut ``1234567`` to six characters, so longer values
    are kept whole.
    """
    value = F.trim(raw)
    padded = F.when(F.length(value) < width, F.lpad(value, width, "0")).otherwise(value)
    return F.concat(F.lit(CUSTOMER_PREFIX), padded)
