"""Hash keys built from attribute values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL attribute in the hashed key text, so that NULL
# and '' give different keys.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols: str) -> Column:
    """Lower-case hex MD5 of the attribute values as text joined by '-'.

    NULL values are written as ``NULL_KEY_TEXT``. Decimals print with their
    full scale (a zero latitude is ``0.00000000``), which needs ANSI mode on.
    The joined text is ambiguous when values contain '-': ``('a-b', 'c')`` and
    ``('a', 'b-c')`` give the same key, which the key checks report.
    """
    parts = [F.coalesce(F.col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
