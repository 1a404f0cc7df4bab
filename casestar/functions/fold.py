"""Unicode case folding as a vectorized (Arrow-batched) pandas UDF.

Spark's ``lower`` is not full case folding (German sharp s, for example, folds
to 'ss'); Python's ``str.casefold`` is.  Used only on short name columns.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def casefold(names: pd.Series) -> pd.Series:
    return names.str.casefold()
