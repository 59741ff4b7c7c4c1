"""What the vector operators share: which vectors count, and how Arrow columns become arrays."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def stacked(column: pd.Series) -> np.ndarray:
    """A column of equally long arrays as one matrix in double precision."""
    return np.stack(column.to_list()).astype(np.float64)
