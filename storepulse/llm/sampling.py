"""Deterministic bottom-k sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefilter_bottom_k(df: DataFrame, num_rows: int, k: int) -> DataFrame:
    """Reduce ``num_rows`` rows to a few times ``k``, keeping those with the lowest ``lot`` (a uniform 64-bit key)."""
    fraction = (4 * k + 100) / max(num_rows, 1)
    return df.filter(F.col("lot") <= min(int(fraction * 2**64) - 2**63, 2**63 - 1))


def sample_bottom_k(df: DataFrame, num_rows: int, k: int) -> DataFrame:
    """Return the ``k`` rows with the lowest ``lot``. Prefiltering avoids sending ``k`` rows from every task."""
    return prefilter_bottom_k(df, num_rows, k).orderBy("lot").limit(k)
