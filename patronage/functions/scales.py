"""Log scaling for long-tailed measures that can be positive or negative."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_log(col_name: str) -> Column:
    """Apply the order-preserving transform ``sign(x) * ln(1 + |x|)`` to a numeric column."""
    value = F.col(col_name).cast("double")
    return F.signum(value) * F.log1p(F.abs(value))
