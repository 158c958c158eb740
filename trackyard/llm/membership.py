"""A set of 64-bit codes as a bit field of fixed size, to skip rows that cannot join.

The field never misses a code that was put in. It may let others through, so
an exact join always follows; the field only keeps most rows out of it. Its
size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of a field: 1 MB, and 131,072 rows to fetch at most.
FIELD_BITS = 1 << 23


def bit_field(codes: DataFrame, code: Column) -> np.ndarray:
    """Bit field of all values of ``code``, built by Spark and fetched as 64-bit words."""
    position = F.pmod(code, F.lit(FIELD_BITS))
    words = (
        codes.select(position.alias("position"))
        .groupBy(F.expr("position div 64").cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(position % 64 as int)))").alias("bits"))
        .toPandas()
    )
    field = np.zeros(FIELD_BITS // 64, np.int64)
    field[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return field.view(np.uint64)


def may_hold(field: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Whether each code may be in the field; false only for codes that are not."""
    position = codes.astype(np.uint64) & np.uint64(FIELD_BITS - 1)
    return (field[position >> np.uint64(6)] >> (position & np.uint64(63))) & np.uint64(1) == 1
