"""What the vector operators share: which vectors take part, and vectors as matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """(_id, _vector as doubles) of every row whose vector is whole.

    Missing and empty vectors, vectors that hold NULL, NaN or an infinite
    component, and vectors of another length than most (of equally frequent
    lengths, the greatest counts) are left out. Rows that repeat an id stay.
    """
    number = F.col("_vector")
    rows = vectors.select(F.col(id_column).alias("_id"), F.col(vector_column).cast("array<double>").alias("_vector"))
    rows = rows.where(F.forall(number, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & (F.size(number) > 0))
    lengths = rows.groupBy(F.size(number).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    most = lengths.first()
    return rows.where(F.size(number) == (most.length if most else 0))


def matrix(column: pd.Series) -> np.ndarray:
    """A column of vectors of one length as the rows of a matrix."""
    return np.array(column.tolist(), np.float64)
