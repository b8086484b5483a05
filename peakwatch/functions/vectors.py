"""Linear algebra between many short vectors, stored as array columns, and one small matrix."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from peakwatch.functions.numeric import ColumnOrName


def scale_vector(vector: ColumnOrName, factor: Column | float) -> Column:
    """Multiply the vector by a scalar."""
    return F.transform(vector, lambda element: element * factor)


def multiply_by_matrix(vector: ColumnOrName, matrix: np.ndarray) -> Column:
    """Multiply the row vector by a matrix."""

    @F.pandas_udf("array<double>")
    def multiply(vectors: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(vectors) @ matrix))

    return multiply(vector)


def gram_matrix(df: DataFrame, vector: Column, dim: int) -> np.ndarray:
    """Compute the ``dim`` x ``dim`` Gram matrix: the sum of each vector's self outer product."""

    def partition_gram(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((dim, dim))
        for batch in batches:
            block = np.stack(batch["vector"])
            total += block.T @ block
        yield pd.DataFrame({"cell": np.arange(total.size), "value": total.ravel()})

    partial_df = df.select(vector.alias("vector")).mapInPandas(
        partition_gram, "cell long, value double"
    )
    cells = partial_df.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(dim * dim)
    gram[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return gram.reshape(dim, dim)
