"""A classifier learned from sums that tasks can add up: naive Bayes over cells that are filled or not."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

# Added to both counts of a cell, so that a cell never seen filled does not rule a label out.
SMOOTHING = 1.0
# Rows whose cells are turned into numbers at once.
ROWS_AT_ONCE = 500


def filled_cells(rows: DataFrame, features: str = "features") -> DataFrame:
    """Replace each feature by whether it is above 0, which is all that the classifier looks at: a bit instead of eight bytes."""
    return rows.withColumn(features, F.transform(features, lambda x: x > 0))


def centre_bitmaps(rows: DataFrame, width: int, features: str = "features") -> DataFrame:
    """Move each row-major bitmap so that its filled cells balance around the middle; what leaves one side enters the other."""
    @F.pandas_udf(rows.schema[features].dataType)
    def centred(vectors: pd.Series) -> pd.Series:
        def move(vector: np.ndarray) -> np.ndarray:
            grid = np.reshape(vector, (-1, width))
            filled = np.argwhere(grid > 0)
            if not len(filled):
                return vector
            middle = (np.array(grid.shape) - 1) / 2
            return np.roll(grid, np.rint(middle - filled.mean(axis=0)).astype(int), axis=(0, 1)).ravel()

        return vectors.map(move)

    return rows.withColumn(features, centred(features))


def fit_cells(rows: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    """``label, rows, filled``: each label's number of rows and, per cell, how many of them have it above 0.

    The counts are partial sums of tasks, so any number of rows costs one small row per label and cell. Models of
    different inputs can be added up label by label.
    """
    cells = rows.select(label, F.posexplode(features).alias("cell", "value"))
    counted = cells.groupBy(label, "cell").agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").cast("double") > 0).alias("filled"))
    ordered = F.sort_array(F.collect_list(F.struct("cell", "filled")))
    return counted.groupBy(label).agg(F.max("rows").alias("rows"), ordered.getField("filled").alias("filled"))


def classify_cells(rows: DataFrame, model: DataFrame, label: str = "label", features: str = "features", out: str = "predicted") -> DataFrame:
    """Add the most probable label of the model to every row; null if the model is empty.

    The model has one row per label, so it is sent to all tasks. Equal features get equal labels, ties the smallest.
    """
    known = model.orderBy(label).collect()
    if not known:
        return rows.withColumn(out, F.lit(None).cast("int"))
    labels = np.array([r[label] for r in known])
    n, filled = np.array([[r["rows"]] for r in known], float), np.array([r["filled"] for r in known], float)
    share = (filled + SMOOTHING) / (n + 2 * SMOOTHING)
    weights = (np.log(share) - np.log(1 - share)).T
    start = np.log(n[:, 0] / n.sum()) + np.log(1 - share).sum(axis=1)

    @F.pandas_udf(IntegerType())
    def predict(vectors: pd.Series) -> pd.Series:
        found = [np.array([], int)]
        for at in range(0, len(vectors), ROWS_AT_ONCE):
            cells = np.stack(vectors.iloc[at:at + ROWS_AT_ONCE].to_list()) > 0
            # Rounded, as the last digits depend on which rows are multiplied together.
            found.append(labels[np.round(cells @ weights + start, 6).argmax(axis=1)])
        return pd.Series(np.concatenate(found), dtype="int32")

    return rows.withColumn(out, predict(features))
