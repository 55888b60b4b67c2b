"""What the text classifiers share: bounding what they learn from, and descending a gradient."""

from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, log2, pmod, xxhash64

from tallyplate.sources import materialize

_SPLITS = 16


def labelled_sample(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """`doc_id`, `text` and `label` of at most `max_rows` documents, drawn evenly and repeatably.

    Null ids and labels are left out. An id that comes twice counts once, with its highest label
    and its last text in sort order. Only the drawn labels move, so the documents stay in place.
    """
    labelled = (
        labels.select("doc_id", col("label").cast("int"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    luck = 1 / (xxhash64("doc_id") + 2.0**63 + 1)
    drawn = top_rows(materialize(labelled, "labels"), luck, "doc_id", max_rows)
    examples = documents.select("doc_id", "text").join(broadcast(drawn), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))


def top_rows(
    rows: DataFrame, weight: Column, tie_breaker: str, count: int
) -> DataFrame:
    """So many rows with the highest positive weight. Pass stored rows, as they are read twice.

    A plain top-k would send that many rows from every partition to one task. Counting the rows in
    bands of weight first shows which of them need not be sent at all.
    """
    band = floor(4 * log2(weight))
    sizes = sorted(rows.groupBy(band).count().collect(), reverse=True)
    reached = zip(sizes, accumulate(size for _, size in sizes))
    needed = next(
        (band >= lowest for (lowest, _), total in reached if total >= count), lit(True)
    )
    return rows.where(needed).orderBy(weight.desc(), tie_breaker).limit(count)


def heaviest_within(
    rows: DataFrame, weight: str, key: str, budget: int, size: Column | int = 1
) -> tuple[DataFrame, bool]:
    """About the heaviest stored rows, whose sizes sum to `budget` at most; and if they are all.

    Rows are taken in whole bands of weight, each split by key, so that none has to be sorted.
    """
    band = floor(4 * log2(weight)) * _SPLITS + pmod(xxhash64(key), lit(_SPLITS))
    sizes = sorted(rows.groupBy(band).agg(F.sum(lit(size))).collect(), reverse=True)
    reached = zip(sizes, accumulate(total for _, total in sizes))
    beyond = next((number for (number, _), total in reached if total > budget), None)
    return (rows, True) if beyond is None else (rows.where(band > beyond), False)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """The logistic function, without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def descend(
    parameters: Sequence[np.ndarray],
    gradients: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Move the parameters in place by Adam (Kingma and Ba, 2015), at a rate that falls to zero."""
    means = [np.zeros_like(parameter) for parameter in parameters]
    squares = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, steps + 1):
        pace = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for parameter, gradient, mean, square in zip(
            parameters, gradients(), means, squares
        ):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient**2 - square)
            parameter -= pace * mean / (np.sqrt(square) + 1e-8)
