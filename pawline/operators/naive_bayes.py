"""Multinomial naive Bayes over non-negative feature vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit(examples: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Labels in code-point order, with each one's base score and weights, from (label, features).

    One keyed sum of vectors, combined before the shuffle, is all that it takes. A
    class of n examples whose values add up to s starts at ln(n + 1), and position
    j weighs ln((s_j + 1) / (sum of s + width)).
    """
    sums = (examples.groupBy("label").agg(F.count("*").alias("n"), Summarizer.sum(array_to_vector("features")).alias("s"))
            .select("label", "n", vector_to_array("s").alias("s")).collect())
    rows = sorted(sums, key=lambda r: r["label"].encode("utf-8"))
    if not rows:
        return [], np.zeros(0), np.zeros((0, 0))
    total = np.array([r["s"] for r in rows])
    weights = np.log((total + 1) / (total.sum(axis=1, keepdims=True) + total.shape[1]))
    return [r["label"] for r in rows], np.log([r["n"] + 1 for r in rows]), weights


def classify(examples: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """(id, label, predicted) for (id, label, features): the class with the greatest
    score, the first of several; null if the model knows none. Negative values are an error."""
    sent = examples.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        labels, base, weights = sent.value
        for batch in batches:
            found = [None] * batch.num_rows
            if labels and batch.num_rows:
                x = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
                if (x < 0).any():
                    raise ValueError("naive Bayes takes no negative values")
                found = [labels[i] for i in (x @ weights.T + base).argmax(axis=1)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found, pa.string())],
                                             ["id", "label", "predicted"])

    return examples.select("id", "label", "features").mapInArrow(score, "id string, label string, predicted string")
