"""Quality classifier: logistic regression on hashed word n-grams.

The weights are learned by follow-the-regularised-leader updates, one document
after another, and a text's score is the sparse dot product of its n-grams with
them. Punctuation counts as words, and a word that repeats the one before it is
read as a mark, so that templates and stuttering show whatever their words are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regimekit.llm.words import PUNCTUATED, hashed_words, mixed

BITS = 18
SAMPLE = 6000  # most documents of each label that are learned from
_REPEAT = np.uint64(0x5851F42D4C957F2D)


def features(words: np.ndarray) -> np.ndarray:
    """Indices of a text's one- and two-word features, repeated as often as they occur."""
    if not len(words):
        return np.zeros(0, np.int32)
    words = words.copy()
    words[1:][words[1:] == words[:-1]] = _REPEAT
    pairs = mixed(words[:-1] * np.uint64(3) + words[1:])
    return (np.concatenate([mixed(words), pairs]) >> np.uint64(64 - BITS)).astype(np.int32)


def counted(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of a text and their values: how often each occurs, over the square root of their number."""
    at, times = np.unique(found, return_counts=True)
    return at, (times / np.sqrt(max(len(found), 1))).astype(np.float32)


def _score(weights: np.ndarray, found: np.ndarray) -> float:
    """Probability of label 1: the mean feature weight, scaled by the square root of their number."""
    margin = weights[-1] + weights[found].sum() / np.sqrt(max(len(found), 1))
    return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def fit_ftrl(
    examples: list[tuple[np.ndarray, np.ndarray, int]], alpha: float = 0.3, beta: float = 1.0, l1: float = 0.02, l2: float = 1.0,
    passes: int = 3,
) -> np.ndarray:
    """Weights (the last is the bias) learned from (features, values, label) triples in their order.

    Labels weigh the same in total, however unequal their numbers. Without
    examples all weights are 0, which scores every text 0.5.
    """
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)
    counts = np.bincount([y for *_, y in examples], minlength=2)
    share = len(examples) / (2 * np.maximum(counts, 1))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    for _ in range(passes):
        for found, values, label in examples:
            at, x = np.append(found, 1 << BITS), np.append(values.astype(float), 1.0)
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -30, 30)))
            g = (p - label) * share[label] * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights(slice(None))


def _sampled(texts: DataFrame, labels: DataFrame, sample: int) -> list[tuple[np.ndarray, np.ndarray, int]]:
    """All features, their values and the label of at most about ``sample`` documents per label, in hashed order.

    Only ids meet all labels; the texts meet the few chosen ones, which are broadcast.
    """
    ids = texts.select("doc_id")
    counts = dict(labels.join(ids, "doc_id").groupBy("label").count().collect())
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, min(1.0, sample / count)).otherwise(share)
    order = F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id"), 11) / F.lit(float(2**53))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [counted(features(words)) for words in hashed_words(batch.column("text").to_pylist(), PUNCTUATED)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("at"), batch.column("label"),
                    pa.array([at for at, _ in found], pa.list_(pa.int32())), pa.array([x for _, x in found], pa.list_(pa.float32())),
                ],
                names=["at", "label", "found", "values"],
            )

    chosen = labels.withColumn("at", order).filter(F.col("at") < share).join(ids, "doc_id", "left_semi")
    rows = (
        texts.join(F.broadcast(chosen), "doc_id").select("at", "label", "text")
        .mapInArrow(run, "at double, label int, found array<int>, values array<float>").toArrow().sort_by("at")
    )
    return [
        (f.values.to_numpy(), x.values.to_numpy(), y.as_py())
        for f, x, y in zip(rows["found"], rows["values"], rows["label"])
    ]


def quality_scores(documents: DataFrame, labels: DataFrame, learn: Column, sample: int = SAMPLE) -> DataFrame:
    """``doc_id, score, predicted`` for every row of ``documents``, from its text alone.

    ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; other values are left
    out). Only documents for which ``learn`` is true are learned from, at most
    about ``sample`` of each label, but from the whole of their texts; a document
    with several labels counts once for each. ``score`` is the probability of quality 1;
    a null or empty text gets that of a text without words.
    """
    texts = documents.filter(learn).select("doc_id", "text")
    marks = labels.filter("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("label"))
    weights = documents.sparkSession.sparkContext.broadcast(
        fit_ftrl(_sampled(texts, marks, sample)).astype(np.float32)
    )

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        w = weights.value
        return pd.Series([_score(w, features(h)) for h in hashed_words(texts, PUNCTUATED)], dtype=float)

    return documents.select("doc_id", score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
