"""A text quality classifier: naive Bayes weights under a linear support vector machine.

A text is described by which n-grams it holds: runs of three bytes, and repeats of one to
six words that follow each other three times. Each indicator is scaled by the log ratio of
its smoothed frequencies in good and bad texts; on these, a linear model with hinge loss is
fitted by dual coordinate descent. A sigmoid fitted on texts that the model has not seen
turns its margin into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.llm.shingles import word_hashes

#: Labelled texts that a model is fitted on at most, chosen by a hash of doc_id.
SAMPLE = 12_000
#: Indicators: byte trigrams hashed to 16 bits, then the word repeats.
TRIGRAMS, REPEATS = 1 << 16, 6
#: Documents with at least this probability of being good are accepted.
ACCEPT = 0.7


def indicators(text: bytes) -> np.ndarray:
    """The n-grams that occur in a text, as sorted distinct numbers."""
    seen = np.zeros(TRIGRAMS + REPEATS, dtype=bool)
    for at in range(0, len(text), 1 << 20):  # a long text piece by piece
        b = np.frombuffer(text, np.uint8, min(len(text) - at, (1 << 20) + 2), at).astype(np.uint32)
        if len(b) > 2:
            gram = b[:-2] | b[1:-1] << 8 | b[2:] << 16
            seen[(gram * np.uint32(2654435761)) >> 16] = True
    words = word_hashes(text)
    for k in range(1, REPEATS + 1):
        if len(words) >= 3 * k:
            same = np.concatenate([[0], np.cumsum(words[k:] == words[:-k])])
            seen[TRIGRAMS + k - 1] = bool((same[2 * k:] - same[:-2 * k] == 2 * k).any())
    return np.flatnonzero(seen)


@dataclass(frozen=True)
class QualityModel:
    """Weights of the indicators, the intercept, and the sigmoid's slope and offset."""

    weights: np.ndarray
    intercept: float
    slope: float
    offset: float

    def score(self, text: bytes) -> float:
        """Probability that a text is good."""
        return float(1 / (1 + np.exp(-self.slope * self._margin(indicators(text)) - self.offset)))

    def _margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum() / np.sqrt(len(found) + 1) + self.intercept)


def fit_model(features: list[np.ndarray], labels: np.ndarray, penalty: float = 1.0, passes: int = 12, seed: int = 0) -> QualityModel:
    """Fit on indicators and labels (1 good, 0 bad). Every fifth text only sets the sigmoid.

    With labels of one kind, or none, the model gives every text the share of good ones
    (0.5 without labels).
    """
    held = np.arange(len(labels)) % 5 == 4
    fitted, size = np.flatnonzero(~held), TRIGRAMS + REPEATS
    if len(np.unique(labels[fitted])) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(np.zeros(size), 0.0, 0.0, float(np.log(share / (1 - share))))
    counts = np.ones((2, size))
    for i in fitted:
        counts[int(labels[i]), features[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    sign = np.where(labels == 1, 1.0, -1.0)
    bound = penalty * np.where(labels == 1, 1.0, (labels == 1).sum() / max((labels == 0).sum(), 1))
    x = [ratio[f] / np.sqrt(len(f) + 1) for f in features]
    norm = np.array([v @ v + 1 for v in x])
    weights, intercept, alpha, rng = np.zeros(size), 0.0, np.zeros(len(labels)), np.random.default_rng(seed)
    for _ in range(passes):
        for i in rng.permutation(fitted):
            gradient = sign[i] * (x[i] @ weights[features[i]] + intercept) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), bound[i])
            step, alpha[i] = (new - alpha[i]) * sign[i], new
            if step:
                weights[features[i]] += step * x[i]
                intercept += step
    model = QualityModel(weights * ratio, intercept, 1.0, 0.0)
    margins = np.array([model._margin(features[i]) for i in np.flatnonzero(held)])
    slope, offset = _sigmoid(margins, labels[held])
    return QualityModel(model.weights, intercept, slope, offset)


def _sigmoid(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit to smoothed labels, by Newton's method."""
    good = labels.sum()
    aim = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, beta = np.column_stack([margins, np.ones(len(margins))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-3 * np.eye(2), x.T @ (aim - p) - 1e-3 * beta)
    return max(float(beta[0]), 0.0), float(beta[1])


def train(docs: DataFrame, labels: DataFrame, chosen: Column | None = None, sample: int = SAMPLE) -> QualityModel:
    """Fit on at most ``sample`` documents that ``labels`` (doc_id, quality) marks.

    ``chosen`` is a condition on the labels' doc_id. Labels that are null or contradict
    each other are left out.
    """
    marked = (labels.where("doc_id is not null and quality is not null").where(F.lit(True) if chosen is None else chosen)
              .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
              .where("quality = other").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text")).join(F.broadcast(marked), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [indicators(t.as_py()).astype("<u4").tobytes() for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["quality"], pa.array(found, pa.binary())], ["doc_id", "quality", "found"])

    kind = dict(texts.dtypes)["quality"]
    rows = sorted(texts.select("doc_id", "quality", "text").mapInArrow(describe, f"doc_id long, quality {kind}, found binary").collect())
    return fit_model([np.frombuffer(r[2], "<u4") for r in rows], np.array([int(r[1]) for r in rows], dtype=np.int64))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the score of each whole text in a first column ``score``.

    Null and empty texts are scored as texts without n-grams. All columns of ``docs``
    follow in a struct ``row``, so that none can clash.
    """
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))

    @F.pandas_udf("double")
    def score(texts):
        return texts.map(lambda t: model.score(t or b""))

    return rows.select(score(F.coalesce(F.col("row.text"), F.lit("")).cast("binary")).alias("score"), "row")


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """The documents that a model trained on ``labels`` accepts, with the columns of ``docs``."""
    return score_documents(docs, train(docs, labels)).where(F.col("score") >= accept).select("row.*")
