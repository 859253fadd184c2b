"""A text quality classifier learned from trusted positives and unlabelled text."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from strata.llm.words import hash_share, map_texts, text_blocks

#: Byte shares, and the five measures added by ``text_features``.
N_FEATURES = 256 + 5


def text_features(text: bytes) -> np.ndarray:
    """What a text is made of: the share of each byte value, its length, and how much its words and lines repeat."""
    if not text:
        return np.zeros(N_FEATURES, np.float32)
    words, lines = text.split(), text.split(b"\n")
    shares = np.sqrt(np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text))
    more = [np.log1p(len(text)), np.log1p(len(words)), len(text) / (1 + len(words)) / (8 + len(text) / (1 + len(words))),
            len(set(words)) / max(1, len(words)), len(set(lines)) / len(lines)]
    return np.concatenate([shares, more]).astype(np.float32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class QualityModel:
    """A network with one hidden layer over scaled text features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def margins(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        w, b, v, c = self.weights
        hidden = np.maximum(x @ w + b, 0)
        return x, hidden, hidden @ v + c

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.margins(features)[2])

    @classmethod
    def learn(cls, positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, epochs: int = 60,
              rate: float = 0.003, decay: float = 1e-4) -> QualityModel:
        """Minimise the non-negative unbiased risk of positive-unlabelled learning with the logistic loss.

        The risk of taking negatives for positives is that of the unlabelled rows less ``prior`` times that of the
        positives. When a batch makes it negative, which only overfitting can, the step is taken the other way.
        """
        rng = np.random.default_rng(0)
        model = cls(unlabelled.mean(axis=0), unlabelled.std(axis=0) + 1e-3, [
            rng.normal(0, (2 / N_FEATURES) ** 0.5, (N_FEATURES, hidden)), np.zeros(hidden),
            rng.normal(0, hidden ** -0.5, hidden), np.full(1, np.log(prior / (1 - prior)))])
        moments, step, batches = [(0.0, 0.0)] * 4, 0, max(1, len(unlabelled) // 512)
        for _ in range(epochs):
            p, u = rng.permutation(len(positive)), rng.permutation(len(unlabelled))
            for own_p, own_u in zip(np.array_split(p, batches), np.array_split(u, batches)):
                if not len(own_p):
                    own_p = p[:1]
                rows = np.concatenate([positive[own_p], unlabelled[own_u]])
                x, h, margin = model.margins(rows)
                chance, n = sigmoid(margin), len(own_p)
                loss = np.logaddexp(0, margin)
                negative = loss[n:].mean() - prior * loss[:n].mean()
                slope = np.concatenate([-prior * chance[:n] / n, chance[n:] / (len(rows) - n)])
                if negative < 0:
                    slope = -slope
                else:
                    slope[:n] -= prior * (1 - chance[:n]) / n
                back = np.outer(slope, model.weights[2]) * (h > 0)
                slopes = [x.T @ back, back.sum(axis=0), h.T @ slope, np.array([slope.sum()])]
                step += 1
                for k, slope in enumerate(slopes):
                    slope = slope + decay * model.weights[k]
                    first, second = moments[k]
                    first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
                    moments[k] = first, second
                    model.weights[k] = model.weights[k] - rate * (first / (1 - 0.9 ** step)) / (
                        np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
        return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_docs: int = 8000) -> QualityModel | None:
    """Learn what good text looks like from ``labels`` (``doc_id``, ``quality`` 0 or 1) and unlabelled documents.

    About ``sample_docs`` documents labelled 1 are the trusted positives, and about twice as many without any label the
    unlabelled text, both drawn by a hash of the id. Labels of 0 serve only to estimate the class prior, the share of 1
    among all labels. NULL labels count as none. Without a positive there is no model (None), which finds no fault.
    """
    labels = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality")
    good, total = labels.agg(F.count_if(F.col("quality") == 1), F.count("*")).first()
    rest = docs.select("doc_id").count() - total
    if not good:
        return None
    prior = min(max(good / total, 0.01), 0.99)
    chosen = docs.select("doc_id").join(labels, "doc_id", "left").where(
        F.when(F.col("quality") == 1, hash_share("doc_id", 6) < sample_docs / good)
        .when(F.col("quality").isNull(), hash_share("doc_id", 6) < 2 * sample_docs / max(rest, 1)))
    # the sample has a bounded number of ids
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def run(batches):
        for block, texts in text_blocks(batches):
            rows = [text_features(text).tobytes() for text in texts]
            yield pa.RecordBatch.from_arrays([block.column(0), block.column("quality"), pa.array(rows, pa.binary())],
                                             names=["doc_id", "quality", "features"])

    table = map_texts(sample, run, "quality int, features binary", more=("quality",)).toArrow()
    features = np.frombuffer(b"".join(table["features"].to_pylist()), np.float32).reshape(-1, N_FEATURES)
    trusted = table["quality"].is_valid().to_numpy()
    unlabelled = features[~trusted] if (~trusted).sum() >= 10 else features
    return QualityModel.learn(features[trusted], unlabelled, prior)


def score_quality(docs: DataFrame, model: QualityModel | None, threshold: float = 0.7, id_column: str = "doc_id") -> DataFrame:
    """How likely every whole text is to be of good quality.

    Returns the id column, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on), a row for each row of
    ``docs``. NULL and empty texts are scored as texts without content. Without a model all texts have score 1.
    """
    if model is None:
        return docs.select(id_column, F.lit(1.0).alias("score"), F.lit(1).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for block, texts in text_blocks(batches):
            score = shared.value.score(np.stack([text_features(text) for text in texts]))
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(score.astype(np.float64)), pa.array((score >= threshold).astype(np.int32))],
                names=[id_column, "score", "predicted"])

    return map_texts(docs, run, "score double, predicted int", id_column)
