"""Scoring documents by the quality labels of the labelled documents they resemble most.

Texts become vectors in a latent space: shares of character-class pairs,
weighted by rarity and reduced to the main directions of a labelled sample. A
document's score is the vote of its nearest labelled neighbours, each weighted
by its cosine similarity. The labelled vectors are few and of bounded number,
so every document is compared with all of them, a block at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_features import collected, style

BLOCK = 512


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class NeighbourVote:
    """The labelled vectors, the way into their space, and how many neighbours vote."""

    weights: np.ndarray
    basis: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, features: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among the nearest neighbours; the share of all labels where nothing is similar."""
        scores = np.full(len(features), self.labels.mean() if len(self.labels) else 0.5)
        for start in range(0, len(features) if len(self.labels) else 0, BLOCK):
            near = _unit(features[start : start + BLOCK] * self.weights @ self.basis) @ self.vectors.T
            k = min(self.neighbours, near.shape[1])
            at = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, at, axis=1), 0)
            total = weight.sum(axis=1)
            vote = (weight * self.labels[at]).sum(axis=1) / np.maximum(total, 1e-9)
            scores[start : start + BLOCK] = np.where(total > 1e-6, vote, scores[start : start + BLOCK])
        return np.clip(scores, 0, 1)


def fit(
    docs: DataFrame, labels: DataFrame, most_labelled: int = 4000, dimensions: int = 48, neighbours: int = 15,
    id_column: str = "doc_id", text_column: str = "text",
) -> NeighbourVote:
    """Learn from `labels` (id, label 0 or 1), of which at most `most_labelled` are used, chosen by a hash of their id.

    Null labels are ignored, and so are labels of documents that do not exist.
    Without any label every score is a half.
    """
    chosen = labels.toDF("_id", "_label").where("_id is not null and _label is not null")
    chosen = chosen.orderBy(F.xxhash64("_id"), "_id").limit(most_labelled)
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(F.broadcast(chosen), "_id")
    x, y = collected(rows, "_text", "_label", style)
    weights = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + 1
    weighted = _unit(x * weights)
    _, _, basis = np.linalg.svd(weighted.T @ weighted) if len(x) else (0, 0, np.eye(x.shape[1]))
    basis = basis[:dimensions].T.astype(np.float32)
    return NeighbourVote(weights, basis, _unit(x * weights @ basis), np.array(y, np.float32), neighbours)


def quality(model: NeighbourVote, text: Column) -> Column:
    """The score of each text from 0 to 1; a missing text counts as empty."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        parts = [np.stack([style(t or b"") for t in texts[i : i + BLOCK]]) for i in range(0, len(texts), BLOCK)]
        return pd.Series(np.concatenate([model.scores(p) for p in parts]) if parts else [], dtype="float64")

    # Not repeated by the optimizer where both a filter and the result use it.
    return score.asNondeterministic()(text.cast("binary"))
