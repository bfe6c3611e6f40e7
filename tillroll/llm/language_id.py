"""Language identification by error-correcting output codes.

Each language has a codeword of bits. For every bit, a logistic classifier
over byte triples tells the languages with a one from those with a zero. A
text gets the language whose codeword its predicted bits fit best, where each
bit counts by the classifier's loss, so a few wrong bits do no harm.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_features import LETTERS_SIZE, collected, letters

UNKNOWN = "und"


def codewords(languages: int) -> np.ndarray:
    """(languages, bits) of -1 and 1. Up to six languages get every different split; more get random, well-spread splits."""
    if languages < 2:
        return np.ones((languages, 0))
    if languages <= 6:
        splits = [(1, *s) for s in product((1, -1), repeat=languages - 1)]
        return np.array([s for s in splits if -1 in s]).T
    random, best = np.random.default_rng(7), None
    for _ in range(200):
        code = random.choice([-1, 1], (languages, 6 * int(np.ceil(np.log2(languages)))))
        code = code[:, np.abs(code.sum(axis=0)) < languages]
        apart = (code[:, None] != code[None]).sum(axis=2)[~np.eye(languages, dtype=bool)].min()
        if best is None or apart > best[0]:
            best = apart, code
    return best[1]


def _logistic(x: np.ndarray, targets: np.ndarray, steps: int = 400, rate: float = 0.05, shrink: float = 1e-4) -> np.ndarray:
    """Weights of one logistic classifier for each column of -1 / 1 targets, by gradient descent with adaptive steps."""
    weights = np.zeros((x.shape[1], targets.shape[1]))
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    for t in range(1, steps + 1):
        slope = -x.T @ (targets / (1 + np.exp(np.clip(targets * (x @ weights), -30, 30)))) / len(x) + shrink * weights
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return weights


def _with_constant(x: np.ndarray) -> np.ndarray:
    """Features on a scale near one, and a last column of ones."""
    return np.hstack([x * np.sqrt(x.shape[1]), np.ones((len(x), 1))])


@dataclass
class LanguageCodes:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray

    def shares(self, features: np.ndarray) -> np.ndarray:
        """(texts, languages): how well each codeword fits, as shares that add up to 1."""
        margins = _with_constant(features) @ self.weights
        loss = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)
        fit = np.exp(loss.min(axis=1, keepdims=True) - loss)
        return fit / fit.sum(axis=1, keepdims=True)


def fit(docs: DataFrame, texts_each: int = 750, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageCodes:
    """Learn the languages of `docs` from at most `texts_each` documents of each, chosen by a hash of their id.

    So a rare language is learned as well as a common one. Rows that repeat an
    id in one language count as one document. Null languages and texts are ignored.
    """
    known = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"), F.col(lang_column).alias("_lang"))
    known = known.where("_lang is not null and _text is not null")
    order = Window.partitionBy("_lang").orderBy(F.xxhash64("_id"), "_id")
    chosen = known.select("_id", "_lang").distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= texts_each)
    x, y = collected(known.join(F.broadcast(chosen), ["_id", "_lang"]), "_text", "_lang", letters)
    languages = sorted(set(y))
    code = codewords(len(languages))
    if not code.size:
        return LanguageCodes(languages, code, np.zeros((LETTERS_SIZE + 1, code.shape[1])))
    targets = code[[languages.index(lang) for lang in y]]
    return LanguageCodes(languages, code, _logistic(_with_constant(x), targets))


def language(model: LanguageCodes, text: Column, clear: float = 0.6) -> Column:
    """A struct of lang, score and ambiguous for each text.

    `score` is the best language's share of the fit and `ambiguous` says that
    it is under `clear`. Missing texts and texts without a letter are of
    unknown language with score 0, and so is everything if no language was
    learned.
    """

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for start in range(0, len(texts), 512):
            part = list(texts[start : start + 512])
            shares = model.shares(np.stack([letters(t or b"") for t in part])) if model.languages else None
            for k, t in enumerate(part):
                if shares is None or not any(map(str.isalpha, (t or b"").decode("utf-8", "replace"))):
                    rows.append((UNKNOWN, 0.0, True))
                else:
                    best = int(shares[k].argmax())
                    rows.append((model.languages[best], float(shares[k, best]), bool(shares[k, best] < clear)))
        return pd.DataFrame(rows, columns=["lang", "score", "ambiguous"])

    return predict.asNondeterministic()(text.cast("binary"))
