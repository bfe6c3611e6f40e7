"""Fixed-size features of whole texts, computed from their bytes without splitting them into Python objects."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Features = Callable[[bytes], np.ndarray]


def _classes() -> np.ndarray:
    """The class of each byte: 0 letters a-z and bytes of longer characters, 1 A-Z, 2 digits, 3 space, 4 controls, then each mark."""
    table = np.zeros(256, np.int64)
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    for c in range(128):
        kind = 2 if chr(c).isdigit() else 3 if c == 32 else 4
        table[c] = 5 + marks.index(c) if c in marks else (0 if chr(c).islower() else 1) if chr(c).isalpha() else kind
    return table


CLASS_OF = _classes()
CLASSES = int(CLASS_OF.max()) + 1
STYLE_SIZE = CLASSES * CLASSES + 2


def style(text: bytes) -> np.ndarray:
    """How a text is written, in any language: square roots of the shares of class pairs, of words seen before and of words said twice running."""
    counts = np.zeros(STYLE_SIZE, np.float32)
    kinds = CLASS_OF[np.frombuffer(text, np.uint8)]
    if len(kinds) > 1:
        counts[:-2] = np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=STYLE_SIZE - 2) / (len(kinds) - 1)
    words = text.split()
    if words:
        counts[-2] = 1 - len(set(words)) / len(words)
        counts[-1] = sum(map(bytes.__eq__, words, words[1:])) / len(words)
    return np.sqrt(counts)


LETTERS_SIZE = 2048


def letters(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed byte triples, with A-Z lower-cased."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(LETTERS_SIZE, np.float32)
    triple = (b[:-2] << np.uint32(16)) | (b[1:-1] << np.uint32(8)) | b[2:]
    at = (triple * np.uint32(2654435761)) >> np.uint32(21)
    return np.sqrt(np.bincount(at, minlength=LETTERS_SIZE) / len(at)).astype(np.float32)


def collected(rows: DataFrame, text_column: str, label_column: str, features: Features) -> tuple[np.ndarray, list]:
    """The features and labels of `rows`, whose number the caller has bounded, in a fixed order."""

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t or b"").astype(np.float16).tobytes() for t in texts])

    found = rows.select(packed(F.col(text_column).cast("binary")).alias("x"), F.col(label_column).alias("y")).collect()
    found.sort(key=lambda r: (bytes(r["x"]), r["y"]))
    if not found:
        return np.zeros((0, len(features(b""))), np.float32), []
    return np.stack([np.frombuffer(r["x"], np.float16) for r in found]).astype(np.float32), [r["y"] for r in found]
