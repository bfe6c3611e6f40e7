"""Finding personal data: emails, IP addresses, card numbers and phone numbers.

Fixed patterns with checks find the standard spellings. A linear-chain
conditional random field over the shapes of words finds further ones, such as
phone numbers without a country code: it is trained from a small table of
labelled sentences and decoded with the Viterbi algorithm. Every word it
labels has a digit, so only lines with one are decoded.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
OUTSIDE = len(KINDS)
Span = tuple[int, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"\S+")

# Invented sentences; the marked part of each is personal data of the given kind.
LABELLED = (
    ("call me on [(555) 010-4477] after six", "phone"),
    ("Phone: [555-010-2233]", "phone"),
    ("my number is [(212) 555-0188] or ask at the desk", "phone"),
    ("tel [020 7946 0123] on weekdays", "phone"),
    ("reach us at [0161 496 0456], room 12", "phone"),
    ("fax [303-555-0144] and mail", "phone"),
    ("text [07700 900123] for details", "phone"),
    ("ring [(415) 555-0101]", "phone"),
    ("the office, [617-555-0199], opens at 9", "phone"),
    ("mobile [07700 900456]", "phone"),
    ("charged to [4000.0000.0000.0002] last week", "card"),
    ("card [4111.1111.1111.1111] expires 12/27", "card"),
    ("pay with [5500.0000.0000.0004] today", "card"),
    ("host [2001:db8:0:1::42] did not answer", "ip"),
    ("from [2001:db8::8a2e:370:7334] to the server", "ip"),
    ("address [fe80::1ff:fe23:4567:890a] again", "ip"),
    ("it was sold in 2019 for 1,250 pounds", ""),
    ("between 10:30 and 11:45 on 3 May 2021", ""),
    ("version 2.10.3 fixes 14 errors", ""),
    ("order 8841022 has 3 items at 4.99 each", ""),
    ("chapter 12, pages 110-125, figure 3.2", ""),
    ("about 45,000 people in 1998-1999", ""),
    ("Licensed under the Apache License, Version 2.0.", ""),
    ("the code is 3f9a0c77be21d4 and the key 0x7fe2", ""),
    ("1234567812345678 units were counted", ""),
    ("item 9780306406157 is out of print", ""),
    ("on 2024-01-31 at 23:59:59 it ended", ""),
    ("a ratio of 3:1 or 0.75 (see table 4)", ""),
    ("ISO 9001:2015 and RFC 2616", ""),
    ("token = \"0a1b2c3d4e5f60718293a4b5c6d7e8f9\" here", ""),
    ("CC BY-NC 4.0. applies to all 12 parts", ""),
    ("7 of 10 agree, 2 do not and 1 is unsure", ""),
    ("built in 1887 (rebuilt 1954)", ""),
    ("scores were 555, 610 and 720 points", ""),
)


def _luhn(digits: str) -> bool:
    doubled = (int(d) * (1 + k % 2) for k, d in enumerate(reversed(digits)))
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(kind, start, end) of the standard spellings, by kind and place."""
    spans, done = [], 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((0, start, m.end()))
            done = m.end()
    if not _DIGIT.search(text):
        return spans
    spans += [(1, *m.span()) for m in _IP.finditer(text) if all(int(p[-9:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    spans += [(2, *m.span()) for m in _CARD.finditer(text) if 13 <= len(digits(m)) <= 19 and _luhn(digits(m))]
    return spans + [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(digits(m)) <= 15]


def _shape(word: str) -> str:
    """Digits as 9, letters as a or A; runs are shortened to four."""
    word = word.strip("\"'.,;!?")[:40]
    return re.sub(r"(.)\1{3,}", r"\1\1\1\1", re.sub("[0-9]", "9", re.sub(r"[^\W\d_A-Z]", "a", re.sub("[A-Z]", "A", word))))


def _features(words: Sequence[str]) -> list[list[str]]:
    """The features of each word of a line: its shape, the shapes beside it, its number of digits and the marks in it."""
    shapes = ["<", *map(_shape, words), ">"]
    rows = []
    for k, word in enumerate(words, 1):
        digits = len(_DIGIT.findall(word))
        marks = "".join(sorted(set(re.sub(r"[\w\"',;!?]", "", word.rstrip(".")))))
        rows.append(["", f"s={shapes[k]}", f"d={min(digits, 12)}", f"m={marks}", f"d={min(digits, 12)} m={marks}", f"p={shapes[k - 1]}|{shapes[k]}", f"n={shapes[k]}|{shapes[k + 1]}"])
    return rows


@dataclass
class WordChain:
    """Scores of each feature for each label, and of each label after another."""

    numbers: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray

    def scores(self, words: Sequence[str]) -> np.ndarray:
        """(words, labels). Words without a digit can only be outside."""
        scores = np.zeros((len(words), OUTSIDE + 1))
        for k, row in enumerate(_features(words)):
            scores[k] = self.emission[[self.numbers[f] for f in row if f in self.numbers]].sum(axis=0)
            if not _DIGIT.search(words[k]):
                scores[k, :OUTSIDE] = -1e6
        return scores

    def decode(self, lines: list[np.ndarray]) -> list[np.ndarray]:
        """The best labels of each line, all lines of a batch a word at a time."""
        if not lines:
            return []
        sizes = np.array([len(x) for x in lines])
        padded = np.zeros((len(lines), sizes.max(), OUTSIDE + 1))
        for k, x in enumerate(lines):
            padded[k, : len(x)] = x
        best, back = padded[:, 0], np.zeros(padded.shape, np.int64)
        for t in range(1, padded.shape[1]):
            paths = best[:, :, None] + self.transition
            back[:, t] = np.where((t < sizes)[:, None], paths.argmax(axis=1), np.arange(OUTSIDE + 1))
            best = np.where((t < sizes)[:, None], paths.max(axis=1) + padded[:, t], best)
        labels = np.zeros(padded.shape[:2], np.int64)
        labels[:, -1] = best.argmax(axis=1)
        for t in range(padded.shape[1] - 1, 0, -1):
            labels[:, t - 1] = back[np.arange(len(lines)), t, labels[:, t]]
        return [row[:n] for row, n in zip(labels, sizes, strict=True)]


def train(labelled: Sequence[tuple[str, str]] = LABELLED, rounds: int = 60, rate: float = 0.2, shrink: float = 0.002) -> WordChain:
    """Fit the chain to sentences with one marked part each, by gradient steps on their likelihood."""
    sentences = []
    for sentence, kind in labelled:
        words, labels, inside = [], [], False
        for word in sentence.split():
            inside = inside or word.startswith("[")
            labels.append(KINDS.index(kind) if inside else OUTSIDE)
            inside = inside and "]" not in word
            words.append(word.replace("[", "").replace("]", ""))
        sentences.append((words, _features(words), np.array(labels)))
    numbers: dict[str, int] = {}
    for _, rows, _ in sentences:
        for row in rows:
            for feature in row:
                numbers.setdefault(feature, len(numbers))
    chain = WordChain(numbers, np.zeros((len(numbers), OUTSIDE + 1)), np.zeros((OUTSIDE + 1, OUTSIDE + 1)))
    for _ in range(rounds):
        for words, rows, labels in sentences:
            scores, step = chain.scores(words), chain.transition
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, len(words)):
                ahead[t] += np.logaddexp.reduce(ahead[t - 1][:, None] + step, axis=0)
            for t in range(len(words) - 2, -1, -1):
                behind[t] = np.logaddexp.reduce(step + scores[t + 1] + behind[t + 1], axis=1)
            total = np.logaddexp.reduce(ahead[-1])
            wrong = np.eye(OUTSIDE + 1)[labels] - np.exp(ahead + behind - total)
            for t, row in enumerate(rows):
                chain.emission[[numbers[f] for f in row]] += rate * wrong[t]
            slope = np.zeros_like(step)
            for t in range(1, len(words)):
                slope[labels[t - 1], labels[t]] += 1
                slope -= np.exp(ahead[t - 1][:, None] + step + scores[t] + behind[t] - total)
            chain.transition += rate * slope
        chain.emission *= 1 - shrink
        chain.transition *= 1 - shrink
    return chain


def chain_spans(chain: WordChain, texts: Sequence[str]) -> list[list[Span]]:
    """(kind, start, end) of what the chain labels in each text; neighbours with one label are one span."""
    lines = []
    for k, text in enumerate(texts):
        if _DIGIT.search(text):
            at = 0
            for line in text.split("\n"):
                if _DIGIT.search(line):
                    lines.append((k, at, list(_WORD.finditer(line))))
                at += len(line) + 1
    lines.sort(key=lambda x: len(x[2]))
    found: list[list[Span]] = [[] for _ in texts]
    start = 0
    while start < len(lines):
        # Lines of similar length are decoded together; very long ones alone.
        end = start + max(1, min(256, 200_000 // len(lines[min(start + 255, len(lines) - 1)][2])))
        part = lines[start:end]
        for (k, at, words), labels in zip(part, chain.decode([chain.scores([m[0] for m in w]) for _, _, w in part]), strict=True):
            for t in np.flatnonzero(labels != OUTSIDE):
                left, right = words[t].span()
                left += len(words[t][0]) - len(words[t][0].lstrip("\"'.,;!?"))
                right -= len(words[t][0]) - len(words[t][0].rstrip("\"'.,;!?"))
                if t and labels[t - 1] == labels[t] and found[k] and found[k][-1][0] == labels[t]:
                    left = found[k].pop()[1] - at
                found[k].append((int(labels[t]), at + left, at + right))
        start = end
    return found


def personal_data(text: Column, chain: WordChain | None = None) -> Column:
    """A struct of n_email, n_ip, n_card, n_phone, base_sha256 and spans for each text.

    The counts and the checksum are those of the fixed patterns. `spans` lists
    them as kind:start:end, in characters and with the end exclusive, with the
    chain's further spans, which never overlap them. Missing texts are empty;
    malformed bytes count as replacement characters.
    """
    chain = chain or train()
    written = lambda spans: ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))

    @F.pandas_udf("n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")
    def find(texts: pd.Series) -> pd.DataFrame:
        texts = [t or "" for t in texts]
        rows = []
        for text_spans, more in zip(map(pattern_spans, texts), chain_spans(chain, texts), strict=True):
            counts = [sum(s[0] == k for s in text_spans) for k in range(len(KINDS))]
            new = [s for s in more if all(s[2] <= a or b <= s[1] for _, a, b in text_spans)]
            rows.append((*counts, hashlib.sha256(written(text_spans).encode()).hexdigest(), written(text_spans + new)))
        return pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return find.asNondeterministic()(F.make_valid_utf8(text))
