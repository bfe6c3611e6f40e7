"""Text tests on descriptions."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_ascii_digits(c: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return c.rlike(r"^[0-9]+\z")


def ascii_digits(c: Column) -> Column:
    """Every ASCII digit of the text, in order; '' for NULL or digit-free text."""
    return F.coalesce(F.regexp_replace(c, "[^0-9]", ""), F.lit(""))


def read_terms(terms: DataFrame, column: str = "term") -> list[str]:
    """The distinct non-NULL terms of a vocabulary table, sorted."""
    return sorted(r[0] for r in terms.select(column).filter(F.col(column).isNotNull()).distinct().collect())


def contains_any_term(text: Column, terms: list[str]) -> Column:
    """True when `text` contains any of `terms` as a substring.

    One plain substring search per term over a literal list, which ends at the
    first hit and works for a vocabulary of any size.
    """
    if not terms:
        return F.lit(False)
    return F.when(text.isNotNull(), F.exists(F.lit(terms), lambda term: F.contains(text, term)))


def _word_char(ch: str) -> bool:
    category = unicodedata.category(ch)
    return category.startswith("L") or category == "Nd"


def _java_quote(term: str) -> str:
    return "\\Q" + term.replace("\\E", "\\E\\\\E\\Q") + "\\E"


_WORD_CHAR = r"[\p{L}\p{Nd}]"


def whole_word_pattern(terms: list[str]) -> str:
    """One Java regular expression matching any term as a whole word or phrase.

    No letter or digit may touch the term on either side; a term without letters
    and digits (such as '?') matches anywhere. Terms are quoted literally. The pattern is a literal, so Spark compiles it once.
    """
    pieces = []
    for term in terms:
        wordy = any(map(_word_char, term))
        before = f"(?<!{_WORD_CHAR})" if wordy else ""
        after = f"(?!{_WORD_CHAR})" if wordy else ""
        pieces.append(before + _java_quote(term) + after)
    return "|".join(pieces) if pieces else "(?!)"
