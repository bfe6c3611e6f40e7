"""Quality rules learned from labelled documents, as an ordered list of readable conditions.

Each rule is a conjunction of thresholds on statistics of a text, such as
`symbol_share > 0.2 and mean_word < 7`, and rejects what it covers. Rules are
found one after another (sequential covering): a rule grows by the threshold
that separates the labels best, loses conditions that do not help on documents
set aside, and the next rule is learned from what is left. The table of
statistics stays distributed; learning only sees counts per feature and bin.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.expressions import let
from tillroll.llm.saved import saved

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
BINS = 32
FEATURES = ("n_words", "mean_word", "symbol_share", "upper_share", "mark_share", "dup_line_share", "repeat_share")


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of eight that occurs at least twice in the text."""

    def covered(windows: Column) -> Column:
        def starts(sorted_windows: Column) -> Column:
            same = lambda w, k: F.coalesce(w["h"] == F.get(sorted_windows, k)["h"], F.lit(False))
            marked = F.transform(sorted_windows, lambda w, k: F.when(same(w, k - 1) | same(w, k + 1), w["i"]))
            return F.sort_array(F.filter(marked, lambda i: i.isNotNull()))

        listed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        first = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        add = lambda s, i: F.struct(i.alias("last"), (s["total"] + F.least(F.lit(WINDOW), i - s["last"])).alias("total"))
        return F.aggregate(let(listed, starts), first, add)["total"]

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    counted = let(hashes, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(counted)


def text_statistics(text: Column) -> Column:
    """A struct of counts over a whole text; a missing text counts as empty.

    n_words, word_chars (characters in words), n_symbols (of `#*$%&|<>`),
    n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words, n_upper (A-Z), n_marks (`!` and `?`) and n_lines.
    """
    text = F.coalesce(text, F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words"),
    )
    of_lines = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")
    )
    return F.struct(
        let(words, of_words).alias("words"),
        let(lines, of_lines).alias("lines"),
        count(r"[#*$%&|<>]").alias("n_symbols"),
        count("[A-Z]").alias("n_upper"),
        count("[!?]").alias("n_marks"),
    )


def document_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, counts, features) of every document; shares of nothing are 0."""
    counted = docs.select(F.col(id_column), text_statistics(F.col(text_column)).alias("s"))
    counted = counted.select(id_column, "s.words.*", "s.lines.*", "s.n_symbols", "s.n_upper", "s.n_marks")
    share = lambda a, b: F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(0.0)
    return counted.withColumns(
        {
            "mean_word": share("word_chars", "n_words"),
            "symbol_share": share("n_symbols", "word_chars"),
            "upper_share": share("n_upper", "word_chars"),
            "mark_share": share("n_marks", "word_chars"),
            "dup_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
        }
    )


@dataclass(frozen=True)
class Condition:
    """`feature` above or, if not `above`, at most `threshold`."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.feature).cast("double")
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    column = F.lit(True)
    for condition in rule:
        column = column & condition.column()
    return column


def decision(rules: list[Rule]) -> Column:
    """The number (from 1) of the first rule that covers a row of statistics, or null."""
    column = F.lit(None).cast("int")
    for k in range(len(rules), 0, -1):
        column = F.when(covers(rules[k - 1]), k).otherwise(column)
    return column


def _labels(rows: DataFrame) -> tuple[int, int]:
    """How many rows are bad and how many good."""
    return tuple(x or 0 for x in rows.agg(F.sum("bad"), F.sum(1 - F.col("bad"))).first())


def _best_threshold(rows: DataFrame, cuts: dict[str, list[float]], bad: int, good: int) -> tuple[float, Condition] | None:
    """The condition with the highest information gain for rejecting, from counts per feature and bin."""
    below = lambda f: F.filter(F.array(*map(F.lit, cuts[f])), lambda cut: cut < F.col(f).cast("double"))
    binned = [
        F.struct(F.lit(f).alias("feature"), F.size(below(f)).alias("bin"))
        for f in FEATURES
        if cuts[f]
    ]
    counts = rows.select("bad", F.explode(F.array(*binned)).alias("b")).groupBy("b.feature", "b.bin")
    found = counts.agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()
    best = None
    for feature in FEATURES:
        bins = {r["bin"]: (r["bad"], r["good"]) for r in found if r["feature"] == feature}
        low_bad = low_good = 0
        for k, cut in enumerate(cuts[feature]):
            b, g = bins.get(k, (0, 0))
            low_bad, low_good = low_bad + b, low_good + g
            for above, x, y in ((False, low_bad, low_good), (True, bad - low_bad, good - low_good)):
                if x:
                    gain = x * (math.log2(x / (x + y)) - math.log2(bad / (bad + good)))
                    if best is None or gain > best[0]:
                        best = gain, Condition(feature, above, cut)
    return best


def _lower_end(share: float, n: float) -> float:
    """The lowest true share that one standard deviation of chance turns into `share` of `n` rows."""
    return (share + 1 / (2 * n) - math.sqrt(share * (1 - share) / n + 1 / (4 * n * n))) / (1 + 1 / n)


def learn_rules(
    statistics: DataFrame, bad: Column, most_rules: int = 8, most_conditions: int = 3, precision: float = 0.9, sure: float = 0.8
) -> list[Rule]:
    """Rules that reject rows where `bad` is true, in the order in which they apply.

    A third of the rows, by a hash, is set aside for pruning. A rule is kept if
    there at least `precision` of what it covers is bad, and if that share is
    above `sure` even at the lower end of what chance allows, which takes more
    rows the more of them are good. Learning ends at the first rule that fails.
    No rows, or labels of one kind, give no rules.
    """
    aside = F.pmod(F.xxhash64(*FEATURES), F.lit(3)) == 0
    rows = saved(statistics.where(bad.isNotNull()).select(*FEATURES, bad.cast("int").alias("bad"), aside.alias("aside")))
    steps = [(k + 1) / BINS for k in range(BINS - 1)]
    # Cut points come from bad and good rows alike, so that small classes get thresholds too.
    by_label = rows.groupBy("bad").agg(*[F.percentile_approx(f, steps, 10_000).alias(f) for f in FEATURES]).collect()
    cuts = {f: sorted({float(v) for r in by_label for v in r[f]}) for f in FEATURES}
    rules: list[Rule] = []
    while len(rules) < most_rules:
        left = rows.where(decision(rules).isNull())
        rule: Rule = ()
        n_bad, n_good = _labels(left.where("not aside"))
        while n_bad and n_good and len(rule) < most_conditions:
            grown = left.where("not aside").where(covers(rule))
            best = _best_threshold(grown, cuts, n_bad, n_good)
            if best is None or best[0] <= 1e-9:
                break
            rule = (*rule, best[1])
            n_bad, n_good = _labels(grown.where(best[1].column()))
        if not rule:
            break
        # Pruning: of all beginnings of the rule, the one with the best balance of bad over good rows set aside.
        options = [rule[: k + 1] for k in range(len(rule))]
        sums = [c for o in options for c in (F.sum(F.when(covers(o), F.col("bad"))), F.sum(F.when(covers(o), 1 - F.col("bad"))))]
        found = [x or 0 for x in left.where("aside").agg(*sums).first()]
        scored = [((b - g) / max(1, b + g), b, -k, b / max(1, b + g)) for k, (b, g) in enumerate(zip(found[::2], found[1::2], strict=True))]
        _, n, k, share = max(scored)
        if not n or share < precision or _lower_end(share, n / share) < sure:
            break
        rules.append(options[-k])
    return rules


def judge(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """`statistics` with `rejected_by`, the text of the first rule that covers the row, or null."""
    texts = F.array(*[F.lit(" and ".join(map(str, r))) for r in rules]).cast("array<string>")
    return statistics.withColumn("rejected_by", F.get(texts, decision(rules) - 1))
