"""Removing lines that repeat an earlier line of the corpus, exactly, up to a few edits or up to a share of changed words.

If two lines differ by at most k edits (insertions, deletions, substitutions
of a character), then of k + 1 segments that one of them is cut into, at least
one occurs unchanged in the other, shifted by at most k characters. So every
line registers its segments, every line looks up the substrings that could
equal a segment of a line of its own length or up to k shorter, and only lines
that meet this way are compared.

A segment that many different lines share, as in a large group of edited
copies, would bring together many lines that are too far apart. Lines that meet
at such a segment first compare two machine words of letter and letter-pair
parities, of which an edit changes only a few.

A long line may also have some changed words. If at most a tenth of the words
of two lines differ, at least half of all runs of five words stand in both. Each
line looks up the runs that start at words chosen by hash, a handful however
long it is. A line is first compared with the first holder of most of its runs,
which settles large groups of copies, and with other lines only if that one is
too far.

Everything here is a DataFrame expression; documents are only shuffled by
their id, lines as hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.expressions import let
from tillroll.llm.saved import saved
from tillroll.session import run_dir

# A segment counts as common from about two dozen different lines on: they then set more than this many of 64 bits.
COMMON_BITS = 20
# One word in so many may differ. Runs of half as many words then always leave one that is the same in both lines.
WORDS_PER_CHANGE = 10
RUN = WORDS_PER_CHANGE // 2
# Lines with more runs of words than this look up only some: at least about this many.
ANCHORS = 4
# Scripts that put no spaces between words: each character counts as a word.
_MAYBE_UNSPACED = "[\u0e00-\u10ff\u1780-\u19ff\u2e80-\uabff\uf900-\ufaff\uff00-\uffef\U00016fe0-\U0003ffff]"
_UNSPACED = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"


def _has_text(line: Column) -> Column:
    """Whether a line holds more than white space; its first character mostly tells."""
    return (F.ascii(line) > 32) | line.rlike(r"\S")


def _segment_key(line: Column, length: Column, k: Column, shift: Column, parts: int) -> Column:
    """The key of the k-th of `parts` nearly equal segments of a line of `length` characters, as `line` has it `shift` further on.

    It holds the length, the segment's number and its characters. Later segments
    take the remainder. NULL where the segment would start before the line.
    """
    size = F.floor(length / parts).cast("int")
    even = parts - length % parts
    start = k * size + F.greatest(F.lit(0), k - even) + shift
    text = F.substring(line, start + 1, size + F.when(k >= even, 1).otherwise(0))
    return F.when(start >= 0, F.xxhash64(length, k, text))


def _registered(line: Column, edits: int) -> Column:
    """One key for each segment of the line."""
    return F.array(*[_segment_key(line, F.length(line), F.lit(k), F.lit(0), edits + 1) for k in range(edits + 1)])


def _with_keys(lines: DataFrame, edits: int, look_up: bool) -> DataFrame:
    """`lines` with their keys, a row for each: of their own segments or, with `look_up`, of all that could equal one.

    Looked up are the segments of lines as long or up to `edits` shorter. A common
    segment k can be chosen so that the part before it has at most k edits and
    the part after it at most `edits` - k. This leaves few shifts.
    """
    moves = [
        (shorter, k, shift)
        for shorter in range(edits + 1 if look_up else 1)
        for k in range(edits + 1)
        for shift in (range(max(-k, shorter - (edits - k)), min(k, shorter + edits - k) + 1) if look_up else [0])
    ]
    # One short expression for all keys: Java leaves very long methods uncompiled.
    rows = F.array(*[F.struct(*[F.lit(v).alias(n) for n, v in zip(("_shorter", "_k", "_shift"), m, strict=True)]) for m in moves])
    key = _segment_key(F.col("line"), F.col("size") - F.col("_shorter"), F.col("_k"), F.col("_shift"), edits + 1)
    return lines.select("*", F.inline(rows)).select(*lines.columns, key.alias("key"))


def _bit(number: Column) -> Column:
    """A machine word with one bit set, chosen by `number`."""
    return F.get(F.array(*[F.lit(1 << k if k < 63 else -(1 << 63)) for k in range(64)]), F.pmod(number, F.lit(64)).cast("int"))


def _parities(line: Column) -> Column:
    """Fields `one` and `two`: for 64 classes of letters and of letter pairs, whether the line has an odd number of them.

    An edit removes and adds at most one letter and two pairs, so it changes at most two and four bits.
    """
    none = F.struct(F.lit(0).cast("long").alias("one"), F.lit(0).cast("long").alias("two"), F.lit("").alias("last"))

    def further(state: Column, letter: Column) -> Column:
        one = state["one"].bitwiseXOR(_bit(F.xxhash64(letter)))
        two = state["two"].bitwiseXOR(_bit(F.xxhash64(state["last"], letter)))
        return F.struct(one.alias("one"), two.alias("two"), letter.alias("last"))

    return F.aggregate(F.split(line, ""), none, further)


def common_start(a: Column, b: Column) -> Column:
    """How many characters two strings have in common from their start, by halving steps."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(31))])
    shortest = F.least(F.length(a), F.length(b))
    return F.aggregate(
        F.filter(steps, lambda s: s <= shortest),
        F.lit(0),
        lambda at, s: F.when((at + s <= shortest) & (F.substr(a, at + 1, s) == F.substr(b, at + 1, s)), at + s).otherwise(at),
    )


def within_edits(a: Column, b: Column, edits: int) -> Column:
    """Whether at most `edits` edits turn string `a` into string `b`.

    Runs through `b` once. For each number of edits up to the limit, bit i of a
    machine word says whether that many edits match the characters of `b` so
    far to those of `a` up to i - `edits` characters further. A few operations
    on the words take the whole band of alignments one character on.
    """
    band = (1 << (2 * edits + 1)) - 1
    names = [f"r{d}" for d in range(edits + 1)]
    first = F.struct(*[F.lit(((2 << d) - 1) << edits & band).cast("long").alias(n) for d, n in enumerate(names)])

    def equal_bits(x: Column, y: Column, at: Column) -> Column:
        bits = [F.when(F.get(x, at + (i - edits)) == F.get(y, at), 1 << i).otherwise(0) for i in range(2 * edits + 1)]
        return sum(bits[1:], bits[0]).cast("long")

    def further(state: Column, same: Column) -> Column:
        rows: list[Column] = []
        for d, name in enumerate(names):
            row = state[name].bitwiseAND(same)
            if d:
                less = state[names[d - 1]]
                row = row.bitwiseOR(less).bitwiseOR(F.shiftright(less, 1)).bitwiseOR(F.shiftleft(rows[-1], 1))
            rows.append(row.bitwiseAND(F.lit(band).cast("long")))
        return F.struct(*[r.alias(n) for r, n in zip(rows, names, strict=True)])

    def matches(pair: Column) -> Column:
        x, y = pair["x"], pair["y"]
        last = F.aggregate(
            F.sequence(F.lit(0), F.size(y) - 1),
            first,
            lambda state, at: F.when(state[names[-1]] == 0, state).otherwise(
                let(equal_bits(x, y, at), lambda same: further(state, same))
            ),
        )[names[-1]]
        bits = F.array(*[F.lit(1 << i).cast("long") for i in range(2 * edits + 1)])
        ended = last.bitwiseAND(F.get(bits, F.size(x) - F.size(y) + edits)) != 0
        return F.when(F.size(y) == 0, F.size(x) <= edits).otherwise(ended)

    letters = lambda s: F.filter(F.split(s, ""), lambda c: c != "")
    close = F.abs(F.length(a) - F.length(b)) <= edits
    return F.when(close, let(F.struct(letters(a).alias("x"), letters(b).alias("y")), matches)).otherwise(False)


def without_common_ends(a: Column, b: Column) -> Column:
    """Strings x and y: `a` and `b` reversed and without the start and end they share, which keeps their edit distance."""

    def without_start(pair: Column) -> Column:
        rest = lambda s, n: F.reverse(F.substr(s, n + 1))
        return let(
            common_start(pair["x"], pair["y"]),
            lambda n: F.struct(rest(pair["x"], n).alias("x"), rest(pair["y"], n).alias("y")),
        )

    return let(let(F.struct(a.alias("x"), b.alias("y")), without_start), without_start)


def _lines_at(texts: DataFrame, places: DataFrame) -> DataFrame:
    """(_id, at, line) for each document's list of places `at`."""
    found = let(
        F.split("_text", "\n"),
        lambda lines: F.transform("at", lambda at: F.struct(at.alias("at"), F.get(lines, at).alias("line"))),
    )
    return texts.join(places, "_id").select("_id", F.inline(found))


# Lets Spark delete the shuffle files of a query when it ends, not some time later.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _written(rows: DataFrame, name: str) -> DataFrame:
    """`rows`, computed now and kept as Parquet in the shared folder, where they take less room than a checkpoint.

    What was shuffled to make them is not needed again and leaves the disk.
    """
    spark = rows.sparkSession
    folder, before = run_dir(spark, name), spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(folder)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.parquet(folder)


def _common_segments(lines: DataFrame, edits: int) -> DataFrame:
    """The keys of segments that many different lines share, as a table whose size Spark knows when it plans joins."""
    found = _with_keys(lines, edits, look_up=False).select("key", _bit(F.xxhash64("line")).alias("bit")).groupBy("key").agg(F.bit_or("bit").alias("bits"))
    return _written(found.where(F.bit_count("bits") > COMMON_BITS).select("key"), "common-segments")


def _words(line: Column) -> Column:
    """The words of a line; in scripts without spaces, its characters."""
    unspaced = (F.octet_length(line) > F.length(line)) & line.rlike(_MAYBE_UNSPACED)
    spaced = F.when(unspaced, F.regexp_replace(line, _UNSPACED, " $1 ")).otherwise(line)

    def single(text: Column) -> Column:
        # Most lines hold single spaces only and need no regular expression.
        other = [text.contains(s) for s in ("  ", "\t", "\r", "\f", "\v")]
        return F.when(reduce(or_, other), F.regexp_replace(text, r"\s+", " ")).otherwise(text)

    return F.split(F.trim(let(spaced, single)), " ")


def _as_letters(line: Column, seed: int = 0) -> Column:
    """The line with one character for each word, so that edits of words are edits of characters.

    The characters are chosen by hash among 983,040, all of five hexadecimal digits.
    """
    code = lambda w: F.hex(F.pmod(F.xxhash64(F.lit(seed), w), F.lit(0xF0000)) + 0x10000)
    return F.decode(F.unhex(F.concat(F.lit("000"), F.array_join(F.transform(_words(line), code), "000"))), "UTF-32")


def _changes(a: Column, b: Column) -> Column:
    """How many words may differ between two lines of `a` and `b` words."""
    return F.floor(F.least(a, b) / WORDS_PER_CHANGE).cast("int")


def _runs(lines: DataFrame, anchors: int | None) -> DataFrame:
    """(key, y): hashes of runs of words that start at chosen words, between `anchors` and twice as many a line, or of all runs.

    A word is chosen by its hash, and the words chosen in a line are also chosen
    in every shorter line, so similar lines choose the same ones. The line `y`
    has its place `b`, its number of words `n` and `bits`, the parities of 64
    classes of words, of which a changed word changes at most two.
    """
    hashed = lines.select(F.struct("_id", "at").alias("b"), F.transform(_words(F.col("line")), lambda w: F.xxhash64(w)).alias("words"))
    n, words = F.size("words"), F.col("words")
    level = F.floor(F.log2(F.greatest((n - RUN + 1) / anchors, F.lit(1.0)))) if anchors else F.lit(0)
    parities = F.aggregate("words", F.lit(0).cast("long"), lambda state, w: state.bitwiseXOR(_bit(w)))
    enough = n >= WORDS_PER_CHANGE
    known = hashed.select(
        F.when(enough, F.struct("b", n.alias("n"), parities.alias("bits"))).alias("y"), F.pow(2, level).cast("long").alias("one_in"), "words"
    )
    # Exploding the bare column, or a test that can be NULL, would make Spark split and hash every line again to filter it first.
    starts = known.select("y", "one_in", "words", F.posexplode(F.when(enough, F.slice(words, 1, n - RUN + 1))).alias("at", "word"))
    chosen = starts.where(F.coalesce(F.col("word") % F.col("one_in"), F.lit(1)) == 0)
    return chosen.select(F.xxhash64(F.slice(words, F.col("at") + 1, RUN)).alias("key"), "y")


def _shared_runs(lines: DataFrame, anchors: int | None) -> DataFrame:
    """(key, x, y): each run of words that several lines hold, with its first holder `x` and every holder `y` (see `_runs`)."""
    holders = Window.partitionBy("key")
    met = _runs(lines, anchors).select("key", F.min("y").over(holders).alias("x"), "y", F.count(F.lit(1)).over(holders).alias("holders"))
    # A line may hold a run twice.
    return met.where("holders > 1").select("key", "x", "y").distinct()


def _few_changes(a: Column, b: Column) -> Column:
    """Whether at most a tenth of the words differ between two lines."""

    def close(seed: int) -> Column:
        both = F.struct(_as_letters(a, seed).alias("x"), _as_letters(b, seed).alias("y"))
        allowed = lambda p: _changes(F.length(p["x"]), F.length(p["y"]))
        return let(both, lambda p: F.call_function("levenshtein", p["x"], p["y"], allowed(p)) >= 0)

    # Different words can share a character, but hardly under both seeds.
    return close(0) & close(1)


def _alike(pairs: DataFrame) -> DataFrame:
    """The places `a` and `b` of holders `x` and `y` where `x` is earlier and the counts and parities allow few changes."""
    limit = _changes(F.col("x.n"), F.col("y.n"))
    changed = F.bit_count(F.col("x.bits").bitwiseXOR(F.col("y.bits")))
    alike = (F.abs(F.col("x.n") - F.col("y.n")) <= limit) & (changed <= 2 * limit)
    return pairs.where((F.col("x.b") < F.col("y.b")) & alike).select(F.col("x.b").alias("a"), F.col("y.b").alias("b"))


def _with_changed_words(runs: DataFrame, with_lines: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The places `b` of lines of which an earlier line has all but a tenth of the words, in the same order."""
    close = lambda pairs: with_lines(pairs).where(_few_changes(F.col("line_a"), F.col("line_b"))).select("b").distinct()
    # Most lines of a group of copies are near the first holder of most of their runs, which is one pair for each.
    shares = _alike(runs).groupBy("a", "b").agg(F.count(F.lit(1)).alias("runs"))
    settled = _written(close(shares.groupBy("b").agg(F.max(F.struct("runs", "a")).alias("most")).select("most.a", "b")), "near-the-first")
    left = runs.select("key", "y").join(settled, F.col("y.b") == settled["b"], "left_anti")
    earlier = runs.select("key", F.col("y").alias("x"))
    return settled.union(close(_alike(earlier.join(left, "key")).distinct()))


def line_decisions(
    docs: DataFrame,
    edits: int = 2,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
    anchors: int | None = ANCHORS,
) -> DataFrame:
    """(_id, first_seen, near_repeats, links) of every document that has a line with text.

    `first_seen` lists the places (from 0) of lines whose exact text occurs
    there first in the corpus, ordered by document id and place.
    `near_repeats` lists those of them that are within `edits` edits of an
    earlier line, or differ from one in at most a tenth of the words, where
    both have at least `min_chars` characters; `links` counts the pairs of
    lines within `edits` edits, at the later one.
    """
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).where("_id is not null")
    lines = texts.select("_id", F.posexplode(F.split("_text", "\n")).alias("at", "line")).where(_has_text(F.col("line")))
    # Two independent 64-bit hashes name a line.
    named = lines.select("_id", "at", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    firsts = named.groupBy("h", "g").agg(F.min(F.struct("_id", "at")).alias("first"))
    seen = texts.where(F.col("_text").rlike(r"\S")).select("_id").distinct().join(firsts.groupBy("first._id").agg(F.collect_list("first.at").alias("at")), "_id", "left")
    seen = saved(seen.select("_id", F.coalesce("at", F.array().cast("array<int>")).alias("at")))

    long_lines = lambda rows: rows.withColumn("size", F.length("line")).where(F.col("size") >= min_chars)
    common = _common_segments(long_lines(lines), edits)
    fresh = long_lines(_lines_at(texts, seen))
    index = _with_keys(fresh, edits, look_up=False).select("key", F.struct("_id", "at").alias("a")).join(common, "key", "left_anti")
    # A common segment stands in the index once, without a line, and so only finds out who shares it.
    index = index.unionByName(common, allowMissingColumns=True)
    probe = _with_keys(fresh, edits, look_up=True).select("key", F.struct("_id", "at").alias("b"))
    met = index.join(probe, "key").where("a is null or a <> b")
    shared = F.when(F.col("a").isNull(), F.col("key")).alias("shared")
    met = met.select(shared, F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    # One job finds both, so that the documents are shuffled once for it.
    both = _written(met.unionByName(_shared_runs(fresh, anchors), allowMissingColumns=True), "met")
    met, runs = both.where("b is not null").select("shared", "a", "b"), both.where("key is not null").select("key", "x", "y")

    def lines_of(rows: DataFrame, *names: str) -> DataFrame:
        """`rows` with the line at each of the named places."""
        places = reduce(DataFrame.union, [rows.select(f"{name}.*") for name in names]).distinct()
        # Spark knows the size of written places, and does not shuffle the documents for a few.
        places = _written(places.groupBy("_id").agg(F.collect_list("at").alias("at")), "places")
        lines = _written(_lines_at(texts, places), "lines")
        for name in names:
            rows = rows.join(lines.select(F.struct("_id", "at").alias(name), F.col("line").alias(f"line_{name}")), name)
        return rows

    compared = lines_of(met, "a", "b")
    pairs = compared.where("shared is null").drop("shared")
    sharing = compared.where("shared is not null").select("shared", "b", "line_b").withColumn("bits_b", _parities(F.col("line_b")))
    registered = F.array_contains(_registered(F.col("line_b"), edits), F.col("shared"))
    owners = sharing.where(registered).select("shared", *[F.col(f"{c}b").alias(f"{c}a") for c in ("", "line_", "bits_")])
    changed = lambda c: F.bit_count(F.col(f"bits_a.{c}").bitwiseXOR(F.col(f"bits_b.{c}")))
    alike = (F.col("a") != F.col("b")) & (changed("one") <= 2 * edits) & (changed("two") <= 4 * edits)
    pairs = pairs.unionByName(owners.join(sharing, "shared").where(alike).select("a", "b", "line_a", "line_b"))
    ends = without_common_ends(F.col("line_a"), F.col("line_b"))
    close = pairs.where(let(ends, lambda rest: within_edits(rest["x"], rest["y"], edits)))
    close = close.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    found = close.select("b", F.lit(1).alias("link")).unionByName(_with_changed_words(runs, lambda pairs: lines_of(pairs, "a", "b")), allowMissingColumns=True)
    near = found.groupBy("b._id").agg(F.collect_set("b.at").alias("near_repeats"), F.count("link").alias("links"))
    return seen.withColumnRenamed("at", "first_seen").join(near, "_id", "left")


def drop_repeated_lines(
    docs: DataFrame,
    edits: int = 2,
    min_chars: int = 40,
    id_column: str = "doc_id",
    text_column: str = "text",
    anchors: int | None = ANCHORS,
    counts: tuple[str, str, str] = ("n_repeats", "n_near_repeats", "n_links"),
) -> DataFrame:
    """`docs` without the lines that repeat an earlier line, with three more columns of counts.

    A line goes if its exact text occurs earlier in the corpus, by document id
    and place, or if an earlier line is within `edits` edits or differs in at
    most a tenth of the words, and both have at least `min_chars` characters.
    The earlier line need not stay itself: of a chain of lines, each near the
    one before, only the first stays.

    Lines with changed words are found where they share one of their `anchors`
    (see `_runs`). This misses a few such pairs among lines of more than
    about ten words; None looks up every run of words and misses none.

    The new columns, named by `counts`, hold the lines removed as exact and as
    near repeats, and the pairs of lines found within `edits` edits; columns
    of the documents that have these names give way to them. Lines of white
    space always stay, and so do missing texts and documents without an id.
    Rows repeated under one id are one document and are treated alike. Other
    columns are kept; an empty table gives an empty result.
    """
    decisions = line_decisions(docs, edits, min_chars, id_column, text_column, anchors)
    none = F.array().cast("array<int>")
    joined = docs.alias("d").join(decisions.alias("r"), F.col(f"d.{id_column}") == F.col("r._id"), "left")
    text = F.col(f"d.{text_column}")

    def judged(lines: Column) -> Column:
        with_text = F.filter(F.transform(lines, lambda x, at: F.when(_has_text(x), at)), lambda at: at.isNotNull())
        repeats = F.array_except(with_text, F.col("r.first_seen"))
        near = F.coalesce("r.near_repeats", none)
        stay = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.concat(repeats, near)))
        return F.struct(
            F.array_join(F.transform(stay, lambda at: F.get(lines, at)), "\n").alias("text"),
            F.size(repeats).alias("repeats"),
            F.size(near).alias("near"),
        )

    result = F.when(F.col("r._id").isNotNull(), let(F.split(text, "\n"), judged))
    kept = [F.coalesce("_new.text", text).alias(c) if c == text_column else F.col(f"d.`{c}`") for c in docs.columns if c not in counts]
    found = [F.coalesce(c, F.lit(0)).cast("long") for c in ("_new.repeats", "_new.near", "r.links")]
    return joined.withColumn("_new", result).select(*kept, *[c.alias(n) for c, n in zip(found, counts, strict=True)])
