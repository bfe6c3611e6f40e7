"""Line deduplication against a direct comparison of all lines."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from tillroll.llm import line_dedup


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def mutated(line: str, edits: int) -> str:
    for _ in range(edits):
        at = random.randrange(max(1, len(line)))
        line = line[:at] + random.choice(["", "x", "é", line[at : at + 1] + "q"]) + line[at + random.choice([0, 1]) :]
    return line


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_test_equals_dynamic_programming(spark, edits):
    random.seed(edits)
    pairs = [("", ""), ("", "ab"), ("abcd", ""), ("a", "b"), ("abc" * 30, "abc" * 30)]
    for _ in range(150):
        a = "".join(random.choice("abé") for _ in range(random.randint(1, 25)))
        pairs.append((a, mutated(a, random.randint(0, 4))))
    frame = spark.createDataFrame(pairs, "a string, b string")
    rest = line_dedup.without_common_ends(F.col("a"), F.col("b"))
    frame = frame.withColumn("whole", line_dedup.within_edits(F.col("a"), F.col("b"), edits)).withColumn("rest", rest)
    frame = frame.withColumn("ends", line_dedup.within_edits(F.col("rest.x"), F.col("rest.y"), edits))
    for r in frame.collect():
        assert r.whole == r.ends == (distance(r.a, r.b) <= edits), r


def test_removed_lines_equal_all_pairs_comparison(spark):
    random.seed(3)
    base = ["".join(random.choice("abcdef ") for _ in range(random.randint(20, 30))) for _ in range(25)] + ["ok", " ", ""]
    texts = []
    for _ in range(60):
        texts.append("\n".join(mutated(x, random.choice([0, 0, 1, 2, 3])) if x.strip() else x for x in random.sample(base, 4)))
    texts += [None, "", "\n\n", "ok\nok", texts[0], "é" * 5000 + "\n" + "é" * 5001]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, first_seen string")
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs, edits=2, min_chars=20).collect()}
    earlier: list[str] = []
    near = 0
    for i, text in enumerate(texts):
        kept = []
        for line in [] if text is None else text.split("\n"):
            if not line.strip():
                kept.append(line)
                continue
            close = len(line) >= 20 and any(abs(len(e) - len(line)) < 3 and len(e) >= 20 and distance(e, line) <= 2 for e in set(earlier))
            near += close and line not in earlier
            if line not in earlier and not close:
                kept.append(line)
            earlier.append(line)
        assert got[i].text == (None if text is None else "\n".join(kept)), (i, text)
        assert got[i].first_seen == "mine"
    assert near == sum(r.n_near_repeats for r in got.values()) > 20


def test_many_edited_copies_of_one_line(spark):
    random.seed(5)
    base = "".join(random.choice("abcdefghij ") for _ in range(60))
    lines = []
    for _ in range(240):
        at = random.randrange(60)
        word = "".join(random.choice("klmnopqrstuv") for _ in range(random.choice([1, 4])))
        lines.append(base[:at] + word + base[at:])
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    got = {r.doc_id: r.n_links for r in line_dedup.drop_repeated_lines(docs, edits=2, min_chars=40).collect()}
    different = {line: i for i, line in reversed(list(enumerate(lines)))}
    expected = {i: sum(j < i and abs(len(x) - len(line)) <= 2 and distance(x, line) <= 2 for x, j in different.items()) for line, i in different.items()}
    assert {i: got[i] for i in expected} == expected
    assert sum(expected.values()) > 100


@pytest.mark.parametrize("anchors", [None, line_dedup.ANCHORS])
def test_long_lines_with_changed_words(spark, anchors):
    random.seed(8)
    word = lambda: "".join(random.choice("abcdefghij") for _ in range(random.randint(4, 8)))
    base = [[word() for _ in range(n)] for n in (10, 14, 19, 20, 27, 45, 90)]
    common = [word() for _ in range(12)]
    lines = [w for w in base]
    for _ in range(150):
        words = list(random.choice(base))
        for _ in range(random.randint(0, len(words) // 10 + 2)):
            at = random.randrange(len(words))
            words[at : at + random.choice([0, 1, 1])] = random.choice([[], [word()], [word()]])
        lines.append(words)
    lines += [common + [word() for _ in range(30)] for _ in range(20)]
    han = [chr(0x4E00 + k) for k in random.sample(range(5000), 60)]
    lines += [["".join(han)], ["".join(han[:20] + ["一二三"] + han[23:])]]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(lines)], "doc_id long, text string")
    got = {r.doc_id: r.text == "" for r in line_dedup.drop_repeated_lines(docs, edits=2, min_chars=40, anchors=anchors).collect()}
    units = [list(w[0]) if len(w) == 1 else w for w in lines]
    limit = lambda a, b: min(len(a), len(b)) // 10
    expected = {i: any(abs(len(a) - len(b)) <= limit(a, b) and distance(a, b) <= limit(a, b) for a in units[:i]) for i, b in enumerate(units)}
    if anchors is None:
        assert got == expected
    else:  # a few pairs share no chosen run
        assert all(expected[i] for i in got if got[i])
        assert sum(got.values()) >= 0.95 * sum(expected.values())
    assert 50 < sum(expected.values()) < 150 and expected[len(lines) - 1]


def test_columns_named_like_the_counts(spark):
    docs = spark.createDataFrame([(1, "a line", 7), (2, "a line", 8)], "doc_id long, text string, n_links int")
    rows = line_dedup.drop_repeated_lines(docs, counts=("gone", "near", "links")).orderBy("doc_id").collect()
    assert [(r.text, r.n_links, r.gone) for r in rows] == [("a line", 7, 0), ("", 8, 1)]
    assert [r.n_links for r in line_dedup.drop_repeated_lines(docs).select("n_links").collect()] == [0, 0]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "same"), (None, "same"), (1, "same"), (2, "same")], "doc_id long, text string")
    rows = line_dedup.drop_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in rows] == ["same", "same", "same", ""]
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_words_are_hashed_and_shuffled_once(spark):
    lines = spark.range(3).selectExpr("id as _id", "0 as at", "repeat(concat('word', id, ' '), 20) as line", "100 as size")
    plan = line_dedup._shared_runs(lines, anchors=4)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("split(") == 1 and plan.count("Exchange ") == 1


def test_run_that_a_line_holds_twice(spark):
    again = " ".join("abcdefghij") + " " + " ".join("abcdefghij")
    lines = [(1, 0, again, len(again)), (2, 0, again + " k", len(again) + 2), (3, 0, " ".join("lmnopqrstuv"), 21)]
    frame = spark.createDataFrame(lines, "_id long, at int, line string, size int")
    rows = [(r.key, r.x.b._id, r.y.b._id) for r in line_dedup._shared_runs(frame, anchors=None).collect()]
    assert len(rows) == len(set(rows)) and {r[1:] for r in rows} == {(1, 1), (1, 2)}


def test_kept_rows_leave_no_shuffle_files(spark):
    stored = lambda: spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks().size()
    before = stored()
    kept = line_dedup._written(spark.range(1000).repartition(5, "id"), "rows")
    until = time.monotonic() + 10
    while stored() > before and time.monotonic() < until:
        time.sleep(0.1)
    assert stored() <= before and kept.count() == 1000
