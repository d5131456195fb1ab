"""Repeated passages against a brute-force search of small invented documents."""

import random

from ledgerlens.llm.lines import remove_repeated_runs

SCHEMA = "doc_id long, text string, pos int, cut_key string, removed_lines string"


def brute_force(docs, min_words):
    """Text of each document, found by comparing every passage with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(docs), key=lambda d: (d[0] is not None, d[0] or 0)):
        if text is None:
            out[doc_id, text] = None
            continue
        words, cut = text.split(), set()
        for a in range(len(words) - min_words + 1):
            passage = tuple(words[a:a + min_words])
            if passage in seen:
                cut.update(range(a, a + min_words))
            seen.add(passage)
        lines, at = [], 0
        for line in text.split("\n"):
            here = range(at, at + len(line.split()))
            at = here.stop
            if cut.isdisjoint(here) and (here or not {at - 1, at} <= cut):
                lines.append(line)
            elif left := [words[i] for i in here if i not in cut]:
                lines.append(" ".join(left))
        out[doc_id, text] = "\n".join(lines)
    return out


def cleaned(spark, docs, min_words):
    rows = spark.createDataFrame([(i, t, 1, "x", "y") for i, t in docs], SCHEMA)
    got = remove_repeated_runs(rows, min_words)
    assert got.columns == rows.columns
    return [(r.doc_id, r.text) for r in got.collect()]


def test_equals_brute_force(spark):
    rng = random.Random(3)
    pool = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(25)]
    docs = []
    for i in range(60):
        lines = [rng.choice([*pool, "", "  "]) for _ in range(rng.randint(0, 12))]
        if i % 3 == 0 and docs:     # a passage copied from an earlier document
            lines[2:2] = docs[-1][1].split("\n")[1:7]
        docs.append((i, "\n".join(lines)))
    want = brute_force(docs, 12)
    got = dict(cleaned(spark, docs, 12))
    assert got == {i: t for (i, _), t in want.items()}
    assert any(got[i] != t for i, t in docs)


def test_passages_inside_lines(spark):
    passage = " ".join(f"w{i}" for i in range(50))
    docs = [(1, f"Before it {passage} after it"), (2, f"one\nother start {passage} other end\ntwo"),
            (3, f"a\n{passage} b\nc"), (4, f"a\nb {passage}\nc"), (5, f"own {passage[:-4]}\nc"),
            (6, "x " + passage.replace(" w20 ", "\nw20\n\n") + " y " + passage + "\nz")]
    assert dict(cleaned(spark, docs, 50)) == {
        1: docs[0][1], 2: "one\nother start other end\ntwo", 3: "a\nb\nc", 4: "a\nb\nc", 5: docs[4][1], 6: "x y\nz"}
    rows = remove_repeated_runs(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {r.doc_id: r.removed_lines for r in rows.collect()} == {1: 0, 2: 1, 3: 1, 4: 1, 5: 0, 6: 4}


def test_odd_rows(spark):
    long_line = " ".join(f"w{i}" for i in range(60))
    docs = [(1, long_line), (1, long_line), (2, None), (3, ""), (None, "short"), (4, f"own\n{long_line}\nshort"),
            (5, "short"), (6, long_line), (None, None), (7, "\n".join(f"line {i}" for i in range(5000)))]
    got = cleaned(spark, docs, 50)
    assert sorted(got, key=str) == sorted(
        [(1, long_line), (1, long_line), (2, None), (3, ""), (None, "short"), (4, "own\nshort"),
         (5, "short"), (6, ""), (None, None), docs[-1]], key=str)


def test_empty_table(spark):
    assert cleaned(spark, [], 50) == []
