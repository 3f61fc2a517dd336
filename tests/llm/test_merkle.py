"""The manifest against a plain tree of lists, over small made-up documents."""

import hashlib
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from staylake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, tree string, place int, leaf string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[k : k + 8])) for k in range(0, len(below), 8)])
    return levels


def beside(levels, place):
    way = []
    for nodes in levels[:-1]:
        run = place // 8 * 8
        way.append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
        place //= 8
    return way


def expected(rows, changed):
    """All result rows, given the text that each document has on arrival."""
    def leaf(doc_id, source, lang, n_chars, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))

    languages = defaultdict(list)
    for row in rows:
        languages[row[2]].append((row[0] is not None, row[0] or 0, leaf(*row[:5]), row))
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: levels_of([leaf for _, _, leaf, _ in sorted(languages[lang], key=lambda r: r[:3])]) for lang in order}
    top = levels_of([trees[lang][-1][0] for lang in order])
    out = []
    for k, lang in enumerate(order):
        for place, (_, _, own, row) in enumerate(sorted(languages[lang], key=lambda r: r[:3])):
            way = beside(trees[lang], place) + beside(top, k)
            folded = leaf(*row[:4], changed(row[4]))
            for before, after in way:
                folded = digest(before + folded + after)
            out.append((row[0], own, trees[lang][-1][0], top[-1][0], digest("".join(b + a for b, a in way)), folded,
                        folded == top[-1][0]))
    return out


def check(spark, rows):
    documents = spark.createDataFrame([(*row, "t", 1, "l") for row in rows], SCHEMA).repartition(5)
    found = [tuple(r) for r in merkle.prove(documents, {"text": F.regexp_replace("text", "x", "y")}).collect()]
    want = expected(rows, lambda text: text and text.replace("x", "y"))
    assert sorted(found, key=str) == sorted(want, key=str)


def test_odd_documents(spark):
    """Nulls in every column, empty texts, equal ids, repeated rows, and ten languages of different sizes."""
    pick = random.Random(1)
    rows = [(k, f"s{k % 3}", f"l{min(k % 40, 9)}", k, "".join(pick.choices("wxé \n", k=k % 9))) for k in range(200)]
    check(spark, [*rows, *rows[:3], (5, "other", "l5", 1, "same id"), (None, None, None, None, None), (None, "s", "l1", 2, "x"),
                  (7, "s", None, 3, ""), (8, "s", "", 3, "x" * 50_000)])


def test_trees_of_more_than_one_stored_subtree(spark):
    check(spark, [(k * 3, "s", "en" if k % 50 else "de", 1, "x" if k % 3 else "w") for k in range(4300)])


def test_one_document_is_its_own_root_and_none_has_no_root(spark):
    check(spark, [(1, "s", "en", 1, "x")])
    check(spark, [])


def test_a_layout_gives_every_node_a_place_of_its_own():
    for height in range(6):
        places = np.concatenate([merkle.address(d, np.arange(8**d), height + 1) for d in range(height + 1)])
        assert sorted(places.tolist()) == list(range(merkle.size(height + 1)))
    # Below the upper half of the tree, each subtree lies in one stretch.
    assert merkle.address(2, np.arange(8), 4).tolist() == list(range(9, 81, 9))
    assert merkle.address(3, np.arange(8), 4).tolist() == list(range(10, 18))
