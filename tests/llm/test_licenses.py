"""License places against a plain scan of word lists, over small made-up texts."""

import random
import re

from staylake.llm import licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, label string, name string, id int, runs int"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]+", lambda capitals: capitals[0].lower(), text or ""))


def plain(text):
    words = words_of(text)
    places = [(at, label) for label, phrase in licenses.PHRASES for at in range(len(words))
              if words[at : at + len(phrase.split())] == phrase.split()]
    starts = [at for at, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def scanned(spark, texts):
    rows = [(k % 90 or None, text, "l", "n", 1, 2) for k, text in enumerate(texts)]
    found = licenses.scan(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    return rows, found


def test_places_of_phrases_match_a_plain_scan(spark):
    pick = random.Random(2)
    vocabulary = "under the mit license apache version 2 cc by nc é K X-y".split()
    texts = [None, "", " ,;\n", "mit", "cc by", "CC-BY-NC", "\x00cc\tby\x7fnc\n", "K under the MİT license", "Under THE mit\nLicense!",
             "cc by nc " * 3000, "x" * 200_000, "cc by nc cc by nc", "under the mit license" * 2,
             *(pick.choice([" ", "  ", "-", "\n"]).join(pick.choices(vocabulary, k=pick.randint(1, 80))) for _ in range(150))]
    rows, found = scanned(spark, [*texts, *texts[:6]])
    assert sorted((tuple(r)[:6] for r in found), key=str) == sorted(((row[0], *plain(row[1])) for row in rows), key=str)
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in found)


def test_notices_are_found_with_small_changes_only(spark):
    notice = dict(licenses.NOTICES)["bsd"]
    words = notice.split()
    added = " ".join([*words[:9], "really", *words[9:]])
    left_out = " ".join([*words[:9], *words[10:]])
    texts = [f"Intro. {notice}: end", added, left_out, " ".join(words[:9]), " ".join(reversed(words)),
             "Creative Commons Attribution 4.0 International License", "GNU General Public License, version 3",
             "Creative Commons Attribution-NonCommercial 4.0 International License", "the license of the mit under version 2"]
    rows = [(k, text) for k, text in enumerate(texts)]
    found = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [found[k].labels for k in range(9)] == ["bsd", "bsd", "bsd", "", "", "cc-by", "gpl-3", "cc-by-nc", ""]
    assert found[0].score == 1 and 0.8 <= found[1].score < 1 and 0.8 <= found[2].score < 1 and found[3].score == 0
    assert all(r.base_labels == "" and r.n_base == 0 for r in found.values())


def test_spans_give_the_words_of_a_copy(spark):
    documents = spark.createDataFrame([(1, "a b under the mit license c")], "doc_id long, text string")
    templates = spark.createDataFrame([("t", "mit", "under the MIT license"), ("short", "x", "a b"), (None, "x", "a b under")],
                                      "name string, label string, text string")
    found = licenses.spans(licenses.votes(documents, templates)).filter("name is not null").collect()
    assert [(r.name, r.at, r["last"], r.share, r.exact) for r in found] == [("t", 2, 5, 1.0, True)]


def test_no_documents_give_no_rows(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
