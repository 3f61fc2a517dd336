"""Repeated passages in texts that hold long lines of one character or word, against every string of a passage's length."""

import random
from collections import Counter

from pyspark.sql import functions as F

from staylake.llm.repeats import PASSAGE, chosen_positions, remove_repeats


def test_long_lines_match_every_string(spark):
    """All texts are made up."""
    pick = random.Random(3)

    def noise(n):
        return "".join(pick.choices("abcdefgh ", k=n))

    tail = noise(300)
    texts = ["=" * 5000, noise(200) + "=" * 4000 + tail, "=" * 450 + tail, noise(50) + "=" * 400 + noise(50), "=" * 399 + noise(99),
             noise(100) + "ab c" * 1500 + tail, "c" + "ab c" * 105, noise(30) + "0123456789abcdefghijklmnopqrst" * 120, noise(900),
             "ab c" * 90 + tail, "-=" * 1800 + noise(10) + "-=" * 190 + noise(10)]
    data = [text.encode() for text in texts]
    counts = Counter(one[k : k + PASSAGE] for one in data for k in range(len(one) - PASSAGE + 1))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {k for s in r.removed for k in range(s["first"], s["last"])} for r in remove_repeats(documents).collect()}
    for number, one in enumerate(data):
        gone = set()
        for k in range(len(one) - PASSAGE + 1):
            if counts[one[k : k + PASSAGE]] > 1:
                gone.update(range(k, k + PASSAGE))
        assert found[number] == gone, number


def test_a_very_long_line_has_few_chosen_positions(spark):
    texts = spark.range(1).select(F.repeat(F.lit("="), 1_000_000).alias("text"), F.lit(1).cast("long").alias("text_key"))
    assert chosen_positions(texts, PASSAGE).count() < 8_000
