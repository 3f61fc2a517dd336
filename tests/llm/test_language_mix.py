"""The mix of languages after each stage against plain counts."""

import os
from collections import defaultdict

from tokenizers import Tokenizer

import corpus_pipeline
from staylake.llm.language_mix import language_mix
from tests.conftest import data_dir

SCHEMA = "doc_id long, lang string, source string, text string, step int, words string"


def counted(stages):
    """(step, stage, lang, source): documents, words, tokens, then how many of each went."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    totals = [defaultdict(lambda: [0, 0, 0]) for _ in stages]
    for total, (_, documents) in zip(totals, stages, strict=True):
        for r in documents.collect():
            text = r.text or ""
            for k, n in enumerate((1, len(text.encode().split()), len(tokenizer.encode(text, add_special_tokens=False).ids))):
                total[r.lang, r.source][k] += n
    groups = {group for total in totals for group in total}
    return {(step, name, *group): (*totals[step][group], *(b - a if step else 0 for a, b in zip(totals[step][group], totals[step - 1][group])))
            for step, (name, _) in enumerate(stages) for group in groups}


def found(mix):
    rows = [tuple(r) for r in mix.collect()]
    assert len({r[:4] for r in rows}) == len(rows)
    return {r[:4]: r[4:] for r in rows}


def test_mix_matches_plain_counts(spark):
    rows = [(1, "en", "web", "One  two\tthree.", 0, ""), (2, "en", "web", "One  two\tthree.", 0, ""), (3, None, "web", None, 0, ""),
            (4, "de", None, "", 0, ""), (5, "de", None, "Grüße aus Köln " * 4000, 0, ""), (6, "fr", "books", "Au revoir", 0, "")]
    cut = [(1, "en", "web", "three.", 0, ""), rows[2], rows[4]]
    stages = [(name, spark.createDataFrame(part, SCHEMA)) for name, part in (("stored", rows), ("drop", rows[1:5]), ("cut", cut), ("none", []))]
    assert found(language_mix(stages)) == counted(stages)
    assert found(language_mix([("stored", spark.createDataFrame([], SCHEMA))])) == {}


def test_mix_of_the_filters_matches_what_they_leave(spark):
    folder = data_dir("sf0.001")
    filters = corpus_pipeline.STAGES[:1]
    stages = list(zip(["stored", filters[0][0]], corpus_pipeline.apply_stages(spark, folder, filters), strict=True))
    assert found(language_mix(stages)) == counted(stages)
