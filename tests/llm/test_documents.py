"""Document operators against plain Python versions, over small made-up texts with odd rows among them."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from staylake.llm import (decontamination, packing, quality_rules, repeats, sharding, similar_sets, token_files,
                          words)
from staylake.llm.tokens import Encoder

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, seed string, text_key string, n int"


def made_up_texts() -> list:
    """Random words, with copies, near copies, shared passages, runs of one word, nulls and blanks (all invented)."""
    pick = random.Random(5)
    vocabulary = ["".join(pick.choices("abcdeé", k=pick.randint(1, 8))) for _ in range(400)]

    def text(n: int) -> str:
        return " ".join(pick.choices(vocabulary, k=n))

    passage, base = text(120), text(300)
    near = [base.split() for _ in range(6)]
    for copy in near:
        for _ in range(5):
            copy[pick.randrange(len(copy))] = "changed"
    texts = [None, None, "", " \n\t ", "one", "one", "Two WORDS", "two words", base, base, base.upper(), "ab " * 400,
             "x" * 900, text(9000), *(" ".join(copy) for copy in near), *(text(60) + passage + text(60) for _ in range(3)),
             "a  b\n\n c \r\n d", *(text(pick.randint(1, 400)) for _ in range(25))]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(k, text, "en" if k % 3 else None, "s", "k", 1) for k, text in rows], SCHEMA).repartition(3)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name, rows):
    plain = Tokenizer.from_file(tokenizer(name))
    texts = [text or "" for _, text in rows] + [
        " a", "a ", "  a   b ", "a\n b\t c", "<|endoftext|> x", "ΑΣ é ́x", "a<|endoftext|>b, c  <|endoftext|>\n.<|endoftext|> "]
    for as_text in (False, True):
        plain.encode_special_tokens = as_text
        own = Encoder(tokenizer(name), remembered=50, special_as_text=as_text)
        for text in texts:
            assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_are_encoded_together(name, monkeypatch):
    """Made-up words, of which none is known yet."""
    text = "start " + " ".join(f"{a}{b}ürst" for a in "abcdefghijklmnop" for b in "QRSTUVWXYZ")
    own, calls = Encoder(tokenizer(name)), []
    monkeypatch.setattr(own._later, "_encode", lambda piece, **_: calls.append(piece))
    plain = Tokenizer.from_file(tokenizer(name))
    assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert not calls


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_new_words_beside_marks_and_line_ends_are_encoded_together(name, monkeypatch):
    """Made-up words, of which none is known yet."""
    words = [f"{a}{b}ürst" for a in "abcdefghijklmnop" for b in "QRSTUVWXYZ"]
    text = "start " + " ".join(f"{a}{mark}\n{b}&" for a, b, mark in zip(words[::2], words[1::2], ".,;:" * 20, strict=True))
    own, calls = Encoder(tokenizer(name)), []
    for known in (own._later, own._first):
        single = known._encode
        monkeypatch.setattr(known, "_encode", lambda piece, single=single, **how: calls.append(piece) or single(piece, **how))
    plain = Tokenizer.from_file(tokenizer(name))
    assert np.frombuffer(own.encode(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
    assert not [piece for piece in calls if "ürst" in piece]


def test_best_fit_uses_the_tightest_bin():
    assert sharding.best_fit_decreasing(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]
    assert packing.best_fit(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]
    assert sharding.best_fit_decreasing(np.array([30, 4]), 10).tolist() == [0, 1]


def test_shards_are_equal_and_keep_copies_together(documents, rows):
    found = {r.doc_id: r for r in sharding.shard_documents(documents, 4).collect()}
    assert len(found) == len(rows)
    shards_of, sizes, slots = defaultdict(set), Counter(), defaultdict(list)
    for k, text in rows:
        data = (text or "").encode()
        assert (found[k].size, found[k].text_crc32) == (len(data) + 1, zlib.crc32(data))
        shards_of[data].add(found[k].shard)
        sizes[found[k].shard] += len(data) + 1
        slots[found[k].shard].append(found[k].slot)
    assert all(len(s) == 1 for s in shards_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(len((text or "").encode()) for _, text in rows)
    rest = sorted(sizes.values())[:-1]
    assert max(sizes.values()) <= 1.01 * max(largest, sum(sizes.values()) / 4) and max(rest) <= 1.01 * min(rest)


def test_sequences_hold_every_piece_once(documents, rows):
    plain = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    expected = {k: len(plain.encode(text or "", add_special_tokens=False).ids) + 1 for k, text in rows}
    lengths, sequences = Counter(), defaultdict(list)
    for r in packing.pack_documents(documents, tokenizer("word_bpe_49k.json"), 256).collect():
        lengths[r.doc_id] += r.length
        sequences[r.sequence_id].append((r.offset, r.length))
    assert lengths == expected
    for pieces in sequences.values():
        assert [at for at, _ in sorted(pieces)] == np.cumsum([0] + [n for _, n in sorted(pieces)])[:-1].tolist()
        assert sum(n for _, n in pieces) <= 256
    assert len(sequences) <= 1.05 * sum(expected.values()) / 256 + 1


def test_packing_in_rounds_keeps_all_items(spark):
    items = spark.range(3000).selectExpr("id", "cast(id % 97 + 1 as int) as size")
    placed = packing.pack(items, "size", 100, items_per_task=200).collect()
    filled = Counter()
    for r in placed:
        filled[r.sequence_id] += r.size
    assert sorted(r.id for r in placed) == list(range(3000)) and max(filled.values()) <= 100


def test_token_files_round_trip(spark, documents, rows, scratch_dir):
    path, location = tokenizer("byte_bpe_50k.json"), f"{scratch_dir}/tokens"
    token_files.write_token_files(documents, location, path)
    plain, start = Tokenizer.from_file(path), 0
    found = {r.doc_id: r for r in token_files.read_token_files(spark, location).collect()}
    for k, text in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert (found[k].start, np.frombuffer(found[k].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)
    name = next(f for f in os.listdir(location) if f.endswith(".tokens"))
    with pytest.raises(ValueError, match="another dictionary"):
        token_files.TokenFile(f"{location}/{name}", b"not the dictionary")


def test_similar_groups_match_all_pairs(documents, rows):
    sets = {}
    for k, text in rows:
        w = SPACED.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if g == old else g for k, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_groups(documents).collect()}
    assert found == {k: (len(sets[k]), group[k]) for k in sets}


def test_connected_sets_match_all_pairs():
    pick = random.Random(2)
    for _ in range(40):
        base = [pick.sample(range(60), 30) for _ in range(3)]
        sets = [np.array(sorted({*pick.sample(pick.choice(base), pick.randint(22, 30)), pick.randrange(80)})) for _ in range(12)]
        sizes = np.array([len(s) for s in sets])

        def groups(links):
            group = list(range(len(sets)))
            for a, b in links:
                group = [group[a] if g == group[b] else g for g in group]
            return {frozenset(i for i, g in enumerate(group) if g == one) for one in group}

        every = [(a, b) for a in range(12) for b in range(a) if similar_sets.linked(
            len(np.intersect1d(sets[a], sets[b])), sizes[a], sizes[b])]
        assert groups(similar_sets.connect_sets(sets, sizes)) == groups(every)


def test_repeated_passages_match_every_string(documents, rows):
    size = 400
    seen = Counter(data[i : i + size] for _, text in rows for data in [(text or "").encode()]
                   for i in range(len(data) - size + 1))
    found = {r.doc_id: r for r in repeats.remove_repeats(documents).collect()}
    for k, text in rows:
        data = (text or "").encode()
        gone = {j for i in range(len(data) - size + 1) if seen[data[i : i + size]] > 1 for j in range(i, i + size)}
        assert bytes(found[k].kept) == bytes(b for j, b in enumerate(data) if j not in gone)
        assert sum(s.last - s.first for s in found[k].removed) == len(gone)


def test_pipeline_cuts_passages_of_51_short_words(spark):
    """Made-up texts that share 51 words, or only 50."""
    pick = random.Random(11)

    def text(n: int) -> str:
        return " ".join("".join(pick.choices("abcdefgh", k=4)) for _ in range(n))

    long, short, own = text(51), text(50), [text(30) for _ in range(4)]
    texts = [f"{own[0]} {long}", f"{long}\n{own[1]}", f"{own[2]} {short}", f"{short} {own[3]}"]
    documents = spark.createDataFrame([(k, one, len(one)) for k, one in enumerate(texts)], "doc_id long, text string, n_chars long")
    found = {r.doc_id: r.text.strip() for r in corpus_pipeline.cut_repeated_passages(spark, documents, "").collect()}
    assert found == {0: own[0], 1: own[1], 2: texts[2], 3: texts[3]}


def test_repeats_around_a_string_match_all_pairs():
    pick = random.Random(3)
    for _ in range(200):
        count, size = pick.randint(2, 12), pick.randint(2, 9)
        lefts = [bytes(pick.choices(b"ab", k=pick.randint(0, 6))) for _ in range(count)]
        rights = [b"x" + bytes(pick.choices(b"ab", k=pick.randint(0, 6))) for _ in range(count)]

        def reached(left, right):
            return {(a, b) for a in range(left + 1) for b in range(right + 1) if a + b >= size}

        expected, furthest, groups = ([set() for _ in lefts] for _ in range(3))
        for i in range(count):
            for j in set(range(count)) - {i}:
                expected[i] |= reached(repeats.agreement(lefts[i], lefts[j]), repeats.agreement(rights[i], rights[j]))
        for k, left, right in zip(*repeats.covered(lefts, rights, size), strict=True):
            furthest[k] |= reached(int(left), int(right))
        for left, right, places, _ in repeats.maximal_repeats(lefts, rights, size):
            for k in places:
                groups[k] |= reached(left, right)
        assert furthest == expected and groups == expected


def test_items_are_found_as_by_search(spark, documents, rows):
    long = next(text for _, text in rows if text and 100 < len(text.split()) < 400)
    items = [(1, " ".join(long.split()[20:60])), (2, "two, WORDS!"), (3, None), (4, "..."), (None, "one"), (5, "nowhere to be found")]
    found = decontamination.contamination(documents, spark.createDataFrame(items, "item_id long, text string")).collect()
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

    def split(text):
        return word.findall("".join(c.lower() if c.isascii() else c for c in text or ""))

    texts = dict(rows)
    for r in found:
        own, hit, names = split(texts[r.doc_id]), set(), set()
        for name, item in items:
            w = split(item)
            size = min(13, len(w))
            windows = {tuple(w[i : i + size]) for i in range(len(w) - size + 1)} if size and name else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256) == (len(own), len(hit), len(names), digest)
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))


def test_quality_counts_match_plain_ones(spark, documents, rows):
    labels = spark.createDataFrame([(k, 1, 0) for k, _ in rows] + [(None, None, None)], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality_rules.judge(documents, labels).collect()}
    for k, text in rows:
        text = text or ""
        w = SPACED.findall(text)
        runs = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        again = {j for i in range(len(w) - 7) if runs[tuple(w[i : i + 8])] > 1 for j in range(i, i + 8)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert tuple(found[k])[1:6] == expected
        assert found[k].base_failed == (len(w) < 20 or 100 * len(again) > 30 * len(w))
        assert found[k].kept == (not found[k].base_failed)  # too few labels to show that any cutoff is safe


def test_cutoffs_reject_few_good_documents(spark):
    """Held-out good documents stay; a signal that only bad documents show gets a cutoff."""
    scored = spark.range(8000).selectExpr("'en' as stratum", "id % 2 = 0 as held", *[
        f"rand({k}) as {name}" for k, name in enumerate(quality_rules.signals())])
    cutoffs = {r.signal: r.cutoff for r in quality_rules.safe_cutoffs(scored).collect()}
    assert set(cutoffs) == set(quality_rules.signals()) and all(0.98 < c <= 1 for c in cutoffs.values())
    assert quality_rules.rejects_few(0, 1000, 0.01, 0.01) and not quality_rules.rejects_few(0, 100, 0.01, 0.01)


def test_a_hundred_held_out_labels_are_enough_for_cutoffs(spark):
    scored = spark.range(240).selectExpr("'de' as stratum", "id % 2 = 0 as held", *[f"0D as {n}" for n in quality_rules.signals()])
    assert {r.signal: r.cutoff for r in quality_rules.safe_cutoffs(scored).collect()} == dict.fromkeys(quality_rules.signals(), 0)


def test_texts_of_any_length_are_cut_at_their_ends():
    import pyarrow as pa

    column = pa.array(["ab cd", None, "", "ef", "x" * 50, "gh ij"])
    found = [(b.first + k, bytes(b.data[s:e])) for b in words.blocks(column, 8) for w in [words.runs(b, words.SPACED)]
             for k in range(len(w.counts)) for s, e in zip(w.starts[w.offsets[k] : w.offsets[k + 1]],
                                                           w.ends[w.offsets[k] : w.offsets[k + 1]], strict=True)]
    assert found == [(0, b"ab"), (0, b"cd"), (3, b"ef"), (4, b"x" * 50), (5, b"gh"), (5, b"ij")]
