"""Passages of test items found through the index, against a plain scan of made-up texts."""

import random
import re

import pytest

from trendlens.llm.contamination import build_index, find_items

SCHEMA = "doc_id long, text string, n_words string, found int, places string"


def words_of(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def made_up_texts(seed=3, n=60):
    rng = random.Random(seed)
    common = ["the", "of", "Über", "и", "a1", "x"]
    rare = [f"w{i}" for i in range(40)]
    items = [" ".join(rng.choice(common if rng.random() < 0.7 else rare) for _ in range(rng.choice([1, 2, 5, 6, 9]))) for _ in range(12)]
    items += [None, "", "?!", items[0], "the the the the the"]
    docs = []
    for _ in range(n):
        words = [rng.choice(common + rare[:15]) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5:
            words[3:3] = (rng.choice(items) or "").upper().split()
        docs.append(rng.choice([" ", "-", "\n"]).join(words))
    return docs + [None, "", "!", docs[0]], items


def covered(matches):
    return {place for start, size in matches for place in range(start, start + size)}


def phrases(doc, item, size):
    found = set()
    if not item:
        return found
    windows = {tuple(item[i : i + size]) for i in range(max(1, len(item) - size + 1))}
    for start in range(len(doc)):
        for length in {len(w) for w in windows}:
            if tuple(doc[start : start + length]) in windows:
                found |= set(range(start, start + length))
    return found


@pytest.mark.parametrize("block_bytes", [1 << 20, 40])
def test_phrases_in_small_segments_and_blocks(spark, block_bytes):
    docs, items = made_up_texts()
    rows = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(docs)], SCHEMA).repartition(3)
    asked = spark.createDataFrame([(f"i{i}", t) for i, t in enumerate(items)], "item_id string, text string")
    got = {r.doc_id: r for r in find_items(build_index(rows, segment_bytes=700), asked, window=5, block_bytes=block_bytes).collect()}
    assert len(got) == len(docs)
    for i, text in enumerate(docs):
        doc = words_of(text)
        expected = {f"i{n}": phrases(doc, words_of(item), 5) for n, item in enumerate(items)}
        found = {name: covered((m.start, m.n_words) for m in got[i].matches if m.item_id == name) for name in expected}
        assert found == expected
        assert (got[i].n_words, got[i].n_hit) == (len(doc), len(set().union(*expected.values())))


@pytest.mark.parametrize("slack", [0, 3])
def test_words_near_each_other(spark, slack):
    docs, items = made_up_texts(seed=8)
    rows = spark.createDataFrame([(i, t, "x", 1, "y") for i, t in enumerate(docs)], SCHEMA).repartition(3)
    asked = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: r for r in find_items(build_index(rows), asked, window=5, slack=slack).collect()}
    for i, text in enumerate(docs):
        doc, expected = words_of(text), set()
        for n, item in enumerate(map(words_of, items)):
            for first in range(max(1, len(item) - 4) if item else 0):
                window = item[first : first + 5]
                if any(set(window) <= set(doc[s : s + len(window) + slack]) for s in range(len(doc))):
                    expected.add(n)
        assert {m.item_id for m in got[i].matches} == expected
        for m in got[i].matches:
            assert 0 <= m.start and m.start + m.n_words <= len(doc)


def test_a_text_longer_than_a_segment_and_an_empty_corpus(spark):
    text = "one two three " * 100 + "secret test words stand here"
    rows = spark.createDataFrame([(1, text, "", 1, ""), (2, "test words", "", 1, "")], SCHEMA)
    asked = spark.createDataFrame([(5, "Secret test words!")], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit) for r in find_items(build_index(rows, segment_bytes=50), asked).collect()}
    assert got == {1: (305, 3), 2: (2, 0)}
    assert find_items(build_index(rows.limit(0)), asked).count() == 0
