"""Corpus operators on small made-up rows: brute force, round trips, and odd input."""

import hashlib
import random
import re
import string
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trendlens.llm import (
    bpe,
    components,
    exact_dedup,
    language_id,
    passage_quality,
    quality_rules,
    simhash,
    source_mixing,
    toxicity,
    warc_zip,
)

WORDS = {"en": "the river stone walks under green hills with bright sails".split(), "de": "über grüne straßen läuft schön müde größe".split()}
# Clashing names: these columns are called like columns that operators add.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double, kept string, n_tokens string, size int"


def made_up_rows(n=120):
    rng = random.Random(4)
    texts = []
    for i in range(n):
        lang = "de" if i % 3 == 0 else "en"
        words = [rng.choice(WORDS[lang]) + rng.choice(["", "s", "en", ","]) for _ in range(rng.randint(25, 90))]
        texts.append((" ".join(words), lang))
    rows = [(i, t, lang, f"s{i % 4}") for i, (t, lang) in enumerate(texts)]
    odd = [(500, None), (501, ""), (502, " \t\n"), (503, "one"), (504, "a  b\tc"), (505, "a b c"), (None, "a b\nc"), (506, "x" * 70_000 + " y" * 9000)]
    rows += [(i, t, None, None) for i, t in odd]
    rows += [rows[0], rows[0], (507, rows[1][1], "en", "s1")]
    return [(*r, 1, 0.5, "x", "y", 3) for r in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def labels(spark):
    rows = [(i, i % 5 and 1, int(i % 7 == 0)) for i in range(120)] + [(500, None, None), (501, 1, 0), (3, 1, 0)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def spaced(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def slow_fingerprint(data):
    numbers = []
    for base in exact_dedup.BASES:
        value = 0
        for byte in data:
            value = (value * base + byte + 1) % exact_dedup.PRIME
        numbers.append(value.to_bytes(4, "little"))
    return b"".join(numbers)


@pytest.mark.parametrize("size", [0, 1, exact_dedup.CHUNK, exact_dedup.CHUNK + 1, exact_dedup.BLOCK + 17])
def test_block_fingerprints_combine_to_that_of_the_text(size):
    data = np.random.default_rng(size).bytes(size)
    assert exact_dedup.fingerprint(data) == slow_fingerprint(data)


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_duplicates(docs, monkeypatch, colliding):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[spaced(row.text)].append(row.doc_id)
    if colliding:  # texts of equal length share a fingerprint, so only their comparison tells them apart
        same = lambda texts: ([b"0"] * len(texts), [len(t) for t in texts], [hashlib.sha256(t).hexdigest() for t in texts])
        monkeypatch.setattr(exact_dedup, "_describe", same)
        monkeypatch.setattr(exact_dedup, "mixed_fingerprints", lambda docs: docs)
    got = exact_dedup.exact_duplicates(docs).collect()
    digests = {hashlib.sha256(t.encode()).hexdigest(): ids for t, ids in groups.items()}
    assert Counter(r.doc_id for r in got) == Counter(i for ids in groups.values() for i in ids)
    for row in got:
        ids = digests[row.text_sha256]
        assert (row.keep_id, row.group_size) == (min(i for i in ids if i is not None), len(ids))
    assert Counter(r.text_sha256 for r in got if r.kept) == Counter(digests.keys())


def test_differing_texts_never_share_a_fingerprint_here(spark):
    rows = spark.createDataFrame([("ab",), ("ab",), ("cd",)], "text string")
    assert exact_dedup.mixed_fingerprints(rows).isEmpty()


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (3, 2)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


def test_near_duplicates_equal_all_pairs(docs, spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    near = [centre ^ sum(1 << b for b in rng.sample(range(64), 2)) for _ in range(150)]  # one dense group
    values = np.unique(np.array(near + [rng.getrandbits(64) for _ in range(300)], dtype=np.uint64))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(frame).collect()]
    pairs = np.argwhere(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4, 1))
    a, b = (values[pairs[:, i]] for i in (0, 1))
    expected = dict(zip(*(x.tolist() for x in simhash.spanning_links(a, b))))
    a, b = (np.array(x, dtype=np.int64).view(np.uint64) for x in zip(*links))
    assert dict(zip(*(x.tolist() for x in simhash.spanning_links(a, b)))) == expected and len(links) < 40 * len(values)

    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert got[500].fingerprint == "0" * 16 and got[502].component_id == 500
    assert got[507].component_id == 1 and got[505].component_id == got[504].component_id == 504


def test_language_is_recognised(docs):
    held_out = F.coalesce(F.col("doc_id") % 4 == 2, F.lit(False))
    prototypes = language_id.learn_prototypes(docs.where(~held_out))
    got = language_id.identify_languages(docs.select("doc_id", "lang", "text"), prototypes).collect()
    assert all(r.lang_pred == r.lang for r in got if r.lang)
    assert {r.lang_pred for r in got if r.doc_id in (500, 501, 502)} == {"und"}


def test_lexicon_finds_misspelled_beginnings_only():
    lexicon = toxicity.FuzzyLexicon(["grumble", "zorg"])
    cases = {"grumbles": 0, "grunble": 1, "grmble": 1, "grummble": 1, "grnmbel": None, "zorgen": 0, "zarg": None, "hill": None, "": None}
    assert {w: lexicon.errors(w) for w in cases} == cases


def test_quoted_terms_count_apart():
    lexicon = toxicity.FuzzyLexicon(["grumble"])
    plain = toxicity.context_features("you grumble here", lexicon)
    quoted = toxicity.context_features('they wrote "you grumble here" once', lexicon)
    assert plain[0] > 0 == plain[2] and quoted[2] > 0 and quoted[0] == plain[0]


@pytest.mark.parametrize(
    "text, quoted",
    [
        ('he said "hi" then you grumble and she said "bye"', False),
        ('he said "hi then you grumble and left', False),
        ("don't say you grumble, it's rude", False),
        ("they wrote 'you grumble here' once", True),
        ("er schrieb „you grumble“ und ging", True),
        ('"one" two «you grumble» three', True),
    ],
)
def test_only_terms_inside_a_quotation_are_quoted(text, quoted):
    # "grumble" stands for an insult.
    features = toxicity.context_features(text, toxicity.FuzzyLexicon(["grumble"]))
    assert features[0] > 0 and (features[2] > 0) == quoted


@pytest.mark.parametrize("text", ["d'grumble", "dumb-grumble", "you...grumble", "we/grumbles", "you,grunble,here", "a zog!", "他是大笨蛋吗"])
def test_terms_are_found_in_every_run_of_letters(text):
    # Made-up insults, but for the mild Chinese one.
    lexicon = toxicity.FuzzyLexicon(["grumble", "zog ", "笨蛋"])
    assert any(toxicity.context_features(text, lexicon))
    assert not any(toxicity.context_features("zogs he-tumbles 蛋笨", lexicon))


def test_short_and_unspaced_terms_are_learned(spark):
    # "zog" is a made-up insult.
    toxic = ["the hill/zog is green", "他是大笨蛋吗", "笨蛋走开", "你个笨蛋"]
    clean = ["the hill/zogs is green", "他是大好人吗", "鸡蛋走开", "你个好人"]
    rows = [(text, int(text in toxic)) for text in toxic + clean] * 40
    assert {"zog ", "笨蛋"} <= set(toxicity.learn_terms(spark.createDataFrame(rows, "text string, label int")))


def test_toxicity_is_learned_from_labels(docs, labels):
    # "zorgle" is a made-up insult; every text labelled toxic contains it.
    marked = docs.withColumn("text", F.when(F.col("doc_id") % 7 == 0, F.concat("text", F.lit(" zorgle zorgling"))).otherwise(F.col("text")))
    model = toxicity.learn_toxicity(marked, labels)
    got = toxicity.score_toxicity(marked.select("doc_id", "text"), model).collect()
    for row in got:
        if row.doc_id is not None and row.doc_id < 120:
            assert (row.score >= toxicity.THRESHOLD) == (row.doc_id % 7 == 0)


def test_mix_meets_targets_and_limits(docs):
    got = source_mixing.mix_counts(docs).collect()
    assert len(got) == docs.count() and all(r["size"] * 2 >= r.taken >= 0 for r in got)
    targets = {(r.source_size, r.target) for r in got}
    assert sum(t for _, t in targets) == pytest.approx(1.5 * sum(s for s, _ in targets))
    assert all(t <= 2 * s + 1e-6 for s, t in targets)
    assert source_mixing.mix_documents(docs).columns == docs.columns


def test_attention_gradients():
    rng = np.random.default_rng(2)
    documents, labels = [rng.random((n, passage_quality.FEATURES)) for n in (1, 3, 2)], np.array([1.0, 0, 1])
    model = passage_quality.fit_attention_model(documents, labels)
    passages, starts = np.concatenate(documents), np.array([0, 1, 4])

    def loss():
        p = model.forward(passages, starts)["score"]
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for weight in model.weights.values():
        weight[:] = rng.normal(0, 0.5, weight.shape)
    for name, slope in model.gradients(model.forward(passages, starts), starts, labels).items():
        weight, at = model.weights[name], (0,) * model.weights[name].ndim
        value = weight[at]
        weight[at] = value + 1e-5
        above = loss()
        weight[at] = value - 1e-5
        assert (above - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-7)
        weight[at] = value


def test_quality_can_depend_on_words_alone(spark):
    """Made-up texts of the same shape; good and bad ones share all but a few words."""
    rng = random.Random(4)
    common = ["".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(40)]
    own = {1: ["lemma", "proof", "axiom"], 0: ["bonus", "click", "prize"]}
    rows = [(i, " ".join(rng.choices(common, k=150) + rng.choices(own[i % 2], k=20)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = passage_quality.learn_quality(docs.select("doc_id", "text"), docs.where("doc_id < 300").select("doc_id", "quality"))
    scored = passage_quality.score_quality(docs.where("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == r.quality for r in scored) >= 95


def test_codec_equals_the_tokenizers_library():
    from tokenizers import Tokenizer

    path = bpe.vocabulary_file()
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        codec = bpe.codec(file.read())
    rng = random.Random(8)
    texts = ["", "  ", "<|endoftext|> A<|startoftext|>b <|endofText|>", "it'S don't ΣΑΣ \x1c x\x1dy Café é 東京 🙂!!", "a" * 99]
    texts += ["".join(rng.choices(string.ascii_lowercase[:8] + "eeaa '!.\n9é", k=rng.randint(1, 60))) for _ in range(1500)]
    # Marks of newer Unicode versions keep their place among others.
    texts += [f"a\u0345{mark}\u0334 x{mark}\u0301" for mark in "\u0898\u08ca\u0c3c\u1abf\u1df6\U0001e4ec\u0301\u0327"] + ["\U00011935\U00011930"]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = codec.encode(text)
        assert ids.tolist() == expected, text
        assert codec.decode(ids).decode() == library.decode(expected, skip_special_tokens=False)


def test_repeated_windows_equal_brute_force():
    rng = random.Random(3)
    for _ in range(200):
        words = [rng.choice([b"a", b"b"]) for _ in range(rng.randint(0, 40))]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        marked = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_window_words(words) == len(marked)


def test_every_measure_can_reject_texts_that_pass_the_fixed_rules():
    highest = {"repeated_word_share": quality_rules.MAX_REPEATED_PERCENT / 100, "symbols_per_word": np.inf, "chars_per_word": np.inf}
    for measure, least_distance in quality_rules.MEASURES.items():
        assert quality_rules.REACH * least_distance < highest.get(measure, 1), measure


def test_rules_reject_the_odd_one_out(docs):
    noisy = docs.where("doc_id = 5").withColumn("text", F.regexp_replace("text", " ", "### ")).withColumn("doc_id", F.lit(900).cast("long"))
    got = {r.doc_id: r for r in quality_rules.quality_verdicts(docs.unionByName(noisy)).collect()}
    assert got[5].kept and not got[900].kept and not got[900].base_failed and got[500].base_failed


def test_archive_round_trip(spark, tmp_path):
    html = ["<p>á</p>", "<p>á</p>", None, "", "x" * 300_000]
    rows = [(i, None if i == 1 else f"http://example.com/{i}\n", h) for i, h in enumerate(html)] + [(0, "u", html[0])]
    got = warc_zip.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    kinds = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got)
    assert kinds == Counter([(0, "response", None, 9), (0, "revisit", 0, 9), (1, "revisit", 0, 9), (2, "response", None, 0), (3, "revisit", 2, 0), (4, "response", None, 300_000)])
    assert all(r.payload is None if r.record_type == "revisit" else len(r.payload) == r.payload_bytes for r in got)


def test_zip64_directory_is_read(tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)  # so that small sizes use the wide fields
    record = warc_zip.warc_record(1, "u", b"abc", "D", None, False)
    warc_zip.write_package(str(tmp_path / "a.wacz"), [record, record])
    (first, length), (second, _) = warc_zip.record_ranges(str(tmp_path / "a.wacz"))
    data = (tmp_path / "a.wacz").read_bytes()
    assert data[first : first + length] == record == data[second : second + length]


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages_keep_the_columns(spark, docs, labels, tmp_path, empty):
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    rows = docs.limit(0) if empty else docs
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        if number < 4:
            expected = rows.columns
        stage(spark, rows, str(tmp_path)).write.parquet(str(tmp_path / str(number)))
        rows = spark.read.parquet(str(tmp_path / str(number)))
        assert number == 4 or rows.columns == expected
        assert rows.isEmpty() == empty


def test_thresholds_are_quartiles_and_repeat(spark):
    rng = np.random.default_rng(4)
    n = 20_000
    values = {m: rng.gamma(2, 0.2, n) for m in quality_rules.MEASURES}
    sources = ["big" if i % 100 else "small" for i in range(n)]
    rows = spark.createDataFrame([("en", s, *map(float, v)) for s, v in zip(sources, zip(*values.values()))], ["lang", "source", *values])
    found = [{r.of_source: r.quartiles for r in quality_rules.thresholds(rows.repartition(k)).collect()} for k in (2, 7)]
    assert found[0] == found[1]
    big = np.array(sources) == "big"
    for measure, least_distance in quality_rules.MEASURES.items():
        near = least_distance / quality_rules.BUCKETS
        assert found[0]["big"][measure] == pytest.approx(np.quantile(values[measure][big], [0.25, 0.75]), abs=near * 1.5)
