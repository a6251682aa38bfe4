"""The audit of filters against running them one after another over made-up texts."""

import random
import re
from collections import Counter
from itertools import permutations

from trendlens.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, source string, part int, failed string, n int, good string"


def made_up_documents():
    rng = random.Random(5)
    words = [f"word{i}" for i in range(90)]
    texts = []
    for _ in range(120):
        text = [rng.choice(words[: rng.choice([20, 90])]) for _ in range(rng.choice([49, 50, 60, 80]))]
        if rng.random() < 0.3:
            text[3] = "SHOUTING" * rng.randint(1, 9)
        if rng.random() < 0.3:
            text[5] += rng.choice("#$%&*|")
        texts.append(" ".join(text))
    texts += [None, "", "", "\t", "É" * 30 + " A"]
    rows = [(i, rng.choice(texts), rng.choice(["web", "books", None, ""])) for i in range(400)]
    rng.shuffle(rows)
    return rows


def slow_audit(rows, labels):
    first = {}
    for doc_id, text, _ in sorted(rows):
        first.setdefault(text or "", doc_id)
    failed = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        failed[doc_id] = {f for f, fails in tests.items() if fails}
    found, totals = {}, Counter()
    for part in {source or "" for _, _, source in rows}:
        ids = {doc_id for doc_id, _, source in rows if (source or "") == part}
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                failing = {d for d in ids if name in failed[d]}
                gone = left & failing
                left -= gone
                totals[part, name] += len(gone)
                found[part, "".join(order), step] = [
                    len(left),
                    len(gone),
                    len(failing - gone),
                    sum(failed[d] == {name} for d in ids),
                    sum(labels.get(d, (0, 0))[0] == 1 for d in gone),
                    sum(labels.get(d, (0, 0))[1] == 1 for d in gone),
                ]
    return {key: (*row, totals[key[0], key[1][key[2] - 1]]) for key, row in found.items()}


def test_all_orders_of_the_filters(spark):
    rows = made_up_documents()
    labels = {i: (i % 3 and 1, int(i % 7 == 0)) for i in range(0, 500, 2)} | {4: (None, None)}
    docs = spark.createDataFrame([(*r, 1, "x", 2, "y") for r in rows], SCHEMA).repartition(5)
    marks = spark.createDataFrame([(i, *marks) for i, marks in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(docs, marks).collect()}
    assert got == slow_audit(rows, labels)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    rows = [(None, "a b", "s"), (2, "a b", "s"), (2, "a b", "s"), (None, "c", None)]
    docs = spark.createDataFrame([(*r, 1, "x", 2, "y") for r in rows], SCHEMA)
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = {r.part: r for r in audit_filters(docs, marks).where("filter_order = 'EABCD' and step = 1").collect()}
    assert (got["s"].kept, got["s"].removed, got[""].kept) == (1, 2, 1)
    assert audit_filters(docs.limit(0), marks).count() == 0
