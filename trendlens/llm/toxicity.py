"""Toxicity scores from a lexicon matched with spelling errors, read in context.

The lexicon is learned from labelled texts: word beginnings found in toxic texts far more
often than chance allows. It is kept as a trie, and a Levenshtein automaton walks along it
with each word of a text, so that terms with a wrong, missing or extra letter are found,
too. The states that this product reaches are built once and remembered, so most words are
dismissed after a few letters. A word is a run of letters, whatever stands around it; in
scripts written without blanks, a term may begin at any letter. Terms of fewer than four
letters must be the whole word.

A term's weight depends on its context: other terms within a few words add to it, and terms
inside a quotation, from its opening to its closing mark, are also counted apart. A logistic
regression over these counts, fitted to the labelled sample, gives the score; as long as no
labelled text quotes a term, a quoted one weighs as much as any other.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.texts import add_text_columns, id_remainder, labelled_sample, read_corpus_table, text_bytes

SAMPLE_ROWS = 20_000
THRESHOLD = 0.3
# Evidence, as a log likelihood ratio, that a term is more frequent in toxic texts.
MIN_EVIDENCE = 14.0
MIN_TOXIC_SHARE = 0.8
# Letters of a word beginning; shorter words are terms only as a whole.
SHORTEST, LONGEST = 4, 14
# Terms of at least this many letters may be misspelled by one letter.
FUZZY_LETTERS = 5
WINDOW = 8
# Quotations within a line. Marks that open and close alike must stand at the edges of words.
_QUOTED = re.compile(
    r"""(?<!\w)(["'])(?=\S)[^\n]*?(?<=\S)\1(?!\w)|“[^”\n]*”|„[^“”\n]*[“”]|‘[^\n]*?’(?!\w)|«[^»\n]*»|»[^«\n]*«|「[^」\n]*」|『[^』\n]*』"""
)
_WORDS = re.compile(r"[^\W\d_]+")
# Letters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, which put no blanks between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_HAS_UNSPACED = re.compile(f"[{_UNSPACED}]")
# Places where a term may begin.
_STARTS = re.compile(rf"(?=[{_UNSPACED}])[^\W\d_]|(?:(?![{_UNSPACED}])[^\W\d_])+")
_END = " "  # closes a word, so that a term can ask for the whole of it
_REMEMBERED = 250_000
_DEAD = -1


def term_places(text: str) -> list[tuple[int, str]]:
    """Where terms may begin in ``text``, each with the letters from there to the word's end.

    In scripts without blanks these are the next letters, at most ``LONGEST``.
    """
    if not _HAS_UNSPACED.search(text):
        return [(m.start(), m.group() + _END) for m in _WORDS.finditer(text)]
    places = []
    for run in _WORDS.finditer(text):
        for start in _STARTS.finditer(run.group()):
            if _HAS_UNSPACED.match(start.group()):
                places.append((run.start() + start.start(), run.group()[start.start() : start.start() + LONGEST]))
            else:
                places.append((run.start() + start.start(), start.group() + _END))
    return places


def word_beginnings(word: str) -> list[str]:
    """The terms that a word from ``term_places`` may show."""
    if not word.endswith(_END):
        return [word[:n] for n in range(1, len(word) + 1)]
    if len(word) <= SHORTEST:
        return [word]
    return [word[:n] for n in range(SHORTEST, min(len(word) - 1, LONGEST) + 1)]


class FuzzyLexicon:
    """Finds words that begin with a term, or with one misspelled by a letter."""

    def __init__(self, terms: list[str]):
        self._children: list[dict[str, int]] = [{}]
        self._allowed: dict[int, int] = {}
        for term in terms:
            node = 0
            for letter in term:
                if letter not in self._children[node]:
                    self._children[node][letter] = len(self._children)
                    self._children.append({})
                node = self._children[node][letter]
            self._allowed[node] = int(len(term) >= FUZZY_LETTERS)
        self._numbers: dict[frozenset, int] = {}
        self._states: list[dict[int, int]] = []
        self._errors: list[int | None] = []
        self._moves: dict[tuple[int, str], int] = {}
        self._start = self._state({0: 0})
        self._clean: set[str] = set()
        self._found: set[str] = set()

    def _state(self, nodes: dict[int, int]) -> int:
        """Number of the state that holds these trie nodes with their fewest errors, and those
        reached by leaving out a letter of the term."""
        for node in [n for n, errors in nodes.items() if not errors]:
            for child in self._children[node].values():
                nodes.setdefault(child, 1)
        if not nodes:
            return _DEAD
        key = frozenset(nodes.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._states)
            self._states.append(nodes)
            ends = [e for n, e in nodes.items() if e <= self._allowed.get(n, -1)]
            self._errors.append(min(ends, default=None))
        return self._numbers[key]

    def _move(self, state: int, letter: str) -> int:
        after: dict[int, int] = {}
        for node, errors in self._states[state].items():
            if letter in self._children[node]:
                child = self._children[node][letter]
                after[child] = min(errors, after.get(child, errors))
            if not errors:  # a wrong letter, or one too many
                for other in (node, *self._children[node].values()):
                    after.setdefault(other, 1)
        self._moves[state, letter] = number = self._state(after)
        return number

    def errors(self, word: str) -> int | None:
        """Misspelled letters (0 or 1) of the best term at the word's beginning, if any."""
        state, best = self._start, None
        for letter in word:
            state = self._moves.get((state, letter)) or self._move(state, letter)
            if state == _DEAD:
                break
            if self._errors[state] is not None:
                best = self._errors[state] if best is None else min(best, self._errors[state])
                if not best:
                    break
        return best

    def any_match(self, tokens: list[str]) -> bool:
        """Whether a term begins anywhere in ``tokens``, each of which is looked at once."""
        distinct = set(tokens)
        for token in distinct - self._clean - self._found:
            matched = any(self.errors(word) is not None for _, word in term_places(token))
            (self._found if matched else self._clean).add(token)
        matched = not distinct.isdisjoint(self._found)
        if len(self._clean) + len(self._found) > _REMEMBERED:
            self._clean.clear()
            self._found.clear()
        return matched

    def __reduce__(self):
        terms, stack = [], [("", 0)]
        while stack:
            term, node = stack.pop()
            terms += [term] * (node in self._allowed)
            stack += [(term + letter, child) for letter, child in self._children[node].items()]
        return FuzzyLexicon, (sorted(terms),)


def context_features(text: str, lexicon: FuzzyLexicon) -> list[float]:
    """Counts that tell abuse from other texts: exact and misspelled terms, those quoted, the
    densest window of terms, and terms per word."""
    text = text.lower()
    if not lexicon.any_match(text.split()):
        return [0.0] * 5
    starts, words = zip(*term_places(text))
    errors = {w: lexicon.errors(w) for w in set(words)}
    places = [i for i, w in enumerate(words) if errors[w] is not None]
    quotations = [m.span() for m in _QUOTED.finditer(text)]
    misspelled = sum(errors[words[place]] for place in places)
    exact = len(places) - misspelled
    quoted = densest = last = at = 0
    for first, place in enumerate(places):
        while at < len(quotations) and quotations[at][1] <= starts[place]:
            at += 1
        quoted += at < len(quotations) and quotations[at][0] < starts[place]
        while last < len(places) and places[last] <= place + WINDOW:
            last += 1
        densest = max(densest, last - first)
    return [math.log1p(exact), math.log1p(misspelled), math.log1p(quoted), math.log1p(densest), len(places) / len(words)]


def learn_terms(sample: DataFrame) -> list[str]:
    """Word beginnings typical of the toxic texts among ``text, label``, a sample of bounded size.

    A beginning is left out if a shorter one serves, or if one more letter belongs to nearly
    all its words, so that a family of words is listed by what its words share.
    """

    def count(batches):
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(text_bytes(batch.column("text")), batch.column("label").to_pylist()):
                words = {word for _, word in term_places(text.decode("utf-8", "replace").lower())}
                starts = {start for word in words for start in word_beginnings(word)}
                (toxic if label else other).update(starts)
        terms = list(toxic | other)
        columns = [pa.array(terms, pa.string())] + [pa.array([c[t] for t in terms], pa.int64()) for c in (toxic, other)]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "other"])

    totals = {bool(r.label): r["count"] for r in sample.groupBy("label").count().collect()}
    if len(totals) < 2:
        return []
    rate = totals[True] / sum(totals.values())
    share = F.col("toxic") / (F.col("toxic") + F.col("other"))
    clean = F.when(share < 1, F.col("other") * F.log((1 - share) / (1 - rate))).otherwise(0.0)
    counts = (
        sample.mapInArrow(count, "term string, toxic long, other long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((share >= MIN_TOXIC_SHARE) & (F.col("toxic") * F.log(share / rate) + clean >= MIN_EVIDENCE))
    )
    toxic = {r.term: r.toxic for r in counts.collect()}
    longer: dict[str, int] = {}
    for term, n in toxic.items():
        longer[term[:-1]] = max(n, longer.get(term[:-1], 0))
    chosen: set[str] = set()
    for term in sorted(toxic, key=lambda t: (len(t), t)):
        if longer.get(term, 0) < 0.8 * toxic[term] and not any(term[:n] in chosen for n in range(1, len(term))):
            chosen.add(term)
    return sorted(chosen)


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression, intercept last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([ridge] * (x.shape[1] - 1) + [1e-3])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty, x.T @ (labels - p) - penalty @ weights)
        weights += np.clip(step, -5, 5)
    return weights


@dataclass
class ToxicityModel:
    lexicon: FuzzyLexicon
    weights: np.ndarray

    def scores(self, texts: list[bytes]) -> list[float]:
        features = np.array([context_features(t.decode("utf-8", "replace"), self.lexicon) for t in texts]).reshape(-1, 5)
        return (1 / (1 + np.exp(-np.clip(features @ self.weights[:-1] + self.weights[-1], -30, 30)))).tolist()


def learn_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learns lexicon and weights from about ``sample_rows`` labelled documents at most.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or null). Without labels of both kinds the
    lexicon is empty and every text scores low.
    """
    sample = labelled_sample(docs, labels, "toxic", sample_rows).dropDuplicates(["text"]).persist()
    lexicon = FuzzyLexicon(learn_terms(sample))

    def features(texts):
        return [[context_features(t.decode("utf-8", "replace"), lexicon) for t in texts]]

    rows = add_text_columns(sample, features, "features array<double>").collect()
    sample.unpersist()
    x = np.array([r.features for r in rows]).reshape(-1, 5)
    y = np.array([r.label for r in rows], dtype=float)
    weights = fit_logistic(x, y) if 0 < y.sum() < len(y) else np.array([0.0] * 5 + [-5.0])
    return ToxicityModel(lexicon, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel, score: str = "score", keep_text: bool = False) -> DataFrame:
    """Adds the column ``score`` (0 to 1) to rows with a ``text``, which is dropped unless
    ``keep_text``. Null and empty texts score like any text without terms."""
    return add_text_columns(docs, lambda texts: [model.scores(texts)], f"`{score}` double", keep_text)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the ids is held out from learning."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    model = learn_toxicity(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
