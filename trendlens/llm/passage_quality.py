"""Document quality from passages, learned with attention-based multiple-instance learning.

Only whole documents carry labels, but what makes one bad may fill just a part of it. So a
text is cut into passages of a few dozen words, each passage is described by a few shares
(capitals, symbols, repeated words and so on) and by its words, counted in buckets of a hash. A
small layer encodes these, and a gated attention layer learns how much each passage counts. The weighted sum of the encoded
passages is the document's representation, from which its score follows.

The model is fitted to a bounded sample of labelled documents; scoring reads every passage.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.texts import add_text_columns, id_remainder, labelled_sample, read_corpus_table

PASSAGE_WORDS = 64
SAMPLE_ROWS = 4_000
THRESHOLD = 0.5
ENCODED, GATES = 12, 8
STEPS, LEARNING_RATE, DECAY = 250, 0.02, 1e-4

# Kinds of bytes whose shares describe a passage; 0 is any other byte.
_KINDS = (b"abcdefghijklmnopqrstuvwxyz", bytes(range(65, 91)), b"0123456789", b"|", b"#*$%&<>", b".,", b"!?", bytes(range(128, 256)))
_KIND_OF = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(_KINDS, 1):
    _KIND_OF[list(_bytes)] = _number
WORD_BUCKETS = 64
SHARES = len(_KINDS) + 5
FEATURES = SHARES + WORD_BUCKETS


def passage_features(text: bytes) -> np.ndarray:
    """One row of features per passage; a text without words is one passage of zeros."""
    words = text.split()
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), dtype=np.float32)
    for row, start in zip(rows, range(0, len(words), PASSAGE_WORDS)):
        passage = words[start : start + PASSAGE_WORDS]
        letters = b"".join(passage)
        kinds = np.bincount(_KIND_OF[np.frombuffer(letters, dtype=np.uint8)], minlength=len(_KINDS) + 1)
        row[: len(kinds)] = kinds / len(letters)
        row[len(kinds) : SHARES] = (
            len(letters) / len(passage) / 10,
            len(set(passage)) / len(passage),
            sum(map(eq, passage, passage[1:])) / len(passage),
            len(passage) / PASSAGE_WORDS,
        )
    buckets = np.array([crc32(word) % WORD_BUCKETS for word in text.lower().split()], dtype=np.int64)
    buckets += np.arange(len(buckets)) // PASSAGE_WORDS * WORD_BUCKETS
    rows[:, SHARES:] = np.bincount(buckets, minlength=len(rows) * WORD_BUCKETS).reshape(-1, WORD_BUCKETS) / PASSAGE_WORDS
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights by name, and the mean and spread of the features they were fitted to."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    spread: np.ndarray

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages begin at the rows ``starts``, and what led there."""
        w = self.weights
        sizes = np.diff(np.r_[starts, len(passages)])
        x = (passages - self.mean) / self.spread
        encoded = np.tanh(x @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(encoded @ w["content"]), _sigmoid(encoded @ w["gate"])
        level = (content * gate) @ w["attend"]
        level = np.exp(level - np.repeat(np.maximum.reduceat(level, starts), sizes))
        attention = level / np.repeat(np.add.reduceat(level, starts), sizes)
        document = np.add.reduceat(attention[:, None] * encoded, starts)
        score = _sigmoid(document @ w["score"] + w["score_bias"])
        return {"x": x, "sizes": sizes, "encoded": encoded, "content": content, "gate": gate, "attention": attention, "document": document, "score": score}

    def gradients(self, made: dict[str, np.ndarray], starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss by weight."""
        w, sizes, encoded, attention = self.weights, made["sizes"], made["encoded"], made["attention"]
        error = (made["score"] - labels) / len(labels)
        by_document = np.repeat(np.outer(error, w["score"]), sizes, axis=0)
        by_attention = (by_document * encoded).sum(axis=1)
        mean = np.repeat(np.add.reduceat(attention * by_attention, starts), sizes)
        by_level = attention * (by_attention - mean)
        gated = np.outer(by_level, w["attend"])
        by_content = gated * made["gate"] * (1 - made["content"] ** 2)
        by_gate = gated * made["content"] * made["gate"] * (1 - made["gate"])
        by_encoded = attention[:, None] * by_document + by_content @ w["content"].T + by_gate @ w["gate"].T
        by_encoded *= 1 - encoded**2
        return {
            "encode": made["x"].T @ by_encoded,
            "encode_bias": by_encoded.sum(axis=0),
            "content": encoded.T @ by_content,
            "gate": encoded.T @ by_gate,
            "attend": (made["content"] * made["gate"]).T @ by_level,
            "score": made["document"].T @ error,
            "score_bias": error.sum(keepdims=True),
        }


def fit_attention_model(documents: list[np.ndarray], labels: np.ndarray, seed: int = 5) -> AttentionModel:
    """Fits the model by Adam over all documents at once. No documents give a model that
    scores everything 0.5."""
    passages = np.concatenate([np.zeros((0, FEATURES), np.float32), *documents]).astype(np.float64)
    starts = np.cumsum([0, *map(len, documents)])[:-1]
    random = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, ENCODED), "encode_bias": ENCODED, "content": (ENCODED, GATES), "gate": (ENCODED, GATES), "attend": GATES, "score": ENCODED, "score_bias": 1}
    weights = {n: np.zeros(s) if n.endswith("bias") else random.normal(0, 0.3, s) for n, s in shapes.items()}
    if not documents:
        return AttentionModel(weights | {"score": np.zeros(ENCODED)}, np.zeros(FEATURES), np.ones(FEATURES))
    model = AttentionModel(weights, passages.mean(axis=0), passages.std(axis=0) + 1e-3)
    moments = {n: (np.zeros_like(w), np.zeros_like(w)) for n, w in weights.items()}
    for step in range(1, STEPS + 1):
        for name, slope in model.gradients(model.forward(passages, starts), starts, labels).items():
            slope = slope + DECAY * weights[name]
            first, second = moments[name]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope**2 - second)
            weights[name] -= LEARNING_RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AttentionModel:
    """Fits the model to about ``sample_rows`` labelled documents at most. ``labels`` has
    ``doc_id`` and ``quality`` (1, 0 or null)."""

    def describe(texts):
        return [[passage_features(t).tobytes() for t in texts]]

    sample = labelled_sample(docs, labels, "quality", sample_rows)
    rows = sorted(tuple(r) for r in add_text_columns(sample, describe, "passages binary").collect())
    documents = [np.frombuffer(p, dtype=np.float32).reshape(-1, FEATURES) for _, p in rows]
    return fit_attention_model(documents, np.array([label for label, _ in rows], dtype=np.float64))


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Adds ``score`` (0 to 1, higher: better) to rows with a ``text``, which is dropped.

    Null, empty and blank texts are one passage of zeros and get a score like any other.
    An empty table gives an empty result.
    """

    def score(texts):
        documents = [passage_features(t) for t in texts]
        starts = np.cumsum([0, *map(len, documents)])[:-1]
        return [model.forward(np.concatenate(documents), starts)["score"]]

    return add_text_columns(docs, score, "score double")


def quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a third of the ids is held out from learning."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    labels = read_corpus_table(spark, tables_dir, "labels")
    held_out = id_remainder(F.col("doc_id"), 3) == 1
    model = learn_quality(docs, labels.where(~held_out))
    scored = score_quality(docs.select("doc_id", held_out.alias("held_out"), "text"), model)
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
