"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. A trigram's vector is the product of its
letters' vectors, each rotated by its place, and a text's vector is the sum of those of all
its trigrams. Texts of one language point in similar directions, so the sum of the unit
vectors of its sample texts is a language's prototype, and a text belongs to the prototype
with the largest cosine.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.texts import add_text_columns, bounded_sample, id_remainder, read_corpus_table

DIMENSIONS = 1024
# Letters share this many vectors; alphabets of a few hundred letters get one each.
LETTERS = 1024
SAMPLE_ROWS = 20_000
UNKNOWN = "und"
_CHARACTERS_AT_ONCE = 1 << 20


@functools.lru_cache(maxsize=1)
def _letter_numbers() -> np.ndarray:
    """For each code point, the number of its letter in lower case, or 0 for other characters."""
    points = map(chr, range(0x110000))
    return np.array([1 + ord(c.lower()[0]) % (LETTERS - 1) if c.isalpha() else 0 for c in points], dtype=np.int32)


@functools.lru_cache(maxsize=1)
def _letter_vectors() -> tuple[np.ndarray, ...]:
    """The letters' vectors for the first, second and third place of a trigram. Number 0, a
    gap between words, has a vector, too."""
    signs = np.random.default_rng(3).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8) * 2 - 1
    return tuple(np.roll(signs, place, axis=1) for place in (2, 1, 0))


def text_vector(text: str) -> np.ndarray | None:
    """Unit vector of a text; None if it has no letters."""
    total = np.zeros(DIMENSIONS, dtype=np.float32)
    # Blocks overlap by two characters, so that each trigram is counted once.
    for start in range(0, max(1, len(text)), _CHARACTERS_AT_ONCE):
        block = text[start : start + _CHARACTERS_AT_ONCE + 2].encode("utf-32-le", "replace")
        letters = _letter_numbers()[np.frombuffer(b"\0" * 4 * (not start) + block + b"\0" * 4, dtype="<u4")]
        codes = (letters[:-2] * LETTERS + letters[1:-1]) * LETTERS + letters[2:]
        trigrams, counts = np.unique(codes[letters[1:-1] > 0], return_counts=True)
        first, second, third = _letter_vectors()
        vectors = first[trigrams // LETTERS**2] * second[trigrams // LETTERS % LETTERS] * third[trigrams % LETTERS]
        total += counts.astype(np.float32) @ vectors.astype(np.float32)
    length = np.linalg.norm(total)
    return total / length if length else None


def learn_prototypes(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> dict[str, np.ndarray]:
    """Unit prototype vector of each language in ``labelled`` (``doc_id, text, lang``), from a
    sample of about ``sample_rows`` rows. Rows without language or letters teach nothing."""

    def vectors(texts):
        found = (text_vector(t.decode("utf-8", "replace")) for t in texts)
        return [[None if v is None else v.tobytes() for v in found]]

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, vector in zip(batch.column("lang").to_pylist(), batch.column("vector").to_pylist()):
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + np.frombuffer(vector, dtype=np.float32)
        if sums:
            columns = [pa.array(sums), pa.array([v.tobytes() for v in sums.values()])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "total"])

    sample = bounded_sample(labelled.where("lang is not null").select("doc_id", "lang", "text"), "doc_id", sample_rows)
    # One row per language and task of the sample, which has a fixed number of tasks.
    rows = add_text_columns(sample, vectors, "vector binary").mapInArrow(bundle, "lang string, total binary").collect()
    totals: dict[str, np.ndarray] = {}
    for lang, total in sorted(rows):
        totals[lang] = totals.get(lang, 0) + np.frombuffer(total, dtype=np.float32)
    return {lang: total / np.linalg.norm(total) for lang, total in totals.items()}


def identify_languages(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (the cosine, 0 to 1) to rows with a ``text``, which is
    dropped. Null texts and texts without letters are ``und`` with score 0, and so is every
    text if nothing was learned."""
    names = sorted(prototypes)
    matrix = np.array([prototypes[n] for n in names], dtype=np.float32).reshape(len(names), DIMENSIONS)

    def predict(texts):
        languages, scores = [], []
        for text in texts:
            vector = text_vector(text.decode("utf-8", "replace")) if names else None
            cosines = None if vector is None else matrix @ vector
            best = None if vector is None else int(cosines.argmax())
            languages.append(UNKNOWN if best is None else names[best])
            scores.append(0.0 if best is None else float(min(1, max(0, cosines[best]))))
        return languages, scores

    return add_text_columns(docs, predict, "lang_pred string, score double")


def identify_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = id_remainder(F.col("doc_id"), 4) == 2
    prototypes = learn_prototypes(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), prototypes)
