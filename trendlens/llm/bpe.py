"""Exact byte-pair encoding by longest matches, and decoding by an offset table.

Merging pairs in order of rank gives each word exactly one split into tokens, and a split
is that one when every two neighbours are compatible: merging their joined text again
yields the same two tokens. So a word is split at the longest tokens that an Aho-Corasick
automaton finds. Where neighbours aren't compatible, the encoder steps back to the next
shorter token. A position that led nowhere is never entered again, which keeps the work
linear in the word's length.

The codec reads a ``tokenizers`` JSON file whose model is BPE with a word-end suffix over
byte-level characters: NFC, lower case, words by a split pattern. The file's text travels
to the executors in a broadcast; it has a fixed size.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import re
import unicodedata
from array import array

import ahocorasick
import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from trendlens.llm.texts import add_text_columns, read_corpus_table

VOCABULARY = "word_bpe_49k.json"
# Stands for the word end inside a word's text, whose characters are bytes (0 to 255).
_WORD_END = "Ā"
# str.split() also splits at these, but the tokenizer takes them for symbols.
_SEPARATORS = re.compile("[\x1c-\x1f]")
# Combining characters that Unicode added or changed after version 9. The tokenizer composes text by
# that version's tables, to which these are ordinary characters: no mark moves past them.
_NEWER_MARKS = re.compile(
    r"([\u07fd\u0898-\u089f\u08ca-\u08d3\u09fe\u0c3c\u0d3b\u0d3c\u0eba\u1715\u1abf-\u1ace\u1df6-\u1dfa\ua82c"
    r"\U00010d24-\U00010d27\U00010eab\U00010eac\U00010efd-\U00010eff\U00010f46-\U00010f50\U00010f82-\U00010f85"
    r"\U00011070\U0001133b\U0001145e\U00011839\U0001183a\U00011930\U0001193d\U0001193e\U00011943\U000119e0"
    r"\U00011a34\U00011a47\U00011a99\U00011d42\U00011d44\U00011d45\U00011d97\U00011f41\U00011f42\U00016ff0"
    r"\U00016ff1\U0001e08f\U0001e130-\U0001e136\U0001e2ae\U0001e2ec-\U0001e2ef\U0001e4ec-\U0001e4ef])"
)
_CACHED_CHUNKS = 400_000
_CACHED_PAIRS = 500_000


def _byte_characters() -> dict[str, str]:
    """Byte-level vocabularies write printable bytes as they are and others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in plain)
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


def composed(text: str) -> str:
    """The text in NFC, as of the tokenizer's version of Unicode."""
    # A text in NFC stays as it is under either version, and most texts are.
    if unicodedata.normalize("NFC", text) == text:
        return text
    return "".join([unicodedata.normalize("NFC", part) for part in _NEWER_MARKS.split(text)])


class BpeCodec:
    """Encodes texts to token ids and back."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        model = spec["model"]
        suffix = model["end_of_word_suffix"]
        to_byte = _byte_characters()

        def as_bytes(token: str) -> str:
            body = token.removesuffix(suffix)
            return "".join(map(to_byte.__getitem__, body)) + _WORD_END * (body != token)

        ids = {as_bytes(t): i for t, i in model["vocab"].items()}
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._split_special = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._split_words = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

        self._automaton = ahocorasick.Automaton()
        self._length, self._shorter = {}, {}
        for token, i in ids.items():
            self._automaton.add_word(token, i)
            self._length[i] = len(token)
            prefixes = (ids.get(token[:n]) for n in range(len(token) - 1, 0, -1))
            self._shorter[i] = next((p for p in prefixes if p is not None), None)
        self._automaton.make_automaton()

        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self._merged, self._parts = {}, {}
        for rank, (left, right) in enumerate(merges):
            pair, whole = (model["vocab"][left], model["vocab"][right]), model["vocab"][left + right]
            self._merged[pair] = (rank, whole)
            self._parts[whole] = (rank, *pair)
        self._pairs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}

        texts = {i: t for t, i in model["vocab"].items()} | {i: t for t, i in self._special.items()}
        encoded = [texts.get(i, "").encode() + b" " for i in range(max(texts) + 1)]
        self._offsets = np.cumsum([0, *map(len, encoded)])
        self._characters = np.frombuffer(b"".join(encoded), dtype=np.uint8)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens that stood at one edge (1: left, 2: right) of a token while it was
        merged, each with the rank of the merge that took it in."""
        edge, taken = [], float("inf")
        while True:
            edge.append((token, taken))
            if token not in self._parts:
                return edge
            taken, token = self._parts[token][0], self._parts[token][side]

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two tokens gives back these two tokens.

        It doesn't if somewhere across the border a pair is merged before either of its
        halves is taken in by a merge of its own side. Of equal ranks the leftmost goes first.
        """
        known = self._pairs.get((left, right))
        if known is None:
            known = not any(
                (a, b) in self._merged and self._merged[a, b][0] < a_taken and self._merged[a, b][0] <= b_taken
                for a, a_taken in self._edge(left, 2)
                for b, b_taken in self._edge(right, 1)
            )
            if len(self._pairs) >= _CACHED_PAIRS:
                self._pairs.clear()
            self._pairs[left, right] = known
        return known

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word of the split pattern."""
        word = word.encode().decode("latin-1") + _WORD_END
        size, length, shorter, pairs = len(word), self._length, self._shorter, self._pairs
        longest = {end + 1 - length[i]: i for end, i in self._automaton.iter_long(word)}
        tokens, dead, start = [], set(), 0
        token = longest[0]
        while True:
            before = tokens[-1] if tokens else None
            while token is not None:
                end = start + length[token]
                if end not in dead:
                    fits = before is None or pairs.get((before, token))
                    if fits or (fits is None and self.compatible(before, token)):
                        break
                token = shorter[token]
            if token is None:
                dead.add(start)
                token = tokens.pop()
                start -= length[token]
                token = shorter[token]
                continue
            tokens.append(token)
            if end == size:
                return tokens
            start = end
            if start not in longest:
                longest[start] = next(self._automaton.iter_long(word, start), (0, None))[1]
            token = longest[start]

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of a text without white space, as 32-bit integers; remembers them."""
        words = [chunk] if chunk.isalpha() else self._split_words.findall(chunk)
        if len(words) == 1:
            ids = array("I", self.encode_word(chunk)).tobytes()
        else:
            ids = b"".join([self._words.get(w) or self._encode_chunk(w) for w in words])
        if len(self._words) >= _CACHED_CHUNKS:
            self._words.clear()
        self._words[chunk] = ids
        return ids

    def _encode_plain(self, text: str) -> bytes:
        text = composed(text)
        # Lower case is by character, without the special form of a sigma at a word's end.
        text = text.replace("Σ", "σ").lower()
        chunks = regex.split(r"[^\S\x1c-\x1f]+", text) if _SEPARATORS.search(text) else text.split()
        known, encode = self._words.get, self._encode_chunk
        return b"".join([known(c) or encode(c) for c in chunks])

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text; the names of special tokens in it become these tokens."""
        if "<|" not in text:
            return np.frombuffer(self._encode_plain(text), dtype="<u4")
        parts = [
            np.array([self._special[p]], dtype="<u4").tobytes() if p in self._special else self._encode_plain(p)
            for p in self._split_special.split(text)
        ]
        return np.frombuffer(b"".join(parts), dtype="<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The tokens' texts in UTF-8, joined by blanks.

        All token texts lie in one buffer; the offset table says where each begins.
        """
        ids = ids.astype(np.int64)
        starts = self._offsets[ids]
        sizes = self._offsets[ids + 1] - starts
        shifts = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
        return self._characters[shifts + np.arange(len(shifts))].tobytes()[:-1]


@functools.lru_cache(maxsize=2)
def codec(vocabulary: str) -> BpeCodec:
    """The codec of a vocabulary file's text, built once per process."""
    return BpeCodec(vocabulary)


def encode_documents(docs: DataFrame, vocabulary_path: str, keep_ids: bool = False) -> DataFrame:
    """Encodes every whole text and decodes the ids again.

    ``docs`` needs ``text``, which is dropped; its other columns stay. Adds ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian 32-bit integers) and ``decoded_sha256``, and
    with ``keep_ids`` also ``token_ids``, those integers as binary. Null and empty texts
    have no tokens and decode to the empty text. An empty table gives an empty result.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def describe(texts: list[bytes]):
        bpe = codec(vocabulary.value)
        ids = [bpe.encode(t.decode("utf-8", "replace")) for t in texts]
        columns = [
            [len(i) for i in ids],
            [hashlib.sha256(i).hexdigest() for i in ids],
            [hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids],
        ]
        return [*columns, [i.tobytes() for i in ids]] if keep_ids else columns

    columns = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return add_text_columns(docs, describe, columns + ", token_ids binary" * keep_ids)


def vocabulary_file(folder: str | None = None) -> str:
    """Path of the vocabulary in ``folder``, by default the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def encode_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    return encode_documents(docs.select("doc_id", "text"), vocabulary_file())
