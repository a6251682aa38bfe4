"""Finds passages of test items in a corpus through a positional inverted index.

The index is cut by documents: a few megabytes of texts make a segment, one row of the index table,
with the places of every word in it. Segments are written once, in as many tasks as the corpus has
splits and without a shuffle, and can then be searched for any number of test sets.

An item is looked for by its windows of consecutive words. In each segment a window starts from its
rarest word there, whose places are shifted back by the word's offset in the window; the next rarest
word then leaves only the starts that its own shifted places share, and so on. Most windows
contain a word that the segment lacks and cost nothing. The test items go to the tasks in blocks of
bounded size, each of which is one more pass over the index.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from trendlens.llm.texts import read_corpus_table, small_batches, text_bytes
from trendlens.session import ship_package
from trendlens.sources.sinks import materialize

# ASCII digits and letters, and all bytes of other characters; texts are lower-cased first.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
WINDOW = 10
SEGMENT_BYTES = 1 << 20
BLOCK_BYTES = 4 << 20  # of test items searched for in one pass
STARTS_AT_ONCE = 1 << 20

SEGMENT = "n_words array<int>, words array<binary>, ends array<int>, places array<int>"


def _pieces(text: bytes, size: int) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes that split no word."""
    start = 0
    while start < len(text):
        end = start + size
        if end < len(text):
            rest = WORD.match(text, end)
            end = rest.end() if rest else end
        yield text[start:end]
        start = end


def _segment(texts: list[bytes], size: int) -> tuple[np.ndarray, ...]:
    """Words per text, the distinct words, and each word's places in the segment.

    Places count words from 0, with one left free after each text, so that no window spans two.
    """
    n_words, found = np.zeros(len(texts), dtype=np.int32), []
    for i, text in enumerate(texts):
        for piece in _pieces(text.lower(), size):
            found.append(pa.array(WORD.findall(piece), type=pa.binary()))
            n_words[i] += len(found[-1])
    words = pa.chunked_array(found, type=pa.binary()).combine_chunks().dictionary_encode()
    codes = words.indices.to_numpy(zero_copy_only=False)
    places = np.arange(len(codes), dtype=np.int32) + np.repeat(np.arange(len(texts), dtype=np.int32), n_words)
    ends = np.cumsum(np.bincount(codes, minlength=len(words.dictionary)))
    return n_words, words.dictionary, ends, places[np.argsort(codes, kind="stable")]


def _one_list(values, kind: pa.DataType) -> pa.Array:
    values = pa.array(values) if isinstance(values, np.ndarray) else values
    return pa.ListArray.from_arrays(pa.array([0, len(values)], type=pa.int32()), values.cast(kind))


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Writes the positional index of ``docs`` (``doc_id``, ``text``) and returns it.

    Each row is a segment of about ``segment_bytes`` of texts, or one longer text.
    """
    ship_package(docs.sparkSession)
    doc_id = docs.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("doc_id", T.ArrayType(doc_id)), *T.StructType.fromDDL(SEGMENT).fields])
    id_type = to_arrow_type(doc_id)
    kinds = (pa.int32(), pa.binary(), pa.int32(), pa.int32())

    def rows(ids: list, texts: list[bytes]) -> pa.RecordBatch:
        lists = [_one_list(values, kind) for values, kind in zip(_segment(texts, segment_bytes), kinds)]
        return pa.RecordBatch.from_arrays([_one_list(pa.array(ids, type=id_type), id_type), *lists], names=schema.names)

    def run(batches):
        ids, texts, size = [], [], 0
        for batch in small_batches(batches):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                if texts and size + len(text) > segment_bytes:
                    yield rows(ids, texts)
                    ids, texts, size = [], [], 0
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
        if texts:
            yield rows(ids, texts)

    return materialize(docs.sparkSession, docs.select("doc_id", "text").mapInArrow(run, schema), "word-places")


class _Windows:
    """The distinct windows of some test items, as rows of word numbers, by their length."""

    def __init__(self, texts: list[bytes], size: int) -> None:
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[int]] = {}
        for item, text in enumerate(texts):
            words = [numbers.setdefault(w, len(numbers)) for w in WORD.findall(text.lower())]
            for start in range(max(1, len(words) - size + 1) if words else 0):
                found.setdefault(tuple(words[start : start + size]), set()).add(item)
        self.words = pa.array(list(numbers), type=pa.binary())
        self.n_items = np.array([len(items) for items in found.values()], dtype=np.int64)
        self.items = np.array([i for items in found.values() for i in sorted(items)], dtype=np.int64)
        by_length: dict[int, list] = {}
        for number, window in enumerate(found):
            by_length.setdefault(len(window), []).append((number, window))
        self.groups = [tuple(map(np.array, zip(*group))) for group in by_length.values()]

    def spread(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window, every item it belongs to: positions in ``window``, and items."""
        n = self.n_items[window]
        at = np.repeat(np.arange(len(window)), n)
        nth = np.arange(len(at)) - np.repeat(np.cumsum(n) - n, n)
        return at, self.items[(np.cumsum(self.n_items) - self.n_items)[window][at] + nth]


class _Segment:
    """Looks up windows in one segment of the index."""

    def __init__(self, n_words: np.ndarray, words: pa.Array, ends: np.ndarray, places: np.ndarray, asked: pa.Array) -> None:
        self.places = places.astype(np.int64)
        self.first = np.concatenate([[0], ends]).astype(np.int64)
        self.text_end = np.cumsum(n_words.astype(np.int64) + 1) - 1
        self.text_start = self.text_end - n_words
        self.width = int(self.text_end[-1]) + 1
        # The word at each place: the same index turned around, to test whether a list holds a place.
        sizes = np.diff(self.first)
        self.word_at = np.full(self.width, -1, dtype=np.int64)
        self.word_at[self.places] = np.repeat(np.arange(len(sizes)), sizes)
        self.number = pc.index_in(asked, value_set=words).fill_null(-1).to_numpy(zero_copy_only=False)
        self.count = np.append(sizes, 0)[self.number]

    def text_of(self, place: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.text_end, place)

    def find(self, windows: np.ndarray, slack: int | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Window, start and end of every match of some windows of equal length."""
        counts = self.count[windows]
        alive = np.flatnonzero(counts.min(axis=1) > 0)
        order = np.argsort(counts[alive], axis=1, kind="stable")
        leads = counts[alive].min(axis=1)
        blocks = np.cumsum(leads) // STARTS_AT_ONCE
        for part in np.split(np.arange(len(alive)), np.flatnonzero(np.diff(blocks)) + 1):
            numbers = self.number[windows[alive[part]]]
            which = np.repeat(np.arange(len(part)), leads[part])
            nth = np.arange(len(which)) - np.repeat(np.cumsum(leads[part]) - leads[part], leads[part])
            lead = numbers[np.arange(len(part)), order[part, 0]]
            place = self.places[self.first[lead][which] + nth]
            match = self._phrases(numbers, order[part], which, place) if slack is None else self._near(numbers, order[part], which, place, slack)
            yield alive[part][match[0]], match[1], match[2]

    def _phrases(self, numbers, order, which, place):
        length = numbers.shape[1]
        start = place - order[which, 0]
        inside = (start >= 0) & (start + length <= self.width)
        which, start = which[inside], start[inside]
        for rank in range(1, length):
            offset = order[which, rank]
            shared = self.word_at[start + offset] == numbers[which, offset]
            which, start = which[shared], start[shared]
        return which, start, start + length

    def _near(self, numbers, order, which, place, slack):
        """Stretches with every word of a window: the last one that starts by its rarest word."""
        reach = numbers.shape[1] + slack
        keys = self.word_at[self.places] * self.width + self.places

        def next_place(start: np.ndarray, rank: int) -> np.ndarray:
            word = numbers[which, order[which, rank]]
            found = np.append(keys, -1)[np.searchsorted(keys, word * self.width + np.maximum(start, 0))]
            return np.where(found // self.width == word, found % self.width, self.width)

        for rank in range(1, numbers.shape[1]):
            close = next_place(place - reach + 1, rank) < place + reach
            which, place = which[close], place[close]
        text = self.text_of(place)
        start, end = np.full(len(place), -1), np.full(len(place), -1)
        for back in range(reach):
            begin = place - back
            last = np.max([next_place(begin, rank) for rank in range(numbers.shape[1])], axis=0)
            fits = (start < 0) & (begin >= self.text_start[text]) & (last < np.minimum(begin + reach, self.text_end[text]))
            start[fits], end[fits] = begin[fits], last[fits] + 1
        found = start >= 0
        return which[found], start[found], end[found]


def _joined(group: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Touching stretches of each group as one, in order."""
    if not len(group):
        return group, start, end
    order = np.lexsort((start, group))
    group, start, end = group[order], start[order], end[order]
    shift = group * (int(end.max()) + 2)
    reached = np.maximum.accumulate(shift + end)
    first = np.flatnonzero(np.concatenate([[True], (shift + start)[1:] > reached[:-1]]))
    last = np.append(first[1:], len(group)) - 1
    return group[first], start[first], (reached - shift)[last]


def _search(ids: list, texts: list[bytes], item_type: pa.DataType, window: int, slack: int | None, names: list[str]):
    """Adds the matches of a block of test items to each segment's ``found``."""

    def run(batches):
        asked = _Windows(texts, window)
        item_ids = pa.array(ids, type=item_type)
        for batch in batches:
            for row in range(batch.num_rows):
                segment = batch.slice(row, 1)
                lists = {name: segment.column(name).flatten() for name in names}
                index = _Segment(*(lists[n] if n == "words" else lists[n].to_numpy() for n in ("n_words", "words", "ends", "places")), asked.words)
                hits = [np.zeros((3, 0), dtype=np.int64)]
                for numbers, windows in asked.groups:
                    hits += [np.array([numbers[which], start, end]) for which, start, end in index.find(windows, slack)]
                which, start, end = np.concatenate(hits, axis=1)
                at, item = asked.spread(which)
                group, start, end = _joined(index.text_of(start[at]) * len(ids) + item, start[at], end[at])
                text = group // max(1, len(ids))
                places = [text, start - index.text_start[text], end - start]
                new = pa.StructArray.from_arrays(
                    [*(pa.array(p, type=pa.int32()) for p in places), item_ids.take(pa.array(group % max(1, len(ids))))],
                    names=["text", "start", "n_words", "item_id"],
                )
                lists["found"] = pa.concat_arrays([lists["found"].cast(new.type), new])
                yield pa.RecordBatch.from_arrays([_one_list(lists[n], lists[n].type) for n in names], names=names)

    return run


def _report(schema: T.StructType):
    """One row per document, from segments with their matches."""
    item_type = to_arrow_type(schema["matches"].dataType)

    def run(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                doc_id, n_words, found = (batch.column(n).slice(row, 1).flatten() for n in ("doc_id", "n_words", "found"))
                text, start, size = (found.field(n).to_numpy() for n in ("text", "start", "n_words"))
                group, first, last = _joined(text.astype(np.int64), start, start + size)
                n_hit = np.bincount(group, weights=last - first, minlength=len(doc_id)).astype(np.int64)
                order = np.lexsort((start, text))
                fields = [found.field(n).take(pa.array(order)) for n in ("item_id", "start", "n_words")]
                ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(doc_id)))])
                matches = pa.ListArray.from_arrays(
                    pa.array(ends, type=pa.int32()), pa.StructArray.from_arrays(fields, names=["item_id", "start", "n_words"])
                )
                columns = [doc_id, n_words.cast(pa.int64()), pa.array(n_hit), matches.cast(item_type)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return run


def find_items(index: DataFrame, items: DataFrame, window: int = WINDOW, slack: int | None = None, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Looks for passages of test ``items`` (``item_id``, ``text``) in an indexed corpus.

    A passage is a window of ``window`` consecutive words of an item, or a shorter item as a whole.
    By default it must occur word for word. With ``slack``, all its words must stand in any
    order within a stretch of at most ``slack`` words more than it has.

    Words are runs of ASCII letters and digits and of all other characters beyond ASCII, in
    lower case. Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words in any
    match) and ``matches``, the stretches that each item covers, by their first word from 0.

    Null texts have no words, and items without words match nothing. Repeated items and
    documents are reported one by one, and null ids stay null. An empty corpus gives an empty result.
    """
    ship_package(index.sparkSession)
    item_type = items.schema["item_id"].dataType
    found = T.StructType.fromDDL("text int, start int, n_words int").add("item_id", item_type)
    rows = index.withColumn("found", F.array().cast(T.ArrayType(found)))
    # Blocks of test items reach the tasks one after the other, so their size is bounded.
    items = items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    for number in range(blocks):
        asked = items.where(block == number).collect()
        texts = [r.text.encode() for r in asked]
        search = _search([r.item_id for r in asked], texts, to_arrow_type(item_type), window, slack, rows.columns)
        rows = rows.mapInArrow(search, rows.schema)
    match = T.StructType([T.StructField("item_id", item_type), *T.StructType.fromDDL("start int, n_words int").fields])
    schema = T.StructType([T.StructField("doc_id", index.schema["doc_id"].dataType.elementType)])
    schema = schema.add("n_words", "long").add("n_hit", "long").add("matches", T.ArrayType(match))
    return rows.mapInArrow(_report(schema), schema)


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the ``benchmark`` items that it repeats ten words or more of."""
    index = build_index(read_corpus_table(spark, tables_dir, "documents"))
    found = find_items(index, read_corpus_table(spark, tables_dir, "benchmark"))
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"].cast("string"))))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
