"""Near-duplicate documents by SimHash fingerprints compared around anchor points.

**Fingerprints.** Each run of a few words is hashed to 64 bits, and a bit of the document's
fingerprint is set if it is set in over half the hashes.

**Anchors.** Two fingerprints within ``max_bits`` differ little in at least one of a few
fixed slices of their bits: with 4 bits and slices that may differ by 1, 1 and 0, the
differences can't exceed all three. Within a slice, the words of a covering code serve as
anchors: every value lies within the code's radius of an anchor. A fingerprint is therefore
sent to every anchor within radius plus allowed difference, and two close ones are sure to
meet at the anchor nearest to either. The code is a perfect Hamming code on fifteen bits,
with the other bits of the slice free, so anchors are numerous and few fingerprints meet
by chance.

**Groups.** Only distinct fingerprints are compared, and each anchor reports links that
connect its members rather than all close pairs: a dense group of n fingerprints gives
n - 1 links. Components of these links are the groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm.components import connected_components
from trendlens.llm.texts import add_text_columns, read_corpus_table
from trendlens.sources.sinks import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
_HAMMING_BITS = 15
_SHINGLES_AT_ONCE = 1 << 16
# Members of an anchor up to this number are compared by shifting the sorted rows.
_SMALL_GROUP = 64


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; 0 for a text without words.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle.
    """
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    blanks = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 32)
    starts = [0, *(blanks + 1).tolist()]
    ends = [*blanks.tolist(), len(joined)][shingle_words - 1 :] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, dtype=np.int64)
    for first in range(0, len(ends), _SHINGLES_AT_ONCE):
        spans = zip(starts[first : first + _SHINGLES_AT_ONCE], ends[first : first + _SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view("<u8")[0])


class CoveredSlice:
    """Anchors of one slice of the fingerprint: ``width`` bits from ``low`` on, in which two
    fingerprints may differ by ``allowed`` bits."""

    def __init__(self, low: int, width: int, allowed: int):
        self.low, self.width = low, width
        # Check value of each bit: different ones for the bits under the Hamming code, 0 for
        # free bits. A value is an anchor if the check values of its set bits cancel out.
        coded = _HAMMING_BITS if allowed and width >= _HAMMING_BITS else 0
        self.checks = [i + 1 if i < coded else 0 for i in range(width)]
        radius = 1 if coded else 0
        by_check: dict[int, list[int]] = {}
        for flips in range(radius + allowed + 1):
            for bits in combinations(range(width), flips):
                check = 0
                for b in bits:
                    check ^= self.checks[b]
                by_check.setdefault(check, []).append(sum(1 << b for b in bits))
        self.flips = {c: np.array(f, dtype=np.uint64) for c, f in by_check.items()}

    def anchors(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row number of ``values`` and an anchor within reach of that value."""
        part = (values >> np.uint64(self.low)) & np.uint64((1 << self.width) - 1)
        check = np.zeros(len(values), dtype=np.int64)
        for bit, c in enumerate(self.checks):
            if c:
                check ^= ((part >> np.uint64(bit)) & np.uint64(1)).astype(np.int64) * c
        rows, anchors = [], []
        for c, flips in self.flips.items():
            found = np.flatnonzero(check == c)
            rows.append(np.repeat(found, len(flips)))
            anchors.append((part[found][:, None] ^ flips[None, :]).ravel())
        return np.concatenate(rows), np.concatenate(anchors)


def covered_slices(max_bits: int) -> list[CoveredSlice]:
    """Slices of the 64 bits of which one holds at most its allowed number of differences.

    Differences that exceed every slice number at least the sum of (allowed + 1), which is
    made ``max_bits`` + 1. A slice without tolerance can be a little narrower.
    """
    allowed = [1] * ((max_bits + 1) // 2) + [0] * ((max_bits + 1) % 2)
    share = 64 / sum(5 if a else 4 for a in allowed)
    widths = [round(share * (5 if a else 4)) for a in allowed]
    widths[-1] += 64 - sum(widths)
    lows = np.cumsum([0, *widths[:-1]]).tolist()
    return [CoveredSlice(*x) for x in zip(lows, widths, allowed)]


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same values as the pairs ``a, b``: one for each value but the
    smallest of each connected group, to that smallest."""
    values, numbers = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = numbers[: len(a)], numbers[len(a) :]
    root = np.arange(len(values))
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        while (new != new[new]).any():
            new = new[new]
        if (new == root).all():
            moved = root != np.arange(len(values))
            return values[moved], values[root[moved]]
        root = new


def _large_group_links(values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the members of one anchor, growing one connected group at a time: each
    member is compared only with those that no group has taken yet."""
    members, roots, rest = [], [], values
    while len(rest):
        root, queue, rest = rest[0], [rest[0]], rest[1:]
        while queue and len(rest):
            near = np.bitwise_count(rest ^ queue.pop()) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                queue.extend(found)
                members.append(found)
                roots.append(np.full(len(found), root))
    empty = values[:0]
    return np.concatenate([empty, *members]), np.concatenate([empty, *roots])


def anchor_links(anchors: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Connecting links between close values that share an anchor; rows are sorted by anchor."""
    starts = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
    sizes = np.diff(np.r_[starts, len(anchors)])
    found = [_large_group_links(values[s : s + n], max_bits) for s, n in zip(starts, sizes) if n > _SMALL_GROUP]
    small = np.repeat(sizes <= _SMALL_GROUP, sizes)
    left = np.flatnonzero(small)
    last = np.repeat(starts + sizes, sizes)
    for shift in range(1, _SMALL_GROUP):
        left = left[left + shift < last[left]]
        if not len(left):
            break
        near = left[np.bitwise_count(values[left] ^ values[left + shift]) <= max_bits]
        found.append((values[near], values[near + shift]))
    a, b = (np.concatenate(x) for x in zip(*found)) if found else (values[:0], values[:0])
    return spanning_links(a, b)


def fingerprint_links(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints (``fingerprint``: long, distinct) which
    chains of steps of at most ``max_bits`` differing bits connect."""
    slices = covered_slices(max_bits)

    def spread(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, part in enumerate(slices):
                for start in range(0, len(values), 4096):
                    block = values[start : start + 4096]
                    rows, anchors = part.anchors(block)
                    keys = (anchors | np.uint64(number << 48)).view(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(block[rows].view(np.int64))], names=["anchor", "fingerprint"]
                    )

    def compare(batches):
        anchors, values = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links(a, b):
            a, b = anchor_links(a, b, max_bits)
            columns = [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))]
            return pa.RecordBatch.from_arrays(columns, names=["a", "b"])

        for batch in batches:
            held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)))
            if held[0][0][0] == held[-1][0][-1] or sum(len(h[0]) for h in held) < 500_000:
                continue  # one anchor so far, or little to do
            anchors, values = (np.concatenate(x) for x in zip(*held))
            whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            held = [(anchors[whole:], values[whole:])]
            yield links(anchors[:whole], values[:whole])
        if held:
            yield links(*(np.concatenate(x) for x in zip(*held)))

    return (
        fingerprints.select("fingerprint")
        .mapInArrow(spread, "anchor long, fingerprint long")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Groups documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest
    id of the group, itself included).

    Null, empty and blank texts have fingerprint 0 and are linked like any other. Equal
    texts and repeated rows always share a group. A null id is never the smallest unless
    the group has no other. An empty table gives an empty result.
    """
    spark = docs.sparkSession

    def compute(texts):
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return [values.view(np.int64)]

    hashed = add_text_columns(docs.select("doc_id", "text"), compute, "_bits long")
    hashed = materialize(spark, hashed, "simhashes")
    distinct = materialize(
        spark, hashed.groupBy(F.col("_bits").alias("fingerprint")).agg(F.min("doc_id").alias("first_id")), "distinct-simhashes"
    )
    roots = connected_components(fingerprint_links(distinct, max_bits))
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("fingerprint", "component_id")
    return hashed.join(named, F.col("_bits") == F.col("fingerprint")).select(
        "doc_id", F.lower(F.lpad(F.hex("_bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and the group of near copies it belongs to."""
    return near_duplicates(read_corpus_table(spark, tables_dir, "documents"))
