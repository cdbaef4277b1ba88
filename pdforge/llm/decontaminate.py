"""Benchmark passages inside documents, exact or lightly edited.

A stretch of text within ``k`` edits of a passage shares at least
``m - q + 1 - q * k`` of its ``q``-grams, and their diagonals (place in the text
minus place in the passage) lie within ``k + 1`` of each other.  So shared
character q-grams are counted per passage in overlapping bands of diagonals,
bands that reach the bound are kept, and a banded alignment settles each.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 8
# Characters of text searched at a time.
CHUNK = 1 << 20
# Characters of passages held by each task; more are searched in further passes.
PASSAGE_CHARS = 20_000_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 22
_NO_CHARACTER = np.uint32(0xFFFFFFFF)


class Passage(NamedTuple):
    """A passage found in a text, by its place among the text's words."""

    item_id: int
    first_word: int
    end_word: int
    edits: int


def normalised(text: str | None) -> str:
    """Lower case, with one space between words."""
    return " ".join((text or "").lower().split())


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of ``GRAM`` characters."""
    out, width = codes.astype(np.uint64), 1
    factor = np.array([_FACTOR])  # arrays wrap around silently
    while width < GRAM:
        out = out[:-width] * factor + out[width:]
        width, factor = 2 * width, factor * factor
    return out * _FACTOR


def _nearest_end(item: np.ndarray, text: np.ndarray, edits: int) -> tuple[int, int]:
    """(edits, end) of the stretch of ``text`` nearest to ``item``.

    A stretch within ``edits`` stays on the diagonals from ``-edits`` to the surplus
    of ``text`` over ``item`` plus ``edits``; only those are computed.
    """
    band = max(0, len(text) - len(item)) + 2 * edits + 1
    # Padding matches no character, so a path through it pays for what the text lacks.
    after = max(0, len(item) + band - edits - len(text))
    text = np.pad(text, (edits, after), constant_values=_NO_CHARACTER)
    diagonals, row = np.arange(band), np.zeros(band, np.int64)
    for k, char in enumerate(item):
        step = row + (text[k : k + band] != char)
        step[:-1] = np.minimum(step[:-1], row[1:] + 1)
        row = np.minimum.accumulate(step - diagonals) + diagonals
    best = int(row.argmin())
    return int(row[best]), len(item) + best - edits


def align(item: np.ndarray, text: np.ndarray, edits: int) -> tuple[int, int, int]:
    """(edits, start, end) of the stretch of ``text`` nearest to ``item``, exact if
    that is within ``edits``."""
    needed, end = _nearest_end(item, text, edits)
    _, back = _nearest_end(item[::-1], text[::-1], edits)
    return needed, max(0, len(text) - back), min(end, len(text))


class PassageIndex:
    """Searches texts for passages within ``edit_share`` edits per character.

    Passages of fewer than ``GRAM`` characters say nothing about where a text comes
    from and are left out.  Short ones get a smaller share, down to exact matches,
    where the q-gram bound would otherwise vanish.
    """

    def __init__(self, items: Sequence[tuple[int, str]], edit_share: float = 0.1):
        texts = {normalised(t): i for i, t in sorted(items, key=lambda x: -x[0])}
        self.items = [(i, t) for t, i in texts.items() if len(t) >= GRAM]
        self.codes = [_codes(t) for _, t in self.items]
        sizes = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.minimum((sizes * edit_share).astype(np.int64), (sizes - GRAM) // GRAM)
        self.least = np.maximum(1, sizes - GRAM + 1 - GRAM * self.edits)
        grams = np.concatenate([_grams(c) for c in self.codes] or [np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(sizes)), sizes - GRAM + 1)
        place = np.concatenate([np.arange(n - GRAM + 1) for n in sizes] or [np.empty(0, np.int64)])
        order = np.argsort(grams, kind="stable")
        self.grams, self.owner, self.place = grams[order], owner[order], place[order]
        self.known = np.zeros(1 << _TABLE_BITS, bool)
        self.known[self.grams >> np.uint64(64 - _TABLE_BITS)] = True

    def _bands(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(item, first diagonal) of every band with enough shared q-grams."""
        at = np.flatnonzero(self.known[grams >> np.uint64(64 - _TABLE_BITS)])
        first = np.searchsorted(self.grams, grams[at])
        count = np.searchsorted(self.grams, grams[at], side="right") - first
        at, first, count = at[count > 0], first[count > 0], count[count > 0]
        hit = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
        owner = self.owner[hit]
        width = self.edits[owner] + 1
        diagonal = np.repeat(at, count) - self.place[hit] + (1 << 32)
        # A band covers two widths and starts at every width, so any match lies in one.
        band = diagonal // width
        keys = np.concatenate([(owner << 40) + band, (owner << 40) + band - 1])
        keys, shared = np.unique(keys, return_counts=True)
        item = keys >> 40
        good = shared >= self.least[item]
        item, band = item[good], keys[good] & ((1 << 40) - 1)
        return item, band * (self.edits[item] + 1) - (1 << 32)

    def search(self, texts: list[str | None]) -> list[list[Passage]]:
        """The passages in each text, by place."""
        out: list[list[Passage]] = [[] for _ in texts]
        if not self.items:
            return out
        clean, held, first = [], 0, 0
        for k, text in enumerate(texts):
            clean.append(normalised(text))
            held += len(clean[-1]) + 1
            if held >= CHUNK or k == len(texts) - 1:
                for n, passage in self._search(clean):
                    out[first + n].append(passage)
                clean, held, first = [], 0, k + 1
        return [sorted(set(found), key=lambda p: (p.first_word, p)) for found in out]

    def _search(self, clean: list[str]) -> Iterator[tuple[int, Passage]]:
        joined = "\0".join(clean)
        if len(joined) < GRAM:
            return
        codes = _codes(joined)
        starts = np.cumsum([0] + [len(t) + 1 for t in clean])
        for item, diagonal in zip(*self._bands(_grams(codes))):
            size, edits = len(self.codes[item]), int(self.edits[item])
            low, high = max(0, int(diagonal) - edits), int(diagonal) + size + 3 * edits + 2
            # The text that holds the middle of the region; another text's characters never match.
            n = int(np.searchsorted(starts, min(len(codes) - 1, max(0, int(diagonal) + edits + size // 2)), side="right")) - 1
            low, high = max(low, starts[n]), min(high, starts[n] + len(clean[n]))
            at = joined.find(self.items[item][1], low, high)
            if at >= 0:
                found = (0, at - low, at - low + size)
            else:
                # Repetitive text meets the same q-gram of a passage again and again; it counts once.
                shared = np.isin(_grams(self.codes[item]), _grams(codes[low:high])).sum()
                if shared < self.least[item]:
                    continue
                found = align(self.codes[item], codes[low:high], edits)
            if found[0] <= edits:
                begin, end = low + found[1] - starts[n], low + found[2] - starts[n]
                words = clean[n].count(" ", 0, begin + 1), clean[n].count(" ", 0, max(begin + 1, end - 1)) + 1
                yield n, Passage(self.items[item][0], *words, found[0])


def find_passages(docs: DataFrame, items: DataFrame, edit_share: float = 0.1) -> DataFrame:
    """``docs`` with a column ``passages``, an array of (item_id, first_word, end_word,
    edits) for the passages of ``items`` (item_id, text) in each text; it replaces a
    column of that name.

    Letter case and white space don't count.  Null and empty texts hold nothing,
    null items are left out, and of items with equal texts the smallest id is
    reported.  The items travel to the tasks in portions of bounded size.
    """
    columns = [c for c in docs.columns if c != "passages"]
    kind = "array<struct<item_id:long,first_word:int,end_word:int,edits:int>>"
    found = docs.select(*columns, F.array().cast(kind).alias("passages"))
    at, schema = columns.index("text"), found.schema
    names = ["item_id", "first_word", "end_word", "edits"]
    struct = pa.struct(list(zip(names, [pa.int64(), pa.int32(), pa.int32(), pa.int32()])))

    def searcher(held: list[tuple[int, str]]):
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = PassageIndex(held, edit_share)
            for batch in batches:
                new = [[p._asdict() for p in f] for f in index.search(batch.column(at).to_pylist())]
                old = batch.column(len(columns)).to_pylist()
                both = pa.array([a + b for a, b in zip(old, new)], pa.list_(struct))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], both], batch.schema.names)

        return searched

    usable = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    size = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = -(-size // PASSAGE_CHARS)
    for k in range(portions):
        part = usable.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == k)
        found = found.mapInArrow(searcher([tuple(r) for r in part.collect()]), schema)
    return found
