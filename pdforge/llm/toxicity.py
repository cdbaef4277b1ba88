"""Toxicity scores that see through disguised spelling.

Writers hide abusive words with digits for letters, spaces between letters and
repeated letters.  Each suspicious stretch of text becomes a lattice of possible
spellings and word breaks; a Viterbi search under a language model of characters and
words picks the likeliest, and the restored text is scored: each word beginning that
marks toxic labelled documents is independent evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pdforge.session import filtered_joins
from pdforge.sources.sinks import write_table

# Symbols of the language model: word break, a to z, any other letter.
SYMBOLS = " abcdefghijklmnopqrstuvwxyz*"
_CODE = {c: k for k, c in enumerate(SYMBOLS)}
# Cost of a word that isn't known, besides its characters: one in a hundred words.
NEW_WORD = math.log(100)
# What a disguising character may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t",
}
_DISGUISE = re.compile(r"[01345678@$!|+]+(?=[^\W_])|(?<=[^\W\d_])[0-9]")
_REPEATED = re.compile(r"([^\W\d_])\1", re.I)
_UNUSUAL = re.compile(rf"{_DISGUISE.pattern}|{_REPEATED.pattern}", re.I)
_THRICE = re.compile(r"([^\W\d_])\1\1", re.I)
_SPACED = re.compile(r"(?<![^\W_])[^\W_](?:([ .*_-])[^\W_])(?:\1[^\W_])+(?![^\W_])")
_RUN = re.compile(r"(.)\1+")
_LONG_RUN = re.compile(r"(.)\1{3,}")
_TOKEN = re.compile(r"\S+")
_WORD = re.compile(r"[^\W\d_]+")
# Longest token that can be a disguised word, repeated letters counted once; longer ones
# are keys, links or hashes.
LONGEST_WORD = 40
# Cost of writing a word in parts: once in a million words.
DISGUISED = math.log(1_000_000)
# Chance from which a word counts as telling when it is found in parts.
CERTAIN = 0.95
# Separators in a row that may stand inside a word.
WIDEST_GAP = 4
_PARTS = re.compile(r"[^\s.,;:*_/\\-]+")
# Word beginnings used as features have these lengths.  Shorter words are features as a
# whole, marked by a space at the end.
STEM_LENGTHS = range(4, 11)
SHORT_LENGTHS = range(2, 4)
# Strings that a task counts before it passes the counts on.
COUNTED_AT_ONCE = 300_000
# A telling word beginning is in so many toxic documents for each clean one.
TELLING = 10


def _symbol_table() -> np.ndarray:
    table = np.zeros(256, np.uint8)
    for k, c in enumerate(SYMBOLS[1:27], 1):
        table[ord(c)] = table[ord(c.upper())] = k
    table[128:] = len(SYMBOLS) - 1
    return table


def character_counts(docs: DataFrame) -> np.ndarray:
    """Counts of symbol triples over all texts, as an array [first, second, third]."""
    size, table = len(SYMBOLS), _symbol_table()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size**3, np.int64)
        for batch in batches:
            for text in batch.column(0):
                codes = table[np.frombuffer(b" " + (text.as_py() or b"") + b" ", np.uint8)].astype(np.int32)
                triples = (codes[:-2] * size + codes[1:-1]) * size + codes[2:]
                total += np.bincount(triples, minlength=size**3)
        cells = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(total[cells])], ["cell", "n"])

    cells = docs.select(F.col("text").cast("binary")).mapInArrow(counted, "cell long, n long")
    out = np.zeros(size**3)
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        out[row.cell] = row.n
    return out.reshape(size, size, size)


def text_counts(rows: DataFrame, finder: Callable[[], Callable[[str], set[str]]]) -> DataFrame:
    """How many texts of ``rows`` (toxic, text) hold each string that a function finds
    in them: ``n`` in all and ``clean``.  ``finder`` makes that function, once per task."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, held = finder(), (Counter(), Counter())

        def passed_on() -> Iterator[pa.RecordBatch]:
            for toxic, counts in enumerate(held):
                n = np.fromiter(counts.values(), np.int64, len(counts))
                yield pa.record_batch([pa.array(list(counts), pa.string()), pa.array(n), pa.array(n * (1 - toxic))], ["found", "n", "clean"])
                counts.clear()

        for batch in batches:
            for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                held[toxic].update(find(text.as_py() or ""))
                if sum(map(len, held)) > COUNTED_AT_ONCE:
                    yield from passed_on()
        yield from passed_on()

    partial = rows.select("toxic", "text").mapInArrow(counted, "found string, n long, clean long")
    return partial.groupBy("found").agg(F.sum("n").alias("n"), F.sum("clean").alias("clean"))


def word_counts(rows: DataFrame, least: int = 3, most: int = 50_000) -> list[Row]:
    """The ``most`` frequent words of ``rows`` (toxic, text), lower case, that ``least``
    texts or more hold, with their ``text_counts``."""
    words = text_counts(rows, lambda: lambda text: set(_WORD.findall(text.lower())))
    return words.where(F.col("n") >= least).orderBy(F.desc("n"), "found").limit(most).collect()


class Remembered(dict):
    """Results of a function of strings, remembered for the first ``most`` short ones."""

    def __init__(self, function: Callable, most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, text: str):
        result = self.function(text)
        if len(self) < self.most and len(text) <= LONGEST_WORD:
            self[text] = result
        return result


class Restorer:
    """Restores disguised words under a language model: character triples of the corpus
    and, where known, the frequency of whole words."""

    def __init__(self, counts: np.ndarray, words: dict[str, int]):
        flat = (counts.sum((0, 1)) + 1) / (counts.sum() + counts.shape[2])
        pairs = (counts.sum(0) + 20 * flat) / (counts.sum((0, 2))[:, None] + 20)
        chance = (counts + 20 * pairs[None]) / (counts.sum(2)[..., None] + 20)
        self.cost = (-np.log(chance)).tolist()
        total = sum(words.values())
        self.words = {w: math.log(total / n) for w, n in words.items()}
        self.beginnings = {w[:n] for w in words for n in range(len(w) + 1)}
        self.word = lru_cache(maxsize=100_000)(self._word)
        self.parts = Remembered(lambda part: _TOKEN.sub(self._token, part) if _UNUSUAL.search(part) else part, 100_000)

    def spellings(self, written: str, least: int = 1) -> Iterator[tuple[float, str]]:
        """(cost, spelling) of the likeliest word behind each beginning of ``written``
        with ``least`` characters or more.

        A disguising character may stand for any letter it resembles, and a run of
        equal characters for one or two letters.  A known word is taken as written.
        """
        paths, known, last, run = {(0, 0): (0.0, "")}, {""}, "", 0
        for n, char in enumerate(written, 1):
            last, run = char, run + 1 if char == last else 1
            letters = STANDS_FOR.get(char, char if char.isalpha() else "")

            def options(text: str) -> Iterable[str]:
                return ("",) if not letters or run > 2 else ("", text[-1:]) if run == 2 else letters

            step: dict[tuple[int, int], tuple[float, str]] = {}
            for (a, b), (spent, text) in paths.items():
                for option in options(text):
                    x, y, cost = a, b, spent
                    for c in option:
                        z = _CODE.get(c, len(SYMBOLS) - 1)
                        cost += self.cost[x][y][z]
                        x, y = y, z
                    if (x, y) not in step or cost < step[x, y][0]:
                        step[x, y] = (cost, text + option)
            paths = step
            if known:
                known = {t + o for t in known for o in options(t) if t + o in self.beginnings}
            if n < least:
                continue
            if written[:n] in self.words:
                yield self.words[written[:n]], written[:n]
            else:
                new = min((cost + self.cost[a][b][0], text) for (a, b), (cost, text) in paths.items())
                yield min([(new[0] + NEW_WORD, new[1]), *((self.words[t], t) for t in known if t in self.words)])

    def written(self, word: str) -> float:
        """Cost of a word as it is written, lower case."""
        if word in self.words:
            return self.words[word]
        codes = [0, 0, *(_CODE.get(c, len(SYMBOLS) - 1) for c in word), 0]
        return NEW_WORD + sum(self.cost[x][y][z] for x, y, z in zip(codes, codes[1:], codes[2:]))

    def _word(self, word: str) -> str:
        """The likeliest spelling behind ``word``, lower case."""
        word = word.lower()
        return next(self.spellings(word, len(word)))[1]

    def spaced(self, letters: str) -> str:
        """The likeliest words behind ``letters`` that were written apart; a word may
        begin at each of them."""
        letters = _LONG_RUN.sub(r"\1\1\1", letters.lower())
        # By end: the cost up to there, where the last word begins, and that word.
        best: list[tuple[float, int, str]] = [(0.0, 0, "")] + [(math.inf, 0, "")] * len(letters)
        for start in range(len(letters)):
            longest = letters[start : start + 3 * LONGEST_WORD]
            for end, (cost, text) in enumerate(self.spellings(longest), start + 1):
                if end - start > LONGEST_WORD and len(_RUN.sub(r"\1", letters[start:end])) > LONGEST_WORD:
                    break
                best[end] = min(best[end], (best[start][0] + cost, start, text))
        words, end = [], len(letters)
        while end:
            _, end, text = best[end]
            words.append(text)
        return " ".join(reversed(words))

    def _token(self, match: re.Match) -> str:
        word = match[0]
        core = word.strip("!|+.,;:?*#%&\"'()[]{}<>-_")
        disguised = _DISGUISE.search(core)
        if not disguised and (not _REPEATED.search(core) or core.lower() in self.words):
            return word
        if len(core) > LONGEST_WORD and len(_RUN.sub(r"\1", core.lower())) > LONGEST_WORD:
            return word
        if sum(map(str.isalpha, core)) < 2:
            return word
        likeliest = self.word(_LONG_RUN.sub(r"\1\1\1", core.lower()))
        return likeliest if disguised or _THRICE.search(core) else f"{word} {likeliest}"

    def restore(self, text: str) -> str:
        """``text`` with its disguised words restored; all else is unchanged.

        A doubled letter is often no disguise, so a new word with one keeps its own
        spelling beside the likeliest.
        """

        def stretch(match: re.Match) -> str:
            letters = match[0].replace(match[1], "")
            return self.spaced(letters) if sum(map(str.isalpha, letters)) >= 2 else match[0]

        text = _SPACED.sub(stretch, text)
        return " ".join(map(self.parts.__getitem__, text.split(" ")))


class HiddenWords:
    """Finds given words whose letters are kept apart by any separators, or cut into parts.

    Separators are optional: a text is searched without them, with look-alikes as one
    letter and runs as single letters.  A find must begin and end where the text has a
    break, and the word must be likelier than the parts as they are written.
    """

    def __init__(self, words: Iterable[str], restorer: Restorer):
        self.restorer, self.found_by = restorer, ahocorasick.Automaton()
        known: dict[str, list[str]] = {}
        for word in words:
            shape = _shape(word)[0]
            if len(shape) >= STEM_LENGTHS.start:
                known.setdefault(shape, []).append(word)
        for shape, own in known.items():
            self.found_by.add_word(shape, (len(shape), min(own, key=lambda w: restorer.words[w])))
        self.any = bool(known)
        if known:
            self.found_by.make_automaton()

    def find(self, text: str) -> Iterator[str]:
        if not self.any:
            return
        shape, first, last = _shape(text)
        for end, (size, word) in self.found_by.iter(shape):
            begin = end - size + 1
            start, stop = first[begin], last[end] + 1
            if text[start:stop].isalpha() or text[start - 1 : start].isalnum() or text[stop : stop + 1].isalnum():
                continue
            if size > 1 and (first[begin + 1 : end + 1] - last[begin:end]).max() > WIDEST_GAP + 1:
                continue
            parts = _PARTS.findall(text[start:stop].lower())
            if len(parts) > 1 and sum(map(self.restorer.written, parts)) > self.restorer.words[word] + DISGUISED:
                yield word


def _shape(text: str) -> tuple[str, np.ndarray, np.ndarray]:
    """``text`` without separators, look-alikes as one letter and runs as single letters,
    and where in the text each run of a letter begins and ends."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    letters = np.where(codes < len(_SHAPES), _SHAPES[np.minimum(codes, len(_SHAPES) - 1)], 0x80 | codes & 0x7F).astype(np.uint8)
    letters[(codes >= 0x2000) & (codes < 0x2070)] = 0  # typographic spaces, dashes and quotes
    places = np.flatnonzero(letters)
    kept = letters[places]
    new = np.flatnonzero(np.append(True, kept[1:] != kept[:-1])) if len(kept) else np.zeros(0, int)
    ends = np.append(new[1:], len(kept)) - 1 if len(kept) else new
    return kept[new].tobytes().decode("latin-1"), places[new], places[ends]


def _shape_table() -> np.ndarray:
    """By code up to 255: 0 for separators, else a letter."""
    table = np.zeros(256, np.uint8)
    table[0xC0:] = np.arange(0xC0, 0x100)
    table[0xC0:0xDF] += 0x20  # capitals
    for c in "abcdefghijklmnopqrstuvwxyz":
        table[ord(c)] = table[ord(c.upper())] = ord("i" if c == "l" else c)
    for c, letters in STANDS_FOR.items():
        table[ord(c)] = ord(letters[0])
    for c in "269":
        table[ord(c)] = ord("#")
    return table


_SHAPES = _shape_table()


# Bytes of a lower-case text as letters: look-alikes as one, all others left out.
_PLAIN = bytes(c if c < 128 else 0 for c in _SHAPES[:256].tolist())
_LEFT_OUT = bytes(c for c in range(256) if not chr(_PLAIN[c]).isalpha())


def _outline(lowered: str) -> str:
    """The letters of a text from a to z, look-alikes and runs as one.  Restoring a text
    never changes its outline."""
    letters = np.frombuffer(lowered.encode("utf-8", "surrogatepass").translate(_PLAIN, _LEFT_OUT), np.uint8)
    return letters[np.flatnonzero(np.diff(letters, prepend=0))].tobytes().decode("ascii")


class StemSearch:
    """Finds given word beginnings in texts, also behind disguises.

    Most texts hold none: where the outline of none is in that of the text, it need not
    be restored."""

    def __init__(self, stems: Iterable[str], restorer: Restorer):
        self.restorer, self.found_by, self.outlines = restorer, ahocorasick.Automaton(), ahocorasick.Automaton()
        for stem in stems:
            self.found_by.add_word(stem.rstrip(), stem)
            self.outlines.add_word(_outline(stem), True)
        self.any, self.everywhere = len(self.found_by) > 0, "" in self.outlines
        if self.any:
            self.found_by.make_automaton()
            self.outlines.make_automaton()

    def possible(self, text: str) -> bool:
        return self.any and (self.everywhere or next(self.outlines.iter(_outline(text.lower())), None) is not None)

    def find(self, text: str) -> set[str]:
        found: set[str] = set()
        if not self.possible(text):
            return found
        lowered = self.restorer.restore(text).lower()
        for end, stem in self.found_by.iter(lowered):
            start = end - len(stem.rstrip()) + 1
            if stem in found or (start and lowered[start - 1].isalpha()):
                continue
            if stem[-1] != " " or not lowered[end + 1 : end + 2].isalpha():
                found.add(stem)
        return found


@dataclass
class ToxicityModel:
    """Chance of toxicity given each telling word beginning, the chance without any
    of them, and the counts of characters and words for restoring."""

    chances: dict[str, float]
    base: float
    counts: np.ndarray
    words: dict[str, int]

    def scorer(self):
        """A function from a text to its score; built once per task."""
        restorer = Restorer(self.counts, self.words)
        search = StemSearch(self.chances, restorer)
        # A find behind a disguise takes a word that is telling beyond doubt.
        certain = {s for s, chance in self.chances.items() if chance >= CERTAIN}
        telling = {w: next((s for s in (w[:n] for n in STEM_LENGTHS) if s in certain), None) for w in self.words}
        hidden = HiddenWords((w for w, stem in telling.items() if stem), restorer)

        def score(text: str | None) -> float:
            text = (text or "").replace("|3", "b")
            if not search.possible(text):
                return self.base
            found = {telling[w] for w in hidden.find(text)} | search.find(text)
            return 1 - (1 - self.base) * math.prod(1 - self.chances[stem] for stem in sorted(found))

        return score


def _beginnings(word: str) -> tuple[str, ...]:
    if len(word) in SHORT_LENGTHS:
        return (word + " ",)
    return tuple(word[:n] for n in STEM_LENGTHS if len(word) >= n)


def _stem_finder(counts: np.ndarray, words: dict[str, int]) -> Callable[[str], set[str]]:
    """A function that finds all word beginnings in a text, disguised words restored."""
    restorer, known = Restorer(counts, words), Remembered(_beginnings, 30_000)
    return lambda text: set().union(*map(known.__getitem__, set(_WORD.findall(restorer.restore(text).lower()))))


def _strongest(found: DataFrame, order: list[str]) -> dict[str, int]:
    """How many rows of ``found`` (stems) have each word beginning as their first in ``order``."""
    place = {stem: k for k, stem in enumerate(order)}

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = [min((place[s] for s in stems if s in place), default=None) for stems in batch.column(0).to_pylist()]
            yield pa.record_batch([pa.array(places, pa.int32())], ["place"])

    votes = found.mapInArrow(first, "place int").where("place is not null").groupBy("place").agg(F.count("*").alias("n"))
    return {order[r.place]: r.n for r in votes.collect()}


def choose_stems(
    found: DataFrame, toxic: dict[str, int], clean: dict[str, int], n_toxic: int, least: float, frequent: float = 0.02
) -> tuple[list[str], int]:
    """Word beginnings that mark toxic documents, and how many of these have none.

    ``found`` has the ``stems`` in every toxic document, ``toxic`` and ``clean`` the
    number of documents with each candidate.  First all that occur in a share
    ``frequent`` of the toxic documents are taken; of those that continue each other
    only one.  Then, in turns, every document still open names its strongest candidate,
    and those that explain ``least`` documents more are taken, until there are none.
    """

    def ordered(counts: dict[str, int], least: float) -> list[str]:
        # Among equally frequent beginnings of one word the longest is the most specific.
        strength = {s: (n - clean[s], len(s), s) for s, n in counts.items() if s in toxic and n - clean[s] >= least}
        return sorted(strength, key=strength.get, reverse=True)

    chosen: list[str] = []
    for stem in ordered({s: n for s, n in toxic.items() if n >= max(5, frequent * n_toxic)}, 0):
        if not any(stem.startswith(c) or c.startswith(stem) for c in chosen):
            chosen.append(stem)
    new = chosen
    while True:
        if new:
            found = found.where(~F.arrays_overlap("stems", F.array(*map(F.lit, new))))
        left = found.select(F.explode("stems").alias("stem")).groupBy("stem").agg(F.count("*").alias("n"))
        order = ordered({r.stem: r.n for r in left.collect()}, least)
        if not order:
            return chosen, found.count()
        # The strongest of all is named by every document that holds it, so each turn takes one or more.
        new = ordered(_strongest(found, order), least)
        chosen = chosen + new


def fit_toxicity(docs: DataFrame, labels: DataFrame, rare: float = 0.0015) -> ToxicityModel:
    """Fit on all labelled documents (``labels``: doc_id, toxic 0/1).

    The character counts cover all of ``docs``.  The scorer considers every word
    beginning in a share ``rare`` of the toxic documents, 3 at least, that clean
    documents hardly have.  Null labels and labels of unknown documents are left out;
    without toxic labels every document gets the same low score.

    A word beginning's chance is that of a document with it alone, drawn towards zero
    for rare ones.  Abusive words tend to come together, so a joint fit would share one
    weight between them and miss documents with a single one.
    """
    counts = character_counts(docs)
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = write_table(known, "known_labels")
    # Labels are many but small: hashed per partition, so that the texts need no sort.  Texts
    # without a label are left out before the shuffle; Spark does so only for a side with a condition.
    labelled = docs.select("doc_id", "text").join(known.where("toxic in (0, 1)").hint("shuffle_hash"), "doc_id").select("toxic", "text")
    with filtered_joins(docs.sparkSession, known.count()):
        rows = write_table(labelled, "labelled_texts")
    frequent_words = word_counts(rows)
    words = {r.found: r.n for r in frequent_words}
    n_toxic = rows.where("toxic = 1").count()
    if not n_toxic:
        return ToxicityModel({}, 0.0, counts, words)
    least = max(3, rare * n_toxic)
    stems = text_counts(rows.where("toxic = 1"), lambda: _stem_finder(counts, words))
    toxic = {r.found: r.n for r in stems.where(F.col("n") >= least).collect()}
    # What begins a usual word of clean texts needs no search.
    for word in frequent_words:
        for stem in _beginnings(word.found):
            if toxic.get(stem, math.inf) < TELLING * word.clean:
                del toxic[stem]

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = StemSearch(toxic, Restorer(counts, words))
        for batch in batches:
            found = [sorted(search.find(text.as_py() or "")) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.list_(pa.string()))], ["toxic", "stems"])

    found = write_table(rows.mapInArrow(searched, "toxic int, stems array<string>"), "telling_stems")
    in_clean = found.where("toxic = 0").select(F.explode("stems").alias("stem")).groupBy("stem").agg(F.count("*").alias("n"))
    clean = dict.fromkeys(toxic, 0) | {r.stem: r.n for r in in_clean.collect()}
    toxic = {s: n for s, n in toxic.items() if n >= TELLING * clean[s]}
    if not toxic:
        return ToxicityModel({}, 0.0, counts, words)
    chosen, unexplained = choose_stems(found.where("toxic = 1").select("stems"), toxic, clean, n_toxic, least)
    chances = {s: (toxic[s] + 0.5) / (toxic[s] + clean[s] + 3) for s in chosen}
    return ToxicityModel(chances, unexplained / n_toxic / 2, counts, words)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a column ``toxicity`` from 0 to 1, replacing one of that name.

    A null or empty text gets the score of a text without any evidence.  Every
    row is scored on its own whole text.
    """
    columns = [c for c in docs.columns if c != "toxicity"]
    schema = docs.select(*columns).schema.add("toxicity", "double")
    at = columns.index("text")

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = model.scorer()
        for batch in batches:
            values = pa.array([score(t.as_py()) for t in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], [*batch.schema.names, "toxicity"])

    return docs.select(*columns).mapInArrow(scored, schema)
