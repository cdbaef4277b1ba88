"""Byte-level BPE encoding and decoding with an automaton over the vocabulary.

Merging byte pairs by rank gives the one way to cut a piece of text into tokens in
which every two neighbours, encoded on their own, stay those two tokens.  So no merge
has to be replayed: an Aho-Corasick automaton finds the longest token at every byte,
tokens are taken from the left, and where one doesn't fit its neighbour the next
shorter one is tried, or the token before it is taken back.  A position is reached in
one valid way only, so the work is linear in the length of the piece.  Whether two
tokens fit is remembered.

The automaton reads strings, so bytes are mapped to the characters of Latin-1.
"""

from __future__ import annotations

import base64
from array import array
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

# Text is cut into the matches of this pattern, and each is encoded separately.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words, and pairs of tokens, that a Python process remembers before it starts afresh.
WORDS_KNOWN = 300_000
PAIRS_KNOWN = 400_000
_WORD_START = regex.compile(r" (?=\S)")
_UNEVEN = regex.compile(r" (?:\s|\Z)")


def read_ranks(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of every token in a file of lines "base64 rank"."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_by_rank(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The merges replayed one by one: always the pair of lowest rank, the leftmost of equals."""
    parts, never = [piece[k : k + 1] for k in range(len(piece))], len(ranks)
    pairs = [ranks.get(a + b, never) for a, b in zip(parts, parts[1:])]
    while pairs and (lowest := min(pairs)) < never:
        at = pairs.index(lowest)
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
        del pairs[at]
        for k in (at - 1, at):
            if 0 <= k < len(pairs):
                pairs[k] = ranks.get(parts[k] + parts[k + 1], never)
    return parts


class BytePairEncoder:
    """Encoder for one vocabulary, with ids as little-endian 32-bit numbers."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        self.shorter: dict[int, int] = {}  # the longest token that begins a token, -1 if there is none
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token) - 1))
            begins = (token[:k] for k in range(len(token) - 1, 0, -1))
            self.shorter[rank] = next((ranks[b] for b in begins if b in ranks), -1)
        self.automaton.make_automaton()
        self.split = pre_tokenizers.Split(Regex(PATTERN), "isolated")
        self.follows: dict[int, int] = {}  # what ``fitting`` has found, by both its tokens
        self.known: dict[str, bytes] = {}  # ids of words and of their pieces

    def fitting(self, before: int, token: int) -> int:
        """The longest token that can follow ``before`` (-1: begin a piece), of ``token``
        and those that begin it; -1 if none can."""
        if token < 0:
            return -1
        found = self.follows.get(before << 32 | token)
        if found is None:
            parts = [self.tokens[t] for t in (before, token) if t >= 0]
            fits = merge_by_rank(b"".join(parts), self.ranks) == parts
            found = token if fits else self.fitting(before, self.shorter[token])
            if len(self.follows) >= PAIRS_KNOWN:
                self.follows.clear()
            self.follows[before << 32 | token] = found
        return found

    def piece_ids(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        end, tokens, follows = len(piece), self.tokens, self.follows
        longest = [-1] * (end + 1)
        for last, (token, before_last) in self.automaton.iter(piece.decode("latin-1")):
            longest[last - before_last] = token  # of the tokens that start here, the longest ends last
        ids: list[int] = []
        at, before, token = 0, -1, longest[0]
        while at < end:
            found = follows.get(before << 32 | token)
            if found is None:
                found = self.fitting(before, token)
            if found >= 0:
                ids.append(found)
                at += len(tokens[found])
                before, token = found, longest[at]
            elif ids:  # nothing fits here, so the token before was wrong
                token = self.shorter[ids[-1]]
                at -= len(tokens[ids.pop()])
                before = ids[-1] if ids else -1
            else:
                raise ValueError(f"no tokens spell {piece[:40]!r}")
        return ids

    def _remember(self, text: str, ids: bytes) -> bytes:
        if len(self.known) >= WORDS_KNOWN:
            self.known.clear()
        if len(text) < 100:
            self.known[text] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        return self.known.get(piece) or self._remember(piece, array("I", self.piece_ids(piece.encode())).tobytes())

    def _pieces(self, word: str) -> list[str]:
        """The matches of the pattern in a word, which may begin with a space."""
        letters = word[1:] if word[0] == " " else word
        if letters.isalpha():
            return [word]
        if letters[-1:] in ".,;:!?" and letters[:-1].isalpha():
            return [word[:-1], word[-1]]
        return [piece for piece, _ in self.split.pre_tokenize_str(word)]

    def _word(self, word: str) -> bytes:
        if word in self.known or not word:
            return self.known.get(word, b"")
        pieces = self._pieces(word)
        return self._piece(word) if len(pieces) == 1 else self._remember(word, b"".join(map(self._piece, pieces)))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text.  A space before a non-space always begins a piece, so the
        text is encoded word by word."""
        first, *words = _WORD_START.split(text) if _UNEVEN.search(text) else text.split(" ")
        known = self.known
        return self._word(first) + b"".join([known.get(w) or self._word(w) for w in (" " + w for w in words)])


@lru_cache(maxsize=2)
def process_encoder(ranks_path: str) -> BytePairEncoder:
    """The encoder of this Python process, so that later tasks know the words of earlier ones."""
    return BytePairEncoder(read_ranks(ranks_path))


@lru_cache(maxsize=2)
def process_tokens(ranks_path: str) -> dict[int, bytes]:
    """Bytes of every id, all that decoding needs."""
    return {rank: token for token, rank in read_ranks(ranks_path).items()}


def encode_text(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column, as little-endian 32-bit numbers in a binary.

    The ids are those of the merges in ``ranks_path``, which must be readable on every
    executor; special tokens are ordinary text.  Null and empty texts have no ids.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        encoder = process_encoder(ranks_path)
        return pa.array((encoder.encode(t.as_py() or "") for t in texts), pa.binary())

    # Spark may repeat a deterministic function for every use of its column.
    return F.arrow_udf(encoded, "binary").asNondeterministic()(text)


def _spelled(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, memoryview(ids).cast("I")))


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """The bytes that the ids of ``encode_text`` stand for; null stays null."""

    def decoded(rows: pa.Array) -> pa.Array:
        tokens = process_tokens(ranks_path)
        return pa.array((_spelled(r.as_py(), tokens) if r.is_valid else None for r in rows), pa.binary())

    return F.arrow_udf(decoded, "binary")(ids)


def encode_and_decode(text: Column, ranks_path: str) -> Column:
    """A struct of ``ids``, as from ``encode_text``, and ``decoded``, what these ids decode
    to, for checks of whole corpora: one Python process does both."""

    def both(texts: pa.Array) -> pa.Array:
        encoder = process_encoder(ranks_path)
        ids = [encoder.encode(t.as_py() or "") for t in texts]
        decoded = (_spelled(i, encoder.tokens) for i in ids)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["ids", "decoded"])

    return F.arrow_udf(both, "ids binary, decoded binary").asNondeterministic()(text)
