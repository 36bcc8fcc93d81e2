"""Byte-level BPE encoding and decoding with public rank files.

A text is split by the vocabulary's pattern and every piece is encoded on its
own.  Applying merges one by one costs time that grows with the square of a
piece.  This encoder searches instead: an Aho-Corasick automaton (over the
bytes read as Latin-1, the form it takes) finds the longest token that starts
at a byte, and the search takes it or the longest shorter one that fits behind
the token before it, stepping back when none does.  Two tokens *fit* when
merging their joined bytes gives exactly these two tokens again.  A sequence in
which all neighbours fit is the one that merging yields, and each prefix of a
piece has only one such sequence, so the search comes to each byte at most once
and the time is linear.  Pairs and pieces recur, so the answers are remembered.

NULL and empty texts have no tokens.
"""

from __future__ import annotations

import base64
import io
import os
import re
import struct
from array import array
from collections.abc import Iterator
from functools import cache, cached_property, lru_cache

import ahocorasick
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces of longer texts are taken one at a time, so that they need not all exist at once.
_LONG_TEXT = 1_000_000
_REMEMBERED = 40_000
_LONGEST_REMEMBERED = 64
#: Places for answers on neighbouring tokens, of 8 bytes each.
_PAIRS = 1_000_003
#: Stands for no token; ids are below it, so that two of them and an answer fit into 8 bytes.
_NONE = (1 << 20) - 1
_ROWS_AT_ONCE = 256


def read_ranks(folder: str | None = None, name: str = RANKS_FILE) -> bytes:
    """The rank file's content; ``folder`` defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def _ranges(characters: str) -> str:
    """``characters``, in code-point order, as the inside of a character class."""
    cuts = [0, *(i for i in range(1, len(characters)) if ord(characters[i]) != ord(characters[i - 1]) + 1), len(characters)]
    return "".join(f"\\U{ord(characters[a]):08x}-\\U{ord(characters[b - 1]):08x}" for a, b in zip(cuts, cuts[1:]) if a < b)


@cache
def newer_characters() -> tuple[str, str]:
    """Character classes of the letters and the numbers that the tiktoken library does not count as such.

    They are those of later Unicode versions than its own; the library is asked about every character.
    """
    everything = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    classes = []
    for kind in (r"\p{L}", r"\p{N}"):
        known = tiktoken.Encoding("bytes", pat_str=f"{kind}+", mergeable_ranks={bytes([i]): i for i in range(256)}, special_tokens={})
        counted = set(known.decode_bytes(known.encode_ordinary(everything)).decode())
        classes.append(_ranges("".join(c for c in regex.findall(kind, everything) if c not in counted)))
    return classes[0], classes[1]


class _Remembered(dict):
    """Values made by ``make`` on first use.

    When ``size`` values are held, they become the older ones, and what is not
    used again before the next time is forgotten: memory stays bounded and
    frequent keys stay known.
    """

    def __init__(self, make, size: int = _REMEMBERED):
        self.make, self.size, self.older = make, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.make(key)
        if len(key) <= _LONGEST_REMEMBERED:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[key] = value
        return value


class ByteBpe:
    """Encoder and decoder for one vocabulary.  Ids travel as little-endian unsigned 32-bit integers."""

    def __init__(self, ranks: bytes, pattern: str = PATTERN, newer: tuple[str, str] | None = None):
        """``newer`` are the letters and numbers of `newer_characters`, which is asked if they are not given."""
        self.ids = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in io.BytesIO(ranks))}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        letters, numbers = newer or newer_characters()
        self.pattern = regex.compile(pattern)
        self.newer = re.compile(f"[{letters}{numbers}]") if letters or numbers else None
        # Only texts with such characters take the slower pattern.  It counts them as neither letters nor numbers.
        signs = r"[^\s\p{L}\p{N}]"
        kinds = {signs: f"[{signs}||[{letters}{numbers}]]", r"\p{L}": rf"[\p{{L}}--[{letters}]]", r"\p{N}": rf"[\p{{N}}--[{numbers}]]"}
        strict = regex.sub("|".join(map(regex.escape, kinds)), lambda m: kinds[m.group()], pattern)
        self.strict = regex.compile(strict, regex.V1) if self.newer else self.pattern
        if max(self.tokens) >= _NONE:
            raise ValueError(f"ranks must be below {_NONE}")
        self.answers = array("Q", bytes(8 * _PAIRS))
        self.packed = _Remembered(self._pack)

    @cached_property
    def shorter(self) -> dict[int, int | None]:
        """The longest other token that each token begins with."""
        return {
            rank: next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), None)
            for token, rank in self.ids.items()
        }

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds the longest token at a byte; workers that only decode never build it."""
        automaton = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            automaton.add_word(token.decode("latin-1"), rank)
        automaton.make_automaton()
        return automaton

    def merge(self, data: bytes) -> list[int]:
        """Ids of ``data`` by the definition: join the neighbours of lowest rank, leftmost first, until none is left."""
        none = len(self.ids)
        parts = [data[i : i + 1] for i in range(len(data))]
        ranks = [self.ids.get(a + b, none) for a, b in zip(parts, parts[1:])] + [none]
        while (rank := min(ranks)) < none:
            at = ranks.index(rank)
            parts[at] += parts.pop(at + 1)
            ranks.pop(at + 1)
            ranks[at] = self.ids.get(parts[at] + parts[at + 1], none) if at + 1 < len(parts) else none
            if at:
                ranks[at - 1] = self.ids.get(parts[at - 1] + parts[at], none)
        return [self.ids[part] for part in parts]

    def fitting(self, before: int, token: int) -> int:
        """The longest among ``token`` and the tokens it begins with that fits behind ``before``, or `_NONE`.

        The answer is kept until another pair needs its place.
        """
        pair = (before << 20 | token) + 1
        answer = self.answers[pair % _PAIRS]
        if answer >> 20 == pair:
            return answer & _NONE
        if self.merge(self.tokens[before] + self.tokens[token]) == [before, token]:
            chosen = token
        else:
            less = self.shorter[token]
            chosen = _NONE if less is None else self.fitting(before, less)
        self.answers[pair % _PAIRS] = pair << 20 | chosen
        return chosen

    def encode_piece(self, piece: bytes) -> list[int]:
        """Ids of one match of the split pattern."""
        if piece in self.ids:
            return [self.ids[piece]]
        text, end = piece.decode("latin-1"), len(piece)
        answers, longest_from = self.answers, self.automaton.iter_long
        stop, before = next(matches := longest_from(text))
        found, at = [before], stop + 1
        while at < end:
            stop, longest = next(matches)
            pair = (before << 20 | longest) + 1
            answer = answers[pair % _PAIRS]
            token = answer & _NONE if answer >> 20 == pair else self.fitting(before, longest)
            if token == longest:
                at = stop + 1
            else:
                while token == _NONE:  # nothing fits here: try less in place of the token before
                    back = found.pop()
                    at -= len(self.tokens[back])
                    less = self.shorter[back]
                    token = _NONE if less is None else self.fitting(found[-1], less) if found else less
                at += len(self.tokens[token])
                matches = longest_from(text, at)
            found.append(token)
            before = token
        return found

    def _pack(self, piece: str) -> bytes:
        ids = self.encode_piece(piece.encode())
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        pattern = self.strict if self.newer and not text.isascii() and self.newer.search(text) else self.pattern
        if len(text) > _LONG_TEXT:
            pieces = (m.group() for m in pattern.finditer(text))
        else:
            pieces = pattern.findall(text)
        return b"".join(map(self.packed.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, memoryview(ids).cast("I")))


@lru_cache(maxsize=2)
def _codec(ranks: bytes, newer: tuple[str, str]) -> ByteBpe:
    return ByteBpe(ranks, newer=newer)


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Few rows at a time: ids take up to four times the bytes of their text, which adds up over a whole batch."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_AT_ONCE):
            yield batch.slice(start, _ROWS_AT_ONCE)


class BpeColumns:
    """Column functions for one vocabulary, which is read once and sent to each executor once."""

    def __init__(self, spark: SparkSession, folder: str | None = None, name: str = RANKS_FILE):
        ranks = spark.sparkContext.broadcast(read_ranks(folder, name))
        newer = newer_characters()

        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value, newer)
            for texts in _slices(batches):
                yield pa.array((codec.encode(t.as_py() or "") for t in texts), pa.binary())

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _codec(ranks.value, newer)
            for ids in _slices(batches):
                yield pa.array((codec.decode(i.as_py() or b"") for i in ids), pa.binary())

        self._encode = F.arrow_udf(encode, "binary")
        self._decode = F.arrow_udf(decode, "binary")

    def encode(self, text: Column) -> Column:
        """Token ids of a text, packed as little-endian unsigned 32-bit integers."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The UTF-8 bytes that packed token ids stand for."""
        return self._decode(ids)


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / 4).cast("long")
