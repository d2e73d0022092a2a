"""Token ids of whole texts from a tokenizer library, computed once per distinct chunk.

A byte-pair tokenizer splits a text by a pattern before it merges, and no match
of the patterns used here holds a white-space character after another
character, or anything after a run of letters. Cutting a text there therefore
changes no id, and the same chunks return so often that one lookup replaces
most of the library's work. Cuts and lookups are done for many texts at once, on
their bytes.
"""

from __future__ import annotations

import functools
import os
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

#: Unicode's White_Space characters, which tokenizer patterns write as ``\s``.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0                　"

LETTER, SPACE = 1, 2
#: Longest chunk, in bytes, that the table of chunks holds; its last byte is the chunk's length.
SHORT = 23
#: Rows of that table, as a power of two.
ROW_BITS = 20
_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


@functools.cache
def _kinds(spaced: bool) -> np.ndarray:
    """For each character up to U+FFFF: LETTER, SPACE or 0.

    Where a tokenizer normalises and lower-cases a text, only those Latin letters
    count that stay single letters then, which U+0130 does not.
    """
    kinds = np.zeros(1 << 16, np.uint8)
    for c in range(1 << 16 if spaced else 0x250):
        if chr(c).isalpha() and (spaced or c < 128 or c >= 0xC0 and c != 0x130):
            kinds[c] = LETTER
    kinds[[ord(c) for c in WHITE_SPACE]] = SPACE
    return kinds


def _kinds_of(data: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """The kind of the character that each byte of UTF-8 text belongs to."""
    own = np.where(np.arange(256) < 128, kinds[:256], 0).astype(np.uint8)[data]
    if len(data) and data.max() >= 128:
        at = np.flatnonzero((data >= 0xC0) & (data < 0xE0))
        codes = (data[at] & np.int64(0x1F)) << 6 | data[at + 1] & 0x3F
        own[at] = own[at + 1] = kinds[codes]
        at = np.flatnonzero((data >= 0xE0) & (data < 0xF0))
        codes = (data[at] & np.int64(0x0F)) << 12 | (data[at + 1] & np.int64(0x3F)) << 6 | data[at + 2] & 0x3F
        own[at] = own[at + 1] = own[at + 2] = kinds[codes]
    return own


def _runs(inside: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of marked bytes; ``first`` marks the bytes that begin a text."""
    joined = inside[1:] & inside[:-1] & ~first[1:]
    return np.flatnonzero(inside & ~np.r_[False, joined]), np.flatnonzero(inside & ~np.r_[joined, False]) + 1


def cut(data: np.ndarray, bounds: np.ndarray, spaced: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each chunk of the texts that ``bounds`` delimits, and whether it is a word of letters alone.

    A word ends at white space. Letters at its start are a chunk of their own
    where an ASCII character follows. With ``spaced``, white space belongs to the
    chunk behind it; otherwise it is in no chunk.
    """
    if not len(data):
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, bool),)
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    first = first[:-1]
    kinds = _kinds_of(data, _kinds(spaced))
    starts, ends = _runs(kinds != SPACE, first)
    letter = kinds == LETTER
    letters, letters_end = _runs(letter, first)
    is_start = np.zeros(len(data), bool)
    is_start[starts] = True
    middle = starts.copy()
    middle[letter[starts]] = letters_end[is_start[letters]]
    middle = np.where((middle == ends) | (data[np.minimum(middle, len(data) - 1)] < 128), middle, starts)
    begin = starts
    inner = (starts < middle) & (middle < ends)
    tails = tails_end = starts[:0]
    if spaced:
        begin = np.maximum(np.r_[0, ends[:-1]][:len(starts)], bounds[np.searchsorted(bounds, starts, side="right") - 1])
        last = np.r_[0, ends][np.searchsorted(starts, bounds[1:])]  # the end of the last word before each text's end
        tails, tails_end = np.maximum(last, bounds[:-1]), bounds[1:]
        tails, tails_end = tails[tails < tails_end], tails_end[tails < tails_end]
    is_start[:] = False
    is_start[begin[starts < middle]] = True
    # Chunks do not overlap, so their sorted starts and ends belong together.
    begin = np.sort(np.concatenate([begin, middle[inner], tails]))
    return begin, np.sort(np.concatenate([ends, middle[inner], tails_end])), is_start[begin]


class ChunkEncoder:
    """Encodes texts through a bounded table of chunks seen before.

    ``encode_chunks`` gives the ids of each of a list of chunks. Chunks of up to
    SHORT bytes are found by their bytes, written as three integers, in one of
    two neighbouring rows of an array; where both are taken, the newer chunk
    replaces an older one. Longer chunks are in a dictionary. Both are started
    anew when they hold ``most_chunks`` chunks or ``most_chars`` bytes, which
    bounds the memory also where a chunk is a whole passage.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Iterable[Sequence[int]]], spaced: bool,
                 most_chunks: int = 700_000, most_chars: int = 20_000_000):
        self._encode_chunks, self._spaced, self._most, self._most_chars = encode_chunks, spaced, most_chunks, most_chars
        self._clear()

    def _clear(self) -> None:
        self._rows = np.zeros((1 << ROW_BITS, 4), np.uint64)  # three integers of a chunk, and its number
        self._long: dict[bytes, int] = {}
        self._ids, self._starts, self._chars = array("I"), array("q", [0]), 0

    def _numbers(self, text: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
        """The number of each chunk, which is new for chunks not seen before."""
        aligned = text.view(np.uint64)
        word, shift = at >> 3, (at & 7).astype(np.uint64) << np.uint64(3)
        low, key = aligned[word], []
        for i in range(3):
            high = aligned[word + i + 1]
            key.append((low >> shift | high << np.uint64(1) << (np.uint64(63) - shift)) & _LOW_BYTES[np.clip(size - 8 * i, 0, 8)])
            low = high
        short = size <= SHORT
        key[2] |= np.where(short, size, 0).astype(np.uint64) << np.uint64(56)
        row = ((key[0] * _MIX[0] + key[1] * _MIX[1] + key[2] * _MIX[2]) >> np.uint64(64 - ROW_BITS)).astype(np.int64)
        numbers = np.full(len(at), -1, np.int64)
        left = np.flatnonzero(short)
        for other in (0, 1):
            found = self._rows.take(row[left] ^ other, axis=0)
            same = (found[:, 0] == key[0][left]) & (found[:, 1] == key[1][left]) & (found[:, 2] == key[2][left])
            numbers[left[same]] = found[same, 3]
            left = left[~same]
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            raw = text.tobytes()
            missing = [raw[a:b] for a, b in zip(at[unknown].tolist(), (at + size)[unknown].tolist())]
            new = [c for c in dict.fromkeys(missing) if c not in self._long]
            own = dict(zip(new, range(len(self._starts) - 1, len(self._starts) - 1 + len(new))))
            for ids in self._encode_chunks([c.decode() for c in new]):
                self._ids.extend(ids)
                self._starts.append(len(self._ids))
            self._chars += sum(map(len, new))
            self._long.update((c, own[c]) for c in new if len(c) > SHORT)
            numbers[unknown] = [own[c] if c in own else self._long[c] for c in missing]
            rows = row[left]
            self._rows[np.where(self._rows[rows, 2] == 0, rows, rows ^ 1)] = np.stack(
                [*(k[left] for k in key), numbers[left].astype(np.uint64)], axis=1)
        return numbers

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the number of ids of each text."""
        raw = [t.encode() for t in texts]
        bounds = np.r_[0, np.cumsum([len(r) for r in raw], dtype=np.int64)] if raw else np.zeros(1, np.int64)
        total = int(bounds[-1])
        width = (total + 7) // 8 * 8
        text = np.zeros(width * 2 + 32, np.uint8)
        text[:total] = data = np.frombuffer(b"".join(raw), np.uint8)
        begin, end, letters = cut(data, bounds, self._spaced)
        at = begin
        if not self._spaced:  # words that differ in the case of their ASCII letters have the same ids
            text[width:width + total] = data | ((data - np.uint8(65) < 26) << np.uint8(5))
            at = begin + width * letters
        if len(self._starts) > self._most or self._chars > self._most_chars:
            self._clear()
        numbers = self._numbers(text, at, end - begin)
        starts = np.array(self._starts, np.int64)
        first, size = starts[numbers], starts[numbers + 1] - starts[numbers]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        known = np.array(self._ids, np.uint32)
        ids = known[np.repeat(first - (ends - size), size) + np.arange(total)] if total else known[:0]
        at = np.r_[0, ends][np.searchsorted(begin, bounds)]
        return ids, np.diff(at)


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself where printable, else one from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _is_latin(word: str) -> bool:
    """Only Latin letters up to U+024F, without the one whose small letter is two characters."""
    return word.isalpha() and (word.isascii() or max(word) < "\u0250" and "\u0130" not in word)


@functools.lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str, spaced: bool) -> ChunkEncoder:
    """A chunk encoder over a tokenizer of the ``tokenizers`` library, without added special tokens.

    ``spaced`` says that white space belongs to the tokens; otherwise the
    tokenizer drops it and ignores case. Tasks in the same Python process share
    one encoder and what it has seen.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model
    of_byte = dict(enumerate(byte_characters()))
    space = of_byte[ord(" ")]

    def written(word: str) -> str:
        """A word as a byte-level vocabulary writes it: a character for each byte."""
        return word if word.isascii() else word.encode("utf-8").decode("latin-1").translate(of_byte)

    def encode_chunks(new: list[str]) -> list[Sequence[int]]:
        # Latin letters, also behind a space, are one piece and need no splitting or normalising but for their case.
        plain = [c.removeprefix(" ") if spaced else c for c in new]
        whole = [_is_latin(w) for w in plain]
        rest = iter(tokenizer.encode_batch_fast([c for c, one in zip(new, whole) if not one], add_special_tokens=False))
        return [[t.id for t in model.tokenize((space if len(w) < len(c) else "") + written(w if spaced else w.lower()))] if one
                else next(rest).ids for c, w, one in zip(new, plain, whole)]

    return ChunkEncoder(encode_chunks, spaced)


def text_slices(column: pa.Array, most_chars: int = 1_000_000) -> Iterator[tuple[int, list[str]]]:
    """Cuts a column of texts into short runs: the first row's number and the texts, null as empty."""
    start, chars, run = 0, 0, []
    for i in range(0, len(column), 256):  # a batch may hold many long texts, which are not needed all at once
        for text in column.slice(i, 256).to_pylist():
            run.append(text or "")
            chars += len(run[-1])
            if chars >= most_chars:
                yield start, run
                start, chars, run = start + len(run), 0, []
    if run:
        yield start, run
