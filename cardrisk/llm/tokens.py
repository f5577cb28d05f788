"""Encoding whole texts with a public tokenizer, fast enough for large corpora.

Both supported kinds of vocabulary split a text before each run of white space
that follows other characters, so a text's ids are those of its pieces in
turn.  Distinct pieces are encoded once and remembered, from one task to the next;
texts with white space outside ASCII, where that rule does not hold, are encoded whole.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardrisk.llm.texts import WHITE_SPACE, mix, raw, span_hashes

_OTHER_SPACE = r"[\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{180e}\x{2000}-\x{200f}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{feff}]"
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[ord(c) for c in WHITE_SPACE]] = True
_BYTE = mix(np.arange(256, dtype=np.uint64) + np.uint64(1))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the environment's TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


PART = 1 << 13
"""Texts that the tokenizer gets at a time."""


class KnownPieces:
    """Ids of up to `most` pieces, found by the pieces' 64-bit hashes; when full it starts anew.

    Hashes lie in a few sorted arrays, each at least twice as long as the next, so
    adding and finding many at once takes little time, and a piece some 30 bytes.
    """

    def __init__(self, most: int, width: int):
        self.most, self.width = most, width
        self.clear()

    def clear(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # hashes, first row and rows in `ids`
        self.ids, self.used = np.zeros((1 << 16, self.width), dtype=np.uint32), 0

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and number of rows of each piece; -1 rows where it is not known.  `hashes` are ascending."""
        start, size = np.zeros(len(hashes), dtype=np.int64), np.full(len(hashes), -1, dtype=np.int64)
        for known, first, rows in self.levels:
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            hit = known[at] == hashes
            start[hit], size[hit] = first[at[hit]], rows[at[hit]]
        return start, size

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Remember new pieces with ascending hashes; returns the first row of each."""
        need = self.used + len(ids)
        if need > len(self.ids):
            grown = np.zeros((max(need, 2 * len(self.ids)), self.width), dtype=np.uint32)
            grown[:self.used] = self.ids[:self.used]
            self.ids = grown
        self.ids[self.used:need] = ids
        start = self.used + np.cumsum(sizes) - sizes
        self.used = need
        level = (hashes, start, sizes)
        while self.levels and len(self.levels[-1][0]) < 2 * len(level[0]):
            level = tuple(map(np.concatenate, zip(self.levels.pop(), level)))
            order = np.argsort(level[0], kind="stable")
            level = tuple(x[order] for x in level)
        self.levels.append(level)
        return start


class TextEncoder:
    """Encodes Arrow batches of texts; remembers up to `remember` distinct pieces.

    Ids are those of a plain call without added tokens, so the name of a special token in a text gives its id.
    """

    def __init__(self, path: str, remember: int = 1_000_000, spans: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.spans = spans
        self.known = KnownPieces(remember, 3 if spans else 1)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and how many each has; with spans, rows of (id, first character, end).

        The tokenizer's results take many times the memory of the ids, so a part of the texts is encoded at a time.
        """
        parts = [self._encode_part(texts.slice(at, PART).to_pylist()) for at in range(0, len(texts), PART)]
        return tuple(map(np.concatenate, zip(*parts)))

    def _encode_part(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if not self.spans:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            return np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum()))[:, None], sizes
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        rows = [(i, a, b) for e in found for i, (a, b) in zip(e.ids, e.offsets)]
        return np.array(rows, dtype=np.uint32).reshape(-1, 3), sizes

    def _pieces(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """First row in the known ids and number of rows of each distinct piece."""
        data, offsets = raw(distinct)
        hashes = span_hashes(_BYTE[data], offsets[:-1], offsets[1:])
        order = np.argsort(hashes)
        if len(self.known.levels) and sum(len(x[0]) for x in self.known.levels) + len(order) > self.known.most:
            self.known.clear()
        start, size = self.known.find(hashes[order])
        new = np.flatnonzero(size < 0)
        if len(new):
            ids, sizes = self._encode(distinct.take(pa.array(order[new])).cast(pa.large_string()))
            start[new], size[new] = self.known.add(hashes[order[new]], ids, sizes), sizes
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return start[back], size[back]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array and n + 1 offsets; with spans, rows of (id, start, end)."""
        data, offsets = raw(texts)
        odd = pc.match_substring_regex(texts, _OTHER_SPACE).to_numpy(zero_copy_only=False)
        cut = _SPACE[data]
        cut[1:] &= ~cut[:-1]
        inside = offsets[:-1][offsets[:-1] < offsets[1:]]
        cut[inside] = True
        for i in np.flatnonzero(odd):
            cut[offsets[i] + 1:offsets[i + 1]] = False
        starts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [
            None, pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        first, sizes = self._pieces(coded.dictionary)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        n = sizes[codes]
        ends = np.cumsum(n)
        out = self.known.ids[np.repeat(first[codes] - (ends - n), n) + np.arange(int(n.sum()))]
        bounds = np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]
        if not self.spans:
            return out[:, 0], bounds
        chars = pc.utf8_length(coded.dictionary.cast(pa.large_string())).to_numpy(zero_copy_only=False)[codes]
        before = np.cumsum(chars) - chars
        begin = np.searchsorted(starts, offsets[:-1])
        owner = np.searchsorted(offsets, starts, side="right") - 1
        base = np.append(before, chars.sum())[begin]
        out = out.astype(np.int64)
        out[:, 1:] += np.repeat(before - base[owner], n)[:, None]
        return out, bounds


@lru_cache(maxsize=1)
def text_encoder(path: str, spans: bool = False) -> TextEncoder:
    """The encoder of this worker process, which later tasks find with all its known pieces."""
    return TextEncoder(path, remember=300_000 if spans else 1_000_000, spans=spans)
