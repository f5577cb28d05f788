"""Finding licence notices with a suffix automaton of all their words.

The automaton knows every run of words of every notice.  Words of a file are fed
to it one after another, and it tells how many of the last ones stand together
in some notice (the matching statistics).  Long matches of one notice that
follow each other closely are chained, so a reworded notice is still found, and
the share of its words that a chain covers decides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardrisk.llm.license_texts import NOTICES, PHRASES
from cardrisk.llm.texts import documents_text, raw, slices, words

_BETWEEN = np.ones(256, dtype=bool)
_BETWEEN[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = False


class SuffixAutomaton:
    """States for all runs of words of several sequences; state 0 is the empty run."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        """Per state, where its runs end: (sequence, words up to there)."""
        for k, sequence in enumerate(sequences):
            last = 0
            for i, word in enumerate(sequence):
                last = self._extend(last, word)
                self.ends[last].add((k, i + 1))
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            self.ends[self.link[state]] |= self.ends[state]

    def _add(self, length: int, like: int | None = None) -> int:
        self.next.append({} if like is None else dict(self.next[like]))
        self.link.append(0 if like is None else self.link[like])
        self.length.append(length)
        self.ends.append(set())
        return len(self.link) - 1

    def _split(self, at: int, word: int) -> int:
        """The state for the run of `at` and `word` alone, parted from longer runs that share its state."""
        found = self.next[at][word]
        if self.length[found] == self.length[at] + 1:
            return found
        own = self._add(self.length[at] + 1, like=found)
        self.link[found] = own
        while at != -1 and self.next[at].get(word) == found:
            self.next[at][word] = own
            at = self.link[at]
        return own

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1)
        while last != -1 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last != -1:
            self.link[new] = self._split(last, word)
        return new

    def step(self, state: int, matched: int, word: int) -> tuple[int, int]:
        """State and number of matched words after one more word."""
        while state and word not in self.next[state]:
            state = self.link[state]
            matched = self.length[state]
        return (self.next[state][word], matched + 1) if word in self.next[state] else (0, 0)


class LicenseScanner:
    """Phrases and chained matches in runs of known words; `least` words make a match, `gap` words may lie between two."""

    def __init__(self, phrases: Mapping[str, str], notices: Sequence[tuple[str, str]], least: int, gap: int):
        self.labels = [*phrases.values(), *(label for label, _ in notices)]
        self.least, self.gap, self.n_phrases = least, gap, len(phrases)
        data, offsets = raw(pa.array([*phrases, *(text for _, text in notices)], pa.string()))
        _, _, codes, bounds = words(data, offsets, lower=True, between=_BETWEEN)
        self.known, ids = np.unique(codes, return_inverse=True)
        self.sequences = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
        self.sizes = [len(s) for s in self.sequences]
        if not all(self.sizes):
            raise ValueError("every phrase and notice needs a word")
        self.pairs = np.unique([a * len(self.known) + b for s in self.sequences for a, b in zip(s, s[1:])] or [-1])
        self.shortest = min([least, *self.sizes[:self.n_phrases]])
        self.automaton = a = SuffixAutomaton(self.sequences)
        self.phrases: list[list[int]] = [[] for _ in a.link]
        """Per state, the phrases that its runs end with."""
        for state in sorted(range(1, len(a.link)), key=a.length.__getitem__):
            whole = [k for k, end in a.ends[state] if k < self.n_phrases and end == self.sizes[k] == a.length[state]]
            self.phrases[state] = self.phrases[a.link[state]] + whole

    def runs(self, codes: np.ndarray, bounds: np.ndarray):
        """(text, first word, word ids) of each run in which every two neighbours stand together in some notice.

        No match reaches beyond such a run, so all other words are passed over.
        """
        if not len(codes):
            return
        ids = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        ids[self.known[ids] != codes] = -1
        pair = np.where((ids[:-1] < 0) | (ids[1:] < 0), -2, ids[:-1] * len(self.known) + ids[1:])
        joined = self.pairs[np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)] == pair
        inner = bounds[1:-1]
        joined[inner[(inner > 0) & (inner < len(codes))] - 1] = False
        start = np.flatnonzero(np.append(True, ~joined))
        size = np.diff(np.append(start, len(codes)))
        use = (size >= self.shortest) & (ids[start] >= 0)
        start, size = start[use], size[use]
        owner = np.searchsorted(bounds, start, side="right") - 1
        for text, a, n in zip(owner.tolist(), start.tolist(), size.tolist()):
            yield text, a - int(bounds[text]), ids[a:a + n].tolist()

    def scan(self, first: int, run: list[int]) -> tuple[list[tuple[int, int]], list[tuple[int, int, int, int]]]:
        """Places (phrase, start) and maximal matches (notice, start, words, start in the notice) of a run."""
        places, matches = [], []
        state = matched = 0
        for i, word in enumerate([*run, -1]):
            after, now = self.automaton.step(state, matched, word)
            if now <= matched and matched >= self.least:  # the match before this word ends here
                matches += [(k, first + i - matched, matched, end - matched)
                            for k, end in sorted(self.automaton.ends[state]) if k >= self.n_phrases and end >= matched]
            state, matched = after, now
            places += [(k, first + i + 1 - self.sizes[k]) for k in self.phrases[state] if self.sizes[k] <= matched]
        return places, matches

    def chain(self, matches: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        """Spans (notice, start, end, notice words covered) of matches that follow each other in text and notice."""
        done, open_ = [], {}
        for k, start, n, at in matches:
            chains = open_.setdefault(k, [])
            done += [c for c in chains if start - c[2] > self.gap]
            chains[:] = [c for c in chains if start - c[2] <= self.gap]
            best, gain = None, 0
            for c in chains:
                skip = max(0, c[2] - start, c[4] - at)  # words that the chain has already
                if skip < n and start + skip - c[2] <= self.gap and at + skip - c[4] <= self.gap and c[3] + n - skip > gain:
                    best, gain = c, c[3] + n - skip
            if best is None or gain <= n:
                chains.append([k, start, start + n, n, at + n])
            else:
                best[2:] = start + n, gain, at + n
        return [tuple(c[:4]) for c in [*done, *(c for chains in open_.values() for c in chains)]]


def scan_licenses(docs: DataFrame, phrases: Mapping[str, str] = PHRASES, notices: Sequence[tuple[str, str]] = tuple(NOTICES),
                  covered: float = 0.6, least: int = 4, gap: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_words, places, spans, score.

    `places` lists (label, start) wherever a phrase's words stand in a row, and
    `spans` lists (label, start, end, share) where at least the share `covered` of a
    notice was found; `start` and `end` count words from 0.  `score` is the largest
    share of any notice, or 1 where a phrase stands.  Words are runs of ASCII letters
    and digits and all other characters beyond ASCII, with A-Z as a-z.  Null, empty
    and blank texts have no words and score 0.  Repeated rows are scanned each on its
    own.  A text is read whole by one task, however long, which then holds only its
    matches.
    """
    place = pa.struct([("label", pa.string()), ("start", pa.int64())])
    span = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())])

    def run(batches):
        scanner = LicenseScanner(phrases, notices, least, gap)
        for batch in slices(batches):
            _, _, codes, bounds = words(*raw(batch["text"]), lower=True, between=_BETWEEN)
            places = [[] for _ in range(batch.num_rows)]
            matches = [[] for _ in range(batch.num_rows)]
            for text, first, known in scanner.runs(codes, bounds):
                found, long = scanner.scan(first, known)
                places[text] += found
                matches[text] += long
            spans = [[(k, a, b, min(1.0, n / scanner.sizes[k])) for k, a, b, n in scanner.chain(m)] if m else [] for m in matches]
            score = [1.0 if p else max((s[3] for s in found), default=0.0) for p, found in zip(places, spans)]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(np.diff(bounds)),
                pa.array([[{"label": scanner.labels[k], "start": a} for k, a in sorted(p, key=lambda x: x[1])] for p in places],
                         pa.list_(place)),
                pa.array([[{"label": scanner.labels[k], "start": a, "end": b, "share": share}
                           for k, a, b, share in sorted(found, key=lambda x: x[1:3]) if share >= covered] for found in spans],
                         pa.list_(span)),
                pa.array(score)], ["doc_id", "n_words", "places", "spans", "score"])

    return documents_text(docs, id_col, text_col).mapInArrow(
        run, "doc_id long, n_words long, places array<struct<label: string, start: long>>, "
             "spans array<struct<label: string, start: long, end: long, share: double>>, score double")
