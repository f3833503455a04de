"""Licence notices in documents, found with a suffix automaton.

One automaton holds every run of words of all licence notices.  A document's
words are streamed through it, which gives at each word the longest run ending
there that some notice contains.  Long runs that follow each other in a notice
are chained into spans, so a notice is found although names, years or single
words in it were changed.  Documents are only mapped over.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from postpulse.llm.decontamination import words_of
from postpulse.llm.tables import slices

SPANS = ("struct<n_words: bigint, phrases: array<struct<start: bigint, label: string>>, "
         "notices: array<struct<start: bigint, words: bigint, label: string, share: double>>>")
SPANS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("phrases", pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))),
    ("notices", pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64()), ("label", pa.string()),
                                    ("share", pa.float64())])))])


@dataclass
class SuffixAutomaton:
    """All runs of words of several sequences; a state stands for runs that end at the same places."""

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])

    def _state(self, length: int, steps: dict[int, int], link: int) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _split(self, before: int, word: int) -> int:
        """The state of exactly the runs that ``before`` and ``word`` make, split off if it holds longer ones."""
        state = self.steps[before][word]
        if self.lengths[state] == self.lengths[before] + 1:
            return state
        short = self._state(self.lengths[before] + 1, dict(self.steps[state]), self.links[state])
        self.links[state] = short
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = short
            before = self.links[before]
        return short

    def add(self, words: list[int]) -> None:
        last = 0
        for word in words:
            if word in self.steps[last]:
                last = self._split(last, word)
                continue
            new = self._state(self.lengths[last] + 1, {}, 0)
            before = last
            while before >= 0 and word not in self.steps[before]:
                self.steps[before][word] = new
                before = self.links[before]
            if before >= 0:
                self.links[new] = self._split(before, word)
            last = new

    def ending_at(self, words: list[int]) -> Iterator[tuple[int, int]]:
        """For each word, the length of the longest known run that ends there, and its state."""
        state = length = 0
        for word in words:
            while state and word not in self.steps[state]:
                state = self.links[state]
                length = self.lengths[state]
            if word in self.steps[state]:
                state, length = self.steps[state][word], length + 1
            yield length, state


class Match(NamedTuple):
    """A run of a document that a notice holds too."""

    start: int
    notice: int
    at: int
    words: int


class LicenceIndex:
    """The automaton of some notices and phrases, with the places where each run stands."""

    def __init__(self, notices: dict[str, tuple[str, ...]], phrases: dict[str, str], least_words: int):
        self.least_words = least_words
        self.vocabulary: dict[bytes, int] = {}
        numbered = lambda text: [self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words_of(text.encode())]
        self.notices = [(label, numbered(text)) for label, texts in notices.items() for text in texts]
        known = [(label, numbered(text)) for text, label in phrases.items()]
        if any(len(words) < 2 for _, words in known):
            raise ValueError("a phrase has at least two words")
        self.automaton = SuffixAutomaton()
        for _, words in [*self.notices, *known]:
            self.automaton.add(words)
        states = range(len(self.automaton.steps))
        #: For each state, the notices and last words of its runs, and the phrases that end its longest run.
        self.places: list[list[tuple[int, int]]] = [[] for _ in states]
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in states]
        for k, (_, words) in enumerate(self.notices):
            for end, (_, state) in enumerate(self.automaton.ending_at(words)):
                self.places[state].append((k, end))
        for label, words in known:
            self.phrases[[state for _, state in self.automaton.ending_at(words)][-1]].append((len(words), label))
        by_length = sorted(states, key=self.automaton.lengths.__getitem__)[1:]
        for state in reversed(by_length):
            if self.automaton.links[state]:
                self.places[self.automaton.links[state]] += self.places[state]
        for state in by_length:
            self.phrases[state] += self.phrases[self.automaton.links[state]]
        code = lambda a, b: a << 32 | b
        self.pairs = np.unique([code(*p) for _, ws in [*self.notices, *known] for p in zip(ws, ws[1:])]).astype(np.int64)
        self.phrase_pairs = np.unique([code(*words[:2]) for _, words in known]).astype(np.int64)

    def runs(self, numbers: np.ndarray) -> Iterator[tuple[int, int]]:
        """First and last word of each stretch whose neighbouring words are neighbours in a notice or phrase too.

        Only those that can hold a long match or a phrase are returned.
        """
        near = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        pairs = numbers[near] << 32 | numbers[near + 1]
        known = np.isin(pairs, self.pairs)
        near, pairs = near[known], pairs[known]
        first = np.flatnonzero(np.diff(near, prepend=-2) != 1)
        if not len(first):
            return
        size = np.diff(np.append(first, len(near)))
        begins_phrase = np.add.reduceat(np.isin(pairs, self.phrase_pairs), first) > 0
        for k in np.flatnonzero((size + 1 >= self.least_words) | begins_phrase).tolist():
            yield int(near[first[k]]), int(near[first[k]] + size[k])

    def read(self, words: list[int], start: int) -> tuple[list[dict], list[Match]]:
        """Every phrase in a stretch of words, and every run of ``least_words`` or more that cannot be made longer."""
        phrases, matches = [], []
        length = state = 0
        for at, (now, new) in enumerate([*self.automaton.ending_at(words), (0, 0)], start):
            if length >= self.least_words and now != length + 1:
                matches += [Match(at - length, k, end - length + 1, length) for k, end in self.places[state]]
            length, state = now, new
            phrases += [{"start": at - size + 1, "label": label} for size, label in self.phrases[state] if size <= length]
        return phrases, matches

    def chains(self, matches: list[Match], most_gap: int) -> list[dict]:
        """Matches that follow each other in one notice, joined; where chains overlap, the one that covers most words.

        A match continues the last chain of its notice if it lies at most
        ``most_gap`` words further on, in the document and in the notice.
        """
        chains: dict[int, list[tuple[int, int, int, int]]] = {}
        choices: dict[tuple[int, int], list[Match]] = {}
        for m in matches:
            choices.setdefault((m.start, m.notice), []).append(m)
        for (start, notice), places in choices.items():
            of_notice = chains.setdefault(notice, [])
            begun, end, at, covered = of_notice[-1] if of_notice else (0, 0, 0, 0)
            ahead = [m for m in places if covered and start <= end + most_gap and at < m.at + m.words
                     and m.at <= at + most_gap]
            if ahead:
                m = min(ahead, key=lambda m: abs(m.at - at - (start - end)))
                # Neighbouring matches may share some words.
                new = min(m.words, m.at + m.words - at, start + m.words - end)
                of_notice[-1] = (begun, start + m.words, m.at + m.words, covered + new)
            else:
                m = places[0]
                of_notice.append((start, start + m.words, m.at + m.words, m.words))
        found = [{"start": begun, "words": end - begun, "label": self.notices[k][0], "share": covered / len(self.notices[k][1]),
                  "covered": covered} for k, spans in chains.items() for begun, end, _, covered in spans]
        found.sort(key=lambda s: (-s["covered"], -s["share"], s["start"], s["label"]))
        taken = np.zeros(max((s["start"] + s["words"] for s in found), default=0), bool)
        kept = []
        for span in found:
            words = taken[span["start"]:span["start"] + span["words"]]
            if not words.any():
                words[:] = True
                kept.append(span)
        return sorted(kept, key=lambda s: s["start"])

    def scanned(self, texts: list[bytes | None], most_gap: int) -> list[dict]:
        """Phrases and notices in each text; the texts are numbered together, with a 0 behind each."""
        numbers, ends = [], []
        for text in texts:
            words = words_of(text)
            numbers += [np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)), np.zeros(1, np.int64)]
            ends.append(len(words) + 1)
        ends = np.cumsum(ends)
        begins = np.concatenate([[0], ends]).tolist()
        found = [{"n_words": b - a - 1, "phrases": [], "notices": []} for a, b in pairwise(begins)]
        matches: dict[int, list[Match]] = {}
        joined = np.concatenate(numbers)
        for first, last in self.runs(joined):
            k = int(np.searchsorted(ends, first, "right"))
            phrases, long_runs = self.read(joined[first:last + 1].tolist(), first - begins[k])
            found[k]["phrases"] += phrases
            matches.setdefault(k, []).extend(long_runs)
        for k, of_text in matches.items():
            found[k]["notices"] = self.chains(of_text, most_gap)
        return found


def licence_spans(text: Column, notices: dict[str, tuple[str, ...]], phrases: dict[str, str], least_words: int = 4,
                  most_gap: int = 12, slice_bytes: int = 8_000_000) -> Column:
    """Where a text names or quotes licences.

    ``notices`` maps a label to the notices that stand for it, ``phrases`` a
    phrase of two words or more to its label; both are compared by lower-cased
    words.  Returns a struct of ``n_words``, ``phrases`` (start word and label of
    every place where a phrase stands whole) and ``notices``: start, number of
    words, label, and ``share``, the part of the notice's words that were found
    in runs of ``least_words`` or more.  Spans of notices do not overlap.  Null
    and empty texts have no words and no spans.  About ``slice_bytes`` of text are
    read at a time.
    """
    index = LicenceIndex(notices, phrases, least_words)

    @F.arrow_udf(SPANS)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([row for part in slices(texts, slice_bytes)
                         for row in index.scanned(texts[part.start:part.stop].to_pylist(), most_gap)], SPANS_ARROW)

    return found(text.cast("binary"))


def licence_labels(spans: Column, least_share: float = 0.8) -> Column:
    """Distinct labels, sorted, of all phrases and of the notices found to at least ``least_share``."""
    whole = F.filter(spans["notices"], lambda s: s["share"] >= least_share)
    return F.array_sort(F.array_distinct(F.concat(spans["phrases"]["label"], F.transform(whole, lambda s: s["label"]))))


def licence_score(spans: Column) -> Column:
    """The largest found share of any notice; 1 where a phrase stands, 0 where nothing does."""
    notices = F.coalesce(F.array_max(spans["notices"]["share"]), F.lit(0.0))
    return F.when(F.size(spans["phrases"]) > 0, 1.0).otherwise(notices)
