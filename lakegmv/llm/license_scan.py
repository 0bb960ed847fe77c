"""Find licences in texts with one automaton of all licence wording.

A generalised suffix automaton accepts every run of words of its templates. Fed a text word by word, it
always knows the longest run that ends here and occurs in some template: the matching
statistics. A phrase is found when the run is at least as long as the phrase and ends with it. Longer
matches are chained in template order, so a notice with a few words changed still covers its template.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Runs of ASCII letters and digits and of all other characters beyond ASCII, once A-Z are lower-cased.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def words_of(text: str | None) -> list[str]:
    """Words of a text, with ASCII capitals lowered."""
    return WORD.findall(text.translate(_LOWER) if text else "")


class Place(NamedTuple):
    """Where a phrase stands in a text."""

    start: int
    label: str


class Notice(NamedTuple):
    """A stretch of a text that follows a template: words covered, their share of the template, and where it lies."""

    covered: int
    share: float
    start: int
    end: int
    label: str


class Scan(NamedTuple):
    """What a text holds: its word count, phrase places, the covered share of each template, and all notices."""

    n_words: int
    places: list[Place]
    coverage: dict[str, float]
    notices: list[Notice]


class LicenseAutomaton:
    """Suffix automaton over the words of phrases and templates, given by text and by label.

    ``least_match`` is the shortest run of words that counts towards a template,
    ``most_gap`` how many words may lie between two runs of one notice.
    """

    def __init__(self, phrases: Mapping[str, str], templates: Mapping[str, str], least_match: int = 4,
                 most_gap: int = 8):
        self._least, self._gap = least_match, most_gap
        self._next: list[dict[str, int]] = [{}]
        self._link, self._length = [-1], [0]
        self._ends: list[dict[str, int]] = [{}]  # by template, where the state's runs end in it
        self._sizes = {}
        for label, text in templates.items():
            words = words_of(text)
            self._sizes[label] = len(words)
            self._add(words, label)
        for phrase in phrases:
            self._add(words_of(phrase), None)
        order = sorted(range(1, len(self._next)), key=self._length.__getitem__)
        for state in reversed(order):
            for label, end in self._ends[state].items():
                self._ends[self._link[state]].setdefault(label, end)
        self._phrases: list[list[tuple[int, str]]] = [[] for _ in self._next]  # that the state's runs end with
        own = defaultdict(list)
        for phrase, label in phrases.items():
            state, words = 0, words_of(phrase)
            for word in words:
                state = self._next[state][word]
            own[state].append((len(words), label))
        for state in order:
            self._phrases[state] = own[state] + self._phrases[self._link[state]]

    def _state(self, length: int, like: int | None = None) -> int:
        self._next.append(dict(self._next[like]) if like is not None else {})
        self._link.append(self._link[like] if like is not None else 0)
        self._length.append(length)
        self._ends.append({})
        return len(self._next) - 1

    def _split(self, state: int, word: str) -> int:
        """The state that ``word`` leads to, for runs no longer than this state's and one word."""
        target = self._next[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        copy = self._state(self._length[state] + 1, target)
        self._link[target] = copy
        while state >= 0 and self._next[state].get(word) == target:
            self._next[state][word] = copy
            state = self._link[state]
        return copy

    def _add(self, words: list[str], label: str | None) -> None:
        last = 0
        for at, word in enumerate(words):
            if word in self._next[last]:
                last = self._split(last, word)
            else:
                fresh, state = self._state(self._length[last] + 1), last
                while state >= 0 and word not in self._next[state]:
                    self._next[state][word] = fresh
                    state = self._link[state]
                self._link[fresh] = self._split(state, word) if state >= 0 else 0
                last = fresh
            if label is not None:
                self._ends[last].setdefault(label, at + 1)

    def scan(self, text: str | None) -> Scan:
        """Stream a text through the automaton."""
        words = words_of(text)
        known, following, link, length = self._next[0], self._next, self._link, self._length
        places, matches = [], []
        state = size = 0
        for at, word in enumerate(words):
            if word not in known:
                if size >= self._least:
                    matches.append((at, size, state))
                state = size = 0
                continue
            if word not in following[state]:
                if size >= self._least:
                    matches.append((at, size, state))
                while word not in following[state]:
                    state = link[state]
                size = length[state]
            state, size = following[state][word], size + 1
            if self._phrases[state]:
                places += [Place(at + 1 - n, label) for n, label in self._phrases[state] if n <= size]
        if size >= self._least:
            matches.append((len(words), size, state))
        return Scan(len(words), sorted(places), *self._chain(matches))

    def _chain(self, matches: list[tuple[int, int, int]]) -> tuple[dict[str, float], list[Notice]]:
        """Best share of each template that matches cover in order and close together, and every such chain.

        Matches are ``(end, size, state)`` by their end in the text. Overlapping parts count once.
        """
        best: dict[str, float] = {}
        chains: dict[str, tuple[int, int, int, int]] = {}  # end in the text, end in the template, words covered, start
        done: list[Notice] = []

        def finish(label: str) -> None:
            end, _, covered, start = chains[label]
            done.append(Notice(covered, covered / self._sizes[label], start, end, label))
            best[label] = max(best.get(label, 0.0), done[-1].share)

        for end, size, state in matches:
            for label, to in self._ends[state].items():
                text_end, template_end, covered, start = chains.get(label, (0, 0, 0, 0))
                if covered and end - size <= text_end + self._gap and to > template_end:
                    chains[label] = (end, to, covered + min(size, end - text_end, to - template_end), start)
                else:
                    if covered:
                        finish(label)
                    chains[label] = (end, to, size, end - size)
        for label in chains:
            finish(label)
        return best, done


def best_labels(notices: list[Notice], least_coverage: float) -> set[str]:
    """Labels of the notices that cover enough of their template, without those that overlap a better one.

    Related licences share most of their wording. The notice that covers more words is the better
    one, then the one that covers more of its template.
    """
    starts: list[int] = []
    ends: list[int] = []
    labels = set()
    for notice in sorted((n for n in notices if n.share >= least_coverage), reverse=True):
        at = bisect_left(starts, notice.end)  # kept notices before this one start before its end
        if at and ends[at - 1] > notice.start:
            continue
        starts.insert(at, notice.start)
        ends.insert(at, notice.end)
        labels.add(notice.label)
    return labels


def license_scan(text: Column, automaton: LicenseAutomaton, least_coverage: float = 0.5) -> Column:
    """What the automaton finds in each whole text, as one struct.

    ``n_words``; ``n_base``, how often any phrase stands in it; ``first_word`` and ``last_word``, the
    first and last word at which one starts (null without any); ``base_labels`` of those phrases;
    ``labels``, with those of templates covered to at least ``least_coverage``, the best one where several
    cover the same words; ``score``, 1 with
    a phrase, else the best coverage. Labels are distinct, sorted and joined by commas.
    Null and empty texts have no words, no labels and score 0.
    """

    @F.pandas_udf("n_words long, n_base long, first_word long, last_word long, base_labels string, "
                  "labels string, score double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for body in texts:
            found = automaton.scan(body)
            base = {p.label for p in found.places}
            more = best_labels(found.notices, least_coverage)
            rows.append((found.n_words, len(found.places), found.places[0].start if base else None,
                         found.places[-1].start if base else None, ",".join(sorted(base)), ",".join(sorted(base | more)),
                         1.0 if base else max(found.coverage.values(), default=0.0)))
        out = pd.DataFrame(rows, columns=["n_words", "n_base", "first_word", "last_word", "base_labels", "labels",
                                          "score"])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    return scan(text)
