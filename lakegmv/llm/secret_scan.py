"""Find credentials in texts: by their known forms, and by how little they look like language.

Keys and passwords are drawn at random, identifiers are not. Two character Markov models, one
of random strings and one of ordinary identifiers, each give a string a likelihood, and
the logarithm of their ratio says which kind it is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known forms, in the order that breaks ties between spans: pattern, group to measure, least length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.ASCII | re.IGNORECASE), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
RANDOM = "random"  # the kind of spans that only the models find
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
LEAST_RANDOM = 16  # characters
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{LEAST_RANDOM},}}")  # strings long enough to judge
VALUE = re.compile(r"[^=]+")  # what assignments consist of
PART = re.compile(r"[^=/]+")  # and paths
#: Least score of a random string. Of drawn 24-character keys, 0.2% with mixed case, 5% in lower case and 8% in base32
#: score less (at 1.5: 5%, 22% and 31%). Of program identifiers that contain digits, 12% score more (at 1.5: 6%).
THRESHOLD = 0.5
IDENTIFIER = re.compile(r"[A-Za-z0-9_-]{6,}")
EDGE = "^"  # stands before the first character

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """Start, end and kind of every string of a known form."""
    spans = []
    lower = text.lower()
    for kind, (pattern, group, least) in FORMS.items():
        if (kind == "assign" and not any(w in lower for w in WORDS)) or (kind == "access" and "AKIA" not in text):
            continue
        spans += [(*m.span(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    kinds = [*FORMS]
    return sorted(spans, key=lambda s: (s[0], kinds.index(s[2])))


def pairs(string: str) -> Iterator[str]:
    """Each character with the one before it. Capitals keep their case, which random strings mix."""
    return map("".join, zip(EDGE + string, string))


class RandomnessModel:
    """Log-likelihood ratio of a string under the two models, per character.

    Fitted from counts of character pairs in labelled strings: ``(is_random, pair, n)``. A
    pair seen rarely leans on how often its second character occurs at all in that kind of string.
    """

    def __init__(self, counts: Iterable[tuple[bool, str, int]], smoothing: float = 16.0):
        pair_counts = {False: Counter(), True: Counter()}
        for is_random, pair, n in counts:
            pair_counts[bool(is_random)][pair] += n
        before = {label: Counter() for label in pair_counts}
        single = {label: Counter() for label in pair_counts}
        for label, found in pair_counts.items():
            for pair, n in found.items():
                before[label][pair[0]] += n
                single[label][pair[1]] += n
        total = {label: found.total() for label, found in single.items()}

        def chance(label: bool, pair: str) -> float:
            alone = (single[label][pair[1]] + 1) / (total[label] + 64)
            return math.log((pair_counts[label][pair] + smoothing * alone) / (before[label][pair[0]] + smoothing))

        characters = {c for label in single for c in single[label]}
        self._ratio = {p: chance(True, p) - chance(False, p)
                       for p in map("".join, product(characters | {EDGE}, characters))}

    def score(self, string: str) -> float:
        return sum(self._ratio.get(p, 0.0) for p in pairs(string)) / max(len(string), 1)


def labelled_pairs(text: str | None) -> Counter:
    """Pairs of characters in a text's strings of known forms and in its ordinary identifiers."""
    counts: Counter = Counter()
    if text:
        spans = known_spans(text)
        rest, at = [], 0
        for start, end, kind in spans:
            value = text[start:end] if kind != "assign" else FORMS[kind][0].match(text, start)[2]
            counts.update((True, p) for p in pairs(value))
            rest.append(text[at:start])
            at = max(at, end)
        rest.append(text[at:])
        words = Counter(w for part in rest for w in IDENTIFIER.findall(part))
        for word, n in words.items():
            for p in pairs(word):
                counts[False, p] += n
    return counts


def train(docs: DataFrame, text: str = "text") -> RandomnessModel:
    """Fit the models to a corpus, labelled by form: strings of known secret forms are random, the
    other identifiers are ordinary.

    All texts count. Tasks add up their own pairs first, and at most two counts for
    each pair of ASCII characters (about 8,500) reach the driver, whatever the corpus.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for body in batch["text"]:
                total.update(labelled_pairs(body))
        yield pd.DataFrame([(label, p, n) for (label, p), n in total.items()], columns=["is_random", "pair", "n"])

    counts = (docs.select(F.col(text).alias("text")).mapInPandas(count, "is_random boolean, pair string, n long")
              .groupBy("is_random", "pair").agg(F.sum("n").alias("n")))
    return RandomnessModel(map(tuple, counts.collect()))


def random_spans(text: str, known: list[Span], model: RandomnessModel, threshold: float) -> list[Span]:
    """Long strings that look drawn at random and overlap none of the known spans, which are sorted by start.

    A string needs letters and digits: numbers alone are identifiers of another sort. Where it doesn't look random as a
    whole, what stands between its ``=`` is judged by itself, then what stands between its ``/``, so neither a
    variable's name nor a path hides the key behind it. Neighbouring random parts count as one: keys may hold slashes.
    """
    found, passed, reached = [], 0, 0  # known spans that start before a part's end, and how far they go
    for m in CANDIDATE.finditer(text):
        if not _mixed(m[0]):
            continue
        values = []  # with their parts, as far as these are free of known spans
        for value in VALUE.finditer(text, *m.span()):
            free, parts = True, []
            for part in PART.finditer(text, *value.span()):
                while passed < len(known) and known[passed][0] < part.end():
                    reached = max(reached, known[passed][1])
                    passed += 1
                if reached <= part.start():
                    parts.append(part.span())
                else:
                    free = False
            values.append((value.span(), free, parts))
        if all(free for _, free, _ in values) and model.score(m[0]) > threshold:
            found.append((*m.span(), RANDOM))
            continue
        for (start, end), free, parts in values:
            if free and model.score(text[start:end]) > threshold:
                parts = [(start, end)]
            joined: list[Span] = []
            for start, end in parts:
                if model.score(text[start:end]) > threshold:
                    if joined and joined[-1][1] + 1 == start:
                        start = joined.pop()[0]
                    joined.append((start, end, RANDOM))
            found += [s for s in joined if s[1] - s[0] >= LEAST_RANDOM and _mixed(text[s[0]:s[1]])]
    return found


def _mixed(string: str) -> bool:
    return bool(re.search("[0-9]", string) and re.search("[A-Za-z]", string))


def secret_spans(text: Column, model: RandomnessModel, threshold: float = THRESHOLD) -> Column:
    """All spans of a text as an array of ``start``, ``end`` (exclusive, in code points) and ``kind``.

    Sorted by start, then by kind in the order of FORMS with ``random`` last. Known forms are always
    reported, whatever the model thinks of them. Null and empty texts have none.
    """

    @F.pandas_udf("array<struct<start: int, end: int, kind: string>>")
    def scan(texts: pd.Series) -> pd.Series:
        found = []
        for body in texts:
            known = known_spans(body) if body else []
            extra = random_spans(body, known, model, threshold) if body else []
            found.append([{"start": s, "end": e, "kind": k} for s, e, k in
                          sorted(known + extra, key=lambda x: x[0])])  # known kinds stay first on ties
        return pd.Series(found)

    return scan(text)
