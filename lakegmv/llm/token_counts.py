"""Exact token counts of texts under a sentencepiece BPE model.

Merging is the costly part of BPE, and most words need none of it: the vocabulary
already holds them whole. The vocabulary itself tells which cuts are safe. If no
piece spans a cut, no merge can either, so the parts of a text can be counted one
by one. Parts that are known to encode as a single token are looked up; only the
others go through the tokenizer, once each while they stay in a bounded memo.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank inside sentencepiece vocabularies
GUARD = "\n"  # encoded before a part, so that the part keeps its own leading blanks

#: Ways to cut a text (blank for SPACE), finest first: runs of letters, or of other characters, each
#: with the blanks before them; words with the blanks before them; the whole text.
CUTS = (r" *(?:[^\W\d_²]+|(?:[^\w ]|[\d_²])+)| +", r" *[^ ]+| +", r"(?s:.+)")


class _Known(dict):
    """Tokens of parts. Those looked up in vain count as none and are noted in ``rest``, once for each time."""

    def __init__(self, parts: Iterable[str]):
        super().__init__(dict.fromkeys(parts, 1))
        self.rest: list[str] = []

    def __missing__(self, part: str) -> int:
        self.rest.append(part)
        return 0


class TokenCounter:
    """Counts tokens as ``SentencePieceProcessor.encode`` does, without building them.

    ``memo_parts`` bounds how many merged parts are remembered between texts.
    """

    def __init__(self, model: bytes, memo_parts: int = 300_000):
        self._encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(self._encoder.vocab_size())
        pieces = [self._encoder.id_to_piece(i).replace(SPACE, " ") for i in ids
                  if not (self._encoder.is_control(i) or self._encoder.is_unknown(i) or self._encoder.is_byte(i))]
        if any(GUARD in p for p in pieces):
            raise ValueError("a vocabulary with line breaks inside its pieces can't be cut at them")
        self._split = next(cut for cut in map(re.compile, CUTS) if all(cut.fullmatch(p) for p in pieces)).findall
        self._guard = self._encoder.encode(GUARD)[-1]
        self.whole = frozenset(p for p, n in zip(pieces, self._merge(pieces)) if n == 1)
        self._memo_parts = memo_parts
        self._known = _Known(self.whole)

    def _merge(self, parts: list[str]) -> list[int]:
        """Tokens of each part, encoded as one text with a guard before each; no part may hold a guard."""
        ids = np.array(self._encoder.encode(GUARD + GUARD.join(parts), num_threads=1))
        return np.diff(np.flatnonzero(ids == self._guard), append=len(ids)) - 1

    def count(self, text: str | None) -> int:
        """Tokens of a text; none for null or empty."""
        if not text:
            return 0
        known = self._known
        total = sum(map(known.__getitem__, self._split(" " + text.replace(SPACE, " "))))
        if not known.rest:
            return total
        times, known.rest = Counter(known.rest), []
        if len(known) > len(self.whole) + self._memo_parts:
            known = self._known = _Known(self.whole)
        lines = [p.split(GUARD) for p in times]
        ends = np.cumsum([len(line) for line in lines])
        sums = np.add.reduceat(self._merge([x for line in lines for x in line]), np.r_[0, ends[:-1]])
        for (part, n), line, tokens in zip(times.items(), lines, sums.tolist()):
            tokens += len(line) - 1  # the guards inside it
            total += n * tokens
            if len(part) <= 40:
                known[part] = tokens
        return total


@lru_cache(maxsize=2)
def _counter(model: bytes) -> TokenCounter:
    return TokenCounter(model)


def token_count(spark: SparkSession, text: Column, model_file: str) -> Column:
    """Tokens of each whole text under the model, without begin, end or other added tokens.

    The model file is read where the job is started and travels with it, so executors
    need no copy. Null and empty texts have no tokens; strings of special tokens inside
    a text count as ordinary text.
    """
    with open(model_file, "rb") as f:
        model = spark.sparkContext.broadcast(f.read())

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        counter = _counter(model.value)
        return pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)
