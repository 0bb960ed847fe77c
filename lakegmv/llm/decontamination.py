"""Find benchmark items that leaked into training texts.

Test items form an inverted index with BM25 weights, and every passage of every text is a query against it. Items are kept in
blocks, and a word's posting list names the blocks that it occurs in, with its largest weight in each. The sum of these over a
passage bounds the score of every item in a block, so items are looked at only in blocks that can reach the threshold
(block-max WAND). Words that are in very many blocks weigh little. They come before the pivot: all of them together seldom
lift an item over the threshold, so their long lists are read only for passages where they could. Many passages are
searched at once. What is retrieved counts as a leak only if the passage also repeats the item's question and answer.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lakegmv.llm.tables import stored
from lakegmv.llm.words import runs, word_hashes

SHINGLE = 5  # words
BLOCK = 8  # items whose weights share one bound
INDEX_ITEMS = 20_000  # items per index, on average
INDEX_WORDS = 2_000_000  # and their words
PASS_BYTES = 200_000_000  # indexes that are searched in one pass over the texts
SHORTEST = 32  # words of a stretch
LONG_LIST = 64  # blocks from which a posting list is read last
K1, B = 1.2, 0.75  # the usual BM25 constants
WORDS_AT_ONCE = 1 << 20
ROUNDING = 1e-6  # by which sums in another order may differ


class Leak(NamedTuple):
    item_id: int
    score: float
    question_overlap: float
    answer_overlap: float


class Part(NamedTuple):
    """A question or an answer as hashes of its runs of five words; of all its words if it has fewer."""

    length: int
    shingles: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Part:
        length = min(SHINGLE, len(words))
        return cls(length, np.unique(runs(words, length)) if length else words)

    def overlap(self, passage: np.ndarray) -> float:
        """Share of the runs that the passage repeats; an item may lack an answer."""
        return float(np.isin(self.shingles, runs(passage, self.length)).mean()) if self.length else 1.0


class Item(NamedTuple):
    """A test item and its words, with their weights as shares of its score for itself."""

    item_id: int
    question: Part
    answer: Part
    words: np.ndarray
    weights: np.ndarray


def _sums(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of values of each. Values are positive."""
    if len(keys) and keys.max() < 8 * len(keys):
        sums = np.bincount(keys, values)
        return (found := np.flatnonzero(sums)), sums[found]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=np.int64)
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values


class Postings:
    """For each word, the places (items or blocks of them) where it occurs, with its largest weight in each."""

    def __init__(self, word: np.ndarray, place: np.ndarray, weight: np.ndarray, words: int):
        order = np.lexsort((-weight, place, word))
        word, place, weight = word[order], place[order], weight[order]
        largest = np.r_[True, (np.diff(word) != 0) | (np.diff(place) != 0)]
        self._place, self._weight = place[largest].astype(np.int32), weight[largest]
        self._list = np.searchsorted(word[largest], np.arange(words + 1))
        self._places = int(place.max()) + 1
        self.length, self.peak = np.diff(self._list), np.maximum.reduceat(self._weight, self._list[:-1])

    def totals(self, query: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Queries, places that their words have, and the sum of the weights there."""
        each = self.length[word]
        at = np.arange(each.sum()) + np.repeat(self._list[word] - (np.cumsum(each) - each), each)
        keys, totals = _sums(np.repeat(query * self._places, each) + self._place[at], self._weight[at])
        return keys // self._places, keys % self._places, totals


class ItemIndex:
    """BM25 index of test items, searched with whole texts.

    ``threshold`` is the share of an item's own best score that a passage must reach. Passages are two neighbouring
    stretches of ``stretch`` words. No item may be longer than one, so each lies whole in some passage.
    """

    def __init__(self, items: list[Item], stretch: int, threshold: float, least_overlap: float):
        self._threshold, self._least, self._stretch = threshold - ROUNDING, least_overlap, stretch
        # Items with words in common share a block, which keeps its bounds low.
        self._items = sorted(items, key=lambda i: (i.words[i.weights.argsort(kind="stable")[:5]].tolist(), i.item_id))
        self._vocabulary, word = np.unique(np.concatenate([i.words for i in self._items]), return_inverse=True)
        item = np.repeat(np.arange(len(self._items)), [len(i.words) for i in self._items])
        weight = np.concatenate([i.weights for i in self._items])
        self._of_items = Postings(word, item, weight, len(self._vocabulary))
        self._of_blocks = Postings(word, item // BLOCK, weight, len(self._vocabulary))

    def search(self, words: np.ndarray, sizes: np.ndarray) -> list[list[Leak]]:
        """Leaks in each text, by item. The texts' words follow each other, and ``sizes`` tells how many each has."""
        found: list[dict[int, Leak]] = [{} for _ in sizes]
        stretches = -(-sizes // self._stretch)
        text = np.repeat(np.arange(len(sizes)), stretches)
        ends = np.cumsum(sizes)
        start = np.arange(len(text)) - np.repeat(np.cumsum(stretches) - stretches, stretches)
        start = (ends - sizes)[text] + start * self._stretch
        follows = np.r_[text[1:] == text[:-1], False][:len(text)]  # whether the next stretch is of the same text
        at_once = max(WORDS_AT_ONCE // self._stretch, 1)
        for at in range(0, len(start), at_once):
            more = min(at + at_once + 1, len(start))  # one stretch more, for the last passage's second half
            part = words[start[at]:min(start[more - 1] + self._stretch, ends[text[more - 1]])]
            for passage, item, score in self._above_threshold(part, start[at:more] - start[at], follows[at:more - 1]):
                whole = words[start[at + passage]:min(start[at + passage] + 2 * self._stretch, ends[text[at + passage]])]
                item = self._items[item]
                leak = Leak(item.item_id, round(score, 6), item.question.overlap(whole), item.answer.overlap(whole))
                leaks = found[text[at + passage]]
                if min(leak[2:]) >= self._least and leak > leaks.get(item.item_id, leak[:1]):
                    leaks[item.item_id] = leak
        return [sorted(leaks.values()) for leaks in found]

    def _above_threshold(self, words: np.ndarray, start: np.ndarray, follows: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """Passages, by their first stretch, the items that reach the threshold in them, and these scores."""
        word = np.searchsorted(self._vocabulary, words)
        word[word == len(self._vocabulary)] = 0
        known = np.flatnonzero(self._vocabulary[word] == words)
        stretch = np.searchsorted(start, known, side="right") - 1
        pairs = np.unique(stretch << 32 | word[known])
        stretch, word = pairs >> 32, pairs & 0xFFFFFFFF
        follows = np.r_[follows, False]

        def of_passages(chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """The distinct words of each chosen passage."""
            second = np.r_[False, chosen[:-1] & follows[:-1]][stretch]
            own = chosen[stretch]
            both = np.unique(np.r_[pairs[own], pairs[second] - (1 << 32)])
            return both >> 32, both & 0xFFFFFFFF

        # A bound for two stretches is at most the sum of theirs.
        late = self._of_blocks.length[word] >= LONG_LIST
        before_pivot = np.bincount(stretch[late], self._of_blocks.peak[word[late]], len(start)).astype(float)  # integers if empty
        of_stretch, _, bound = self._of_blocks.totals(stretch[~late], word[~late])
        best = before_pivot.copy()
        np.maximum.at(best, of_stretch, bound + before_pivot[of_stretch])
        chosen = best + np.where(follows, np.r_[best[1:], 0], 0) >= self._threshold
        passage, _, bound = self._of_blocks.totals(*of_passages(chosen))
        chosen[:] = False
        chosen[passage[bound >= self._threshold]] = True
        passage, item, score = self._of_items.totals(*of_passages(chosen))
        reached = score >= self._threshold
        return zip(passage[reached].tolist(), item[reached].tolist(), score[reached].tolist())


def split_items(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """``item_id``, ``question`` and ``answer`` of items stored as one text.

    The answer is the last sentence. An item of one sentence is all question.
    """
    body = F.rtrim(F.coalesce(text, F.lit("")))
    answer = F.regexp_extract(body, r"(?s)[.?!:]\s+([^.?!:]*[.?!:]*)$", 1)
    return items.select(F.col(key).alias("item_id"), F.substring(body, F.lit(1), F.length(body) - F.length(answer))
                        .alias("question"), answer.alias("answer"))


@F.pandas_udf(ArrayType(LongType()))
def _words(texts: pd.Series) -> pd.Series:
    words, sizes = word_hashes(list(texts))
    return pd.Series(np.split(words.view(np.int64), np.cumsum(sizes)[:-1]), dtype=object)


def build_indexes(items: DataFrame, threshold: float = 0.6, least_overlap: float = 0.5) -> DataFrame:
    """Indexes that together hold all items (``item_id``, ``question``, ``answer``), each a row with its ``bytes``.

    Word statistics cover all items. Each index is built in a task, from items of similar length, and stored in the shared folder.
    So a long item doesn't lengthen the passages in which others are sought. Items without words are left out: nothing can
    repeat them. Items that repeat an id are searched one by one and reported once.
    """
    words = [F.coalesce(_words(c), F.array().cast("array<long>")) for c in ("question", "answer")]
    whole = stored(items.select("item_id", "question", "answer").distinct()
                   .select("item_id", words[0].alias("question"), words[1].alias("answer"))
                   .withColumn("n", F.size("question") + F.size("answer")).filter("n > 0")
                   .withColumn("item", F.xxhash64("item_id", "question", "answer")))
    size = whole.agg(F.count(F.lit(1)).alias("items"), F.avg("n").alias("average")).first()
    postings = (whole.select("item", "n", F.explode(F.concat("question", "answer")).alias("word"))
                .groupBy("item", "n", "word").agg(F.count(F.lit(1)).alias("tf")))
    spread = postings.groupBy(F.col("word").alias("_word")).agg(F.count(F.lit(1)).alias("df"))
    weight = (F.log1p((size["items"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
              * F.col("tf") * (K1 + 1) / (F.col("tf") + K1 * (1 - B + B * F.col("n") / F.lit(size["average"] or 1.0))))
    weighed = (postings.join(spread, F.col("word") == F.col("_word")).groupBy(F.col("item").alias("_item"))
               .agg(F.sort_array(F.collect_list(F.struct("word", weight.alias("weight")))).alias("weights")))
    stretch = F.greatest(F.lit(SHORTEST), F.pow(F.lit(2), F.ceil(F.log2("n")))).cast("int")
    classes = whole.groupBy(stretch.alias("_stretch")).agg(F.count(F.lit(1)).alias("_items"), F.sum("n").alias("_words"))
    indexes = F.ceil(F.greatest(F.col("_items") / INDEX_ITEMS, F.col("_words") / INDEX_WORDS)).cast("int")
    dealt = (whole.withColumn("stretch", stretch).join(F.broadcast(classes.select("_stretch", indexes.alias("_indexes"))),
                                                       F.col("stretch") == F.col("_stretch"))
             .join(weighed, F.col("item") == F.col("_item"))
             .select("item_id", "question", "answer", "stretch", F.col("weights.word").alias("words"),
                     F.col("weights.weight").alias("weights"), F.pmod("item", "_indexes").alias("number")))

    def built(rows: pd.DataFrame) -> pd.DataFrame:
        held = [Item(r.item_id, Part.of(np.asarray(r.question, dtype=np.int64).view(np.uint64)),
                     Part.of(np.asarray(r.answer, dtype=np.int64).view(np.uint64)), np.asarray(r.words, dtype=np.int64).view(np.uint64),
                     np.asarray(r.weights) / np.sum(r.weights)) for r in rows.itertuples()]
        index = pickle.dumps(ItemIndex(held, int(rows["stretch"].iloc[0]), threshold, least_overlap))
        return pd.DataFrame({"index": [index], "bytes": [len(index)]})

    return stored(dealt.groupBy("stretch", "number").applyInPandas(built, "index binary, bytes long"))


def search_passes(spark: SparkSession, indexes: DataFrame) -> Iterator[Column]:
    """For each pass over the texts, a function from a text column to the leaks that the pass finds.

    A benchmark of up to some 100,000 items takes a single pass. One pass's indexes at a time are with the driver and broadcast, and
    they have at most ``PASS_BYTES``, or one index.
    """
    sizes = sorted((r["bytes"], r["name"]) for r in indexes.select("bytes", F.xxhash64("index").alias("name")).collect())
    groups: list[list[int]] = []
    room = 0
    for size, name in sizes:
        if size > room:
            groups.append([])
            room = PASS_BYTES
        groups[-1].append(name)
        room -= size
    for names in groups:
        rows = indexes.filter(F.xxhash64("index").isin(names)).select("index").collect()
        yield _searched(spark, [bytes(r["index"]) for r in rows])


def _searched(spark: SparkSession, indexes: list[bytes]):
    shared = spark.sparkContext.broadcast(indexes)

    @F.pandas_udf("array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held = [pickle.loads(index) for index in shared.value]
        for texts in batches:
            words, sizes = word_hashes(list(texts))
            found = [index.search(words, sizes) for index in held]
            yield pd.Series([[leak._asdict() for leaks in each for leak in leaks] for each in zip(*found)], dtype=object)

    return search


def find_leaks(docs: DataFrame, indexes: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and item for every item that leaked into a whole text.

    Beside ``item_id`` there are the BM25 ``score`` as a share of the item's own, and the shares of the question and the answer that
    a passage repeats. Null and empty texts have none. Repeated rows each have theirs.
    """
    spark = docs.sparkSession
    found = docs.select(key).limit(0).selectExpr("*", "0L AS item_id", "0D AS score", "0D AS question_overlap", "0D AS answer_overlap")
    for number, search in enumerate(search_passes(spark, indexes)):
        leaks = docs.select(F.col(key), F.explode(search(F.col(text))).alias("leak")).select(key, "leak.*")
        found = leaks if number == 0 else stored(found).unionByName(leaks)
    return found


def without_leaks(docs: DataFrame, indexes: DataFrame, text: str = "text") -> DataFrame:
    """The documents that hold no item, with all their columns. Null and empty texts stay."""
    for number, search in enumerate(search_passes(docs.sparkSession, indexes)):
        docs = (docs if number == 0 else stored(docs)).filter(F.size(search(F.col(text))) == 0)
    return docs
