"""Texts for filling in the middle: exact round trips, and cuts where plain slicing puts them."""

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakegmv.llm import fill_in_middle


@settings(deadline=None)
@given(text=st.text(st.sampled_from("aéπ二😀\n\x00"), max_size=60), times=st.integers(1, 60))
def test_every_boundary_is_found(text, times):
    text *= times
    index = fill_in_middle.BoundaryIndex(text.encode())
    want = np.cumsum([0, *(len(c.encode()) for c in text)])
    assert index.offsets(np.arange(len(text) + 1)).tolist() == want.tolist()


def test_long_texts_are_indexed_in_slices(monkeypatch):
    monkeypatch.setattr(fill_in_middle, "SLICE", 1000)
    text = "a" * 5000 + "😀" * 3000 + "é二" * 2000
    index = fill_in_middle.BoundaryIndex(text.encode())
    ranks = np.array([0, 1, 4999, 5000, 5001, 7999, 8000, 8001, 11_999, 12_000])
    assert index.offsets(ranks).tolist() == [len(text[:r].encode()) for r in ranks]


def plain(key, text):
    """Form and output by slicing a string."""
    text = text or ""
    drawn = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[at:at + 8], 16) for at in range(0, 32, 8)]
    low, high = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return len(text), "plain", None, None, text
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return len(text), "spm", low, high - low, f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(text), "psm", low, high - low, f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_texts_are_cut_and_restored(spark, docs, no_docs, texts):
    more = {i: ["x<", "<P", "P><S", "a <M> b", "é<S>", "<P<S", "🙂" * 9][i % 7] * (i % 3 + 1) for i in range(300)}
    nameless = spark.createDataFrame([(None, "text without a key")], "doc_id long, text string")
    for want, frame in ((texts, docs), (more, spark.createDataFrame([*more.items()], "doc_id long, text string")),
                        ({None: "text without a key"}, nameless)):
        made = fill_in_middle.fill_in_middle(frame).withColumn("back", fill_in_middle.restored(F.col("output"), F.col("form")))
        rows = made.collect()
        assert len(rows) == frame.count()
        assert {r.doc_id: tuple(r)[1:-1] for r in rows} == {i: plain(i, t) for i, t in want.items()}
        assert all(r.back == (want[r.doc_id] or "") for r in rows)
    assert fill_in_middle.fill_in_middle(no_docs).count() == 0


def test_shares_of_the_forms(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "'some text' AS text")
    forms = Counter(r.form for r in fill_in_middle.fill_in_middle(rows, plain_percent=50, suffix_first_percent=50).collect())
    assert forms["plain"] / 5000 == pytest.approx(0.5, abs=0.03) and forms["spm"] / 5000 == pytest.approx(0.25, abs=0.03)
