"""Operators that compare documents with each other, against brute force."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from lakegmv.llm import components, decontamination, line_dedup, mixing, repeated_passages, sharding, simhash, words
from lakegmv.llm.words import word_hashes


def grouped(links, members):
    root = {m: m for m in members}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_connected_components(spark):
    rng = np.random.default_rng(3)
    links = [(i, i + 1) for i in range(200, 260)] + [(500, i) for i in range(400, 480)] + rng.integers(0, 150, (60, 2)).tolist()
    got = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r.member for r in got} == linked
    want = grouped(links, {x for link in links for x in link})
    by_root = defaultdict(set)
    for r in got:
        by_root[r.root].add(r.member)
    assert sorted(map(sorted, by_root.values())) == sorted(
        sorted(m for m in linked if want[m] == root) for root in {want[m] for m in linked})


@pytest.mark.parametrize("tile", [simhash.TILE, 40])
def test_near_fingerprints_are_joined(spark, monkeypatch, tile):
    """Also with buckets so crowded that they are cut into tiles."""
    monkeypatch.setattr(simhash, "TILE", tile)
    rng = np.random.default_rng(1)
    prints = rng.integers(0, 2**63, 300, dtype=np.int64)
    prints = np.unique(np.r_[prints, *(prints[:80] ^ (1 << rng.integers(0, 63, 80)) ^ (1 << rng.integers(0, 63, 80)) for _ in range(4)),
                             prints[0] ^ (1 << np.arange(63)), -1, 0])
    near = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64)) <= 4
    want = grouped([(int(prints[i]), int(prints[j])) for i, j in zip(*np.nonzero(near)) if i < j], prints.tolist())
    links = simhash.near_links(spark.createDataFrame([(int(p),) for p in prints], "print long"), 4)
    assert grouped([tuple(r) for r in links.collect()], prints.tolist()) == want


def test_near_duplicate_groups(docs, no_docs, texts):
    rows = simhash.near_duplicate_groups(docs).collect()
    prints = {i: simhash.simhash(t, 4) for i, t in texts.items()}
    want = grouped([(a, b) for a in prints for b in prints if (prints[a] ^ prints[b]).bit_count() <= 4], prints)
    assert len(rows) == docs.count()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in rows} == {(i, f"{prints[i]:016x}", want[i]) for i in prints}
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(want.values())
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_jump_hash_moves_keys_only_into_the_new_shard():
    keys = np.random.default_rng(0).integers(0, 2**63, 20_000)
    before, after = sharding.jump_hash(keys, 24), sharding.jump_hash(keys, 25)
    assert set(after[before != after]) == {24}
    assert 600 < (before != after).sum() < 1000
    assert np.bincount(before).min() > 700


def test_slots_are_gapless(spark, docs, no_docs):
    many = spark.range(3000).selectExpr("if(id % 50 = 0, null, id) AS doc_id", "repeat('é', int(id % 7)) AS text")
    for frame in (docs, many):
        rows = sharding.assign_shards(frame, 24).collect()
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
            assert r.grown_shard in (r.shard, 24)
        assert len(rows) == frame.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r.size for r in rows} == {8 + 2 * n for n in range(7)}
    assert sharding.assign_shards(no_docs, 24).count() == 0


def test_slots_follow_the_training_order(spark, tmp_path):
    """Both copies of a repeated document are as far apart in their shard as in the mixture."""
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('word ', 20) AS text", "if(id < 2000, 'big', 'small') AS source")
    folder = str(tmp_path / "order")
    mixed = mixing.repeat_documents(docs, F.lit(20), order_folder=folder, block_tokens=2000, evenness=1.0)
    order = mixing.order_of(mixed, folder)
    rows = sharding.assign_shards(mixed, 4, order=order).collect()
    shards, want = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.slot):
        shards[r.shard].append(r.doc_id)
    shard = {r.doc_id: r.shard for r in rows}
    for r in order.sort("block", "position").collect():
        want[shard[r.doc_id]].append(r.doc_id)
    assert shards == want and len(rows) == 4000
    late = sharding.assign_shards(docs, 1, order=order.filter("doc_id < 10")).collect()
    assert {r.doc_id for r in late if r.slot < 10} == set(range(10)) and len(late) == 3000
    assert mixing.order_of(docs, folder) is None


def test_shards_by_a_plain_jump_hash():
    def plain(key, shards):
        at, following = -1, 0
        while following < shards:
            at = following
            key = (key * 2862933555777941757 + 1) % 2**64
            following = int((at + 1) * (2**31 / ((key >> 33) + 1)))
        return at

    keys = np.r_[np.random.default_rng(1).integers(-2**63, 2**63, 500), 0, -1, 2**63 - 1]
    for shards in (1, 2, 24, 25, 1000):
        assert sharding.jump_hash(keys, shards).tolist() == [plain(int(k) % 2**64, shards) for k in keys]


def test_documents_move_to_their_shards(docs, no_docs):
    moved = sharding.into_shards(docs, 5)
    added = ["size", "text_crc32", "shard", "slot", "grown_shard"]
    assert moved.columns == [c for c in docs.columns if c not in added] + added
    rows, placed = moved.collect(), sharding.assign_shards(docs, 5).collect()
    assert sorted((r.doc_id, r.text or "", r.source or "", r.key) for r in rows) == sorted(
        (r.doc_id, r.text or "", r.source or "", r.key) for r in docs.collect())
    assert Counter(tuple(r[c] for c in ["doc_id", *added]) for r in rows) == Counter(tuple(r) for r in placed)
    assert sharding.into_shards(no_docs, 5).count() == 0


def plain_line_dedup(texts):
    def key(line):
        line = re.sub(r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "", line)
        return re.sub("[A-Z]", lambda m: m[0].lower(), line)

    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = {}
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or i == max(holders[key(x)])]
        out[i] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return out


@pytest.mark.parametrize("broadcast_bytes", [line_dedup.BROADCAST_BYTES, 0])
def test_common_lines_are_dropped(docs, no_docs, texts, monkeypatch, broadcast_bytes):
    """With the filters, and with the exact join alone."""
    monkeypatch.setattr(line_dedup, "BROADCAST_BYTES", broadcast_bytes)
    rows = line_dedup.drop_common_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text) for r in rows} == plain_line_dedup(texts)
    assert all(r.kept_sha256 == hashlib.sha256(r.kept_text.encode()).hexdigest() for r in rows)
    assert sum(r.n_dropped for r in rows) > 3
    assert line_dedup.drop_common_lines(no_docs).count() == 0


def test_documents_can_come_and_go(spark, docs):
    """Adding documents and removing them again restores the references and the filters' answers."""
    first, second = docs.filter("doc_id < 9"), docs.filter("doc_id >= 9").dropDuplicates(["doc_id"])
    before = line_dedup.line_references(first)
    both = line_dedup.add_documents(before, second)
    after = line_dedup.remove_documents(both, second.select(F.col("doc_id").alias("doc")))
    assert sorted(map(tuple, after.select("line", "doc").collect())) == sorted(map(tuple, before.select("line", "doc").collect()))
    common, none = line_dedup.common_lines(both, 5), line_dedup.common_lines(before, 5)
    assert (common.count(), none.count()) == (1, 0)
    filters = line_dedup.build_filters(common, 2)
    assert line_dedup.maybe_common(both, filters, 2).count() == common.first().docs
    emptied = line_dedup.update_filters(filters, common, none, 2)
    assert line_dedup.maybe_common(both, emptied, 2).count() == 0
    refilled = line_dedup.update_filters(emptied, none, common, 2)
    assert line_dedup.maybe_common(both, refilled, 2).count() == common.first().docs


def test_cuckoo_filter_keeps_and_forgets_keys():
    keys = [hashlib.md5(str(i).encode()).digest() for i in range(20_000)]
    held = line_dedup.CuckooFilter.of(keys[:10_000])
    assert held.holds(keys[:10_000]).all() and held.holds(keys[10_000:]).mean() < 0.001
    for key in keys[:5000]:
        held.remove(key)
    assert held.holds(keys[5000:10_000]).all() and held.holds(keys[:5000]).mean() < 0.01


def plain_passages(texts):
    first, out = {}, {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = set()
        for at in range(len(data) - 49):
            if first.setdefault(data[at:at + 50], i) < i:
                gone.update(range(at, at + 50))
        runs = sum(at - 1 not in gone for at in gone)
        out[i] = (len(data), len(gone), runs, bytes(data[at] for at in range(len(data)) if at not in gone))
    return out


def test_repeated_passages_are_removed(spark, docs, no_docs, texts):
    rng = np.random.default_rng(2)
    pool = ["".join(rng.choice(list("abé \0"), 70)) for _ in range(12)]
    mixed = {i: "".join(p[rng.integers(0, 15):rng.integers(45, 70)] for p in rng.choice(pool, 6)) for i in range(80)}
    mixed |= {80: "ab" * 400, 81: "ba" * 300, 82: None, 83: "x" * 60, 84: "x" * 49}
    for want, frame in ((texts, docs), (mixed, spark.createDataFrame([*mixed.items()], "doc_id long, text string"))):
        rows = repeated_passages.remove_repeated_passages(frame).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == plain_passages(want)
    assert repeated_passages.remove_repeated_passages(no_docs).count() == 0
    plan = spark._jvm.PythonSQLUtils.explainString(repeated_passages.remove_repeated_passages(frame)._jdf.queryExecution(), "simple")
    assert re.search(r"clean\([^)]*spans#\d+\.from", plan)  # spans reach Python as numbers, not as a dictionary each


def test_long_texts_are_cut_alike(monkeypatch):
    """Passages keep their anchors wherever a long text is sliced."""
    text = bytes(np.random.default_rng(4).integers(97, 101, 5000, dtype=np.uint8))

    def anchors():
        return {(int(s) + k, int(h)) for _, _, start, first, last, hashes in repeated_passages.pieces([text])
                for s, i, j, h in zip(start, first, last, hashes) for k in range(j - i - 49)}

    whole = anchors()
    monkeypatch.setattr(repeated_passages, "SLICE", 1000)
    assert anchors() == whole and len(whole) == 5000 - 49


# The test items and the texts that hold them are made up.
ITEMS = [(1, "which metal is liquid at room temperature and used in old thermometers for fever", "mercury of course it is"),
         (2, "name the longest river that flows through the continent of africa to the sea", "the nile"),
         (3, None, None), (4, "short one", ""), (2, "a second item under the same number with other words in it", "yes")]


def test_leaked_items_are_found(spark, docs, no_docs):
    items = spark.createDataFrame(ITEMS, "item_id long, question string, answer string")
    filler = " ".join(f"filler{i}" for i in range(90))
    texts = [f"{filler} {ITEMS[0][1].upper()}?! Mercury, of course it is. {filler}", f"{ITEMS[1][1]} the amazon", None, "",
             f"{filler} {ITEMS[1][1]}: the nile", filler, "which metal is liquid at " + filler, f"{ITEMS[4][1]} yes " + filler * 50]
    made = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    indexes = decontamination.build_indexes(items)
    rows = decontamination.find_leaks(made, indexes).collect()
    assert {(r.doc_id, r.item_id) for r in rows} - {(1, 2)} == {(0, 1), (4, 2), (7, 2)}
    assert {r.doc_id for r in decontamination.without_leaks(made, indexes).collect()} == set(range(8)) - {r.doc_id for r in rows}
    none = decontamination.build_indexes(items.limit(0))
    assert decontamination.find_leaks(made, none).count() == 0 and decontamination.without_leaks(made, none).count() == 8
    odd = decontamination.build_indexes(docs.selectExpr("doc_id AS item_id", "text AS question", "cast(null AS string) AS answer"))
    found = Counter((r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, odd).collect())
    assert {(5, 5), (5, 6), (6, 5), (8, 5), (3, 3), (4, 4)} <= set(found) and found[16, 16] == 2
    assert not {doc for doc, _ in found} & {0, 1, 2} and decontamination.without_leaks(docs, odd).columns == docs.columns
    assert decontamination.find_leaks(no_docs, indexes).count() == 0


def test_a_long_item_leaves_the_leaks_of_others(spark):
    """The text has a question and its answer 3,000 words apart, which is no leak however long other items are."""
    items = spark.createDataFrame(ITEMS[:2], "item_id long, question string, answer string")
    other = spark.createDataFrame([(9, " ".join(f"o{i}" for i in range(4000)), "end")], items.schema)
    between = " ".join(f"b{i}" for i in range(3000))
    texts = [f"{ITEMS[0][1]} {between} {ITEMS[0][2]}", f"{between} {ITEMS[0][1]} {ITEMS[0][2]}"]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for held in (items, items.unionByName(other)):
        assert [(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, decontamination.build_indexes(held)).collect()] == [(1, 1)]


@pytest.mark.parametrize(("long_list", "at_once"), [(decontamination.LONG_LIST, 1 << 20), (2, 100)])
def test_the_index_finds_what_scoring_every_item_finds(spark, monkeypatch, long_list, at_once):
    """Also with a pivot that puts most words off, and with texts searched a few stretches at a time."""
    monkeypatch.setattr(decontamination, "LONG_LIST", long_list)
    monkeypatch.setattr(decontamination, "WORDS_AT_ONCE", at_once)
    rng = np.random.default_rng(6)
    questions = [" ".join(f"v{w}" for w in rng.zipf(1.3, rng.integers(5, 33)) % 300) for _ in range(60)]
    held = []
    for i, text in enumerate(questions):
        hashes = word_hashes([text])[0]
        weights = rng.random(len(set(hashes.tolist())))
        held.append(decontamination.Item(i, decontamination.Part.of(hashes), decontamination.Part.of(hashes[:0]), np.unique(hashes),
                                         weights / weights.sum()))
    index = decontamination.ItemIndex(held, 32, threshold=0.5, least_overlap=0.0)
    texts = ["", *(" ".join(f"v{w}" for w in rng.zipf(1.3, rng.integers(0, 300)) % 300) + " " + questions[i] for i in range(40)), ""]
    hashes, sizes = word_hashes(texts)
    for text, leaks in zip(np.split(hashes, np.cumsum(sizes)[:-1]), index.search(hashes, sizes)):
        passages = [text[at:at + 64] for at in range(0, len(text), 32)]
        best = {i.item_id: max((i.weights[np.isin(i.words, p)].sum() for p in passages), default=0) for i in held}
        assert {leak.item_id: leak.score for leak in leaks} == pytest.approx({i: s for i, s in best.items() if s >= 0.5}, abs=1e-5)


@settings(deadline=None)
@given(texts=st.lists(st.text(st.sampled_from("aB1_é二 .,\n’«\u3000"), max_size=30), min_size=1, max_size=5), size=st.sampled_from([7, 1 << 16]))
def test_words_are_hashed_alike_everywhere(texts, size):
    """Two words have one hash exactly if they are equal but for case."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(words, "SLICE", max(size, 64))
        hashes, sizes = words.word_hashes(texts)
    plain = [re.findall(r"\w+", t.lower()) for t in texts]
    assert sizes.tolist() == [len(p) for p in plain]
    flat = [w for p in plain for w in p]
    assert len(set(zip(flat, hashes.tolist()))) == len(set(flat)) == len(set(hashes.tolist()))


def test_slices_end_between_characters(monkeypatch):
    monkeypatch.setattr(words, "SLICE", 64)
    texts = ["a" * before + "’" * 30 + " b" for before in range(1, 8)]
    assert words.word_hashes(texts)[1].tolist() == [2] * len(texts)


def test_items_stored_as_one_text_are_split(spark):
    items = spark.createDataFrame([(1, "Who? When exactly. In the year 1900."), (2, "One sentence"), (3, None)], "item_id int, text string")
    assert [tuple(r) for r in decontamination.split_items(items).sort("item_id").collect()] == [
        (1, "Who? When exactly. ", "In the year 1900."), (2, "One sentence", ""), (3, "", "")]


def test_sources_are_mixed_to_their_weights(spark, docs, no_docs):
    rows = [(i, 10 + i % 5, "big" if i % 10 else "small" if i % 20 else None) for i in range(4000)]
    frame = spark.createDataFrame(rows, "doc_id long, n long, source string")
    out = mixing.mix(frame, F.col("n"), most_repeats=3.0, block_tokens=5000).collect()
    times = Counter(r.doc_id for r in out)
    assert set(times) == set(range(4000)) and max(times.values()) == 3
    total, weights = Counter(), {r.source: r.weight for r in out}
    blocks = defaultdict(Counter)
    for r in out:
        total[r.source] += r.tokens
        blocks[r.block][r.source] += r.tokens
    assert sum(weights.values()) == pytest.approx(1)
    for source, weight in weights.items():
        assert total[source] / sum(total.values()) == pytest.approx(weight, abs=0.01)
        assert all(b[source] / sum(b.values()) == pytest.approx(weight, abs=0.05) for b in blocks.values())
    assert all(sorted(r.position for r in out if r.block == b) == list(range(sum(r.block == b for r in out))) for b in (0, 1))
    mixed = mixing.repeat_documents(docs, F.length("text"))
    assert mixed.columns == docs.columns and {r.doc_id for r in mixed.collect()} == {r.doc_id for r in docs.collect()}
    assert mixing.mix(no_docs, F.lit(1)).count() == 0


def test_entropy_target_raises_the_exponent(spark):
    sources = spark.createDataFrame([("a", 1000), ("b", 100), ("c", 10)], "source string, tokens long")
    found = mixing.find_temperature(sources, 1e9, 0.9)
    weights = np.array([1000, 100, 10]) ** found.exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(0.9, abs=1e-4)


def test_a_tiny_source_leaves_the_weights_of_others(spark):
    sizes = [("hot", 333_000_000)] + [(f"s{i}", 33_300_000) for i in range(20)]
    for more in ([], [("tiny", 100)]):
        sources = spark.createDataFrame(sizes + more, "source string, tokens long")
        found = mixing.find_temperature(sources, 2.0, None)
        share = F.col("tokens") / found.tokens
        times = dict(sources.select("source", mixing.passes(share, found.largest, found.exponent, 2.0)).collect())
        assert times["hot"] == pytest.approx(1) and 1.8 < times["s0"] <= 2 and times.get("tiny", 2.0) == 2.0


@pytest.fixture()
def corpus(spark, docs, tmp_path):
    spark.createDataFrame([(1, "Some question here? Some answer.")], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    return str(tmp_path)


def test_pipeline_stages_keep_the_columns(spark, docs, no_docs, corpus):
    for frame in (docs, no_docs):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, frame, corpus).columns == docs.columns, name
    assert corpus_pipeline.shard(spark, no_docs, corpus).count() == 0


def test_a_pipeline_goes_on_where_it_stopped(spark, docs, texts, corpus, monkeypatch):
    """It stops in its fourth stage; the next run doesn't repeat the first three, and the result has whole texts."""
    done = []

    def counted(name, stage, fails):
        def run(*args):
            done.append(name)
            if fails:
                raise RuntimeError("stopped for the test")
            return stage(*args)
        return name, run

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fails=i == 3) for i, s in enumerate(stages)])
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, corpus)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [counted(*s, fails=False) for s in stages])
    rows = corpus_pipeline.run(spark, corpus).collect()
    names = [name for name, _ in stages]
    assert done == names[:4] + names[3:]
    assert {r.doc_id for r in rows} == {5, 7, 8, 9} and all(r.text == texts[r.doc_id] for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
