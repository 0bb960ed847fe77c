"""What the jobs derive from their operators' results, compared with plain versions."""

import re
import zlib
from hashlib import sha256

import pytest

from lakegmv.llm import jobs, secret_scan


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents whose credentials are made up for the test."""
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = {1: None, 2: "", 3: "api_key = 'abc123.x' then é token:short1 and token=tiny", 4: "id AKIA" + "Q7" * 9 + " " + "0a" * 12,
             5: "word " * 5000, 6: "password: " + "deadbeef" * 4}
    spark.createDataFrame([*texts.items()], "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return path, texts


def test_long_documents_exceed_the_context(spark, folder, monkeypatch):
    path, texts = folder
    monkeypatch.setattr(jobs.token_counts, "token_count", lambda spark, text, tokenizer: jobs.F.size(jobs.F.split(text, " ")).cast("long"))
    monkeypatch.setattr(jobs, "tokenizer", lambda: "")
    rows = {r.doc_id: r for r in jobs.document_token_counts(spark, path).collect()}
    assert {k: r.n_bytes for k, r in rows.items()} == {k: len((t or "").encode()) for k, t in texts.items()}
    assert [k for k, r in rows.items() if r.over_limit] == [5]


def test_sizes_and_checksums_of_sharded_documents(spark, folder):
    path, texts = folder
    rows = {r.doc_id: r for r in jobs.document_shards(spark, path).collect()}
    for k, text in texts.items():
        content = (text or "").encode()
        assert (rows[k].size, rows[k].text_crc32, rows[k].law) == (len(content) + 8, zlib.crc32(content), "key")
        assert rows[k].grown_shard in (rows[k].shard, jobs.SHARDS)


def test_digest_of_known_secrets(spark, folder):
    """Spans of known forms are listed by start, then by form, and those that only the models find are left out."""
    path, texts = folder
    forms = {
        "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    for row in jobs.document_secrets(spark, path).collect():
        spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, group, least)) in enumerate(forms.items())
                 for m in re.finditer(pattern, texts[row.doc_id] or "", re.ASCII) if len(m[group]) >= least]
        listed = [span for *_, span in sorted(spans)]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(kind) for s in listed) for kind in forms)
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith(secret_scan.RANDOM)] == listed
