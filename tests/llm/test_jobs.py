"""The corpus jobs on a table with nulls and odd texts, against plain versions of what they return."""

import hashlib
import re
import zlib
from collections import Counter

import pytest

from clinicscope.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder):
    return spark.read.parquet(f"{folder}/documents.parquet").collect()


def rows(frame, n):
    """The first ``n`` columns of each row, by document."""
    return {r[0]: tuple(r[1:n]) for r in frame.collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_document_quality(spark, folder, docs):
    expected = {}
    for d in docs:
        words = WORD.findall(d.text or "")
        lines = [x for x in (d.text or "").split("\n") if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[d.doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", d.text or "")),
                              len(lines) - len(set(lines)), len(repeated), failed)
    found = jobs.document_quality(spark, folder)
    assert found.columns[7] == "kept"
    assert rows(found, 7) == expected
    assert not found.where("base_failed and kept").count()


def test_training_mix(spark, folder, docs):
    size = {d.doc_id: len(WORD.findall(d.text or "")) for d in docs}
    own = Counter()
    for d in docs:
        own[d.source] += size[d.doc_id]
    order = sorted(own, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, left, open_sources = {}, 1.5 * sum(own.values()), set(order)
    while True:
        level = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * level > 2 * own[s]}
        if not full:
            break
        target |= {s: 2.0 * own[s] for s in full}
        left -= sum(2 * own[s] for s in full)
        open_sources -= full
    target |= {s: weight[s] * level for s in open_sources}
    taken = Counter()
    for r in jobs.training_mix(spark, folder).collect():
        assert r[:3] == (r.doc_id, size[r.doc_id], own[r.source]) and r.target == pytest.approx(target[r.source])
        assert 0 <= r.taken <= 2 * r.size
        taken[r.source] += r.taken
    assert all(abs(taken[s] - target[s]) <= 100 for s in order)


def test_repeated_passages(spark, folder, docs):
    words = {d.doc_id: WORD.findall(d.text or "") for d in docs}
    first = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(" ".join(words[i][k:k + 50]), i)
    expected = {}
    for i, w in words.items():
        gone = {k + j for k in range(len(w) - 49) if first[" ".join(w[k:k + 50])] < i for j in range(50)}
        expected[i] = (len(w), len(gone), sha(" ".join(x for k, x in enumerate(w) if k not in gone)))
    assert rows(jobs.repeated_passage_removal(spark, folder), 4) == expected


def test_balanced_shards(spark, folder, docs):
    found = jobs.balanced_shards(spark, folder).collect()
    data = {d.doc_id: (d.text or "").encode() for d in docs}
    assert {r.doc_id: (r.size, r.text_crc32) for r in found} == {i: (len(t) + 1, zlib.crc32(t)) for i, t in data.items()}
    sizes, slots = Counter(), {}
    for r in found:
        sizes[r.shard] += r.size
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= max(map(len, data.values())) + 0.04 * sum(sizes.values()) / 16


def test_secret_scan(spark, folder, docs):
    kinds = {"assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
             "access": (r"AKIA[A-Z0-9]+", 0, 16), "hex": (r"[0-9a-f]+", 0, 32)}
    expected = {}
    for d in docs:
        found = [(m.start(), k, m.end()) for k, (pattern, group, least) in enumerate(kinds.values())
                 for m in re.finditer(pattern, d.text or "") if len(m[group]) >= least]
        text = ",".join(f"{list(kinds)[k]}:{a}:{z}" for a, k, z in sorted(found))
        expected[d.doc_id] = (*(sum(f[1] == k for f in found) for k in range(3)), sha(text))
    assert any(n[0] != n[1] for n in expected.values())
    assert rows(jobs.secret_scan(spark, folder), 5) == expected


def test_exact_copies(spark, folder, docs):
    text = {d.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", d.text or "") for d in docs}
    groups = {}
    for i, t in text.items():
        groups.setdefault(t, []).append(i)
    expected = {i: (min(groups[t]), len(groups[t]), min(groups[t]) == i, sha(t)) for i, t in text.items()}
    assert rows(jobs.exact_copy_groups(spark, folder), 5) == expected
