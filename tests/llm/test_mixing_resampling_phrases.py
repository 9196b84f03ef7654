"""Source mixing, importance resampling and collocations against plain Python, on small rows made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources, permuted, source_targets
from quarry.llm.phrases import PhraseTrie, collocations, merge_runs
from quarry.llm.resampling import lowest_drawn, resample

ODD = [None, "", " \n\t", "a", "É é x", "\x0b\x0cA.b,c d\x1ce", "x" * 9_000, "7 " * 3_000]
SCHEMA = "doc_id bigint, text string, source string, lang string, size string, number string, score string, rank string"


def prose(seed, n):
    draw = random.Random(seed)
    vocabulary = "the of And stone river. light, under Over small great house walk again never water ü".split()
    return draw.choice([" ", "\n"]).join(draw.choice(vocabulary) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    texts = ODD + [prose(i, 15 + 9 * i) for i in range(60)] + [prose(5, 60)] * 4
    sources = ["b", "a", None, "ä", "b", "b", "b", "b"]
    return [(i, t, sources[i % 8] if i < 60 else "rare", ["en", None, "und", "de"][i % 4]) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", "clash", "clash") for row in rows], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("size", [1, 2, 7, 1000])
def test_permutation_is_complete(spark, size):
    got = [r[0] for r in spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(3))).collect()]
    assert sorted(got) == list(range(size)) and (size < 9 or got != sorted(got))


def test_targets_share_all_words_below_the_caps(spark):
    sizes = {"a": 10, "b": 1000, "c": 5000, "d": 40, "e": 0, None: 700}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
    got = {r.source: r.target for r in source_targets(table).collect()}
    weights = dict(zip(["a", "b", "c", "d", "e", None], [5, 2, 1, 5, 2, 1]))
    want, free, left = {}, set(sizes), sum(sizes.values())
    while free:  # share by weight, hold back what is above the cap, share the rest again
        total = sum(weights[s] for s in free)
        full = {s for s in free if left * weights[s] / total > 3 * sizes[s]}
        if not full:
            want |= {s: left * weights[s] / total for s in free}
            break
        want |= {s: 3 * sizes[s] for s in full}
        left -= sum(3 * sizes[s] for s in full)
        free -= full
    assert got == pytest.approx(want) and sum(got.values()) == pytest.approx(sum(sizes.values()))


def test_mix_takes_the_targets_from_whole_documents(documents, rows, nothing):
    described, mix = mix_sources(documents, block_words=16)
    described, pieces = {r.doc_id: r for r in described.collect()}, mix.collect()
    assert set(described) == {i for i, *_ in rows}
    of_source, sizes, taken = defaultdict(int), defaultdict(int), Counter()
    for i, text, source, _ in rows:
        assert described[i]["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += described[i]["size"]
    for p in pieces:
        assert 0 <= p.first_word and p.first_word + p.words <= described[p.doc_id]["size"] and 0 < p.words <= 16
        taken.update({(p.doc_id, w): 1 for w in range(p.first_word, p.first_word + p.words)})
        of_source[described[p.doc_id].source] += p.words
    for r in described.values():
        assert r.source_size == sizes[r.source] and abs(of_source[r.source] - r.target) <= 16
    assert max(taken.values()) <= 3
    places = {(p.shard, p.place) for p in pieces}
    assert {place for _, place in places} == set(range(len(places)))
    assert sorted(map(tuple, mix_sources(documents, block_words=16)[1].collect())) == sorted(map(tuple, pieces))
    assert [x.count() for x in mix_sources(nothing)] == [0, 0]
    silent = mix_sources(documents.where("text IS NULL OR text = ''"))
    assert [r.target for r in silent[0].collect()] == [0.0, 0.0] and silent[1].count() == 0


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    return [zlib.crc32(x.encode()) % 10_000 for x in [*words, *map(" ".join, zip(words, words[1:]))]]


def test_resampling(spark, documents, rows, nothing):
    items = [prose(900, 50), None, "stone river ü " + "y" * 200]
    target = spark.createDataFrame([(t,) for t in items], "text string")
    s, t = Counter(b for _, text, *_ in rows for b in features(text)), Counter(b for text in items for b in features(text))
    size = (s.total() + 10_000, t.total() + 10_000)
    want = {}
    for i, text, *_ in rows:
        found = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * size[0] / ((s[b] + 1) * size[1]))) for b in found) // max(1, len(found))
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        want[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in want if want[i][0] >= 39), key=lambda i: (-want[i][2], i))
    for rank, i in enumerate(able[:25 * len(able) // 100], 1):
        want[i][3] = rank
    got = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resample(documents, target).collect()}
    assert got == want and any(r[3] for r in got.values())
    assert resample(nothing, target).count() == 0
    assert {r["rank"] for r in resample(documents, target.limit(0), percent=100).collect()} == {None, *range(1, len(able) + 1)}


def test_cutoff_is_exact_with_ties(spark):
    values = [random.Random(i).choice([-5, 3, 10**12, i * i]) for i in range(300)]
    table = spark.createDataFrame([(v,) for v in values], "v bigint")
    for wanted in (1, 2, 77, 150, 299, 300):
        value = sorted(values)[wanted - 1]
        assert lowest_drawn(table, "v", wanted) == (value, sum(v < value for v in values))


def phrase_report(rows, least, top):
    counts = defaultdict(Counter)
    for _, text, _, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    report = []
    for lang, f in counts.items():
        n = sum(c for phrase, c in f.items() if len(phrase) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        scored = []
        for p, a in candidates.items():
            inside = [c for q, c in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])]
            if not any(100 * c >= 50 * a for c in inside):
                score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        report += [(lang, k, p.decode(), -a, l, r, n, -score) for k, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(report)


def test_collocations(documents, rows, nothing):
    for least, top in ((10, 2000), (3, 25)):
        want = phrase_report(rows, least, top)
        assert sorted(map(tuple, collocations(documents, least, top).collect())) == want and want
    assert collocations(nothing).count() == 0


def test_bursting_and_spilling_lose_no_count():
    draw = np.random.default_rng(4)
    paths = draw.integers(1, 40, (20_000, 3)).astype(np.uint64)
    paths[:, 0] += np.uint64(7 << 60)  # one crowded subtree
    trie, runs = PhraseTrie(table_paths=50), []
    for part in np.split(paths, 10):
        trie.add(part)
        runs += trie.take(1000)
    assert trie.size <= 1000
    runs += trie.take(0)
    assert trie.size == 0 and all(run == b"".join(sorted(run[i:i + 24] for i in range(0, len(run), 24))) for run, _ in runs)
    merged = merge_runs([run for run, _ in runs], [n for _, n in runs], 1).to_pylist()
    whole = Counter(map(tuple, paths[:, [0, 1]].tolist()))
    assert sorted(r["a"] for r in merged if r["third"] is not None) == sorted(whole.values())
    assert sum(r["a"] for r in merged if r["third"] is None) == len(paths)
