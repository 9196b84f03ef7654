"""Corpus operators against brute force, on small rows made up for the tests."""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_contaminated
from quarry.llm.contamination import contaminated, find_benchmark_text, without_hits, words_hit
from quarry.llm.language import fit_languages, language
from quarry.llm.licenses import NOTICE_NAMES, TEXTS, find_licenses
from quarry.llm.lines import dedup_lines
from quarry.llm.near_duplicates import near_duplicates
from quarry.llm.packing import OpenSequences, pack_documents
from quarry.llm.personal_data import SpanField, examples_of, find_spans, fit_spans, mask, personal_data
from quarry.llm.quality import SLACK, STEPS, TAIL, fit_bands, quality
from quarry.llm.shared_files import passing_folder
from quarry.llm.token_files import pack_ids, read_token_files, unpack_ids, write_token_files
from quarry.llm.tokens import TextEncoder, tokenizer_file
from quarry.llm.web_archive import CHUNK_BYTES, read_archives, write_archives

SCHEMA = "doc_id bigint, text string, lines string, hits string, id string"
ODD = [None, "", " ", "\n\n", "a", "É è x  y \n z", "one two three four", "\x1c\x1d|endoftext| <|endoftext|>", "x" * 30_000, "7 " * 9_000]


def prose(seed, n, words="the of and stone river light under over small great house walk again never water".split()):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + str(draw.randrange(60)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = [prose(i, 30 + 7 * i) for i in range(12)]
    notice = "This long notice stands in many documents, word for word."
    near = [" ".join(w if i != 10 * k else f"changed{k}" for i, w in enumerate(base[9].split())) for k in range(1, 7)]
    shared = [f"{prose(50 + i, 40)}\n {notice.upper() if i % 2 else notice} \n{prose(70 + i, 9)}" for i in range(6)]
    return ODD + base + base[:3] + near + shared + [prose(99, 20) + " " + base[5]]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash", "clash") for i, t in enumerate(texts)], SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def encode_all(name, texts, end_id):
    """Token ids of whole texts and `end_id`, as bytes, from the tokenizer itself."""
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    return [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, end_id], "<u4").tobytes() for t in texts]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts(documents, texts, nothing):
    got = {r.doc_id: r.q for r in documents.select("doc_id", quality(F.col("text")).alias("q")).collect()}
    for i, text in enumerate(texts):
        w = words(text)
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        twice = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
        failed = len(w) < 20 or 100 * len(twice) > 30 * len(w)
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words) == (len(w), sum(map(len, w)), len(twice))
        assert got[i].base_failed == failed and not (failed and got[i].kept)
    assert got[len(ODD) + 8].kept
    assert nothing.select(quality(F.col("text"))).count() == 0


def test_quality_bands_reject_repetition_and_noise(spark):
    noise = base64.b85encode(random.Random(1).randbytes(40_000)).decode()
    noise = " ".join(noise[i:i + 9] for i in range(0, len(noise), 9))
    verse = "\n".join(f"{n} green bottles hanging on the wall" for n in range(400))
    rows = spark.createDataFrame([(prose(1, 900),), (noise,), (verse,)], "text string")
    assert [r[0] for r in rows.select(quality(F.col("text"))["kept"]).collect()] == [True, False, False]


def test_learned_bands_reject_random_letters_and_keep_other_good_texts(spark):
    good = [(i, prose(i, 300 + 5 * i)) for i in range(160)]
    draw = random.Random(2)
    # random letters and hex digits, made up for the test
    junk = [" ".join("".join(draw.choices(letters, k=9)) for _ in range(500)) for letters in ("abcdefghijklmnopqrstuvwxyz", "0123456789abcdef")]
    rows = spark.createDataFrame([*good, (160, junk[0]), (161, junk[1]), (162, None)], "doc_id bigint, text string")
    bands = fit_bands(rows, rows.where("doc_id < 160 and doc_id % 2 = 0 or doc_id = 162"))
    got = dict(rows.select("doc_id", quality(F.col("text"), bands)["kept"]).collect())
    assert [i for i in got if not got[i]] == [160, 161, 162]


def test_bands_are_learned_from_all_good_texts(spark):
    texts = [prose(seed, 30) for seed in range(2400)]
    bands = fit_bands(*[spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")] * 2)
    packer = zstandard.ZstdCompressor(level=1)

    def ratios(n):
        return [len(packer.compress(text[:n].encode())) / n for text in texts if len(text) >= n]

    low, high = np.quantile(ratios(STEPS[1]), TAIL) * (1 - SLACK), np.quantile(ratios(STEPS[0]), 1 - TAIL) * (1 + SLACK)
    assert bands[0] == pytest.approx((STEPS[0], low, high))


def test_shared_lines_stay_in_one_document(documents, texts, nothing):
    got = {r.doc_id: r.lines for r in dedup_lines(documents).collect()}
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    found = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            found[key(line)].add(i)
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(found[key(x)]) < 5 or max(found[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert sum(r.n_dropped for r in got.values()) == 5
    assert dedup_lines(nothing).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_benchmark_words(spark, documents, texts, nothing, block_bytes):
    items = [("b", texts[len(ODD) + 5]), ("a", texts[len(ODD) + 5][:200]), ("c", "Two THREE, four"), ("d", None), ("e", ""), ("f", "a"), ("g", prose(50, 40))]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = defaultdict(set)
    for item, text in items:
        w = split(text)
        for k in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[k:k + 13])].add(item)
    table = spark.createDataFrame(items, "item_id string, text string")
    found = find_benchmark_text(documents, table, block_bytes=block_bytes)
    got = {r[0]: r for r in found.select("doc_id", "hits", words_hit(F.col("hits")), contaminated(F.col("hits"))).collect()}
    for i, text in enumerate(texts):
        w, hit, names = split(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    names |= windows[tuple(w[k:k + n])]
        assert got[i][1].n_words == len(w) and got[i][2] == len(hit)
        assert got[i][1]["items"] == sorted(names)
        assert got[i][3] == (len(hit) > 0 and 20 * len(hit) >= len(w))
    assert find_benchmark_text(nothing, table).count() == 0
    assert {r.hits.n_words for r in find_benchmark_text(documents.where("doc_id = 4"), table.limit(0)).collect()} == {1}


def test_benchmark_spans_are_removed(spark):
    rows = spark.createDataFrame([(1, "Été: one two three! rest"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "one two three")], "item_id string, text string")
    clean = rows.join(find_benchmark_text(rows, items), "doc_id").select("doc_id", without_hits(F.col("text"), F.col("hits")))
    assert sorted(map(tuple, clean.collect())) == [(1, "Été: ! rest"), (2, None)]


def test_kept_documents_lose_their_benchmark_text(spark, tmp_path):
    item = "one two three"
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    long = prose(1, 100)
    rows = [(1, f"{long} {item}."), (2, f"a {item}"), (3, long), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("n_chars", F.char_length("text").cast("bigint"))
    got = sorted(map(tuple, drop_contaminated(spark, docs, str(tmp_path)).collect()))
    assert got == [(1, f"{long} .", len(long) + 2), (3, long, len(long)), (4, None, None)]


def test_near_duplicate_components(documents, texts, nothing):
    sets = [frozenset(tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset() for w in (words(lower(t)) for t in texts)]
    root = list(range(len(sets)))
    for _ in sets:
        for a, left in enumerate(sets):
            for b, right in enumerate(sets):
                if left and right and 100 * len(left & right) >= 75 * len(left | right):
                    root[a] = root[b] = min(root[a], root[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents).collect()}
    assert got == {i: (len(s), root[i]) for i, s in enumerate(sets)}
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_the_tokenizer(texts, name):
    encoder = TextEncoder(tokenizer_file(name))
    more = ["It's I'm. x's, A.B, c.\n\nD\n", "e ́a ΑΣ ΣΑΣ. İ, H̱ 1.5, 2., «x».", "a<|endoftext|>b <|ENDOFTEXT|>, c!'s d.'s #x$$$ %\ne", " a", "\na", "a ", "b\n c"]
    rows = [*texts, *more]
    expected = [encoder.tokenizer.encode(text or "", add_special_tokens=False).ids for text in rows]
    for _ in range(2):  # the second time, all parts are remembered
        assert [ids.tolist() for ids in encoder.encode(pa.array(rows))] == expected
    assert [ids.tolist() for text in rows for ids in encoder.encode(pa.array([text], pa.string()))] == expected
    assert list(encoder.encode(pa.array([], pa.string()))) == []


def test_packing_is_complete_and_tight(documents, texts, nothing):
    encoded = encode_all("byte_bpe_50k.json", texts, 2)
    sequences, ids = defaultdict(list), defaultdict(dict)
    for r in pack_documents(documents, tokenizer_file("byte_bpe_50k.json"), 2).collect():
        assert len(r.ids) == 4 * r.length and (r.length == 1024 or r.piece == 0)
        sequences[r.sequence_id].append((r.offset, r.length))
        ids[r.doc_id][r.start] = bytes(r.ids)
    for i in range(len(texts)):
        assert b"".join(ids[i][start] for start in sorted(ids[i])) == encoded[i]
    for pieces in sequences.values():
        ends = [0, *(offset + length for offset, length in sorted(pieces))]
        assert [offset for offset, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 1024
    assert pack_documents(nothing, tokenizer_file("byte_bpe_50k.json"), 2).count() == 0


def test_sum_of_squares_needs_hardly_more_than_the_total():
    draw, opened = random.Random(3), OpenSequences(1024)
    lengths = sorted((draw.randrange(1, 1025) for _ in range(5000)), reverse=True)
    for length in lengths:
        opened.place(length)
    assert opened.next_id <= 1.03 * sum(lengths) / 1024


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 31])
def test_bit_packing_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 64 * 9).astype("<u4")
    assert (unpack_ids(pack_ids(ids, bits).tobytes(), bits) == ids).all()


def test_token_files_round_trip(spark, documents, texts, nothing):
    path = tokenizer_file("word_bpe_49k.json")
    before = 0
    with passing_folder(spark, "test") as folder:
        got = {r.doc_id: r for r in read_token_files(spark, write_token_files(documents, folder, path, 1)).collect()}
        assert read_token_files(spark, write_token_files(nothing, folder, path, 1)).count() == 0
    for i, expected in enumerate(encode_all("word_bpe_49k.json", texts, 1)):
        assert got[i].start == before and bytes(got[i].ids) == expected
        before += len(expected) // 4


def test_archives_round_trip(spark):
    large = "ä" * CHUNK_BYTES + "end"
    html = ["<p>a</p>", None, "<p>a</p>", "", "WARC/1.1\r\n\r\n", large, "<p>a</p>", large]
    pages = spark.createDataFrame([(i, f"http://x/{i}\r\nX: y" if i else None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    with passing_folder(spark, "test") as folder:
        rows = read_archives(spark, write_archives(pages, folder)).collect()
        assert read_archives(spark, write_archives(pages.limit(0), folder)).count() == 0
        assert {r.record_type for r in read_archives(spark, write_archives(pages, folder, 1 << 30)).collect()} == {"response"}
    for i, text in enumerate(html):
        data, first = (text or "").encode(), [h or "" for h in html].index(text or "")
        chunks = sorted((r for r in rows if r.page_id == i), key=lambda r: r.chunk)
        assert [r.last for r in chunks] == [False] * (len(chunks) - 1) + [True]
        assert chunks[-1].digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (chunks[-1].payload_bytes, chunks[-1].refers_to) == (len(data), None if first == i else first)
        assert first != i or b"".join(r.data for r in chunks) == data


def test_languages_on_held_out_texts(spark, nothing):
    vocabularies = {"xa": "kato lumo vero sido".split(), "xb": "brung stack throm welk".split()}
    rows = [(i, prose(i, 30, vocabularies[lang]), lang) for i, lang in enumerate(["xa", "xb"] * 20)] + [(40, None, "xa"), (41, "12 %", "xb"), (42, "kato", None)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    model = fit_languages(labelled.where("doc_id < 20"), tokenizer_file("piece_bpe_32k.model"))
    got = {r.doc_id: r.p for r in labelled.select("doc_id", language(F.col("text"), model, labelled).alias("p")).collect()}
    assert all(got[i].lang == rows[i][2] and 0.5 < got[i].score <= 1 for i in range(20, 40))
    assert got[40].lang == got[41].lang == "und" and got[42].lang == "xa"
    empty = fit_languages(nothing.withColumn("lang", F.lit("x")), tokenizer_file("piece_bpe_32k.model"))
    assert labelled.select(language(F.col("text"), empty, labelled)["lang"]).distinct().collect() == [("und",)]


def test_license_passages(spark, documents, nothing):
    rows = [(1, "Intro\nReleased under the MIT License.\nmore words here"), (2, f"Head\n\n{TEXTS['ISC']}\n\ntail"), (3, None), (4, "License")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r.doc_id, r.kind, r.n, r.license, r.dice) for r in found} == {(1, "line", 1, "MIT", 1.0), (2, "block", 0, "ISC", 1.0)}
    assert find_licenses(documents).count() == find_licenses(nothing).count() == 0


def test_licenses_of_several_paragraphs(spark):
    mit = TEXTS["MIT"].replace("The above", "\nThe above").replace("THE SOFTWARE IS", "\nTHE SOFTWARE IS")
    bsd = TEXTS["BSD-2-Clause"].replace("1. ", "\n1. ").replace("2. ", "\n2. ").replace("THIS SOFTWARE IS", "\nTHIS SOFTWARE IS")
    gpl = TEXTS["GPL-3.0"].replace("This program is distributed", "\n \nThis program is distributed")
    rows = [(1, f"MIT\n\nCopyright Ann Lee\n\n{mit}\n\n{prose(1, 40)}\n\n{mit}"), (2, f"{bsd}\n\n{gpl}\n\nend"), (3, f"{prose(2, 40)}\n\n{prose(3, 40)}")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).where("kind = 'run'").collect()
    assert {(r.doc_id, r.n, r.license, r.dice) for r in found} == {(1, 2, "MIT", 1.0), (1, 6, "MIT", 1.0), (2, 0, "BSD-2-Clause", 1.0), (2, 4, "GPL-3.0", 1.0)}


def test_every_named_license_is_told_from_its_relatives(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published "
        "by the Free Software Foundation; either version {} of the License, or (at your option) any later version.\n"
        "This {} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} Public License for more details."
    )
    gnu = {"GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3")}
    rows = [(f"{key} {what}", header.format(what, name, version, what, name)) for key, (name, version) in gnu.items() for what in ("program", "library")]
    clause = (
        "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.\nTHIS SOFTWARE IS"
    )
    rows += [("BSD-3-Clause", TEXTS["BSD-2-Clause"].replace("THIS SOFTWARE IS", clause)), ("BSD-2-Clause", TEXTS["BSD-2-Clause"])]
    found = find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).where("kind = 'block'").collect()
    assert {r.doc_id: r.license for r in found} == {key: key.split()[0] for key, _ in rows}
    assert set(NOTICE_NAMES) <= set(TEXTS)


def test_personal_data(spark, nothing):
    # all made up: reserved domains, test card numbers and fictional phone numbers
    samples = ["ann.lee@mail.example.com", "10.0.0.7", "4111 1111 1111 1111", "+1 (201) 555-0123"]
    rows = [(i, f"{prose(i, 6)} x {samples[i % 4]} x {prose(-i, 6)}") for i in range(60)]
    rows += [(60, None), (61, "a@b.c.@x.y 300.1.1.1 1.2.3.4.5.6.7.8"), (62, "write to kim.roe (at) mail.example.com today"), (63, "9" * 50_000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = table.withColumn("p", personal_data(F.col("text"), fit_spans(table), table))
    got = {r.doc_id: r for r in found.select("*", mask(F.col("text"), F.col("p.spans")).alias("masked")).collect()}
    for i in range(60):
        assert [r.text[s.start:s.stop] for r in [got[i]] for s in r.p.base] == [samples[i % 4]]
        assert got[i].p.base == got[i].p.spans
    assert got[60].p.base == [] and got[60].masked is None
    assert [(s.kind, got[61].text[s.start:s.stop]) for s in got[61].p.base] == [("email", "a@b.c"), ("email", ".@x.y"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert got[62].p.base == [] and got[62].masked == "write to <email> today"
    assert fit_spans(nothing).weights == {}


def test_rare_kinds_are_learned(spark):
    # fictional phone numbers, made up for the test
    rows = [(i, f"{prose(i, 6)} call {'+1 (201) 555-0123' if i in (70, 71, 72) else 'me'} today") for i in range(400)]
    field = fit_spans(spark.createDataFrame(rows, "doc_id bigint, text string"), bound=3)
    assert [s.kind for s in find_spans("call (415) 555-0101 today", field)[1]] == [3]


def test_every_number_of_a_list_is_found():
    # fictional phone numbers, made up for the test
    field = SpanField().fit(examples_of(f"call +1 (201) 555-01{i} or write" for i in range(10, 50)))
    numbers = [f"(415) 555-01{i}" for i in range(10, 40)]
    text = f"{prose(1, 40)} call {', '.join(numbers)} now"
    assert [text[s.start:s.stop] for s in find_spans(text, field)[1]] == numbers
