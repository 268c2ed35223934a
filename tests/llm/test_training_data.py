"""Training-data operators against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import re
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest

from weft.llm import decontamination, embeddings, licenses, line_dedup, quality, sentencepiece, shingle_join, toxicity
from weft.llm import queries, url_rules, warc

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOC = "doc_id long, text string, lang string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join(rng.choice(["river", "stone", "Über", "cloud", "tree", "path", "light", "ñandú"]) + str(rng.randint(0, 40))
                    for _ in range(n))


def test_repeated_lines_stay_only_in_the_largest_document(spark):
    line = "A line that many documents share"
    rows = [(1, f"own one\n {line.upper()}\t\nend", "x"), (2, f"{line}\n{line}", "x"), (3, f"first\n{line}", "x"),
            (3, "same id, other text", "x"), (4, None, None), (5, "", "x"), (None, line, "x")]
    found = {(r.doc_id, r.text): (r.n_lines, r.n_dropped)
             for r in line_dedup.dedup_lines(spark.createDataFrame(rows, DOC)).collect()}
    assert found == {(1, "own one\nend"): (3, 1), (2, ""): (2, 2), (3, f"first\n{line}"): (2, 0),
                     (3, "same id, other text"): (1, 0), (4, ""): (1, 0), (5, ""): (1, 0), (None, line): (1, 0)}


def test_line_dedup_carries_columns_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, "a", "b", "c")], "doc_id long, text string, doc string, lines string")
    assert line_dedup.dedup_lines(docs, keep_columns=True).first().asDict() == {
        "doc_id": 1, "text": "a", "doc": "b", "lines": "c", "n_lines": 1, "n_dropped": 0}


def test_contamination_equals_a_window_by_window_search(spark):
    items = [(1, prose(1, 30)), (2, prose(2, 13)), (3, "short Item"), (4, None), (5, " .,"), (6, prose(1, 30))]
    texts = [prose(1, 30), "x " + prose(2, 13) + " y", " ".join(prose(1, 30).split()[4:16]), None, "", "a SHORT, item!",
             prose(9) + " " + " ".join(prose(1, 30).split()[3:17]) + " " + prose(8), prose(7, 3000)]
    docs = [(i, t, "x") for i, t in enumerate(texts)] + [(0, texts[1], "x")]
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(13, len(w))
        for j in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[j:j + n]), set()).add(str(item))
    expected = []
    for doc, text, _ in docs:
        w, hit, ids = words(text), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    ids |= windows[tuple(w[j:j + n])]
                    hit.update(range(j, j + n))
        expected.append((doc, len(w), len(hit), tuple(sorted(ids))))
    found = decontamination.find_contamination(spark.createDataFrame(docs, DOC),
                                               spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()) == sorted(expected)


def test_licenses_and_enclosed_findings(spark):
    docs = [(1, "MIT License; mit license. GNU Affero General Public License", "x"), (2, None, "x"), (3, "", "x"),
            (4, "Licensed under the Apache License, Version 2.0", "x"), (5, "Permit licensee", "x")]
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels)
             for r in licenses.scan_licenses(spark.createDataFrame(docs, DOC)).collect()}
    assert found == {1: (9, 3, 0, 6, "gpl,mit", "agpl,gpl,mit"), 2: (0, 0, None, None, "", ""),
                     3: (0, 0, None, None, "", ""), 4: (8, 1, 3, 3, "apache", "apache"), 5: (2, 0, None, None, "", "")}


def test_common_license_wordings(spark):
    wordings = [
        ("SPDX-License-Identifier: MIT", "mit"), ("// SPDX-License-Identifier: Apache-2.0 OR MIT", "apache,mit"),
        ("SPDX-License-Identifier: GPL-2.0-or-later", "gpl"), ("SPDX-License-Identifier: BSD-3-Clause", "bsd-3"),
        ("SPDX-License-Identifier: (LGPL-2.1-only OR ISC) AND Zlib", "isc,lgpl,zlib"), ("SPDX-License-Identifier: MIT-0", "mit-0"),
        ("This code is released under the MIT.", "mit"), ("It is licensed under the GPL", "gpl"),
        ("dual licensed under the MIT and GPL licenses", "gpl,mit"), ("Distributed under BSD terms", "bsd"),
        ("available under the terms of the MPL", "mpl"), ("Licensed under the BSD 3-Clause", "bsd-3"),
        ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
         "the Software.", "mit"),
        ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
         "products derived from this software without specific prior written permission.", "bsd-3"),
        ("If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.", "mpl"),
        ("The origin of this software must not be misrepresented; you must not claim that you wrote it", "zlib"),
        ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy", "boost"),
        ("Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
         'on an "AS IS" BASIS', "apache"),
        ("This library is free software; you can redistribute it and/or modify it", "lgpl"),
        ("Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software", "unlicense"),
        ("Der Film wurde mit Ton released und available, mit or without isc", ""), ("He was released under bail with MIT staff", "")]
    rows = licenses.scan_licenses(spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(wordings)], DOC)).collect()
    assert {wordings[r.doc_id][0]: r.labels for r in rows} == dict(wordings)
    assert all((r.score > 0) == bool(r.labels) for r in rows)


@pytest.mark.parametrize("members", [shingle_join.TILE_MEMBERS, 5])
def test_shingle_links_equal_a_pairwise_comparison(spark, monkeypatch, members):
    monkeypatch.setattr(shingle_join, "TILE_MEMBERS", members)
    rng, texts = random.Random(4), [None, "", "one two", "ONE  two", "one"]
    for base in range(6):
        w = prose(base, rng.choice([5, 30, 200])).split()
        for _ in range(12):
            copy = list(w)
            for _ in range(rng.randint(0, max(1, len(w) // 25))):
                copy[rng.randrange(len(copy))] = f"new{rng.random()}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(texts)))
    links = [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
            links[i], links[j] = links[i] + 1, links[j] + 1
            low, high = sorted((root[i], root[j]))
            root = [low if r == high else r for r in root]
    found = shingle_join.join_documents(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOC)).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id, r.n_links) for r in found) == [
        (i, len(sets[i]), root[i], links[i]) for i in range(len(texts))]


def test_linked_sets_share_a_block_key():
    rng = np.random.default_rng(5)
    for size in [1, 2, 3, 7, 12, 40, 150, 900]:
        for _ in range(60):
            a = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
            gone = rng.integers(0, size // 8 + 1)
            b = np.concatenate([a[gone:], rng.integers(0, 2 ** 63, rng.integers(0, size // 8 + 1), dtype=np.uint64)])
            both = len(a) - gone
            if both and 100 * both >= 85 * (len(a) + len(b) - both):
                assert np.intersect1d(shingle_join.block_keys(np.unique(a)), shingle_join.block_keys(np.unique(b))).size


def test_linked_sets_share_a_block_key_at_any_similarity():
    rng = np.random.default_rng(15)
    for similarity in [0.3, 0.5, 0.8, 0.95]:
        for size in [1, 2, 3, 5, 9, 14, 40, 150, 900]:
            for _ in range(20):
                b = rng.integers(0, 2 ** 63, size, dtype=np.uint64)
                a = b[:max(1, int(np.ceil(size * similarity)))]   # as small as a linked set can be
                assert np.intersect1d(shingle_join.block_keys(np.unique(a), similarity),
                                      shingle_join.block_keys(np.unique(b), similarity)).size


@pytest.mark.parametrize("similarity", [0.8, 0.85])
def test_unrelated_sets_share_no_key_and_pass_no_sketch(similarity):
    rng, seen = np.random.default_rng(25), set()
    for size in [1, 2, 3, 5, 10, 20, 60, 300, 1000, 2300, 3600, 9000, 20_000]:
        sets = [np.unique(rng.integers(0, 2 ** 63, size + int(rng.integers(0, 1 + size // 10)), dtype=np.uint64)) for _ in range(12)]
        for s in sets:
            keys = set(shingle_join.block_keys(s, similarity).tolist())
            assert not keys & seen
            seen |= keys
        sizes, sketches = np.array([len(s) for s in sets]), [shingle_join.short_sketch(s) for s in sets]
        assert size < 20 or not list(shingle_join._near_pairs(sizes, sketches, shingle_join._exact(similarity)))


def test_the_pipeline_drops_copies_with_one_passage_replaced(spark):
    import corpus_pipeline
    text = [f"word{i}" for i in range(200)]
    copy = text[:90] + [f"new{i}" for i in range(16)] + text[106:]
    docs = spark.createDataFrame([(1, " ".join(text), "x"), (2, " ".join(copy), "x"), (3, prose(3), "x")], DOC)
    # 176 of 216 shingles of five words are shared (0.81), and 178 of 216 of four words (0.82).
    assert [r.component_id for r in shingle_join.join_documents(docs).orderBy("doc_id").collect()] == [1, 2, 3]
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()) == [1, 3]


@pytest.mark.parametrize("leaf_size", [embeddings.LEAF, 32])   # 400 vectors a label: no split, and five levels of them
def test_embedding_links_equal_brute_force(spark, leaf_size):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((40, 16))
    x = np.repeat(centres, 20, axis=0) + 0.12 * rng.standard_normal((800, 16))
    x[1] = x[0]
    rows = [(i, [float(v) for v in r], i % 2) for i, r in enumerate(x.astype(np.float32))]
    odd = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [1.0, None], 1), (904, rows[0][1], None)]
    found = {r.vec_id: r for r in embeddings.link_embeddings(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), leaf_size=leaf_size).collect()}
    y = np.array([r[1] for r in rows])
    y /= np.linalg.norm(y, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (y @ y.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(linked, False)
    got, true = sum(found[i].n_links for i in range(800)), int(linked.sum())
    assert all(found[i].n_links <= linked[i].sum() for i in range(800)) and got >= 0.9 * true
    assert all(found[i].n_links == 0 and found[i].component_id == i for i in range(900, 905))


def test_archive_round_trip(spark, scratch):
    # Made-up pages: equal payloads, a line break inside an address, nulls.
    big = "é" * 60
    pages = [(1, "https://a/", big), (2, "https://b/\r\nWARC-Type: x", big), (3, None, None), (4, "c", "small"), (5, "d", "small")]
    warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}/w")
    records = {r.record_id: r for r in warc.read_archive(spark, f"file://{scratch}/w").collect()}
    assert {k: (r.record_type, r.refers_to, (r.payload or b"").decode()) for k, r in records.items()} == {
        "<urn:page:1>": ("response", None, big), "<urn:page:2>": ("revisit", "<urn:page:1>", ""),
        "<urn:page:3>": ("response", None, ""), "<urn:page:4>": ("response", None, "small"),
        "<urn:page:5>": ("response", None, "small")}
    headers = warc.read_archive(spark, f"file://{scratch}/w", payloads=False).filter("record_type = 'revisit'").collect()
    assert [(r.record_id, r.payload, r.payload_length) for r in headers] == [("<urn:page:2>", None, 120)]


def test_unwanted_payloads_are_not_decompressed(monkeypatch, spark, scratch):
    page = spark.createDataFrame([(1, "u", "text")], "page_id long, url string, html string")
    warc.archive_pages(page, f"file://{scratch}/w")
    reader = warc.WarcReader(f"file://{scratch}/w", payloads=True)
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "revisit")])) == []
    monkeypatch.setattr(gzip, "decompress", lambda _: pytest.fail("decoded"))
    assert sum(b.num_rows for p in reader.partitions() for b in reader.read(p)) == 0


def test_archived_pages_reports_the_payload_that_was_read(monkeypatch, spark):
    def cut(pages, folder):
        # A made-up damaged archive: the stored payload is shorter than its header says.
        row = dict.fromkeys(warc._FIELDS) | {"payload_digest": "sha256:of-the-full-page", "payload_length": 500}
        first = row | {"record_id": "<urn:page:1>", "record_type": "response", "payload": b"cut"}
        second = row | {"record_id": "<urn:page:2>", "record_type": "revisit", "refers_to": "<urn:page:1>", "payload": None}
        Path(folder).mkdir(parents=True)
        (Path(folder) / "a.warc").write_bytes(warc._record(first, "") + warc._record(second, ""))
        warc.register_warc(spark)

    pages = spark.createDataFrame([(1, "u", "é" * 60), (2, "v", "é" * 60), (3, "w", None)], "page_id long, url string, html string")
    monkeypatch.setattr(queries, "load_table", lambda *_: pages)
    whole, empty = hashlib.sha256(("é" * 60).encode()).hexdigest(), hashlib.sha256(b"").hexdigest()
    assert sorted(map(tuple, queries.archived_pages(spark, "").collect())) == [
        (1, 120, whole, "response", None), (2, 120, whole, "revisit", 1), (3, 0, empty, "response", None)]
    monkeypatch.setattr(warc, "archive_pages", cut)
    found = hashlib.sha256(b"cut").hexdigest()
    assert sorted(map(tuple, queries.archived_pages(spark, "").collect())) == [
        (1, 3, found, "response", None), (2, 3, found, "revisit", 1)]


def test_url_parts_and_longest_rule(spark):
    urls = ["https://WWW.Example.net/en/1?x=/#y", "http://a.net?q", "http://a.net/", "x.org/fr/", None, "http://b.org/fr/2", "ftp://anet/"]
    rows = url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule) for r in rows} == {
        0: ("www.example.net", "/en/1", "example.net/en/"), 1: ("a.net", "", None), 2: ("a.net", "/", "net/"),
        3: ("", "", None), 4: ("", "", None), 5: ("b.org", "/fr/2", "org/fr/"), 6: ("anet", "/", None)}


def test_segments_are_the_recursive_maximum_segments():
    def recursive(s, at=0):
        sums = [(sum(s[i:j]), -i, j) for i in range(len(s)) for j in range(i + 1, len(s) + 1)]
        if not sums or max(sums)[0] <= 0:
            return []
        score, i, j = max(sums)
        return recursive(s[:-i], at) + [(at - i, at + j - 1, score)] + recursive(s[j:], at + j)

    rng = np.random.default_rng(7)
    for _ in range(300):
        s = rng.normal(size=rng.integers(0, 14))   # continuous, so without ties
        found, expected = toxicity.segments(s), recursive(list(s))
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert np.allclose([f[2] for f in found], [e[2] for e in expected])


def test_toxicity_on_unseen_documents(spark):
    # Made-up insults: a stem with ever new endings.
    docs = [(i, prose(i, 80) + (f" nastyw{i} foulx{i % 7} " if i % 4 == 0 else " ") + prose(i + 5000, 40), "x") for i in range(600)]
    table = spark.createDataFrame(docs + [(9001, None, "x"), (9002, "", "x")], DOC)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(table, toxicity.learn_toxicity(table, labels)).collect()}
    assert np.mean([(found[i].score >= 0.5) == (i % 4 == 0) for i in range(400, 600)]) > 0.95
    assert found[9001].score == found[9002].score < 0.5
    assert any(p.first_word <= 80 <= p.last_word for p in found[400].passages)


def test_grades_are_ordered_and_predict_unseen_ratings(spark):
    def text(i):
        return " ".join(w + "!!" * (random.Random(i * 99 + j).random() < (i % 4) / 3) for j, w in enumerate(prose(i).split()))
    docs = spark.createDataFrame([(i, text(i), "x") for i in range(500)] + [(900, None, "x")], DOC)
    ratings = spark.createDataFrame([(i, 3 - i % 4) for i in range(300)] + [(901, None)], "doc_id long, quality int")
    model = quality.learn_grades(docs, ratings)
    assert model.grades == [0, 1, 2, 3] and (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r for r in quality.grade_documents(docs, model, at_least=2).collect()}
    assert np.mean([abs(found[i].expected_grade - (3 - i % 4)) < 0.75 for i in range(300, 500)]) > 0.8
    assert np.mean([found[i].selected == (3 - i % 4 >= 2) for i in range(300, 500)]) > 0.85


@pytest.fixture(scope="module")
def model_file():
    folder = os.environ.get("TOKENIZER_DIR")
    return os.path.join(folder, "piece_bpe_32k.model") if folder else pytest.skip("TOKENIZER_DIR is not set")


def test_pieces_equal_the_library(spark, model_file):
    import sentencepiece as library
    processor = library.SentencePieceProcessor(model_file=model_file)
    rng = random.Random(8)
    parts = ["a", "the", " ", "  ", "\n", "\t", "é", "①", "ing", "tion", "00", "==", "中", "😀", "S", "ER", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(400)] + ["x" * 3000, " " * 500, None]
    rows = sentencepiece.encode_pieces(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOC), model_file)
    for r in rows.collect():
        assert r.piece_ids == processor.encode(texts[r.doc_id] or "") and r.lossless


def test_unigram_models_take_the_lightest_path():
    from sentencepiece import sentencepiece_model_pb2
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, score in [("a", -3), ("b", -3), ("ab", -4), ("ba", -1), ("aba", -9)]:
        proto.pieces.add(piece=piece, score=score)
    machine = sentencepiece.PieceTransducer(proto.SerializeToString())
    assert [machine.surface[i] for i in machine.encode("abab")] == ["a", "ba", "b"]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOC)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    for result in [line_dedup.dedup_lines(docs), decontamination.find_contamination(docs, items),
                   licenses.scan_licenses(docs), shingle_join.join_documents(docs), url_rules.judge_urls(pages),
                   embeddings.link_embeddings(vectors),
                   toxicity.score_toxicity(docs, toxicity.learn_toxicity(docs, labels)),
                   quality.grade_documents(docs, quality.learn_grades(docs, labels))]:
        assert result.count() == 0


def test_archives_of_other_tools(spark, scratch):
    """Made-up records as crawlers write them: compressed one by one, with chunks, lower-case names and other record types."""
    page, packed = b"<p>hello</p>" * 20, gzip.compress(b"<p>packed</p>")

    def record(kind, block, content="application/http;msgtype=response"):
        head = f"WARC/1.0\r\nwarc-type:{kind}\r\nWARC-Record-ID: <urn:{kind}>\r\ncontent-type: {content}\r\nContent-Length: {len(block)}"
        return head.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    chunked = b"%x\r\n" % 100 + page[:100] + b"\r\n%x;x=1\r\n" % (len(page) - 100) + page[100:] + b"\r\n0\r\n\r\n"
    records = [record("warcinfo", b"software: a crawler\r\n\r\nx", "application/warc-fields"), record("resource", b"plain", "text/plain"),
               record("response", b"HTTP/1.1 200 OK\r\ncontent-encoding: gzip\r\n\r\n" + packed),
               record("conversion", b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + chunked), record("metadata", b"", "text/plain")]
    folder = Path(scratch) / "crawl"
    folder.mkdir()
    (folder / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (folder / "b.warc").write_bytes(b"".join(records))
    found = warc.read_archive(spark, f"file://{folder}").collect()
    want = {"warcinfo": b"software: a crawler\r\n\r\nx", "resource": b"plain", "response": b"<p>packed</p>", "conversion": page, "metadata": None}
    assert sorted((r.record_type, bytes(r.payload or b"")) for r in found) == sorted((k, v or b"") for k, v in [*want.items()] * 2)
    assert warc.read_archive(spark, f"file://{folder}", payloads=False).filter("record_type = 'resource'").count() == 2
    (folder / "c.warc").write_bytes(record("response", b"HTTP/1.1 200 OK\r\nContent-Encoding: br\r\n\r\nxx"))
    with pytest.raises(Exception, match="encoded as br"):
        warc.read_archive(spark, f"file://{folder}").collect()
