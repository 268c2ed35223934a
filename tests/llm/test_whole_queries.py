"""The cleaning pipeline and whole queries against plain versions, on documents made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.test_training_data import DOC, LOWER, model_file, prose, words
from weft.llm import queries, url_rules

NOTICE = "This made-up Notice stands below several texts."
ITEM = " ".join(f"question{i}" for i in range(20))


def texts():
    """Every fourth of the first 400 documents holds made-up insults; the others named here are odd in one way each."""
    found = {i: prose(i, 80) + (f" nastyw{i} foulx{i % 7} " if i % 4 == 0 else " ") + prose(i + 5000, 40) for i in range(400)}
    for i in (1, 2, 5):
        found[i] += f"\n  {NOTICE.upper() if i == 2 else NOTICE}\t"
    return found | {1001: found[7] + " end", 1002: prose(1002) + " " + ITEM, 1003: NOTICE, 1004: None, 1005: "",
                    1006: prose(1006, 2000) + " " + " ".join(ITEM.split()[:15])}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "x") for i, t in texts().items()], DOC).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0), 1) for i in range(300)], "doc_id long, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([("q1", ITEM), ("q2", "question3 question4"), ("q3", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_kept_lines_equal_a_plain_version(spark, folder):
    lines = {i: (t or "").split("\n") for i, t in texts().items()}
    holders = defaultdict(set)
    for i, found in lines.items():
        for line in found:
            holders[line.strip(" \t\n\v\f\r").translate(LOWER)].add(i)
    expected = set()
    for i, found in lines.items():
        keys = [line.strip(" \t\n\v\f\r").translate(LOWER) for line in found]
        kept = [line for line, k in zip(found, keys) if len(k) < 20 or len(holders[k]) < 3 or i == max(holders[k])]
        expected.add((i, len(found), len(found) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert sum(dropped for _, _, dropped, _ in expected) == 3
    assert set(map(tuple, queries.deduplicated_lines(spark, folder).collect())) == expected


def test_contaminated_documents_equal_a_plain_version(spark, folder):
    items, expected = {"q1": words(ITEM), "q2": ["question3", "question4"]}, set()
    for i, text in texts().items():
        found, hit, named = words(text), set(), []
        for name, item in items.items():
            size = min(13, len(item))
            windows = {tuple(item[k:k + size]) for k in range(len(item) - size + 1)}
            starts = [k for k in range(len(found) - size + 1) if tuple(found[k:k + size]) in windows]
            hit |= {k + j for k in starts for j in range(size)}
            named += [name] if starts else []
        digest = hashlib.sha256(",".join(sorted(named)).encode()).hexdigest()
        expected.add((i, len(found), len(hit), len(named), digest, len(hit) > 0 and 20 * len(hit) >= len(found)))
    assert [i for i, *_, bad in sorted(expected) if bad] == [1002]
    assert set(map(tuple, queries.benchmark_contamination(spark, folder).collect())) == expected


def test_held_out_documents_and_predictions(spark, folder):
    rows = queries.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: zlib.crc32(str(i).encode()) % 5 == 0 for i in texts()}
    assert all(r.predicted == (r.score >= 0.5) for r in rows)


def test_the_pipeline_keeps_clean_documents(spark, folder, model_file):
    import corpus_pipeline
    import sentencepiece as library
    decode = library.SentencePieceProcessor(model_file=model_file).decode
    kept = {r.doc_id: decode(list(r.piece_ids)) for r in corpus_pipeline.run(spark, folder).collect()}
    toxic = {i for i in range(400) if i % 4 == 0}
    assert len(toxic & set(kept)) <= 5
    # The near copy and the contaminated text go too.  1003 is the last document with the notice, so it keeps it.
    assert set(kept) - toxic == set(texts()) - toxic - {1001, 1002}
    assert NOTICE in kept[1003] and not any(NOTICE.lower() in text.lower() for i, text in kept.items() if i != 1003)
    assert kept[7] == texts()[7] and kept[1004] == kept[1005] == ""


def tokens(url):
    host, _, path = url.split("://")[1].partition("/")
    return frozenset(f"h:{t}" for t in host.split(".")) | {f"p:{t}" for t in re.split(r"[/._-]+", path) if t}


def test_mined_url_rules_equal_a_count_of_all_combinations(spark):
    rng = random.Random(3)
    heads = {"block": ["shop.net/", "a.b.net/", "example.com/de/"], "allow": ["example.net/en/", "x.org/fr/", "y.org/fr/"]}
    common = {"block": ["casino", "win", "bonus", "page"], "allow": ["news", "blog", "page", "win"]}
    known, n = [], 300
    for _ in range(n):
        verdict = rng.choice(["block", "allow"])
        known.append((f"http://{rng.choice(heads[verdict])}" + "-".join(rng.sample(common[verdict], 2)), verdict))
    asked = [f"http://{rng.choice(['shop.info', 'b.dev', 'z.io'])}/" + "/".join(rng.sample(["casino", "win", "bonus", "page", "news", "blog", "fr", "rare"], 3))
             for _ in range(60)]
    alone, joint = Counter(), Counter()
    for url, verdict in known:
        for size in range(1, 8):
            for part in combinations(sorted(tokens(url)), size):
                alone[part] += 1
                joint[part, verdict] += 1
    rules = [(c / alone[part], len(part), c / n, verdict, set(part)) for (part, verdict), c in joint.items()
             if c >= url_rules.MIN_SUPPORT * n and c / alone[part] >= url_rules.MIN_CONFIDENCE]
    expected = [max((r[:4] for r in rules if r[4] <= tokens(url)), default=(0, 0, 0, "allow"))[3] for url in asked]
    table = spark.createDataFrame(list(enumerate(asked + [url for url, _ in known])), "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(table).collect()}
    assert [found[i] for i in range(60)] == [(None, v) for v in expected] and set(expected) == {"allow", "block"}
    assert [found[60 + i][1] for i in range(n)] == [v for _, v in known]
