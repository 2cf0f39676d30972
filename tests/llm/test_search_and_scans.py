"""Ranked search, token alignment and licence scans against plain versions. All texts are made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from stockflow.llm import ball_tree_search, jobs, license_rules
from stockflow.llm.pair_index_bpe import _byte_characters
from stockflow.llm.tokens import tokenizer_model, tokenizer_text
from tests.conftest import data_dir

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LETTERS = {c: c + 32 for c in range(65, 91)}
ODD = [None, "", " \n\t", "a", "Ünder THE mit license", "naïve café\x00x", "x y " * 3000, "日本語 テキスト", "<|endoftext|> </s>!", "▁x", "a b  c  "]


def folder(spark, tmp_path, **tables):
    """A folder of tables with clashing extra columns that jobs must ignore."""
    for name, (key, texts) in tables.items():
        rows = [(k, t, k, "x") for k, t in enumerate(texts)]
        spark.createDataFrame(rows, f"{key} long, text string, id long, score string").write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def corpus(seed, n):
    r = random.Random(seed)
    common = "alpha Beta gamma the of to licence word2 naïve".split()
    texts = [" ".join(r.choice(common) if r.random() < 0.6 else f"w{int(r.paretovariate(0.6))}" for _ in range(r.randint(1, 60)))
             for _ in range(n)]
    return texts + texts[:n // 4] + ODD  # copies make equal scores


def ranked(docs, items, most):
    found = {k: TERM.findall((t or "").translate(LETTERS)) for k, t in enumerate(docs)}
    found = {k: t for k, t in found.items() if t}
    n, length = len(found), sum(map(len, found.values()))
    holding = Counter(t for own in found.values() for t in set(own))
    out = []
    for item, query in enumerate(items):
        scores = []
        for k, own in found.items():
            times, m = Counter(own), 10 + 90 * len(own) * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 8 * m))
                        for t in set(TERM.findall((query or "").translate(LETTERS))) & set(times))
            scores += [(-score, k)] if score else []
        out += [(item, rank, k, -s) for rank, (s, k) in enumerate(sorted(scores)[:most], 1)]
    return out


def test_search_ranks_as_scoring_every_text_does(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ball_tree_search, "QUERY_CHARS", 300)  # several passes
    docs = corpus(1, 600)
    items = docs[:12] + ["alpha beta", "never seen", None, "", "w1 W1 w2", docs[3]]
    path = folder(spark, tmp_path, documents=("doc_id", docs), benchmark=("item_id", items))
    assert sorted(map(tuple, jobs.benchmark_matches(spark, path).collect())) == ranked(docs, items, 10)


def test_ball_tree_bounds_hold_and_prune():
    r = np.random.default_rng(2)
    kinds = r.integers(0, 16, 2000)  # texts of a kind share their terms
    sizes = r.integers(1, 9, 2000)
    term = np.concatenate([np.sort(r.choice(12, n, replace=False)) + 12 * k for n, k in zip(sizes, kinds)])
    worth = r.integers(1, 900_000, len(term))
    weights = r.integers(0, 9000, 192)
    row = np.repeat(np.arange(2000), sizes)
    tree = ball_tree_search.BallTree(2000, row, term, np.sqrt(weights)[term] * worth, np.arange(192) // 12)
    query = np.arange(24, 36)
    score = np.bincount(row, np.where(np.isin(term, query), weights[term] * worth, 0), minlength=2000)
    bound = tree.bounds(query, np.sqrt(weights[query]))
    for node in range(1, 2 * tree.leaves):
        a, b = tree.span[node]
        assert a < b and score[tree.order[a:b]].max() <= bound[node]
    leaves = bound[tree.leaves:]
    assert (leaves < np.sort(score)[-10]).mean() > 0.5  # most leaves are never opened


def test_tokens_align_as_their_byte_ranges_overlap(spark, tmp_path):
    docs = [t and t[:400] for t in corpus(3, 60)]
    path = folder(spark, tmp_path, documents=("doc_id", docs))
    a_file, b_file = tokenizer_text("byte_bpe_50k.json"), tokenizer_model("piece_bpe_32k.model")
    a, b = Tokenizer.from_str(a_file), sentencepiece.SentencePieceProcessor(model_proto=b_file)
    a.encode_special_tokens = True
    byte = {c: k for k, c in _byte_characters().items()}
    aligned, count = [], Counter()
    for text in docs:
        whole, sides = (" " + (text or "")).encode(), []
        ids = (a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or ""))
        for own, spell in zip(ids, (lambda k: bytes(byte[c] for c in a.id_to_token(k)),
                                    lambda k: bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k)
                                    else b.id_to_piece(k).replace("▁", " ").encode())):
            at, side = 0, []
            for k in own:
                side.append((at, at + len(spell(k)), k))
                at = side[-1][1]
            sides.append(side if text and b"".join(map(spell, own)) == whole else None)
        if None in sides:
            aligned.append(([], [], [], []))
            continue
        ends = sorted({x[1] for x in sides[0]} & {x[1] for x in sides[1]})
        groups = ["|".join(",".join(str(k) for s, _, k in side if low <= s < high) for side in sides)
                  for low, high in zip([0, *ends], ends)]
        links = [(j, k) for s, e, j in sides[0] for t, f, k in sides[1] if s < f and t < e]
        count.update(set(links))
        aligned.append((*sides, groups, links))
    top = {}
    for (j, _), n in count.items():
        top[j] = max(top.get(j, 0), n)
    want = {k: (len(x), len(y), len(groups), len(links), sum(count[p] == top[p[0]] for p in links),
                sum(count[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
            for k, (x, y, groups, links) in enumerate(aligned)}
    got = {x[0]: tuple(x[1:]) for x in jobs.aligned_tokens(spark, path).collect()}
    assert got == want and sum(x[0] > 0 for x in want.values()) > 60


def test_licences_and_phrases(spark, tmp_path):
    docs = ODD + [
        "Licensed under the Apache License, Version 2.0.", "GNU General Public License, version 3", "LGPLv2.1 or MPL 2.0",
        "This work is licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: BSD-3-Clause", "cc by nc sa",
        "Under the MIT license and under the mit LICENSE; apache-license_version 2", "mit Keit, under the mit licenses",
        "permission is hereby granted, free of charge, to any person obtaining a copy", "All rights reserved.",
        "under the mit license " * 2000]
    path = folder(spark, tmp_path, documents=("doc_id", docs))
    got = {x.doc_id: x for x in jobs.document_licenses(spark, path).collect()}
    assert len(got) == len(docs)
    for k, text in enumerate(docs):
        own, places, labels = TERM.findall((text or "").translate(LETTERS)), [], set()
        for phrase, label in jobs.LICENSE_PHRASES:
            words = phrase.split()
            here = [i for i in range(len(own)) if own[i:i + len(words)] == words]
            places, labels = places + here, labels | ({label} if here else set())
        x = got[k]
        assert (x.n_words, x.n_base, x.first_word, x.last_word, x.base_labels) == (
            len(own), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels))), text
        assert labels <= set(x.labels.split(",")) and 0 <= x.score <= 1 and (x.score > 0) == (x.labels != "")
    named = [got[k].labels for k in range(len(ODD), len(docs))]
    assert named == ["apache-2", "gpl-3", "lgpl-2.1,mpl-2", "cc-by-nc", "bsd-3-clause", "cc-by-nc,cc-by-nc-sa",
                     "apache-2,mit", "", "mit", "proprietary", "mit"]


def test_every_licence_rule_holds_its_keyword():
    for rule in license_rules.rules():
        assert re.compile(rule.pattern)
        plain = re.sub(r"\[cs\]|\(\?:|[()?]", "", rule.pattern.replace("licen[cs]e", "license"))
        assert rule.keyword.replace(" ", "") in plain.replace(" ", "").replace("|", "") or rule.keyword.split()[0] in plain


@pytest.mark.parametrize("job", ["benchmark_matches", "aligned_tokens", "document_licenses"])
def test_empty_tables(spark, tmp_path, job):
    path = folder(spark, tmp_path, documents=("doc_id", []), benchmark=("item_id", []))
    assert getattr(jobs, job)(spark, path).collect() == []


def test_jobs_run_on_odd_tables(spark):
    path = data_dir("odd")
    n = spark.read.parquet(f"{path}/documents.parquet").count()
    assert jobs.aligned_tokens(spark, path).count() == jobs.document_licenses(spark, path).count() == n
    assert jobs.benchmark_matches(spark, path).groupBy("item_id", "rank").count().where("count > 1").isEmpty()
