"""Operators on texts, against plain versions of what they compute. All texts are made up for the tests."""

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm import (decision_list, language_spans, minhash, pair_index_bpe, rule_ensemble, secret_owners,
                           skip_chain_pii, text_statistics, vector_packing)
from stockflow.llm.pair_index_bpe import bpe_decoder, bpe_encoder
from stockflow.llm.tokens import tokenizer_text
from stockflow.llm.tree_extraction import extract_text, main_text

WORD = re.compile("[^\x20\x09-\x0D]+")
ODD = [None, "", " \n\t", "a", "a b", "naïve café x", "x " * 3000, "日本語 テキスト", "\0 <|endoftext|>!", "É́"]


def table(spark, texts, **columns):
    """(doc_id, text) with clashing extra columns that operators must ignore."""
    rows = [(k, t, k, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, label string")


def words(random_, n):
    return " ".join(random_.choice("alpha beta gamma delta epsilon zeta eta theta iota".split()) + str(random_.randint(0, 99))
                    for _ in range(n))


def test_near_duplicates_match_all_pairs(spark):
    r = random.Random(1)
    texts = list(ODD)
    for _ in range(12):
        base = words(r, 120).split()
        for edits in (0, 0, 1, 2, 3, 5, 8, 13):
            copy = list(base)
            for _ in range(edits):
                copy[r.randrange(len(copy))] = "new" + str(r.random())
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = WORD.findall((t or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(a):
                same = len(sets[a] & sets[b])
                if same and same >= 0.8 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = {x.doc_id: x for x in minhash.near_duplicates(table(spark, texts)).collect()}
    assert [found[k].component_id for k in range(len(texts))] == group
    assert [found[k].n_shingles for k in range(len(texts))] == list(map(len, sets))
    assert all(x.kept == (x.doc_id == x.component_id) for x in found.values())
    assert minhash.near_duplicates(table(spark, [])).count() == 0


def test_near_duplicates_among_texts_of_shared_passages(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 4)
    r = random.Random(2)
    passages = [[" ".join(f"{k}{kind}{n}" for n in range(20)) for kind in "ab"] for k in range(100)]
    texts = []
    for _ in range(500):
        own = [r.random() < 0.35 for _ in passages]
        texts.append(" ".join(p[k] for p, k in zip(passages, own)))
        for k in r.sample(range(100), 8):
            own[k] = not own[k]
        texts.append(" ".join(p[k] for p, k in zip(passages, own)))
    found = {x.doc_id: x.component_id for x in minhash.near_duplicates(table(spark, texts)).collect()}
    assert [found[k] for k in range(1000)] == [k - k % 2 for k in range(1000)]


def test_byte_pairs_equal_the_library_and_decode_back(spark):
    r = random.Random(2)
    parts = ["a", "B", "é", " ", "  ", "\n", "'s", "12", "####", "日", "😀", "the", " and", "<|endoftext|>", "́", "\x85"]
    texts = ODD + ["".join(r.choice(parts) for _ in range(r.randint(1, 30))) for _ in range(300)]
    content = tokenizer_text("byte_bpe_50k.json")
    library = Tokenizer.from_str(content)
    ids = table(spark, texts).select("doc_id", bpe_encoder(content)("text").alias("ids"))
    for row in ids.select("doc_id", "ids", bpe_decoder(content)("ids").alias("text")).collect():
        text = texts[row.doc_id] or ""
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == want
        assert row.text == text


def test_packing_keeps_every_token_within_all_limits(spark):
    texts = ODD + [words(random.Random(k), k * 7 % 400) for k in range(150)]
    docs = table(spark, texts).withColumn("prompt", F.when(F.col("doc_id") % 3 == 0, F.lit("say it")))
    content = tokenizer_text("word_bpe_49k.json")
    library = Tokenizer.from_str(content)
    rows = vector_packing.pack(docs, content, prompt_col="prompt", tokens=256, segments=6, loss_tokens=200).collect()
    pieces, sequences = {}, {}
    for x in sorted(rows, key=lambda x: (x.sequence_id, x.offset)):
        pieces.setdefault(x.doc_id, []).append(x)
        own = sequences.setdefault(x.sequence_id, [0, 0, 0])
        assert x.offset == own[0]
        own[:] = own[0] + x.length, own[1] + 1, own[2] + x.loss_length
    assert all(a <= 256 and b <= 6 and c <= 200 for a, b, c in sequences.values())
    for k, text in enumerate(texts):
        ids = b"".join(x.ids for x in sorted(pieces[k], key=lambda x: x.start))
        want = [i for t in (["say it"] if k % 3 == 0 else []) + [text or ""]
                for i in library.encode(t, add_special_tokens=False).ids] + [1]
        assert np.frombuffer(ids, dtype="<u4").tolist() == want


def test_packing_reads_texts_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.nbytes]})

    vector_packing.pack(table(spark, ["a"]), tokenizer_text("word_bpe_49k.json"))
    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("x"), 50_000).alias("text"))
    assert max(x.n for x in texts.mapInArrow(sizes, "n long").collect()) < 4_000_000


def test_counts_of_texts(spark):
    texts = ODD + ["a b c a b c a b", "x y\nx y\n\nz # $", "one two three four"]
    for row in decision_list.text_counts(table(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        w = WORD.findall(text)
        windows = list(zip(w, w[1:], w[2:]))
        twice = {k + j for k, x in enumerate(windows) if windows.count(x) > 1 for j in range(3)} if len(w) < 99 else set(range(len(w)))
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert row[1:] == (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(twice))


def quality_table(spark):
    """Prose with label 1 and lines of symbols with label 0."""
    r = random.Random(3)
    texts = [words(r, 80) if k % 4 else " | ".join(["##", "$$"] * 40) for k in range(400)]
    return table(spark, texts + ODD).withColumn(
        "quality", F.when(F.col("doc_id") < 400, (F.col("doc_id") % 4 > 0).cast("int")))


def test_decision_list_and_rule_ensemble_tell_junk(spark, tmp_path):
    docs = quality_table(spark)
    counts = decision_list.text_counts(docs).join(docs.select("doc_id", "quality"), "doc_id")
    rules = decision_list.learn_rules(counts, "doc_id", "quality")
    assert rules and counts.where("quality IS NOT NULL").where(decision_list.verdict(rules).cast("int") != F.col("quality")).count() == 0
    assert decision_list.learn_rules(counts.where("quality = 1"), "doc_id", "quality") == []
    measured = docs.select("doc_id", "quality", text_statistics.text_statistics("text").alias("s"))
    model = rule_ensemble.learn_rules(measured, str(tmp_path / "sample"), "doc_id", "s", "quality")
    scored = measured.withColumn("score", model.score("s"))
    assert scored.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    assert scored.where("(score >= 0.3) != (quality = 1)").count() == 0


def test_languages_and_spans(spark):
    r = random.Random(4)
    pool = {"en": "the thing with what should think rather than other there".split(),
            "fr": "où être après déjà leçon façon élève très même voilà".split()}
    make = lambda lang, n: " ".join(r.choice(pool[lang]) for _ in range(n))
    docs = spark.createDataFrame([(k, make(lang, 40), lang) for k in range(60) for lang in pool], "doc_id long, text string, lang string")
    detect = language_spans.detector(language_spans.learn(docs))
    first, second = make("en", 30), make("fr", 20)
    found = table(spark, [first + " " + second, *ODD]).select("doc_id", detect("text").alias("r")).orderBy("doc_id").collect()
    assert [(s.start, s.end, s.lang) for s in found[0].r.spans] == [
        (0, len(first), "en"), (len(first) + 1, len(first) + 1 + len(second), "fr")]
    assert [x.r.lang for x in found[1:4]] == ["und"] * 3 and all(0 <= x.r.score <= 1 for x in found)


def test_languages_of_all_scripts(spark):
    r = random.Random(5)
    pool = {"am": "ሰላም ነው እና ላይ ቤት", "en": "the thing with what should", "hy": "և է որ մեջ համար տուն", "ka": "და არის რომ სახლი ქალაქი",
            "km": "និង ជា ផ្ទះ ទឹក", "my": "နှင့် သည် အိမ် ရေ", "ff": "𞤢𞤣𞤤 𞤥𞤦𞤫 𞤲𞤣𞤭"}
    make = lambda lang: " ".join(r.choice(pool[lang].split()) for _ in range(20))
    docs = spark.createDataFrame([(k, make(lang), lang) for k in range(20) for lang in pool], "doc_id long, text string, lang string")
    detect = language_spans.detector(language_spans.learn(docs))
    found = docs.select("lang", detect("text").alias("r")).collect()
    assert [(x.r.lang, x.r.score) for x in found] == [(x.lang, 1.0) for x in found]


def test_personal_data_repeated_without_its_prefix(spark):
    # Invented people and numbers.
    texts = [f"call +1 (555) 555-{1000 + k} or mail p{k}@mail.example now" for k in range(60)]
    texts += ["call +1 (555) 555-4321 today. Again: (555) 555-4321 please", "a@b.c4 x@y 300.1.1.1 10.0.0.1", *ODD]
    docs = table(spark, texts)
    field = skip_chain_pii.learn_field(docs)
    found = {x.doc_id: x.r for x in docs.select("doc_id", skip_chain_pii.pii_finder(field)("text").alias("r")).collect()}
    assert [texts[60][s.start:s.end] for s in found[60].base] == ["+1 (555) 555-4321"]
    assert any("555-4321" in texts[60][s.start:s.end] for s in found[60].added)
    assert [texts[61][s.start:s.end] for s in found[61].base] == ["a@b.c4", "10.0.0.1"]
    masked = {x.doc_id: x.t for x in docs.select("doc_id", skip_chain_pii.masker(field)("text").alias("t")).collect()}
    assert "4321" not in masked[60] and [masked[62 + k] for k in range(len(ODD))] == ODD


def test_personal_data_in_similar_tokens(spark):
    # Invented people and numbers.
    texts = [f"call +1-555-555-{1000 + k} or mail pat{k}@mail.example now" for k in range(60)]
    texts += ["call +1-555-555-4321 today. Again: 555-555-4321 please", "mail kim.lee7@mail.example or Kim.Lee7@mail today",
              "call +1-555-555-4321, order 300-555-9876, order 300-555-9876"]
    docs = table(spark, texts)
    mask = skip_chain_pii.masker(skip_chain_pii.learn_field(docs))
    masked = {x.doc_id: x.t for x in docs.select("doc_id", mask("text").alias("t")).collect()}
    assert masked[60] == "call <phone> today. Again: <phone> please"
    assert masked[61] == "mail <email> or <email> today"
    assert masked[62] == "call <phone>, order 300-555-9876, order 300-555-9876"


def test_secrets_of_one_owner_are_live_and_copied_ones_examples(spark):
    # Invented credentials.
    rows = [(k, 'token = "examplevalue1"', f"o{k}") for k in range(5)]
    rows += [(5, "password: hunter2secret99", "me"), (6, "see hunter2secret99 here", "me"), (7, None, None), (8, "", "x")]
    found = {x.doc_id: x.secrets for x in secret_owners.scan_secrets(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert [(s.kind, s.live, s.owners) for k in range(5) for s in found[k]] == [(0, False, 5)] * 5
    assert [(s.kind, s.start, s.live) for s in found[5] + found[6]] == [(0, 0, True), (3, 4, True)]
    assert found[7] == found[8] == []


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"),
    ("<nav><a href=x>Menu</a></nav><div><h1>T</h1><p>One, <b>t</b>wo\n three.<p>Four</div><footer>f</footer>", "T One, two three. Four"),
    ("<div class='content has-sidebar'><article><p>One, two, three.</article><div class=sidebar>Ad</div></div>", "One, two, three."),
    ("<form action=x><div id=main class=no-comments><p>One, two, three.</div><div class=comments>No</div></form>", "One, two, three."),
    ("<article><p>A, b, c.<script>x='</p>'</script></p><div class='comments'><p>No, no, no</div></article><aside>z</aside>", "A, b, c."),
])
def test_article_text(page, text):
    assert main_text(page) == text


def test_article_column(spark):
    pages = spark.createDataFrame([("<p>Hello",), (None,)], "html string")
    assert [x[0] for x in pages.select(extract_text("html")).collect()] == ["Hello", ""]


def test_pages_of_builders_and_short_parts_keep_their_text():
    built = "".join(f'<div class="elementor-widget"><p>Paragraph {k} of the article, which says something of note, at some length, '
                    "for its readers.</p></div>" for k in range(6))
    assert main_text(f"<body>{built}<nav>Menu</nav></body>").count("Paragraph") == 6
    long = "<p>A long paragraph, with commas, and words enough to score well, goes on and on here.</p>" * 8
    text = main_text(f"<body><div><section>{long}</section><section>Short remark.</section>"
                     '<section><a href="x">One</a> <a href="y">Two</a></section></div></body>')
    assert text.endswith("here. Short remark.")


@pytest.mark.parametrize("part", ["<div>x", '<a title="x', '<a title="x">', "</b><i>", "<li>x", "<!-- ", "<p class='widget'>x"])
def test_time_grows_in_proportion_to_the_page(part):
    def seconds(n):
        start = time.process_time()
        main_text(part * n)
        return time.process_time() - start

    assert seconds(40_000) < 12 * max(seconds(10_000), 0.02)


def test_very_deep_pages():
    assert main_text("<div>" * 5000 + "<p>Deep text." + "</div>" * 5000) == "Deep text."


def test_addresses_with_very_long_parts():
    zeros = "1.2.3." + "0" * 5000
    assert skip_chain_pii.pattern_spans(zeros) == [(1, 0, len(zeros))]
    assert skip_chain_pii.pattern_spans("1.2.3.4567") == []


def test_languages_without_labelled_texts(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    for rows in (docs, docs.limit(0)):
        found = rows.select(language_spans.detector(language_spans.learn(rows))("text").alias("f")).select("f.*").collect()
        assert [(x.lang, x.score, x.spans) for x in found] == [("und", 0.0, [])] * rows.count()


def test_ascii_texts_are_split_as_all_others():
    r = random.Random(7)
    characters = [chr(k) for k in range(128)] + list("    \n\n\t''''strevdml19") * 3
    for _ in range(20_000):
        text = "".join(r.choices(characters, k=r.randint(0, 12)))
        assert pair_index_bpe._SPLIT_ASCII.findall(text) == pair_index_bpe._SPLIT.findall(text), repr(text)
