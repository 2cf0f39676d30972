"""Runnable jobs on training text: one function of (session, folder) each.

The folder holds one Parquet table per name, ``documents`` and so on.  Each job
runs an operator of this package over a whole table and returns one row per
document, page, vector or piece.  Where texts or spans would be long, the row
has a digest of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (ball_tree_search, decision_list, language_spans, license_signatures, minhash, pair_index_bpe,
                           rule_ensemble, secret_owners, skip_chain_pii, stable_hash_links, text_statistics,
                           token_alignment, tree_extraction, vector_packing)
from stockflow.llm.sampling import held_out
from stockflow.llm.tokens import tokenizer_model, tokenizer_text
from stockflow.session import materialize, run_folder

#: Documents with a lower quality score are taken for junk.
GOOD = 0.3


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def linked_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Near-duplicate vectors of each label, with their numbers of links."""
    return stable_hash_links.linked_vectors(_table(spark, path, "embeddings"))


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = _table(spark, path, "pages").select("page_id", "url", tree_extraction.extract_text("html").alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def quality_rules(spark: SparkSession, path: str) -> DataFrame:
    """Counts of every document and whether it passes the fixed and the learned quality rules."""
    counts = materialize(decision_list.text_counts(_table(spark, path, "documents")),
                         f"{run_folder(spark, 'quality-rules')}/counts")
    labels = _table(spark, path, "labels").select("doc_id", "quality")
    rules = decision_list.learn_rules(counts.join(labels, "doc_id"), "doc_id", "quality")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (counts.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & decision_list.verdict(rules)))


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Personal data in every document: counts and digest of pattern spans, and all spans."""
    docs, kinds = _table(spark, path, "documents").select("doc_id", "text"), skip_chain_pii.KINDS
    find = skip_chain_pii.pii_finder(skip_chain_pii.learn_field(docs))
    found = docs.select("doc_id", find("text").alias("found"))
    base = F.col("found.base")

    def count(k: int) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == k)).cast("long").alias(f"n_{kinds[k]}")

    every = F.array_sort(F.concat(base, F.col("found.added")))
    return found.select(
        "doc_id", *map(count, range(len(kinds))),
        F.sha2(skip_chain_pii.spans_text(base, kinds), 256).alias("base_sha256"),
        skip_chain_pii.spans_text(every, kinds).alias("spans"),
        F.size("found.added").cast("long").alias("n_added"))


def packed_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every piece of the tokenized documents and its place in a training sequence."""
    pieces = vector_packing.pack(_table(spark, path, "documents"), tokenizer_text("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Component of near-duplicates of every document, on four-word shingles."""
    return minhash.near_duplicates(_table(spark, path, "documents"), words=4)


def leaked_secrets(spark: SparkSession, path: str) -> DataFrame:
    """Secrets in every document, and how many look live or like copied examples."""
    found = secret_owners.scan_secrets(_table(spark, path, "documents"))
    kinds, secrets = secret_owners.KINDS, F.col("secrets")
    base = F.filter(secrets, lambda s: s["kind"] < 3)

    def count(k: int) -> Column:
        return F.size(F.filter(secrets, lambda s: s["kind"] == k)).cast("long").alias(f"n_{kinds[k]}")

    return found.select(
        "doc_id", count(0), count(1), count(2),
        F.sha2(skip_chain_pii.spans_text(base, kinds), 256).alias("base_sha256"),
        skip_chain_pii.spans_text(secrets, kinds).alias("spans"),
        F.size(F.filter(secrets, lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter(secrets, lambda s: ~s["live"])).cast("long").alias("n_examples"))


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    docs = _table(spark, path, "documents").select("doc_id", "text", "lang")
    detect = language_spans.detector(language_spans.learn(docs.where(~held_out("doc_id"))))
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), detect("text").alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Quality score of every document, learned from labels that are not held out."""
    docs = _table(spark, path, "documents").select("doc_id", text_statistics.text_statistics("text").alias("statistics"))
    labels = _table(spark, path, "labels").select("doc_id", "quality").where(~held_out("doc_id"))
    model = rule_ensemble.learn_rules(docs.join(labels, "doc_id"), f"{run_folder(spark, 'quality')}/sample",
                                      "doc_id", "statistics", "quality")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), model.score("statistics").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def encoded_documents(spark: SparkSession, path: str) -> DataFrame:
    """Byte-pair ids of every document and the text they decode to, as digests."""
    content = tokenizer_text("byte_bpe_50k.json")
    ids = _table(spark, path, "documents").select("doc_id", pair_index_bpe.bpe_encoder(content)("text").alias("ids"))
    return ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                      F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(pair_index_bpe.bpe_decoder(content)("ids"), 256).alias("decoded_sha256"))


def benchmark_matches(spark: SparkSession, path: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark item."""
    return ball_tree_search.search(_table(spark, path, "documents"), _table(spark, path, "benchmark"), most=10)


def aligned_tokens(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece vocabulary overlap in every document."""
    texts, _ = token_alignment.align_tokens(_table(spark, path, "documents"), tokenizer_text("byte_bpe_50k.json"),
                                            tokenizer_model("piece_bpe_32k.model"))
    return texts.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


#: Wordings that are reported wherever they stand, and their labels.
LICENSE_PHRASES = [("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc")]


def document_licenses(spark: SparkSession, path: str) -> DataFrame:
    """Licences named in every document, and where the fixed phrases stand."""
    found = license_signatures.find_licenses(_table(spark, path, "documents"), phrases=LICENSE_PHRASES)
    phrases = F.filter("found", lambda x: x["phrase"])
    starts = F.transform(phrases, lambda x: x["start"])

    def labels(of: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(of, lambda x: x["label"]))), ",")

    return found.select("doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"),
                        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
                        labels(phrases).alias("base_labels"), labels(F.col("found")).alias("labels"),
                        F.col("sure").alias("score"))
