"""From raw documents to packed training sequences.

Five stages, each written as Parquet before the next one reads it: documents
in no known language go, then those of low quality, then all but one of each
group of near-duplicates; personal data are masked, and what is left is packed.

Stages take the session, the documents so far and the folder of the source
tables.  All but the last return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (language_spans, minhash, rule_ensemble, skip_chain_pii, text_statistics,
                           vector_packing)
from stockflow.llm.jobs import GOOD
from stockflow.llm.tokens import tokenizer_text
from stockflow.session import materialize, run_folder, small_batches

#: Share of letters that the main language of a text must hold.
LEAST_SHARE = 0.3


def known_language(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents whose main language is one of those labelled in the table; without labels, all."""
    small_batches(spark)
    if docs.where("text IS NOT NULL AND lang IS NOT NULL").isEmpty():
        return docs
    detect = language_spans.detector(language_spans.learn(docs))
    return docs.where(detect("text")["score"] >= LEAST_SHARE)


def good_quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that the rules learned from ``labels`` score as worth keeping."""
    small_batches(spark)
    name = "_statistics"
    while name in docs.columns:
        name += "_"
    measured = docs.withColumn(name, text_statistics.text_statistics("text"))
    labels = spark.read.parquet(f"{path}/labels.parquet").select("doc_id", "quality")
    model = rule_ensemble.learn_rules(measured.select("doc_id", name).join(labels, "doc_id"),
                                      f"{run_folder(spark, 'quality')}/sample", "doc_id", name, "quality")
    return measured.where(model.score(name) >= GOOD).drop(name)


def one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id."""
    small_batches(spark)
    copies = minhash.near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def masked_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """All documents, with the kind of personal data in place of the data; ``n_chars`` follows."""
    small_batches(spark)
    mask = skip_chain_pii.masker(skip_chain_pii.learn_field(docs))
    return docs.withColumn("text", mask("text")).withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Pieces of the tokenized documents with their places in sequences of 2048 tokens."""
    return vector_packing.pack(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near-duplicates", one_of_each_group),
    ("personal data", masked_personal_data),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, path), f"{folder}/{number}")
    return docs
