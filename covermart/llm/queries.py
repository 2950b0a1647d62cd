"""One job per corpus operator, over the tables of a folder.

Each reads its whole table, applies the operator with production parameters and
returns a row per document, page or piece, with digests in place of long texts.
Vocabulary files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covermart.llm import bpe, exact, html, language, lines, packing, personal, quality, simhash, toxicity, whitening
from covermart.llm.scoring import held_out
from covermart.session import checkpoint_dir


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    checkpoint_dir(spark)  # operators that cut lineage need it set
    return spark.read.parquet(f"{root}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents tokenised and packed into sequences of 4096 tokens, by piece."""
    return packing.pack_documents(table(spark, root, "documents"), vocabulary("word_bpe_49k.json"), with_ids=False)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For each document, which of its exact copies stays."""
    return exact.mark_exact_duplicates(table(spark, root, "documents"))


def shared_lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that five or more of them share."""
    return lines.dedup_lines(table(spark, root, "documents"), digest=True)


def _of_kind(spans: str, kind: int) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts and spans."""
    found = personal.find_personal_data(table(spark, root, "documents"))
    return found.select("doc_id", *(_of_kind("rules", i).alias(f"n_{kind}") for i, kind in enumerate(personal.KINDS)),
                        F.sha2(personal.span_list(F.col("rules")), 256).alias("base_sha256"), personal.span_list(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is, by a model fitted to its labels."""
    docs = table(spark, root, "documents")
    scores = quality.score_quality(docs, quality.fit_quality(docs, table(spark, root, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle_words=3, distance=3)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each web page."""
    return html.extract_text(table(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How toxic each document is, by a model fitted to its labels."""
    docs = table(spark, root, "documents")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, table(spark, root, "labels")))
    return scores.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", "predicted")


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Byte-level BPE ids of each document and the text they decode to, as digests."""
    return bpe.digest_documents(table(spark, root, "documents"), vocabulary("byte_bpe_50k.json"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, by profiles of the documents whose language is learnt from."""
    docs = table(spark, root, "documents")
    part = held_out(F.col("doc_id"), 5, 0)
    found = language.identify(docs, language.fit_profiles(docs.where(~part)))
    return found.select("doc_id", part.alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of each embedding."""
    vectors = table(spark, root, "embeddings")
    return whitening.whiten(vectors, whitening.fit_whitening(vectors, components=4, scale=256))
