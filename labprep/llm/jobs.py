"""The text operators applied to whole tables: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labprep.llm.angular_negatives import mine_negatives
from labprep.llm.byte_language import fit_languages, predict_language
from labprep.llm.fertility import apply_quality_rules
from labprep.llm.neighbour_quality import fit_neighbours, score_quality
from labprep.llm.personal_data import KINDS, find_personal_data, fit_tagger
from labprep.llm.secret_ledger import findings_by_path, scan_new, spans_text
from labprep.llm.sequence_packing import pack_documents
from labprep.llm.shingle_join import link_documents
from labprep.llm.template_decontamination import find_benchmark_items
from labprep.llm.text import in_fold, labelled_texts, read_table
from labprep.llm.token_alignment import count_links
from labprep.llm.token_counts import count_tokens
from labprep.llm.url_rules import judge_urls
from labprep.llm.weak_toxicity import fit_toxicity, score_toxicity
from labprep.session import materialize

#: Host, path and verdict of the rules for crawled pages: English pages of one site are blocked except on
#: its main host, as are Spanish and French pages below ``net``.
PAGE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a 4,096-token context."""
    return count_tokens(read_table(spark, data_dir, "documents"))


def rate_document_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word statistics and the vocabulary-fit verdict of every document."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"))


def digest(findings: Column, kinds: list[str]) -> list[Column]:
    """Counts per kind, a hash over the spans of those kinds, and all spans as text."""
    found = F.transform(findings, lambda x: x["kind"])
    counts = [(F.size(findings) - F.size(F.array_remove(found, k))).cast("bigint").alias(f"n_{k}") for k in kinds]
    base = spans_text(F.filter(findings, lambda x: x["kind"].isin(kinds)))
    return [*counts, F.sha2(base.cast("binary"), 256).alias("base_sha256"), spans_text(findings).alias("spans")]


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts per base kind and the places of all findings."""
    docs = read_table(spark, data_dir, "documents")
    ledger = materialize(scan_new(docs).where(F.size("findings") > 0))
    return findings_by_path(docs, ledger).select("doc_id", *digest(F.col("findings"), ["assign", "access", "hex"]))


def pack_document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces placed in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def score_document_toxicity(spark: SparkSession, data_dir: str, max_labelled: int = 12_000) -> DataFrame:
    """Toxicity of every document; a third of the ids is held out of the labelled sample."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 3, 1)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_toxicity(labelled_texts(docs, labels, "toxic", max_labelled))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def score_document_quality(spark: SparkSession, data_dir: str, max_labelled: int = 4_000) -> DataFrame:
    """Quality of every document; a fifth of the ids is held out of the labelled sample."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    model = fit_neighbours(labelled_texts(docs, labels, "quality", max_labelled))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out of the training sample."""
    docs, held_out = read_table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 5, 0)
    network = fit_languages(docs.where(~held_out))
    return predict_language(docs, network).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def link_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and component of every document; texts link from 90 % common three-word shingles."""
    return link_documents(read_table(spark, data_dir, "documents"), size=3, percent=90)


def find_leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return find_benchmark_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def find_document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts per rule and the places of all findings."""
    docs = read_table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_tagger(docs))
    return found.select("doc_id", *digest(F.col("findings"), list(KINDS)))


def mine_hard_negatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five hard negatives for each of the five best positives of every hundredth vector.

    Every seventh label is first moved on by one, so that the labels don't follow the vectors exactly.
    """
    vectors = read_table(spark, data_dir, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_negatives(vectors.withColumn("label", moved), F.col("id") % 100 == 0)


def align_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their links are."""
    return count_links(read_table(spark, data_dir, "documents"))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every crawled page."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
