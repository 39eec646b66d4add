"""Ready-made runs over a folder of corpus tables, each ``(spark, folder) -> DataFrame``.

The operators return texts, spans and files; these runs apply them to whole
tables and reduce long texts to counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerloom.config import new_run_folder
from layerloom.llm.block_repeats import remove_repeated_passages
from layerloom.llm.components import stored
from layerloom.llm.hamming_search import nearest
from layerloom.llm.license_scan import scan_licenses
from layerloom.llm.ngram_join import join_similar
from layerloom.llm.packing import pack_sequences
from layerloom.llm.piece_codec import decode_pieces, encode_pieces
from layerloom.llm.quality import bands, examples, judge, measure
from layerloom.llm.suffix_repeats import remove_repeated_strings
from layerloom.llm.token_alignment import link_tokens, score_links
from layerloom.llm.token_counts import count_tokens
from layerloom.llm.url_rules import UNWANTED, judge_urls, site_rule
from layerloom.llm.web_archive import base32_sha1, header_field, read_archive, write_archive
from layerloom.llm.whitening import round_vectors, whiten


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of word 3-grams are at least 90 percent alike."""
    return join_similar(_table(spark, folder, "documents"), n=3, percent=90).withColumnRenamed("n_ngrams", "n_shingles")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and digest of every document after passages of 35 repeated words are cut."""
    return remove_repeated_passages(_table(spark, folder, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "n_passages")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and digest of every document after strings of 200 repeated bytes are cut."""
    return remove_repeated_strings(_table(spark, folder, "documents"), length=200).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence text or notice in the documents, with its coverage and place."""
    return scan_licenses(_table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's bytes in training sequences of 2,048 to 16,384 bytes."""
    return pack_sequences(_table(spark, folder, "documents"), F.octet_length("text"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth embedding."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as vocabulary pieces, and whether they spell its text again."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents")
    return decode_pieces(encode_pieces(docs, model), model).select(
        "doc_id", F.size("pieces").alias("n_pieces"), "pieces", F.sha2("text", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word, line and tokenizer measures of every document, and whether it is worth keeping."""
    return judged_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def judged_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality verdicts by bands that the documents labelled good set for their languages and scripts."""
    measures = stored(measure(docs, _tokenizer("piece_bpe_32k.model")), "quality-measures")
    return judge(measures, bands(*examples(measures, labels))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "byte_share", "entropy_share")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1,024 tokens."""
    return count_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json")).withColumn(
        "over_limit", F.col("n_tokens") > 1024)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, and how usual its links are in the corpus."""
    linked = link_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"),
                         _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    linked = stored(linked.withColumn("groups_sha256", digest).drop("groups"), "token-links")
    return score_links(linked).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to a web archive and read back, with its payload's size and digest and what it refers to."""
    archive = new_run_folder(spark, "web-archive")
    write_archive(_table(spark, folder, "pages").select(F.col("page_id").alias("record_id"), "url",
                                                        F.col("html").alias("payload")), archive)
    refers_to = F.regexp_extract(header_field("WARC-Refers-To"), "[0-9-]+", 0).cast("long")
    return read_archive(spark, archive).select(
        F.col("record_id").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        base32_sha1(F.col("payload")).alias("payload_digest"), header_field("WARC-Type").alias("record_type"),
        refers_to.alias("refers_to"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 32 whitened coordinates of every embedding, a row for each, and how good the whitening is."""
    whitened = whiten(round_vectors(_table(spark, folder, "embeddings"), scale=64, offset=1_000_000), components=32)
    return whitened.select("*", F.posexplode("whitened").alias("place", "value")).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("value").alias("whitened"),
        F.col("explained")[F.col("place")].alias("explained"), "identity_error")


SITE_RULES = (site_rule("com/", "allow"), site_rule("example.com/en/", "block"),
              site_rule("www.example.com/en/", "allow"), site_rule("net/es/", "block"), site_rule("net/fr/", "block"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed, by site rules first and unwanted words next."""
    verdicts = judge_urls(_table(spark, folder, "pages"), [*SITE_RULES, *UNWANTED])
    of_site = F.col("rule").isin([r.name for r in SITE_RULES])
    return verdicts.select("page_id", "host", "path", F.when(of_site, F.col("rule")).alias("rule"), "verdict",
                           F.when(~of_site, F.col("rule")).alias("unwanted_word"))
