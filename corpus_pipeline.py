"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and works on all of
them.  Its result is written to the shared folder before the next one starts,
so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerloom.llm.components import stored
from layerloom.llm.ngram_join import join_similar
from layerloom.llm.packing import pack_pieces
from layerloom.llm.queries import judged_documents
from layerloom.llm.suffix_repeats import remove_repeated_strings
from layerloom.llm.token_counts import split_by_tokens


#: Permitted lengths of training sequences.
SEQUENCE_TOKENS = (2048, 4096, 8192, 16384)


def one_per_id(docs: DataFrame) -> DataFrame:
    """One row for each ``doc_id``: of several, the longest text, then the first by all columns.

    A row without an id gets a negative one from a hash of its text,
    ``-1 - (xxhash64(text) & 9223372036854775807)``, so its text is not lost.
    """
    named = docs.withColumn("doc_id", F.coalesce("doc_id", F.expr("-1 - (xxhash64(text) & 9223372036854775807)")))
    order = Window.partitionBy("doc_id").orderBy(F.octet_length("text").desc_nulls_last(), *docs.columns)
    place = "place"
    while place in docs.columns:  # must not hide a column of the documents
        place += "_"
    return named.withColumn(place, F.row_number().over(order)).where(F.col(place) == 1).drop(place)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, one row for each id.

    Documents without text, or with fewer than ten words, don't pass."""
    docs = one_per_id(docs)
    verdicts = judged_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.join(verdicts.where("kept").select("doc_id"), "doc_id", "left_semi")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest id of every group of near copies: word 5-grams at least 80 percent alike.

    Documents with a null or empty text are like no other and stay."""
    groups = join_similar(docs, n=5, percent=80)
    return docs.join(groups.where("doc_id = component_id").select("doc_id"), "doc_id", "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without strings of 200 bytes that the corpus repeats.

    A null text becomes an empty one.  Where a cut falls inside a character, the
    rest of that character becomes a replacement character."""
    kept = remove_repeated_strings(docs, length=200).select(
        "doc_id", F.expr("make_valid_utf8(cast(kept AS string))").alias("text"))
    cut = docs.drop("text", "n_chars").join(kept, "doc_id").withColumn("n_chars", F.length("text").cast("long"))
    return cut.select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The texts as pieces of training sequences of 2,048 to 16,384 tokens.

    A row for each piece: ``doc_id``, ``start`` (tokens of the text before it),
    ``length`` (its tokens), ``text``, ``sequence_id``, ``sequence_size`` and
    ``offset`` (where it begins in the sequence).  Most texts are one piece; longer
    ones are cut at white space.  A null or empty text is an empty piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = stored(split_by_tokens(docs, tokenizer, max(SEQUENCE_TOKENS)), "pieces")
    placed = pack_pieces(pieces.select("doc_id", "start", "length"), pieces.count(), SEQUENCE_TOKENS)
    return pieces.join(placed.drop("length"), ["doc_id", "start"])


STAGES = [("quality rules", keep_good), ("near duplicates", keep_one_of_similar), ("repeated strings", cut_repeats),
          ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The training sequences of the folder's ``documents``, piece by piece; see :func:`pack`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
