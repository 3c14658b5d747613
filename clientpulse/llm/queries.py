"""The operators of this package on the stored tables `documents` and `embeddings`.

Each function takes (spark, tables folder) and returns one row per document, or per result of a
search. Tokenizer files are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clientpulse.llm.byte_bpe import decode_documents, encode_documents
from clientpulse.llm.exact_dedup import exact_duplicates
from clientpulse.llm.language_id import identify_language, language_dictionaries
from clientpulse.llm.lm_scoring import score_documents
from clientpulse.llm.packing import Capacity, document_pieces, pack_best_fit
from clientpulse.llm.quality import judge_quality
from clientpulse.llm.simhash import near_duplicates
from clientpulse.llm.tables import read_table
from clientpulse.llm.token_counts import count_tokens
from clientpulse.llm.token_files import read_token_files, write_token_files
from clientpulse.llm.topk_search import top_k_inner_product
from clientpulse.session import run_folder


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the copy of its text (whatever the case of A-Z) that stays: the one of the largest id."""
    found = exact_duplicates(read_table(spark, tables, "documents"), keep="largest")
    return found.withColumnRenamed("id", "doc_id")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in as few training sequences of 2048 tokens as the packer finds."""
    pieces = document_pieces(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_best_fit(pieces, Capacity(tokens=2048)).withColumnRenamed("id", "doc_id")


def token_file_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Write the tokens of all documents as compressed token files, and report what the files hold."""
    path = run_folder(spark, "token-files")
    write_token_files(read_table(spark, tables, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return read_token_files(spark, path).select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def byte_tokens_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Byte-level token ids of every document, and the bytes that they decode to."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    tokens = decode_documents(encode_documents(read_table(spark, tables, "documents"), ranks), ranks)
    listed = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return tokens.select(
        F.col("id").alias("doc_id"), F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over a context of 4096 tokens."""
    counts = count_tokens(read_table(spark, tables, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return counts.select(F.col("id").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def near_copies_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its SimHash over shingles of four words, and its group of near copies at up to 4 bits."""
    found = near_duplicates(read_table(spark, tables, "documents"), shingle_words=4, max_distance=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def languages_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the others are `held_out`."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, tables, "documents")
    dictionaries = language_dictionaries(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), identify_language(F.col("text"), dictionaries).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.rejected")


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The ten vectors of highest inner product for every hundredth vector, searched among all."""
    found = top_k_inner_product(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.withColumnRenamed("id", "vec_id")


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's log-probability under a language model learned from four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scores = score_documents(read_table(spark, tables, "documents"), is_training=~held_out)
    return scores.select(F.col("id").alias("doc_id"), (~F.col("training")).alias("held_out"), *scores.columns[2:])


def quality_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with the counts that the quality rules use, and whether it stays."""
    judged = judge_quality(read_table(spark, tables, "documents"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select(F.col("id").alias("doc_id"), *counts, "base_failed", "kept", "distance")
