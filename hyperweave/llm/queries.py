"""The corpus operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.llm import chat, language, merkle, mixing, nearest, ngram_join, packing, page_text, ranked_search, repeats, sharding, token_files
from hyperweave.llm import near_vectors as near
from hyperweave.session import output_dir
from hyperweave.sources.tables import read_table

#: Remainder of a document id's checksum by 4 that is held out of training.
HELD_OUT = 2


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read.

    Per conversation: ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars, valid_order``. The first digest covers role, newline, text
    and newline of every turn, the second all text that counts towards the loss.
    """
    formatted = chat.format_chats(turns)
    told = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chat.read_chats(formatted, keep=("formatted", "valid_order"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(told, "").cast("binary"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss_text").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid_order",
    )


def shard_layout(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 8 shards whose counts differ by one at most."""
    placed = sharding.shard_documents(read_table(spark, root, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix with sources weighted 5, 2, 1 takes of each document."""
    mixed = mixing.mix_documents(read_table(spark, root, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies", "rate")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learnt from three quarters of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT
    filters = language.fit_language_filters(docs.where(~held_out))
    found = language.identify_language(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def token_index(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as token files and return what the files hold of each."""
    path = output_dir(spark, "token_files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, root, "documents"), path, tokenizer, end_id=2)
    return token_files.read_token_counts(spark, path)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 512 to 4,096 words."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest embeddings of each one whose id is a multiple of 100."""
    rows = read_table(spark, root, "embeddings")
    return nearest.nearest_neighbours(rows, rows.where(F.col("vec_id") % 100 == 0))


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.95."""
    return near.near_vectors(read_table(spark, root, "embeddings"), threshold=0.95)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents whose word 5-grams overlap by at least 0.8."""
    return ngram_join.ngram_join(read_table(spark, root, "documents"), similarity=0.8, n=5)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, what is left after removing all repeated passages of 400 bytes."""
    left = repeats.remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    size = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return left.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        repeats.kept_text(F.col("kept")).alias("text"),
    )


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their terms."""
    index = ranked_search.build_index(read_table(spark, root, "documents"), output_dir(spark, "search_index"))
    return ranked_search.search(index, read_table(spark, root, "benchmark"))


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Proofs of all documents against one root, after half of them lost their line breaks.

    The documents whose id has an even checksum are checked as if somebody had
    deleted the newlines of their texts, which every text that has one betrays.
    """
    docs = read_table(spark, root, "documents")
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    whole = merkle.record_digest(*fields, F.col("text"))
    altered = merkle.record_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))
    tampered = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0) & F.contains("text", F.lit("\n"))
    rows = docs.select(F.col("source").alias("group"), F.col("doc_id").alias("id"), whole.alias("digest"), F.when(tampered, altered).otherwise(whole).alias("claimed"))
    return merkle.prove_rows(rows).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root", "verified", F.col("group").alias("source")
    )


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = page_text.extract_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
