"""From raw documents to packed training sequences, in five stages.

Each stage takes what its predecessor kept and is written as a table before the
next one reads it. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hyperweave.llm import language, mixing, ngram_join, packing, repeats
from hyperweave.llm.tables import written
from hyperweave.sources.tables import read_table

#: A text this long is rejected if its language explains less than ``LEAST_SCORE`` of its letters.
SCORED_CHARS = 40
LEAST_SCORE = 0.25
#: Repeated passages of over 50 words go. Those of 400 bytes go too if they may hold fewer
#: words, as in scripts that put no spaces between them.
PASSAGES = (repeats.Passage(51, words=True), repeats.Passage(400, most_begun=51))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter and longer ones in none of the labelled languages.

    If no document is labelled, nothing is known of languages and all stay.
    """
    filters = language.fit_language_filters(docs)
    if not filters.languages:
        return docs
    found = language.identify_language(docs, filters, letters_only=True)
    foreign = (F.length("text") >= SCORED_CHARS) & (F.col("score") < LEAST_SCORE)
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & ~foreign).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, the one with the smallest id.

    Rows that repeat an id with the same text count as one; documents without
    id can't be compared and stay.
    """
    classes = ngram_join.ngram_join(docs)
    dropped = classes.where("doc_id != class_id").select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    repeated = classes.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id")
    once = left.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut ``PASSAGES`` that occur more than once out of all texts; texts left without a word go."""
    left = repeats.remove_repeats(docs, passages=PASSAGES).withColumn("text", repeats.kept_text(F.col("kept"))).where(F.btrim("text", F.lit(" \t\n\x0b\f\r")) != "")
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gets its target share of words.

    Of rows that share id, source and length, all get the copies of the first.
    """
    mixed = mixing.mix_documents(docs)
    key = [F.coalesce("doc_id", F.lit(-1)).alias("_id"), F.coalesce(F.xxhash64("source"), F.lit(0)).alias("_source")]
    copies = mixed.groupBy(*key, F.col("size").alias("_size")).agg(F.max("copies").alias("_copies")).where("_copies > 0")
    sized = docs.select(F.struct(*docs.columns).alias("row"), *key, mixing.word_count(F.col("text")).alias("_size"))
    repeated = sized.join(copies, ["_id", "_source", "_size"]).select("row", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return repeated.select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixed documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near-copies", drop_near_copies),
    ("repeated-passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
