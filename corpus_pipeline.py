"""Turn raw documents into a training mix, stage by stage.

Every stage takes what the one before kept and writes its result as a table, so a
lost job starts again from the last finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.llm.contamination import find_passages
from logroll.llm.languages import UNKNOWN, clear_score, identify_held_out, learn_halves
from logroll.llm.mixture import mix_sources
from logroll.llm.near_duplicates import near_duplicate_groups
from logroll.llm.personal_data import learn_spans, mask_personal_data
from logroll.session import fresh_dir
from logroll.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents whose text is clearly in one of the known languages, and name that language.

    No document is judged by a model that learned from it.  Where the language cannot be judged, for
    want of labelled documents, every text with a letter stays with the label it has.
    """
    models = learn_halves(docs)
    named = identify_held_out(docs, models, into="_language")
    clear = (F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= clear_score(docs, models))
    kept = named.where(F.coalesce(clear, F.col("text").rlike(r"\p{L}")))
    return kept.withColumn("lang", F.coalesce("_language.lang", "lang")).select(*docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of every group of near copies: the one with the least id.

    Documents without an id belong to no group and stay.
    """
    kept = near_duplicate_groups(docs).where("doc_id = class_id").select("doc_id")
    single = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return single.unionByName(docs.where("doc_id is null")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = find_passages(docs, read_table(spark, base, "benchmark"), into="_passages")
    return found.where(F.size("_passages") == 0).select(*docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Mask personal data in all texts."""
    clean = mask_personal_data(docs, learn_spans(docs))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The documents in the mix, with the words taken of each and the stretches where they stand.

    Each stretch names its slot in the mix, its first word in the document and its number of words; whoever
    reads the stretches in the order of their slots gets the mix with its target weights.  A document that is taken more
    than once has more ``taken`` words than it holds.
    """
    mix, _ = mix_sources(docs)
    used = mix.groupBy("row_key").agg(F.sum("words").alias("taken"), F.sort_array(F.collect_list(F.struct("slot", "first_word", "words"))).alias("stretches"))
    keyed = docs.select(*COLUMNS, F.xxhash64("doc_id", "source", "text").alias("row_key"))
    return keyed.join(used, "row_key").drop("row_key")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", without_benchmarks),
    ("personal_data", without_personal_data),
    ("mixture", mixed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written below the shared checkpoint folder."""
    docs = read_table(spark, base, "documents")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, base).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
