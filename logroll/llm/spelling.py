"""Group the spellings of a word: variants one letter apart lead to the form that is written far more often.

All words stand in two tries, one read forwards and one backwards.  A word of m letters passes m + 1 nodes in each, so any
place in it is a pair of integers: the node of the letters before and the node of the letters after.  Two words that
differ in one letter share the pair that *skips* that letter; a word that lacks a letter of another has, between two letters,
the pair at which the other skips one.  Equal pairs thus give exactly the words one edit away, and no other candidates.

Nodes are numbered by a 64-bit hash of their letters, so no numbering has to be agreed on between tasks.  Words that
share a pair differ in one letter only, so a pair has at most as many words as the alphabet has letters.
"""

from __future__ import annotations

from math import log10

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logroll.session import checkpoint_root

LETTERS = r"([A-Za-zÀ-ÿ]+)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(docs: DataFrame, text: str = "text", letters: int = 7, times: int = 2) -> DataFrame:
    """``word`` and ``n``, its number, of all words with at least ``letters`` letters that occur at least ``times`` times.

    Words are runs of Latin letters, with A-Z in lower case.  A null text has none.
    """
    found = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(LETTERS))
    words = docs.select(F.explode(F.filter(found, lambda w: F.char_length(w) >= letters)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= times)


def _places(words: DataFrame) -> DataFrame:
    """Each word at all its node pairs: between two letters (``whole``) and around one letter (not ``whole``).

    ``drops`` marks the places where leaving out the letter gives a new word; leaving out another letter of a row of equal ones
    gives the same.
    """
    placed = words.withColumn("at", F.explode(F.sequence(F.lit(0), F.char_length("word"))))
    word, at = F.col("word"), F.col("at")
    before, letter = F.xxhash64(F.substr(word, F.lit(1), at)), F.substr(word, at + 1, F.lit(1))
    between = F.struct(F.lit(True).alias("whole"), F.lit(False).alias("drops"), F.xxhash64(F.substr(word, at + 1)).alias("after"))
    new = (at == 0) | (letter != F.substr(word, at, F.lit(1)))
    around = F.struct(F.lit(False).alias("whole"), new.alias("drops"), F.xxhash64(F.substr(word, at + 2)).alias("after"))
    pairs = F.when(at < F.char_length(word), F.array(between, around)).otherwise(F.array(between))
    # The most frequent word, and of equals the first by code points, is the least.
    rank = F.struct((-F.col("n")).alias("less"), word.alias("word")).alias("rank")
    return placed.select(rank, before.alias("before"), F.inline(pairs))


def nearest_forms(words: DataFrame) -> DataFrame:
    """Add ``n_near``, the number of words one inserted, deleted or replaced letter away, and ``near``, the most frequent of them.

    ``words`` has distinct ``word`` values with their number ``n``; ``near`` is a struct of ``less`` (minus its number) and ``word``.
    """
    pair = Window.partitionBy("before", "after")
    ranked = pair.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank, whole, drops = F.col("rank"), F.col("whole"), F.col("drops")
    met = _places(words).select(
        "rank", "whole", "drops",
        F.count_if(~whole).over(pair).alias("others"),
        F.count_if(drops).over(pair).alias("longer"),
        F.nth_value(F.when(~whole, rank), 1, True).over(ranked).alias("first"),
        F.nth_value(F.when(~whole, rank), 2, True).over(ranked).alias("second"),
        F.min(F.when(drops, rank)).over(pair).alias("first_longer"),
        F.min(F.when(whole, rank)).over(pair).alias("shorter"),
    )
    shorter = F.when(drops, F.col("shorter"))
    replaced = F.when(F.col("first") == rank, F.col("second")).otherwise(F.col("first"))
    near = F.when(whole, F.col("longer")).otherwise(F.col("others") - 1 + F.when(shorter.isNotNull(), 1).otherwise(0))
    best = F.when(whole, F.col("first_longer")).otherwise(F.least(replaced, shorter))
    return met.groupBy("rank").agg(F.sum(near).alias("n_near"), F.min(best).alias("near")).select(
        F.col("rank.word").alias("word"), (-F.col("rank.less")).alias("n"), "n_near", "near")


def spelling_forms(words: DataFrame, factor: int = 10) -> DataFrame:
    """The usual spelling of every word.

    ``form`` is the most frequent word one edit away (of equals the first by code points) if it occurs at least
    ``factor`` (2 or more) times as often, else null, and ``form_n`` its number.  ``root`` is where the forms lead in the end; a word
    without a form is its own root.
    """
    checkpoint_root(words.sparkSession)
    usual = -F.col("near.less") >= factor * F.col("n")
    forms = nearest_forms(words).select(
        "word", F.when(usual, F.col("near.word")).alias("form"), "n", "n_near", F.when(usual, -F.col("near.less")).alias("form_n")).checkpoint()
    ends = forms.agg(F.min("n"), F.max("n")).first()
    # Numbers grow by the factor with each form, which bounds the way to the root.
    steps = int(log10(ends[1] / ends[0]) / log10(factor) + 1e-9) if ends[0] else 0
    leads = forms.where("form is not null").select(F.col("word").alias("root"), F.col("form").alias("next"))
    out = forms.withColumn("root", F.coalesce("form", "word"))
    for _ in range(steps - 1):
        out = out.join(leads, "root", "left").withColumn("root", F.coalesce("next", "root")).drop("next")
    return out.select("word", "form", "root", "n", "n_near", "form_n")


def spelling_report(docs: DataFrame) -> DataFrame:
    """The usual spelling of every word of seven letters or more that occurs at least twice."""
    return spelling_forms(count_words(docs))
