"""Find benchmark passages in documents, a few edits apart.

A passage that stands in a text with at most k edits holds one of any k + 1 pieces of it
unchanged.  So each benchmark item is cut into k + 1 pieces, one automaton finds all pieces of
all items in a single pass over a text, and Myers' bit-parallel edit distance checks the
text around each hit.
"""

from __future__ import annotations

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.llm.texts import text_udf, words_of
from logroll.sources.tables import read_table

EDIT_SHARE = 0.06
# The most characters of benchmark text in one automaton.
AUTOMATON_CHARS = 4_000_000
FOUND = "array<struct<item_id: bigint, edits: int, start: bigint>>"


def plain(text: str | None) -> str:
    """The words of a text in lower case with one space between them."""
    return b" ".join(words_of((text or "").lower())).decode("utf-8", "replace")


def least_edits(pattern: str, masks: dict[str, int], text: str) -> int:
    """The least edit distance between the pattern and any part of the text (Myers' bit vectors)."""
    size = len(pattern)
    full, high = (1 << size) - 1, 1 << (size - 1)
    up, down, score, best = full, 0, size, size
    for char in text:
        equal = masks.get(char, 0)
        vertical = equal | down
        diagonal = ((((equal & up) + up) ^ up) | equal) & full
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal
        if plus & high:
            score += 1
        elif minus & high:
            score -= 1
        plus, minus = (plus << 1) & full, (minus << 1) & full
        up, down = (minus | ~(vertical | plus)) & full, plus & vertical
        if score < best:
            best = score
    return best


class PassageFinder:
    """Finds the items, given as (id, text), in plain texts; ``edit_share`` of an item's characters may be edited."""

    def __init__(self, items: list[tuple[int, str]], edit_share: float = EDIT_SHARE):
        self.items, pieces = {}, {}
        # Numbered, since an id may come with several texts.
        for key, (item, text) in enumerate(items):
            text = plain(text)
            if not text:
                continue
            budget = int(len(text) * edit_share)
            # The spaces around an item count, so that it begins and ends with whole words.
            text = f" {text} "
            masks: dict[str, int] = {}
            for i, char in enumerate(text):
                masks[char] = masks.get(char, 0) | 1 << i
            self.items[key] = (item, text, masks, budget)
            cuts = [len(text) * i // (budget + 1) for i in range(budget + 2)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[a:b], set()).add((key, a))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), sorted(places)))
        self.automaton.make_automaton()
        self.empty = not pieces

    def find(self, text: str | None) -> list[dict]:
        """The items in a text with their least number of edits and where the first stands in the plain text."""
        text = f" {plain(text)} "
        if self.empty:
            return []
        windows: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for key, offset in places:
                _, pattern, _, budget = self.items[key]
                start = end + 1 - size - offset
                low, high = max(0, start - budget), start + len(pattern) + budget
                own = windows.setdefault(key, [])
                # Hits of one occurrence lie within the budget of each other and share a window.
                if own and low <= own[-1][0] + 2 * budget:
                    own[-1][0], own[-1][1] = min(own[-1][0], low), max(own[-1][1], high)
                else:
                    own.append([low, high])
        found: dict[int, dict] = {}
        for key, own in windows.items():
            item, pattern, masks, budget = self.items[key]
            best, at, seen = budget + 1, -1, {}
            for low, high in own:
                part = text[low:high]
                if part not in seen:
                    seen[part] = 0 if pattern in part else least_edits(pattern, masks, part)
                if seen[part] < best:
                    best, at = seen[part], low
                if not best:
                    break
            if best <= budget and (item not in found or best < found[item]["edits"]):
                found[item] = {"item_id": item, "edits": best, "start": at}
        return [found[item] for item in sorted(found)]


def _item_groups(items: DataFrame, most: int) -> list[list[tuple[int, str]]]:
    """The benchmark in groups of at most ``most`` characters (a longer item stands alone), read one after another."""
    group, size = [], 0
    for row in items.toLocalIterator():
        if group and size + len(row["text"]) > most:
            yield group
            group, size = [], 0
        group.append((row["item_id"], row["text"]))
        size += len(row["text"])
    yield group


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", into: str = "passages", edit_share: float = EDIT_SHARE) -> DataFrame:
    """Add a list of the benchmark items (``item_id, text``) that stand in each text, with their edits.

    Texts and items are compared word by word, without case and punctuation, at most ``edit_share`` of an
    item's characters apart.  A null or empty text holds no item, and an item without words or id is in no text.  Rows
    keep their other columns; ``into`` replaces a column of that name.

    An item begins and ends at word boundaries: ``cat`` does not stand in ``concatenate``.

    Items go to the tasks in groups, each as an automaton of its own, so no single automaton grows beyond a bounded
    size.  Every task holds all of them: the benchmark as a whole must fit into a task's memory.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    lists = []
    for group in _item_groups(items, AUTOMATON_CHARS):
        shared = docs.sparkSession.sparkContext.broadcast(group)

        def make(shared=shared):
            finder = PassageFinder(shared.value, edit_share)
            return lambda texts: [finder.find(t) for t in texts]

        lists.append(text_udf(FOUND, make)(F.col(text)))
    return docs.withColumn(into, F.concat(*lists))


def contamination_report(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of a document and a benchmark item that stands in it."""
    found = find_passages(read_table(spark, base, "documents").select("doc_id", "text"), read_table(spark, base, "benchmark"))
    return found.select("doc_id", F.explode("passages").alias("p")).select("doc_id", "p.item_id", "p.edits", "p.start")
