"""Find stretches of a text that repeat with a period, such as looping generator output or stuck boilerplate.

A run is a stretch of consecutive words in which words one period apart are equal, and which no neighbouring word
extends.  Runs come from a suffix automaton of the words.  Its suffix links form a tree; the path from a prefix to the
root holds all of the prefix's suffixes.  Appending a word is an *access* of a link-cut tree: it recolours that path with the
new end, and each differently coloured segment met on the way names the place where its suffixes last ended.  A segment
whose longest suffix is at least as long as the distance to that place is a square, and squares of one start
and period grow into a run.

Most texts hold no run.  A run of ``least`` words and ``times`` periods repeats every word group of a known length
at a short distance, so only the parts of a text where that happens go into an automaton.  This loses no run.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logroll.llm.texts import mix, text_udf

LEAST_WORDS = 24
LEAST_PERIODS = 3
RUNS = "struct<words: bigint, runs: array<struct<start: bigint, length: bigint, period: bigint>>, kept: string>"


def split_words(text: str | None) -> list[bytes]:
    """The words between ASCII white space, in UTF-8."""
    return (text or "").encode("utf-8", "replace").split()


def suffix_tree(words: list) -> tuple[list[int], list[int], list[int]]:
    """The suffix automaton of ``words``: the suffix link and longest length of each state, and the state of each prefix.

    State 1 is the root; 0 stands for none.
    """
    link, length, steps, prefixes, last = [0, 0], [0, 0], [{}, {}], [], 1
    for word in words:
        new, at = len(link), last
        link.append(1)
        length.append(length[last] + 1)
        steps.append({})
        while at and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        if at:
            found = steps[at][word]
            if length[found] != length[at] + 1:
                copy = len(link)
                link.append(link[found])
                length.append(length[at] + 1)
                steps.append(dict(steps[found]))
                link[found] = copy
                while at and steps[at].get(word) == found:
                    steps[at][word] = copy
                    at = link[at]
                found = copy
            link[new] = found
        prefixes.append(new)
        last = new
    return link, length, prefixes


class PathColours:
    """A link-cut tree over fixed parents, in which every preferred path has one colour.

    Paths are splay trees ordered by depth; the colour stands at the root of each.
    """

    def __init__(self, parents: list[int]) -> None:
        self.up, self.sides = list(parents), ([0] * len(parents), [0] * len(parents))
        self.colour = [-1] * len(parents)

    def _rotate(self, x: int) -> None:
        up, sides = self.up, self.sides
        parent = up[x]
        above = up[parent]
        side = sides[1][parent] == x
        inner = sides[not side][x]
        for s in sides:
            if above and s[above] == parent:
                s[above] = x
        sides[side][parent] = inner
        if inner:
            up[inner] = parent
        sides[not side][x] = parent
        up[parent], up[x] = x, above

    def _to_top(self, x: int) -> None:
        up, (left, right) = self.up, self.sides
        top = x
        while (parent := up[x]) and (left[parent] == x or right[parent] == x):
            top, above = parent, up[parent]
            if above and (left[above] == parent or right[above] == parent):
                top = above
                self._rotate(parent if (left[above] == parent) == (left[parent] == x) else x)
            self._rotate(x)
        self.colour[x] = self.colour[top]

    def access(self, node: int, colour: int):
        """Recolour the path from ``node`` to the root, yielding the lowest node and old colour of each segment."""
        right, below = self.sides[1], 0
        while node:
            self._to_top(node)
            old, deeper = self.colour[node], right[node]
            yield node, old
            if deeper:
                self.colour[deeper] = old
            right[node] = below
            below, node = node, self.up[node]
        self.colour[below] = colour


def runs_within(words: list, least: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of all runs of at least ``least`` words and ``times`` (2 or more) periods."""
    link, length, prefixes = suffix_tree(words)
    tree, ends = PathColours(link), {}
    for end, state in enumerate(prefixes):
        for node, before in tree.access(state, end):
            if before >= 0 and length[node] >= end - before:
                ends[before - length[node] + 1, end - before] = end
    sized = ((start, end - start + 1, period) for (start, period), end in ends.items())
    return sorted((s, n, p) for s, n, p in sized if n >= max(least, times * p))


def repeating_parts(ids: np.ndarray, least: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> list[tuple[int, int]]:
    """Disjoint parts (start, end) of a word sequence that hold all of its runs whole.

    In a run of period q, at least ``least - least // times`` and ``(times - 1) * q`` words in a row equal the word q before.
    So groups of that many words repeat at a distance of q or less, for as long a stretch, and the run starts
    at most q words before that stretch.
    """
    size = 1 << ((least - least // times).bit_length() - 1)
    if len(ids) < least:
        return []
    groups = mix(ids.astype(np.uint64) + np.uint64(1))
    step = 1
    while step < size:
        groups = mix(groups[:-step] * np.uint64(0x9E3779B97F4A7C15) + groups[step:])
        step *= 2
    order = np.argsort(groups, kind="stable")
    same = groups[order[1:]] == groups[order[:-1]]
    if not same.any():
        return []
    again, before = order[1:][same], order[:-1][same]
    distance = np.zeros(len(groups) + 1, np.int64)
    distance[again] = again - before
    edges = np.flatnonzero(np.diff(distance > 0, prepend=False))
    parts: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        most = (end - start + size - 1) // (times - 1)
        if distance[start:end].min() <= most:
            first, end = max(0, start - most), end + size - 1
            while parts and parts[-1][1] >= first:
                first = min(first, parts.pop()[0])
            parts.append((first, end))
    return parts


def runs_of(words: list, least: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs of a word sequence, by start and period; see ``runs_within``."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    found = []
    for a, b in repeating_parts(ids, least, times):
        found += [(a + s, n, p) for s, n, p in runs_within(ids[a:b].tolist(), least, times)]
    return found


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words that no run holds after its first period."""
    if not runs:
        return words
    dropped = bytearray(len(words))
    for start, length, period in runs:
        dropped[start + period : start + length] = b"\1" * (length - period)
    edges = [-1, *(i for i, drop in enumerate(dropped) if drop), len(words)]
    return [word for a, b in pairwise(edges) for word in words[a + 1 : b]]


def find_runs(docs: DataFrame, text: str = "text", into: str = "repeats", least: int = LEAST_WORDS, times: int = LEAST_PERIODS) -> DataFrame:
    """Add a struct of ``words`` (their number), ``runs`` (start, length and period in words) and ``kept``.

    ``kept`` is the text with one period left of every run, its words joined by single spaces.  A null or empty text has
    no words, no runs and an empty ``kept``.  Every row stays with its other columns; ``into`` replaces a column of that name.
    """

    def describe(value: str | None) -> dict:
        words = split_words(value)
        runs = runs_of(words, least, times)
        named = [{"start": s, "length": n, "period": p} for s, n, p in runs]
        return {"words": len(words), "runs": named, "kept": b" ".join(without_repeats(words, runs)).decode()}

    return docs.withColumn(into, text_udf(RUNS, lambda: lambda texts: [describe(t) for t in texts])(F.col(text)))


def repeat_report(docs: DataFrame) -> DataFrame:
    """Runs of every document: their number, the one with most periods, and checksums of all runs and of the collapsed text."""
    runs = F.col("repeats.runs")

    def by_periods(a, b):
        ahead = b["length"] * a["period"] - a["length"] * b["period"]
        return F.coalesce(*(F.when(d != 0, F.signum(d).cast("int")) for d in (ahead, a["start"] - b["start"], a["period"] - b["period"])), F.lit(0))

    most = F.get(F.array_sort(runs, by_periods), F.lit(0))
    listed = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_runs(docs.select("doc_id", "text")).select("doc_id", F.size(runs).cast("long").alias("n_runs"), most.alias("most"), listed.alias("listed"), "repeats.kept").select(
        "doc_id",
        "n_runs",
        "most.start",
        "most.length",
        "most.period",
        F.floor(1000 * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.sha2(F.array_join("listed", ""), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
