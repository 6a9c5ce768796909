"""Find licence statements with a suffix automaton of licence wordings.

All wordings go into one generalised suffix automaton over words.  Reading a text
through it gives, after each word, the longest run of words that also occurs in
some wording (the matching statistics).  Long runs are chained, in the order of the
wording, into spans that cover a licence; a short phrase that stands in the text
word for word is read off the suffix links of the same automaton.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.llm.texts import text_udf, words_of
from logroll.sources.tables import read_table

# Phrases that name a licence by themselves, with their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening or central parts of the public licence notices, with their labels.
WORDINGS = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so""",
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation""",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "lgpl": """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        Lesser General Public License as published by the Free Software Foundation""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
}

RESULT = (
    "struct<n_words: bigint, places: array<struct<label: string, first: bigint, last: bigint>>, "
    "spans: array<struct<label: string, first: bigint, last: bigint, covered: double>>>"
)


@dataclass
class Automaton:
    """A generalised suffix automaton; words are small integers, 0 stands for any other word."""

    steps: list[dict[int, int]] = field(default_factory=lambda: [{}])
    links: list[int] = field(default_factory=lambda: [-1])
    lengths: list[int] = field(default_factory=lambda: [0])

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.steps.append(steps)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.steps) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of exactly ``state``'s longest run followed by ``word``."""
        target = self.steps[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        copy = self._state(self.lengths[state] + 1, self.links[target], dict(self.steps[target]))
        self.links[target] = copy
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = copy
            state = self.links[state]
        return copy

    def extend(self, last: int, word: int) -> int:
        """Add ``word`` after the run that ended in ``last``; returns the new end."""
        if word in self.steps[last]:
            return self._split(last, word)
        end = self._state(self.lengths[last] + 1, 0, {})
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = end
            last = self.links[last]
        if last >= 0:
            self.links[end] = self._split(last, word)
        return end

    def walk(self, words: Iterable[int]) -> int:
        state = 0
        for word in words:
            state = self.steps[state][word]
        return state


class LicenceScanner:
    """Scans word lists for phrases and chained wordings.

    ``least_run`` is the shortest run of words that counts towards a wording,
    ``most_gap`` the words that may differ between two runs, and ``least_covered``
    the share of a wording that a span must cover.  A span must also hold one of the wording's telling words, those that the
    fewest other wordings have, and of spans that overlap only the one with the most matching words stays.
    """

    def __init__(self, phrases: dict[str, str], wordings: dict[str, str], least_run: int = 5, most_gap: int = 12, least_covered: float = 0.65):
        self.least_run, self.most_gap, self.least_covered = least_run, most_gap, least_covered
        self.labels = list(wordings)
        patterns = [words_of(text) for text in wordings.values()]
        named = [(words_of(text), label) for text, label in phrases.items()]
        self.sizes = [len(p) for p in patterns]
        holders = Counter(word for p in patterns for word in set(p))
        # For each place in a wording, the telling words before it.
        self.telling = []
        for pattern in patterns:
            rarest = min((holders[word] for word in pattern), default=0)
            self.telling.append([0, *accumulate(holders[word] == rarest for word in pattern)])
        self.ids: dict[bytes, int] = {}
        for pattern in [*patterns, *(p for p, _ in named)]:
            for word in pattern:
                self.ids.setdefault(word, len(self.ids) + 1)
        self.shortest = min([least_run, *(len(p) for p, _ in named)])
        self.automaton = auto = Automaton()
        coded = [[self.ids[w] for w in p] for p in patterns]
        for code in [*coded, *([self.ids[w] for w in p] for p, _ in named)]:
            last = 0
            for word in code:
                last = auto.extend(last, word)
        # Where each state's runs end in the wordings, and which whole phrases end with them.
        self.ends: list[set[tuple[int, int]]] = [set() for _ in auto.steps]
        for k, code in enumerate(coded):
            state = 0
            for i, word in enumerate(code):
                state = up = auto.steps[state][word]
                while up > 0:
                    self.ends[up].add((k, i))
                    up = auto.links[up]
        whole: dict[int, list[tuple[int, str]]] = {}
        for pattern, label in named:
            whole.setdefault(auto.walk(self.ids[w] for w in pattern), []).append((len(pattern), label))
        self.phrases: list[list[tuple[int, str]]] = []
        for state in range(len(auto.steps)):
            found, up = [], state
            while up > 0:
                found += whole.get(up, [])
                up = auto.links[up]
            self.phrases.append(found)

    def scan(self, words: list[bytes]) -> dict:
        coded = list(map(self.ids.get, words))
        places: list[dict] = []
        runs: list[tuple[int, int, int]] = []
        n, i = len(coded), 0
        known = [k for k, c in enumerate(coded) if c]
        # Only a stretch of known words can hold a match, and a short one holds none.
        a = 0
        while a < len(known):
            b = a
            while b + 1 < len(known) and known[b + 1] == known[b] + 1:
                b += 1
            if b - a + 1 >= self.shortest:
                self._stretch(coded, known[a], known[b] + 1, places, runs)
            a = b + 1
        return {"n_words": n, "places": places, "spans": self._chain(runs)}

    def _stretch(self, coded: list[int], start: int, stop: int, places: list, runs: list) -> None:
        steps, links, lengths = self.automaton.steps, self.automaton.links, self.automaton.lengths
        state = length = 0
        for i in range(start, stop):
            word = coded[i]
            if word not in steps[state]:
                if length >= self.least_run:
                    runs.append((i - length, length, state))
                while state > 0 and word not in steps[state]:
                    state = links[state]
                    length = lengths[state]
            state = steps[state][word]
            length += 1
            for size, label in self.phrases[state]:
                if size <= length:
                    places.append({"label": label, "first": i - size + 1, "last": i})
        if length >= self.least_run:
            runs.append((stop - length, length, state))

    def _chain(self, runs: list[tuple[int, int, int]]) -> list[dict]:
        """Join runs that follow each other both in the text and in one wording."""
        spans, open_chains = [], {}
        for start, length, state in runs:
            for k, end in sorted(self.ends[state]):
                first = end - length + 1
                told = self.telling[k][end + 1] > self.telling[k][first]
                chains = [c for c in open_chains.get(k, []) if start - c["last"] - 1 <= self.most_gap]
                best = max(
                    (c for c in chains if c["at"] < end and c["last"] < start + length - 1 and first - c["at"] - 1 <= self.most_gap),
                    key=lambda c: c["covered"],
                    default=None,
                )
                if best:
                    new = min(length, end - best["at"], start + length - 1 - best["last"])
                    chain = best | {"last": start + length - 1, "at": end, "covered": best["covered"] + new, "told": best["told"] or told}
                    chains = [c for c in chains if c is not best]
                else:
                    chain = {"k": k, "first": start, "last": start + length - 1, "at": end, "covered": length, "told": told}
                closed = [c for c in open_chains.get(k, []) if start - c["last"] - 1 > self.most_gap]
                spans += closed
                open_chains[k] = [*chains, chain]
        spans += [c for chains in open_chains.values() for c in chains]
        share = lambda c: c["covered"] / self.sizes[c["k"]]
        spans = [c for c in spans if c["told"] and share(c) >= self.least_covered]
        kept: list[dict] = []
        for c in sorted(spans, key=lambda c: (-c["covered"], -share(c), c["first"], c["k"])):
            # Those kept do not overlap, so only the two neighbours can reach into this one.
            at = bisect_left(kept, c["first"], key=lambda other: other["first"])
            if not any(other["first"] <= c["last"] and c["first"] <= other["last"] for other in kept[max(0, at - 1) : at + 1]):
                kept.insert(at, c)
        return [{"label": self.labels[c["k"]], "first": c["first"], "last": c["last"], "covered": min(share(c), 1.0)} for c in kept]


def scan_licences(docs: DataFrame, text: str = "text", into: str = "licences", phrases: dict[str, str] | None = None, wordings: dict[str, str] | None = None) -> DataFrame:
    """Add a struct column of the licence statements in each text.

    ``n_words`` counts all words, ``places`` lists where a phrase stands word for word,
    and ``spans`` the licence wordings with the share of the wording that the text
    holds; positions are word numbers from 0.  A null text counts as empty.  Every row
    is kept once with its other columns; ``into`` replaces a column of that name.
    """
    phrases, wordings = PHRASES if phrases is None else phrases, WORDINGS if wordings is None else wordings

    def make():
        scanner = LicenceScanner(phrases, wordings)
        return lambda texts: [scanner.scan(words_of(t)) for t in texts]

    return docs.withColumn(into, text_udf(RESULT, make)(F.col(text)))


def licence_report(spark: SparkSession, base: str) -> DataFrame:
    """Licence labels of every document, for deciding what may be trained on.

    The score is 1 where a phrase names a licence, else the largest share of a
    wording that the text covers, else 0.
    """
    found = scan_licences(read_table(spark, base, "documents").select("doc_id", "text")).select("doc_id", "licences.*")
    labels = lambda column: F.array_join(F.array_sort(F.array_distinct(column)), ",")
    named = F.size("places") > 0
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min("places.first").alias("first_word"),
        F.array_max("places.first").alias("last_word"),
        labels(F.col("places.label")).alias("base_labels"),
        labels(F.concat("places.label", "spans.label")).alias("labels"),
        F.when(named, F.lit(1.0)).otherwise(F.coalesce(F.array_max("spans.covered"), F.lit(0.0))).alias("score"),
        F.col("spans").alias("wording_spans"),
    )
