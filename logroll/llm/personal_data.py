"""Find personal data with exact patterns and a semi-Markov conditional random field.

Patterns give the e-mail addresses, IP addresses, card and phone numbers that follow the rules.  The
field looks at every stretch of text around digits and at signs: it scores whole
candidate spans of a few tokens by features of the span, and a dynamic program over
spans of bounded length picks the boundaries and kinds that together score best.  It learns
from the pattern matches and so also finds phone numbers without a country code and secrets such as access tokens.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.llm.texts import text_udf
from logroll.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")
BASE = KINDS[:4]
MOST_TOKENS = 5
SPAN = "struct<kind: string, start: int, stop: int>"

NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SIGNAL = re.compile(r"[0-9@]")
TOKEN = re.compile(r"[^\s\"'<>=|,;]+")
CUE = re.compile(r"([^\W\d_]+)[^\w]*$")
SECRET_CUES = ("token", "key", "secret", "password", "passwd", "apikey")


def luhn(digits: str) -> bool:
    total = 0
    for i, char in enumerate(reversed(digits)):
        value = int(char) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def is_ip(text: str) -> bool:
    parts = text.split(".")
    return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def _emails(text: str):
    """Each name is read backwards from its at sign, so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in NAME_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, stop) that follow the rules, by start and then kind."""
    spans = list(_emails(text))
    if SIGNAL.search(text):
        spans += [("ip", *m.span()) for m in IP.finditer(text) if is_ip(m[0])]
        spans += [("card", *m.span()) for m in CARD.finditer(text) if 14 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def zones(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that hold a digit or an at sign, without marks around the tokens."""
    found: list[list[tuple[int, int]]] = []
    if not SIGNAL.search(text):
        return found
    for match in TOKEN.finditer(text):
        if not SIGNAL.search(match[0]):
            continue
        start, stop = match.span()
        while start < stop and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        while stop > start and not text[stop - 1].isalnum() and text[stop - 1] != ")":
            stop -= 1
        if start < stop:
            if found and start - found[-1][-1][1] <= 1:
                found[-1].append((start, stop))
            else:
                found.append([(start, stop)])
    return found


def features(text: str, start: int, stop: int, tokens: int) -> list[str]:
    """What the field sees of a candidate span as a whole."""
    span = text[start:stop]
    digits = digits_of(span)
    letters = sum(map(str.isalpha, span))
    cue = CUE.search(text, max(0, start - 24), start)
    cue = cue[1].lower() if cue else ""
    n = len(digits)
    return [
        "any",
        f"tokens{tokens}",
        f"digits{n if n < 20 else 20 + min(n // 10, 9)}",
        f"letters{min(letters.bit_length(), 7)}",
        f"at{'@' in span and bool(DOMAIN.fullmatch(span.rpartition('@')[2]))}",
        f"ip{is_ip(span)}",
        f"luhn{14 <= n <= 19 and not letters and luhn(digits)}",
        f"plus{span[0] == '+'}",
        f"area{bool(re.match(r'(?:[+][0-9]+ )?[(][0-9]{3}[)] ?[0-9]', span))}{n if n < 16 else 16}",
        f"mixed{letters > 0 and n > 3 and span.isalnum()}{min(len(span) // 8, 5)}",
        f"cue{cue in SECRET_CUES}{len(span) >= 16}{letters > 0}",
    ]


class SpanField:
    """Semi-Markov conditional random field; a span of no kind is one token long."""

    def __init__(self, weights: dict[str, list[float]] | None = None):
        self.weights = weights or {}

    def _spans(self, text: str, zone: list[tuple[int, int]]):
        """Every candidate (first token, token after the last, features, scores by kind; the last score is for no kind)."""
        width = len(KINDS) + 1
        for i in range(len(zone)):
            for j in range(i + 1, min(i + MOST_TOKENS, len(zone)) + 1):
                seen = features(text, zone[i][0], zone[j - 1][1], j - i)
                scores = [0.0] * width
                for name in seen:
                    own = self.weights.get(name)
                    if own:
                        scores = [a + b for a, b in zip(scores, own, strict=True)]
                if j > i + 1:
                    scores[-1] = -math.inf
                yield i, j, seen, scores

    def decode(self, text: str) -> list[tuple[str, int, int]]:
        found = []
        for zone in zones(text):
            best = [(0.0, 0, -1)] + [(-math.inf, 0, -1)] * len(zone)
            for i, j, _, scores in self._spans(text, zone):
                top = max(range(len(scores)), key=scores.__getitem__)
                if best[i][0] + scores[top] > best[j][0]:
                    best[j] = (best[i][0] + scores[top], i, top)
            at = len(zone)
            while at:
                _, before, kind = best[at]
                if kind < len(KINDS):
                    found.append((KINDS[kind], zone[before][0], zone[at - 1][1]))
                at = before
        return found

    def learn(self, text: str, zone: list[tuple[int, int]], gold: dict[tuple[int, int], int], rate: float) -> None:
        """One gradient step on the likelihood of the right spans of a zone, by sums over all segmentations."""
        spans, n, none = list(self._spans(text, zone)), len(zone), len(KINDS)
        add = lambda a, b: max(a, b) + math.log1p(math.exp(-abs(a - b))) if min(a, b) > -math.inf else max(a, b)
        ahead, behind = [0.0] + [-math.inf] * n, [-math.inf] * n + [0.0]
        for i, j, _, scores in spans:
            for s in scores:
                ahead[j] = add(ahead[j], ahead[i] + s)
        for i, j, _, scores in reversed(spans):
            for s in scores:
                behind[i] = add(behind[i], behind[j] + s)
        inside = {k for (a, b) in gold for k in range(a, b)}
        for i, j, seen, scores in spans:
            right = gold.get((i, j), none if j == i + 1 and i not in inside else -1)
            steps = [rate * ((k == right) - math.exp(ahead[i] + s + behind[j] - ahead[n])) for k, s in enumerate(scores)]
            for name in seen:
                own = self.weights.setdefault(name, [0.0] * len(scores))
                self.weights[name] = [a + b for a, b in zip(own, steps, strict=True)]


def _teach(snippet: str) -> tuple[list, dict[int, dict]]:
    """Zones of a snippet and, for each, its right spans by the patterns and the words before secrets."""
    spans = {(a, b): KINDS.index(kind) for kind, a, b in reversed(pattern_spans(snippet))}
    parts, right = zones(snippet), {}
    for number, zone in enumerate(parts):
        starts, stops = {a: i for i, (a, _) in enumerate(zone)}, {b: i + 1 for i, (_, b) in enumerate(zone)}
        gold = {(starts[a], stops[b]): k for (a, b), k in spans.items() if a in starts and b in stops}
        for i, (a, b) in enumerate(zone):
            cue = CUE.search(snippet, max(0, a - 24), a)
            if b - a >= 16 and cue and cue[1].lower() in SECRET_CUES and not any(x <= i < y for x, y in gold):
                gold[(i, i + 1)] = KINDS.index("secret")
        taken: set[int] = set()
        for (i, j), _ in sorted(gold.items()):
            if taken & set(range(i, j)):
                del gold[(i, j)]
            taken |= set(range(i, j))
        right[number] = gold
    return parts, right


def learn_spans(docs: DataFrame, text: str = "text", documents: int = 20_000, snippets: int = 3000, rounds: int = 6, zone_tokens: int = 40, from_one: int = 20) -> SpanField:
    """Train the field on snippets around digits and at signs, from about ``documents`` random rows.

    It learns from ``snippets`` of them, at most ``from_one`` of one text and none with over ``zone_tokens`` tokens; these
    limits hold for training only.
    The patterns label them.  Phone numbers are also shown without their country code.
    Without any snippet the field finds nothing.
    """
    rows = docs.select(F.col(text).alias("text")).where("text is not null")
    share = documents / max(rows.count(), 1)
    cut = lambda t: [t[max(0, z[0][0] - 24) : z[-1][1] + 2] for z in zones(t) if len(z) <= zone_tokens][:from_one]
    found = rows.where(F.rand(seed=9) < share).select(F.explode(text_udf("array<string>", lambda: lambda texts: [cut(t) for t in texts])(F.col("text"))).alias("s"))
    lessons = sorted(r["s"] for r in found.orderBy(F.xxhash64("s"), "s").limit(snippets).collect())
    field = SpanField({})
    taught = []
    for snippet in lessons:
        taught.append((snippet, *_teach(snippet)))
        for kind, start, stop in pattern_spans(snippet):
            if kind == "phone" and (bare := re.sub(r"^\+[0-9]{1,3}[ -]", "", snippet[start:stop])) != snippet[start:stop]:
                changed = snippet[:start] + bare + snippet[stop:]
                parts, right = _teach(changed)
                for number, zone in enumerate(parts):
                    inside = [i for i, (a, b) in enumerate(zone) if start <= a and b <= start + len(bare)]
                    if inside and zone[inside[0]][0] == start and zone[inside[-1]][1] == start + len(bare):
                        right[number] = {k: v for k, v in right[number].items() if not set(range(*k)) & set(inside)} | {(inside[0], inside[-1] + 1): KINDS.index("phone")}
                taught.append((changed, parts, right))
    for turn in range(rounds):
        for snippet, parts, right in taught:
            for number, zone in enumerate(parts):
                field.learn(snippet, zone, right[number], 0.3 / (1 + turn))
    return field


def all_spans(text: str | None, field: SpanField) -> dict:
    """Pattern spans, and with them the field's spans that overlap none of them."""
    text = text or ""
    base = pattern_spans(text)
    more, at = [], 0
    by_start = sorted((a, b) for _, a, b in base)
    for kind, start, stop in sorted(field.decode(text), key=lambda s: s[1]):
        while at < len(by_start) and by_start[at][1] <= start:
            at += 1
        if not any(a < stop and start < b for a, b in by_start[at : at + 8]):
            more.append((kind, start, stop))
    both = sorted([*base, *more], key=lambda s: (s[1], KINDS.index(s[0]), s[2]))
    told = lambda spans: [{"kind": k, "start": a, "stop": b} for k, a, b in spans]
    return {"base": told(base), "spans": told(both)}


def find_personal_data(docs: DataFrame, field: SpanField, text: str = "text", into: str = "personal") -> DataFrame:
    """Add a struct of ``base`` (pattern matches) and ``spans`` (these and the field's), in code points, stop exclusive.

    A null text counts as empty and has no span.  Every row stays with its other columns;
    ``into`` replaces a column of that name.
    """
    make = lambda: lambda texts: [all_spans(t, field) for t in texts]
    return docs.withColumn(into, text_udf(f"struct<base: array<{SPAN}>, spans: array<{SPAN}>>", make)(F.col(text)))


def masked(text: str | None, field: SpanField) -> str | None:
    """The text with ``[kind]`` in place of each span; overlapping spans become one."""
    if text is None:
        return None
    out, at = [], 0
    for span in all_spans(text, field)["spans"]:
        if span["start"] >= at:
            out += [text[at : span["start"]], f"[{span['kind']}]"]
        at = max(at, span["stop"])
    return "".join([*out, text[at:]])


def mask_personal_data(docs: DataFrame, field: SpanField, text: str = "text") -> DataFrame:
    """Replace all personal data in a text column; null stays null, and other columns stay as they are."""
    return docs.withColumn(text, text_udf("string", lambda: lambda texts: [masked(t, field) for t in texts])(F.col(text)))


def personal_data_report(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = find_personal_data(docs, learn_spans(docs))
    listed = lambda column: F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("personal.base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE), F.sha2(listed("personal.base").cast("binary"), 256).alias("base_sha256"), listed("personal.spans").alias("spans"))
