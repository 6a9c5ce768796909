"""Extract the main text of web pages with a recurrent network over their blocks.

A page becomes its sequence of text blocks.  A block is described by the elements around it, by hashed
words and by its shape; a bidirectional LSTM reads the sequence and labels each block as main text or
not, so the decision depends on the whole page.  It is trained on pages whose elements
name their purpose, with those names varied or removed, so that it also learns from the text and its neighbours.
"""

from __future__ import annotations

import html
import re
import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.llm.texts import text_udf
from logroll.sources.tables import read_table

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 256, 64, 6
WIDTH = PATH_SIZE + WORD_SIZE + SHAPE_SIZE
# With this start of the checksum no name of main text shares its place with a tag or a name of another purpose.
NAME_START = 55

# Elements whose content is no text of the page.
HIDDEN = frozenset("script style template noscript svg iframe object head".split())
# Elements that run within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q ruby rt s samp small span strong sub sup time tt u var wbr".split())
# Elements that can stand in the head beside its title; any other one begins the body.
HEAD_PARTS = frozenset("html base basefont bgsound link meta noframes script style template noscript".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that end by themselves when another one of them begins.
SELF_ENDING = frozenset("p li dt dd tr td th option".split())
# Names that say what an element is for.
MAIN_NAMES = ("article", "main", "content", "post", "entry", "story", "articlebody")
OTHER_NAMES = (
    "nav", "menu", "navbar", "breadcrumb", "header", "masthead", "footer", "aside", "sidebar", "widget", "related",
    "notice", "cookie", "consent", "banner", "ad", "ads", "advert", "advertisement", "sponsor", "sponsored", "promo", "popup", "modal",
    "form", "newsletter", "subscribe", "login", "search", "comment", "comments", "reply", "share", "social",
)

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg(?=[\s/])(?:[^>\"'=/]|/(?!>)|=\s*(?:\"[^\"]*\"|'[^']*'|[^\s\"'>][^\s>]*+))*+/>|<(script|style|template|noscript|svg|iframe|object)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)|<[a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
NAME_PART = re.compile(r"[a-z]+")


class Element:
    """An open element: its tag and names, and what they and the elements around it tell about the text inside.

    ``marks`` has a bit for every hashed name from the outermost element to this one.  ``purpose`` is 1 where the names call the text
    main text, 0 where one of them calls it something else, else None.
    """

    __slots__ = ("names", "outer", "marks", "purpose")

    def __init__(self, names: tuple[str, ...], outer: Element | None = None):
        self.names, self.outer = names, outer
        self.marks = outer.marks if outer else 0
        for name in names:
            self.marks |= name_bit(name)
        self.purpose = outer.purpose if outer else None
        if self.purpose == 0 or any(name in OTHER_NAMES for name in names):
            self.purpose = 0
        elif any(name in MAIN_NAMES for name in names):
            self.purpose = 1


@lru_cache(maxsize=65_536)
def name_bit(name: str) -> int:
    return 1 << zlib.crc32(name.encode(), NAME_START) % PATH_SIZE


@dataclass
class Block:
    """A piece of text without a break, the innermost element around it and how much of it is linked."""

    text: str
    inside: Element
    linked: float


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with references decoded and white space turned to single spaces."""
    page = page or ""
    found: list[Block] = []
    page_itself = Element(())
    open_elements: list[Element] = []
    # Where the open elements of each tag stand in that list.
    places: dict[str, list[int]] = {}
    parts: list[str] = []
    linked = in_link = 0

    def end_block():
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            found.append(Block(text, open_elements[-1] if open_elements else page_itself, min(linked / len(text), 1.0)))
        parts.clear()
        linked = 0

    def close(place: int):
        while len(open_elements) > place:
            places[open_elements.pop().names[0]].pop()

    def add(text: str):
        nonlocal linked
        if text:
            parts.append(text)
            linked += len(text) if in_link else 0

    in_head = in_title = False

    def add_shown(text: str):
        """Text in the head, outside the title, begins the body."""
        nonlocal in_head
        in_head = in_head and (in_title or not text.strip())
        if not in_head:
            add(text)

    at = 0
    for match in MARKUP.finditer(page):
        add_shown(page[at : match.start()])
        at = match.end()
        tag = (match[3] or "").lower()
        if not tag:
            continue
        if in_head:
            if tag == "title":
                in_title = not match[2]
            # Other end tags mean nothing in the head.
            ends = tag in ("head", "body", "html", "br") if match[2] else tag not in HEAD_PARTS and tag not in ("head", "title")
            if in_title or not ends:
                continue
            in_head = False
        if tag == "a":
            in_link = 0 if match[2] else 1
        if tag == "br":
            parts.append(" ")
        if tag in INLINE or tag == "br":
            continue
        if tag in HIDDEN:
            end_block()
            in_head = tag == "head" and not match[2]
            continue
        end_block()
        if match[2]:
            if places.get(tag):
                close(places[tag][-1])
        elif tag not in VOID and not match[4].rstrip().endswith("/"):
            if tag in SELF_ENDING and open_elements and open_elements[-1].names[0] == tag:
                close(len(open_elements) - 1)
            names = [part for m in NAMES.finditer(match[4]) for part in NAME_PART.findall((m[1] or m[2] or m[3] or "").lower())]
            places.setdefault(tag, []).append(len(open_elements))
            open_elements.append(Element((tag, *names), open_elements[-1] if open_elements else page_itself))
    add_shown(page[at:])
    end_block()
    return found


def describe(items: list[Block]) -> np.ndarray:
    """One row for each block: hashed names of its path, hashed words and its shape."""
    out = np.zeros((len(items), WIDTH), np.float32)
    for i, block in enumerate(items):
        marks = np.frombuffer(block.inside.marks.to_bytes(PATH_SIZE // 8, "little"), np.uint8)
        out[i, :PATH_SIZE] = np.unpackbits(marks, bitorder="little")
        text = block.text
        words = text.lower().split()
        hashed = np.bincount([zlib.crc32(w.encode("utf-8", "replace")) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        out[i, PATH_SIZE : PATH_SIZE + WORD_SIZE] = np.sqrt(hashed / len(words))
        stops = sum(map(text.count, ".,;:!?"))
        out[i, -SHAPE_SIZE:] = (np.log1p(len(text)) / 8, block.linked, min(stops / len(words), 1), text[-1] in ".!?", "\N{COPYRIGHT SIGN}" in text, min(len(text) / len(words) / 20, 1))
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def lstm(x: np.ndarray, w: dict[str, np.ndarray]) -> tuple[np.ndarray, list]:
    """Run over (time, page, feature); returns the outputs and what the backward pass needs."""
    size = w["u"].shape[0]
    h = c = np.zeros((x.shape[1], size), np.float32)
    drive, outputs, saved = x @ w["w"] + w["b"], [], []
    for step in drive:
        z = step + h @ w["u"]
        gates, new = sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        put, keep, show = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        before, h_before = c, h
        c = keep * before + put * new
        squashed = np.tanh(c)
        h = show * squashed
        outputs.append(h)
        saved.append((h_before, before, put, keep, show, new, squashed))
    return np.stack(outputs) if outputs else np.zeros((0, x.shape[1], size), np.float32), saved


def lstm_slopes(x: np.ndarray, w: dict[str, np.ndarray], saved: list, d_out: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weights, by going back through time."""
    d_h = d_c = np.zeros_like(d_out[0])
    d_drive, d_u = np.zeros((*x.shape[:2], w["b"].shape[0]), np.float32), np.zeros_like(w["u"])
    for t in range(len(x) - 1, -1, -1):
        h_before, before, put, keep, show, new, squashed = saved[t]
        d_h = d_h + d_out[t]
        d_c = d_c + d_h * show * (1 - squashed**2)
        d_z = np.concatenate([d_c * new * put * (1 - put), d_c * before * keep * (1 - keep), d_h * squashed * show * (1 - show), d_c * put * (1 - new**2)], axis=1)
        d_drive[t] = d_z
        d_u += h_before.T @ d_z
        d_h, d_c = d_z @ w["u"].T, d_c * keep
    return {"w": np.tensordot(x, d_drive, ([0, 1], [0, 1])), "u": d_u, "b": d_drive.sum(axis=(0, 1))}


@dataclass
class BlockLabeller:
    """Two LSTMs, one from each end of the page, and a logistic output for each block."""

    parts: dict[str, dict[str, np.ndarray]]

    @staticmethod
    def untrained(hidden: int = 16, seed: int = 2) -> BlockLabeller:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.15).astype(np.float32)
        side = lambda: {"w": draw(WIDTH, 4 * hidden), "u": draw(hidden, 4 * hidden), "b": np.repeat(np.float32([0, 1, 0, 0]), hidden)}
        return BlockLabeller({"on": side(), "back": side(), "out": {"w": draw(2 * hidden), "b": np.zeros(1, np.float32)}})

    def run(self, pages: list[np.ndarray]) -> dict:
        """Probabilities as (time, page), with the pages padded to the longest."""
        longest = max(map(len, pages))
        x = np.zeros((longest, len(pages), WIDTH), np.float32)
        turn = np.zeros((longest, len(pages)), int)
        for k, page in enumerate(pages):
            x[: len(page), k] = page
            turn[:, k] = np.concatenate([np.arange(len(page))[::-1], np.arange(len(page), longest)])
        columns = np.arange(len(pages))
        x_back = x[turn, columns]
        on, saved_on = lstm(x, self.parts["on"])
        back, saved_back = lstm(x_back, self.parts["back"])
        both = np.concatenate([on, back[turn, columns]], axis=2)
        p = sigmoid(both @ self.parts["out"]["w"] + self.parts["out"]["b"])
        return {"x": x, "x_back": x_back, "turn": turn, "both": both, "saved_on": saved_on, "saved_back": saved_back, "p": p}

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """Probability of main text for every block; pages of like length run together."""
        out: list[np.ndarray] = [np.zeros(0)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            # At most 65,536 padded blocks at once, so the memory does not depend on the pages.
            size = min(len(order), 256)
            while size > 1 and size * len(pages[order[size - 1]]) > 65_536:
                size //= 2
            chosen, order = order[:size], order[size:]
            p = self.run([pages[i] for i in chosen])["p"]
            for k, i in enumerate(chosen):
                out[i] = p[: len(pages[i]), k]
        return out

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 900, batch: int = 24, seed: int = 4) -> None:
        rng = np.random.default_rng(seed)
        flat = [(side, name) for side, own in self.parts.items() for name in own]
        first, second = ({k: np.zeros_like(self.parts[k[0]][k[1]]) for k in flat} for _ in range(2))
        for step in range(1, steps + 1):
            chosen = rng.choice(len(pages), min(batch, len(pages)), replace=False)
            f = self.run([pages[i] for i in chosen])
            error = np.zeros_like(f["p"])
            for k, i in enumerate(chosen):
                n = len(labels[i])
                error[:n, k] = (f["p"][:n, k] - labels[i]) / (n * len(chosen))
            d_both = error[:, :, None] * self.parts["out"]["w"]
            size = d_both.shape[2] // 2
            d_back = d_both[:, :, size:][f["turn"], np.arange(len(chosen))]
            slopes = {
                "on": lstm_slopes(f["x"], self.parts["on"], f["saved_on"], d_both[:, :, :size]),
                "back": lstm_slopes(f["x_back"], self.parts["back"], f["saved_back"], d_back),
                "out": {"w": np.tensordot(error, f["both"], ([0, 1], [0, 1])), "b": error.sum(keepdims=True)[0]},
            }
            for side, name in flat:
                k, g = (side, name), slopes[side][name]
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.995 * second[k] + 0.005 * g * g
                self.parts[side][name] -= (0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.995**step)) + 1e-7)).astype(np.float32)


def renamed(items: list[Block], swap: dict[str, tuple[str, ...]]) -> list[Block]:
    """The same blocks in elements with other names; elements that blocks share stay shared."""
    made: dict[int, Element] = {}
    out = []
    for block in items:
        waiting, at = [], block.inside
        while at is not None and id(at) not in made:
            waiting.append(at)
            at = at.outer
        for element in reversed(waiting):
            names = tuple(n for name in element.names for n in swap.get(name, (name,)))
            made[id(element)] = Element(names, made[id(element.outer)] if element.outer else None)
        out.append(Block(block.text, made[id(block.inside)], block.linked))
    return out


def varied(items: list[Block], rng: np.random.Generator) -> list[Block]:
    """The same page with other names for its parts, or with none, and with added parts beside or inside the main text.

    An added part repeats texts of the page.  Some have a name such as ``comments`` or ``form``, so that prose alone does not make
    main text; others are lists, tables and quotes in the main text, so that these are not taken for menus.
    """
    swap: dict[str, tuple[str, ...]] = {}
    nameless = rng.random() < 0.1
    for name in {*MAIN_NAMES, *OTHER_NAMES}:
        own = MAIN_NAMES if name in MAIN_NAMES else OTHER_NAMES
        swap[name] = () if nameless else (name,) if rng.random() < 0.3 else ("div", str(rng.choice(own)))
    out = renamed(items, swap)
    if nameless:
        return out
    pick = lambda *names: str(rng.choice(names))
    for _ in range(rng.integers(0, 4)):
        main = [i for i, b in enumerate(out) if b.inside.purpose == 1]
        at = int(rng.choice(main)) + 1 if main and rng.random() < 0.5 else int(rng.integers(0, len(out) + 1))
        # The element around the block before, or the page's body.
        around = (out[at - 1].inside.outer if at and rng.random() < 0.6 else None) or Element(("html", "body"))
        # The element's own tag may be all that tells its purpose.
        named = (pick("div", "section", "ul"), pick(*OTHER_NAMES)) if rng.random() < 0.7 else (pick("form", "form", "aside", "nav", "header", "footer"),)
        part = Element(named, around)
        inside = Element((pick("p", "li", "div", "label"),), part)
        picked = rng.integers(0, len(items), int(rng.integers(1, 4)))
        out[at:at] = [Block(items[i].text, inside, float(rng.random() < 0.3)) for i in picked]
    for _ in range(rng.integers(0, 3)):
        main = [i for i, b in enumerate(out) if b.inside.purpose == 1]
        if not main:
            break
        at = int(rng.choice(main))
        around = out[at].inside.outer if out[at].inside.outer and out[at].inside.outer.purpose == 1 else out[at].inside
        for name in [("ul", "li"), ("ol", "li"), ("table", "tbody", "tr", "td"), ("blockquote", "p"), ("dl", "dd"), ("pre",)][rng.integers(0, 6)]:
            around = Element((name,), around)
        added = []
        for i in rng.choice(main, int(rng.integers(1, 6))):
            words = out[i].text.split()
            first = int(rng.integers(0, len(words)))
            # Whole sentences as well as short items.
            text = out[i].text if rng.random() < 0.4 else " ".join(words[first : first + int(rng.integers(1, 9))])
            added.append(Block(text, around, float(rng.random() < 0.15)))
        out[at + 1 : at + 1] = added
    return out


def learn_pages(pages: DataFrame, column: str = "html", sample: int = 600, copies: int = 6) -> BlockLabeller:
    """Train the labeller on about ``sample`` random pages whose elements name their purpose.

    Pages of under 200,000 characters are used whole, ``copies`` times with varied names.  If no page can teach, names alone do: the
    network then trains on short made-up pages of the library's own name lists.
    """
    rows = pages.select(F.col(column).alias("html")).where("html is not null")
    share = sample / max(rows.count(), 1)
    found = sorted(r["html"] for r in rows.where((F.rand(seed=8) < share) & (F.length("html") < 200_000)).limit(2 * sample).collect())
    parsed = [b for b in map(blocks, found) if b and all(x.inside.purpose is not None for x in b)]
    if not parsed:
        line = "A plain line of text, as an article has it."
        parsed = [[Block("Home", Element(("nav", "li")), 1.0), Block(line, Element(("article", "p")), 0.0), Block("Contact", Element(("footer",)), 0.0)]]
    rng = np.random.default_rng(6)
    inputs, labels = [], []
    for items in parsed:
        right = {b.text: b.inside.purpose for b in items}
        for copy in range(copies + 1):
            shown = varied(items, rng) if copy else items
            inputs.append(describe(shown))
            labels.append(np.array([right[b.text] if b.inside.purpose is None else b.inside.purpose for b in shown], np.float32))
    labeller = BlockLabeller.untrained()
    labeller.fit(inputs, labels)
    return labeller


def extract_main_text(pages: DataFrame, labeller: BlockLabeller, column: str = "html", into: str = "main_text") -> DataFrame:
    """Add the main text of each page: its blocks in page order with an empty line between them.

    A null or empty page, or one without main text, gives an empty string.  Every row stays with its
    other columns; ``into`` replaces a column of that name.
    """

    def texts_of(column_values: list) -> list[str]:
        parsed = list(map(blocks, column_values))
        chosen = labeller.label([describe(b) for b in parsed])
        return ["\n\n".join(b.text for b, p in zip(items, own, strict=True) if p >= 0.5) for items, own in zip(parsed, chosen, strict=True)]

    return pages.withColumn(into, text_udf("string", lambda: texts_of)(F.col(column)))


def main_text_report(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, base, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_pages(pages)).select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))
