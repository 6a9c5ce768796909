"""Score document quality with attention over passages.

A document is a bag of passages and only the document has a label.  Every passage is
encoded from the shape of its characters and words, a gated attention network decides how much each
passage counts, and the weighted mean of the passage codes gives the document's score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logroll.llm.languages import fold
from logroll.llm.texts import text_udf
from logroll.sources.tables import read_table

PASSAGE_BYTES = 1200
# Kinds of bytes: letters, digits, white space and the marks that prose and junk use differently.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".", ",;:", "!", "?", "'\"()-", "|", "#", "$%&*+=<>@^_~`/\\[]{}"]
KIND_OF = np.full(256, len(KINDS), np.int64)
for _kind, _chars in enumerate(KINDS):
    KIND_OF[np.frombuffer(_chars.encode(), np.uint8)] = _kind
N_KINDS = len(KINDS) + 1
FEATURES = N_KINDS**2 + 3


def encode(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages and the number of the text of each; an empty text is one empty passage.

    Features are the shares of pairs of neighbouring byte kinds, the length, how much of the passage
    repeats itself, and the mean word length.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    sizes = np.array([len(d) for d in data], np.int64)
    cuts = np.maximum(-(-sizes // PASSAGE_BYTES), 1)
    owner = np.repeat(np.arange(len(data)), cuts)
    a = np.frombuffer(b"".join(data), np.uint8)
    place = np.arange(len(a)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    passage = np.repeat(np.cumsum(cuts) - cuts, sizes) + place // PASSAGE_BYTES
    kind = KIND_OF[a]
    same = passage[1:] == passage[:-1]
    pairs = (passage[:-1] * N_KINDS**2 + kind[:-1] * N_KINDS + kind[1:])[same]
    total = len(owner)
    shape = np.bincount(pairs, minlength=total * N_KINDS**2).reshape(total, -1).astype(np.float32)
    length = np.bincount(passage, minlength=total).astype(np.float32)
    # Positions whose next eight bytes have occurred before in the passage (by a small hash table).
    runs = np.zeros(total, np.float32)
    if len(a) > 8:
        h = np.zeros(len(a) - 7, np.uint64)
        for k in range(8):
            h = h * np.uint64(0x100000001B3) + a[k : len(a) - 7 + k]
        slots = passage[: len(h)] * 4096 + ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(52)).astype(np.int64)
        used = np.zeros(total * 4096, bool)
        used[slots] = True
        runs = 1 - used.reshape(total, -1).sum(axis=1) / np.maximum(length, 1)
    spaces = shape.reshape(total, N_KINDS, N_KINDS)[:, :, 3:5].sum(axis=(1, 2))
    extra = np.stack([np.log1p(length) / 8, runs, np.minimum(length / (spaces + 1), 30) / 30], axis=1)
    return np.concatenate([np.sqrt(shape / np.maximum(length, 1)[:, None]), extra], axis=1).astype(np.float32), owner


@dataclass
class AttentionModel:
    """``encoder`` makes passage codes, ``tanh`` and ``gate`` with ``focus`` their attention, ``out`` the score."""

    parts: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, owner: np.ndarray, bags: int) -> dict[str, np.ndarray]:
        p = self.parts
        h = np.maximum(x @ p["encoder"] + p["encoder_bias"], 0)
        v, u = np.tanh(h @ p["tanh"]), 1 / (1 + np.exp(-h @ p["gate"]))
        raw = (v * u) @ p["focus"]
        top = np.full(bags, -np.inf, np.float32)
        np.maximum.at(top, owner, raw)
        weight = np.exp(raw - top[owner])
        weight /= np.bincount(owner, weight, bags)[owner]
        starts = np.searchsorted(owner, np.arange(bags))
        bag = np.add.reduceat(weight[:, None] * h, starts, axis=0)
        score = 1 / (1 + np.exp(-np.clip(bag @ p["out"] + p["out_bias"], -30, 30)))
        return {"h": h, "v": v, "u": u, "weight": weight, "bag": bag, "score": score}

    def scores(self, texts: list) -> list[float]:
        if not texts:
            return []
        x, owner = encode(texts)
        return self.forward(x, owner, len(texts))["score"].astype(float).tolist()


def fit(x: np.ndarray, owner: np.ndarray, labels: np.ndarray, hidden: int = 24, attention: int = 12, steps: int = 4000, batch: int = 64, seed: int = 5) -> AttentionModel:
    """Train by back-propagation through the attention (Adam over batches of documents)."""
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    p = {"encoder": draw(FEATURES, hidden) * 3, "encoder_bias": np.zeros(hidden, np.float32), "tanh": draw(hidden, attention), "gate": draw(hidden, attention), "focus": draw(attention), "out": draw(hidden), "out_bias": np.zeros(1, np.float32)}
    model = AttentionModel(p)
    if not len(labels):
        return AttentionModel({k: v * 0 for k, v in p.items()})
    first, second, step = {k: v * 0 for k, v in p.items()}, {k: v * 0 for k, v in p.items()}, 0
    starts, counts = np.searchsorted(owner, np.arange(len(labels))), np.bincount(owner, minlength=len(labels))
    for _ in range(-(-steps * batch // len(labels))):
        order = rng.permutation(len(labels))
        for chosen in (order[i : i + batch] for i in range(0, len(order), batch)):
            size = counts[chosen]
            own = np.repeat(np.arange(len(chosen)), size)
            rows = np.repeat(starts[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
            f = model.forward(x[rows], own, len(chosen))
            error = (f["score"] - labels[chosen]).astype(np.float32) / len(chosen)
            d_bag = error[:, None] * p["out"]
            d_weight = (d_bag[own] * f["h"]).sum(axis=1)
            d_raw = f["weight"] * (d_weight - np.bincount(own, f["weight"] * d_weight, len(chosen))[own])
            d_gated = d_raw[:, None] * p["focus"]
            d_v, d_u = d_gated * f["u"] * (1 - f["v"] ** 2), d_gated * f["v"] * f["u"] * (1 - f["u"])
            d_h = (f["weight"][:, None] * d_bag[own] + d_v @ p["tanh"].T + d_u @ p["gate"].T) * (f["h"] > 0)
            grads = {"encoder": x[rows].T @ d_h, "encoder_bias": d_h.sum(axis=0), "tanh": f["h"].T @ d_v, "gate": f["h"].T @ d_u, "focus": (f["v"] * f["u"]).T @ d_raw, "out": f["bag"].T @ error, "out_bias": error.sum(keepdims=True)}
            step += 1
            for k, g in grads.items():
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.999 * second[k] + 0.001 * g * g
                p[k] -= (0.003 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", sample: int = 6000) -> AttentionModel:
    """Learn from texts labelled 0 or 1, by at most about ``sample`` random rows of ``labels``.

    Rows with a null key, text or label teach nothing; without any row every text scores one half.
    The chosen labels, at most twice ``sample``, go to the texts, so no text is shuffled, and
    the driver receives passage features only.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).alias("label")).where("key is not null and label is not null")
    share = sample / max(known.count(), 1)
    chosen = (known.where(F.rand(seed=3) < share) if share < 1 else known).limit(2 * sample)

    def make():
        return lambda texts: [encode([t])[0].astype(np.float16).tobytes() for t in texts]

    taught = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).where("text is not null").join(F.broadcast(chosen), "key").limit(2 * sample)
    bags = taught.select("label", text_udf("binary", make)(F.col("text")).alias("x")).collect()
    parts = [np.frombuffer(r["x"], np.float16).reshape(-1, FEATURES) for r in bags]
    x = np.concatenate(parts).astype(np.float32) if parts else np.zeros((0, FEATURES), np.float32)
    return fit(x, np.repeat(np.arange(len(parts)), [len(b) for b in parts]), np.array([r["label"] for r in bags], np.float32))


def score_quality(docs: DataFrame, model: AttentionModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """Add the probability (0 to 1) that a text is of good quality, from its whole text alone.

    A null text scores as an empty one.  Every row stays with its other columns;
    ``into`` replaces a column of that name.
    """
    return docs.withColumn(into, text_udf("double", lambda: model.scores)(F.col(text)))


def quality_report(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, with a fifth of them held out of training."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    model = learn_quality(docs, labels.where(fold("doc_id", 5) != 0))
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.3).cast("int").alias("predicted"),
    )
