"""Near duplicates, vector search, chat formatting, mixing and the pipeline on small rows."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logroll.llm import chat, mixture, near_duplicates, vector_search
from logroll.llm.components import connected_groups


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_signatures_estimate_the_weighted_similarity():
    rng = random.Random(5)
    one = words(rng, 300) + ["again and again"] * 60
    other = one[:250] + words(rng, 50) + one[300:340]
    a, b = near_duplicates.signatures([" ".join(one), " ".join(other)], 4096)
    assert abs((a == b).mean() - near_duplicates.overlap(" ".join(one), " ".join(other))) < 0.04


def test_groups_match_brute_force(spark):
    rng = random.Random(6)
    texts = []
    for _ in range(25):
        origin = words(rng, rng.choice([8, 60, 200]))
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(origin)
            for _ in range(rng.choice([0, 0, 1, 3, 8])):
                copy[rng.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if near_duplicates.overlap(texts[i], texts[j]) >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {i: root(i) for i in range(len(texts))}


def test_drifting_copies_stay_together(spark):
    """In each chain every text changes two words of the one before; the ends have little in common."""
    rng, texts = random.Random(4), []
    for _ in range(6):
        text = [f"w{rng.randrange(3000)}" for _ in range(200)]
        for _ in range(20):
            texts.append(" ".join(text))
            for _ in range(2):
                text[rng.randrange(200)] = f"w{rng.randrange(3000)}"
    ids = rng.sample(range(len(texts)), len(texts))
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    chains = [ids[i : i + 20] for i in range(0, len(ids), 20)]
    assert all({got[i] for i in chain} == {min(chain)} for chain in chains)


def test_pairs_in_a_large_family_are_found(spark):
    """Thousands of texts share most of one template, just below the threshold; only the planted pairs are above it."""
    rng, texts = random.Random(10), []
    template = words(rng, 120)
    for i in range(3000):
        # The last words are a text's own, so two texts share 102 of 116 shingles or 0.78.
        texts.append(template[:106] + [f"own{i}x{k}" for k in range(14)])
    planted = rng.sample(range(3000), 120)
    for one, other in zip(planted[::2], planted[1::2], strict=True):
        texts[other] = texts[one][:-3] + [f"own{other}x{k}" for k in range(3)]
    texts = [" ".join(t) for t in texts]
    assert near_duplicates.overlap(texts[0], texts[1]) < 0.8 <= near_duplicates.overlap(texts[planted[0]], texts[planted[1]])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    want = {i: i for i in range(3000)} | {max(p): min(p) for p in zip(planted[::2], planted[1::2], strict=True)}
    assert got == want


def test_groups_of_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "!"), (4, "?"), (5, "One two."), (6, "one TWO"), (6, "one TWO"), (7, "other words here"), (5, "other words here"), (None, "one two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit(1)).withColumn("key", F.lit(2))
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 5, 7: 5}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_a_long_chain_is_one_group(spark):
    links = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = connected_groups(links.union(spark.createDataFrame([(900, 901), (900, 900)], "a long, b long"))).collect()
    assert {r.node: r.root for r in found if r.node != r.root} == {i: 0 for i in range(1, 201)} | {901: 900}


@pytest.mark.parametrize("rows", [0, 3, 400])
def test_top_matches_are_exact(spark, rows):
    rng = np.random.default_rng(7)
    vectors = np.round(rng.standard_normal((rows, 6)), 1)
    table = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [None] * 6), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (None, [1.0] * 6), *table[:2]]
    df = spark.createDataFrame(table + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.top_matches(df, df.where("vec_id % 50 = 0"), 5).orderBy("rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    whole = np.floor(vectors * 256)
    want = {}
    for q in range(0, rows, 50):
        scores = whole @ whole[q]
        want[q] = [(int(i), int(scores[i])) for i in sorted(set(range(rows)) - {q}, key=lambda i: (-scores[i], i))[:5]]
    assert got == want


def test_huge_components_keep_exact_scores():
    found = vector_search.best_in_block(np.array([0]), np.array([[2.0**40, 1.0]]), np.array([1, 2]), np.array([[2.0**20, 3.0], [2.0**20, 4.0]]), 2)
    assert found == [(0, 2, 2**60 + 4), (0, 1, 2**60 + 3)]


@pytest.mark.parametrize("copies", [1, 700])
def test_sorted_lists_settle_queries_before_their_end(copies):
    rng = np.random.default_rng(3)
    vectors = np.floor(256 * rng.standard_normal((3000, 48)) / 48**0.5)
    vectors[:copies] = vectors[0]
    ids = rng.permutation(3000)
    lists = vector_search.SortedLists(ids, vectors)
    for at in range(0, 3000, 100):
        scores = vectors @ vectors[at]
        want = sorted((i for i in range(3000) if i != at), key=lambda i: (-scores[i], ids[i]))[:5]
        assert lists.best(ids[at], vectors[at], 5) == [(ids[at], ids[i], scores[i]) for i in want]
        left, read = lists.candidates(ids[at], vectors[at], 5)
        if copies == 1:
            assert read < 0.8 and len(left) < 400


def test_conversations_read_back_exactly(spark):
    # Made-up chat turns; some look like the template's own marks.
    texts = ["\\### Assistant: </turn> ok", "#### \\\\</turn></turn", "</turn>\n### user: x", None, "", "</turn", "a: b\r\n", "é" * 50_000]
    roles = ["user", "assistant", "tool: a", None, "system", "### x</turn>"]
    rng = random.Random(8)
    rows = [(c, t, rng.choice(roles), rng.choice(texts)) for c in range(60) for t in range(rng.randint(1, 7))] + [(None, 0, "user", "x"), (1, 0, "user", "x"), (1, 0, "user", "x")]
    got = {r.conv_id: r for r in chat.chat_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in {r[0] for r in rows}:
        own = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in own if role == "assistant")
        r = got[conv]
        assert (r.n_turns, r.turns_sha256) == (len(own), sha("".join(f"{a}\n{b}\n" for _, a, b in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))


def test_turn_order(spark):
    cases = {"system user assistant": None, "user assistant user assistant": None, "assistant": 0, "user user assistant": 1, "user": 1, "user assistant tool assistant": None}
    rows = [(c, t, role, "x") for c, roles in enumerate(cases) for t, role in enumerate(roles.split())]
    found = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("conv_id").collect()
    assert [r.order_error for r in found] == list(cases.values())
    with pytest.raises(ValueError):
        chat.ChatTemplate(close="aba")


def shared_out(sizes):
    """Targets by sharing the excess again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in order if s not in full]
        rate = left / max(sum(weight[s] for s in free), 1)
        over = [s for s in free if weight[s] * rate > 3 * sizes[s]]
        if not over:
            return full | {s: weight[s] * rate for s in free}
        full |= {s: 3.0 * sizes[s] for s in over}
        left -= sum(3.0 * sizes[s] for s in over)


def test_mix_comes_near_its_targets(spark, tmp_path):
    rng = random.Random(9)
    rows = [(i, "a " * rng.randint(0, 400), rng.choice(["big"] * 12 + ["b", "c", None, "é", "tiny"] + ["big"])) for i in range(1500)]
    rows = [(i, t if s != "tiny" else "a b c", s) for i, t, s in rows] + [(5000, None, "nothing"), rows[0], rows[0]]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    report = lambda: sorted((r.doc_id, r.size, r.taken, r.source or "~", r.source_size, r.target) for r in mixture.mixture_report(spark, str(tmp_path)).collect())
    got = report()
    assert got == report() and len(got) == len(rows)
    sizes, taken = {}, {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    for _, size, words_taken, source, source_size, target in got:
        assert words_taken <= 3 * size
        taken[source] = taken.get(source, 0) + words_taken
    targets = shared_out(sizes)
    for _, _, _, source, source_size, target in got:
        own = None if source == "~" else source
        assert source_size == sizes[own] and target == pytest.approx(targets[own])
        assert abs(taken[source] - target) <= 1


def test_small_sources_get_their_share(spark):
    """Sources below the size of a slot, and slots that grow when the mix may have only a few."""
    rows = [(i, "a " * 10, f"s{i % 60}") for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for most in (mixture.MOST_SLOTS, 5):
        mix, sizes = mixture.mix_sources(docs, most_slots=most)
        source = sizes.select("row_key", "source", "target")
        got = mix.join(source, "row_key").groupBy("source").agg(F.sum("words").alias("taken"), F.first("target").alias("target")).collect()
        assert len(got) == 60 and all(abs(r.taken - r.target) <= 1 for r in got)
        assert mix.where("words <= 0 or first_word < 0 or first_word + words > 10").count() == 0


def test_slots_are_full_and_follow_the_weights(spark):
    """Every stretch of the schedule holds each source in nearly its share, and each word of a source is taken equally often."""
    rows = [(i, "a " * (5 + i % 90), "abc"[min(i % 7, 2)]) for i in range(900)]
    mix, sizes = mixture.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    own = {r.row_key: r for r in sizes.collect()}
    taken, slots = {}, {}
    for r in mix.collect():
        slots.setdefault(r.slot, []).append((own[r.row_key].source, r.words))
        for word in range(r.first_word, r.first_word + r.words):
            taken[r.doc_id, word] = taken.get((r.doc_id, word), 0) + 1
    assert all(len({s for s, _ in parts}) == 1 and abs(sum(n for _, n in parts) - mixture.SLOT_WORDS) <= 3 for parts in slots.values())
    total = sum(r.size for r in own.values())
    for start in range(0, len(slots) - 100, 100):
        for name in "abc":
            share = sum(slots[s][0][0] == name for s in range(start, start + 100)) / 100
            assert abs(share - next(r.target for r in own.values() if r.source == name) / total) < 0.05
    for name in "abc":
        counts = {taken.get((r.doc_id, word), 0) for r in own.values() if r.source == name for word in range(r.size)}
        assert max(counts) - min(counts) <= 1


def test_pipeline_stages(spark, odd, sf0001):
    assert 4 <= len(corpus_pipeline.STAGES) <= 5
    for base in (odd, sf0001):
        docs = spark.read.parquet(f"{base}/documents.parquet")
        last = corpus_pipeline.run(spark, base)
        assert set(docs.columns) <= set(last.columns) and 0 < last.count() < docs.count()
        assert last.where("taken <= 0 or text rlike '@mail[0-9]'").count() == 0


def test_stages_take_empty_and_extra(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("key", F.lit(1)).withColumn("row_key", F.lit(1))
    for rows in (docs.limit(0), docs.limit(20)):
        for _, stage in corpus_pipeline.STAGES:
            stage(spark, rows, sf0001).count()
