"""Periodic runs, spelling variants and token files on small rows, against brute force and plain encoding."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from logroll.llm import repeats, spelling, token_files

LONG = "lorem ipsum " * 40_000
TEXTS = [None, "", " \n ", "one", LONG, "a b c d", "a b c d"]


def frame(spark, texts):
    """Rows with a column whose name an operator could want to use itself."""
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, word string")


def plain_runs(words, least, times):
    """Compare every word with the one each possible period before it."""
    found = []
    for p in range(1, len(words) // times + 1):
        equal = [i >= p and words[i] == words[i - p] for i in range(len(words))] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i - p
            elif not same and start is not None:
                shorter = any(all(words[k] == words[k - q] for k in range(start + q, i)) for q in range(1, p))
                if i - start >= max(least, times * p) and not shorter:
                    found.append((start, i - start, p))
                start = None
    return sorted(found)


@pytest.mark.parametrize(("least", "times"), [(24, 3), (6, 3), (4, 2)])
def test_runs_match_a_plain_search(least, times):
    rng = random.Random(1)
    for _ in range(1500):
        words = rng.choices(range(rng.choice([1, 2, 4])), k=rng.randrange(70))
        if words and rng.random() < 0.6:
            a = rng.randrange(len(words))
            p = 1 + (len(words) - a) // rng.randint(2, 9)
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        assert repeats.runs_of(words, least, times) == plain_runs(words, least, times)


def test_runs_of_odd_texts(spark):
    loop = "start " + "x y z " * 20 + "end"
    rows = {r.doc_id: r for r in repeats.find_runs(frame(spark, [*TEXTS, loop])).collect()}
    assert len(rows) == 8 and all(r.word == "mine" for r in rows.values())
    assert [rows[i].repeats.words for i in range(4)] == [0, 0, 0, 1] and [rows[i].repeats.kept for i in range(4)] == ["", "", "", "one"]
    assert rows[4].repeats.kept == "lorem ipsum" and rows[4].repeats.runs[0].asDict() == {"start": 0, "length": 80_000, "period": 2}
    assert rows[7].repeats.kept == "start x y z end" and [tuple(r) for r in rows[7].repeats.runs] == [(1, 60, 3)]
    assert repeats.repeat_report(frame(spark, [])).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    text = "p q r s t u v w " * 4 + "- " + "a b " * 15 + "! " + "c d " * 15
    row = repeats.repeat_report(frame(spark, [text, None])).orderBy("doc_id").collect()
    assert (row[0].n_runs, row[0].start, row[0].length, row[0].period, row[0].exponent_milli) == (3, 33, 30, 2, 15_000)
    assert row[1].n_runs == 0 and row[1].start is None and row[1].runs_sha256 == row[1].collapsed_sha256 is not None


def edits(word, letters):
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    near = {a + b[1:] for a, b in cuts if b} | {a + x + b for a, b in cuts for x in letters} | {a + x + b[1:] for a, b in cuts if b for x in letters}
    return near - {word}


def test_spellings_match_all_edits(spark):
    rng = random.Random(2)
    texts = [" ".join("".join(rng.choices("aAbé", k=rng.randint(2, 5))) for _ in range(int(1.5 ** rng.randrange(18)))) for _ in range(60)]
    texts += ["abab " * 3000, "ababa " * 250, "ababab " * 20, "abababb " * 2, None, "", "12 !?"]
    words = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall(r"[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in words.items() if len(w) >= 3 and n >= 2}
    found = spelling.spelling_forms(spelling.count_words(frame(spark, texts), letters=3), factor=3).collect()
    assert len(found) == len(words)
    near = {w: [x for x in edits(w, "abé") if x in words] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 3 * words[w] else None for w, b in best.items()}
    assert any(form[form[w]] for w in words if form[w])
    for r in found:
        root = r.word
        while form[root]:
            root = form[root]
        assert tuple(r) == (r.word, form[r.word], root, words[r.word], len(near[r.word]), words.get(form[r.word]))


def test_spellings_of_no_words(spark):
    assert spelling.spelling_report(frame(spark, [])).count() == 0
    assert spelling.spelling_report(frame(spark, [None, "", "short words"])).count() == 0


@pytest.mark.parametrize("size", [0, 1, 511, 512, 513, 3000])
def test_packed_ids_read_anywhere(size):
    rng = random.Random(size)
    ids = [rng.choice([0, 255, 256, 70_000, 2**40]) for _ in range(size)]
    packed = token_files.PackedIds(token_files.pack(np.array(ids, np.uint64)))
    assert [packed[i] for i in range(len(packed))] == ids
    for _ in range(40):
        a, b = sorted(rng.choices(range(size + 1), k=2))
        assert packed.between(a, b).tolist() == ids[a:b]


@pytest.fixture(scope="module")
def tokenizer():
    return f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"


@pytest.mark.parametrize("name", ["byte_bpe_50k", "word_bpe_49k"])
def test_pieces_encode_like_whole_texts(name):
    from tokenizers import Tokenizer

    path, rng = f"{os.environ['TOKENIZER_DIR']}/{name}.json", random.Random(4)
    plain = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as rules:
        encode = token_files.encoder(rules.read())
    signs = [" ", "  ", "\n", "\t", "a", "Bc", "é", "'s", "'", "9", "!", ",", ".", "\x1c", "\x85", "　", "​", "中", "<|endoftext|>"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(3000)]
    for some in (texts[:2000], texts[1000:], []):
        for text, ids in zip(some, encode(some), strict=True):
            assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_letters_are_cut_off_only_before_ascii_signs(tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    with open(tokenizer, encoding="utf-8") as rules:
        encode = token_files.encoder(rules.read())
    texts = ["caféжук", "don't can't's", " naïve.\nNext", "a\u0301b", "x<|endoftext|>y z", "été  été ", "ŒUVRE×2 œuvre", "abc１２"]
    for text, ids in zip(texts, encode(texts), strict=True):
        assert ids.tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    assert token_files.LETTERS_FIRST.fullmatch(" word.\nNext").groups() == (" word", ".\nNext")
    assert token_files.LETTERS_FIRST.fullmatch("caféж") is None


def test_token_files_read_back(spark, tmp_path, tokenizer):
    from tokenizers import Tokenizer

    plain, texts = Tokenizer.from_file(tokenizer), [*TEXTS, *(f"text {i} of many" for i in range(300))]
    docs = frame(spark, texts).orderBy("text")
    token_files.write_tokens(docs, f"{tmp_path}/ids", tokenizer, end_id=2)
    rows = {r.doc_id: r for r in token_files.read_tokens(spark, f"{tmp_path}/ids").collect()}
    every: list[int] = []
    for i, text in enumerate(texts):
        own = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        assert rows[i].start == len(every) and np.frombuffer(rows[i].tokens, "<u4").tolist() == own
        every += own
    for place in (0, 5, len(every) // 2, len(every) - 1):
        assert token_files.token_at(spark, f"{tmp_path}/ids", place) == every[place]
    with pytest.raises(IndexError):
        token_files.token_at(spark, f"{tmp_path}/ids", len(every))


def test_token_files_of_no_rows_and_of_missing_ids(spark, tmp_path, tokenizer):
    token_files.write_tokens(frame(spark, []), f"{tmp_path}/none", tokenizer, end_id=2)
    assert token_files.read_tokens(spark, f"{tmp_path}/none").count() == 0
    docs = spark.createDataFrame([(None, "b"), (7, "a"), (7, "a"), (None, None)], "doc_id long, text string")
    token_files.write_tokens(docs, f"{tmp_path}/odd", tokenizer, end_id=2)
    rows = token_files.read_tokens(spark, f"{tmp_path}/odd").orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, None, 7, 7] and zlib.crc32(rows[2].tokens) == zlib.crc32(rows[3].tokens)
