"""Write texts as token ids in files that give any single id without decoding its neighbours, and read them back.

Ids are stored as directly addressable codes.  The lowest eight bits of every id stand in the first level; a bitmap
marks the ids that have more, whose next eight bits stand in the next level, and so on.  A directory of
bit counts tells how many marks lie before any place, which is the place of an id's next chunk.  So one id takes a few
look-ups, a run of ids is one slice of each level, and frequent (small) ids take nine bits.

A folder holds the table ``blocks``, one row for each run of whole documents of about a million ids, in ascending order of
document ids, and the small table ``parts`` with the ids before each of its parts.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logroll.llm.texts import pieces
from logroll.session import fresh_dir
from logroll.sources.tables import read_table

BLOCK_IDS = 1_000_000
STRETCH = 512
KNOWN_PIECES = 500_000
CHARS_AT_ONCE = 4_000_000
# Letters, after a space or none, and what follows them if that begins with an ASCII sign.
LETTERS_FIRST = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-\u024f]++)((?:[\x00-\x7f].*)?)", re.DOTALL)
BLOCKS = (
    "part int, start long, ids long, docs array<struct<doc_id: long, start: long, ids: long>>, "
    "levels array<struct<chunks: binary, more: binary, counts: binary>>"
)


def pack(ids: np.ndarray) -> list[dict]:
    """The levels of a sequence of unsigned integers."""
    levels, rest = [], ids.astype(np.uint64)
    while len(rest) or not levels:
        more = rest > 255
        marks = np.packbits(more, bitorder="little").tobytes()
        counts = np.concatenate(([0], np.cumsum(more)[STRETCH - 1 :: STRETCH])).astype("<u8")
        levels.append({"chunks": rest.astype(np.uint8).tobytes(), "more": marks, "counts": counts.tobytes()})
        rest = rest[more] >> np.uint64(8)
    return levels


class PackedIds:
    """Read access to packed integers."""

    def __init__(self, levels: list[dict]) -> None:
        self.levels = [(np.frombuffer(x["chunks"], np.uint8), x["more"], np.frombuffer(x["counts"], "<u8")) for x in levels]

    def __len__(self) -> int:
        return len(self.levels[0][0])

    @staticmethod
    def _marks_before(more: bytes, counts: np.ndarray, at: int) -> int:
        """How many of the first ``at`` integers of a level go on in the next one."""
        stretch = at // STRETCH
        rest = int.from_bytes(more[stretch * STRETCH // 8 : at // 8 + 1], "little")
        return int(counts[stretch]) + (rest & ((1 << at % STRETCH) - 1)).bit_count()

    def __getitem__(self, at: int) -> int:
        if not 0 <= at < len(self):
            raise IndexError(at)
        value = 0
        for depth, (chunks, more, counts) in enumerate(self.levels):
            value |= int(chunks[at]) << 8 * depth
            if not more[at // 8] >> at % 8 & 1:
                break
            at = self._marks_before(more, counts, at)
        return value

    def between(self, start: int, end: int) -> np.ndarray:
        """The integers from ``start`` up to ``end``."""
        values = np.zeros(max(0, end - start), np.uint64)
        places = np.arange(len(values))
        for depth, (chunks, more, counts) in enumerate(self.levels):
            if start >= end:
                break
            values[places] |= chunks[start:end].astype(np.uint64) << np.uint64(8 * depth)
            marks = np.unpackbits(np.frombuffer(more, np.uint8)[start // 8 : (end + 7) // 8], bitorder="little")
            places = places[marks[start % 8 : start % 8 + end - start].astype(bool)]
            start = self._marks_before(more, counts, start)
            end = start + len(places)
        return values


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Callable[[list[str]], list[np.ndarray]]:
    """A function from texts to their ids, by the tokenizer with this JSON definition.

    Byte-level tokenizers never join a space with what precedes it if a letter or other sign follows, nor letters with the other
    signs after them.  So their texts are cut there, and each distinct piece of the texts is encoded once.  The first pieces
    met, ``KNOWN_PIECES`` at most, are remembered for later texts, also by the next tasks of the same Python worker.
    """
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    # Spark runs one task for each core already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    coder, rules = Tokenizer.from_str(tokenizer), json.loads(tokenizer)
    before = rules.get("pre_tokenizer") or {}
    special = [t for t in rules.get("added_tokens", []) if t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s|^\w", t["content"])]
    if rules.get("normalizer") or special or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or not before.get("use_regex", True):
        return lambda texts: [np.array(x.ids, np.uint32) for x in coder.encode_batch_fast(texts, add_special_tokens=False)]

    # Letters alone need no more cutting, only the signs that the tokenizer has for their bytes.
    letter_coder = Tokenizer.from_str(json.dumps(rules | {"pre_tokenizer": None, "added_tokens": []}))
    signs = ByteLevel(add_prefix_space=False, use_regex=False)
    sign_of = {ord(c): signs.pre_tokenize_str(c)[0][0] for c in map(chr, range(32, 0x250)) if c == " " or c.isalpha()}
    cut = re.compile(r"(?= \S)")
    known: dict[str, bytes] = {}

    def ids_of(pieces: list[str]) -> list[bytes]:
        """The ids of each piece."""
        new = {piece: LETTERS_FIRST.fullmatch(piece) for piece in set(pieces).difference(known)}
        words = list({m[1] for m in new.values() if m}.difference(known))
        others = list({m[2] if m else piece for piece, m in new.items()}.difference(known))
        coded = letter_coder.encode_batch_fast([word.replace(" ", sign_of[32]) if word.isascii() else word.translate(sign_of) for word in words], add_special_tokens=False)
        coded += coder.encode_batch_fast(others, add_special_tokens=False)
        fresh = {piece: array("I", x.ids).tobytes() for piece, x in zip(words + others, coded, strict=True)}
        for piece, m in new.items():
            if m and m[2]:
                fresh[piece] = b"".join(known.get(part) or fresh[part] for part in m.groups())
        found = [known.get(piece) or fresh.get(piece, b"") for piece in pieces]
        if len(known) < KNOWN_PIECES:
            known.update(islice(fresh.items(), KNOWN_PIECES - len(known)))
        return found

    def encode(texts: list[str]) -> list[np.ndarray]:
        split = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        words, bounds = split.flatten().dictionary_encode(), split.offsets.to_numpy()
        distinct, at = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy().astype(np.int64)
        firsts, rest = bounds[:-1], np.ones(len(at), bool)
        rest[firsts] = False
        # A piece is a space and the word after it, but the first word of a text has no space.
        coded = ids_of([" " + word for word in distinct] + [distinct[i] for i in at[firsts]])
        ids, sizes = np.frombuffer(b"".join(coded), np.uint32), np.fromiter(map(len, coded), np.int64, len(coded)) // 4
        loose = np.array([not word or word[0].isspace() for word in distinct], bool)[at] & rest
        at[firsts] = len(distinct) + np.arange(len(texts))
        ends = np.concatenate(([0], np.cumsum(sizes[at])))
        places = np.arange(ends[-1]) + np.repeat((np.cumsum(sizes) - sizes)[at] - ends[:-1], sizes[at])
        found = np.split(ids[places], ends[bounds[1:-1]]) if texts else []
        # Where white space or the end follows a space, that space belongs to the piece before it.
        cuts = {int(i): cut.split(texts[i]) for i in np.unique(np.searchsorted(bounds, np.flatnonzero(loose), side="right") - 1)}
        others = iter(ids_of([piece for pieces in cuts.values() for piece in pieces]))
        for i, pieces in cuts.items():
            found[i] = np.frombuffer(b"".join(islice(others, len(pieces))), np.uint32)
        return found

    return encode


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text by the tokenizer file ``tokenizer``, with ``end_id`` after each, and write all ids in order of ``key``.

    A null text counts as empty.  Rows without a key come first, and rows with equal keys stand together.
    """
    rules = Path(tokenizer).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(BLOCKS))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, part, written = encoder(rules), TaskContext.get().partitionId(), 0
        named: list[dict] = []
        coded: list[np.ndarray] = []
        size, end = 0, np.array([end_id], np.uint32)

        def block() -> pa.RecordBatch:
            row = {"part": part, "start": written, "ids": size, "docs": named, "levels": pack(np.concatenate(coded))}
            return pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            names = iter(batch.column(0).to_pylist())
            for texts in pieces(batch.column(1).to_pylist(), CHARS_AT_ONCE):
                for ids in coder([text or "" for text in texts]):
                    named.append({"doc_id": next(names), "start": size, "ids": len(ids) + 1})
                    coded += [ids, end]
                    size += len(ids) + 1
                    if size >= BLOCK_IDS:
                        yield block()
                        written += size
                        named, coded, size = [], [], 0
        if named:
            yield block()

    spark = docs.sparkSession
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange("key", "tie").sortWithinPartitions("key", "tie").select("key", "text")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(f"{folder}/blocks")
    sizes = spark.read.parquet(f"{folder}/blocks").groupBy("part").agg(F.sum("ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.withColumn("before", F.coalesce(F.sum("ids").over(earlier), F.lit(0))).coalesce(1).write.parquet(f"{folder}/parts")


def _blocks(spark: SparkSession, folder: str) -> DataFrame:
    """All blocks, with ``start`` counted from the first id of the folder."""
    parts = spark.read.parquet(f"{folder}/parts").select("part", "before")
    return spark.read.parquet(f"{folder}/blocks").join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("before"))


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids before it) and ``tokens`` (little-endian unsigned 32-bit ids) of every document."""
    ddl = "doc_id long, start long, tokens binary"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                start, docs, levels = (column[i].as_py() for column in batch.columns)
                packed = PackedIds(levels)
                rows = [(d["doc_id"], start + d["start"], packed.between(d["start"], d["start"] + d["ids"]).astype("<u4").tobytes()) for d in docs]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)

    return _blocks(spark, folder).select("start", "docs", "levels").mapInArrow(decode, ddl)


def token_at(spark: SparkSession, folder: str, place: int) -> int:
    """The id at one place, counted from 0 over all documents; reads the one block that holds it."""
    found = _blocks(spark, folder).where((F.col("start") <= place) & (F.col("start") + F.col("ids") > place)).select("start", "levels").first()
    if found is None:
        raise IndexError(place)
    return PackedIds([x.asDict() for x in found.levels])[place - found.start]


def token_report(spark: SparkSession, base: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write the ids of all documents to a new folder and describe what its files hold for each document.

    Without a tokenizer file, the byte-level one in the folder that TOKENIZER_DIR names is used.
    """
    folder = fresh_dir(spark, "tokens")
    write_tokens(read_table(spark, base, "documents"), folder, tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id)
    return read_tokens(spark, folder).select(
        "doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))
