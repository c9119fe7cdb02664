"""Pack tokenised documents into as few sequences of a fixed length as possible.

Every partition packs its own pieces best-fit, largest first. Nearly all of its
bins end up full. The emptiest of the others go up a tree of partitions. At each
node the bins of its children are opened and their pieces packed best-fit again.
Whole bins as items would leave more sequences: two that are over half full
never fit together.

A node passes up a bounded number of bins, so no task grows with the corpus.
Those that it keeps are the fullest, which have the least room for others.
"""

from __future__ import annotations

import itertools
import os
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.text import read_table, stored

LENGTH = 2048
END_OF_TEXT = 0
FAN_IN = 8
# Underfull bins that a node passes up at most.
OPEN_BINS = 1000
# A task packs its pieces in groups of this many, so that its memory is bounded.
GROUP_PIECES = 1_000_000
BATCH_CHARS = 1 << 22
# A bin's number starts with the level and the node that made it.
LEVEL_BITS, NODE_BITS = 58, 34
MOST_WORDS = 600_000
# Letters that lower-casing maps one to one, and at most one mark after them.
PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit numbers.

    A tokenizer that drops white space encodes each word by itself, so every
    distinct word is encoded once and remembered. With any other tokenizer
    texts are encoded whole.
    """

    def __init__(self, path: str, most_words: int = MOST_WORDS):
        # One task has one core; the library would start a thread for each core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.most_words = most_words
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        first, second, spaced = self.encode(["a", "b", " a \n b "])
        self.by_word = first + second == spaced

    def encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_letters(self, words: list[str]) -> list[bytes]:
        """Ids of words of letters, encoded as one text and cut after each token that ends a word."""
        raw = self.encode([" ".join(words)])[0]
        cuts = (np.flatnonzero(self.ends[np.frombuffer(raw, "<u4")]) + 1) * 4
        if len(cuts) != len(words):
            return self.encode(words)
        return [raw[a:b] for a, b in zip([0, *cuts[:-1]], cuts)]

    def learn(self, words: set[str]) -> None:
        if len(self.words) > self.most_words:
            self.words.clear()
        new = [w for w in words if w not in self.words]
        plain, other = {}, []
        for word in new:
            if found := PLAIN_WORD.fullmatch(word):
                plain[word] = found[1].lower(), found[2]
            else:
                other.append(word)
        self.words.update(zip(other, self.encode(other)))
        letters = list({core for core, _ in plain.values()} - self.words.keys())
        for start in range(0, len(letters), 10_000):
            part = letters[start:start + 10_000]
            self.words.update(zip(part, self.encode_letters(part)))
        marks = dict(zip(["", ".", ","], [b"", *self.encode([".", ","])]))
        for word, (core, mark) in plain.items():
            self.words[word] = self.words[core] + marks[mark]

    def batch(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            return self.encode(texts)
        split = [text.replace("\n", " ").split(" ") for text in texts]
        self.learn(set().union(*split))
        get = self.words.__getitem__
        return [b"".join(map(get, words)) for words in split]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process, which keeps its words from task to task."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def best_fit(sizes: Iterable[int], length: int = LENGTH) -> tuple[list[int], list[int], list[int]]:
    """Put items, largest first, into the fullest bin that has room: bin and offset of each, and the bins' fills."""
    sizes = list(sizes)
    bins, offsets, fills = [0] * len(sizes), [0] * len(sizes), []
    by_room: list[list[int]] = [[] for _ in range(length + 1)]
    rooms = 0  # bit r is set if a bin has room for r more tokens
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        size = sizes[item]
        if fitting := rooms >> size:
            room = (fitting & -fitting).bit_length() - 1 + size
            number = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, number = length, len(fills)
            fills.append(0)
        bins[item], offsets[item] = number, fills[number]
        fills[number] += size
        if room := room - size:
            by_room[room].append(number)
            rooms |= 1 << room
    return bins, offsets, fills


def open_bins(fills: list[int], length: int = LENGTH) -> set[int]:
    """The bins that a node passes up: the emptiest underfull ones."""
    under = [i for i, fill in enumerate(fills) if fill < length]
    return set(sorted(under, key=fills.__getitem__)[:OPEN_BINS])


def encoded(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[tuple]:
    """Key and ids of every text; as many texts are encoded at once as have about ``BATCH_CHARS`` characters."""
    encode = encoder(path).batch
    keys, texts, chars = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist()):
            keys.append(key)
            texts.append(text or "")
            chars += len(texts[-1])
            if chars >= BATCH_CHARS:
                yield from zip(keys, encode(texts))
                keys, texts, chars = [], [], 0
    yield from zip(keys, encode(texts))


def packed_pieces(docs: DataFrame, key: str, text: str, path: str, length: int, keep_ids: bool) -> DataFrame:
    """Every piece with its bin and offset in its own partition, and whether the bin is passed ``up``."""
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def place(pieces: list[tuple], first: int, schema: pa.Schema) -> tuple[pa.RecordBatch, int]:
        bins, offsets, fills = best_fit([p[3] for p in pieces], length)
        up = open_bins(fills, length)
        columns = [*zip(*pieces), [first + b for b in bins], offsets, [b in up for b in bins]]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema), len(fills)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, pieces = TaskContext.get().partitionId() << NODE_BITS, []
        head = next(batches, None)
        if head is None:
            return
        kind = [("key", head.schema.field("key").type), ("piece", pa.int32()), ("start", pa.int64()),
                ("length", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.binary())] * keep_ids
        schema = pa.schema(kind + [("bin", pa.int64()), ("offset", pa.int64()), ("up", pa.bool_())])
        for name, ids in encoded(itertools.chain([head], batches), path):
            ids += end
            for number, start in enumerate(range(0, len(ids), 4 * length)):
                part = ids[start:start + 4 * length]
                pieces.append((name, number, start // 4, len(part) // 4, zlib.crc32(part)) + (part,) * keep_ids)
            if len(pieces) >= GROUP_PIECES:
                done, n = place(pieces, first, schema)
                yield done
                first, pieces = first + n, []
        if pieces:
            yield place(pieces, first, schema)[0]

    rows = docs.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"))
    return rows.mapInArrow(pack, f"key {rows.schema['key'].dataType.simpleString()}, piece int, start bigint, length bigint, "
                           f"ids_crc32 bigint, {'ids binary, ' if keep_ids else ''}`bin` bigint, offset bigint, up boolean")


def merge_bins(pieces: DataFrame, length: int) -> DataFrame:
    """Pack the pieces of open bins anew up the tree: where each goes, as (bin, offset, sequence, place)."""
    def merge(items: pd.DataFrame) -> pd.DataFrame:
        bins, places, fills = best_fit(items["length"].tolist(), length)
        up = open_bins(fills, length)
        first = (items["level"].iloc[0] << LEVEL_BITS) + (items["node"].iloc[0] << NODE_BITS)
        return items.assign(sequence=[first + b for b in bins], place=places, up=[b in up for b in bins])

    rising = pieces.select(F.lit(0).cast("long").alias("level"), F.shiftright("bin", NODE_BITS).alias("node"), "bin", "offset",
                           "length", F.col("bin").alias("sequence"), F.col("offset").alias("place"), F.lit(True).alias("up"))
    nodes = rising.agg(F.max("node")).first()[0] or 0
    final = rising.filter(~F.col("up"))
    while nodes:
        nodes //= FAN_IN
        parents = rising.withColumns({"level": F.col("level") + 1, "node": F.floor(F.col("node") / FAN_IN)})
        merged = stored(parents.groupBy("node").applyInPandas(merge, parents.schema))
        final, rising = final.union(merged.filter(~F.col("up"))), merged.filter("up")
    return final.union(rising).select("bin", "offset", "sequence", "place")


def pack_documents(docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text",
                   length: int = LENGTH, keep_ids: bool = False) -> DataFrame:
    """The place of every piece of every document: key, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and an end mark, id 0; a null text has the end
    mark only. Documents of more than ``length`` ids are cut into pieces of
    ``length``, the last of which may be shorter; others stay whole. Repeated
    rows are packed one by one. ``keep_ids`` adds each piece's ``ids`` as
    little-endian unsigned 32-bit numbers, which ``sequences`` puts together.
    """
    pieces = stored(packed_pieces(docs, key, text, tokenizer_path, length, keep_ids))
    opened = pieces.filter("up")
    columns = [F.col("key").alias(key), "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
    moved = opened.join(merge_bins(opened, length), ["bin", "offset"]) \
        .select(*columns, F.col("sequence").alias("sequence_id"), F.col("place").alias("offset"))
    return pieces.filter(~F.col("up")).select(*columns, F.col("bin").alias("sequence_id"), "offset").union(moved)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences, as sequence_id and the ``ids`` of its pieces in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda all_ids, part: F.concat(all_ids, part["ids"])).alias("ids"))


def document_packing(spark: SparkSession, base_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Where every document lies in the packed training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path or default_tokenizer())
