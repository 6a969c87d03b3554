"""Packing tokenized documents into fixed-length training sequences.

Documents are tokenized and cut into pieces of at most one sequence.  Pieces
are dealt into blocks; each block is packed in the order in which its pieces
come, each into the fullest bin with room, and then improved by local search:
documents move or are exchanged between bins that still have
room, always towards the fuller bin, so that the sum of squared fills grows
and the emptiest bins dissolve.  The pieces of all bins that still have room
are dealt out again, to meet those of other blocks, as long as that saves bins.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from umzug.llm.bytewords import Texts, slices, words
from umzug.llm.stored import small, stored
from umzug.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: Id written after the last token of every document.
END_ID = 1
#: Pieces that one task packs together, and how many sequences they fill at least: short pieces come in larger blocks.
BLOCK_PIECES, BLOCK_SEQUENCES = 2000, 16
#: Sequences with a larger share of free room are packed again together with those of other blocks.
FREE_ROOM = 1 / 256
#: Tokens after which a task passes on the ids it has, so that it never holds those of many long texts.
BATCH_TOKENS = 1 << 19
#: Distinct words whose ids a task remembers, at about 40 bytes each, and parts of words, which take more.
KNOWN_WORDS, KNOWN_PARTS = 400_000, 30_000
#: Printable ASCII and accented Latin letters: one character each in every normal form and letter case.
PLAIN_WORD = re.compile("[!-~À-ÖØ-öø-ÿ]*")


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, each distinct word once.

    Words are told apart by 64-bit hashes.  The ids of a batch are gathered
    from the ids of its distinct words with array operations.
    """

    def __init__(self, spec: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.encode_special_tokens = True  # marker strings inside a text stay ordinary text
        # The tokenizer splits by the pattern in its own file and encodes every match by itself.
        splitter = json.loads(spec)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        letters, digits = "a-zß-öø-ÿ", "0-9"  # what the classes hold within plain lower-case words
        self.split = re.compile(splitter.replace("[\\p{L}]", f"[{letters}]").replace("\\p{L}", letters)
                                .replace("\\p{N}", digits)).findall
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_names = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(33, 256)}
        self.parts: dict[str, list[int]] = {}  # ids of the matches within words of several
        self.forget()

    def forget(self) -> None:
        # Known words in the order of their hashes: where the ids of each begin, and how many it has.
        self.hashes, self.begins, self.sizes = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def word_ids(self, word: str) -> list[int]:
        if not PLAIN_WORD.fullmatch(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        parts = self.split(word.lower())
        if len(parts) == 1:
            return self.part_ids(parts[0])
        if len(self.parts) > KNOWN_PARTS:
            self.parts = {}
        ids = []
        for part in parts:
            if part not in self.parts:
                self.parts[part] = self.part_ids(part)
            ids += self.parts[part]
        return ids

    def part_ids(self, part: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(part.translate(self.byte_names))]

    def learn(self, hashes: np.ndarray, words: Iterator[str]) -> None:
        """Remember the ids of new words, which come in the order of their hashes."""
        ids = [self.word_ids(word) for word in words]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(ids), np.uint32, sizes.sum())])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.begins, self.sizes = (
            np.insert(old, at, new) for old, new in ((self.hashes, hashes), (self.begins, begins), (self.sizes, sizes)))

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin (and the last one's end)."""
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        starts, ends, hashes, first = words(texts, separators=(10, 32))
        distinct, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        new = place == len(self.hashes)
        new[~new] = self.hashes[place[~new]] != distinct[~new]
        data, spans = texts.data.tobytes(), zip(starts[at[new]].tolist(), ends[at[new]].tolist())
        self.learn(distinct[new], (data[lo:hi].decode() for lo, hi in spans))
        known = np.searchsorted(self.hashes, distinct)[which]
        begins, sizes = self.begins[known], self.sizes[known]
        before = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begins - before[:-1], sizes) + np.arange(before[-1])]
        return ids, before[first]


def token_ids(column: pa.Array, encode: WordEncoder) -> Iterator[np.ndarray]:
    """Ids of each text, ``END_ID`` last."""
    for texts in slices(column):
        ids, bounds = encode(texts)
        for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            out = np.empty(hi - lo + 1, "<u4")
            out[:-1], out[-1] = ids[lo:hi], END_ID
            yield out


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS,
                     with_ids: bool = False) -> DataFrame:
    """Cut each document's ids into pieces of at most ``size`` tokens.

    Returns (doc_id, piece, start, length, ids_crc32), and the ids themselves
    as ``ids`` on request.  A NULL or empty text has just the end id.  The
    tokenizer file is read here and sent to the executors with the task.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    shared = docs.sparkSession.sparkContext.broadcast(spec)
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def as_batch(rows: list[tuple], parts: list[np.ndarray]) -> pa.RecordBatch:
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
        if with_ids:
            ends = np.cumsum([0] + [len(p) for p in parts]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(parts).view("<i4"))))
        return pa.RecordBatch.from_arrays(arrays, names=names)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(shared.value)  # gone with the task: the process goes on to tasks of other operators
        for batch in batches:
            rows, parts, held = [], [], 0
            for doc, ids in zip(batch.column(0).to_pylist(), token_ids(batch.column(1), encode)):
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at:at + size]
                    rows.append((doc, piece, at, len(part), zlib.crc32(part)))
                    if with_ids:
                        parts.append(part)
                        held += len(part)
                        if held >= BATCH_TOKENS:
                            yield as_batch(rows, parts)
                            rows, parts, held = [], [], 0
            if rows:
                yield as_batch(rows, parts)

    id_type = docs.schema["doc_id"].dataType
    types = [pa.string() if isinstance(id_type, T.StringType) else pa.int64(), pa.int32(), pa.int64(),
             pa.int64(), pa.int64()]
    schema = f"doc_id {'string' if isinstance(id_type, T.StringType) else 'long'}, piece int, start long, " \
             "length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


class Bins:
    """Bins of one block: the pieces in each and its fill."""

    def __init__(self, size: int):
        self.size, self.items, self.fill = size, [], []

    def best_fit(self, lengths: list[int]) -> None:
        """Each piece, in the order given, into the fullest bin that has room."""
        rooms: list[list[int]] = [[] for _ in range(self.size + 1)]
        known = 0  # bit r is set if some bin has room r
        for item, n in enumerate(lengths):
            fitting = known >> n
            if fitting:
                room = n + (fitting & -fitting).bit_length() - 1
                b = rooms[room].pop()
                if not rooms[room]:
                    known ^= 1 << room
            else:
                room, b = self.size, len(self.items)
                self.items.append([])
                self.fill.append(0)
            self.items[b].append(item)
            self.fill[b] += n
            rooms[room - n].append(b)
            known |= 1 << (room - n)

    def exchange(self, lengths: list[int], giver: int, taker: int) -> bool:
        """Make the fuller bin ``taker`` fuller by the best single step, if there is one.

        A step moves one piece over, or one piece for a shorter one, or two
        pieces for one, or one for two shorter ones.
        """
        room = self.size - self.fill[taker]
        if room <= 0:
            return False
        give = sorted({lengths[i]: i for i in self.items[giver]}.items())
        take = sorted({lengths[i]: i for i in self.items[taker]}.items())
        gifts = [(n, (i,)) for n, i in give] + [(n + m, (i, j)) for k, (n, i) in enumerate(give) for m, j in give[k + 1:]]
        returns = [(0, ())] + [(n, (i,)) for n, i in take]
        pairs = [(n + m, (i, j)) for k, (n, i) in enumerate(take) for m, j in take[k + 1:]]
        best = (0, (), ())
        for n, out in gifts:
            for m, back in returns + (pairs if len(out) == 1 else []):
                if len(out) == 2 and not back:
                    continue
                if best[0] < n - m <= room:
                    best = n - m, out, back
                    if n - m == room:
                        break
            if best[0] == room:
                break
        gain, out, back = best
        if not gain:
            return False
        self.items[giver] = [i for i in self.items[giver] if i not in out] + list(back)
        self.items[taker] = [i for i in self.items[taker] if i not in back] + list(out)
        self.fill[giver] -= gain
        self.fill[taker] += gain
        return True

    def improve(self, lengths: list[int]) -> None:
        """Empty the emptiest bins into the others that have room, until no step helps.

        The sum of squared fills grows with every step, so this ends; it also
        ends as soon as no packing could use fewer bins.
        """
        least = math.ceil(sum(self.fill) / self.size)
        stepped = True
        while stepped:
            stepped = False
            order = sorted((b for b in range(len(self.items)) if 0 < self.fill[b] < self.size), key=lambda b: self.fill[b])
            for giver in order:
                if sum(f > 0 for f in self.fill) <= least:
                    return
                for taker in reversed(order):
                    while taker != giver and self.fill[taker] >= self.fill[giver] > 0 and self.exchange(lengths, giver, taker):
                        stepped = True


def pack_lengths(lengths: list[int], size: int) -> tuple[list[int], list[int], list[int]]:
    """Bin and offset of each piece, and the fill of each bin."""
    bins = Bins(size)
    bins.best_fit(lengths)
    bins.improve(lengths)
    places, offsets = [0] * len(lengths), [0] * len(lengths)
    for b, items in enumerate(bins.items):
        at = 0
        for i in sorted(items):
            places[i], offsets[i] = b, at
            at += lengths[i]
    return places, offsets, bins.fill


def block_packer(size: int, number: int) -> Callable[[pa.Table], pa.Table]:
    """Function that packs one block and marks the pieces in bins with room; blocks are numbered from ``number``."""

    def pack_block(block: pa.Table) -> pa.Table:
        places, offsets, fill = pack_lengths(block["length"].to_pylist(), size)
        first = number + block["_block"][0].as_py() << 24
        return (block.drop_columns("_block")
                .append_column("sequence_id", pa.array([first + b for b in places], pa.int64()))
                .append_column("offset", pa.array(offsets, pa.int64()))
                .append_column("_open", pa.array([size - fill[b] > size * FREE_ROOM for b in places], pa.bool_())))

    return pack_block


def packed(pieces: DataFrame, size: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``pieces`` has ``length`` between 1 and ``size``; all its columns, of any
    names but those two, are kept.  Equal and repeated rows are placed
    separately.  Places within a sequence have no gaps.  An empty table stays
    empty.
    """
    columns = pieces.columns
    left = stored(pieces, "pieces")
    schema = T.StructType([*left.schema.fields, T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType()), T.StructField("_open", T.BooleanType())])
    begins, is_open = F.col("offset") == 0, F.col("_open")  # one piece of every sequence begins it
    count, tokens = left.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    done, number, with_room, sequences = [], 0, None, math.inf
    while True:
        blocks = max(1, min(math.ceil(count / block_pieces), tokens // (size * BLOCK_SEQUENCES)))
        placed = stored(left.withColumn("_block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))
                        .groupBy("_block").applyInArrow(block_packer(size, number), schema), "placed")
        number += blocks
        now, still_open, count, tokens = placed.agg(
            F.count_if(begins), F.count_if(begins & is_open), F.count_if(is_open),
            F.coalesce(F.sum(F.when(is_open, F.col("length"))), F.lit(0))).first()
        if now >= sequences:  # nothing saved: the sequences from before stay as they were
            break
        done.append(placed.where(~is_open))
        with_room, sequences = placed.where(is_open), still_open
        if blocks == 1 or sequences <= math.ceil(tokens / size):
            break
        left = with_room.select(*columns)
    result = with_room.drop("_open")
    for more in done:
        result = result.unionByName(more.drop("_open"))
    return result


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document of ``documents`` in sequences of 4096 tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id, offset.  The tokenizer is ``word_bpe_49k.json`` in the folder
    that TOKENIZER_DIR names.
    """
    return pack_table(read_table(spark, folder, "documents"))


def pack_table(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    """``pack_documents`` for a given table of documents; on request also with the ``ids`` of each piece."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokenized_pieces(docs, tokenizer_file, with_ids=with_ids)
    if not with_ids:
        return packed(pieces)
    # Only lengths take part in packing; the ids join their places afterwards.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "tokens")
    places = stored(packed(pieces.select("_row", "length")).drop("length"), "places")
    return pieces.join(small(places), "_row").drop("_row")
