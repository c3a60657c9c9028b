"""Best-fit packing of tokenised documents into sequences of a fixed length.

``token_pieces`` turns texts into pieces of at most ``capacity`` tokens and
``pack`` places the pieces into as few sequences as it can. Packing works in
rounds. In each, pieces are dealt evenly to groups of bounded size; a group is
packed best-fit, longest piece first, and then improved by local search, which
exchanges pieces between underfull sequences so that full ones get fuller and
the emptiest one runs dry. Sequences that are exactly full are done, the pieces
of the others are dealt to new, fewer groups, until one group is left.
"""

from __future__ import annotations

import json
import math
import os
import re
import zlib
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot

CAPACITY = 2048
GROUP_PIECES = 8192
_CACHED_WORDS = 1_000_000
# Where white space comes before and after a space, a word's ids depend on its neighbours.
_JOINED_SPACE = re.compile(r"\s \s|\s $")


class _Encoder(dict):
    """Token ids of texts as little-endian 32-bit bytes.

    A byte-level tokenizer starts a new word at a space, so ids are kept by word
    and each word is encoded once. Other tokenizers get whole texts.
    """

    def __init__(self, spec: str):
        # Spark gives a task one core, so threads of the tokenizer would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(spec)
        self.by_word = (json.loads(spec).get("pre_tokenizer") or {}).get("type") == "ByteLevel"

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def texts(self, texts: list[str]) -> list[bytes]:
        plain = [self.by_word and not _JOINED_SPACE.search(t) for t in texts]
        words = [t.split(" ") if p else [t] for t, p in zip(texts, plain)]
        heads = self._encode([w[0] for w in words])
        if len(self) > _CACHED_WORDS:
            self.clear()
        new = [w for w in set().union(*(w[1:] for w in words)) if w not in self]
        self.update(zip(new, self._encode([f" {w}" for w in new])))
        return [head + b"".join(map(self.__getitem__, w[1:])) for head, w in zip(heads, words)]


@lru_cache(maxsize=1)
def _encoder(spec: str) -> _Encoder:
    return _Encoder(spec)


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = CAPACITY,
    id_col: str = "doc_id",
    text_col: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """The pieces of every document: its token ids, then id 0, cut to ``capacity``.

    Only documents longer than ``capacity`` are cut; the first piece takes what is
    left over. A null or empty text is one piece of one token. Columns: the id,
    ``piece``, ``start`` (ids before it in its document), ``length``, ``ids_crc32``
    and, with ``with_ids``, ``ids`` as little-endian 32-bit values.
    """
    spec = docs.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text())
    fields = [
        T.StructField(id_col, docs.schema[id_col].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        *([T.StructField("ids", T.BinaryType())] if with_ids else []),
    ]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(spec.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                texts = [t or "" for t in part.column(1).to_pylist()]
                for k, ids in enumerate(encoder.texts(texts)):
                    ids += bytes(4)
                    total = len(ids) // 4
                    bounds = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                        own = ids[4 * start : 4 * end]
                        rows.append((k, piece, start, end - start, zlib.crc32(own), own))
                which, *columns = zip(*rows)
                arrays = [part.column(0).take(pa.array(which))]
                arrays += [pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(arrays[: len(fields)], [f.name for f in fields])

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(cut, T.StructType(fields))


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pieces by sequence: longest first, each where it leaves the least room."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = rooms >> lengths[i]
        if fits:
            room = lengths[i] + (fits & -fits).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = capacity, len(bins)
            bins.append([])
        bins[own].append(i)
        if room > lengths[i]:
            by_room[room - lengths[i]].append(own)
            rooms |= 1 << (room - lengths[i])
    return bins


class _Sums:
    """Sizes of a sequence's pieces and pairs of pieces, sorted, each with its pieces."""

    def __init__(self, own: list[int], lengths: list[int]):
        self.single = sorted((lengths[i], (i,)) for i in own)
        self.double = sorted((lengths[i] + lengths[j], (i, j)) for k, i in enumerate(own) for j in own[:k])
        self.sizes = [size for size, _ in self.single], [size for size, _ in self.double]


def _exchange(taker: _Sums, giver: _Sums, room: int) -> tuple[list[int], list[int]] | None:
    """The swap that fills ``taker`` most: (pieces it gives, pieces it gets).

    Tried are a move, one for one, two for one and one for two.
    """
    best, found = 0, None
    out, (single, double) = [(0, ()), *taker.single], giver.sizes
    for given, sizes, offers in ((out, single, giver.single), (out, double, giver.double), (taker.double, single, giver.single)):
        for size, pieces in given:
            at = bisect_right(sizes, size + room) - 1
            if at >= 0 and sizes[at] - size > best:
                best, found = sizes[at] - size, (list(pieces), list(offers[at][1]))
                if best == room:
                    return found
    return found


def improve(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: empties the emptiest underfull sequence into the others.

    Every exchange moves tokens to the fuller of two sequences, so the sum of
    squared fills grows and the search ends. It stops as soon as the free room
    of all sequences together is below one sequence: no packing needs fewer.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    open_bins = sorted((k for k in range(len(bins)) if fill[k] < capacity), key=lambda k: -fill[k])
    free = sum(capacity - fill[k] for k in open_bins)
    sums = {k: _Sums(bins[k], lengths) for k in open_bins} if free >= capacity else {}
    while free >= capacity and len(open_bins) > 1:
        giver = open_bins.pop()
        before = -1
        while fill[giver] and fill[giver] != before:
            before = fill[giver]
            for taker in open_bins:
                while fill[giver] and fill[giver] <= fill[taker] < capacity:
                    swap = _exchange(sums[taker], sums[giver], capacity - fill[taker])
                    if swap is None:
                        break
                    given, got = swap
                    bins[taker] = [i for i in bins[taker] if i not in given] + got
                    bins[giver] = [i for i in bins[giver] if i not in got] + given
                    sums[taker], sums[giver] = _Sums(bins[taker], lengths), _Sums(bins[giver], lengths)
                    moved = sum(lengths[i] for i in got) - sum(lengths[i] for i in given)
                    fill[taker] += moved
                    fill[giver] -= moved
        free -= capacity if not fill[giver] else capacity - fill[giver]
        open_bins = [k for k in open_bins if fill[k] < capacity]
    return [b for b in bins if b]


def pack(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a sequence.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; all other columns pass
    through, but ``sequence_id`` and ``offset`` are replaced. Repeated rows are packed once
    each. No pieces give no rows. Only lengths take part in the rounds; what else a piece
    holds, such as its tokens, is stored once and meets its place at the end.
    """
    spark = pieces.sparkSession
    folder = run_folder(spark, "packing")
    whole = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"), F.monotonically_increasing_id().alias("key"))
    whole = write_snapshot(whole, folder, compression="zstd")
    rest = whole.select("key", "piece.length")
    count, round_no, done = rest.count(), 0, []

    def place(key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        numbers = np.zeros((3, len(lengths)), dtype=np.int64)
        for k, members in enumerate(improve(best_fit(lengths, capacity), lengths, capacity)):
            sizes = np.array([lengths[i] for i in members])
            numbers[0, members] = (key[0].as_py() << 24) + k
            numbers[1, members] = np.cumsum(sizes) - sizes
            numbers[2, members] = sizes.sum()
        return pa.table([table.column("key"), table.column("length").cast(pa.int64()), *map(pa.array, numbers)], ["key", "length", "sequence_id", "offset", "fill"])

    while True:
        groups = max(1, math.ceil(count / group_pieces))
        # Groups are small in bytes but take long, so each gets a task of its own.
        dealt = rest.withColumn("packing_group", F.col("key") % groups).repartition(groups, "packing_group")
        placed = dealt.groupBy("packing_group").applyInArrow(place, "key long, length long, sequence_id long, offset long, fill long")
        placed = placed.withColumn("sequence_id", F.col("sequence_id") + F.lit(round_no << 56))
        placed = write_snapshot(placed, folder)
        underfull = placed.where(F.col("fill") < capacity)
        left = underfull.count()
        if groups == 1 or left > 0.9 * count:
            places = reduce(DataFrame.unionByName, [*done, placed]).select("key", "sequence_id", "offset")
            return whole.join(places, "key").select("piece.*", "sequence_id", "offset")
        done.append(placed.where(F.col("fill") == capacity))
        rest, count, round_no = underfull.select("key", "length"), left, round_no + 1


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences of packed pieces that carry ``ids``: ``sequence_id``, ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
