"""Groups near-duplicate texts by the weighted Jaccard similarity of their shingles.

A text is a bag of five-word shingles. Its signature comes from BagMinHash: every
unit of a shingle's weight carries a Poisson process of points in time, each point
hits one component at random, and a component keeps its earliest point. Two bags
agree in a component with exactly their weighted Jaccard similarity. Units are
grouped into intervals that double in length, so a heavy shingle needs one process
per doubling, and time is cut off once all components have a point.

Signatures are banded, and texts that share a band are compared by their whole
bags. Comparing all texts of a band would grow with the square of its size. Instead
each large band names a few texts, those that meet most others, and compares the rest
to them; whatever is linked that way needs no comparison among itself.

What large bands leave open meets again under its rarest shingles: two bags that are
similar enough share one of the few rarest shingles of each, so an altered copy whose
changes are all its own meets nobody any more. These groups name many more texts each
round. As soon as a group has few unlinked pairs for its size, all are compared.

Each bag also has a small map of parities. Two bags differ in at least as many shingles
as their maps differ in bits, which settles most pairs without reading the bags.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetpulse.llm import arrays
from fleetpulse.llm.components import connected
from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot

SHINGLE = 5
# Texts with a similarity of 0.8 share a band with a chance of 0.998, those with 0.4 with one of 0.08.
BANDS, BAND_ROWS = 20, 6
COMPONENTS = BANDS * BAND_ROWS
# With so many points per component on average, under one bag in 100 lacks one and is redone.
_POINTS = COMPONENTS * (np.log(COMPONENTS) + 5)
_PAIRS_PER_MEMBER = 16
_NAMED = 2
_GROWTH = 16
_PARITY_WORDS = 4
# Bags of a size class differ by at most this factor in size.
_SIZE_CLASS = 1.03


def _bags(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and rows; a text of fewer words than a shingle is one shingle."""
    data = arrays.lower_ascii(data)
    starts, ends, rows = arrays.word_spans(data, offsets)
    words = arrays.span_hash(arrays.prefix_hash(data), starts, ends)
    long, first = arrays.shingles(words, rows, SHINGLE)
    count = np.bincount(rows, minlength=len(offsets) - 1)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    at = np.cumsum(count) - count
    whole = np.array([arrays.mix(words[at[r] : at[r] + count[r]] + np.arange(count[r], dtype=np.uint64)).sum() for r in short], np.uint64)
    hashes, owner = np.append(long, whole), np.append(rows[first], short)
    order = np.lexsort((hashes, owner))
    return hashes[order], owner[order]


def _repeats(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How often the same shingle of the same text came before, in sorted bags."""
    new = np.append(True, (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1]))[: len(rows)]
    at = np.arange(len(rows))
    return at - np.maximum.accumulate(np.where(new, at, 0)) if len(rows) else at


def _codes(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """One code for each shingle of sorted bags; a repeated shingle gets a code for each time."""
    return arrays.mix(hashes + _repeats(hashes, rows).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _parities(codes: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Per bag, a map whose bits tell if an odd number of codes fell on them."""
    out = np.zeros((n, _PARITY_WORDS), np.uint64)
    word = ((codes >> np.uint64(6)) % np.uint64(_PARITY_WORDS)).astype(np.int64)
    np.bitwise_xor.at(out, (rows, word), np.uint64(1) << (codes & np.uint64(63)))
    return out


def signatures(hashes: np.ndarray, rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    """BagMinHash signatures of ``n`` bags given as distinct (hash, row) with whole weights."""
    total = np.bincount(rows, weights, minlength=n)
    until = _POINTS / np.maximum(total, 1)
    out = np.full((n, COMPONENTS), np.inf)
    todo = total > 0
    while todo.any():
        level = 0
        while True:
            low, length = (0, 1) if level == 0 else (1 << (level - 1), 1 << (level - 1))
            live = np.flatnonzero(todo[rows] & (weights > low))
            if not len(live):
                break
            time = np.zeros(len(live))
            state = arrays.mix(hashes[live] + np.uint64(level + 1))
            while len(live):
                state = arrays.mix(state + np.uint64(0x9E3779B97F4A7C15))
                time = time - np.log(((state >> np.uint64(11)).astype(np.float64) + 1) / 2.0**53) / length
                inside = time <= until[rows[live]]
                live, state, time = live[inside], state[inside], time[inside]
                place = arrays.mix(state ^ np.uint64(0xD1B54A32D192ED03))
                unit = low + 1 + ((place >> np.uint64(32)).astype(np.int64) * length >> 32)
                held = unit <= weights[live]
                np.minimum.at(out, (rows[live][held], (place[held] % np.uint64(COMPONENTS)).astype(np.int64)), time[held])
            level += 1
        todo &= np.isinf(out).any(axis=1)
        until[todo] *= 2
        out[todo] = np.inf
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The id, two sums that identify the bag, its size, parities and band keys, for every text with words."""
    for batch in batches:
        for row, data, offsets in arrays.chunks(batch.column(1)):
            hashes, rows = _bags(data, offsets)
            n = len(offsets) - 1
            last = np.append(_repeats(hashes, rows)[1:] == 0, True)[: len(rows)]
            weight = _repeats(hashes, rows)[last] + 1
            sums = np.zeros((2, n), dtype=np.uint64)
            for own, salt in zip(sums, (1, 2)):
                np.add.at(own, rows, arrays.mix(hashes + np.uint64(salt)))
            found = signatures(hashes[last], rows[last], weight, n).view(np.uint64).reshape(n, BANDS, BAND_ROWS)
            key = np.tile(np.arange(BANDS, dtype=np.uint64), (n, 1))
            for k in range(BAND_ROWS):
                key = arrays.mix(key * np.uint64(31) + found[:, :, k])
            total = np.bincount(rows, minlength=n)
            has = np.flatnonzero(total)
            bands = pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1) * BANDS, pa.int32()), pa.array(key[has].ravel().view(np.int64)))
            parity = _parities(_codes(hashes, rows), rows, n)[has].ravel().view(np.int64)
            parity = pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1) * _PARITY_WORDS, pa.int32()), pa.array(parity))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(has + row)), *(pa.array(s[has].view(np.int64)) for s in (*sums, total)), parity, bands],
                ["id", "bag_a", "bag_b", "weight", "parity", "bands"],
            )


def _store_bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bag of every text as sorted codes."""
    for batch in batches:
        for row, data, offsets in arrays.chunks(batch.column(1)):
            hashes, rows = _bags(data, offsets)
            codes = _codes(hashes, rows)
            codes = codes[np.lexsort((codes, rows))]
            ends = np.cumsum(np.bincount(rows, minlength=len(offsets) - 1))
            bags = [codes[a:b].tobytes() for a, b in zip(np.append(0, ends), ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(bags)), pa.array(bags, pa.binary())], ["id", "bag"])


def _list_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bags = [np.frombuffer(bag.as_buffer(), np.int64) for bag in batch.column(1)]
        ends = np.cumsum([0, *map(len, bags)])
        codes = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *bags])))
        yield pa.RecordBatch.from_arrays([batch.column(0), codes], ["id", "codes"])


def _overlap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in zip(batch.column(2), batch.column(3)):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            found.append(shared / (len(a) + len(b) - shared))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.float64())], ["a", "b", "similarity"])


def _by_rare_shingles(members: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """``members`` dealt anew, so that bags that reach ``threshold`` share a bucket and few others do.

    With codes put in order from rare to frequent, two bags of ``a`` and ``b`` codes that
    share ``c`` have a common one among the first ``a - c + 1`` and ``b - c + 1``. How many
    they must share depends on both sizes, so each pair of size classes has its own buckets.
    Codes that only one text holds count for the order but make no bucket.
    """
    texts = members.select("id", "weight", "parity", "meets").dropDuplicates(["id"])
    kind = texts.schema["id"].dataType.simpleString()
    codes = bags.join(texts.select("id"), "id").select("id", "bag").mapInArrow(_list_codes, f"id {kind}, codes array<long>")
    codes = codes.select("id", F.explode("codes").alias("code"))
    held = codes.groupBy("code").agg(F.count("*").alias("texts")).where("texts > 1")
    ordered = codes.join(held, "code").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("texts", "code"))).alias("codes"))
    ordered = ordered.join(texts.select("id", "weight"), "id")
    placed = ordered.select("id", "weight", (F.col("weight") - F.size("codes")).alias("alone"), F.posexplode("codes").alias("pos", "code"))
    size, left = F.col("weight"), F.col("weight") - F.col("alone") - F.col("pos")
    # The smallest and largest bag that this place matters for; the margin covers rounding.
    least, most = threshold * size - 1e-6, F.least(size / threshold, left * (1 + threshold) / threshold - size) + 1e-6
    size_class = lambda n: F.floor(F.log(n) / math.log(_SIZE_CLASS))
    placed = placed.where(most >= least).withColumn("other_class", F.explode(F.sequence(size_class(least), size_class(most))))
    own = size_class(size)
    bucket = F.xxhash64("code.code", F.least(own, "other_class"), F.greatest(own, "other_class"))
    placed = placed.select(bucket.alias("bucket"), "id").distinct()
    shared = placed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    return placed.join(shared, "bucket").join(texts, "id").select("bucket", "id", "weight", "parity", "meets")


def _candidate_pairs(members: DataFrame, names: int, per_member: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Pairs to compare now, and the members of buckets that need another round.

    A bucket with more than ``per_member`` unlinked pairs for each member names ``names`` of its texts.

    ``members`` has ``bucket``, ``id``, ``weight``, ``parity``, ``meets`` and ``part``, what ``id`` is linked to.
    Bags whose sizes or parities differ too much can't reach ``threshold``, so they form no pair.
    """
    parts = members.groupBy("bucket", "part").agg(F.count("*").alias("part_size"))
    sizes = parts.groupBy("bucket").agg(F.sum("part_size").alias("n"), F.sum(F.col("part_size") * F.col("part_size")).alias("linked"), F.count("*").alias("parts"), F.max(F.struct("part_size", "part"))["part"].alias("main"))
    few = F.col("n") * F.col("n") - F.col("linked") <= 2 * per_member * F.col("n")
    members = members.join(sizes.where("parts > 1").select("bucket", "main", few.alias("few")), "bucket")
    pair = (F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b"))
    differing = sum(F.bit_count(F.col("parity")[k].bitwiseXOR(F.col("other_parity")[k])) for k in range(_PARITY_WORDS))
    alike = (F.col("part") != F.col("other_part")) & (F.least("weight", "other_weight") >= threshold * F.greatest("weight", "other_weight"))
    alike &= differing <= (F.col("weight") + F.col("other_weight")) * ((1 - threshold) / (1 + threshold)) + 1e-6
    as_other = (F.col("id").alias("other"), *(F.col(c).alias(f"other_{c}") for c in ("part", "weight", "parity")))
    other = members.select("bucket", *as_other)
    # The largest part is linked already, so only what stands outside it looks for others.
    last = members.where("few AND part != main").join(other, "bucket").where(alike).select(*pair)

    # The smallest parts first: what meets most others when nothing is linked yet, later what is left over.
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("part_size", F.desc("meets"), "id"))
    named = members.where("NOT few").join(parts, ["bucket", "part"]).withColumn("rank", rank).where(F.col("rank") <= names)
    named = named.select("bucket", *as_other)
    pairs = members.where("NOT few").join(named, "bucket").where(alike).select(*pair)
    rest = members.where("NOT few").join(named.select("bucket", F.col("other").alias("id")), ["bucket", "id"], "left_anti")
    return last.unionAll(pairs).distinct(), rest.select("bucket", "id", "weight", "parity", "meets")


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every id with ``class_id``, the smallest id that it is linked to.

    Texts are linked if their bags of five-word shingles overlap by ``threshold`` or
    more, and a class holds all that links connect. Words are lower-cased. A text of
    one to four words equals only texts of the same words. Null texts, and texts
    without words, form a class of their own each. Repeated ids come out once.
    """
    folder = run_folder(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = write_snapshot(texts.mapInArrow(_sign, f"id {kind}, bag_a long, bag_b long, weight long, parity array<long>, bands array<long>"), folder)
    equal = signed.groupBy("bag_a", "bag_b").agg(F.min("id").alias("first"), *(F.first(c).alias(c) for c in ("weight", "parity", "bands")))
    equal = write_snapshot(equal, folder)

    members = equal.select(F.col("first").alias("id"), "weight", "parity", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = write_snapshot(members.join(shared, "bucket"), folder)
    meets = members.groupBy("id").agg(F.sum("size").alias("meets"))
    members = write_snapshot(members.drop("size").join(meets, "id"), folder)
    bags = texts.join(meets.select("id"), "id", "left_semi").select("id", "text").mapInArrow(_store_bags, f"id {kind}, bag binary")
    bags = write_snapshot(bags.dropDuplicates(["id"]), folder)

    tested = parts = None
    names, per_member = _NAMED, _PAIRS_PER_MEMBER
    while tested is None or not members.isEmpty():
        if parts is None:
            placed = members.withColumn("part", F.col("id"))
        else:
            placed = members.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
        pairs, members = _candidate_pairs(write_snapshot(placed, folder), names, per_member, threshold)
        pairs = write_snapshot(pairs if tested is None else pairs.join(tested, ["a", "b"], "left_anti"), folder)
        with_bags = pairs.join(bags.select(F.col("id").alias("b"), F.col("bag").alias("bag_b")), "b")
        with_bags = with_bags.join(bags.select(F.col("id").alias("a"), F.col("bag").alias("bag_a")), "a")
        compared = with_bags.select("a", "b", "bag_a", "bag_b").mapInArrow(_overlap, f"a {kind}, b {kind}, similarity double")
        linked = compared.where(F.col("similarity") >= threshold).select("a", "b")
        if parts is not None:
            linked = linked.unionAll(parts.select(F.col("id").alias("a"), F.col("part").alias("b")))
        parts = connected(linked, folder)
        members = write_snapshot(members, folder)
        if tested is None and not members.isEmpty():
            members = write_snapshot(_by_rare_shingles(members, bags, threshold), folder)
        tested = pairs if tested is None else tested.unionAll(pairs)
        # Parities settle nearly all pairs that are left, so many more can be looked at.
        names, per_member = names * _GROWTH, per_member * _GROWTH

    classes = equal.join(parts, equal["first"] == parts["id"], "left").select("bag_a", "bag_b", F.coalesce("part", "first").alias("class_id"))
    own = signed.join(classes, ["bag_a", "bag_b"]).groupBy("id").agg(F.min("class_id").alias("class_id"))
    ids = texts.select("id").distinct()
    return ids.join(own, "id", "left").select(F.col("id").alias(id_col), F.coalesce("class_id", "id").alias("class_id"))
