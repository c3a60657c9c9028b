"""Finds benchmark phrases in a corpus with a distributed positional inverted index.

``build_index`` stores, for every block of documents, the positions of all its
words by term. ``find_phrases`` sends the benchmark to the blocks. A phrase is
looked up by its terms' postings, each shifted by the term's place in the phrase,
and intersected from the block's rarest term on, so most phrases end after one or
two short lists. With ``slack`` the terms may each stand a few words off.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetpulse.llm import arrays
from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot

WINDOW = 13
BLOCK_BYTES = 4 << 20
PHRASE_BYTES = 8 << 20


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words, and the row of each."""
    data = arrays.lower_ascii(data)
    starts, ends, rows = arrays.word_spans(data, offsets)
    return arrays.span_hash(arrays.prefix_hash(data), starts, ends), rows


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Positional postings of every word, one row per block of documents.

    ``ids`` and ``word_counts`` describe the documents in order, ``terms`` the
    block's distinct words, ``ends`` where the postings of each end, ``postings``
    their places among all words of the block. The index is stored in the work
    folder and can serve any number of benchmarks.
    """
    fields = [
        T.StructField("block", T.LongType()),
        T.StructField("ids", T.ArrayType(docs.schema[id_col].dataType)),
        T.StructField("word_counts", T.ArrayType(T.LongType())),
        *(T.StructField(name, T.BinaryType()) for name in ("terms", "ends", "postings")),
    ]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in arrays.chunks(batch.column(1), BLOCK_BYTES):
                terms, rows = _terms(data, offsets)
                order = np.argsort(terms, kind="stable")
                distinct, first = np.unique(terms[order], return_index=True)
                ids = batch.column(0).slice(row, len(offsets) - 1)
                counts = np.bincount(rows, minlength=len(ids))
                whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), values)
                parts = (distinct, np.append(first[1:], len(terms)).astype("<u4"), order.astype("<u4"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([uuid.uuid4().int >> 65]), whole(ids), whole(pa.array(counts, pa.int64()))]
                    + [pa.array([p.tobytes()], pa.binary()) for p in parts],
                    [f.name for f in fields],
                )

    rows = docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(index, T.StructType(fields))
    return write_snapshot(rows, run_folder(docs.sparkSession, "word-index"))


def _windows(texts: list[str | None], size: int) -> list[tuple[int, np.ndarray]]:
    """(text number, term hashes) of all distinct windows; a shorter text is one window."""
    found = {}
    for _, data, offsets in arrays.chunks(pa.array(texts, pa.string()), 1 << 62):
        terms, rows = _terms(data, offsets)
        for k in range(len(texts)):
            own = terms[rows == k]
            for at in range(max(1, len(own) - size + 1) if len(own) else 0):
                found[k, own[at : at + size].tobytes()] = own[at : at + size]
    return [(k, window) for (k, _), window in found.items()]


def _occurrences(window: np.ndarray, lists: list[np.ndarray], slack: int) -> np.ndarray:
    """Where the window starts, given each term's postings in the block."""
    rarest = min(range(len(lists)), key=lambda k: len(lists[k]))
    starts = lists[rarest].astype(np.int64) - rarest
    for k in sorted(range(len(lists)), key=lambda k: len(lists[k])):
        if not len(starts):
            break
        at = np.searchsorted(lists[k], np.maximum(starts + k - slack, 0))
        near = lists[k][np.minimum(at, len(lists[k]) - 1)].astype(np.int64) - starts - k
        starts = starts[(at < len(lists[k])) & (np.abs(near) <= slack)]
    return np.unique(starts[starts >= 0])


def find_phrases(
    index: DataFrame, phrases: DataFrame, window: int = WINDOW, slack: int = 0, id_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """Where windows of ``phrases`` occur: ``block``, ``row``, ``item``, ``start``, ``end`` in words.

    A window is ``window`` neighbouring words of an item, or a shorter item as a
    whole; overlapping occurrences of one item are joined. ``slack`` above 0 also
    finds windows whose words each stand up to that many words off. Phrases go to
    the executors in slices of about ``PHRASE_BYTES``. Items without words, and an
    empty index or benchmark, give no rows. Null item ids are found as well.
    """
    phrases = phrases.select(F.col(id_col).alias("item"), F.col(text_col).cast("string").alias("phrase"))
    size = phrases.agg(F.sum(F.octet_length("phrase"))).first()[0] or 0
    slices = math.ceil(size / PHRASE_BYTES) or 1
    item_type = phrases.schema["item"].dataType
    schema = T.StructType(
        [T.StructField("block", T.LongType()), T.StructField("row", T.IntegerType()), T.StructField("item", item_type)]
        + [T.StructField(name, T.LongType()) for name in ("start", "end")]
    )
    found = None
    for k in range(slices):
        rows = phrases.where(F.pmod(F.xxhash64("item", "phrase"), F.lit(slices)) == k).collect()
        part = _search(index, [r.item for r in rows], _windows([r.phrase for r in rows], window), slack, schema)
        found = part if found is None else found.unionAll(part)
    return found


def _search(
    index: DataFrame, items: list, windows: list[tuple[int, np.ndarray]], slack: int, schema: T.StructType
) -> DataFrame:
    sent = index.sparkSession.sparkContext.broadcast((items, windows))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, windows = sent.value
        wanted = np.unique(np.concatenate([np.empty(0, np.uint64), *(w for _, w in windows)]))
        for batch in batches:
            for block, counts, *parts in zip(*(batch.column(c).to_pylist() for c in ("block", "word_counts", "terms", "ends", "postings"))):
                terms, ends, postings = (np.frombuffer(p, t) for p, t in zip(parts, ("<u8", "<u4", "<u4")))
                at = np.searchsorted(terms, wanted)
                here = {int(wanted[i]): int(at[i]) for i in np.flatnonzero(np.isin(wanted, terms))}
                bounds = np.cumsum([0, *counts])
                hits = []
                for item, window in windows:
                    places = [here.get(t) for t in window.tolist()]
                    if None in places:
                        continue
                    starts = _occurrences(window, [postings[ends[p - 1] if p else 0 : ends[p]] for p in places], slack)
                    rows = np.searchsorted(bounds, starts, side="right") - 1
                    inside = starts + len(window) <= bounds[np.minimum(rows + 1, len(bounds) - 1)]
                    starts, rows = starts[inside], rows[inside]
                    hits.append(np.stack([np.full(len(starts), item), rows, starts - bounds[rows], starts - bounds[rows] + len(window)]))
                if hits:
                    yield _joined(np.concatenate(hits, axis=1), block, items, schema)

    columns = ["block", "word_counts", "terms", "ends", "postings"]
    return index.select(*columns).mapInArrow(search, schema)


def _joined(hits: np.ndarray, block: int, items: list, schema: T.StructType) -> pa.RecordBatch:
    """Overlapping occurrences of an item in a document become one span."""
    item, row, start, end = hits[:, np.lexsort((hits[2], hits[1], hits[0]))]
    group = np.cumsum(np.append(0, (item[1:] != item[:-1]) | (row[1:] != row[:-1]))) if len(item) else item
    far = 1 + (int(end.max()) if len(end) else 0)
    reach = np.maximum.accumulate(end + group * far)
    first = np.flatnonzero(np.append(True, (start + group * far)[1:] > reach[:-1])) if len(item) else item
    last = np.append(first[1:], len(item))[: len(first)] - 1
    names = pa.array([items[i] for i in item[first]], to_arrow_type(schema["item"].dataType))
    return pa.RecordBatch.from_arrays(
        [pa.array(np.full(len(first), block)), pa.array(row[first], pa.int32()), names, pa.array(start[first]), pa.array((reach - group * far)[last])],
        schema.names,
    )


def contamination(docs: DataFrame, phrases: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_words``, ``n_hit`` words inside found windows, and ``items``.

    ``items`` are the ids of the benchmark items found, as sorted texts. A null or
    empty text has no words and no hits. Repeated rows are reported once each.
    """
    index = build_index(docs, id_col, text_col)
    spans = find_phrases(index, phrases, window)

    def step(state, span):
        end = F.greatest(state["reach"], span["end"])
        return F.struct(
            (state["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(state["reach"], span["start"]))).alias("n"),
            end.alias("reach"),
        )

    zero = F.lit(0).cast("long")
    union = F.aggregate(
        F.sort_array(F.collect_set(F.struct("start", "end"))), F.struct(zero.alias("n"), zero.alias("reach")), step, lambda s: s["n"]
    )
    hit = spans.groupBy("block", "row").agg(union.alias("n_hit"), F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
    rows = index.select("block", F.posexplode(F.arrays_zip("ids", "word_counts")).alias("row", "own"))
    return rows.join(hit, ["block", "row"], "left").select(
        F.col("own.ids").alias(id_col),
        F.col("own.word_counts").alias("n_words"),
        F.coalesce("n_hit", zero).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )


def is_contaminated(n_words: str = "n_words", n_hit: str = "n_hit"):
    """At least a twentieth of the words lie in benchmark windows."""
    return (F.col(n_hit) > 0) & (20 * F.col(n_hit) >= F.col(n_words))
