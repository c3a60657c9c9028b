"""Removes byte strings that an earlier document holds already.

A string of ``length`` bytes counts as repeated if it also starts in a document
with a smaller id; every byte that such a string covers goes. Comparing all
strings at every position would move many times the text, so they travel in runs:
each string is filed under its 16-byte gram of least hash, and neighbouring strings
with the same gram form one run. Equal strings have equal grams, so they meet.

1. Runs are compared whole. A run that an earlier document holds is repeated.
2. Where only the gram is shared, the strings of the run are compared one by one.
   That happens at the edges of repeated passages, a small part of the text.

Runs travel as arrays to buckets of bounded size. Of equal runs within a few thousand
documents only the earliest goes out, so a passage that stands in a third of all
documents stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm import arrays
from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot

LENGTH = 50
_GRAM = 16
_TEXT_PER_BUCKET = 16 << 20
_TEXT_AT_ONCE = 8 << 20
_NO_ID = -(1 << 63)
_PLACE = np.dtype([("start", "<u4"), ("size", "u1")])
_OPEN = np.dtype([("start", "<u4"), ("size", "u1"), ("bucket", "<u4")])
_RUNS = {"gram": "<u4", "hash": "<u8", "doc": "<u4", "start": "<u4", "size": "u1"}
_EDGES = {"doc": "<u4", "start": "<u4", "size": "u1", "text": "u1"}


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Row, first start, number of strings, gram hash and content hash of every run."""
    none = np.empty(0, np.int64)
    if len(data) < length:
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    prefix = arrays.prefix_hash(data)
    at = np.arange(len(data) - _GRAM + 1)
    low = np.uint64((1 << len(data).bit_length()) - 1)
    least = (arrays.span_hash(prefix, at, at + _GRAM) & ~low) | at.astype(np.uint64)
    width, reach = length - _GRAM + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if width > reach:
        least = np.minimum(least[: reach - width], least[width - reach :])
    starts = np.concatenate([np.arange(a, b - length + 1) for a, b in zip(offsets, offsets[1:]) if b - a >= length] or [none])
    anchor = (least[starts] & low).astype(np.int64)
    new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (np.diff(starts) != 1))[: len(starts)])
    size = np.diff(np.append(new, len(starts)))
    first = starts[new]
    row = np.searchsorted(offsets, first, side="right") - 1
    gram = arrays.span_hash(prefix, anchor[new], anchor[new] + _GRAM)
    return row, first - offsets[row], size, gram, arrays.span_hash(prefix, first, first + size + length - 1)


def _first_owner(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Per entry, the smallest owner of its hash."""
    order = np.lexsort((owners, hashes))
    new = np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)]
    least = np.empty_like(owners)
    least[order] = owners[order][np.flatnonzero(new)][np.cumsum(new) - 1] if len(order) else owners
    return least


def _blocks(column: pa.Array) -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
    """The chunks of a text column in lists of about ``_TEXT_AT_ONCE`` bytes."""
    block, size = [], 0
    for chunk in arrays.chunks(column):
        block.append(chunk)
        size += len(chunk[1])
        if size >= _TEXT_AT_ONCE:
            yield block
            block, size = [], 0
    if block:
        yield block


def _rows(ids: np.ndarray, bucket: np.ndarray, owner: np.ndarray, parts: dict[str, np.ndarray], known: bytes = b"") -> pa.RecordBatch:
    """One row for each bucket with its part of all arrays; ``owner`` points into ``ids``."""
    order = np.argsort(bucket, kind="stable")
    targets, first = np.unique(bucket[order], return_index=True)
    if not len(targets):
        targets, first = np.zeros(1, np.int64), np.zeros(1, np.int64)
    columns: dict[str, list[bytes]] = {name: [] for name in ("ids", "doc", *parts, "known")}
    for a, b in zip(first, np.append(first[1:], len(order))):
        used, doc = np.unique(owner[order[a:b]], return_inverse=True)
        columns["ids"].append(ids[used].astype("<i8").tobytes())
        columns["doc"].append(doc.astype("<u4").tobytes())
        for name, values in parts.items():
            columns[name].append(b"".join(values[order[a:b]]) if values.dtype == object else values[order[a:b]].tobytes())
        columns["known"].append(known if a == 0 else b"")
    return pa.RecordBatch.from_pydict({"bucket": pa.array(targets, pa.int32())} | {k: pa.array(v, pa.binary()) for k, v in columns.items()})


def _read(table: pa.Table, kinds: dict[str, str]) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The owner of every entry of a bucket, and its arrays."""
    read = lambda name, kind: [np.frombuffer(x.as_py(), kind) for x in table.column(name)]
    owners = np.concatenate([ids[doc] for ids, doc in zip(read("ids", "<i8"), read("doc", kinds["doc"]))])
    return owners, {name: np.concatenate(read(name, kind)) for name, kind in kinds.items() if name != "doc"}


_FOUND = "part int, docs binary, repeated binary, open_docs binary, open binary"


def _to_parts(parts: int, docs: np.ndarray, repeated: np.ndarray, open_docs: np.ndarray, opened: np.ndarray) -> pa.Table:
    """What a bucket found, in one row for each part of the documents."""
    sides = []
    for ids, places in ((docs, repeated), (open_docs, opened)):
        part = (arrays.mix(ids.astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        sides.append((ids[order].astype("<i8"), places[order], part[order]))
    used = np.unique(np.concatenate([part for *_, part in sides]))
    columns = [pa.array(used, pa.int32())]
    for ids, places, part in sides:
        cuts = list(zip(np.searchsorted(part, used), np.searchsorted(part, used, side="right")))
        columns += [pa.array([values[a:b].tobytes() for a, b in cuts], pa.binary()) for values in (ids, places)]
    return pa.table(columns, ["part", "docs", "repeated", "open_docs", "open"])


def _by_document(table: pa.Table) -> pa.Table:
    """The places of every document in a part."""
    found: dict[int, list[bytes]] = {}
    for side, (ids, places, kind) in enumerate((("docs", "repeated", _PLACE), ("open_docs", "open", _OPEN))):
        own = np.frombuffer(b"".join(table.column(ids).to_pylist()), "<i8")
        values = np.frombuffer(b"".join(table.column(places).to_pylist()), kind)
        order = np.argsort(own, kind="stable")
        docs, first = np.unique(own[order], return_index=True)
        for doc, a, b in zip(docs.tolist(), first, np.append(first[1:], len(own))):
            found.setdefault(doc, [b"", b""])[side] = values[order[a:b]].tobytes()
    columns = [pa.array(found.keys(), pa.int64()), *(pa.array([v[k] for v in found.values()], pa.binary()) for k in (0, 1))]
    return pa.table(columns, ["doc_id", "repeated", "open"])


def _gathered(found: DataFrame) -> DataFrame:
    return found.groupBy("part").applyInArrow(_by_document, "doc_id long, repeated binary, open binary")


def _places(kind: np.dtype, **columns: np.ndarray) -> np.ndarray:
    out = np.empty(len(columns["start"]), kind)
    for name, values in columns.items():
        out[name] = values
    return out


def _compare_runs(parts: int, key: tuple[pa.Scalar], table: pa.Table) -> pa.Table:
    """Finds the runs of a bucket that an earlier document holds.

    Runs that are not repeated are open if another document has their gram.
    """
    owners, own = _read(table, _RUNS)
    gram = own["gram"]
    repeated = _first_owner(own["hash"], owners) < owners
    is_open = ~repeated & ((_first_owner(gram, owners) < owners) | (_first_owner(gram, -owners) < -owners))
    known = np.concatenate([np.frombuffer(x.as_py(), "<i8").reshape(3, -1) for x in table.column("known")], axis=1)
    whole = _places(_PLACE, start=np.append(own["start"][repeated], known[1]), size=np.append(own["size"][repeated], known[2]))
    edges = _places(_OPEN, start=own["start"][is_open], size=own["size"][is_open], bucket=np.full(np.count_nonzero(is_open), key[0].as_py()))
    return _to_parts(parts, np.append(owners[repeated], known[0]), whole, owners[is_open], edges)


def _compare_strings(parts: int, length: int, table: pa.Table) -> pa.Table:
    """Finds the single strings of open runs that an earlier document holds."""
    owners, own = _read(table, _EDGES)
    size = own["size"].astype(np.int64)
    text_end = np.cumsum(size + length - 1)
    run = np.repeat(np.arange(len(size)), size)
    step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    hashes, first = [np.empty(0, np.uint64)], 0
    while first < len(size):  # a megabyte of text at a time
        begin = text_end[first] - size[first] - length + 1
        last = max(first + 1, int(np.searchsorted(text_end, begin + (1 << 20))))
        at = np.concatenate([np.arange(n) for n in size[first:last]]) + np.repeat(text_end[first:last] - size[first:last] - length + 1 - begin, size[first:last])
        hashes.append(arrays.span_hash(arrays.prefix_hash(own["text"][begin : text_end[last - 1]]), at, at + length))
        first = last
    repeated = _first_owner(np.concatenate(hashes), owners[run]) < owners[run]
    run, step = run[repeated], step[repeated]
    # Neighbouring strings of a run go back as one place.
    new = np.flatnonzero(np.append(True, (np.diff(run) != 0) | (np.diff(step) != 1))[: len(run)])
    places = _places(_PLACE, start=own["start"][run[new]] + step[new], size=np.diff(np.append(new, len(run))))
    return _to_parts(parts, owners[run[new]], places, np.empty(0, np.int64), np.empty(0, _OPEN))


def with_repeated_places(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text`` and ``places``: arrays of packed (first start, count) of repeated strings."""
    texts = docs.select(
        F.coalesce(F.col(id_col).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = math.ceil(total / _TEXT_PER_BUCKET) or 1

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.array(batch.column(0))
            for block in _blocks(batch.column(1)):
                parts = []
                for row, data, offsets in block:
                    own, *rest = _runs(data, offsets, length)
                    parts.append((own + row, *rest))
                rows, start, size, gram, content = (np.concatenate(p) for p in zip(*parts))
                # What an earlier document of this block holds needs no comparison elsewhere.
                repeated = _first_owner(content, ids[rows]) < ids[rows]
                known = np.stack([ids[rows], start, size])[:, repeated].astype("<i8").tobytes()
                keep = ~repeated
                sent = {"gram": gram[keep] >> np.uint64(32), "hash": content[keep], "start": start[keep], "size": size[keep]}
                sent = {name: values.astype(_RUNS[name]) for name, values in sent.items()}
                yield _rows(ids, (gram[keep] % np.uint64(buckets)).astype(np.int64), rows[keep], sent, known)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                owner, opened, pieces = [], [np.empty(0, _OPEN)], []
                for k, (text, lists) in enumerate(zip(part.column(1), part.column(2))):
                    text, own = text.as_buffer(), np.frombuffer(lists.as_py(), _OPEN)
                    opened.append(own)
                    owner += [k] * len(own)
                    pieces += [text[a : a + n + length - 1].to_pybytes() for a, n, _ in own.tolist()]
                own, text = np.concatenate(opened), np.empty(len(pieces), dtype=object)
                text[:] = pieces
                sent = {"start": own["start"], "size": own["size"], "text": text}
                yield _rows(np.array(part.column(0)), own["bucket"].astype(np.int64), np.array(owner, np.int64), sent)

    fields = lambda kinds: ", ".join(["bucket int", "ids binary", "doc binary", *(f"{k} binary" for k in kinds if k != "doc"), "known binary"])
    folder = run_folder(docs.sparkSession, "repeated-bytes")
    found = texts.mapInArrow(runs, fields(_RUNS)).groupBy("bucket")
    found = _gathered(found.applyInArrow(lambda key, table: _compare_runs(buckets, key, table), _FOUND))
    found = write_snapshot(found, folder).withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID)))
    # Both joins deal out the texts alike, so Spark moves them once.
    edges = texts.join(found.where("octet_length(open) > 0").select("doc_id", "open"), "doc_id").select("doc_id", "text", "open")
    single = edges.mapInArrow(strings, fields(_EDGES)).groupBy("bucket")
    single = _gathered(single.applyInArrow(lambda table: _compare_strings(buckets, length, table), _FOUND))
    places = found.select("doc_id", "repeated").unionAll(single.select("doc_id", "repeated"))
    places = places.groupBy("doc_id").agg(F.collect_list("repeated").alias("places"))
    return texts.join(places, "doc_id", "left").select("doc_id", "text", "places")


def remove_repeated(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: the id, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that stay.

    Ids are whole numbers and tell which document comes first. A null text is empty
    and keeps no bytes. Rows that repeat an id count as the same document, so they
    don't remove each other's text; so do rows without an id, which come first. No
    documents give no rows.
    """
    texts = with_repeated_places(docs, length, id_col, text_col)
    schema = T.StructType(
        [T.StructField(id_col, T.LongType()), *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")), T.StructField("kept", T.BinaryType())]
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for text, found in zip(part.column(1), part.column(2)):
                    data = text.as_buffer()
                    places = np.frombuffer(b"".join(found.as_py() or ()), _PLACE)
                    edge = np.zeros(len(data) + 1, dtype=np.int64)
                    start = places["start"].astype(np.int64)
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + places["size"] + length - 1, -1)
                    gone = np.cumsum(edge)[:-1] > 0
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes() if len(data) else b""
                    rows.append((len(data), len(data) - len(kept), spans, kept))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.binary(),))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], schema.names)

    return texts.mapInArrow(cut, schema).withColumn(id_col, F.nullif(F.col(id_col), F.lit(_NO_ID)))
