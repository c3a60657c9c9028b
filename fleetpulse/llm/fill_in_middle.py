"""Fill-in-the-middle training texts by way of a piece table.

A document is cut into prefix, middle and suffix, and the middle moves to the end behind
marks, so that a model learns to write what is missing between two parts. No text is
copied to do so. A document is a list of descriptors, each a stretch of a buffer that never
changes: the text, or the marks. A cut splits a descriptor, an arrangement puts them in
another order, and the inverse order restores the document. Hashes read the descriptors
one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
#: The order of the parts in the output; in the document it is prefix, middle, suffix.
ORDERS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
_ROWS = 256

Piece = tuple[memoryview, int, int]


def cut(pieces: list[Piece], at: int) -> tuple[list[Piece], list[Piece]]:
    """The pieces before and after byte ``at``; a piece across it is split."""
    left, right = [], []
    for buffer, start, end in pieces:
        here = start + min(max(at, 0), end - start)
        left.append((buffer, start, here))
        right.append((buffer, here, end))
        at -= end - start
    return left, right


def arrange(parts: dict[str, list[Piece]], form: str) -> list[Piece]:
    """The parts in the order of ``form``, each behind its mark."""
    return [piece for name in ORDERS[form] for piece in ((memoryview(MARKS[name]), 0, len(MARKS[name])), *parts[name])]


def put_back(text: bytes, form: str) -> list[Piece]:
    """The pieces of an arranged text in the order of its document, without marks."""
    whole = memoryview(text)
    if form not in ORDERS:
        return [(whole, 0, len(text))]
    starts = [text.index(MARKS[name]) for name in ORDERS[form]]
    ends = [*starts[1:], len(text)]
    parts = {name: (whole, start + len(MARKS[name]), end) for name, start, end in zip(ORDERS[form], starts, ends)}
    return [parts[name] for name in ("prefix", "middle", "suffix")]


def read(pieces: list[Piece]) -> tuple[bytes, str]:
    """The text of the pieces and its SHA-256."""
    stretches = [buffer[start:end] for buffer, start, end in pieces]
    code = hashlib.sha256()
    for stretch in stretches:
        code.update(stretch)
    return b"".join(stretches), code.hexdigest()


def _line_ends(text: bytes) -> np.ndarray:
    """Where each line ends, after its line break; the last line may have none."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def _draws(seed: int, key: object) -> list[int]:
    code = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(code[k : k + 8], 16) for k in (0, 8, 16, 24)]


def transform(
    docs: DataFrame, seed: int = 7, percent: int = 100, spm_percent: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The training text of every document.

    ``percent`` of all documents are rearranged, ``spm_percent`` of these with the suffix
    first. Cuts lie between lines, and depend on ``seed`` and the id only. An empty or null
    text, and one that holds a mark already, stays as it is: its form is ``plain``, and its
    parts have no length. Texts of any length are handled whole; repeated rows stay. Columns:
    the id, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` (code points),
    ``output`` and ``output_sha256``.
    """
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)]).add("n", "long").add("form", "string")
    schema = schema.add("prefix_chars", "long").add("middle_chars", "long").add("output", "string").add("output_sha256", "string")
    types = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string())

    def example(key: object, text: bytes) -> tuple:
        ends = np.append(0, _line_ends(text))
        n = len(ends) - 1
        first, second, chosen, order = _draws(seed, key)
        document = [(memoryview(text), 0, len(text))]
        if not text or any(mark in text for mark in MARKS.values()) or chosen % 100 >= percent:
            return (n, "plain", None, None, *read(document))
        low, high = sorted((first % (n + 1), second % (n + 1)))
        before, suffix = cut(document, int(ends[high]))
        prefix, middle = cut(before, int(ends[low]))
        form = "spm" if order % 100 < spm_percent else "psm"
        chars = [sum(len(str(b[s:e], "utf-8")) for b, s, e in part) for part in (prefix, middle)]
        return (n, form, *chars, *read(arrange({"prefix": prefix, "middle": middle, "suffix": suffix}, form)))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                texts = part.column(1).cast(pa.binary()).to_pylist()
                rows = [example(key, text or b"") for key, text in zip(part.column(0).to_pylist(), texts)]
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(0), *arrays], schema.names)

    return docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(examples, schema)


def restore(examples: DataFrame) -> DataFrame:
    """``examples`` with ``text`` and ``text_sha256``, the documents, in place of ``output``.

    Reads nothing but the output and its ``form``. A null output gives an empty text. Other
    columns and repeated rows stay.
    """
    kept = examples.drop("output", "text", "text_sha256")
    schema = T.StructType(list(kept.schema.fields)).add("text", "string").add("text_sha256", "string")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _ROWS):
                part = batch.slice(at, _ROWS)
                *others, forms, outputs = part.columns
                rows = zip(forms.to_pylist(), outputs.cast(pa.binary()).to_pylist())
                found = [read(put_back(text or b"", form)) for form, text in rows]
                yield pa.RecordBatch.from_arrays([*others, *(pa.array(c, pa.string()) for c in zip(*found))], schema.names)

    return examples.select(*kept.columns, F.col("form").alias("_form"), "output").mapInArrow(texts, schema)
