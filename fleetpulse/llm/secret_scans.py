"""Secret scanning with a ledger of blobs that have been scanned already.

Every version of every file is addressed by the hash of its content. A scan reads
only contents that the ledger doesn't hold for the current rules, adds what it
finds there, and joins the findings back to all paths with that content. So copies
are scanned once, and the next run pays for new contents only. A change to
``RULES`` needs a new ``RULES_VERSION``, which makes every blob unseen again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.sources.store import read_if_exists

RULES_VERSION = 2

# A key reaches to its END line. Where that is missing, it ends with its header lines and
# what looks like base64: long runs, and shorter ones that fill a line or are padded.
_BREAK = r"""(?:\\[rn]|[\s>#*"',|])++"""
_PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*)PRIVATE KEY-----"
    r"(?:(?:(?!-----BEGIN )[\s\S])*?-----END \1PRIVATE KEY-----"
    rf"|(?:{_BREAK}[A-Za-z]+-[A-Za-z]+:\x20[^\r\n\\]*+)*+"
    rf"(?:{_BREAK}(?:[A-Za-z0-9+/]{{16,}}+=*+|[A-Za-z0-9+/]++=++|(?<=\n)[A-Za-z0-9+/]++(?=\s*?(?:\n|\Z))))*+)"
)

# Kind, pattern, the group whose length counts (0: the whole match) and its least length.
RULES = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
    ("private_key", _PRIVATE_KEY, 0, 1),
)
KINDS = tuple(kind for kind, *_ in RULES)
_LEDGER = "blob string, rules_version int, findings array<struct<start:long,kind_no:int,end:long>>"


def find_secrets(text: str) -> list[dict[str, int]]:
    """All spans in code points, by start and then by the order of ``RULES``."""
    found = [
        {"start": m.start(), "kind_no": k, "end": m.end()}
        for k, (_, pattern, group, least) in enumerate(RULES)
        for m in re.compile(pattern, re.ASCII).finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return sorted(found, key=lambda x: (x["start"], x["kind_no"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind_no", pa.int32()), ("end", pa.int64())]))
    for batch in batches:
        found = [find_secrets(text.as_py()) for text in batch.column(1)]
        versions = pa.array([RULES_VERSION] * len(found), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), versions, pa.array(found, kind)], ["blob", "rules_version", "findings"])


def scan(files: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """``files`` with ``findings``: the secrets of each row's text.

    ``ledger`` is the folder of the ledger, created on the first scan. A null text
    counts as empty. Equal texts share one ledger entry; repeated rows stay. A run
    that stops midway leaves the ledger valid: what it lacks is scanned next time.
    """
    spark = files.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    addressed = files.withColumn("blob", F.sha2(text.cast("binary"), 256))
    unseen = addressed.select("blob", text.alias("content")).dropDuplicates(["blob"])
    known = read_if_exists(spark, ledger)
    if known is not None:
        unseen = unseen.join(known.where(F.col("rules_version") == RULES_VERSION).select("blob"), "blob", "left_anti")
    unseen.mapInArrow(_scan, _LEDGER).write.mode("append").parquet(ledger)
    entries = spark.read.schema(_LEDGER).parquet(ledger).where(F.col("rules_version") == RULES_VERSION)
    return addressed.drop("findings").join(entries.select("blob", "findings"), "blob").drop("blob")


def listed(findings: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of these kinds as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter(findings, lambda x: F.get(names, x["kind_no"]).isin(*kinds))
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", F.get(names, x["kind_no"]), x["start"], x["end"])), ",")


def counted(findings: Column, kind: str) -> Column:
    return F.size(F.filter(findings, lambda x: x["kind_no"] == KINDS.index(kind))).cast("long")


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def step(state: Column, span: Column) -> Column:
        between = F.substr(text, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        fresh = F.when(span["start"] >= state["at"], F.concat(state["done"], between, F.lit(mark))).otherwise(state["done"])
        return F.struct(fresh.alias("done"), F.greatest(state["at"], span["end"]).alias("at"))

    rest = lambda s: F.concat(s["done"], F.substr(text, (s["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(findings) == 0, text).otherwise(F.aggregate(findings, start, step, rest))
