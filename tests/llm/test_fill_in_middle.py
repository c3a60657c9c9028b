"""Fill-in-the-middle texts: exact way back, order of the parts, and odd texts."""

from pyspark.sql import functions as F

from fleetpulse.llm import fill_in_middle

TEXTS = [None, "", "one line", "\n", "a\nb\nc\n", "é\n\n😀 <P\nlast <", "holds <S> already\nx", "line\n" * 200_000]


def test_every_text_comes_back(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(len(TEXTS) * 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string")
    examples = fill_in_middle.transform(docs.unionAll(docs.where("doc_id = 4")))
    found = fill_in_middle.restore(examples).withColumn("right", F.sha2("text", 256) == F.col("text_sha256")).collect()
    assert len(found) == len(rows) + 1 and all(r.right for r in found)
    assert {r.doc_id: r.text for r in found} == {i: text or "" for i, text, _ in rows}
    assert {r.form for r in found} == {"plain", "psm", "spm"}
    assert {r.doc_id % len(TEXTS) for r in found if r.form == "plain"} == {0, 1, 6}
    assert fill_in_middle.transform(docs.limit(0)).count() == 0


def test_parts_stand_behind_their_marks(spark):
    docs = spark.createDataFrame([(str(i), "ab\ncd\nef\n") for i in range(40)], "name string, body string")
    for r in fill_in_middle.transform(docs, id_col="name", text_col="body").collect():
        text, prefix, middle = "ab\ncd\nef\n", r.prefix_chars, r.middle_chars
        parts = {"P": text[:prefix], "M": text[prefix : prefix + middle], "S": text[prefix + middle :]}
        assert r.n == 3 and r.output == "".join(f"<{k}>{parts[k]}" for k in {"psm": "PSM", "spm": "SPM"}[r.form])
    assert {r.form for r in fill_in_middle.transform(docs, percent=0, id_col="name", text_col="body").collect()} == {"plain"}


def test_cuts_split_descriptors():
    pieces = [(memoryview(b"abcdef"), 1, 4), (memoryview(b"xyz"), 0, 3)]
    for at in range(-1, 8):
        left, right = fill_in_middle.cut(pieces, at)
        cut = max(at, 0)
        assert fill_in_middle.read(left)[0] == b"bcdxyz"[:cut] and fill_in_middle.read(right)[0] == b"bcdxyz"[cut:]
