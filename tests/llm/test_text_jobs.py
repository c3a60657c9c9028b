"""The text operators against plain Python versions, on small rows made up for the test."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from fleetpulse.llm import arrays, decontamination, license_scans, main_text, near_duplicates, packing
from fleetpulse.llm import quality_classifier, quality_rules, repeated_bytes, secret_scans



def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


BASE = prose(1, 120)
TEXTS = {
    1: BASE,
    2: BASE,
    3: BASE.replace(BASE.split()[60], "changed"),
    4: prose(2, 80) + " " + " ".join(BASE.split()[:70]) + " " + prose(3, 80),
    5: None,
    6: "",
    7: "one two",
    8: "same same " * 300,
    9: prose(4, 3000),
    10: "é" * 70 + prose(5, 60),
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, count string, id long")


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_repeated_bytes_equal_brute_force(docs, none):
    seen, want = {}, {}
    data = {i: (t or "").encode() for i, t in TEXTS.items()}
    for i, t in data.items():
        for k in range(len(t) - 49):
            seen.setdefault(t[k : k + 50], i)
    for i, t in data.items():
        gone = bytearray(len(t))
        for k in range(len(t) - 49):
            if seen[t[k : k + 50]] < i:
                gone[k : k + 50] = b"\1" * 50
        want[i] = bytes(c for c, g in zip(t, gone) if not g)
    assert {r.doc_id: bytes(r.kept) for r in repeated_bytes.remove_repeated(docs).collect()} == want
    assert repeated_bytes.remove_repeated(none).count() == 0


def test_texts_around_a_common_string_stay(spark):
    rng = random.Random(9)
    # Texts meet at their 16-byte string with the least code. Of many, this one has a very small code.
    data = np.frombuffer("".join(rng.choices("abcdefgh", k=1_000_000)).encode(), np.uint8)
    at = np.arange(len(data) - 15)
    first = int(np.argmin(arrays.span_hash(arrays.prefix_hash(data), at, at + 16)))
    common = data[first : first + 16].tobytes().decode()
    texts = ["".join(rng.choices("qrstuvwxyz", k=17)) + common + "".join(rng.choices("qrstuvwxyz", k=17)) for _ in range(300_000)]
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": range(len(texts)), "text": texts}))
    assert repeated_bytes.remove_repeated(docs).where("n_removed > 0").count() == 0


def test_near_duplicates_form_classes(docs, none):
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicates(docs.unionAll(docs)).collect()}
    assert got == {i: 1 if i in (1, 2, 3) else i for i in TEXTS}
    assert near_duplicates.near_duplicates(none).count() == 0


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    rng = random.Random(11)
    texts = {}
    for group in range(12):
        words = prose(100 + group, rng.choice((6, 40, 150))).split()
        for copy in range(10):
            changed = [rng.choice(words) if rng.random() < copy / 150 else w for w in words]
            texts[group * 100 + copy] = " ".join(changed[: rng.choice((len(words), len(words) - 3))])
    bags = {i: Counter(tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)) for i, t in texts.items() if len(t.split()) > 4}
    links = [(a, b) for a in bags for b in bags if a < b and (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total()]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {r.doc_id: r.class_id for r in found.collect()}
    assert len(links) > 100 and sum(found[a] == found[b] for a, b in links) >= 0.98 * len(links)
    linked = {i for pair in links for i in pair}
    assert all(found[i] == i for i in bags if i not in linked)


def test_signatures_estimate_weighted_overlap():
    rng = np.random.default_rng(0)
    found = []
    for _ in range(60):
        hashes = rng.integers(0, 1 << 62, 100).astype(np.uint64)
        a, b = rng.integers(1, 9, 100), rng.integers(1, 9, 100)
        both = near_duplicates.signatures(np.tile(hashes, 2), np.repeat([0, 1], 100), np.append(a, b), 2)
        found.append((both[0] == both[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(found)) < 0.03


def test_packing_places_every_token_once(docs, none, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    # A byte-level vocabulary without merges: one token for each byte.
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    tokenizer = Tokenizer(models.BPE({c: k for k, c in enumerate(alphabet)}, []))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "bytes.json"))
    pieces = packing.token_pieces(docs, str(tmp_path / "bytes.json"), 512, with_ids=True)
    packed = packing.pack(pieces, 512)
    rows = packed.collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t in TEXTS.items()}
    assert {i: sum(r.length for r in rows if r.doc_id == i) for i in TEXTS} == sizes
    by_sequence = {}
    for r in sorted(rows, key=lambda r: r.offset):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 512 and len(by_sequence) <= sum(sizes.values()) // 512 + 2
    assert {r.sequence_id: len(r.ids) // 4 for r in packing.sequences(packed).collect()} == by_sequence
    assert packing.pack(packing.token_pieces(none, str(tmp_path / "bytes.json"))).count() == 0


def test_local_search_empties_a_sequence():
    lengths = [6, 6, 5, 5, 4, 4]
    bins = packing.improve([[0, 4], [1, 5], [2], [3]], lengths, 10)
    assert len(bins) == 3 and sorted(i for b in bins for i in b) == list(range(6))


def test_quality_rules_count_and_judge(docs, none):
    judged = {r.doc_id: r.quality_rules for r in quality_rules.judge(docs, docs.where("doc_id = 9")).collect()}
    assert judged[5].n_words == 0 and judged[5].base_failed and not judged[5].kept
    assert judged[8].n_repeat_words == 600 and judged[8].base_failed
    assert judged[9].kept and judged[9].word_chars == len(TEXTS[9].replace(" ", ""))
    assert quality_rules.judge(none, docs).count() == 0


def test_ngram_table_grows_with_the_text(spark, none):
    assert quality_rules.table_size(none) == quality_rules.MIN_BUCKETS
    long = spark.range(100).selectExpr("repeat('x', 1000000) AS text")
    assert quality_rules.table_size(long) == 2 * quality_rules.MIN_BUCKETS


def test_benchmark_phrases(spark, docs, none):
    phrase = " ".join(TEXTS[9].split()[100:120]).upper()
    bench = spark.createDataFrame([(1, phrase), (2, "one two"), (3, None), (4, "absent words")], "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.contamination(docs, bench).collect()}
    assert found[9] == (3000, 20, ["1"]) and found[7] == (2, 2, ["2"]) and found[5] == (0, 0, []) and found[1][1:] == (0, [])
    loose = TEXTS[9].split()[200:213]
    loose = spark.createDataFrame([(1, " ".join(loose[:6] + loose[7:]))], "item_id long, text string")
    index = decontamination.build_index(docs)
    assert decontamination.find_phrases(index, loose).count() == 0
    assert decontamination.find_phrases(index, loose, slack=1).count() == 1
    assert decontamination.contamination(none, bench).count() == 0


def test_secrets_are_scanned_once_and_hidden(spark, tmp_path):
    # Made-up credentials.
    secret = 'token = "' + "0a" * 16 + '"'
    files = spark.createDataFrame([(1, f"é {secret} end"), (2, f"é {secret} end"), (3, None), (4, "token=short")], "doc_id long, text string")
    ledger = str(tmp_path / "ledger")
    for _ in range(2):
        found = {r.doc_id: r for r in secret_scans.scan(files, ledger).withColumn("text", secret_scans.redact(secret_scans.F.col("text"), secret_scans.F.col("findings"))).collect()}
        assert [len(found[i].findings) for i in (1, 2, 3, 4)] == [2, 2, 0, 0]
        assert found[1].text == 'é [secret]" end' and found[4].text == "token=short"
        assert spark.read.parquet(ledger).count() == 3


def test_private_keys_are_hidden_whole(spark, tmp_path):
    # Made-up keys: the letters stand for no real one.
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n".join(["MIIEabcd+/" * 6] * 3 + ["Qw"])
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00\n\n"
    texts = {
        f"a\n{begin}\n{body}\n{end}\nplain words": "a\n[secret]\nplain words",
        f"a\n{begin}\n{header}{body}\nplain words": "a\n[secret]\nplain words",
        f"a {begin}\n{body}\n\nb {begin}\n{body}\n{end} c": "a [secret]\n\nb [secret] c",
        f'{{"key": "{begin}\\n{body[:60]}\\nQw==\\n"}}': '{"key": "[secret]\\n"}',
        f"{begin} marks a key": "[secret] marks a key",
    }
    found = secret_scans.scan(spark.createDataFrame([(t,) for t in texts], "text string"), str(tmp_path / "ledger"))
    hidden = found.select("text", secret_scans.redact(found["text"], found["findings"]).alias("hidden"))
    assert {r.text: r.hidden for r in hidden.collect()} == texts


def test_license_notices(spark, none):
    rows = [(1, "x " * 30 + license_scans.NOTICES["GPL-3.0"] + " y" * 30), (2, None), (3, "all other text " * 9)]
    found = license_scans.scan(spark.createDataFrame(rows, "doc_id long, text string"), license_scans.notices(spark)).collect()
    assert [(r.doc_id, r.license, r.containment, r.first_word) for r in found] == [(1, "GPL-3.0", 1.0, 30)]
    assert license_scans.scan(none, license_scans.notices(spark)).count() == 0


def test_license_families_are_told_apart(spark):
    notices = license_scans.NOTICES
    rows = [(name, f"{prose(7, 40)} {text} {prose(8, 40)}") for name, text in notices.items()]
    rows += [("GPL-2.0-or-later GPL-3.0-or-later", notices["GPL-2.0-or-later"] + " " + notices["GPL-3.0-or-later"])]
    found = license_scans.scan(spark.createDataFrame(rows, "doc_id string, text string"), license_scans.notices(spark)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted((name, part) for name, _ in rows for part in name.split())
    assert [(r.first_word, r.end_word) for r in found if r.doc_id == "All-rights-reserved"] == [(40, 43)]


def test_classifier_tells_held_out_texts_apart(spark):
    good = [(i, prose(i, 80)) for i in range(60)]
    bad = [(100 + i, prose(i + 500, 80).upper().replace(" ", "!! ")) for i in range(40)]
    docs = spark.createDataFrame([*good, *bad, (999, None)], "doc_id long, text string")
    train = docs.where("doc_id % 2 = 0")
    model = quality_classifier.train(docs, train.where("doc_id < 60"), train, 0.6)
    scores = {r.doc_id: r.score for r in quality_classifier.scores(docs, model).collect()}
    odd = [i for i in scores if i % 2 and i < 999]
    assert min(scores[i] for i in odd if i < 60) > max(scores[i] for i in odd if i >= 100)
    assert 0 <= scores[999] <= 1


def test_main_text(spark):
    page = "<nav>menu</nav><div class='ad'>buy</div><article><h1>A &amp; B</h1><p>one<br>two <i>x</i>y<p>three</article><footer>end</footer>"
    template = "<body><div>Top line</div><p>{}</p><div>Bottom line</div></body>"
    rows = [(1, "http://a/x", page), (2, "http://b/1", template.format("First")), (3, "http://b/2", template.format("Second")), (4, None, None)]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B\n\none two xy\n\nthree", 2: "First", 3: "Second", 4: ""}
    assert main_text.shared_lines([1, 2, 3, 2], [2, 3, 1]) == [1, 2]


def test_main_text_of_copied_pages(spark):
    template = "<body><div>Top line</div><p>{}</p><div>Bottom line</div></body>"
    rows = [
        *((i, f"http://a/1?visit={i}", f"<nav>Visit {i}</nav>" + template.format("First")) for i in (1, 2, 3)),
        (4, "http://a/2", template.format("Second")),
        *((i, f"http://b/{i}", template.format("Alone")) for i in (5, 6)),
    ]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    alone = "Top line\n\nAlone\n\nBottom line"
    assert found == {1: "First", 2: "First", 3: "First", 4: "Second", 5: alone, 6: alone}


def test_template_lines_go_and_article_lines_stay(spark):
    inside = "<main><p>Share this page</p><p>{}</p><p>Ask us</p></main>"
    article = "<article><p>In short</p><p>{}</p></article>"
    rows = [(k, f"http://{host}/{k}", page.format(f"Text {k}")) for k, (host, page) in enumerate([("a", inside), ("a", inside), ("b", article), ("b", article)])]
    found = {r.page_id: r.text for r in main_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {0: "Text 0", 1: "Text 1", 2: "In short\n\nText 2", 3: "In short\n\nText 3"}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        own, other = ([rng.randint(0, 4) for _ in range(rng.randint(0, 12))] for _ in range(2))
        best = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
        for i, a in enumerate(own):
            for k, b in enumerate(other):
                best[i + 1][k + 1] = best[i][k] + 1 if a == b else max(best[i][k + 1], best[i + 1][k])
        found, rest = main_text.shared_lines(own, other), iter(other)
        assert len(found) == best[-1][-1] and all(own[i] in rest for i in found)
    assert main_text.shared_lines([7] * 4000, [7] * 4000) == list(range(4000))
