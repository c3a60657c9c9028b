"""Spelling variants against a comparison of all pairs, on words made up for the test."""

import random

from fleetpulse.llm import spelling_variants


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def test_groups_equal_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    counts = {}
    for size in (1, 2, 3, 5, 6, 7, 8, 12, 17, 18, 33):
        for _ in range(12):
            word = "".join(rng.choices("abé", k=size))
            for _ in range(8):
                counts[word] = rng.choice((1, 5, 25, 25, 300))
                at, letter = rng.randrange(len(word) + 1), rng.choice(["", "a", "é"])
                word = word[:at] + letter + word[at + rng.randrange(2) :] or "a"
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if counts[v] >= 5 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    words = spark.createDataFrame([*((w, n, "x") for w, n in counts.items()), (None, 3, "x")], "word string, n int, near string")
    found = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.variant_groups(words).collect()}
    assert found == {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}
    assert len({root(w) for w in form}) > 5
    assert spelling_variants.variant_groups(words.limit(0)).count() == 0


def test_words_are_counted_in_whole_texts(spark):
    texts = ["Straße straße, STRAßE x", None, "", "straße-éclair éclair1éclair", "z" * 1_000_000 + " " + "éclair " * 3]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, n int")
    assert {r.word: r.n for r in spelling_variants.word_counts(docs, least_count=4).collect()} == {"straße": 4, "éclair": 6}


def test_very_long_words(spark):
    words = spark.createDataFrame([("a" * 200_000, 50), ("a" * 199_999, 5), ("a" * 100_000 + "b" + "a" * 99_999, 5)], "word string, n long")
    assert {len(r.form or "") for r in spelling_variants.variant_groups(words).collect()} == {0, 200_000}
