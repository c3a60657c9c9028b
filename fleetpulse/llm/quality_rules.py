"""Quality rules for raw text: fixed word rules and an n-gram likelihood ratio.

The ratio compares two multinomials over hashed words and word pairs: one counted
in texts known to be good, one in the whole corpus. A text's score is its mean
log-likelihood ratio per n-gram, so long and short texts are held to the same
threshold, and every text gets the same verdict on every run. Everything is built
from DataFrame functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_BUCKETS = 1 << 15
MIN_SCORE = -0.16
_SPACE = r"[\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where a lambda reads it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text; a null text has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), f"{_SPACE}+"), "")


def repeated_words(word_list: Column) -> Column:
    """How many words lie in three-word windows that the text holds more than once.

    Windows are sorted by hash with their place in the low digits, so equal ones
    become neighbours without comparing all pairs.
    """
    def count(w: Column) -> Column:
        n = F.size(w).cast("long")
        coded = F.transform(
            F.slice(w, 1, F.greatest(n - 2, F.lit(0)).cast("int")),
            lambda x, i: _place(F.shiftright(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)), 1), i, n),
        )
        return _bind(F.sort_array(coded), lambda s: _bind(F.sort_array(twice(s, n)), covered))

    def _place(code: Column, i: Column, n: Column) -> Column:
        return code - F.pmod(code, n) + i

    def group(code: Column, n: Column) -> Column:
        return code - F.pmod(code, n)

    def twice(s: Column, n: Column) -> Column:
        same = lambda x, i: (group(x, n) == group(F.get(s, i + 1), n)) | (group(x, n) == group(F.get(s, i - 1), n))
        return F.transform(F.filter(s, lambda x, i: F.coalesce(same(x, i), F.lit(False))), lambda x: F.pmod(x, n))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, b: a + b)

    return F.when(F.size(word_list) < 4, F.lit(0).cast("long")).otherwise(_bind(word_list, count))


def repeated_lines(text: Column) -> Column:
    """How many lines with a word equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return _bind(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def table_size(docs: DataFrame, text_col: str = "text") -> int:
    """Buckets for the n-grams of ``docs``: a power of two that grows like a vocabulary, with the root of the text."""
    characters = docs.agg(F.sum(F.length(text_col).cast("long"))).first()[0] or 0
    return max(MIN_BUCKETS, 1 << (4 * math.isqrt(characters)).bit_length())


def ngram_buckets(word_list: Column, buckets: int) -> Column:
    """Hash buckets of all words and all pairs of neighbouring words."""
    place = lambda *x: F.pmod(F.xxhash64(*x), F.lit(buckets)).cast("int")
    single = lambda w: F.transform(w, lambda x: place(x))
    pairs = lambda w: F.transform(F.slice(w, 2, F.greatest(F.size(w) - 1, F.lit(0))), lambda x, i: place(F.get(w, i), x))
    return _bind(word_list, lambda w: F.concat(single(w), pairs(w)))


def ratio_weights(
    docs: DataFrame, trusted: DataFrame, buckets: int, id_col: str = "doc_id", text_col: str = "text"
) -> Column:
    """Per bucket, log of its share in trusted texts over its share in all of ``docs``.

    The result is a constant array column of ``buckets`` whole thousandths. Counts
    cover every text, and every text whose id is in ``trusted`` counts as good. One
    n-gram is added to what a bucket has and to what it should have by its share in all
    texts, so rare n-grams weigh little. Without trusted or any texts all weights are zero.
    """
    chosen = trusted.select(F.col(id_col).alias("trusted_id")).distinct().where("trusted_id is not null")
    texts = docs.select(F.col(id_col).alias("own_id"), F.col(text_col).alias("own_text"))
    flagged = texts.join(chosen, F.col("own_id") == F.col("trusted_id"), "left")
    grams = flagged.select("trusted_id", F.explode(ngram_buckets(words(F.col("own_text")), buckets)).alias("bucket"))
    counted = grams.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted_id").alias("good")).collect()
    raw_total, good_total = (sum(row[k] for row in counted) for k in ("raw", "good"))
    weights = [0] * buckets
    if good_total:
        for row in counted:
            weights[row.bucket] = round(1000 * math.log((row.good + 1) / (row.raw * good_total / raw_total + 1)))
    return F.split(F.lit(",".join(map(str, weights))), ",").cast("array<int>")


def score(word_list: Column, weights: Column, buckets: int) -> Column:
    """Mean log-likelihood ratio of a text's n-grams; 0 for a text without words."""
    total = lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, x: a + F.get(weights, x))
    return _bind(
        ngram_buckets(word_list, buckets),
        lambda b: F.when(F.size(b) > 0, total(b) / (F.size(b) * F.lit(1000.0))).otherwise(F.lit(0.0)),
    )


def judge(
    docs: DataFrame, trusted: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` with one struct column ``quality_rules``: all counts, the score and the verdict.

    A text fails the fixed rules with under 50 words, or with more than half of its
    words in repeated three-word windows. It is kept if it passes them and scores at
    least ``min_score``. Null and empty texts have no words and fail. Repeated rows
    are judged alike; other columns pass through.
    """
    buckets = table_size(docs, text_col)
    weights = ratio_weights(docs, trusted, buckets, id_col=id_col, text_col=text_col)
    text = F.coalesce(F.col(text_col), F.lit(""))
    without = lambda chars: F.length(F.translate(text, chars, "")).cast("long")
    measured = _bind(
        words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            without(" \t\n\x0b\f\r").alias("word_chars"),
            (F.length(text) - without(_SYMBOLS)).alias("n_symbols"),
            repeated_lines(text).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
            score(w, weights, buckets).alias("score"),
        ),
    )

    def verdict(m: Column) -> Column:
        failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEATED_PERCENT * m["n_words"])
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")
        own = [m[name].alias(name) for name in names]
        return F.struct(*own, failed.alias("base_failed"), (~failed & (m["score"] >= min_score)).alias("kept"))

    return docs.withColumn("quality_rules", _bind(measured, verdict))
