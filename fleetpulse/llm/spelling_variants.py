"""Groups the spelling variants of words across a corpus.

Two words are near if one inserted, deleted or replaced character leads from one to the
other. Near words are found by asymmetric chunks. The shorter word is cut into two disjoint
chunks. One edit leaves one of them as it is, and the longer word has it at the same place,
or one further along if it lies behind the edit. The chunk with the edit is halved again in
the same way, until few characters are left, so the words that meet differ in a short
stretch only. Each word gives the chunks that an edit in one stretch would keep, and meets
the positional grams of words of its own length and of one more. Each meeting is verified.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot

_NO_LETTERS = "[^A-Za-zÀ-ÿ]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Words of up to 16 characters end in stretches of two; longer ones are rare enough to stop at an eighth.
_STRETCHES = 8
_SHORT = 64


def word_counts(docs: DataFrame, text_col: str = "text", least_chars: int = 6, least_count: int = 5) -> DataFrame:
    """``word`` and ``n``, how often it stands in all texts.

    A word is a run of Latin letters, with A-Z lower-cased. Null and empty texts have none.
    """
    runs = docs.select(F.explode(F.split(F.col(text_col).cast("string"), _NO_LETTERS)).alias("run"))
    runs = runs.where(F.length("run") >= least_chars).groupBy("run").agg(F.count("*").alias("n"))
    words = runs.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return words.where(F.col("n") >= least_count)


def _kept_chunks(word: Column, chars: Column, extra: int) -> Column:
    """For each stretch, a code of all that lies around it in a word of ``chars`` characters.

    ``word`` itself has ``extra`` characters more, which lie in the stretch.
    """
    stretches = F.greatest(F.least(F.ceil(chars / 2), F.lit(_STRETCHES)), F.lit(1)).cast("int")
    bound = lambda k: F.floor(k * chars / stretches).cast("int")

    def around(k: Column) -> Column:
        tail = F.substr(word, bound(k + 1) + extra + 1)
        return F.xxhash64(chars, k, F.substr(word, F.lit(1), bound(k)), tail)

    return F.transform(F.sequence(F.lit(0), stretches - 1), around)


def _one_edit(a: Column, b: Column) -> Column:
    """Whether one edit leads from ``a`` to ``b``, which is as long or one character longer."""
    same = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    at = F.array_position(same, False).cast("int")
    rest = F.substr(a, F.when(F.length(a) == F.length(b), at + 1).otherwise(at)) == F.substr(b, at + 1)
    # The distance takes a time that grows with the square of the length.
    return F.when(F.length(b) <= _SHORT, F.levenshtein(a, b, 1) == 1).otherwise((at > 0) & rest)


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct ``word`` values that are one edit apart, in both directions.

    Columns: ``word``, ``n``, ``near`` and ``near_n``.
    """
    chars = F.length("word")
    chunks = words.select("word", "n", F.explode(_kept_chunks(F.col("word"), chars, 0)).alias("code"))
    both = F.concat(_kept_chunks(F.col("word"), chars, 0), _kept_chunks(F.col("word"), chars - 1, 1))
    grams = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.explode(both).alias("code"))
    ahead = (F.length("near") - F.length("word") == 1) | ((F.length("near") == F.length("word")) & (F.col("word") < F.col("near")))
    pairs = chunks.join(grams, "code").where(ahead & _one_edit(F.col("word"), F.col("near")))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    turned = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.explode(turned).alias("p")).select("p.*")


def variant_groups(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word with the form it is a variant of, and the root of its group.

    ``words`` has distinct ``word`` values with their counts ``n``; other columns are left
    out, and so are null words. The ``form`` is the near word with the largest count, the
    first one of equals, if it occurs ``ratio`` times as often or more; else null. ``root``
    follows the forms to the last. Columns: ``word``, ``form``, ``root``, ``n``, ``n_near``
    and ``form_n``.
    """
    folder = run_folder(words.sparkSession, "spelling-variants")
    words = write_snapshot(words.select("word", F.col("n").cast("long").alias("n")).where("word IS NOT NULL"), folder)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = near.select("word", "n_near", "best.form", (-F.col("best.less")).alias("form_n"))
    known = F.col("form_n") >= ratio * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("form")).alias("form"), F.when(known, F.col("form_n")).alias("form_n")
    )
    found = write_snapshot(found, folder)

    # Each pass doubles the steps taken. Counts grow along the way, so it ends.
    steps = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    open_ = not steps.isEmpty()
    while open_:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = write_snapshot(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), folder)
        open_ = not steps.where("moved").isEmpty()
        steps = steps.drop("moved")
    found = found.join(steps, "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
