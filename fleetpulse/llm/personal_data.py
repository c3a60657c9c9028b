"""Personal data in texts, and words that give away whose data it is.

Addresses, networks, cards and phone numbers are found by their form. Each of their
values is a protected entity. Hiding it isn't enough if a word next to it, such as a
rare name, stands for it elsewhere. So the corpus is asked how much a word tells about
an entity: the pointwise mutual information of the two, as a share of all information
that the entity holds. It is 0 for a word that is met as often without the entity, and 1
for a word that occurs only beside it. Words above a limit are found in all texts.
``sanitise`` generalises such a word to its first letters, if these tell little enough,
and removes it otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import run_folder
from fleetpulse.sources.store import write_snapshot

KINDS = ("email", "ip", "card", "phone", "term")

# Possessive repeats keep long runs linear. A match starts where its run does, or where the last match ended.
_LOCAL = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_BESIDE_CHARS = 60
_STEM_CHARS = 3
_BLOCK = 256


def _running(steps: Column) -> Column:
    """The total before each element. Sums run in blocks, since appending copies the list."""
    grow = lambda done, x: F.array_append(done, F.element_at(done, -1) + x)
    scan = lambda xs, first: F.slice(F.aggregate(xs, F.array(first), grow), 1, F.size(xs))
    cut = lambda steps: F.transform(F.sequence(F.lit(0), F.size(steps) - 1, F.lit(_BLOCK)), lambda at: F.slice(steps, at + 1, _BLOCK))
    zero = F.lit(0).cast("long")
    totals = lambda blocks: scan(F.transform(blocks, lambda xs: F.aggregate(xs, zero, lambda a, x: a + x)), zero)
    return _once(_once(steps, cut), lambda blocks: F.flatten(F.zip_with(blocks, totals(blocks), scan)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _located(text: Column, pattern: str) -> Column:
    """All matches with start and end in code points, and the text on both sides."""
    size = lambda x: F.length(x).cast("long")

    def spans(found: Column) -> Column:
        matches, between = found["matches"], found["between"]
        steps = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, m: size(gap) + size(m))
        return F.when(F.size(matches) > 0, _once(_running(steps), lambda starts: F.transform(matches, lambda m, i: span(m, i, starts, between))))

    def span(value: Column, i: Column, starts: Column, between: Column) -> Column:
        before, after = F.get(between, i), F.get(between, i + 1)
        start = F.get(starts, i) + size(before)
        near = F.struct(F.substring(before, -_BESIDE_CHARS, _BESIDE_CHARS).alias("before"), F.substring(after, 1, _BESIDE_CHARS).alias("after"))
        return F.struct(start.alias("start"), (start + size(value)).alias("end"), value.alias("value"), near.alias("near"))

    both = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"), F.split(text, pattern, -1).alias("between"))
    return _once(both, spans)


def _luhn(digits: Column) -> Column:
    turned = F.reverse(digits)
    doubled = F.translate(turned, "0123456789", "0246813579")
    add = lambda total, i: total + F.when(i % 2 == 1, F.substr(turned, i, F.lit(1))).otherwise(F.substr(doubled, i, F.lit(1))).cast("int")
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _entities(text: Column) -> Column:
    """Personal data by form, as (start, kind_no, end, entity, near); null if there is none."""
    digits = lambda x: F.regexp_replace(x, "[^0-9]", "")
    count = lambda x: F.length(digits(x))
    # Cheap tests come first, since most texts hold no personal data.
    numbers = text.rlike(r"[0-9][0-9.\x20-]{6}")
    kinds = (
        (text.contains("@"), _EMAIL, lambda x: F.lit(True), F.lower),
        (numbers & text.rlike(_IP), _IP, lambda x: x.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), lambda x: x),
        (numbers & text.rlike(_CARD), _CARD, lambda x: F.when(count(x).between(14, 19), _luhn(digits(x))).otherwise(False), digits),
        (text.contains("+"), _PHONE, lambda x: count(x).between(10, 15), digits),
    )

    def spans(kind_no: int, may_hold: Column, pattern: str, valid: Callable, entity: Callable) -> Column:
        kept = F.filter(_located(text, pattern), lambda x: valid(x["value"]))
        name = lambda x: F.struct(x["start"], F.lit(kind_no).alias("kind_no"), x["end"], entity(x["value"]).alias("entity"), x["near"])
        return F.coalesce(F.when(may_hold, F.transform(kept, name)), F.array())

    found = [spans(k, *kind) for k, kind in enumerate(kinds)]
    return _once(F.array_sort(F.concat(*found)), lambda every: F.when(F.size(every) > 0, every))


def _words_near(near: Column) -> Column:
    """Whole words on both sides; a side of full length may begin or end within one."""
    whole = lambda side: F.when(F.length(side) < _BESIDE_CHARS, " ").otherwise("")
    before = F.split(F.lower(F.concat(whole(near["before"]), near["before"])), _NO_WORD)
    after = F.split(F.lower(F.concat(near["after"], whole(near["after"]))), _NO_WORD)
    return F.array_distinct(F.concat(F.slice(before, 2, F.size(before)), F.slice(after, 1, F.size(after) - 1)))


def revealing_terms(texts: DataFrame, entities: DataFrame, limit: float, least_contexts: int) -> DataFrame:
    """Words that tell ``limit`` or more of an entity: ``term`` and ``general``.

    ``texts`` has ``text``; ``entities`` has ``found``, as found in the same texts. A word
    counts only if it stands in ``least_contexts`` different surroundings of the entity, so
    copies of one text prove nothing. ``general`` is null where the first letters tell too much.
    """
    total = texts.count()
    mention = entities.select(F.explode("found").alias("x")).select("x.entity", _words_near(F.col("x.near")).alias("words"))
    beside = mention.select("entity", F.xxhash64("words").alias("context"), F.explode("words").alias("term")).where("term != ''")
    beside = beside.groupBy("entity", "term", "context").agg(F.count("*").alias("n"))
    beside = beside.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("contexts")).where(F.col("contexts") >= least_contexts)
    holds = entities.select(F.explode(F.array_distinct(F.transform("found", lambda x: x["entity"]))).alias("entity")).groupBy("entity").agg(F.count("*").alias("entity_texts"))

    words = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), _NO_WORD))).alias("term")).groupBy("term").agg(F.count("*").alias("uses"))
    stem = F.left("term", F.lit(_STEM_CHARS))
    words = write_snapshot(words, run_folder(texts.sparkSession, "personal-data"))
    stems = words.groupBy(stem.alias("stem")).agg(F.sum("uses").alias("stem_uses"))

    # Mutual information over own information: (log p(e|t) - log p(e)) / -log p(e).
    own = F.log(F.lit(float(max(total, 1))) / F.col("entity_texts"))
    told = lambda uses: 1 + F.log(F.least(F.col("together") / F.col(uses), F.lit(1.0))) / own
    judged = beside.join(holds, "entity").join(words, "term").where((own > 0) & (told("uses") >= limit))
    judged = judged.withColumn("stem", stem).join(stems, "stem")
    general = F.when(F.max(told("stem_uses")) < limit, F.first("stem"))
    return judged.groupBy("term").agg(general.alias("general"))


def find(docs: DataFrame, limit: float = 0.9, least_contexts: int = 3, text_col: str = "text") -> DataFrame:
    """``docs`` with ``personal_data``: spans (start, kind_no, end, general), by start and kind.

    Starts and ends count code points. ``kind_no`` is the place in ``KINDS``; a span of kind
    ``term`` is a word that reveals an entity, and may lie inside another span. A null or
    empty text has no spans. Texts of any length are searched whole. Repeated rows stay, and
    a column ``personal_data`` that is there already is replaced.
    """
    folder = run_folder(docs.sparkSession, "personal-data")
    docs = docs.drop("personal_data")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(text.alias("text"))
    code = F.sha2(F.col("text").cast("binary"), 256).alias("code")
    entities = texts.select("text", _entities(F.col("text")).alias("found")).where("found IS NOT NULL").select(code, "found")
    entities = write_snapshot(entities, folder)
    terms = write_snapshot(revealing_terms(texts, entities, limit, least_contexts), folder)

    words = texts.select(code, F.explode(F.array_distinct(F.split(F.lower("text"), _NO_WORD))).alias("term"))
    held = words.join(terms, "term").groupBy("code").agg(F.map_from_entries(F.collect_set(F.struct("term", "general"))).alias("held"))
    held = write_snapshot(held, folder)
    word = lambda x: F.lower(x["value"])
    term = lambda x: F.struct(x["start"], F.lit(KINDS.index("term")).alias("kind_no"), x["end"], F.element_at("held", word(x)).alias("general"))
    placed = texts.select("text", code).join(held, "code").dropDuplicates(["code"])
    placed = placed.select("code", F.transform(F.filter(_located(F.col("text"), _WORD), lambda x: F.map_contains_key("held", word(x))), term).alias("spans"))

    plain = lambda x: F.struct(x["start"], x["kind_no"], x["end"], F.lit(None).cast("string").alias("general"))
    by_form = entities.dropDuplicates(["code"]).select("code", F.transform("found", plain).alias("spans"))
    spans = by_form.unionAll(placed).groupBy("code").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"))
    spans = write_snapshot(spans, folder)
    rows = docs.select(F.struct("*").alias("row"), F.sha2(text.cast("binary"), 256).alias("code")).join(spans, "code", "left")
    none = F.array().cast(spans.schema["spans"].dataType)
    return rows.select("row.*", F.coalesce("spans", none).alias("personal_data"))


def listed(found: Column, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of these kinds as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    chosen = F.filter(found, lambda x: F.get(names, x["kind_no"]).isin(*kinds))
    return F.array_join(F.transform(chosen, lambda x: F.concat_ws(":", F.get(names, x["kind_no"]), x["start"], x["end"])), ",")


def counted(found: Column, kind: str) -> Column:
    return F.size(F.filter(found, lambda x: x["kind_no"] == KINDS.index(kind))).cast("long")


def sanitise(text: Column, found: Column) -> Column:
    """``text`` without its personal data.

    Data found by form gives way to its kind, such as ``[email]``. A revealing word keeps
    its first letters if it has a general form, and becomes ``[...]`` otherwise.
    """
    names = F.array(*(F.lit(f"[{kind}]") for kind in KINDS[:-1]), F.lit("[...]"))
    mark = F.transform(found, lambda x: F.struct(x["start"], x["end"], F.coalesce(F.concat(x["general"], F.lit("...")), F.get(names, x["kind_no"])).alias("mark")))

    def merge(done: Column, x: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"], F.greatest(last["end"], x["end"]).alias("end"), last["mark"])
        inside = F.coalesce(x["start"] < last["end"], F.lit(False))
        return F.when(inside, F.array_append(F.slice(done, 1, F.size(done) - 1), longer)).otherwise(F.array_append(done, x))

    outer = F.aggregate(mark, F.array().cast("array<struct<start:bigint,end:bigint,mark:string>>"), merge)
    until = lambda i: F.coalesce(F.get(outer, i)["start"], F.length(text)).cast("int")
    part = lambda x, i: F.concat(x["mark"], F.substr(text, (x["end"] + 1).cast("int"), until(i + 1) - x["end"].cast("int")))
    head = F.substr(text, F.lit(1), until(F.lit(0)))
    return F.when(F.size(found) == 0, text).otherwise(F.concat(head, F.array_join(F.transform(outer, part), "")))
