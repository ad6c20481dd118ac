"""Find benchmark items in documents, also where their numbers, names or units were changed.

Texts are brought to a template: numbers, the units behind them and names become typed placeholders, and the other
words lose case and punctuation. Windows of template words are hashed and joined with those of the benchmark. Matches
that lie in step, or nearly so where words were put in or left out, are one copy of an item. In a copy, each value of the item must stand for one value of the
document throughout, which tells a question with new values from text that merely looks alike. Two values may get the same
new one.
Everything runs as SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeferry.llm.storage import stored

WINDOW = 8  # template words
PLAIN = 2  # words besides values that a window needs to match by its template, or it would fit any table
SHORT_PLAIN = 3  # the same for an item with fewer words than a window, in which names are no values
BITS = 1 << 20  # of the table that tells most windows apart from the benchmark's before they are joined
BROADCAST_WINDOWS = 1_000_000  # of the benchmark, 24 bytes each; more are joined by a shuffle

# Private characters that mark a value, and stand for it in the template.
NUMBER, UNIT, NAME, POINT = "\ue001", "\ue002", "\ue003", "\ue004"
MARKED = f"^[{NUMBER}-{NAME}]"

# What a window's words may differ in: all values, numbers and units only, or nothing.
VALUES_FREE, NUMBERS_FREE, LITERAL = range(3)
KINDS = {VALUES_FREE: MARKED, NUMBERS_FREE: f"^[{NUMBER}{UNIT}]"}
# Any capitalised word may be a name, also the first of a sentence; one that is none stands for itself in a copy.
NAMES = r"(?=\p{Lu}\p{Ll})(?<![\p{L}\p{M}\p{N}'’\ue004])"
GAPS = r"[\s\p{Z}\p{P}\p{S}\p{C}&&[^\ue001-\ue004]]+"
DIGIT = r"\p{N}"
SURNAMES = r" (?=\p{Lu}\p{Ll})(?<=\p{Lu}\p{Ll}{1,30} )"  # the space in a name of several words, which is one value
POINTS = r"(?<=\p{N})[.,:/](?=\p{N})"

# Units that may follow a number, in lower or upper case.
UNITS = [
    "%", "percent", "mm", "cm", "m", "km", "meters?", "metres?", "miles?", "feet", "inch(?:es)?",
    "mg", "g", "kg", "grams?", "pounds?", "tons?", "ml", "l", "lit(?:er|re)s?", "gallons?",
    "seconds?", "minutes?", "hours?", "days?", "weeks?", "months?", "years?",
    "cents?", "dollars?", "euros?", "usd", "eur", "degrees?", "mph", "kmh",
]
VALUES = rf"(?i)(\p{{N}}[\p{{N}}{POINT}]*)(?:\s*({'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))?"


def marked_text(text: Column) -> Column:
    """The text in lower case with a mark before each value. A number always has a unit, maybe an empty one."""
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), SURNAMES, POINT)
    named = F.regexp_replace(joined, NAMES, f" {NAME}")
    valued = F.regexp_replace(F.regexp_replace(named, POINTS, POINT), VALUES, f" {NUMBER}$1 {UNIT}$2 ")
    return F.lower(F.when(text.rlike(DIGIT), valued).otherwise(named))


def template_windows(rows: DataFrame, shapes: list[tuple[int, int]], among: Column | None = None) -> DataFrame:
    """Explode ``text`` to one row per window: the other columns, ``at``, ``length``, ``kind``, ``window`` and ``values``.

    ``shapes`` are the lengths and kinds of windows to make. ``values`` are the marked words of the window. With
    ``among``, a table of bits from ``bits_of``, only windows whose bit is set are given; without it, windows shorter than
    ``WINDOW`` are made of whole texts only. A text with none gives one row without a window.
    """
    others = [name for name in rows.columns if name != "text"]
    found = rows.select(*others, marked_text(F.col("text")).alias("marked"), *([] if among is None else [among.alias("bits")]))
    found = found.withColumn("words", F.array_remove(F.split("marked", GAPS), ""))
    for kind in sorted({kind for _, kind in shapes}):
        found = found.withColumn(f"hashes_{kind}", word_hashes(kind))
    for length, kind in shapes:
        fits = F.size("words") == length if among is None and length < WINDOW else F.size("words") >= length
        found = found.withColumn(f"windows_{length}_{kind}", F.when(fits, run_hashes(length, kind)))
    chosen = [chosen_windows(length, kind, among is not None) for length, kind in shapes]
    every = chosen[0] if len(chosen) == 1 else F.flatten(F.array_compact(F.array(*chosen)))
    # The outer form keeps Spark from working out all windows once more to see whether there are any.
    return found.select(*others, F.explode_outer(every).alias("found")).select(*others, "found.*")


def run_hashes(length: int, kind: int) -> Column:
    """The hash of every run of ``length`` words."""
    hashes = F.col(f"hashes_{kind}")
    return F.transform(F.sequence(F.lit(0), F.size("words") - length),
                       lambda i: F.xxhash64(F.lit(kind), *[hashes[i + k] for k in range(length)]))


def chosen_windows(length: int, kind: int, sifted: bool) -> Column:
    """The windows of one shape with their places and values, if ``sifted`` only those that ``bits`` holds."""
    windows = F.col(f"windows_{length}_{kind}")
    places = F.when(F.size(windows) > 0, F.sequence(F.lit(0), F.size(windows) - 1))
    if sifted:
        places = F.filter(places, lambda i: has_bit(F.col("bits"), windows[i]))
    return F.transform(places, lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"), F.lit(kind).alias("kind"), windows[i].alias("window"),
        F.filter(F.slice("words", i + 1, length), lambda w: w.rlike(MARKED)).alias("values")))


def word_hashes(kind: int) -> Column:
    """The hashes of ``words``, those that may differ by their mark alone, the others without it."""
    def literal(w: Column) -> Column:
        return F.when(w.rlike(MARKED), F.substring(w, 2, 1 << 30)).otherwise(w)

    def replaced(w: Column) -> Column:
        if kind == LITERAL:
            return literal(w)
        return F.when(w.rlike(KINDS[kind]), F.substring(w, 1, 1)).otherwise(w if kind == VALUES_FREE else literal(w))

    plain = F.transform("words", lambda w: F.xxhash64(w))
    return F.when(F.col("marked").rlike(f"[{NUMBER}-{NAME}]"), F.transform("words", lambda w: F.xxhash64(replaced(w)))).otherwise(plain)


def item_windows(benchmark: DataFrame) -> DataFrame:
    """The windows to look for: ``item_id``, ``form``, ``item_at``, ``length``, ``kind``, ``window``, ``item_values``, ``words``."""
    # A copy in capitals shows no names, so each item is looked for without names too.
    forms = F.posexplode(F.array("text", F.lower("text"))).alias("form", "text")
    shapes = [(WINDOW, VALUES_FREE), (WINDOW, LITERAL), *[(n, kind) for n in range(1, WINDOW) for kind in (NUMBERS_FREE, LITERAL)]]
    found = template_windows(benchmark.select("item_id", "text").distinct().select("item_id", forms), shapes)
    numbers = F.size(F.filter("values", lambda w: ~w.startswith(NAME)))
    kind = F.when(F.col("length") == WINDOW, F.when(F.size("values") <= WINDOW - PLAIN, VALUES_FREE).otherwise(LITERAL)).otherwise(
        F.when(F.col("length") - numbers >= SHORT_PLAIN, NUMBERS_FREE).otherwise(LITERAL))
    found = found.where(F.col("window").isNotNull() & (F.col("kind") == kind)).withColumnsRenamed({"at": "item_at", "values": "item_values"})
    sizes = found.groupBy("item_id", "form").agg(F.max(F.col("item_at") + F.col("length")).alias("words"))
    return found.join(sizes, ["item_id", "form"])


def has_bit(bits: Column, window: Column) -> Column:
    place = window.bitwiseAND(BITS - 1)
    return F.get(bits, F.shiftright(place, 6).cast("int")).bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))) != 0


def bits_of(windows: DataFrame) -> Column:
    """A table of ``BITS`` bits, as 64-bit numbers, in which every window's bit is set."""
    place = F.col("window").bitwiseAND(BITS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63).cast("int"))
    set_bits = windows.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits"))
    every = windows.sparkSession.range(BITS >> 6).withColumnRenamed("id", "at").join(set_bits, "at", "left")
    in_order = F.array_sort(F.collect_list(F.struct("at", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return every.agg(F.transform(in_order, lambda x: x["bits"]).alias("bits")).scalar()


def consistent(pairs: Column) -> Column:
    """Whether each value of the item stands for one value of the document."""
    return F.size(F.array_distinct(F.transform(pairs, lambda pair: pair["a"]))) == F.size(pairs)


def merged(steps: Column) -> Column:
    """Put the steps of a copy together, the longest first, without those that contradict the values so far."""
    def add(copy: Column, step: Column) -> Column:
        pairs = F.array_union(copy["pairs"], step["pairs"])
        return F.when(consistent(pairs), F.struct(
            F.array_union(copy["places"], step["places"]).alias("places"), pairs.alias("pairs"))).otherwise(copy)

    in_order = F.reverse(F.array_sort(steps))
    first = F.struct(in_order[0]["places"].alias("places"), in_order[0]["pairs"].alias("pairs"))
    return F.aggregate(in_order, first, add)


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """The benchmark items that documents hold: ``doc_id``, ``item_id``, ``share`` and ``changed``.

    An item counts as held when windows that lie nearly in step in the document cover at least ``min_share`` of its words
    and its values are replaced consistently; ``changed`` tells whether any value was. Windows with fewer than two words
    besides values would fit any table, so they are found word for word only. An item with fewer than eight words is found
    as a whole: with other numbers if it has three other words, else word for word. Null texts match nothing. Repeated rows are reported once; rows without an id are reported under null.
    """
    items = stored(item_windows(benchmark), "benchmark-windows")
    shapes = [(r["length"], r["kind"]) for r in items.select("length", "kind").distinct().collect()]
    items = items.drop("length", "kind")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), "text")
    windows = template_windows(rows, sorted(shapes) or [(WINDOW, VALUES_FREE)], bits_of(items))
    if items.count() <= BROADCAST_WINDOWS:
        items = F.broadcast(items)
    pairs = F.arrays_zip(F.col("item_values").alias("a"), F.col("values").alias("b"))
    matched = windows.join(items, "window").select(
        "doc_id", "row", "item_id", "form", "words", "item_at", (F.col("at") - F.col("item_at")).alias("step"), pairs.alias("pairs"))
    copy = ["doc_id", "row", "item_id", "form", "words"]
    steps = matched.groupBy(*copy, "step").agg(
        F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set("pairs"))).alias("pairs"))
    # Stretches as long as the item overlap by half, so steps that differ by less than half of it meet in one.
    half = F.floor(F.col("step") * 2 / F.col("words"))
    near = steps.where(consistent(F.col("pairs"))).select(
        *copy, F.explode(F.array(half, half + 1)).alias("stretch"),
        F.struct(F.size("places").alias("size"), "step", "places", "pairs").alias("step"))
    copies = near.groupBy(*copy, "stretch").agg(merged(F.collect_list("step")).alias("copy")).select(*copy, "copy.*")
    covered = F.size(F.array_distinct(F.flatten(F.transform("places", lambda at: F.sequence(at, at + F.least(F.col("words"), F.lit(WINDOW)) - 1)))))
    share = covered / F.col("words")
    return copies.where(share >= min_share).groupBy("doc_id", "item_id").agg(
        F.max(share).alias("share"), F.min(F.exists("pairs", lambda pair: pair["a"] != pair["b"])).alias("changed"))
