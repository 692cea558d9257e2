"""What each text filter removes alone, after others, and in every order.

Teams chain filters, and a filter that removes much may only remove what another
one would. This audit applies the filters in all orders and counts, per order and
step, what is removed and kept, how much of it only this filter can catch, and how
many good and toxic documents go with it.

The figures behind the filters come from one pass of a finite-state transducer over
the text's UTF-8 bytes. Its two states say whether a byte follows a word; a table
gives, for each state and byte, what to count. The spans of the words it finds go into
a hash table that compares the words themselves, so different words never count as one.

The orders are not run one by one. A document's outcome in every order follows from
the set of filters it fails, so documents are counted per set, and only those few
counts are spread over the orders.

Defined results: a NULL text counts as empty. Copies are told by their whole text: each
one fails "copy" if a smaller id has the same text. A NULL id is smaller than none and
has none smaller, and rows that share an id are not copies of each other. Labels that
name an id more than once count as marked if one of them is. An empty table has no parts
and gives no rows. Columns other than doc_id, text and the part are never read.
"""

from __future__ import annotations

import json
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.words import SLICE_BYTES, mixed, slices, text_bytes

# What the transducer notes about a byte.
BEGINS, ENDS, CAPITAL, CHARACTER, SYMBOL = 1, 2, 4, 8, 16
OUTSIDE, INSIDE = 0, 1
SYMBOLS = b"#$%&*|"
SPACES = b" \t\n\v\f\r"


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The next state for each byte, and what to note for each state and byte.

    White space leads to OUTSIDE and all else to INSIDE, whatever the state was.
    """
    state = np.full(256, INSIDE, np.uint8)
    state[list(SPACES)] = OUTSIDE
    notes = np.zeros((2, 256), np.uint8)
    notes[:, [b for b in range(256) if b & 0xC0 != 0x80]] |= CHARACTER
    notes[:, 0x41:0x5B] |= CAPITAL
    notes[:, list(SYMBOLS)] |= SYMBOL
    notes[OUTSIDE, state == INSIDE] |= BEGINS
    notes[INSIDE, state == OUTSIDE] |= ENDS
    return state, notes


STATE, NOTES = _tables()
#: Bytes of a word that are compared at once.
CHUNK = 8


def _chunks(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, at: int) -> np.ndarray:
    """Eight bytes of each word from its byte `at` on, as numbers; zeros follow its end."""
    whole = np.ndarray(len(raw) - CHUNK + 1, np.uint64, raw, strides=(1,))
    left = np.minimum(lengths - at, CHUNK).astype(np.uint64)
    return whole[starts + at] & (np.uint64(2**64 - 1) >> (np.uint64(64) - left * np.uint64(8)))


def distinct_words(raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Mark the first-placed word of each set of equal words of one text.

    All words go into one hash table at once. A slot belongs to the last word written to
    an empty one. Words that equal the owner are settled, the others try the next slot.
    """
    head = _chunks(raw, starts, lengths, 0)
    key = mixed(head ^ mixed(texts.astype(np.uint64) << np.uint64(32) ^ lengths.astype(np.uint64)))
    longer = np.flatnonzero(lengths > CHUNK)
    at = CHUNK
    while len(longer) and at < 8 * CHUNK:
        key[longer] = mixed(key[longer] ^ _chunks(raw, starts[longer], lengths[longer], at))
        at += CHUNK
        longer = longer[lengths[longer] > at]
    for word in longer:  # the rest of very long words
        key[word] ^= np.uint64(hash(raw[starts[word] + at : starts[word] + lengths[word]].tobytes()) % 2**64)

    def equal(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        same = (texts[a] == texts[b]) & (lengths[a] == lengths[b]) & (head[a] == head[b])
        unsure = np.flatnonzero(same & (lengths[a] > CHUNK) & (a != b))
        at = CHUNK
        while len(unsure) and at < 8 * CHUNK:
            x, y = a[unsure], b[unsure]
            fits = _chunks(raw, starts[x], lengths[x], at) == _chunks(raw, starts[y], lengths[y], at)
            same[unsure[~fits]] = False
            at += CHUNK
            unsure = unsure[fits & (lengths[x] > at)]
        for n in unsure:
            x, y, size = starts[a[n]], starts[b[n]], lengths[a[n]]
            same[n] = np.array_equal(raw[x + at : x + size], raw[y + at : y + size])
        return same

    size = 1 << (2 * len(starts)).bit_length()
    owner = np.full(size, -1, np.int64)
    first = np.zeros(len(starts), bool)
    waiting = np.arange(len(starts))
    slot = (key & np.uint64(size - 1)).astype(np.int64)
    while len(waiting):
        free = owner[slot] < 0
        owner[slot[free]] = waiting[free]
        holds = owner[slot]
        first[waiting[holds == waiting]] = True
        other = ~equal(waiting, holds)
        waiting, slot = waiting[other], (slot[other] + 1) & (size - 1)
    return first


def transduce(texts: pa.Array) -> dict[str, np.ndarray]:
    """The figures of each text, from one pass over the bytes of all of them."""
    n = len(texts)
    # A space behind each text ends its last word, so no word runs into the next text.
    joined = pc.binary_join(pa.ListArray.from_arrays([0, n], texts.fill_null("").cast(pa.string())), " ")
    body, _ = text_bytes(joined)
    raw = np.zeros(len(body) + 1 + CHUNK, np.uint8)
    raw[: len(body)] = body
    raw[len(body)] = 0x20
    at = text_bytes(texts)[1] + np.arange(n + 1)
    seen = raw[: len(body) + 1]
    before = np.empty(len(seen), np.uint8)
    before[0], before[1:] = OUTSIDE, STATE[seen[:-1]]
    notes = NOTES.ravel()[(before.astype(np.uint16) << 8) | seen]
    per_text = lambda places: np.diff(np.searchsorted(places, at))
    starts, ends = np.flatnonzero(notes & BEGINS), np.flatnonzero(notes & ENDS)
    words = np.searchsorted(starts, at)
    first = distinct_words(raw, starts, ends - starts, np.repeat(np.arange(n), np.diff(words)))
    return {
        "n_words": np.diff(words),
        "n_distinct": per_text(starts[first]),
        "n_capitals": per_text(np.flatnonzero(notes & CAPITAL)),
        "n_chars": np.diff(at) - 1 - per_text(np.flatnonzero(notes & CHARACTER == 0)),
        "n_symbols": per_text(np.flatnonzero(notes & SYMBOL)),
    }


FIGURES = ("n_words", "n_distinct", "n_capitals", "n_chars", "n_symbols")


def figures_of(text: Column, limit: int = SLICE_BYTES // 4) -> Column:
    """A struct of the text's words, distinct words, capitals A-Z, code points and symbols."""

    @arrow_udf(", ".join(f"{name} long" for name in FIGURES))
    def count(texts: pa.Array) -> pa.Array:
        kind = pa.struct([(name, pa.int64()) for name in FIGURES])
        parts = []
        for piece in slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0, limit):
            found = transduce(piece.column(0))
            parts.append(pa.StructArray.from_arrays([pa.array(found[name], pa.int64()) for name in FIGURES], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return count(text)


#: The filters: a letter, and when a text with the figures `f` fails it.
FILTERS = {
    "A": "f.n_words < 100",
    "B": "100 * f.n_distinct < 80 * f.n_words",
    "C": "100 * f.n_capitals > 10 * f.n_chars",
    "D": "f.n_symbols > 0",
}
#: The letter of the filter that removes copies.
COPY = "E"


def failed_sets(documents: DataFrame, labels: DataFrame, part: str = "lang", filters: dict[str, str] = FILTERS) -> DataFrame:
    """How many documents of each part fail exactly which filters, as bits in `failed`
    (the last one for copies), and how many of them are marked good and toxic.

    Only a text's digest is shuffled, never the text. Equal rows are summed per task
    first, so an id or a text that very many rows share makes few rows.
    """
    failed = F.lit(0)
    for n, rule in enumerate(filters.values()):
        failed = failed + F.when(F.expr(rule), F.lit(1 << n)).otherwise(F.lit(0))
    part_name = F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part")
    digest = F.unhex(F.sha2(F.coalesce(F.col("text"), F.lit("")), 256)).alias("digest")
    figures = documents.select("doc_id", part_name, digest, figures_of(F.col("text")).alias("f"))
    rows = figures.select("doc_id", "part", "digest", failed.alias("failed")).groupBy("doc_id", "part", "digest", "failed").agg(F.count("*").alias("rows"))

    marked = lambda column: F.max(F.coalesce(F.col(column) == 1, F.lit(False)).cast("int")).alias(f"is_{column}")
    marks = labels.where("doc_id is not null").groupBy(F.col("doc_id").alias("marked_id")).agg(marked("quality"), marked("toxic"))
    # Rows without an id have no marks; their digest spreads them over the tasks.
    place = F.coalesce("doc_id", F.xxhash64("digest"))
    known = rows.join(marks, (place == F.col("marked_id")) & F.col("doc_id").isNotNull(), "left").fillna(0, ["is_quality", "is_toxic"])

    # Of each kind of copies: all rows, those without an id, and those of the smallest id.
    kinds = known.groupBy("digest", "part", "failed", "is_quality", "is_toxic").agg(
        F.sum("rows").alias("rows"), F.sum(F.when(F.col("doc_id").isNull(), F.col("rows")).otherwise(0)).alias("nameless"),
        F.min("doc_id").alias("least"), F.min_by("rows", "doc_id").alias("at_least"),
    )
    first = F.min("least").over(Window.partitionBy("digest"))
    original = F.col("nameless") + F.when(F.col("least") == F.col("first"), F.col("at_least")).otherwise(0)
    copies = 1 << len(filters)
    split = kinds.withColumn("first", first).select(
        "part", "is_quality", "is_toxic",
        F.inline(F.array(
            F.struct("failed", original.alias("rows")),
            F.struct((F.col("failed") + copies).alias("failed"), (F.col("rows") - original).alias("rows")),
        )),
    )
    return split.groupBy("part", "failed").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("is_quality")).alias("good"), F.sum(F.col("rows") * F.col("is_toxic")).alias("toxic")
    )


def interactions(sets: DataFrame, letters: str) -> DataFrame:
    """The counts of `failed_sets` for every order of the filters and every step."""
    bit = {letter: 1 << n for n, letter in enumerate(letters)}
    orders = list(permutations(letters))
    steps = [
        {"filter_order": "".join(order), "step": step + 1, "own": bit[letter], "earlier": sum(bit[x] for x in order[:step])}
        for order in orders
        for step, letter in enumerate(order)
    ]
    table = F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order: string, step: int, own: int, earlier: int>>")
    fails = F.col("failed").bitwiseAND(F.col("own")) > 0
    gone = F.col("failed").bitwiseAND(F.col("earlier")) > 0

    def total(which: Column, count: str = "rows") -> Column:
        return F.sum(F.when(which, F.col(count)).otherwise(0))

    # Of n filters that a document fails, each comes first in one nth of all orders.
    spread = sets.withColumn("share", F.expr(f"rows * {len(orders)} div greatest(bit_count(failed), 1)"))
    return spread.select("*", F.inline(table)).groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"),
        total(fails & ~gone).alias("removed"),
        total(fails & gone).alias("redundant"),
        total(F.col("failed") == F.col("own")).alias("unique_fails"),
        total(fails & ~gone, "good").alias("good_lost"),
        total(fails & ~gone, "toxic").alias("toxic_lost"),
        total(fails, "share").alias("shapley"),
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, per language."""
    sets = failed_sets(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return interactions(sets, "".join(FILTERS) + COPY)
