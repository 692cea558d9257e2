"""Fill-in-the-middle training texts: a document cut in three and put in another order.

Models learn to fill gaps from documents whose middle comes last. The two cuts of a
document lie between words, at places that a keyed hash of its id picks by number:
"after the k-th word". So the task is to find the k-th boundary of a text fast and in
little memory, for texts from one word to many millions. The boundaries of a text are
kept as a compressed set: its places are dealt over containers of 65,536 characters,
and each container is stored as a plain array, as a bitmap or as runs, whichever is
smallest. Running totals say which container holds the k-th boundary; a select inside
it gives the place.

The tasks return places, not texts: Spark cuts and joins the texts itself.

Defined results: a NULL text counts as empty, and a NULL id hashes like an empty one. An
empty text and one that already holds a marker stay as they are. Repeated rows get
equal results. Other columns, whatever their names, stay; an older column of the
result's name is replaced.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.words import SPACED, slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Key of the hash that picks documents, forms and cuts.
SEED = 42
#: Of 100 documents, how many are cut.
CUT = 50
#: Of 100 cut documents, how many have the suffix first.
SUFFIX_FIRST = 80

SPAN_BITS = 16
_BITS_OF = np.array([n.bit_count() for n in range(256)], np.int64)


class _Array:
    """Few places: each as a 16-bit number."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class _Bitmap:
    """Many places: one bit for each of the container's characters."""

    def __init__(self, places: np.ndarray):
        bits = np.zeros(1 << SPAN_BITS, bool)
        bits[places] = True
        self.bits = np.packbits(bits)

    def select(self, k: int) -> int:
        totals = np.cumsum(_BITS_OF[self.bits])
        byte = int(np.searchsorted(totals, k, "right"))
        inside = np.flatnonzero(np.unpackbits(self.bits[byte : byte + 1]))
        return 8 * byte + int(inside[k - (totals[byte - 1] if byte else 0)])


class _Runs:
    """Places in a row: where each run begins, and how many places stand before it."""

    def __init__(self, places: np.ndarray, begins: np.ndarray):
        self.starts, self.before = places[begins].astype(np.uint16), begins.astype(np.uint16)

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


class BoundarySet:
    """A compressed set of rising places, which gives the k-th of them."""

    def __init__(self, places: np.ndarray):
        keys = places >> SPAN_BITS
        edges = np.flatnonzero(np.diff(keys, prepend=-1, append=-1)) if len(places) else np.zeros(1, np.int64)
        self.keys = keys[edges[:-1]]
        self.totals = edges[1:]
        self.containers = [self._container(places[a:b] & ((1 << SPAN_BITS) - 1)) for a, b in zip(edges[:-1], edges[1:])]

    @staticmethod
    def _container(places: np.ndarray) -> _Array | _Bitmap | _Runs:
        begins = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        if 2 * len(begins) < min(len(places), 1 << (SPAN_BITS - 4)):
            return _Runs(places, begins)
        return _Array(places) if len(places) <= 1 << (SPAN_BITS - 4) else _Bitmap(places)

    def __len__(self) -> int:
        return int(self.totals[-1]) if len(self.totals) else 0

    def select(self, k: int) -> int:
        """The k-th smallest place, from 0."""
        which = int(np.searchsorted(self.totals, k, "right"))
        before = int(self.totals[which - 1]) if which else 0
        return (int(self.keys[which]) << SPAN_BITS) + self.containers[which].select(k - before)


def boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The places, in characters, behind all words of each text and behind white space
    at its end, and where each text's places begin (one offset more than texts)."""
    raw, at = text_bytes(texts)
    begun = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=begun[1:])
    word = SPACED[raw]
    ends = np.zeros(len(raw), bool)
    ends[:-1] = word[:-1] & ~word[1:]
    ends[at[1:][np.diff(at) > 0] - 1] = True
    places = np.flatnonzero(ends) + 1
    first = np.searchsorted(places, at, "right")
    return begun[places] - np.repeat(begun[at[:-1]], np.diff(first)), first


def cuts_of(text: Column, first: Column, second: Column) -> Column:
    """A struct of the text's number of units (a word with the white space before it, or
    white space at the end) and of two places, in characters.

    `first` and `second` are any whole numbers. Their remainders by the number of units
    and one say after how many units the smaller and the larger cut come. Where they are
    NULL, so are the cuts.
    """
    kind = pa.struct([("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])

    @arrow_udf("n long, low long, high long")
    def cut(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        rows = []
        for piece in slices(pa.RecordBatch.from_arrays([texts, firsts, seconds], ["text", "first", "second"]), 0):
            places, edge = boundaries(piece.column(0))
            for k, (a, b) in enumerate(zip(piece.column(1).to_pylist(), piece.column(2).to_pylist())):
                n = int(edge[k + 1] - edge[k])
                if a is None or b is None:
                    rows.append((n, None, None))
                    continue
                held = BoundarySet(places[edge[k] : edge[k + 1]])
                units = sorted((a % (n + 1), b % (n + 1)))
                rows.append((n, *[held.select(u - 1) if u else 0 for u in units]))
        return pa.array([dict(zip(("n", "low", "high"), row)) for row in rows], kind)

    return cut(text, first, second)


def fill_in_middle(documents: DataFrame, seed: int = SEED, cut: int = CUT, suffix_first: int = SUFFIX_FIRST, name: str = "fim") -> DataFrame:
    """The documents with one more column `name`: a struct of the number of units `n`, the
    form (plain, psm or spm), the characters of prefix and middle, and the text `output`.

    psm is prefix, suffix, middle; spm is suffix, prefix, middle. Each part follows its marker.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = lambda k: F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (number(2) % 100 >= cut), "plain")
        .when(number(3) % 100 < suffix_first, "spm")
        .otherwise("psm")
    )
    is_cut = lambda column: F.when(form != "plain", column)
    cuts = cuts_of(text, is_cut(number(0)), is_cut(number(1)))
    made = documents.withColumn(name, F.struct(form.alias("form"), cuts.alias("cuts")))

    at = F.col(f"{name}.cuts")
    low, high = at["low"], at["high"]
    prefix, middle = F.substring(text, F.lit(1), low), F.substring(text, low + 1, high - low)
    suffix = F.substring(text, high + 1, F.length(text))
    parts = {"psm": (PREFIX, prefix, SUFFIX, suffix), "spm": (SUFFIX, suffix, PREFIX, prefix)}
    joined = {k: F.concat(F.lit(a), x, F.lit(b), y, F.lit(MIDDLE), middle) for k, (a, x, b, y) in parts.items()}
    chosen = F.col(f"{name}.form")
    output = F.when(chosen == "plain", text).when(chosen == "psm", joined["psm"]).otherwise(joined["spm"])
    return made.withColumn(
        name, F.struct(at["n"].alias("n"), chosen.alias("form"), low.alias("prefix_chars"), (high - low).alias("middle_chars"), output.alias("output"))
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    parts = F.split(output, "<[PSM]>")
    order = lambda *at: F.concat(*[F.get(parts, F.lit(n)) for n in at])
    return F.when(form == "plain", output).when(form == "psm", order(1, 3, 2)).otherwise(order(2, 3, 1))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Form, cuts and digests of every document's training text, and of the text rebuilt from it."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    made = fill_in_middle(documents).select("doc_id", "fim.*")
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
