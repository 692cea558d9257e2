"""Benchmark decontamination with a distributed positional inverted index.

`build_index` turns the documents into blocks of about a million words. A block
stores, for each term in it, the sorted positions where the term stands. The
blocks are spread over the cluster and are written once; any number of test sets
can be looked up in them afterwards.

`search` sends the test items to every block. For each window of an item it
takes the positions of the window's rarest term in the block, shifts them to
where the window would begin, and intersects them with the shifted positions of
the next rarest term, and so on, until nothing is left or every term agrees. With
`slop` above 0 a term may stand that many words away from its place (a proximity
match); with 0 only exact phrases match.

Defined results: a NULL, empty or wordless text has 0 words and no matches; items
without words match nothing; an item with fewer words than the window is one
window as a whole; items with a NULL id mark words but are not named. A document's NULL
id stays NULL. Repeated
documents and repeated items are each handled on their own, and items that share
an id count once. Other columns of either table are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import LETTERS, hashed_words, slices
from starloom.session import new_work_dir

WINDOW = 13
BLOCK_WORDS = 1 << 20
#: Test items travel to the tasks in portions of at most this many text bytes.
ITEM_BYTES = 32_000_000

INDEX_SCHEMA = "ids array<long>, bounds binary, terms binary, counts binary, positions binary, block long"
FOUND_SCHEMA = (
    "doc_id long, n_words long, matches array<struct<start: long, length: long, item_id: string>>, block long, place long"
)


def _block(ids: list[int | None], words: list[np.ndarray], sizes: list[np.ndarray]) -> dict[str, bytes | list[int | None]]:
    hashes = np.concatenate(words)
    bits = np.uint64(max(20, len(hashes).bit_length()))
    low = (np.uint64(1) << bits) - np.uint64(1)
    postings = np.sort((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64))
    terms = postings & ~low
    first = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]])) if len(terms) else np.empty(0, np.int64)
    return {
        "ids": ids,
        "bounds": np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int64).tobytes(),
        "terms": terms[first].tobytes(),
        "counts": np.diff(np.append(first, len(terms))).astype(np.uint32).tobytes(),
        "positions": (postings & low).astype(np.uint32).tobytes(),
    }


def build_index(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The positional index of the documents, one row per block."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, words, sizes, n = [], [], [], 0
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, 1):
                hashes, bounds = hashed_words(part.column(1), LETTERS)
                ids += part.column(0).to_pylist()
                words.append(hashes)
                sizes.append(np.diff(bounds))
                n += len(hashes)
                if n >= BLOCK_WORDS:
                    yield pa.RecordBatch.from_pylist([_block(ids, words, sizes) | {"block": block}])
                    block += 1
                    ids, words, sizes, n = [], [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_block(ids, words, sizes) | {"block": block}])

    return documents.select(
        F.col(id_column).cast("long"), F.col(text_column).cast("string")
    ).mapInArrow(blocks, INDEX_SCHEMA)


class Windows:
    """All windows of a portion of test items, as rows of term hashes."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        words, bounds = hashed_words(pa.array([text for _, text in items], pa.string()), LETTERS)
        rows, lengths, owners = [], [], []
        for k, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
            if b > a:
                n = min(window, b - a)
                found = np.zeros((b - a - n + 1, window), np.uint64)
                found[:, :n] = np.lib.stride_tricks.sliding_window_view(words[a:b], n)
                rows.append(found)
                lengths.append(np.full(len(found), n))
                owners.append(np.full(len(found), k))
        self.ids = [None if i is None else str(i) for i, _ in items]
        self.terms = np.concatenate(rows) if rows else np.empty((0, window), np.uint64)
        self.lengths = np.concatenate(lengths) if rows else np.empty(0, np.int64)
        self.owners = np.concatenate(owners) if rows else np.empty(0, np.int64)


def _matches(block: dict[str, np.ndarray], asked: Windows, slop: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows that occur in the block and the positions where they begin."""
    terms, counts, positions, bounds = (block[k] for k in ("terms", "counts", "positions", "bounds"))
    none = np.empty(0, np.int64), np.empty(0, np.int64)
    if not len(terms) or not len(asked.terms):
        return none
    bits = np.uint64(max(20, len(positions).bit_length()))
    wanted = asked.terms & ~((np.uint64(1) << bits) - np.uint64(1))
    row = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    width = wanted.shape[1]
    used = np.arange(width) < asked.lengths[:, None]
    df = np.where(terms[row] == wanted, counts[row].astype(np.int64), 0)
    live = np.flatnonzero(np.where(used, df, 1).min(axis=1) > 0)
    if not len(live):
        return none
    by_rarity = np.argsort(np.where(used, df, np.iinfo(np.int64).max)[live], axis=1, kind="stable")
    row, length = row[live], asked.lengths[live]
    first = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    stride = np.int64(len(positions) + 2 * slop + width + 1)
    postings = np.repeat(np.arange(len(terms)), counts) * stride + positions
    rarest = row[np.arange(len(live)), by_rarity[:, 0]]
    n = counts[rarest].astype(np.int64)
    window = np.repeat(np.arange(len(live)), n)
    nth = np.arange(len(window)) - np.repeat(np.cumsum(n) - n, n)
    begin = positions[first[rarest][window] + nth].astype(np.int64) - by_rarity[window, 0]
    keep = begin >= 0
    window, begin = window[keep], begin[keep]
    for k in range(1, width):
        more = k < length[window]
        if not more.any():
            break
        offset = by_rarity[window, k]
        place = begin + offset
        low = row[window, offset] * stride + np.maximum(place - slop, 0)
        at = np.searchsorted(postings, low)
        ok = postings[np.minimum(at, len(postings) - 1)] <= row[window, offset] * stride + place + slop
        ok &= at < len(postings)
        keep = ok | ~more
        window, begin = window[keep], begin[keep]
    last = begin + length[window] - 1
    keep = last < len(positions)
    window, begin, last = window[keep], begin[keep], last[keep]
    same = np.searchsorted(bounds, begin, "right") == np.searchsorted(bounds, last, "right")
    return live[window[same]], begin[same]


def _search(index: DataFrame, items: list[tuple[str | None, str | None]], window: int, slop: int) -> DataFrame:
    kinds = {"bounds": np.int64, "terms": np.uint64, "counts": np.uint32, "positions": np.uint32}

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = Windows(items, window)
        for batch in batches:
            for stored in batch.to_pylist():
                block = {k: np.frombuffer(stored[k], kind) for k, kind in kinds.items()}
                found, begin = _matches(block, asked, slop)
                bounds = block["bounds"]
                doc = np.searchsorted(bounds, begin, "right") - 1
                order = np.lexsort((begin, doc))
                matches: list[list[dict]] = [[] for _ in stored["ids"]]
                for w, p, d in zip(found[order].tolist(), begin[order].tolist(), doc[order].tolist()):
                    matches[d].append(
                        {"start": p - int(bounds[d]), "length": int(asked.lengths[w]), "item_id": asked.ids[asked.owners[w]]}
                    )
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(stored["ids"], pa.int64()),
                        pa.array(np.diff(bounds)),
                        pa.array(matches, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("item_id", pa.string())]))),
                        pa.array(np.full(len(stored["ids"]), stored["block"], np.int64)),
                        pa.array(np.arange(len(stored["ids"]))),
                    ],
                    ["doc_id", "n_words", "matches", "block", "place"],
                )

    return index.mapInArrow(look, FOUND_SCHEMA)


def search(
    index: DataFrame,
    items: DataFrame,
    id_column: str = "item_id",
    text_column: str = "text",
    window: int = WINDOW,
    slop: int = 0,
) -> DataFrame:
    """Every indexed document with its word count and all its matches.

    The items are looked up in portions of bounded size, so a large test set
    costs more passes over the index and not more memory.
    """
    asked = items.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).cast("string").alias("text"))
    size = asked.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    portions = size // ITEM_BYTES + 1
    portion = lambda k: [tuple(r) for r in asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(portions)) == k).collect()]
    if portions == 1:
        return _search(index, portion(0), window, slop).drop("block", "place")
    # Each portion's finds are stored before the next portion is fetched, so only one is held.
    spark, folder = index.sparkSession, new_work_dir(index.sparkSession, "phrase-matches")
    for k in range(portions):
        _search(index, portion(k), window, slop).write.parquet(f"{folder}/portion={k}")
    return (
        spark.read.parquet(folder)
        .groupBy("block", "place")  # ids can be shared
        .agg(F.first("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("matches"))).alias("matches"))
        .drop("block", "place")
    )


def contamination(found: DataFrame) -> DataFrame:
    """Per document: words inside any match, the items that match, and whether
    the matches cover a twentieth of its words or more."""
    covered = F.aggregate(
        "matches",
        F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("hit")),
        lambda a, m: F.struct(
            F.greatest(a["end"], m["start"] + m["length"]).alias("end"),
            (a["hit"] + F.greatest(F.lit(0), m["start"] + m["length"] - F.greatest(a["end"], m["start"]))).alias("hit"),
        ),
        lambda a: a["hit"],
    )
    items = F.array_sort(F.array_compact(F.array_distinct(F.transform("matches", lambda m: m["item_id"]))))
    return found.select("doc_id", "n_words", covered.alias("n_hit"), items.alias("items")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def stored_index(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Build the index, write it to the shared folder and read it back."""
    folder = new_work_dir(spark, "phrase-index")
    build_index(documents).write.parquet(folder)
    return spark.read.parquet(folder)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document against every benchmark item."""
    index = stored_index(spark, spark.read.parquet(f"{folder}/documents.parquet"))
    return contamination(search(index, spark.read.parquet(f"{folder}/benchmark.parquet")))


def drop_contaminated(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents without those that hold benchmark passages.

    The verdict depends on the text alone, so rows are told by a 64-bit hash of their
    text: one without an id or with a shared one is judged like any other.
    """
    text_hash = F.xxhash64("text")
    index = stored_index(spark, documents.select(text_hash.alias("doc_id"), "text"))
    found = contamination(search(index, spark.read.parquet(f"{folder}/benchmark.parquet")))
    bad = found.where("contaminated").select(F.col("doc_id").alias("contaminated_text")).distinct()
    return documents.join(bad, text_hash == bad["contaminated_text"], "left_anti")
