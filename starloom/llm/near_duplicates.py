"""Near-duplicate documents by a prefix-tree join of their n-gram sets.

Two documents link when the Jaccard similarity of their sets of word n-grams reaches
a threshold. Documents that links connect form a group.

1. Documents with equal sets collapse into one representative, however many there are.
2. Band signatures of minimum hashes send documents that may be similar to one place.
   The bands are so many that a pair right at the threshold shares none of them with a
   chance below one in a hundred million. Documents that share bands, directly or in a
   chain, are candidates.
3. Each group of candidates is joined in a prefix tree. The n-grams get one order for
   the group, most common first, and the ordered sets are stored in the tree, where
   similar sets share their beginnings. A set is compared with all others in one walk:
   the overlap of a shared beginning is counted once, and a subtree is left as soon as
   the n-grams that remain can't lift the overlap to the threshold, or when all its sets
   are connected with the walking one already.

Candidate groups of any size are handled: beyond a bounded number of n-grams a group is
split into blocks, and each pair of blocks is a join of its own. Only links that connect
something new leave a task, so their number follows the documents and not the pairs.

Defined results: a document with fewer words than n, but not none, has one n-gram of all
of them. NULL, empty and blank texts have none and link with nothing. Rows that share an
id count as one document in groups. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.words import SPACED, hashed_words, mixed, shingles, slices
from starloom.session import new_work_dir

BANDS = 64
#: N-grams that one side of a join in a task holds at most, unless one document has more.
BLOCK_NGRAMS = 1_000_000

PROFILE = "doc_id long, n_shingles long, digest binary, bands array<long>"


def _sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    words, at = hashed_words(texts, SPACED)
    return [np.unique(shingles(words[a:b], n)) for a, b in zip(at[:-1], at[1:])]


def band_rows(percent: int, missed: float = 1e-8) -> int:
    """The most minimum hashes a band can have so that a pair of this similarity
    shares no band with a smaller chance than `missed`."""
    return max([r for r in range(1, 17) if (1 - (percent / 100) ** r) ** BANDS < missed], default=1)


def _bands(grams: np.ndarray, rows: int) -> np.ndarray:
    """Signatures of the minimum hashes of a set, one for each band."""
    draw = np.random.default_rng(8)
    factor = draw.integers(0, 2**31, BANDS * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shift = draw.integers(0, 2**32, BANDS * rows, dtype=np.uint32)
    least = np.full(BANDS * rows, 2**32 - 1, np.uint32)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(short), 512):
        hashes = short[k : k + 512, None] * factor
        hashes += shift
        np.minimum(least, hashes.min(axis=0), out=least)
    out = np.arange(BANDS, dtype=np.uint64)
    for row in least.reshape(BANDS, rows).T:
        out = mixed(out * np.uint64(0x9E3779B97F4A7C15) + row)
    return out.view(np.int64)


def profiles(documents: DataFrame, n: int, rows: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Size, digest and band signatures of every document's set."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                sets = _sets(part.column(1), n)
                digests = [
                    np.array([len(s), s.sum(), mixed(s).sum()], np.uint64).tobytes() if len(s) else None for s in sets
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(digests, pa.binary()),
                        pa.array([_bands(s, rows) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "n_shingles", "digest", "bands"],
                )

    return documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string")).mapInArrow(profile, PROFILE)


class Node:
    """A run of n-grams that all sets below share; sets first to last lie below."""

    __slots__ = ("grams", "children", "first", "last", "depth", "smallest", "largest", "joined")

    def __init__(self, grams, children, first, last, depth, smallest, largest):
        self.grams, self.children, self.first, self.last = grams, children, first, last
        self.depth, self.smallest, self.largest = depth, smallest, largest
        self.joined = last - first == 1


def prefix_tree(sets: list[np.ndarray]) -> tuple[Node, list[Node]]:
    """The tree of ordered sets, which come in lexicographic order: its root, and
    all inner nodes with children before their parents."""
    inner: list[Node] = []
    shared = [0]
    for a, b in zip(sets, sets[1:]):
        n = min(len(a), len(b))
        differ = np.flatnonzero(a[:n] != b[:n])
        shared.append(int(differ[0]) if len(differ) else n)

    def leaf(k: int, above: int) -> Node:
        size = len(sets[k])
        return Node(sets[k][above:], [], k, k + 1, size, size, size)

    # Inner nodes on the path to the newest set: [depth, children that are complete].
    path: list[list] = [[0, []]]

    def close(above: int) -> None:
        depth, children = path.pop()
        first, last = children[0].first, children[-1].last
        node = Node(
            sets[first][above:depth], children, first, last, depth,
            min(c.smallest for c in children), max(c.largest for c in children),
        )
        inner.append(node)
        path[-1][1].append(node)

    for k in range(len(sets)):
        next_shared = shared[k + 1] if k + 1 < len(sets) else 0
        if next_shared > path[-1][0]:
            path.append([next_shared, []])
        path[-1][1].append(leaf(k, path[-1][0]))
        while path[-1][0] > next_shared:
            above = max(next_shared, path[-2][0])
            if above > path[-2][0]:
                depth, children = path.pop()
                path.append([above, []])
                path.append([depth, children])
            close(above)
    root = Node(sets[0][:0], path[0][1], 0, len(sets), 0, min(map(len, sets)), max(map(len, sets)))
    return root, [*inner, root]


def joined_pairs(grams: list[np.ndarray], percent: int, sides: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which chains of similar pairs
    connect. With sides, pairs within side 0 and within side 1 are left to others."""
    _, place, count = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
    order = np.empty(len(count), np.uint32)
    order[np.argsort(-count, kind="stable")] = np.arange(len(count), dtype=np.uint32)
    ordered = [np.sort(x) for x in np.split(order[place], np.cumsum([len(g) for g in grams])[:-1])]
    index = sorted(range(len(grams)), key=lambda k: ordered[k].astype(">u4").tobytes())
    sets = [ordered[k] for k in index]
    side = None if sides is None else sides[index]
    root, inner = prefix_tree(sets)
    leader = list(range(len(sets)))

    def find(k: int) -> int:
        while leader[k] != k:
            leader[k] = leader[leader[k]]
            k = leader[k]
        return k

    pairs = []
    inside = np.zeros(len(count), bool)
    for k, own in enumerate(sets):
        inside[own] = True
        size = len(own)
        walk = [(root, 0)]
        while walk:
            node, overlap = walk.pop()
            if node.last <= k + 1 or node.joined and find(node.first) == find(k):
                continue
            if len(node.grams):
                overlap += int(np.count_nonzero(inside[node.grams]))
                rest = size - int(np.searchsorted(own, node.grams[-1], "right"))
            else:
                rest = size
            if not node.children:
                other = node.first
                if (side is None or side[k] != side[other]) and 100 * overlap >= percent * (size + node.largest - overlap):
                    pairs.append((index[k], index[other]))
                    leader[find(other)] = find(k)
                continue
            # The best that any set below can reach: it shares all that is left.
            best = min(max(node.depth + rest, node.smallest), node.largest)
            most = overlap + min(best - node.depth, rest)
            if 100 * most >= percent * (size + best - most):
                walk += [(child, overlap) for child in node.children]
        inside[own] = False
        if k % 64 == 0:  # subtrees whose sets are all connected; they stay so
            for node in inner:
                if not node.joined and all(c.joined for c in node.children):
                    node.joined = len({find(c.first) for c in node.children}) == 1
    return pairs


def similar_links(
    documents: DataFrame, candidates: DataFrame, n: int, percent: int, block_ngrams: int = BLOCK_NGRAMS
) -> DataFrame:
    """Links `a`, `b` within groups of candidates (`id`, `component`, `n_shingles`)."""
    totals = candidates.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / block_ngrams).cast("int").alias("blocks")
    )
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    placed = texts.join(candidates.join(totals, "component"), "id").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    # A document goes to the joins of its block with every block, itself included.
    spread = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "component", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "id", "text"
    )
    kind = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def join(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        grams = [s for batch in table.to_batches() for part in slices(batch, table.schema.get_field_index("text")) for s in _sets(part.column("text"), n)]
        ids, blocks = table.column("id").to_pylist(), table.column("block").to_numpy()
        sides = None if blocks.min() == blocks.max() else blocks
        pairs = joined_pairs(grams, percent, sides) if len(ids) > 1 else []
        return pa.table([[ids[a] for a, _ in pairs], [ids[b] for _, b in pairs]], schema=kind)

    return spread.groupBy("component", "low", "high").applyInArrow(join, "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, n: int, percent: int, block_ngrams: int = BLOCK_NGRAMS
) -> DataFrame:
    """Every document with the size of its set and the smallest id in its group."""
    spark = documents.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    profiles(documents, n, band_rows(percent)).write.parquet(folder)
    profiled = spark.read.parquet(folder)
    first = profiled.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    # The bands of a set are read from its first document.
    bands = (
        profiled.join(first, (F.col("doc_id") == F.col("first_id")) & (profiled["digest"] == first["digest"]), "left_semi")
        .select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    )
    hubs = bands.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("top")).where("hub < top").drop("top")
    maybe = components(bands.join(hubs, "band").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")))
    sizes = profiled.groupBy(F.col("doc_id").alias("id")).agg(F.max("n_shingles").alias("n_shingles"))
    groups = components(similar_links(documents.select("doc_id", "text"), maybe.join(sizes, "id"), n, percent, block_ngrams))
    return (
        profiled.select("doc_id", "n_shingles", "digest")
        .join(first, "digest", "left")
        .join(groups, F.col("first_id") == F.col("id"), "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of four-word n-grams are similar to 85 % or more."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), 4, 85)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """One document of each group: sets of five-word n-grams, 80 % or more.

    Rows are told apart by a number of their own, not by `doc_id`. Of rows that share an
    id, near-duplicates are reduced to one and different texts all stay. Rows without an
    id are compared like others. The smallest id of a group stays, a NULL only if the
    whole group has none.
    """
    stored = new_work_dir(spark, "numbered-documents")
    # Stored, because a number that is given anew in each read could change.
    documents.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("row")).write.parquet(stored)
    rows = spark.read.parquet(stored)
    groups = near_duplicate_groups(rows.select(F.col("number").alias("doc_id"), F.col("row.text").alias("text")), 5, 80)
    kept = (
        groups.select(F.col("doc_id").alias("number"), "component_id")
        .join(rows.select("number", F.col("row.doc_id").alias("doc_id")), "number")
        .groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "number"))["number"].alias("number"))
    )
    return rows.join(kept, "number", "left_semi").select("row.*")
