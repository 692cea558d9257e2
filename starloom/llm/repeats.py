"""Repeated passages: maximal repeats from enhanced suffix arrays, spread over tasks.

A passage of at least 100 bytes that already stood earlier, in a document with a smaller
id or further up in the same one, is removed. Matches never cross documents.

One suffix array of the whole corpus would be one task's work, so the corpus is first cut
into excerpts that can be compared apart from each other. Every 100-byte string names an
anchor: the 32-byte string inside it with the smallest hash. Equal strings name equal
anchors, so excerpts around one anchor go to one task, and anchors that occur only once
need no comparison at all.

A task puts its excerpts behind each other and sorts all their suffixes, by prefix
doubling, with the lengths of common prefixes. Suffixes that share 100 bytes or more form
an interval. If what stands before them is the same everywhere, the interval only repeats
a longer one and is skipped; else a scan with a stack walks the tree of intervals inside
it. Each interval is a repeat with all its occurrences. Its earliest occurrence stays, and
each other one is removed with the length of the longest repeat that it shares with an
earlier occurrence.

Equal excerpts, as a passage in a third of all documents has them, are compared once.

An anchor can also stand in very many documents with different text around it, as a
footer does. Its excerpts would fill one task, so they are cut further, into all their
strings of 100 bytes, and each string is a key of its own. Tasks that cut texts compare
these strings among themselves first and send only the earliest place of each.

Defined results: a NULL text is an empty one. Copies of whole documents of 100 bytes or
more lose all their bytes, except the one with the smallest id. Rows that share an id are
taken for one document if their texts are equal; ids are expected to be unique otherwise.
Rows without an id come behind all others, in the order of the table, and have none afterwards.
Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.words import mixed, slices, text_bytes
from starloom.session import new_work_dir

LEAST = 100
ANCHOR = 32
#: Bytes of excerpts whose suffixes a task sorts at a time, unless one anchor has more.
#: Results don't depend on it; sorting is fastest while its arrays fit a CPU's cache.
SORTED_BYTES = 200_000
#: Bytes of text whose anchors are looked for at a time, for the same reason.
HASHED_BYTES = 100_000
#: Places of an anchor from which on its excerpts are cut into strings. Results don't depend on it.
CROWDED = 10_000
#: Strings of crowded anchors that a task holds at a time.
HELD_STRINGS = 100_000

_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = np.uint64((1 << 31) - 1)


def anchors(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchors of all strings of 100 bytes in texts that lie behind each other: each
    anchor's text and hash, and where the first and the last string begin that name it."""
    none = np.empty(0, np.int64)
    if len(raw) < LEAST:
        return none, none, none, none
    hashes, width = _VALUES[raw], 1
    while width < ANCHOR:
        hashes = hashes[:-width] * np.uint64(0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        width *= 2
    hashes = mixed(hashes)
    least, width, span = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1, LEAST - ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if span > width:
        least = np.minimum(least[: len(least) - (span - width)], least[span - width :])
    place = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(place)]
    inside = np.flatnonzero(np.arange(LEAST, len(place) + LEAST) <= at[text + 1])
    if not len(inside):
        return none, none, none, none
    place, text = place[inside], text[inside]
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.append(first[1:], len(place)) - 1
    return text[first], hashes[place[first]].view(np.int64), inside[first], inside[last]


def suffix_order(raw: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The wanted suffixes in the order of their first 192 bytes, more than an excerpt has,
    and the ranks of all suffixes' first 1, 8, 16, 32 and 64 bytes, which tell common prefixes."""
    n = len(raw)
    packed = np.zeros(n, np.uint64)
    for k in range(8):
        packed[: n - k] |= raw[k:].astype(np.uint64) << np.uint64(56 - 8 * k)
    ranks = [raw]
    key, width = packed, 8
    while True:
        if width == 128:
            rest = np.zeros(n, np.uint64)
            rest[: max(0, n - width)] = rank[width:] + np.uint64(1)
            if n >> 21:
                return wanted[np.lexsort((rest[wanted], key[wanted]))], ranks
            # Three ranks fit one number, which sorts faster.
            key = (rank << np.uint64(42)) | (following << np.uint64(21)) | rest
            return wanted[np.argsort(key[wanted])], ranks
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        ranks.append(rank)
        following = np.zeros(n, np.uint64)
        following[: max(0, n - width)] = rank[width:] + np.uint64(1)
        key = (rank << np.uint64(32)) | following
        width *= 2


def common_prefixes(ranks: list[np.ndarray], a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Lengths of the common prefixes of pairs of suffixes, up to `most`."""
    n = len(ranks[0])
    length = np.zeros(len(a), np.int64)
    for step, rank in ((64, ranks[4]), (64, ranks[4]), (32, ranks[3]), (16, ranks[2]), (8, ranks[1]), *[(1, ranks[0])] * 7):
        i, j = np.minimum(a + length, n - 1), np.minimum(b + length, n - 1)
        length += np.where((rank[i] == rank[j]) & (length + step <= most), step, 0)
    # The ends of excerpts can lie inside a step: what is left of `most` is less than one.
    while True:
        i, j = np.minimum(a + length, n - 1), np.minimum(b + length, n - 1)
        more = (ranks[0][i] == ranks[0][j]) & (length < most)
        if not more.any():
            return length
        length += more


def repeats(excerpts: list[bytes]) -> Iterator[tuple[int, int, int, int, int]]:
    """Later occurrences of repeats, for excerpts in order of their places: the excerpt,
    the start in it, the length, and excerpt and start of the first occurrence."""
    # No UTF-8 text holds the byte 255. Behind each excerpt, it keeps suffixes that end
    # early from being sorted between longer ones that agree further.
    raw = np.frombuffer(b"".join(x + b"\xff" for x in excerpts), np.uint8)
    sizes = np.array([len(x) + 1 for x in excerpts])
    begin = np.cumsum(sizes) - sizes
    end = begin + sizes - 1
    owner = np.repeat(np.arange(len(excerpts)), sizes)
    order, ranks = suffix_order(raw, np.flatnonzero(end[owner] - np.arange(len(raw)) >= LEAST))
    left = end[owner[order]] - order
    shared = np.zeros(len(order) + 1, np.int64)
    shared[1:-1] = common_prefixes(ranks, order[:-1], order[1:], np.minimum(left[:-1], left[1:]))
    # Intervals of suffixes that share 100 bytes: their first and last place in the order.
    joined = shared >= LEAST
    first = np.flatnonzero(joined[1:] & ~joined[:-1])
    last = np.flatnonzero(joined[:-1] & ~joined[1:])
    # What stands before each suffix; at the beginning of an excerpt that is unknown.
    start = order == begin[owner[order]]
    before = np.where(start, 256, raw[order - 1])
    diverse = np.concatenate([[0], np.cumsum((before[1:] != before[:-1]) | start[1:] | start[:-1])])
    for i, j in zip(first, last):
        if diverse[j] == diverse[i]:
            continue
        lengths, earliest = [], []
        places, commons = order[i : j + 1].tolist(), [*shared[i + 1 : j + 1].tolist(), 0]
        for place, common in zip(places, commons):
            earliest.append(place)
            while lengths and lengths[-1] >= common:
                a, b = sorted((earliest.pop(), earliest.pop()))
                earliest.append(a)
                x, y = int(owner[b]), int(owner[a])
                yield x, int(b - begin[x]), lengths.pop(), y, int(a - begin[y])
            lengths.append(common)


class Strings:
    """All strings of 100 bytes of crowded anchors' excerpts, with the earliest place of
    each. Later places are repeats, whatever other tasks hold."""

    def __init__(self) -> None:
        self.whole: dict[bytes, tuple[int, int]] = {}
        self.first: dict[bytes, tuple[int, int]] = {}
        self.found: list[list[int]] = []

    def add(self, doc: int, start: int, excerpt: bytes) -> None:
        place = doc, start
        earlier = self.whole.get(excerpt)
        if earlier is not None and earlier <= place:
            self._repeat(place, earlier, len(excerpt))
            return
        self.whole[excerpt] = place
        for k in range(len(excerpt) - LEAST + 1):
            digest = hashlib.blake2b(excerpt[k : k + LEAST], digest_size=16).digest()
            here = doc, start + k
            held = self.first.setdefault(digest, here)
            if held > here:
                self.first[digest] = here
            self._repeat(max(held, here), min(held, here), LEAST)

    def _repeat(self, later: tuple[int, int], earlier: tuple[int, int], length: int) -> None:
        if later == earlier:
            return
        if self.found:  # neighbours that repeat neighbours are one passage
            doc, start, known, first, first_start = self.found[-1]
            step = known - LEAST + 1
            if (doc, start + step, first, first_start + step) == (*later, *earlier):
                self.found[-1][2] += length - LEAST + 1
                return
        self.found.append([*later, length, *earlier])

    def taken(self) -> pa.RecordBatch:
        """Rows for all that is held, which is forgotten."""
        rows = [(d, d, s, None, {"length": n, "doc_id": f, "start": t}) for d, s, n, f, t in self.found]
        rows += [(int.from_bytes(k[:8], "big", signed=True), *place, k, None) for k, place in self.first.items()]
        self.__init__()
        return pa.RecordBatch.from_pylist([dict(zip(EXCERPTS.names, r)) for r in rows], EXCERPTS)


_EARLIER = pa.struct([("length", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())])
#: What is compared by anchor: an excerpt, the digest of a string, or a repeat that is known already.
EXCERPTS = pa.schema([("anchor", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("excerpt", pa.binary()), ("earlier", _EARLIER)])


#: Rows without an id are numbered from here on, so they come behind all others.
NAMELESS = 1 << 62


def _numbered(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    number = F.coalesce(F.col(id_column).cast("long"), F.monotonically_increasing_id() + NAMELESS)
    return documents.select(number.alias("doc_id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))


def repeated_passages(texts: DataFrame, copies: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Later occurrences of passages of `texts` (`doc_id`, `text`): `doc_id`, `start`,
    `length`, and `first_id` and `first_start` of an earlier occurrence. Documents in
    `copies` (`doc_id`) repeat a whole earlier one and are left out."""

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, HASHED_BYTES):
                text, hashes, _, _ = anchors(*text_bytes(part.column(1)))
                ids = part.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(hashes, pa.int64()), pa.array(ids[text], pa.int64())], ["anchor", "doc_id"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = Strings()
        for batch in batches:
            for part in slices(batch, 1, HASHED_BYTES):
                raw, at = text_bytes(part.column(1))
                text, hashes, first, last = anchors(raw, at)
                ids = part.column(0).to_numpy(zero_copy_only=False)
                bounds = np.searchsorted(text, np.arange(len(part) + 1))

                def among(column: pa.Array) -> np.ndarray:
                    sets = [np.asarray(column[k].values) for k in range(len(part))]
                    return np.concatenate([np.isin(hashes[a:b], s) for a, b, s in zip(bounds[:-1], bounds[1:], sets)] or [np.empty(0, bool)])

                if len(part.column(3).flatten()):
                    for k in np.flatnonzero(among(part.column(3))):
                        strings.add(int(ids[text[k]]), int(first[k] - at[text[k]]), raw[first[k] : last[k] + LEAST].tobytes())
                        if len(strings.first) + len(strings.found) > HELD_STRINGS:
                            yield strings.taken()
                k = np.flatnonzero(among(part.column(2)))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[k], pa.int64()), pa.array(ids[text[k]], pa.int64()), pa.array(first[k] - at[text[k]], pa.int64()),
                        pa.array([raw[a : b + LEAST].tobytes() for a, b in zip(first[k], last[k])], pa.binary()), pa.nulls(len(k), _EARLIER),
                    ],
                    schema=EXCERPTS,
                )
        yield strings.taken()

    names = ["doc_id", "start", "length", "first_id", "first_start"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sort(held: dict[bytes, tuple[int, int]]) -> list[tuple]:
            ordered = sorted(held.items(), key=lambda x: x[1])
            places = [p for _, p in ordered]
            return [
                (places[x][0], places[x][1] + s, n, places[y][0], places[y][1] + t)
                for x, s, n, y, t in repeats([e for e, _ in ordered])
            ]

        held: dict[bytes, tuple[int, int]] = {}
        alike: dict[bytes, tuple[int, int]] = {}  # the excerpts of the newest anchor
        size, newest, rows = 0, None, []
        for batch in batches:
            for anchor, doc, start, excerpt, known in zip(*[c.to_pylist() for c in batch.columns]):
                if known:
                    rows.append((doc, start, known["length"], known["doc_id"], known["start"]))
                    continue
                if anchor != newest:
                    if len(alike) > 1:  # the strings of a single excerpt all differ
                        held |= alike
                        size += sum(map(len, alike))
                    if size > SORTED_BYTES:
                        rows += sort(held)
                        held, size = {}, 0
                    newest, alike = anchor, {}
                earlier = alike.get(excerpt)
                if earlier is None:
                    alike[excerpt] = doc, start
                elif earlier != (doc, start):  # rows of one anchor come in order of their places
                    rows.append((doc, start, max(LEAST, len(excerpt)), *earlier))  # a digest stands for 100 bytes
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)
                rows = []
        if len(alike) > 1:
            held |= alike
        if held and (rows := sort(held)):
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

    found = texts.mapInArrow(named, "anchor long, doc_id long")
    shared = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    many = F.col("n") >= crowded
    wanted = found.join(shared, "anchor").groupBy("doc_id").agg(
        F.collect_set(F.when(~many, F.col("anchor"))).alias("anchors"), F.collect_set(F.when(many, F.col("anchor"))).alias("crowded")
    )
    wanted = wanted.join(copies, "doc_id", "left_anti")
    excerpts = texts.join(wanted, "doc_id").select("doc_id", "text", "anchors", "crowded").mapInArrow(
        cut, "anchor long, doc_id long, start long, excerpt binary, earlier struct<length: long, doc_id: long, start: long>"
    )
    return (
        excerpts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "start")
        .mapInArrow(compare, ", ".join(f"{n} long" for n in names))
    )


def without_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Every document without the passages that stood earlier: `kept` holds the bytes that
    remain, `removed` the runs that went."""
    texts = _numbered(documents, id_column, text_column)
    digests = texts.select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
    copies = (
        digests.join(digests.groupBy("digest").agg(F.min("doc_id").alias("original")), "digest")
        .where("doc_id > original").select("doc_id", F.lit(True).alias("copied")).distinct()
    )
    folder = new_work_dir(documents.sparkSession, "repeats")
    copies.write.parquet(f"{folder}/copies")
    copies = documents.sparkSession.read.parquet(f"{folder}/copies")
    spans = repeated_passages(texts, copies, crowded).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    spans.write.parquet(f"{folder}/spans")
    spans = documents.sparkSession.read.parquet(f"{folder}/spans")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                rows = []
                for doc, text, found, copied in zip(*[c.to_pylist() for c in part.columns]):
                    raw = text.encode()
                    if copied and len(raw) >= LEAST:
                        found = [{"start": 0, "length": len(raw)}]
                    kept, runs = [], []
                    for start, end in sorted((s["start"], s["start"] + s["length"]) for s in found or []):
                        if runs and start <= runs[-1]["end"]:
                            runs[-1]["end"] = max(runs[-1]["end"], end)
                        else:
                            runs.append({"start": start, "end": end})
                    done = 0
                    for run in runs:
                        kept.append(raw[done : run["start"]])
                        done = run["end"]
                    rows.append((doc, len(raw), b"".join([*kept, raw[done:]]), runs))
                run_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), run_type))],
                    ["doc_id", "n_bytes", "kept", "removed"],
                )

    cleaned = (
        texts.join(spans, "doc_id", "left").join(copies, "doc_id", "left").select("doc_id", "text", "spans", "copied")
        .mapInArrow(remove, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>")
    )
    return cleaned.withColumn("doc_id", F.when(F.col("doc_id") < NAMELESS, F.col("doc_id")))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages."""
    cleaned = without_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return cleaned.select(
        "doc_id", "n_bytes",
        F.aggregate("removed", F.lit(0).cast("long"), lambda a, r: a + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
