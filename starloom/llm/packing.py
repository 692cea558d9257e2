"""Vector bin packing of token sequences for training.

Each document becomes token ids with an end id behind them. Documents longer than
a sequence give full sequences first; what is left over is packed together. A
sequence has three limits at once: tokens, segments (pieces of documents) and
loss-bearing tokens. The next piece for a sequence is the one that fits and whose
three demands have the largest dot product with the room that is left. When
nothing fits whole and enough room is left, a piece is cut to fill it.

Each task packs the documents it reads, in portions of bounded size, so no tokens
are shuffled and memory doesn't grow with the input. A sequence stays short when a
task has no more pieces, or when many tiny ones use up its segments. It is cut into
lengths that are powers of two, which need no padding when sequences are batched by
length.

Defined results: a NULL or empty text is just the end id. Repeated documents are
packed each on their own. An empty table gives no sequences. Only the named
columns are read.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.json"
END_ID = 1
#: Left-over pieces that are packed together at a time.
PORTION = 1024
#: Room that is worth cutting a piece for, in tokens.
LEAST_CUT = 16

SCHEMA = (
    "doc_id long, start long, length long, ids binary, loss_tokens long,"
    " doc_tokens long, sequence_id long, offset long"
)


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048


@dataclass
class Piece:
    """A run of one document's tokens; those before `free` bear no loss."""

    doc: int | None
    start: int
    ids: np.ndarray
    free: int
    doc_tokens: int

    @property
    def loss(self) -> int:
        return len(self.ids) - min(self.free, len(self.ids))

    def cut(self, n: int) -> tuple[Piece, Piece]:
        """The first n tokens, and the rest."""
        rest = Piece(self.doc, self.start + n, self.ids[n:], max(0, self.free - n), self.doc_tokens)
        return Piece(self.doc, self.start, self.ids[:n], min(self.free, n), self.doc_tokens), rest


def byte_level_ranks(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """Byte strings of a byte-level vocabulary. Its file writes printable Latin-1
    bytes as themselves and all others as characters from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items()}


def encoder(path: str) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to token ids for a tokenizer file. Where a text holds a
    special token's string, it gets that token's id."""
    with open(path, encoding="utf-8") as f:
        stated = json.load(f)
    splits = stated.get("pre_tokenizer") or {}
    model = stated["model"]
    if model["type"] == "BPE" and splits.get("type") == "ByteLevel" and splits.get("use_regex") and not (
        splits.get("add_prefix_space") or stated.get("normalizer") or model.get("ignore_merges")
    ):
        import tiktoken  # several times as fast as the general library, with equal ids

        special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        fast = tiktoken.Encoding(
            "byte-level",
            pat_str=r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+",
            mergeable_ranks=byte_level_ranks({t: i for t, i in model["vocab"].items() if t not in special}),
            special_tokens=special,
        )
        return lambda texts: [fast.encode(t, allowed_special="all") if any(x in t for x in special) else fast.encode_ordinary(t) for t in texts]
    from tokenizers import Tokenizer

    general = Tokenizer.from_file(path)
    return lambda texts: [e.ids for e in general.encode_batch(texts, add_special_tokens=False)]


def _whole_sequences(piece: Piece, limits: Limits) -> tuple[list[list[Piece]], Piece | None]:
    """Full sequences from the front of a long piece, and its rest."""
    full = []
    while len(piece.ids) >= limits.tokens or piece.loss > limits.loss_tokens:
        n = min(limits.tokens, len(piece.ids), piece.free + limits.loss_tokens)
        head, piece = piece.cut(n)
        full.append([head])
    return full, piece if len(piece.ids) else None


def _fill(pieces: list[Piece], limits: Limits, last: bool) -> tuple[list[list[Piece]], list[Piece]]:
    """Sequences from the pieces, and the pieces that are left. Unless these are
    the last pieces, no sequence is closed while more pieces could fill it."""
    most = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demand = np.array([[len(p.ids), 1, p.loss] for p in pieces], float).reshape(-1, 3)
    alive = np.ones(len(pieces), bool)
    done: list[list[Piece]] = []
    while alive.any() and (last or demand[alive, 0].sum() >= 2 * limits.tokens):
        room, chosen = most.copy(), []
        while True:
            fits = alive & (demand <= room).all(axis=1)
            if not fits.any():
                break
            k = int(np.argmax(np.where(fits, (demand / most) @ (room / most), -1)))
            chosen.append(pieces[k])
            room -= demand[k]
            alive[k] = False
        if room[0] >= LEAST_CUT and room[1] >= 1 and alive.any():
            k = int(np.argmax(np.where(alive, demand[:, 0], -1)))
            n = int(min(room[0], pieces[k].free + room[2]))
            if 0 < n < len(pieces[k].ids):
                head, pieces[k] = pieces[k].cut(n)
                chosen.append(head)
                demand[k] = len(pieces[k].ids), 1, pieces[k].loss
        done.append(chosen)
    return done, [p for p, left in zip(pieces, alive) if left]


def _powers_of_two(sequence: list[Piece], limits: Limits) -> list[list[Piece]]:
    """A short sequence as sequences whose lengths are powers of two."""
    total = sum(len(p.ids) for p in sequence)
    if total == limits.tokens:
        return [sequence]
    out, rest = [], list(sequence)
    for bit in reversed(range(total.bit_length())):
        room, part = total & (1 << bit), []
        while room:
            piece = rest.pop(0)
            if len(piece.ids) > room:
                piece, tail = piece.cut(room)
                rest.insert(0, tail)
            part.append(piece)
            room -= len(piece.ids)
        if part:
            out.append(part)
    return out


def pack(
    documents: DataFrame,
    tokenizer_file: str,
    limits: Limits = Limits(),
    id_column: str = "doc_id",
    text_column: str = "text",
    prompt_column: str | None = None,
) -> DataFrame:
    """One row per piece: its place in the document and in its sequence, and its
    token ids as little-endian 32-bit numbers.

    With a prompt column (instruction data), the prompt's tokens come first and
    bear no loss.
    """

    def rows(task: int, sequences: Iterator[list[Piece]]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        for n, sequence in enumerate(sequences):
            offset = 0
            for p in sequence:
                out.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.loss, p.doc_tokens, (task << 32) + n, offset))
                offset += len(p.ids)
            if len(out) >= 5000:
                yield batch_of(out)
                out = []
        if out:
            yield batch_of(out)

    def batch_of(out: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 4
        names = [f.split()[0] for f in SCHEMA.split(",")]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    def sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Piece]]:
        encode = encoder(tokenizer_file)
        pool: list[Piece] = []
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                prompts = encode(part.column(2).fill_null("").to_pylist()) if prompt_column else [[]] * len(part)
                for doc, ids, prompt in zip(part.column(0).to_pylist(), encode(part.column(1).fill_null("").to_pylist()), prompts):
                    tokens = np.array([*prompt, *ids, END_ID] if prompt else ids + [END_ID], "<u4")
                    full, rest = _whole_sequences(Piece(doc, 0, tokens, len(prompt), len(tokens)), limits)
                    yield from full
                    if rest:
                        pool.append(rest)
                if len(pool) >= PORTION:
                    done, pool = _fill(pool, limits, last=False)
                    yield from unpadded(done)
        done, _ = _fill(pool, limits, last=True)
        yield from unpadded(done)

    def unpadded(done: list[list[Piece]]) -> Iterator[list[Piece]]:
        for sequence in done:
            short = sum(len(p.ids) for p in sequence) <= limits.tokens - LEAST_CUT
            yield from _powers_of_two(sequence, limits) if short else [sequence]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from rows(TaskContext.get().partitionId(), sequences(batches))

    columns = [F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")]
    if prompt_column:
        columns.append(F.col(prompt_column).cast("string").alias("prompt"))
    return documents.select(*columns).mapInArrow(packed, SCHEMA)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_documents(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """All documents as training sequences with their token ids."""
    return pack(documents, default_tokenizer())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
