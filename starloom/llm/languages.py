"""Language of texts by error-correcting output codes.

Every language has a codeword of bits, and each bit splits the languages into two
groups. A binary classifier per bit tells the groups apart by the text's letter
n-grams. A text's language is the one whose codeword lies nearest to all answers:
each answer counts by how sure it is and by how often that classifier was right on
texts of that language. So a few wrong bits don't change the result. When a second
codeword is nearly as near, the text is marked as ambiguous.

Learning reads at most about `LEARNED_DOCUMENTS` texts per language, chosen by a hash
of their ids, so its cost doesn't grow with the corpus. Prediction reads every text
whole and needs nothing but the text.

Defined results: a NULL text, and one without any letter, is `und` with score 0. So is
every text when there was nothing to learn from. With one known language, every other
text has that language and score 1. Rows without an id or a language are predicted,
never learned from, and a row without an id counts as held out. Repeated rows get equal
results. Other columns, whatever their names, stay; an older column of the result's
name is replaced.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from starloom.llm.words import mixed, slices, text_bytes

#: Texts per language that the classifiers learn from, about.
LEARNED_DOCUMENTS = 20_000
#: Hash buckets of the n-grams, a power of two.
BUCKETS = 1 << 15
#: Lengths of the n-grams, in bytes.
LENGTHS = (1, 2, 3)
#: Pseudo-count per bucket, as a share of a language's mean count.
SMOOTHING = 0.05
#: A text with a lower score is ambiguous.
AMBIGUOUS = 0.2
UNKNOWN = "und"

BLOCK = 1 << 17
_BYTES = np.arange(256)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LETTER = _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
#: Letters in lower case, as far as they are ASCII; all other characters count as a space.
_FOLDED = np.where(_UPPER, _BYTES + 32, np.where(_LETTER, _BYTES, 0x20)).astype(np.uint64)


def codewords(languages: int) -> np.ndarray:
    """A row of 1 and -1 for each language.

    Up to five languages get every way to split them in two. More get random
    splits, ten for each doubling of their number: of 100 draws, the one whose two
    nearest codewords are farthest apart.
    """
    if languages <= 5:
        splits = [s for s in product((1, -1), repeat=languages) if s[:1] == (1,) and -1 in s]
        return np.array(splits, np.int64).reshape(len(splits), languages).T
    draw = np.random.default_rng(7)
    best, distance = None, -1
    for _ in range(100):
        code = draw.choice((1, -1), (languages, int(np.ceil(10 * np.log2(languages)))))
        same = code @ code.T - 2 * code.shape[1] * np.eye(languages, dtype=np.int64)
        apart = (code.shape[1] - same.max()) // 2
        split = (abs(code.sum(0)) < languages).all()
        if split and apart > distance:
            best, distance = code, apart
    return best


def ngram_buckets(raw: np.ndarray, at: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Buckets of all n-grams, a block of bytes at a time.

    Each block comes with the texts it holds bytes of and where they begin in it.
    An n-gram that would run into the next text has the bucket `BUCKETS`.
    """
    for low in range(0, len(raw), BLOCK):
        high = min(low + BLOCK, len(raw))
        folded = np.full(high - low + max(LENGTHS), 0x20, np.uint64)
        seen = _FOLDED[raw[low : high + max(LENGTHS)]]
        folded[: len(seen)] = seen
        first, last = np.searchsorted(at, low, "right") - 1, np.searchsorted(at, high, "left")
        edges = np.clip(at[first : last + 1], low, high) - low
        filled = np.diff(edges) > 0
        ends = at[first + 1 : last + 1][filled] - low
        rows = np.empty((len(LENGTHS), high - low), np.int32)
        code = np.zeros(high - low, np.uint64)
        for n in range(1, max(LENGTHS) + 1):
            code = (code << np.uint64(8)) | folded[n - 1 : n - 1 + high - low]
            if n in LENGTHS:
                row = rows[LENGTHS.index(n)]
                row[:] = mixed(code + np.uint64(n << 56)) & np.uint64(BUCKETS - 1)
                for k in range(1, n):
                    over = ends - k
                    row[over[(over >= 0) & (over < high - low)]] = BUCKETS
        yield rows, np.arange(first, last)[filled], edges[:-1][filled]


def ngram_counts(texts: DataFrame) -> DataFrame:
    """How often each language's texts hold n-grams of each bucket.

    `texts` has the columns lang and text. Every task sums its own texts, so few
    rows are shuffled and a language that holds most texts is no burden.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for piece in slices(batch, 1):
                names = piece.column(0).to_pylist()
                raw, at = text_bytes(piece.column(1))
                for rows, held, begins in ngram_buckets(raw, at):
                    for text, begin, end in zip(held, begins, [*begins[1:], rows.shape[1]]):
                        total = sums.setdefault(names[text], np.zeros(BUCKETS + 1, np.int64))
                        np.add.at(total, rows[:, begin:end].ravel(), 1)
        for name, total in sums.items():
            found = np.flatnonzero(total[:BUCKETS])
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(found), pa.string()), "bucket": found.astype(np.int32), "n": total[found]})

    parts = texts.select("lang", "text").mapInArrow(count, "lang string, bucket int, n long")
    return parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Model:
    """What was learned: the languages with their codewords, the weight of each
    n-gram bucket in each classifier, and how far to trust a classifier's answer on
    texts of each language.

    Weights are whole thousandths, so a text's sums don't depend on the texts beside it.
    """

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def answers(self, texts: pa.Array) -> np.ndarray:
        """Every classifier's answer for every text: its sign is the bit, its size how sure it is."""
        raw, at = text_bytes(texts)
        sums = np.zeros((len(at) - 1, self.code.shape[1]), np.int64)
        for rows, held, begins in ngram_buckets(raw, at):
            for bit, weights in enumerate(self.weights):
                values = weights[rows[0]]
                for row in rows[1:]:
                    values += weights[row]
                sums[held, bit] += np.add.reduceat(values, begins, dtype=np.int64)
        return sums / 1000 / np.sqrt(np.maximum(np.diff(at), 1))[:, None]

    def distances(self, answers: np.ndarray) -> np.ndarray:
        """How far each text's answers are from each language's codeword."""
        out = np.empty((len(answers), len(self.languages)))
        for n, (word, trusted) in enumerate(zip(self.code, self.reliability)):
            out[:, n] = np.logaddexp(0, -answers * word) @ trusted
        return out


def learned_weights(counts: DataFrame, languages: tuple[str, ...], code: np.ndarray) -> np.ndarray:
    """For each bit, how much likelier each bucket's n-grams are in the one group of
    languages than in the other. Languages count alike, however many texts they have."""
    spark = counts.sparkSession
    words = spark.createDataFrame([(name, [int(b) for b in word]) for name, word in zip(languages, code)], "lang string, word array<int>")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").join(words, "lang").select("bucket", (F.col("n") / F.col("total")).alias("share"), F.posexplode("word").alias("bit", "side"))
    sums = shares.groupBy("bit", "bucket").agg(
        F.sum(F.when(F.col("side") > 0, F.col("share"))).alias("yes"), F.sum(F.when(F.col("side") < 0, F.col("share"))).alias("no")
    )
    table = sums.toArrow()
    share = np.zeros((2, code.shape[1], BUCKETS))
    for side, name in enumerate(("yes", "no")):
        share[side, table["bit"], table["bucket"]] = table[name].fill_null(0).to_numpy()
    groups = np.stack([(code > 0).sum(0), (code < 0).sum(0)])[:, :, None]
    share = share / groups + SMOOTHING / BUCKETS
    weights = np.zeros((code.shape[1], BUCKETS + 1), np.int32)
    weights[:, :BUCKETS] = np.rint(1000 * (np.log(share[0]) - np.log(share[1])))
    return weights


def learned_reliability(texts: DataFrame, model: Model) -> np.ndarray:
    """The share of each language's texts that each classifier gets right, scaled so
    that every language's shares have the sum 1."""
    places = {name: n for n, name in enumerate(model.languages)}

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        right = np.zeros(model.code.shape, np.int64)
        for batch in batches:
            for piece in slices(batch, 1):
                at = np.array([places[name] for name in piece.column(0).to_pylist()], np.int64)
                np.add.at(right, at, model.answers(piece.column(1)) * model.code[at] > 0)
        lang, bit = np.nonzero(right)
        yield pa.RecordBatch.from_pydict({"lang": lang, "bit": bit, "n": right[lang, bit]})

    right = np.ones(model.code.shape)
    found = texts.select("lang", "text").mapInArrow(check, "lang long, bit long, n long").groupBy("lang", "bit").agg(F.sum("n").alias("n")).toArrow()
    right[found["lang"], found["bit"]] += found["n"].to_numpy()
    return right / right.sum(1, keepdims=True)


def learn(texts: DataFrame, most: int = LEARNED_DOCUMENTS) -> Model:
    """Learn from the rows of `texts` (doc_id, text, lang) that have all three."""
    known = texts.where("doc_id is not null and text is not null and lang is not null").select("doc_id", "lang", "text")
    rows = {r.lang: r.rows for r in known.groupBy("lang").agg(F.count("*").alias("rows")).collect()}
    languages = tuple(sorted(rows))
    code = codewords(len(languages))
    if code.size == 0:
        return Model(languages, code, np.zeros((0, BUCKETS + 1), np.int32), np.ones(code.shape))
    # The languages' numbers of texts travel with the expression, so no text is moved.
    of_language = F.from_json(F.lit(json.dumps(rows)), "map<string, long>")[F.col("lang")]
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(place * of_language < most)
    weights = learned_weights(ngram_counts(sample), languages, code)
    draft = Model(languages, code, weights, np.ones(code.shape))
    return Model(languages, code, weights, learned_reliability(sample, draft))


def language_of(text: Column, model: Model) -> Column:
    """A struct of the language, the score from 0 to 1 and whether the text is ambiguous."""
    fields = [("lang", pa.string()), ("score", pa.float64()), ("ambiguous", pa.bool_())]

    @arrow_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pa.Array) -> pa.Array:
        made = []
        for piece in slices(pa.RecordBatch.from_arrays([texts], ["text"]), 0):
            part = piece.column(0)
            if len(model.languages) > 1:
                distances = model.distances(model.answers(part))
                near = np.sort(distances, 1)
                best, score = distances.argmin(1), 1 - near[:, 0] / np.maximum(near[:, 1], 1e-300)
            else:
                best, score = np.zeros(len(part), np.int64), np.ones(len(part))
            known = np.array(part.is_valid()) & bool(model.languages)
            score = np.where(known, score, 0.0)
            names = np.array([*model.languages, UNKNOWN], object)[np.where(known, best, -1)]
            made.append(pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)], fields=[pa.field(*f) for f in fields]))
        return pa.concat_arrays(made) if made else pa.array([], pa.struct(fields))

    return predict(F.when(text.rlike(r"\p{L}"), text))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: a third of them, by their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def identify(documents: DataFrame, model: Model, name: str = "language") -> DataFrame:
    """The documents with one more column `name`, the struct of `language_of`."""
    return documents.withColumn(name, language_of(F.col("text"), model))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that aren't held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = learn(documents.where(~held_out(F.col("doc_id"))))
    found = identify(documents.select("doc_id", "text"), model)
    return found.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language.lang").alias("lang_pred"),
        F.col("language.score").alias("score"), F.col("language.ambiguous").alias("ambiguous"),
    )
