"""Whole jobs over a folder with odd rows, against answers worked out row by row."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.llm import licenses, link_graph, packing, phrase_index, quality, repeats, sharding, surrogates, warc

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(pattern, text):
    return pattern.findall((text or "").translate(ASCII_LOWER))


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def documents(folder):
    return pq.read_table(f"{folder}/documents.parquet", columns=["doc_id", "text"]).to_pylist()


def test_every_document_has_one_shard(spark, folder, documents):
    got = sharding.document_shards(spark, folder).collect()
    assert Counter(r.doc_id for r in got) == Counter(d["doc_id"] for d in documents)


def test_quality_figures_of_all_documents(spark, folder, documents):
    expected = Counter()
    for d in documents:
        text = d["text"] or ""
        found = SPACED.findall(text)
        runs = Counter(zip(found, found[1:], found[2:]))
        repeated = {k + i for k, run in enumerate(zip(found, found[1:], found[2:])) if runs[run] > 1 for i in range(3)}
        lines = [x for x in text.split("\n") if SPACED.search(x)]
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        figures = len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed
        expected[d["doc_id"], *figures] += 1
    got = quality.quality_rules(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in got) == expected
    assert not any(r.kept and r.base_failed for r in got)


def test_archived_records_of_all_pages(spark, folder):
    pages = pq.read_table(f"{folder}/pages.parquet").to_pylist()
    last = {}
    for p in pages:
        payload = (p["html"] or "").encode()
        last[payload] = max(last.get(payload, p["page_id"]), p["page_id"])
    expected = Counter()
    for p in pages:
        payload = (p["html"] or "").encode()
        first = last[payload] == p["page_id"]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected[p["page_id"], len(payload), digest, "response" if first else "revisit", None if first else last[payload]] += 1
    assert Counter(map(tuple, warc.archived_pages(spark, folder).collect())) == expected


def test_empty_archives_and_parallel_readers(spark, tmp_path):
    none = spark.createDataFrame([], "id long, target string, payload string")
    assert warc.write_archives(none, f"{tmp_path}/none").collect() == []
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
    some = spark.range(2000).selectExpr("id", "'http://a/' target", "repeat(uuid(), 20) payload")
    size = sum(r.bytes for r in warc.write_archives(some.coalesce(1), f"{tmp_path}/some").collect())
    read = warc.read_archives(spark, f"{tmp_path}/some", size // 500)
    assert read.count() == 2000 and read.rdd.getNumPartitions() >= 500


def test_phrases_of_all_documents(spark, folder, documents):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    expected = Counter()
    for d in documents:
        found = words(LETTERS, d["text"])
        places = {p: [k for k in range(len(found)) if found[k : k + p.count(" ") + 1] == p.split()] for p in phrases}
        every = sorted(k for some in places.values() for k in some)
        labels = ",".join(sorted(phrases[p] for p, some in places.items() if some))
        expected[d["doc_id"], len(found), len(every), every[0] if every else None, every[-1] if every else None, labels] += 1
    got = licenses.license_scan(spark, folder).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == expected
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in got)


def test_a_text_full_of_phrases(spark):
    text = "mit license " * 200_000
    (row,) = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_base, row.first_word, row.last_word, row.labels) == (200_000, 0, 399_998, ["mit"])


def test_packed_ids_are_those_of_the_tokenizer(spark, folder, documents):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    expected = Counter()
    for d in documents:
        ids = [*tokenizer.encode(d["text"] or "", add_special_tokens=False).ids, 1]
        expected[d["doc_id"], zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids)), len(ids)] += 1
    pieces = packing.pack_documents(spark, spark.read.parquet(f"{folder}/documents.parquet"), folder).collect()
    of_document = defaultdict(list)
    for p in pieces:
        of_document[p.doc_id].append(p)
    for doc_id, n in Counter(d["doc_id"] for d in documents).items():
        if n == 1:
            mine = sorted(of_document[doc_id], key=lambda p: p.start)
            assert [p.start for p in mine] == [sum(q.length for q in mine[:k]) for k in range(len(mine))]
            assert (doc_id, zlib.crc32(b"".join(bytes(p.ids) for p in mine)), mine[0].doc_tokens) in expected
    encode = packing.encoder(packing.default_tokenizer())
    for text in ("a <|endoftext|> b", "<|endoftext|><|endoftext|>", "<|endoftext", ""):
        assert encode([text])[0] == tokenizer.encode(text, add_special_tokens=False).ids


def contaminated(text, items):
    """Hit words, item ids and the verdict for one text."""
    found, hit, names = words(LETTERS, text), set(), set()
    places = defaultdict(list)
    for k, w in enumerate(found):
        places[w].append(k)
    for item_id, asked in items:
        n = min(13, len(asked))
        for a in range(len(asked) - n + 1) if asked else ():
            for k in places.get(asked[a], ()):
                if found[k : k + n] == asked[a : a + n]:
                    hit.update(range(k, k + n))
                    names |= {item_id} - {None}
    return len(found), len(hit), len(names), hashlib.sha256(",".join(sorted(names)).encode()).hexdigest(), bool(hit) and 20 * len(hit) >= len(found)


def test_contamination_of_all_documents(spark, folder, documents):
    items = [(None if r["item_id"] is None else str(r["item_id"]), words(LETTERS, r["text"])) for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist()]
    expected = Counter((d["doc_id"], *contaminated(d["text"], items)) for d in documents)
    assert Counter(map(tuple, phrase_index.benchmark_contamination(spark, folder).collect())) == expected
    assert any(row[-1] for row in expected)


def test_rules_of_all_pages(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    expected = Counter()
    for r in pages.select("page_id", "url").collect():
        after = (r.url or "").partition("://")[2] if "://" in (r.url or "") else ""
        host = re.match(r"[^/?#]*", after)[0]
        path = re.match(r"[^?#]*", after[len(host) :])[0]
        host = host.translate(ASCII_LOWER)
        fits = [x for x in link_graph.RULES if (host == x.host or host.endswith(f".{x.host}")) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(str(x)), default=None)
        expected[r.page_id, host, path, best and str(best), best and best.verdict] += 1
    got = link_graph.judge_pages(pages).collect()
    assert Counter((r.page.page_id, r.host, r.path, r.rule, r.rule and r.verdict) for r in got) == expected
    assert {r.verdict for r in got} <= {"allow", "block"}


def test_people_keep_their_surrogates_in_all_documents():
    # Made-up names.
    names = [f"{chr(65 + n % 26)}{'aeiou'[n % 5]}{'lmnrst'[n % 6]}{'aeiou'[n // 7 % 5]}{'bdfg'[n % 4]}{chr(97 + n // 26 % 26)}{chr(97 + n // 40 % 26)}" for n in range(1000)]
    names = sorted(set(names))
    alone = {n: surrogates.replace_entities(f"Mrs Jane {n} said.", "key")[1][0]["surrogate"] for n in names}
    assert len(set(alone.values())) == len(names)
    for k in range(0, len(names), 50):
        some = names[k : k + 50]
        together = surrogates.replace_entities(" ".join(f"Mrs Jane {n} said." for n in some), "key")[1]
        assert [e["surrogate"] for e in together] == [alone[n] for n in some]


def test_later_mentions_accounts_and_keys(spark):
    # A made-up person, account and number.
    text = "Mrs Jane Roe said. Jane Roe left. Roe agreed, GB82 WEST 1234 5698 7654 32 and 078-05-1120. Miss Point has a point."
    made, entities = surrogates.replace_entities(text, "key")
    full = entities[0]["surrogate"]
    assert made.startswith(f"Mrs {full} said. {full} left. {full.split()[-1]} agreed, GB") and "has a point" in made
    assert not re.search("Roe|Jane|WEST|078-05", made)
    assert surrogates.iban_check(entities[3]["surrogate"].replace(" ", "")) == 1
    assert surrogates.session_key(spark) != surrogates.session_key(spark)
    spark.conf.set(surrogates.KEY_SETTING, "mine")
    assert surrogates.session_key(spark) == "mine"
    spark.conf.unset(surrogates.KEY_SETTING)


@pytest.fixture(scope="module")
def strange(tmp_path_factory, folder):
    """A folder of made-up documents without ids, with shared and very large ones, and with
    columns named like those the stages make."""
    top = tmp_path_factory.mktemp("strange")
    source = pq.read_table(f"{folder}/documents.parquet").slice(0, 120)
    passage = " ".join(words(LETTERS, next(r["text"] for r in pq.read_table(f"{folder}/benchmark.parquet").to_pylist() if len(words(LETTERS, r["text"])) > 20)))
    tail = " ".join(f"tail{n}" for n in range(60))
    rows = source.to_pylist() + [
        {"doc_id": None, "text": f"{passage} {tail}", "lang": "en"}, {"doc_id": 2**53 + 1, "text": f"{tail} {passage}", "lang": "en"},
        {"doc_id": None, "text": "clean " + " ".join(f"word{n}" for n in range(90)), "lang": None}, {"doc_id": 2**53 + 1, "text": " ".join(f"other{n}" for n in range(90)), "lang": "en"},
        {"doc_id": None, "text": None, "lang": None},
    ]
    columns = {"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string(), "quality": pa.string(), "a.b": pa.int64()}
    rows = [{**dict.fromkeys(columns), **{k: v for k, v in r.items() if k in columns}, "quality": "own", "a.b": n} for n, r in enumerate(rows)]
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(list(columns.items()))), top / "documents.parquet")
    for name in ("labels", "benchmark"):
        pq.write_table(pq.read_table(f"{folder}/{name}.parquet"), top / f"{name}.parquet")
    return str(top)


def test_each_stage_keeps_columns_and_clean_rows(spark, strange):
    docs = spark.read.parquet(f"{strange}/documents.parquet")
    extra = docs.where("text like 'clean word%' or text like 'other%'").collect()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, strange)
        assert out.columns == docs.columns, name
        assert {r["a.b"] for r in extra} <= {r["a.b"] for r in out.collect()} or name == "quality rules", name
        assert all(r.quality == "own" for r in out.collect())
        assert stage(spark, docs.limit(0), strange).count() == 0
    clean = corpus_pipeline.decontamination(spark, docs, strange).where("text like '%tail59%'")
    assert clean.count() == 0


def test_pipeline_packs_what_its_stages_keep(spark, strange):
    docs = spark.read.parquet(f"{strange}/documents.parquet")
    packed = corpus_pipeline.run(spark, strange).collect()
    assert packed and {r.doc_id for r in packed} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed)


def test_repeats_of_rows_without_ids(spark):
    text = "A made-up sentence that is long enough to be looked at by the job, as it has more than a hundred bytes in it."
    rows = spark.createDataFrame([(None, text), (7, text), (None, "short")], "doc_id long, text string")
    got = {(r.doc_id, r.n_bytes, len(r.kept)) for r in repeats.without_repeats(rows).collect()}
    assert got == {(None, len(text), 0), (7, len(text), len(text)), (None, 5, 5)}
