"""Operators for language-model data against brute-force answers on small tables."""

from __future__ import annotations

import os
import random
import re
from re import _parser as parser

import pytest

from starloom.llm import licenses, link_graph, near_duplicates, packing, phrase_index, quality, repeats, sharding, surrogates, warc

SCHEMA = "doc_id long, text string, lang string, n_words string"


def texts() -> dict[int, str | None]:
    """Made-up texts: random words, copies, near copies, and odd cases."""
    draw = random.Random(5)
    words = [f"w{n}" for n in range(400)]
    rows: dict[int, str | None] = {n: " ".join(draw.choices(words, k=draw.randint(60, 200))) for n in range(30)}
    rows[30], rows[31] = rows[3], rows[3] + " w1"
    rows[32] = rows[4][:300] + "\n" + rows[5][:250]
    rows[33], rows[34], rows[35], rows[36] = None, "", " \n\t ", "one"
    rows[37] = "again and again " * 3000
    return rows


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "en", "x") for i, t in texts().items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_sets(n: int) -> dict[int, frozenset]:
    split = {i: (t or "").lower().split() for i, t in texts().items()}
    return {i: frozenset(tuple(w[k : k + n]) for k in range(max(1, len(w) - n + 1))) if w else frozenset() for i, w in split.items()}


@pytest.mark.parametrize("block", [1_000_000, 100])
def test_near_duplicates_equal_all_pairs(documents, nothing, block):
    sets = shingle_sets(4)
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    got = near_duplicates.near_duplicate_groups(documents, 4, 85, block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(s), group[i]) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(nothing, 4, 85).count() == 0


def test_near_copies_and_chains_of_a_split_group_connect(spark):
    """Near copies of one text, a chain of texts that leads away from it, and texts
    that are candidates only, in a group of many blocks."""
    base = [f"w{k}" for k in range(60)]
    texts = {k: " ".join([*base, f"own{k}"]) for k in range(150)}
    texts |= {200 + k: " ".join([*base[2 * k :], *[f"n{j}" for j in range(2 * k)]]) for k in range(25)}
    texts |= {300 + k: " ".join([*base[:45], *[f"far{k}x{j}" for j in range(15)]]) for k in range(10)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {k: {tuple(t.split()[i : i + 4]) for i in range(len(t.split()) - 3)} for k, t in texts.items()}
    group = {k: k for k in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    got = near_duplicates.near_duplicate_groups(documents, 4, 85, 500).collect()
    assert {r.doc_id: r.component_id for r in got} == group
    assert 10 < len(set(group.values())) < 40


def test_near_duplicates_without_ids_or_with_shared_ones(spark, nothing):
    one, two, three, four = (texts()[n] for n in range(4))
    rows = [(None, one), (None, two), (None, three), (7, three), (7, three), (7, four), (5, four + " w1"), (None, None), (None, None)]
    documents = spark.createDataFrame([(i, t, "en", "x") for i, t in rows], SCHEMA).repartition(3)
    kept = near_duplicates.drop_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    expected = [(None, one), (None, two), (7, three), (5, four + " w1"), (None, None), (None, None)]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(expected, key=str)
    assert near_duplicates.drop_near_duplicates(spark, nothing, "").count() == 0


def test_repeats_equal_a_scan_of_all_strings(documents, nothing):
    seen, expected = set(), {}
    for i, text in sorted(texts().items()):
        raw = (text or "").encode()
        gone = set()
        for k in range(len(raw) - 99):
            if raw[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(raw[k : k + 100])
        expected[i] = bytes(b for k, b in enumerate(raw) if k not in gone)
    assert {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(documents).collect()} == expected
    assert repeats.without_repeats(nothing).count() == 0


@pytest.mark.parametrize("crowded", [2, 20])
def test_a_footer_with_different_text_around_it(spark, crowded):
    # Made-up pages; some share more than the footer.
    draw = random.Random(9)
    footer = "All pages of this site end with this line of text. "
    ends = ["".join(draw.choices("abcdef ", k=90)) for _ in range(6)]
    pages = [(n, "".join(draw.choices("abcdef ", k=150)) + draw.choice(ends) + footer + draw.choice(ends)[: draw.randint(20, 90)]) for n in range(60)]
    seen, expected = set(), {}
    for n, text in pages:
        gone = set()
        for k in range(len(text) - 99):
            if text[k : k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(text[k : k + 100])
        expected[n] = "".join(c for k, c in enumerate(text) if k not in gone)
    documents = spark.createDataFrame(pages, "doc_id long, text string").repartition(3)
    assert {r.doc_id: bytes(r.kept).decode() for r in repeats.without_repeats(documents, crowded=crowded).collect()} == expected


def test_repeats_reach_as_far_as_any_earlier_copy():
    # Made-up excerpts: copies of one string that part 130 to 165 bytes into it.
    draw = random.Random(3)
    for _ in range(40):
        base = bytes(draw.choices(b"abcdefgh", k=168))
        excerpts = []
        for _ in range(6):
            at = draw.randint(130, 165)
            excerpts.append(base[:at] + bytes(draw.choices(b"ABab", k=draw.randint(0, 168 - at))))
        excerpts = list(dict.fromkeys(excerpts))
        seen, expected = set(), set()
        for x, excerpt in enumerate(excerpts):
            for k in range(len(excerpt) - 99):
                if excerpt[k : k + 100] in seen:
                    expected.update((x, k + i) for i in range(100))
                seen.add(excerpt[k : k + 100])
        assert {(x, s + i) for x, s, n, _, _ in repeats.repeats(excerpts) for i in range(n)} == expected


def test_phrases_and_near_phrases(spark, documents, nothing):
    words = texts()[7].split()
    items = spark.createDataFrame([("a", " ".join(words[5:25])), ("b", "one"), ("c", None), (None, "")], "item_id string, text string")
    index = phrase_index.build_index(documents)
    found = {r.doc_id: r for r in phrase_index.contamination(phrase_index.search(index, items)).collect()}
    assert (found[7].n_hit, found[7].n_items, found[36].n_hit, found[36].contaminated) == (20, 1, 1, True)
    assert {i for i, r in found.items() if r.n_hit} == {7, 36} and len(found) == len(texts())
    moved = spark.createDataFrame([("a", " ".join(words[5:10] + words[11:19]))], "item_id string, text string")
    assert phrase_index.search(index, moved).where("size(matches) > 0").count() == 0
    assert phrase_index.search(index, moved, slop=1).where("size(matches) > 0").count() == 1
    assert phrase_index.search(phrase_index.build_index(nothing), items).count() == 0


def test_documents_that_share_an_id_stay_apart_in_portions(spark, work, monkeypatch):
    monkeypatch.setattr(phrase_index, "ITEM_BYTES", 50)
    documents = spark.createDataFrame([(1, "one two"), (1, "three four five"), (2, "six")], "doc_id long, text string").repartition(2)
    phrase_index.build_index(documents).write.parquet(f"{work}/index")
    items = spark.createDataFrame([("a", "one two"), ("b", "four five"), ("c", "two")], "item_id string, text string")
    found = phrase_index.search(spark.read.parquet(f"{work}/index"), items).collect()
    assert sorted((r.doc_id, r.n_words, sorted(m.item_id for m in r.matches)) for r in found) == [(1, 2, ["a", "c"]), (1, 3, ["b"]), (2, 1, [])]


def test_quality_figures(spark, documents, nothing):
    labels = spark.createDataFrame([(n, 1, 0) for n in range(20)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.quality for r in quality.judge_by_labels(documents, labels).collect()}
    assert (got[37].n_words, got[37].n_repeat_words, got[37].kept) == (9000, 9000, False)
    assert all(got[n].kept for n in range(20)) and not any(got[n].kept for n in (33, 34, 35, 36))
    assert quality.judge_by_labels(nothing, labels).count() == 0


def test_repeated_words_of_a_very_long_text(spark):
    words = [f"w{n}" for n in range(400_000)]
    rows = spark.createDataFrame([(1, " ".join([*words, *words[:3]])), (2, " ".join(words))], "doc_id long, text string")
    assert {r.doc_id: r.quality.n_repeat_words for r in quality.judge(rows, [0.0]).collect()} == {1: 6, 2: 0}


def test_packing_keeps_every_token_once(documents, nothing):
    file = packing.default_tokenizer()
    encode = packing.encoder(file)
    limits = packing.Limits(tokens=256, segments=3, loss_tokens=200)
    rows = packing.pack(documents, file, limits).collect()
    for i, text in texts().items():
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert b"".join(bytes(r.ids) for r in mine) == b"".join(n.to_bytes(4, "little") for n in [*encode([text or ""])[0], 1])
    for s in {r.sequence_id for r in rows}:
        mine = [r for r in rows if r.sequence_id == s]
        assert sum(r.length for r in mine) <= 256 and len(mine) <= 3 and sum(r.loss_tokens for r in mine) <= 200
    assert packing.pack(nothing, file).count() == 0


def test_many_tiny_documents_need_no_padding(spark):
    tiny = spark.range(3000).selectExpr("id doc_id", "'a b' text").coalesce(1)
    sizes = {r.sequence_id: r.n for r in packing.pack(tiny, packing.default_tokenizer()).groupBy("sequence_id").agg({"length": "sum"}).toDF("sequence_id", "n").collect()}
    assert sum(sizes.values()) == 9000
    assert all(n > 2048 - packing.LEAST_CUT or n & (n - 1) == 0 for n in sizes.values())


def test_surrogates_keep_form_and_identity():
    # Made-up personal data.
    text = 'Mrs Jane Roe, jane@mail.example.com, +1 (212) 555-0100, 10.1.2.3, 4111 1111 1111 1111, token = "0123456789abcdef0123"; Mrs Jane Roe'
    made, entities = surrogates.replace_entities(text, "key")
    kinds = [e["kind"] for e in entities]
    assert kinds == ["person", "email", "phone", "ip", "card", "secret", "person"]
    assert entities[0]["surrogate"] == entities[-1]["surrogate"] and "10.1." in made and "Jane" not in made
    assert re.sub(r"\d", "0", entities[2]["surrogate"]) == "+0 (000) 000-0000" and surrogates.luhn_valid(entities[4]["surrogate"].replace(" ", ""))
    assert surrogates.replace_entities("no data, 1234567", "key") == ("no data, 1234567", [])
    assert sorted(surrogates.permuted(n, 1000, "k", "x") for n in range(1000)) == list(range(1000))


@pytest.mark.parametrize("form", ["Mr {}", "Mrs Jane {}", "Господин {}", "Госпожа Анна {}"])
def test_many_people_of_a_text_stay_apart(form):
    # Made-up names.
    letters = "абвгдежзик" if form > "a" else "abcdefghij"
    names = ["".join(letters[int(d)] for d in f"{n:04d}").capitalize() for n in range(1000)]
    text = ", ".join(form.format(n) for n in names)
    made, entities = surrogates.replace_entities(f"{text}, {text}", "key")
    replaced = [e["surrogate"] for e in entities]
    assert len(replaced) == 2000 and len(set(replaced)) == 1000 and replaced[:1000] == replaced[1000:]
    assert not set(replaced) & {form.format(n).split(" ", 1)[1] for n in names}


def test_archives_round_trip(spark, work):
    rows = [(1, "http://a/\n", "x" * 50_000), (2, None, None), (3, "http://b", "é"), (4, "http://c", "é"), (5, "http://d", os.urandom(60_000).hex())]
    warc.write_archives(spark.createDataFrame(rows, "id long, target string, payload string"), f"{work}/a").collect()
    for size in (1000, 10**7):
        got = {r.record_id: r for r in warc.read_archives(spark, f"{work}/a", size).collect()}
        assert len(got) == 5 and got["urn:page:3"].refers_to == "urn:page:4" and got["urn:page:3"].payload_bytes == 2
        assert bytes(got["urn:page:5"].payload).decode() == rows[4][2]


def test_licenses_and_overlaps(spark):
    rows = [(1, "Released under the GNU Lesser General Public License, version 3", "", ""), (2, None, "", ""), (3, "The MIT license. MIT License!", "", "")]
    got = {r.doc_id: r for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1].labels == ["gpl", "lgpl"] and got[1].first_word == 5  # the phrase's own label stays
    assert (got[2].n_words, got[2].n_base, got[2].score, got[2].labels) == (0, 0, 0.0, [])
    assert (got[3].n_base, got[3].first_word, got[3].last_word, got[3].labels) == (2, 1, 3, ["mit"])


def examples(pattern: str) -> list[str]:
    """Texts that a pattern matches: each alternative once, with and without optional parts."""

    def made(parts) -> list[str]:
        out = [""]
        for kind, value in parts:
            if kind is parser.LITERAL:
                some = [chr(value)]
            elif kind is parser.IN:
                some = [next(chr(v if k is parser.LITERAL else v[0]) if k is not parser.CATEGORY else "1" for k, v in value)]
            elif kind is parser.ANY:
                some = ["x"]
            elif kind is parser.SUBPATTERN:
                some = made(value[3])
            elif kind is parser.BRANCH:
                some = [x for branch in value[1] for x in made(branch)]
            elif kind in (parser.MAX_REPEAT, parser.MIN_REPEAT):
                low, _, inner = value
                some = [x * max(low, 1) for x in made(inner)] + [""] * (low == 0)
            else:  # a look ahead that forbids something
                continue
            out = [a + b for a in out for b in some]
        return out

    return made(parser.parse(pattern))


def test_every_license_rule_finds_its_examples(spark):
    rules = licenses.signatures()
    for rule in rules:
        for text in examples(rule.pattern):
            assert any(f" {k}" in f" {text}" for k in rule.keywords.split("|")), (rule, text)
            assert re.search(licenses.hint(), f" {text} "), (rule, text)
    rows = [(n, examples(rule.pattern)[0], "", "") for n, rule in enumerate(rules)]
    found = {r.doc_id: r.labels for r in licenses.scan(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(rule.label, rows[n][1], found[n]) for n, rule in enumerate(rules) if rule.label not in found[n]] == []


def test_licenses_without_the_word_license(spark):
    texts = {
        "released under the BSD 3-Clause": "bsd-3-clause", "distributed under the Simplified BSD": "bsd-2-clause", "OpenRAIL-M": "openrail",
        "with Reserved Font Name": "ofl-1.1", "GNU Library General Public License": "lgpl",
        "All advertising materials mentioning features or use of this software must display": "bsd-4-clause",
        "In no event will the authors be held liable for any damages arising from the use of this software": "zlib",
    }
    rows = spark.createDataFrame([(n, t, "", "") for n, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.labels for r in licenses.scan(rows).collect()}
    assert all(label in found[n] for n, label in enumerate(texts.values()))


def test_shards_are_even_and_stable():
    before, after = (sharding.lookup_table(tuple(f"s{n}" for n in range(k)), 1009) for k in (10, 11))
    assert {before.count(s) for s in set(before)} <= {100, 101}
    assert sum(a != b for a, b in zip(before, after)) < 300


def test_distrust_follows_links_backward(spark):
    rows = [
        (1, "http://x.com/de/1", ""), (2, "http://farm.net/", '<a href="http://x.com/">x</a>'), (3, "http://a.org/", '<a href="http://good.net/">x</a>'),
        (4, "http://good.net/", ""), (5, None, None),
    ]
    got = {r.page.page_id: r for r in link_graph.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: r.verdict for i, r in got.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}
    assert got[4].trust > 0 and got[2].distrust > 0 and got[5].host == ""
