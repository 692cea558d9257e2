"""Language, filter audit and fill-in-the-middle against brute-force answers on small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from starloom.llm import fill_in_middle, filter_audit, languages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, `a.b` int, fim int, language int"


def odd_rows() -> list[tuple]:
    """Made-up texts: random characters, copies, rows without id, text or language, shared ids."""
    draw = random.Random(4)
    texts = ["".join(draw.choices("aBcé漢# \n\t$<PSM>", k=draw.randint(0, 300))) for _ in range(300)]
    texts += [" ".join(draw.choices(["one", "two", "Three", "four%"], k=150)) for _ in range(50)]
    texts += ["long " * 150_000, "x" * 900 + " " + "x" * 899 + "y " + "x" * 900, "", "   ", None, None] + texts[:80] + texts[:3] * 20
    rows = [(n if n % 9 else None, text, draw.choice(["en", "de", None, ""]), 1, 2, 3) for n, text in enumerate(texts)]
    return rows + rows[5:8] + [(2**60 + 1, "last", "en", 1, 2, 3), (2**60 + 1, "x", "en", 1, 2, 3)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def spoken(language: str, words: int, draw: random.Random) -> str:
    """A made-up text from syllables of a made-up language."""
    syllables = {"aa": ["ka", "lo", "mi"], "bb": ["the", "sh", "ing"], "cc": ["über", "sch", "ei"], "dd": ["ñu", "ce", "que"], "ee": ["иль", "но", "ка"], "ff": ["漢", "字", "文"], "gg": ["zz", "xy", "qu"]}
    return " ".join("".join(draw.choices(syllables[language], k=3)) for _ in range(words))


@pytest.mark.parametrize("known", [["aa"], ["aa", "bb"], ["aa", "bb", "cc", "dd"], ["aa", "bb", "cc", "dd", "ee", "ff", "gg"]])
def test_languages_of_held_out_texts(spark, known):
    draw = random.Random(1)
    rows = [(n, spoken(name, draw.randint(3, 60), draw), name) for n in range(200) for name in [draw.choice(known)]]
    texts = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    held = languages.held_out(texts["doc_id"])
    model = languages.learn(texts.where(~held))
    got = languages.identify(texts.where(held), model).collect()
    assert len(got) > 40 and all(r.language.lang == r.lang and 0 < r.language.score <= 1 for r in got)
    assert abs(np.abs(model.code).sum() - model.code.size) == 0 and len({tuple(w) for w in model.code}) == len(known)


def test_languages_of_odd_rows(spark, documents, nothing):
    model = languages.learn(documents)
    got = languages.identify(documents, model)
    assert got.columns == documents.columns
    for r in got.collect():
        letters = r.text is not None and any(c.isalpha() for c in r.text)
        assert (r.language.lang in ("en", "de", "")) if letters else (r.language.lang, r.language.score) == ("und", 0.0)
    assert languages.identify(nothing, model).count() == 0
    unknown = languages.learn(nothing)
    assert {r.language.lang for r in languages.identify(documents, unknown).collect()} == {"und"}


def test_a_text_keeps_its_language_whatever_stands_beside_it(spark):
    draw = random.Random(2)
    texts = [spoken(name, 20, draw) for name in ("aa", "bb", "cc") for _ in range(20)] + [spoken("aa", 60_000, draw)]
    rows = spark.createDataFrame([(n, t, ("aa", "bb", "cc")[n // 20 % 3]) for n, t in enumerate(texts)], "doc_id long, text string, lang string")
    model = languages.learn(rows)
    together = model.answers(pa.array(texts))
    assert all((model.answers(pa.array([t]))[0] == together[n]).all() for n, t in enumerate(texts))


def test_the_sample_to_learn_from_is_bounded(spark):
    draw = random.Random(3)
    rows = spark.createDataFrame([(n, spoken(name, 9, draw), name) for n in range(600) for name in ["bb" if n % 30 else "aa"]], "doc_id long, text string, lang string")
    model = languages.learn(rows, most=100)
    assert all(r.language.lang == r.lang for r in languages.identify(rows, model).collect())


def test_figures_of_texts():
    texts = [row[1] for row in odd_rows()]
    found = filter_audit.transduce(pa.array(texts))
    for n, text in enumerate(texts):
        words = WORD.findall(text or "")
        expected = (len(words), len(set(words)), len(re.findall("[A-Z]", text or "")), len(text or ""), len(re.findall(r"[#$%&*|]", text or "")))
        assert tuple(int(found[name][n]) for name in filter_audit.FIGURES) == expected


def test_words_with_equal_places_in_the_table_stay_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "mixed", lambda x: x * np.uint64(0))
    words = [f"word{n}" for n in range(300)] + ["w" * 90 + str(n) for n in range(50)]
    found = filter_audit.transduce(pa.array([" ".join(words * 2), "word1 word1"]))
    assert list(found["n_distinct"]) == [350, 1]


def every_order(rows: list[tuple], marks: dict[int, tuple[int, int]]) -> dict[tuple, tuple]:
    """The filters applied one by one, in every order."""
    least: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    judged = []
    for doc_id, text, lang, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and least[text] < doc_id,
        }
        judged.append((lang or "", {k for k, bad in fails.items() if bad}, *marks.get(doc_id, (0, 0))))
    out = {}
    for part in {r[0] for r in judged}:
        mine, everywhere, steps = [r for r in judged if r[0] == part], Counter(), {}
        for order in permutations("ABCDE"):
            left = mine
            for step, letter in enumerate(order):
                removed, left = [r for r in left if letter in r[1]], [r for r in left if letter not in r[1]]
                everywhere[letter] += len(removed)
                failing = sum(letter in r[1] for r in mine)
                steps["".join(order), step + 1] = (len(left), len(removed), failing - len(removed), sum(r[1] == {letter} for r in mine), sum(r[2] for r in removed), sum(r[3] for r in removed))
        out |= {(part, *key): (*counts, everywhere[key[0][key[1] - 1]]) for key, counts in steps.items()}
    return out


def test_filters_in_every_order(spark, documents, nothing):
    marks = {n: (n % 2, int(n % 3 == 0)) for n in range(0, 400, 2)} | {2**60 + 1: (1, 1)}
    rows = [(n, *m) for n, m in marks.items()] + [(4, 0, None), (4, None, 1), (None, 1, 1)]
    marks[4] = (0, 1)
    labels = spark.createDataFrame(rows, "doc_id long, quality int, toxic int")
    sets = filter_audit.failed_sets(documents, labels)
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in filter_audit.interactions(sets, "ABCDE").collect()}
    assert got == every_order(odd_rows(), marks)
    assert filter_audit.interactions(filter_audit.failed_sets(nothing, labels), "ABCDE").count() == 0


@pytest.mark.parametrize(("share", "kind"), [(0.01, "_Array"), (0.5, "_Bitmap"), (0.999, "_Runs")])
def test_boundary_sets_select_every_place(share, kind):
    places = np.flatnonzero(np.random.default_rng(1).random(200_000) < share)
    held = fill_in_middle.BoundarySet(places)
    assert len(held) == len(places) and kind in {type(c).__name__ for c in held.containers}
    assert all(held.select(k) == places[k] for k in [*range(0, len(places), 97), len(places) - 1])


def test_cuts_and_round_trip(documents, nothing):
    made = fill_in_middle.fill_in_middle(documents)
    assert made.columns == documents.columns
    got = made.withColumn("back", fill_in_middle.restored(made["fim.output"], made["fim.form"])).collect()
    assert {r.fim.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = r.text or ""
        units = UNIT.findall(text)
        digest = hashlib.sha256(f"42:{'' if r.doc_id is None else r.doc_id}".encode()).hexdigest()
        a, b, cut, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        if not text or re.search("<[PSM]>", text) or cut % 100 >= 50:
            expected = ("plain", None, None, text)
        elif order % 100 < 80:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert tuple(r.fim) == (len(units), *expected) and r.back == text
    assert fill_in_middle.fill_in_middle(nothing).count() == 0
