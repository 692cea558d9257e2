"""Personal data: detected entities get keyed, type-consistent surrogates.

Detected are e-mail addresses, phone numbers, payment cards, bank accounts (IBAN), social
security numbers, IPv4 addresses, secrets that are assigned to a name (token = "..."), and
people's names behind a form of address. Once a text has named somebody so, its other
mentions of the full name or the family name are replaced as well, unless the name is also
a word that the text writes in lower case. Each entity gets a replacement of its own kind
that looks like it: the same punctuation, length and letter case, a valid check digit, a
private address for a private address, a name of the same script with the gender's ending.

Replacements depend on a secret key and on the entity alone, so one entity has one
surrogate in all documents (coreference), whichever task meets it. Numbers are
replaced through a keyed permutation of all values of their form, so two different
numbers never get the same surrogate. Names are built from syllables by a keyed hash, out of
a billion family names. Should two entities of a document still get the same surrogate,
one of them is drawn again, so that two entities stay two.

Who has the key can restore numbers, so it is never a fixed one: callers name it in the
session setting `spark.starloom.surrogates.key`. Without the setting, each job draws a key
that nobody keeps, and its surrogates only agree among themselves.

Defined results: a NULL text stays NULL, a text without personal data stays as it
is, byte for byte. Repeated documents get equal replacements. Other columns pass
through untouched, except that `n_chars`, where there is one, follows the new text.
"""

from __future__ import annotations

import hashlib
import math
import re
import secrets
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: The session setting that holds the key.
KEY_SETTING = "spark.starloom.surrogates.key"

FOUND = "struct<text: string, entities: array<struct<kind: string, start: int, surrogate: string>>>"

#: Forms of address by the gender they show, as words before a name.
ADDRESS = {
    "female": ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Mademoiselle", "Госпожа"],
    "male": ["Mr", "Mister", "Herr", "Señor", "Sr", "Monsieur", "Господин"],
    "any": ["Dr", "Prof"],
}

#: Syllables that names are built from, and the ending of given names by gender.
SYLLABLES = {
    "latin": [c + v for c in "bdfgklmnprstvz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгдзклмнпрст" for v in "аеиоу"],
}
ENDINGS = {("latin", "female"): "na", ("latin", "male"): "rt", ("cyrillic", "female"): "на", ("cyrillic", "male"): "ор"}

_titles = "|".join(t for group in ADDRESS.values() for t in group)
_name = r"[^\W\d_a-zа-яß-öø-ÿ][^\W\d_]+"

#: What is looked for, in order of precedence where two could begin at one place.
PATTERN = re.compile(
    r"(?P<email>[A-Za-z0-9À-ÿ][\w.+-]*@[A-Za-z0-9][A-Za-z0-9-]*(?:\.[A-Za-z0-9-]*[A-Za-z0-9])+)"
    r"|(?i:(?:\b|_)(?:token|secret|password|passwd|api_?key|access_?key|private_?key))(?P<assigned>\s*[:=]\s*[\"']?)(?P<secret>[A-Za-z0-9+/_-]{16,}={0,2})"
    r"|(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d))(?![\w]|\.\d)"
    r"|(?<!\w)(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<![\w+.-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-]|\.\d)"
    r"|(?<![\w+.-])(?P<card>[2-6]\d{3}(?P<mark>[ -]?)\d{4}(?P=mark)\d{4}(?P=mark)\d{4}|3[47]\d{2}[ -]?\d{6}[ -]?\d{5})(?![\w-]|\.\d)"
    r"|(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?![\w-]|\.\d)"
    rf"|\b(?P<title>{_titles})(?P<gap>\.? )(?P<person>{_name}(?: {_name})?)"
)
_WORD = re.compile(r"[^\W\d_]+")
#: A cheap test that every text with an entity passes.
HINT = re.compile(rf"@|\d[\d .()-]{{5,}}\d|(?i:token|secret|passw|key)|\b(?:{_titles})\b")


def _draw(key: str, *parts: object) -> int:
    """A keyed number of 64 bits."""
    said = "\x1f".join(map(str, parts)).encode("utf-8", "replace")
    return int.from_bytes(hashlib.blake2b(said, key=hashlib.sha256(key.encode()).digest(), digest_size=8).digest(), "big")


def permuted(value: int, size: int, key: str, kind: str, fits: Callable[[int], bool] = lambda x: True) -> int:
    """A keyed permutation of the numbers below `size` that fit: four rounds of a
    Feistel network, repeated until the result is such a number."""
    half = math.isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, half)
        for turn in range(4):
            left, right = right, (left + _draw(key, kind, size, turn, right)) % half
        value = left * half + right
        if value < size and fits(value):
            return value


def luhn_valid(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _put(digits: str, form: str) -> str:
    """The digits in the places of the form's digits."""
    left = iter(digits)
    return "".join(next(left) if c.isdigit() else c for c in form)


def _card(text: str, key: str, again: int) -> str:
    digits = re.sub(r"\D", "", text)
    n = len(digits) - 2
    body = digits[0] + str(permuted(int(digits[1:-1]), 10**n, key, "card")).zfill(n)
    return _put(next(body + str(c) for c in range(10) if luhn_valid(body + str(c))), text)


def _phone(text: str, key: str, again: int) -> str:
    country = re.match(r"\+\d{1,3}(?=\D)|\+\d|", text)[0]
    rest = re.sub(r"\D", "", text[len(country) :])
    return country + _put(str(permuted(int(rest), 10 ** len(rest), key, f"phone{country}")).zfill(len(rest)), text[len(country) :])


def _private(number: int) -> bool:
    a, b = number >> 24, number >> 16 & 255
    return a in (10, 127) or (a, b) == (192, 168) or (a == 172 and 16 <= b < 32)


def _ip(text: str, key: str, again: int) -> str:
    number = int.from_bytes(bytes(map(int, text.split("."))), "big")
    kept, bits = (number >> 16 << 16, 16) if _private(number) else (0, 32)
    moved = permuted(number - kept, 1 << bits, key, f"ip{kept}", lambda x: _private(kept + x) == _private(number))
    return ".".join(map(str, (kept + moved).to_bytes(4, "big")))


def _secret(text: str, key: str, again: int) -> str:
    hexadecimal = re.fullmatch(r"[0-9a-f]+|[0-9A-F]+", text)
    out = []
    for k, c in enumerate(text):
        n = _draw(key, "secret", text, again, k)
        letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
        out.append(str(n % 10) if c.isdigit() else c if not c.isalpha() else letters[n % len(letters)].upper() if c.isupper() else letters[n % len(letters)])
    return "".join(out)


def _ssn(text: str, key: str, again: int) -> str:
    return _put(str(permuted(int(text.replace("-", "")), 10**9, key, "ssn")).zfill(9), text)


def iban_check(account: str) -> int:
    """The remainder that is 1 for a valid account number without spaces."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97


def _iban(text: str, key: str, again: int) -> str:
    plain = text.replace(" ", "")
    drawn = [_draw(key, "iban", plain, again, k) for k in range(4, len(plain))]
    body = "".join(str(n % 10) if c.isdigit() else chr(65 + n % 26) for c, n in zip(plain[4:], drawn))
    made = iter(f"{plain[:2]}{98 - iban_check(plain[:2] + '00' + body):02d}{body}")
    return "".join(c if c == " " else next(made) for c in text)


def _built(name: str, key: str, again: int, script: str, length: int) -> str:
    """A name of some syllables from a keyed draw. Names get longer with further draws, so a
    free one is found however many are taken."""
    syllables = SYLLABLES[script]
    n = _draw(key, "syllables", name, again)
    return "".join(syllables[n // len(syllables) ** k % len(syllables)] for k in range(length + again // 8)).capitalize()


def _email(text: str, key: str, again: int) -> str:
    local, domain = text.rsplit("@", 1)
    n = _draw(key, "email", text.lower(), again)
    made = f"{_built(local.lower(), key, again, 'latin', 3).lower()}.{n % 10**12:012d}@host{_draw(key, 'domain', domain.lower()) % 10**6:06d}.example.net"
    return made.upper() if text.isupper() else made


def _person(text: str, key: str, again: int, gender: str) -> str:
    script = "cyrillic" if re.search("[а-яА-Я]", text) else "latin"
    *given, family = text.lower().split(" ")
    made = _built(family, key, again, script, 5) + ("ва" if script == "cyrillic" and gender == "female" else "в" if script == "cyrillic" else "")
    if given:
        made = f"{_built(given[0], key, 0, script, 3)}{ENDINGS[script, gender]} {made}"
    return made.upper() if text.isupper() else made


MAKERS = {"card": _card, "iban": _iban, "ssn": _ssn, "phone": _phone, "ip": _ip, "secret": _secret, "email": _email}


def _mentions(text: str, found: list[tuple[str, int, str]], surrogates: dict[tuple[str, str], str]) -> list[tuple[str, int, str, str]]:
    """Further places where the text has the full or the family name of somebody it
    named, with the surrogates."""
    named: dict[str, str] = {}
    for (kind, entity), made in surrogates.items():
        if kind == "person":
            named.setdefault(entity, made)
            named.setdefault(entity.split(" ")[-1], made.split(" ")[-1])
    if not named:
        return []
    words = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    common = {text[a:b] for a, b in words if text[a].islower()}
    taken = sorted((start, start + len(entity)) for _, start, entity in found)
    out, k, free = [], 0, 0
    for n, (start, end) in enumerate(words):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if start < free or (k < len(taken) and taken[k][0] < end):
            continue
        limit = taken[k][0] if k < len(taken) else len(text)
        until = [words[n + 1][1]] if n + 1 < len(words) and words[n + 1][1] <= limit else []
        for stop in [*until, end]:
            name = text[start:stop]
            if name in named and name.lower() not in common:
                out.append(("person", start, name, named[name]))
                free = stop
                break
    return out


def replace_entities(text: str | None, key: str) -> tuple[str | None, list[dict]]:
    """The text with surrogates, and each replacement with its place in the
    original text."""
    if text is None or not HINT.search(text):
        return text, []
    found, genders = [], {}
    for m in PATTERN.finditer(text):
        kind = "person" if m["person"] else next(k for k in MAKERS if m[k])
        if kind == "card" and not luhn_valid(re.sub(r"\D", "", m["card"])) or kind == "iban" and iban_check(m["iban"].replace(" ", "")) != 1:
            continue
        gender = next((g for g, titles in ADDRESS.items() if m["title"] in titles), "any")
        if gender != "any":
            genders.setdefault(m[kind], gender)
        found.append((kind, m.start(kind), m[kind]))
    surrogates: dict[tuple[str, str], str] = {}
    taken = {entity for _, _, entity in found}
    for kind, _, entity in found:
        if (kind, entity) in surrogates:
            continue
        gender = genders.get(entity) or ("female", "male")[_draw(key, "gender", entity) % 2]
        for again in range(1000):
            made = _person(entity, key, again, gender) if kind == "person" else MAKERS[kind](entity, key, again)
            if made not in taken or kind in ("card", "phone", "ip", "ssn") and made != entity:
                break
        surrogates[kind, entity] = made
        taken.add(made)
    out, done, entities = [], 0, []
    places = [(kind, start, entity, surrogates[kind, entity]) for kind, start, entity in found]
    for kind, start, entity, made in sorted(places + _mentions(text, found, surrogates), key=lambda x: x[1]):
        out += [text[done:start], made]
        done = start + len(entity)
        entities.append({"kind": kind, "start": start, "surrogate": made})
    return "".join([*out, text[done:]]), entities


def surrogated(text: Column, key: str) -> Column:
    """A struct of the text with surrogates and the list of replacements."""
    kind = pa.struct(
        [
            ("text", pa.string()),
            ("entities", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("surrogate", pa.string())]))),
        ]
    )

    @arrow_udf(FOUND)
    def replace(texts: pa.Array) -> pa.Array:
        pairs = [replace_entities(t, key) for t in texts.to_pylist()]
        return pa.array([{"text": t, "entities": e} for t, e in pairs], kind)

    return replace(text.cast("string"))


def session_key(spark: SparkSession) -> str:
    """The key that the session names, or one drawn for this job alone."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def hide_personal_data(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents with surrogates in place of personal data."""
    replaced = documents.withColumn("text", surrogated(F.col("text"), session_key(spark))["text"])
    if "n_chars" not in documents.columns:
        return replaced
    return replaced.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def personal_data_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates, and what was replaced."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = documents.select("doc_id", surrogated(F.col("text"), session_key(spark)).alias("found"))
    return found.select("doc_id", F.col("found.text").alias("text"), F.size("found.entities").alias("n_replaced"), F.col("found.entities").alias("entities"))
