"""License scan: ordered signature rules with suppression of overlaps.

A signature is a regular expression, written by hand for one license or built from
a license's names and the ways texts refer to one ("licensed under the ...",
"SPDX-License-Identifier: ...", "... license"). Each signature names keywords, one for
each way its expression can match, and only runs on texts that hold one of them. Texts
without any signature's keyword are told by one test that is made from all of them.

Signatures overlap: "GNU Lesser General Public License" also holds "General Public
License". A detection is suppressed when its interval lies inside that of another
detection whose signature has the same or a higher priority. What remains gives a
text's labels and its score.

All of it are DataFrame expressions. Detections are rows with places and labels, and
only these are shuffled, never texts. A document's detections are compared in order
of their places with running maxima, not in pairs.

Defined results: a NULL or empty text has no words, no labels, NULL places and score
0. Repeated documents are each scanned. Other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases whose places are counted, and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Priorities, highest first: an identifier tag, a sentence of the license's own
#: text, a reference to the license, and a bare name.
TAG, SENTENCE, REFERENCE, NAME = 1, 2, 3, 4
CONFIDENCE = {TAG: 1.0, SENTENCE: 0.95, REFERENCE: 0.8, NAME: 0.5}

#: Licenses: label, SPDX identifier pattern, keywords, pattern of the names in running
#: text. Every text that a pattern matches holds one of its keywords at the start of a
#: word. Texts are lower case with single spaces between words of letters and digits.
LICENSES = [
    ("agpl", r"agpl 3 0(?: only| or later)?", "affero general public licen", r"(?:gnu )?affero general public licen[cs]e(?: v(?:ersion)? ?3(?: 0)?)?"),
    ("lgpl", r"lgpl [23] [01](?: only| or later)?", "lesser general public licen|library general public licen", r"(?:gnu )?(?:lesser|library) general public licen[cs]e(?: v(?:ersion)? ?[23](?: [01])?)?"),
    ("gpl-3.0", r"gpl 3 0(?: only| or later)?", "general public licen", r"(?:gnu )?general public licen[cs]e v(?:ersion)? ?3(?: 0)?"),
    ("gpl-2.0", r"gpl 2 0(?: only| or later)?", "general public licen", r"(?:gnu )?general public licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("gpl", r"gpl", "general public licen", r"(?:gnu )?general public licen[cs]e"),
    ("gfdl", r"gfdl 1 [123](?: only| or later)?", "free documentation licen", r"(?:gnu )?free documentation licen[cs]e(?: version 1 [123])?"),
    ("apache-2.0", r"apache 2 0", "apache licen|apache software licen", r"apache (?:software )?licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("apache-1.1", r"apache 1 1", "apache licen|apache software licen", r"apache (?:software )?licen[cs]e v(?:ersion)? ?1 1"),
    ("apache", r"apache", "apache licen|apache software licen", r"apache (?:software )?licen[cs]e"),
    ("mit", r"mit", "mit licen|expat licen", r"(?:mit|expat) licen[cs]e"),
    ("mit-0", r"mit 0", "mit no attribution licen", r"mit no attribution licen[cs]e"),
    ("bsd-2-clause", r"bsd 2 clause", "bsd 2 clause|simplified bsd|freebsd", r"(?:bsd 2 clause|simplified bsd|freebsd)(?: licen[cs]e)?"),
    ("bsd-3-clause", r"bsd 3 clause", "bsd 3 clause|new bsd|modified bsd|revised bsd", r"(?:bsd 3 clause|(?:new|modified|revised) bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", r"bsd 4 clause", "bsd 4 clause|original bsd", r"(?:bsd 4 clause|original bsd)(?: licen[cs]e)?"),
    ("bsd", r"bsd", "bsd licen|bsd style licen", r"bsd(?: style)? licen[cs]e"),
    ("0bsd", r"0bsd", "zero clause bsd|0 clause bsd", r"(?:zero clause|0 clause) bsd(?: licen[cs]e)?"),
    ("isc", r"isc", "isc licen", r"isc licen[cs]e"),
    ("mpl-2.0", r"mpl 2 0", "mozilla public licen", r"mozilla public licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("mpl-1.1", r"mpl 1 1", "mozilla public licen", r"mozilla public licen[cs]e v(?:ersion)? ?1 1"),
    ("mpl", r"mpl", "mozilla public licen", r"mozilla public licen[cs]e"),
    ("epl-2.0", r"epl 2 0", "eclipse public licen", r"eclipse public licen[cs]e v(?:ersion)? ?2(?: 0)?"),
    ("epl-1.0", r"epl 1 0", "eclipse public licen", r"eclipse public licen[cs]e(?: v(?:ersion)? ?1(?: 0)?)?"),
    ("edl-1.0", r"edl 1 0", "eclipse distribution licen", r"eclipse distribution licen[cs]e"),
    ("cddl-1.0", r"cddl 1 [01]", "common development and distribution licen", r"common development and distribution licen[cs]e"),
    ("cpl-1.0", r"cpl 1 0", "common public licen", r"common public licen[cs]e(?: version 1 0)?"),
    ("eupl-1.2", r"eupl 1 [12]", "european union public licen", r"european union public licen[cs]e"),
    ("osl-3.0", r"osl 3 0", "open software licen", r"open software licen[cs]e"),
    ("afl-3.0", r"afl 3 0", "academic free licen", r"academic free licen[cs]e"),
    ("artistic-2.0", r"artistic 2 0", "artistic licen", r"artistic licen[cs]e(?: 2 0)?"),
    ("zlib", r"zlib", "zlib licen|zlib libpng licen", r"zlib(?: libpng)? licen[cs]e"),
    ("bsl-1.0", r"bsl 1 0", "boost software licen", r"boost software licen[cs]e(?: version 1 0)?"),
    ("busl-1.1", r"busl 1 1", "business source licen", r"business source licen[cs]e(?: 1 1)?"),
    ("sspl-1.0", r"sspl 1 0", "server side public licen", r"server side public licen[cs]e"),
    ("elastic-2.0", r"elastic 2 0", "elastic licen", r"elastic licen[cs]e(?: 2 0)?"),
    ("unlicense", r"unlicense", "the unlicense", r"the unlicense"),
    ("wtfpl", r"wtfpl", "you want to public licen", r"do what the \w+ you want to public licen[cs]e"),
    ("psf-2.0", r"(?:psf|python) 2 0", "python software foundation licen", r"python software foundation licen[cs]e"),
    ("php-3.01", r"php 3 01?", "php licen", r"php licen[cs]e"),
    ("ruby", r"ruby", "ruby licen", r"ruby licen[cs]e"),
    ("openssl", r"openssl", "openssl licen", r"openssl licen[cs]e"),
    ("ofl-1.1", r"ofl 1 1", "open font licen", r"(?:sil )?open font licen[cs]e(?: version 1 1)?"),
    ("odbl-1.0", r"odbl 1 0", "database licen", r"open (?:data commons open )?database licen[cs]e"),
    ("odc-by-1.0", r"odc by 1 0", "open data commons attribution licen", r"open data commons attribution licen[cs]e"),
    ("pddl-1.0", r"pddl 1 0", "public domain dedication and licen", r"public domain dedication and licen[cs]e"),
    ("ncsa", r"ncsa", "ncsa licen|ncsa open source licen", r"(?:university of illinois )?ncsa (?:open source )?licen[cs]e"),
    ("postgresql", r"postgresql", "postgresql licen", r"postgresql licen[cs]e"),
    ("upl-1.0", r"upl 1 0", "universal permissive licen", r"universal permissive licen[cs]e"),
    ("ms-pl", r"ms pl", "microsoft public licen", r"microsoft public licen[cs]e"),
    ("ms-rl", r"ms rl", "microsoft reciprocal licen", r"microsoft reciprocal licen[cs]e"),
    ("w3c", r"w3c", "w3c software licen|w3c software notice and licen", r"w3c software (?:notice and )?licen[cs]e"),
    ("x11", r"x11", "x11 licen", r"x11 licen[cs]e"),
    ("cecill-2.1", r"cecill 2 [01]", "cecill licen|cecill free software licen", r"cecill (?:free software )?licen[cs]e"),
    ("openrail", r"(?:bigscience )?openrail m?", "openrail", r"(?:creativeml )?openrail m?(?: licen[cs]e)?"),
    ("cc0-1.0", r"cc0 1 0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
]
#: Creative Commons terms by the letters of their short names.
CREATIVE_COMMONS = {
    "by": "attribution",
    "by-sa": "attribution share ?alike",
    "by-nd": "attribution no ?deriv(?:ative)?s",
    "by-nc": "attribution non ?commercial",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s",
}
#: Sentences of licenses' own texts: label, keywords, pattern.
SENTENCES = [
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "the software is provided", r"the software is provided as is without warranty of any kind express or implied"),
    ("isc", "permission to use copy modify", r"permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse or promote", r"neither the name of .{1,80}? may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2.0", "except in compliance with the licen", r"you may not use this file except in compliance with the licen[cs]e"),
    ("apache-2.0", "as is basis", r"distributed on an as is basis without warranties or conditions of any kind"),
    ("gpl", "free software you can redistribute", r"this program is free software you can redistribute it and or modify it"),
    ("gpl", "copyleft", r"the gnu general public licen[cs]e is a free copyleft licen[cs]e"),
    ("lgpl", "this library is free software", r"this library is free software you can redistribute it and or modify it"),
    ("mpl-2.0", "subject to the terms of the mozilla", r"this source code form is subject to the terms of the mozilla public licen[cs]e v 2 0"),
    ("bsl-1.0", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("zlib", "held liable for any damages", r"in no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "released into the public domain", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "waived all copyright", r"has waived all copyright and related or neighboring rights"),
    ("ofl-1.1", "reserved font name", r"with reserved font name"),
    ("public-domain", "public domain", r"(?:dedicated|released|placed) (?:in|to|into) the public domain"),
    ("public-domain", "public domain", r"this (?:work|software|file|text) is in the public domain"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
    ("proprietary", "confidential and proprietary|proprietary and confidential", r"(?:confidential and proprietary|proprietary and confidential)"),
    ("proprietary", "without permission|without prior|without written", r"(?:may not be|no part .{1,60}? may be) (?:reproduced|copied|distributed)[a-z ]{0,80} without (?:prior )?(?:written )?permission"),
]


@dataclass(frozen=True)
class Signature:
    """One rule: what it labels, how strong it is, and where it applies."""

    label: str
    priority: int
    keywords: str
    pattern: str


def signatures() -> list[Signature]:
    """All rules, highest priority first."""
    rules = [Signature(label, SENTENCE, keywords, pattern) for label, keywords, pattern in SENTENCES]
    licenses = list(LICENSES)
    for letters, words in CREATIVE_COMMONS.items():
        short = letters.replace("-", " ")
        tail = "(?! (?:sa|nc|nd)\\b)"
        rules += [
            Signature(f"cc-{letters}", TAG, "spdx licen", rf"spdx licen[cs]e identifier cc {short}{tail}(?: \d \d)?"),
            Signature(f"cc-{letters}", REFERENCE, f"cc {short}", rf"(?:licensed |released |available |published )?(?:under )?(?:the |a )?cc {short}{tail}(?: \d \d)?(?: licen[cs]e)?"),
            Signature(f"cc-{letters}", REFERENCE, "creative commons", rf"creative commons {words}(?! (?:share|non|no) ?)(?: \d \d)?(?: (?:international|unported|generic))?(?: licen[cs]e)?"),
            Signature(f"cc-{letters}", SENTENCE, "creativecommons org", rf"creativecommons org licenses {short}{tail}(?: \d \d)?"),
        ]
    for label, tag, keywords, name in licenses:
        rules += [
            Signature(label, TAG, "spdx licen", rf"spdx licen[cs]e identifier {tag}"),
            Signature(label, REFERENCE, keywords, rf"(?:licen[cs]ed|released|distributed|available|published|covered) (?:under|by) (?:the )?(?:terms of )?(?:the )?{name}"),
            Signature(label, REFERENCE, keywords, rf"licen[cs]e {name}"),
            Signature(label, NAME, keywords, name),
        ]
    return sorted(rules, key=lambda r: r.priority)


def hint() -> str:
    """An expression that finds something in every text that holds a keyword."""
    keywords = {k for rule in signatures() for k in rule.keywords.split("|")}
    # Most keywords hold this word, which is quicker to look for than each of them.
    return " (?:" + "|".join(sorted({"licen" if " licen" in k else k for k in keywords})) + ")"


def _spaced(text: Column) -> Column:
    """The text's words with one space before and behind each."""
    # Only ASCII letters occur in phrases and rules, so lowering the others is harmless.
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(words), F.lit(" "))


def _hits(text: str, pattern: Column) -> Column:
    """For every match of a pattern between spaces, in order: the characters before it,
    counted from the match before, and its own."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    gaps = F.transform(F.split(text, whole, -1), lambda g: F.length(g))
    hits = F.transform(F.regexp_extract_all(text, whole, F.lit(0)), lambda m: F.length(m))
    return F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"))


def scan(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with its words, phrase places, labels and score."""
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.array(*[F.lit(f" {k}") for k in r.keywords.split("|")]).alias("keywords"), F.lit(r.pattern).alias("pattern")) for n, r in enumerate(signatures())])
    spaced = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc_id"), _spaced(F.col(text_column).cast("string")).alias("text"))
    counted = spaced.select(
        "row",
        "doc_id",
        "text",
        F.when(F.col("text") == "  ", 0).otherwise(F.length("text") - F.length(F.replace("text", F.lit(" "), F.lit(""))) - 1).cast("long").alias("n_words"),
        *[_phrase_words(phrase).alias(label) for phrase, label in PHRASES.items()],
        F.when(
            F.col("text").rlike(hint()),
            F.flatten(
                F.transform(
                    F.filter(rules, lambda r: F.exists(r["keywords"], lambda k: F.contains(F.col("text"), k))),
                    lambda r: F.transform(
                        _hits("text", r["pattern"]),
                        lambda x, k: F.struct(r["rule"].alias("rule"), k.alias("k"), x["gap"].alias("gap"), x["hit"].alias("hit")),
                    ),
                )
            ),
        ).alias("detections"),
    )
    based = counted.select(
        "row",
        "doc_id",
        "n_words",
        sum((F.col(f"{label}.n") for label in PHRASES.values()), F.lit(0)).cast("long").alias("n_base"),
        F.least(*[f"{label}.first" for label in PHRASES.values()]).alias("first_word"),
        F.greatest(*[f"{label}.last" for label in PHRASES.values()]).alias("last_word"),
        F.array_compact(F.array(*[F.when(F.col(f"{label}.n") > 0, F.lit(label)) for label in PHRASES.values()])).alias("base"),
        F.explode_outer("detections").alias("found"),
    )
    # A match ends behind all gaps and matches of its rule up to it. One shuffle by document
    # serves this sum and all that follows.
    upto = Window.partitionBy("row", "found.rule").orderBy("found.k").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("found.gap") + F.col("found.hit")).over(upto)
    rule = F.get(rules, F.col("rule"))
    placed = based.repartition("row").withColumn("end", end).select(
        *[c for c in based.columns if c != "found"], "end", (F.col("end") - F.col("found.hit")).alias("start"), F.col("found.rule").alias("rule")
    )
    based = placed.withColumn("found", F.when(F.col("rule").isNotNull(), F.struct("start", "end", rule["priority"].alias("priority"), rule["label"].alias("label")))).drop("start", "end", "rule")
    # Detections in order of their places: one lies inside an earlier one if any of
    # those reaches as far. Equal intervals: the higher priority comes first.
    order = Window.partitionBy("row").orderBy("found.start", F.desc("found.end"), "found.priority", "found.label").rowsBetween(Window.unboundedPreceding, -1)
    reach = [F.max(F.when(F.col("found.priority") <= p, F.col("found.end"))).over(order) for p in (TAG, SENTENCE, REFERENCE, NAME)]
    covered = F.element_at(F.array(*reach), F.col("found.priority")) >= F.col("found.end")
    kept = based.withColumn("covered", F.coalesce(covered, F.lit(False)))
    confidence = F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair])
    one = lambda c: F.first(c).alias(c)
    return (
        kept.groupBy("row")
        .agg(
            *[one(c) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word", "base")],
            F.collect_set(F.when(~F.col("covered"), F.col("found.label"))).alias("more"),
            F.max(F.when(~F.col("covered"), confidence[F.col("found.priority")])).alias("best"),
        )
        .select(
            "doc_id", "n_words", "n_base", "first_word", "last_word",
            F.array_sort("base").alias("base_labels"),
            F.array_sort(F.array_union("base", "more")).alias("labels"),
            F.coalesce("best", F.when(F.size("base") > 0, F.lit(CONFIDENCE[NAME])), F.lit(0.0)).alias("score"),
        )
    )


def _phrase_words(phrase: str) -> Column:
    """How often a phrase stands in the text, and the numbers of the words where it does
    so first and last, counted from 0."""
    # The gaps between the places, with the phrase's last word left for the next gap.
    first = phrase.split(" ")[0]
    gaps = F.split(F.col("text"), f" {first}(?={phrase[len(first):]} )", -1)
    spaces = F.transform(gaps, lambda g: (F.length(g) - F.length(F.replace(g, F.lit(" "), F.lit("")))).cast("long"))
    hits = F.size(spaces) - 1
    before_last = F.aggregate(F.slice(spaces, 1, hits), F.lit(0).cast("long"), lambda a, n: a + n)
    found = F.struct(hits.cast("long").alias("n"), F.get(spaces, F.lit(0)).alias("first"), (before_last + hits - 1).alias("last"))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"))
    return F.when(F.contains(F.col("text"), F.lit(f" {phrase} ")), found).otherwise(none)


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that every document mentions or quotes."""
    found = scan(spark.read.parquet(f"{folder}/documents.parquet"))
    return found.withColumns({c: F.array_join(c, ",") for c in ("base_labels", "labels")})
