"""URL filter: hand-written rules, and trust that spreads over the links between hosts.

A rule allows or blocks a host with its subdomains, below a path; the longest rule that
fits decides. All other pages are judged by their host's place in the link graph. Trust
starts at the hosts whose pages the rules allow and follows links forward, as good sites
link to good sites (personalised PageRank). Distrust starts at the hosts whose pages the
rules block and follows links backward, as those who link to bad sites are likely bad. A
host is blocked when its distrust is well above its trust.

Links are summed per pair of hosts before anything is joined, so a host with a third of
all pages is a row per neighbour and not a row per link.

Defined results: an address that is NULL or has no "://" has an empty host and path, and
is allowed. Repeated pages are each judged. Without links only the rules and the seeds'
own scores decide. Other columns pass through untouched.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import checkpointed

#: Share of a score that follows links; the rest returns to the seeds.
FOLLOWED = 0.85
TURNS = 12
#: Times its trust that a host's distrust must exceed to be blocked.
MARGIN = 2.0


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that begin with `path`."""

    host: str
    path: str
    verdict: str

    def __str__(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

_ASCII = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host_of(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, in lower case."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(rest, _ASCII, _ASCII.lower())


def path_of(url: Column) -> Column:
    """What follows the host, up to a ? or #."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: str, path: str, rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as a struct of its text and verdict, or NULL."""
    longest = sorted(rules, key=lambda r: (-len(str(r)), -len(r.host), str(r)))
    fits = lambda r: ((F.col(host) == r.host) | F.col(host).endswith(f".{r.host}")) & F.col(path).startswith(r.path)
    made = lambda r: F.struct(F.lit(str(r)).alias("rule"), F.lit(r.verdict).alias("verdict"))
    none = F.lit(None).cast("struct<rule: string, verdict: string>")
    return F.coalesce(*[F.when(fits(r), made(r)) for r in longest], none)


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """How often pages of a host `a` link to another host `b`."""
    targets = F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(r"""(?i)\bhref\s*=\s*["']?([a-z][a-z0-9+.-]*://[^"'\s>]+)"""), F.lit(1))
    return (
        pages.select(host_of(F.col(url)).alias("a"), F.explode(targets).alias("target"))
        .select("a", host_of(F.col("target")).alias("b"))
        .where("a <> b and a <> '' and b <> ''")
        .groupBy("a", "b")
        .agg(F.count("*").alias("n"))
    )


def host_scores(links: DataFrame, seeds: DataFrame, turns: int = TURNS) -> DataFrame:
    """`trust` and `distrust` of every host that a seed reaches.

    `seeds` has a host's pages that are trusted (`good`) and blocked (`bad`). Both
    scores spread in one pass, as two kinds of rows over links and reversed links.
    """
    ways = links.select(F.lit("trust").alias("kind"), "a", "b", "n").unionAll(
        links.select(F.lit("distrust").alias("kind"), F.col("b").alias("a"), F.col("a").alias("b"), "n")
    )
    total = ways.groupBy("kind", "a").agg(F.sum("n").alias("total"))
    ways = checkpointed(ways.join(total, ["kind", "a"]).select("kind", F.col("a").alias("host"), "b", (F.col("n") / F.col("total")).alias("share")))
    begun = seeds.select("host", F.explode(F.create_map(F.lit("trust"), "good", F.lit("distrust"), "bad")).alias("kind", "n")).where("n > 0")
    sums = begun.groupBy("kind").agg(F.sum("n").alias("total"))
    begun = checkpointed(begun.join(sums, "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("score")))
    scores = begun
    for turn in range(1, turns + 1):
        passed = scores.join(ways, ["kind", "host"]).select("kind", F.col("b").alias("host"), (FOLLOWED * F.col("score") * F.col("share")).alias("score"))
        returned = begun.withColumn("score", (1 - FOLLOWED) * F.col("score"))
        scores = passed.unionAll(returned).groupBy("kind", "host").agg(F.sum("score").alias("score"))
        if turn % 4 == 0:
            scores = checkpointed(scores)
    of = lambda kind: F.coalesce(F.max(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules: tuple[Rule, ...] = RULES, url: str = "url", html: str = "html") -> DataFrame:
    """Every page as a struct `page`, with its host and path, the rule that fits or
    NULL, the verdict, and its host's scores."""
    placed = pages.select(F.struct("*").alias("page"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    ruled = placed.withColumn("fit", fitting_rule("host", "path", rules))
    seeds = ruled.groupBy("host").agg(
        F.count_if(F.col("fit.verdict") == "allow").alias("good"), F.count_if(F.col("fit.verdict") == "block").alias("bad")
    )
    scores = host_scores(host_links(pages, url, html), seeds)
    by_links = F.when(F.coalesce("distrust", F.lit(0.0)) > MARGIN * F.coalesce("trust", F.lit(0.0)), "block").otherwise("allow")
    return ruled.join(scores, "host", "left").select(
        "page", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.verdict", by_links).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
