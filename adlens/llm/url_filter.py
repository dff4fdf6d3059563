"""URL filter: a rule list, and boosted trees on lexical features for URLs no rule names.

Everything that touches the URLs is a built-in expression.  A NULL URL, or one
without ``://``, has an empty host and path; no rule fits it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm import trees

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ["url_chars", "host_chars", "depth", "labels", "digit_ratio", "hyphens", "parameters", "entropy",
            "suffix_rate", "suffix_count", "domain_rate", "domain_count"]
SAMPLE_ROWS = 20_000
#: Whole words in host names that give away kinds of site not wanted in a corpus, by kind.
UNWANTED_SITES = {
    "gambling": ["bet", "bets", "betting", "casino", "gamble", "jackpot", "lotto", "poker", "slots"],
    "medicines": ["drugs", "meds", "pharma", "pills", "viagra"],
    "spam": ["clickbait", "seo", "spam"],
    "adult": ["adult", "escort", "porn", "sex", "xxx"],
    "trackers": ["adserver", "ads", "pixel", "track", "tracker", "tracking"],
}


class Rule(NamedTuple):
    """``prefix`` is a host, which also stands for its subdomains, and the start of a path."""

    prefix: str
    verdict: str


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z in lower case, and path."""
    mark = F.instr(url, "://")
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), UPPER, UPPER.lower())
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct (prefix, verdict), else NULL."""
    found = []
    for rule in sorted(rules, key=lambda r: -len(r.prefix)):
        name, _, start = rule.prefix.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + start)
        found.append(F.when(fits, F.struct(F.lit(rule.prefix).alias("prefix"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*found) if found else F.lit(None).cast("struct<prefix:string,verdict:string>")


def unwanted_site(host: Column) -> Column:
    """Whether a word of the host name is one of :data:`UNWANTED_SITES`."""
    words = [w for kind in UNWANTED_SITES.values() for w in kind]
    return F.arrays_overlap(F.split(host, "[.-]"), F.array(*[F.lit(w) for w in words]))


def _entropy(text: Column) -> Column:
    """Bits per character."""
    size = F.length(text)
    part = lambda c: (size - F.length(F.replace(text, c, F.lit("")))) / size
    return F.when(size > 0, F.aggregate(F.array_distinct(F.split(text, "")), F.lit(0.0),
                                        lambda a, c: a - F.when(c == "", 0.0).otherwise(part(c) * F.log2(part(c))))).otherwise(0.0)


def _lexical(urls: DataFrame) -> DataFrame:
    """Features of the text alone; needs ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "url_chars": F.length(url), "host_chars": F.length("host"), "depth": F.regexp_count("path", F.lit("/[^/]")),
        "labels": F.regexp_count("host", F.lit(r"\.")), "digit_ratio": F.regexp_count(url, F.lit("[0-9]")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.regexp_count("host", F.lit("-")), "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")),
        "entropy": _entropy(url),
        "suffix": F.substring_index("host", ".", -1), "domain": F.substring_index("host", ".", -2)})


def _rates(labelled: DataFrame, name: str) -> DataFrame:
    """How often URLs of a suffix are bad, pulled towards the mean of all by ten URLs' weight."""
    mean = labelled.agg(F.avg("label").alias("mean"))
    return (labelled.groupBy(name).agg(F.sum("label").alias("bad"), F.count("*").alias(f"{name}_count"))
            .join(F.broadcast(mean)).select(name, f"{name}_count", ((F.col("bad") + 10 * F.col("mean")) / (F.col(f"{name}_count") + 10)).alias(f"{name}_rate")))


def score_urls(urls: DataFrame, labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Add ``host``, ``path`` and ``bad_score``, the probability that ``url`` is bad.

    ``labelled`` holds ``url`` and ``label`` (1: bad); at most ``sample_rows`` of its
    rows, chosen by hash, train the trees; all of them count for the suffix and
    domain statistics.  Columns of ``urls`` that are named like an added one are replaced.
    """
    host, path = split_url(F.col("url"))
    sample = labelled.select("url", "label").orderBy(F.xxhash64("url"), "url").limit(sample_rows)
    sample = _lexical(sample.withColumns({"host": host, "path": path})).checkpoint()
    known = _lexical(labelled.select("url", "label").withColumns({"host": host, "path": path}))
    rates = {name: _rates(known, name).checkpoint() for name in ("suffix", "domain")}
    neutral = labelled.agg(F.avg("label")).first()[0] or 0.0

    def joined(rows: DataFrame) -> DataFrame:
        for name, table in rates.items():
            rows = rows.join(table, name, "left").fillna({f"{name}_rate": neutral, f"{name}_count": 0})
        return rows

    score = trees.fit(joined(sample), FEATURES)
    kept = [c for c in urls.columns if c not in ("host", "path", "bad_score")]
    rows = urls.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "url", host.alias("host"), path.alias("path"))
    return joined(_lexical(rows)).select("row.*", "host", "path", score({c: F.col(c) for c in FEATURES}).alias("bad_score"))


def filter_urls(urls: DataFrame, labelled: DataFrame, rules: Sequence[Rule], threshold: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to rows with a ``url``."""
    scored = score_urls(urls, labelled)
    found = matching_rule(F.col("host"), F.col("path"), rules)
    return scored.withColumn("rule", found["prefix"]).withColumn(
        "verdict", F.coalesce(found["verdict"], F.when(F.col("bad_score") >= threshold, "block").otherwise("allow")))
