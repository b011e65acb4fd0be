"""URL filters: fixed rules, then the reputation of a host from labelled pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.storage import stored
from tickspark.sources.tables import table_path

#: Rules as host and path prefix; the longest that fits decides.
BLOCKED, ALLOWED = ("net/", "example.com/de/"), ("example.net/en/", "org/fr/")
#: Suffixes of two labels under which anyone can register a name; any other suffix has one.
LONG_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "co.jp", "com.br", "co.nz", "co.in", "com.cn", "com.mx", "co.za")
#: A host is blocked where its share of bad pages is above this, even at the lower bound.
MOST_BAD, DEVIATIONS = 0.3, 1.64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: Column) -> dict[str, Column]:
    """host and path; both empty where the url is null or has no ``://``."""
    found = [F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit("")) for k in (1, 2)]
    return {"host": F.translate(found[0], _UPPER, _LOWER), "path": found[1]}


def registered_domain(host: Column) -> Column:
    """The name under a public suffix: its last two labels, or three under a long suffix."""
    last = F.substring_index(host, ".", -2)
    return F.when(last.isin(*LONG_SUFFIXES), F.substring_index(host, ".", -3)).otherwise(last)


def url_rule(blocked: tuple[str, ...], allowed: tuple[str, ...]) -> Column:
    """(rule, verdict) of the longest rule whose host is the url's or above it and whose path begins the url's."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted([*blocked, *allowed], key=lambda x: (len(x), x)):
        host, _, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        verdict = "block" if rule in blocked else "allow"
        chosen = F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def _strength(groups: DataFrame) -> DataFrame:
    """One row: ``strength``, the pages that a prior is worth, from how far the groups' shares differ.

    Moments of the beta-binomial: where groups differ no more than chance makes them, the
    prior is worth many pages, where they differ much, few.
    """
    total, bad = F.sum("n"), F.sum("bad")
    mean = bad / total
    sums = groups.agg(total.alias("n"), mean.alias("mean"), F.count("*").alias("groups"), F.sum(F.col("n") * F.col("n")).alias("squares"), F.sum(F.col("bad") * F.col("bad") / F.col("n")).alias("spread"))
    between = F.expr("(spread - n * mean * mean) / nullif(mean * (1 - mean), 0)")
    alike = (between - (F.col("groups") - 1)) / F.expr("nullif(n - squares / n - (groups - 1), 0)")
    alike = F.least(F.greatest(F.coalesce(alike, F.lit(0.01)), F.lit(0.001)), F.lit(0.5))
    return sums.select((1 / alike - 1).alias("strength"))


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """(host, n, bad_share, lower) from labelled pages (host, bad).

    Bad pages are counted for each host, registered domain and suffix. From the suffix down,
    each level's mean is the prior of the next, worth as many pages as the differences on that
    level warrant: few labels leave a host near its domain. ``lower`` is the posterior mean less
    ``DEVIATIONS`` standard deviations.
    """
    labelled = outcomes.where("bad is not null").groupBy("host").agg(F.count("*").alias("n"), F.sum(F.col("bad").cast("long")).alias("bad"))
    hosts = stored(labelled.withColumns({"domain": registered_domain(F.col("host"))}).withColumn("suffix", F.expr("if(domain = host and instr(host, '.') = 0, host, substr(domain, instr(domain, '.') + 1))")), "reputation")
    domains = hosts.groupBy("domain", "suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    suffixes = domains.groupBy("suffix").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    above = suffixes.agg((F.sum("bad") / F.sum("n")).alias("prior"))
    for level, keys in ((suffixes, []), (domains, ["suffix"]), (hosts, ["domain"])):
        strength = _strength(level)
        level = level.join(above, keys) if keys else level.crossJoin(above)
        level = level.crossJoin(strength)  # one row
        level = level.withColumn("share", (F.col("bad") + F.col("strength") * F.col("prior")) / (F.col("n") + F.col("strength")))
        above = level.select(*[x for x in ("suffix", "domain") if x in level.columns][-1:], F.col("share").alias("prior"))
    deviation = F.sqrt(F.expr("share * (1 - share) / (n + strength + 1)"))
    return level.select("host", "n", F.col("share").alias("bad_share"), F.greatest(F.col("share") - DEVIATIONS * deviation, F.lit(0.0)).alias("lower"))


def judge_urls(pages: DataFrame, outcomes: DataFrame, blocked: tuple[str, ...] = BLOCKED, allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """(page_id, host, path, rule, verdict, bad_share) for every row of ``pages`` (page_id, url).

    ``outcomes`` (page_id, bad) labels some pages; unlabelled pages and ids without a page
    count for nothing. A rule decides before reputation does. A host without a labelled page is
    allowed, as is a url without a host. Repeated rows stay.
    """
    urls = stored(pages.select("page_id", F.col("url").cast("string").alias("url")).withColumns(url_parts(F.col("url"))).drop("url"), "reputation")
    labels = outcomes.groupBy("page_id").agg(F.max("bad").alias("bad"))
    known = host_reputation(urls.where("host != ''").join(labels, "page_id").select("host", "bad"))
    judged = urls.join(known.select("host", "bad_share", "lower"), "host", "left").withColumn("found", url_rule(blocked, allowed))
    own = F.when(F.col("lower") > MOST_BAD, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "bad_share")


def page_outcomes(pages: DataFrame) -> DataFrame:
    """(page_id, bad) for pages (page_id, html) with text: more than a tenth as many symbols as words is bad.

    Scripts, styles, comments, tags and character references are no text. A page without words has no outcome.
    """
    text = F.regexp_replace("html", r"(?is)<(script|style)\b[^>]*>.*?</\1>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")
    words, symbols = F.regexp_count("text", F.lit(r"[^ \t-\r]+")), F.regexp_count("text", F.lit(r"[#*$%&|<>]"))
    return pages.select("page_id", text.alias("text")).select("page_id", F.when(words > 0, 10 * symbols > words).alias("bad"))


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Verdicts on the urls of all ``pages``; what the pages hold says which hosts are worth reading."""
    pages = spark.read.parquet(table_path(tables, "pages"))
    return judge_urls(pages, page_outcomes(pages))
