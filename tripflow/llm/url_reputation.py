"""URL filtering by hand-written rules and by the reputation of hosts.

A host's share of bad pages is estimated from labelled pages.  Few labels say
little, so each estimate is shrunk towards that of the level above: host to
registered domain to public suffix to all pages.  How far is itself estimated
from how much the groups of a level differ (beta-binomial empirical Bayes).
A host is blocked only if even a cautious bound of its bad share is too high.

Everything is a DataFrame expression; only three scalars per level reach the
driver.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import keeps_columns, written

#: Public suffixes of two labels; any other suffix is the last label.
TWO_LABEL_SUFFIXES = ["co.uk", "org.uk", "ac.uk", "gov.uk", "com.au", "net.au", "org.au", "co.nz", "co.jp", "co.in", "co.kr", "co.za", "com.br", "com.mx", "com.ar", "com.tr", "com.cn"]
#: A host is blocked if its share of bad pages exceeds this with high probability.
MOST_BAD = 0.5
#: Standard deviations below the posterior mean at which the cautious bound lies.
CAUTION = 1.645


class Rule(NamedTuple):
    """Verdict for a host with all its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both empty where it is null or has no ``://``.

    The host runs to the next ``/``, ``?`` or ``#``, with A to Z in lower
    case, and the path from there to ``?`` or ``#``.
    """
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(text, pattern, 1), upper, upper.lower()), F.regexp_extract(text, pattern, 2)


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as struct(rule, verdict); null where none does."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        chosen = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def site_levels(host: Column) -> tuple[Column, Column]:
    """Registered domain and public suffix of a host."""
    labels = F.split(F.regexp_replace(host, r"^.*@|:[0-9]*$", ""), r"\.")
    pair = F.array_join(F.slice(labels, -2, 2), ".")
    suffix_labels = F.when((F.size(labels) >= 2) & pair.isin(TWO_LABEL_SUFFIXES), 2).otherwise(1)
    tail = lambda n: F.array_join(F.when(F.size(labels) > n, F.slice(labels, -n, n)).otherwise(labels), ".")
    return (F.when(suffix_labels == 2, tail(3)).otherwise(tail(2)),
            F.when(suffix_labels == 2, tail(2)).otherwise(tail(1)))


def _strength(groups: DataFrame) -> float:
    """Weight of the prior in pages, from how far the groups' shares stray from it beyond chance."""
    seen = groups.where("pages > 0").selectExpr("pages", "bad / pages AS share", "prior", "prior * (1 - prior) AS spread")
    row = seen.agg(F.sum("pages"), F.sum(F.expr("pages * pow(share - prior, 2)")), F.sum("spread"), F.avg("spread")).first()
    pages, strayed, chance, spread = (x or 0.0 for x in row)
    between = (strayed - chance) / pages if pages else 0.0
    return min(max(spread / between - 1, 1.0), 1e4) if between > 0 else 1e4


def host_reputation(hosts: DataFrame) -> DataFrame:
    """Shrunken share of bad pages per host, with its cautious lower bound.

    ``hosts`` has host, pages (labelled ones) and bad, one row per host.
    """
    domain, suffix = site_levels(F.col("host"))
    hosts = written(hosts.select("host", "pages", "bad", domain.alias("domain"), suffix.alias("suffix")), "hosts")
    total = hosts.agg(F.sum("pages"), F.sum("bad")).first()
    overall = ((total[1] or 0) + 0.5) / ((total[0] or 0) + 1)
    level = hosts.withColumn("prior", F.lit(overall))
    shrunk = lambda groups: F.expr(f"(bad + {(s := _strength(groups))!r}D * prior) / (pages + {s!r}D)")
    for key, above in (("suffix", None), ("domain", "suffix")):
        groups = hosts.groupBy(key, *([above] if above else [])).agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad"))
        groups = groups.withColumn("prior", F.lit(overall)) if above is None else groups.join(priors, above)
        groups = written(groups, key)
        priors = groups.select(key, shrunk(groups).alias("prior"))
    level = written(hosts.join(priors, "domain"), "host-priors")
    strength = _strength(level)
    return level.selectExpr("host", f"bad + {strength!r}D * prior AS a", f"pages - bad + {strength!r}D * (1 - prior) AS b").selectExpr(
        "host", "a / (a + b) AS bad_share", f"a / (a + b) - {CAUTION}D * sqrt(a * b / (a + b + 1)) / (a + b) AS bad_share_bound")


@keeps_columns("url", adds=["host", "path", "rule", "verdict", "bad_share"])
def judge_urls(pages: DataFrame, outcomes: DataFrame, rules: list[Rule], most_bad: float = MOST_BAD) -> DataFrame:
    """Add host, path, rule, verdict and the host's bad_share to pages.

    ``pages`` needs ``url``; ``outcomes`` has url and bad (1 or 0) of labelled
    pages, where rows without a value don't count.  The longest fitting rule
    decides; elsewhere a host is blocked if the bound of its bad share
    exceeds ``most_bad``.  A null url has an empty host, whose labels count
    like any other's.  Repeated pages are judged alike, each in its own row.
    """
    host, path = url_parts(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    labelled = outcomes.where("bad IN (0, 1)").select(url_parts(F.col("url"))[0].alias("host"), F.lit(1).alias("pages"), F.col("bad").cast("long").alias("bad"))
    hosts = (pages.select("host", F.lit(0).alias("pages"), F.lit(0).cast("long").alias("bad")).union(labelled)
             .groupBy("host").agg(F.sum("pages").alias("pages"), F.sum("bad").alias("bad")))
    reputation = written(host_reputation(hosts), "reputation")
    return (pages.withColumn("_rule", longest_rule(F.col("host"), F.col("path"), rules)).join(reputation, "host")
            .withColumns({"rule": F.col("_rule.rule"),
                          "verdict": F.coalesce(F.col("_rule.verdict"), F.when(F.col("bad_share_bound") > most_bad, "block").otherwise("allow"))})
            .drop("_rule", "bad_share_bound"))
