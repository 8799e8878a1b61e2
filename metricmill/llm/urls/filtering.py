"""URL filtering with allow/block rules and a blocklist."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricmill.llm.common.frames import pack_rows, unpack_rows
from metricmill.llm.urls.bloom import BlockedBloomFilter
from metricmill.llm.urls.canonical import canonicalize_url, extract_host, extract_path
from metricmill.operators.joins import salted_join
from metricmill.operators.reshape import union_by_name
from metricmill.storage.workspace import materialize

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the prefix ``path`` on a host and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def classify_urls(
    pages: DataFrame, blocklist: DataFrame, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``canonical_url`` and ``listed`` to each row.

    The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches,
    a page is blocked if and only if its canonical URL matches a canonicalized ``url`` in the
    blocklist, which can be arbitrarily large. Pages ruled out by a Bloom filter of the blocklist
    are not shuffled. Only rows flagged ``possible_hit`` go through the exact hash join, which
    eliminates false positives. Frequent URLs are salted to mitigate skew.

    A URL that is null or has no ``://`` gets an empty host and path and is allowed; such URLs are
    ignored in the blocklist. Duplicate pages are each classified, and duplicate blocklist entries
    have no effect. URLs are compared without truncation. Empty input returns no rows, and an empty
    blocklist blocks nothing. Other columns are preserved unless an output column has the same name.
    """
    canonical_url = canonicalize_url("url").alias("canonical_url")
    blocked_urls = materialize(blocklist.select(canonical_url).distinct()).dropna()
    parsed = pack_rows(
        pages,
        extract_host("url").alias("host"),
        extract_path("url").alias("path"),
        canonical_url,
    )
    probed = BlockedBloomFilter(blocked_urls, "canonical_url").probe(
        parsed, "possible_hit"
    )
    candidates = probed.filter("possible_hit")
    blocklist_lookup = blocked_urls.withColumn("listed", F.lit(True))
    flagged = union_by_name(
        probed.filter("NOT possible_hit"),
        salted_join(
            candidates, blocklist_lookup, ["canonical_url"], "left", "shuffle_hash"
        ),
    ).withColumns(
        {"listed": F.col("listed").isNotNull(), "rule": _longest_matching_rule(rules)}
    )
    blocklist_verdict = F.when(F.col("listed"), BLOCK).otherwise(ALLOW)
    return unpack_rows(
        flagged,
        {
            "host": "host",
            "path": "path",
            "rule": "rule.name",
            "verdict": F.coalesce("rule.verdict", blocklist_verdict),
            "canonical_url": "canonical_url",
            "possible_hit": "possible_hit",
            "listed": "listed",
        },
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    match_exprs = (
        F.when(
            rule.fits(F.col("host"), F.col("path")),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
