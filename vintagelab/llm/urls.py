"""URL filter rules applied by a sort-merge range join.

A host is turned around label by label (``blog.example.com`` becomes
``com.example.blog.``), so that a domain and all its subdomains are exactly the
keys that start with the domain's key: an interval. URLs and rules are both
sorted by that key; one sweep over the URLs keeps a stack of the rules whose
interval is open, innermost on top. Rules of the open domains are then held
against the URL's path, and the longest one decides.

URLs are range-partitioned, so equal hosts stand together; a very frequent host
may be split over partitions, which each sweep on their own. Rules reach the
tasks in blocks of bounded size.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RULES_AT_ONCE = 100_000


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def text(self) -> str:
        return self.host + self.path


# Rules of the page feed; a rule holds for its host and every subdomain.
RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def host_key(host: str) -> str:
    return "".join(label + "." for label in reversed(host.split(".")))


class Domain(NamedTuple):
    """The rules of one host, by path."""

    key: str
    paths: dict[str, Rule]
    lengths: list[int]


def domains_of(rules: list[Rule]) -> list[Domain]:
    """Rules grouped by host in key order; of rules repeated for one host and path, the first counts."""
    by_key: dict[str, dict[str, Rule]] = {}
    for rule in rules:
        by_key.setdefault(host_key(rule.host), {}).setdefault(rule.path, rule)
    return [Domain(k, paths, sorted({len(p) for p in paths}, reverse=True)) for k, paths in sorted(by_key.items())]


def sweep(rules: list[Rule]):
    """A mapper over sorted URLs that keeps, per URL, the longest fitting rule seen so far."""
    domains = domains_of(rules)

    def run(batches):
        upcoming, active = 0, []
        for batch in batches:
            found, verdicts = [], []
            rows = zip(*(batch.column(c).to_pylist() for c in ("key", "path", "rule", "verdict")))
            for key, path, rule, verdict in rows:
                while upcoming < len(domains) and domains[upcoming].key <= key:
                    while active and not domains[upcoming].key.startswith(active[-1].key):
                        active.pop()
                    active.append(domains[upcoming])
                    upcoming += 1
                while active and not key.startswith(active[-1].key):
                    active.pop()
                for domain in active:
                    best = next((domain.paths[path[:n]] for n in domain.lengths if path[:n] in domain.paths), None)
                    if best and (rule is None or len(best.text) > len(rule)):
                        rule, verdict = best.text, best.verdict
                found.append(rule)
                verdicts.append(verdict)
            kept = [batch.column(c) for c in ("row", "host", "path", "key")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string()), pa.array(verdicts, pa.string())], ["row", "host", "path", "key", "rule", "verdict"])

    return run


def judge_urls(pages: DataFrame, keep: list[str], rules: tuple[Rule, ...] = RULES, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """The longest fitting rule of every URL, or the verdict ``otherwise``.

    Returns ``row`` (the kept columns), ``host``, ``path``, ``rule`` and
    ``verdict``. A null URL, or one without ``://``, has an empty host and path
    and no rule. Repeated rows are judged one by one.
    """
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.regexp_extract(address, r"(?s)^.*?://([^/?#]*)", 1)
    # Only A-Z: lower() would change other letters too.
    host = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parsed = pages.select(
        F.struct(*keep).alias("row"),
        host.alias("host"),
        F.regexp_extract(address, r"(?s)^.*?://[^/?#]*([^?#]*)", 1).alias("path"),
    ).select(
        "*",
        F.concat(F.array_join(F.reverse(F.split("host", r"\.", -1)), "."), F.lit(".")).alias("key"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(otherwise).alias("verdict"),
    )
    # The path as second key lets a range boundary fall inside a very frequent host.
    judged = parsed.repartitionByRange("key", "path", F.hash("row")).sortWithinPartitions("key")
    for start in range(0, len(rules), RULES_AT_ONCE):
        judged = judged.mapInArrow(sweep(list(rules[start : start + RULES_AT_ONCE])), parsed.schema)
    return judged.drop("key")


def url_report(pages: DataFrame) -> DataFrame:
    """One row per page: host, path, the deciding rule and the verdict."""
    return judge_urls(pages, ["page_id"]).select("row.page_id", "host", "path", "rule", "verdict")
