"""Ordered label rules compiled into one Catalyst expression.

A rule set is a small configuration table (``policy_rules``): each row is one
matcher of a rule, and a rule matches when any of its matchers does. The rule
set is read once on the driver (its size is checked against a limit first) and folded into a
``CASE WHEN`` chain, so classification runs inside whole-stage code generation
on the executors with no join against the rules and no Python per row.

Matcher kinds, all applied to the raw label (a NULL label never matches):

* ``equals``      exact, case-sensitive equality;
* ``like``        case-sensitive SQL LIKE (``%`` any run, ``_`` one character);
* ``like_upper``  LIKE applied to the Unicode upper-cased label;
* ``word``        the pattern as a whole token: neither preceded nor followed by
                  an ASCII letter, ASCII digit or underscore.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that may not touch a whole-word token.
WORD_CHARS = "A-Za-z0-9_"


@dataclass(frozen=True)
class Rule:
    order: int
    label: str
    matchers: tuple[tuple[str, str], ...]


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def word_regex(token: str) -> str:
    """Java regex that finds ``token`` as a whole word (ASCII word characters)."""
    return f"(?<![{WORD_CHARS}]){re.escape(token)}(?![{WORD_CHARS}])"


def matcher(label: Column, kind: str, pattern: str) -> Column:
    """Boolean column: does ``label`` satisfy one matcher? NULL label gives NULL."""
    if kind == "equals":
        return label == F.lit(pattern)
    if kind == "like":
        return label.like(pattern)
    if kind == "like_upper":
        return F.upper(label).like(pattern)
    if kind == "word":
        return label.rlike(word_regex(pattern))
    raise ValueError(f"unknown matcher kind {kind!r}")


def matcher_sql(label: str, kind: str, pattern: str) -> str:
    """SQL text of one matcher over the SQL expression ``label``."""
    if kind == "equals":
        return f"({label} = {sql_string(pattern)})"
    if kind == "like":
        return f"({label} LIKE {sql_string(pattern)})"
    if kind == "like_upper":
        return f"(upper({label}) LIKE {sql_string(pattern)})"
    if kind == "word":
        return f"({label} RLIKE {sql_string(word_regex(pattern))})"
    raise ValueError(f"unknown matcher kind {kind!r}")


def rule_sql(label: str, rule: Rule) -> str:
    return "(" + " OR ".join(matcher_sql(label, k, p) for k, p in rule.matchers) + ")"


def classify_sql(label: str, rules: list[Rule], default: str | None = None, value: str = "label") -> str:
    """``CASE WHEN`` text giving the first matching rule's label (or order), else ``default``."""
    other = "NULL" if default is None else sql_string(default)
    if not rules:
        return f"CAST({other} AS STRING)" if value == "label" else "CAST(NULL AS INT)"
    branches = []
    for r in rules:
        result = sql_string(r.label) if value == "label" else str(int(r.order))
        branches.append(f"WHEN {rule_sql(label, r)} THEN {result}")
    if value == "label":
        return f"CAST(CASE {' '.join(branches)} ELSE {other} END AS STRING)"
    return f"CAST(CASE {' '.join(branches)} END AS INT)"


def rule_matches(label: Column, rule: Rule) -> Column:
    cond = None
    for kind, pattern in rule.matchers:
        m = matcher(label, kind, pattern)
        cond = m if cond is None else (cond | m)
    return cond


def collect_rule_rows(rules: DataFrame, most: int) -> list:
    """Bring the rules table to the driver; one with more than ``most`` rows is an error.

    No rule is ever left out, and at most ``most + 1`` rows are fetched.
    """
    rows = rules.select("rule_set", "rule_order", "label", "matcher", "pattern", "matcher_id") \
        .limit(most + 1).collect()
    if len(rows) > most:
        raise ValueError(f"the rules table has more than {most} rows; raise max_rule_rows to use it")
    return rows


def rules_from_rows(rows, rule_set: str) -> list[Rule]:
    """The rules of one set, ordered by rank, each with its matchers in id order."""
    grouped: dict[int, tuple[str, list[tuple[int, str, str]]]] = {}
    for row in rows:
        if row["rule_set"] != rule_set:
            continue
        label, ms = grouped.setdefault(int(row["rule_order"]), (row["label"], []))
        if row["label"] != label:
            raise ValueError(f"rule {row['rule_order']} of {rule_set!r} carries two labels")
        ms.append((int(row["matcher_id"]), row["matcher"], row["pattern"]))
    return [
        Rule(order, label, tuple((k, p) for _, k, p in sorted(ms)))
        for order, (label, ms) in sorted(grouped.items())
    ]


def classify(label: str, rules: list[Rule], default: str | None = None) -> Column:
    """Label of the first matching rule over column ``label``, else ``default``."""
    return F.expr(classify_sql(f"`{label}`", rules, default))


def first_rule_order(label: str, rules: list[Rule]) -> Column:
    """Rank of the first matching rule over column ``label``, else NULL."""
    return F.expr(classify_sql(f"`{label}`", rules, None, value="order"))


def matching_rules(label: Column, rules: list[Rule]) -> Column:
    """Array of ``struct(order, label)`` for every matching rule, in rank order."""
    if not rules:
        return F.array().cast("array<struct<order:int,label:string>>")
    candidates = F.array(*[
        F.struct(
            F.lit(r.order).cast("int").alias("order"),
            F.lit(r.label).alias("label"),
            F.coalesce(rule_matches(label, r), F.lit(False)).alias("hit"),
        )
        for r in rules
    ])
    hits = F.filter(candidates, lambda s: s["hit"])
    return F.transform(hits, lambda s: F.struct(s["order"].alias("order"), s["label"].alias("label")))
