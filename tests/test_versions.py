"""Stored order, published versions, their differences and the page's data, against plain Python."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vintagelab import jobs
from vintagelab.context import Sources
from vintagelab.plans import mart_table as MT
from vintagelab.plans import marts as M
from vintagelab.sources import ordered, publication, store


@pytest.fixture(scope="module")
def marts(spark, odd):
    """The seven marts of the odd tables as plain rows."""
    return {name: [r.asDict() for r in jobs.build_mart(spark, odd, name).collect()] for name in M.MART_NAMES}


def common_key(row):
    return tuple(row.get(k, row.get({"dim1_name": "dim_name", "dim1_value": "dim_value"}.get(k))) for k in MT.KEYS)


def test_marts_come_back_in_key_order_from_several_files(spark, odd, marts):
    rows = jobs.marts_in_key_order(spark, odd).collect()
    for name, mart in marts.items():
        got = sorted((r.position, *r[2:]) for r in rows if r.mart == name)
        keys = M.MART_KEYS[name]
        expected = sorted(mart, key=lambda r: [r[k].encode() for k in keys])
        assert got == [(i + 1, *common_key(r), r["n_accounts"]) for i, r in enumerate(expected)]


def test_pages_read_only_their_rows(spark, tmp_path):
    rows = spark.range(1000).select(F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("g"), F.hex("id").alias("k")).repartition(7)
    path = f"{tmp_path}/table"
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    ordered.write_in_order(rows, "g", ["k"], path)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert spark.read.parquet(path).select(F.input_file_name()).distinct().count() > 4
    expected = sorted(f"{i:X}" for i in range(1000) if i % 3 > 0)
    for first, last in ((1, 10), (95, 420), (660, 900), (1, 10_000), (700, 800)):
        page = ordered.read_page(spark, path, "g", "a", first, last).collect()
        assert [(r.position, r.k) for r in page] == [(i + 1, k) for i, k in enumerate(expected)][first - 1 : last]


def test_readers_of_the_previous_version_can_finish(spark, tmp_path):
    def version(n):
        return lambda path: spark.range(n).repartition(3).write.parquet(path)

    publisher = publication.Publisher(spark, str(tmp_path), keep=2)
    first = publisher.publish(version(10), "one")
    reader = spark.read.parquet(publication.versions(spark, str(tmp_path))[0].path)
    publisher.publish(version(20), "two")
    assert reader.count() == 10

    def fails(path):
        version(5)(path)
        raise RuntimeError("the refresh broke off")

    with pytest.raises(RuntimeError):
        publisher.publish(fails, "broken")
    assert [v.label for v in publication.versions(spark, str(tmp_path))] == ["two", "one"]
    publisher.publish(version(30), "three")
    assert [v.label for v in publication.versions(spark, str(tmp_path))] == ["three", "two"]
    assert not store.exists(spark, first.path)

    # A later process leaves folders that it did not write.
    later = publication.Publisher(spark, str(tmp_path), keep=1)
    later.publish(version(40), "four")
    assert [v.label for v in publication.versions(spark, str(tmp_path))] == ["four"]
    assert len(later.left_behind) == 2 and all(store.exists(spark, p) for p in later.left_behind)


def test_published_versions_hold_the_marts_known_at_their_moment(spark, odd):
    got = jobs.publish_mart_versions(spark, odd).collect()
    assert len(got) == 14 and {(str(r.version), r.is_live) for r in got} == {("2026-06-01", False), ("2026-07-01", True)}
    for version, moment in (("2026-06-01", jobs.REFRESHES[1]), ("2026-07-01", jobs.REFRESHES[2])):
        n = {r.mart: r.n_accounts for r in got if str(r.version) == version}
        known = Sources(spark, odd, known_at=moment).rows().agg(F.count("*"), F.count("policy")).first()
        assert (n["mart_macro"], n["mart_policy"]) == tuple(known)
        assert n["mart_channel_dims"] == 5 * n["mart_macro"] and n["mart_channel_pairs"] == 10 * n["mart_macro"]
        assert n["mart_policy_dims"] == 5 * n["mart_policy"] and n["mart_policy_pairs"] == 10 * n["mart_policy"]


def test_version_diff_lists_every_changed_figure(spark, odd, marts):
    earlier = MT.built_marts(Sources(spark, odd, known_at=jobs.COMPARED_WITH))
    expected = set()
    for name, new in marts.items():
        sides = [{common_key(r): r for r in rows} for rows in ([r.asDict() for r in earlier[name].collect()], new)]
        for key in sides[0].keys() | sides[1].keys():
            old, now = (side.get(key) for side in sides)
            change = "added" if old is None else "removed" if now is None else "changed"
            for m in M.MART_MEASURES[name]:
                a, b = (None if row is None or row[m] is None else float(row[m]) for row in (old, now))
                if a != b:
                    expected.add((name, *key, m, a, b, change))
    rows = jobs.mart_version_diff(spark, odd).collect()
    assert len(rows) == len(expected) and set(map(tuple, rows)) == expected
    assert {r.change for r in rows} >= {"added", "changed"}


def page_content(marts):
    """The page's sections, built row by row."""
    names = jobs.PD.PAGE_NAMES
    value = lambda row, ms, **other: {other.get(m, names[m]): row[m] for m in ms}
    out = {"policy": {}, "macro": defaultdict(dict), **{s: defaultdict(lambda: defaultdict(list)) for s in ("policy_dims", "policy_pairs", "channel_dims", "channel_pairs")}, "policy_channel": defaultdict(list)}
    policy_key = lambda r: "||".join((r["segment"], r["policy"], r["cohort"]))
    channel_key = lambda r: "||".join((r["channel"], r["cohort"], r["segment"]))
    in_order = lambda name: sorted(marts[name], key=lambda r: [str(r[k]).encode() for k in M.MART_KEYS[name]])
    for r in marts["mart_policy"]:
        out["policy"][policy_key(r)] = {"sf": r["cohort"], "s": r["segment"], "p": r["policy"], "parcial": r["cohort"] in ("2026-04", "2026-05"), **value(r, M.MART_MEASURES["mart_policy"], overdue6="o6", overdue15="o15")}
    for r in marts["mart_macro"]:
        out["macro"][r["segment"]][r["cohort"]] = value(r, M.MART_MEASURES["mart_macro"], high_d0="u80d0", high_d7="u80d7", high_d30="u80d30")
    standard = M.MART_MEASURES["mart_policy_dims"]
    for section, key in (("policy", policy_key), ("channel", channel_key)):
        for r in in_order(f"mart_{section}_dims"):
            out[f"{section}_dims"][key(r)][r["dim_name"]].append({"val": r["dim_value"], **value(r, standard)})
        for r in marts[f"mart_{section}_pairs"]:
            for a, b in (("1", "2"), ("2", "1")):
                out[f"{section}_pairs"][key(r)][r[f"dim{a}_name"] + "||" + r[f"dim{b}_name"]].append([r[f"dim{a}_value"], r[f"dim{b}_value"], *(r[m] for m in standard)])
        for pairs in out[f"{section}_pairs"].values():
            for cells in pairs.values():
                cells.sort(key=lambda c: (c[0].encode(), c[1].encode()))
    for r in in_order("mart_policy_channel"):
        cell = {"val": r["channel"], **value(r, standard)}
        out["policy_channel"][policy_key(r)].append(cell)
        out["policy_dims"][policy_key(r)]["channel"].append(cell)
    return out


def test_page_data_equals_plain_python(spark, odd, marts):
    rows = jobs.dashboard_page_data(spark, odd).collect()
    expected = page_content(marts)
    assert len(rows) == sum(map(len, expected.values()))
    accounts = defaultdict(dict)
    for r in rows:
        assert json.loads(r.json) == expected[r.section][r.key]
        accounts[r.section][r.key] = r.n_accounts
    assert accounts["policy_dims"] == {k: 6 * n for k, n in accounts["policy"].items()}
    for section in expected:
        in_order = [r.key.split("||") for r in sorted(rows, key=lambda r: r.position) if r.section == section]
        place = (lambda k: (k[2], k[0], k[1])) if section.startswith("policy") else (lambda k: (k[1], k[2], k[0])) if len(in_order[0]) == 3 else (lambda k: k)
        assert in_order == sorted(in_order, key=lambda k: [x.encode() for x in place(k)])
        assert sorted(r.position for r in rows if r.section == section) == list(range(1, len(in_order) + 1))
    path = store.latest_path(spark, f"{store.workspace(spark)}/page", "dashboard_json")
    lines = [json.loads(r.value) for r in spark.read.text(path).where("section = 'policy_pairs'").collect()]
    assert {line["key"]: line["value"] for line in lines} == expected["policy_pairs"]
