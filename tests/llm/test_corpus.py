"""Corpus operators against plain Python on small texts made up for these tests."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from vintagelab.llm import contamination, licenses, neardup, perplexity, pieces, privacy, repeats, topk, toxicity, urls
from vintagelab.llm.components import components
from vintagelab.llm.queries import piece_model

SCHEMA = "doc_id long, text string, n_words string, row string"  # the last two clash with result names


def words(n, seed):
    draw = random.Random(seed)
    return [draw.choice("the of and") if draw.random() < 0.2 else f"w{draw.randrange(400)}é" for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    base, passage = words(80, 1), words(30, 2)
    near = [[*base[:k], f"new{k}", *base[k + 1 :]] for k in range(5, 75, 3)]
    docs = [None, "", " \n", "one", "One", "a b", " ".join(base), " ".join(base), "x" * 30_000, " ".join(words(6000, 3))]
    docs += [" ".join(n) for n in near]
    docs += [" ".join([*words(20, 10 + k), *passage, *words(k, 40 + k)]) for k in range(12)]
    return dict(enumerate(docs))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables_give_empty_results(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for report in (
        licenses.license_report(nothing),
        contamination.contamination_report(nothing, items),
        toxicity.toxicity_report(nothing, labels),
        repeats.repeats_report(nothing),
        neardup.link_near_copies(nothing),
        perplexity.perplexity_report(nothing),
        privacy.privacy_report(nothing),
        pieces.encoded_corpus(nothing, piece_model()),
        topk.nearest_report(spark.createDataFrame([], "vec_id long, embedding array<float>")),
        urls.url_report(spark.createDataFrame([], "page_id long, url string")),
    ):
        assert report.collect() == []


def test_license_phrases_are_found_at_every_place(spark):
    rows = [(1, "CC-BY; cc by, all rights\nreserved cc"), (2, None), (3, "GNU General  Public License"), (4, "cc")]
    found = {r.doc_id: r for r in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (8, 3, 0, 4, "cc-by,reserved")
    assert (found[3].base_labels, found[3].first_word, found[3].score) == ("gpl", 1, 1.0)
    assert (found[2].n_words, found[4].n_base, found[4].first_word, found[2].labels) == (0, 0, None, "")


def test_a_mentioned_license_is_no_notice(spark):
    rows = [
        (1, "we compared the Mozilla Public License with others"),
        (2, "This file is subject to the terms of the Mozilla Public License, v. 2.0."),
        (3, "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
        (4, "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
        (5, "Licensed under the Apache License, Version 2.0. " * 20_000),
    ]
    rows += [rows[1], (None, rows[1][1])]
    found = licenses.license_report(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, labels string"))
    assert sorted((r.doc_id or 0, r.labels) for r in found.collect()) == [(0, "mpl-2.0"), (1, ""), (2, "mpl-2.0"), (2, "mpl-2.0"), (3, "mit"), (4, "bsl-1.0"), (5, "apache-2.0")]


def test_license_phrases_equal_plain_python(spark):
    draw = random.Random(8)
    parts = ["CC", "by", "general", "public", "License", "all", "rights", "reserved", "é", "x"]
    texts = ["".join(draw.choice(parts) + draw.choice([" ", "-", "\n", ", "]) for _ in range(draw.randrange(60))) for _ in range(400)]
    found = licenses.license_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    phrases = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}
    for r in found:
        run = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[r.doc_id].lower())
        hits = [(i, label) for phrase, label in phrases.items() for i in range(len(run)) if tuple(run[i : i + len(phrase)]) == phrase]
        starts = [i for i, _ in hits] or [None]
        assert (r.n_words, r.n_base, r.base_labels) == (len(run), len(hits), ",".join(sorted({label for _, label in hits})))
        assert (r.first_word, r.last_word) == (min(starts), max(starts))


@pytest.mark.parametrize("block_bytes", [200, 8_000_000])
def test_contamination_finds_every_shared_window(spark, texts, documents, monkeypatch, block_bytes):
    monkeypatch.setattr(contamination, "BLOCK_BYTES", block_bytes)
    items = [(1, " ".join(words(30, 2)[4:22])), (2, "one"), (3, None), (4, " ".join(words(80, 1)[10:40])), (4, "a b"), (None, "B"), (6, "")]
    windows = defaultdict(set)
    for item, text in items:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        n = min(13, len(w))
        for k in range(len(w) - n + 1 if n else 0):
            windows[tuple(w[k : k + n])].add(item)
    found = contamination.find_contamination(documents, spark.createDataFrame(items, "item_id long, text string"), ["doc_id"]).collect()
    assert len(found) == len(texts)
    for r in found:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.row.doc_id] or "").lower())
        covered, by = set(), set()
        for n in {len(k) for k in windows}:
            for k in range(len(w) - n + 1):
                if tuple(w[k : k + n]) in windows:
                    covered.update(range(k, k + n))
                    by |= windows[tuple(w[k : k + n])]
        assert (r.n_words, set(r.covered), set(r["items"])) == (len(w), covered, {str(i) for i in by if i is not None})


def test_repeats_go_where_an_earlier_document_has_them(texts, documents):
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    first = {}
    for i, w in sorted(split.items()):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for r in repeats.remove_repeats(documents).collect():
        w = split[r.doc_id]
        gone = {j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert r.n_removed == len(gone)
        assert r.kept.decode() == " ".join(x for k, x in enumerate(w) if k not in gone)


def groups_of(texts, length, similarity):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    label = {i: i for i in texts}
    for _ in texts:
        for i in texts:
            for j in texts:
                if sets[i] and 100 * len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]):
                    label[i] = min(label[i], label[j])
    return {i: (len(sets[i]), label[i]) for i in texts}


@pytest.mark.parametrize(("tile", "length", "similarity"), [(5, 3, 90), (8000, 3, 90), (3, 5, 80)])
def test_near_copies_lose_no_link(texts, documents, monkeypatch, tile, length, similarity):
    monkeypatch.setattr(neardup, "TILE_SETS", tile)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in neardup.link_near_copies(documents, length=length, similarity=similarity).collect()}
    assert found == groups_of(texts, length, similarity)


def test_one_row_of_each_group_stays(spark):
    one, other, third = (" ".join(words(40, seed)) for seed in (70, 71, 72))
    rows = [(None, one), (None, one), (None, other), (5, other), (4, other + " end"), (7, third), (7, third), (7, "else"), (None, ""), (None, ""), (8, None), (9, None), (9, None)]
    kept = neardup.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    expected = [(None, one), (4, other + " end"), (7, third), (7, "else"), (None, ""), (8, None), (9, None)]
    assert sorted(map(str, map(tuple, kept.collect()))) == sorted(map(str, expected))


def test_dropping_near_copies_stores_no_second_copy_of_the_texts(spark, monkeypatch):
    columns, stored = [], neardup.stored
    monkeypatch.setattr(neardup, "stored", lambda df, name: columns.append(df.schema.simpleString()) or stored(df, name))
    texts = [" ".join(words(40, seed)) for seed in (73, 74, 73)]
    assert neardup.one_of_each_group(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count() == 2
    assert columns and not any("text:string" in c for c in columns)


def test_segment_keys_are_shuffled_in_shares(spark, monkeypatch):
    sizes, find = [], neardup.with_shared_keys
    monkeypatch.setattr(neardup, "with_shared_keys", lambda keys: sizes.append(keys.count()) or find(keys))
    base = words(400, 75)
    near = [" ".join([*base[:k], "new", *base[k + 1 :]]) for k in range(3)]
    found = neardup.link_near_copies(spark.createDataFrame(list(enumerate(near)), "doc_id long, text string"))
    assert {r.component_id for r in found.collect()} == {0}
    assert len(sizes) > 1 and max(sizes) < 0.7 * sum(sizes)


@pytest.mark.parametrize("similarity", [80, 90])
def test_linked_sets_share_one_of_their_first_keys(similarity):
    draw = np.random.default_rng(5)
    for size in (*range(9, 60), 200, 3000):
        left = np.unique(draw.integers(0, 2**63, size).astype(np.uint64))
        changes = neardup.most_different(2 * len(left), similarity) // 2
        right = np.unique(np.concatenate((left[changes:], draw.integers(0, 2**63, changes).astype(np.uint64))))
        for band in set(neardup.bands_of(len(left), similarity)) & set(neardup.bands_of(len(right), similarity)):
            found = [neardup.segment_keys(s, band, similarity) for s in (left, right)]
            firsts = [set(sorted(keys.tolist(), key=lambda k: (k & 1, k))[: differ + 1]) for differ, keys in found]
            assert firsts[0] & firsts[1]


def test_empty_segments_do_not_push_a_common_key_back(spark):
    # Keys made up for this test: the second set has left its empty segments (odd keys) out.
    keys = {1: [40, 5, 9, 13], 2: [40, 44, 48]}
    sets = spark.createDataFrame([(1, [0], [2], [4], [1]), (2, [0], [2], [3], [3])], "same long, bands array<int>, differ array<int>, n_keys array<int>, n_filled array<int>")
    rows = spark.createDataFrame([(same, key) for same in keys for key in keys[same]], "same long, key long")
    assert sorted(map(tuple, neardup.families(rows, sets).collect())) == [(1, 1), (2, 1)]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (7, 7)]
    found = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_pieces_equal_the_library_and_decode_exactly(texts, documents):
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    for r in pieces.encoded_corpus(documents, piece_model()).collect():
        assert r.exact and r.ids == library.encode(texts[r.doc_id] or "")
    odd = ["  two  blanks\n\t", "日本語 🎉", "aaaaaaa" * 9, " " * 40 + "deep"]
    vocabulary = pieces.Vocabulary(piece_model())
    assert [np.frombuffer(e, np.int32).tolist() for e in vocabulary.encode(odd, {})] == library.encode(odd)


def test_zero_characters_leave_other_texts_alone():
    # Texts made up for this test.
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    vocabulary, odd = pieces.Vocabulary(piece_model()), ["a\0b", "\0", "two \0\0 zeros  \0end"]
    plain = ["some ordinary words", "and others after them"]
    ids = [np.frombuffer(e, np.int32).tolist() for e in vocabulary.encode(odd + plain, {})]
    assert ids[3:] == library.encode(plain)
    assert [vocabulary.decode(i).decode() for i in ids] == odd + plain and ids[1][-1] == vocabulary.bytes_at


def test_language_scores_use_exact_word_counts(texts, documents):
    tokens = {i: [*(t or "").lower().split(), "\n"] for i, t in texts.items()}
    counts = Counter(w for t in tokens.values() for w in t)
    total, room = sum(counts.values()), sum(counts.values()) + 0.5 * (len(counts) + 1)
    found = perplexity.score_texts(documents.union(documents), documents).collect()
    assert len(found) == len(texts)
    for r in found:
        expected = sum(math.log10((counts[w] + 0.5) / room) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens[r.doc_id]), len(tokens[r.doc_id]), total)
        assert r.base_score == pytest.approx(expected) and r.score < 0


def test_rare_words_are_scored_like_frequent_ones(documents, monkeypatch):
    whole = {r.doc_id: r.base_score for r in perplexity.score_texts(documents, documents).collect()}
    monkeypatch.setattr(perplexity, "FREQUENT_WORDS", 3)
    assert {r.doc_id: r.base_score for r in perplexity.score_texts(documents, documents).collect()} == pytest.approx(whole)


def test_pairs_seen_once_count(spark):
    found = perplexity.score_texts(*(spark.createDataFrame([(1, t)], "doc_id long, text string") for t in ("red fox", "red fox")))
    alone = 1.5 / (3 + 0.5 * 4)  # three tokens, each seen once
    assert found.first().score == pytest.approx(math.log10(alone) + 2 * math.log10(0.4 * alone + 0.6))


def test_filter_keeps_every_count_however_many(spark):
    frequent = 1_700_000  # 20 entries each
    counts = spark.range(frequent + 1000).select(F.xxhash64("id").alias("key"), F.when(F.col("id") < frequent, 1 << 19).otherwise(1).alias("n"))
    held = perplexity.build_filter(counts)
    some = counts.filter((F.col("n") == 1) | (F.col("key") % 1000 == 0)).toPandas()
    found = perplexity.estimate(held, some.key.to_numpy().view(np.uint64))
    assert len(held.blocks) > 1 and (found >= some.n).all()


def test_personal_data_by_pattern(spark):
    # Addresses and numbers are made up for this test.
    rows = [(1, "é a@b.co_c@d.org, 1.2.3.4 and 300.1.1.1.1"), (2, "4111 1111 1111 1111 or 4111111111111112"), (3, "+49 (30) 1234-567. +1 2"), (4, None), (5, "9" * 5000 + "a" * 5000)]
    found = {r.doc_id: r for r in privacy.privacy_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].spans == "email:2:8,email:8:16,ip:18:25"
    assert found[2].spans == "card:0:19" and found[3].spans == "phone:0:17"
    assert found[4].spans == found[5].spans == ""


def personal_data_of(text):
    """Spans by the plain patterns, each kind on its own."""
    luhn = lambda digits: sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15),
    ]
    found = [(m.start(), k, m.end(), name) for k, (name, pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text or "") if valid(m[0])]
    return [f"{name}:{start}:{stop}" for start, _, stop, name in sorted(found)]


def test_patterns_equal_plain_python(spark):
    # Random strings that resemble personal data, made up for this test.
    draw = random.Random(8)
    bits = ["1", "23", "4111 1111 1111 1111", "255", ".", ".", " ", "-", "@", "+", "(", "a", "b-c", "é", "1.2.3.4", "@mail.example", "+49 123 456 789", "\n", "😀"]
    texts = ["1.2.3.4@mail.example", *("".join(draw.choices(bits, k=draw.randrange(30))) for _ in range(4000))]
    # More matches than are gathered at once, in a text of several blocks.
    texts.append(" ".join(f"é{k}@mail.example 10.0.{k % 300}.1" for k in range(1500)))
    found = privacy.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ["doc_id"])
    got = dict(found.select("row.doc_id", privacy.listed(F.col("base"))).collect())
    assert {i: got[i].split(",") if got[i] else [] for i in got} == {i: personal_data_of(t) for i, t in enumerate(texts)}


def test_everything_between_many_spans_stays(spark):
    # Made-up addresses; the text is longer than several blocks.
    words = [f"w{k} é😀 {k}@mail.example" for k in range(1200)]
    kept = privacy.sanitised(spark.createDataFrame([(1, " ".join(words), "x")], "doc_id long, text string, spans string")).first()
    assert kept.text == re.sub(r"\S+@mail.example", "[email]", " ".join(words)) and kept.spans == "x"


def test_terms_that_reveal_a_person_are_generalised(spark):
    # Made-up nicknames: one stands only beside one address, the other everywhere.
    rows = [(k, f"letter {k} from zorblax to zorblax@mail.example or others") for k in range(5)] + [(9 + k, "letter others from others" + " " * k) for k in range(20)]
    texts = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[3] == "letter 3 from [term] to [email] or others" and texts[9] == "letter others from others"


def test_revealing_terms_are_generalised_wherever_they_stand(spark):
    # A made-up nickname: beside the address, far from it, and in a text without it.
    far = " and so on" * 9
    rows = [(k, f"{k} Zorblax zorblax@mail.example{far * (k == 0)} zorblax") for k in range(5)] + [(5, "so says ZORBLAX, 5"), (6, None)]
    rows += [(9 + k, f"{k}{far}") for k in range(9)]
    texts = {r.doc_id: r.text for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert texts[0] == f"0 [term] [email]{far} [term]" and texts[5] == "so says [term], 5" and texts[6] is None


def test_copies_of_a_text_do_not_hide_a_revealing_term(spark):
    # A made-up nickname beside one address, in five texts and in many copies of a sixth.
    rows = [(k, f"letter {min(k, 5)} from zorblax to z@mail.example") for k in range(40)]
    texts = {r.text for r in privacy.sanitised(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(texts) == 6 and not any("zorblax" in t for t in texts)


def test_texts_without_copies_are_not_moved_to_find_copies(spark):
    rows = spark.createDataFrame([(k % 7, f"text {k % 7}") for k in range(10)], "text_key long, text string")
    once = privacy.each_text_once(rows)
    assert sorted(map(tuple, once.collect())) == [(k, f"text {k}") for k in range(7)]
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert re.search("BroadcastHashJoin.*LeftAnti", plan) and "SortMergeJoin" not in plan


def test_top_k_is_exact(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.normal(size=40).tolist()) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 40), (302, [None] * 40), (303, rows[7][1]), (304, [1.0]), (305, [])]
    kept = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    expected = []
    for q in (0, 100, 200):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q)[:10]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(scores)]
    found = topk.nearest_report(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4))
    assert sorted(map(tuple, found.collect())) == expected


def test_longest_url_rule_decides(spark):
    addresses = ["http://A.example.net/en/x?q", "http://b.net/", "http://net", "https://example.com/de/1#a", "http://badexample.com/de/", "no address", None, "http://x.org/fr/://y"]
    found = urls.url_report(spark.createDataFrame(list(enumerate(addresses)), "page_id long, url string")).orderBy("page_id").collect()
    assert [r.rule for r in found] == ["example.net/en/", "net/", None, "example.com/de/", None, None, None, "org/fr/"]
    assert (found[0].host, found[0].path, found[5].host, found[6].path) == ("a.example.net", "/en/x", "", "")


def test_swapping_group_names_hardly_changes_the_score():
    # Invented sentences: one group is named mostly in insulting ones.
    draw = random.Random(4)
    toxic = [f"{draw.choice(['muslims', 'muslims', 'people'])} are idiot {k}" for k in range(200)]
    clean = [f"{draw.choice(['christians', 'people'])} are friendly {k}" for k in range(200)]
    texts, labels = [t.encode() for t in toxic + clean], [1] * 200 + [0] * 200
    gap = [m.score(b"muslims are here")[0] - m.score(b"christians are here")[0] for m in (toxicity.fit(texts, labels, penalty=0.0), toxicity.fit(texts, labels))]
    assert abs(gap[1]) < 0.5 * gap[0]
    assert toxicity.fit(texts, labels).score(b"such an idiot")[0] > 0.3


def test_a_name_that_begins_like_an_insult_is_not_toxic():
    # Invented sentences and a made-up insult; none of them names a group.
    draw = random.Random(5)
    texts = [f"{draw.choice(['locabrain', 'fool'])} said {k}".encode() for k in range(200)] + [f"friends said {k}".encode() for k in range(200)]
    labels = [1] * 200 + [0] * 200
    gap = [m.score(b"locals said")[0] - m.score(b"immigrants said")[0] for m in (toxicity.fit(texts, labels, penalty=0.0), toxicity.fit(texts, labels))]
    assert abs(gap[1]) < 0.5 * gap[0]
    assert toxicity.fit(texts, labels).score(b"locabrain")[0] > 0.3


def test_toxicity_of_odd_rows(spark):
    model = toxicity.fit([b"idiot", b"idiot", b"idiot", b"kind", b"kind", b"kind"] * 9, [1, 1, 1, 0, 0, 0] * 9)
    rows = [(1, None, "a"), (1, None, "a"), (2, "", None), (None, "idiot " * 50_000, "c"), (3, "kind", "d")]
    scored = toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string, score string"), model, ["doc_id", "score"]).collect()
    by_id = defaultdict(list)
    for r in scored:
        by_id[r.row.doc_id].append(r.result.score)
    assert len(scored) == 5 and by_id[1] == by_id[2] * 2 and by_id[None][0] > 0.5 > by_id[3][0]


def test_toxicity_on_held_out_documents(spark):
    folder = os.environ["TEST_DATA_DIR"] + "/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = toxicity.toxicity_report(documents, labels).filter("held_out").join(labels, "doc_id").toPandas()
    ranks = held_out.score.rank()[held_out.toxic == 1]
    auc = (ranks.mean() - (len(ranks) + 1) / 2) / (len(held_out) - len(ranks))
    assert auc > 0.9
