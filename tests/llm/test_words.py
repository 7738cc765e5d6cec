"""Source divergence, spelling variants and quality rules against plain Python, on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest

from vintagelab.llm import counts, divergence, quality, spelling

SCHEMA = "doc_id long, lang string, source string, text string, n long, term string, row string, rank int"


def table(spark, rows):
    return spark.createDataFrame([(i, lang, source, text, 7, "clash", "clash", 1) for i, lang, source, text in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(5)
    vocabulary = ["maßvoll", "Naïve", "élan", *(f"{a}{b}" for a in ("stone", "River", "cloud", "ö") for b in ("s", "ing", "bed", "x1y"))]
    texts = [(draw.choice(["en", "de", None, ""]), draw.choice(["a", "a", "b", "ç", "B", None]), " ".join(draw.choices(vocabulary[: draw.randrange(3, 19)], k=draw.randrange(40)))) for _ in range(150)]
    texts += [("fr", "a", "1 2 3"), ("fr", "b", None), ("fr", "c", "only here"), ("xx", "a", "alone alone alone"), ("en", "a", "river " * 20_000)]
    return [(i, *t) for i, t in enumerate(texts)] + [(3, *texts[3])]


def divergence_of(rows):
    use, held, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, lang, source, text in rows:
        lang, source = lang or "", source or ""
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        use[lang, source].update(found)
        use[lang, None].update(found)
        held[lang].update(set(found))
        groups[lang].add(source)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, texts in held[lang].items() if texts >= 3]
        p = {}
        for s in (*sources, None):
            total = sum(use[lang, s][t] for t in kept) + len(kept)
            p[s] = {t: 1 + 10**9 * (use[lang, s][t] + 1) // total for t in kept}
        for s in sources:
            apart = lambda other, t: (p[s][t] - p[other][t]) ** 2 // p[other][t]
            pairs = [(-sum(apart(o, t) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(None, t), t.encode()) for t in kept if use[lang, s][t] and p[s][t] > p[None][t]]
            for part, items in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, k + 1) for k, (value, item) in enumerate(sorted(items)) if part == "pair" or k < 200]
    return sorted(out)


@pytest.mark.parametrize(("sources", "terms", "held"), [(64, 8192, 200_000), (2, 3, 5)])
def test_divergence_equals_plain_python_whatever_the_blocks(spark, rows, monkeypatch, sources, terms, held):
    monkeypatch.setattr(divergence, "SOURCES_IN_BLOCK", sources)
    monkeypatch.setattr(divergence, "TERMS_IN_BLOCK", terms)
    monkeypatch.setattr(counts, "MOST_TERMS", held)
    assert sorted(map(tuple, divergence.source_divergence(table(spark, rows)).collect())) == divergence_of(rows)


def variants_of(texts):
    n = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if len(w) >= 7)
    n = {w: k for w, k in n.items() if k >= 2}

    def near(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    beside = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w, others in beside.items():
        best = min(others, key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), n[w], len(beside[w]), n[form[w]] if form[w] else 0) for w in n)


def test_spelling_variants_equal_plain_python(spark):
    draw = random.Random(3)
    texts = [None, "", "Élégance × élégance ÷ ELEGANCE elegance", "committee " * 2000 + "commitee " * 150 + "comitee " * 12 + "comittee"]
    words = ["committee", "commitment", "aaaaaaa", "aaaaaaaa", "élégance", "balloon"]
    for _ in range(400):
        word = list(draw.choice(words))
        for _ in range(draw.randrange(3)):
            at = draw.randrange(len(word))
            word[at : at + draw.randrange(2)] = draw.choice(["", "a", "e", "é", "t"])
        texts.append(" ".join(["".join(word)] * draw.choice([1, 2, 30])))
    got = spelling.spelling_variants(table(spark, [(i, "en", "a", t) for i, t in enumerate(texts)]))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in got.collect()) == variants_of(texts)


def quality_of(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {r for r, k in Counter(runs).items() if k > 1}
    repeated = len({i + k for i, r in enumerate(runs) if r in twice for k in range(5)})
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), repeated, len(words) < 10 or 100 * repeated > 20 * len(words)


def test_quality_counts_equal_plain_python(spark):
    draw = random.Random(9)
    texts = [None, "", " \n\t", "a b c d e a b c d e", "x " * 50_000, "one\ntwo\r\none\n \n\n one", "\x0b\x0c a b 😀 c", "a b c d e f g h i j k"]
    texts += ["".join(draw.choice(["a", "b", "é", " ", " ", "\n", "#", "|", "\t", "\x85"]) for _ in range(draw.randrange(400))) for _ in range(300)]
    got = quality.quality_report(table(spark, [(i, "en", None, t) for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: tuple(r)[1:7] for r in got} == {i: quality_of(t) for i, t in enumerate(texts)}
    assert not any(r.kept for r in got if r.base_failed)


def test_limits_follow_the_source(spark):
    """Code has many symbols and prose has none; each source drops only what is odd for itself."""
    draw = random.Random(1)

    def text(k, symbol_share):
        return " ".join(f"w{draw.randrange(10**6)}" + ("|" if draw.random() < symbol_share else "") for _ in range(60 + k % 7))

    rows = [(k, "en", "code", text(k, 0.6)) for k in range(150)] + [(1000 + k, "en", "prose", text(k, 0)) for k in range(150)]
    odd = [(5000, "en", "prose", text(0, 0.6)), (5001, "en", "code", text(0, 0)), (5002, "en", "rare", text(0, 0)), (5003, None, None, text(0, 0))]
    kept = {r.doc_id: r.kept for r in quality.quality_report(table(spark, rows + odd)).collect()}
    assert {i for i, k in kept.items() if not k} == {5000, 5001}


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for report in (divergence.source_divergence(nothing), spelling.spelling_variants(nothing), quality.quality_report(nothing)):
        assert report.count() == 0
