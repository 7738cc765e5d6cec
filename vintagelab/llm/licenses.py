"""License scan by a positional index of rare words.

Every license notice below is a template with one mandatory key phrase. The
index holds, for each template, its key phrase's rarest word (highest inverse
document frequency over the templates) with the word's place in the template.
A file's words are looked up in the index; each hit proposes a start for the
template, and the postings of the template's other words are intersected with
the file at the same relative places. A hit gives its label only where the whole
key phrase stands and enough of the notice's other words agree, so that a text
which merely mentions a license isn't taken for licensed. Since an index word is
part of its key phrase, no place of a key phrase can be missed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelab.llm.text import per_text, plain_words


# Share of a notice's words that must stand at their places.
AGREEMENT = 0.7


class Template(NamedTuple):
    label: str
    notice: str
    phrase: str


# Phrases reported place by place, with the labels they give.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)

# Opening words of common notices, lower case without punctuation, with the phrase that must be present.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("mit", "released under the mit license", "the mit license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("mpl-2.0", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "distribute this software for any purpose with or without fee"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("cc-by-sa", "creative commons attribution sharealike", "attribution sharealike"),
    Template("cc0", "cc0 1 0 universal public domain dedication", "cc0 1 0 universal"),
    Template("cc-by-nc", "creative commons attribution noncommercial", "attribution noncommercial"),
    Template("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software", "any person or organization obtaining a copy"),
    Template("zlib", "in no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
    Template("epl-2.0", "under the terms of the eclipse public license", "eclipse public license"),
    Template("ofl-1.1", "licensed under the sil open font license version 1 1", "sil open font license"),
    Template("gfdl", "under the terms of the gnu free documentation license", "gnu free documentation license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
)


class Posting(NamedTuple):
    template: int
    place: int


def build_index(templates: tuple[Template, ...]) -> dict[bytes, list[Posting]]:
    """Each template's highest-IDF key phrase word, with its place in the notice."""
    notices = [t.notice.encode().split() for t in templates]
    containing = Counter(w for words in notices for w in set(words))
    idf = {w: math.log(len(templates) / n) for w, n in containing.items()}
    index = defaultdict(list)
    for k, (template, words) in enumerate(zip(templates, notices)):
        phrase = template.phrase.encode().split()
        first = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        rarest = max(range(len(phrase)), key=lambda i: idf[phrase[i]])
        index[phrase[rarest]].append(Posting(k, first + rarest))
    return dict(index)


def scanner(phrases: tuple[Template, ...] = PHRASES, notices: tuple[Template, ...] = NOTICES, agreement: float = AGREEMENT):
    """A function from a text to (word count, phrase starts, phrase labels, all labels, score).

    The score is the best agreement, also of notices that agree too little for their label.
    """
    templates = phrases + notices
    index = build_index(templates)
    words_of = [t.notice.encode().split() for t in templates]
    phrase_at = []
    for template, words in zip(templates, words_of):
        phrase = template.phrase.encode().split()
        first = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
        phrase_at.append((first, phrase))

    def scan(text: bytes | None):
        words = plain_words(text)
        starts, base, labels, score = [], set(), set(), 0.0
        for at, word in [(i, w) for i, w in enumerate(words) if w in index]:
            for template, place in index[word]:
                start = at - place
                first, phrase = phrase_at[template]
                if start + first < 0 or words[start + first : start + first + len(phrase)] != phrase:
                    continue
                expected = words_of[template]
                agreeing = sum(0 <= start + i < len(words) and words[start + i] == w for i, w in enumerate(expected))
                score = max(score, agreeing / len(expected))
                if agreeing >= agreement * len(expected):
                    labels.add(templates[template].label)
                if template < len(phrases):
                    starts.append(start)
                    base.add(templates[template].label)
        return len(words), sorted(starts), sorted(base), sorted(labels), score

    return scan


def scan_licenses(documents: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """License notices of every whole text, in the columns of ``per_text``.

    ``starts`` has the word position of every place of a reported phrase.
    Null and empty texts have no words, no labels and score 0; repeated rows
    are judged one by one.
    """
    return per_text(documents, keep, scanner, "n_words long, starts array<long>, base array<string>, labels array<string>, score double", text)


def license_report(documents: DataFrame) -> DataFrame:
    """One row per document: places of the reported phrases, labels and the best template agreement."""
    r = F.col("result")
    return scan_licenses(documents, ["doc_id"]).select(
        "row.doc_id",
        r.n_words.alias("n_words"),
        F.size(r.starts).cast("long").alias("n_base"),
        F.array_min(r.starts).alias("first_word"),
        F.array_max(r.starts).alias("last_word"),
        F.array_join(r.base, ",").alias("base_labels"),
        F.array_join(r.labels, ",").alias("labels"),
        r.score.alias("score"),
    )
