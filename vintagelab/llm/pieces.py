"""SentencePiece encoding and decoding by suffix-array matching.

The distinct chunks of a batch (a word with the blank before it) are joined to
one text. Its suffixes are sorted once, every vocabulary piece finds its
occurrences by binary search, and each occurrence is an edge from its first to
its last character. The edges are sorted by position and relaxed from left to
right: an edge extends the encoding that ends where it starts.

For a byte-pair vocabulary the right encoding isn't the one with the best sum of
scores but the one that merging leaves. An encoding is that one exactly when
merging each two neighbouring pieces on their own would leave them as they are,
so this is the condition under which an edge may extend an encoding. One edge
per position fulfils it.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagelab.llm.text import forget

BLANK = "▁"
TEXT_AT_ONCE = 400_000
CACHED_CHUNKS = 800_000
ROWS_AT_ONCE = 2000
CHUNK = re.compile(f"{BLANK}+[^{BLANK}\0]*|\0|[^{BLANK}\0]+")
NEVER = np.int64(1) << 40


class Vocabulary:
    """Pieces of a byte-pair SentencePiece model, with the two parts each was merged from."""

    def __init__(self, model: bytes):
        m = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size = m.vocab_size()
        names = [m.id_to_piece(i) for i in range(self.size)]
        self.bytes_at = next(i for i, p in enumerate(names) if p == "<0x00>")
        special = [m.is_control(i) or m.is_unknown(i) or m.is_byte(i) or m.is_unused(i) for i in range(self.size)]
        self.decoded = [b"" if m.is_control(i) else bytes([i - self.bytes_at]) if m.is_byte(i) else p.replace(BLANK, " ").encode() for i, p in enumerate(names)]
        self.ids = {p: i for i, p in enumerate(names) if not special[i]}
        self.score = {p: m.get_score(i) for p, i in self.ids.items()}
        words = {p: i for p, i in self.ids.items() if BLANK not in p[1:]}  # runs of blanks are encoded apart
        self.alphabet = {c: k for k, c in enumerate(sorted({c for p in words for c in p}), start=2)}
        # When a piece is merged: 0 for single characters, then by falling score.
        order = sorted((p for p in words if len(p) > 1), key=lambda p: -self.score[p])
        self.made = np.zeros(self.size + 1, np.int64)
        self.made[[words[p] for p in order]] = np.arange(1, len(order) + 1)
        splits = [(words[p[:k]], words[p[k:]], words[p], len(p)) for p in order for k in range(1, len(p)) if p[:k] in words and p[k:] in words]
        first, second, whole, length = np.array(splits, np.int64).T
        keys = first * (self.size + 1) + second
        by_key = np.argsort(keys)
        self.pair_keys, self.pair_made = keys[by_key], self.made[whole[by_key]]
        self.left, self.right = np.arange(self.size + 1), np.arange(self.size + 1)
        self.longest = max(map(len, words))
        for n in range(2, self.longest + 1):  # the parts of shorter pieces are known by then
            at = np.flatnonzero((length == n) & (self.made[first] < self.made[whole]) & (self.made[second] < self.made[whole]))
            at = at[self.apart(first[at], second[at], self.made[whole[at]])]
            self.left[whole[at]], self.right[whole[at]] = first[at], second[at]
        self.matched = sorted(words, key=len)
        self.matched_ids = np.array([words[p] for p in self.matched])
        self.matched_lengths = np.array([len(p) for p in self.matched])
        # Where a piece's occurrences begin and end among sorted suffixes: the piece followed by the lowest and the highest codes.
        bounds = np.zeros((2, len(self.matched), self.longest), ">u2")
        bounds[1] = 0xFFFF
        for k, p in enumerate(self.matched):
            bounds[:, k, : len(p)] = [self.alphabet[c] for c in p]
        self.bounds = bounds.view(f"S{2 * self.longest}")[..., 0]

    def merged(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """When the pieces a and b would be merged into one."""
        keys = a * (self.size + 1) + b
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_made[at], NEVER)

    def apart(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | None = None) -> np.ndarray:
        """Whether merging the text of a and b leaves the two pieces (as far as merges ``before`` a time).

        Undoes the merges of both from the last one back and looks whether the
        pieces that met at the border would have been merged in the meantime.
        """
        fits, left = np.ones(len(a), bool), np.arange(len(a))
        limit = np.full(len(a), NEVER) if before is None else before
        while len(left):
            joined = self.merged(a, b) < limit
            fits[left[joined]] = False
            time_a, time_b = self.made[a], self.made[b]
            go = ~joined & ((time_a > 0) | (time_b > 0))
            left, a, b, time_a, time_b = left[go], a[go], b[go], time_a[go], time_b[go]
            undo_a = time_a > time_b  # of equal merges the left one comes first
            limit = np.where(undo_a, time_a, time_b + 1)
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return fits

    @lru_cache(maxsize=4096)
    def blanks(self, n: int) -> bytes:
        """Ids of a run of n blanks: the best-scored neighbours are merged first, the leftmost of equals."""
        parts = [BLANK] * n
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts[:-1], parts[1:])]
            k = int(np.argmax(scores))
            if scores[k] == -np.inf:
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return np.array([self.ids[p] for p in parts], np.int32).tobytes()

    def edges(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and piece of every occurrence of every piece in a text of alphabet codes."""
        padded = np.concatenate((codes, np.zeros(self.longest, codes.dtype))).astype(">u2")
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, self.longest)[: len(codes)]).view(self.bounds.dtype).ravel()
        order = np.argsort(suffixes)
        low, high = np.searchsorted(suffixes[order], self.bounds)
        counts = high - low
        which = np.repeat(np.arange(len(counts)), counts)
        at = order[np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts) + low[which]]
        return at, self.matched_lengths[which], self.matched_ids[which]

    def encode_chunks(self, chunks: list[str]) -> list[bytes]:
        """Ids (32-bit, as bytes) of chunks without a zero character and with a blank at most as their first one."""
        text = "".join(c + "\0" for c in chunks)
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        distinct, where = np.unique(points, return_inverse=True)
        codes = np.array([0 if p == 0 else self.alphabet.get(chr(p), 1) for p in distinct], np.uint16)[where]
        ends = np.flatnonzero(points == 0)
        starts = np.concatenate(([0], ends[:-1] + 1))
        at, length, piece = self.edges(codes)
        strange = np.flatnonzero(codes == 1)  # characters outside the vocabulary stand alone
        at, length, piece = np.concatenate((at, strange)), np.concatenate((length, np.ones(len(strange), int))), np.concatenate((piece, np.full(len(strange), self.size)))
        first = np.repeat(starts, ends - starts + 1)
        offset = at + length - first[at]
        order = np.argsort(offset, kind="stable")
        at, length, piece = at[order], length[order], piece[order]
        bounds = np.searchsorted(offset[order], np.arange(1, (ends - starts).max(initial=0) + 2))
        last = np.full(len(codes) + 1, -1)  # the last piece of the encoding that ends before a position
        for a, b in zip(bounds[:-1], bounds[1:]):
            s, p, n = at[a:b], piece[a:b], length[a:b]
            before = last[s]
            opening = s == first[s]
            fits = opening.copy()
            open_ones = np.flatnonzero(~opening & (before >= 0))
            fits[open_ones] = self.apart(before[open_ones], p[open_ones])
            last[s[fits] + n[fits]] = p[fits]
        lengths = np.ones(self.size + 1, int)
        lengths[self.matched_ids] = self.matched_lengths
        tokens, owner, place = [], [], ends.copy()
        active = np.flatnonzero(place > starts)
        while len(active):  # walk back from the end of every chunk at once
            found = last[place[active]]
            place[active] -= lengths[found]
            strange = found == self.size
            if strange.any():
                found = np.where(strange, -1 - points[place[active]].astype(np.int64), found)
            tokens.append(found)
            owner.append(active)
            active = active[place[active] > starts[active]]
        if not tokens:
            return [b""] * len(chunks)
        tokens, owner = np.concatenate(tokens[::-1]), np.concatenate(owner[::-1])
        order = np.argsort(owner, kind="stable")
        tokens, owner = tokens[order].astype(np.int32), owner[order]
        stops = np.cumsum(np.bincount(owner, minlength=len(chunks)))
        data, cuts = tokens.tobytes(), [0, *(4 * stops).tolist()]
        out = [data[a:b] for a, b in zip(cuts[:-1], cuts[1:])]
        for k in np.unique(owner[tokens < 0]):  # characters outside the vocabulary are spelled in bytes
            part = np.frombuffer(out[k], np.int32).tolist()
            out[k] = np.array([i for t in part for i in ([t] if t >= 0 else [self.bytes_at + x for x in chr(-1 - t).encode()])], np.int32).tobytes()
        return out

    def encode(self, texts: list[str], known: dict[str, bytes]) -> list[bytes]:
        """Ids (32-bit, as bytes) of whole texts; ``known`` keeps encoded chunks between calls."""
        split = [CHUNK.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        known["\0"] = np.int32(self.bytes_at).tobytes()  # ends a chunk in encode_chunks, so it is a chunk of its own
        fresh = {BLANK * (c[0] == BLANK) + c.lstrip(BLANK) for chunks in split for c in chunks if c not in known}
        wanted, size = [], 0
        for c in fresh:
            if c in known:
                continue
            wanted.append(c)
            size += len(c) + 1
            if size >= TEXT_AT_ONCE:
                known.update(zip(wanted, self.encode_chunks(wanted)))
                wanted, size = [], 0
        if wanted:
            known.update(zip(wanted, self.encode_chunks(wanted)))
        blank = self.blanks(1)
        for chunks in split:
            for c in chunks:
                if c not in known:  # several blanks, then letters: letters bind to the last blank first
                    rest = c.lstrip(BLANK)
                    n = len(c) - len(rest)
                    ids = known[BLANK + rest] if rest else blank
                    alone = ids[:4] == blank
                    known[c] = self.blanks(n - (not alone)) + (ids[4:] if alone else ids)
        return [b"".join([known[c] for c in chunks]) for chunks in split]

    def decode(self, ids: list[int]) -> bytes:
        """The text of some ids, as UTF-8, without the blank that encoding puts in front."""
        return b"".join(map(self.decoded.__getitem__, ids))[1:]


@lru_cache(maxsize=1)
def vocabulary_of(model: bytes) -> tuple[Vocabulary, dict[str, bytes]]:
    """The vocabulary and its encoded chunks, kept by a Python worker from task to task."""
    return Vocabulary(model), {}


forget.append(vocabulary_of.cache_clear)


def encode_texts(documents: DataFrame, model: bytes, keep: list[str], text: str = "text") -> DataFrame:
    """Piece ids of every whole text, checked by decoding them again.

    Returns ``row`` (the kept columns), ``ids`` and ``exact`` (decoding gives
    the text back). Null and empty texts have no ids. Repeated rows are encoded
    one by one.
    """
    source = documents.select(F.struct(*keep).alias("row"), F.col(text).alias("text"))
    held = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        vocabulary, known = vocabulary_of(held.value)
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                texts = [t or "" for t in batch.column(1).to_pylist()]
                encoded = vocabulary.encode(texts, known)
                if len(known) > CACHED_CHUNKS:
                    known.clear()
                ids = [np.frombuffer(e, np.int32) for e in encoded]
                exact = [vocabulary.decode(i.tolist()) == t.encode() for i, t in zip(ids, texts)]
                offsets = np.concatenate(([0], np.cumsum([len(i) for i in ids]))).astype(np.int32)
                flat = pa.array(np.frombuffer(b"".join(encoded), np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), flat), pa.array(exact)], ["row", "ids", "exact"])

    schema = T.StructType([source.schema["row"], *T.StructType.fromDDL("ids array<int>, exact boolean")])
    return source.mapInArrow(run, schema)


def encoded_corpus(documents: DataFrame, model: bytes) -> DataFrame:
    """One row per document: its piece ids, their number, and whether they decode to the very text."""
    return encode_texts(documents, model, ["doc_id"]).select("row.doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "exact")
