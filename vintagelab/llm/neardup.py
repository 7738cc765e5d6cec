"""Similarity join of documents on word shingles, without losing a link.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join narrows down in steps, each of which keeps every link:

1. Documents with equal sets are one node, represented by the smallest id.
2. Sets are put into size bands. Each band cuts the hash range into segments, a
   few more than the ``d`` shingles by which two linked sets can differ. The hash of
   a segment's content is a key, and two linked sets differ in at most ``d`` keys. So
   if a set's keys are ordered by how many documents have them, rarest first, it
   shares one of its first ``d + 1`` with every set it links with. Text of its own
   fills these places in most documents, which are then done with. A passage that
   many documents share comes last. Sets that share one of these keys form families.
3. Each family and size band is dealt into tiles of bounded size. Within a tile,
   bit counts of hashed bitmaps bound the overlap of two sets from above.
4. Pairs within the bound are decided by intersecting the sorted sets. Pairs that
   links already connect are passed over, so a large group of near copies yields
   about as many links as it has members.

A family that needs several tiles is dealt anew once: every tile then holds members
of all groups found so far, which join. Its largest group need not be compared
within itself any more. Only the sets outside it meet the whole family.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelab.llm.components import components
from vintagelab.llm.tables import settled, stored
from vintagelab.llm.text import MIX, per_text, space_words, window_hashes, word_hashes

SHINGLE = 3
SIMILARITY = 90  # per cent
DEALS = 2
AHEAD = 32
BAND_GROWTH = 2
SPARE_SEGMENTS = 25  # per cent
KEY_SHARES = 2
TILE_SETS = 8000
TILE_SHINGLES = 2_000_000
BITS_PER_SHINGLE = 8
MOST_BITS = 1 << 14


def shingle_set(text: bytes | None, length: int = SHINGLE) -> np.ndarray:
    """Ascending hashes of the distinct shingles; a shorter text is one shingle, an empty one has none."""
    hashes = word_hashes(space_words(text))
    return np.unique(window_hashes(hashes, min(length, len(hashes)))) if len(hashes) else hashes


@lru_cache(maxsize=1)
def band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return np.array(starts)


def bands_of(size: int, similarity: int = SIMILARITY) -> list[int]:
    """A set's own band, and the next one if a linked set can be that large."""
    own = int(np.searchsorted(band_starts(), size, "right")) - 1
    return [own, own + 1] if 100 * size >= similarity * band_starts()[own + 1] else [own]


def most_different(sizes: int, similarity: int = SIMILARITY) -> int:
    """Largest number of shingles by which two linked sets can differ that have ``sizes`` shingles in all."""
    return sizes * (100 - similarity) // (100 + similarity)


def segment_keys(shingles: np.ndarray, band: int, similarity: int = SIMILARITY) -> tuple[int, np.ndarray]:
    """The most keys by which a linked set of this band can differ, and the hashes of the set's content in every segment.

    The lowest bit of a key marks an empty segment, the next one tells neighbouring
    bands apart. Empty segments count as the most frequent ones, so they are left
    out where there are enough others.
    """
    size, largest = len(shingles), int(band_starts()[band + 1]) - 1
    differ = most_different(size + min(largest, 100 * size // similarity), similarity)
    segments = most_different(2 * largest, similarity) * (100 + SPARE_SEGMENTS) // 100 + 1
    inner = np.arange(1, segments, dtype=np.uint64) * np.uint64((2**64 - 1) // segments)
    at = np.concatenate(([0], np.searchsorted(shingles, inner), [size]))
    mixed = (shingles ^ (shingles >> np.uint64(32))) * MIX
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)))
    place = np.arange(segments, dtype=np.uint64) + np.uint64(band << 40)
    key = (sums[at[1:]] - sums[at[:-1]] + place * np.uint64(0xC2B2AE3D27D4EB4F)) * MIX
    key = (key ^ (key >> np.uint64(29))) * MIX
    empty = at[1:] == at[:-1]
    key = (key & ~np.uint64(3)) | np.uint64(2 * (band % 2)) | empty.astype(np.uint64)
    return differ, key[~empty] if segments - empty.sum() > differ else key


def hash_of_set(shingles: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(shingles.tobytes(), digest_size=8).digest(), "little", signed=True)


def describer(length: int, similarity: int):
    """A function from a text to its set's size and hash, and for each of the set's bands ``differ`` and the numbers of keys.

    ``n_keys`` counts all of a band's keys, ``n_filled`` those that aren't empty segments.
    """

    def describe(text: bytes | None):
        shingles = shingle_set(text, length)
        if not len(shingles):
            return 0, None, [], [], [], []
        bands = bands_of(len(shingles), similarity)
        differ, keys = zip(*(segment_keys(shingles, band, similarity) for band in bands))
        filled = [int(np.count_nonzero(k & np.uint64(1) == 0)) for k in keys]
        return len(shingles), hash_of_set(shingles), bands, differ, [len(k) for k in keys], filled

    return describe


def keys_of_sets(documents: DataFrame, text: str, length: int, similarity: int) -> DataFrame:
    """The segment keys of every text's set: ``same`` (the set's hash) and ``key``.

    Computed anew wherever they are read, because stored they would take as much room as the texts.
    """

    def keys_of(text: bytes | None):
        shingles = shingle_set(text, length)
        if not len(shingles):
            return None, []
        keys = [segment_keys(shingles, band, similarity)[1] for band in bands_of(len(shingles), similarity)]
        return hash_of_set(shingles), np.concatenate(keys).view(np.int64)

    found = per_text(documents.filter("doc_id IS NOT NULL"), ["doc_id"], lambda: keys_of, "same long, keys array<long>", text)
    return found.select("result.same", F.explode("result.keys").alias("key"))


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One row of bits per set, in which each shingle marks the place of its hash."""
    most = max(map(len, sets))
    bits = max(64, min(MOST_BITS, 1 << (most * BITS_PER_SHINGLE - 1).bit_length()))
    rows = np.zeros((len(sets), bits // 64), np.uint64)
    for row, shingles in zip(rows, sets):
        marked = np.zeros(bits, bool)
        marked[(shingles % np.uint64(bits)).astype(np.int64)] = True
        row[:] = np.packbits(marked).view(np.uint64)
    return rows


def join_in_tile(sets: list[np.ndarray], parts: np.ndarray, groups: np.ndarray, similarity: int = SIMILARITY) -> np.ndarray:
    """For every set, the smallest of the groups that links between the sets join with its own.

    If the sets come from two parts, only links between the parts are looked for.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sets, parts = [sets[i] for i in order], parts[order]
    names, group = np.unique(groups[order], return_inverse=True)
    sizes, marks = np.array([len(s) for s in sets]), bitmaps(sets)
    across = parts.min() != parts.max()
    for i in range(1, len(sets)):
        first = int(np.searchsorted(sizes[:i], -(-similarity * sizes[i] // 100)))
        others, ahead = np.arange(first, i)[::-1], AHEAD
        if across:
            others = others[parts[others] != parts[i]]
        # A few at a time: after a link with a large group, the rest of that group is passed over.
        while len(others := others[group[others] != group[i]]):
            now, others, ahead = others[:ahead], others[ahead:], 2 * ahead
            only_i = np.bitwise_count(marks[i] & ~marks[now]).sum(1, dtype=np.int64)
            only_j = np.bitwise_count(marks[now] & ~marks[i]).sum(1, dtype=np.int64)
            most = np.minimum(sizes[i] - only_i, sizes[now] - only_j)
            for j in now[(100 + similarity) * most >= similarity * (sizes[i] + sizes[now])]:
                if group[j] == group[i]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= similarity * (sizes[i] + sizes[j] - common):
                    low, high = sorted((group[i], group[j]))
                    group[group == high] = low
    joined = np.empty_like(groups)
    joined[order] = names[group]
    return joined


def tile_comparer(similarity: int):
    """A function from a tile's rows to links between the groups of its sets."""

    def compare(tile: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in tile.column("shingles")]
        groups = tile.column("group").to_numpy()
        joined = join_in_tile(sets, tile.column("part").to_numpy(), groups, similarity)
        moved = joined != groups
        return pa.table({"a": groups[moved], "b": joined[moved]})

    return compare


def with_shared_keys(keys: DataFrame) -> DataFrame:
    """The keys that several different sets have, with each of these sets once."""
    # Nearly all keys occur once, so this looks for no more than two different sets and leaves the counts for later.
    shared_keys = keys.groupBy("key").agg(F.min("same").alias("first"), F.max("same").alias("last")).filter("first < last").select("key")
    shared = settled(lambda: shared_keys, "shared_segments")
    # Not broadcast at any size, because the shared segments grow with the corpus.
    return stored(keys.join(shared.hint("merge"), "key").distinct(), "sets_with_shared_segments")


def families(keys: DataFrame, originals: DataFrame) -> DataFrame:
    """Sets connected by equal keys among their rarest ones: ``same`` (the set's hash) and ``label``."""
    # Shuffled all at once, the keys would take twice as much room as the texts. Their two lowest bits are marks.
    share = F.pmod(F.shiftright("key", 2), F.lit(KEY_SHARES))
    found = reduce(DataFrame.union, [with_shared_keys(keys.filter(share == k)) for k in range(KEY_SHARES)])
    found = found.join(found.groupBy("key").agg(F.count("*").alias("rows")), "key").withColumn("odd", F.col("key").bitwiseAND(2) > 0)

    bands = originals.select("same", F.explode(F.arrays_zip("bands", "differ", "n_keys", "n_filled")).alias("of"))
    bands = bands.select("same", (F.col("of.bands") % 2 > 0).alias("odd"), "of.differ", "of.n_keys", "of.n_filled")
    band, empty = Window.partitionBy("same", "odd"), F.col("key").bitwiseAND(1)
    # Keys that no other set has come first, but empty segments come after all others: a linked set may have left them out.
    alone = F.when(empty == 0, F.col("n_filled") - F.sum(1 - empty).over(band)).otherwise(F.col("n_keys") - F.count("*").over(band))
    before = alone + F.row_number().over(band.orderBy(empty, "rows", "key")) - 1
    rare = stored(found.join(bands, ["same", "odd"]).withColumn("before", before).filter("before <= differ").select("same", "key"), "rare_segments")

    firsts = rare.groupBy("key").agg(F.min("same").alias("first"))
    return components(rare.join(firsts, "key").filter("same > first").select(F.col("same").alias("a"), F.col("first").alias("b")).distinct()).withColumnRenamed("node", "same")


def parts_for(sets: Column, shingles: Column) -> Column:
    """Number of tiles of bounded size for so many sets and shingles."""
    return F.ceil(F.greatest(sets / TILE_SETS, shingles / TILE_SHINGLES)).cast("int")


def dealt(members: DataFrame, deal: int) -> DataFrame:
    """Each set in one part of its family and band, chosen by a hash; after the first deal, only where there are several."""
    sizes = members.groupBy("label", "band").agg(F.count("*").alias("sets"), parts_for(F.count("*"), F.sum("n_shingles")).alias("parts"))
    part = F.pmod(F.xxhash64("same", F.lit(deal)), "parts").cast("int")
    placed = members.join(sizes.filter("parts > 1" if deal else "sets > 1"), ["label", "band"]).withColumn("part", part)
    return placed.withColumns({"low": F.col("part"), "high": F.col("part")})


def outside_largest_group(members: DataFrame) -> DataFrame:
    """Tiles in which every set outside its family's largest group meets all sets of the family.

    The largest group fills the first parts and the other sets fill the rest. Two
    parts make a tile unless both belong to the largest group.
    """
    groups = members.groupBy("label", "band", "group").agg(F.sum("n_shingles").alias("shingles"), F.count("*").alias("sets"))
    whole = groups.groupBy("label", "band").agg(F.max(F.struct("shingles", "sets", "group")).alias("top"), F.sum("shingles").alias("shingles"), F.sum("sets").alias("sets"))
    whole = whole.filter((parts_for(F.col("sets"), F.col("shingles")) > 1) & (F.col("sets") > F.col("top.sets"))).select(
        "label",
        "band",
        F.col("top.group").alias("top"),
        parts_for(F.col("top.sets"), F.col("top.shingles")).alias("inner"),
        parts_for(F.col("sets") - F.col("top.sets"), F.col("shingles") - F.col("top.shingles")).alias("outer"),
    )
    number, inside = F.xxhash64("same", F.lit(DEALS)), F.col("group") == F.col("top")
    part = F.when(inside, F.pmod(number, "inner")).otherwise(F.col("inner") + F.pmod(number, "outer")).cast("int")
    other = F.explode(F.sequence(F.when(inside, F.col("inner")).otherwise(0), F.col("inner") + F.col("outer") - 1))
    placed = members.join(whole, ["label", "band"]).withColumn("part", part).withColumn("other", other)
    return placed.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")})


def joined_groups(members: DataFrame, sets: DataFrame, placed: DataFrame, similarity: int) -> DataFrame:
    """``members`` with the groups that links within the tiles of ``placed`` join."""
    tiles = placed.select("same", "label", "band", "low", "high", "part", "group").join(sets, "same")
    links = tiles.groupBy("label", "band", "low", "high").applyInArrow(tile_comparer(similarity), "a long, b long")
    joined = components(links).select(F.col("node").alias("group"), F.col("label").alias("lowest"))
    return stored(members.join(joined, "group", "left").withColumn("group", F.coalesce("lowest", "group")).drop("lowest"), "family_members")


def link_near_copies(documents: DataFrame, text: str = "text", length: int = SHINGLE, similarity: int = SIMILARITY) -> DataFrame:
    """The group of near copies of every document.

    Documents link when their sets of ``length``-word shingles have a Jaccard
    similarity of at least ``similarity`` per cent (80 or more). Returns
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    reach. Documents without words link with nothing. Rows repeated under one id
    are returned as often and belong to one group if their texts link. Rows
    without an id get the group of an equal set that has one, else null.
    """
    return settled(lambda: linked(documents, text, length, similarity), "near_copy_groups")


def linked(documents: DataFrame, text: str, length: int, similarity: int) -> DataFrame:
    """The result of :func:`link_near_copies`, still resting on its intermediate tables."""
    found = per_text(documents, ["doc_id"], lambda: describer(length, similarity), "n_shingles long, same long, bands array<int>, differ array<int>, n_keys array<int>, n_filled array<int>", text)
    described = stored(found.select("row.doc_id", "result.*"), "shingle_sets")
    known = described.filter("same IS NOT NULL AND doc_id IS NOT NULL")
    described_once = [F.first(c).alias(c) for c in ("n_shingles", "bands", "differ", "n_keys", "n_filled")]
    originals = stored(known.groupBy("same").agg(F.min("doc_id").alias("original"), *described_once), "originals")
    keys = keys_of_sets(documents, text, length, similarity)
    members = originals.join(settled(lambda: families(keys, originals), "families"), "same").select("same", "label", "n_shingles", F.explode("bands").alias("band"), F.col("original").alias("group"))
    members = stored(members, "family_members")

    compared = stored(members.select(F.col("group").alias("doc_id")).distinct(), "family_documents")
    texts = documents.select("doc_id", F.col(text).alias("text")).join(compared, "doc_id", "left_semi")

    def whole_set(t: bytes | None):
        shingles = shingle_set(t, length)
        return hash_of_set(shingles), shingles.tobytes()

    sets = stored(per_text(texts, ["doc_id"], lambda: whole_set, "same long, shingles binary").select("result.*"), "family_sets")
    members = joined_groups(members, sets, dealt(members, 0), similarity)
    for place in (*(partial(dealt, deal=deal) for deal in range(1, DEALS)), outside_largest_group):
        placed = stored(place(members), "family_tiles")
        if not placed.isEmpty():
            members = joined_groups(members, sets, placed, similarity)

    groups = stored(members.select("same", F.col("group").alias("lowest")).distinct(), "groups")
    return (
        described.select("doc_id", "n_shingles", "same")
        .join(originals.select("same", "original"), "same", "left")
        .join(groups, "same", "left")
        .select("doc_id", "n_shingles", F.coalesce("lowest", "original", "doc_id").alias("component_id"))
    )


def one_of_each_group(documents: DataFrame, length: int = 5, similarity: int = 80) -> DataFrame:
    """One row of every group of near copies, with all its columns: the one with the smallest id.

    Rows without an id come last in a group. Rows repeated under one id count like
    any others: one stays if their texts link, else all do. Rows without words are
    a group if both id and text are equal.
    """
    # Computed from id and text, so that it is the same whenever the rows are read and no copy of the texts is stored.
    number = F.xxhash64(F.col("doc_id").isNull(), "doc_id", F.col("text").isNull(), "text")
    rows = documents.select(number.alias("number"), F.struct("*").alias("row"))
    kept = settled(lambda: kept_numbers(rows, length, similarity), "kept_documents")
    # Rows equal in id and text have one number. Stored apart, because Spark then knows how few they are.
    often = stored(kept.filter("copies > 1"), "repeated_documents")
    alone = rows.join(kept.filter("copies = 1"), "number", "left_semi")
    return alone.union(rows.join(often, "number", "left_semi").dropDuplicates(["number"])).select("row.*")


def kept_numbers(rows: DataFrame, length: int, similarity: int) -> DataFrame:
    """The ``number`` of the row that stays of each group, and how many rows have it (``copies``)."""
    ids = stored(rows.groupBy("number").agg(F.first("row.doc_id").alias("id"), F.first(F.xxhash64("row.text")).alias("text_key"), F.count("*").alias("copies")), "document_numbers")
    groups = link_near_copies(rows.select(F.col("number").alias("doc_id"), "row.text"), length=length, similarity=similarity).withColumnRenamed("doc_id", "number")
    wordless = F.col("n_shingles") == 0
    group = [F.when(~wordless, F.col("component_id")).alias("group"), F.when(wordless, F.col("id")).alias("id_alone"), F.when(wordless, F.col("text_key")).alias("text_alone")]
    kept = groups.join(ids, "number").groupBy(*group).agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "number", "copies")).alias("first"))
    return kept.select("first.number", "first.copies")
