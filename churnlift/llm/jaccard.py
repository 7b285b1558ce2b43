"""Groups of documents whose sets of word shingles are alike.

Sets of similar size are cut by one fixed partition of the shingle space.  Two sets that
meet the threshold differ in at most k shingles, hence in at most k parts; with more than
k parts, at least one part is the same in both.  The contents of the parts are
therefore the signatures, and only sets that share one are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from churnlift.llm.common import per_text, staged, text_bytes
from churnlift.llm.components import connected_components

WORDS = 5
# Two sets are linked when 100 * intersection >= THRESHOLD * union.
THRESHOLD = 80
# Sets up to this size use single shingles as signatures: the smallest hashes, of which similar sets share one.
SMALL = 32
# Parts beyond k + 1, as a share of k.  They leave enough shared parts that are not empty.
SLACK = 0.15
# Signatures that one grouping task handles at a time.
GROUPED = 400_000
# Sets of one signature that are compared in one task; those of a more common signature are dealt to several.
MEETING = 4000

_SET = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.int64())])
_CONTENT = pa.struct([("found_id", pa.int64()), ("size", pa.int64()), ("sketch", pa.binary()),
                      ("shingles", pa.binary())])
_MIX = np.uint64(0x9E3779B97F4A7C15)
_POWERS = [np.uint64(pow(0xD6E8FEB86659FD93, i + 1, 1 << 64)) for i in range(WORDS)]
# Bits of the smallest and the largest sketch; in between, a sketch has at least four bits a shingle.
_SKETCH_BITS = 512, 4096
# Texts whose signatures are packed together.
_PACKED_TEXTS = 2000


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return (values ^ (values >> np.uint64(29))) * _MIX


def shingles(data: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, no words give none."""
    words = data.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    size = max(1, len(words) - WORDS + 1)
    joined = np.full(size, min(len(words), WORDS), np.uint64)
    for i in range(min(len(words), WORDS)):
        joined += hashes[i:i + size] * _POWERS[i]
    joined = np.sort(_mix(joined))
    return joined[np.concatenate([[True], joined[1:] != joined[:-1]])]


@lru_cache(1)
def _bands() -> np.ndarray:
    """Lower ends of the size bands.  A set similar to one in band i, and not smaller, is in band i or i + 1."""
    ends = [SMALL + 1, SMALL + 2]
    while ends[-1] < 1 << 40:
        ends.append((ends[-1] - 1) * 100 // THRESHOLD + 1)
        ends[-1] = max(ends[-1], ends[-2] + 1)
    return np.array(ends)


def signatures(values: np.ndarray) -> np.ndarray:
    """Hashes of which any two sets that meet the threshold have at least one in common."""
    size = len(values)
    least = -(-size * THRESHOLD // 100)
    small = values[:size - least + 1] if size <= SMALL * 100 // THRESHOLD else values[:0]
    if size <= SMALL:
        return small
    found, bands = [small], _bands()
    own = int(np.searchsorted(bands, size, "right")) - 1
    for band in {max(own - 1, 0), own}:
        # The largest pair that meets here has sizes a and b; it differs in at most k shingles.
        a = int(bands[band + 1]) - 1
        b = a * 100 // THRESHOLD
        k = (a + b) * (100 - THRESHOLD) // (100 + THRESHOLD)
        parts = k + 1 + int(SLACK * k) + 4
        part = ((values >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
        first = np.flatnonzero(np.diff(part, prepend=np.uint64(parts)))
        tag = np.uint64((band + 1) << 32)
        found.append(_mix(np.add.reduceat(_mix(values), first) + _mix(part[first] + tag)))
        if parts - len(first) >= parts - k:
            # So many parts are empty that a similar set may share only those.
            empty = np.setdiff1d(np.arange(parts, dtype=np.uint64), part[first])
            found.append(_mix(empty + tag))
    return np.concatenate(found)


def sketch(values: np.ndarray) -> bytes:
    """The parity of the number of shingles that fall on each bit.

    Two sketches differ in at most as many bits as their sets differ in shingles, so
    comparing them never rules out a link.
    """
    bits = min(max(1 << (4 * len(values) - 1).bit_length(), _SKETCH_BITS[0]), _SKETCH_BITS[1])
    places = (values & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(places, minlength=bits) & 1).astype(np.uint8)).tobytes()


def _folded(sketches: list[bytes]) -> np.ndarray:
    """One row of words per sketch, all as short as the shortest: halves of a sketch add up to the shorter one."""
    least = min(map(len, sketches))
    rows = np.empty((len(sketches), least // 8), np.uint64)
    for i, data in enumerate(sketches):
        rows[i] = np.bitwise_xor.reduce(np.frombuffer(data, np.uint64).reshape(-1, least // 8), axis=0)
    return rows


def _most_apart(sizes: np.ndarray | int) -> np.ndarray | int:
    """The most shingles in which two sets that meet the threshold differ, by the sum of their sizes."""
    return sizes * (100 - THRESHOLD) // (100 + THRESHOLD)


def _set_id(values: np.ndarray) -> int | None:
    """One id for all texts with the same set; none for an empty set."""
    return xxhash.xxh3_64_intdigest(values.tobytes()) - (1 << 63) if len(values) else None


def _describe(data: bytes) -> dict:
    values = shingles(data)
    return {"n_shingles": len(values), "set_id": _set_id(values)}


def _content(data: bytes) -> dict:
    values = shingles(data)
    return {"found_id": _set_id(values), "size": len(values), "sketch": sketch(values), "shingles": values.tobytes()}


def _packed_signatures(buckets: int):
    """Signatures of a batch of texts, packed into one row per bucket of signatures."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (b.column(0).slice(i, _PACKED_TEXTS) for b in batches for i in range(0, len(b), _PACKED_TEXTS)):
            signs, sets, seen = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], {None}
            for data in texts.to_pylist():
                values = shingles(data)
                set_id = _set_id(values)
                if set_id not in seen:
                    seen.add(set_id)
                    signs.append(signatures(values))
                    sets.append(np.full(len(signs[-1]), set_id))
            sign, owner = np.concatenate(signs), np.concatenate(sets)
            bucket = (sign % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            sign, owner, bucket = sign[order], owner[order], bucket[order]
            first = np.flatnonzero(np.diff(bucket, prepend=-1))
            ends = [*first[1:], len(bucket)]
            yield pa.record_batch([
                pa.array(bucket[first]), pa.array([sign[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
                pa.array([owner[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())],
                names=["bucket", "signs", "sets"])
    return pack


def _shared_signatures(rows: pa.Table) -> pa.Table:
    """Signatures that several sets have, with those sets and their number."""
    sign = np.frombuffer(b"".join(rows["signs"].to_pylist()), np.uint64)
    owner = np.frombuffer(b"".join(rows["sets"].to_pylist()), np.int64)
    order = np.lexsort((owner, sign))
    sign, owner = sign[order], owner[order]
    new = np.ones(len(sign), bool)
    new[1:] = (sign[1:] != sign[:-1]) | (owner[1:] != owner[:-1])
    sign, owner = sign[new], owner[new]
    first = np.flatnonzero(np.concatenate([[True], sign[1:] != sign[:-1]]))
    sizes = np.diff(np.append(first, len(sign)))
    several = np.repeat(sizes > 1, sizes)
    return pa.table({"sign": sign.view(np.int64)[several], "set_id": owner[several],
                     "n_sets": np.repeat(sizes, sizes)[several]})


def _close_pairs(rows: pa.Table) -> pa.Table:
    """Pairs of sets with a common signature, from different groups, whose sketches allow a link.

    Sets of a signature's largest group are compared only with those outside it.
    """
    sign, owner, group, size = (rows[c].to_numpy() for c in ("sign", "set_id", "grouped", "size"))
    sketches = rows["sketch"].to_pylist()
    order = np.lexsort((group, sign))
    sign, owner, group, size = sign[order], owner[order], group[order], size[order]
    first = np.flatnonzero(np.diff(sign, prepend=~sign[:1]))
    pairs, waiting = [np.empty((0, 2), np.int64)], 0
    for a, b in zip(first, [*first[1:], len(sign)]):
        bits = _folded([sketches[i] for i in order[a:b]])
        starts = np.flatnonzero(np.diff(group[a:b], prepend=~group[a:a + 1]))
        lengths = np.diff(np.append(starts, b - a))
        largest = starts[lengths.argmax()]
        for i in [*range(largest), *range(largest + lengths.max(), b - a)]:
            apart = np.bitwise_count(bits[i] ^ bits).sum(axis=1)
            close = a + np.flatnonzero((apart <= _most_apart(size[a + i] + size[a:b])) & (group[a:b] != group[a + i]))
            pairs.append(np.sort(np.column_stack([np.full(len(close), owner[a + i]), owner[close]]), axis=1))
            waiting += len(close)
            if waiting > 1_000_000:      # sets often meet under several signatures
                pairs, waiting = [np.unique(np.concatenate(pairs), axis=0)], 0
    found = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


@lru_cache(4096)
def _values(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint64)


def _alike(left: pa.Array, right: pa.Array) -> pa.Array:
    verdicts = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        x, y = _values(a), _values(b)
        common = len(np.intersect1d(x, y, assume_unique=True))
        verdicts.append(100 * common >= THRESHOLD * (len(x) + len(y) - common))
    return pa.array(verdicts, pa.bool_())


def _hubs(shared: DataFrame) -> DataFrame:
    """set_id and hub: of the sets that share a signature with it, the one that shares most with others.

    Copies are edits of one original, so they are more like it than like each other, and
    the original is the set that most signatures have in common.
    """
    ranked = shared.join(shared.groupBy("set_id").agg(F.sum("n_sets").alias("weight")), "set_id")
    hubs = ranked.groupBy("sign").agg(F.max(F.struct("weight", "set_id")).alias("hub"))
    return (shared.select("sign", "set_id").join(hubs, "sign").groupBy("set_id")
            .agg(F.max("hub").alias("hub")).select("set_id", F.col("hub.set_id").alias("hub")))


def _near(pairs: DataFrame, content: DataFrame) -> DataFrame:
    """The pairs a, b whose sketches allow that they meet the threshold."""
    @arrow_udf("boolean")
    def near(left: pa.Array, right: pa.Array, sizes: pa.Array) -> pa.Array:
        apart = [int(np.bitwise_count(np.bitwise_xor(*_folded([a, b]))).sum())
                 for a, b in zip(left.to_pylist(), right.to_pylist())]
        return pa.array(np.array(apart, np.int64) <= _most_apart(sizes.to_numpy()), pa.bool_())

    sized = _attach(pairs, content, "size", "sketch")
    return staged(sized.filter(near("a_sketch", "b_sketch", F.col("a_size") + F.col("b_size"))).select("a", "b"),
                  "close")


def _attach(pairs: DataFrame, content: DataFrame, *columns: str) -> DataFrame:
    for side in ("a", "b"):
        named = [F.col(column).alias(f"{side}_{column}") for column in columns]
        pairs = pairs.join(content.select(F.col("set_id").alias(side), *named), side)
    return pairs


def _verified(pairs: DataFrame, content: DataFrame) -> DataFrame:
    """The pairs a, b that meet the threshold."""
    @arrow_udf("boolean")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return _alike(left, right)

    return staged(_attach(pairs, content, "shingles").filter(alike("a_shingles", "b_shingles")).select("a", "b"),
                  "verified")


def _meetings(placed: DataFrame, buckets: int) -> DataFrame:
    """The sets of every signature that links different groups, dealt to tasks by ``bucket``.

    The sets of a common signature are cut into chunks, and so are those outside its largest
    group.  Every chunk of the latter meets every chunk of all sets in a task of its own, under a
    ``sign`` of its own, so any two sets of different groups meet and no task holds them all.
    """
    signs = (placed.groupBy("sign", "grouped").agg(F.count("*").alias("n")).groupBy("sign")
             .agg(F.sum("n").alias("n"), F.max(F.struct("n", "grouped")).alias("largest"), F.count("*").alias("groups"))
             .filter("groups > 1").select(
                 "sign", F.col("largest.grouped").alias("largest"), F.expr(f"n div {MEETING} + 1").alias("chunks"),
                 F.expr(f"(n - largest.n) div {MEETING} + 1").alias("outside")))
    own = F.xxhash64("set_id")

    def all_of(count: str) -> Column:
        return F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1)

    among_all = F.transform(all_of("outside"), lambda n: n * F.col("chunks") + F.pmod(own, F.col("chunks")))
    among_outside = F.transform(all_of("chunks"), lambda n: F.pmod(own, F.col("outside")) * F.col("chunks") + n)
    meeting = F.when(F.col("grouped") == F.col("largest"), among_all).otherwise(F.array_union(among_all, among_outside))
    common, name = F.col("chunks") > 1, F.xxhash64("sign", "meeting")
    return placed.join(signs, "sign").withColumn("meeting", F.explode(meeting)).select(
        F.when(common, name).otherwise(F.pmod("sign", F.lit(buckets))).alias("bucket"),
        F.when(common, name).otherwise(F.col("sign")).alias("sign"), "set_id", "grouped")


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable over links) of every text.

    Texts with equal sets are one node.  First every set is compared with the most connected
    set that shares a signature, which joins most families of copies with one comparison each.
    Then, wherever sets with a common signature are still in different groups, all pairs
    that their sketches allow are compared.  Null, empty and wordless texts have no
    shingles and are their own component.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sets = staged(docs.select("doc_id", per_text(_describe, _SET).alias("s")).select("doc_id", "s.*"), "sets")
    total = sets.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    buckets = total // GROUPED + 1
    shared = staged(docs.select(text_bytes().alias("text"))
                    .mapInArrow(_packed_signatures(buckets), "bucket bigint, signs binary, sets binary")
                    .groupBy("bucket").applyInArrow(_shared_signatures, "sign bigint, set_id bigint, n_sets bigint"),
                    "signatures")

    first = sets.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    # Ids are compared after writing: as part of the join, they would have every text hashed before it.
    content = staged(docs.join(first.join(shared.select("set_id").distinct(), "set_id"), "doc_id")
                     .select("set_id", per_text(_content, _CONTENT).alias("c")).select("set_id", "c.*"),
                     "contents").filter("found_id = set_id").drop("found_id")

    spokes = _hubs(shared).filter("hub <> set_id").select(F.col("hub").alias("a"), F.col("set_id").alias("b"))
    links = _verified(_near(spokes, content), content)
    groups = connected_components(links)

    placed = (shared.select("sign", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .withColumn("grouped", F.coalesce("component", "set_id")).drop("component"))
    pairs = (_meetings(placed, buckets).join(content.select("set_id", "size", "sketch"), "set_id").groupBy("bucket")
             .applyInArrow(_close_pairs, "a bigint, b bigint").distinct())
    links = links.union(_verified(pairs, content))
    groups = connected_components(links)

    joined = first.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = joined.select("set_id", "component").join(smallest, "component").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
