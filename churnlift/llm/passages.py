"""Removes passages that occur more than once, down to the byte, with a sparse suffix array.

A passage is a string of 200 bytes.  Each is anchored at one place inside it, which its
bytes alone decide, so equal passages have equal anchors and only the suffixes at anchors
need sorting.  Anchors whose next bytes occur once are dropped first, and those whose whole
surroundings occur again need no sorting either; both take one exchange of small counts.
What is left lies around the ends of repeats.  Its suffixes are sorted in every chunk,
sent with only the bytes that differ from the suffix before, and merged by a loser tree that
compares two suffixes only behind the prefix they are known to share.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from churnlift.llm.common import staged, text_bytes
from churnlift.llm.filters import SLICE, QuotientFilter, pack, slice_bits_for, unpack

PASSAGE = 200
# An anchor is the start of the passage's smallest seed by hash.
SEED = 48
OFFSETS = PASSAGE - SEED + 1
CHUNK_BYTES = 1 << 22
SLICE_ANCHORS = 1 << 17
# Anchors with more equal seeds than this are compared passage by passage instead of sorted.
MAX_GROUP = 20_000

_NUMBERS = ("at", "first", "last", "seed", "around")
_LEFT = "chunk string, at binary, first binary, last binary, seed binary, around binary, seeds binary"
_FILTERS = "filters array<struct<slice:int,start:int,quotients:binary,remainders:binary,counts:binary>>"
_RUN = pa.struct([("slice", pa.int32()), ("at", pa.list_(pa.int32())), ("low", pa.list_(pa.int32())),
                  ("copies", pa.list_(pa.int32())), ("shared", pa.list_(pa.int32())), ("rest", pa.list_(pa.binary())),
                  ("left", pa.list_(pa.binary()))])
_RUNS = ("runs array<struct<slice:int,at:array<int>,low:array<int>,copies:array<int>,shared:array<int>,"
         "rest:array<binary>,left:array<binary>>>")


def _mixed(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


def _joined(front: np.ndarray, back: np.ndarray, distance: int) -> np.ndarray:
    """Hashes of strings from those of their fronts and of what starts distance bytes later."""
    size = len(back) - distance
    return _mixed(front[:size] * np.uint64(0x9E3779B97F4A7C15) + back[distance:])


def find_anchors(text: bytes, sizes: np.ndarray) -> dict[str, np.ndarray]:
    """Anchors of all passages within texts of these sizes: at, first and last passage, and seed hash."""
    count = len(text) - PASSAGE + 1
    if count <= 0:
        return {name: np.empty(0, np.int64) for name in ("at", "first", "last", "seed")}
    hashes = {8: _mixed(np.ndarray(len(text) - 7, "<u8", text, strides=(1,)) * np.uint64(0x9E3779B97F4A7C15))}
    hashes[16] = _joined(hashes[8], hashes[8], 8)
    hashes[32] = _joined(hashes[16], hashes[16], 16)
    seeds = _joined(hashes[32], hashes[16], 32)
    # The smallest hash wins, and the first place among equal ones.
    low = np.uint64(0xFFFFFFFF)
    least = seeds & ~low | np.arange(len(seeds), dtype=np.uint64)
    width = 1
    while 2 * width <= OFFSETS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[:count], least[OFFSETS - width:OFFSETS - width + count])
    places = (least & low).astype(np.int64)
    ends = np.cumsum(sizes)
    inside = np.ones(count, bool)
    for start, end in zip((ends - sizes).tolist(), ends.tolist()):
        inside[max(start, end - PASSAGE + 1):end] = False
    new = inside.copy()
    new[1:] &= (places[1:] != places[:-1]) | ~inside[:-1]
    over = inside.copy()
    over[:-1] &= (places[1:] != places[:-1]) | ~inside[1:]
    first, last = np.flatnonzero(new), np.flatnonzero(over)
    at = places[first]
    return {"at": at, "first": first, "last": last, "seed": (seeds[at] >> np.uint64(1)).astype(np.int64)}


def _tally(quotients: np.ndarray, remainders: np.ndarray, counts: np.ndarray | None = None):
    counts = np.ones(len(quotients), np.int64) if counts is None else counts
    if not len(quotients):
        return QuotientFilter(quotients, remainders, counts), np.empty(0, np.int64)
    return QuotientFilter.merge([QuotientFilter(quotients, remainders, counts)])


def _record(schema: pa.Schema, row: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([row], schema=schema)


def _chunks(schema: pa.Schema):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def chunk() -> pa.RecordBatch:
            text, sizes = b"".join(texts), np.array([len(t) for t in texts])
            found = find_anchors(text, sizes)
            found["around"] = np.array([xxhash.xxh3_64_intdigest(text[a:b + PASSAGE]) >> 1 for a, b in zip(
                found["first"].tolist(), found["last"].tolist())], np.int64)
            return _record(schema, {"chunk": uuid.uuid4().hex, "doc_id": ids, "sizes": pack(sizes), "size": len(text),
                                    "text": pa.compress(text, "zstd", asbytes=True), "anchors": len(found["at"]),
                                    **{name: pack(found[name]) for name in _NUMBERS}})

        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= CHUNK_BYTES:
                    yield chunk()
                    ids, texts, size = [], [], 0
        if ids:
            yield chunk()
    return cut


def _seed_filters(slice_bits: int, schema: pa.Schema):
    """Counts of every chunk's seeds."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                seeds = unpack(row["seed"])
                found, _ = _tally(seeds, np.zeros(len(seeds), np.int64))
                yield _record(schema, {"chunk": row["chunk"], "filters": found.slices(63, slice_bits)})
    return count


def _total(table: pa.Table) -> pa.Table:
    """Totals of one slice of all filters: every chunk hears of its entries that occur again anywhere.

    One of the chunks that hold an entry is told so by an odd answer; even ones are twice the total.
    """
    rows = table.to_pylist()
    filters = [QuotientFilter.unpack(r["quotients"], r["remainders"], r["counts"]) for r in rows]
    merged, places = QuotientFilter.merge(filters)
    _, chosen = np.unique(places, return_index=True)
    answers = 2 * merged.counts[places]
    answers[chosen] += 1
    told = []
    for row, own in zip(rows, np.split(answers, np.cumsum([len(f.counts) for f in filters])[:-1])):
        at = np.flatnonzero(own >= 4)
        if len(at):
            told.append((row["chunk"], pack(at + row["start"]), pack(own[at])))
    columns = zip(*told) if told else ([], [], [])
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.binary(), pa.binary()))],
                    names=["chunk", "at", "answers"])


def _totals(filters: DataFrame, name: str) -> DataFrame:
    """Each chunk's answers."""
    found = staged(filters.select("chunk", F.inline("filters")).groupBy("slice").applyInArrow(
        _total, "chunk string, at binary, answers binary"), name)
    return found.groupBy("chunk").agg(F.collect_list(F.struct("at", "answers")).alias("told"))


def _answers(told: list[dict] | None, size: int) -> np.ndarray:
    """The answer to every entry of a chunk's filter; 2 stands for an entry that occurs once."""
    answers = np.full(size, 2, np.int64)
    for row in told or ():
        answers[unpack(row["at"])] = unpack(row["answers"])
    return answers


def _repeated_seeds(slice_bits: int, schema: pa.Schema):
    """Keeps the anchors whose seed occurs again, and counts their whole surroundings."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = {name: unpack(row[name]) for name in _NUMBERS}
                known, places = _tally(found["seed"], np.zeros(len(found["seed"]), np.int64))
                seeds = _answers(row["told"], len(known.counts))[places] // 2
                found = {name: values[seeds > 1] for name, values in found.items()}
                around, _ = _tally(found["around"], found["seed"])
                yield _record(schema, {"chunk": row["chunk"], **{name: pack(v) for name, v in found.items()},
                                       "seeds": pack(seeds[seeds > 1]), "filters": around.slices(63, slice_bits)})
    return keep


def _shared(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings, which are known to share some bytes."""
    size = min(len(a), len(b))
    differ = int.from_bytes(a[known:size], "little") ^ int.from_bytes(b[known:size], "little")
    return known + ((differ & -differ).bit_length() - 1) // 8 if differ else size


def _passage_keys(text: bytes, starts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    keys = [xxhash.xxh3_128_intdigest(text[p:p + PASSAGE]) for p in starts]
    return (np.array([k >> 65 for k in keys], np.int64), np.array([k & (1 << 63) - 1 for k in keys], np.int64))


def _passages_of(text: bytes, first: np.ndarray, last: np.ndarray, copies: np.ndarray):
    """The filter of all passages of some anchors, their starts and their places in the filter."""
    starts = [p for a, b in zip(first.tolist(), last.tolist()) for p in range(a, b + 1)]
    found, places = _tally(*_passage_keys(text, starts), np.repeat(copies, last - first + 1))
    return found, np.array(starts, np.int64), places


def _sorted_runs(slice_bits: int, max_group: int, schema: pa.Schema):
    """Settles anchors whose surroundings occur again; sorts the suffixes of the others.

    An anchor needs comparing if its seed also occurs in other surroundings.  Of equal
    surroundings, one chunk sends one.
    """
    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = pa.decompress(row["text"], row["size"], "zstd", asbytes=True)
                at, first, last, seed, around = (unpack(row[name]) for name in _NUMBERS)
                known, places = _tally(around, seed)
                answers = _answers(row["told"], len(known.counts))
                copies = answers[places] // 2
                sender = np.zeros(len(at), bool)
                sender[np.unique(places, return_index=True)[1]] = True
                sent = sender & (unpack(row["seeds"]) > copies) & ((copies == 1) | (answers[places] % 2 == 1))
                hot = sent & (unpack(row["seeds"]) > max_group)
                passages, _, _ = _passages_of(text, first[hot], last[hot], copies[hot])
                runs = []
                chosen = np.flatnonzero(sent & ~hot)
                homes = seed[chosen] >> (63 - slice_bits)
                order = np.argsort(homes, kind="stable")
                for own in np.split(chosen[order], np.flatnonzero(np.diff(homes[order])) + 1):
                    if len(own):
                        suffixes = sorted((text[at[i]:last[i] + PASSAGE], i) for i in own.tolist())
                        shared = [0, *(_shared(a[0], b[0]) for a, b in zip(suffixes, suffixes[1:]))]
                        runs.append({
                            "slice": int(seed[own[0]] >> (63 - slice_bits)), "at": [i for _, i in suffixes],
                            "low": [int(at[i] - last[i]) for _, i in suffixes],
                            "copies": [min(2, int(copies[i])) for _, i in suffixes], "shared": shared,
                            "rest": [s[n:] for (s, _), n in zip(suffixes, shared)],
                            "left": [text[first[i]:at[i]] for _, i in suffixes]})
                yield _record(schema, {
                    "chunk": row["chunk"], "at": pack(at), "first": pack(first), "last": pack(last),
                    "copies": pack(copies), "hot": pack(np.flatnonzero(hot)), "runs": runs,
                    "filters": passages.slices(63, slice_bits)})
    return sort


def merge_runs(runs: list[Iterator[tuple[int, bytes, object]]]) -> Iterator[tuple[int, bytes, object]]:
    """Merges sorted runs of (bytes shared with the suffix before, other bytes, tag) into one.

    A loser tree: every inner node holds the loser of its last match with the prefix it
    shares with the winner.  Of two suffixes the one that shares more with the last
    output is smaller; only when both share equally much are they compared, from there on.
    Yields (bytes shared with the last output, suffix, tag).
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    texts = [b""] * size

    def following(run: int) -> tuple | None:
        entry = next(runs[run], None) if run < len(runs) else None
        if entry is None:
            return None
        shared, rest, tag = entry
        texts[run] = texts[run][:shared] + rest
        return shared, texts[run], tag, run

    def match(a: tuple | None, b: tuple | None) -> tuple:
        """Winner and loser."""
        if a is None or b is None:
            return (b, a) if a is None else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        shared = _shared(a[1], b[1], a[0])
        if a[1][shared:shared + 1] <= b[1][shared:shared + 1]:
            return a, (shared, *b[1:])
        return b, (shared, *a[1:])

    losers: list = [None] * size
    winners = [following(run) for run in range(size)]
    while len(winners) > 1:
        half = len(winners) // 2
        for i in range(half):
            winners[i], losers[half + i] = match(winners[2 * i], winners[2 * i + 1])
        del winners[half:]
    winner = winners[0]
    while winner is not None:
        yield winner[:3]
        node = (winner[3] + size) // 2
        winner = following(winner[3])
        while node:
            winner, losers[node] = match(winner, losers[node])
            node //= 2


def repeated_offsets(shared: np.ndarray, left: list[bytes], low: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For sorted suffixes at anchors, which passages that start so many bytes earlier occur again.

    A passage that starts i bytes before its anchor equals another if both agree in the i
    bytes before their anchors and in the PASSAGE - i bytes from there.  Suffixes that agree
    so far are neighbours in sorted order, and so are the reversed strings before the anchors.
    """
    high = np.array([len(text) for text in left])
    turned = sorted((text[::-1], i) for i, text in enumerate(left))
    back = np.array([0, *(_shared(a[0], b[0]) for a, b in zip(turned, turned[1:]))])
    order = np.array([i for _, i in turned])
    found = np.zeros((len(left), OFFSETS), bool)
    groups = np.empty(len(left), np.int64)
    for i in range(int(low.min()), int(high.max()) + 1):
        groups[order] = np.cumsum(back < i)
        own = np.flatnonzero((low <= i) & (i <= high))
        keys = np.cumsum(shared < PASSAGE - i)[own] * (len(left) + 1) + groups[own]
        _, which = np.unique(keys, return_inverse=True)
        found[own, i] = np.bincount(which, copies[own])[which] > 1
    return found


def _merge(table: pa.Table) -> pa.Table:
    """Merges one slice of all runs; every chunk hears which passages of its anchors occur again."""
    rows = table.to_pylist()
    merged = list(merge_runs([zip(row["shared"], row["rest"], zip(repeat(r), range(len(row["at"]))))
                              for r, row in enumerate(rows)]))
    tags = [tag for _, _, tag in merged]
    low, copies = (np.array([rows[r][name][i] for r, i in tags]) for name in ("low", "copies"))
    found = repeated_offsets(np.array([s for s, _, _ in merged]), [rows[r]["left"][i] for r, i in tags], low, copies)
    told: dict[int, list] = {}
    for n in np.flatnonzero((copies == 1) & found.any(axis=1)).tolist():
        r, i = tags[n]
        told.setdefault(r, []).append((rows[r]["at"][i], np.packbits(found[n]).tobytes()))
    return pa.table({"chunk": pa.array([rows[r]["chunk"] for r in told], pa.string()),
                     "anchors": pa.array([[i for i, _ in own] for own in told.values()], pa.list_(pa.int32())),
                     "offsets": pa.array([b"".join(m for _, m in own) for own in told.values()], pa.binary())})


def _remove(schema: pa.Schema):
    """The texts of every chunk without their repeated passages."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = pa.decompress(row["text"], row["size"], "zstd", asbytes=True)
                starts = np.zeros(len(text) + 1, bool)      # of passages that occur again
                if row["at"] is not None:
                    at, first, last, copies, hot = (unpack(row[n]) for n in ("at", "first", "last", "copies", "hot"))
                    whole = np.zeros(len(starts) + 1, np.int64)
                    np.add.at(whole, first[copies > 1], 1)
                    np.add.at(whole, last[copies > 1] + 1, -1)
                    starts |= np.cumsum(whole)[:-1] > 0
                    for told in row["merged"] or ():
                        masks = np.frombuffer(told["offsets"], np.uint8).reshape(len(told["anchors"]), -1)
                        anchor, offset = np.nonzero(np.unpackbits(masks, axis=1))
                        starts[at[np.array(told["anchors"])[anchor]] - offset] = True
                    if len(hot):
                        known, passages, places = _passages_of(text, first[hot], last[hot], copies[hot])
                        starts[passages[_answers(row["told"], len(known.counts))[places] >= 4]] = True
                covered = np.cumsum(starts[:-1])
                covered[PASSAGE:] -= covered[:-PASSAGE].copy()
                removed = covered > 0
                data = np.frombuffer(text, np.uint8)
                sizes = unpack(row["sizes"])
                ends = np.cumsum(sizes)
                results = []
                for doc_id, start, end in zip(row["doc_id"], (ends - sizes).tolist(), ends.tolist()):
                    own = removed[start:end]
                    results.append({"doc_id": doc_id, "kept": data[start:end][~own].tobytes(), "n_bytes": end - start,
                                    "n_removed": int(own.sum()), "n_spans": int((np.diff(own, prepend=False) & own).sum())})
                yield pa.RecordBatch.from_pylist(results, schema=schema)
    return remove


def remove_repeats(docs: DataFrame, max_group: int = MAX_GROUP) -> DataFrame:
    """doc_id, kept (the bytes left of its text), n_bytes, n_removed and n_spans of every row.

    Every byte inside a string of 200 bytes that also starts anywhere else goes, in all of its
    places; matches lie within one text, and may overlap.  Missing and empty texts are empty,
    repeated rows count as repeats of each other, other columns are ignored, and an empty
    table gives an empty result.
    """
    spark = docs.sparkSession

    def schema(ddl: str) -> pa.Schema:
        return to_arrow_schema(spark.createDataFrame([], ddl).schema)

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = (f"chunk string, doc_id array<{kind}>, sizes binary, size bigint, text binary, anchors bigint, "
             "at binary, first binary, last binary, seed binary, around binary")
    chunks = staged(docs.select("doc_id", text_bytes().alias("text")).mapInArrow(_chunks(schema(parts)), parts), "texts")
    slice_bits = slice_bits_for(chunks.agg(F.coalesce(F.sum("anchors"), F.lit(0))).first()[0], SLICE_ANCHORS)

    parts = f"chunk string, {_FILTERS}"
    seeds = _totals(chunks.select("chunk", "seed").mapInArrow(_seed_filters(slice_bits, schema(parts)), parts), "seeds")
    parts = f"{_LEFT}, {_FILTERS}"
    left = staged(chunks.select("chunk", *_NUMBERS).join(seeds, "chunk").mapInArrow(
        _repeated_seeds(slice_bits, schema(parts)), parts), "repeated_seeds")
    around = _totals(left, "surroundings")
    parts = f"chunk string, at binary, first binary, last binary, copies binary, hot binary, {_RUNS}, {_FILTERS}"
    runs = staged(left.drop("filters").join(around, "chunk", "left").join(chunks.select("chunk", "size", "text"), "chunk")
                  .mapInArrow(_sorted_runs(slice_bits, max_group, schema(parts)), parts), "suffix_runs")
    merged = staged(runs.select("chunk", F.inline("runs")).groupBy("slice").applyInArrow(
        _merge, "chunk string, anchors array<int>, offsets binary"), "merged_runs")
    merged = merged.groupBy("chunk").agg(F.collect_list(F.struct("anchors", "offsets")).alias("merged"))
    found = (runs.drop("runs", "filters").join(merged, "chunk", "left")
             .join(_totals(runs, "passages"), "chunk", "left"))
    parts = f"doc_id {kind}, kept binary, n_bytes bigint, n_removed bigint, n_spans bigint"
    return (chunks.select("chunk", "doc_id", "sizes", "size", "text").join(found, "chunk", "left")
            .mapInArrow(_remove(schema(parts)), parts))
