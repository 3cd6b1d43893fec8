"""Removal of long passages that occur more than once in a corpus, byte for byte.

Every window of ``MIN_BYTES`` bytes has an anchor: its least hashed 64 bytes.
Equal windows have equal anchors, so only texts that share an anchor can repeat
a window, and neighbouring windows with one anchor travel together as a
segment. Equal segments are merged first. Where the segments of an anchor
differ, their bytes are indexed together: from the Burrows-Wheeler transform,
intervals of equal beginnings are extended backwards, breadth first, which
yields the common prefixes of neighbouring suffixes by increasing length; the
search stops at ``MIN_BYTES``, and suffixes not parted by then begin with the same
window. Tasks index a bounded number of bytes at a time. The segments of an anchor
with very many different ones are cut into blocks at fixed distances from the
anchor; equal blocks are merged again, and only the windows of different blocks
are counted, by hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from vaultflow.llm.columns import BLOCK_BYTES, flat_text, mix, powers, ranges, released, row_blocks
from vaultflow.session import WorkFolder, bound_batches

MIN_BYTES = 200
ANCHOR_BYTES = 64
INDEX_BYTES = 1 << 20
MOST_SEGMENTS = 2_000  # different ones of an anchor that are indexed together
BLOCK_WINDOWS = 16
SEGMENT_BYTES = BLOCK_BYTES // 4  # of texts whose windows are looked at together, at some 150 bytes of memory each
CUT_BYTES = 4 * BLOCK_BYTES  # of texts that are cut at a time
RESULTS = ("n_bytes", "n_removed", "n_spans", "kept_sha256", "kept")
BYTE_VALUES = mix(np.arange(5001, 5257, dtype=np.uint64))
SEGMENT = "anchor long, segment long, row long, start int, windows int, lead int"


def prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any stretch of ``data`` follows, and the factors for its start."""
    up, down = powers(1 << max(20, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * up[:len(data)], out=sums[1:])
    return sums, down


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor, content hash, row, first window start, number of windows and way to the anchor of all segments of the rows in ``data``."""
    none = np.zeros(0, np.int64)
    if len(data) < MIN_BYTES:
        return none, none, none, none, none, none
    sums, down = prefix_sums(data)
    grams = len(data) - ANCHOR_BYTES + 1
    hashes = mix((sums[ANCHOR_BYTES:] - sums[:-ANCHOR_BYTES]) * down[:grams])
    place_bits = np.uint64(max(20, len(data).bit_length()))
    ranked = (hashes >> place_bits << place_bits) | np.arange(grams, dtype=np.uint64)
    # least value of every window, from running minima within blocks of its width
    width = MIN_BYTES - ANCHOR_BYTES + 1
    padded = np.full(-(-grams // width) * width, np.uint64(2**64 - 1))
    padded[:grams] = ranked
    blocks = padded.reshape(-1, width)
    before = np.minimum.accumulate(blocks, 1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - MIN_BYTES + 1, 0))
    if not len(starts):
        return none, none, none, none, none, none
    anchors = (np.minimum(after[starts], before[starts + width - 1]) & ((np.uint64(1) << place_bits) - np.uint64(1))).astype(np.int64)
    fresh = np.append(True, (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1))
    first = np.flatnonzero(fresh)
    windows = np.diff(np.append(first, len(starts)))
    begin, anchor = starts[first], anchors[first]
    content = mix((sums[begin + windows + MIN_BYTES - 1] - sums[begin]) * down[begin]) + mix((anchor - begin) * 1000 + windows)
    row = np.searchsorted(offsets, begin, "right") - 1
    return hashes[anchor].view(np.int64), mix(content).view(np.int64), row, begin - offsets[row], windows, anchor - begin


def _segment_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        names = batch.column("row").to_numpy()
        data, offsets = flat_text(batch.column("text"))
        for first, end in row_blocks(offsets, SEGMENT_BYTES):
            a, b = offsets[first], offsets[end]
            step = SEGMENT_BYTES if b - a > SEGMENT_BYTES else max(b - a, 1)
            for at in range(a, b, step):  # parts of a long text share the windows' overlap
                part = data[at:min(at + step + MIN_BYTES - 1, b)]
                edges = offsets[first:end + 1] - a if step >= b - a else np.array([0, len(part)])
                anchor, content, row, start, windows, lead = segments(part, edges)
                yield pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(content), pa.array(names[row + first]),
                                                  pa.array((start + at - a).astype(np.int32)), pa.array(windows.astype(np.int32)),
                                                  pa.array(lead.astype(np.int32))],
                                                 ["anchor", "segment", "row", "start", "windows", "lead"])


def sorted_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` (as a ring) in the order of the ``depth`` bytes that begin there."""
    size = len(data)
    key = np.zeros(size, np.uint64)
    for k in range(8):
        key = key << np.uint64(8) | np.roll(data, -k).astype(np.uint64)
    known = 8
    while True:
        order = np.argsort(key)
        fresh = np.append(False, key[order[1:]] != key[order[:-1]])
        rank = np.empty(size, np.uint64)
        rank[order] = np.cumsum(fresh)
        if known >= depth or rank[order[-1]] == size - 1:
            return order
        key = rank << np.uint64(32) | np.roll(rank, -(known % size))
        known *= 2


def parted_suffixes(order: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """Flags of the sorted places whose first ``length`` bytes differ from those of the place before."""
    size = len(data)
    before = data[order - 1]  # the Burrows-Wheeler transform
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(size, np.int64)
    step[by_byte] = np.arange(size)
    same = before[by_byte[1:]] == before[by_byte[:-1]]
    following, preceding = np.full(size, size), np.full(size, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    preceding[by_byte[1:][same]] = by_byte[:-1][same]
    parted = np.zeros(size + 1, bool)
    low, high = np.array([0]), np.array([size])
    for _ in range(length):
        if not len(low):
            break
        # each byte before an interval's suffixes leads to the interval of the longer beginning
        inside = ranges(low, high - low)
        first = preceding[inside] < np.repeat(low, high - low)
        last = following[inside] >= np.repeat(high, high - low)
        low, high = np.sort(step[inside[first]]), np.sort(step[inside[last]]) + 1
        new = ~parted[high]
        parted[high] = True
        low, high = low[new], high[new]
    parted[0] = True
    return parted[:size]


def repeated_windows(data: np.ndarray, starts: np.ndarray, weights: np.ndarray, length: int = MIN_BYTES) -> np.ndarray:
    """Which of the windows at ``starts`` occur twice or more, each counting ``weights`` times."""
    if not len(starts):
        return np.zeros(0, bool)
    order = sorted_rotations(data, length)
    counted = np.zeros(len(data), np.int64)
    counted[starts] = weights
    group_starts = np.flatnonzero(parted_suffixes(order, data, length))
    often = np.add.reduceat(counted[order], group_starts) > 1
    found = np.empty(len(data), bool)
    found[order] = np.repeat(often, np.diff(np.append(group_starts, len(data))))
    return found[starts]


def _runs(flags: np.ndarray, owner: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, first and last place of runs of set flags."""
    at = np.flatnonzero(flags)
    fresh = np.append(True, (np.diff(at) != 1) | (np.diff(owner[at]) != 0))[:len(at)]
    ends = np.append(fresh[1:], True)[:len(at)]
    return owner[at[fresh]], places[at[fresh]], places[at[ends]]


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of segments that arrive in order of their anchors, indexed a few anchors at a time."""
    def covered(table: pa.Table) -> pa.RecordBatch:
        data = np.frombuffer(b"".join(table.column("bytes").to_pylist()), np.uint8)
        windows = table.column("windows").to_numpy().astype(np.int64)
        begin = np.cumsum(windows + MIN_BYTES - 1) - (windows + MIN_BYTES - 1)
        owner = np.repeat(np.arange(len(windows)), windows)
        starts = ranges(begin, windows)
        row, first, last = _runs(repeated_windows(data, starts, table.column("copies").to_numpy()[owner]), owner, starts - begin[owner])
        return pa.RecordBatch.from_arrays([pa.array(table.column("anchor").to_numpy()[row]), pa.array(table.column("segment").to_numpy()[row]),
                                           pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32))], ["anchor", "segment", "first", "last"])

    waiting: list[pa.RecordBatch] = []
    for batch in released(batches):
        for at in range(0, len(batch), 500):
            waiting.append(batch.slice(at, 500))
            if sum(b.column("windows").to_numpy().sum() + MIN_BYTES * len(b) for b in waiting) < INDEX_BYTES:
                continue
            table = pa.Table.from_batches(waiting)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
            if cut:
                yield covered(table.slice(0, cut))
                waiting = table.slice(cut).to_batches()
    if waiting and sum(map(len, waiting)):
        yield covered(pa.Table.from_batches(waiting))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments cut where the distance to their anchor is a multiple of ``BLOCK_WINDOWS``."""
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            windows, lead = (part.column(c).to_numpy().astype(np.int64) for c in ("windows", "lead"))
            offset = -lead % BLOCK_WINDOWS  # of the first window within its block
            count = -(-(offset + windows) // BLOCK_WINDOWS)
            owner, number = np.repeat(np.arange(len(windows)), count), ranges(np.zeros(len(count)), count)
            first = np.maximum(number * BLOCK_WINDOWS - offset[owner], 0)
            size = np.minimum((number + 1) * BLOCK_WINDOWS - offset[owner], windows[owner]) - first
            texts = part.column("bytes").to_pylist()
            cut = [texts[o][f:f + n + MIN_BYTES - 1] for o, f, n in zip(owner.tolist(), first.tolist(), size.tolist())]
            yield pa.RecordBatch.from_arrays([*(pa.array(part.column(c).to_numpy()[owner]) for c in ("anchor", "segment", "copies")),
                                              pa.array(first.astype(np.int32)), pa.array(cut, pa.binary())], ["anchor", "segment", "copies", "first", "bytes"])


def _window_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 10_000):
            part = batch.slice(at, 10_000)
            texts = part.column("bytes").to_pylist()
            data, lengths = np.frombuffer(b"".join(texts), np.uint8), np.array([*map(len, texts)], np.int64)
            begin, windows = np.cumsum(lengths) - lengths, lengths - MIN_BYTES + 1
            owner, starts = np.repeat(np.arange(len(windows)), windows), ranges(begin, windows)
            sums, down = prefix_sums(data)
            hashes = mix((sums[starts + MIN_BYTES] - sums[starts]) * down[starts]).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), *(pa.array(part.column(c).to_numpy()[owner]) for c in ("block", "copies")),
                                              pa.array((starts - begin[owner]).astype(np.int32))], ["window", "block", "copies", "place"])


def _repeated_in_blocks(blocks: DataFrame) -> DataFrame:
    """(anchor, segment, runs) of the repeated windows of segments cut into ``blocks``."""
    kinds = blocks.groupBy("block").agg(F.sum("copies").alias("copies"), F.any_value("bytes").alias("bytes"))
    windows = kinds.mapInArrow(_window_hashes, "window long, block long, copies long, place int")
    often = windows.groupBy("window").agg(F.sum("copies").alias("n")).filter("n > 1").select("window")
    places = windows.join(often, "window").groupBy("block").agg(F.collect_list("place").alias("places"))
    run = F.transform("places", lambda p: F.struct((F.col("first") + p).alias("first"), (F.col("first") + p).alias("last")))
    return blocks.select("block", "anchor", "segment", "first").join(places, "block").select("anchor", "segment", run.alias("runs"))


def _segment_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = text.as_buffer()
            yield pa.RecordBatch.from_pylist([{**w, "bytes": data[w["start"]:w["start"] + w["windows"] + MIN_BYTES - 1].to_pybytes()} for w in wanted],
                                             pa.schema([("anchor", pa.int64()), ("segment", pa.int64()), ("copies", pa.int64()), ("variants", pa.int64()),
                                                        ("start", pa.int32()), ("windows", pa.int32()), ("lead", pa.int32()), ("bytes", pa.binary())]))


def row_key() -> Column:
    """Names a row by its content, so that texts and spans of repeated ids stay apart."""
    return F.xxhash64("doc_id", "text")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(row, spans array<struct<a, b>>): byte ranges of each text that are covered by repeated windows."""
    bound_batches(docs.sparkSession)
    work = WorkFolder(docs.sparkSession, "repeats")
    keyed = docs.select(row_key().alias("row"), "text").filter(F.octet_length("text") >= MIN_BYTES)
    found = work.keep(keyed.mapInArrow(_segment_rows, SEGMENT), "segments")
    often = found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")
    shared = work.keep(found.join(often, "anchor"), "shared")
    work.drop("segments")
    kinds = shared.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), F.min(F.struct("row", "start", "windows", "lead")).alias("at"))
    variants = kinds.groupBy("anchor").agg(F.count("*").alias("variants"))
    kinds = work.keep(kinds.join(variants, "anchor").select("anchor", "segment", "copies", "variants", "at.row", "at.start", "at.windows", "at.lead"), "kinds")
    alone = kinds.filter("variants = 1").select("anchor", "segment", F.array(F.struct(F.lit(0).alias("first"), (F.col("windows") - 1).alias("last"))).alias("runs"))
    wanted = (kinds.filter("variants > 1").groupBy("row")
              .agg(F.collect_list(F.struct("anchor", "segment", "copies", "variants", "start", "windows", "lead")).alias("wanted")))
    pieces = work.keep(keyed.join(wanted, "row").dropDuplicates(["row"]).select("text", "wanted").mapInArrow(
        _segment_bytes, "anchor long, segment long, copies long, variants long, start int, windows int, lead int, bytes binary"), "pieces")
    indexed = (pieces.filter(F.col("variants") <= MOST_SEGMENTS).repartition("anchor").sortWithinPartitions("anchor")
               .mapInArrow(_index, "anchor long, segment long, first int, last int")
               .select("anchor", "segment", F.array(F.struct("first", "last")).alias("runs")))
    blocks = (pieces.filter(F.col("variants") > MOST_SEGMENTS)
              .mapInArrow(_blocks, "anchor long, segment long, copies long, first int, bytes binary").withColumn("block", F.xxhash64("bytes")))
    covered = work.keep(alone.unionByName(indexed).unionByName(_repeated_in_blocks(blocks))
                        .groupBy("anchor", "segment").agg(F.flatten(F.collect_list("runs")).alias("runs")), "covered")
    spans = F.transform("runs", lambda r: F.struct((F.col("start") + r["first"]).alias("a"), (F.col("start") + r["last"] + MIN_BYTES).alias("b")))
    return (shared.join(covered, ["anchor", "segment"]).select("row", spans.alias("spans"))
            .groupBy("row").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def _cut(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for whole in released(batches):
        for first, end in row_blocks(flat_text(whole.column("text"))[1], CUT_BYTES):
            batch = whole.slice(first, end - first)
            out: dict[str, list] = {c: [] for c in RESULTS}
            spans = batch.column("spans")
            for k, text in enumerate(batch.column("text")):
                data = np.frombuffer(text.as_buffer() if text.is_valid else b"", np.uint8)
                runs, kept = 0, data.tobytes()
                if spans[k].is_valid:
                    depth = np.zeros(len(data) + 1, np.int32)
                    for edge, step in (("a", 1), ("b", -1)):
                        np.add.at(depth, spans[k].values.field(edge).to_numpy(), step)
                    gone = np.cumsum(depth, dtype=np.int32)[:-1] > 0
                    runs = int((gone & ~np.append(False, gone[:-1])).sum())
                    kept = data[~gone].tobytes()
                for c, x in zip(out, (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept.decode("utf-8", "ignore"))):
                    out[c].append(x)
            yield pa.RecordBatch.from_arrays([*map(batch.column, columns), *(pa.array(out[c], pa.string() if c.startswith("kept") else pa.int64()) for c in out)],
                                             [*columns, *out])


def remove_repeats(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Every text without the bytes that lie in a window occurring elsewhere too.

    Returns the columns in ``keep``, n_bytes, n_removed, n_spans (removed runs), kept_sha256 (of
    the remaining bytes) and kept (the remaining text, without characters that a
    cut has broken). A window is ``MIN_BYTES`` bytes of UTF-8 within one text; it
    repeats if it starts at another place of the corpus, the same text included,
    and all its places go. Null texts count as empty; every row gives one row.
    Columns to keep whose names clash with the results' can be given within a struct.
    """
    rows = (docs.select(*dict.fromkeys([*keep, "text"]), row_key().alias("text_row"))
            .join(repeated_spans(docs).withColumnRenamed("row", "text_row"), "text_row", "left"))
    schema = StructType([*docs.select(*keep).schema.fields, *(StructField(c, StringType() if c.startswith("kept") else LongType()) for c in RESULTS)])
    return rows.select(*dict.fromkeys([*keep, "text"]), "spans").mapInArrow(lambda batches: _cut(batches, list(keep)), schema)
