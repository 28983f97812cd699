"""Passages that occur more than once, found by grouping suffixes that begin alike.

Two suffixes of the corpus that agree in their first ``length`` bytes are a
repeated passage; how they compare further on does not matter. So suffixes are
never put in the order of their bytes. They are grouped in steps, and a suffix
leaves as soon as it stands alone:

* First by seed: of the short byte strings in the first ``length`` bytes of a
  suffix, the one with the least hash. Equal suffixes have equal seeds at equal
  distances, and many neighbouring suffixes share one, so one row stands for
  all of them.
* Then by everything that the suffixes of one seed read. Where it is equal, all
  of them are repeated.
* Only the rest is compared suffix by suffix, by hashes of the first ``length``
  bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewrank.llm.components import stored
from viewrank.llm.textarrays import Texts, chunks, hash_spans, mix, powers, runs

LENGTH = 200
SEED = 32
# Different surroundings of one seed that a task compares; the suffixes of a seed with more are dealt to several.
SEED_KINDS = 2000
_PLACE = np.uint64(0xFFFFFFFF)


class Suffixes:
    """The suffixes of some texts that are at least ``length`` bytes long, in runs with the same seed."""

    def __init__(self, texts: list[bytes], length: int):
        self.texts = t = Texts(texts)
        self.prefix = t.prefix_hashes()
        n, seed = len(t.data), min(SEED, length)
        self.at = self.begin = self.end = np.zeros(0, np.int64)
        if n >= length:
            span = np.arange(n - seed + 1)
            least = (hash_spans(self.prefix, span, span + seed) & ~_PLACE) | span.astype(np.uint64)
            # The least of every length - seed + 1 neighbours, from leasts of 2, 4, 8 and so on.
            width, wanted = 1, length - seed + 1
            while 2 * width <= wanted:
                least = np.minimum(least[: len(least) - width], least[width:])
                width *= 2
            if width < wanted:
                least = np.minimum(least[: len(least) - (wanted - width)], least[wanted - width :])
            whole = np.zeros(len(least) + 1, np.int64)
            long_enough = t.lengths >= length
            np.add.at(whole, t.starts[long_enough], 1)
            np.add.at(whole, t.ends[long_enough] - length + 1, -1)
            start = np.flatnonzero(np.cumsum(whole[:-1]) > 0)
            place = (least[start] & _PLACE).astype(np.int64)
            first = np.flatnonzero(np.append(True, (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1))) if len(start) else start
            self.at, self.begin = place[first], start[first]
            self.end = start[np.append(first[1:], len(start)) - 1] if len(start) else start
        self.seeds = hash_spans(self.prefix, self.at, self.at + seed)
        # What a run of suffixes reads, and where its seed stands in it.
        self.reads = mix(hash_spans(self.prefix, self.begin, self.end + length) + (self.at - self.begin).astype(np.uint64))
        self.owner = np.searchsorted(t.starts, self.begin, side="right") - 1


def _depth_hashes(prefix: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    return mix((prefix[start + length] - prefix[start]) * powers(len(prefix))[1][start])


def _seed_rows(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            s = Suffixes(texts, length)
            key = batch.column(0).to_numpy()[s.owner] if len(s.owner) else np.zeros(0, np.int64)
            place = (s.at - s.texts.starts[s.owner]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(s.seeds.view(np.int64)), pa.array(s.reads.view(np.int64)), pa.array(key), pa.array(place)], names=["seed", "reads", "key", "place"])

    return docs.select("key", "text").mapInArrow(rows, "seed long, reads long, key long, place int")


def _surroundings(rows: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """What each kind of run reads, dealt to cells in which equal suffixes meet.

    ``rows`` has one example of each kind, how often it occurs, and how many
    kinds share its seed. A seed with few kinds is a cell, and its runs travel
    as bytes. The suffixes of other seeds are dealt to several cells by their
    hashes, and travel as hashes with their places in the run.
    """
    parts = F.ceil(F.col("kinds") / SEED_KINDS).cast("int").alias("parts")
    wanted = rows.groupBy("key").agg(F.collect_list(F.struct("place", "n", parts)).alias("wanted"))
    # Equal texts have the same runs, so one of them is read for all.
    one_each = texts.groupBy("key").agg(F.first("text").alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in chunks(batches, "text"):
            s = Suffixes(found, length)
            asked = batch.column(batch.schema.get_field_index("wanted"))
            places, counts, parts = (c.to_numpy() for c in asked.flatten().flatten())
            owner = np.repeat(np.arange(len(found)), asked.value_lengths().to_numpy())
            run = np.searchsorted(s.at, s.texts.starts[owner] + places)
            few = parts == 1
            data, whole = s.texts.data.tobytes(), run[few]
            yield pa.RecordBatch.from_arrays([
                pa.array(s.seeds[whole].view(np.int64)),
                pa.array(s.seeds[whole].view(np.int64)),
                pa.array(s.reads[whole].view(np.int64)),
                pa.array(counts[few]),
                pa.array((s.at - s.begin)[whole]),
                pa.array([data[a : b + length] for a, b in zip(s.begin[whole].tolist(), s.end[whole].tolist())], pa.binary()),
                pa.nulls(len(whole), pa.binary()),
            ], names=names)
            # One row for each run and each cell that some of its suffixes are dealt to.
            many = run[~few]
            sizes = s.end[many] - s.begin[many] + 1
            hashes = _depth_hashes(s.prefix, runs(s.begin[many], sizes), length)
            offsets = runs(np.zeros(len(many), np.int64), sizes).astype(np.int32)
            holder = np.repeat(np.arange(len(many)), sizes)
            cell = hashes % parts[~few][holder].astype(np.uint64)
            order = np.lexsort((cell, holder))
            cell, holder = cell[order], holder[order]
            first = np.flatnonzero(np.append(True, (cell[1:] != cell[:-1]) | (holder[1:] != holder[:-1]))) if len(cell) else order
            bounds = np.append(first, len(cell)).tolist()
            cut = lambda values: pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())
            mine = many[holder[first]]
            yield pa.RecordBatch.from_arrays([
                pa.array(mix(s.seeds[mine] + cell[first] + np.uint64(1)).view(np.int64)),
                pa.array(s.seeds[mine].view(np.int64)),
                pa.array(s.reads[mine].view(np.int64)),
                pa.array(counts[~few][holder[first]]),
                pa.nulls(len(first), pa.int64()),
                cut(hashes[order]),
                cut(offsets[order]),
            ], names=names)

    names = ["cell", "seed", "reads", "n", "before", "bytes", "offsets"]
    return one_each.join(wanted, "key").mapInArrow(read, "cell long, seed long, reads long, n long, before long, bytes binary, offsets binary")


def _sort_fully(rows: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Per kind of run that shares its seed but not all it reads: which of its suffixes are repeated.

    A kind whose suffixes are dealt to several cells may have a row for each.
    """

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Rows come in the order of their cells; the last cell of a batch may go on in the next one.
        held = []
        for batch in batches:
            cells = batch.column(0).to_numpy()
            last = int(np.flatnonzero(np.append(True, cells[1:] != cells[:-1]))[-1]) if len(cells) else 0
            if last:
                yield from sort_cells([*held, batch.slice(0, last)])
                held = []
            if len(cells):
                held.append(batch.slice(last))
        if held:
            yield from sort_cells(held)

    def sort_cells(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        whole = table.column("offsets").is_null()
        for part, sort_part in ((table.filter(whole), sort_runs), (table.filter(pc.invert(whole)), sort_hashes)):
            if part.num_rows:
                yield sort_part(part.combine_chunks())

    def sort_hashes(table: pa.Table) -> pa.RecordBatch:
        hashes, offsets = (np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("bytes", np.uint64), ("offsets", np.int32)))
        sizes = pc.binary_length(table.column("bytes")).to_numpy() // 8
        _, kind = np.unique(hashes, return_inverse=True)
        again = np.bincount(kind, weights=np.repeat(table.column("n").to_numpy(), sizes))[kind] > 1
        first = np.cumsum(sizes) - sizes
        found = np.flatnonzero(np.add.reduceat(again.astype(np.int64), first) > 0)
        bits = []
        for a, b in zip(first[found].tolist(), (first + sizes)[found].tolist()):
            marks = np.zeros(offsets[b - 1] + 1, bool)
            marks[offsets[a:b][again[a:b]]] = True
            bits.append(np.packbits(marks).tobytes())
        return verdicts(table, found, bits)

    def sort_runs(table: pa.Table) -> pa.RecordBatch:
        t = Texts(table.column("bytes").to_pylist())
        prefix, before, count = t.prefix_hashes(), table.column("before").to_numpy(), table.column("n").to_numpy()
        sizes = t.lengths - length + 1
        owner = np.repeat(np.arange(t.count), sizes)
        again = np.zeros(len(owner), bool)
        first = np.cumsum(sizes) - sizes
        # Equal suffixes have their seed at the same distance, so each distance is sorted alone.
        for distance in range(length):
            mine = np.flatnonzero((before >= distance) & (before - distance < sizes))
            if len(mine):
                offset = before[mine] - distance
                _, kind = np.unique(_depth_hashes(prefix, t.starts[mine] + offset, length), return_inverse=True)
                again[first[mine] + offset] = np.bincount(kind, weights=count[mine])[kind] > 1
        found = np.flatnonzero(np.add.reduceat(again.astype(np.int64), first) > 0)
        bits = [np.packbits(again[first[i] : first[i] + sizes[i]]).tobytes() for i in found.tolist()]
        return verdicts(table, found, bits)

    def verdicts(table: pa.Table, found: np.ndarray, bits: list[bytes]) -> pa.RecordBatch:
        seed, reads = (pa.array(table.column(c).to_numpy()[found]) for c in ("seed", "reads"))
        return pa.RecordBatch.from_arrays([seed, reads, pa.array(bits, pa.binary())], names=["seed", "reads", "again"])

    dealt = _surroundings(rows, texts, length)
    return dealt.repartition("cell").sortWithinPartitions("cell").mapInArrow(sort, "seed long, reads long, again binary")


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where texts hold repeated suffixes: key and a list of places of seeds with their repeated suffixes.

    ``docs`` has key, a number that equal texts share, and text.
    """
    seeds = _seed_rows(docs, length)
    kinds = seeds.groupBy("seed", "reads").agg(F.count("*").alias("n"), F.min(F.struct("key", "place")).alias("example"))
    met = kinds.groupBy("seed").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1")
    known = stored(kinds.join(met, "seed"), "repeats")
    sorted_fully = _sort_fully(known.where("kinds > 1").select("seed", "reads", "n", "kinds", "example.*"), docs.select("key", "text"), length)
    # Runs that read the same bytes elsewhere are repeated as a whole.
    verdict = known.where("n > 1").select("seed", "reads", F.lit(None).cast("binary").alias("again"))
    partly = sorted_fully.join(known.where("n = 1 and kinds > 1").select("seed", "reads"), ["seed", "reads"])
    verdict = stored(verdict.unionAll(partly), "verdicts")
    found = seeds.join(verdict, ["seed", "reads"]).select("key", "place", "again").distinct()
    return found.groupBy("key").agg(F.collect_list(F.struct("place", "again")).alias("found"))


def _covered(s: Suffixes, places: np.ndarray, again: list[bytes | None], length: int) -> np.ndarray:
    """Which bytes lie in the first ``length`` bytes of a repeated suffix."""
    edges = np.zeros(len(s.texts.data) + 1, np.int64)
    run = np.searchsorted(s.at, places)
    whole = np.array([a is None for a in again], bool)
    np.add.at(edges, s.begin[run[whole]], 1)
    np.add.at(edges, s.end[run[whole]] + length, -1)
    for r, bits in zip(run[~whole].tolist(), (a for a in again if a is not None)):
        start = s.begin[r] + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))
        np.add.at(edges, start, 1)
        np.add.at(edges, start + length, -1)
    return np.cumsum(edges[:-1]) > 0


SPANS = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts anywhere else.

    All occurrences go, the first one too, and all are judged on the texts as
    they come in; passages do not reach across documents. Returns the columns
    of ``docs`` with the text that remains (a character that lost some of its
    bytes goes as a whole), and n_bytes, n_removed, n_spans (maximal removed
    runs) and the SHA-256 of the remaining bytes, which replace columns of
    those names, in any case.

    A null text stays null and counts as empty. Repeated rows repeat each
    other, so they lose all text of ``length`` bytes or more. An empty table
    gives no rows.
    """
    names = {part.split()[0] for part in SPANS.split(", ")}
    columns = [c for c in docs.columns if c != "text" and c.lower() not in names]
    keyed = docs.select(*columns, F.xxhash64("text").alias("__key"), "text")
    found = repeated_spans(keyed.select(F.col("__key").alias("key"), "text"), length).select(F.col("key").alias("__found_key"), F.col("found").alias("__found"))
    joined = keyed.join(found, F.col("__key") == F.col("__found_key"), "left").select(*columns, "__found", "text")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            s = Suffixes(texts, length)
            lists = batch.column(len(columns))
            place, again = lists.flatten().flatten()
            counts = lists.value_lengths().fill_null(0).to_numpy()
            starts = np.repeat(s.texts.starts, counts)
            gone = _covered(s, starts + place.to_numpy(), again.to_pylist(), length)
            kept, removed, spans = [], [], []
            for a, b in zip(s.texts.starts.tolist(), s.texts.ends.tolist()):
                here = gone[a:b]
                removed.append(int(here.sum()))
                spans.append(int(np.count_nonzero(here[1:] & ~here[:-1])) + int(len(here) > 0 and here[0]))
                kept.append(s.texts.data[a:b][~here].tobytes())
            text = pa.array([k.decode("utf-8", "ignore") for k in kept], pa.string(), mask=batch.column(len(columns) + 1).is_null().to_numpy(False))
            yield pa.RecordBatch.from_arrays([
                *batch.columns[: len(columns)], text, pa.array(s.texts.lengths), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
            ], names=[*columns, "text", *[part.split()[0] for part in SPANS.split(", ")]])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in keyed.schema.fields[: len(columns)]]
    cleaned = joined.mapInArrow(remove, ", ".join([*fields, "text string", SPANS]))
    return cleaned.select(*[c for c in docs.columns if c.lower() not in names], *[part.split()[0] for part in SPANS.split(", ")])
