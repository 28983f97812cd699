"""Documents linked by the Jaccard similarity of their word shingles.

The join is exact. Each set's tokens are dealt into slots by their hash, more
slots than two similar sets can differ in, so some slot of such sets is equal.
Documents that have an equal slot form families; those too large for one task
are split by their rarest tokens. Within a family, similar
documents stand together in small groups, and a token-group matrix tells how
many tokens of a document occur anywhere in a group. Only groups where that
bound allows a link are opened and compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewrank.llm.components import components, stored
from viewrank.llm.textarrays import Texts, chunks, hash_spans, join_hashes, mix, release_memory, runs

SHINGLE = 4
MIN_PERCENT = 85

# Tokens known as frequent; they only decide which equal slots count as a meeting.
FREQUENT_TOKENS = 1 << 16
FREQUENT_IN_CHUNK = 3
# Documents in a group of the matrix, and tokens that a task compares at once.
GROUP = 16
CELL_TOKENS = 1_000_000

# Slots for each token that the largest linked sets of a size class may differ in; sizes double from class to class.
SLOT_SPARE = 1.25
# Uncommon tokens that an equal slot should hold, if the set has enough such slots.
SLOT_UNCOMMON = 3
# Below this size or percentage, slots may by chance be too few, and single tokens stand in for them.
SMALL_SET = 256
SURE_PERCENT = 75
# Slots whose hashes one task compares, and slots that are gathered before they are cut into ranges.
RANGE_SLOTS = 1_000_000
GATHERED_SLOTS = 250_000


def shingle_sets(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of each text, ascending, in one array, and where each text's begin."""
    t = Texts(texts)
    starts, ends, first = t.words()
    words = hash_spans(t.prefix_hashes(fold_case=True), starts, ends)
    joined = join_hashes(words, size)
    short = {n: join_hashes(words, n) for n in range(1, size)}
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        n = b - a
        sets.append(np.unique(joined[a : b - size + 1]) if n >= size else short[n][a : a + 1] if n else joined[:0])
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    return np.concatenate(sets) if sets else joined[:0], np.append(0, np.cumsum(lengths))


def set_ids(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A number for each set that only depends on its tokens."""
    total = np.zeros(len(tokens) + 1, np.uint64)
    np.cumsum(mix(tokens), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _needed(size: np.ndarray, percent: int) -> np.ndarray:
    """How many tokens a set of this size shares at least with any set it links to."""
    return -(-percent * size // 100)


def _most_different(size: np.ndarray, percent: int) -> np.ndarray:
    """How many tokens are at most in only one of two linked sets, the larger of which has this size."""
    return 2 * size * (100 - percent) // (100 + percent)


def _profiles(docs: DataFrame, size: int) -> DataFrame:
    """Per document its set, and besides, tokens that are frequent in a part of the table."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "set_id", "token", "in_texts"]
        for batch, texts in chunks(batches, "text"):
            tokens, first = shingle_sets(texts, size)
            n, none = len(texts), pa.nulls(len(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first)), pa.array(set_ids(tokens, first)), none, none], names=names)
            different, count = np.unique(tokens, return_counts=True)
            often = count >= FREQUENT_IN_CHUNK
            none = pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([none, none, none, pa.array(different[often].view(np.int64)), pa.array(count[often])], names=names)

    return docs.select("doc_id", "text").mapInArrow(profile, "doc_id long, n_shingles long, set_id long, token long, in_texts long")


def set_slots(tokens: np.ndarray, first: np.ndarray, percent: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash of each slot of each set, the number of its set, and whether a meeting there counts.

    Of two sets that link, the larger has at most ``most`` tokens in or out of
    the other. If it has more slots than that which count, one of them is the
    same in both. So a set counts the slots with the most uncommon tokens,
    as long as there are enough, and every set shows all of its slots. A set
    also shows its slots as a member of the next size class, if a set there may
    be its larger partner.
    """
    sizes = np.diff(first)
    most = _most_different(sizes, percent)
    level = np.frexp(np.maximum(sizes, 1).astype(float))[1] - 1
    partner_above = 100 * sizes >= percent * (2 << level)
    partners = 100 * sizes >= percent * (sizes + 1)  # smaller sets only link to equal ones
    keys, owners, counts = [], [], []
    for up in (0, 1):
        chosen = np.flatnonzero((sizes > 0) & partners & (partner_above if up else True))
        if not len(chosen):
            continue
        n = sizes[chosen]
        token = tokens[runs(first[:-1][chosen], n)]
        uncommon = ~common[runs(first[:-1][chosen], n)]
        owner = np.repeat(chosen, n)
        cls = (level[chosen] + up).astype(np.int64)
        slots = np.maximum((SLOT_SPARE * _most_different(2 << cls, percent)).astype(np.int64), 2)
        slot = (token % np.repeat(slots, n).astype(np.uint64)).astype(np.int64)
        place = owner * (int(slots.max()) + 1) + slot
        order = np.argsort(place, kind="stable")
        place = place[order]
        begins = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        slot_owner = owner[order][begins]
        level_of = np.zeros(len(sizes), np.uint64)
        level_of[chosen] = cls
        keys.append(mix(np.add.reduceat(mix(token[order]), begins) + level_of[slot_owner]))
        owners.append(slot_owner)
        held = np.add.reduceat(uncommon[order].astype(np.int64), begins)
        count = np.zeros(len(begins), bool)
        if not up:
            undecided = most > 0
            for least in range(SLOT_UNCOMMON, -1, -1):
                enough = np.bincount(slot_owner[held >= least], minlength=len(sizes)) > most
                count |= (held >= least) & (enough & undecided)[slot_owner]
                undecided &= ~enough
            missed = undecided
        counts.append(count)
        if up:
            continue
        # Two linked sets share a token among the first few of each in any one order.
        small = np.flatnonzero(partners & (sizes > 0) & ((sizes < SMALL_SET) | (percent < SURE_PERCENT)))
        wanted = sizes[small] - _needed(sizes[small], percent) + 1
        keys.append(mix(tokens[runs(first[:-1][small], wanted)]))
        owners.append(np.repeat(small, wanted))
        counts.append(missed[owners[-1]])
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, bool)
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(counts)


def _stars(keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort equal keys together; per row its place, and the smallest id that counts at its key, if any does."""
    order = np.lexsort((ids, ~counts, keys))
    keys, ids, counts = keys[order], ids[order], counts[order]
    begins = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
    head = np.maximum.accumulate(np.where(begins, np.arange(len(keys)), 0)) if len(keys) else order
    return order, ids[head], counts[head]


def _meetings(docs: DataFrame, size: int, percent: int, frequent: np.ndarray, ranges: int) -> DataFrame:
    """Links from each set to the smallest set that has an equal slot.

    Slots travel packed, one row for each hash range and each few megabytes of
    text. Sets that meet there are linked at once, and one of them stands for all.
    """
    frequent = np.sort(frequent)
    edges = np.array([(k << 64) // ranges for k in range(1, ranges)], np.uint64)

    def slots_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens, first = shingle_sets(texts, size)
        common = np.zeros(len(tokens), bool)
        if len(frequent):
            common = frequent[np.minimum(np.searchsorted(frequent, tokens), len(frequent) - 1)] == tokens
        keys, owner, counts = set_slots(tokens, first, percent, common)
        return keys, set_ids(tokens, first)[owner], counts

    def cut(gathered: list[tuple[np.ndarray, np.ndarray, np.ndarray]], number: int) -> pa.RecordBatch:
        keys, ids, counts = (np.concatenate(x) for x in zip(*gathered))
        order, star, met = _stars(keys, ids, counts)
        keys, ids, counts = keys[order], ids[order], counts[order]
        links = np.unique(np.stack([ids, star], axis=1)[met & (ids != star)], axis=0)
        begins = np.append(True, keys[1:] != keys[:-1]) if len(keys) else np.zeros(0, bool)
        sent = begins | ~met
        keys, ids, counts = keys[sent], ids[sent], counts[sent]
        bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        filled = bounds[1:] > bounds[:-1]
        # Links may go to any range; they take one that has a row anyway.
        holder = np.flatnonzero(filled)[number % filled.sum()] if filled.any() else 0
        parts = np.flatnonzero(filled).tolist()
        packed = [pa.array([values[bounds[r] : bounds[r + 1]].tobytes() for r in parts], pa.binary()) for values in (keys, ids, counts)]
        held = pa.array([links.tobytes() if r == holder else b"" for r in parts], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(parts, pa.int64()), *packed, held], names=["part", "keys", "ids", "counts", "links"])

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered, held, number = [], 0, 0
        for _, texts in chunks(batches, "text"):
            gathered.append(slots_of(texts))
            held += len(gathered[-1][0])
            if held >= GATHERED_SLOTS:
                yield cut(gathered, number)
                gathered, held, number = [], 0, number + 1
        if gathered:
            yield cut(gathered, number)

    def meet(table: pa.Table) -> pa.Table:
        release_memory()
        keys, ids, counts, links = (
            np.frombuffer(b"".join(table.column(c).to_pylist()), kind) for c, kind in (("keys", np.uint64), ("ids", np.int64), ("counts", bool), ("links", np.int64))
        )
        order, star, met = _stars(keys, ids, counts)
        pairs = np.stack([ids[order], star], axis=1)[met]
        pairs = np.unique(np.concatenate([pairs[pairs[:, 0] != pairs[:, 1]], links.reshape(-1, 2)]), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    shown = docs.select("text").mapInArrow(show, "part long, keys binary, ids binary, counts binary, links binary")
    return shown.groupBy("part").applyInArrow(meet, "a long, b long")


def _large(members: DataFrame) -> DataFrame:
    """The families that one task can't hold; each has many sets, so they are few."""
    return members.groupBy("family").agg(F.sum("n_shingles").alias("tokens")).where(F.col("tokens") > CELL_TOKENS).select("family")


def _split_up(spark: SparkSession, members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Split the families that are too large for one task by their rarest tokens.

    Many texts with a phrase in common join families that hardly any two of
    them are similar in. A set only links to others if these hold enough of its
    tokens, and two linked sets share one among the first few of each, with
    the rarest first. Sets without such a partner leave, the others form new
    families. ``docs`` has the texts of all members.
    """

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            tokens, first = shingle_sets(texts, size)
            sizes = np.diff(first)
            owner = np.repeat(batch.column(0).to_numpy(), sizes)
            columns = [pa.array(owner), pa.array(np.repeat(sizes, sizes)), pa.array(tokens.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "n", "token"])

    large = F.broadcast(_large(members))
    chosen = members.join(large, "family")
    texts = docs.join(chosen.select("doc_id", "set_id").hint("merge"), "doc_id").select("set_id", "text")
    tokens = texts.mapInArrow(listed, "set_id long, n long, token long")
    shared = tokens.withColumn("held", F.count("*").over(Window.partitionBy("token"))).where("held > 1")
    of_set = Window.partitionBy("set_id")
    placed = shared.withColumn("place", F.row_number().over(of_set.orderBy("held", "token"))).withColumn("n_shared", F.count("*").over(of_set))
    leading = placed.where(F.expr(f"place <= n_shared - ({percent} * n + 99) div 100 + 1"))
    met = leading.select("set_id", F.min("set_id").over(Window.partitionBy("token")).alias("least"))
    found = components(spark, met).select(F.col("node").alias("set_id"), F.col("component").alias("family"))
    return members.join(large, "family", "left_anti").unionByName(chosen.drop("family").join(found, "set_id"))


def _cells(members: DataFrame) -> DataFrame:
    """Deal families to cells that a task can hold: small ones together, large ones as pairs of parts.

    ``members`` has family and n_shingles; adds cell, and part and other, the
    two parts that meet in the cell.
    """
    sizes = members.groupBy("family").agg(F.sum("n_shingles").alias("tokens"))
    total = sizes.agg(F.sum("tokens")).first()[0] or 0
    shared_cells = F.lit(2 * (total // CELL_TOKENS) + 1)
    parts = F.ceil(F.col("tokens") * 2 / CELL_TOKENS).cast("long")
    dealt = members.join(sizes, "family").withColumn("parts", F.when(F.col("tokens") <= CELL_TOKENS, F.lit(1)).otherwise(parts))
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    dealt = dealt.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    low, high = F.least("part", "other"), F.greatest("part", "other")
    cell = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), shared_cells)).otherwise(F.xxhash64("family", low, high))
    return dealt.select("doc_id", "set_id", "family", "part", "other", cell.alias("cell"))


def linked_pairs(sets: list[np.ndarray], group: np.ndarray, side: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between sets, enough of them to connect all that are connected.

    Sets with the same ``group`` number stand together; where ``side`` has two
    values, only sets of different sides are compared. Sets already connected
    are not compared again.
    """
    order = np.lexsort((np.array([s[0] if len(s) else 0 for s in sets], np.uint64), group))
    sizes = np.fromiter((len(sets[i]) for i in order), np.int64, len(order))
    first = np.append(0, np.cumsum(sizes))
    kinds, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    side, two_sides = side[order], len(np.unique(side)) > 1
    n_groups = -(-len(order) // GROUP)
    owner = np.repeat(np.arange(len(order)), sizes) // GROUP

    # The matrix: for each token, the groups in whose union it occurs.
    entries = np.unique(tokens.astype(np.int64) * n_groups + owner)
    row_first = np.searchsorted(entries, np.arange(len(kinds) + 1) * n_groups)
    entry_group = entries % n_groups

    root = np.arange(len(order))
    present = np.zeros(len(kinds), bool)
    needed = _needed(sizes, percent)
    links = []
    for q in range(len(order)):
        mine = tokens[first[q] : first[q + 1]]
        bound = np.bincount(entry_group[runs(row_first[mine], row_first[mine + 1] - row_first[mine])], minlength=n_groups)
        present[mine] = True
        for g in np.flatnonzero(bound[: q // GROUP + 1] >= needed[q]).tolist():
            a, b = g * GROUP, min((g + 1) * GROUP, q)
            if a >= b or (root[a:b] == root[q]).all():
                continue
            common = np.add.reduceat(present[tokens[first[a] : first[b]]].astype(np.int64), first[a:b] - first[a])
            near = 100 * common >= percent * (sizes[q] + sizes[a:b] - common)
            if two_sides:
                near &= side[a:b] != side[q]
            for d in (a + np.flatnonzero(near)).tolist():
                if root[d] != root[q]:
                    links.append((int(order[q]), int(order[d])))
                    root[root == root[d]] = root[q]
        present[mine] = False
    return links


def _links(cells: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Compare the members of each cell."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, "text"):
            tokens, first = shingle_sets(texts, size)
            data = [tokens[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(data, pa.binary())], names=["cell", "set_id", "family", "part", "other", "tokens"])

    def compare(table: pa.Table) -> pa.Table:
        release_memory()
        ids, part, other, family = (table.column(c).to_numpy() for c in ("set_id", "part", "other", "family"))
        # A part met by itself is compared within; otherwise with the other part only.
        _, one = np.unique(ids, return_index=True)
        held = [np.frombuffer(table.column("tokens")[int(i)].as_buffer(), np.uint64) for i in one]
        side = np.where(part[one] == other[one], 0, np.where(part[one] < other[one], 1, 2))
        links = linked_pairs(held, family[one], side, percent)
        a, b = (np.array([ids[one[x[k]]] for x in links], np.int64) for k in (0, 1))
        return pa.table({"a": a, "b": b})

    # The cells grow with the corpus, so they are never broadcast.
    texts = docs.select("doc_id", "text").join(cells.hint("merge"), "doc_id").select("cell", "set_id", "family", "part", "other", "text")
    found = texts.mapInArrow(sets, "cell long, set_id long, family long, part long, other long, tokens binary")
    return found.groupBy("cell").applyInArrow(compare, "a long, b long")


def similar_documents(spark: SparkSession, docs: DataFrame, size: int = SHINGLE, percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or through others.

    A shingle is ``size`` words in a row, with A-Z lower-cased; a text with
    fewer words is one shingle. Two documents link when their sets' Jaccard
    similarity is at least ``percent`` hundredths. Per document: doc_id,
    n_shingles, and component_id, the smallest doc_id it can reach by links.

    Null and empty texts have no shingles and link with nothing. Equal texts
    count once until the end, so groups of copies cost no more than one. An
    empty table gives no rows; columns other than doc_id and text are not read.
    """
    profiles = stored(_profiles(docs, size), "profiles")
    top = profiles.where("token is not null").groupBy("token").agg(F.sum("in_texts").alias("n")).orderBy(F.desc("n"), "token").limit(FREQUENT_TOKENS)
    frequent = np.array([r.token for r in top.select("token").collect()], np.int64).view(np.uint64)
    sets = profiles.where("token is null").select("doc_id", "n_shingles", "set_id")

    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    # Sets show about three slots for each token they may differ in.
    ranges = 3 * _most_different(total, percent) // RANGE_SLOTS + 1
    families = components(spark, _meetings(docs, size, percent, frequent, ranges))
    one_each = sets.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"))
    members = stored(one_each.join(families.select(F.col("node").alias("set_id"), F.col("component").alias("family")), "set_id"), "members")
    if not _large(members).isEmpty():
        docs = stored(docs.select("doc_id", "text").join(members.select("doc_id").hint("merge"), "doc_id", "left_semi"), "texts")
        members = stored(_split_up(spark, members, docs, size, percent), "members")
    linked = components(spark, _links(_cells(members), docs, size, percent))

    group = F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("group")
    grouped = sets.join(linked.withColumnRenamed("node", "set_id"), "set_id", "left").select("doc_id", "n_shingles", group)
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(smallest, "group", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))
