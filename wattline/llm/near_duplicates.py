"""Near duplicates: an exact Jaccard join on word shingles with adaptive prefixes.

Texts are sets of 64-bit hashes of five words. In one order for all sets, rare
shingles first, two sets that overlap enough share at least l of their first
n - least overlap + l shingles, for any l. Each set picks its own l by the
number of candidates its prefix is likely to meet. The least overlap depends on
both sizes, so each shingle also carries its place in the order: what stands
too late for the other set's size makes no pair.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from wattline.llm.batches import CHUNK_BYTES, chunks
from wattline.llm.components import connected
from wattline.llm.frames import column, kept, packed, unpacked

WORDS = 5
#: Two sets link if 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Frequencies are kept for this many of the most frequent shingles; all others count as rare.
FREQUENT = 1 << 20
CELLS_SHIFT = np.uint64(64 - 22)
#: Shingles that a task counts together.
COUNTED = 1 << 21
MOST_SHARED = 8
#: Cost of checking a candidate, in prefix shingles.
CHECK_COST = 4
FILTER_BITS = 1 << 24
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)


class WordHashes(dict):
    """A 64-bit hash for each word met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_HASHES = WordHashes()


def shingles(text: bytes | None) -> np.ndarray:
    """The text's distinct shingles in order; one for all words if they are fewer than five."""
    words = np.fromiter(map(_HASHES.__getitem__, (text or b"").lower().split()), np.uint64)
    n = min(len(words), WORDS)
    if not n:
        return words
    mixed = sum((words[i:len(words) - n + 1 + i] * _ODD[i] for i in range(n)), start=np.uint64(n))
    mixed = (mixed ^ mixed >> np.uint64(31)) * _ODD[1]
    return np.unique(mixed ^ mixed >> np.uint64(29))


def set_hash(own: np.ndarray) -> int | None:
    """One number for equal sets, null for the empty one."""
    return xxhash.xxh3_64_intdigest(own.tobytes()) - (1 << 63) if len(own) else None


def measured(docs: DataFrame, text: str, keep: list[str] | None) -> DataFrame:
    """One pass over the texts: a row for each document (`row`, `size` of its
    set, `node`, the set's hash, `text_hash` and `parity`) and rows of
    shingles that a task met more than twice (`shingle`, `n`).
    """
    rows = docs.select(F.struct(*[column(c) for c in keep or docs.columns]).alias("row"), column(text).cast("binary").alias("text"))

    def measure(batches):
        own, held = [], 0
        for part in _ended(chunks(batches, CHUNK_BYTES)):
            if part is not None:
                texts = part.column("text").to_pylist()
                sets = [shingles(t) for t in texts]
                own += sets
                held += sum(map(len, sets))
                yield _table(part.column("row"), [len(x) for x in sets], [set_hash(x) for x in sets],
                             [text_hash(t) for t in texts], [parity(x) for x in sets], [None] * len(sets), [None] * len(sets))
            if own and (held > COUNTED or part is None):
                every, own, held = np.concatenate(own), [], 0
                every.sort()
                # Only what equals its second neighbour occurs more than twice.
                found, n = np.unique(every[2:][every[2:] == every[:-2]], return_counts=True)
                n += 2
                none = [None] * len(n)
                yield _table(pa.nulls(len(n), kind), none, none, none, none, found.view(np.int64), n)

    kind = to_arrow_type(rows.schema["row"].dataType)
    return kept(rows.mapInArrow(measure, f"row {rows.schema['row'].dataType.simpleString()}, size long, node long, "
                                         "text_hash long, parity binary, shingle long, n long"))


def _table(row, *columns) -> pa.RecordBatch:
    names, types = ["size", "node", "text_hash", "parity", "shingle", "n"], [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 2
    return pa.RecordBatch.from_arrays([row, *map(pa.array, columns, types)], names=["row", *names])


def text_hash(text: bytes | None) -> int:
    return xxhash.xxh3_64_intdigest(text or b"") - (1 << 63)


def parity(own: np.ndarray) -> bytes:
    """For each cell whether the set has an odd number of shingles in it.

    Two sets differ in at least as many shingles as their parities in bits.
    There are two to four cells a shingle, a power of two and at least 64.
    """
    cells = max(64, 2 << max(0, len(own) - 1).bit_length())
    return np.packbits(np.bincount((own & np.uint64(cells - 1)).view(np.int64), minlength=cells) & 1).tobytes()


def odd_cells(one: list[bytes], other: list[bytes]) -> np.ndarray:
    """In how many cells the parities of each pair differ; the longer one is folded to the other's length."""
    sizes = np.array([[*map(len, one)], [*map(len, other)]], np.int64).reshape(2, -1)
    found = np.zeros(len(one), np.int64)
    for lengths in np.unique(sizes, axis=1).T:
        here = np.flatnonzero((sizes == lengths[:, None]).all(0))
        x, y = (np.frombuffer(b"".join([side[i] for i in here]), np.uint64).reshape(len(here), -1, min(lengths) >> 3)
                for side in (one, other))
        found[here] = np.bitwise_count(np.bitwise_xor.reduce(x, 1) ^ np.bitwise_xor.reduce(y, 1)).sum(1, dtype=np.int64)
    return found


def frequencies(measured: DataFrame) -> np.ndarray:
    """Estimated document frequencies, in cells by the shingle's upper bits.

    They only decide the order of shingles, so a wrong one can cost time but
    no links.
    """
    counts = measured.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
    most = counts.orderBy(F.desc("n")).limit(FREQUENT).toArrow()
    cells = np.zeros(1 << 22, np.int64)
    np.maximum.at(cells, most["shingle"].to_numpy().view(np.uint64) >> CELLS_SHIFT, np.minimum(most["n"].to_numpy(), 32767))
    return cells.astype(np.int16)


def _ended(parts):
    """The parts, then None."""
    yield from parts
    yield None


def prefix(own: np.ndarray, cells: np.ndarray) -> tuple[int, np.ndarray]:
    """The shared shingles l to ask for, and the set's prefix for it."""
    frequency = cells[own >> CELLS_SHIFT].astype(np.int64)
    order = np.sort(frequency << 48 | (own & np.uint64((1 << 48) - 1)).view(np.int64))
    least = -(-SIMILAR * len(own) // 100)
    shared = np.arange(1, min(MOST_SHARED, least) + 1)
    length = len(own) - least + shared
    met = np.cumsum(order[:length[-1]] >> 48)[length - 1]
    best = (length + CHECK_COST * met / shared).argmin()
    return int(shared[best]), order[:length[best]]


def may_share(x: str, y: str, shared: str) -> Column:
    """Whether two sets that hold a shingle at these places may link by it.

    Similar sets share at least `shared` of the shingles that come this early
    in both, whatever number that is.
    """
    sizes = f"({x}.size + {y}.size)"
    early = [f"{SIMILAR} * {sizes} <= {100 + SIMILAR} * ({z}.size - {z}.place + {shared} - 1)" for z in (x, y)]
    return F.expr(" and ".join([f"100 * least({x}.size, {y}.size) >= {SIMILAR} * greatest({x}.size, {y}.size)", *early]))


def share_enough(pairs: DataFrame, postings: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) of nodes that share as many early shingles as the smaller `shared` of the two asks for."""
    prefixes = postings.groupBy("own.node").agg(F.first("own.size").alias("size"), F.first("own.shared").alias("shared"),
                                                F.collect_list(F.struct("shingle", "own.place")).alias("prefix"))
    for end in "ab":
        pairs = pairs.join(prefixes.select(F.col("node").alias(end), F.struct("size", "shared", "prefix").alias(f"of_{end}")), end)
    early = [f"""transform(filter({z}.prefix, s -> {SIMILAR} * (of_a.size + of_b.size) <= {100 + SIMILAR} *
                 ({z}.size - s.place + least(of_a.shared, of_b.shared) - 1)), s -> s.shingle)""" for z in ("of_a", "of_b")]
    return pairs.where(f"size(array_intersect({early[0]}, {early[1]})) >= least(of_a.shared, of_b.shared)").select("a", "b")


def checked(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """Those of the pairs (a, b) of set hashes whose sets are similar enough.

    Parities exclude nearly all others; only texts whose sets still
    stand in a pair are moved, one for each set. A bit filter of fixed size
    finds them.
    """
    for end in "ab":
        pairs = pairs.join(nodes.select(*[F.col(c).alias(f"{c}_{end}") for c in ("node", "size", "text_hash", "parity")])
                           .withColumnRenamed(f"node_{end}", end), end)

    def may_link(batches):
        for batch in batches:
            odd = odd_cells(*[batch.column(f"parity_{end}").to_pylist() for end in "ab"])
            total = batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy()
            # At the least similarity, the sets differ in (100 - SIMILAR) / (100 + SIMILAR) of their sizes' sum.
            good = odd * (100 + SIMILAR) <= total * (100 - SIMILAR)
            yield batch.select(["a", "b", "text_hash_a", "text_hash_b"]).filter(pa.array(good))

    pairs = kept(pairs.mapInArrow(may_link, "a long, b long, text_hash_a long, text_hash_b long"))
    ends = pairs.select(F.explode(F.array("text_hash_a", "text_hash_b")).alias("text_hash")).distinct()
    words = ends.select(F.pmod("text_hash", F.lit(FILTER_BITS)).alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(at & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS >> 6, np.uint64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def chosen(batches):
        for part in chunks(batches, CHUNK_BYTES):
            found = {text_hash(t): t for t in part.column("text").to_pylist()}
            found = {h: t for h, t in found.items()
                     if int(shared.value[h % FILTER_BITS >> 6]) >> (h % FILTER_BITS & 63) & 1}
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int64()), pa.array(found.values(), pa.binary())], names=["text_hash", "own"])

    def compare(batches):
        latest = lru_cache(8)(shingles)  # pairs come sorted by their first text
        for batch in batches:
            good = []
            for x, y in zip(batch.column("own_a"), batch.column("own_b"), strict=True):
                x, y = latest(x.as_py()), shingles(y.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                good.append(100 * both >= SIMILAR * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(good, pa.bool_()))

    every = (docs.select(column(text).cast("binary").alias("text")).mapInArrow(chosen, "text_hash long, own binary")
             .join(ends, "text_hash", "left_semi").dropDuplicates(["text_hash"]))
    for end in "ba":
        pairs = pairs.join(every.select(*[F.col(c).alias(f"{c}_{end}") for c in every.columns]), f"text_hash_{end}")
    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: list[str] | None = None) -> DataFrame:
    """Add `n_shingles`, `component_id`, the smallest id among all documents
    that links of similar texts lead to, the document itself included, and
    `group`, a number for the same group that does not need ids.

    No link between different texts is lost, and a group of copies makes no
    pairs of all its members: equal sets are one node; nodes that share a
    prefix shingle are first held against the most central of them; then only
    nodes of different components that share enough of their prefixes are
    compared, until every such pair has been.

    A text with fewer than five words is one shingle. A null or empty text, or
    one without words, has none and links with nothing. Repeated rows and ids
    are kept; null ids give no component id. Columns of the new names are
    replaced.
    """
    every = measured(docs, text, keep)
    rows = every.where("row is not null").select("row", "size", "node")
    nodes = kept(every.where("node is not null").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("size", "text_hash", "parity")]))
    cells = docs.sparkSession.sparkContext.broadcast(frequencies(every))

    def prefixes(batches):
        for part in chunks(batches, CHUNK_BYTES):
            found = {}
            for t in part.column("text").to_pylist():
                own = shingles(t)
                if len(own):
                    found[set_hash(own)] = len(own), *prefix(own, cells.value)
            length = np.array([len(p) for _, _, p in found.values()], np.int64)
            each = [np.repeat(np.array(v, np.int64), length) for v in
                    ([*found], [size for size, _, _ in found.values()], [n for _, n, _ in found.values()])]
            place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*[p for _, _, p in found.values()], np.zeros(0, np.int64)]), pa.int64()),
                 pa.array(place, pa.int32()), pa.array(each[0]), *[pa.array(v, pa.int32()) for v in each[1:]]], names=["shingle", "place", "node", "size", "shared"])

    postings = docs.select(column(text).cast("binary").alias("text")).mapInArrow(
        prefixes, "shingle long, place int, node long, size int, shared int")
    of_shingle = Window.partitionBy("shingle")
    met = (postings.withColumn("lowest", F.min("node").over(of_shingle)).withColumn("highest", F.max("node").over(of_shingle))
           .where("lowest != highest").drop("lowest", "highest").distinct())
    # Where a text and its edited copies meet, the text has fewest rare shingles, so the common ones come earliest in it.
    own = F.struct("place", "node", "size", "shared")
    alike = Window.partitionBy("shingle", F.floor(F.log2("size")))
    met = kept(met.select("shingle", own.alias("own"), F.min(own).over(alike).alias("centre")))

    # Pairs that this count leaves out come up again below, unless other links join them.
    node, other = F.col("own.node"), F.col("centre.node")
    close = kept(met.where(node != other).where(may_share("own", "centre", "least(own.shared, centre.shared)"))
                 .groupBy(F.least(node, other).alias("a"), F.greatest(node, other).alias("b"))
                 .agg(F.count("*").alias("common"), F.min(F.least("own.shared", "centre.shared")).alias("shared"))
                 .where("common >= shared").select("a", "b"))
    first = kept(checked(close, nodes, docs, text))
    placed = (met.select("shingle", "own", F.col("own.node").alias("node")).join(connected(first), "node", "left")
              .select("shingle", "own", F.coalesce("component", "node").alias("component")))
    mixed = placed.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    open_ = placed.join(mixed.select("shingle"), "shingle")
    x, y = (open_.select("shingle", F.col("own").alias(end), F.col("component").alias(f"component_{end}")) for end in "xy")
    # Copies with too many edits of their own to link with the others hold what all have in common too late to share one
    # shingle, though early enough to share several: asking for one first keeps a large group from making all its pairs.
    across = (x.join(y, "shingle").where("component_x < component_y").where(may_share("x", "y", "1"))
              .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()
              .join(close, ["a", "b"], "left_anti"))
    across = share_enough(across, open_)
    whole = connected(first.union(checked(across, nodes, docs, text)))
    joined = rows.join(whole, "node", "left").withColumn("group", F.coalesce("component", "node"))
    lowest = joined.where("group is not null").groupBy("group").agg(F.min(F.col("row").getField(doc_id)).alias("lowest"))
    return unpacked(joined.join(lowest, "group", "left"), n_shingles=F.col("size"),
                    component_id=F.coalesce("lowest", F.col("row").getField(doc_id)), group=F.col("group"))


def one_of_each(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The documents without near duplicates: of each group the one with the
    smallest id stays, once. Texts without words are in no group and stay."""
    row_hash = F.xxhash64(column(doc_id), column(text))
    groups = near_duplicates(docs.select(row_hash.alias("row_hash"), column(doc_id).alias("doc_id"), column(text).alias("text")),
                             keep=["row_hash", "doc_id"]).where("group is not null")
    first = groups.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_hash"))["row_hash"].alias("row_hash"))
    rows = packed(docs, row_hash=row_hash, empty=~F.coalesce(column(text), F.lit("")).rlike(r"[^\x20\x09-\x0D]"))
    once = (rows.where("not empty").join(first.distinct(), "row_hash", "left_semi")
            .withColumn("copy", F.row_number().over(Window.partitionBy("row_hash").orderBy("row_hash"))).where("copy = 1"))
    return unpacked(once.select("row").union(rows.where("empty").select("row")))
