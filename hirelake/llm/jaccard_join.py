"""Near-duplicate texts: an exact join on the Jaccard similarity of word shingles.

Parity-sketch join.  Each distinct shingle is hashed to 64 bits.  A sketch holds
one parity bit per hash value: a shingle flips its bit, so two sketches differ in
at most as many bits as their sets have shingles that are not shared.  Two sets
similar enough can only differ in so many shingles for their sizes; cut into more
parts than that, they must agree on some part.

1. Within a band of set sizes every text is keyed by the XOR of the hashes in each
   part.  Texts that share a key meet in a group.
2. In a group, sizes and the Hamming distance of the sketches drop most pairs.
   The rest are candidates, of which only a spanning forest leaves the task.
3. The candidates' connected components are small clusters.  Their texts are
   fetched (a fixed-size filter keeps all others out of the shuffle), and every
   pair within a cluster is compared by its whole shingle sets.

No pair above the threshold is lost.  Equal shingle sets count as one node from
the start, and groups above ``BLOCK`` members are compared block by block in
separate tasks, so copies are never expanded into pairs of rows.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hirelake.llm.common import read, text_of, written, written_once
from hirelake.llm.components import connected_components
from hirelake.llm.exact_dedup import hit_cells, with_hit_flag

#: Members of a group or cluster compared in one task.
BLOCK = 2000
#: Each band's largest set size over its smallest.
BAND = 1.6

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.arange(256, dtype=np.uint8)
_LETTERS[65:91] += 32


def _mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits."""
    x = (x ^ _U(salt & 0xFFFFFFFFFFFFFFFF)) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


_CODES = _mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, as far as needed so far."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            n = 1 << n.bit_length()
            grow = lambda base: np.cumprod(np.r_[_U(1), np.full(n - 1, base, np.uint64)])
            cls.up, cls.down = grow(_U(_BASE)), grow(_U(pow(_BASE, -1, 1 << 64)))
        return cls.up, cls.down


def coded_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word of an UTF-8 text, A-Z in lower case, and the byte at which each starts."""
    raw = _LETTERS[np.frombuffer(text, np.uint8)]
    inside = np.r_[False, (raw != 32) & ((raw < 9) | (raw > 13)), False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    up, down = _Powers.of(len(raw) + 1)
    total = np.r_[_U(0), np.cumsum(_CODES[raw] * up[:len(raw)])]
    return _mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64)), start


def word_codes(text: str | None) -> np.ndarray:
    """A 64-bit hash for each word of the text in order, A-Z in lower case; the same in every task."""
    return coded_words((text or "").encode("utf-8", "surrogatepass"))[0]


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words.

    A text with fewer words is one run; without words the set is empty."""
    word = word_codes(text)
    if not len(word):
        return word
    n = min(words, len(word))
    run = np.zeros(len(word) - n + 1, np.uint64)
    for i in range(n):
        run = run * _U(_BASE) + word[i:len(word) - n + 1 + i]
    return np.unique(_mix(run, n))


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One parity bit per hash value, at least as many bits as shingles.

    Lengths are powers of two, and a sketch folds to a shorter one by XOR of its halves."""
    words = 1 << max(0, math.ceil(math.log2(max(1, len(shingles)) / 64)))
    bit = _mix(shingles, 1) % _U(64 * words)
    odd = np.bincount(bit.astype(np.int64), minlength=64 * words) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.uint64)


class Threshold:
    """Similarity of at least ``percent`` / 100, in whole numbers.

    Below 100 / ``BAND`` a partner could lie two size bands up, where no key meets it."""

    def __init__(self, percent: int):
        if not 100 / BAND <= percent <= 100:
            raise ValueError(f"percent must be from {math.ceil(100 / BAND)} to 100, not {percent}")
        self.percent = percent

    def most_apart(self, sizes):
        """The most shingles two sets of these sizes together can have unshared."""
        return (100 - self.percent) * sizes // (100 + self.percent)

    def band(self, size: int) -> int:
        return int(math.log(size) / math.log(BAND) + 1e-9)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Keys of which any two similar but different sets share one.

        A set is keyed in its own band and, where a larger partner may lie in the
        next, in that one too.  Besides the parts that may differ there are some
        spare ones, as parts without shingles say nothing.  A set with more empty
        parts than spares is also keyed by triples of those."""
        size, found = len(shingles), []
        own = self.band(size) if size else 0
        for band in (own, own + 1):
            lowest, largest = math.ceil(BAND ** band - 1e-6), math.ceil(BAND ** (band + 1))
            if not size or band > own and 100 * size < self.percent * lowest:
                break
            apart = self.most_apart(2 * largest)
            if not apart:
                continue
            parts = apart + 1
            for _ in range(5):  # spares for as many empty parts as the smallest set of the band can expect
                void = parts * math.exp(-self.percent / 100 * lowest / parts)
                spare = 2 + math.ceil(void + 4 * math.sqrt(void))
                parts = apart + 1 + spare
            part = ((shingles >> _U(32)) * _U(parts)) >> _U(32)  # the set is sorted, so parts are runs
            first = np.flatnonzero(np.r_[True, part[1:] != part[:-1]])
            value = np.bitwise_xor.reduceat(_mix(shingles, 2), first)
            found.append(_mix(value + part[first] * _U(_BASE), band + 3))
            if parts - len(first) > spare:
                empty = np.setdiff1d(np.arange(parts), part[first].astype(np.int64)).tolist()
                codes = [a << 42 | b << 21 | c for a, b, c in itertools.combinations(empty, 3)]
                found.append(_mix(np.array(codes, np.uint64), -band - 1))
        return np.concatenate([np.zeros(0, np.uint64), *found])

    def similar(self, shared, a, b):
        return 100 * shared >= self.percent * (a + b - shared)


def whole_groups(batches, keys: int) -> Iterator[pa.Table]:
    """Sorted batches cut anew so that rows equal in the first ``keys`` columns stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for i in range(keys):
            column = batch.column(i).to_numpy(zero_copy_only=False)
            changed[1:] |= column[1:] != column[:-1]
            changed[0] |= bool(held) and held[-1].column(i)[-1].as_py() != column[0]
        cuts = np.flatnonzero(changed)
        if len(cuts):
            if held or cuts[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, cuts[-1])]).combine_chunks()
            held = []
            batch = batch.slice(cuts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def _starts(table: pa.Table, keys: int) -> np.ndarray:
    """Where each group of a table from ``whole_groups`` starts, and the end."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for i in range(keys):
        column = table.column(i).to_numpy()
        new[1:] |= column[1:] != column[:-1]
    return np.r_[np.flatnonzero(new), table.num_rows]


def _forest(n: int, linked) -> np.ndarray:
    """For each of ``n`` members the first one it is connected to; ``linked(i)`` gives i's partners."""
    root = np.arange(n)
    for i in range(n):
        partners = linked(i)
        if len(partners):
            roots = np.unique(np.r_[root[i], root[partners]])
            if len(roots) > 1:
                root[np.isin(root, roots)] = roots[0]
    return root


def _shared_counts(sets: list[np.ndarray]):
    """A function of i giving how many shingles set i shares with each set."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    begin = np.r_[0, np.cumsum(np.bincount(shingle))]
    cuts = np.r_[0, np.cumsum([len(s) for s in sets])]

    def shared(i):
        own = shingle[cuts[i]:cuts[i + 1]]
        sizes = begin[own + 1] - begin[own]
        ends = np.cumsum(sizes)
        at = np.repeat(begin[own] - ends + sizes, sizes) + np.arange(ends[-1])
        return np.bincount(holders[at], minlength=len(sets))

    return shared


def _in_blocks(rows: DataFrame, group: str, members: str, node: str) -> DataFrame:
    """Send each row to the tasks that compare its block with itself and with each other block."""
    return (rows.withColumn("blocks", F.ceil(F.col(members) / BLOCK))
            .withColumn("block", F.pmod(F.xxhash64(node), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .withColumn("side", F.col("block") == F.col("low"))
            .repartition(group, "low", "high").sortWithinPartitions(group, "low", "high", node))


def _sketched(docs: DataFrame, id_col: str, text_col: str, words: int, limit: Threshold) -> DataFrame:
    """(id, text_md5, n_shingles, node, sketch, keys) for each row; node identifies the shingle set.

    Keys stand only at the first row of a set in each task."""
    rows = docs.select(F.col(id_col).alias("id"), F.md5(text_of(text_col)).alias("text_md5"), text_of(text_col).alias("text"))
    schema = (rows.select("id", "text_md5").schema.add("n_shingles", "long").add("node", "long")
              .add("sketch", "binary").add("keys", ArrayType(LongType())))

    def run(batches):
        seen = set()
        for batch in batches:
            sizes, nodes, sketches, keys = [], [], [], []
            for text in batch.column(2):
                shingles = shingle_set(text.as_py(), words)
                node = int(_mix(np.array([np.bitwise_xor.reduce(shingles), shingles.sum(dtype=np.uint64)]), 5).sum(dtype=np.uint64)
                           .astype(np.int64)) if len(shingles) else None
                new = node is not None and node not in seen
                seen.add(node)
                sizes.append(len(shingles))
                nodes.append(node)
                sketches.append(parity_sketch(shingles).tobytes() if new else None)
                keys.append(limit.keys(shingles).view(np.int64) if new else np.zeros(0, np.int64))
            offsets = np.r_[0, np.cumsum([len(k) for k in keys])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sketches, pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(keys), pa.int64()))], names=schema.names)

    return rows.mapInArrow(run, schema)


def _meetings(sketched: DataFrame) -> DataFrame:
    """(meeting, node, members): nodes that share a key.  Keys shared by the same nodes make one meeting."""
    keyed = sketched.select(F.explode("keys").alias("key"), "node").repartition("key").sortWithinPartitions("key", "node")

    def run(batches):
        for table in whole_groups(batches, 1):
            key, node = table.column(0).to_numpy(), table.column(1).to_numpy()
            once = np.r_[True, (key[1:] != key[:-1]) | (node[1:] != node[:-1])]
            key, node = key[once], node[once]
            start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
            members = np.diff(np.r_[start, len(key)])
            meeting = np.add.reduceat(_mix(node.view(np.uint64), 7), start)
            many = np.repeat(members > 1, members)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(meeting, members)[many].view(np.int64)), pa.array(node[many]),
                 pa.array(np.repeat(members, members)[many].astype(np.int64))], names=["meeting", "node", "members"])

    return keyed.mapInArrow(run, "meeting long, node long, members long").distinct()


def _candidate_links(meetings: DataFrame, nodes: DataFrame, limit: Threshold) -> DataFrame:
    """(a, b): a spanning forest of the pairs in each meeting that sizes and sketches allow."""
    rows = _in_blocks(meetings.join(nodes, "node"), "meeting", "members", "node").select(
        "meeting", "low", "high", "node", "side", "n_shingles", "sketch")

    def run(batches):
        for table in whole_groups(batches, 3):
            node, side, size = (table.column(i).to_numpy() for i in (3, 4, 5))
            low, high = table.column(1).to_numpy(), table.column(2).to_numpy()
            raw = table.column(6).to_pylist()
            cuts, out = _starts(table, 3), []
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if b - a < 2:
                    continue
                sketches = [np.frombuffer(s, np.uint64) for s in raw[a:b]]
                least = min(map(len, sketches))
                bits = np.array([np.bitwise_xor.reduce(s.reshape(-1, least), axis=0) for s in sketches])
                own, half, across = size[a:b], side[a:b], low[a] != high[a]

                def linked(i):
                    apart = np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1)
                    near = apart <= limit.most_apart(own[i + 1:] + own[i])
                    near &= limit.similar(np.minimum(own[i + 1:], own[i]), own[i + 1:], own[i])
                    if across:
                        near &= half[i + 1:] != half[i]
                    return np.flatnonzero(near) + i + 1

                root = _forest(b - a, linked)
                joined = np.flatnonzero(root != np.arange(b - a))
                out.append(np.stack([node[a:b][root[joined]], node[a:b][joined]]))
            if out:
                pairs = np.concatenate(out, axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["a", "b"])

    return rows.mapInArrow(run, "a long, b long").distinct()


def _compared(clusters: DataFrame, words: int, limit: Threshold) -> DataFrame:
    """(node, root, links) from whole texts: who is connected within each task, and each node's similar rows."""
    rows = _in_blocks(clusters, "cluster", "members", "node").select("cluster", "low", "high", "node", "side", "copies", "text")

    def run(batches):
        for table in whole_groups(batches, 3):
            low, high, node, side, copies = (table.column(i).to_numpy() for i in range(1, 6))
            cuts = _starts(table, 3)
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                sets = [shingle_set(text.as_py(), words) for text in table.column(6).slice(a, b - a)]
                size, shared = np.array([len(s) for s in sets]), _shared_counts(sets)
                half, across = side[a:b], low[a] != high[a]
                links = np.zeros(b - a, np.int64)

                def linked(i):
                    near = limit.similar(shared(i), size, size[i])
                    near[i] = False
                    if across:
                        near &= half != half[i]
                    links[i] = copies[a:b][near].sum()
                    return np.flatnonzero(near)

                root = _forest(b - a, linked)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(node[a:b]), pa.array(node[a:b][root]), pa.array(links)], names=["node", "root", "links"])

    return rows.mapInArrow(run, "node long, root long, links long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """One row per input row with its group of near duplicates.

    Two rows link when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` / 100 or more; groups are the connected components.
    Returns ``id_col``, n_shingles, component_id (the smallest id in the group) and
    n_links (rows this one links with).  Null, empty and blank texts have no
    shingles and link with nothing; repeated rows link with each other.
    """
    limit = Threshold(percent)
    keyed, remove_keys = written_once(_sketched(docs, id_col, text_col, words, limit), "sketches")
    meetings = written(_meetings(keyed), "meetings")
    sketched = written(keyed.drop("keys"), "shingle-rows")
    remove_keys()
    nodes = written(sketched.filter("node is not null").groupBy("node").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("copies"), F.min("text_md5").alias("text_md5"),
        F.max("sketch").alias("sketch")), "shingle-sets")
    links = _candidate_links(meetings, nodes.select("node", "n_shingles", "sketch"), limit)
    clustered = connected_components(links)
    clusters = written(clustered.join(clustered.groupBy("component").agg(F.count("*").alias("members")), "component")
                       .join(nodes.select("node", "copies", "text_md5"), "node")
                       .withColumnRenamed("component", "cluster"), "clusters")

    texts = docs.select(text_of(text_col).alias("text")).withColumn("text_md5", F.md5("text"))
    wanted = with_hit_flag(texts, "text_md5", hit_cells(clusters, "text_md5", 1), "wanted").filter("wanted")
    fetched = clusters.join(wanted.groupBy("text_md5").agg(F.first("text").alias("text")), "text_md5")
    compared = written(_compared(fetched, words, limit), "compared")

    groups = connected_components(compared.select(F.col("root").alias("a"), F.col("node").alias("b")))
    named = nodes.select("node", "copies").join(groups, "node", "left").join(
        compared.groupBy("node").agg(F.sum("links").alias("links")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    rows = sketched.select("id", "n_shingles", "node")
    smallest = rows.filter("node is not null").groupBy("node").agg(F.min("id").alias("id"))
    named = written(named, "groups")
    first = named.join(smallest, "node").groupBy("component").agg(F.min("id").alias("component_id"))
    by_node = written(named.join(first, "component").select("node", "component_id", "n_links"), "group-ids")
    return rows.join(by_node, "node", "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id",
                         text_col: str = "text", row: Column | None = None) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest id.

    ``row`` tells every two rows apart and stays the same when ``docs`` is read again,
    such as the place of a row in a stored table.  Without it the rows are written once
    more with numbers of their own.  So rows that repeat an id or lack one are told
    apart; those without an id stay only where no other row of the group has one.
    Rows that a fixed-size filter of the dropped ones doesn't know pass without a
    shuffle."""
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    numbered = (docs.select(whole, row.cast("string").alias("row")) if row is not None else
                written(docs.select(whole, F.monotonically_increasing_id().cast("string").alias("row")), "numbered-rows"))
    id_ = F.col("doc").getField(id_col)
    named = F.struct(id_.isNull().alias("unknown"), id_.alias("id"), F.col("row"))
    groups = near_duplicates(numbered.select(named.alias("id"), F.col("doc").getField(text_col).alias("text")), words, percent, "id")
    dropped = written(groups.filter(F.col("id.row") != F.col("component_id.row"))
                      .select(F.md5("id.row").alias("digest")), "near-copies")
    rows = numbered.select("doc", F.md5("row").alias("digest"))
    flagged = with_hit_flag(rows, "digest", hit_cells(dropped, "digest", 1), "maybe_dropped")
    kept = flagged.filter("maybe_dropped").join(dropped.select("digest"), "digest", "left_anti")
    return flagged.filter(~F.col("maybe_dropped")).select("doc").unionByName(kept.select("doc")).select("doc.*")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all stored documents: four-word shingles, similarity of 0.85 or more."""
    return near_duplicates(read(spark, folder, "documents"), words=4, percent=85)
