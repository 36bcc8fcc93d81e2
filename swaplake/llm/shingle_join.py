"""Documents whose word n-grams overlap, joined by prefix trees.

A document stands for the set of its distinct ``width``-word shingles.  Two
documents link when the Jaccard similarity of their sets reaches ``percent``
hundredths, and groups are the connected components of these links.

Candidates.  All sets are put in one global order, common shingles last.  Sets
that link share shingles among the first few of each, so sets without such a
partner are done.  The others fall into candidate components, most of them
small, and each is joined on its own.

Join.  The sets of a component form a prefix tree.  A set is matched by walking
down: the overlap up to a branch serves everything below it, and a subtree is
left as soon as the shingles that remain on either side can't make up the
overlap needed.  Subtrees that already belong to the set's own group are left
too, so many copies of one text cost few steps.  Components too large for one
task are cut into blocks and every two blocks are joined, which keeps each task
bounded.

The order only decides how much work there is.  A shingle counts as common when
it recurs within the documents that one task reads together; a shingle held by
*m* of *N* documents recurs so about m * m / N times, which finds all that
would make large groups of unrelated documents.

Words are runs of characters other than ASCII white space, with A-Z
lower-cased.  A text with fewer words than ``width`` has one shingle, the whole
sequence; NULL and empty texts have none and link with nothing.  Every row is a
document of its own, also when its id is NULL or occurs again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swaplake.llm.words import SpanHashes, segments, word_spans
from swaplake.operators.graph import component_links
from swaplake.sources.scratch import stored

WIDTH = 5
PERCENT = 80
#: Shingles that a task reads together when it looks for common ones, and that it joins at once.
TASK_SHINGLES = 4_000_000
#: Entries of the list of common shingles, which every executor holds.
MAX_COMMON = 1_000_000
#: Up to this many sets that share a first shingle are looked at in pairs.
PAIRED_SETS = 16
#: Bits that the magnitude of a shingle's count takes; it stays below half their range, so numbers are positive.
_CLASS_BITS = 6


def shingles(text: str | None, width: int = WIDTH) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``text``."""
    found, carried = [], np.zeros(0, np.uint64)
    for segment in segments((text or "").encode().lower()):
        codes = np.frombuffer(segment, np.uint8)
        words = np.r_[carried, SpanHashes(codes)(*word_spans(codes))]
        n = len(words) - width + 1
        if n > 0:
            found.append(_joined([words[i : i + n] for i in range(width)]))
        carried = words[max(0, n) :]
    if not found and len(carried):
        found = [_joined([carried[i : i + 1] for i in range(len(carried))])]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.uint64)


def _joined(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of word hashes."""
    h = np.full(len(words[0]), len(words), np.uint64)
    for word in words:
        h = (h ^ word) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    return h


def repeated(batches: Iterator[pa.RecordBatch], width: int, at_once: int = TASK_SHINGLES) -> Iterator[pa.RecordBatch]:
    """(shingle, n): shingles in several different documents among those read together."""
    held, size, seen = [], 0, set()

    def counted() -> pa.RecordBatch:
        values, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(values[n > 1].view(np.int64)), pa.array(n[n > 1])], ["shingle", "n"])

    for batch in batches:
        for text in batch.column(0):
            own = shingles(text.as_py(), width)
            digest = xxhash.xxh3_128_digest(own)
            if digest not in seen:
                seen.add(digest)
                held.append(own)
                size += len(own)
            if size > at_once:
                yield counted()
                held, size, seen = [], 0, set()
    if held:
        yield counted()


def common_shingles(texts: DataFrame, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """The most common shingles, at most MAX_COMMON and sorted, and the binary order of magnitude of their counts."""
    found = texts.mapInArrow(lambda batches: repeated(batches, width), "shingle long, n long")
    counts = stored(found.groupBy("shingle").agg(F.sum("n").alias("n")), "common-shingles")
    magnitude = F.least(F.floor(F.log2("n")), F.lit((1 << _CLASS_BITS - 1) - 1)).cast("int")
    sizes = sorted(counts.groupBy(magnitude.alias("m")).count().collect(), reverse=True)
    least, total = 64, 0
    for m, n in sizes:
        if total + n > MAX_COMMON:
            break
        least, total = m, total + n
    rows = counts.where(magnitude >= least).select("shingle", magnitude.alias("m")).toArrow()
    values, classes = (c.to_numpy() for c in rows.columns)
    order = np.argsort(values.view(np.uint64))
    return values.view(np.uint64)[order], classes[order].astype(np.uint64)


def in_order(own: np.ndarray, common: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The set as numbers whose natural order is the global one: common shingles last."""
    own = own.copy()
    magnitude = np.zeros(len(own), np.uint64)
    if len(common):
        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
        magnitude = np.where(common[at] == own, classes[at], magnitude)
    own >>= np.uint64(_CLASS_BITS)
    own |= magnitude << np.uint64(64 - _CLASS_BITS)
    return np.sort(own)


def prefix_size(n, percent: int):
    """How many of the first of ``n`` shingles hold one in common with any set that links."""
    return n - (percent * n + 99) // 100 + 1


class SetColumns:
    """Column functions over texts; the list of common shingles is sent to each executor once."""

    def __init__(self, spark: SparkSession, common: tuple[np.ndarray, np.ndarray], width: int, percent: int):
        sent = spark.sparkContext.broadcast(common)

        def outline(texts: pa.Array) -> pa.Array:
            sizes, digests, prefixes = [], [], []
            for text in texts:
                own = in_order(shingles(text.as_py(), width), *sent.value)
                sizes.append(len(own))
                digests.append(xxhash.xxh3_128_digest(own) if len(own) else None)
                prefixes.append(own[: prefix_size(len(own), percent)].view(np.int64) if len(own) else [])
            columns = [pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))]
            return pa.StructArray.from_arrays(columns, ["n", "digest", "prefix"])

        def whole(texts: pa.Array) -> pa.Array:
            return pa.array((in_order(shingles(t.as_py(), width), *sent.value).tobytes() for t in texts), pa.binary())

        self._outline = F.arrow_udf(outline, "n long, digest binary, prefix array<long>")
        self._whole = F.arrow_udf(whole, "binary")

    def outline(self, text: Column | str) -> Column:
        """Size, digest and first shingles of a text's set."""
        return self._outline(text)

    def whole(self, text: Column | str) -> Column:
        """The set in global order, as packed 64-bit integers."""
        return self._whole(text)


class _Groups:
    """Disjoint sets of the numbers below ``n``."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, a: int) -> int:
        while self.up[a] != a:
            self.up[a] = a = self.up[self.up[a]]
        return a

    def union(self, a: int, b: int) -> bool:
        a, b = self.find(a), self.find(b)
        self.up[max(a, b)] = min(a, b)
        return a != b


class PrefixTree:
    """Distinct sorted integer sets in a prefix tree; nodes are numbered from the root down, branch by branch."""

    def __init__(self, sets: list[np.ndarray]):
        """``sets`` are in lexicographic order."""
        self.sets = sets
        self.parts: list[np.ndarray] = []
        self.parent: list[int] = []
        self.depth: list[int] = []
        self.range: list[tuple[int, int]] = []
        self.after: list[int] = []
        self.lengths: list[tuple[int, int]] = []
        sizes = [len(s) for s in sets]
        todo = [(0, len(sets), 0, -1)]
        while todo:
            lo, hi, start, parent = todo.pop()
            first, last = sets[lo], sets[hi - 1]
            n = min(len(first), len(last))
            apart = np.flatnonzero(first[start:n] != last[start:n])
            end = start + int(apart[0]) if len(apart) else n
            node = len(self.parts)
            self.parts.append(first[start:end])
            self.parent.append(parent)
            self.depth.append(end)
            self.range.append((lo, hi))
            self.lengths.append((min(sizes[lo:hi]), max(sizes[lo:hi])))
            if hi - lo > 1:
                at = lo + (sizes[lo] == end)
                heads = np.array([s[end] for s in sets[at:hi]])
                cuts = [at, *(at + 1 + np.flatnonzero(np.diff(heads))).tolist(), hi]
                todo += [(a, b, end, node) for a, b in zip(cuts[-2::-1], cuts[:0:-1])]
        self.after = [len(self.parts)] * len(self.parts)
        open_nodes: list[int] = []
        for node, (lo, hi) in enumerate(self.range):
            while open_nodes and self.range[open_nodes[-1]][1] <= lo:
                self.after[open_nodes.pop()] = node
            open_nodes.append(node)

    def link(self, percent: int) -> list[tuple[int, int]]:
        """Links that connect all sets which a chain of similar sets connects."""
        groups, links = _Groups(len(self.sets)), []
        nodes = len(self.parts)
        present = np.zeros(1 + max((int(s[-1]) for s in self.sets), default=0), bool)
        overlaps = [0] * nodes
        # A set of each subtree whose sets were all in one group when last looked at, or -1.
        whole = [lo if hi - lo == 1 else -1 for lo, hi in self.range]
        visited, merged = 0, False
        for own, items in enumerate(self.sets):
            present[items] = True
            size, node = len(items), 0
            while node < nodes:
                lo, hi = self.range[node]
                if hi <= own + 1 or (whole[node] >= 0 and groups.find(whole[node]) == groups.find(own)):
                    node = self.after[node]
                    continue
                visited += 1
                part, depth = self.parts[node], self.depth[node]
                overlap = int(np.count_nonzero(present[part]))
                if self.parent[node] >= 0:
                    overlap += overlaps[self.parent[node]]
                left = size - int(np.searchsorted(items, part[-1], "right")) if len(part) else size
                shortest, longest = self.lengths[node]
                best = min(max(depth + left, shortest), longest)
                if (100 + percent) * (overlap + min(left, best - depth)) < percent * (size + best):
                    node = self.after[node]
                    continue
                overlaps[node] = overlap
                if lo > own and len(self.sets[lo]) == depth and (100 + percent) * overlap >= percent * (size + depth):
                    if groups.union(own, lo):
                        links.append((own, lo))
                        merged = True
                node += 1
            present[items] = False
            if merged and visited >= nodes:
                visited, merged = 0, False
                self._look_again(whole, groups)
        return links

    def _look_again(self, whole: list[int], groups: _Groups) -> None:
        for node in range(len(self.parts) - 1, -1, -1):
            lo, hi = self.range[node]
            if whole[node] < 0:
                below, one = node + 1, True
                root = groups.find(lo)
                while one and below < self.after[node]:
                    one = whole[below] >= 0 and groups.find(whole[below]) == root
                    below = self.after[below]
                if one:
                    whole[node] = lo


def _candidates(sets: list[np.ndarray], percent: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The sets as small integers, those in fewest sets first, and labels: only sets of one label can link.

    Here the counts are exact, so this parts many sets that the global order left together.
    """
    sizes = np.array([len(s) for s in sets])
    values, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(values), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(values))
    ranked = [np.sort(s) for s in np.split(rank[places], np.cumsum(sizes)[:-1])]
    heads = [s[: prefix_size(len(s), percent)] for s in ranked]
    owners = np.repeat(np.arange(len(sets)), [len(h) for h in heads])
    items = np.concatenate(heads)
    order = np.lexsort((owners, items))
    items, owners = items[order], owners[order]
    same = np.flatnonzero(items[1:] == items[:-1])
    groups = _Groups(len(sets))
    for a, b in np.unique(np.stack([owners[same], owners[same + 1]], 1), axis=0).tolist():
        groups.union(a, b)
    return ranked, np.array([groups.find(i) for i in range(len(sets))])


def similar_sets(sets: list[np.ndarray], percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links between the numbers of similar sets, enough of them to connect each group."""
    if len(sets) < 2:
        return []
    ranked, labels = _candidates(sets, percent)
    links = []
    order = np.argsort(labels, kind="stable")
    for members in np.split(order, np.flatnonzero(np.diff(labels[order])) + 1):
        if len(members) > 1:
            members = sorted(members.tolist(), key=lambda i: ranked[i].astype(">i8").tobytes())
            own = [ranked[i] for i in members]
            dense = np.unique(np.concatenate(own), return_inverse=True)[1]
            tree = PrefixTree(np.split(dense, np.cumsum([len(s) for s in own])[:-1]))
            links += [(members[a], members[b]) for a, b in tree.link(percent)]
    return links


def _similar_nodes(percent: int):
    def of(block: pa.Table) -> pa.Table:
        """(src, dst) for (node, component, items) of one block."""
        nodes, first = np.unique(block["node"].to_numpy(), return_index=True)
        components = block["component"].to_numpy()[first]
        items = block["items"].combine_chunks() if block["items"].num_chunks != 1 else block["items"].chunk(0)
        found = []
        order = np.argsort(components, kind="stable")
        for members in np.split(order, np.flatnonzero(np.diff(components[order])) + 1):
            sets = [np.frombuffer(items[int(first[i])].as_buffer(), np.uint64) for i in members]
            found += [(nodes[members[a]], nodes[members[b]]) for a, b in similar_sets(sets, percent)]
        src, dst = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"src": src, "dst": dst})

    return of


def candidate_links(points: DataFrame, percent: int) -> DataFrame:
    """(src, dst) that connect all similar sets of (node, n, prefix), and few others.

    Sets that share a first shingle with few others are paired, and a pair goes
    on only if the number of first shingles in common leaves room for the
    overlap needed: beyond the first shingles of one set, at most the rest of it
    can be shared.  Those of a shingle that more sets share are linked to one of
    them unseen, so large groups cost no pairs.
    """
    postings = points.select("node", F.explode("prefix").alias("shingle"))
    shared = postings.groupBy("shingle").agg(F.min("node").alias("first"), F.count("*").alias("sets")).where("sets > 1")
    met = stored(postings.join(shared.hint("merge"), "shingle"), "shared-shingles")
    many = met.where(F.col("sets") > PAIRED_SETS).select(F.col("node").alias("src"), F.col("first").alias("dst")).where("src != dst")
    few = met.where(F.col("sets") <= PAIRED_SETS).groupBy("shingle").agg(F.sort_array(F.collect_list("node")).alias("sets"))
    later = lambda a, i: F.transform(F.slice("sets", i + 2, PAIRED_SETS), lambda b: F.struct(a.alias("src"), b.alias("dst")))
    pairs = few.select(F.explode(F.flatten(F.transform("sets", later))).alias("pair")).groupBy("pair.src", "pair.dst").agg(F.count("*").alias("common"))
    ends = points.select("node", "n", F.element_at("prefix", -1).alias("last"), F.size("prefix").alias("seen"))
    for side in ("src", "dst"):
        pairs = pairs.join(ends.select(F.col("node").alias(side), F.struct("n", "last", "seen").alias(f"{side}_set")), side)
    a, b = F.col("src_set"), F.col("dst_set")
    rest = F.when(a["last"] <= b["last"], a["n"] - a["seen"]).otherwise(b["n"] - b["seen"])
    possible = (100 + percent) * (F.col("common") + rest) >= percent * (a["n"] + b["n"])
    alike = 100 * F.least(a["n"], b["n"]) >= percent * F.greatest(a["n"], b["n"])
    return pairs.where(possible & alike).select("src", "dst").unionByName(many.distinct())


def _blocks(members: DataFrame, task_shingles: int) -> DataFrame:
    """``members`` with the ``block`` in which they are joined; those of a large component get one for every two parts."""
    sizes = members.groupBy("component").agg(F.sum("n").alias("shingles"))
    total = members.agg(F.sum("n")).first()[0] or 0
    blocks = max(4 * total // task_shingles, 4 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = F.ceil(2 * F.col("shingles") / task_shingles).cast("int")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda i: F.struct(F.least(i, part).alias("i"), F.greatest(i, part).alias("j")))
    return (
        members.join(sizes.select("component", parts.alias("parts")), "component")
        .withColumn("pair", F.explode(pairs))
        .withColumn("block", F.pmod(F.xxhash64("component", "pair.i", "pair.j"), F.lit(blocks)))
        .drop("parts", "pair", "n")
    )


def overlap_groups(
    docs: DataFrame,
    *,
    width: int = WIDTH,
    percent: int = PERCENT,
    id_column: str = "doc_id",
    text_column: str = "text",
    task_shingles: int = TASK_SHINGLES,
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``; a component's id is its smallest document id."""
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    columns = SetColumns(docs.sparkSession, common_shingles(docs.select("text"), width), width, percent)
    print_of = [F.xxhash64("text").alias("h0"), F.xxhash64(F.lit(1), "text").alias("h1")]
    marked = stored(
        docs.select(F.monotonically_increasing_id().alias("row"), "id", *print_of, columns.outline("text").alias("set")).select(
            "row", "id", "h0", "h1", "set.*"
        ),
        "outlines",
    )
    key = F.struct(F.col("id").isNull().alias("no_id"), "id", "row")
    distinct = stored(
        marked.where("n > 0").groupBy("digest").agg(F.min(key).alias("least"), F.min("row").alias("node")), "distinct-sets"
    )
    # These joins are never broadcast: both sides grow with the documents, so the plan is the same at every size.
    points = stored(marked.join(distinct.select(F.col("node").alias("row")).hint("merge"), "row", "left_semi"), "points")
    met = component_links(candidate_links(points.select(F.col("row").alias("node"), "n", "prefix"), percent))
    labels = met.select(F.col("a").alias("row"), F.col("b").alias("component"))
    labels = labels.unionByName(met.select(F.col("b").alias("row"), F.col("b").alias("component")).distinct())
    members = stored(points.join(labels, "row").select(F.col("row").alias("node"), "id", "h0", "h1", "n", "component"), "candidates")
    blocks = _blocks(members, task_shingles)
    texts = docs.select("id", "text", *print_of).join(
        blocks.withColumnRenamed("id", "own_id").hint("merge"), ["h0", "h1"]
    ).where(F.col("id").eqNullSafe(F.col("own_id")))
    sets = texts.select("node", "component", "block", columns.whole("text").alias("items"))
    links = sets.groupBy("block").applyInArrow(_similar_nodes(percent), "src long, dst long")
    groups = component_links(links).select(F.col("a").alias("node"), F.col("b").alias("first_node"))
    placed = distinct.join(groups, "node", "left").withColumn("first_node", F.coalesce("first_node", "node"))
    heads = placed.groupBy("first_node").agg(F.min("least").alias("head"))
    heads = placed.join(heads, "first_node").select("digest", F.col("head.id").alias("component_id"), F.lit(True).alias("placed"))
    return marked.join(heads, "digest", "left").select(
        F.col("id").alias("doc_id"),
        F.col("n").alias("n_shingles"),
        F.when(F.col("placed"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    )
