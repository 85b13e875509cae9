"""Near-duplicate texts by a chosen-path similarity join.

Texts are sets of five-word shingles.  Each of several independent trees
branches the texts by minwise tokens: texts that share the chosen token go down
the same branch, which two similar texts do with a probability equal to their
similarity.  Large nodes branch again; small ones are compared exhaustively.
The first trees hold all texts.  Texts that share much with many others, such as
pages built on one template, branch often, and each branching may part two
similar ones; they go through more trees until the stated recall is reached.
These trees branch once, by all their tokens together, so a text that has
thousands of near copies makes one row per tree and not one per branching.

Copies are merged before the search.  In groups of thousands of near copies no
node gets small soon, and comparing all pairs would be quadratic.  There every
member is first compared with the node's most central text; afterwards only
pairs that aren't connected yet are compared.  Nodes that are still large after
the last level compare the members outside their largest component with all
members, in blocks.  All links are confirmed on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeload.llm.tables import small_batches, stored
from tradeload.llm.words import SPACED, Block, blocks, mix

SHINGLE = 5
TREES, LEVELS = 8, 8
LEAF = 64
BLOCK = 256
SHINGLES_AT_ONCE = 1 << 13
TOKENS = TREES * LEVELS
RECALL = 0.99  # of the links between texts that stay in large nodes up to the last level
DEEP = 3  # links that survive so few branchings are found by the first trees

_rng = np.random.default_rng(85)
_PLACES = _rng.integers(1, 2**63, SHINGLE + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_ORDERS = _rng.integers(1, 2**63, (TOKENS, 2), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _token_of(tree: int, level: int) -> int:
    """The token by which a tree branches: each ``TREES`` trees deal all tokens out anew."""
    return int(np.random.default_rng(tree // TREES).permutation(TOKENS)[tree % TREES * LEVELS + level])


def _shingles(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, sorted, and where each text's begin."""
    words, first = block.hashes(), block.first_word
    lengths = np.diff(first)
    counts = np.where(lengths >= SHINGLE, lengths - SHINGLE + 1, np.minimum(lengths, 1))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    at = np.repeat(first[:-1] - bounds[:-1], counts) + np.arange(bounds[-1])
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    total = np.zeros(len(at), np.uint64)
    for i in range(SHINGLE):
        total += padded[at + i] * _PLACES[i]
    for row in np.flatnonzero((lengths > 0) & (lengths < SHINGLE)).tolist():
        own = np.append(words[first[row] : first[row + 1]], np.uint64(lengths[row]))
        total[bounds[row]] = (own * np.append(_PLACES[: lengths[row]], _PLACES[SHINGLE])).sum()
    total = mix(total)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        total[start:end].sort()
    new = np.ones(len(total), dtype=bool)
    new[1:] = total[1:] != total[:-1]
    starts = bounds[:-1]
    new[starts[starts < len(total)]] = True
    return total[new], np.concatenate([[0], np.cumsum(new)])[bounds]


SKETCH = "struct<n_shingles: bigint, class: binary, tokens: binary, marks: binary>"


def _digests(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 128-bit digest of each set; 0 for an empty one."""
    full = np.flatnonzero(np.diff(bounds))
    digest = np.zeros((len(bounds) - 1, 2), np.uint64)
    if len(full):
        starts = bounds[:-1][full]
        digest[full, 0] = np.add.reduceat(sets, starts)
        digest[full, 1] = np.add.reduceat(mix(sets ^ _ORDERS[0, 0]), starts)
    return digest


def _classes(texts: pa.Array) -> pa.Array:
    """The digest that texts with equal sets share."""
    return pa.array([row.tobytes() for b in blocks(texts, SPACED) for row in _digests(*_shingles(b))], pa.binary())


def _sketch(texts: pa.Array) -> pa.Array:
    """Set size, 128-bit digest of the set, its minwise tokens, and one byte of each token.

    These marks are enough to tell which texts may be similar: equal tokens have
    equal marks.
    """
    sizes, digests, tokens, marks = [], [], [], []
    for block in blocks(texts, SPACED):
        sets, bounds = _shingles(block)
        n = np.diff(bounds)
        full = np.flatnonzero(n)
        starts = bounds[:-1][full]
        lowest = np.zeros((block.rows, TOKENS), np.uint32)
        if len(full):
            for i, (flip, spread) in enumerate(_ORDERS):
                lowest[full, i] = np.minimum.reduceat((sets ^ flip) * spread, starts) >> np.uint64(32)
        sizes.append(n)
        digests += [row.tobytes() for row in _digests(sets, bounds)]
        tokens += [row.tobytes() for row in lowest]
        marks += [row.tobytes() for row in lowest.astype(np.uint8)]
    n = pa.array(np.concatenate(sizes) if sizes else [], pa.int64())
    columns = [n, *(pa.array(values, pa.binary()) for values in (digests, tokens, marks))]
    return pa.StructArray.from_arrays(columns, ["n_shingles", "class", "tokens", "marks"])


def _full_sets(texts: pa.Array) -> pa.Array:
    found = []
    for block in blocks(texts, SPACED):
        sets, bounds = _shingles(block)
        found += [sets[a:b].tobytes() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    return pa.array(found, pa.binary())


def _mark_matrix(marks: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(marks), np.uint8).reshape(-1, TOKENS)


def _shared(first: list[np.ndarray], second: list[np.ndarray]) -> np.ndarray:
    """How many shingles each of the first sets has in common with each of the second, as a matrix."""
    shared = np.zeros((len(first), len(second)), np.int64)
    if not shared.size:
        return shared
    sets = first + second
    _, shingle, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    several = found[shingle] > 1
    row, shingle = row[several], (np.cumsum(found > 1) - 1)[shingle[several]]
    for start in range(0, int((found > 1).sum()), SHINGLES_AT_ONCE):
        some = (shingle >= start) & (shingle < start + SHINGLES_AT_ONCE)
        holds = np.zeros((len(sets), SHINGLES_AT_ONCE), bool)
        holds[row[some], shingle[some] - start] = True
        bits = np.packbits(holds, axis=1).view(np.uint64)
        for i in range(len(first)):
            shared[i] += np.bitwise_count(bits[i] & bits[len(first) :]).sum(axis=1, dtype=np.int64)
    return shared


@dataclass(frozen=True)
class Similarity:
    """Sets are similar if they share at least ``percent`` of their union."""

    percent: int

    @cached_property
    def least_agreeing(self) -> int:
        """Similar texts agree in fewer of their minwise tokens at most once in 10,000 times."""
        share, missed = self.percent / 100, 0.0
        for n in range(TOKENS):
            missed += comb(TOKENS, n) * share**n * (1 - share) ** (TOKENS - n)
            if missed > 1e-4:
                return n
        return TOKENS

    @cached_property
    def trees(self) -> int:
        """Trees after which similar texts have shared all branches of one with a probability of ``RECALL``."""
        share = self.percent / 100
        chances = [comb(TOKENS, n) * share**n * (1 - share) ** (TOKENS - n) for n in range(TOKENS + 1)]
        parted = [1 - comb(n, LEVELS) / comb(TOKENS, LEVELS) for n in range(TOKENS + 1)]
        trees = TREES
        while sum(c * p**trees for c, p in zip(chances, parted, strict=True)) > 1 - RECALL:
            trees += 1
        return trees

    def alike(self, a: np.ndarray, b: np.ndarray) -> bool:
        both = np.concatenate([a, b])
        both.sort(kind="stable")
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= self.percent * (len(both) - shared)

    def similar(self, first: pa.Array, second: pa.Array) -> pa.Array:
        pairs = zip(first, second, strict=True)
        found = [self.alike(*(np.frombuffer(s.as_buffer(), np.uint64) for s in pair)) for pair in pairs]
        return pa.array(found, pa.bool_())

    def agreeing(self, first: pa.Array, second: pa.Array) -> pa.Array:
        same = _mark_matrix(first.to_pylist()) == _mark_matrix(second.to_pylist())
        return pa.array(same.sum(axis=1) >= self.least_agreeing, pa.bool_())

    def unconnected_pairs(self, members: pa.Array) -> pa.Array:
        """Pairs of a small node's texts that agree enough and lie in different components."""
        found = []
        for node in members.to_pylist():
            marks = _mark_matrix([m["marks"] for m in node])
            agree = (marks[:, None, :] == marks[None, :, :]).sum(axis=2) >= self.least_agreeing
            found.append(
                [
                    {"a": node[i]["class"], "b": node[j]["class"]}
                    for i, j in zip(*np.nonzero(np.triu(agree, 1)), strict=True)
                    if node[i]["root"] != node[j]["root"]
                ]
            )
        return pa.array(found, pa.list_(pa.struct([("a", pa.binary()), ("b", pa.binary())])))

    def block_links(self, table: pa.Table) -> pa.Table:
        """Links between a block's outsiders and its members; none between texts that others connect already."""
        outside = table["outside"].to_numpy()
        classes, roots = table["class"].to_pylist(), table["root"].to_pylist()
        marks = _mark_matrix(table["marks"].to_pylist())
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in table["set"].combine_chunks()]
        left, right = np.flatnonzero(outside), np.flatnonzero(~outside)
        agreeing = np.zeros((len(left), len(right)), np.int64)
        for row, i in enumerate(left):
            agreeing[row] = (marks[right] == marks[i]).sum(axis=1)
        numbers = {root: n for n, root in enumerate(set(roots))}
        component = np.array([numbers[root] for root in roots])
        candidates = (agreeing >= self.least_agreeing) & (component[left][:, None] != component[right])
        rows, columns = np.flatnonzero(candidates.any(axis=1)), np.flatnonzero(candidates.any(axis=0))
        left, right = left[rows], right[columns]
        agreeing, candidates = agreeing[np.ix_(rows, columns)], candidates[np.ix_(rows, columns)]
        shared, sizes = _shared([sets[i] for i in left], [sets[i] for i in right]), np.array([len(s) for s in sets])
        similar = 100 * shared >= self.percent * (sizes[left][:, None] + sizes[right] - shared)
        firsts, seconds = np.nonzero(candidates & similar)
        order = np.argsort(-agreeing[firsts, seconds], kind="stable")
        parents, links = {}, []

        def top(root: bytes) -> bytes:
            while root in parents:
                root = parents[root]
            return root

        for i, j in zip(left[firsts[order]].tolist(), right[seconds[order]].tolist(), strict=True):
            a, b = top(roots[i]), top(roots[j])
            if a != b:
                parents[a] = b
                links.append({"a": classes[i], "b": classes[j]})
        return pa.Table.from_pylist(links, pa.schema([("a", pa.binary()), ("b", pa.binary())]))


def _branches(classes: DataFrame, trees: range, first: int = 1) -> list[DataFrame]:
    """The nodes of some trees, level by level from ``first`` on: ``path, class, size`` of nodes with company.

    If ``classes`` has ``root``, nodes within one component are left out.  Rows
    carry the tokens by which their tree branches, so no level looks them up.
    """
    own = [c for c in ("class", "root") if c in classes.columns]
    tokens = F.array(*(F.lit(_token_of(tree, level)) for tree in trees for level in range(LEVELS)))

    def token(level: int) -> Column:
        return F.substring("tokens", F.lit(4) * F.get(tokens, (F.col("tree") - trees[0]) * LEVELS + level) + 1, F.lit(4))

    rows = classes.select(*own, "tokens", F.explode(F.sequence(F.lit(trees[0]), F.lit(trees[-1]))).alias("tree"))
    rows = rows.select(*own, "tree", F.concat(*(token(level) for level in range(LEVELS))).alias("chosen"))
    rows = rows.select(*own, F.xxhash64("tree", F.substring("chosen", 1, 4 * first)).alias("path"), "chosen")
    levels = []
    for level in range(first, LEVELS + 1):
        sizes = rows.groupBy("path").agg(F.count("*").alias("size"), F.min(own[-1]).alias("low"), F.max(own[-1]).alias("high"))
        levels.append(stored(rows.join(sizes.where("low <> high").select("path", "size"), "path"), "nodes"))
        large = levels[-1].where(F.col("size") > LEAF)
        if level == LEVELS or large.isEmpty():
            break
        rows = large.select(*own, F.xxhash64("path", F.substring("chosen", 4 * level + 1, 4)).alias("path"), "chosen")
    return [level.select("path", "class", "size") for level in levels]


def _all_nodes(levels: list[DataFrame]) -> DataFrame:
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.union(level)
    return nodes


def connected(links: DataFrame) -> DataFrame:
    """Connected components of ``a, b`` links: ``class, root``, the root being the least class.

    Labels spread to neighbours and then jump along the labels found, so long
    chains take few rounds.  Each round is stored.
    """
    both = stored(links.union(links.select("b", "a")).toDF("class", "neighbour"), "links")
    labels = stored(both.groupBy("class").agg(F.least(F.min("neighbour"), F.col("class")).alias("root")), "labels")
    while True:
        near = both.join(labels.toDF("neighbour", "other"), "neighbour").groupBy("class").agg(F.min("other").alias("other"))
        spread = labels.join(near, "class").select("class", "root", F.least("root", "other").alias("next"))
        target = labels.toDF("next", "far")
        jumped = stored(
            spread.join(target, "next").select("class", "root", F.least("next", "far").alias("next")), "labels"
        )
        labels = jumped.select("class", F.col("next").alias("root"))
        if jumped.where("root <> next").isEmpty():
            return labels


def _full_sets_of(wanted: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``class, set`` of the wanted classes, built anew from a text of each."""
    ids = classes.join(wanted.distinct(), "class", "left_semi").select(F.col("first_id").alias("doc_id"))
    chosen = texts.join(stored(ids, "wanted"), "doc_id", "left_semi")
    sets = chosen.select(F.arrow_udf(_classes, "binary")("text").alias("class"), F.arrow_udf(_full_sets, "binary")("text").alias("set"))
    return stored(sets.dropDuplicates(["class"]), "sets")


def _agreeing(pairs: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """The pairs ``a, b`` whose marks agree enough."""
    for side in ("a", "b"):
        pairs = pairs.join(classes.select(F.col("class").alias(side), F.col("marks").alias(f"{side}_marks")), side)
    return pairs.where(F.arrow_udf(similarity.agreeing, "boolean")("a_marks", "b_marks")).select("a", "b")


def _confirmed(pairs: DataFrame, classes: DataFrame, texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Those of the agreeing pairs ``a, b`` whose full sets are similar."""
    pairs = stored(pairs, "pairs")
    if pairs.isEmpty():
        return pairs
    sets = _full_sets_of(pairs.select("a").union(pairs.select("b")).toDF("class"), texts, classes)
    compared = pairs
    for side in ("a", "b"):
        compared = compared.join(sets.toDF(side, f"{side}_set"), side)
    return stored(compared.where(F.arrow_udf(similarity.similar, "boolean")("a_set", "b_set")).select("a", "b"), "links")


def _split_members(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """The members of nodes with several components: ``path, class, root, outside, size, outsiders``.

    ``outside`` marks the members that aren't in the node's largest component.
    """
    members = nodes.select("path", "class").join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
    counts = members.groupBy("path", "root").agg(F.count("*").alias("n"))
    main = counts.groupBy("path").agg(F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("size"))
    main = main.select("path", F.col("main.root").alias("main"), "size", (F.col("size") - F.col("main.n")).alias("outsiders"))
    members = members.join(main.where("outsiders > 0"), "path")
    return stored(members.withColumn("outside", F.col("root") != F.col("main")).drop("main"), "members")


def _join_large_nodes(
    nodes: DataFrame, roots: DataFrame, central: DataFrame, classes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """``roots`` after all links within ``nodes``, however large these are.

    While many members lie outside their node's largest component, they are
    compared with the most central one of them.  Those left over are compared
    with all members.
    """
    members, before = _split_members(nodes, roots), None
    while True:
        many = members.where(F.col("outside") & (F.col("outsiders") > BLOCK))
        n = many.count()
        if not n or (before and 2 * n > before):
            break
        hubs = many.join(central, "class").groupBy("path").agg(F.max(F.struct("central", "class", "root")).alias("hub"))
        stars = many.join(hubs, "path").where("root <> hub.root").select(F.col("class").alias("a"), F.col("hub.class").alias("b"))
        roots = _joined_roots(roots, _confirmed(_agreeing(stars.distinct(), classes, similarity), classes, texts, similarity))
        members, before = _split_members(nodes, roots), n
    if members.isEmpty():
        return roots

    sets = _full_sets_of(members.select("class"), texts, classes)
    members = members.join(classes.select("class", "marks"), "class").join(sets, "class")

    def dealt(outside: bool) -> DataFrame:
        """Rows of one side, each in its own block and beside all blocks of the other side."""
        own, other = ("outsiders", "size") if outside else ("size", "outsiders")
        number = {c: F.ceil(F.col(c) / BLOCK) for c in (own, other)}
        rows = members.where("outside") if outside else members
        return rows.select(
            "path", "class", "root", "marks", "set", F.lit(outside).alias("outside"),
            F.pmod(F.xxhash64("class"), number[own]).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), number[other] - 1)).alias(other),
        ).select("path", "size", "outsiders", "class", "root", "marks", "set", "outside")

    links = dealt(True).union(dealt(False)).groupBy("path", "size", "outsiders").applyInArrow(lambda table: similarity.block_links(table), "a binary, b binary")
    return _joined_roots(roots, stored(links.distinct(), "links"))


def _joined_roots(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` after more ``a, b`` links between its components or classes outside them.

    Only the roots that the new links touch are searched, not all links again.
    """
    if links.isEmpty():
        return roots
    for side in ("a", "b"):
        links = links.join(roots.toDF(side, "root"), side, "left").withColumn(side, F.coalesce("root", side)).drop("root")
    joined = connected(links.select("a", "b").distinct())
    moved = roots.join(joined.toDF("root", "next"), "root", "left").select("class", F.coalesce("next", "root").alias("root"))
    return moved.union(joined.join(roots, "class", "left_anti").select("class", "root"))


def _join_nodes(
    levels: list[DataFrame], roots: DataFrame, central: DataFrame, classes: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """``roots`` after all links within the small nodes of ``levels`` and the large ones of the last level."""
    leaves = _all_nodes(levels).where(F.col("size") <= LEAF).select("path", "class")
    leaves = leaves.join(classes.select("class", "marks"), "class").join(roots, "class", "left")
    leaves = leaves.withColumn("root", F.coalesce("root", "class"))
    mixed = leaves.groupBy("path").agg(
        F.collect_list(F.struct("class", "root", "marks")).alias("members"),
        F.min("root").alias("low"),
        F.max("root").alias("high"),
    ).where("low <> high")
    pair = "array<struct<a: binary, b: binary>>"
    rest = mixed.select(F.explode(F.arrow_udf(similarity.unconnected_pairs, pair)("members")).alias("pair")).select("pair.*")
    rest = rest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    roots = _joined_roots(roots, _confirmed(rest, classes, texts, similarity))
    return _join_large_nodes(levels[-1].where(F.col("size") > LEAF), roots, central, classes, texts, similarity)


def _roots(documents: DataFrame, classes: DataFrame, similarity: Similarity) -> DataFrame:
    """``class, root`` of every set that is similar to another one."""
    levels = _branches(classes, range(TREES))
    nodes = _all_nodes(levels)
    # Texts with few changes stay in large nodes for longest.
    central = nodes.groupBy("class").agg(F.sum(F.log2("size")).alias("central"), F.collect_list("path").alias("paths"))
    central = stored(central, "central")

    texts = documents.select("doc_id", "text")
    ranked = central.select("class", "central", F.explode("paths").alias("path"))
    central = central.drop("paths")
    hubs = ranked.groupBy("path").agg(F.max(F.struct("central", "class"))["class"].alias("b"))
    stars = nodes.select("path", F.col("class").alias("a")).join(hubs, "path").where("a <> b").select("a", "b").distinct()
    roots = connected(_confirmed(_agreeing(stars, classes, similarity), classes, texts, similarity))
    roots = _join_nodes(levels, roots, central, classes, texts, similarity)
    if len(levels) <= DEEP or similarity.trees == TREES:
        return roots

    roots = stored(roots, "roots")
    deep = levels[DEEP - 1].where(F.col("size") > LEAF).select("class").distinct()
    deep = classes.select("class", "tokens").join(deep, "class", "left_semi").join(roots, "class", "left")
    deep = stored(deep.withColumn("root", F.coalesce("root", "class")), "deep")
    more = _branches(deep, range(TREES, similarity.trees), first=LEVELS)
    return _join_nodes(more, roots, central, classes, texts, similarity)


def _components(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """``doc_id, n_shingles, class, root`` of every document; texts without words have no root."""
    sketched = small_batches(documents).select("doc_id", F.arrow_udf(_sketch, SKETCH)("text").alias("sketch"))
    sketched = stored(sketched.select("doc_id", "sketch.*"), "sketches")
    classes = stored(
        sketched.where("n_shingles > 0").groupBy("class").agg(
            F.min("doc_id").alias("first_id"), F.min("tokens").alias("tokens"), F.min("marks").alias("marks")
        ),
        "classes",
    )
    roots = stored(_roots(documents, classes, similarity), "roots")
    found = sketched.select("doc_id", "n_shingles", "class").join(roots, "class", "left")
    return found.withColumn("root", F.when(F.col("n_shingles") > 0, F.coalesce("root", "class")))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``documents`` has ``doc_id, text``; further columns are ignored.  Words are
    runs of anything but ASCII white space, A-Z read as a-z; a text of fewer
    than five words is one shingle.  Texts whose sets share ``percent`` of their
    union are linked; ``component_id`` is the least id reachable over links, and
    ``kept`` marks the document that has it.  Null and empty texts are linked
    with nothing.  Repeated rows share a component; where even their ids are
    equal, all of them are marked as kept.
    """
    found = _components(documents, Similarity(percent))
    first = found.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = F.col("root").isNull()
    return found.join(first, "root", "left").select(
        "doc_id",
        "n_shingles",
        F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (alone | F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one row of each group of near duplicates, the one with the least id.

    Texts are near duplicates from a similarity of ``percent`` on.
    Texts without words all stay, but rows that repeat id and text stay once.
    All columns are kept as they were.
    """
    found = _components(documents, Similarity(percent))
    alone = found.where("root is null").select("doc_id", "class")
    first = found.where("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "class")).alias("first"))
    chosen = first.select("first.*").union(alone).distinct().toDF("_id", "_class")
    rows = documents.select(F.struct("*").alias("document"), "doc_id", F.arrow_udf(_classes, "binary")("text").alias("class"))
    rows = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("class") == F.col("_class")), "left_semi")
    return rows.groupBy("doc_id", "class").agg(F.first("document").alias("document")).select("document.*")
