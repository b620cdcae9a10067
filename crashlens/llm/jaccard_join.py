"""Linking documents whose sets of word shingles are nearly equal.

If two sets are similar enough, they must share a shingle among the first few of each, once all
sets are put in one order with rare shingles first. Longer prefixes must share more: a prefix that is
k - 1 shingles longer shares at least k. Each document picks k by the estimated cost of its
candidates, so texts with many half-alike neighbours demand more evidence before any pair is compared in full.

Documents with equal sets are treated as one node throughout. Every node is first compared with the
likely originals among those it shares prefix shingles with, which joins large groups of near copies in a
number of comparisons that grows with the group, not with its square. Near copies that are too far from their
original to link with it may still link with each other, and then share edits, which few texts do. Only pairs
that have different originals are then enumerated. All links are verified on the complete sets, so no group is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import linked_groups, with_components
from crashlens.llm.tables import dropped, stored
from crashlens.llm.words import SPACED, distinct, mix, shingles, split_words, text_slices

#: Shingle counts are kept in so many hashed counters. They only decide the order of shingles,
#: which affects speed and not results.
COUNTERS = 1 << 18
#: Shared prefix shingles that a document demands, unless it is shorter: at least and at most.
LEAST_MATCHES, MOST_MATCHES = 8, 16
#: Ratio between neighbouring size classes.
SIZE_STEP = 1.05
#: Ratio between neighbouring classes of the number of edits.
EDITS_STEP = 1.3
#: Homes with fewer nodes are compared pair by pair.
LARGE_HOME = 16
#: Cost of comparing two sets in full, in shared prefix shingles read.
COMPARISON_COST = 20.0


def text_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, int]]:
    """(text, its distinct shingles in order, a hash of that set) for every text with words."""
    found, first = shingles(split_words(texts, SPACED), size, whole=True)
    for i in np.flatnonzero(np.diff(first)).tolist():
        own = distinct(found[first[i] : first[i + 1]])
        code = mix(np.array([own.sum(dtype=np.uint64), mix(own).sum(dtype=np.uint64) + np.uint64(len(own))]))
        yield i, own, int((code[0] ^ (code[1] << np.uint64(1))).astype(np.int64))


def counter_of(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(65 - COUNTERS.bit_length())).astype(np.int64)


def profile(rows: DataFrame, size: int) -> DataFrame:
    """A row for each text with its node, and rows with the shingle counts of each task.

    Text rows have ``key``, ``n_shingles`` and ``node`` (NULL without words); count rows have
    ``counter`` and ``seen``.
    """
    kind = rows.schema["key"].dataType.simpleString()
    names = ["key", "n_shingles", "node", "counter", "seen"]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, keys = np.zeros(COUNTERS, np.int64), None
        for part in text_slices(batches):
            keys = part.column("key")
            sizes, nodes, used = np.zeros(len(keys), np.int64), [None] * len(keys), []
            for i, own, node in text_sets(part.column("text"), size):
                sizes[i], nodes[i] = len(own), node
                used.append(counter_of(own))
            if used:
                counts += np.bincount(np.concatenate(used), minlength=COUNTERS)
            none = pa.nulls(len(keys), pa.int64())
            yield pa.RecordBatch.from_arrays([keys, pa.array(sizes), pa.array(nodes, pa.int64()), none, none], names)
        if keys is not None:
            full = np.flatnonzero(counts)
            none = pa.nulls(len(full), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.nulls(len(full), keys.type), none, none, pa.array(full), pa.array(counts[full])], names)

    return rows.mapInArrow(read, f"key {kind}, n_shingles bigint, node bigint, counter bigint, seen bigint")


def choose_matches(counts: np.ndarray, least: int, n: int) -> int:
    """How many shared prefix shingles to demand, given the others' use of each shingle.

    ``counts`` belongs to the shingles in order, ``least`` is the overlap that similar sets have.
    """
    fewest, most = min(LEAST_MATCHES, least), min(MOST_MATCHES, least)
    # Even a rare shingle is taken to stand in one more text.
    read = np.cumsum(1 + counts[: n - least + most])[n - least + fewest - 1 :]
    demand = np.arange(fewest, most + 1)
    return int(demand[np.argmin(read * (1 + COMPARISON_COST / demand))])


def prefixes(rows: DataFrame, size: int, percent: int, seen: np.ndarray) -> DataFrame:
    """(shingle, node, n, matches): each node's prefix, once a task."""
    usual = np.median(seen)
    shared = rows.sparkSession.sparkContext.broadcast(np.minimum(np.maximum(seen - usual, 0), (1 << 20) - 1).astype(np.uint32))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, done = shared.value, set()
        for part in text_slices(batches):
            made: list[list[np.ndarray]] = [[], [], [], []]
            for _, own, node in text_sets(part.column("text"), size):
                if node in done:
                    continue
                done.add(node)
                n = len(own)
                least = -(-percent * n // 100)
                use = counts[counter_of(own)]
                order = np.argsort((use.astype(np.uint64) << np.uint64(44)) | (own >> np.uint64(20)), kind="stable")
                matches = choose_matches(use[order].astype(float), least, n)
                taken = own[order[: n - least + matches]]
                made[0].append(taken.view(np.int64))
                for column, value in zip(made[1:], (node, n, matches), strict=True):
                    column.append(np.full(len(taken), value))
            if made[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in made], ["shingle", "node", "n", "matches"])

    return rows.select("text").mapInArrow(read, "shingle bigint, node bigint, n bigint, matches bigint")


def sets_of(nodes: DataFrame, known: DataFrame, rows: DataFrame, size: int) -> DataFrame:
    """(node, shingles) for ``nodes`` (node), read from one text of each.

    ``known`` has the key and node of every row. Only the chosen texts leave the join, so the
    complete sets of other texts are never built or moved.
    """
    holders = known.join(nodes, "node").groupBy("node").agg(F.min("key").alias("holder")).select("holder").distinct()
    texts = rows.join(holders, F.col("key").eqNullSafe(F.col("holder")), "left_semi").select("text")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            made = {node: own.view(np.int64) for _, own, node in text_sets(part.column("text"), size)}
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.int64()), pa.array(made.values(), pa.list_(pa.int64()))], ["node", "shingles"])

    found = texts.mapInArrow(read, "node bigint, shingles array<bigint>").join(nodes, "node", "left_semi")
    return stored(found.groupBy("node").agg(F.first("shingles").alias("shingles")), "candidate-sets")


def nodes_in(pairs: DataFrame, *columns: str) -> DataFrame:
    """The distinct nodes in any of the columns."""
    return pairs.select(F.explode(F.array(*columns)).alias("node")).distinct()


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose complete sets are similar enough."""
    left, right = sets.toDF("src", "a"), sets.toDF("dst", "b")
    alike = F.size(F.array_intersect("a", "b")) * (100 + percent) >= percent * (F.size("a") + F.size("b"))
    return stored(pairs.join(left, "src").join(right, "dst").where(alike).select("src", "dst"), "links")


def linkable(postings: DataFrame, percent: int) -> DataFrame:
    """Prefix shingles that several nodes have, of nodes that have enough of them to be linked with any other."""
    used = postings.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low != high")
    common = stored(postings.join(used.select("shingle"), "shingle"), "shared-shingles")
    # A partner may be smaller, and then demands fewer matches.
    fewest = F.least(F.lit(LEAST_MATCHES), F.ceil(F.ceil(F.col("n") * percent / 100) * percent / 100))
    nodes = common.groupBy("node", "n").agg(F.count("*").alias("found")).where(F.col("found") >= fewest)
    shared = stored(common.join(nodes.select("node"), "node"), "linkable-shingles")
    dropped(common)
    return shared


def leaders_met(shared: DataFrame, percent: int) -> DataFrame:
    """(node, leader, found, demand): how often each node meets the likely originals among its prefix shingles.

    The original of a group of near copies has no edits of its own, so all of its prefix is shared.
    It leads wherever it occurs; between equals a hash decides.
    """
    rank = F.col("n") - F.ceil(F.col("n") * percent / 100) + F.first("matches") - F.count("*")
    ranks = shared.groupBy("node", "n").agg(F.least(rank, F.lit(0x7FFF)).alias("own")).select(
        "node", (F.shiftleft("own", 48) + F.shiftrightunsigned("node", 16)).alias("rank")
    )
    ranked = stored(shared.join(ranks, "node"), "ranked-shingles")
    first = ranked.groupBy("shingle").agg(F.min("rank").alias("rank"))
    leads = ranked.join(first, ["shingle", "rank"]).select("shingle", F.col("node").alias("leader"), F.col("matches").alias("other"))
    met = ranked.join(leads, "shingle").groupBy("node", "leader")
    return stored(met.agg(F.count("*").alias("found"), F.min(F.least("matches", "other")).alias("demand")), "leaders-met")


def placed(met: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, component, home, centre) for every node.

    A node is at home in its own group, or without one in that of the leader it meets most. The centre
    is the leader that most nodes at home meet.
    """
    leaders = met.groupBy("node").agg(F.max(F.struct("found", "leader"))["leader"].alias("leader"))
    of_leader = groups.toDF("leader", "led")
    uses = leaders.groupBy("leader").agg(F.count("*").alias("uses")).join(of_leader, "leader", "left")
    centres = uses.groupBy(F.coalesce("led", "leader").alias("home")).agg(F.max(F.struct("uses", "leader"))["leader"].alias("centre"))
    homes = leaders.join(groups.toDF("node", "component"), "node", "left").join(of_leader, "leader", "left").select(
        "node", F.coalesce("component", "node").alias("component"), F.coalesce("component", "led", "leader").alias("home")
    )
    return stored(homes.join(centres, "home", "left").select("node", "component", "home", F.coalesce("centre", "home").alias("centre")), "homes")


def similar_groups(postings: DataFrame, known: DataFrame, rows: DataFrame, size: int, percent: int) -> DataFrame:
    """(id, component) for nodes that are linked with another one."""
    shared = linkable(postings, percent)
    dropped(postings)
    met = leaders_met(shared, percent)
    # Counted for one leader at a time, so too low at worst; the later steps are exact.
    pairs = met.where("node != leader AND found >= demand").select(F.least("node", "leader").alias("src"), F.greatest("node", "leader").alias("dst"))
    pairs = stored(pairs.distinct(), "leader-pairs")
    sets = sets_of(nodes_in(pairs, "src", "dst"), known, rows, size)
    first = linked_groups(verified(pairs, sets, percent))
    dropped(sets)

    homes = placed(met, first)
    members = in_open_homes(homes)
    sets = sets_of(nodes_in(members, "node", "centre"), known, rows, size)
    edits = edits_at_home(members, sets)
    dropped(sets)
    around = pairs_at_home(edits, percent)

    # Shingles that still meet in several homes: compare across homes only.
    settled = homes.join(edits.select("node", F.lit(True).alias("near")), "node", "left")
    settled = settled.select("node", F.when(F.col("near") | (F.col("component") == F.col("home")), F.col("home")).otherwise(F.col("node")).alias("component"))
    groups = shared.join(settled, "node")
    largest = (
        groups.groupBy("shingle", "component").agg(F.count("*").alias("members"))
        .groupBy("shingle").agg(F.max(F.struct("members", "component")).alias("most"), F.count("*").alias("groups"), F.sum("members").alias("uses"))
        .where("groups > 1").select("shingle", "uses", F.col("most.component").alias("largest"))
    )
    entry = F.struct("uses", "shingle", "largest")
    lists = groups.join(largest, "shingle").groupBy("node", "n", "matches", "component")
    lists = stored(lists.agg(F.sort_array(F.collect_list(entry), asc=False).alias("entries")), "open-shingles")
    across = stored(pairs_across(lists, percent), "pairs-across")
    more = verified(across, sets_of(nodes_in(across, "src", "dst"), known, rows, size), percent)
    return linked_groups(first.toDF("src", "dst").union(around).union(more))


def in_open_homes(homes: DataFrame) -> DataFrame:
    """(node, outside, centre) for the nodes of large homes that have nodes outside their group."""
    outside = F.col("component") != F.col("home")
    sizes = homes.groupBy("centre").agg(F.count("*").alias("nodes"), F.max(outside).alias("open"))
    open_homes = stored(sizes.where((F.col("nodes") >= LARGE_HOME) & F.col("open")).select("centre"), "large-homes")
    return stored(homes.join(open_homes, "centre", "left_semi").select("node", outside.alias("outside"), "centre"), "open-homes")


def edits_at_home(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` (node, outside, centre) with how they differ from their centre: n, centre_n and edits.

    Outside the group, nodes with more edits than half their shingles are left out: their edits are rare and fill their
    prefixes, so these don't meet the group. ``edits`` has the shingles that just one of the node and the centre has.
    """
    found = edits_from(members, sets)
    return stored(found.where(~F.col("outside") | (2 * F.size("edits") <= F.col("n"))), "edits")


def edits_from(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``members`` with the sizes of the node's and the centre's set and the shingles that just one of them has."""
    both = members.join(sets.toDF("node", "own"), "node").join(sets.toDF("centre", "base"), "centre")
    edits = F.concat(F.array_except("own", "base"), F.array_except("base", "own"))
    return both.select("node", "outside", "centre", F.size("own").alias("n"), F.size("base").alias("centre_n"), edits.alias("edits"))


def pairs_at_home(edits: DataFrame, percent: int) -> DataFrame:
    """Links (src, dst) between nodes of one home, unless both are in its group already. A node may have several homes.

    Two sets differ by the edits that just one of them has. If they are similar and not both linked with the centre,
    they share edits: half of what both have beyond the allowed difference. As with prefixes, they still share one after
    each has dropped all but one of that many, the most used first. Nodes are matched by classes of their number of edits.
    """
    def alike(differ: Column, total: Column) -> Column:
        return differ * (100 + percent) <= total * (100 - percent)

    count, allowed = F.size("edits"), F.floor(F.col("n") * (100 - percent) / percent)
    direct = edits.where("outside").where(alike(count, F.col("n") + F.col("centre_n"))).select(F.col("node").alias("src"), F.col("centre").alias("dst"))

    single = edits.where("node != centre").select("node", "centre", "outside", count.alias("count"), allowed.alias("allowed"), F.explode("edits").alias("edit"))
    uses = single.groupBy("centre", "edit").agg(F.count("*").alias("uses"), F.max("outside").alias("open")).where("uses > 1 AND open")
    entries = F.sort_array(F.collect_list(F.struct("uses", "edit")), asc=False)
    lists = single.join(uses, ["centre", "edit"]).groupBy("node", "centre", "outside", "count", "allowed").agg(entries.alias("entries"))

    def class_of(number: Column) -> Column:
        return F.floor(F.log(F.greatest(number, F.lit(1))) / math.log(EDITS_STEP))

    partners = F.sequence(class_of(F.col("count") - F.col("allowed")), class_of(F.col("count") + F.col("allowed")))
    classed = lists.select("*", class_of(F.col("count")).alias("class"), F.explode(partners).alias("partner"))
    fewest = F.ceil(F.pow(F.lit(EDITS_STEP), F.col("partner")) - 1e-6)
    due = F.greatest(F.ceil((F.col("count") + fewest - F.col("allowed")) / 2), F.lit(1)).cast("int")
    left = F.when(F.size("entries") >= due, F.slice("entries", due, F.size("entries"))).otherwise(F.array())
    keyed = classed.select("node", "centre", "outside", "class", "partner", F.explode(left).alias("entry"))
    keyed = stored(keyed.select("node", "centre", "outside", "class", "partner", "entry.edit"), "edit-keys")

    a, b = keyed.where("outside").alias("a"), keyed.alias("b")
    same = [F.col(f"a.{x}") == F.col(f"b.{y}") for x, y in (("centre", "centre"), ("edit", "edit"), ("class", "partner"), ("partner", "class"))]
    once = ~F.col("b.outside") | (F.col("a.node") < F.col("b.node"))
    pairs = a.join(b, [*same, once]).select("a.centre", F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct()
    sides = edits.select("centre", "node", "n", "edits")
    both = pairs.join(sides.toDF("centre", "src", "n", "own"), ["centre", "src"]).join(sides.toDF("centre", "dst", "other", "others"), ["centre", "dst"])
    differ = F.size("own") + F.size("others") - 2 * F.size(F.array_intersect("own", "others"))
    return stored(both.where(alike(differ, F.col("n") + F.col("other"))).select("src", "dst").union(direct), "links-at-home")


def overlap_due(n: Column, other: Column, rest: Column, other_rest: Column, percent: int) -> Column:
    """Prefix shingles that similar sets of n and ``other`` shingles share at least.

    The rests are what lies beyond the prefixes, apart from what similarity lets differ: no more
    than the larger rest of the common shingles can hide there.
    """
    return F.ceil(percent * (n + other) / (100 + percent)) - F.greatest(rest, other_rest)


def pairs_across(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different groups that share enough prefix shingles.

    ``lists`` has a row for each node with its open shingles, those in most use first. Where a pair must share
    k shingles, it still shares one after each side has dropped its k - 1 most used ones. k is largest for
    sets of equal size, so nodes are matched by size class, each with its own cut.
    """
    n = F.col("n")
    rest = F.ceil(n * percent / 100) - F.col("matches")
    size_class = F.floor(F.log(n) / math.log(SIZE_STEP))
    reach = math.ceil(math.log(100 / percent) / math.log(SIZE_STEP))
    classed = lists.select("*", rest.alias("rest"), size_class.alias("class"), F.explode(F.sequence(size_class - reach, size_class + reach)).alias("partner"))
    smallest = F.greatest(F.floor(F.pow(F.lit(SIZE_STEP), F.col("partner")) - 1e-6), F.ceil(n * percent / 100))
    largest_rest = F.greatest(F.ceil((F.pow(F.lit(SIZE_STEP), F.col("partner") + 1) + 1) * percent / 100) - LEAST_MATCHES, F.lit(0))
    due = F.greatest(overlap_due(n, smallest, F.col("rest"), largest_rest, percent), F.lit(1))
    left = F.when(F.size("entries") >= due, F.slice("entries", due.cast("int"), F.size("entries"))).otherwise(F.array())
    keyed = classed.select("node", "n", "component", "class", "partner", F.explode(left).alias("entry"))
    keyed = stored(keyed.select("node", "n", "component", "class", "partner", "entry.shingle", "entry.largest"), "open-keys")

    a, b = keyed.where("component != largest").alias("a"), keyed.alias("b")
    same = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.class") == F.col("b.partner")) & (F.col("a.partner") == F.col("b.class"))
    once = (F.col("b.component") == F.col("b.largest")) | (F.col("a.node") < F.col("b.node"))
    sized = 100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")
    met = a.join(b, same & (F.col("a.component") != F.col("b.component")) & once & sized)
    pairs = met.select(F.least("a.node", "b.node").alias("src"), F.greatest("a.node", "b.node").alias("dst")).distinct()

    sides = lists.select("node", "n", rest.alias("rest"), F.col("entries.shingle").alias("own"))
    both = pairs.join(sides.toDF("src", "n", "rest", "own"), "src").join(sides.toDF("dst", "other", "other_rest", "others"), "dst")
    enough = F.size(F.array_intersect("own", "others")) >= overlap_due(n, F.col("other"), F.col("rest"), F.col("other_rest"), percent)
    return both.where(enough).select("src", "dst")


def link_similar(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) for every row of ``docs``.

    Words are separated by ASCII white space, and A-Z equals a-z. A text's set has its distinct runs of
    ``size`` words, or the one run of all its words if they are fewer. Two texts are linked if their common
    shingles are ``percent`` or more of all that either has, and ``component_id`` is the smallest key
    that links lead to, directly or through others. A NULL text or one without words has no shingles and is linked
    with nothing. Repeated rows stay; NULL keys stay too and only name a component that has no other key.
    Further columns are ignored and an empty table gives no rows.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    known = stored(profile(rows, size), "shingle-profile")
    counted = known.where("counter IS NOT NULL").groupBy("counter").agg(F.sum("seen").alias("seen")).toArrow()
    seen = np.zeros(COUNTERS, np.int64)
    seen[counted["counter"].to_numpy()] = counted["seen"].to_numpy()
    postings = stored(prefixes(rows, size, percent, seen), "prefix-shingles")
    texts = known.where("counter IS NULL").select("key", "n_shingles", "node")
    found = with_components(texts, similar_groups(postings, texts, rows, size, percent))
    return found.select(F.col("key").alias(key), "n_shingles", "component_id")


def near_identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return link_similar(spark.read.parquet(f"{root}/documents.parquet"), size=3, percent=90)
