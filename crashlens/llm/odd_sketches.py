"""Removing near copies with MinHash bands and odd sketches.

A text's set of word shingles is sampled by MinHash: for each of many hash functions, the shingle with
the smallest value. Two sets agree in a sample with a probability equal to their similarity. The samples serve twice.
Bands of a few samples each are bucket keys, and similar sets meet in at least one bucket. All samples together are
folded into an odd sketch, a bitmap in which each sample flips one bit. Samples that two sets share cancel out when
their sketches are XORed, so the ones left count the samples that differ, most precisely where few do. Candidates from the
buckets are tested by their sketches, and those that pass by their complete sets.

Texts with equal sets are one node throughout. A bucket's nodes are compared with its leader, the one that meets most
others, and not all with each other. Where that leaves a bucket with nodes of different groups, these are compared by the
edits that tell them from the leader: nodes similar to each other and not to it share edits, which few nodes do.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.components import linked_groups, with_components
from crashlens.llm.jaccard_join import edits_from, nodes_in, pairs_at_home, sets_of, text_sets, verified
from crashlens.llm.tables import stored
from crashlens.llm.words import mix, text_slices

#: Buckets of each set, and samples that make up a bucket's key. Sets with a similarity of 0.85 miss each other in
#: all buckets once in 40 million pairs, those with 0.8 once in 150,000.
BANDS, BAND_SAMPLES = 30, 5
#: Bits of a sketch, a multiple of 64.
SKETCH_BITS = 512
#: Standard deviations by which an estimate may fall short of the wanted similarity.
TOLERANCE = 6.0

SAMPLES = BANDS * BAND_SAMPLES
#: One odd multiplier for each hash function.
_FUNCTIONS = np.random.Generator(np.random.PCG64(20250611)).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The smallest value of each hash function over each set, one row a set."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * factor, starts) for factor in _FUNCTIONS], axis=1)


def bucket_keys(samples: np.ndarray) -> np.ndarray:
    """One key for each band of each row."""
    keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(samples), 1))
    for i in range(BAND_SAMPLES):
        keys = mix(keys ^ samples[:, i::BAND_SAMPLES])
    return keys.view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps of SKETCH_BITS in 64-bit integers: a bit is set if an odd number of samples falls on it."""
    places = mix(samples ^ mix(np.arange(1, SAMPLES + 1, dtype=np.uint64))) % np.uint64(SKETCH_BITS)
    rows = np.arange(len(samples))[:, None] * SKETCH_BITS
    counts = np.bincount((rows + places.astype(np.int64)).ravel(), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64).reshape(len(samples), -1)


def most_bits_apart(percent: int) -> int:
    """How many bits the sketches of sets may differ in if ``percent`` of their shingles are common."""
    wanted = percent / 100
    least = wanted - TOLERANCE * math.sqrt(wanted * (1 - wanted) / SAMPLES)
    # Every sample that differs flips a bit in either sketch; flips that meet cancel out.
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - least) / SKETCH_BITS)))


def bits_apart(one: Column, other: Column) -> Column:
    return sum((F.bit_count(one[i].bitwiseXOR(other[i])) for i in range(SKETCH_BITS // 64)), F.lit(0))


def signatures(rows: DataFrame, size: int) -> DataFrame:
    """(key, n_shingles, node, buckets, sketch) for every row.

    ``node`` is NULL without words. Buckets and sketch are given once a task for each node, else NULL.
    """
    kind = rows.schema["key"].dataType.simpleString()

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for part in text_slices(batches):
            sizes, nodes, fresh = [0] * part.num_rows, [None] * part.num_rows, {}
            for i, own, node in text_sets(part.column("text"), size):
                sizes[i], nodes[i] = len(own), node
                if node not in done:
                    done.add(node)
                    fresh[i] = own
            buckets, sketches = [None] * part.num_rows, [None] * part.num_rows
            if fresh:
                samples = min_hashes(list(fresh.values()))
                for i, keys, sketch in zip(fresh, bucket_keys(samples), odd_sketches(samples), strict=True):
                    buckets[i], sketches[i] = keys, sketch
            lists = [pa.array(values, pa.list_(pa.int64())) for values in (buckets, sketches)]
            columns = [part.column("key"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *lists]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n_shingles", "node", "buckets", "sketch"])

    return rows.mapInArrow(read, f"key {kind}, n_shingles bigint, node bigint, buckets array<bigint>, sketch array<bigint>")


def met_leaders(nodes: DataFrame) -> DataFrame:
    """(bucket, node, leader) for every other node of each bucket. The leader is the node that meets most others.

    What is known of each bucket is stored before it joins the nodes, so that Spark can split a bucket with many of them.
    """
    placed = nodes.select(F.explode("buckets").alias("bucket"), "node")
    used = stored(placed.groupBy("bucket").agg(F.count("*").alias("uses")).where("uses > 1"), "used-buckets")
    placed = stored(placed.join(used, "bucket"), "shared-buckets")
    weights = placed.groupBy("node").agg(F.sum("uses").alias("weight"))
    leaders = placed.join(weights, "node").groupBy("bucket").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"))
    leaders = stored(leaders, "bucket-leaders")
    return stored(placed.join(leaders, "bucket").where("node != leader").select("bucket", "node", "leader"), "met-leaders")


def differing_groups(met: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, centre, outside) where a bucket's nodes, apart from its leader, are of several groups.

    The leader is the centre. ``outside`` are the nodes that aren't in the largest group at the centre.
    """
    named = met.join(groups.toDF("node", "component"), "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = named.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    mixed = stored(mixed.select("bucket"), "mixed-buckets")
    homes = stored(named.join(mixed, "bucket", "left_semi").select("node", F.col("leader").alias("centre"), "component").distinct(), "mixed-homes")
    sizes = homes.groupBy("centre", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("centre").agg(F.max(F.struct("members", "component"))["component"].alias("largest"))
    return homes.join(largest, "centre").select("node", "centre", (F.col("component") != F.col("largest")).alias("outside"))


def link_near_copies(docs: DataFrame, size: int = 5, percent: int = 85, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    Words are separated by ASCII white space, and A-Z equals a-z. A text's set has its distinct runs of
    ``size`` words, or the one run of all its words if they are fewer. Two texts are linked if their common shingles are
    ``percent`` (80 or more) of all that either has. ``component_id`` is the smallest key that links lead to, directly
    or through others, and rows that have it themselves are ``kept``. A NULL text or one without words has no
    shingles and is linked with nothing. Repeated rows stay; NULL keys stay too and only name a component that has no
    other key. Further columns are ignored and an empty table gives no rows.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].alias("text"))
    known = stored(signatures(rows, size), "signatures")
    once = known.where("buckets IS NOT NULL").groupBy("node")
    nodes = stored(once.agg(F.first("buckets").alias("buckets"), F.first("sketch").alias("sketch")), "nodes")
    met = met_leaders(nodes)

    # Nodes whose sketches are too far apart are no link, but may have others in their bucket.
    sketches = nodes.select("node", "sketch")
    pairs = met.groupBy("node", "leader").agg(F.count("*").alias("buckets"))
    pairs = pairs.join(sketches.toDF("node", "own"), "node").join(sketches.toDF("leader", "other"), "leader")
    likely = stored(pairs.where(bits_apart(F.col("own"), F.col("other")) <= most_bits_apart(percent)).select("node", "leader"), "likely-pairs")
    crowded = stored(met.groupBy("bucket").agg(F.count("*").alias("others")).where("others > 1"), "crowded-buckets")
    crowded = met.join(crowded, "bucket", "left_semi")
    needed = nodes_in(likely.union(crowded.select("node", "leader")), "node", "leader")
    sets = sets_of(needed, known, rows, size)

    links = verified(likely.toDF("src", "dst"), sets, percent)
    homes = differing_groups(crowded, linked_groups(links))
    groups = linked_groups(links.union(pairs_at_home(stored(edits_from(homes, sets), "edits"), percent)))

    found = with_components(known.select("key", "n_shingles", "node"), groups)
    return found.select(F.col("key").alias(key), "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("key")).alias("kept"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 percent of their five-word shingles, and the one to keep of each."""
    return link_near_copies(spark.read.parquet(f"{root}/documents.parquet"))
