"""Grouping near copies of documents.

A document is the set of its word shingles; two are linked if their sets' Jaccard similarity reaches a threshold.
The sets are summed up in MinHash signatures, and each document is posted under its signature's coordinates.
A pair that is similar enough collides on most coordinates, so of each document's coordinates that anyone shares,
ordered by rarity, only a prefix needs to be posted: the rest alone can't reach the number of collisions asked for.

Large groups of near copies are never expanded into pairs. In each posting list all documents are compared with
one of them, and what proves similar is merged. Only documents whose lists still join different groups then meet one
by one, in a second prefix join over their shingles, which has no error. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sellerlake.llm.common import broadcast_if_small, stored
from sellerlake.llm.components import components
from sellerlake.llm.text_hash import BASE, mixed, powers, shingles, split_words

WORDS = 5
#: Coordinates of a signature, and collisions asked for. At a similarity of 0.85 fewer are as rare as 1 in a million.
COORDINATES, COLLISIONS = 32, 16
UPPER_TO_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Bits of a set's parity map.
PARITY_BITS = 1024
#: Relative width of the classes of set sizes within which the shingle join bounds the overlap.
SIZE_STEP = 1.02


def _sets(batch: pa.RecordBatch) -> list[np.ndarray]:
    texts = batch.column("text").cast(pa.binary()).to_pylist()
    return [shingles(split_words((t or b"").translate(UPPER_TO_LOWER))[2], WORDS) for t in texts]


def signature(found: np.ndarray) -> np.ndarray:
    """For each coordinate the least of the set's hashes under its own permutation, marked with the coordinate."""
    factors = powers(COORDINATES + 1)[0][1:, None]
    least = np.full(COORDINATES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(found), 1 << 14):
        part = found[None, at : at + (1 << 14)]
        least = np.minimum(least, ((part ^ factors) * (factors | np.uint64(1))).min(axis=1))
    return mixed(least + np.arange(COORDINATES, dtype=np.uint64) * np.uint64(BASE))


def _lists(values: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, values)])
    flat = np.concatenate([np.zeros(0, dtype=np.uint64), *values])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.view(np.int64)))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = _sets(batch)
        sums = np.array([[np.bitwise_xor.reduce(s), mixed(s).sum(dtype=np.uint64)] for s in sets], dtype=np.uint64)
        sums = sums.reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(sums[:, 0].copy()), pa.array(sums[:, 1].copy()),
                _lists([signature(s) if len(s) else s for s in sets]),
            ],
            ["doc_id", "n_shingles", "set1", "set2", "signature"],
        )


def parity(found: np.ndarray) -> np.ndarray:
    """A bit map in which each hash of the set flips one bit.

    What two sets share cancels out, so the bits in which their maps differ are at most the hashes that only one holds.
    """
    at = (found >> np.uint64(64 - (PARITY_BITS.bit_length() - 1))).astype(np.int64)
    return np.packbits(np.bincount(at, minlength=PARITY_BITS) & 1).view(np.uint64)


def _full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = _sets(batch)
        columns = [batch.column("doc_id"), _lists(sets), _lists([parity(s) for s in sets])]
        yield pa.RecordBatch.from_arrays(columns, ["doc", "shingles", "parity"])


def _similar(percent: int) -> Column:
    """Whether the sets ``shingles_a`` and ``shingles_b`` reach the similarity."""
    both = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return both * 100 >= (F.size("shingles_a") + F.size("shingles_b") - both) * percent


def _with_both(pairs: DataFrame, table: DataFrame, column: str) -> DataFrame:
    """Adds ``column`` of both documents of the pairs ``a``, ``b``."""
    for side in "ab":
        pairs = pairs.join(table.select(F.col("doc").alias(side), F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def _confirmed(pairs: DataFrame, signatures: DataFrame | None, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs that are linked: enough collisions, if signatures are given, and then similar full sets."""
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    if signatures is not None:
        collisions = F.size(F.array_intersect("signature_a", "signature_b"))
        pairs = _with_both(pairs, signatures, "signature").where(collisions >= COLLISIONS).select("a", "b")
    return _with_both(pairs, sets, "shingles").where(_similar(percent)).select("a", "b")


def _labelled(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """Adds ``group``, the component of ``doc`` so far."""
    if groups is None:
        return rows.withColumn("group", F.col("doc"))
    own = groups.select(F.col("id").alias("doc"), F.col("component").alias("_group"))
    return rows.join(own, "doc", "left").withColumn("group", F.coalesce("_group", "doc")).drop("_group")


def _still_apart(posted: DataFrame, key: list[str]) -> DataFrame:
    """The postings whose lists hold more than one group."""
    apart = posted.groupBy(*key).agg(F.min("group").alias("_g"), F.max("group").alias("_h")).where("_g <> _h")
    return posted.join(apart.select(*key), key)


def _shingle_pairs(sets: DataFrame, open_docs: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that share a shingle within the prefixes that similar sets must share.

    ``open_docs`` has ``doc`` and ``group``. Two sets of sizes n and m that reach similarity s share at least
    s / (1 + s) * (n + m) shingles, so both hold a common one among their n - that + 1 rarest. As m is known
    only for a pair, sets are posted once for each class of sizes that they could match.
    """
    s = percent / 100
    log = lambda n: F.log(n.cast("double")) / float(np.log(SIZE_STEP))
    tokens = stored(sets.join(open_docs, "doc").select("doc", "group", F.explode("shingles").alias("shingle")), "open-shingles")
    shared = tokens.groupBy("shingle").agg(F.count("*").alias("df")).where("df > 1")
    size = sets.select("doc", F.size("shingles").alias("n"))
    ranked = (
        tokens.join(shared, "shingle").groupBy("doc", "group")
        .agg(F.sort_array(F.collect_set(F.struct("df", "shingle"))).alias("rare"))
        .join(size, "doc")
        .where(F.size("rare") * 100 >= F.col("n") * percent)
        .withColumns({"own": F.floor(log(F.col("n"))).cast("int"), "reach": F.lit(int(np.ceil(-np.log(s) / np.log(SIZE_STEP))) + 1)})
    )
    classes = ranked.withColumn("other", F.explode(F.sequence(F.greatest(F.lit(0), F.col("own") - F.col("reach")), F.col("own") + F.col("reach"))))
    # The least size in the other class, less a margin for rounding.
    least = F.greatest(F.ceil(F.pow(F.lit(SIZE_STEP), F.col("other")) - 1e-6), F.ceil(F.col("n") * s - 1e-6))
    overlap = F.ceil((F.col("n") + least) * (s / (1 + s)) - 1e-6)
    alone = F.col("n") - F.size("rare")  # nobody shares these; they are the rarest
    prefix = F.greatest(F.lit(0), F.col("n") - overlap + 1 - alone).cast("int")
    posted = classes.select(
        "doc", "group", "own", "other", "n", F.size("rare").alias("shared"),
        F.posexplode(F.slice("rare", F.lit(1), prefix)).alias("at", "rare"),
    ).select("doc", "group", "own", "other", "n", (F.col("shared") - F.col("at")).alias("rest"), F.col("rare.shingle").alias("shingle"))
    return _cross_pairs(stored(posted, "shingle-postings"), sets.select("doc", "parity"), percent)


def _cross_pairs(posted: DataFrame, parities: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a shingle posted for each other's class of sizes, but no group.

    A list's members outside its main group meet all others; those within it need not meet each other. ``rest``
    counts a document's shared shingles from the posted one on. From a pair's first common shingle on, both must
    have as many left as the similarity asks for. Their parity maps may differ in no more bits than it leaves room for.
    """
    posted = posted.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    key = ["shingle", "low", "high"]
    sizes = posted.groupBy("group").agg(F.count_distinct("doc").alias("_n"))
    lists = posted.join(sizes, "group").groupBy(*key).agg(
        F.max(F.struct("_n", "group"))["group"].alias("main"), F.min("group").alias("_g"), F.max("group").alias("_h")
    ).where("_g <> _h")
    rows = posted.join(lists.select(*key, "main"), key).join(parities, "doc")
    few = rows.where("group <> main").select(
        "shingle", "own", "other", F.col("doc").alias("a"), F.col("group").alias("_group"), F.col("n").alias("_n"), F.col("rest").alias("_rest"),
        F.col("parity").alias("_parity"),
    )
    met = rows.select("shingle", F.col("own").alias("other"), F.col("other").alias("own"), F.col("doc").alias("b"), "group", "n", "rest", "parity")
    enough = F.least("rest", "_rest") * (100 + percent) >= (F.col("n") + F.col("_n")) * percent
    differ = reduce(add, (F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("_parity")[i])) for i in range(PARITY_BITS // 64)))
    near = differ * (100 + percent) <= (F.col("n") + F.col("_n")) * (100 - percent)
    return few.join(met, ["shingle", "own", "other"]).where((F.col("_group") != F.col("group")) & enough & near).select("a", "b")


def group(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if 100 times their common shingles of ``WORDS`` words (A to Z in lower case) reach
    ``percent`` times all their shingles. A text with fewer words is one shingle; null and empty texts have none
    and are linked with nothing. ``component_id`` is the smallest id that links lead to, and ``kept`` marks it.
    Rows that repeat an id are linked through it. Rows without an id stand alone: no component, and kept.
    """
    texts = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = texts.mapInArrow(_signed, f"doc_id {kind}, n_shingles long, set1 long, set2 long, signature array<long>")
    signed = stored(signed, "signatures")
    named = signed.where("doc_id is not null and n_shingles > 0")
    equal = named.groupBy("set1", "set2").agg(F.min("doc_id").alias("doc"))
    single = named.join(equal, ["set1", "set2"]).where("doc_id = doc").dropDuplicates(["set1", "set2"])
    signatures = stored(single.select("doc", "signature"), "distinct-signatures")

    posted = signatures.select("doc", F.explode("signature").alias("value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("df")).where("df > 1")
    ranked = (
        posted.join(shared, "value").groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("df", "value"))).alias("rare"), F.sum("df").alias("weight"))
        .where(F.size("rare") >= COLLISIONS)
        .withColumn("rare", F.explode(F.slice("rare", F.lit(1), F.size("rare") - COLLISIONS + 1)))
    )
    prefixes = stored(ranked.select("doc", "weight", F.col("rare.value").alias("value")), "signature-postings")
    able = broadcast_if_small(stored(prefixes.select(F.col("doc").alias("doc_id")).distinct(), "candidates"), 84)
    full = texts.join(able, "doc_id").distinct().mapInArrow(_full, f"doc {kind}, shingles array<long>, parity array<long>")
    sets = stored(full, "full-sets")

    members = equal.join(named, ["set1", "set2"]).select(F.col("doc").alias("a"), F.col("doc_id").alias("b")).where("a <> b")
    links, groups = [], None
    for turn in range(2):  # first with the document most like the others of its lists, then with any
        lists = _still_apart(_labelled(prefixes, groups), ["value"])
        rank = F.col("weight") if turn == 0 else F.hash("doc")
        hubs = lists.groupBy("value").agg(F.max(F.struct(rank.alias("rank"), "doc"))["doc"].alias("b"))
        pairs = lists.join(hubs, "value").where("doc <> b").select(F.col("doc").alias("a"), "b")
        links.append(stored(_confirmed(pairs, signatures, sets, percent), "links"))
        groups = components(links[0] if turn == 0 else links[0].unionByName(links[1]))
    open_docs = _still_apart(_labelled(prefixes, groups), ["value"]).select("doc", "group").distinct()
    rest = _confirmed(_shingle_pairs(sets, stored(open_docs, "open-documents"), percent), None, sets, percent)
    groups = components(links[0].unionByName(links[1]).unionByName(rest).unionByName(members))

    result = signed.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )
    return result.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
