"""Near-duplicate documents: BagMinHash signatures, banding and exact verification.

Texts are compared as multisets of five-word shingles by weighted Jaccard similarity, the
summed smaller counts over the summed larger counts.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pacehouse.llm.common import per_text, read_table, slices, stored, without_ids

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
# 24 bands of 6: texts that are 0.8 similar share a band in all but 7 of 10,000 cases, and
# texts that are 0.3 similar, as short ones with a common line are, in 2 of 100.
BANDS, ROWS = 24, 6
SIGNATURE = BANDS * ROWS
GOLDEN = 0x9E3779B97F4A7C15
# Texts, and bytes of text, that are compared with as many others at a time.
BLOCK_TEXTS, BLOCK_BYTES = 1000, 8 << 20


def shingles(text: str) -> list[bytes]:
    """Runs of five words in lower case; a shorter text is one shingle."""
    words = text.encode().lower().split()
    runs = max(1, len(words) - SHINGLE_WORDS + 1)
    return [b" ".join(words[n:n + SHINGLE_WORDS]) for n in range(runs)] if words else []


def scrambled(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly over all 64 bits, one to one."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _unit(bits: np.ndarray) -> np.ndarray:
    return ((bits >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def bag_minhash(elements: np.ndarray, counts: np.ndarray, size: int = SIGNATURE) -> np.ndarray:
    """Signature of a multiset; two agree at a position with chance equal to their similarity.

    Each element owns a Poisson process of points on its weight axis. The axis is cut at 1, 2,
    4, 8 and so on, and each part has a process of its own, so the work for a weight grows with
    its logarithm. A point counts if it lies below the element's weight, and each signature
    position keeps the earliest point that falls to it. A process stops once it is later than
    all kept points. Draws come in runs of fixed lengths, so that equal points are equal to
    the last bit in every text.
    """
    top = int(counts.max())
    seeds, widths, limits = [], [], []
    low, high, part = 0, 1, 0
    while low < top:
        there = counts > low
        seeds.append(scrambled(elements[there] + np.uint64(GOLDEN * (part + 1) % (1 << 64))))
        limits.append((np.minimum(counts[there], high) - low) / (high - low))
        widths.append(np.full(there.sum(), float(high - low)))
        low, high, part = high, 2 * high, part + 1
    seed, width, limit = map(np.concatenate, (seeds, widths, limits))

    kept, time = np.full(size, np.inf), np.zeros(len(seed))
    drawn, run = 0, 1
    while len(seed):
        steps = np.arange(drawn + 1, drawn + run + 1, dtype=np.uint64)
        bits = scrambled(seed[:, None] + steps * np.uint64(GOLDEN))
        times = time[:, None] + np.cumsum(-np.log(_unit(bits)), axis=1) / width[:, None]
        other = scrambled(bits)
        counted = _unit(other) < limit[:, None]
        position = (scrambled(other) % np.uint64(size)).astype(np.int64)
        np.minimum.at(kept, position[counted], times[counted])
        time = times[:, -1]
        going = time < kept.max()
        seed, width, limit, time = seed[going], width[going], limit[going], time[going]
        drawn, run = drawn + run, min(2 * run, 256)
    return kept


def band_keys(text: str) -> list[int]:
    """One 64-bit key per band of the text's signature; none for a text without words."""
    found = Counter(shingles(text))
    if not found:
        return []
    elements = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    signature = bag_minhash(elements, np.fromiter(found.values(), np.int64, len(found)))
    rows = signature.view(np.int64).reshape(BANDS, ROWS)
    return [xxhash.xxh3_64_intdigest(row.tobytes(), band) - (1 << 63)
            for band, row in enumerate(rows)]


@functools.lru_cache(maxsize=4)
def _bag(text: str) -> frozenset:
    """The multiset of shingles as a set, in which the second `s` is `(s, 2)` and so on."""
    seen: Counter = Counter()
    bag = set()
    for shingle in shingles(text):
        seen[shingle] += 1
        bag.add((shingle, seen[shingle]) if seen[shingle] > 1 else shingle)
    return frozenset(bag)


def similarity(one: str, other: str) -> float:
    """Weighted Jaccard similarity of the two texts' shingles."""
    a, b = _bag(one), _bag(other)
    both = len(a & b)
    return both / (len(a) + len(b) - both) if a or b else 1.0


def verified(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """The (id, centre) pairs whose texts are at least `least` similar."""
    sides = pairs.join(texts, "id").join(
        texts.select(F.col("id").alias("centre"), F.col("text").alias("centre_text")), "centre")

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 3):
                same = [similarity(c, t) >= least
                        for c, t in zip(part.column(2).to_pylist(), part.column(3).to_pylist())]
                yield part.select([0, 1]).filter(pa.array(same, pa.bool_()))

    kind = texts.schema["id"].dataType.simpleString()
    return sides.select("id", "centre", "centre_text", "text").mapInArrow(
        check, f"id {kind}, centre {kind}")


def components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each linked id, as (id, class).

    Each round every id takes the smallest class among its neighbours and then that class's
    own class, so chains shorten by half. Rounds are written out, never held by one machine.
    """
    both = stored(links.union(links.select("centre", "id")).toDF("id", "other").distinct(),
                  "links")
    now = both.groupBy("id").agg(F.least(F.col("id"), F.min("other")).alias("class"))
    now = stored(now, "classes")
    while True:
        near = both.join(now.select(F.col("id").alias("other"), "class"), "other").groupBy(
            "id").agg(F.min("class").alias("near"))
        pulled = now.join(near, "id").select(
            "id", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        jumped = now.select(F.col("id").alias("class"), F.col("class").alias("further"))
        then = stored(pulled.join(jumped, "class", "left").select(
            "id", "old", F.least("class", F.coalesce("further", "class")).alias("class")),
            "classes")
        now = then.select("id", "class")
        if then.where(F.col("old") != F.col("class")).isEmpty():
            return now


def centres_of(members: DataFrame) -> DataFrame:
    """The member of most fame in each bucket, as (band, key, centre)."""
    return members.groupBy("band", "key").agg(F.max_by(
        F.col("id"), F.struct("fame", F.xxhash64("id"))).alias("centre"))


def similar_links(members: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links (id, centre) that join similar texts among the (band, key, id, fame) `members`.

    In each bucket all members are first compared with one centre, the member of most fame,
    which joins most of them. Where the other members are of several classes, they are then joined
    on their rare shingles, so every similar pair that shares a bucket ends up in one class.
    """
    centres = stored(centres_of(members), "centres")
    around = members.join(centres, ["band", "key"]).where(F.col("id") != F.col("centre"))
    first = stored(verified(around.select("id", "centre").distinct(), texts, least), "similar")

    classed = stored(members.join(components(first), "id", "left").withColumn(
        "class", F.coalesce("class", "id")), "classed")
    rest = classed.join(centres, ["band", "key"]).where(F.col("id") != F.col("centre"))
    mixed = rest.groupBy("band", "key").agg(
        F.min("class").alias("one"), F.max("class").alias("other")).where("one != other")
    apart = rest.join(mixed, ["band", "key"], "left_semi").select("id", "class").distinct()
    return first.union(stored(links_between_classes(apart, texts, least), "similar"))


def bag_hashes(text: str) -> np.ndarray:
    """The multiset of shingles as 64-bit numbers, with one of its own for each repeat."""
    seen: Counter = Counter()
    hashes = []
    for shingle in shingles(text):
        hashes.append(xxhash.xxh3_64_intdigest(shingle, seen[shingle]))
        seen[shingle] += 1
    return np.array(hashes, np.uint64).view(np.int64)


def meeting_places(bags: DataFrame, least: float) -> DataFrame:
    """Rows (shingle, id, class, short) of which any two similar texts share a shingle.

    Similar texts share at least `least` of each one's shingles. The rarest shingle that they
    share thus has that many of each text's shingles from the commonest on up to itself, and
    all commoner ones can be left out. In the shorter text of the two the share is at least
    2 * least / (1 + least), and `short` marks the shingles that are rare enough for that.
    """
    held = bags.select("id", "class", F.size("bag").alias("size"),
                       F.explode("bag").alias("shingle"))
    uses = held.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    from_commonest = Window.partitionBy("id").orderBy(F.desc("uses"), "shingle")
    # The small addend keeps shares that are exactly as large from being rounded down.
    share = (F.row_number().over(from_commonest) + 1e-6) / F.col("size")
    return held.join(uses, "shingle").withColumn("share", share).where(
        F.col("share") >= least).select(
        "shingle", "id", "class", (F.col("share") >= 2 * least / (1 + least)).alias("short"))


def joining_pairs(bags: list[np.ndarray], classes: list, short: list[bool],
                  least: float) -> Iterator[tuple[int, int]]:
    """Positions of similar texts that join different classes, one pair for each two joined.

    Texts that are `short` are compared with all others.
    """
    sizes = np.array([len(bag) for bag in bags])
    starts = np.cumsum(sizes) - sizes
    elements = np.unique(np.concatenate(bags), return_inverse=True)[1]
    codes = {name: code for code, name in enumerate(dict.fromkeys(classes))}
    joined = np.array([codes[name] for name in classes])
    held = np.zeros(len(elements), bool)
    for one in np.flatnonzero(short).tolist():
        own = elements[starts[one]:starts[one] + sizes[one]]
        held[own] = True
        both = np.add.reduceat(held[elements], starts, dtype=np.int64)
        held[own] = False
        near = np.flatnonzero((both / (sizes + sizes[one] - both) >= least)
                              & (joined != joined[one]))
        found, at = np.unique(joined[near], return_index=True)
        yield from ((one, other) for other in near[at].tolist())
        joined[np.isin(joined, found)] = joined[one]


def links_between_classes(apart: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Links between similar texts of different classes among the (id, class) rows.

    Texts meet at the rare shingles that they share. Shingles held by the very same texts count
    once. Where many texts meet, they are cut into blocks of bounded size: each piece of the
    short ones meets each piece of all.
    """
    def pieces(there: Column) -> Column:
        return F.greatest(F.ceil(F.count_if(there) / BLOCK_TEXTS),
                          F.ceil(F.sum(F.when(there, F.col("bytes"))) / BLOCK_BYTES))

    kind = texts.schema["id"].dataType.simpleString()
    bags = stored(per_text(texts.join(apart, "id", "left_semi").select("id", "text"),
                           lambda key, text: [(key, bag_hashes(text))],
                           f"id {kind}, bag array<long>").join(apart, "id"), "bags")
    places = stored(meeting_places(bags, least), "meeting-places")
    sizes = bags.select("id", (8 * F.size("bag")).alias("bytes"))
    meetings = places.join(sizes, "id").groupBy("shingle").agg(
        F.min("class").alias("one"), F.max("class").alias("other"),
        F.bit_xor(F.xxhash64("id", "short")).alias("holders"),
        pieces(F.col("short")).alias("lefts"), pieces(F.lit(True)).alias("rights")).where(
        "one != other and lefts > 0").groupBy("holders", "lefts", "rights").agg(
        F.min("shingle").alias("shingle"))
    cut = stored(places.join(meetings.drop("holders"), "shingle"), "meetings")

    own, every = F.xxhash64("id"), "explode(sequence(0L, {} - 1))"
    left = cut.where("short").select(
        "shingle", "id", "class", "short", F.pmod(own, "lefts").alias("left"),
        F.expr(every.format("rights")).alias("right"))
    # Where all texts fit one block, the short ones are there already.
    right = cut.where("not short or lefts * rights > 1").select(
        "shingle", "id", "class", F.lit(False).alias("short"),
        F.expr(every.format("lefts")).alias("left"), F.pmod(own, "rights").alias("right"))

    def compare(block: pa.Table) -> pa.Table:
        ids, classes, short = (block[name].to_pylist() for name in ("id", "class", "short"))
        found = [bag.values.to_numpy() for bag in block["bag"]]
        pairs = list(joining_pairs(found, classes, short, least))
        return pa.table({"id": pa.array([ids[one] for one, _ in pairs], block["id"].type),
                         "centre": pa.array([ids[other] for _, other in pairs],
                                            block["id"].type)})

    return left.union(right).join(bags.select("id", "bag"), "id").groupBy(
        "shingle", "left", "right").applyInArrow(compare, f"id {kind}, centre {kind}").distinct()


def near_duplicate_classes(docs: DataFrame, least: float = LEAST_SIMILARITY,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row (doc_id, class_id, copies) per document id; the class is its smallest id.

    Texts at least `least` similar share a class, as do equal ones; a chain of similar texts
    is one class. `copies` counts the ids with the very same text. Texts without words are
    alike only if equal. NULL texts, of which nothing is known, are classes of their own.
    Rows without an id are left out, and repeated rows count once.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def sign(key, text):
        if text is None:
            yield key, None, []
        else:
            yield key, xxhash.xxh3_128_digest(text.encode()), band_keys(text)

    signed = stored(per_text(rows, sign, f"id {kind}, digest binary, bands array<long>"),
                    "signatures")
    # Equal texts are reduced to the one with the smallest id.
    known = signed.where(F.col("digest").isNotNull()).select("id", "digest")
    firsts = stored(known.distinct().groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "equal-texts")
    buckets = signed.join(firsts.select(F.col("first").alias("id")), "id", "left_semi").select(
        "id", F.posexplode("bands").alias("band", "key")).distinct()
    sizes = buckets.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(buckets.join(sizes, ["band", "key"]), "buckets")
    fame = shared.groupBy("id").agg(F.sum("size").alias("fame"))
    members = stored(shared.join(fame, "id").select("band", "key", "id", "fame"), "members")
    texts = stored(rows.join(fame, "id", "left_semi").dropDuplicates(["id"]), "candidates")

    found = components(similar_links(members, texts, least))
    classes = firsts.join(found, firsts["first"] == found["id"], "left").select(
        "digest", F.coalesce("class", "first").alias("class_id"), "copies")
    return signed.select("id", "digest").distinct().join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("copies", F.lit(1)).alias("copies"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The first document of each class, with its columns as they are.

    Rows without an id stay, and of rows alike in id and text one is kept.
    """
    classes = near_duplicate_classes(docs)
    return without_ids(docs, classes.where(F.col("doc_id") != F.col("class_id"))).dropDuplicates(
        ["doc_id", "text"])


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))
