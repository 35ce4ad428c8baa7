"""Similarity join on word shingles, and the groups of documents it links.

Two documents link when their shingle sets are similar enough. Similar sets must
share tokens among the rarest of each (the prefix), so only prefixes are joined. A
prefix that is a few tokens longer must share as many more, which spares checks of
documents that meet by chance; each document takes the length with the lowest
estimated cost, from the estimated frequencies of its tokens. What two prefixes leave
over bounds what the sets can share beyond them; the prefixes must share the rest.
Most tokens of a prefix occur nowhere else. All prefixes are dealt out in packed blocks,
by parts of the token space, and only the tokens that several sets hold become rows.

Groups of copies never become all pairs. Equal sets count as one. First, each document
is compared with the most typical one for each token of its prefix. The best of those
is its home, which all versions of one text have in common. The joins that follow only
look at pairs not yet in one group, as other links would not change the groups. Two
documents of one home that share more than either shares with the home must have tokens
in common that the home lacks, so they are joined on those few; all others are joined
on their prefixes. Both joins leave out the tokens that most others hold, as many as
still leave one in common with every similar set (see :func:`met_beyond_home` and
:func:`least_held`); so a passage that many documents quote doesn't pair them all. Every
pair is checked on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappush, heappushpop

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.llm import textbytes as tb
from starmart.llm.graph import are_members, connected_components, filter_bits, member_filter
from starmart.session import materialize, new_run_dir

# Counters of the frequency estimate (16 MB, whatever the input), and how they are cut up for adding.
COUNTER_BITS, SLICES = 22, 64
# Longest extension of a prefix, and the cost of checking a pair against joining two tokens.
MOST_LEVELS, CHECK_COST = 8, 40
# Documents that a task splits and hashes at a time.
ROWS = 500

# Prefix tokens that a task handles at a time; also how many a part of the token space holds, about, and the least bits that name a part.
BLOCK, PART_BITS = 1 << 18, 10

# Bits of a set's parity (see :func:`parity`).
PARITY_BITS = 512

SKETCH = "row long, doc_id {id}, n int, set long, parity array<long>, slice int, counts binary"
BLOCKS = "part int, rows array<long>, tokens array<int>, places array<int>"


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its word shingles (see :func:`ngram_groups`)."""
    for first, last, data, offsets in tb.blocks(texts):
        data = tb.ASCII_LOWER[data]
        starts, ends, first_word = tb.words(data, offsets, tb.WHITE_SPACE)
        hashes, runs = tb.shingle_hashes(tb.word_hashes(data, starts, ends), first_word, words)
        for row in range(last - first):
            yield np.unique(hashes[runs[row]:runs[row + 1]])


def _profiles(batches: Iterator[pa.RecordBatch], words: int, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row for each document, and at the end the task's token counts in slices."""
    counts = np.zeros(1 << COUNTER_BITS, np.int32)
    for batch in batches:
        sizes, sets, parities = [], [], []
        for found in shingle_sets(batch["text"], words):
            np.add.at(counts, found >> np.uint64(64 - COUNTER_BITS), 1)
            sizes.append(len(found))
            sets.append(tb.mixed(found + np.uint64(len(found))).sum(dtype=np.uint64))
            parities.append(parity(found))
        n = len(sizes)
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["doc_id"], pa.array(sizes, pa.int32()), np.array(sets, np.uint64).view(np.int64),
             pa.array(parities, pa.list_(pa.int64())), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], schema=schema)
    nothing = [pa.nulls(SLICES, field.type) for field in schema][:5]
    parts = _packed(counts)
    yield pa.RecordBatch.from_arrays([*nothing, pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())],
                                     schema=schema)


def _packed(values: np.ndarray) -> list[bytes]:
    """An array in compressed slices, so that different tasks can add them up."""
    return [pa.compress(part.tobytes(), "zstd", asbytes=True) for part in np.split(values, SLICES)]


def _unpacked(part: bytes, size: int, kind: type) -> np.ndarray:
    """One slice of an array of ``size`` values."""
    return np.frombuffer(pa.decompress(part, size // SLICES * np.dtype(kind).itemsize, "zstd"), kind)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of each slice of the counters."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist(), strict=True):
            total[part] = total.get(part, 0) + _unpacked(counts, 1 << COUNTER_BITS, np.int32).astype(np.int64)
    parts = [np.minimum(x, np.iinfo(np.int32).max).astype(np.int32).tobytes() for x in total.values()]
    yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([pa.compress(x, "zstd", asbytes=True) for x in parts], pa.binary())],
                                     ["slice", "counts"])


def _shortest(n, percent: int):
    """How many tokens the prefix of a set of ``n`` must have."""
    return n - (n * percent + 99) // 100 + 1


def prefix(tokens: np.ndarray, counts: np.ndarray, noise: float, percent: int) -> np.ndarray:
    """The tokens to join on, rarest first."""
    frequency = counts[tokens >> np.uint64(64 - COUNTER_BITS)]
    order = np.argsort(frequency, kind="stable")
    shortest = _shortest(len(tokens), percent)
    levels = np.arange(1, min(MOST_LEVELS, len(tokens) - shortest + 1) + 1)
    met = np.cumsum(np.maximum(frequency[order] - noise, 0))[shortest + levels - 2]
    level = int(levels[np.argmin(shortest + levels + met + CHECK_COST * met / levels)])
    return tokens[order[:shortest + level - 1]]


def _blocks(batches: Iterator[pa.RecordBatch], words: int, percent: int, counts: np.ndarray, members: np.ndarray,
            bits: int) -> Iterator[pa.RecordBatch]:
    """The prefixes of the documents that pass the filter ``members``, in blocks for each part of the token space.

    A part has the tokens with the same first ``bits`` bits; the next 32 stand for the token. A place is MOST_LEVELS
    times the token's position in the prefix, plus how many tokens the prefix is longer than it must be.
    """
    noise = float(np.median(counts))
    rows, tokens, places, held = [], [], [], 0
    for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
        batch = _members(batch, members)
        for row, found in zip(batch["row"].to_pylist(), shingle_sets(batch["text"], words), strict=True):
            if len(found):
                first = prefix(found, counts, noise, percent)
                rows.append(np.full(len(first), row))
                tokens.append(first)
                places.append(np.arange(len(first), dtype=np.int32) * MOST_LEVELS + len(first) - _shortest(len(found), percent))
                held += len(first)
        if held >= BLOCK:
            yield _by_part(*map(np.concatenate, (rows, tokens, places)), bits)
            rows, tokens, places, held = [], [], [], 0
    if held:
        yield _by_part(*map(np.concatenate, (rows, tokens, places)), bits)


def _members(batch: pa.RecordBatch, members: np.ndarray) -> pa.RecordBatch:
    """The rows that pass a filter (see :func:`member_filter`)."""
    return batch.filter(pa.array(are_members(members, batch["row"].to_numpy(zero_copy_only=False).view(np.uint64))))


def _by_part(rows: np.ndarray, tokens: np.ndarray, places: np.ndarray, bits: int) -> pa.RecordBatch:
    parts = (tokens >> np.uint64(64 - bits)).astype(np.int32)
    order = np.argsort(parts, kind="stable")
    found, starts = np.unique(parts[order], return_index=True)
    starts = pa.array([*starts, len(parts)], pa.int32())
    tokens = (tokens >> np.uint64(32 - bits)).astype(np.uint32).view(np.int32)
    return pa.RecordBatch.from_arrays([pa.array(found), *(pa.ListArray.from_arrays(starts, x[order]) for x in (rows, tokens, places))],
                                      ["part", "rows", "tokens", "places"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The tokens of one part that several documents hold, with all their rows and places.

    Only the first holder of each token is kept, so memory doesn't grow with the number of holders.
    A document given several times counts once, but may be returned again in a later block.
    """
    seen = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, bool)
    waiting, held = [], 0
    for batch in batches:
        for n in range(len(batch)):
            rows, tokens, places = (batch[c][n].values.to_numpy() for c in ("rows", "tokens", "places"))
            waiting.append((rows, (np.int64(batch["part"][n].as_py()) << 32) + tokens.view(np.uint32), places, np.ones(len(rows), bool)))
            held += len(rows)
            if held >= BLOCK:
                found, seen = _met([seen, *waiting])
                yield found
                waiting, held = [], 0
    yield _met([seen, *waiting])[0]


def _met(blocks: list[tuple]) -> tuple[pa.RecordBatch, tuple]:
    """What several rows hold and wasn't returned yet (the last array of a block), and the first holder of each token."""
    rows, tokens, places, new = map(np.concatenate, zip(*blocks, strict=True))
    # A holder that was returned stands before its own repetition.
    order = np.lexsort((new, rows, tokens))
    again = np.zeros(len(order), bool)
    again[1:] = (np.diff(tokens[order]) == 0) & (np.diff(rows[order]) == 0)
    order = order[~again]
    rows, tokens, places, new = (x[order] for x in (rows, tokens, places, new))
    _, starts, times = np.unique(tokens, return_index=True, return_counts=True)
    out = new & np.repeat(times > 1, times)
    ends = pa.array([*range(0, int(out.sum()), ROWS), int(out.sum())], pa.int32())
    found = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(ends, x[out]) for x in (rows, tokens, places)], ["rows", "tokens", "places"])
    return found, (rows[starts], tokens[starts], places[starts], (new & ~out)[starts])


def least_held(n: int, places: np.ndarray, holders: np.ndarray, percent: int) -> np.ndarray:
    """Which tokens of its prefix a set of ``n`` must be joined on to meet all similar sets that aren't smaller.

    ``places`` are the positions, in ascending order, of the tokens that other sets hold, ``holders`` how many do.
    Of its first n - q + 1 tokens, a set shares more than needed - q with the prefix of a similar one, where q is
    ``percent`` % of the other's size, rounded up. So needed - q of them may be left out: those with the most holders.
    """
    q = n - np.arange(_shortest(n, percent))
    other = np.maximum((q - 1) * 100 // percent + 1, n)
    spare = -(-(n + other) * percent // (100 + percent)) - q
    kept = np.zeros(len(places), bool)
    left_out: list[tuple[int, int]] = []
    for token, (place, held) in enumerate(zip(places.tolist(), holders.tolist(), strict=True)):
        if place >= len(spare):
            break
        if len(left_out) < spare[place]:
            heappush(left_out, (held, token))
        else:
            kept[heappushpop(left_out, (held, token))[1]] = True
    return kept


def parity(tokens: np.ndarray) -> np.ndarray:
    """For each of PARITY_BITS bins, whether an odd number of the tokens falls in it.

    Two sets differ in at least as many tokens as their parities differ in bits.
    """
    bins = tb.mixed(tokens) % np.uint64(PARITY_BITS)
    odd = np.bincount(bins.astype(np.int64), minlength=PARITY_BITS) % 2
    return np.packbits(odd.astype(bool)).view(np.int64)


def _sized(sketches: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) with the sizes of their sets, n and m, and whether their parities allow them to be similar."""
    for side in "ab":
        pairs = pairs.join(sketches.select(F.col("row").alias(side), F.struct("n", "parity").alias(f"of_{side}")), side)
    differ = F.aggregate(F.zip_with("of_a.parity", "of_b.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    both = F.col("of_a.n") + F.col("of_b.n")
    return pairs.withColumns({"n": F.col("of_a.n"), "m": F.col("of_b.n"), "may": differ <= both - 2 * _needed(both, percent)}).drop("of_a", "of_b")


def pack_texts(texts: pa.Array) -> pa.Array:
    """Each text compressed by itself, after its length in bytes: a third less to shuffle than as text."""
    return pa.array([None if x is None else len(x).to_bytes(4, "little") + pa.compress(x, "zstd", asbytes=True)
                     for x in texts.cast(pa.binary()).to_pylist()], pa.binary())


def unpack_texts(packed: pa.Array) -> pa.Array:
    return pa.array([None if x is None else pa.decompress(x[4:], int.from_bytes(x[:4], "little"), "zstd", asbytes=True)
                     for x in packed.to_pylist()], pa.binary()).cast(pa.string())


def _compared(texts: DataFrame, pairs: DataFrame, words: int, least: int) -> DataFrame:
    """The pairs with ``outside``, the tokens of a that b lacks; it is null where b has under ``least`` % of them."""
    pairs = materialize(pairs)
    members = member_filter(pairs.select(F.explode(F.array("a", "b")).alias("row")), "row")
    if not members:
        return pairs.withColumn("outside", F.lit(None).cast("array<bigint>"))

    shared = texts.sparkSession.sparkContext.broadcast(filter_bits(members))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, ROWS) for b in batches for at in range(0, len(b), ROWS)):
            batch = _members(batch, shared.value)
            yield pa.RecordBatch.from_arrays([batch["row"], pack_texts(batch["text"])], ["row", "text"])

    # Both joins read the texts as this step deals them out, so they are shuffled once.
    texts = texts.mapInArrow(packed, "row long, text binary").dropDuplicates(["row"])

    @F.arrow_udf("array<bigint>")
    def outside(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        sides = ((shingle_sets(unpack_texts(x.slice(at, ROWS)), words) for x in (left, right)) for at in range(0, len(left), ROWS))
        for a, b in (pair for both in sides for pair in zip(*both, strict=True)):
            lacking = np.setdiff1d(a, b, assume_unique=True)
            out.append(lacking.view(np.int64) if 100 * (len(a) - len(lacking)) >= least * len(a) else None)
        return pa.array(out, pa.list_(pa.int64()))

    return (pairs.join(texts.select(F.col("row").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("row").alias("b"), F.col("text").alias("right")), "b")
            .withColumn("outside", outside("left", "right")).drop("left", "right"))


def _links(compared: DataFrame, percent: int) -> DataFrame:
    """Those of the compared pairs whose whole sets are similar enough."""
    shared = F.col("n") - F.size("outside")
    return compared.where(F.col("outside").isNotNull() & (100 * shared >= percent * (F.col("n") + F.col("m") - shared))).select("a", "b")


def _needed(both: Column, percent: int) -> Column:
    """How many tokens two similar sets share, from the sum of their sizes."""
    return F.ceil(both * percent / (100 + percent) - 1e-9)


def _of_pair(percent: int) -> tuple[Column, Column, Column]:
    """Of sets a and b: how many tokens they must share, how many of those their home can have, and whether b is the smaller, in another group."""
    smaller = F.struct("b.n", "b.row") < F.struct("a.n", "a.row")
    return _needed(F.col("a.n") + F.col("b.n"), percent), F.least("a.held", "b.held"), (F.col("a.group") != F.col("b.group")) & smaller


def met_beyond_home(homes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of one home that may be similar, among those that must share more than either shares with the home.

    ``homes`` has row, group, home, n (the set's size), held (how many tokens the home has) and outside, those that it lacks.
    Pairs inside a group are left out. ``most`` is how many tokens a set can share outside if this is the one that fewest sets
    hold. Similar sets meet in a token for which that is enough on both sides; a passage that many documents quote seldom is.
    """
    tokens = homes.select("row", "home", "n", "held", "group", F.explode("outside").alias("token"))
    # Tokens that only one group holds lead to no other.
    holders = (tokens.groupBy("home", "token").agg(F.count("*").alias("holders"), F.min("group").alias("first"), F.max("group").alias("last"))
               .where("first != last").drop("first", "last"))
    most = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("holders"), "token"))
    tokens = materialize(tokens.join(holders, ["home", "token"]).withColumn("most", most).drop("holders")
                         .where(f"most >= (n * {percent}L + 99) div 100 - held"))
    a, b = tokens.alias("a"), tokens.where(F.col("most") >= _needed(F.col("n") + F.col("n"), percent) - F.col("held")).alias("b")
    needed, held, apart = _of_pair(percent)
    enough = (needed > held) & (F.least("a.most", "b.most") >= needed - held)
    return (a.join(b, (F.col("a.home") == F.col("b.home")) & (F.col("a.token") == F.col("b.token")) & apart & enough)
            .select(F.col("a.row").alias("a"), F.col("b.row").alias("b")).distinct())


def ngram_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", words: int = 5,
                 percent: int = 75) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    A document's set has every run of ``words`` words, split at white space, with A-Z
    lower-cased; a shorter text has one run, null and texts without words none.
    Documents link when the shared shingles are at least ``percent`` % of all that the
    two have; component_id is the smallest id that links lead to, itself included.
    Documents without shingles stand alone. Rows given twice are returned twice.
    """
    spark = documents.sparkSession
    texts = documents.select(tb.row_key(id_column, text_column).alias("row"), F.col(id_column).alias("doc_id"),
                             F.col(text_column).alias("text"))
    kind = documents.schema[id_column].dataType.simpleString()
    schema = SKETCH.format(id=kind)
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)
    folder = new_run_dir(spark, "shingles")
    texts.mapInArrow(lambda b: _profiles(b, words, arrow), schema).write.parquet(f"{folder}/profiles")
    profiles = spark.read.schema(schema).parquet(f"{folder}/profiles")
    parts = (profiles.where("slice is not null").select("slice", "counts").repartition("slice")
             .mapInArrow(_added, "slice int, counts binary").orderBy("slice").collect())
    profiles = profiles.where("slice is null").drop("slice", "counts")
    counts = spark.sparkContext.broadcast(np.concatenate([_unpacked(r.counts, 1 << COUNTER_BITS, np.int32) for r in parts]))
    texts = texts.select("row", "text")
    # One document stands for all with the same set. The filter lets a few of the others pass, which changes no group.
    sets = materialize(profiles.where("n > 0").groupBy("n", "set").agg(F.min("row").alias("row"), F.min("doc_id").alias("least")))
    members = spark.sparkContext.broadcast(filter_bits(member_filter(sets, "row")))
    sketches = profiles.where("n > 0").select("row", "n", "parity").dropDuplicates(["row"])

    # The largest table of all, so it is dealt out only once, and packed.
    most = int(counts.value.sum(dtype=np.int64)) * (100 - percent) // 100
    bits = min(max(PART_BITS, (most // BLOCK).bit_length()), 30)
    blocks = texts.mapInArrow(lambda b: _blocks(b, words, percent, counts.value, members.value, bits), BLOCKS)
    tokens = materialize(blocks.groupBy("part").applyInArrow(_shared, "rows array<long>, tokens array<long>, places array<int>")
                         .select(F.explode(F.arrays_zip("rows", "tokens", "places")).alias("of"))
                         .select(F.col("of.rows").alias("row"), F.col("of.tokens").alias("token"), F.col("of.places").alias("place")))
    # ``rest`` counts a set's tokens after the prefix, ``met`` those in it that other prefixes have; ``own`` is the share of the others.
    length = F.expr(f"n - (n * {percent}L + 99) div 100 + 1 + longer")
    known = materialize(
        tokens.groupBy("row").agg(F.count("*").alias("met"), F.first(F.col("place") % MOST_LEVELS).alias("longer"))
        .join(sketches.select("row", "n"), "row")
        .select("row", "n", "met", (F.col("n") - length).cast("int").alias("rest"), ((length - F.col("met")) / F.col("n")).cast("float").alias("own")))
    tokens = tokens.select("row", "token", F.expr(f"place div {MOST_LEVELS}").cast("int").alias("at")).join(known, "row")

    pairs = (tokens.withColumn("other", F.min(F.struct("own", "row", "n")).over(Window.partitionBy("token")))
             .where(F.least("n", "other.n") * 100 >= F.greatest("n", "other.n") * percent)
             .select(F.col("row").alias("a"), "other").distinct())
    pairs = (pairs.join(pairs.groupBy("a").agg(F.min("other").alias("home")), "a")
             .select("a", F.col("other.row").alias("b"), (F.col("other") == F.col("home")).alias("home")))
    compared = materialize(_compared(texts, _sized(sketches, pairs, percent).where("home or may"), words, min(percent, 50)))
    links = _links(compared, percent)
    groups = connected_components(links).withColumnRenamed("node", "row")
    # ``held``: how much of a document its home has.
    homes = compared.where("home and outside is not null").select(
        F.col("a").alias("row"), F.col("b").alias("home"), "n", (F.col("n") - F.size("outside")).alias("held"), "outside")

    def in_groups(rows: DataFrame) -> DataFrame:
        return rows.join(groups, "row", "left").withColumn("group", F.coalesce("component", "row")).drop("component")

    pairs = met_beyond_home(in_groups(homes), percent)

    # Tokens that only one group holds lead to no other.
    tokens = in_groups(tokens.drop("own").join(homes.select("row", "home", "held"), "row", "left"))
    holders = Window.partitionBy("token")
    tokens = (tokens.withColumns({"holders": F.count("*").over(holders), "apart": F.min("group").over(holders) != F.max("group").over(holders)})
              .where("apart").drop("apart"))

    @F.arrow_udf("array<boolean>")
    def joined(sizes: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for n, of in zip(sizes.to_pylist(), found, strict=True):
            out.append(least_held(n, of.values.field("at").to_numpy(), of.values.field("holders").to_numpy(), percent))
        return pa.array(out, pa.list_(pa.bool_()))

    of_row = ["row", "n", "met", "rest", "home", "held", "group"]
    few = (tokens.groupBy(of_row)
           .agg(F.sort_array(F.collect_set(F.struct("at", "holders", "token"))).alias("found"))
           .withColumn("joined", joined("n", "found"))
           .select(*of_row, F.explode(F.filter("found", lambda _, k: F.col("joined")[k])).alias("of"))
           .select(*of_row, F.col("of.at").alias("at"), F.col("of.token").alias("token")))
    a, b = tokens.alias("a"), few.alias("b")
    needed, held, apart = _of_pair(percent)
    first = F.col("b.at") <= F.col("b.n") - F.expr(f"(a.n * {percent}L + 99) div 100")
    # Similar sets have few tokens of their own, so a shared one stands at nearly the same place in both.
    shift = F.col("a.at") - F.col("b.at")
    near = (shift <= F.col("a.n") - needed) & (-shift <= F.col("b.n") - needed)
    # Documents that meet others in fewer tokens than a pair must share need not be paired.
    enough = F.least("a.met", "b.met") >= needed - F.greatest("a.rest", "b.rest")
    at_home = F.coalesce((F.col("a.home") == F.col("b.home")) & (needed > held), F.lit(False))
    met = a.join(b, (F.col("a.token") == F.col("b.token")) & apart & first & near & enough & ~at_home)
    pairs = pairs.unionByName(met.select(F.col("a.row").alias("a"), F.col("b.row").alias("b")).distinct())
    pairs = _sized(sketches, materialize(pairs), percent).where("may")
    groups = connected_components(links.unionByName(_links(_compared(texts, pairs, words, percent), percent)))

    named = sets.join(groups.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = materialize(named.join(least, "component").select("n", "set", "component_id"))
    # What is returned reads stored tables only.
    counts.destroy()
    members.destroy()
    return profiles.join(named, ["n", "set"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
