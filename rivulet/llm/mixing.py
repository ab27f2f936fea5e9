"""Mix sources to target weights with DataFrame functions only.

Each source is cut into blocks that hold random documents. A source's target becomes a quota of
whole passes over its blocks and a part of one more. A splitting tree deals the quotas of all sources
out to the output shards: at each node, the left half draws its blocks from those of the node without
replacement, so the counts by source follow the multivariate hypergeometric law. Every shard then takes
the next blocks of each source, which no other shard has, and is shuffled by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOCS_PER_BLOCK = 32
MAX_BLOCKS = 4096
MAX_REPEATS = 3
ORDERS = 256
BROADCAST_SOURCES = 10_000

_WORD = r"[^\x20\x09-\x0D]+"
_CHANCE = "shiftrightunsigned(xxhash64({seed}, node, size(state.taken), i), 11) * pow(2D, -53)"
# Of `units` blocks, each goes left while its chance is below the share of places still open there.
_DRAW = """
aggregate(if(units > 0, sequence(1L, units), cast(array() as array<bigint>)),
          named_struct('open', state.open, 'rest', state.rest, 'got', 0L),
          (a, i) -> if(%s * a.rest < a.open,
                       named_struct('open', a.open - 1L, 'rest', a.rest - 1L, 'got', a.got + 1L),
                       named_struct('open', a.open, 'rest', a.rest - 1L, 'got', a.got)))
""" % _CHANCE
_LEFT = """
aggregate(quotas,
          named_struct('open', aggregate(quotas, 0L, (n, x) -> n + x) div 2,
                       'rest', aggregate(quotas, 0L, (n, x) -> n + x), 'taken', cast(array() as array<bigint>)),
          (state, units) -> transform(array(%s), d -> named_struct(
              'open', d.open, 'rest', d.rest, 'taken', concat(state.taken, array(d.got))))[0],
          state -> state.taken)
""" % _DRAW


# In each of many random orders, take a document if that brings the total nearer to `rest`; keep the nearest total.
_NEAREST = """
array_min(transform(sequence(1, {orders}), k -> aggregate(
    array_sort(transform(items, d -> named_struct('place', xxhash64({seed}, k, d.doc_id), 'doc_id', d.doc_id, 'size', d.size))),
    named_struct('total', 0L, 'ids', slice(transform(items, d -> d.doc_id), 1, 0)),
    (a, d) -> if(abs(a.total + d.size - rest) < abs(a.total - rest),
                 named_struct('total', a.total + d.size, 'ids', concat(a.ids, array(d.doc_id))), a),
    a -> named_struct('off', abs(a.total - rest), 'ids', a.ids)))).ids
"""


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def _targets(sources: DataFrame) -> DataFrame:
    """Add `target`: shares of all words by weight, none above three times its source, the excess shared again."""
    everything = Window.partitionBy()
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    return (sources
            .withColumn("weight", (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % 3 + 1)
            .withColumn("most", F.col("source_size") * float(MAX_REPEATS)).withColumn("ratio", F.col("most") / F.col("weight"))
            .withColumn("level", (F.sum("source_size").over(everything) - before) / weight_left)
            .withColumn("level", F.max(F.when(F.col("ratio") >= F.col("level"), F.col("level"))).over(everything))
            .withColumn("target", F.least("most", F.col("level") * F.col("weight")))
            .drop("most", "ratio", "level"))


def _deal(sources: DataFrame, shards: int, seed: int) -> DataFrame:
    """Add `bounds`: after which of its blocks each shard but the last has had its share of a source."""
    if shards & (shards - 1):
        raise ValueError("shards must be a power of two")
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    tree = numbered.agg(F.transform(F.array_sort(F.collect_list(F.struct("number", "units"))), lambda x: x["units"]).alias("quotas"))
    tree = tree.withColumn("node", F.lit(1).cast("long"))
    for _ in range(shards.bit_length() - 1):
        tree = tree.withColumn("taken", F.expr(_LEFT.format(seed=seed))).select(F.explode(F.array(
            F.struct((F.col("node") * 2).alias("node"), F.col("taken").alias("quotas")),
            F.struct((F.col("node") * 2 + 1).alias("node"), F.zip_with("quotas", "taken", lambda q, t: q - t).alias("quotas")))).alias("x")).select("x.*")
    shares = tree.select("node", F.posexplode("quotas").alias("position", "units"))
    so_far = F.sum("units").over(Window.partitionBy("position").orderBy("node"))
    bounds = (shares.withColumn("bound", so_far).groupBy((F.col("position") + 1).alias("number"))
              .agg(F.slice(F.array_sort(F.collect_list("bound")), 1, shards - 1).alias("bounds")))
    return numbered.join(bounds, "number").drop("number")


def _with_sources(rows: DataFrame, sources: DataFrame) -> DataFrame:
    plan = sources.withColumnRenamed("source", "_source")
    plan = F.broadcast(plan) if sources.count() <= BROADCAST_SOURCES else plan
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _in_blocks(sized: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Add the source's plan, a random `block`, and `tier`: 0 up to twice the source's mean size, one more for each doubling."""
    doublings = F.ceil(F.log2(F.col("size") * F.col("n_docs") / F.nullif(F.col("source_size"), F.lit(0)))) - 1
    return (_with_sources(sized, sources).withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.col("blocks")))
            .withColumn("tier", F.greatest(F.lit(0), doublings)))


def _swaps(placed: DataFrame, sources: DataFrame) -> DataFrame:
    """Add how the part of a pass meets `rest`: blocks before `whole`, but for the documents that are swapped.

    The next whole block does not fit. Documents of all later blocks fill the gap, or where their shorter ones cannot,
    that block is taken too and as many words are left out (`trim`). Shorter documents are swapped first, so that a
    very long one neither leaves a gap nor overshoots. `open` words are swapped: the cells (tier, block) before
    `last_cell`, which hold `before` words, and some documents of that one. No block from `reached` on gives any.
    """
    source = Window.partitionBy("source")
    at_most = lambda value, of: F.coalesce(F.max(F.when(of, F.col(value))).over(source), F.lit(0))
    short = lambda of: F.coalesce(F.sum(F.when(of & (F.col("tier") == 0), F.col("words"))).over(source), F.lit(0))
    cells = (placed.groupBy("source", "block", "tier", "rest").agg(F.sum("size").alias("words"))
             .withColumn("until", F.sum("words").over(source.orderBy("block")))  # all tiers of a block have one value
             .withColumn("end", F.col("block") + 1).withColumn("fits", F.col("until") <= F.col("rest"))
             .withColumn("given", at_most("until", F.col("fits"))).withColumn("whole", at_most("end", F.col("fits")))
             .withColumn("next_end", F.min(F.when(~F.col("fits"), F.col("end"))).over(source))
             .withColumn("over", F.min(F.when(~F.col("fits"), F.col("until"))).over(source) - F.col("rest"))
             .withColumn("gap", F.col("rest") - F.col("given"))
             .withColumn("trim", F.coalesce((short(~F.col("fits")) < F.col("gap")) & (short(F.col("end") <= F.col("next_end")) >= F.col("over")), F.lit(False)))
             .withColumn("whole", F.when(F.col("trim"), F.col("next_end")).otherwise(F.col("whole")))
             .withColumn("open", F.when(F.col("trim"), F.col("over")).otherwise(F.col("gap")))
             .withColumn("swappable", (F.col("block") < F.col("whole")) == F.col("trim")))
    so_far = Window.partitionBy("source", "swappable").orderBy("tier", "block").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("words").over(so_far), F.lit(0)))
    used = F.col("swappable") & (F.col("before") < F.col("open"))
    plan = cells.groupBy(F.col("source").alias("_source")).agg(
        F.first("whole").alias("whole"), F.first("trim").alias("trim"), F.first("open").alias("open"),
        F.greatest(F.first("whole"), F.max(F.when(used, F.col("end")))).alias("reached"),
        F.max(F.when(used, F.struct("tier", "block"))).alias("last_cell"), F.max(F.when(used, F.col("before"))).alias("before"))
    return sources.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def _nearest(placed: DataFrame, seed: int) -> DataFrame:
    """For sources of one block, the documents (doc_id, source) whose sizes together come nearest to `rest`."""
    items = (placed.where("blocks = 1").groupBy("source", "doc_id").agg(F.sum("size").alias("size"), F.first("rest").alias("rest"))
             .groupBy("source").agg(F.first("rest").alias("rest"), F.collect_list(F.struct("doc_id", "size")).alias("items")))
    return items.select(F.explode(F.expr(_NEAREST.format(orders=ORDERS, seed=seed))).alias("doc_id"), "source")


def mix_sources(docs: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """How often, and into which shards, the mix takes every row of docs (doc_id, text, source).

    A document's size is its number of words; null, empty and blank texts have none. Sources in code point
    order, null last, weigh 1, 2, 3, repeating, and share as many words as there are in all. No source may give
    more than three times its size; what it cannot give is shared again by weight. Whole documents are taken, so
    a source misses its target by about half of one document, and not of a very long one while shorter ones can
    make up for it. In a source of at most DOCS_PER_BLOCK documents, those are sought that come nearest together. Choices depend on doc_id and seed alone, so reruns agree; rows that repeat an id in a source are
    chosen alike. Other columns are ignored; no rows give no rows.

    Returns doc_id, size, source_size, target, copies and shards (one for each copy).
    """
    return _mix(docs, shards, seed).drop("source")


def _mix(docs: DataFrame, shards: int, seed: int) -> DataFrame:
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    sources = _targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")))
    blocks = F.least(F.ceil(F.col("n_docs") / DOCS_PER_BLOCK), F.lit(MAX_BLOCKS)).cast("long")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    sources = (sources.withColumn("blocks", blocks).withColumn("passes", passes)
               .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")).checkpoint())

    placed = _in_blocks(sized, sources.select("source", "source_size", "n_docs", "blocks", "rest"), seed)
    sources = _swaps(placed, sources).withColumn("units", F.col("passes") * F.col("blocks") + F.col("reached"))
    sources = _deal(sources, shards, seed).drop("weight", "reached").checkpoint()

    placed = _in_blocks(sized, sources, seed)
    swappable = placed.where("blocks > 1").where((F.col("block") < F.col("whole")) == F.col("trim")).withColumn("cell", F.struct("tier", "block"))
    in_cell = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (swappable.where("cell = last_cell").withColumn("until", F.col("before") + F.sum("size").over(in_cell))
            .where("until - size / 2 <= open"))
    swapped = (swappable.where("cell < last_cell").select("doc_id", "source").union(last.select("doc_id", "source")).union(_nearest(placed, seed)).distinct()
               .toDF("_swapped_id", "_swapped_source").withColumn("_swapped", F.lit(True)))
    once_more = ((F.col("blocks") > 1) & (F.col("block") < F.col("whole"))) != F.coalesce("_swapped", F.lit(False))
    copies = F.col("passes") + once_more.cast("int")
    shard = lambda copy: F.size(F.filter("bounds", lambda bound: bound <= copy * F.col("blocks") + F.col("block")))
    return (placed.join(swapped, F.col("doc_id").eqNullSafe(F.col("_swapped_id")) & F.col("source").eqNullSafe(F.col("_swapped_source")), "left")
            .withColumn("copies", F.least(copies, F.lit(MAX_REPEATS)).cast("int"))
            .withColumn("shards", F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), shard))
                        .otherwise(F.array().cast("array<int>")))
            .select("doc_id", "source", "size", "source_size", "target", "copies", "shards"))


def mixed_documents(docs: DataFrame, shards: int = 8, seed: int = 1) -> DataFrame:
    """The rows of docs that the mix takes, each as often as it takes them, with all their columns.

    Rows come shard after shard, in random order within each, so that training reads the sources well mixed and the
    copies of a document apart. A shard may span many partitions. Reruns give the same order, but for repeated rows.
    """
    taken = (_mix(docs, shards, seed).where("copies > 0")
             .select(F.col("doc_id").alias("_taken_id"), F.col("source").alias("_taken_source"), F.col("shards").alias("_shards")).distinct())
    same = docs["doc_id"].eqNullSafe(taken["_taken_id"]) & docs["source"].eqNullSafe(taken["_taken_source"])
    return (docs.join(taken, same).select(*(docs[c] for c in docs.columns), F.posexplode("_shards").alias("_copy", "_shard"))
            .withColumn("_place", F.xxhash64(F.lit(seed + 2), "doc_id", "source", "_copy"))
            .orderBy("_shard", "_place").drop("_copy", "_shard", "_place"))
