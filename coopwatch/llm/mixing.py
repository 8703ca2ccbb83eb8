"""Mixing sources to target weights, into shards that each look like a random cut of the whole mix.

Every document draws a *lot* by hash, and a range of lots is a *block*. A source is taken for as many whole epochs
as its target allows and then up to a cut-off lot, which fixes its exact quota of blocks. A binary tree deals the
quotas out to the shards, each split a multivariate hypergeometric draw. Shards take disjoint stretches of each
source's permuted blocks and shuffle their documents locally. Only built-in functions are used.

The sources themselves, one short row each, are ranked and split at the tree's root by a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coopwatch.llm.frames import (
    ROW_STRUCT,
    null_safe_key,
    eval_once,
    num_partitions_for,
    store,
    text_or_empty,
    total,
    uniform,
    unwrap_columns,
    wrap_columns,
)
from coopwatch.operators.joins import Lookup
from coopwatch.runtime import (
    broadcast_rows,
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LOT_BITS, _DIGIT_BITS = 33, 11
_MAX_CANDIDATES_PER_ROW = 1 << _DIGIT_BITS
_BLOCKS_PER_SHARD = 256
_LEVELS_PER_STAGE = 6
_TAIL_DEVIATIONS = 9
_REPEATED_BYTES_PER_TASK = 16 << 20

# Primes above any number of blocks, so that stepping by one of them visits every block once.
_STRIDES = [2_147_483_647, 2_038_074_743, 1_500_450_271, 1_000_000_007]


@dataclass(frozen=True)
class Mixture:
    """``rows`` is the mix: documents, once per ``epoch`` that takes them, with their ``lot``, in order within each
    ``shard``. ``sizes`` has ``doc_id``, ``source``, ``lot`` and ``size`` of every input row, and ``targets`` has
    ``source``, ``n_docs``, ``source_size``, ``weight`` and ``target``. Sizes and targets are in words.
    """

    rows: DataFrame
    sizes: DataFrame
    targets: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    share: float = 1.0,
    max_epochs: int = 3,
    shard_words: int = 4_000_000,
    min_shards: int = 8,
    seed: int = 0,
) -> Mixture:
    """Draw ``share`` times the words of ``docs`` from its sources, by ``weights`` (``source``, ``weight``).

    No source is taken more than ``max_epochs`` times; what it cannot give goes to the others by weight. Documents
    are taken whole, and any number of shorter ones make up the last words, so a source misses its target by at most
    half the shortest document that did not fit. The result depends on the rows and the seed alone, not on their order
    or partitioning.

    The null source is a source like any other, and one without a positive weight gives nothing. Words are separated
    by ASCII white space; a null or blank text is never taken. Each copy of a repeated row is a document of its own,
    so however many there are, their source meets its target and they spread over the shards.
    """
    rows = _with_sampling_keys(docs, seed)
    text = text_or_empty(f"{ROW_STRUCT}.text")
    source = F.col(f"{ROW_STRUCT}.source").cast("string")
    size = F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")
    sizes = store(
        rows.select(
            f"{ROW_STRUCT}.doc_id", source.alias("source"), "lot", size.alias("size")
        ),
        "sizes",
    )
    targets = materialize(_compute_source_targets(sizes, weights, share, max_epochs))

    n_words = total(targets, F.col("target"))
    n_shards = max(num_partitions_for(n_words, shard_words), min_shards)
    quotas, swaps = _compute_quotas(
        sizes,
        targets,
        block_words=num_partitions_for(n_words, n_shards * _BLOCKS_PER_SHARD),
    )
    draws, n_draws = materialize_and_count(
        assign_draws_to_shards(quotas.table, n_shards, seed)
    )

    planned = quotas.join(
        rows.filter(text.rlike(_WORD_PATTERN)).withColumn("key", null_safe_key(source))
    )
    copies = _explode_epochs(swaps.join(planned, "left"), seed)
    mixed = copies.join(
        F.broadcast(draws) if n_draws <= broadcast_rows(docs.sparkSession) else draws,
        ["key", "draw"],
    )
    shuffled = mixed.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", F.xxhash64("key", "lot", "epoch")
    )
    return Mixture(
        unwrap_columns(
            shuffled, lot=F.col("lot"), epoch=F.col("epoch"), shard=F.col("shard")
        ),
        sizes,
        targets,
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Weights that go through ``cycle`` again and again along the sources, by code point and with null last."""
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.get(F.lit([float(weight) for weight in cycle]), number % len(cycle))
    return (
        docs.select(F.col("source").cast("string"))
        .distinct()
        .withColumn("weight", weight)
    )


def assign_draws_to_shards(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """The ``shard`` of each ``draw`` from 0 to before ``quota`` of each ``key``; shards differ by a draw at most.

    A node of the tree is a range of shards with a stretch of draws of each source that has any left there.
    """
    stretch = F.struct(
        "key", F.lit(0).cast("long").alias("first"), F.col("quota").alias("count")
    )
    nodes = quotas.filter("quota > 0").agg(
        F.sort_array(F.collect_list(stretch)).alias("stretches")
    )
    nodes = nodes.withColumns({"low": F.lit(0), "high": F.lit(n_shards)})
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes = nodes.select(
            F.inline(_split_node(F.col("low"), F.col("high"), F.col("stretches"), seed))
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition("low")
    leaves = nodes.selectExpr("low AS shard", "inline(stretches)")
    return leaves.selectExpr(
        "shard", "key", "explode(sequence(first, first + count - 1)) AS draw"
    )


def sample_hypergeometric(
    pool: Column, marked: Column, drawn: Column, lot: Column
) -> Column:
    """How many ``marked`` items of a ``pool`` are among ``drawn`` ones, at random by ``lot``.

    Walks over all values that are not astronomically unlikely, each one's weight following from the last, and
    keeps the current one with its share of the weights so far.
    """
    rate = marked / F.greatest(pool, F.lit(1))
    reach = _TAIL_DEVIATIONS * (
        F.sqrt(F.least(drawn, pool - drawn) * rate * (1 - rate)) + 1
    )
    least = F.greatest(F.lit(0), drawn + marked - pool, F.floor(drawn * rate - reach))
    most = F.least(marked, drawn, F.ceil(drawn * rate + reach))

    def state(weight: Column, so_far: Column, kept: Column) -> Column:
        return F.struct(
            weight.alias("weight"), so_far.alias("so_far"), kept.alias("kept")
        )

    def step(before: Column, value: Column) -> Column:
        weight = before["weight"]
        so_far = before["so_far"] + before["weight"]
        following = (
            weight
            * (marked - value)
            / (value + 1)
            * (drawn - value)
            / (pool - marked - drawn + value + 1)
        )
        return state(
            following,
            so_far,
            F.when(uniform(lot, value) * so_far < weight, value).otherwise(
                before["kept"]
            ),
        )

    return F.aggregate(
        F.sequence(least, most), state(F.lit(1.0), F.lit(0.0), least), step
    )["kept"]


def _split_node(low: Column, high: Column, stretches: Column, seed: int) -> Column:
    """The two halves of a node. The left one draws its share of the node's blocks, one source after the other."""
    middle = F.shiftright(low + high + 1, 1)

    def state(pool: Column, wanted: Column, taken: Column) -> Column:
        return F.struct(
            pool.alias("pool"), wanted.alias("wanted"), taken.alias("taken")
        )

    def draw(before: Column, stretch: Column) -> Column:
        pool = before["pool"]
        wanted = before["wanted"]
        lot = F.xxhash64(F.lit(seed), low, high, stretch["key"])
        return eval_once(
            sample_hypergeometric(pool, stretch["count"], wanted, lot),
            lambda n: state(
                pool - stretch["count"],
                wanted - n,
                F.concat(before["taken"], F.array(n)),
            ),
        )

    def half(start: Column, end: Column, taken: Column, first, count) -> Column:
        def part(whole: Column, n: Column) -> Column:
            return F.struct(
                whole["key"].alias("key"),
                first(whole, n).alias("first"),
                count(whole, n).alias("count"),
            )

        parts = F.filter(
            F.zip_with(stretches, taken, part), lambda stretch: stretch["count"] > 0
        )
        return F.struct(start.alias("low"), end.alias("high"), parts.alias("stretches"))

    def halves(taken: Column) -> Column:
        left = half(
            low, middle, taken, lambda whole, n: whole["first"], lambda whole, n: n
        )
        right = half(
            middle,
            high,
            taken,
            lambda whole, n: whole["first"] + n,
            lambda whole, n: whole["count"] - n,
        )
        return F.filter(
            F.array(left, right), lambda node: F.size(node["stretches"]) > 0
        )

    n_blocks = F.aggregate(
        stretches,
        F.lit(0).cast("long"),
        lambda so_far, stretch: so_far + stretch["count"],
    )
    n_left = F.call_function("div", n_blocks * (middle - low), high - low)
    return eval_once(
        F.aggregate(
            stretches, state(n_blocks, n_left, F.array().cast("array<long>")), draw
        )["taken"],
        halves,
    )


def _with_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    """The wrapped documents, each with a ``lot`` of its own: a hash of id and text, unless those repeat."""
    rows = wrap_columns(docs, ticket=F.xxhash64(F.lit(seed), "doc_id", text_or_empty()))
    repeated = Lookup.of(
        rows.groupBy("ticket").count().filter("count > 1").select("ticket"), ["ticket"]
    )
    if repeated.size:
        rows = repeated.join(rows, "left_anti").unionByName(
            _disambiguate_duplicates(repeated.join(rows, "left_semi"))
        )
    return rows.select(
        ROW_STRUCT, F.shiftrightunsigned("ticket", 64 - _LOT_BITS).alias("lot")
    )


def _disambiguate_duplicates(repeated: DataFrame) -> DataFrame:
    """Tell apart rows that share a ``ticket``.

    Equal rows are combined map-side into one with a count and then dealt out again under running numbers, so no
    task holds all the copies and a repeated task numbers them alike.
    """
    equal = repeated.withColumn("json", F.to_json(ROW_STRUCT)).groupBy(
        "ticket", F.sha2("json", 256).alias("digest")
    )
    kinds = equal.agg(
        F.first(ROW_STRUCT).alias(ROW_STRUCT),
        F.expr("count(*) AS copies"),
        F.expr("sum(octet_length(json)) AS bytes"),
    )
    kinds, (n_bytes,) = materialize_with_metrics(kinds, F.sum("bytes"))
    parts = kinds.withColumn(
        "n_parts", F.expr(f"least(ceil(bytes / {_REPEATED_BYTES_PER_TASK}), copies)")
    )
    parts = parts.withColumn("part", F.expr("explode(sequence(0L, n_parts - 1))"))
    parts = materialize(
        parts.repartition(
            num_partitions_for(n_bytes, _REPEATED_BYTES_PER_TASK), "digest", "part"
        )
    )
    numbered = parts.withColumn(
        "copy", F.expr("explode(sequence(part, copies - 1, n_parts))")
    )
    return numbered.select(
        ROW_STRUCT, F.xxhash64("ticket", "digest", "copy").alias("ticket")
    )


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Water filling: all sources get the same words per weight, unless they are full before that.

    In the order in which they fill up, each source gives the level that would hold if just the earlier ones were
    full. The true level is the highest of those.
    """
    key = null_safe_key(F.col("source")).alias("key")
    weights = weights.groupBy(key).agg(F.sum("weight").cast("double").alias("weight"))
    sources = sizes.groupBy("source").agg(
        F.count("*").alias("n_docs"), F.sum("size").alias("source_size")
    )
    sources = sources.select("*", key).join(weights, "key", "left")
    sources = sources.withColumn(
        "weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0))
    )

    most = F.col("source_size") * max_epochs
    everything = Window.partitionBy()
    filling = Window.orderBy(
        F.try_divide(most, F.col("weight")).asc_nulls_last(), "key"
    )
    words_left = share * F.sum("source_size").over(everything) - (
        F.sum(most).over(filling) - most
    )
    weight_left = F.sum("weight").over(everything) - (
        F.sum("weight").over(filling) - F.col("weight")
    )
    levels = sources.withColumn(
        "level", F.when(F.col("weight") > 0, F.try_divide(words_left, weight_left))
    )
    target = F.least(
        most, F.coalesce(F.max("level").over(everything), F.lit(0.0)) * F.col("weight")
    )
    return levels.select(
        "source", "n_docs", "source_size", "weight", target.alias("target")
    )


def _block(lot: Column) -> Column:
    return F.floor(lot / float(1 << _LOT_BITS) * F.col("n_blocks"))


def _compute_quotas(
    sizes: DataFrame, targets: DataFrame, block_words: int
) -> tuple[Lookup, Lookup]:
    """Per source its whole ``epochs``, its ``quota`` and the ``cutoff`` below which lots are taken once more.

    Also the lots that are ``swapped``: taken though they are not below the cut-off, or left though they are.
    """
    key = null_safe_key(F.col("source")).alias("key")
    lots = store(
        sizes.filter("size > 0").groupBy(key, "lot").agg(F.sum("size").alias("size")),
        "lots",
    )
    plans = targets.filter("target > 0").select(
        key,
        F.expr(f"ceil(source_size / {block_words}) AS n_blocks"),
        F.expr("floor(target / source_size) AS epochs"),
        F.expr(
            "greatest(target - floor(target / source_size) * source_size, 0) AS missing"
        ),
    )
    plans = _find_cutoffs(lots, plans).withColumn(
        "last_blocks", _block(F.col("cutoff")) + 1
    )
    quotas = Lookup.of(
        plans.withColumn("quota", F.expr("epochs * n_blocks + last_blocks")), ["key"]
    )
    return quotas, Lookup.of(
        _fill_shortfall(quotas.join(lots)).withColumn("swapped", F.lit(True)),
        ["key", "lot"],
    )


def _find_cutoffs(lots: DataFrame, plans: DataFrame) -> DataFrame:
    """Add to each plan the ``cutoff`` up to which its lots fit into the ``missing`` words, and take those words off.

    The cut-off is found one digit after the other, so running sums go over digits, never over a source's documents.
    """
    facts = plans.columns
    plans = plans.withColumn("cutoff", F.lit(0).cast("long"))
    in_order = Window.partitionBy("key").orderBy("cutoff")
    for shift in range(_LOT_BITS - _DIGIT_BITS, -1, -_DIGIT_BITS):
        undecided = (
            Lookup.of(plans, ["key"])
            .join(lots)
            .filter(f"shiftright(lot ^ cutoff, {shift + _DIGIT_BITS}) = 0")
        )
        digit = F.expr(f"shiftleft(shiftright(lot, {shift}), {shift}) AS cutoff")
        digits = undecided.groupBy(*facts, digit).agg(F.sum("size").alias("words"))
        before = F.sum("words").over(in_order) - F.col("words")
        is_last = F.lead("words").over(in_order).isNull()
        plans = digits.withColumns(
            {"missing": F.col("missing") - before, "is_last": is_last}
        )
        plans = plans.filter("missing >= 0 AND (missing < words OR is_last)")
    all_fit = F.expr("int(words <= missing)")
    ends = {
        "cutoff": F.col("cutoff") + all_fit,
        "missing": F.col("missing") - all_fit * F.col("words"),
    }
    return plans.withColumns(ends).select(*facts, "cutoff")


def _fill_shortfall(lots: DataFrame) -> DataFrame:
    """The ``key`` and ``lot`` of those that change sides of the ``cutoff`` to make up the ``missing`` words.

    All later lots that still fit in turn are added. So is the shortest other one, if that comes closer once the taken
    lots that fit into its excess have been given back.
    """
    offer = ["key", "lot", "size", "missing"]
    lots = lots.filter("missing >= 0.5")
    added = Lookup.of(
        _select_greedily(lots.filter("lot >= cutoff").select(*offer)), ["key", "lot"]
    )
    lots = added.join(lots, "left").selectExpr(
        *offer, "lot < cutoff AS is_below", "fitted IS NOT NULL AS is_added"
    )
    lots = store(lots.withColumn("is_taken", F.expr("is_below OR is_added")), "offers")

    rests = lots.groupBy("key").agg(
        F.expr("max(missing) - sum(if(is_added, size, 0)) AS short_by"),
        F.expr("min(if(is_taken, NULL, struct(size, lot))) AS shortest"),
    )
    rests = Lookup.of(
        rests.filter("short_by >= 0.5").withColumn(
            "missing", F.expr("shortest.size - short_by")
        ),
        ["key"],
    )
    returned = materialize(
        _select_greedily(
            rests.join(lots.filter("is_taken").drop("missing")).select(*offer)
        )
    )
    trades = rests.table.join(
        returned.groupBy("key").agg(F.sum("fitted").alias("returned")), "key", "left"
    )
    closer = trades.filter("missing - coalesce(returned, 0) <= short_by").select(
        "key", "shortest.lot"
    )
    closer = Lookup.of(closer, ["key"])

    moves = (
        added.table.union(closer.join(returned, "left_semi"))
        .select("key", "lot")
        .union(closer.table)
    )
    # A lot that was added and then given back is where it started.
    return moves.groupBy("key", "lot").count().filter("count = 1").drop("count")


def _select_greedily(offers: DataFrame) -> DataFrame:
    """``key``, ``lot`` and the ``fitted`` words of all offers that fit, lot by lot, into what is still ``missing``.

    While a source has too many offers for one row, a cut-off search takes the next unbroken run of those that fit.
    """
    runs = []
    while True:
        offers = materialize(offers.filter("size <= missing"))
        sources = offers.groupBy("key", "missing")
        lots = offers.drop("missing")
        if sources.count().filter(F.col("count") > _MAX_CANDIDATES_PER_ROW).isEmpty():
            break
        decided = Lookup.of(
            _find_cutoffs(lots, offers.select("key", "missing").distinct()), ["key"]
        ).join(lots)
        runs.append(decided.filter("lot < cutoff").select("key", "lot", "size"))
        offers = decided.filter("lot >= cutoff").drop("cutoff")

    def state(words_left: Column, taken: Column) -> Column:
        return F.struct(words_left.alias("missing"), taken.alias("taken"))

    def take_if_it_fits(before: Column, offer: Column) -> Column:
        after = state(
            before["missing"] - offer["size"], F.concat(before["taken"], F.array(offer))
        )
        return F.when(offer["size"] <= before["missing"], after).otherwise(before)

    start = state(
        F.col("missing"), F.array().cast("array<struct<lot: long, size: long>>")
    )
    listed = sources.agg(
        F.sort_array(F.collect_list(F.struct("lot", "size"))).alias("offers")
    )
    last_run = listed.select(
        "key", F.inline(F.aggregate("offers", start, take_if_it_fits)["taken"])
    )
    return reduce(DataFrame.union, runs, last_run).withColumnRenamed("size", "fitted")


def _explode_epochs(planned: DataFrame, seed: int) -> DataFrame:
    """A row for each ``epoch`` that takes a document, with the ``draw`` at which its block comes up."""
    n_copies = F.expr("int(epochs) + if((lot < cutoff) = (swapped IS NULL), 1, 0)")
    copies = planned.filter(n_copies > 0).withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), n_copies - 1))
    )
    block = _block(F.expr("if(epoch < epochs, lot, least(lot, cutoff))"))
    n_drawn = F.expr("if(epoch < epochs, n_blocks, last_blocks)")
    choice = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "key", "epoch"), 33)
    stride = F.get(F.lit(_STRIDES), (choice % len(_STRIDES)).cast("int"))
    return copies.withColumn(
        "draw", F.expr("epoch * n_blocks") + (block * stride + choice) % n_drawn
    )
