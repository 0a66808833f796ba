"""Mix sources to target weights by sampling whole documents.

A source upsampled to 1.3 times its word count includes each document once, and a second time with
probability 0.3. These probabilities are rounded jointly by the size-weighted pivotal method
(Deville and Tillé, 1998): probability mass moves between two undecided documents until one
reaches 0 or 1, which preserves the total word count. Each node of a reduction tree passes at most
one undecided document to its parent, regardless of source size.

Pairing with small documents barely changes a large document's probability, so it would stay
undecided until the end and cause a large rounding error. Large documents are therefore rounded
first, each against all smaller documents combined.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftright,
    when,
    xxhash64,
)

from spendmill.llm.rows import (
    WORD,
    document_key,
    restore_original_columns,
    nest_original_columns,
    uniform_draw,
)
from spendmill.operators.groups import join_aggregates, top_per_group
from spendmill.session import materialize, repartition_for_parallelism

# Bit offset of the partition id within monotonically_increasing_id().
_PARTITION_SHIFT = 33
# A document is large if its word count exceeds this fraction of its source's target.
_LARGE_UNIT_SHARE = 0.01
_IS_UNDECIDED = "chance > 0 AND chance < 1"
_ROWS_PER_CHUNK = 1 << 16


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources_df = documents.select("source").distinct().orderBy(asc_nulls_last("source"))
    indexed_df = materialize(sources_df.withColumn("id", monotonically_increasing_id()))
    with_partition_df = indexed_df.withColumn(
        "part", shiftright("id", _PARTITION_SHIFT)
    )
    # This unpartitioned window only processes one row per input partition.
    offset = F.sum("count").over(Window.orderBy("part")) - col("count")
    offsets_df = (
        with_partition_df.groupBy("part")
        .count()
        .select("part", offset.alias("earlier"))
    )
    rank = col("earlier") + col("id") % (1 << _PARTITION_SHIFT)
    weight = get(
        lit([float(weight) for weight in weights]), (rank % len(weights)).cast("int")
    )
    return with_partition_df.join(offsets_df, "part").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``total_share`` times the total word count is split across sources by ``weight``.
    Each ``target`` is capped at ``max_repeats`` times its ``source_size``, and the excess is
    redistributed. The words ``taken`` from a source differ from its target by at most half of one
    document: the last undecided one, which is rounded to the nearest whole copy. That document is
    small whenever the small documents can offset the rounding of the ``fan_in`` largest. The plan
    depends on the rows and ``seed``, not on partitioning.

    Null or empty text has ``size`` 0, and long texts are not truncated. Null is treated as a
    regular source, and sources without a positive weight get no copies. Rows with the same id
    (including null), text and source collapse into one plan row, and each of its ``occurrences``
    is included ``copies`` times. Other columns are ignored. Empty input produces an empty plan.
    """
    word_count = coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long")
    sizes_df = documents.select(
        document_key().alias("key"), "source", word_count.alias("size")
    )
    units_df = materialize(
        sizes_df.groupBy(sizes_df.columns).agg(count("*").alias("occurrences"))
    )
    totals_df = units_df.groupBy("source").agg(
        expr("sum(size * occurrences) AS source_size"), count("*").alias("units")
    )
    valid_weights_df = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.max("weight").alias("weight"))
    )
    sources_df = materialize(
        join_aggregates(totals_df, valid_weights_df, ["source"], "left").fillna(
            {"weight": 0}
        )
    )

    sampling_rate = expr("coalesce(try_divide(target, source_size), 0D)")
    rates_df = _with_targets(sources_df, total_share, max_repeats).withColumns(
        {"copies": floor(sampling_rate), "chance": sampling_rate - floor(sampling_rate)}
    )
    n_leaves = ceil(col("units") / fan_in)
    leaf_id = pmod(xxhash64("key", lit(seed)), n_leaves).alias("node")
    undecided_df = _with_large_units_rounded(units_df, rates_df, fan_in, seed).select(
        *units_df.columns, "source_size", "target", "copies", "chance", leaf_id
    )
    n_nodes = sources_df.agg(F.max(n_leaves)).first()[0] or 1
    rounded_df = _round_in_tree(undecided_df, n_nodes, fan_in, seed)
    return rounded_df.withColumn(
        "copies", expr("copies + int(chance >= 0.5)")
    ).selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * occurrences * copies AS taken",
        "source",
        "copies",
        "occurrences",
        "key",
    )


def explode_mix_plan(plan: DataFrame, rows_at_once: int = _ROWS_PER_CHUNK) -> DataFrame:
    """Explode a ``plan_mix`` result to one row per input row, with the words ``taken`` from each.

    To avoid skew, heavily duplicated rows are expanded across tasks in chunks of ``rows_at_once``.
    """
    per_row_df = plan.withColumn("taken", expr("size * copies")).drop("key")
    chunk_starts = expr(f"explode(sequence(1, occurrences, {rows_at_once}L))")
    chunks_df = repartition_for_parallelism(
        per_row_df.filter("occurrences > 1").withColumn("first", chunk_starts)
    )
    row_numbers = expr(
        f"explode(sequence(first, least(first + {rows_at_once - 1}, occurrences)))"
    )
    duplicates_df = chunks_df.withColumn("number", row_numbers).select(
        per_row_df.columns
    )
    return per_row_df.filter("occurrences = 1").union(duplicates_df).drop("occurrences")


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``documents``, unchanged, as many times as its ``plan_mix`` specifies."""
    nested_df = nest_original_columns(documents, "doc_id", "text", "source")
    selected_df = plan.filter("copies > 0").select("key", "source", "copies")
    keyed_df = nested_df.select("row", "source", document_key().alias("key"))
    joined_df = join_aggregates(keyed_df, selected_df, ["key", "source"])
    return restore_original_columns(
        joined_df.withColumn("copy", expr("explode(sequence(1, copies))"))
    )


def pivotal_rounding(
    probs: Sequence[float], sizes: Sequence[int], draws: Sequence[float]
) -> list[float]:
    """Round all but at most one probability, preserving expectations and the size-weighted sum."""
    probs, pivot = list(probs), None
    for i, draw in enumerate(draws):
        if not sizes[i]:
            probs[i] = float(draw < probs[i])
        if not 0 < probs[i] < 1:
            continue
        if pivot is not None:
            pivot_gain = min((1 - probs[pivot]) * sizes[pivot], probs[i] * sizes[i])
            item_gain = min((1 - probs[i]) * sizes[i], probs[pivot] * sizes[pivot])
            receiver, donor = (
                (pivot, i)
                if draw * (pivot_gain + item_gain) < item_gain
                else (i, pivot)
            )
            mass = probs[pivot] * sizes[pivot] + probs[i] * sizes[i]
            probs[receiver] = min(mass / sizes[receiver], 1.0)
            probs[donor] = min(max(mass - sizes[receiver], 0.0) / sizes[donor], 1.0)
        pivot = next(
            (j for j in (pivot, i) if j is not None and 0 < probs[j] < 1), None
        )
    return probs


def round_against_remainder(
    prob: float, sizes: Sequence[int], remaining_words: int, draws: Sequence[float]
) -> tuple[list[float], float]:
    """Round the given units to 0 or 1, and return them with the remainder's adjusted probability.

    The units are part of ``remaining_words``, which all start with probability ``prob``. Each unit
    in turn is paired with all words still undecided. If those are exhausted before the unit is
    decided, it is rounded in the direction they can best compensate for.
    """
    target_words = prob * remaining_words
    rounded_probs = []
    for size, draw in zip(sizes, draws):
        remaining_words -= size
        unit_prob, _ = pivotal_rounding(
            [prob, prob], [size, remaining_words], [draw, draw]
        )
        if 0 < unit_prob < 1:
            unit_prob = float(size - target_words <= target_words - remaining_words)
        rounded_probs.append(unit_prob)
        target_words -= unit_prob * size
        if remaining_words:
            prob = min(max(target_words / remaining_words, 0.0), 1.0)
    return rounded_probs, prob


def _with_targets(
    sources_df: DataFrame, total_share: float, max_repeats: int
) -> DataFrame:
    """Add ``target`` by raising the words per unit weight until no more sources hit their cap."""
    cap = col("source_size").cast("double") * max_repeats
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        is_capped = (col("weight") > 0) & (cap <= col("weight") * words_per_weight)
        total_words, n_capped, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size") * max_repeats).otherwise(0)),
            F.sum(when(~is_capped, col("weight").cast("decimal(38,18)"))),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources_df.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight,
            (total_share * total_words - capped_words) / float(uncapped_weight),
        )
        prev_n_capped = n_capped


def _with_large_units_rounded(
    units_df: DataFrame, sources_df: DataFrame, max_units: int, seed: int
) -> DataFrame:
    """Join units to their source's aggregates and round up to ``max_units`` large ones per source."""
    joined_df = join_aggregates(units_df, sources_df, ["source"]).withColumn(
        "words", expr("size * occurrences")
    )
    large_df = joined_df.filter(
        f"{_IS_UNDECIDED} AND words > target * {_LARGE_UNIT_SHARE}"
    )
    draw = uniform_draw("key", lit(seed), lit("large")).alias("draw")
    ranked_df = top_per_group(
        large_df, ["source"], [desc("words"), "key"], max_units
    ).select("source", "key", "position", "words", "source_size", "chance", draw)
    schema = ranked_df.selectExpr(
        "source", "key", "chance AS own", "chance AS rest"
    ).schema
    rounded_df = materialize(
        ranked_df.groupBy("source").applyInArrow(_round_large_units, schema)
    )
    remainder_df = join_aggregates(
        sources_df, rounded_df.select("source", "rest").distinct(), ["source"], "left"
    )
    unit_probs_df = join_aggregates(
        units_df, rounded_df.drop("rest"), ["key", "source"], "left"
    )
    prob = coalesce("own", "rest", "chance")
    return join_aggregates(unit_probs_df, remainder_df, ["source"]).withColumn(
        "chance", prob
    )


def _round_large_units(large: pa.Table) -> pa.Table:
    large = large.sort_by("position")
    data = large.to_pydict()
    prob = data["chance"][0]
    total_words = data["source_size"][0]
    unit_probs, remainder_prob = round_against_remainder(
        prob, data["words"], total_words, data["draw"]
    )
    columns = [
        large["source"],
        large["key"],
        unit_probs,
        [remainder_prob] * len(unit_probs),
    ]
    return pa.table(columns, ["source", "key", "own", "rest"])


def _round_in_tree(
    undecided_df: DataFrame, n_nodes: int, fan_in: int, seed: int
) -> DataFrame:
    """Round ``chance`` to 0 or 1 by tree reduction, leaving at most one undecided row per source."""
    is_undecided = expr(_IS_UNDECIDED)
    level_dfs = []
    while True:
        draws_df = undecided_df.withColumns(
            {
                "turn": xxhash64("key", lit(seed), lit(f"turn {len(level_dfs)}")),
                "draw": uniform_draw("key", lit(seed), lit(f"draw {len(level_dfs)}")),
            }
        )
        schema = draws_df.schema
        rounded_df = materialize(
            draws_df.groupBy("source", "node").applyInArrow(_round_node, schema)
        )
        if n_nodes == 1:
            return reduce(DataFrame.unionByName, level_dfs, rounded_df)
        level_dfs.append(rounded_df.filter(~is_undecided))
        undecided_df = rounded_df.filter(is_undecided).withColumn(
            "node", expr(f"node div {fan_in}")
        )
        n_nodes = math.ceil(n_nodes / fan_in)


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("turn")
    sizes = (node["size"].to_numpy() * node["occurrences"].to_numpy()).tolist()
    probs, draws = (node[name].to_numpy().tolist() for name in ("chance", "draw"))
    rounded = pa.array(pivotal_rounding(probs, sizes, draws), pa.float64())
    return node.set_column(
        node.schema.get_field_index("chance"), node.field("chance"), rounded
    )
