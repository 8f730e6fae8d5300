"""Mix sources to target sizes by entropy balancing, with native operations only.

Among all ways to give each document an expected number of copies such that every source meets its
target in words, entropy balancing (Hainmueller, 2012) takes the one closest in relative entropy to
taking each document once. Its solution tilts the odds of each possible copy by
``exp(multiplier * size)``, with one multiplier per source. Newton's method finds the multipliers
as the minimum of the convex dual, whose gradient and curvature are sums over the documents.

Sources live in tables throughout, and documents meet only in partial aggregates, so neither the
number of sources nor the size of one is limited.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    lead,
    least,
    lit,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from sortroom.llm.columns import index_range, empty_if_null, unique_column_name
from sortroom.operators.skew import with_group_sequence, join_lookup
from sortroom.storage import staged

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MAX_COPIES = 2

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_PRIORITY_BITS = 48
_BITS_PER_PASS = 8


def word_count(text: Column | str) -> Column:
    return regexp_count(empty_if_null(text), lit(WORD_PATTERN)).cast("long")


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size`` in words, stored so that planning never reads a text again."""
    return staged(
        docs.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """``source`` and ``weight``: the cycle repeated over the sources in code point order, null last."""
    sources = docs.select(
        lit(0).alias("all"), isnull("source").alias("is_null"), "source"
    ).distinct()
    weight = lit([float(value) for value in cycle])[
        ((col("position") - 1) % len(cycle)).cast("int")
    ]
    return with_group_sequence(sources, ["all"], ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def build_mix_plan(
    sizes: DataFrame,
    weights: DataFrame,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """One row per source of ``document_sizes``, with all that ``with_copies`` needs to decide a document.

    The sources share ``total_share`` times all words by ``weights``. No target exceeds ``max_copies``
    times its source; the excess goes to the others by weight. Null is a source like any other. One
    without a positive weight gets nothing, and of several weights the largest counts.
    """
    if max_copies < 1 or total_share < 0:
        raise ValueError(
            "max_copies must be at least 1 and total_share must not be negative"
        )
    sizes = sizes.select(_source_join_key().alias("key"), "doc_id", "size")
    histogram = staged(
        sizes.groupBy("key", "size").agg(F.sum("size").alias("words")), "histogram"
    )
    targets = _allocate_targets(histogram, weights, total_share, max_copies)
    return _with_cutoffs(sizes, _solve_multipliers(histogram, targets))


def with_copy_counts(
    sized: DataFrame, plan: DataFrame, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target``, ``rate`` (expected copies) and ``copies`` to documents.

    ``size`` defaults to the column of that name. Each rate is rounded up or down such that a source
    misses its target by at most half a document. The result depends only on ``doc_id``, ``source``
    and size, so reruns agree, and rows that are equal in these, also with a null id, are decided
    together. A document without words gets no copy. Existing columns of these names are replaced.
    """
    key = unique_column_name(sized, "key")
    terms = unique_column_name(sized, "terms")
    by_source = plan.select(col("key").alias(key), struct("*").alias(terms))
    keyed = sized.withColumns(
        {"size": col("size") if size is None else size, key: _source_join_key()}
    )
    source = col(terms)
    rate = _sampling_rate(source.multiplier, source.max_copies)
    copies = (
        floor(rate) + (_sampling_priority(rate) < source.cutoff).cast("int")
    ).cast("int")
    decided = {
        "source_size": source.source_size,
        "target": source.target,
        "rate": rate,
        "copies": copies,
    }
    return (
        join_lookup(keyed, by_source, [key], spread_by=["doc_id"])
        .withColumns(decided)
        .drop(key, terms)
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = TOTAL_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """The mixed corpus: every row once for each of its copies, numbered from 0 in ``copy_no``.

    See ``plan_mix`` and ``with_copies`` for the rules. A null text has no words, an empty table gives
    an empty mix, and all columns but an existing ``copy_no`` stay as they are.
    """
    plan = build_mix_plan(document_sizes(docs), weights, total_share, max_copies)
    packed = docs.select("doc_id", "source", "text", struct("*").alias("document"))
    copies = with_copy_counts(packed, plan, word_count("text"))
    numbered = copies.select(
        "document", explode(index_range(col("copies"))).alias("copy_no")
    )
    return numbered.select(
        col("document").withField("copy_no", col("copy_no")).alias("row")
    ).select("row.*")


def _source_join_key() -> Column:
    """Unlike a null source, a struct that holds one equals itself in a join."""
    return struct(col("source").cast("string").alias("source"))


def _allocate_targets(
    histogram: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not yet full take up the rest."""
    positive = (
        weights.where("weight > 0")
        .groupBy(_source_join_key().alias("key"))
        .agg(F.max("weight").alias("weight"))
    )
    totals = histogram.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = staged(
        totals.join(positive, "key", "left").fillna(0, ["weight"]), "sources"
    )
    weight = col("weight").cast("double")
    most = col("source_size") * float(max_copies)

    level = 0.0
    while True:
        is_full = weight * level >= most
        rest = F.sum("source_size") * total_share - F.sum(
            when(is_full, most).otherwise(0)
        )
        (raised,) = sources.agg(try_divide(rest, F.sum(when(~is_full, weight)))).first()
        if raised is None or raised <= level:
            break
        level = raised
    target = least(weight * level, most)
    return sources.select(
        "key",
        "source_size",
        target.alias("target"),
        lit(max_copies).alias("max_copies"),
    )


def _sampling_rate(multiplier: Column, max_copies: Column) -> Column:
    """Expected copies. Without a tilt that is one, or a half where one is also the most."""
    odds_against = greatest(max_copies - 1, lit(1)) * exp(-multiplier * col("size"))
    return when(col("size") > 0, max_copies / (1 + odds_against)).otherwise(0.0)


def _solve_multipliers(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Add each source's ``multiplier``. It is infinite for a source that is left out or taken in full.

    A document counts towards one source only, so the Hessian is diagonal and all sources step at
    once. A step that leaves the interval known to hold the solution is replaced by its midpoint.
    """
    target = col("target")
    multiplier = col("multiplier")
    max_copies = col("max_copies")
    start = (
        when(target <= 0, -math.inf)
        .when(target >= col("source_size") * max_copies, math.inf)
        .otherwise(0.0)
    )
    state = targets.withColumns(
        {"multiplier": start, "low": lit(-math.inf), "high": lit(math.inf)}
    )

    rate = _sampling_rate(multiplier, max_copies)
    gradient = col("expected") - target
    is_open = F.abs(gradient) > _TOLERANCE * target
    low = when(gradient < 0, multiplier).otherwise(col("low"))
    high = when(gradient > 0, multiplier).otherwise(col("high"))
    newton = multiplier - try_divide(gradient, col("curvature"))
    stepped = (
        when(newton.between(low, high), newton)
        .when(is_open, (low + high) / 2)
        .otherwise(multiplier)
    )

    for _ in range(_MAX_NEWTON_STEPS):
        sums = (
            join_lookup(histogram, state, ["key"], spread_by=["size"])
            .groupBy(*targets.columns, "multiplier", "low", "high")
            .agg(
                F.sum(col("words") * rate).alias("expected"),
                F.sum(
                    col("words") * rate * (1 - rate / max_copies) * col("size")
                ).alias("curvature"),
            )
        )
        moved = sums.withColumns(
            {"multiplier": stepped, "low": low, "high": high, "is_open": is_open}
        )
        state = staged(moved, "newton")
        if state.where("is_open").isEmpty():
            # Single precision hides the last digits, which depend on the order of summation.
            return state.select(
                *targets.columns,
                multiplier.cast("float").cast("double").alias("multiplier"),
            )
    raise ArithmeticError(
        f"entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _sampling_priority(rate: Column) -> Column:
    """The order in which documents are rounded up, least first; whole rates come after all others.

    This is Pareto sampling (Rosén, 1997): a document's chance to be early is its rate's fraction.
    """
    fraction = rate - floor(rate)
    scale = 1 << _PRIORITY_BITS
    draw = (pmod(xxhash64("doc_id", "size"), lit(scale)) + 0.5) / scale
    against = draw * (1 - fraction)
    return floor(against / (against + fraction * (1 - draw)) * scale)


def _with_cutoffs(sizes: DataFrame, balanced: DataFrame) -> DataFrame:
    """Add the ``cutoff`` below which priorities are rounded up, so that each source ends nearest its target.

    Instead of sorting a source, each pass totals its words by the next eight bits of the priority
    and goes on with the bucket in which the target is reached, until that holds one priority.
    """
    rate = _sampling_rate(col("multiplier"), col("max_copies"))
    rated = join_lookup(sizes, balanced, ["key"], spread_by=["doc_id"]).select(
        "key",
        "size",
        (floor(rate) * col("size")).alias("certain"),
        _sampling_priority(rate).alias("priority"),
    )
    certain = rated.groupBy("key").agg(F.sum("certain").alias("certain"))
    search = {
        "cutoff": lit(0).cast("long"),
        "missing": col("target") - col("certain"),
        "is_open": lit(True),
    }
    state = staged(
        balanced.join(certain, "key").withColumns(search).drop("certain"), "cutoffs"
    )

    for shift in range(_PRIORITY_BITS - _BITS_PER_PASS, -1, -_BITS_PER_PASS):
        missing = col("missing") - col("before")
        is_open = coalesce(col("least") < col("most"), lit(False))
        cutoff = (
            when(is_open, shiftleft("bucket", shift))
            .when(missing * 2 >= col("words"), col("most") + 1)
            .otherwise(coalesce("least", "cutoff"))
        )
        narrowed = state.join(_find_cutoff_buckets(rated, state, shift), "key", "left")
        narrowed = narrowed.withColumns(
            {"cutoff": cutoff, "missing": missing, "is_open": is_open}
        )
        state = staged(narrowed.select(state.columns), "cutoffs")
        if state.where("is_open").isEmpty():
            break
    return state.drop("missing", "is_open")


def _find_cutoff_buckets(rated: DataFrame, state: DataFrame, shift: int) -> DataFrame:
    """For each open source the last bucket of priorities before which its target is not yet reached."""
    in_order = Window.partitionBy("key").orderBy("bucket")
    return (
        join_lookup(
            rated,
            state.select("key", "cutoff", "missing", "is_open"),
            ["key"],
            spread_by=["priority", "size"],
        )
        .where(
            col("is_open")
            & (shiftright(col("priority") - col("cutoff"), shift + _BITS_PER_PASS) == 0)
        )
        .groupBy("key", "missing", shiftright("priority", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("priority").alias("least"),
            F.max("priority").alias("most"),
        )
        .withColumn("before", F.sum("words").over(in_order) - col("words"))
        .withColumn("next", lead("bucket").over(in_order))
        .where("before < missing AND (before + words >= missing OR next IS NULL)")
        .drop("missing", "next")
    )
