"""Permutation importance: how much accuracy a scorecard loses when one feature is shuffled."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    get,
    inline,
    inline_outer,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from lowtide.functions import sql
from lowtide.functions.constants import collection_literal, literal_element_at
from lowtide.models.scorecard import INTERCEPT, Scorecard
from lowtide.operators.ordering import add_row_number, top_k
from lowtide.operators.splitting import SEED
from lowtide.runtime.sizing import spread
from lowtide.runtime.workspace import ScratchDirectory, checkpointed
from lowtide.schema import ID, LABEL

NUM_REPEATS = 10
NUM_TOP_FEATURES = 25

# Terms of at least this magnitude are never pruned, because their differences may overflow.
_HUGE_TERM = 1e300


def permutation_importance(
    model: Scorecard,
    labelled: DataFrame,
    repeats: int = NUM_REPEATS,
    seed: int = SEED,
    k: int | None = None,
) -> DataFrame:
    """Rank features by their mean drop in accuracy when permuted, optionally keeping only the top ``k``.

    Returns ``feature``, ``base_accuracy``, ``importance`` and the rank ``place``.

    Rows get a random baseline row number and a new one for each repeat. In a repeat, each row takes its
    values from the donor row with that baseline number, which permutes the whole table. The log odds are
    additive, so permuting a feature replaces one term and needs no rescoring.
    """
    spark = labelled.sparkSession
    id_repeats = labelled.select(
        ID, explode(sequence(lit(0), lit(repeats))).alias("repeat")
    )
    hashed = id_repeats.withColumn("draw", xxhash64(lit(seed), "repeat", ID))
    with ScratchDirectory(spark) as scratch:
        ranks = scratch.table(
            add_row_number(hashed, "repeat", "draw", "seat").drop("draw")
        )
        ranked = _compute_terms(model, spread(labelled, ID)).join(
            ranks.filter("repeat = 0").drop("repeat").hint("merge"), ID
        )
        rows = scratch.table(ranked.withColumn("row", monotonically_increasing_id()))
        num_rows, num_correct = rows.agg(
            count("*"), count_if(_is_correct(lit(0.0)))
        ).first()
        permuted = _with_permuted_values(
            rows, ranks.filter("repeat > 0"), len(model.terms)
        )
        loss = _is_correct(lit(0.0)).cast("int") - _is_correct(col("change")).cast(
            "int"
        )
        feature_losses = _term_permutation_losses(model, permuted, loss)
        if model.levels is not None:
            feature_losses = feature_losses.union(
                _flag_permutation_losses(permuted, loss)
            )
        losses = checkpointed(feature_losses)

    features = model.table(spark).filter(
        (col("feature") != INTERCEPT) & lit(num_rows > 0)
    )
    importances = features.join(losses, "feature", "left").select(
        "feature",
        lit(num_correct / max(num_rows, 1)).alias("base_accuracy"),
        try_divide(coalesce("lost", lit(0)), lit(num_rows * repeats)).alias(
            "importance"
        ),
    )
    return top_k(
        importances, [-col("importance"), col("feature")], k or features.count()
    )


def _compute_terms(model: Scorecard, labelled: DataFrame) -> DataFrame:
    """Compute each row's ``log_odds``, its ``terms``, and its active one-hot ``flags`` from ``model.levels``."""
    rows, offset, effects = model.level_effects(labelled)
    flags = [
        struct(
            concat(lit(f"{column}="), col(sql.quoted(column))).alias("feature"),
            effect.alias("effect"),
        )
        for column, effect in effects.items()
    ]
    rows = rows.select(
        ID,
        LABEL,
        array(*model.contributions(labelled)).cast("array<double>").alias("terms"),
        array(*flags)
        .cast("array<struct<feature:string,effect:double>>")
        .alias("flags"),
    )
    return rows.withColumn(
        "log_odds",
        aggregate(concat("terms", "flags.effect"), lit(offset), lambda a, b: a + b),
    )


def _with_permuted_values(
    rows: DataFrame, ranks: DataFrame, num_terms: int
) -> DataFrame:
    """Join each row to its donor's ``lent_terms`` and ``lent_flags``, once per permutation in ``ranks``.

    A swap can flip a prediction only if one of its two terms is at least half the magnitude of the log odds,
    so other terms are pruned before the shuffle. The joins use sort-merge hints to prevent broadcasts: every
    side grows with the table, and Spark underestimates the size of arrays.
    """

    def filter_large(indices: Column | str) -> Column:
        return F.filter(
            indices, lambda index: F.abs(get("terms", index)) >= col("half")
        )

    def with_value(index: Column) -> Column:
        return struct(index.alias("term"), get("terms", index).alias("lent"))

    positions = collection_literal(list(range(num_terms)), "array<int>")
    with_threshold = rows.withColumn(
        "half", least(F.abs("log_odds") / 2, lit(_HUGE_TERM))
    )
    targets = with_threshold.select(
        ID,
        struct("row", "half", filter_large(positions).alias("asked")).alias("request"),
    )
    requests = (
        ranks.join(targets.hint("merge"), ID)
        .repartition("seat")
        .groupBy("seat")
        .agg(
            collect_list("request").alias("requests"),
            F.min("request.half").alias("half"),
        )
    )
    donors = requests.join(rows.select("seat", "terms", "flags").hint("merge"), "seat")
    pairs = donors.withColumn("offered", filter_large(positions)).select(
        "terms", "flags", "offered", inline("requests")
    )
    donor_terms = transform(array_union("asked", filter_large("offered")), with_value)
    donor_values = pairs.select(
        "row", donor_terms.alias("lent_terms"), col("flags").alias("lent_flags")
    )
    return donor_values.join(rows.hint("merge"), "row")


def _is_correct(delta: Column) -> Column:
    return (delta >= -col("log_odds")) == (col(LABEL) == 1)


def _term_permutation_losses(
    model: Scorecard, permuted: DataFrame, loss: Column
) -> DataFrame:
    swaps = permuted.select(LABEL, "log_odds", "terms", inline_outer("lent_terms"))
    flipped = swaps.withColumn("change", col("lent") - get("terms", "term")).filter(
        loss != 0
    )
    return flipped.groupBy(
        literal_element_at([term.feature for term in model.terms], "term").alias(
            "feature"
        )
    ).agg(F.sum(loss).alias("lost"))


def _flag_permutation_losses(permuted: DataFrame, loss: Column) -> DataFrame:
    """Sum the loss per one-hot flag. If the donor's level differs, only one flag is cleared and one is set."""
    flag_pairs = permuted.select(
        LABEL, "log_odds", inline(arrays_zip("flags", "lent_flags"))
    )
    mismatched = flag_pairs.filter("NOT flags.feature <=> lent_flags.feature")
    changes = "stack(2, flags.feature, -flags.effect, lent_flags.feature, lent_flags.effect) AS (feature, change)"
    return (
        mismatched.selectExpr(LABEL, "log_odds", changes)
        .groupBy("feature")
        .agg(F.sum(loss).alias("lost"))
    )
