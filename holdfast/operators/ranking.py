"""Rank-based metrics: ROC curves, AUC and the optimal threshold.

Scores are sorted in slices (see `ordering`) and heavily tied scores are counted per input partition, so neither a
skewed score nor a large group ends up in one task. Rows with a null score or label are ignored.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sketches import quantiles
from holdfast.functions.sql import quote
from holdfast.operators.joins import lookup_join
from holdfast.operators.ordering import (
    IS_TIE,
    SLICE,
    TASK,
    RangeSlicer,
    running_counts,
    build_slicer,
    spread,
    partition_key_column,
    window,
    slice_window,
)
from holdfast.operators.reshape import aggregate
from holdfast.sources.storage import checkpoint

_CLASS_COUNTS = {"n_pos": "label = 1", "n_neg": "label = 0"}
# Salt single-value slices with the input partition id to avoid shuffling all their rows to one task.
_LANE = f"IF(({IS_TIE}) IS FALSE, -1, spark_partition_id()) AS _lane"

# Approximating a class with this many evenly spaced quantiles changes the AUC by at most 1 / (2 * points).
_POINTS_PER_CLASS = 1000


def roc_auc(
    scored: DataFrame,
    score: str,
    by: Sequence[str] = (),
    counts: Mapping[str, str] | None = None,
    mostly_ties: bool = False,
) -> DataFrame:
    """Return `n_pos`, `n_neg` and the exact `auc`: the probability a positive outscores a negative, ties counting half.

    The AUC is null unless both classes occur. `counts` names extra conditions to count in the same pass. Rows are
    shuffled once, by slice; single-value slices need no sorting and are salted. For low-cardinality scores,
    `mostly_ties` pre-aggregates by score, which takes a second but far smaller shuffle.
    """
    counts = {**_CLASS_COUNTS, **(counts or {})}
    sum_aggs = {name: f"sum({name})" for name in counts}
    flags = (
        f"int({quote(score)} IS NOT NULL AND ({cond}) IS TRUE) AS {name}"
        for name, cond in counts.items()
    )
    flagged = scored.selectExpr(
        *map(quote, by), f"double({quote(score)}) AS _score", *flags
    )
    slicer = build_slicer(flagged, "_score", by, spare_small_groups=True)
    sliced = slicer(
        aggregate(flagged, [*by, "_score"], **sum_aggs) if mostly_ties else flagged
    )
    salted = sliced.selectExpr("*", _LANE)
    # Pair counts are doubles: the product of two class sizes can overflow a 64-bit integer.
    wins_expr = f"n_pos * (sum(n_neg) {slice_window([*by, '_lane'], '_score')} - n_neg / 2D) AS wins"
    keys = [*by, "_lane", SLICE]
    per_score = aggregate(
        spread(salted, keys, slicer.n_rows), [*keys, "_score"], **sum_aggs
    ).selectExpr("*", wins_expr)
    per_slice = aggregate(
        slicer.gather(
            aggregate(per_score, keys, wins="sum(wins)", **sum_aggs), [*by, SLICE]
        ),
        [*by, SLICE],
        wins=f"IF({IS_TIE}, sum(n_pos) / 2D * sum(n_neg), sum(wins))",
        **sum_aggs,
    )
    wins_below_expr = (
        f"double(n_pos) * (sum(n_neg) {window(by, SLICE)} - n_neg) AS wins_below"
    )
    auc_expr = "try_divide(sum(wins + wins_below), double(sum(n_pos)) * sum(n_neg))"
    pair_counts = slicer.gather(per_slice, by).selectExpr("*", wins_below_expr)
    return aggregate(pair_counts, by, **sum_aggs, auc=auc_expr).fillna(0, list(counts))


def roc_curve(scored: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return one point per distinct score, descending, with `tp`, `fp`, `tpr` and `fpr` for scores at or above it."""
    points = running_counts(
        _filter_valid_scores(scored, score), by, score, _CLASS_COUNTS, descending=True
    )
    count_exprs = "n_pos_so_far AS tp", "n_neg_so_far AS fp"
    rate_exprs = (
        "try_divide(n_pos_so_far, n_pos_total) AS tpr",
        "try_divide(n_neg_so_far, n_neg_total) AS fpr",
    )
    return points.selectExpr(
        *map(quote, by), "rank AS point_no", quote(score), *count_exprs, *rate_exprs
    )


def best_threshold(scored: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Find the score that maximises accuracy when only higher scores predict 1. Ties resolve to the lowest score.

    Per-slice class counts give the accuracy at the end of each slice and an upper bound within it. Only the few slices
    whose bound reaches the best end-of-slice accuracy are then evaluated score by score.
    """
    scored = _filter_valid_scores(scored, score).selectExpr(
        *map(quote, by), quote(score), "label"
    )
    sliced = build_slicer(scored, score, by)(scored)
    count_aggs = {
        name: f"count_if({condition})" for name, condition in _CLASS_COUNTS.items()
    }
    join_key_expr = f"struct({', '.join(map(quote, [*by, SLICE]))}) AS _cell"
    candidate_slices = (
        aggregate(sliced, [*by, SLICE], **count_aggs)
        .selectExpr(
            "*",
            f"sum(n_pos + n_neg) {window(by)} AS n_rows",
            f"sum(n_pos) {window(by)} + sum(n_neg - n_pos) {window(by, SLICE)} AS at_end",
        )
        .selectExpr("*", f"max(at_end) {window(by)} AS at_best_end")
        .filter("at_end + n_pos >= at_best_end")
        .selectExpr(join_key_expr, "n_rows", "at_end - (n_neg - n_pos) AS at_start")
    )
    candidate_rows = lookup_join(
        sliced.selectExpr("*", join_key_expr), checkpoint(candidate_slices), ["_cell"]
    )
    thresholds = aggregate(
        candidate_rows, [*by, SLICE, "n_rows", "at_start", score], **count_aggs
    ).selectExpr(
        "*",
        f"at_start + sum(n_neg - n_pos) {slice_window(by, quote(score))} AS n_right",
    )
    best = aggregate(
        thresholds,
        by,
        cutoff=f"min_by({quote(score)}, struct(-n_right, {quote(score)}))",
        n_correct="max(n_right)",
        n_rows="max(n_rows)",
    )
    return best.selectExpr("*", "n_correct / n_rows AS accuracy")


def approx_roc_auc(scored: DataFrame, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Return exact `n_pos` and `n_neg` and the `auc` to within 0.002, in one pass without sorting or shuffling rows.

    Each class is summarised by evenly spaced quantiles, and the AUC is computed from the two summaries. Quantiles are
    observed scores, so ties are preserved and the estimate is robust to outliers.
    """
    probs = [(i + 0.5) / _POINTS_PER_CLASS for i in range(_POINTS_PER_CLASS)]
    score_expr = f"double({quote(score)})"
    class_quantiles = aggregate(
        scored,
        [*by, "label"],
        n=f"count({score_expr})",
        points=quantiles(score_expr, probs),
    )
    points = aggregate(
        class_quantiles.selectExpr("*", "explode_outer(points) AS point"),
        [*by, "point"],
        n_pos="max(IF(label = 1, n, 0))",
        n_neg="max(IF(label = 0, n, 0))",
        pos="count_if(label = 1)",
        neg="count_if(label = 0)",
    )
    ranked = points.selectExpr(
        "*", f"pos * (sum(neg) {window(by, 'point')} - neg / 2D) AS wins"
    )
    auc_expr = "try_divide(sum(wins), sum(pos) * sum(neg))"
    return aggregate(ranked, by, n_pos="max(n_pos)", n_neg="max(n_neg)", auc=auc_expr)


def compare_aucs(scored: DataFrame, score: str, model: str, row_id: str) -> DataFrame:
    """Compare the ROC AUCs of each pair of models with DeLong's test. All models must have scored the same rows.

    Returns `model_a` < `model_b`, `n_pos`, `n_neg`, `auc_a`, `auc_b`, and the `std_error` and `z_value` of the AUC
    difference. The result is empty unless each class has at least two rows. A row's placement value is the fraction of
    the opposite class it is correctly ranked against. The standard error comes from the variance of the per-row
    differences between two models' placement values.
    """
    scored = _filter_valid_scores(scored, score).selectExpr(
        "label", quote(score), quote(model), quote(row_id)
    )
    slicer = build_slicer(scored, score, [model])
    # Keep placements as row counts until the end, so that equal differences have a variance of exactly zero.
    placements = spread(
        _compute_placements(scored, slicer, score, model, row_id),
        [row_id],
        slicer.n_rows,
    )
    placement_expr = f"struct({quote(model)} AS model, _halves / 2D AS beaten)"
    placements_by_row = aggregate(
        placements, [row_id, "label"], _all=f"collect_list({placement_expr})"
    )
    pairs = placements_by_row.selectExpr("*", "explode(_all) AS a").selectExpr(
        "label", "a", "explode(_all) AS b"
    )
    diff_exprs = {
        f"variance{label}": f"IF(label = {label}, a.beaten - b.beaten, NULL)"
        for label in (0, 1)
    }
    pair_stats = aggregate(
        pairs.filter("a.model < b.model").selectExpr(
            "*", "a.model AS model_a", "b.model AS model_b"
        ),
        ["model_a", "model_b"],
        **{name: f"count_if({condition})" for name, condition in _CLASS_COUNTS.items()},
        **{f"wins_{side}": f"sum(label * {side}.beaten)" for side in "ab"},
        **{
            name: f"IF(min({diff}) < max({diff}), var_samp({diff}), 0D)"
            for name, diff in diff_exprs.items()
        },
    )
    comparisons = pair_stats.filter("n_pos > 1 AND n_neg > 1").selectExpr(
        *pair_stats.columns[:4],
        *(f"wins_{side} / n_pos / n_neg AS auc_{side}" for side in "ab"),
        "sqrt(variance1 / pow(n_neg, 2) / n_pos + variance0 / pow(n_pos, 2) / n_neg) AS std_error",
    )
    return comparisons.selectExpr(
        "*", "try_divide(auc_a - auc_b, std_error) AS z_value"
    )


def _compute_placements(
    scored: DataFrame, slicer: RangeSlicer, score: str, model: str, row_id: str
) -> DataFrame:
    """Compute each row's placement as `_halves`: 2 per concordant pair with the opposite class, and 1 per tie.

    Rows are ranked within their slice and offset by the per-slice totals. Single-value slices need only the offset.
    """
    sliced, n_rows = slicer(scored), slicer.n_rows
    count_aggs = {
        name: f"count_if({condition})" for name, condition in _CLASS_COUNTS.items()
    }
    offsets = aggregate(sliced, [model, SLICE], **count_aggs).selectExpr(
        quote(model),
        SLICE,
        f"sum(n_neg) {window([model], SLICE)} - IF({IS_TIE}, n_neg / 2D, n_neg) AS _by_pos",
        f"sum(n_pos) {window([model], SLICE, descending=True)} - IF({IS_TIE}, n_pos / 2D, 0) AS _by_neg",
    )
    # Heavily tied rows need not be co-located. Salting by row id distributes them even if one task read most of them.
    salt = f"IF({IS_TIE}, {quote(row_id)}, NULL)"
    # Slice and salt derive from other columns, so they only select the partition and are recomputed after the shuffle.
    partition_id_expr = partition_key_column(
        scored.sparkSession, [quote(model), salt, SLICE], n_rows
    )
    shuffled = slicer(
        spread(
            sliced.selectExpr(partition_id_expr, *map(quote, scored.columns)),
            [TASK],
            n_rows,
        )
    )
    running_window = slice_window(
        [TASK, model], quote(score), "RANGE UNBOUNDED PRECEDING", salt
    )
    tie_window = slice_window([TASK, model], quote(score), "RANGE CURRENT ROW", salt)
    ranks = (
        f"{agg} {running_window} - {agg} {tie_window} / 2D AS _{name}_passed"
        for name, agg in count_aggs.items()
    )
    ranked = shuffled.selectExpr("*", *ranks)
    local_rank = f"IF({IS_TIE}, 0D, IF(label = 1, _n_neg_passed, -_n_pos_passed))"
    return lookup_join(ranked, checkpoint(offsets), [model, SLICE]).selectExpr(
        quote(row_id),
        f"bigint(2 * (IF(label = 1, _by_pos, _by_neg) + {local_rank})) AS _halves",
        "label",
        quote(model),
    )


def _filter_valid_scores(scored: DataFrame, score: str) -> DataFrame:
    return scored.filter(f"{quote(score)} IS NOT NULL AND label IS NOT NULL")
