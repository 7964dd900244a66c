"""Binary classification metrics: ROC AUC, ROC curves, deciles and log loss.

Every function works per group and expects a `score` column and, where needed, a 0/1 `outcome`. Rows are pre-aggregated
by distinct score and cumulative counts use range buckets, so neither a large group nor a frequent score is processed
by a single task. The exact metrics scan their input several times; `materialize` it if it is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelkit.functions.scalars import decile
from panelkit.functions.sql import array_of, literal, quoted
from panelkit.operators.columns import aggregate, with_sql_columns
from panelkit.operators.joins import broadcast_if_small
from panelkit.operators.ordering import (
    RangeBuckets,
    cell_window,
    per_cell,
    with_running_sums,
    exclusive_cumsum,
    partition_total,
    inclusive_cumsum,
    with_tied_ranks,
    with_cell,
)
from panelkit.operators.sketches import estimate_quantiles
from panelkit.storage import materialize

MIN_LIKELIHOOD = 1e-15

# Evenly spaced quantiles that approximate a distribution. With a sketch error under 0.1%, any CDF value estimated
# from them is within 0.3% of the exact value.
_SKETCH_SIZE = 4_000
_GRID_POINTS = 250
_GRID = [(n + 0.5) / _GRID_POINTS for n in range(_GRID_POINTS)]


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.where("score IS NOT NULL AND outcome IN (0, 1)")


def _score_counts(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return aggregate(
        scores,
        [*group_cols, "score"],
        {"pos": "count_if(outcome = 1)", "neg": "count_if(outcome = 0)"},
    )


def _cell_window_desc() -> WindowSpec:
    return Window.partitionBy("_cell").orderBy(F.desc("score"))


def _compute_roc_steps(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute one ROC step per distinct score, with cumulative counts within each `_cell`.

    `wins` counts concordant pairs: a negative at this step and a higher-scored positive in the cell. Ties count as 0.5.
    """
    labelled = _filter_valid_scores(scores)
    steps = with_cell(
        _score_counts(labelled, group_cols),
        group_cols,
        RangeBuckets.fit(labelled, ["-score"]).number,
    )
    cumulative = steps.withColumn("tp", inclusive_cumsum("pos", _cell_window_desc()))
    return with_sql_columns(cumulative, {"wins": "neg * (tp - pos / 2)"})


def _cell_totals(steps: DataFrame, **extra_aggs: str) -> DataFrame:
    """Aggregate to one row per `_cell`, adjusting `wins` to include positives from preceding cells."""
    totals = per_cell(
        steps, {"pos": "sum(pos)", "neg": "sum(neg)", "wins": "sum(wins)", **extra_aggs}
    )
    with_offsets = totals.withColumn(
        "tp_before", exclusive_cumsum("pos", cell_window())
    )
    return with_sql_columns(with_offsets, {"wins": "wins + double(neg) * tp_before"})


def roc_auc(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the exact `auc`, `n_positive` and `n_negative`. Ties count as 0.5; `auc` is null for a single class."""
    group_totals = aggregate(
        _cell_totals(_compute_roc_steps(scores, group_cols)),
        ["_group"],
        {"n_positive": "sum(pos)", "n_negative": "sum(neg)", "wins": "sum(wins)"},
    )
    return group_totals.selectExpr(
        *(f"_group.{quoted(name)}" for name in group_cols),
        "n_positive",
        "n_negative",
        "try_divide(wins, double(n_positive) * n_negative) AS auc",
    )


def roc_curve(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC curve points, starting at (0, 0), with the cumulative trapezoidal `area` at each.

    Intermediate points with equal incoming and outgoing steps are dropped. Single-class groups produce no rows.
    """
    window = _cell_window_desc()
    step = F.struct("pos", "neg")
    steps = _compute_roc_steps(scores, group_cols).withColumns(
        {
            "place": F.row_number().over(window),
            "fp": inclusive_cumsum("neg", window),
            "wins_so_far": inclusive_cumsum("wins", window),
            "bends": step != F.lead(step).over(window),
        }
    )
    numbered = steps.withColumn(
        "bends_before", exclusive_cumsum(F.expr("int(bends)"), window)
    )

    # The highest threshold is always point 1. If it is not a corner point, all corner point numbers shift up by one.
    is_top = "(is_first_cell AND place = 1)"
    point = f"""struct(
        if({is_top}, 1L, cell_bends_before + bends_before + if(top_bends, 1, 2)) AS point_no,
        score AS threshold,
        (fp_before + fp) / n_negative AS fpr,
        (tp_before + tp) / n_positive AS tpr,
        (wins_before + wins_so_far + double(fp) * tp_before) / (double(n_positive) * n_negative) AS area)"""
    origin = "struct(0L AS point_no, double(NULL) AS threshold, 0D AS fpr, 0D AS tpr, 0D AS area)"
    return (
        numbered.join(_curve_offsets(steps), "_cell")
        .where(f"{is_top} OR coalesce(bends, last_bends)")
        .selectExpr(
            *(f"_cell.group.{quoted(name)}" for name in group_cols),
            f"inline(if({is_top}, array({origin}, {point}), array({point})))",
        )
    )


def _curve_offsets(steps: DataFrame) -> DataFrame:
    """Compute each cell's cumulative offsets and group totals, and whether its last step ends at a corner point."""
    window = cell_window()
    totals = _cell_totals(
        steps,
        first_step="max_by(struct(pos, neg), score)",
        last_step="min_by(struct(pos, neg), score)",
        first_bends="max_by(bends, score)",
        inner_bends="count_if(bends)",
    ).withColumn(
        "last_bends", ~F.col("last_step").eqNullSafe(F.lead("first_step").over(window))
    )
    offsets = totals.select(
        "_cell",
        "last_bends",
        "tp_before",
        (F.row_number().over(window) == 1).alias("is_first_cell"),
        F.first(F.coalesce("first_bends", "last_bends"))
        .over(window)
        .alias("top_bends"),
        exclusive_cumsum(F.expr("inner_bends + int(last_bends)"), window).alias(
            "cell_bends_before"
        ),
        exclusive_cumsum("neg", window).alias("fp_before"),
        exclusive_cumsum("wins", window).alias("wins_before"),
        partition_total("pos", window).alias("n_positive"),
        partition_total("neg", window).alias("n_negative"),
    )
    return offsets.where("n_positive > 0 AND n_negative > 0")


def log_loss(scores: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute `n_rows` and the mean negative log likelihood, clipped to stay finite for scores of exactly 0 or 1."""
    likelihood = (
        f"greatest(if(outcome = 1, score, 1 - score), {literal(MIN_LIKELIHOOD)})"
    )
    return aggregate(
        _filter_valid_scores(scores),
        group_cols,
        {"n_rows": "count(*)", "log_loss": f"avg(-ln({likelihood}))"},
    )


def score_deciles(
    scores: DataFrame, group_cols: Sequence[str], tiebreak: str
) -> DataFrame:
    """Add `percentile` and `decile`, which are equal for tied scores, and `sort_position` by descending score."""
    ranked = with_tied_ranks(
        scores.where("score IS NOT NULL"), group_cols, "-score", quoted(tiebreak)
    )
    min_rank = "(group_size + 1 - last_tied)"
    max_rank = "(group_size + 1 - first_tied)"
    return ranked.selectExpr(
        *map(quoted, scores.columns),
        f"50 * ({min_rank} + {max_rank}) / group_size AS percentile",
        f"{decile(min_rank, max_rank, 'group_size')} AS decile",
        "position AS sort_position",
    )


def decile_report(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count, positive count and positive rate for each group's ten deciles, including empty ones."""
    labelled = _filter_valid_scores(scores)
    bucket = RangeBuckets.fit(labelled, ["score"]).number
    ranked = with_running_sums(
        _score_counts(labelled, group_cols),
        group_cols,
        ["score"],
        {"rank": "pos + neg"},
        bucket,
    )
    with_deciles = with_sql_columns(
        ranked, {"decile": decile("(rank - pos - neg + 1)", "rank", "rank_total")}
    )
    decile_counts = array_of(
        f"struct({n} AS decile, sum(if(decile = {n}, pos + neg, 0)) AS n_rows, "
        f"sum(if(decile = {n}, pos, 0)) AS n_positive)"
        for n in range(1, 11)
    )
    report = aggregate(with_deciles, group_cols, {"tallies": decile_counts}).selectExpr(
        *group_cols, "inline(tallies)"
    )
    return with_sql_columns(report, {"positive_rate": "try_divide(n_positive, n_rows)"})


def _approx_cdf(grid: str, score: str) -> str:
    """Build a SQL expression that estimates the CDF at `score` from `_GRID` quantiles. Ties count as 0.5."""
    doubled_rank = f"aggregate({grid}, 0, (so_far, item) -> so_far + int(item < {score}) + int(item <= {score}))"
    return f"({doubled_rank} / {2 * _GRID_POINTS})"


def approx_roc_auc(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Estimate ROC AUC to within 0.006 in a single scan that shuffles a quantile sketch per class."""
    class_scores = [f"if(outcome = {outcome}, score, NULL)" for outcome in (0, 1)]
    sketches = aggregate(
        estimate_quantiles(
            _filter_valid_scores(scores), group_cols, class_scores, _GRID, _SKETCH_SIZE
        ),
        group_cols,
        {
            "n_positive": "sum(if(column_no = 1, n_values, 0))",
            "n_negative": "sum(if(column_no = 0, n_values, 0))",
            "positives": "first(if(column_no = 1, estimates, NULL), true)",
            "negatives": "first(if(column_no = 0, estimates, NULL), true)",
        },
    )
    cdf_sum = f"aggregate(positives, 0D, (area, positive) -> area + {_approx_cdf('negatives', 'positive')})"
    return with_sql_columns(
        sketches, {"approx_auc": f"{cdf_sum} / {_GRID_POINTS}"}
    ).drop("positives", "negatives")


def approx_score_deciles(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add an approximate `decile`, with bin edges accurate to one percentile, without shuffling the rows.

    Edges are scores from a quantile sketch. Rows tied at an edge are all assigned to the side that holds most of them.
    """
    scored = scores.where("score IS NOT NULL")
    edges = f"""transform(sequence(1, 9), n -> struct(
        grid[n * {_GRID_POINTS // 10}] AS at,
        {_approx_cdf("grid", f"grid[n * {_GRID_POINTS // 10}]")} > n / 10 AS ties_above))"""
    grids = estimate_quantiles(
        scored, group_cols, ["score"], _GRID, _SKETCH_SIZE
    ).withColumnRenamed("estimates", "grid")
    edges_df = broadcast_if_small(
        materialize(grids.selectExpr(*group_cols, f"{edges} AS _edges"))
    )
    bin_index = " + ".join(
        f"int(score > _edges[{n}].at OR (score = _edges[{n}].at AND _edges[{n}].ties_above))"
        for n in range(9)
    )
    return scored.join(edges_df, list(group_cols)).selectExpr(
        *map(quoted, scores.columns), f"10 - ({bin_index}) AS decile"
    )
