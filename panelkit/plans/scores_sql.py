"""DuckDB SQL equivalents of the score log jobs."""

from panelkit.plans.panel_sql import AT_CUTOFF, with_cohort_cte

_RUN_KEY = "model_name, split_name"
_LABELLED_SCORES = (
    "(SELECT * FROM model_scores WHERE score IS NOT NULL AND outcome IN (0, 1))"
)
_LATEST_SCORES = """(SELECT model_name, client_id, score_id, score FROM model_scores WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY model_name, client_id ORDER BY scored_at DESC, score_id DESC) = 1)"""


def _build_rank_sql(source: str, group_keys: str) -> str:
    """Build a subquery that adds the group size `n`, the `mean_rank` by score and the `decile` to each row."""
    return f"""(SELECT *, count(*) OVER (PARTITION BY {group_keys}) AS n,
        rank() OVER (PARTITION BY {group_keys} ORDER BY score) + (count(*) OVER (PARTITION BY {group_keys}, score) - 1) / 2
            AS mean_rank,
        (11 - ceil(10 * mean_rank / n))::INTEGER AS decile
    FROM {source})"""


def _build_roc_auc_sql(source: str, group_keys: str) -> str:
    """Build a query that computes ROC AUC per group from the rank sum of the positives (Mann-Whitney U)."""
    return f"""SELECT {group_keys},
        count(*) FILTER (outcome = 1) AS n_positive, count(*) FILTER (outcome = 0) AS n_negative,
        (sum(mean_rank * outcome) - n_positive * (n_positive + 1) / 2) / nullif(n_positive * n_negative, 0) AS auc
    FROM {_build_rank_sql(source, group_keys)} GROUP BY {group_keys}"""


ROC_AUC = _build_roc_auc_sql(_LABELLED_SCORES, _RUN_KEY)

ROC_CURVE = f"""
WITH steps AS (SELECT {_RUN_KEY}, score, sum(outcome) AS pos, sum(1 - outcome) AS neg FROM {_LABELLED_SCORES} GROUP BY ALL),
points AS (
    SELECT {_RUN_KEY}, score, sum(neg) OVER down / sum(neg) OVER run AS fpr, sum(pos) OVER down / sum(pos) OVER run AS tpr
    FROM steps WINDOW run AS (PARTITION BY {_RUN_KEY}), down AS (PARTITION BY {_RUN_KEY} ORDER BY score DESC)
    QUALIFY sum(pos) OVER run > 0 AND sum(neg) OVER run > 0 AND (row_number() OVER down = 1
        OR pos IS DISTINCT FROM lead(pos) OVER down OR neg IS DISTINCT FROM lead(neg) OVER down)),
strips AS (
    SELECT *, (fpr - lag(fpr, 1, 0) OVER down) * (tpr + lag(tpr, 1, 0) OVER down) / 2 AS strip
    FROM points WINDOW down AS (PARTITION BY {_RUN_KEY} ORDER BY score DESC))
SELECT {_RUN_KEY}, row_number() OVER down AS point_no, score AS threshold, fpr, tpr, sum(strip) OVER down AS area
FROM strips WINDOW down AS (PARTITION BY {_RUN_KEY} ORDER BY score DESC)
UNION ALL SELECT DISTINCT {_RUN_KEY}, 0, NULL, 0, 0, 0 FROM points"""

SCORE_LOG_LOSS = f"""
SELECT {_RUN_KEY}, count(*) AS n_rows,
    -avg(ln(greatest(CASE outcome WHEN 1 THEN score ELSE 1 - score END, 1e-15))) AS log_loss
FROM {_LABELLED_SCORES} GROUP BY {_RUN_KEY}"""

SCORE_DECILES = f"""
SELECT score_id, {_RUN_KEY}, client_id, score, 100 * mean_rank / n AS percentile, decile,
    row_number() OVER (PARTITION BY {_RUN_KEY} ORDER BY score DESC, score_id) AS sort_position
FROM {_build_rank_sql("model_scores WHERE score IS NOT NULL", _RUN_KEY)}"""

DECILE_REPORT = f"""
SELECT {_RUN_KEY}, decile, count(outcome) AS n_rows, count(*) FILTER (outcome = 1) AS n_positive,
    avg(outcome) AS positive_rate
FROM (SELECT {_RUN_KEY}, unnest(range(1, 11))::INTEGER AS decile FROM (SELECT DISTINCT {_RUN_KEY} FROM {_LABELLED_SCORES}))
LEFT JOIN {_build_rank_sql(_LABELLED_SCORES, _RUN_KEY)} USING ({_RUN_KEY}, decile)
GROUP BY {_RUN_KEY}, decile"""

TOP_SCORED_CLIENTS = f"""
SELECT model_name, (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, client_id))::INTEGER AS score_rank,
    client_id, score
FROM {_LATEST_SCORES} QUALIFY score_rank <= 25"""

ATTACH_SCORES = (
    f"{with_cohort_cte()} SELECT * FROM {_LATEST_SCORES} JOIN members USING (client_id)"
)

BACKTEST_BY_REGION = f"""{with_cohort_cte()},
scored AS (
    SELECT model_name, coalesce(region_name, 'Missing') AS region_name, score, tgt AS outcome
    FROM {_LATEST_SCORES} JOIN members USING (client_id) JOIN cohort USING (client_id)
    LEFT JOIN region_aliases ON region = spelling WHERE {AT_CUTOFF})
SELECT model_name, region_name, n_positive + n_negative AS n_clients, n_positive, auc
FROM ({_build_roc_auc_sql("scored", "model_name, region_name")})"""
