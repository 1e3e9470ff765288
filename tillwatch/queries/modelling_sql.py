"""DuckDB SQL for scoring with the saved models."""

from tillwatch.queries import shared_sql as shared

SCORE_WITH_SAVED_TREES = f"""
WITH RECURSIVE {shared.UNPIVOTED_EXAMPLES}, {shared.tree_scores("cells")}
SELECT *, (score >= 0.5)::INT AS prediction FROM scores
"""

SCORE_WITH_SAVED_LINEAR = f"""
WITH {shared.UNPIVOTED_EXAMPLES},
margins AS (
    SELECT row_id, sum(coefficient * (feature_value - center) / spread)
        + (SELECT coefficient FROM linear_terms WHERE term = '(intercept)') AS margin
    FROM cells JOIN linear_terms ON term = feature GROUP BY row_id)
SELECT *, 1 / (1 + exp(-margin)) AS score, (score >= 0.5)::INT AS prediction FROM margins
"""
