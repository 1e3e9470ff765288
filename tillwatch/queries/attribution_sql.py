"""DuckDB reference queries for feature attributions.

Shapley values are computed directly from the definition: for each leaf, a weighted sum over every
coalition of the features on its path. Feature subsets are encoded as bitmasks.
"""

from tillwatch.queries import shared_sql as shared

TREE_EXPLANATIONS = f"""RECURSIVE {shared.UNPIVOTED_EXAMPLES}, {shared.tree_scores("cells")},
steps AS (
    SELECT node_id AS leaf_id, node_id AS child_id FROM tree_nodes WHERE is_leaf
    UNION ALL
    SELECT leaf_id, node_id FROM steps JOIN tree_nodes ON child_id IN (left_id, right_id)),
players AS (
    SELECT leaf_id, parent.feature, product(child.cover / parent.cover) AS share,
        coalesce(max(parent.threshold) FILTER (child_id = parent.right_id), '-inf') AS above,
        coalesce(min(parent.threshold) FILTER (child_id = parent.left_id), 'inf') AS at_most,
        1 << (row_number() OVER (PARTITION BY leaf_id ORDER BY parent.feature) - 1) AS own_bit,
        count(*) OVER (PARTITION BY leaf_id)::INT AS size
    FROM steps JOIN tree_nodes parent ON child_id IN (parent.left_id, parent.right_id)
    JOIN tree_nodes child ON child.node_id = child_id
    GROUP BY leaf_id, parent.feature),
coalitions AS (
    SELECT leaf_id, members, product(if(members & own_bit = 0, share, 1)) AS worth
    FROM (SELECT *, unnest(range(1 << size)) AS members FROM players) GROUP BY ALL),
agreements AS (
    SELECT row_id, leaf_id,
        bit_or(if(feature_value > above AND feature_value <= at_most, own_bit, 0)) AS agreed
    FROM cells JOIN players USING (feature) GROUP BY ALL),
payoffs AS (
    SELECT leaf_id, agreed, feature, sum(
        if(joined, worth, -worth)
            * factorial(others) * factorial(size - others - 1) / factorial(size)
    ) AS payoff
    FROM (
        SELECT *, members & own_bit > 0 AS joined, bit_count(members & ~own_bit)::INT AS others
        FROM (SELECT DISTINCT leaf_id, agreed FROM agreements)
        JOIN coalitions USING (leaf_id) JOIN players USING (leaf_id)
        WHERE members & ~agreed = 0)
    GROUP BY ALL),
explained AS (
    SELECT cells.*, coalesce(total, 0) AS contribution, (
        SELECT sum(leaf.leaf_value * leaf.cover / root.cover)
        FROM tree_nodes leaf JOIN tree_nodes root USING (tree_id)
        WHERE leaf.is_leaf AND root.depth = 0) AS base_value
    FROM cells LEFT JOIN (
        SELECT row_id, payoffs.feature, sum(payoff * leaf_value) AS total
        FROM agreements JOIN payoffs USING (leaf_id, agreed) JOIN tree_nodes ON node_id = leaf_id
        GROUP BY ALL) USING (row_id, feature)),
tested AS (FROM explained WHERE split = 'test'),
influence AS (
    SELECT row_number() OVER (ORDER BY avg(abs(contribution)) DESC, feature_no)::INT AS rank,
        feature, avg(abs(contribution)) AS mean_abs_contribution
    FROM tested GROUP BY feature, feature_no),
cases AS (
    SELECT case_no, case_name, row_id, score
    FROM (SELECT *, (score >= median(score) OVER ())::INT AS prediction
          FROM scores JOIN model_rows USING (row_id) WHERE split = 'test')
    JOIN {shared.CASE_TYPES} USING (class)
    QUALIFY 1 = row_number() OVER (PARTITION BY case_no ORDER BY prediction <> wanted, row_id))"""

TREE_ATTRIBUTIONS = f"""
WITH {TREE_EXPLANATIONS}
SELECT row_id, feature, feature_value, contribution, base_value FROM tested
"""

LINEAR_ATTRIBUTIONS = f"""
WITH {shared.UNPIVOTED_EXAMPLES}
SELECT row_id, feature, feature_value,
    coefficient * (feature_value - avg(feature_value) OVER (PARTITION BY feature)) / spread
        AS contribution,
    sum(coefficient * (feature_value - center) / spread) OVER () / count(DISTINCT row_id) OVER ()
        + (SELECT coefficient FROM linear_terms WHERE term = '(intercept)') AS base_value
FROM cells JOIN linear_terms ON term = feature WHERE split = 'test'
"""

TOP_FRAUD_DRIVERS = f"WITH {TREE_EXPLANATIONS} FROM influence WHERE rank <= 15"

ATTRIBUTION_SUMMARY_POINTS = f"""
WITH {TREE_EXPLANATIONS}
SELECT row_id, feature, rank AS feature_rank, feature_value, contribution
FROM tested JOIN influence USING (feature) WHERE rank <= 20
"""

CASE_BREAKDOWNS = f"""
WITH {TREE_EXPLANATIONS}
SELECT case_name, feature, row_id, feature_value, contribution, base_value,
    base_value + sum(contribution) OVER (PARTITION BY case_name ORDER BY feature_no)
        AS running_total
FROM cases JOIN tested USING (row_id)
"""

ATTRIBUTION_WATERFALL = f"""
WITH {TREE_EXPLANATIONS},
bars AS (
    SELECT row_number() OVER (ORDER BY abs(contribution) DESC, feature_no)::INT AS rank,
        row_id, feature, feature_value, contribution, base_value
    FROM cases JOIN tested USING (row_id) WHERE case_name = 'true_positive')
FROM bars WHERE rank <= 14
UNION ALL
SELECT 15, row_id, '(other)', NULL, sum(contribution), max(base_value)
FROM bars WHERE rank > 14 GROUP BY row_id
"""

GAIN_IMPORTANCE = """
SELECT row_number() OVER (ORDER BY coalesce(sum(gain), 0) DESC, feature_no)::INT AS rank,
    feature, coalesce(sum(gain), 0) AS total_gain, count(gain) AS split_count
FROM model_features LEFT JOIN (FROM tree_nodes WHERE NOT is_leaf) USING (feature)
GROUP BY feature, feature_no QUALIFY rank <= 20
"""

ALERT_REASON_CODES = f"""
WITH {TREE_EXPLANATIONS}
SELECT row_id,
    row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature_no)::INT
        AS reason_rank,
    feature, feature_value, contribution, score
FROM explained JOIN scores USING (row_id) WHERE score >= 0.5 QUALIFY reason_rank <= 3
"""

COUNTRY_ATTRIBUTION_RISK = f"""
WITH {TREE_EXPLANATIONS}
SELECT feature[9:] AS country, count(*) AS total_rows, avg(class) AS fraud_rate,
    avg(contribution) AS mean_contribution
FROM tested WHERE starts_with(feature, 'country_') AND feature_value = 1 GROUP BY feature
"""

ATTRIBUTION_BY_TIME_AND_AGE = f"""
WITH {TREE_EXPLANATIONS}
SELECT feature, floor(feature_value / width) * width AS band_start, count(*) AS total_rows,
    avg(class) AS fraud_rate, avg(contribution) AS mean_contribution
FROM tested
JOIN (VALUES ('hour_of_day', 1), ('day_of_week', 1), ('age', 5)) bands (feature, width)
    USING (feature)
GROUP BY ALL
"""
