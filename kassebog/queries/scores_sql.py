"""DuckDB SQL for the queries that evaluate rule lists against manually assigned labels."""

from kassebog.queries.inputs_sql import EXAMPLES, build_ledger_ctes, format_amount_sql


def _class_metrics_cte(rulesets_sql: str, by: str) -> str:
    """Build CTEs ending in ``classes``, which holds counts and metrics per group and category."""
    return f"""{EXAMPLES},
tested AS MATERIALIZED (
    SELECT row_id AS id, category AS label, notes, person, 'Actual' AS entry_type,
        CAST(year AS VARCHAR) AS year, month, {format_amount_sql("amount")} AS amount_dkk,
        CAST(NULL AS VARCHAR) AS booking_date, booking_date AS sender, booking_date AS recipient,
        booking_date AS balance, booking_date AS currency
    FROM examples
), {build_ledger_ctes("tested", rulesets_sql)},
sides AS (
    SELECT {by}, label, true AS is_label, label = category AS is_correct FROM ledger
    UNION ALL SELECT {by}, category, false, false FROM ledger
),
classes AS (
    SELECT {by}, label, count(*) FILTER (WHERE is_label) AS support,
        count(*) FILTER (WHERE NOT is_label) AS n_predicted,
        count(*) FILTER (WHERE is_correct) AS n_correct,
        n_correct / greatest(n_predicted, 1) AS "precision",
        n_correct / greatest(support, 1) AS recall, 2 * n_correct / (support + n_predicted) AS f1
    FROM sides GROUP BY {by}, label
)"""


_CURRENT = _class_metrics_cte("VALUES ('current')", "ruleset")
_EVERY_LIST = _class_metrics_cte(
    "SELECT DISTINCT ruleset FROM category_rules", "ruleset, year"
)
_SUMS = ", ".join(
    f"CAST(sum({col}) AS BIGINT)" for col in ("support", "n_predicted", "n_correct")
)

RULES_CONFUSION_MATRIX = f"""WITH {_CURRENT}
SELECT label, category AS predicted, count(*) AS n_rows FROM ledger GROUP BY ALL"""

RULES_CLASSIFICATION_REPORT = f"""WITH {_CURRENT}
SELECT 'class' AS row_kind, * EXCLUDE (ruleset) FROM classes
UNION ALL
SELECT 'accuracy', '', {_SUMS}, sum(n_correct) / sum(support), sum(n_correct) / sum(support),
    sum(n_correct) / sum(support)
FROM classes GROUP BY ruleset
UNION ALL
SELECT 'macro', '', {_SUMS}, avg("precision"), avg(recall), avg(f1) FROM classes GROUP BY ruleset
UNION ALL
SELECT 'weighted', '', {_SUMS}, weighted_avg("precision", support), weighted_avg(recall, support),
    weighted_avg(f1, support)
FROM classes GROUP BY ruleset"""

RULESETS_MACRO_PRECISION = f"""WITH {_EVERY_LIST}
SELECT ruleset, CAST(year AS INTEGER) AS year, CAST(sum(support) AS BIGINT) AS n_rows,
    count(*) AS n_classes, avg("precision") AS macro_precision,
    sum(n_correct) / sum(support) AS accuracy
FROM classes GROUP BY ALL"""
