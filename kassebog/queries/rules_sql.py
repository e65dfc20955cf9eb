"""DuckDB SQL for the rule queries."""

from kassebog.queries.inputs_sql import (
    ENTRIES,
    LEDGER,
    build_ledger_ctes,
    number,
    strip,
    total,
)

RULE_CHECK = f"""
WITH tests AS (SELECT ruleset, rule_no, unnest(conditions) AS test FROM category_rules),
faults AS (
    SELECT ruleset, rule_no, min(CASE
        WHEN test.column_name IS NULL OR test.op IS NULL OR test.operand IS NULL THEN 2
        WHEN test.op = 'regex' AND TRY(regexp_matches('', test.operand)) IS NULL THEN 3
        WHEN test.op NOT IN ('contains', 'equals', 'startswith', 'endswith', 'regex',
                             'greater_than', 'less_than') THEN 4
        WHEN test.op LIKE '%than' AND {number("test.operand")} IS NULL THEN 5
        WHEN test.column_name NOT IN ('Notes', 'Person', 'Type', 'Year', 'Month', 'Amount DKK',
            'Amount', 'Booking date', 'Sender', 'Recipient', 'Balance', 'Currency') THEN 6
        END) AS fault
    FROM tests GROUP BY ruleset, rule_no
),
graded AS (
    SELECT ruleset, rule_no,
        CASE WHEN conditions IS NULL THEN 1 WHEN fault IS NOT NULL THEN fault
             WHEN bool_or(len(conditions) = 0) OVER earlier THEN 7 END AS grade
    FROM category_rules LEFT JOIN faults USING (ruleset, rule_no)
    WINDOW earlier AS (
        PARTITION BY ruleset ORDER BY rule_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT ruleset, rule_no,
    ['no_list', 'incomplete', 'bad_pattern', 'unknown_operator', 'bad_number', 'unknown_field',
     'unreachable'][grade] AS problem,
    CASE WHEN grade <= 3 THEN 'error' WHEN grade > 3 THEN 'warning' ELSE 'ok' END AS severity
FROM graded"""

RULE_CONDITION_HITS = f"""WITH {LEDGER}
SELECT rule_no, cond_no, count(id) AS n_hits
FROM tests LEFT JOIN hits USING (rule_no, cond_no) GROUP BY rule_no, cond_no"""

LEDGER_BY_RULES = f"""WITH {LEDGER}
SELECT file_name, row_no, kind, year, month, amount_dkk, amount, category, person, entry_type,
    notes, rule_no
FROM ledger"""

LEDGER_BY_MERCHANT_RULES = f"""WITH {ENTRIES}, {build_ledger_ctes("entries", "VALUES ('merchants')")}
SELECT file_name, row_no, rule_no, category FROM ledger"""

RULE_USAGE = f"""WITH {LEDGER},
matched AS (SELECT rule_no, count(*) AS n FROM matches GROUP BY rule_no)
SELECT rule_no, coalesce(rules.category, 'Uncategorized') AS category,
    coalesce(n, 0) AS n_matched, count(id) AS n_decided, {total("amount")} AS total_decided,
    CASE WHEN n_decided > 0 THEN 'active' WHEN n > 0 THEN 'shadowed' ELSE 'unused' END AS state
FROM rules LEFT JOIN matched USING (rule_no) LEFT JOIN ledger USING (rule_no)
GROUP BY rule_no, rules.category, n"""

RULE_CONFLICTS = f"""WITH {LEDGER}
SELECT winner.rule_no AS winner_no, loser.rule_no AS loser_no, winner.category AS winner_category,
    loser.category AS loser_category, count(*) AS n_entries
FROM ledger winner JOIN matches loser USING (id)
WHERE loser.rule_no > winner.rule_no AND loser.n_hits > 0 AND loser.category <> winner.category
GROUP BY ALL"""

RULE_CHANGE_IMPACT = f"""WITH {ENTRIES}, {build_ledger_ctes("entries", "VALUES ('current'), ('draft')")}
SELECT was.kind, was.category AS old_category, becomes.category AS new_category,
    count(*) AS n_entries, count(DISTINCT was.person) AS n_persons, {total("was.amount")} AS total
FROM ledger was JOIN ledger becomes USING (id)
WHERE was.ruleset = 'current' AND becomes.ruleset = 'draft' AND was.category <> becomes.category
GROUP BY ALL"""

UNCATEGORIZED_TOP_NOTES = f"""WITH {LEDGER},
counted AS (
    SELECT person, lower({strip("notes")}) AS note_key, count(*) AS n_entries,
        {total("amount")} AS total
    FROM expenses WHERE category = 'Uncategorized' GROUP BY ALL
)
SELECT person, CAST(row_number() OVER ranking AS INTEGER) AS place, note_key, n_entries, total
FROM counted
WINDOW ranking AS (PARTITION BY person ORDER BY n_entries DESC, total DESC, note_key)
QUALIFY place <= 10"""
