"""DuckDB SQL for the card queries."""

from kassebog.queries.inputs_sql import (
    CARD_EXPENSES,
    PURCHASES,
    parse_amount_sql,
    account_holder_sql,
    build_ledger_ctes,
    strip,
    total,
)

_PROBLEMS = """
problems AS (
    SELECT file_name, line_no, line_text,
        CASE WHEN waits AND next_kind = 'header' THEN 'missing_detail'
             WHEN waits AND next_kind IS NULL THEN 'lost_at_end'
             WHEN line_kind = 'detail' AND NOT is_awaited THEN 'stray_detail' END AS problem
    FROM neighbours WHERE problem IS NOT NULL
    UNION ALL
    SELECT file_name, line_no, line_text, if(line_kind = 'other', 'unrecognized', line_kind)
    FROM lines WHERE line_kind IN ('other', 'bad_detail')
)"""

CARD_TEXT_SCAN = rf"""
WITH files AS (
    SELECT file_id, file_name,
        regexp_split_to_array(regexp_replace(TRY(decode(content)), '^\x{{feff}}', ''), '\r\n|\r|\n')
            AS texts
    FROM card_inbox WHERE ends_with(file_name, '.txt')
),
lines AS (
    SELECT file_id, generate_subscripts(texts, 1) AS line_no, file_name, unnest(texts) AS line_text
    FROM files
)
SELECT * FROM lines WHERE {strip("line_text")} <> ''"""

CARD_LINE_PARSE = f"WITH {PURCHASES} SELECT * EXCLUDE (line_text) FROM lines"

CARD_ENTRIES = f"""WITH {PURCHASES}
SELECT file_name, line_no, day_month, title, amount, origin, currency, foreign_amount
FROM purchases"""

CARD_YEAR_ASSIGNMENT = f"""WITH {PURCHASES}
SELECT file_name, line_no, booking_date, title, amount FROM purchases"""

CARD_LINE_DIAGNOSTICS = f"""WITH {PURCHASES}, {_PROBLEMS}
SELECT file_name, line_no, problem, line_text FROM problems"""

CARD_FILE_SUMMARY = f"""WITH {PURCHASES}, {_PROBLEMS}
SELECT file_name, count(*) AS n_lines, count(origin) AS n_entries,
    count(*) FILTER (WHERE origin = 'foreign') AS n_foreign,
    count(*) FILTER (WHERE origin = 'unpaired') AS n_unpaired,
    count(*) FILTER (WHERE problem = 'lost_at_end') AS n_lost, count(problem) AS n_problems,
    coalesce(any_value(months), []) AS months
FROM lines
LEFT JOIN purchases USING (file_name, line_no)
LEFT JOIN problems USING (file_name, line_no)
GROUP BY file_name"""

CARD_LEDGER = f"""WITH {CARD_EXPENSES}, {build_ledger_ctes("card_entries")}
SELECT file_name, row_no AS line_no, year, month, amount_dkk, amount, category, person, notes
FROM ledger"""

CARD_FOREIGN_SPEND = f"""WITH {PURCHASES}
SELECT currency, year_no AS year, month_no, count(*) AS n_purchases,
    count(DISTINCT {account_holder_sql("file_name")}) AS n_persons,
    {total("TRY_CAST(replace(foreign_amount, ',', '.') AS DECIMAL(18, 2))")} AS foreign_total,
    {total("-TRY_CAST(replace(amount, ',', '.') AS DECIMAL(18, 2))")} AS dkk_total,
    CAST(dkk_total AS DOUBLE) / nullif(foreign_total, 0) AS rate
FROM purchases
WHERE origin = 'foreign' AND {parse_amount_sql("amount")} IS NOT NULL
    AND {parse_amount_sql("foreign_amount")} IS NOT NULL
GROUP BY currency, year_no, month_no"""
