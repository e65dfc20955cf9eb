"""DuckDB SQL for the account queries."""

from kassebog.queries.inputs_sql import (
    ENTRIES,
    parse_date_sql,
    account_holder_sql,
    total,
)

FILE_PERSON = f"""
SELECT file_name, {account_holder_sql("file_name")} AS person
FROM (SELECT file_name FROM account_rows UNION SELECT file_name FROM card_lines)"""

AMOUNT_PARSE = (
    f"WITH {ENTRIES} SELECT file_name, row_no, amount_value, amount_dkk FROM dated"
)

AMOUNT_EXPENSE_ONLY = f"""WITH {ENTRIES}
SELECT file_name, row_no, if(amount_value <= 0, abs(amount_value), NULL) AS spent FROM readings"""

FILE_DATE_FORMAT = f"""WITH {ENTRIES}
SELECT file_name, date_style, count(*) AS n_rows, count(*) - count(booked_on) AS n_undated,
    count(*) FILTER (WHERE date_style = 'mixed' AND {parse_date_sql("trimmed", "%d/%m/%Y")} <> booked_on)
        AS n_swapped
FROM dated GROUP BY file_name, date_style"""

BOOKING_DATE_PARSE = (
    f"WITH {ENTRIES} SELECT file_name, row_no, booked_on, year, month FROM dated"
)

ACCOUNT_ENTRIES = f"""WITH {ENTRIES}
SELECT file_name, row_no, kind, booked_on, year, month, amount_dkk, amount, person, entry_type,
    notes
FROM entries"""

ACCOUNT_DROPPED_ROWS = f"""WITH {ENTRIES}
SELECT file_name, row_no,
    CASE WHEN coalesce(amount, '') = '' THEN 'empty' WHEN amount_value IS NULL THEN 'unreadable'
         ELSE 'zero' END AS reason,
    booking_date, amount, title
FROM readings ANTI JOIN entries USING (file_name, row_no)"""

ACCOUNT_FILE_SUMMARY = f"""WITH {ENTRIES}
SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE kind = 'income') AS n_income,
    count(*) FILTER (WHERE kind = 'expenses') AS n_expenses, count(*) - count(kind) AS n_dropped,
    count(DISTINCT strftime(booked_on, '%Y-%m')) AS n_months,
    min(booked_on) AS first_day, max(booked_on) AS last_day,
    {total("entries.amount", "kind = 'income'")} AS income,
    {total("entries.amount", "kind = 'expenses'")} AS expenses
FROM account_rows LEFT JOIN entries USING (file_name, row_no) GROUP BY file_name"""
