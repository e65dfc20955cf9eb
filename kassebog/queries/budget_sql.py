"""DuckDB SQL for the budget queries."""

from kassebog.queries.inputs_sql import (
    CARD_EXPENSES,
    ENTRIES,
    LEDGER,
    build_ledger_ctes,
    total,
)

MONTHLY_BUDGET = f"""WITH {LEDGER}
SELECT person, year, month, kind, entry_type, category, count(*) AS n_entries,
    {total("amount")} AS total, max(amount) AS largest
FROM ledger GROUP BY ALL"""

MONTHLY_CASH_FLOW = f"""WITH {ENTRIES},
months AS (
    SELECT person, CAST(date_trunc('month', booked_on) AS DATE) AS month_start,
        {total("amount", "kind = 'income'")} AS income,
        {total("amount", "kind = 'expenses'")} AS expenses
    FROM entries WHERE booked_on IS NOT NULL GROUP BY ALL
)
SELECT *, income - expenses AS net,
    sum(income - expenses) OVER (PARTITION BY person ORDER BY month_start) AS running_net
FROM months"""

CATEGORY_ROLLUP = f"""WITH {LEDGER},
levels AS (
    SELECT year, amount, string_split(category, '::') AS names,
        CAST(generate_subscripts(string_split(category, '::'), 1) AS INTEGER) AS depth
    FROM expenses
),
years AS (SELECT year, sum(amount) AS spent FROM expenses GROUP BY year)
SELECT year, array_to_string(names[1:depth], '::') AS path, depth, count(*) AS n_entries,
    {total("amount")} AS total, CAST(total AS DOUBLE) / nullif(any_value(spent), 0) AS share
FROM levels JOIN years USING (year) GROUP BY 1, 2, 3"""

CALENDAR_FLAG_SPEND = f"""WITH {LEDGER},
seasons (season, months) AS (
    VALUES ('birthday', ['Jan', 'Mar', 'Oct', 'Nov', 'Dec']), ('xmas', ['Dec']),
        ('summer', ['Jul']), ('school_holiday', ['Feb', 'Oct'])
),
sided AS (
    SELECT category, season, amount, len(months) AS m, list_contains(months, month) AS inside
    FROM expenses, seasons WHERE booked_on IS NOT NULL
)
SELECT category, season, count(*) FILTER (WHERE inside) AS n_inside,
    count(*) FILTER (WHERE NOT inside) AS n_outside, {total("amount", "inside")} AS total_inside,
    {total("amount", "NOT inside")} AS total_outside,
    (CAST(total_inside AS DOUBLE) / m) / nullif(CAST(total_outside AS DOUBLE) / (12 - m), 0) AS lift
FROM sided GROUP BY category, season, m"""

HOUSEHOLD_MONTHLY_SPEND = f"""
WITH {LEDGER}, {CARD_EXPENSES}, {build_ledger_ctes("card_entries", prefix="card_")},
spent AS (
    SELECT person, year, month, category, amount, false AS on_card FROM expenses
    UNION ALL SELECT person, year, month, category, amount, true FROM card_ledger
)
SELECT person, year, month, category, count(*) FILTER (WHERE NOT on_card) AS n_account,
    count(*) FILTER (WHERE on_card) AS n_card, {total("amount", "NOT on_card")} AS account_total,
    {total("amount", "on_card")} AS card_total, {total("amount")} AS total
FROM spent GROUP BY ALL"""

LEDGER_WITHOUT_OVERLAPS = f"""WITH {ENTRIES},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY file_name, person, booked_on, kind, amount_dkk, notes ORDER BY row_no
    ) AS twin_no
    FROM entries WHERE booked_on IS NOT NULL
)
SELECT file_name, row_no, person, booked_on, kind, amount_dkk, notes,
    count(*) OVER copies AS n_copies
FROM numbered
WINDOW copies AS (PARTITION BY person, booked_on, kind, amount_dkk, notes, twin_no)
QUALIFY row_number() OVER (copies ORDER BY arrived_at, file_name) = 1
UNION ALL
SELECT file_name, row_no, person, booked_on, kind, amount_dkk, notes, 1
FROM entries WHERE booked_on IS NULL"""

LATE_BOOKINGS = f"""WITH {ENTRIES},
delayed AS (
    SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month_start, kind, amount,
        CAST(CAST(make_timestamp(epoch_us(arrived_at)) AS DATE) - last_day(booked_on) AS INTEGER)
            AS delay
    FROM entries WHERE booked_on IS NOT NULL
)
SELECT month_start, kind, count(*) AS n_entries, count(*) FILTER (WHERE delay > 30) AS n_late,
    {total("amount")} AS total, {total("amount", "delay > 30")} AS late_total,
    max(delay) AS max_delay
FROM delayed GROUP BY ALL"""
