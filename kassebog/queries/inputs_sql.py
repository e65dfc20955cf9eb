"""DuckDB SQL for the views that the queries start from.

The ``*_sql`` modules state what the queries return a second time, in the most literal way and with
no regard for scale. The tests compare the two. The tables are expected as views under their names.
"""

import re

_SPACE = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_NUMBER = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_MONTHS = "['Jan', 'Feb', 'Mar', 'Apr', 'May', 'Jun', 'Jul', 'Aug', 'Sep', 'Oct', 'Nov', 'Dec']"


def strip(text: str) -> str:
    return f"regexp_replace({text}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def number(text: str) -> str:
    digits = f"regexp_extract({text}, '^{_SPACE}*({_NUMBER}){_SPACE}*$', 1)"
    return f"list_filter([TRY_CAST({digits} AS DOUBLE)], lambda v: abs(v) < 1e16)[1]"


def parse_amount_sql(text: str) -> str:
    return number(f"replace({text}, ',', '.')")


def format_amount_sql(value: str) -> str:
    """The shortest spelling of a double's size; DuckDB uses an exponent below 0.0001."""
    text = f"CAST(abs({value}) AS VARCHAR)"
    zeros = f"repeat('0', CAST(split_part({text}, 'e-', 2) AS INTEGER) - 1)"
    small = f"'0,' || {zeros} || replace(split_part({text}, 'e-', 1), '.', '')"
    return (
        f"coalesce(if(contains({text}, 'e-'), {small}, replace({text}, '.', ',')), '')"
    )


def account_holder_sql(file_name: str) -> str:
    piece = strip(f"string_split(string_split({file_name}, '/')[-1], '-')[2]")
    return f"CASE WHEN NOT ends_with({piece}, '.csv') THEN {piece} ELSE 'NoPerson' END"


def tokens(text: str) -> str:
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}_]{{2,}}')"


def total(value: str, where: str = "true") -> str:
    return f"CAST(coalesce(sum({value}) FILTER (WHERE {where}), 0) AS DECIMAL(38, 2))"


def parse_date_sql(text: str, layout: str) -> str:
    """The real day, from 1678 to 2261, that a text gives in a strptime layout."""
    part = "[0-9]{2}" if layout == "%Y%m%d" else "[0-9]{1,2}"
    shape = re.sub("%[md]", part, layout.replace(".", "[.]").replace("%Y", "[0-9]{4}"))
    parsed = (
        f"CAST(try_strptime(regexp_extract({text}, '^{shape}$'), '{layout}') AS DATE)"
    )
    return f"list_filter([{parsed}], lambda d: year(d) BETWEEN 1678 AND 2261)[1]"


def build_entries_ctes(records: str, prefix: str = "") -> str:
    """The views ``dated`` and ``entries`` of a table shaped like account_rows."""
    layouts = (
        "%Y/%m/%d",
        "%Y-%m-%d",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%m.%d.%Y",
        "%d.%m.%Y",
        "%Y%m%d",
    )
    return f"""
{prefix}readings AS (
    SELECT *, coalesce(booking_date, '') = '' AS no_date,
        {parse_date_sql("booking_date", "%Y/%m/%d")} AS year_first,
        {parse_date_sql("booking_date", "%d/%m/%Y")} AS day_first,
        coalesce({", ".join(parse_date_sql("trimmed", layout) for layout in layouts)}) AS mixed,
        {parse_amount_sql("amount")} AS amount_value
    FROM (SELECT *, {strip("booking_date")} AS trimmed FROM {records})
),
{prefix}styled AS (
    SELECT *,
        CASE WHEN bool_and(no_date OR year_first IS NOT NULL) OVER file THEN 'year_first'
             WHEN bool_and(no_date OR day_first IS NOT NULL) OVER file THEN 'day_first'
             ELSE 'mixed' END AS date_style
    FROM {prefix}readings WINDOW file AS (PARTITION BY file_name)
),
{prefix}dated AS (
    SELECT *, coalesce(CAST(year(booked_on) AS VARCHAR), '0') AS year,
        coalesce(strftime(booked_on, '%b'), '') AS month, {format_amount_sql("amount_value")} AS amount_dkk
    FROM (
        SELECT *, CASE date_style WHEN 'year_first' THEN year_first WHEN 'day_first' THEN day_first
                  ELSE mixed END AS booked_on
        FROM {prefix}styled
    )
),
{prefix}entries AS MATERIALIZED (
    SELECT row_number() OVER () AS id, file_name, row_no, arrived_at,
        if(amount_value > 0, 'income', 'expenses') AS kind, booked_on, year, month, amount_dkk,
        CAST(replace(amount_dkk, ',', '.') AS DECIMAL(18, 2)) AS amount,
        coalesce(person, {account_holder_sql("file_name")}) AS person,
        coalesce(entry_type, 'Actual') AS entry_type, coalesce(title, '') AS notes,
        coalesce(booking_date, '') AS booking_date, sender, recipient, balance, currency
    FROM {prefix}dated WHERE amount_value <> 0
)"""


def build_ledger_ctes(
    entries: str, rulesets: str = "VALUES ('current')", prefix: str = ""
) -> str:
    """The views ``tests``, ``hits``, ``matches`` and ``ledger``: every condition on every entry."""
    cell = f"lower({strip('cell')})"
    operand = f"lower({strip('test.operand')})"
    return f"""
{prefix}lists (ruleset) AS ({rulesets}),
{prefix}rules AS (SELECT * FROM category_rules SEMI JOIN {prefix}lists USING (ruleset)),
{prefix}tests AS MATERIALIZED (
    SELECT ruleset, rule_no, cond_no, test.column_name AS field, test.op, test.operand,
        {operand} AS trimmed, {number("test.operand")} AS number
    FROM (
        SELECT ruleset, rule_no, unnest(conditions) AS test,
            CAST(generate_subscripts(conditions, 1) AS INTEGER) AS cond_no
        FROM {prefix}rules
    )
),
{prefix}cells AS MATERIALIZED (
    SELECT id,
        unnest(['Notes', 'Person', 'Type', 'Year', 'Month', 'Amount DKK', 'Amount', 'Booking date',
                'Sender', 'Recipient', 'Balance', 'Currency']) AS field,
        unnest([notes, person, entry_type, year, month, amount_dkk, replace(amount_dkk, ',', '.'),
                booking_date, sender, recipient, balance, currency]) AS cell
    FROM {entries}
),
{prefix}texts AS MATERIALIZED (
    SELECT field, cell, lower(cell) AS lowered, {cell} AS trimmed, {number("cell")} AS number
    FROM (SELECT DISTINCT field, cell FROM {prefix}cells)
),
{prefix}passed AS MATERIALIZED (
    SELECT ruleset, rule_no, cond_no, field, cell
    FROM {prefix}texts x JOIN {prefix}tests t USING (field)
    WHERE CASE op
        WHEN 'contains' THEN contains(lowered, lower(operand))
        WHEN 'equals' THEN x.trimmed = t.trimmed
        WHEN 'startswith' THEN starts_with(x.trimmed, t.trimmed)
        WHEN 'endswith' THEN ends_with(x.trimmed, t.trimmed)
        WHEN 'regex' THEN TRY(regexp_matches(cell, operand, 'i'))
        WHEN 'greater_than' THEN x.number > t.number
        WHEN 'less_than' THEN x.number < t.number END
),
{prefix}hits AS (
    SELECT id, ruleset, rule_no, cond_no FROM {prefix}cells JOIN {prefix}passed USING (field, cell)
),
{prefix}matches AS MATERIALIZED (
    SELECT id, ruleset, rule_no, coalesce(category, 'Uncategorized') AS category, n_hits
    FROM (SELECT id, ruleset, rule_no, count(*) AS n_hits FROM {prefix}hits GROUP BY ALL)
    JOIN {prefix}rules USING (ruleset, rule_no) WHERE n_hits = len(conditions)
    UNION ALL
    SELECT id, ruleset, rule_no, coalesce(category, 'Uncategorized'), 0
    FROM {entries}, {prefix}rules WHERE len(conditions) = 0
),
{prefix}ledger AS MATERIALIZED (
    SELECT e.*, rule_no, coalesce(category, 'Uncategorized') AS category
    FROM (SELECT * FROM {entries}, {prefix}lists) e
    LEFT JOIN (
        SELECT id, ruleset, min(rule_no) AS rule_no, arg_min(category, rule_no) AS category
        FROM {prefix}matches GROUP BY id, ruleset
    ) USING (id, ruleset)
)"""


ENTRIES = build_entries_ctes("account_rows")
LEDGER = f"""{ENTRIES}, {build_ledger_ctes("entries")},
expenses AS (SELECT * FROM ledger WHERE kind = 'expenses')"""

_MONEY = "([0-9.]+,[0-9]{2})"
_HEADER = f"^([0-9]{{2}}/[0-9]{{2}}):{_SPACE}+(.+?)(?:{_SPACE}+{_MONEY})?{_SPACE}*$"
_DETAIL = f"^[.]{_SPACE}+([A-Z]{{3}}){_SPACE}+{_MONEY}{_SPACE}+{_MONEY}"

PURCHASES = f"""
kinds AS (
    SELECT *,
        CASE WHEN {strip("coalesce(line_text, '')")} = '' THEN 'blank'
             WHEN regexp_matches(line_text, '{_HEADER}') THEN 'header'
             WHEN regexp_matches(line_text, '{_DETAIL}') THEN 'detail'
             WHEN starts_with(line_text, '.') THEN 'bad_detail' ELSE 'other' END AS line_kind,
        regexp_extract(line_text, '{_HEADER}', ['dated', 'text', 'paid']) AS header,
        regexp_extract(line_text, '{_DETAIL}', ['currency', 'abroad', 'paid']) AS detail
    FROM (SELECT DISTINCT file_name, line_no, line_text FROM card_lines)
),
lines AS MATERIALIZED (
    SELECT file_name, line_no, line_kind, nullif(header.dated, '') AS day_month,
        CASE WHEN line_kind = 'header'
             THEN {strip(f"regexp_replace({strip('header.text')}, '^VAREKØB - ', '')")}
        END AS title,
        nullif(detail.currency, '') AS currency, nullif(detail.abroad, '') AS foreign_text,
        nullif(concat(header.paid, detail.paid), '') AS amount_text, line_text
    FROM kinds
),
neighbours AS (
    SELECT *, line_kind = 'header' AND amount_text IS NULL AS waits,
        lag(line_kind = 'header' AND amount_text IS NULL, 1, false) OVER file AS is_awaited,
        lead(line_kind) OVER file AS next_kind, lead(currency) OVER file AS next_currency,
        lead(foreign_text) OVER file AS next_foreign, lead(amount_text) OVER file AS next_amount
    FROM lines WHERE line_kind IN ('header', 'detail')
    WINDOW file AS (PARTITION BY file_name ORDER BY line_no)
),
paired AS (
    SELECT file_name, line_no, day_month, title,
        CASE WHEN NOT waits THEN 'local' WHEN next_kind = 'detail' THEN 'foreign'
             ELSE 'unpaired' END AS origin,
        CASE origin WHEN 'local' THEN '-' || replace(amount_text, '.', '')
             WHEN 'foreign' THEN '-' || replace(next_amount, '.', '') ELSE '' END AS amount,
        if(origin = 'foreign', next_currency, NULL) AS currency,
        if(origin = 'foreign', replace(next_foreign, '.', ''), NULL) AS foreign_amount,
        CAST(day_month[4:5] AS INTEGER) AS month_no
    FROM neighbours WHERE line_kind = 'header' AND NOT (waits AND next_kind IS NULL)
),
purchases AS MATERIALIZED (
    SELECT paired.*, months, if(months = [1, 12] AND month_no = 12, 2024, 2025) AS year_no,
        day_month || '/' || year_no AS booking_date
    FROM paired
    JOIN (SELECT file_name, list_sort(list(DISTINCT month_no)) AS months FROM paired GROUP BY 1)
    USING (file_name)
)"""

CARD_EXPENSES = f"""{PURCHASES},
card_records AS (
    SELECT file_name, line_no AS row_no, booking_date, amount, title FROM purchases
    UNION ALL BY NAME SELECT * FROM account_rows WHERE false
), {build_entries_ctes("card_records", "card_")}"""

CALENDAR = f"""
    CAST(list_position({_MONTHS}, month) AS INTEGER) AS month_number,
    CAST(month IN ('Jan', 'Mar', 'Oct', 'Nov', 'Dec') AS INTEGER) AS is_birthday_month,
    CAST(month = 'Dec' AS INTEGER) AS is_xmas_month,
    CAST(month = 'Jul' AS INTEGER) AS is_summer_month,
    CAST(month IN ('Feb', 'Oct') AS INTEGER) AS is_school_holiday_month"""

EXAMPLES = f"""
checked AS (
    SELECT *, {parse_amount_sql("amount")} AS amount_value,
        CASE WHEN coalesce(category, '') = '' THEN 'no_label'
             WHEN {parse_amount_sql("amount")} IS NULL THEN 'bad_amount'
             WHEN NOT regexp_full_match({strip("coalesce(year_text, '')")}, '[0-9]{{1,4}}')
             THEN 'bad_year' END AS reason
    FROM training_rows
),
labelled AS (
    SELECT row_id, coalesce(notes, '') AS notes, coalesce(person, '') AS person,
        amount_value AS amount, TRY_CAST({strip("year_text")} AS INTEGER) AS year,
        coalesce(month_text, '') AS month, category
    FROM checked WHERE reason IS NULL
),
examples AS MATERIALIZED (SELECT *, {CALENDAR} FROM labelled)"""
