"""DuckDB SQL for the feature queries."""

from kassebog.learning.examples import NUMERIC_INPUTS
from kassebog.queries.inputs_sql import (
    CALENDAR,
    CARD_EXPENSES,
    ENTRIES,
    EXAMPLES,
    tokens,
)

_VOCABULARY = f"""{EXAMPLES},
held AS (
    SELECT row_id, token, CAST(count(*) AS INTEGER) AS term_count
    FROM (SELECT row_id, unnest({tokens("notes")}) AS token FROM examples) GROUP BY ALL
),
vocabulary AS (
    SELECT token, row_number() OVER (ORDER BY token) - 1 AS token_index, count(*) AS doc_freq,
        ln((1 + (SELECT count(*) FROM examples)) / (1 + count(*))) + 1 AS idf
    FROM held GROUP BY token
)"""


def _z_score(name: str) -> str:
    stddev = f"if(min({name}) < max({name}), stddev_pop({name}), 1)"
    return f"({name} - (SELECT avg({name}) FROM examples)) / (SELECT {stddev} FROM examples)"


TRAINING_FEATURES = f"""WITH {EXAMPLES}
SELECT row_id, notes, person, {", ".join(NUMERIC_INPUTS)}, category FROM examples"""

TRAINING_REJECTS = f"""WITH {EXAMPLES}
SELECT row_id, reason,
    CASE reason WHEN 'no_label' THEN category WHEN 'bad_amount' THEN amount ELSE year_text END
        AS raw_value
FROM checked WHERE reason IS NOT NULL"""

NOTES_VOCABULARY = f"WITH {_VOCABULARY} SELECT * FROM vocabulary"

NOTES_TFIDF = f"""WITH {_VOCABULARY}
SELECT row_id, token, term_count,
    term_count * idf / sqrt(sum(pow(term_count * idf, 2)) OVER (PARTITION BY row_id)) AS weight
FROM held JOIN vocabulary USING (token)"""

NUMERIC_STANDARDIZE = f"""WITH {EXAMPLES}
SELECT row_id, {", ".join(f"{_z_score(name)} AS z_{name}" for name in NUMERIC_INPUTS)}
FROM examples"""

PERSON_ONE_HOT = f"""WITH {EXAMPLES}, {ENTRIES},
known AS (
    SELECT person, row_number() OVER (ORDER BY person) - 1 AS person_index
    FROM examples GROUP BY person
)
SELECT file_name, row_no, person, person_index, (SELECT count(*) FROM known) AS width
FROM entries LEFT JOIN known USING (person) WHERE kind = 'expenses'"""

CLASS_WEIGHTS = f"""WITH {EXAMPLES}
SELECT category, count(*) AS n_rows,
    (SELECT count(*) / count(DISTINCT category) FROM examples) / count(*) AS weight
FROM examples GROUP BY category"""

SCORING_FEATURES = f"""WITH {_VOCABULARY}, {CARD_EXPENSES},
spent AS MATERIALIZED (
    SELECT file_name, row_no AS line_no, notes, person, CAST(year AS INTEGER) AS year,
        CAST(replace(amount_dkk, ',', '.') AS DOUBLE) AS amount, {CALENDAR}
    FROM card_entries WHERE EXISTS (SELECT * FROM examples)
),
words AS (
    SELECT file_name, line_no, token, count(*) * any_value(idf) AS weight
    FROM (SELECT file_name, line_no, unnest({tokens("notes")}) AS token FROM spent)
    JOIN vocabulary USING (token) GROUP BY ALL
),
numbers AS (
    SELECT file_name, line_no, unnest({list(NUMERIC_INPUTS)}) AS name,
        unnest([{", ".join(map(_z_score, NUMERIC_INPUTS))}]) AS z
    FROM spent
)
SELECT file_name, line_no, 'text:' || token AS feature,
    weight / sqrt(sum(weight * weight) OVER (PARTITION BY file_name, line_no)) AS feature_value
FROM words
UNION ALL SELECT file_name, line_no, 'num:' || name, z FROM numbers WHERE z IS NOT NULL
UNION ALL SELECT file_name, line_no, 'person:' || person, 1
FROM spent SEMI JOIN examples USING (person)"""
