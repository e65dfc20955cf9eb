"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re

from pyspark.sql import functions as F

from kassebog.session import create_local_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row key size count score copies component digest target start ids spans terms clean "
    "row_no lot _cell host rule dims shard vector odd.name"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words):
    """Generate ``n_words`` random words; different seeds are unlikely to share a word sequence."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n_words))


def edge_case_rows(first_id=9000):
    """Return (id, text) rows with nulls, blanks, special characters, a long text and duplicates."""
    special_text = (
        "Ünï\N{NO-BREAK SPACE}cödé ▁ 😀 \x00 \x1c e\N{COMBINING ACUTE ACCENT}"
    )
    texts = [None, "", " \t\r\n", "one", special_text, generate_text("long", 40_000)]
    rows = list(enumerate(texts, first_id))
    duplicate = (first_id + 100, generate_text("twice", 60))
    return [
        *rows,
        (None, generate_text("no id", 50)),
        (None, None),
        duplicate,
        duplicate,
        (duplicate[0], "same id"),
    ]


def with_conflicting_columns(df):
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def create_documents_df(spark, rows):
    """Create a DataFrame from (id, text) or (id, text, source) rows and add conflicting columns."""
    padded_rows = [(*row, None)[:3] for row in rows]
    df = create_local_df(
        spark, padded_rows, "doc_id bigint, text string, source string"
    )
    return with_conflicting_columns(df.repartition(3))


def to_sorted_tuples(rows):
    """Return rows as tuples in a null-safe sort order for comparison."""
    return sorted(
        map(tuple, rows.collect() if hasattr(rows, "collect") else rows), key=repr
    )
