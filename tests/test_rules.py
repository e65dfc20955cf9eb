"""Tests for rule matching strategies, rule file parsing and rule maintenance tools."""

import random
import re
import warnings
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kassebog.errors import RuleListError
from kassebog.queries import inputs
from kassebog.queries import rules as queries
from kassebog.rules import matching, patterns, suggestions
from kassebog.rules.checking import require_rules
from kassebog.rules.language import normalize_for_search
from kassebog.rules.matching import RuleList
from kassebog.session import create_local_df
from kassebog.sources.rule_files import explode_conditions, load_rules, parse_rule_files
from kassebog.sources.tables import RULE_SCHEMA
from tests import by_hand
from tests.expected import account_entries, stored_rules
from tests.helpers import assert_same_rows, collect_dicts, read_table_rows


def get_expense_entries(data_dir):
    ledger = by_hand.categorize_entries(
        account_entries(data_dir), stored_rules(data_dir)
    )
    return [entry for entry in ledger if entry["kind"] == "expenses"]


@pytest.fixture(params=["rule after rule", "keyword search", "pages"])
def any_strategy(request, monkeypatch):
    if request.param != "rule after rule":
        monkeypatch.setattr(matching, "KEYWORD_SEARCH_RULES", 0)
    if request.param == "pages":
        monkeypatch.setattr(matching, "PAGE_RULES", 35)


@pytest.fixture
def short_shortlist(monkeypatch):
    """Shrink the candidate shortlist so it is exhausted repeatedly, forcing full rescans."""
    monkeypatch.setattr(suggestions, "SHORTLIST", 12)


def test_first_and_all_matches(spark, odd_dir, any_strategy):
    entries = account_entries(odd_dir)
    rules = stored_rules(odd_dir)
    rule_list = inputs.rules(spark, odd_dir)
    entries_df = inputs.entries(spark, odd_dir)

    ledger_df = rule_list.categorize(entries_df).select(
        "file_name", "row_no", "rule_no", "category"
    )
    assert_same_rows(ledger_df, by_hand.categorize_entries(entries, rules))

    actual = (
        rule_list.match_patterns(entries_df)
        .select("matches.rule_no", "n_entries")
        .collect()
    )
    matches = (by_hand.matching_rules(entry, rules) for entry in entries)
    expected = Counter(
        tuple(rule["rule_no"] for rule in matched) for matched in matches
    )
    assert {tuple(rule_nos): count for rule_nos, count in actual} == expected


def test_matching_handles_unicode_special_casing(spark, any_strategy):
    conditions = [
        ("contains", "ΟΔΟΣ"),
        ("regex", "kiosk"),
        ("equals", "İz"),
        ("contains", "STRAẞE"),
    ]
    rules = [
        ("", n, op, [("Notes", op, operand)])
        for n, (op, operand) in enumerate(conditions)
    ]
    expected = {"οδος 1": 0, "KİOSK": 1, "kıoſK": 1, "İZ": 2, "iz": None, "straße": 3}
    entries_df = create_local_df(spark, [[text] for text in expected], "notes string")
    ledger_df = RuleList(create_local_df(spark, rules, RULE_SCHEMA)).categorize(
        entries_df
    )
    assert dict(ledger_df.select("notes", "rule_no").collect()) == expected


def test_translated_regexes_match_python_semantics(spark):
    rng = random.Random(5)
    fragments = r"""a b Ø ab a b . * + ? *? | ( ) ( ) (?: (?= (?! (?<=a) (?P<x_1>a|b) (?P=x_1) \1 ^ $
        [ ] [^ [a-c] [[] [a&&b] [\b\1] - { } {2} {,1} {1,} \d \w \W \s \b \A \Z \. \- \x61 \141 \0
        \U000000f8 (?#c) (?(1)a) (?s) # 1""".split()
    candidates = {
        "".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(14_000)
    }
    valid = sorted(filter(patterns.is_valid, candidates))
    compatible = [
        pattern for pattern in valid if patterns.is_spark_compatible(spark, pattern)
    ]
    texts = [
        "".join(rng.choices("aAbbø1 .-{}[]&#\n", k=size))
        for size in [0, *[2, 4, 7] * 7]
    ]
    with warnings.catch_warnings(action="ignore"):
        expected = [[t for t in texts if re.search(p, t, re.IGNORECASE)] for p in valid]

    rows = [(pattern, patterns.to_spark_regex(pattern)) for pattern in compatible]
    matches_col = F.filter(F.lit(texts), lambda text: F.rlike(text, F.col("respelled")))
    matches_df = create_local_df(
        spark, rows, "pattern string, respelled string"
    ).select("pattern", matches_col)
    actual = dict(matches_df.collect())
    assert len(actual) > 3000 and actual.items() <= dict(zip(valid, expected)).items()
    for pattern, matching_texts in zip(valid, expected):
        keyword = normalize_for_search(patterns.extract_required_literal(pattern))
        assert all(
            keyword in normalize_for_search(text) for text in matching_texts
        ), pattern


def test_spark_incompatible_regexes_fall_back_to_python(spark, any_strategy):
    operands = [
        r"^(.|\n)*husleje",
        r"(a)(?<=\1)b",
        r"(?a)^\w+$",
        r"^(<)?ø(?(1)>|!)",
        "k.osk",
    ]
    filler_rules = [
        ("", n, "x", [("Notes", "contains", f"butik {n}")]) for n in range(-40, 0)
    ]
    regex_rules = [
        ("", n, "x", [("Notes", "regex", operand)])
        for n, operand in enumerate(operands)
    ]
    long_text = "æ \n" * 7000
    notes = [
        long_text + "HUSLEJE",
        long_text,
        "x Ab",
        "word",
        "ørd",
        "<ø>",
        "<ø!",
        "en kiosk",
        "",
    ]
    expected = {
        text: next(
            (n for n, p in enumerate(operands) if re.search(p, text, re.IGNORECASE)),
            None,
        )
        for text in notes
    }
    entries_df = create_local_df(
        spark, [[text] for text in (*notes, None)], "notes string"
    )
    ledger_df = RuleList(
        create_local_df(spark, filler_rules + regex_rules, RULE_SCHEMA)
    ).categorize(entries_df)
    assert set(expected.values()) == {None, *range(len(operands))}
    assert dict(ledger_df.select("notes", "rule_no").collect()) == expected | {
        None: None
    }


def test_extracts_required_literal_from_merchant_pattern():
    assert patterns.extract_required_literal("^(kortkøb |web[*])?BUTIK") == "BUTIK"
    assert patterns.extract_required_literal("hotel|camping") == ""


def test_pruning_matches_sequential_rule_removal(spark, data_dir):
    entries = account_entries(data_dir)
    rules = stored_rules(data_dir)
    matches = [list(by_hand.matching_rules(entry, rules)) for entry in entries]

    def categorize(rule_nos):
        candidates = (
            (r["category"] for r in matched if r["rule_no"] in rule_nos)
            for matched in matches
        )
        return [next(categories, "Uncategorized") for categories in candidates]

    retained = {rule["rule_no"] for rule in rules}
    expected = []
    for rule_no in sorted(retained, reverse=True):
        n_changed = sum(
            map(str.__ne__, categorize(retained), categorize(retained - {rule_no}))
        )
        expected.append(
            {"rule_no": rule_no, "n_changed": n_changed, "kept": n_changed > 0}
        )
        if not n_changed:
            retained.remove(rule_no)
    assert_same_rows(queries.rule_pruning(spark, data_dir), expected)


def test_keyword_cover_matches_greedy_set_cover(spark, data_dir, short_shortlist):
    entries = [
        entry | {"words": by_hand.extract_keywords(entry["notes"])}
        for entry in get_expense_entries(data_dir)
    ]
    uncovered = [entry for entry in entries if entry["category"] == "Uncategorized"]

    def count_words(rows):
        return Counter(word for row in rows for word in row["words"])

    total_counts = count_words(entries)
    candidates = {
        word
        for word, count in count_words(uncovered).items()
        if 2 * count > total_counts[word]
    }
    expected = []
    while len(expected) < 20 and (
        eligible := candidates & set(counts := count_words(uncovered))
    ):
        token = min(eligible, key=lambda word: (-counts[word], word))
        covered_amount = by_hand.total(
            entry for entry in uncovered if token in entry["words"]
        )
        uncovered = [entry for entry in uncovered if token not in entry["words"]]
        expected.append(
            (len(expected) + 1, token, counts[token], covered_amount, len(uncovered))
        )
    assert queries.keyword_cover_uncategorized(spark, data_dir).collect() == expected


def test_derives_rules_from_labels(spark, data_dir, short_shortlist):
    labelled = (
        inputs.examples(spark, data_dir).select("inputs.notes", "category").collect()
    )
    remaining, expected = [
        (by_hand.extract_keywords(notes), category) for notes, category in labelled
    ], []
    while len(expected) < 20:
        word_counts = Counter(word for words, _ in remaining for word in words)
        pair_counts = Counter(
            (word, category) for words, category in remaining for word in words
        )
        candidates = [
            (-count, word_counts[word], word, category)
            for (word, category), count in pair_counts.items()
            if count >= 3 and 5 * count >= 4 * word_counts[word]
        ]
        if not candidates:
            break
        negated_count, n_matched, token, category = min(candidates)
        expected.append((len(expected) + 1, token, category, n_matched, -negated_count))
        remaining = [row for row in remaining if token not in row[0]]
    assert expected and queries.rules_from_labels(spark, data_dir).collect() == expected


def test_approx_quantiles_are_within_rank_tolerance(spark, medium_dir):
    actual = queries.approx_amount_quantiles(spark, medium_dir).collect()
    estimates = {row.category: row for row in actual}
    for group in by_hand.group_rows(get_expense_entries(medium_dir), "category"):
        row, amounts = estimates.pop(group[0]["category"]), [
            entry["amount"] for entry in group
        ]
        assert row["n_entries"] == (n := len(amounts))
        for percentile in (10, 50, 90, 99):
            value, rank, tolerance = (
                row[f"p{percentile}"],
                percentile / 100 * n,
                0.005 * n + 1,
            )
            n_smaller = sum(amount < value for amount in amounts)
            assert value in amounts
            assert (
                rank - tolerance - amounts.count(value) <= n_smaller <= rank + tolerance
            )
    assert not estimates


def test_approx_distinct_notes_is_within_tolerance(spark, data_dir):
    notes_by_period = {}
    for entry in get_expense_entries(data_dir):
        for period in (
            (entry["year"], entry["month"]),
            (entry["year"], "all"),
            ("all", "all"),
        ):
            notes_by_period.setdefault(period, []).append(
                entry["notes"].strip(by_hand.SPACE).lower()
            )
    actual = queries.approx_distinct_notes(spark, data_dir).collect()
    for year, month, n_entries, estimate in actual:
        notes = notes_by_period.pop((year, month))
        assert n_entries == len(notes) and estimate == pytest.approx(
            len(set(notes)), 0.05, 2
        )
    assert not notes_by_period


def test_frequent_tokens(spark, data_dir):
    notes = [
        entry["notes"]
        for entry in get_expense_entries(data_dir)
        if entry["category"] == "Uncategorized"
    ]
    counts = Counter(token for text in notes for token in set(by_hand.tokens(text)))
    expected = [
        (token, n, len(notes))
        for token, n in counts.items()
        if n >= 0.0015 * len(notes)
    ]
    assert sorted(queries.approx_frequent_tokens(spark, data_dir).collect()) == sorted(
        expected
    )


def test_parses_and_validates_rule_files(spark):
    rules_yaml = """
        rules:
          - conditions:
              - {column: Notes, operator: contains, value: ' Bageri'}
              - {column: Amount, operator: less_than, value: 99.50}
              - {column: Amount, operator: greater_than, value: 110}
              - {column: Notes, operator: equals}
              - no mapping
            category: Food
          - category: Other
          - {conditions: []}
          - {conditions: , category: Clothing}
          - no mapping
    """
    invalid_contents = [
        None,
        "",
        "rules: []",
        "rules: x",
        "regler: [{}]",
        'rules: ["',
        "- a",
        "a: !x 1",
    ]
    files = [
        ("good", rules_yaml),
        *((f"bad{n}", content) for n, content in enumerate(invalid_contents)),
    ]
    parsed_df = parse_rule_files(
        create_local_df(spark, files, "file_name string, content string")
    )
    null_condition = (None, None, None)
    assert sorted(explode_conditions(parsed_df).collect()) == [
        *(
            (f"bad{n}", 0, 0, "rejected", None, *null_condition)
            for n in range(len(invalid_contents))
        ),
        ("good", 1, 1, "ok", "Food", "Notes", "contains", " Bageri"),
        ("good", 1, 2, "ok", "Food", "Amount", "less_than", "99.5"),
        ("good", 1, 3, "ok", "Food", "Amount", "greater_than", "110"),
        ("good", 1, 4, "faulty", "Food", "Notes", "equals", None),
        ("good", 1, 5, "faulty", "Food", *null_condition),
        ("good", 2, 0, "ok", "Other", *null_condition),
        ("good", 3, 0, "ok", "Uncategorized", *null_condition),
        ("good", 4, 0, "faulty", "Clothing", *null_condition),
        ("good", 5, 0, "faulty", "Uncategorized", *null_condition),
    ]


def test_every_stored_rule_file_is_loaded_or_rejected(spark, small_dir):
    loaded = collect_dicts(queries.rule_file_load(spark, small_dir))
    stored = read_table_rows(small_dir, "rule_files")
    assert {row["file_name"] for row in loaded} == {row["file_name"] for row in stored}
    assert {row["status"] for row in loaded} == {"ok", "faulty", "rejected"}


@pytest.mark.parametrize("content", [None, "", "rules: []"])
def test_missing_or_empty_rule_file_raises(spark, tmp_path, content):
    path = tmp_path / "rules.yaml"
    if content is not None:
        path.write_text(content)
    with pytest.raises(RuleListError):
        require_rules(load_rules(spark, str(path)))
