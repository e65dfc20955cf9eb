"""Audit a rule list against entries: hits, usage, conflicts, change impact and redundant rules.

Entries that match the same rules are aggregated before the shuffle, so shuffle size depends on
the rule list rather than the number of entries.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.functions.amounts import total
from kassebog.functions.evaluation import array_literal
from kassebog.rules.language import UNCATEGORIZED
from kassebog.rules.matching import RuleList
from kassebog.session import materialize


def count_condition_hits(entries: DataFrame, rules: RuleList) -> DataFrame:
    """Count the entries that satisfy each individual condition. ``cond_no`` is 1-based."""
    exploded = rules.table.select(
        "rule_no", F.posexplode("conditions").alias("index", "condition")
    )
    conditions = materialize(
        exploded.withColumn("test_no", F.monotonically_increasing_id())
    )
    single_condition_rules = conditions.select(
        F.col("test_no").alias("rule_no"),
        F.lit("").alias("category"),
        F.array("condition").alias("conditions"),
    )
    hits = (
        RuleList(single_condition_rules)
        .match_patterns(entries)
        .withColumn("test_no", F.explode("matches.rule_no"))
        .groupBy("test_no")
        .agg(F.sum("n_entries").alias("n_hits"))
    )
    return conditions.join(hits, "test_no", "left").select(
        "rule_no",
        (F.col("index") + 1).alias("cond_no"),
        F.zeroifnull("n_hits").alias("n_hits"),
    )


def compute_rule_usage(entries: DataFrame, rules: RuleList) -> DataFrame:
    """Count each rule's matches and first matches and label it 'active', 'shadowed' or 'unused'."""
    is_first_match = F.col("position") == 0
    usage = (
        rules.match_patterns(entries, total("amount").alias("total"))
        .select("*", F.posexplode("matches.rule_no").alias("position", "rule_no"))
        .groupBy("rule_no")
        .agg(
            F.sum("n_entries").alias("n_matched"),
            F.sum(F.when(is_first_match, F.col("n_entries"))).alias("n_decided"),
            total("total", is_first_match).alias("total_decided"),
        )
    )
    state = (
        F.when(F.col("n_decided") > 0, "active")
        .when(F.col("n_matched") > 0, "shadowed")
        .otherwise("unused")
    )
    return (
        rules.categories()
        .join(usage, "rule_no", "left")
        .fillna(0)
        .withColumn("state", state)
    )


def find_rule_conflicts(entries: DataFrame, rules: RuleList) -> DataFrame:
    """Pair first-matching rules with later matches of another category, excluding catch-alls."""
    first_match = F.get("matches", 0)
    overridden = F.filter(
        "matches", lambda match: match["category"] != first_match["category"]
    )
    conflicts = (
        rules.match_patterns(entries)
        .select(
            "n_entries",
            first_match.alias("winner"),
            F.explode(overridden).alias("loser"),
        )
        .groupBy(
            F.col("winner.rule_no").alias("winner_no"),
            F.col("loser.rule_no").alias("loser_no"),
            F.col("winner.category").alias("winner_category"),
            F.col("loser.category").alias("loser_category"),
        )
        .agg(F.sum("n_entries").alias("n_entries"))
    )
    catch_alls = rules.table.filter(F.size("conditions") == 0)
    return conflicts.join(
        catch_alls, F.col("loser_no") == F.col("rule_no"), "left_anti"
    )


def compute_change_impact(
    entries: DataFrame, old_rules: RuleList, new_rules: RuleList
) -> DataFrame:
    """Summarize the entries, persons and amounts that ``new_rules`` would recategorize."""
    before = old_rules.categorize(entries).withColumnRenamed("category", "old_category")
    after = new_rules.categorize(before).withColumnRenamed("category", "new_category")
    return (
        after.filter(F.col("old_category") != F.col("new_category"))
        .groupBy("kind", "old_category", "new_category")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("person").alias("n_persons"),
            total("amount").alias("total"),
        )
    )


def categorize_per_ruleset(
    entries: DataFrame, rule_table: DataFrame, keep: Sequence[str]
) -> DataFrame:
    """Return one row per entry and ``ruleset``, with the ``keep`` columns and ``category``."""
    entries = materialize(entries)
    rulesets = [
        row.ruleset for row in rule_table.select("ruleset").distinct().collect()
    ]

    def apply_ruleset(ruleset: str) -> DataFrame:
        categorized = RuleList.named(rule_table, ruleset).categorize(entries)
        return categorized.select(F.lit(ruleset).alias("ruleset"), *keep, "category")

    if not rulesets:
        return apply_ruleset("").filter(F.lit(False))
    return reduce(DataFrame.union, map(apply_ruleset, rulesets))


def prune_rules(entries: DataFrame, rules: RuleList) -> DataFrame:
    """Prune rules from last to first, dropping each one whose removal changes no category.

    Returns ``n_changed`` and ``kept`` per rule. Removing a rule only affects entries for which it
    is the first match, and these fall back to their next retained match. Each decision therefore
    depends only on later rules, so all rules can be evaluated together, iterating to a fixed point.
    This takes a few passes over the distinct sets of matching rules instead of one pass per rule.
    """
    match_groups = materialize(
        rules.match_patterns(entries).filter(F.size("matches") > 0)
    )
    first_match = F.col("matches")[0]
    later_matches = F.slice("matches", 2, F.size("matches"))

    def count_changes_if_removed(retained_ids: set[int]) -> DataFrame:
        id_array = array_literal(sorted(retained_ids), "array<bigint>")
        fallbacks = F.filter(
            later_matches, lambda match: F.array_contains(id_array, match["rule_no"])
        )
        fallback_category = F.coalesce(
            F.get(fallbacks, 0)["category"], F.lit(UNCATEGORIZED)
        )
        return (
            match_groups.filter(fallback_category != first_match["category"])
            .groupBy(first_match["rule_no"].alias("rule_no"))
            .agg(F.sum("n_entries").alias("n_changed"))
        )

    previous_ids, required_ids = None, set()
    while required_ids != previous_ids:
        previous_ids, changes = required_ids, count_changes_if_removed(required_ids)
        required_ids = {row.rule_no for row in changes.collect()}
    report = rules.table.select("rule_no").join(changes, "rule_no", "left").fillna(0)
    return report.withColumn("kept", F.col("n_changed") > 0)
