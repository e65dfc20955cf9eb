"""Static checks for invalid and unreachable rules. No statement data is read."""

from __future__ import annotations

import logging

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassebog.errors import RuleListError
from kassebog.rules.language import ERRORS, Rule
from kassebog.rules.matching import RuleList

log = logging.getLogger(__name__)


def check_rules(rule_table: DataFrame) -> DataFrame:
    """Validate each rule and return its ``problem`` (null if none) and ``severity``.

    An otherwise valid rule is 'unreachable' if it follows a catch-all.
    """

    @F.arrow_udf("string")
    def validate_conditions(condition_lists: pa.Array) -> pa.Array:
        rules = (
            Rule.of(
                0, None, conditions and [cond and cond.values() for cond in conditions]
            )
            for conditions in condition_lists.to_pylist()
        )
        return pa.array([rule.problem for rule in rules], pa.string())

    catch_alls = (
        rule_table.filter(F.size("conditions") == 0)
        .groupBy("ruleset")
        .agg(F.min("rule_no").alias("catch_all_no"))
    )
    unreachable = F.when(F.col("rule_no") > F.col("catch_all_no"), "unreachable")
    problem = F.coalesce(validate_conditions("conditions"), unreachable)
    severity = (
        F.when(F.col("problem").isNull(), "ok")
        .when(F.col("problem").isin(*ERRORS), "error")
        .otherwise("warning")
    )
    return (
        rule_table.join(catch_alls, "ruleset", "left")
        .select("ruleset", "rule_no", problem.alias("problem"))
        .withColumn("severity", severity)
    )


def require_rules(rules: RuleList) -> RuleList:
    """Log validation problems and return ``rules``, raising ``RuleListError`` if it is empty."""
    is_empty = True
    for batch in rules.pages():
        is_empty = is_empty and not batch
        problems = {rule.rule_no: rule.problem for rule in batch if rule.problem}
        if problems:
            log.warning("rules with a problem, by number: %s", problems)
    if is_empty:
        raise RuleListError("the rule list has no rules")
    return rules
