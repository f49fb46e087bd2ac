"""Ensure that an incremental job runs with the same rules that built its tables."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from paysieve.operators.rules import Rule
from paysieve.sources import files


class OtherRulesError(ValueError):
    """Raised when a job's rules differ from those used to build its stored tables."""


def bind_to_rules(
    spark: SparkSession, folder: str, rules: Sequence[Rule]
) -> Sequence[Rule]:
    """Persist the rule signatures in the job's folder on first use, and reject different rules on later runs.

    A batch only recomputes the affected groups, so changing the rules would mix results from both rule sets.
    """
    path = f"{folder}/_rules.txt"
    signatures = "\n".join(sorted(rule.signature() for rule in rules))
    if not files.exists(spark, path):
        files.create_text(spark, path, signatures)
    elif (stored := files.read_text(spark, path)) != signatures:
        raise OtherRulesError(
            f"Other rules need a new folder. The tables in {folder} were built with:\n{stored}"
        )
    return rules
