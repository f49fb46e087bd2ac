"""SQL views that expose the screening pipeline to analysts.

The views are defined in SQL rather than from DataFrames, so Spark resolves their sources on every read and picks up
a replaced raw table immediately. The SQL is generated from the same expressions that the operators use.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paysieve.functions.columns import sql_literal, aliased_columns, select_list
from paysieve.operators.activity import SUMMARY_MERGE_AGGREGATES, SUMMARY_AGGREGATES
from paysieve.operators.alerts import (
    COUNTERPARTY_COUNT,
    rule_alert_columns,
    pad_to_alert_schema,
)
from paysieve.operators.evaluation import (
    CONFUSION_MATRIX_AGGS,
    LABEL_COUNTS,
    METRICS,
    unpivot_flags_sql,
)
from paysieve.operators.reporting import SUMMARY_COLUMNS, total_alerts
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.operators.staging import (
    STAGING_EXPRESSIONS,
    TRIM_EXPRESSIONS,
    validate_raw_schema,
)
from paysieve.operators.tallies import (
    SUMMARY_INPUT_COLUMNS,
    alerts_column,
    get_rules_requiring_join,
    flag_counts_sql,
)
from paysieve.scaling.joins import union_all
from paysieve.schema import ALL_RULES, PAIR_KEY, WEEK_AND_CURRENCY


def _summaries_sql(staging_view: str) -> str:
    key = ", ".join((*PAIR_KEY, *WEEK_AND_CURRENCY))
    input_sql = f"SELECT {select_list(SUMMARY_INPUT_COLUMNS)} FROM {staging_view}"
    return f"(SELECT {key}, {select_list(SUMMARY_AGGREGATES | LABEL_COUNTS)} FROM ({input_sql}) GROUP BY {key})"


def _rule_sql(rule: Rule, staging_view: str) -> str:
    groups_sql = _summaries_sql(staging_view)
    if not rule.per_pair:
        key = ", ".join(rule.group_key)
        merge_aggs = select_list(
            {"counterparties": COUNTERPARTY_COUNT, **SUMMARY_MERGE_AGGREGATES}
        )
        pairs_sql = f"SELECT *, {rule.counterparty} AS counterparty FROM {groups_sql}"
        groups_sql = f"(SELECT {key}, {merge_aggs} FROM ({pairs_sql}) GROUP BY {key})"
    alerts_sql = f"SELECT *, {select_list(rule.alert_accounts)} FROM {groups_sql} WHERE {rule.alerts()}"
    return f"SELECT {select_list(rule_alert_columns(rule))} FROM ({alerts_sql})"


def _alerts_sql(rule_views: dict[Rule, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT {select_list(pad_to_alert_schema({column: column for column in rule_alert_columns(rule)}))} FROM {view}"
        for rule, view in rule_views.items()
    )


def _scores_sql(staging_view: str, rule_views: dict[Rule, str]) -> str:
    """Build the SQL for each rule's alert count, confusion matrix and metrics.

    Only the rules returned by ``get_rules_requiring_join`` read their own views.
    """
    rules = list(rule_views)
    summaries_sql = _summaries_sql(staging_view)
    select_exprs = ["*"]
    for rule in get_rules_requiring_join(rules):
        # Adaptive query execution only splits a skewed key if each side of the join has its own shuffle.
        alerts_sql = f"SELECT /*+ REBALANCE */ {select_list({**rule.group_key, 'covered': '1L'})} FROM {rule_views[rule]}"
        summaries_sql = (
            f"(SELECT * EXCEPT (covered), coalesce(covered, 0L) AS {rule.flag} "
            f"FROM {summaries_sql} LEFT JOIN ({alerts_sql}) USING ({', '.join(rule.group_key)}))"
        )
        is_first_row = f"row_number() OVER (ORDER BY {', '.join(other.flag for other in rules)}) = 1"
        select_exprs.append(
            f"IF({is_first_row}, (SELECT count(*) FROM {rule_views[rule]}), 0) AS {alerts_column(rule)}"
        )
    counts_sql = f"SELECT {', '.join(select_exprs)} FROM ({flag_counts_sql(summaries_sql, rules)})"
    count_aggs = select_list(
        {"total_alerts": total_alerts(rules), **CONFUSION_MATRIX_AGGS}
    )
    per_rule_sql = f"SELECT rule_name, {count_aggs} FROM (SELECT *, {unpivot_flags_sql(rules)} FROM ({counts_sql})) GROUP BY rule_name"
    return f"(SELECT *, {select_list(METRICS)} FROM ({per_rule_sql}))"


def build_view_definitions(
    raw_table: str, rules: Sequence[Rule] = STANDARD_RULES, prefix: str = ""
) -> dict[str, str]:
    """Return each view's SQL by name, in dependency order. References between views are qualified with ``prefix``."""
    staging_view = f"{prefix}stg_transactions"
    summary_view = f"{prefix}dashboard_summary"
    view_names = {rule: f"rule_{rule.name.lower()}" for rule in rules}
    rule_views = {rule: prefix + name for rule, name in view_names.items()}
    scores_sql = _scores_sql(staging_view, rule_views)
    return {
        "stg_transactions": f"SELECT {select_list(STAGING_EXPRESSIONS)} FROM (SELECT {select_list(TRIM_EXPRESSIONS)} FROM {raw_table})",
        **{name: _rule_sql(rule, staging_view) for rule, name in view_names.items()},
        "alerts": _alerts_sql(rule_views),
        "rule_evaluation": f"SELECT rule_name, {', '.join([*CONFUSION_MATRIX_AGGS, *METRICS])} FROM {scores_sql}",
        "dashboard_summary": f"SELECT {select_list(SUMMARY_COLUMNS)} FROM {scores_sql}",
        "dashboard_summary_totals": f"SELECT * EXCEPT (rule_name) FROM {summary_view} WHERE rule_name = '{ALL_RULES}'",
        "dashboard_summary_by_rule": f"SELECT * FROM {summary_view} WHERE rule_name != '{ALL_RULES}'",
    }


def register_views(
    spark: SparkSession,
    raw_table: str,
    rules: Sequence[Rule] = STANDARD_RULES,
    database: str | None = None,
) -> list[str]:
    """Create or replace the views over a named raw table, and return their names.

    The views are temporary unless ``database`` is given, in which case they are persisted in that catalog database.
    """
    validate_raw_schema(spark.table(raw_table))
    view_type, prefix = ("VIEW", f"{database}.") if database else ("TEMPORARY VIEW", "")
    definitions = build_view_definitions(raw_table, rules, prefix)
    for name, sql in definitions.items():
        spark.sql(f"CREATE OR REPLACE {view_type} {prefix}{name} AS {sql}")
    return [prefix + name for name in definitions]


def get_view_sizes(spark: SparkSession, view_names: Sequence[str]) -> DataFrame:
    """Query each view and return its column count and row count."""
    views = {name: spark.table(name) for name in view_names}
    return union_all(
        view.select(
            *aliased_columns(
                view_name=sql_literal(name),
                column_count=str(len(view.columns)),
                row_count="count(*)",
            )
        )
        for name, view in views.items()
    )
