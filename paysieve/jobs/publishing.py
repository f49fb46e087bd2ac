"""Publish job results as temporary SQL views.

The result of a run is published as ``latest_<name>``. Unprefixed names are reserved for the live views over the raw
table in :mod:`paysieve.operators.views`, so a run never replaces one of those with a snapshot.
"""

import logging

from pyspark.sql import DataFrame

from paysieve.operators.alerts import rule_alert_columns
from paysieve.operators.rules import Rule

logger = logging.getLogger("paysieve")


def publish(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``latest_<name>``, replacing any previous version."""
    df.createOrReplaceTempView(f"latest_{name}")
    return df


def publish_rule_alerts(alerts: DataFrame, rule: Rule) -> DataFrame:
    """Publish one rule's alerts as ``latest_rule_<name>``, omitting the columns that the rule does not populate."""
    return publish(
        alerts.filter(f"rule_name = '{rule.name}'").select(*rule_alert_columns(rule)),
        f"rule_{rule.name.lower()}",
    )


def publish_metrics(metrics: DataFrame, name: str) -> DataFrame:
    """Publish a metrics table, and log every row if INFO logging is enabled."""
    if logger.isEnabledFor(logging.INFO):
        for row in metrics.toLocalIterator():
            logger.info(
                "%s: %s",
                name,
                ", ".join(
                    f"{column}={value}" for column, value in row.asDict().items()
                ),
            )
    return publish(metrics, name)
