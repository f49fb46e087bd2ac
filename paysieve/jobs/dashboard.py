"""Build the dashboard datasets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from paysieve.operators import reporting
from paysieve.operators.alerts import detect_alerts
from paysieve.operators.rules import STANDARD_RULES, Rule
from paysieve.sources.scratch import checkpoint, scratch_scope
from paysieve.sources.tables import replace_table


@scratch_scope()
def refresh_dashboard(
    payments: DataFrame,
    output: str,
    selector: Sequence[str] | None = None,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> dict[str, DataFrame]:
    """Overwrite the four dashboard datasets under ``output``, all from the same payments, and return them by name.

    ``selector`` filters the charts and the alert queue by rule name. It does not affect the KPI cards.
    """
    unknown_rules = set(selector or ()) - {rule.name for rule in rules}
    if unknown_rules:
        raise ValueError(
            f"The selector names unknown rules: {', '.join(sorted(unknown_rules))}"
        )
    alerts = checkpoint(detect_alerts(payments, rules))
    selected_alerts = reporting.filter_alerts(alerts, selector)
    datasets = {
        "kpi_cards": reporting.kpi_cards(reporting.summarise(payments, rules)),
        "alerts_per_rule": reporting.alerts_per_rule(selected_alerts),
        "top_alerted_accounts": reporting.top_accounts(selected_alerts),
        "alert_queue": reporting.alert_queue(selected_alerts),
    }
    return {
        name: replace_table(dataset, f"{output}/{name}")
        for name, dataset in datasets.items()
    }
