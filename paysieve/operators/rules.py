"""The screening rule model and the built-in rules.

A rule defines a grouping of each week's payments and inclusive bounds on each group's measures. Rules cannot filter
rows or reference arbitrary columns, which prevents label leakage.
"""

import dataclasses
import re
from collections.abc import Callable, Sequence
from decimal import Decimal
from typing import Literal

from paysieve.functions.columns import sql_literal
from paysieve.operators.activity import ACTIVE_DAYS, AMOUNT_AND_TIME_COLUMNS, HOUR_SPANS
from paysieve.schema import ALL_RULES, PAIR_KEY, WEEK_AND_CURRENCY

Amount = int | Decimal


@dataclasses.dataclass(frozen=True)
class Thresholds:
    """Inclusive bounds on a weekly group, in evaluation order. ``None`` means no bound.

    Spread is the number of active days for pair-level rules and of distinct counterparties for account-level rules.
    """

    min_count: int | None = None
    max_count: int | None = None
    min_spread: int | None = None
    min_total: Amount | None = None
    max_total: Amount | None = None
    max_average: Amount | None = None
    max_single: Amount | None = None
    min_span_hours: int | None = None

    def bounds(self) -> dict[str, Amount]:
        """Return the configured bounds, keyed by name."""
        return {
            name: value
            for name, value in dataclasses.asdict(self).items()
            if value is not None
        }


BOUND_NAMES = tuple(field.name for field in dataclasses.fields(Thresholds))
AMOUNT_BOUNDS = ("min_total", "max_total", "max_average", "max_single")


def _bound_predicate(bound_name: str, measure: str, bound: str) -> str:
    return f"{measure} {'>=' if bound_name.startswith('min_') else '<='} {bound}"


def meets_bound(bound_name: str, measure: str, bound: str) -> str:
    """Build a SQL predicate that checks a measure against the named bound. A null measure evaluates to false."""
    return f"coalesce({_bound_predicate(bound_name, measure, bound)}, false)"


def tightest_bound_met(bound_name: str, measure: str, candidate_bounds: str) -> str:
    """Build SQL that selects the strictest bound a measure satisfies from an array, or null if it satisfies none."""
    satisfied_bounds = f"filter({candidate_bounds}, bound -> {_bound_predicate(bound_name, measure, 'bound')})"
    return (
        f"array_max({satisfied_bounds})"
        if bound_name.startswith("min_")
        else f"array_min({satisfied_bounds})"
    )


@dataclasses.dataclass(frozen=True)
class Rule:
    """An explainable weekly screening rule.

    ``alerted`` is the account column that alerts are raised on. With ``per_pair``, each sender-receiver pair is
    evaluated separately. ``span_mode`` controls whether the hour span counts clock-hour boundaries or
    full elapsed hours.
    """

    name: str
    reason: str
    thresholds: Thresholds
    alerted: Literal["receiver_account", "sender_account"] = "receiver_account"
    per_pair: bool = False
    span_mode: Literal["boundaries", "elapsed"] = "boundaries"

    def __post_init__(self):
        if not re.fullmatch("[A-Z][A-Z0-9_]*", self.name) or self.name == ALL_RULES:
            raise ValueError(
                f"A rule needs a name of its own in capitals, digits and underscores, not {self.name!r}"
            )
        if self.alerted not in PAIR_KEY or self.span_mode not in HOUR_SPANS:
            raise ValueError(
                f"Rule {self.name} has an unknown alerted side or span mode"
            )

    def with_thresholds(self, **bounds: Amount | None) -> "Rule":
        """Return a copy of the rule with the given bounds overridden."""
        return dataclasses.replace(
            self, thresholds=dataclasses.replace(self.thresholds, **bounds)
        )

    @property
    def counterparty(self) -> str:
        """The column that holds the alerted account's counterparty."""
        return (
            "sender_account"
            if self.alerted == "receiver_account"
            else "receiver_account"
        )

    @property
    def group_key(self) -> dict[str, str]:
        """Mapping from each payment grouping column to its alert column."""
        related = {self.counterparty: "related_account"} if self.per_pair else {}
        return {
            self.alerted: "alerted_account",
            **related,
            **{column: column for column in WEEK_AND_CURRENCY},
        }

    @property
    def alert_accounts(self) -> dict[str, str]:
        """An alert's rule name and account columns, as SQL expressions over payment columns."""
        related = self.counterparty if self.per_pair else "CAST(NULL AS STRING)"
        return {
            "rule_name": sql_literal(self.name),
            "alerted_account": self.alerted,
            "related_account": related,
        }

    @property
    def flag(self) -> str:
        """The name of the column that flags payments covered by this rule's alerts."""
        return f"{self.name.lower()}_alerted"

    def measure(self, bound_name: str) -> str:
        """Return the SQL expression for the group summary measure that a bound applies to."""
        return {
            "min_count": "transaction_count",
            "max_count": "transaction_count",
            "min_spread": ACTIVE_DAYS if self.per_pair else "counterparties",
            "min_total": "total_amount",
            "max_total": "total_amount",
            "max_average": AMOUNT_AND_TIME_COLUMNS["average_amount"],
            "max_single": "max_individual_amount",
            "min_span_hours": HOUR_SPANS[self.span_mode],
        }[bound_name]

    def bound(self, name: str) -> str:
        """Return a bound's value as a SQL literal, or SQL null if it is not set."""
        value = getattr(self.thresholds, name)
        return "CAST(NULL AS INT)" if value is None else f"{Decimal(str(value)):f}"

    def signature(self) -> str:
        """Return a string fingerprint of every setting that affects the rule's alerts."""
        bounds = (
            f"{name}={Decimal(str(value)).normalize():f}"
            for name, value in self.thresholds.bounds().items()
        )
        return " ".join(
            [self.name, *self.group_key, self.span_mode, *bounds, self.reason]
        )

    def conditions(self) -> dict[str, str]:
        """Return a SQL predicate on the group summary for each configured bound, keyed by name in evaluation order."""
        return {
            name: meets_bound(name, self.measure(name), self.bound(name))
            for name in self.thresholds.bounds()
        }

    def alerts(self) -> str:
        """Return a SQL predicate that matches non-empty group summaries satisfying every bound."""
        return " AND ".join(["transaction_count > 0", *self.conditions().values()])


def case_by_rule(rules: Sequence[Rule], build_expr: Callable[[Rule], str]) -> str:
    """Build SQL that selects the expression for each row's ``rule_name``."""
    exprs_by_rule = {rule.name: build_expr(rule) for rule in rules}
    if len(set(exprs_by_rule.values())) == 1:
        return exprs_by_rule[rules[0].name]
    return (
        "CASE "
        + " ".join(
            f"WHEN rule_name = '{name}' THEN {sql}"
            for name, sql in exprs_by_rule.items()
        )
        + " END"
    )


# The standard thresholds and the reasons shown to investigators. The thresholds are exploratory values, not legal
# limits, and apply to every currency without conversion.
STRUCTURING = Rule(
    name="STRUCTURING",
    reason="Recebimento semanal fragmentado de múltiplos remetentes",
    thresholds=Thresholds(min_count=3, min_spread=3, min_total=10000, max_single=10000),
)
SMURFING = Rule(
    name="SMURFING",
    reason="Operações fragmentadas e recorrentes entre o mesmo par durante a semana",
    thresholds=Thresholds(
        min_count=3,
        max_count=8,
        min_spread=3,
        min_total=6000,
        max_total=25000,
        max_average=4000,
        max_single=5000,
        min_span_hours=48,
    ),
    per_pair=True,
)
STANDARD_RULES = (STRUCTURING, SMURFING)

# Sender-side structuring: one sender splits an amount across multiple receivers.
FAN_OUT = Rule(
    name="FAN_OUT",
    reason="Envio semanal fragmentado para múltiplos destinatários",
    thresholds=STRUCTURING.thresholds,
    alerted="sender_account",
)
