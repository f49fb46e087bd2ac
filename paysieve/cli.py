"""Screen payments for signs of money laundering."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import DataFrame, SparkSession

from paysieve.jobs.alert_store import AlertStore
from paysieve.jobs.dashboard import refresh_dashboard
from paysieve.jobs.database import inspect_tables, load_database
from paysieve.jobs.landing import land_exports, precheck_exports
from paysieve.jobs.monitoring import run_monitoring
from paysieve.jobs.publishing import logger
from paysieve.jobs.reconciliation import reproduction_checklist, run_reconciliation
from paysieve.jobs.rule_binding import OtherRulesError
from paysieve.operators.rules import BOUND_NAMES, FAN_OUT, STANDARD_RULES, Rule
from paysieve.operators.views import register_views
from paysieve.plans import catalog, inputs
from paysieve.session import build_session
from paysieve.sources.feed import read_feed
from paysieve.sources.tables import RowCountError, StoredTable, publish_table
from paysieve.streaming.closing import AlertNotifications, WeekCloseAlerts
from paysieve.streaming.intake import AlertedAccountHits, FeedLanding, FeedQuality
from paysieve.streaming.job import FeedJob
from paysieve.streaming.live import LiveAlerts, LiveSummary
from paysieve.streaming.patterns import PaymentBursts, QuickReturns

RULES = {rule.name: rule for rule in (*STANDARD_RULES, FAN_OUT)}

STREAM_JOBS = {
    "landing": FeedLanding,
    "quality": FeedQuality,
    "returns": QuickReturns,
    "bursts": PaymentBursts,
}
RULE_STREAM_JOBS = {
    "alerts": LiveAlerts,
    "summary": LiveSummary,
    "week-close": WeekCloseAlerts,
    "notifications": AlertNotifications,
}


def _threshold(text: str) -> tuple[str, str, Decimal | None]:
    target, _, value = text.partition("=")
    rule_name, _, bound = target.partition(".")
    if rule_name not in RULES or bound not in BOUND_NAMES:
        raise argparse.ArgumentTypeError(
            f"expected RULE.bound=value, with a bound among {', '.join(BOUND_NAMES)}"
        )
    try:
        return rule_name, bound, None if value == "none" else Decimal(value)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(
            f"{value!r} is neither a number nor 'none'"
        ) from None


def _figure(text: str) -> tuple[str, int | float]:
    name, _, value = text.partition("=")
    return name, json.loads(value)


def _build_rules(options: argparse.Namespace) -> list[Rule]:
    return [
        RULES[name].with_thresholds(
            **{bound: value for rule, bound, value in options.threshold if rule == name}
        )
        for name in options.rules
    ]


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    print(
        "\n".join(
            f"{name:32}{query.__doc__}"
            for name, query in catalog.discover_queries().items()
        )
    )


def _query(options: argparse.Namespace) -> None:
    """Run a named query on a data folder."""
    query = catalog.discover_queries()[options.name]
    stores_tables = "output" in inspect.signature(query).parameters
    result = query(
        build_session(),
        options.data,
        **({"output": options.output} if stores_tables else {}),
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=False)


def _show(options: argparse.Namespace) -> None:
    """Show a stored table, or copy it to a plain Parquet folder for other tools."""
    table = StoredTable(build_session(), options.table).read()
    if options.save:
        table.write.parquet(options.save)
    else:
        table.show(options.rows, truncate=False)


def _precheck(options: argparse.Namespace) -> None:
    """Check the structure of CSV exports on their leading rows."""
    precheck_exports(build_session(), options.input, options.output).show(
        options.rows, truncate=False
    )


def _land(options: argparse.Namespace) -> None:
    """Replace the raw table with the rows of CSV exports."""
    land_exports(build_session(), options.input, options.output, options.expected_rows)


def _monitor(options: argparse.Namespace) -> None:
    """Run, or resume, the whole screening from CSV exports to the summary report."""
    run_monitoring(
        build_session(),
        options.input,
        options.output,
        _build_rules(options),
        options.expected_rows,
    ).show()


def _dashboard(options: argparse.Namespace) -> None:
    """Replace the datasets of the dashboard."""
    payments = inputs.payments(build_session(), options.data)
    refresh_dashboard(payments, options.output, options.select, _build_rules(options))[
        "kpi_cards"
    ].show()


def _exit_status(checks: DataFrame) -> int:
    checks.show(checks.count(), truncate=False)
    return 0 if checks.filter("NOT passed").isEmpty() else 1


def _reconcile(options: argparse.Namespace) -> int:
    """Check the figures of every stage. Exits with 1 if any check fails."""
    raw = inputs.raw(build_session(), options.data)
    return _exit_status(
        run_reconciliation(raw, dict(options.expect), _build_rules(options))
    )


def _checklist(options: argparse.Namespace) -> int:
    """Check the raw columns, and each rule's figures against known results. Exits with 1 if any check fails."""
    expected: dict[str, dict[str, float]] = {}
    for name, value in options.expect:
        subject, _, figure = name.partition(".")
        expected.setdefault(subject, {})[figure] = value
    return _exit_status(
        reproduction_checklist(inputs.raw(build_session(), options.data), expected)
    )


def _load(options: argparse.Namespace) -> None:
    """Store the raw table and its screening as the tables of a database in the session's catalog."""
    spark = build_session()
    names = load_database(
        inputs.raw(spark, options.data),
        options.database,
        options.output,
        _build_rules(options),
    )
    inspect_tables(spark, names).show()


def _sql(options: argparse.Namespace) -> None:
    """Publish the screening's views over the raw table, and run a SQL statement on them."""
    spark = build_session()
    raw_table = publish_table(spark, options.data, "raw_transactions", options.database)
    register_views(spark, raw_table, _build_rules(options), options.database)
    spark.sql(options.statement).show(options.rows, truncate=False)


def _build_stream_job(spark: SparkSession, options: argparse.Namespace) -> FeedJob:
    if options.job in RULE_STREAM_JOBS:
        return RULE_STREAM_JOBS[options.job](
            spark, options.output, _build_rules(options)
        )
    if options.job in STREAM_JOBS:
        return STREAM_JOBS[options.job](spark, options.output)
    if not options.known_alerts:
        raise SystemExit("The hits job needs --known-alerts")
    return AlertedAccountHits(
        spark, options.output, StoredTable(spark, options.known_alerts).read()
    )


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job on the message files that arrive in a folder."""
    spark = build_session()
    _build_stream_job(spark, options).start(
        read_feed(spark, options.input), options.every
    ).awaitTermination()


def _migrate(options: argparse.Namespace) -> None:
    """Move the folder of a stopped alert stream to other rules, in a new folder, and count the alerts that change."""
    changes = AlertStore(
        build_session(), options.output, _build_rules(options)
    ).take_over(options.earlier)
    changes.groupBy("rule_name", "change_type").count().orderBy(
        "rule_name", "change_type"
    ).show()


# The options that several commands share.
OPTIONS = {
    "--data": {
        "required": True,
        "help": "folder with raw_transactions and any other tables",
    },
    "--input": {"required": True, "help": "folder of incoming files"},
    "--output": {"required": True, "help": "folder for the stored tables"},
    "--save": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "--rows": {"type": int, "default": 20, "help": "how many rows to show"},
    "--expected-rows": {"type": int, "help": "stop unless exactly this many rows land"},
    "--rules": {
        "nargs": "+",
        "choices": RULES,
        "default": [rule.name for rule in STANDARD_RULES],
    },
    "--threshold": {
        "type": _threshold,
        "action": "append",
        "default": [],
        "help": "change a bound, as in SMURFING.max_count=12 or STRUCTURING.max_single=none",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="paysieve", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable, *shared: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for option in shared:
            added.add_argument(option, **OPTIONS[option])
        return added

    rule_options = ("--rules", "--threshold")
    command(_precheck, "--input", "--output", "--rows")
    command(_land, "--input", "--output", "--expected-rows")
    command(_monitor, "--input", "--output", "--expected-rows", *rule_options)
    dashboard = command(_dashboard, "--data", "--output", *rule_options)
    dashboard.add_argument(
        "--select",
        nargs="+",
        choices=RULES,
        help="the rules to show in the charts and the queue",
    )
    reconcile = command(_reconcile, "--data", *rule_options)
    reconcile.add_argument(
        "--expect",
        type=_figure,
        action="append",
        default=[],
        help="as in total_alerts=369",
    )
    checklist = command(_checklist, "--data")
    checklist.add_argument(
        "--expect",
        type=_figure,
        action="append",
        default=[],
        help="as in SMURFING.recall_pct=5.4",
    )
    command(_load, "--data", "--output", *rule_options).add_argument(
        "--database", required=True
    )
    sql = command(_sql, "--data", "--rows", *rule_options)
    sql.add_argument("statement", help="as in 'SELECT * FROM alerts'")
    sql.add_argument(
        "--database", help="keep the views in this database of the session's catalog"
    )
    stream = command(_stream, "--input", "--output", *rule_options)
    stream.add_argument("job", choices=[*RULE_STREAM_JOBS, *STREAM_JOBS, "hits"])
    stream.add_argument(
        "--every", help="keep running at this interval, as in '1 minute'"
    )
    stream.add_argument(
        "--known-alerts", help="the stored alert table that the hits job watches"
    )
    command(_migrate, "--output", *rule_options).add_argument(
        "earlier", help="the output folder of the alert stream"
    )
    command(_list)
    query = command(_query, "--data", "--save", "--rows")
    query.add_argument(
        "name",
        choices=catalog.discover_queries(),
        metavar="name",
        help="see the list command",
    )
    query.add_argument(
        "--output", help="folder for any tables and models that the query stores"
    )
    command(_show, "--save", "--rows").add_argument(
        "table", help="path of a stored table"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status. While it runs, reports are written to the log."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    earlier_level = logger.level
    logger.setLevel(logging.INFO)
    try:
        return options.run(options) or 0
    except (RowCountError, OtherRulesError) as error:
        logger.error("%s", error)
        return 1
    finally:
        logger.setLevel(earlier_level)
