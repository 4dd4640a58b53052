"""The command line: ``python -m fleetwright --help``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from fleetwright.plans import capacity, weekly
from fleetwright.queries import (
    allocation,
    audits,
    capacity_plans,
    coverage,
    deliveries,
    forecasts,
    predictions,
    streams,
    weekly_extract,
)
from fleetwright.session import build_session
from fleetwright.shifts import Skeleton
from fleetwright.sources.outputs import overwrite_csv, overwrite_parquet
from fleetwright.weeks import ReportingWeek

QUERY_MODULES = (
    capacity_plans,
    forecasts,
    allocation,
    coverage,
    weekly_extract,
    deliveries,
    audits,
    streams,
    predictions,
)

# How ``--set`` reads a value, by the type of the default that it replaces.
SETTING_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Unusable arguments and missing inputs end with a message and exit status 2."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fleetwright").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except ValueError as refusal:
        parser.error(str(refusal))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(f"no input at {error.getMessageParameters()['path']}")


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of the query modules, by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and name[0] != "_"
    }


def _plan(arguments: Namespace) -> None:
    """Find the cheapest riders per shift for every warehouse and date."""
    skeleton = Skeleton(arguments.shift)
    inputs = arguments.forecast, arguments.utilization
    saved = capacity.plan_capacity(
        build_session(),
        *inputs,
        arguments.output,
        skeleton,
        arguments.buffer,
        arguments.every_hour,
    )
    if arguments.csv:
        overwrite_csv(
            saved.summary.orderBy("Date", "EW"), arguments.output, "summary_csv"
        )
        capacity.export_details(saved.details, arguments.output)
    unplanned = saved.summary.filter("objective IS NULL").count()
    print(
        f"{saved.summary.count()} warehouse days saved, {unplanned} of them without a feasible plan"
    )
    if rejected := saved.rejected_rows.count():
        print(f"{rejected} input rows could not be planned; they are in rejected_rows")


def _extract(arguments: Namespace) -> None:
    """Replace the extract of the packages that finished last week."""
    saved = weekly.extract_week(
        build_session(),
        arguments.data,
        arguments.output,
        arguments.as_of,
        arguments.table,
    )
    if arguments.csv:
        weekly.export_extract(saved, arguments.output)
    print(
        f"{saved.count()} packages saved for the week from {ReportingWeek.as_of(arguments.as_of).start}"
    )


def _backfill(arguments: Namespace) -> None:
    """Rebuild the extracts of several weeks, skipping those that are finished."""
    saved = weekly.backfill_weeks(
        build_session(),
        arguments.data,
        arguments.output,
        arguments.as_of,
        arguments.redo,
    )
    saved.groupBy("week_start").count().orderBy("week_start").show()


def _query(arguments: Namespace) -> None:
    """Run a ready-made query. With an output folder its result is saved there, otherwise shown."""
    query = get_available_queries()[arguments.name]
    options = _build_query_kwargs(query, arguments)
    result = query(build_session(), arguments.data, **options)
    if arguments.output:
        print(
            f"{overwrite_parquet(result, arguments.output, arguments.name).count()} rows saved"
        )
    else:
        result.show()


def _build_query_kwargs(
    query: Callable[..., DataFrame], arguments: Namespace
) -> dict[str, object]:
    """The flags as keyword arguments of ``query``. A flag that it has no use for is refused."""
    parameters = inspect.signature(query).parameters
    options = {"output_dir": arguments.output} if "output_dir" in parameters else {}

    def offer(flag: str, **forms: object) -> None:
        accepted = {name: value for name, value in forms.items() if name in parameters}
        if not accepted:
            raise ValueError(f"{query.__name__} takes no {flag}")
        options.update(accepted)

    if day := arguments.as_of:
        offer("--as-of", as_of=day, as_of_dates=[day], week=ReportingWeek.as_of(day))
    if arguments.shift:
        offer("--shift", skeleton=Skeleton(arguments.shift))
    if arguments.buffer is not None:
        offer("--buffer", buffer=arguments.buffer)
    for setting in arguments.set:
        name, _, text = setting.partition("=")
        settable = [
            known
            for known, parameter in parameters.items()
            if type(parameter.default) in SETTING_PARSERS
        ]
        if name not in settable:
            raise ValueError(
                f"{query.__name__} has no setting {name}; it has: {', '.join(settable) or 'none'}"
            )
        options[name] = SETTING_PARSERS[type(parameters[name].default)](text)
    return options


def _list(_: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in get_available_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="fleetwright",
        description="Rider capacity planning and delivery reporting.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    data = {"required": True, "help": "folder with the input tables"}
    output = {"required": True, "help": "folder for the results"}
    shift = {
        "action": "append",
        "metavar": "FIRST,LAST",
        "help": "a shift's hours, both worked; repeatable",
    }
    buffer = {"type": float, "help": "0.9 keeps a tenth of productivity in reserve"}
    as_of = {
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "a day of the week after the reported one",
    }

    def command(name: str, run: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        subparser.set_defaults(run=run)
        return subparser

    plan = command("plan", _plan)
    plan.add_argument(
        "--forecast", required=True, help="hourly orders: Parquet, .csv or .tsv"
    )
    plan.add_argument(
        "--utilization",
        required=True,
        help="orders per rider-hour: Parquet, .csv or .tsv",
    )
    plan.add_argument("--output", **output)
    plan.add_argument("--shift", required=True, **shift)
    plan.add_argument("--buffer", default=1.0, **buffer)
    plan.add_argument(
        "--every-hour",
        action="store_true",
        help="cover each hour, not just each shift's total",
    )
    plan.add_argument(
        "--csv",
        action="store_true",
        help="also export the summary and the details as CSV",
    )

    extract = command("extract", _extract)
    extract.add_argument("--data", **data)
    extract.add_argument("--output", **output)
    extract.add_argument("--as-of", default=date.today(), **as_of)
    extract.add_argument(
        "--table", help="save as this catalog table instead of in the output folder"
    )
    extract.add_argument(
        "--csv", action="store_true", help="also export the result as CSV"
    )

    backfill = command("backfill", _backfill)
    backfill.add_argument("--data", **data)
    backfill.add_argument("--output", **output)
    backfill.add_argument("--as-of", required=True, nargs="+", **as_of)
    backfill.add_argument(
        "--redo",
        action="store_true",
        help="replace these weeks even if they are finished",
    )

    query = command("query", _query)
    query.add_argument(
        "name",
        choices=get_available_queries(),
        metavar="name",
        help="see the list command",
    )
    query.add_argument("--data", **data)
    query.add_argument("--output", help=output["help"])
    query.add_argument("--as-of", **as_of)
    query.add_argument("--shift", **shift)
    query.add_argument("--buffer", **buffer)
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a number or date; repeatable",
    )

    command("list", _list)
    return parser
