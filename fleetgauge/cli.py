"""Analytics for the monitoring data of a private cloud."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path
from typing import NoReturn

from fleetgauge.functions.times import as_utc
from fleetgauge.jobs.connection_graphs import publish_vm_graph
from fleetgauge.jobs.cpu_report import report_vm_cpu
from fleetgauge.jobs.inventory import import_inventory
from fleetgauge.plans.catalog import all_plans
from fleetgauge.session import build_session
from fleetgauge.sources.archive import FLOW_METER, METER_PLACEHOLDER
from fleetgauge.sources.database import InventoryDatabase
from fleetgauge.sources.tables import read_inventory
from fleetgauge.streaming.catalog import LIVE_JOBS, build_job
from fleetgauge.workspace import new_scratch_folder

USAGE_STATUS = 1


class _ArgumentParser(argparse.ArgumentParser):
    def error(self, message: str) -> NoReturn:
        self.print_usage(sys.stderr)
        self.exit(USAGE_STATUS, f"{self.prog}: {message}\n")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On invalid arguments, print the usage and exit with `USAGE_STATUS`."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    arguments.command(arguments)
    return 0


def _write_cpu_report(arguments: argparse.Namespace) -> None:
    """Write one VM's mean CPU of the last hour to cpuUtilization_<vmid>.txt."""
    spark = build_session(f"CPU report for {arguments.vmid}")
    report_vm_cpu(
        spark, arguments.paths, arguments.vmid, arguments.out_dir, arguments.as_of
    )


def _write_connection_graph(arguments: argparse.Namespace) -> None:
    """Write one VM's graph of the last two hours to connection_<vmid>.json."""
    spark = build_session(f"Connection graph of {arguments.vmid}")
    if arguments.inventory.startswith("jdbc:"):
        database = _configure_database(arguments.inventory, arguments.jdbc_settings)
        inventory = import_inventory(spark, database, new_scratch_folder(spark).path)
    else:
        inventory = read_inventory(spark, arguments.inventory)
    publish_vm_graph(
        spark,
        arguments.paths,
        arguments.vmid,
        inventory,
        arguments.out_dir,
        arguments.as_of,
        arguments.flow_meter,
    )


def _import_inventory(arguments: argparse.Namespace) -> None:
    """Copy the three VM lookups from the cloud's database to Parquet tables."""
    database = _configure_database(arguments.url, arguments.jdbc_settings)
    import_inventory(build_session("Inventory import"), database, arguments.out_dir)


def _list_plans(arguments: argparse.Namespace) -> None:
    """List the plans that `run` accepts."""
    for name, plan in all_plans().items():
        print(f"{name:28}{inspect.getdoc(plan).splitlines()[0]}")


def _run_plan(arguments: argparse.Namespace) -> None:
    """Run a plan over a folder of tables, and show or store its result."""
    plan = all_plans()[arguments.plan]
    parameters = dict(arguments.set)
    allowed_parameters = list(inspect.signature(plan).parameters)[2:]
    if not set(parameters) <= set(allowed_parameters):
        arguments.parser.error(
            f"{arguments.plan} can set: {', '.join(allowed_parameters) or 'nothing'}"
        )
    result = plan(build_session(arguments.plan), arguments.data_dir, **parameters)
    if arguments.save_to:
        result.write.parquet(arguments.save_to)
    else:
        result.show(truncate=False)


def _run_streaming_job(arguments: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder of tables."""
    spark = build_session(arguments.job)
    job = build_job(
        LIVE_JOBS[arguments.job], spark, arguments.data_dir, arguments.out_dir
    )
    if arguments.every is None:
        job.process_available()
    else:
        with job.running(timedelta(seconds=arguments.every)):
            spark.streams.awaitAnyTermination()


def _configure_database(url: str, settings_file: Path | None) -> InventoryDatabase:
    settings = (
        json.loads(settings_file.read_text(encoding="utf-8")) if settings_file else {}
    )
    return InventoryDatabase(url, **settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = _ArgumentParser(prog="fleetgauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command, parser=subparser)
        return subparser

    report_parser = add_command("cpu-report", _write_cpu_report)
    graph_parser = add_command("connection-graph", _write_connection_graph)
    for vm_parser in (report_parser, graph_parser):
        vm_parser.add_argument(
            "paths",
            help=f"comma-separated archive paths, with wildcards and {METER_PLACEHOLDER}",
        )
        vm_parser.add_argument("vmid", help="the VM's resource id")
        vm_parser.add_argument(
            "as_of", nargs="?", type=as_utc, help="UTC end time (default: now)"
        )
        vm_parser.add_argument("--out-dir", default=".", help="where the file goes")
    graph_parser.add_argument(
        "--inventory", default=".", help="folder or JDBC URL of the VM lookups"
    )
    graph_parser.add_argument(
        "--flow-meter", default=FLOW_METER, help="archive meter that holds flows"
    )

    import_parser = add_command("import-inventory", _import_inventory)
    import_parser.add_argument("url", help="JDBC URL of the database")
    import_parser.add_argument("out_dir", help="folder of tables")
    for jdbc_parser in (graph_parser, import_parser):
        jdbc_parser.add_argument(
            "--jdbc-settings",
            type=Path,
            help="JSON file with properties, tables and connections",
        )

    add_command("list", _list_plans)

    run_parser = add_command("run", _run_plan)
    run_parser.add_argument(
        "plan", choices=all_plans(), metavar="plan", help="a name from `list`"
    )
    run_parser.add_argument("data_dir", help="folder of tables")
    run_parser.add_argument(
        "--set",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a parameter of the plan, such as vmid, as_of or out_dir",
    )
    run_parser.add_argument("--save-to", help="new Parquet folder for the whole result")

    live_parser = add_command("live", _run_streaming_job)
    live_parser.add_argument("job", choices=LIVE_JOBS)
    live_parser.add_argument("data_dir", help="folder of tables")
    live_parser.add_argument(
        "out_dir", help="the job's tables and checkpoints; reuse it to resume"
    )
    live_parser.add_argument(
        "--every", type=float, help="keep running, with this many seconds per batch"
    )
    return parser
