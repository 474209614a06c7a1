"""Land open map features as clustered tables, keep them current, and run analyses on them."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from mapstead import jobs
from mapstead.functions.boxes import BBOX_FIELDS, Box
from mapstead.model.layers import BUILDINGS, LAYERS
from mapstead.plans import geocoding, landing, layout, updates
from mapstead.session import build_session
from mapstead.sources import inputs, releases, tables
from mapstead.sources.versions import Versions
from mapstead.streaming.buildings import BuildingLanding, BuildingUpserts
from mapstead.streaming.requests import HourlyCountryCounts, LocalityVisits

LAYERS_BY_NAME = {layer.name: layer for layer in LAYERS}

# Each stream by the name of the table that it keeps, with the areas that it looks positions up in.
STREAMS = {
    "delivered_buildings": (BuildingLanding, None),
    "current_buildings": (BuildingUpserts, None),
    "hourly_requests": (HourlyCountryCounts, geocoding.countries),
    "locality_visits": (LocalityVisits, geocoding.localities),
}


def _resolve_target(args: argparse.Namespace) -> tables.Target:
    """The chosen schema. Landed tables that the catalog has forgotten are entered again."""
    target = tables.Target(build_session(), args.catalog, args.schema, args.location)
    for layer in LAYERS:
        target.table(layer).read()
    return target


def _print_report(rows: DataFrame) -> None:
    """Print a short report, one JSON object per line."""
    for (line,) in rows.selectExpr("to_json(struct(*))").collect():
        print(line)


def _write_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    """Write a result of any size to a new folder, or show its first rows."""
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show()


def _inventory(args: argparse.Namespace) -> None:
    """List the releases, themes and types under a source root."""
    found = releases.inventory(build_session(), args.source_root)
    _print_report(found.orderBy("release", "theme", "type"))


def _land(args: argparse.Namespace) -> None:
    """Land the four tables of a release, or finish an update that stopped."""
    source = args.source_root, args.release, Box(*args.region)
    target = args.catalog, args.schema, args.location
    _print_report(landing.land_release(build_session(), *source, *target))


def _describe(args: argparse.Namespace) -> None:
    """Print the documentation of the landed tables, as the catalog holds it."""
    _print_report(landing.read_column_documentation(_resolve_target(args)))


def _window(args: argparse.Namespace) -> None:
    """Find the features of a landed table that touch a rectangle, skipping all other files."""
    table = _resolve_target(args).table(LAYERS_BY_NAME[args.table])
    rows, opened, skipped = layout.scan_window(table, Box(*args.box))
    _write_or_show(rows, args)
    print(json.dumps({"files_opened": opened, "files_skipped": skipped}))


def _recluster(args: argparse.Namespace) -> None:
    """Rewrite a landed table, or only its newly appended files, into well-clustered ones."""
    rewrite = updates.recluster_recent if args.new_only else layout.recluster
    _print_report(rewrite(_resolve_target(args).table(LAYERS_BY_NAME[args.table])))


def _obsolete(args: argparse.Namespace) -> None:
    """List the folders of replaced rows and stopped writes. Nothing is removed."""
    for table in _resolve_target(args).folder.glob("[^_]*"):
        for folder in Versions(table).unused():
            print(
                json.dumps(
                    {"table": table.name, "path": folder.path, "bytes": folder.size()}
                )
            )


def _load_building_deliveries(
    args: argparse.Namespace,
) -> tuple[tables.ClusteredTable, DataFrame, DataFrame]:
    """The buildings table, landed first if need be, with its release and the deliveries."""
    target = _resolve_target(args)
    table = target.table(BUILDINGS)
    release = releases.Release(
        args.source_root, table.versions.current().release or args.release
    )
    if not table.versions.current().parts:
        landing.update_tables(release, target, Box(*args.region), [BUILDINGS])
    reader = target.spark.read.schema(inputs.SCHEMAS["building_deliveries"])
    return table, release.read(target.spark, BUILDINGS), reader.parquet(args.deliveries)


def _append(args: argparse.Namespace) -> None:
    """Append building deliveries to the landed table, each in clustered files of its own."""
    table, *arrivals = _load_building_deliveries(args)
    updates.append_deliveries(table, *arrivals, Box(*args.region))
    _print_report(
        updates.growth_report(table).select("delivery", "rows_added", "files_added")
    )


def _merge(args: argparse.Namespace) -> None:
    """Merge building deliveries into the landed table, keeping each building's newest version."""
    table, *arrivals = _load_building_deliveries(args)
    updates.merge_deliveries(table, *arrivals, Box(*args.region))
    _print_report(
        updates.read_with_delivery(table)
        .groupBy("delivery")
        .count()
        .orderBy("delivery")
    )


def _stream(args: argparse.Namespace) -> None:
    """Keep a table current from the files that arrive in a folder."""
    target, (kind, areas) = _resolve_target(args), STREAMS[args.table]
    job = (
        kind(target, areas(target.spark, args.folder or target))
        if areas
        else kind(target)
    )
    job.start(args.inbox, args.every).awaitTermination()
    _print_report(job.result().selectExpr("count(*) AS table_rows"))


def _jobs(args: argparse.Namespace) -> None:
    """List the analyses that 'run' offers."""
    for topic, members in jobs.JOBS_BY_TOPIC.items():
        print(topic)
        for job in members:
            print(f"  {job.__name__:26} {jobs.get_summary(job)}")


def _run(args: argparse.Namespace) -> None:
    """Run an analysis on the landed tables, or on a folder of raw ones."""
    job = jobs.JOBS_BY_NAME[args.job]
    chosen = {
        name: value
        for name, value in vars(args).items()
        if name in jobs.get_options(job)
    }
    chosen |= {
        name: Box(*value) for name, value in chosen.items() if isinstance(value, list)
    }
    _write_or_show(
        job(build_session(), args.folder or _resolve_target(args), **chosen), args
    )


def _add_options(parser: argparse.ArgumentParser, defaults: dict[str, object]) -> None:
    """Offer the keyword arguments that are a box, a number or a text as command line options."""
    for name, default in defaults.items():
        flag = f"--{name.replace('_', '-')}"
        preset = {"default": default, "help": "default: %(default)s"}
        if isinstance(default, Box):
            parser.add_argument(
                flag, nargs=4, type=float, metavar=BBOX_FIELDS, **preset
            )
        elif isinstance(default, int | float | str):
            parser.add_argument(flag, type=type(default), **preset)
        elif default is None:
            parser.add_argument(flag)


def _build_parser() -> argparse.ArgumentParser:
    root, release, target, folder, save = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    root.add_argument(
        "source_root", help="the folder that holds release/<name>/theme=..."
    )
    _add_options(
        release, {"release": releases.DEFAULT_RELEASE, "region": landing.REGION}
    )
    _add_options(
        target, {"catalog": tables.DEFAULT_CATALOG, "schema": tables.DEFAULT_SCHEMA}
    )
    target.add_argument(
        "--location", help="where the tables' files are; default: the schema's"
    )
    folder.add_argument(
        "--folder", help="read this folder of raw tables, not the landed ones"
    )
    save.add_argument("--save", help="write the result to this new folder as Parquet")

    parser = argparse.ArgumentParser(prog="mapstead", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        about = jobs.get_summary(action)
        added = commands.add_parser(
            name, parents=parents, help=about, description=about
        )
        added.set_defaults(action=action)
        return added

    command(_inventory, root)
    command(_land, root, release, target)
    command(_describe, target)
    window = command(_window, target, save)
    window.add_argument("table", choices=LAYERS_BY_NAME)
    window.add_argument(
        "--box", nargs=4, type=float, metavar=BBOX_FIELDS, required=True
    )
    recluster = command(_recluster, target)
    recluster.add_argument("table", choices=LAYERS_BY_NAME)
    recluster.add_argument(
        "--new-only", action="store_true", help="leave all other files alone"
    )
    command(_obsolete, target)
    for action in _append, _merge:
        command(action, root, release, target).add_argument(
            "deliveries", help="their Parquet files"
        )
    stream = command(_stream, target, folder)
    stream.add_argument("table", choices=STREAMS)
    stream.add_argument("inbox", help="the folder that Parquet files arrive in")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    command(_jobs)
    analyses = command(_run).add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.JOBS_BY_NAME.items():
        about = {"help": jobs.get_summary(job), "description": inspect.getdoc(job)}
        analysis = analyses.add_parser(name, parents=[target, folder, save], **about)
        _add_options(analysis, jobs.get_options(job))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mapstead").setLevel(logging.INFO)
    args.action(args)


if __name__ == "__main__":
    main()
