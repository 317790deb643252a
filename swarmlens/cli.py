"""Command-line interface with one subcommand per job. Run ``python -m swarmlens --help`` for the list."""

import argparse
import importlib
import inspect
import os
from collections.abc import Callable, Sequence
from functools import partial, reduce
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swarmlens.functions.dates import split_date
from swarmlens.graph.file_ranking import rank_edge_files
from swarmlens.incremental.backfill import backfill
from swarmlens.incremental.export import TorrentGraphExport
from swarmlens.incremental.history import LinkHistory
from swarmlens.incremental.refresh import TorrentNetworkStore
from swarmlens.ingest.archive import EdgeArchive
from swarmlens.ingest.collectors import write_merged_sightings
from swarmlens.ingest.derived_tables import write_activity
from swarmlens.ingest.edge_lines import ID_PARSERS, load_graph, merge_edges, quarantine
from swarmlens.ingest.membership_dump import write_membership_network
from swarmlens.ingest.sightings import load_sightings
from swarmlens.networks import jobs
from swarmlens.networks.cooccurrence import as_links
from swarmlens.networks.suite import write_daily_suite
from swarmlens.plans.sightings import DEFAULT_CAP
from swarmlens.reports.quality import audit_period
from swarmlens.sources.crawl import ROLES, Crawl
from swarmlens.sources.edge_files import read_lines, stream_lines, write_edge_list
from swarmlens.sources.layouts import ARCHIVE_LAYOUT, TREE_LAYOUT
from swarmlens.sources.periods import Dates, Months, as_date
from swarmlens.sources.tables import REPORTS, SIGHTINGS
from swarmlens.streaming.closed_hours import ClosedHourGraphs
from swarmlens.streaming.job import DEFAULT_BUCKETS
from swarmlens.streaming.networks import (
    LiveAsTraffic,
    LiveEdgeMerge,
    LiveTorrentNetwork,
)
from swarmlens.streaming.peers import CapAlerts, PeerSessions
from swarmlens.streaming.swarms import HourlySwarmSizes, LeecherDemand

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = ("networks", "ingest", "reports", "graph", "sketches", "models")
STREAMS = (
    "swarm-sizes",
    "leecher-demand",
    "peer-sessions",
    "cap-alerts",
    "torrent-network",
    "as-traffic",
    "closed-hours",
    "edge-merge",
)
LAYOUTS = {"archive": ARCHIVE_LAYOUT, "tree": TREE_LAYOUT}

# Defaults for "python -m swarmlens". Under spark-submit, all settings are left to the caller.
LOCAL_SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": os.cpu_count(),
    "spark.sql.codegen.cache.maxEntries": 2000,
    "spark.ui.enabled": False,
}


def get_module_queries(module: ModuleType) -> list[Query]:
    """Return the public functions defined in a ``queries`` module."""
    functions = inspect.getmembers(module, inspect.isfunction)
    return [
        query
        for name, query in functions
        if query.__module__ == module.__name__ and not name.startswith("_")
    ]


def get_standard_queries() -> dict[str, Query]:
    """Return all queries that run on a directory of tables with default settings, keyed by name."""
    modules = (
        importlib.import_module(f"swarmlens.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        query.__name__: query
        for module in modules
        for query in get_module_queries(module)
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in the active Spark session, creating a session if needed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or _create_spark_session(args)
    try:
        args.run(spark, args)
    except (ValueError, OSError, AnalysisException) as error:
        parser.exit(1, f"swarmlens {args.command}: {error}\n")


def _create_spark_session(args: argparse.Namespace) -> SparkSession:
    builder = SparkSession.builder.appName(f"swarmlens {args.command}")
    if getattr(args, "database", None):
        builder = builder.enableHiveSupport()
    started_by_spark_submit = "PYSPARK_GATEWAY_PORT" in os.environ
    return (
        builder if started_by_spark_submit else builder.config(map=LOCAL_SETTINGS)
    ).getOrCreate()


def _crawl(spark: SparkSession, args: argparse.Namespace) -> Crawl:
    source_overrides = {
        role: source for role in ROLES if (source := getattr(args, role))
    }
    if args.database:
        return Crawl.from_catalog(spark, args.database, **source_overrides)
    if not args.tables:
        raise ValueError("name the crawl with --tables or --database")
    return Crawl.from_folder(spark, args.tables, **source_overrides)


def _filter_crawl(crawl: Crawl, args: argparse.Namespace) -> Crawl:
    if args.months and args.dates:
        raise ValueError("give either --months or --dates")
    if args.months or args.dates:
        return crawl.during(Months(*args.months) if args.months else Dates(args.dates))
    return crawl


def _write_or_show(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.out:
        result_df.write.parquet(args.out)
    else:
        result_df.show(args.rows)


def _network(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a daily torrent, country or AS network for a range of months."""
    month_range = {
        "year": args.year,
        "first_month": args.first_month,
        "last_month": args.last_month,
    }
    crawl = _crawl(spark, args)
    jobs.write_cooccurrence_network(
        crawl, args.name, args.out, cap=args.cap, replace=args.replace, **month_range
    )


def _traffic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the estimated daily traffic between ASes."""
    jobs.write_as_traffic(
        _crawl(spark, args),
        args.out,
        dates=args.dates,
        cap=args.cap,
        replace=args.replace,
    )


def _leecher_traffic(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the leecher-adjusted traffic between ASes, by day or by hour."""
    mode = int(args.mode) if args.mode.isdecimal() else args.mode
    crawl = _crawl(spark, args)
    jobs.write_leecher_traffic(
        crawl, args.out, dates=args.dates, mode=mode, cap=args.cap, replace=args.replace
    )


def _suite(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all six networks for one day."""
    write_daily_suite(
        _crawl(spark, args), args.date, args.out, cap=args.cap, replace=args.replace
    ).show(truncate=False)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill the days in a month range that earlier runs haven't completed."""
    month_range = (args.year, args.first_month, args.last_month)
    network = jobs.COOCCURRENCE_NETWORKS[args.name]
    backfill(
        _crawl(spark, args),
        args.out,
        *month_range,
        cap=args.cap,
        network=network,
        max_days=args.max_days,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally update the stored daily torrent networks with a batch of sightings."""
    changes = TorrentNetworkStore(spark, args.out, args.cap).take_in(
        _crawl(spark, args)
    )
    print(f"{changes.count()} edges changed")


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the AS networks for the given dates into the link history."""
    links = as_links(_crawl(spark, args).during(Dates(args.dates)), args.cap)
    print(f"{len(LinkHistory(spark, args.out).merge(links))} dates merged")


def _activity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Derive the daily activity table from the sightings."""
    write_activity(_crawl(spark, args), args.out)


def _load_sightings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate raw sightings and load the valid rows into a date-partitioned table."""
    load_sightings(SIGHTINGS.read(spark, args.path), args.out).groupBy("status").sum(
        "sightings"
    ).show()


def _merge_collectors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge sightings from two collectors into a date-partitioned table."""
    merged_df = write_merged_sightings(
        *(SIGHTINGS.read(spark, path) for path in args.paths), args.out
    )
    merged_df.groupBy("seen_by", "conflict").count().show()


def _load_graph(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load edge files and store their vertices and edges as Parquet."""
    graph = load_graph(spark, args.path, strict=not args.lenient, ids=args.ids)
    graph.edges.write.parquet(f"{args.out}/edges")
    graph.vertices.write.parquet(f"{args.out}/vertices")
    if args.lenient:
        _write_quarantine(graph.rejected, f"{args.out}/quarantine")


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge edge lists into one undirected edge list."""
    graphs = [
        load_graph(spark, path, strict=not args.lenient, ids=args.ids)
        for path in args.paths
    ]
    write_edge_list(merge_edges(*(graph.edges for graph in graphs)), args.out)
    if args.lenient:
        # Edge list readers skip directories with a leading underscore.
        _write_quarantine(
            reduce(DataFrame.union, (graph.rejected for graph in graphs)),
            f"{args.out}/_quarantine/lines",
        )


def _write_quarantine(rejected_df: DataFrame, output_path: str) -> None:
    line_count = quarantine(rejected_df, output_path).select(F.sum("copies")).first()[0]
    print(f"{line_count or 0} invalid lines set aside in {output_path}")


def _rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the vertices of an edge file, or of each graph in a directory tree, by PageRank."""
    _write_or_show(rank_edge_files(spark, args.path, ids=args.ids), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the torrent networks for the given dates with stable numeric ids."""
    TorrentGraphExport(spark, args.out, args.cap).export(
        _crawl(spark, args), Dates(args.dates)
    )


def _import_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import new lines from an archive of edge files into one typed table."""
    EdgeArchive(spark, args.out, LAYOUTS[args.layout]).import_lines(
        read_lines(spark, args.path)
    )


def _dump_network(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the torrent network built from a dump of torrent and peer ids."""
    write_membership_network(spark, args.path, args.out, cap=args.cap)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates a stored result as files arrive."""
    open_crawl = partial(_crawl, spark, args)
    job_factory = {
        "swarm-sizes": HourlySwarmSizes,
        "leecher-demand": LeecherDemand,
        "peer-sessions": partial(PeerSessions, buckets=args.buckets),
        "cap-alerts": partial(CapAlerts, cap=args.cap),
        "torrent-network": partial(LiveTorrentNetwork, cap=args.cap),
        "as-traffic": partial(LiveAsTraffic, open_crawl=open_crawl, cap=args.cap),
        "closed-hours": partial(ClosedHourGraphs, open_crawl=open_crawl, cap=args.cap),
        "edge-merge": partial(LiveEdgeMerge, buckets=args.buckets),
    }[args.name]
    streams = [
        (
            stream_lines(spark, args.path)
            if args.name == "edge-merge"
            else SIGHTINGS.stream(spark, args.path)
        )
    ]
    if job_factory is LeecherDemand:
        if not args.reports:
            raise ValueError(
                "name the folder in which tracker reports arrive with --reports"
            )
        streams.append(REPORTS.stream(spark, args.reports))
    job = job_factory(spark, args.out, interval=args.interval)
    job.start(*streams).awaitTermination()
    if args.finish and isinstance(job, ClosedHourGraphs | LiveAsTraffic):
        job.finish()
    job.result().show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, graph algorithm, estimate or model over the whole crawl or a given period."""
    query = get_standard_queries()[args.name]
    query_kwargs = {} if args.cap is None else {"cap": args.cap}
    if query_kwargs and "cap" not in inspect.signature(query).parameters:
        raise ValueError(f"no cap applies to {args.name}")
    crawl = (
        Crawl.from_frames(edge_lines=read_lines(spark, args.edges))
        if args.edges
        else _crawl(spark, args)
    )
    _write_or_show(query(spark, _filter_crawl(crawl, args), **query_kwargs), args)


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report which days in a period have complete input data for their networks."""
    _write_or_show(
        split_date(
            audit_period(_filter_crawl(_crawl(spark, args), args), args.cap).orderBy(
                "date"
            )
        ),
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    argument_groups = {
        "crawl": [
            (
                "--tables",
                {
                    "metavar": "FOLDER",
                    "help": "folder with one <table>.parquet for each input",
                },
            ),
            (
                "--database",
                {"help": "catalog database with the inputs, instead of a folder"},
            ),
            *(
                (f"--{role}", {"help": f"another path or name for {table.name}"})
                for role, table in ROLES.items()
            ),
        ],
        "network": [("name", {"choices": list(jobs.COOCCURRENCE_NETWORKS)})],
        "months": [
            (name, {"type": int}) for name in ("year", "first_month", "last_month")
        ],
        "dates": [("dates", {"type": as_date, "nargs": "+", "metavar": "YYYY-MM-DD"})],
        "path": [("path", {"help": "input file or folder"})],
        "period": [
            (
                "--months",
                {
                    "type": int,
                    "nargs": 3,
                    "metavar": ("YEAR", "FIRST", "LAST"),
                    "help": "only these months",
                },
            ),
            (
                "--dates",
                {
                    "type": as_date,
                    "nargs": "+",
                    "metavar": "YYYY-MM-DD",
                    "help": "only these dates",
                },
            ),
        ],
        "ids": [
            (
                "--ids",
                {
                    "choices": list(ID_PARSERS),
                    "default": "bigint",
                    "help": "form of the vertex ids",
                },
            )
        ],
        "lenient": [
            (
                "--lenient",
                {
                    "action": "store_true",
                    "help": "set invalid lines aside instead of failing",
                },
            )
        ],
        "result": [
            (
                "--out",
                {
                    "metavar": "FOLDER",
                    "help": "write the result as Parquet instead of showing it",
                },
            ),
            ("--rows", {"type": int, "default": 100, "help": "how many rows to show"}),
        ],
        "cap": [
            (
                "--cap",
                {
                    "type": int,
                    "default": DEFAULT_CAP,
                    "help": "most torrents a peer may share a day",
                },
            )
        ],
        "out": [
            ("--out", {"required": True, "metavar": "FOLDER", "help": "output folder"})
        ],
        "replace": [
            (
                "--replace",
                {
                    "action": "store_true",
                    "help": "replace existing folders of the period",
                },
            )
        ],
    }
    parser = argparse.ArgumentParser(
        prog="swarmlens", description="Network analytics for file-sharing crawls."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, group_names: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for group in group_names.split():
            for flag, options in argument_groups[group]:
                subparser.add_argument(flag, **options)
        return subparser

    add_command("network", _network, "network months crawl cap out replace")
    add_command("traffic", _traffic, "dates crawl cap out replace")
    leecher_parser = add_command(
        "leecher-traffic", _leecher_traffic, "dates crawl cap out replace"
    )
    leecher_parser.add_argument(
        "--mode", default="daily", help="daily, hourly, or one hour from 0 to 23"
    )
    add_command("suite", _suite, "crawl cap out replace").add_argument(
        "date", type=as_date, metavar="YYYY-MM-DD"
    )
    backfill_parser = add_command("backfill", _backfill, "network months crawl cap out")
    backfill_parser.add_argument(
        "--max-days", type=int, help="stop after this many days"
    )
    add_command("refresh", _refresh, "crawl cap out")
    add_command("history", _history, "dates crawl cap out")
    add_command("export", _export, "dates crawl cap out")
    add_command("audit", _audit, "crawl cap period result")
    add_command("activity", _activity, "crawl out")
    add_command("load-sightings", _load_sightings, "path out")
    add_command("merge-collectors", _merge_collectors, "out").add_argument(
        "paths", nargs=2, help="sightings of each"
    )
    add_command("load-graph", _load_graph, "path ids lenient out")
    add_command("merge", _merge, "ids lenient out").add_argument(
        "paths", nargs="+", help="edge files or folders"
    )
    add_command("rank", _rank, "path ids result")
    archive_parser = add_command("import-archive", _import_archive, "path out")
    archive_parser.add_argument(
        "--layout",
        choices=list(LAYOUTS),
        default="archive",
        help="tree: as swarmlens writes it",
    )
    add_command("dump-network", _dump_network, "path cap out")
    stream_parser = add_command("stream", _stream, "crawl cap out")
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "path", help="folder in which sightings, or edge files, arrive"
    )
    stream_parser.add_argument(
        "--interval",
        help='keep running, with batches this far apart, such as "5 minutes"',
    )
    stream_parser.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="folders for sessions or merged edges",
    )
    stream_parser.add_argument(
        "--finish",
        action="store_true",
        help="the input has ended: settle open hours or waiting peers",
    )
    query_parser = add_command("query", _query, "crawl period result")
    query_parser.add_argument(
        "name",
        choices=sorted(get_standard_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    query_parser.add_argument(
        "--cap",
        type=int,
        help=f"most torrents a peer may share a day, if not {DEFAULT_CAP}",
    )
    query_parser.add_argument(
        "--edges",
        metavar="PATH",
        help="run a graph algorithm on these edge files instead of a crawl",
    )
    return parser
