"""Run the jobs from a shell or with ``spark-submit``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module

from pyspark.sql import SparkSession

from placelake import schemas
from placelake.plans import (
    arrivals,
    catalogue_files,
    dataset_load,
    fact_sync,
    rebuild,
    snapshot_files,
)
from placelake.plans.serving_database import (
    load_serving_database,
    sync_facts_to_database,
)
from placelake.plans.stores import FileStore, Store
from placelake.runtime import create_scratch_folder
from placelake.session import session_builder
from placelake.sinks.database import Database
from placelake.sinks.target import Target
from placelake.sources.live_pages import PagedService
from placelake.sources.parquet import read_table, stream_table
from placelake.sources.specification import scan_specification
from placelake.streaming.arrivals import stream_arrivals


def load_object(target: Target, args: argparse.Namespace) -> None:
    """Load the SQLite snapshot identified by an object ARN."""
    arrivals.load_object(
        args.arn, args.buckets, args.specification, target, args.catalogue_source
    )


def load_snapshots(target: Target, args: argparse.Namespace) -> None:
    """Load dataset snapshots from SQLite files."""
    extracts = create_scratch_folder(target.spark, "extracts")
    dataset_load.raise_on_failure(
        snapshot_files.load_snapshot_files(
            args.files, args.specification, target, extracts
        )
    )


def load_catalogue(target: Target, args: argparse.Namespace) -> None:
    """Refresh the catalogue tables from the catalogue's SQLite file and prune withdrawn datasets."""
    tables = (
        tuple(schemas.CATALOGUE_TABLES)
        if args.with_lookup
        else schemas.LOADED_CATALOGUE_TABLES
    )
    extracts = create_scratch_folder(target.spark, "extracts")
    catalogue_files.load_catalogue_file(
        args.file, args.specification, target, extracts, tables
    )


def load_extracts(target: Target, args: argparse.Namespace) -> None:
    """Load one dataset from a folder with its exported_entity.csv and exported_old_entity.csv."""
    extracts = snapshot_files.ReadyExtracts(
        args.dataset, args.folder, *args.source_rows
    )
    specification = scan_specification(target.spark, args.specification)
    dataset_load.raise_on_failure(
        snapshot_files.load_ready_extracts([extracts], specification, target)
    )


def load_arrived(target: Target, args: argparse.Namespace) -> None:
    """Process the put events in a folder of Parquet inputs by loading the SQLite files they reference."""
    store = FileStore(
        args.folder,
        scan_specification(target.spark, args.specification),
        args.catalogue_source,
    )
    arrivals.run_arrivals(
        read_table(target.spark, args.inputs, "arrival_event"), store, target
    ).raise_on_failure()


def load_database(target: Target, args: argparse.Namespace) -> None:
    """Load datasets, catalogue and facts from a folder of Parquet inputs into an existing relational database."""
    store = Store.from_folder(target.spark, args.inputs)
    database = Database(target.spark, args.jdbc_url)
    report = load_serving_database(
        store.snapshots, store.catalogue, store.specification, database
    )
    sync_facts_to_database(read_table(target.spark, args.inputs, "fact_page"), database)
    dataset_load.raise_on_failure(dataset_load.publish_load_report(report, target))


def fetch_facts(target: Target, args: argparse.Namespace) -> None:
    """Fetch and upsert the facts of every collected dataset from a paginated JSON service."""
    fact_sync.fetch_live_facts(PagedService(args.url_template), target)


def rebuild_all(target: Target, args: argparse.Namespace) -> None:
    """Rebuild all serving tables from a folder of Parquet inputs."""
    store = Store.from_folder(target.spark, args.inputs)
    rebuild.rebuild_served_tables(
        store, read_table(target.spark, args.inputs, "fact_page"), target
    )


def run_backlog(target: Target, args: argparse.Namespace) -> None:
    """Process the backlog of put events in a folder of Parquet inputs."""
    store = Store.from_folder(target.spark, args.inputs)
    arrivals.run_arrivals(
        read_table(target.spark, args.inputs, "arrival_event"), store, target
    ).raise_on_failure()


def follow(target: Target, args: argparse.Namespace) -> None:
    """Stream the put events in a folder of Parquet inputs."""
    open_store = partial(Store.from_folder, target.spark, args.inputs)
    events = stream_table(target.spark, args.inputs, "arrival_event")
    stream_arrivals(
        events, open_store, target, args.checkpoint, args.every
    ).awaitTermination()


def query(target: Target, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of Parquet inputs, and store its result as the table result_NAME."""
    module, _, name = args.name.partition(".")
    result = getattr(import_module(f"placelake.queries.{module}"), name)(
        target.spark, args.inputs
    )
    table = target.swapped_table(f"result_{name}", result.schema.toNullable())
    table.replace(result)
    table.read().show()


_ARGUMENTS = {
    "arn": {"help": "arn:aws:s3:::BUCKET/KEY"},
    "dataset": {},
    "file": {},
    "files": {"nargs": "+"},
    "folder": {},
    "jdbc_url": {},
    "inputs": {"help": "folder with one TABLE.parquet for each input table"},
    "name": {
        "help": "module and function below placelake.queries, such as catalogue.stale_endpoints"
    },
    "url_template": {
        "help": "url of a dataset's first page, with {dataset} in place of its name"
    },
    "--buckets": {
        "required": True,
        "help": "folder in which each bucket is mounted under its name",
    },
    "--specification": {"required": True, "help": "folder that holds dataset.csv"},
    "--catalogue-source": {
        "default": schemas.CATALOGUE_SOURCE,
        "help": "file stem of the catalogue snapshot",
    },
    "--source-rows": {
        "required": True,
        "nargs": 2,
        "type": int,
        "help": "entities and retired ids in the source",
    },
    "--with-lookup": {"action": "store_true", "help": "serve the lookup table too"},
    "--checkpoint": {
        "required": True,
        "help": "shared folder in which the stream keeps its position",
    },
    "--every": {
        "help": "trigger interval such as '1 minute'; without it the stream stops when it has caught up"
    },
}
_COMMANDS: dict[Callable[[Target, argparse.Namespace], None], list[str]] = {
    load_object: ["arn", "--buckets", "--specification", "--catalogue-source"],
    load_snapshots: ["files", "--specification"],
    load_catalogue: ["file", "--specification", "--with-lookup"],
    load_extracts: ["dataset", "folder", "--source-rows", "--specification"],
    load_arrived: ["inputs", "folder", "--specification", "--catalogue-source"],
    load_database: ["inputs", "jdbc_url"],
    fetch_facts: ["url_template"],
    rebuild_all: ["inputs"],
    run_backlog: ["inputs"],
    follow: ["inputs", "--checkpoint", "--every"],
    query: ["name", "inputs"],
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="placelake", description=__doc__)
    parser.add_argument(
        "--database", default="served", help="catalog database of the served tables"
    )
    parser.add_argument(
        "--location",
        help="where a new database keeps its files; by default in the warehouse",
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for job, arguments in _COMMANDS.items():
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in arguments:
            command.add_argument(name, **_ARGUMENTS[name])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit status is 1 if an event was rejected or a load failed."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placelake").setLevel(logging.INFO)
    spark = spark or session_builder().enableHiveSupport().getOrCreate()
    try:
        args.job(Target(spark, args.database, args.location), args)
    except dataset_load.LoadError as error:
        print(f"placelake: {error}", file=sys.stderr)
        return 1
    return 0
