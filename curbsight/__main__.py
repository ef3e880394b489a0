"""Command-line interface. See ``python -m curbsight --help``."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Iterable, Sequence
from inspect import getdoc, signature

from curbsight import queries
from curbsight.operators.changes import CAMERA_DELETION, RESULT_DELETION
from curbsight.plans.database import apply_changes, delete_rows
from curbsight.plans.maintenance import snapshot_cameras, snapshot_results
from curbsight.plans.worker_folders import import_worker_folders
from curbsight.schemas import CHART_CLASSES
from curbsight.session import build_session
from curbsight.sources import files
from curbsight.sources.catalog import read_tables
from curbsight.sources.jdbc import Database
from curbsight.vision.onnx_detector import OnnxDetector

PASSWORD_VARIABLE = "CURBSIGHT_DB_PASSWORD"

_DELETIONS = {
    deletion.table: deletion for deletion in (CAMERA_DELETION, RESULT_DELETION)
}
_DELETE_KEYS = ("url", "camera_id", "result_id")
_QUERY_OPTIONS = (
    "output",
    "detector",
    "interval_minutes",
    "street",
    "label",
    *_DELETE_KEYS,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    key_parser = ArgumentParser(add_help=False)
    key_parser.add_argument("--url", help="delete the cameras with this url")
    key_parser.add_argument(
        "--camera-id", type=int, help="delete this camera, or its results"
    )
    key_parser.add_argument("--result-id", type=int, help="delete this result")
    db_parser = ArgumentParser(add_help=False)
    db_parser.add_argument("database", help="JDBC url")
    db_parser.add_argument("--user", help=f"whose password is in ${PASSWORD_VARIABLE}")

    parser = ArgumentParser(
        prog="curbsight", description="Street-camera analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit names one")
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    run = commands.add_parser(
        "run", parents=[key_parser], help="run a query over a data folder"
    )
    run.add_argument("query", choices=queries.get_queries_by_name(), metavar="query")
    run.add_argument("data_dir", help="folder of input tables")
    run.add_argument(
        "--output", help="folder for the tables, logs and reports that a job writes"
    )
    run.add_argument(
        "--weights", dest="detector", help="ONNX detector to replace the stand-in"
    )
    run.add_argument(
        "--interval", dest="interval_minutes", type=float, help="between kept frames"
    )
    run.add_argument("--street", help="the one street to chart")
    run.add_argument(
        "--class", dest="label", choices=CHART_CLASSES, help="the one class to chart"
    )
    run.add_argument(
        "--save", help="new Parquet folder for the result, instead of showing it"
    )
    run.set_defaults(command=_run_query)

    load = commands.add_parser("import", help="load the workers' folders into tables")
    load.add_argument(
        "folder", help="tree of street logs, pictures and configuration files"
    )
    load.add_argument("output", help="folder for the tables")
    load.set_defaults(command=_run_import)

    snapshot = commands.add_parser(
        "snapshot", parents=[db_parser], help="copy a database's tables"
    )
    snapshot.add_argument("output", help="folder for the tables")
    snapshot.add_argument("--readers", type=int, default=8, help="parallel connections")
    snapshot.set_defaults(command=_run_snapshot)

    apply = commands.add_parser(
        "apply", parents=[db_parser], help="carry changes into a database"
    )
    apply.add_argument(
        "data_dir", help="folder of new_cameras, new_results and delete_requests"
    )
    apply.add_argument("output", help="folder for the rejected requests")
    apply.set_defaults(command=_run_apply)

    delete = commands.add_parser(
        "delete", parents=[db_parser, key_parser], help="delete from a database"
    )
    delete.add_argument("table", choices=_DELETIONS)
    delete.set_defaults(command=_run_delete)

    args = parser.parse_args(argv)
    args.command(args)


def _validate_options(
    chosen: Namespace, names: Iterable[str], supported: Iterable[str], target: str
) -> dict:
    """Return the options in ``names`` that were set, exiting if ``target`` would ignore any."""
    options = {
        name: getattr(chosen, name)
        for name in names
        if getattr(chosen, name) is not None
    }
    if unsupported := options.keys() - set(supported):
        raise SystemExit(f"{target} takes no {' or '.join(sorted(unsupported))}")
    return options


def _build_database(chosen: Namespace) -> Database:
    return Database(chosen.database, chosen.user, os.environ.get(PASSWORD_VARIABLE))


def _list_queries(_: Namespace) -> None:
    for name, query in queries.get_queries_by_name().items():
        print(f"{name:28}{getdoc(query)}")


def _run_query(chosen: Namespace) -> None:
    query = queries.get_queries_by_name()[chosen.query]
    options = _validate_options(
        chosen, _QUERY_OPTIONS, signature(query).parameters, chosen.query
    )
    spark = build_session(chosen.master)
    if chosen.detector:
        options["detector"] = OnnxDetector(files.qualify_path(spark, chosen.detector))
    result = query(spark, chosen.data_dir, **options)
    if chosen.save:
        result.write.parquet(chosen.save)
    else:
        result.show(truncate=40)


def _run_import(chosen: Namespace) -> None:
    report = import_worker_folders(
        build_session(chosen.master), chosen.folder, chosen.output
    )
    report.groupBy("kind", "status").count().orderBy("kind", "status").show()


def _run_snapshot(chosen: Namespace) -> None:
    spark = build_session(chosen.master)
    snapshot_cameras(spark, _build_database(chosen), chosen.output, chosen.readers)
    snapshot_results(spark, _build_database(chosen), chosen.output, chosen.readers)


def _run_apply(chosen: Namespace) -> None:
    spark = build_session(chosen.master)
    changes = read_tables(
        spark, chosen.data_dir, "new_cameras", "new_results", "delete_requests"
    )
    apply_changes(_build_database(chosen), *changes, chosen.output)


def _run_delete(chosen: Namespace) -> None:
    deletion = _DELETIONS[chosen.table]
    keys = _validate_options(
        chosen, _DELETE_KEYS, deletion.columns_by_key, chosen.table
    )
    delete_rows(build_session(chosen.master), _build_database(chosen), deletion, **keys)


if __name__ == "__main__":
    main()
