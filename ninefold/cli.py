"""Command-line interface: run a job by name, publish an atlas from files, or run a streaming query."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from ninefold.ingest.deliveries import read_delivery, read_delivery_stream
from ninefold.ingest.extracts import load_deaths
from ninefold.jobs import Job, get_all_jobs
from ninefold.maps.geojson import export_geojson
from ninefold.maps.shapefiles import export_shapefiles
from ninefold.plans.atlas import (
    export_stored_layers,
    layer_totals,
    publish_atlas,
    quarantine_of,
)
from ninefold.plans.new_year import add_year
from ninefold.session import build_session
from ninefold.sources.csv_records import check_csv_folder
from ninefold.sources.layouts import (
    ATLAS_SOURCES,
    COUNTY_METRIC_SOURCES,
    COUNTY_LAYER_SOURCES,
)
from ninefold.sources.locations import open_sources
from ninefold.sources.store import Store
from ninefold.sources.tables import read_source, read_sources
from ninefold.streaming.appends import (
    build_county_rates_stream,
    build_deaths_ingest_stream,
)
from ninefold.streaming.feeds import (
    COUNTY_DEATHS_SCHEMA,
    REVISIONS_SCHEMA,
    TableBackedStream,
    run_available_now,
    read_parquet_stream,
)
from ninefold.streaming.live_layers import LiveCountyLayers
from ninefold.streaming.summaries import (
    latest_revisions_stream,
    revision_activity_stream,
)
from ninefold.study import DEFAULT_STUDY, Study

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame]

_EXTRA_EXPORTERS = {"shapefile": export_shapefiles, "geojson": export_geojson}
_STREAMS_WITH_SOURCE_TABLES = ("county-rates", "county-layers")
_STREAMS = (
    "deaths-files",
    "latest-revisions",
    "revision-activity",
    *_STREAMS_WITH_SOURCE_TABLES,
)

_DATA_HELP = "folder with one Parquet table per source"
_OUTPUT_HELP = "folder for the stored results"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save its result."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        getattr(options, "stream", None) in _STREAMS_WITH_SOURCE_TABLES
        and not options.data
    ):
        parser.error(f"the stream {options.stream} needs --data")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ninefold").setLevel(logging.INFO)

    result = options.command(build_session(options.master, dict(options.conf)), options)
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(options.rows, truncate=50)


def _run_job(spark: SparkSession, options: Options) -> DataFrame:
    kwargs = {
        name: _study(options) if name == "study" else getattr(options, name)
        for name in _get_parameter_defaults(options.job)
    }
    return options.job(spark, options.data, **kwargs)


def _publish(spark: SparkSession, options: Options) -> DataFrame:
    """Build the full atlas from CSV, SQLite or Parquet sources and return per-layer totals."""
    study = _study(options)
    store = Store(spark, options.output)
    sources = open_sources(
        spark, dict(options.sources), study, options.county_state, quarantine_of(store)
    )
    atlas = publish_atlas(sources, store, study, options.resume)
    for export_format in options.also:
        _EXTRA_EXPORTERS[export_format](sources, store, study)
    return layer_totals(atlas)


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Export the layers stored by an earlier job with fill colours, and return their legends."""
    return export_stored_layers(
        Store(spark, options.store), Store(spark, options.output), options.year_names
    )


def _check_csv(spark: SparkSession, options: Options) -> DataFrame:
    """Report the first quoting or field-count error in each CSV file in a directory."""
    return check_csv_folder(spark, options.folder)


def _add_year(spark: SparkSession, options: Options) -> DataFrame:
    """Add one year to the stored county classes and changes."""
    sources = read_sources(spark, options.data, *COUNTY_METRIC_SOURCES)
    return add_year(sources, Store(spark, options.output), options.year, options.cause)


def _load_deaths(spark: SparkSession, options: Options) -> DataFrame:
    """Load the CSV files in a delivery's deaths/ directory into a typed table."""
    return load_deaths(
        read_delivery(spark, options.delivery), Store(spark, options.output)
    )


def _run_stream(spark: SparkSession, options: Options) -> DataFrame:
    """Process the files added to a directory since the last run."""
    stream = _create_stream(spark, options)
    if options.follow:
        stream.writer().start().awaitTermination()
    else:
        run_available_now(stream.writer())
    return stream.read()


def _create_stream(spark: SparkSession, options: Options) -> TableBackedStream:
    store = Store(spark, options.output)
    study = _study(options)
    if options.stream == "deaths-files":
        return build_deaths_ingest_stream(
            read_delivery_stream(spark, options.inbox, options.batch_files), store
        )
    if options.stream == "county-rates":
        deaths = read_parquet_stream(
            spark, options.inbox, COUNTY_DEATHS_SCHEMA, options.batch_files
        )
        return build_county_rates_stream(
            deaths,
            read_source(spark, options.data, "county_unemployment"),
            store,
            study,
        )
    revisions = read_parquet_stream(
        spark, options.inbox, REVISIONS_SCHEMA, options.batch_files
    )
    if options.stream == "latest-revisions":
        return latest_revisions_stream(revisions, store)
    if options.stream == "revision-activity":
        return revision_activity_stream(revisions, store)
    return LiveCountyLayers(
        revisions,
        read_sources(spark, options.data, *COUNTY_LAYER_SOURCES),
        store,
        study,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ninefold", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser(
        "run",
        help="Run one job on a folder of Parquet tables; 'run --help' lists the jobs.",
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in get_all_jobs().items():
        _add_job_options(
            _add_command(job_subparsers.add_parser, name, _run_job, described_by=job),
            job,
        )

    publish_parser = _add_command(subparsers.add_parser, "publish", _publish)
    publish_parser.add_argument(
        "sources",
        nargs="+",
        type=_parse_key_value,
        metavar="SOURCE=LOCATION",
        help=f"a CSV file or folder, NAME.parquet, or FILE#TABLE in SQLite, for each of: {', '.join(ATLAS_SOURCES)}",
    )
    publish_parser.add_argument(
        "--county-state", help="the state of county files that have no State column"
    )
    publish_parser.add_argument(
        "--also",
        action="append",
        default=[],
        choices=_EXTRA_EXPORTERS,
        help="a format beside Parquet",
    )
    publish_parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the layers that a stopped run had finished",
    )
    _add_study_options(publish_parser)

    export_parser = _add_command(subparsers.add_parser, "export", _export)
    export_parser.add_argument("store", help="the output folder of that job")
    export_parser.add_argument(
        "--year-names",
        action="store_true",
        help="one table per layer, with years in its column names",
    )

    _add_command(subparsers.add_parser, "check-csv", _check_csv).add_argument("folder")

    add_year_parser = _add_command(subparsers.add_parser, "add-year", _add_year)
    add_year_parser.add_argument("year", type=int)
    add_year_parser.add_argument("--data", required=True, help=_DATA_HELP)
    add_year_parser.add_argument(
        "--cause", default=DEFAULT_STUDY.cause, help="as spelt in the sources"
    )

    load_parser = _add_command(subparsers.add_parser, "load-deaths", _load_deaths)
    load_parser.add_argument("delivery", help="the delivery's folder")

    stream_parser = _add_command(subparsers.add_parser, "stream", _run_stream)
    stream_parser.add_argument("stream", choices=_STREAMS)
    stream_parser.add_argument("inbox", help="the folder in which files arrive")
    stream_parser.add_argument(
        "--data", help=f"{_DATA_HELP}, for {' and '.join(_STREAMS_WITH_SOURCE_TABLES)}"
    )
    stream_parser.add_argument(
        "--batch-files", type=int, help="the most files in one batch"
    )
    stream_parser.add_argument(
        "--follow", action="store_true", help="keep waiting for new files"
    )
    _add_study_options(stream_parser)

    for subparser in (
        publish_parser,
        export_parser,
        add_year_parser,
        load_parser,
        stream_parser,
    ):
        subparser.add_argument("--output", required=True, help=_OUTPUT_HELP)
    return parser


def _add_command(
    add_parser: Callable[..., argparse.ArgumentParser],
    name: str,
    command: Command,
    described_by: Job | None = None,
) -> argparse.ArgumentParser:
    description = inspect.getdoc(described_by or command)
    parser = add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    parser.set_defaults(command=command)
    common_group = parser.add_argument_group("session and result")
    common_group.add_argument(
        "--master", help="Spark master, where spark-submit has not set one"
    )
    common_group.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    common_group.add_argument(
        "--rows", type=int, default=20, help="how many rows of the result to show"
    )
    common_group.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    return parser


def _add_job_options(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(job=job)
    parser.add_argument("--data", required=True, help=_DATA_HELP)
    for name, default in _get_parameter_defaults(job).items():
        flag = f"--{name.replace('_', '-')}"
        if name == "study":
            _add_study_options(parser, default)
        elif name == "output":
            parser.add_argument(
                flag,
                help=f"{_OUTPUT_HELP} (default: a new one in spark.checkpoint.dir)",
            )
        elif default is False:
            parser.add_argument(flag, action="store_true")
        else:
            parser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )


def _add_study_options(
    parser: argparse.ArgumentParser, default: Study = DEFAULT_STUDY
) -> None:
    study_group = parser.add_argument_group("study")
    study_group.add_argument(
        "--first-year",
        type=int,
        default=default.first_year,
        help="default: %(default)s",
    )
    study_group.add_argument(
        "--last-year", type=int, default=default.last_year, help="default: %(default)s"
    )
    study_group.add_argument(
        "--cause",
        default=default.cause,
        help="as spelt in the state deaths (default: %(default)s)",
    )
    study_group.add_argument(
        "--intent",
        default=default.intent,
        help="the cause in the county deaths, if spelt otherwise",
    )
    study_group.add_argument(
        "--topic",
        default=default.topic,
        help="what layers are named after, if not the cause",
    )
    study_group.add_argument(
        "--strict",
        action="store_true",
        help="stop at a damaged CSV record or malformed state figure",
    )


def _study(options: Options) -> Study:
    return Study(
        options.first_year,
        options.last_year,
        options.cause,
        options.strict,
        options.intent,
        options.topic,
    )


def _get_parameter_defaults(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return key, value
