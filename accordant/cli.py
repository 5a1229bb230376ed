"""Command-line interface. Exits with 0 on success, 1 if a dataset fails validation, and 2 on any other error."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from accordant import __version__
from accordant.config import LOG_LEVELS, Config
from accordant.dataflow.storage import new_id, write_table
from accordant.errors import AccordantError
from accordant.operators import profiling
from accordant.operators.validation import validate
from accordant.plans import batch, reports
from accordant.plans.datasets import audit_dataset
from accordant.plans.extension import extend_and_harmonize
from accordant.plans.folder_run import harmonize_folder
from accordant.plans.harmonization import Harmonization
from accordant.queries import inputs
from accordant.queries.catalog import JOBS
from accordant.session import build_session
from accordant.sources import files
from accordant.sources.csv_files import load_csv
from accordant.sources.entities import iso_countries, load_entities
from accordant.streaming import bulletins

log = logging.getLogger(__name__)

_SHARED_OPTIONS = {
    "--config": "JSON file with settings to override",
    "--entities": "entity list in JSON or Parquet; by default the ISO 3166 countries",
}
_BULLETIN_STREAM_CLASSES = {
    "clean": bulletins.CleanBulletins,
    "distinct": bulletins.DistinctBulletins,
    "countries": bulletins.HarmonizedCountries,
    "quality": bulletins.DailyQuality,
    "conflicts": bulletins.ConflictAlerts,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    try:
        spark = spark or build_session(options.master)
        config = batch.load_config(spark, options.config)
        logging.getLogger("accordant").setLevel(options.log_level or config.log_level)
        return options.command(spark, config, options)
    except AccordantError as error:
        log.error("%s", error)
    except Exception:
        # An uncaught exception would exit with 1, which a scheduler would interpret as a validation failure.
        log.exception("The command crashed")
    return batch.EXIT_BAD_INPUT


def _harmonize(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    """Merge CSV sources into one dataset, with lineage, conflicts and reports."""
    run, exit_code = batch.run_files(
        _get_entities(spark, options),
        options.inputs,
        options.out,
        options.names,
        config,
    )
    if options.chart:
        run.write_chart()
    print(files.read_text(spark, f"{run.folder}/{reports.RECAP}"))
    return exit_code


def _folder(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    """Merge any number of CSV files in a folder, each with its own encoding, delimiter and header."""
    _, status = harmonize_folder(
        _get_entities(spark, options), options.input, options.out, config
    )
    print(
        f"{files.read_text(spark, f'{options.out}/{reports.CHECK_REPORT}')}\nValidation: {status}"
    )
    return batch.exit_code(status)


def _extend(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    """Add accent-free spellings and safe corrections to the entity list, then use it to merge CSV sources."""
    sources = batch.load_sources(spark, options.inputs)
    dataset = extend_and_harmonize(
        sources, options.out, _get_entities(spark, options), config
    )
    dataset.filter("gained_rows > 0").show()
    return batch.EXIT_PASSED


def _audit(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    """Run the validation checks on an existing dataset."""
    if options.csv:
        checks = validate(load_csv(spark, options.csv).rows, config=config)
    elif options.out:
        checks = validate(batch.current_table(spark, options.out).read(), config=config)
    else:
        checks = audit_dataset(
            inputs.stored_rows(spark, options.data), options.dataset, config
        )
    results = checks.collect()
    status = results[0].validation_status
    print(f"{reports.check_table(results)}\n\nValidation: {status}")
    return batch.exit_code(status)


def _profile(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    """Profile a raw CSV source and score its data quality."""
    source = load_csv(spark, options.input, row_limit=options.rows)
    profile_df = profiling.profile_table(source.rows.drop(source.order_column))
    scores = Harmonization(
        [source], _get_entities(spark, options), config
    ).source_scores()
    summary = profiling.with_issues(scores).first()
    print(reports.markdown_table(profile_df.columns, sorted(profile_df.collect())))
    print(
        f"\n{summary.row_count} rows, quality score {summary.score}",
        *summary.issues,
        sep="\n- ",
    )
    return batch.EXIT_PASSED


def _job(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    """Run a built-in job on the tables in a data folder."""
    job = JOBS[options.name]
    writes_outputs = options.out and "output" in inspect.signature(job).parameters
    result = (
        job(spark, options.data, f"{options.out}/outputs")
        if writes_outputs
        else job(spark, options.data)
    )
    if options.out:
        path = f"{options.out}/result-{new_id()}"
        result = write_table(result, path)
        log.info("The result is in %s", path)
    result.show()
    return batch.EXIT_PASSED


def _describe_jobs() -> str:
    lines = []
    for module, jobs in groupby(JOBS.values(), inspect.getmodule):
        lines += [
            "",
            module.__doc__.splitlines()[0],
            *[f"  {job.__name__:28} {job.__doc__}" for job in jobs],
        ]
    return "\n".join(lines)


def _stream(spark: SparkSession, config: Config, options: argparse.Namespace) -> int:
    """Process the bulletins that have arrived in a folder since the last run."""
    job = _BULLETIN_STREAM_CLASSES[options.name](
        _get_entities(spark, options), options.out, options.inbox, config
    )
    job.start(options.every).awaitTermination()
    return batch.EXIT_PASSED


def _get_entities(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return (
        load_entities(spark, options.entities)
        if options.entities
        else iso_countries(spark)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="accordant", description=__doc__)
    parser.add_argument(
        "--version", action="version", version=f"%(prog)s {__version__}"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    parser.add_argument("--log-level", choices=LOG_LEVELS)
    parser.set_defaults(config=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, *shared_options: str, **parser_kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **parser_kwargs
        )
        subparser.set_defaults(command=handler)
        for option in shared_options:
            subparser.add_argument(option, help=_SHARED_OPTIONS[option])
        return subparser

    harmonize = add_command("harmonize", _harmonize, "--config", "--entities")
    harmonize.add_argument(
        "inputs", nargs="+", help="CSV files or folders, highest priority first"
    )
    harmonize.add_argument(
        "--out", required=True, help="folder in which each run gets a folder of its own"
    )
    harmonize.add_argument(
        "--names",
        nargs="+",
        default=(),
        help="one name per input, for lineage and reports",
    )
    harmonize.add_argument(
        "--chart", action="store_true", help="also write the data of the summary chart"
    )

    folder = add_command("folder", _folder, "--config", "--entities")
    folder.add_argument(
        "input",
        help="a folder of CSV files, which take priority in the order of their names",
    )
    folder.add_argument(
        "--out", required=True, help="new folder for the dataset and the reports"
    )

    extend = add_command("extend", _extend, "--config", "--entities")
    extend.add_argument(
        "inputs", nargs="+", help="CSV files or folders, highest priority first"
    )
    extend.add_argument(
        "--out",
        required=True,
        help="new folder for the entity list, its additions and the dataset",
    )

    audit = add_command("audit", _audit, "--config")
    audit_input = audit.add_mutually_exclusive_group(required=True)
    audit_input.add_argument("--csv", help="a CSV file or folder")
    audit_input.add_argument("--out", help="the latest run in this output folder")
    audit_input.add_argument(
        "--data", help="the latest saved dataset in this data folder"
    )
    audit.add_argument(
        "--dataset", type=int, help="with --data: this dataset instead of the latest"
    )

    profile = add_command("profile", _profile, "--config", "--entities")
    profile.add_argument("input", help="a CSV file or folder")
    profile.add_argument("--rows", type=int, help="describe only the first rows")

    job = add_command(
        "job",
        _job,
        epilog=_describe_jobs(),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job.add_argument("name", choices=JOBS, metavar="name", help="one of the jobs below")
    job.add_argument("--data", required=True, help="folder with the Parquet tables")
    job.add_argument(
        "--out", help="folder for the result and for whatever else the job writes"
    )

    stream = add_command("stream", _stream, "--config", "--entities")
    stream.add_argument("name", choices=_BULLETIN_STREAM_CLASSES)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder in which Parquet files of bulletins arrive",
    )
    stream.add_argument(
        "--out", required=True, help="folder for the checkpoint and the tables"
    )
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    return parser
