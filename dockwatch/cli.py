"""The command line: ``python -m dockwatch --help``."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from dockwatch import console, plans, reports
from dockwatch.functions.clock import POLL_MINUTES
from dockwatch.ingest.folder import load_folder
from dockwatch.session import build_session
from dockwatch.sources.dataset import read_table
from dockwatch.storage import filesystem
from dockwatch.storage.tables import write_parquet
from dockwatch.streaming.live import LIVE_JOBS
from dockwatch.streaming.rankings import rank_sliding_windows
from dockwatch.streaming.watch import DEFAULT_INTERVAL_SECONDS, Watch


def _get_spark_session() -> SparkSession:
    spark = build_session()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _ranking(args: argparse.Namespace) -> None:
    """Rank stations by run-outs in a folder of feed files."""
    console.print_ranking(
        reports.ranking(_get_spark_session(), args.path, strict=args.strict)
    )


def _counts(args: argparse.Namespace) -> None:
    """Count run-outs per station, unsorted."""
    console.print_rows(
        reports.counts(_get_spark_session(), args.path, strict=args.strict)
    )


def _profile(args: argparse.Namespace) -> None:
    """Show one station's run-outs per weekday and hour."""
    profile = reports.profile(
        _get_spark_session(), args.path, args.station, strict=args.strict
    )
    console.print_rows(profile)


def _episodes(args: argparse.Namespace) -> None:
    """List one station's run-out episodes."""
    console.print_rows(
        reports.episodes(
            _get_spark_session(),
            args.path,
            args.station,
            args.minutes,
            strict=args.strict,
        )
    )


def _load(args: argparse.Namespace) -> None:
    """Load feed files into a traceable history, and count what became of their lines."""
    traced = load_folder(_get_spark_session(), args.path, args.output)
    console.print_rows(traced.groupBy("outcome").count().orderBy("outcome"))


def _create_watch(args: argparse.Namespace, checkpoint: str) -> Watch:
    if args.run_for is not None and args.run_for <= 0:
        raise ValueError("the run time must be positive")
    interval = None if args.once else args.seconds
    return Watch(
        _get_spark_session(),
        args.path,
        checkpoint,
        interval,
        args.files_per_batch,
        args.only,
    )


def _watch(args: argparse.Namespace) -> None:
    """Watch a folder and show the emptiest stations after each batch."""

    def job(watch: Watch) -> StreamingQuery:
        counts = f"{args.state}/counts"
        return rank_sliding_windows(
            watch,
            counts,
            console.print_batch,
            args.window,
            args.slide,
            strict=args.strict,
        )

    _create_watch(args, f"{args.state}/checkpoint").run(job, args.run_for)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job on a live folder, or resume it from its checkpoint."""
    job = LIVE_JOBS[args.job]
    if job.needs and not args.data:
        raise ValueError(
            f"{args.job} needs --data, a dataset folder with the table {job.needs}"
        )
    watch = _create_watch(args, args.checkpoint)
    tables = [read_table(watch.spark, args.data, job.needs)] if job.needs else []
    options = (
        {"strict": args.strict}
        if "strict" in inspect.signature(job.start).parameters
        else {}
    )
    watch.run(
        lambda live: job.start(live, *tables, args.output, **options), args.run_for
    )


def _show(args: argparse.Namespace) -> None:
    """Print what a streaming job has stored so far."""
    spark = _get_spark_session()
    if not filesystem.exists(spark, args.output):
        raise FileNotFoundError(f"nothing has been stored in {args.output}")
    console.print_rows(LIVE_JOBS[args.job].read(spark, args.output))


def _jobs(args: argparse.Namespace) -> None:
    """List the standard jobs."""
    for name, job in plans.catalogue().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a standard job on a dataset folder."""
    job = plans.catalogue()[args.job]
    if args.output and "output" not in inspect.signature(job).parameters:
        raise ValueError(f"{args.job} stores no tables; use --result to keep its rows")
    spark = _get_spark_session()
    if args.result and filesystem.exists(spark, args.result):
        raise FileExistsError(f"{args.result} already exists")
    rows = job(spark, args.data_dir, **({"output": args.output} if args.output else {}))
    if args.result:
        write_parquet(rows, args.result)
    elif not args.output:
        console.print_rows(rows)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="dockwatch", description="Bike-share run-out analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument("path", help="folder or glob of feed files")
    feed.add_argument(
        "--skip-bad-lines",
        dest="strict",
        action="store_false",
        help="skip them instead of failing",
    )

    def command(action, *parents):
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    command(_ranking, feed)
    command(_counts, feed)
    command(_profile, feed).add_argument("station")

    episodes = command(_episodes, feed)
    episodes.add_argument("station")
    episodes.add_argument(
        "--minutes", type=float, default=POLL_MINUTES, help="polling interval"
    )

    load = command(_load)
    load.add_argument("path", help="folder or glob of feed files")
    load.add_argument(
        "output", help="folder of the history; loading into it again is harmless"
    )

    live = argparse.ArgumentParser(add_help=False)
    live.add_argument(
        "--seconds",
        type=float,
        default=DEFAULT_INTERVAL_SECONDS,
        help="time between batches",
    )
    live.add_argument(
        "--once", action="store_true", help="stop when the present files are done"
    )
    live.add_argument(
        "--run-for", type=float, metavar="SECONDS", help="then stop between batches"
    )
    live.add_argument("--files-per-batch", type=int, help="default: all that are new")
    live.add_argument(
        "--only", nargs="+", metavar="FILE", help="admit only these file names"
    )

    watch = command(_watch, feed, live)
    watch.add_argument(
        "state", help="folder for the checkpoint and each batch's counts"
    )
    watch.add_argument("--window", type=int, default=1, help="batches per ranking")
    watch.add_argument("--slide", type=int, default=1, help="batches between rankings")

    named = argparse.ArgumentParser(add_help=False)
    named.add_argument(
        "job", choices=LIVE_JOBS, metavar="job", help=", ".join(LIVE_JOBS)
    )
    stream = command(_stream, named, feed, live)
    stream.add_argument("checkpoint", help="folder for the job's progress")
    stream.add_argument("output", help="folder for the tables that the job keeps")
    stream.add_argument(
        "--data", help="dataset folder with the register or the listing of files"
    )
    command(_show, named).add_argument("output", help="the job's output folder")

    command(_jobs)
    run = command(_run)
    run.add_argument(
        "job", choices=plans.catalogue(), metavar="job", help="see 'dockwatch jobs'"
    )
    run.add_argument("data_dir", help="folder with the Parquet tables")
    run.add_argument(
        "--output", help="folder in which to keep the tables that the job stores"
    )
    run.add_argument(
        "--result", help="new path for the rows as Parquet; with neither they print"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Bad input ends it with a message and exit status 1."""
    args = _parser().parse_args(argv)
    try:
        args.action(args)
    except BrokenPipeError:
        sys.exit(1)
    except (ValueError, OSError, PySparkException) as error:
        sys.exit(f"dockwatch: {error}")
