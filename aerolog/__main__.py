"""Run one job over a folder of feed tables: ``python -m aerolog JOB FOLDER``.

The result is shown (``--show N`` rows, the default) or written with ``--out PATH``
(Parquet unless ``--format csv``). ``--set name=value`` passes a job parameter, such as
``hour=2026/03/04/17``, ``prefix=2026/03/``, ``predicate="speed > 79"`` or ``n=50``. Outputs and checkpoints of jobs that write tables go
under ``spark.checkpoint.dir``, which ``--checkpoint-dir`` sets for a local run.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from aerolog.plans import archive_jobs, feed_jobs, flight_jobs, refresh_jobs, stream_jobs
from aerolog.session import build_session

MODULES = (archive_jobs, feed_jobs, flight_jobs, refresh_jobs, stream_jobs)


def jobs() -> dict:
    """Every job: public functions of the job modules taking ``(spark, root, ...)`` and
    returning a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            sig = inspect.signature(fn)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and list(sig.parameters)[:2] == ["spark", "root"]
                    and sig.return_annotation in ("DataFrame", DataFrame)):
                found[name] = fn
    return found


def job_arguments(fn, settings: list[str]) -> dict:
    """``name=value`` settings as keyword arguments of ``fn``, each converted to the type
    of the parameter's default (text when the default is None)."""
    params = inspect.signature(fn).parameters
    out = {}
    for item in settings:
        name, _, value = item.partition("=")
        if name not in params or name in ("spark", "root"):
            raise SystemExit(f"{fn.__name__} has no parameter {name!r}")
        default = params[name].default
        out[name] = type(default)(value) if isinstance(default, (int, float)) and not isinstance(default, bool) else value
    return out


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    parser = argparse.ArgumentParser(prog="python -m aerolog", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("folder", help="folder holding the feed's <table>.parquet files")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter; may be repeated")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for outputs and checkpoints")
    args = parser.parse_args(argv)
    extra = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else None
    spark = build_session(args.master, f"aerolog-{args.job}", extra)
    fn = available[args.job]
    result = fn(spark, args.folder, **job_arguments(fn, args.set))
    if args.out:
        writer = result.write.mode("errorifexists")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
