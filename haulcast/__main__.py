"""Command-line entry point: ``python -m haulcast trip_features --data TABLES --output RESULTS``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from haulcast import plans
from haulcast.plans import stages
from haulcast.session import build_session
from haulcast.sources.versions import publish_table

# Stages read upstream results from the output directory. Only those that ingest files need --data.
STAGES = {
    "load": stages.load_stage,
    "clean": stages.clean_stage,
    "features": stages.feature_stage,
    "train": stages.train_stage,
    "all_stages": stages.run_stages,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``haulcast.plans`` that take ``(spark, data_dir)`` and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            signature = inspect.signature(function)
            required = [
                p.name for p in signature.parameters.values() if p.default is p.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation == "DataFrame"
                and name[0] != "_"
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))


def main(argv: Sequence[str] | None = None) -> None:
    jobs = STAGES | discover_jobs()
    parser = argparse.ArgumentParser(
        prog="haulcast", description="Run a job, or list the jobs if none is named."
    )
    parser.add_argument("job", nargs="?")
    parser.add_argument(
        "--data",
        help="the folder of the Parquet tables, or of the delivered files to load",
    )
    parser.add_argument(
        "--output", help="where to store the result, and whatever else the job keeps"
    )
    parser.add_argument("--model", help="a saved model, for the jobs that score")
    args = parser.parse_args(argv)

    if args.job is None:
        for name, job in jobs.items():
            print(f"{name:<28}{inspect.getdoc(job).splitlines()[0]}")
        return
    if args.job not in jobs:
        parser.error(
            f"there is no job {args.job!r}; run without arguments to list them"
        )
    job = jobs[args.job]
    job_params = inspect.signature(job).parameters
    if args.data is None and {"data_dir", "landing_dir"} & job_params.keys():
        parser.error(f"{args.job} needs --data")
    if args.output is None and args.job in STAGES:
        parser.error(f"{args.job} needs --output")
    if args.model and "model_dir" not in job_params:
        parser.error(f"{args.job} takes no --model")

    paths = dict(
        data_dir=args.data,
        landing_dir=args.data,
        output_dir=args.output,
        model_dir=args.model,
    )
    result = job(
        build_session(),
        **{name: path for name, path in paths.items() if name in job_params},
    )
    if args.output:
        result = publish_table(result, f"{args.output}/results/{args.job}")
    result.show()


if __name__ == "__main__":
    main()
