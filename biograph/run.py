"""Runs one job over a folder of raw tables and writes its result as Parquet.

    spark-submit biograph/run.py candidates.all_treatment_candidates /data/tables /data/out/candidates
    python -m biograph.run --local stats.graph_counts /data/tables /tmp/graph-counts
    python -m biograph.run --local --param disease_id=DOID:1 profiles.disease_profile /data/tables /tmp/profile

A job is named ``module.function`` after its place in ``biograph.plans``. Under
spark-submit the session takes its master and resources from the submit
command; ``--local`` starts a local session instead. The library's recommended
settings are applied either way. An existing output folder is an error unless
``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from biograph.session import RECOMMENDED_CONF, build_session


def find_job(name: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function ``biograph.plans.<module>.<function>`` for ``module.function``."""
    module, _, function = name.partition(".")
    if not module or not function or not module.isidentifier() or not function.isidentifier():
        raise ValueError(f"job names look like 'candidates.all_treatment_candidates', not {name!r}")
    try:
        job = getattr(importlib.import_module(f"biograph.plans.{module}"), function)
    except (ModuleNotFoundError, AttributeError) as err:
        raise ValueError(f"no job {name!r} in biograph.plans") from err
    if not callable(job) or function.startswith("_"):
        raise ValueError(f"{name!r} is not a job")
    return job


def cluster_session(app_name: str) -> SparkSession:
    """A session whose master comes from spark-submit, with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def job_parameters(job: Callable[..., DataFrame], given: list[str]) -> dict[str, str | int | float]:
    """``name=value`` texts as the job's own parameters, each of its default's type."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    found: dict[str, str | int | float] = {}
    for text in given:
        name, equals, value = text.partition("=")
        if not equals or name not in known:
            raise ValueError(f"expected name=value with a name among {sorted(known)}, not {text!r}")
        default = known[name].default
        found[name] = type(default)(value) if isinstance(default, (int, float)) else value
    return found


def run(spark: SparkSession, job_name: str, base_dir: str, out_path: str, overwrite: bool = False,
        parameters: list[str] | None = None) -> None:
    """Runs the named job on ``base_dir`` and writes its rows to ``out_path``."""
    job = find_job(job_name)
    result = job(spark, base_dir, **job_parameters(job, parameters or []))
    if not isinstance(result, DataFrame):
        raise ValueError(f"{job_name!r} is not a job: it returns no DataFrame")
    result.write.mode("overwrite" if overwrite else "errorifexists").parquet(out_path)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one biograph job and write its result as Parquet.")
    parser.add_argument("job", help="module.function in biograph.plans, e.g. candidates.candidate_sweep")
    parser.add_argument("base_dir", help="folder holding kg_nodes.parquet, kg_edges.parquet, ...")
    parser.add_argument("out_path", help="output folder for the Parquet result")
    parser.add_argument("--overwrite", action="store_true", help="replace an existing output folder")
    parser.add_argument("--local", action="store_true", help="start a local session on all cores")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, e.g. disease_id=DOID:1 (repeatable)")
    args = parser.parse_args(argv)
    job_parameters(find_job(args.job), args.param)  # an unknown name fails before a session starts
    spark = build_session(app_name=f"biograph {args.job}") if args.local else cluster_session(f"biograph {args.job}")
    run(spark, args.job, args.base_dir, args.out_path, args.overwrite, args.param)


if __name__ == "__main__":
    main()
