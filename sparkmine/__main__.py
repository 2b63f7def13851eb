"""Command line: ``spark-submit sparkmine/__main__.py word-count INPUT OUTPUT``, or any job over a folder of tables."""

from __future__ import annotations

import argparse
import json

from sparkmine.plans import (cluster_jobs, evaluation_jobs, graph_jobs, neural_jobs, rec_jobs, search_jobs, set_jobs,
                             stream_jobs, text_jobs)
from sparkmine.session import build_session

MODULES = (text_jobs, search_jobs, set_jobs, graph_jobs, cluster_jobs, rec_jobs, evaluation_jobs, neural_jobs, stream_jobs)


def find_job(name: str):
    """The job function of that name."""
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and job.__module__ == module.__name__ and not name.startswith(("_", "run_")):
            return job
    raise SystemExit(f"no job is named {name}")


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sparkmine")
    commands = parser.add_subparsers(dest="command", required=True)
    count = commands.add_parser("word-count", help="count the tokens of text files into a sorted word<TAB>count report")
    count.add_argument("input")
    count.add_argument("output")
    count.add_argument("--strip-punctuation", action="store_true")
    run = commands.add_parser("run", help="run a job over a folder of tables and write its result as Parquet")
    run.add_argument("job", help="for example pagerank_job")
    run.add_argument("tables")
    run.add_argument("output")
    run.add_argument("--set", action="append", default=[], metavar="NAME=JSON", help="a parameter of the job, for example k=20")
    options = parser.parse_args(args)
    if options.command == "word-count":
        text_jobs.run_word_count_job(build_session(), options.input, options.output, options.strip_punctuation)
        return
    job = find_job(options.job)
    settings = {name: json.loads(value) for name, value in (pair.split("=", 1) for pair in options.set)}
    job(build_session(), options.tables, **settings).write.parquet(options.output)


if __name__ == "__main__":
    main()
