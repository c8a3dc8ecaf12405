"""Run a job from the command line, e.g. under spark-submit.

    python -m visitlens clicks.relevant_domains_report /data/tables output=/data/report
    python -m visitlens shop.hourly_sales_metrics /data/tables save=/data/hourly

The first argument names a job in ``visitlens.plans`` (``module.function``), the second
the folder holding the input tables; further ``key=value`` pairs are passed to the job
(whole numbers become integers). ``save=<path>`` writes the job's result as Parquet;
without it the first rows are printed.
"""

from __future__ import annotations

import importlib
import sys

from visitlens.session import build_session


def _value(text: str):
    return int(text) if text.lstrip("-").isdigit() else text


def main(argv: list[str]) -> int:
    if len(argv) < 2:
        print(__doc__)
        return 2
    module_name, _, function_name = argv[0].rpartition(".")
    job = getattr(importlib.import_module(f"visitlens.plans.{module_name}"), function_name)
    options = dict(arg.split("=", 1) for arg in argv[2:])
    save = options.pop("save", None)
    spark = build_session(f"visitlens-{function_name}")
    result = job(spark, argv[1], **{k: _value(v) for k, v in options.items()})
    if save:
        result.write.mode("errorifexists").parquet(save)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
