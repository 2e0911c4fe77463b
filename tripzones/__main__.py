"""Command line: run a job over a dataset root.

    python -m tripzones main <root>                 print the first 100 daily heat map rows
    python -m tripzones run <job> <root> [<out>]    run a job; show it, or write it as Parquet to <out>
    python -m tripzones list                        list the jobs
"""

from __future__ import annotations

import inspect
import sys

from tripzones.plans import jobs
from tripzones.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "root"]
    )


def main(argv: list[str]) -> int:
    if not argv or argv[0] in {"-h", "--help"}:
        print(__doc__)
        return 0
    if argv[0] == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if argv[0] == "main" and len(argv) == 2:
        jobs.print_main_preview(spark, argv[1])
        return 0
    if argv[0] == "run" and len(argv) in (3, 4):
        name, root = argv[1], argv[2]
        if name not in job_names():
            print(f"unknown job {name!r}; see 'list'", file=sys.stderr)
            return 2
        df = getattr(jobs, name)(spark, root)
        if len(argv) == 4:
            df.write.parquet(argv[3])
        else:
            df.show(100, truncate=False)
        return 0
    print(__doc__, file=sys.stderr)
    return 2


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
