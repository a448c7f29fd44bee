"""Run one job: ``python -m carepipe JOB TABLES_DIR OUTPUT_DIR`` writes its result as Parquet."""

from __future__ import annotations

import sys


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__)
        return 2
    name, tables_dir, output_dir = argv
    from carepipe.catalog import JOBS
    from carepipe.session import build_session

    spark = build_session()
    JOBS[name][0](spark, tables_dir).write.mode("overwrite").parquet(output_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
