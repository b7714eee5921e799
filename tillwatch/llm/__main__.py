"""Run one corpus job: ``python -m tillwatch.llm JOB DATA_DIR OUTPUT_DIR``."""

import argparse
import inspect
from collections.abc import Sequence

from tillwatch.llm import jobs
from tillwatch.session import build_session
from tillwatch.sources.tables import write_parquet


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to a Parquet table of the same name, and show the first rows."""
    parser = argparse.ArgumentParser(
        "tillwatch.llm", description="Corpus preparation on Spark."
    )
    parser.add_argument("job", choices=jobs.__all__)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    output_dir = args.output_dir
    kwargs = (
        {"output_dir": output_dir}
        if "output_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(build_session(), args.data_dir, **kwargs)
    write_parquet(result, f"{output_dir}/{args.job}").show()


if __name__ == "__main__":
    main()
