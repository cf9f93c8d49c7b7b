"""Run a built-in job on a corpus directory and save the result."""

import argparse
import inspect
from collections.abc import Sequence

from meterhouse.catalog import get_module_queries
from meterhouse.llm import queries
from meterhouse.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="meterhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_module_queries(queries).items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument("data_dir", help="the corpus folder")
        job_parser.add_argument("save_to", help="a new Parquet folder for the result")
        for param in list(inspect.signature(job).parameters.values())[2:]:
            arg_type = str if param.default is None else type(param.default)
            job_parser.add_argument(
                f"--{param.name.replace('_', '-')}",
                type=arg_type,
                default=param.default,
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("save_to")
    job(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
