"""Run one corpus query on a data folder and write its result as Parquet."""

from argparse import ArgumentParser
from collections.abc import Sequence

from portal_uptake.llm.queries import QUERIES
from portal_uptake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    queries = {query.__name__: query for query in QUERIES}
    parser = ArgumentParser(prog="python -m portal_uptake.llm", description=__doc__)
    parser.add_argument("query", choices=queries)
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet and, for benchmark_leaks, benchmark.parquet",
    )
    parser.add_argument("output", help="a folder that does not exist yet")
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    args = parser.parse_args(argv)
    queries[args.query](build_session(args.master), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
