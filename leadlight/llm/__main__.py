"""Run a corpus query from the command line and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from leadlight.llm import queries
from leadlight.runtime import build_session

QUERIES = (
    queries.url_filters,
    queries.quality_rules,
    queries.quality_classifier,
    queries.toxicity,
    queries.lm_scoring,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.bpe_round_trip,
    queries.best_fit_packing,
    queries.exact_top_k,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(prog="leadlight.llm", description=__doc__)
    subcommands = parser.add_subparsers(metavar="QUERY", required=True)
    for query in QUERIES:
        name = query.__name__.replace("_", "-")
        help_text = query.__doc__.replace("%", "%%")
        subparser = subcommands.add_parser(name, help=help_text)
        subparser.add_argument("--data", required=True, help="folder of input tables")
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    options.query(build_session(), options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
