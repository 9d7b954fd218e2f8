"""Run one of the ready-made corpus queries and store its result."""

import argparse
import inspect

from riskloom.llm import queries
from riskloom.session import start_session
from riskloom.sources.tables import write_table

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main() -> None:
    """Run the selected query, write the result to a table of the same name and show the first rows."""
    parser = argparse.ArgumentParser(prog="riskloom.llm", description=__doc__)
    parser.add_argument("input_folder")
    parser.add_argument("output_folder")
    parser.add_argument("query", choices=QUERIES)
    args = parser.parse_args()
    result = QUERIES[args.query](
        start_session(f"riskloom {args.query}"), args.input_folder
    )
    write_table(result, args.output_folder, args.query).show(truncate=40)


if __name__ == "__main__":
    main()
