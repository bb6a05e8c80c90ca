"""Command-line entry point for the corpus jobs: ``python -m linepulse.llm JOB INPUT OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from linepulse.llm import arc, queries, warc
from linepulse.session import build_session

_CONVERT_COMMAND = "convert_archives"
_QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_scores,
        queries.similar_documents,
        queries.repeated_bytes,
        queries.repeated_passages,
        queries.benchmark_leaks,
        queries.source_mix,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = {name: inspect.getdoc(query) for name, query in _QUERIES.items()}
    summaries[_CONVERT_COMMAND] = (
        "ARC files as WARC files under OUTPUT/warc, and their damaged parts under OUTPUT/damage."
    )
    parser = argparse.ArgumentParser(
        prog="linepulse.llm",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="\n".join(f"{name:<19}{summary}" for name, summary in summaries.items()),
    )
    parser.add_argument(
        "job", choices=summaries, metavar="job", help="one of those below"
    )
    parser.add_argument("input", help="the folder of Parquet tables, or of ARC files")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session()

    if args.job == _CONVERT_COMMAND:
        records_df = arc.read_arc(spark, args.input)
        warc.write_warc(
            warc.mark_revisits(arc.to_warc(records_df)), f"{args.output}/warc"
        )
        records_df.filter("problem is not null").write.parquet(f"{args.output}/damage")
    else:
        _QUERIES[args.job](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
