"""Runs a corpus job from the command line: ``python -m tastemill.llm JOB DATA``."""

from collections.abc import Sequence

from tastemill import cli
from tastemill.catalog import jobs_in
from tastemill.llm import jobs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named job and print the first rows of its result."""
    commands = {name: [job] for name, job in jobs_in(jobs).items()}
    cli.run(
        cli.build_command_parser(
            commands, "tastemill.llm", "Text corpora for language models on Spark."
        ),
        argv,
    )


if __name__ == "__main__":
    main()
