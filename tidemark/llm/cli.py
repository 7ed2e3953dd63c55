"""Command-line interface for the corpus operators, with one subcommand per operator."""

from __future__ import annotations

from collections.abc import Sequence

from tidemark import cli
from tidemark.llm import queries

JOBS = (
    queries.fertility_verdicts,
    queries.quality_scores,
    queries.predicted_languages,
    queries.simhash_groups,
    queries.repeated_bytes,
    queries.benchmark_overlaps,
    queries.personal_data_spans,
    queries.formatted_conversations,
    queries.sampled_pieces,
    queries.stored_token_ids,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    jobs_by_name = {job.__name__.replace("_", "-"): job for job in JOBS}
    return cli.main(
        argv, cli.build_parser(jobs_by_name, "tidemark.llm", "Text corpora on Spark.")
    )
