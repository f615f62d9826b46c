"""CLI entry point for the corpus jobs: `python -m askloom.llm <job> --data <folder> --output <folder>`."""

from askloom.cli import main
from askloom.llm import jobs

COMMANDS = (
    jobs.fertility_verdicts,
    jobs.quality_scores,
    jobs.language_predictions,
    jobs.simhash_groups,
    jobs.minhash_groups,
    jobs.repeat_removals,
    jobs.benchmark_leaks,
    jobs.piece_digests,
    jobs.infill_digests,
    jobs.embedding_codes,
    jobs.page_captures,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in COMMANDS})
