"""CLI for the corpus jobs: ``python -m peakwatch.llm <job> <data_dir> [options]``."""

from peakwatch.cli import main
from peakwatch.llm import jobs

COMMANDS = (
    jobs.url_verdicts,
    jobs.document_languages,
    jobs.toxicity_scores,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.document_sketches,
    jobs.benchmark_overlap,
    jobs.pseudonymised_texts,
    jobs.token_files,
    jobs.packed_pieces,
    jobs.document_shards,
    jobs.source_divergence,
    jobs.dataset_manifest,
    jobs.changed_documents,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in COMMANDS})
