"""CLI entry point: ``python -m mizzle.llm JOB --input DIR [--output DIR] [options]``."""

from mizzle import cli
from mizzle.llm import datasets, queries

JOBS = {
    job.__name__: job
    for job in (
        queries.chat_digests,
        queries.quantised_top_k,
        queries.embedding_neighbours,
        queries.personal_data_report,
        queries.near_copy_groups,
        queries.quality_grades,
        queries.document_languages,
        queries.toxicity_scores,
        queries.source_mix,
        queries.packed_pieces,
        datasets.formatted_chats,
        datasets.good_documents,
        datasets.deduplicated_documents,
        datasets.redacted_documents,
        datasets.mixed_documents,
        datasets.training_sequences,
    )
}

if __name__ == "__main__":
    cli.main(jobs=JOBS)
