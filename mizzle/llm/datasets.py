"""Jobs that produce prepared datasets. See ``queries`` for the jobs that report on them.

All outputs except the chats and training sequences have the same columns as ``documents``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.llm.chat import format_conversations
from mizzle.llm.mixing import MixConfig, Weights, plan_mix
from mizzle.llm.near_duplicates import drop_near_duplicates
from mizzle.llm.packing import assemble_sequences, pack_documents
from mizzle.llm.pii import redact_pii
from mizzle.llm.quality import drop_low_quality, fit_quality_model
from mizzle.llm.queries import cycled_weights, labels_to_ratings, read_corpus_table
from mizzle.llm.sampling import SampleBound
from mizzle.llm.shingles import SimilarityConfig


def formatted_chats(
    spark: SparkSession,
    data_dir: str,
    *,
    learn_turn_end: bool = False,
    max_turns: int = 128,
) -> DataFrame:
    """Format all conversations as ChatML, with turn spans and a loss mask."""
    turns = read_corpus_table(spark, data_dir, "conversations")
    return format_conversations(
        turns, learn_turn_end=learn_turn_end, max_turns=max_turns
    )


def good_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    min_grade: float = 1,
    min_probability: float = 0.5,
    bound: SampleBound = SampleBound(),
) -> DataFrame:
    """Keep documents predicted to meet ``min_grade``: 1 is any prose, 2 is non-toxic prose."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings = labels_to_ratings(read_corpus_table(spark, data_dir, "labels"))
    model = fit_quality_model(docs, ratings, bound)
    return drop_low_quality(docs, model, min_grade, min_probability)


def deduplicated_documents(
    spark: SparkSession, data_dir: str, *, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group."""
    return drop_near_duplicates(read_corpus_table(spark, data_dir, "documents"), rule)


def redacted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in every document with placeholder tags."""
    return recompute_char_counts(
        redact_pii(read_corpus_table(spark, data_dir, "documents"))
    )


def mixed_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[str] = (),
    rule: MixConfig = MixConfig(),
) -> DataFrame:
    """Downsample and upsample documents to match source weights such as ``web=6 books=3``.

    Unlisted sources are excluded. If no weights are given, they cycle through 5, 2 and 1.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, parse_weights(weights) or cycled_weights, rule).apply(docs)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_path: str | None = None,
    sequence_length: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
) -> DataFrame:
    """Pack all documents into rows of ``input_ids``, with each document's start offset."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = pack_documents(
        docs, vocabulary_path, sequence_length=sequence_length, end_id=end_id
    )
    return assemble_sequences(chunks, sequence_length, pad_id)


def recompute_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text``. Rows with null text keep their existing count."""
    return docs.withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def parse_weights(entries: Sequence[str]) -> Weights:
    """The weights that entries of the form ``source=weight`` give."""
    if not all("=" in entry for entry in entries):
        raise ValueError("write each weight as source=weight")
    pairs = [entry.rsplit("=", 1) for entry in entries]
    return {source: float(weight) for source, weight in pairs}
