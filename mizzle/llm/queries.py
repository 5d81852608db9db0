"""Jobs that apply each operator to a directory of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``conversations`` (conv_id, turn, role, text) and ``embeddings`` (vec_id, embedding).
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle.llm.chat import format_conversations
from mizzle.llm.chat_audit import compute_conversation_digests
from mizzle.llm.collision_hashing import HashingConfig, approximate_neighbours
from mizzle.llm.language import fit_language_model, identify_languages
from mizzle.llm.mixing import MixConfig, Source, Weights, plan_mix, word_count
from mizzle.llm.mtree import exact_top_k
from mizzle.llm.near_duplicates import find_near_duplicate_groups
from mizzle.llm.packing import pack_documents
from mizzle.llm.pii import BASE_KINDS, find_pii
from mizzle.llm.quality import fit_quality_model, grade_documents
from mizzle.llm.sampling import SampleBound
from mizzle.llm.shingles import SimilarityConfig
from mizzle.llm.toxicity import fit_toxicity_model, score_toxicity
from mizzle.llm.vector_search import is_finite
from mizzle.sources.folders import materialize

SOURCE_WEIGHTS = (5, 2, 1)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% test split held out from all model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def labels_to_ratings(labels: DataFrame) -> DataFrame:
    """Convert labels to grades: 0 for low-quality text, 1 for toxic prose, 2 for other prose."""
    prose_grade = F.when(F.col("toxic") > 0, 1).otherwise(2)
    grade = F.when(F.col("quality") > 0, prose_grade).when(F.col("quality") <= 0, 0)
    return labels.select("doc_id", grade.alias("grade"))


def cycled_weights(sources: Sequence[Source]) -> Weights:
    """Assign ``SOURCE_WEIGHTS`` to sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML, then parse the output and compute its digests."""
    return compute_conversation_digests(format_conversations(turns))


def chat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute digests of each conversation's turns and loss masks after a ChatML round trip."""
    return compute_chat_digests(read_corpus_table(spark, data_dir, "conversations"))


def quantised_top_k(
    spark: SparkSession, data_dir: str, *, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Run exact top-k inner product search on embeddings quantised as ``floor(256 * x)``."""
    finite_df = read_corpus_table(spark, data_dir, "embeddings").filter(
        is_finite(F.col("embedding"))
    )
    quantised = F.transform(
        "embedding", lambda component: F.floor(component.cast("double") * 256)
    )
    vectors = finite_df.withColumn("embedding", quantised)
    return exact_top_k(vectors, _select_query_vectors(vectors, query_every), k)


def embedding_neighbours(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 20,
    query_every: int = 20,
    hashing: HashingConfig = HashingConfig(),
) -> DataFrame:
    """Run approximate top-k inner product search on embeddings using hash collision counting."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return approximate_neighbours(
        vectors, _select_query_vectors(vectors, query_every), k, hashing=hashing
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest for the base kinds."""
    pii_df = find_pii(read_corpus_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return pii_df.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_copy_groups(
    spark: SparkSession, data_dir: str, *, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicate documents and mark the first in each group as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, rule).drop("n_rows")


def quality_grades(
    spark: SparkSession, data_dir: str, *, bound: SampleBound = SampleBound()
) -> DataFrame:
    """Grade documents from 0 (low quality) to 2 (clean prose); set ``keep`` if likely above 0."""
    docs = read_corpus_table(spark, data_dir, "documents")
    ratings = labels_to_ratings(
        read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    graded_df = grade_documents(docs, fit_quality_model(docs, ratings, bound))
    return _select_document_columns(
        graded_df, "expected_grade", "tail_probability", "keep"
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    *,
    vocabulary_path: str | None = None,
    sequence_length: int = 2048,
) -> DataFrame:
    """Pack all documents into sequences and return each chunk with a checksum of its token IDs."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks_df = pack_documents(docs, vocabulary_path, sequence_length=sequence_length)
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = "doc_tokens", "sequence_id", "offset"
    return chunks_df.select("doc_id", "start", "length", checksum, *position_cols)


def source_mix(
    spark: SparkSession, data_dir: str, *, rule: MixConfig = MixConfig()
) -> DataFrame:
    """Mix sources with round-robin weights 5, 2 and 1, and report words sampled per document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes_df = materialize(
        docs.select("doc_id", "source", word_count().alias("size"))
    )
    plan = plan_mix(doc_sizes_df, cycled_weights, rule, F.col("size"))
    sources_df = F.broadcast(plan.sources.withColumnRenamed("source", "planned"))
    mixed_df = plan.with_copies(doc_sizes_df).join(
        sources_df, F.col("source").eqNullSafe(F.col("planned"))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(
    spark: SparkSession, data_dir: str, *, bound: SampleBound = SampleBound()
) -> DataFrame:
    """Predict the language of every document from its text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(~is_held_out()), bound)
    return _select_document_columns(
        identify_languages(docs, model), "lang_pred", "score", "bits_per_byte"
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, bound: SampleBound = SampleBound()
) -> DataFrame:
    """Score every document for toxicity and flag those with a probability of at least 0.3."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored_df = score_toxicity(docs, fit_toxicity_model(docs, labels, bound))
    return _select_document_columns(scored_df, "score", "predicted")


def _select_query_vectors(vectors: DataFrame, query_every: int) -> DataFrame:
    queries_df = vectors.filter(F.col("vec_id") % query_every == 0)
    return queries_df.select(F.col("vec_id").alias("query_id"), "embedding")


def _select_document_columns(docs: DataFrame, *columns: str) -> DataFrame:
    return docs.select("doc_id", is_held_out().alias("held_out"), *columns)
