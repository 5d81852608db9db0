"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the corpus table directory. Results are written to Parquet and read by the next stage.

No stage truncates long texts, and empty input produces empty output. Extra columns, regardless of
name, pass through every stage except the last, which ignores them.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mizzle import cli
from mizzle.llm.datasets import recompute_char_counts
from mizzle.llm.mixing import plan_mix
from mizzle.llm.near_duplicates import drop_near_duplicates
from mizzle.llm.packing import pack_documents
from mizzle.llm.pii import redact_pii
from mizzle.llm.quality import drop_low_quality, fit_quality_model
from mizzle.llm.queries import cycled_weights, labels_to_ratings, read_corpus_table
from mizzle.sources.folders import resolve_output_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality model on labelled documents and drop documents with P(low quality) > 0.5.

    Null text is scored as empty, and identical texts get the same result. Nothing is dropped if
    the labels contain fewer than two distinct ratings.
    """
    ratings = labels_to_ratings(read_corpus_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, fit_quality_model(docs, ratings))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each group of near-duplicates.

    Among rows sharing an id, one with the longest text is kept. Rows with no words or no id are
    all kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute ``n_chars``.

    All rows are kept, including duplicates. Null text stays null and keeps its ``n_chars``.
    """
    return recompute_char_counts(redact_pii(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match source weights that cycle through 5, 2 and 1.

    Upsampled rows keep their id. The null source sorts last, and null or empty text has zero
    weight. Within a source, rows with the same id, including null, are sampled equally often.
    """
    return plan_mix(docs, cycled_weights).apply(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into full sequences, returning segments with ids and checksums.

    Null or empty text yields only the end token. Rows with the same id, including null, are
    distinguished by ``copy``.
    """
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed segments.

    Each stage writes to a directory named after it. Rerunning with the same ``output_dir`` resumes
    after the last completed stage.
    """
    output = resolve_output_folder(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not (output / name).exists():
            with output.publishing(name) as staging_dir:
                stage(spark, docs, sf_dir).write.mode("append").parquet(
                    staging_dir.path
                )
        docs = spark.read.parquet((output / name).path)
    return docs


if __name__ == "__main__":
    cli.main(jobs={"run": run})
