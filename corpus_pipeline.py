"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last return the document columns. Every stage ignores extra columns, processes texts without
truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.llm.language_id import LanguageModel
from caseatlas.llm.line_dedup import drop_repeated_lines
from caseatlas.llm.near_duplicates import drop_near_duplicates
from caseatlas.llm.recipe import pack_for_training, plan_training_mix
from caseatlas.session import materialize
from caseatlas.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the labelled languages.

    Null and empty texts are dropped. Predictions use only the text, so duplicates get the same
    result and nulls in other columns are preserved. If no row has a ``lang``, only texts without
    letters are dropped.
    """
    return (
        LanguageModel.train(docs).predict(docs).filter("NOT rejected").select(COLUMNS)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across documents, and drop documents left blank as a result.

    A repeated line is kept in the document with the highest id, and ``n_chars`` is recomputed. Null
    texts become empty strings. Duplicate rows count as one document, and rows with a null id keep
    all their lines.
    """
    cleaned = drop_repeated_lines(docs.select(COLUMNS))
    became_blank = (F.col("n_dropped") > 0) & ~F.col("text").rlike(r"\S")
    with_lengths = cleaned.withColumn("n_chars", F.length("text").cast("long"))
    return with_lengths.filter(~became_blank).select(COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Documents are linked if they share 80% of their five-word shingles. Texts without words and rows
    with a null id never match and are always kept. Duplicate rows are kept or dropped together.
    """
    return drop_near_duplicates(docs.select(COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the training mix, emitting zero, one or two rows for each.

    A null source is treated as its own source. Texts without words and rows with a null id are
    excluded. Duplicate rows count as one document, and ties are broken by id.
    """
    return plan_training_mix(docs).apply(docs.select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document chunks into sequences of at most 2,048 tokens.

    Duplicate rows and rows with a null id are packed too. A null or empty text yields a single
    end-of-text token.
    """
    return pack_for_training(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
