"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseatlas.llm import quality_rules as rules
from caseatlas.llm.cascade import FilterCascade
from caseatlas.llm.embedding_dedup import group_similar_vectors
from caseatlas.llm.language_id import LanguageModel
from caseatlas.llm.line_dedup import drop_repeated_lines
from caseatlas.llm.near_duplicates import group_near_duplicates
from caseatlas.llm.recipe import pack_for_training, plan_training_mix
from caseatlas.llm.secret_scan import (
    PATTERN_KINDS,
    RandomnessModel,
    find_secrets,
    generate_training_samples,
)
from caseatlas.llm.shingles import ShingleSimilarity
from caseatlas.llm.token_store import TokenStore
from caseatlas.llm.tokenizing import Vocabulary, tokenizer_path
from caseatlas.session import new_workspace
from caseatlas.sources.tables import read_table


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a hash of the deduplicated text."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents linked by at least 90% Jaccard similarity over three-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return group_near_duplicates(docs, ShingleSimilarity(words=3, percent=90))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links (cosine similarity >= 0.9), its group and whether it is kept."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secrets per document as ``kind:start:end``, with counts and a hash of pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    docs = read_table(spark, data_dir, "documents")
    return find_secrets(
        docs, RandomnessModel.train(generate_training_samples(docs))
    ).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and its results on the base and full rule sets."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    measures = {
        "n_words": rules.n_words,
        "word_chars": rules.word_chars,
        "n_symbols": rules.n_symbols,
        "n_dup_lines": rules.n_dup_lines,
        "n_repeat_words": rules.n_repeat_words,
    }
    evaluated = FilterCascade.tuned(docs, rules.STANDARD_RULES).judge(docs, measures)
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < rules.MIN_WORDS) | (
        100 * n_repeat_words > rules.MAX_REPEAT_PERCENT * n_words
    )
    return evaluated.select(
        "doc_id", *measures, base_failed.alias("base_failed"), "kept"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    model = LanguageModel.train(docs.filter(~_is_held_out()))
    return model.predict(
        docs.select("doc_id", _is_held_out().alias("held_out"), "text")
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the training mix, with its source's target."""
    sampled_sizes = plan_training_mix(read_table(spark, data_dir, "documents")).taken()
    return sampled_sizes.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of every document chunk after packing into 2,048-token sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store, then read them back and summarize each one."""
    vocabulary = Vocabulary.load(spark, tokenizer_path("word_bpe_49k.json"), end_id=1)
    store = TokenStore(spark, str(new_workspace(spark)))
    store.write(read_table(spark, data_dir, "documents"), vocabulary)
    stored = store.read(as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2
