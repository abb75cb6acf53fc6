"""Default mixing and packing settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame

from caseatlas.llm.mixing import (
    MixPlan,
    assign_cyclic_weights,
    plan_mix,
    compute_document_sizes,
)
from caseatlas.llm.packing import chunk_documents, pack
from caseatlas.llm.tokenizing import Vocabulary, tokenizer_path


def plan_training_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, with cyclic source weights 3, 1, 2 and at most two epochs."""
    sizes = compute_document_sizes(docs)
    return plan_mix(
        sizes, assign_cyclic_weights(sizes, (3, 1, 2)), budget=1.5, max_epochs=2
    )


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents with byte-level BPE (end token 0) and pack the chunks into sequences."""
    path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack(
        chunk_documents(docs, Vocabulary.load(docs.sparkSession, path, end_id=0))
    )
