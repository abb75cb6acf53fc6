"""Tests for retrying tasks that fail partway through, as happens on executor loss."""

import os
import random
import subprocess
import sys
from pathlib import Path

from pyspark import TaskContext

from caseatlas.llm.packing import chunk_documents, pack
from caseatlas.llm.token_store import TokenStore
from caseatlas.llm.tokenizing import Vocabulary, tokenizer_path
from caseatlas.session import local_session
from tests.compare import sorted_rows
from tests.llm.corpus import documents, random_text


class DyingVocabulary(Vocabulary):
    """Vocabulary that kills its worker if a task's first attempt encounters the sentinel text."""

    def encode(self, texts):
        if TaskContext.get().attemptNumber() == 0 and "die here" in texts.to_pylist():
            os._exit(1)
        return super().encode(texts)


def assert_retry_matches_baseline(work_dir: Path) -> None:
    retry_conf = {
        "spark.master": "local[2,2]",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "20",
    }
    spark = local_session(
        2, {**retry_conf, "spark.checkpoint.dir": str(work_dir / "shared")}
    )
    rng, results = random.Random(1), []
    docs = documents(
        spark, [*(random_text(rng, size) for size in range(100)), "die here"]
    )
    for vocabulary_cls in (Vocabulary, DyingVocabulary):
        vocabulary = vocabulary_cls.load(
            spark, tokenizer_path("byte_bpe_50k.json"), end_id=0
        )
        store = TokenStore(spark, str(work_dir / vocabulary_cls.__name__))
        store.write(docs, vocabulary, file_bytes=2000)
        packed_df = pack(chunk_documents(docs, vocabulary, 64), 64)
        results.append((sorted_rows(store.read(as_bytes=True)), sorted_rows(packed_df)))
    assert len(list(Path(store.path).glob("*.zst"))) > store.files().count()
    assert results[0] == results[1]


def test_worker_crashes_do_not_affect_token_files_or_packing(tmp_path):
    # Run in a subprocess because the maximum number of task attempts is fixed at session startup.
    command = [sys.executable, "-m", "tests.llm.test_retries", tmp_path]
    subprocess.check_call(command, cwd=Path(__file__).parents[2], timeout=600)


if __name__ == "__main__":
    assert_retry_matches_baseline(Path(sys.argv[1]))
