import io
import random
import shutil
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from caseatlas.llm.token_file import CorruptTokenFileError, TokenFile, TokenFileWriter
from caseatlas.llm.token_store import TokenStore
from caseatlas.llm.tokenizing import Vocabulary, tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

CONTENT = {-3: [70_000, 1], 5: [1], 2**40: list(range(500))}


def file_bytes() -> bytes:
    stream = io.BytesIO()
    writer = TokenFileWriter(stream, id_bytes=4)
    for doc_id, token_ids in CONTENT.items():
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return stream.getvalue()


def test_standard_zstd_decompressor_reads_file_as_token_stream():
    reader = zstandard.ZstdDecompressor().stream_reader(
        file_bytes(), read_across_frames=True
    )
    assert np.frombuffer(reader.read(), "<u4").tolist() == sum(CONTENT.values(), [])


def test_corruption_is_isolated_to_affected_frame():
    # Deliberately corrupt the last document's frame.
    corrupted = bytearray(file_bytes())
    corrupted[200] ^= 1
    token_file = TokenFile(io.BytesIO(corrupted))
    assert token_file.doc_ids.tolist() == list(CONTENT)
    assert [ids.tolist() for ids in token_file.read(np.array([0, 1]))] == [
        CONTENT[-3],
        CONTENT[5],
    ]
    with pytest.raises(CorruptTokenFileError):
        list(token_file.read(np.array([2])))


@pytest.mark.parametrize("part", [slice(0), slice(-1), slice(1, None)])
def test_truncated_file_is_rejected(part):
    with pytest.raises(CorruptTokenFileError):
        TokenFile(io.BytesIO(file_bytes()[part]))


def test_store_round_trips_documents_in_order_and_supports_lookup_by_id(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(1)
    path = tokenizer_path("word_bpe_49k.json")
    texts = [
        random_text(rng, size) for size in [*range(1, 150), 40_000]
    ] + EDGE_CASE_TEXTS
    doc_ids = [(i - 20) * 300_000 for i in range(len(texts))]
    docs = documents(spark, [*texts, texts[0], "no id"], [*doc_ids, doc_ids[0], None])
    store_dir = tmp_path / "a store, 100%"
    store = TokenStore(spark, str(store_dir))
    vocabulary = Vocabulary.load(spark, path, end_id=1)
    store.write(
        with_conflicting_columns(docs, "file", "start"), vocabulary, file_bytes=3000
    )
    assert store.files().count() > 10
    shutil.copy(
        next(store_dir.glob("*.zst")), store_dir / "tokens_left_by_a_lost_executor.zst"
    )

    tokenizer = Tokenizer.from_file(path)
    tokens = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        for text in texts
    ]
    expected = list(
        zip(doc_ids, accumulate(map(len, tokens), initial=0), map(len, tokens), tokens)
    )
    assert sorted(map(tuple, store.read().collect())) == expected
    requested_ids = [*doc_ids[::7], doc_ids[0], doc_ids[0] - 1, 17, 2**60, None]
    result_df = store.read(documents(spark, [""] * len(requested_ids), requested_ids))
    assert sorted(map(tuple, result_df.collect())) == expected[::7]
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        store.write(docs, vocabulary)
