import io
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tests.llm.corpus import EDGE_CASE_DOCS, create_documents_df, generate_text
from tests.support import assert_same_rows, rows
from tillbook.errors import ConfigurationError, UnreadableInputError
from tillbook.llm.queries import END_ID, FILE_VOCABULARY, PACKING_VOCABULARY
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.token_shard import ShardReader, ShardWriter
from tillbook.llm.tokens import TOKEN_ID_DTYPE, Vocabulary


@pytest.fixture(scope="module")
def vocabulary(spark):
    return Vocabulary.load(spark, FILE_VOCABULARY, END_ID)


def build_shard(token_id_lists):
    stream = io.BytesIO()
    writer = ShardWriter(stream, 4)
    for doc_id, token_ids in enumerate(token_id_lists):
        writer.add(doc_id, np.array(token_ids))
    writer.finish()
    return bytearray(stream.getvalue())


@pytest.mark.parametrize("name", [FILE_VOCABULARY, PACKING_VOCABULARY])
def test_per_word_encoding_matches_full_text_encoding(spark, plain_ids, name):
    rng = Random(0)
    fragments = [*" \n\t\r'sA1.,\"é\x1c\x7f\u0085 \u0301 \u3000\ufeff"]
    fragments += [" ", "<|endoftext|>", "Σ"]
    texts = ["".join(rng.choices(fragments, k=i % 14)) for i in range(5000)]
    [(_, token_ids, offsets)] = Vocabulary.load(spark, name, END_ID).encode(
        pa.array(texts)
    )
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == plain_ids(
        name, texts
    )


def test_token_files_round_trip_in_id_order_and_support_id_lookup(
    spark, vocabulary, plain_ids, tmp_path
):
    docs = [*((7 * i % 100, generate_text(i, i)) for i in range(100)), *EDGE_CASE_DOCS]
    output_dir = f"{tmp_path}/token files"
    assert (
        write_token_files(
            create_documents_df(spark, docs), vocabulary, output_dir, 500
        ).count()
        > 16
    )
    actual = rows(read_token_files(spark, output_dir).orderBy("start"))

    encoded = plain_ids(FILE_VOCABULARY, [text for _, text in docs])
    expected = [
        (doc[0], np.array(token_ids, TOKEN_ID_DTYPE).tobytes())
        for doc, token_ids in zip(docs, encoded)
    ]
    doc_ids, starts, contents = zip(*actual)
    assert_same_rows(zip(doc_ids, contents), expected)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [
        0,
        *accumulate(len(content) // 4 for content in contents[:-1]),
    ]

    requested_ids = {3, 4, 77, 905, 123_456}
    expected_subset = [row for row in actual if row[0] in requested_ids]
    assert_same_rows(
        read_token_files(spark, output_dir, requested_ids), expected_subset
    )


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    write_token_files(create_documents_df(spark, []), vocabulary, str(tmp_path))
    assert rows(read_token_files(spark, str(tmp_path))) == []
    with pytest.raises(ConfigurationError):
        write_token_files(create_documents_df(spark, []), vocabulary, str(tmp_path))


def test_standard_zstd_reader_decompresses_shard_to_token_ids():
    stream = io.BytesIO(build_shard([[1, 2], [70_000]]))
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(stream, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(content, "<u4").tolist() == [1, 2, 70_000]


def test_corruption_is_detected_and_other_documents_remain_readable():
    # The first frame is corrupted on purpose.
    shard_bytes = build_shard([[1, 2, 3], [4, 5]])
    shard_bytes[12] ^= 1
    reader = ShardReader(pa.BufferReader(shard_bytes), "damaged")
    assert reader.read(1, 2)[0].tolist() == [4, 5]
    with pytest.raises(UnreadableInputError):
        reader.read(0, 1)
    with pytest.raises(UnreadableInputError):
        ShardReader(pa.BufferReader(shard_bytes[:-1]), "cut off")
