import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from adfunnel.llm import corpus, queries
from adfunnel.llm.elias_fano import EliasFano
from adfunnel.llm.token_store import TokenFile, read_token_store, write_token_store
from adfunnel.llm.tokenization import Encoder, Encoding, get_vocabulary_path
from adfunnel.llm.words import WordCache
from adfunnel.session import overridden
from tests.llm.samples import EDGE_CASE_TEXTS, documents, nulls_first_key, generate_text

TEXT_FRAGMENTS = [
    *" \n\t\r'.<|>1aZsé語\u00a0\u0085\u2003\u3000\x1c🙂",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


def ids_in(content: bytes, dtype: str = "<u2") -> list[int]:
    return np.frombuffer(content, dtype).tolist()


@pytest.fixture(scope="module")
def encoder():
    return Encoder(corpus.load_encoding(2))


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_splitting_texts_into_words_preserves_token_ids(encoder, plain_ids, texts):
    encoded = encoder(pa.array(texts, pa.string())).to_pylist()
    assert list(map(ids_in, encoded)) == [[*plain_ids(text), 2] for text in texts]


@pytest.mark.parametrize(
    "name, plain_specials",
    [("word_bpe_49k.json", False), (corpus.TOKENIZER_FILE, True)],
)
def test_supports_other_tokenizers_and_32_bit_ids(name, plain_specials):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(name))
    tokenizer.encode_special_tokens = plain_specials
    encoded = Encoder(
        Encoding.from_file(get_vocabulary_path(name), 70_000, plain_specials)
    )(pa.array(EDGE_CASE_TEXTS))
    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        for text in EDGE_CASE_TEXTS
    ]
    assert [ids_in(content, "<u4") for content in encoded.to_pylist()] == expected


def test_full_cache_returns_correct_values_and_keeps_earliest_entries():
    cache_misses = []

    def compute_lengths(words):
        cache_misses.extend(words.to_pylist())
        return pa.array([len(word) for word in words.to_pylist()], pa.int64())

    cache = WordCache(compute_lengths, max_bytes=3)
    for _ in range(2):
        assert cache(pa.array([b"a", b"bb", b"a", b"cccc"])).to_pylist() == [1, 2, 1, 4]
    assert cache_misses == [b"a", b"bb", b"cccc", b"cccc"]


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1), max_size=40).map(sorted))
def test_elias_fano_round_trip(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.decode().tolist() == list(encoded) == values


def test_elias_fano_selects_across_sample_boundaries_in_near_optimal_space():
    values = np.cumsum(np.random.default_rng(0).geometric(1 / 1400, 20_000)) + 2**33
    encoded = EliasFano.encode(values)
    assert all(
        encoded[index] == values[index]
        for index in (0, 255, 256, 257, 511, 512, 12_345, 19_999)
    )
    assert encoded.decode(250, 800).tolist() == values[250:800].tolist()
    assert 8 * len(encoded.to_bytes()) / len(values) < 2.2 + np.log2(
        values[-1] / len(values)
    )
    with pytest.raises(ValueError):
        EliasFano.encode(np.array([2, 1]))


def test_store_round_trips_all_rows_in_doc_id_order(spark, tmp_path, plain_ids):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *((20 + n, generate_text(n, n)) for n in range(200)),
        (300, generate_text("long", 60_000)),
    ]
    rows += [
        (None, "no id"),
        (-(2**63), "least"),
        (2**63 - 1, "greatest"),
        (400, "twice"),
        (400, "twice"),
    ]
    path = str(tmp_path / "with space")
    small_tasks_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, small_tasks_conf):
        write_token_store(
            documents(spark, rows), path, corpus.load_encoding(2), file_bytes=2000
        )
    (tmp_path / "with space" / "part-0000000-00000-lost.tokens").write_bytes(
        b"left by a lost executor"
    )

    stored_rows = sorted(
        read_token_store(spark, path).collect(), key=lambda row: row.start
    )
    rows.sort(key=lambda row: nulls_first_key(row[0]))
    assert [(row.doc_id, ids_in(row.ids, "<u4")) for row in stored_rows] == [
        (doc_id, [*plain_ids(text), 2]) for doc_id, text in rows
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    file_names = pq.read_table(f"{path}/manifest").sort_by("start")["file"].to_pylist()
    assert len(file_names) > 8
    with TokenFile.open(f"{path}/{file_names[0]}") as token_file:
        assert token_file.id_bytes == 2
        assert [token_ids.tolist() for token_ids in token_file] == [
            ids_in(row.ids, "<u4") for row in stored_rows[: len(token_file)]
        ]
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, rows), path, corpus.load_encoding(2))


def test_task_retries_do_not_corrupt_the_store(spark, tmp_path, plain_ids):
    class FlakyEncoding(Encoding):
        def tokenizer(self, spark):
            tokenize = corpus.load_encoding(2).tokenizer(spark)

            def fail_on_first_attempt(batches):
                yield from tokenize(batches)
                if TaskContext.get().attemptNumber() == 0:
                    raise OSError("lost on purpose")

            return fail_on_first_attempt

    rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(60)]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "10"}):
        write_token_store(
            documents(spark, rows), str(tmp_path), FlakyEncoding("", 2, 2), file_bytes=1
        )
    stored_rows = sorted(read_token_store(spark, str(tmp_path)).collect())
    assert [ids_in(row.ids, "<u4") for row in stored_rows] == [
        [*plain_ids(text), 2] for _, text in rows
    ]
    assert (
        len(list(tmp_path.glob("*.tokens")))
        == 2 * pq.read_table(tmp_path / "manifest").num_rows
    )


def test_empty_input_produces_empty_store(spark, tmp_path):
    write_token_store(documents(spark, []), str(tmp_path), corpus.load_encoding(2))
    assert read_token_store(spark, str(tmp_path)).collect() == []


def test_rejects_truncated_file():
    with pytest.raises(ValueError):
        TokenFile(pa.BufferReader(bytes(100)))


def test_token_files_query(spark, sample_dir, plain_ids):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        token_ids = np.array([*plain_ids(doc["text"]), 2], "<u4")
        expected.append((doc["doc_id"], start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert (
        sorted(map(tuple, queries.token_files(spark, sample_dir).collect())) == expected
    )
