import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from factorloom.llm.hilbert import hilbert_keys
from factorloom.llm.jobs import packed_pieces
from factorloom.llm.packing import _rebatch_by_size, assemble_sequences, pack_documents
from factorloom.llm.token_ids import Encoder, Vocabulary
from factorloom.llm.words import SLICE_BYTES
from tests.llm.corpus import (
    make_document_rows,
    documents,
    make_edge_case_rows,
    make_prose,
    collect_sorted_rows,
    read_table_rows,
    with_clashing_columns,
)

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u2003\u3000.,'1é字🙂«",
    "the",
    "s",
    "ll",
    "...",
    "\n\n",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read("byte_bpe_50k.json", end_id=1)


@pytest.fixture(scope="module")
def ids_of(vocabulary):
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = Encoder(Vocabulary.read(name, end_id=70_000 if "word" in name else 1))

    @given(TEXTS)
    @settings(deadline=None, max_examples=600)
    def assert_matches_tokenizer(texts):
        [(ids, offsets)] = encoder.encode([pa.array(texts, pa.string())])
        encodings = (
            encoder.tokenizer.encode(text or "", add_special_tokens=False)
            for text in texts
        )
        expected = [[*encoding.ids, encoder.end_id] for encoding in encodings]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_matches_tokenizer()


def test_batch_encoding_preserves_token_ids_per_slice(vocabulary, ids_of):
    slices = [
        [None],
        [make_prose(1, 900), ""],
        ["", None],
        [make_prose(2, 9), make_prose(1, 50)],
        [None],
    ]
    encoded = Encoder(vocabulary).encode(
        [pa.array(texts, pa.string()) for texts in slices]
    )
    actual = [
        [part.tolist() for part in np.split(ids, offsets[1:-1])]
        for ids, offsets in encoded
    ]
    assert actual == [[ids_of(text).tolist() for text in texts] for texts in slices]


def test_encoder_matches_tokenizer_on_low_code_points(vocabulary, ids_of):
    text = "".join(
        f" th{chr(code_point)}e {chr(code_point)}" for code_point in range(0x900)
    )
    [(ids, _)] = Encoder(vocabulary).encode([pa.array([text])])
    assert ids.tolist() == ids_of(text).tolist()


def test_bpe_merges_do_not_cross_word_boundaries(tmp_path):
    # Synthetic vocabulary whose only merge rule combines a letter with the following space.
    tokens = [*sorted(ByteLevel.alphabet()), "aĠ"]
    tokenizer = Tokenizer(
        BPE({token: token_id for token_id, token in enumerate(tokens)}, [("a", "Ġ")])
    )
    tokenizer.pre_tokenizer = ByteLevel(add_prefix_space=False)
    tokenizer.save(str(tmp_path / "joining.json"))
    [(ids, _)] = Encoder(Vocabulary.read("joining.json", 1, str(tmp_path))).encode(
        [pa.array(["a ba ca da"])]
    )
    assert ids.tolist() == [*tokenizer.encode("a ba ca da").ids, 1]


def test_rebatching_preserves_row_order_and_limits_batch_size():
    rows = pa.record_batch({"key": range(100), "text": ["x" * 100_000, None] * 50})
    batches = list(
        map(
            pa.concat_batches,
            _rebatch_by_size(
                [rows[:3], rows[3:3], rows[3:90], rows[90:]], 2 * SLICE_BYTES
            ),
        )
    )
    assert pa.concat_batches(batches).equals(rows)
    assert len(batches) == 3 and all(
        batch.nbytes < 3.2 * SLICE_BYTES for batch in batches
    )


@pytest.mark.parametrize(("axes", "bits"), [(2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_edge_case_rows_round_trip_through_packing(spark, vocabulary, ids_of):
    pieces_df = pack_documents(
        with_clashing_columns(documents(spark, make_edge_case_rows())), vocabulary, 512
    )
    placements = collect_sorted_rows(
        pieces_df, "sequence_id", "offset", "doc_id", "start", "doc_tokens"
    )
    sequences = collect_sorted_rows(assemble_sequences(pieces_df, 512, padding_id=9))
    stream = np.frombuffer(b"".join(ids for _, ids, _ in sequences), "<u4")
    doc_spans = [
        (doc_id, 512 * seq_id + offset, count)
        for seq_id, offset, doc_id, start, count in placements
        if not start
    ]
    restored = [
        (doc_id, stream[position : position + count].tobytes())
        for doc_id, position, count in doc_spans
    ]
    assert Counter(restored) == Counter(
        (doc_id, ids_of(text).tobytes()) for doc_id, text, *_ in make_edge_case_rows()
    )
    padding = stream[sum(len(ids) for _, ids in restored) // 4 :]
    assert (
        len(stream) == 512 * len(sequences)
        and len(padding) < 512
        and (padding == 9).all()
    )
    assert [
        (seq_id, offset) for seq_id, _, offsets in sequences for offset in offsets
    ] == [row[:2] for row in placements]
    assert pack_documents(documents(spark, []), vocabulary).count() == 0


def test_packing_clusters_by_topic_and_separates_duplicates(spark, vocabulary):
    topics = [make_prose(1000 + topic, 12) for topic in range(6)]
    rows = make_document_rows(
        f"{topics[i % 6]} " * 6 + make_prose(i, 15) for i in range(240)
    )
    first_df, second_df = (
        pack_documents(documents(spark, rows, partitions), vocabulary)
        for partitions in (2, 5)
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    duplicated_df = pack_documents(documents(spark, rows * 2, partitions=1), vocabulary)
    order = np.array(
        [
            row[2]
            for row in collect_sorted_rows(
                duplicated_df.filter("start = 0"), "sequence_id", "offset", "doc_id"
            )
        ]
    )
    assert (np.diff(order) % 6 == 0).mean() > 0.8 and (order[:240] == order[240:]).all()


def test_job_packs_every_token_exactly_once(spark, small_dir, ids_of):
    expected = {
        doc_id: ids_of(text)
        for doc_id, text, *_ in read_table_rows(small_dir, "documents")
    }
    position, packed_counts = 0, Counter()
    for piece in (
        packed_pieces(spark, small_dir).orderBy("sequence_id", "offset").collect()
    ):
        ids = expected[piece.doc_id]
        assert (piece.sequence_id, piece.offset) == divmod(
            position, 2048
        ) and piece.offset + piece.length <= 2048
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        position += piece.length
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
