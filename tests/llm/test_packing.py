import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotemill.llm.chunks import resolve_tokenizer_path
from quotemill.llm.packing import (
    ID_TYPE,
    OpenWindows,
    Piece,
    pack_documents,
    pack_stream,
)
from quotemill.llm.queries import build_packed_sequences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_df,
    has_shuffle,
    read_table_rows,
)


def make_piece(doc_id: int, length: int) -> Piece:
    return Piece(doc_id, length, 0, np.arange(length))


def encode_with_eos(
    texts: list[str | None], tokenizer_name: str = "byte_bpe_50k.json"
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def test_each_placement_minimizes_the_sum_of_squares():
    rng, windows, fill_levels = Random(1), OpenWindows(12), []

    def simulate_placement(length: int, level: int) -> list[int]:
        other_levels = Counter(fill_levels) - Counter([level])
        return [
            fill for fill in [*other_levels.elements(), level + length] if fill < 12
        ]

    for doc_id in range(2000):
        length = rng.choice([2, 3, 5, 7, 7, 8, 11])
        cost_by_level = {
            level: sum(
                count**2
                for count in Counter(simulate_placement(length, level)).values()
            )
            for level in sorted({0, *fill_levels}, reverse=True)
            if level + length <= 12
        }
        level = min(cost_by_level, key=cost_by_level.get)
        assert windows.best_level(length) == level
        assert len(list(windows.place(make_piece(doc_id, length)))) == (
            level + length == 12
        )
        fill_levels = simulate_placement(length, level)


def test_documents_that_fit_together_are_not_split():
    windows = pack_stream(
        [make_piece(n, length) for n, length in enumerate([6, 7, 3, 4])], 10, 100
    )
    assert [[piece.doc_id for piece in window] for window in windows] == [
        [1, 2],
        [0, 3],
    ]


@pytest.mark.parametrize("max_open", [1, 5, 1000])
@pytest.mark.parametrize("choices", [[1], [60], [100, 200], range(1, 350)])
def test_each_token_is_packed_once_and_only_last_window_is_partial(max_open, choices):
    lengths = Random(2).choices(choices, k=333)
    windows = list(
        pack_stream(
            [make_piece(n, size) for n, size in enumerate(lengths)], 100, max_open
        )
    )
    assert len(windows) == math.ceil(sum(lengths) / 100)
    assert all(
        sum(len(piece.ids) for piece in window) == 100 for window in windows[:-1]
    )
    pieces = [piece for window in windows for piece in window]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids.tolist()
    )
    assert packed_tokens == [
        (n, token) for n, size in enumerate(lengths) for token in range(size)
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_edge_case_texts_round_trip_through_packing(spark, name):
    documents_df = make_documents_df(spark, EDGE_CASE_TEXTS, "pieces", "sequence_id")
    pieces_by_doc = defaultdict(dict)
    for sequence in pack_documents(
        documents_df, resolve_tokenizer_path(name), window=512
    ).collect():
        token_ids = np.frombuffer(sequence.token_bytes, ID_TYPE).tolist()
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.start] = token_ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, token_ids in enumerate(encode_with_eos(EDGE_CASE_TEXTS, name)):
        assert [
            token
            for _, piece_tokens in sorted(pieces_by_doc[doc_id].items())
            for token in piece_tokens
        ] == token_ids


def test_packing_null_and_duplicate_ids_is_order_independent(spark):
    rows = [(None, "a b"), (1, "c d e"), (1, "c d e"), (1, "f")]

    def pack_rows(rows: list[tuple]) -> list:
        documents_df = make_df(spark, rows, "doc_id long, text string").coalesce(1)
        return pack_documents(
            documents_df, resolve_tokenizer_path("byte_bpe_50k.json"), window=16
        ).collect()

    (sequence,) = pack_rows(rows)
    assert [piece.doc_id for piece in sequence.pieces] == [None, 1, 1, 1]
    assert pack_rows(rows[::-1]) == [sequence]
    assert pack_rows([]) == []


def test_all_documents_are_packed_without_a_shuffle(spark, tiny_dir):
    rows = read_table_rows(tiny_dir, "documents")
    result_df = build_packed_sequences(spark, tiny_dir)
    tokens_by_doc = dict(
        zip(
            [row["doc_id"] for row in rows],
            encode_with_eos([row["text"] for row in rows]),
        )
    )
    sequence_lengths = Counter()
    for piece in sorted(result_df.collect(), key=lambda piece: piece.offset):
        piece_tokens = np.array(
            tokens_by_doc[piece.doc_id][piece.start : piece.start + piece.length],
            ID_TYPE,
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_tokens),
            len(tokens_by_doc[piece.doc_id]),
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sequence_lengths.total() == sum(map(len, tokens_by_doc.values()))
    assert (max(sequence_lengths.values()), len(sequence_lengths)) == (
        1024,
        math.ceil(sequence_lengths.total() / 1024),
    )
    assert not has_shuffle(result_df)
