"""Sequence packing for tokenized documents, using online sum-of-squares bin packing.

A histogram tracks the number of open windows at each fill level. Each document goes to the level
that minimizes the sum of squared counts, which keeps gaps of all sizes available for later
documents (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing"). Each input partition
is packed as an independent stream, so neither texts nor tokens are shuffled.
"""

import os
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotemill.llm.batches import MIB, iter_block_slices, text_or_empty
from quotemill.llm.chunks import ChunkEncoder

ID_TYPE = np.dtype("<u4")

_SEQUENCE_SCHEMA = (
    "token_bytes binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
_BLOCK_BYTES = 4 * MIB
_IDS_PER_BATCH = 2**20


class Piece(NamedTuple):
    """A span of token ids beginning at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return (
            Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length]),
            Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]),
        )


Window = list[Piece]


def pack_documents(
    documents_df: DataFrame,
    tokenizer_path: str | Path,
    *,
    window: int = 1024,
    end_id: int = 0,
    max_open: int = 8192,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence: `sequence_id`, `token_bytes` (unpadded uint32 ids) and `pieces`.

    Each document is encoded with the given `tokenizers` file, treating special token strings as
    plain text, and terminated with `end_id`. Documents longer than `window` are split into full
    sequences and the remainder is packed. See `pack_stream` for details on `max_open` and padding.

    Null or empty text encodes to just `end_id`, null ids are preserved, and duplicate rows are each
    packed. Other columns are ignored, and empty input produces no sequences. Partitions are packed
    in id order, so task retries are deterministic. Sequence ids are unique but not consecutive.
    """
    if window < 1:
        raise ValueError("A window must hold at least one token")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenized = _tokenize(batches, _build_text_encoder(tokenizer_json), end_id)
        sequences = map(_build_sequence_row, pack_stream(tokenized, window, max_open))
        for rows in batched(sequences, max(1, _IDS_PER_BATCH // window)):
            yield pa.RecordBatch.from_pylist(rows, schema)

    return (
        documents_df.select(
            F.col(id_column).cast("long").alias("doc_id"),
            text_or_empty(text_column).alias("text"),
        )
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
        .select(
            F.monotonically_increasing_id().alias("sequence_id"),
            "token_bytes",
            "pieces",
        )
    )


def pack_stream(
    documents: Iterable[Piece], window: int, max_open: int
) -> Iterator[Window]:
    """Pack a stream of documents into windows, yielding each window once it is full.

    Whenever `max_open` windows are open, and at the end of the stream, the emptiest are split to
    fill the fullest. This bounds memory use, and only the stream's last window needs padding.
    """
    open_windows = OpenWindows(window)
    for piece in documents:
        while len(piece.ids) >= window:
            full_piece, piece = piece.cut(window)
            yield [full_piece]
        if len(piece.ids):
            # Copy the slice so that a long document's backing array can be freed.
            yield from open_windows.place(piece._replace(ids=piece.ids.copy()))
        if open_windows.count >= max_open:
            yield from open_windows.top_up()
    yield from open_windows.top_up()
    yield from open_windows.take_all()


class OpenWindows:
    """Partially filled windows, indexed by fill level."""

    def __init__(self, size: int):
        self.size = size
        self.count = 0
        self.levels = np.zeros(size + 1, np.int64)
        self._windows: list[list[Window]] = [[] for _ in range(size)]

    def best_level(self, length: int) -> int:
        """Return the best level for `length` tokens, 0 for a new window. Ties go to the fullest."""
        source_counts = self.levels[: self.size - length + 1]
        target_counts = self.levels[length:]
        # Removing one of a level's n windows changes the sum by 1 - 2n, and adding one by 2n + 1.
        delta = 2 * (target_counts - source_counts) + 2
        # Empty and full windows are excluded from the sum.
        delta[0] -= 1
        delta[-1] -= 1
        delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(delta) - 1 - int(delta[::-1].argmin())

    def place(self, piece: Piece) -> Iterator[Window]:
        """Add a piece shorter than the window size, and yield its window if it is now full."""
        level = self.best_level(len(piece.ids))
        window = [*(self._take(level) if level else []), piece]
        if level + len(piece.ids) == self.size:
            yield window
        else:
            self._keep(window, level + len(piece.ids))

    def top_up(self) -> Iterator[Window]:
        """Fill the fullest windows with tokens from the emptiest until at most one remains open."""
        windows = deque(self.take_all())
        while windows:
            window = windows.pop()
            free_slots = self.size - sum(len(piece.ids) for piece in window)
            while free_slots and windows:
                moved, remainder = windows[0].pop().cut(free_slots)
                window.append(moved)
                free_slots -= len(moved.ids)
                if len(remainder.ids):
                    windows[0].append(remainder)
                elif not windows[0]:
                    windows.popleft()
            if free_slots:
                self._keep(window, self.size - free_slots)
            else:
                yield window

    def take_all(self) -> list[Window]:
        """Remove and return all open windows in ascending order of fill level."""
        return [
            self._take(level)
            for level in np.repeat(np.arange(self.size + 1), self.levels)
        ]

    def _keep(self, window: Window, level: int) -> None:
        self._windows[level].append(window)
        self.levels[level] += 1
        self.count += 1

    def _take(self, level: int) -> Window:
        self.levels[level] -= 1
        self.count -= 1
        return self._windows[level].pop()


def _build_text_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    if not _never_merges_across_words(tokenizer):
        return lambda texts: pa.array(
            map(encode_text, texts.to_pylist()), pa.list_(pa.int32())
        )
    # A byte-level vocabulary represents each byte as one character.
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = [len(token) for token in vocabulary]
    return ChunkEncoder(
        lambda texts: np.fromiter(
            chain.from_iterable(map(encode_text, texts)), np.int32
        ),
        byte_lengths,
    )


def _never_merges_across_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch],
    encode: Callable[[pa.Array], pa.ListArray],
    end_id: int,
) -> Iterator[Piece]:
    for batch in batches:
        for rows in iter_block_slices(batch["text"], _BLOCK_BYTES):
            encoded = encode(batch["text"][rows])
            ids_per_text = np.split(
                encoded.values.to_numpy(), encoded.offsets.to_numpy()[1:-1]
            )
            for doc_id, ids in zip(
                batch["doc_id"][rows].to_pylist(), ids_per_text, strict=True
            ):
                ids_with_eos = np.concatenate(
                    [ids, [end_id]], dtype=ID_TYPE, casting="unsafe"
                )
                yield Piece(doc_id, len(ids_with_eos), 0, ids_with_eos)


def _build_sequence_row(window: Window) -> dict:
    pieces, offset = [], 0
    for piece in window:
        pieces.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "token_bytes": b"".join(piece.ids.tobytes() for piece in window),
        "pieces": pieces,
    }
