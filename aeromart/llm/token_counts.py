"""Exact token counts for documents of any length, in bounded memory.

A tokenizer needs over 100 times a text's size in memory to encode it, so long texts are encoded in
overlapping chunks. Tokens near a chunk edge can be wrong, so adjacent chunks are merged at a
boundary in the overlap where both encodings match. The overlap grows until one is found.
"""

import os
from bisect import bisect_left
from collections.abc import Iterator
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from aeromart.llm.text import null_to_empty

# Minimum characters between a merge boundary and a chunk edge, on top of the longest added token.
CHUNK_BOUNDARY_MARGIN = 8
ENCODE_BATCH_SIZE = 64


class _Chunk(NamedTuple):
    """The encoding of text[start:end], with `offsets` relative to `start`."""

    start: int
    end: int
    ids: list[int]
    offsets: list[tuple[int, int]]
    pieces: list[int]


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
    drops_spaces: bool = False,
) -> DataFrame:
    """Add or replace `n_tokens`, the token count of the full `text` (0 if null or empty).

    `tokenizer_file` is a JSON file in the tokenizers library's format and is read only on the
    driver. No special tokens, truncation or padding are applied. Each row is counted independently,
    including duplicates, without a shuffle.

    Set `drops_spaces` if the tokenizer discards spaces and encodes each word independently. Texts
    that fit in one chunk then reuse word encodings, which is several times faster.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    driver_tokenizer = load_tokenizer(tokenizer_file)
    if drops_spaces and not _ignores_spaces(driver_tokenizer):
        raise ValueError(f"the tokens of {tokenizer_file} depend on spaces")
    # The vocabulary is a few megabytes. Broadcast it so it loads once per worker, not per task.
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(driver_tokenizer)

    @arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A task has only one core, and each tokenizer thread would hold its own cache indefinitely.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = broadcast_tokenizer.value
        count_fn = _count_by_words if drops_spaces else _count_by_text
        for texts in batches:
            fits_in_chunk = pc.utf8_length(texts).to_numpy() <= chunk_chars
            counts = np.zeros(len(texts), np.int64)
            counts[fits_in_chunk] = count_fn(tokenizer, texts.filter(fits_in_chunk))
            for row in np.flatnonzero(~fits_in_chunk):
                parts = encode_in_chunks(
                    tokenizer, texts[row].as_py(), chunk_chars, overlap_chars
                )
                counts[row] = sum(map(len, parts))
            yield pa.array(counts)

    return docs.withColumn("n_tokens", n_tokens(null_to_empty()))


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a JSON file, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def encode_in_chunks(
    tokenizer: Tokenizer, text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[list[int]]:
    """Yield lists of token ids that, concatenated, equal the encoding of the full `text`.

    The tokenizer pre-tokenizes a text into pieces from left to right and encodes each separately.
    The left chunk is correct except near its end. When both chunks start a piece at the same
    offset, the tokenizer state is identical, so the right chunk is correct from that point on.
    """

    def encode_chunk(start: int, end: int) -> _Chunk:
        encoding = tokenizer.encode(text[start:end], add_special_tokens=False)
        return _Chunk(
            start,
            min(end, len(text)),
            encoding.ids,
            encoding.offsets,
            encoding.word_ids,
        )

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    margin = CHUNK_BOUNDARY_MARGIN + max(
        (len(token.content) for token in added_tokens), default=0
    )
    left, cursor, overlap = encode_chunk(0, chunk_chars), 0, overlap_chars
    while left.end < len(text):
        right = encode_chunk(
            max(left.end - overlap, left.start), left.end + chunk_chars
        )
        safe_range = (right.start + margin, left.end - margin)
        left_bounds, right_bounds = _find_piece_boundaries(
            left, *safe_range
        ), _find_piece_boundaries(right, *safe_range)
        common_keys = [
            key
            for key, index in left_bounds.items()
            if index >= cursor and key in right_bounds
        ]
        if common_keys:
            yield left.ids[cursor : left_bounds[common_keys[-1]]]
            left, cursor, overlap = right, right_bounds[common_keys[-1]], overlap_chars
        else:
            left = encode_chunk(left.start, left.end + 3 * overlap)
            overlap = 4 * overlap
    yield left.ids[cursor:]


def _find_piece_boundaries(chunk: _Chunk, low: int, high: int) -> dict[tuple, int]:
    """Return the token index of each boundary between two pieces fully inside [low, high].

    Each boundary is keyed by the token ids and text offsets of both pieces.
    """
    first_index = max(bisect_left(chunk.offsets, (low - chunk.start,)) - 1, 0)
    pieces = []
    for _, group in groupby(
        range(first_index, len(chunk.ids)), chunk.pieces.__getitem__
    ):
        indexes = list(group)
        spans = [
            tuple(chunk.start + pos for pos in chunk.offsets[index])
            for index in indexes
        ]
        if spans[-1][1] > high:
            break
        if spans[0][0] >= low:
            pieces.append(
                (indexes[0], (*(chunk.ids[index] for index in indexes), *spans))
            )
    return {(before, after): index for (_, before), (index, after) in pairwise(pieces)}


def _count_by_text(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    batches = batched(texts.to_pylist(), ENCODE_BATCH_SIZE)
    encoded = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batches
    )
    return np.array(
        [len(encoding) for batch in encoded for encoding in batch], np.int64
    )


def _count_by_words(tokenizer: Tokenizer, texts: pa.Array) -> np.ndarray:
    words = pc.split_pattern(texts, " ")
    dict_array = words.flatten().dictionary_encode()
    token_counts = _count_by_text(tokenizer, dict_array.dictionary)[
        dict_array.indices.to_numpy()
    ]
    return np.diff(np.append(0, token_counts.cumsum())[words.offsets.to_numpy()])


def _ignores_spaces(tokenizer: Tokenizer) -> bool:
    words = ["", "It", "'s", "", "4", "2", "!", "?", "café", "\n", "open", ""]
    joined, *per_word = tokenizer.encode_batch(
        [" ".join(words), *words], add_special_tokens=False
    )
    return joined.ids == [
        token_id for encoding in per_word for token_id in encoding.ids
    ]
