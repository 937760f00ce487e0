"""Count tokens exactly, in bounded memory, by encoding long texts in overlapping chunks. No shuffle is required.

A tokenizer needs on the order of a hundred bytes of memory per character encoded in one call, and splitting a text at
an arbitrary offset changes the tokens there. Chunks are therefore spliced only at a stable pre-token boundary they
share. The left chunk is correct up to it, because that chunk began at such a boundary and ends beyond the split
pattern's lookahead. The right chunk is correct from it onward, because the pattern has no lookbehind. Merges never
cross pre-token boundaries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.llm.batches import share
from placelake.llm.encoders import LibraryEncoder
from placelake.llm.frames import pack, unpack, valid_text
from placelake.runtime import limit_batch_bytes

_WIDENING_FACTOR = 4


class Count(NamedTuple):
    n_tokens: int
    n_chunks: int
    n_widenings: int


class _Chunk:
    """The encoding of ``text[start:end]``."""

    def __init__(self, encoder: LibraryEncoder, text: str, start: int, end: int):
        self.start, self.end = start, end
        self.tokens = encoder.tokenizer.encode(
            text[start:end], add_special_tokens=False
        )

    def boundaries(self, token_indices: range) -> Iterator[tuple[int, int]]:
        """Yield the offset in the full text and the index in the chunk of each given token that starts a pre-token."""
        token_to_word = self.tokens.token_to_word
        for index in token_indices:
            if not index or token_to_word(index) != token_to_word(index - 1):
                yield self.start + self.tokens.token_to_chars(index)[0], index


def _common_boundary(
    left: _Chunk, right: _Chunk, max_offset: int
) -> tuple[int, int, int] | None:
    """Return the first shared pre-token boundary up to ``max_offset`` and its token index in each chunk, or None."""
    left_boundaries = {}
    for offset, index in left.boundaries(range(len(left.tokens))[::-1]):
        if offset < right.start:
            break
        left_boundaries[offset] = index
    for offset, index in right.boundaries(range(len(right.tokens))):
        if offset > max_offset:
            break
        if offset in left_boundaries:
            return offset, left_boundaries[offset], index
    return None


def count_tokens_chunked(
    encoder: LibraryEncoder, text: str, chunk_chars: int, overlap_chars: int
) -> Count:
    """Count a text's tokens in chunks. An overlap with no stable boundary is widened, at most to the last splice."""
    left = _Chunk(encoder, text, 0, chunk_chars)
    splice_offset = 0
    tokens_before_chunk = 0
    n_chunks = 1
    n_widenings = 0
    overlap = overlap_chars
    while left.end < len(text):
        right = _Chunk(
            encoder,
            text,
            max(left.end - overlap, splice_offset),
            left.end + max(chunk_chars, overlap),
        )
        if splice := _common_boundary(
            left, right, max(left.end - encoder.lookahead, splice_offset)
        ):
            splice_offset, left_index, right_index = splice
            tokens_before_chunk += left_index - right_index
            left = right
            overlap = overlap_chars
            n_chunks = n_chunks + 1
        else:
            overlap = overlap * _WIDENING_FACTOR
            n_widenings = n_widenings + 1
    return Count(tokens_before_chunk + len(left.tokens), n_chunks, n_widenings)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Count the tokens in each row's ``text`` using a ``tokenizers`` file. Adds ``n_tokens``, ``n_chunks`` (the number
    of chunks used) and ``n_widenings`` (the number of times an overlap had to be widened).

    Chunk and overlap sizes do not affect the count. Special tokens in a text count as one token, as in the library.
    A pre-token is never split across chunks. If the tokenizer is not plain byte-level, texts are encoded whole, since
    no boundary is provably stable. Null or empty text has zero tokens. All rows are returned, including duplicates,
    and output columns replace existing columns of the same name.
    """
    if min(chunk_chars, overlap_chars) < 1:
        raise ValueError("chunks and overlaps need at least one character")
    limit_batch_bytes(docs.sparkSession)
    shared_encoder = share(docs.sparkSession, LibraryEncoder(tokenizer_path))

    @F.arrow_udf(", ".join(f"{name} long" for name in Count._fields))
    def count_udf(texts: pa.Array) -> pa.Array:
        encoder = shared_encoder.value
        needs_chunking = (
            pc.utf8_length(texts).to_numpy() > chunk_chars
        ) & encoder.splits_locally
        counts = np.tile(Count(0, 1, 0), (len(texts), 1))
        counts[~needs_chunking, 0] = (
            encoder.encode(texts.filter(~needs_chunking)).value_lengths().to_numpy()
        )
        for row in np.flatnonzero(needs_chunking):
            counts[row] = count_tokens_chunked(
                encoder, texts[row].as_py(), chunk_chars, overlap_chars
            )
        return pa.StructArray.from_arrays(list(counts.T), Count._fields)

    return unpack(
        pack(docs, counts=count_udf(valid_text())),
        {name: F.col("counts")[name] for name in Count._fields},
    )
