"""Byte-level BPE encoding and decoding from a file of merge ranks. No shuffle is required.

Rescanning for the best pair after every merge is quadratic in the pre-token length, so a single long run of base64 or
spaces can stall a task. Keeping candidate pairs in a :class:`RankQueue` makes the cost per merge roughly constant.
"""

import base64
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelake.llm.batches import (
    binary_array,
    flat_bytes,
    list_array,
    list_offsets,
    lengths_to_offsets,
    run_starts,
    share,
)
from placelake.llm.encoders import WordCache, read_file
from placelake.llm.frames import pack, unpack, valid_text
from placelake.runtime import limit_batch_bytes

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and digits added after Unicode 16. tiktoken does not recognise them, so they are split as symbols.
_NEWER_UNICODE_RANGES = (
    "\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1"
    "\U0001246f-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U0003fc3f"
)
_NONE = -1


def _lowest_set_bit(word: int) -> int:
    return (word & -word).bit_length() - 1


def _int_array(values: np.ndarray) -> array:
    """Convert to an int32 ``array``, which is as compact as a NumPy array but much faster for scalar access."""
    return array("i", values.astype(np.int32).tobytes())


class RankQueue:
    """A bucket priority queue of pair positions, ordered by ascending merge rank and then by position.

    Each rank has a bucket, stored as a linked list of positions. A three-level bitmap tracks the non-empty buckets,
    with each upper level marking the non-zero 64-bit words of the level below, so three find-first-set operations give
    the lowest rank. Deletion is lazy: an entry whose position has since changed rank is stale and is skipped.
    """

    def __init__(self, ranks: np.ndarray, num_ranks: int):
        """``ranks`` holds each position's initial rank, which must be below ``num_ranks``, or -1 for none."""
        positions = np.flatnonzero(ranks != _NONE)
        positions = positions[np.argsort(ranks[positions], kind="stable")]
        is_head = run_starts(ranks[positions])
        heads = np.full(num_ranks, _NONE)
        active_ranks = ranks[positions[is_head]]
        heads[active_ranks] = np.flatnonzero(is_head)
        self._rank_at, self._positions, self._heads = map(
            _int_array, (ranks, positions, heads)
        )
        self._links = _int_array(
            np.where(np.roll(is_head, -1), _NONE, np.arange(1, len(positions) + 1))
        )
        self._words = [0] * (num_ranks // 64 + 1)
        self._summaries = [0] * (num_ranks // 4096 + 1)
        self._top = 0
        self._unsorted = bytearray(num_ranks)
        self._lowest = 0
        for rank in active_ranks.tolist():
            self._mark(rank)

    def _mark(self, rank: int) -> None:
        self._words[rank >> 6] |= 1 << (rank & 63)
        self._summaries[rank >> 12] |= 1 << (rank >> 6 & 63)
        self._top |= 1 << (rank >> 12)
        self._lowest = min(self._lowest, rank)

    def _unmark(self, rank: int) -> None:
        self._words[rank >> 6] &= ~(1 << (rank & 63))
        if not self._words[rank >> 6]:
            self._summaries[rank >> 12] &= ~(1 << (rank >> 6 & 63))
            if not self._summaries[rank >> 12]:
                self._top &= ~(1 << (rank >> 12))

    def _sort(self, rank: int) -> None:
        entries = [self._heads[rank]]
        while (entry := self._links[entries[-1]]) != _NONE:
            entries.append(entry)
        for entry, position in zip(
            entries, sorted(map(self._positions.__getitem__, entries))
        ):
            self._positions[entry] = position
        self._unsorted[rank] = False

    def update(self, position: int, rank: int) -> None:
        """Set a position's rank. A rank of -1 removes it from the queue."""
        self._rank_at[position] = rank
        if rank != _NONE:
            if (head := self._heads[rank]) == _NONE:
                self._mark(rank)
            else:
                self._unsorted[rank] = True
            self._heads[rank] = len(self._links)
            self._links.append(head)
            self._positions.append(position)

    def drain(self) -> Iterator[tuple[int, int]]:
        """Pop and yield ``(rank, position)`` until the queue is empty, reflecting updates made during iteration."""
        heads = self._heads
        links = self._links
        positions = self._positions
        rank_at = self._rank_at
        while self._top:
            summary_index = _lowest_set_bit(self._top)
            word_index = summary_index << 6 | _lowest_set_bit(
                self._summaries[summary_index]
            )
            rank = self._lowest = word_index << 6 | _lowest_set_bit(
                self._words[word_index]
            )
            while (entry := heads[rank]) != _NONE and self._lowest == rank:
                if self._unsorted[rank]:
                    self._sort(rank)
                heads[rank], position = links[entry], positions[entry]
                if rank_at[position] == rank:
                    rank_at[position] = _NONE
                    yield rank, position
            if entry == _NONE:
                self._unmark(rank)


class BytePairCodec:
    """A BPE codec for a ``.tiktoken`` vocabulary. Each line has a base64 token and its rank, which is also its id."""

    def __init__(self, ranks_path: str):
        lines = filter(None, map(bytes.split, read_file(ranks_path).splitlines()))
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if missing := [byte for byte in range(256) if bytes([byte]) not in self.ranks]:
            raise ValueError(
                f"{ranks_path} is not byte-level: it has no token for byte {missing[0]}"
            )
        self._byte_ids = np.array(
            [self.ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pair_ranks = np.array(
            [self.ranks.get(pair.to_bytes(2), _NONE) for pair in range(1 << 16)],
            np.int32,
        )
        self.size = max(self.ranks.values()) + 1

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        return regex.compile(
            regex.sub(
                r"\\p\{[LN]\}", rf"[\g<0>--[{_NEWER_UNICODE_RANGES}]]", SPLIT_PATTERN
            ),
            regex.V1,
        ).findall

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(map(tokens_by_id.get, range(self.size)), pa.binary())

    def merge(self, pre_tokens: list[bytes]) -> np.ndarray:
        """Apply BPE to the pre-tokens using one queue. Return the id of the token starting at each byte, or -1."""
        data = b"".join(pre_tokens)
        get_rank = self.ranks.get
        offsets = lengths_to_offsets(list(map(len, pre_tokens)))
        pre_token_ids = np.array(
            [get_rank(pre_token, _NONE) for pre_token in pre_tokens], np.int32
        )
        in_vocab = pre_token_ids != _NONE
        byte_values = np.frombuffer(data, np.uint8).astype(np.int32)
        ids = self._byte_ids[byte_values]
        pair_ranks = self._pair_ranks[byte_values << 8 | np.roll(byte_values, -1)]
        in_vocab_byte_mask = np.repeat(in_vocab, np.diff(offsets))
        ids[in_vocab_byte_mask] = pair_ranks[in_vocab_byte_mask] = pair_ranks[
            offsets[1:] - 1
        ] = _NONE
        ids[offsets[:-1][in_vocab]] = pre_token_ids[in_vocab]
        # Tokens form a doubly linked list indexed by start offset, with a break at the start of each pre-token.
        prev_pos = np.arange(-1, len(data))
        prev_pos[offsets] = _NONE
        ids, prev_pos, next_pos = map(
            _int_array, (ids, prev_pos, np.arange(1, len(data) + 1))
        )
        queue = RankQueue(pair_ranks, self.size)
        for rank, left in queue.drain():
            right = next_pos[left]
            end = next_pos[left] = next_pos[right]
            ids[left], ids[right] = rank, _NONE
            if prev_pos[end] != _NONE:
                prev_pos[end] = left
                queue.update(right, _NONE)
                queue.update(left, get_rank(data[left : next_pos[end]], _NONE))
            if (start := prev_pos[left]) != _NONE:
                queue.update(start, get_rank(data[start:end], _NONE))
        return np.frombuffer(ids, np.int32)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        ids = self.merge(
            [match.encode() for word in words for match in self._split(word)]
        )
        starts = np.flatnonzero(ids != _NONE)
        return list_array(
            ids[starts],
            np.searchsorted(
                starts, lengths_to_offsets([len(word.encode()) for word in words])
            ),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._cache.encode(texts)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self._tokens.take(ids.flatten())
        if tokens.null_count:
            raise ValueError("an id is null or not in the vocabulary")
        data, offsets = flat_bytes(tokens)
        return binary_array(data, offsets[list_offsets(ids)])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode each row's full ``text`` as ``token_ids``, applying BPE to each :data:`SPLIT_PATTERN` match separately.

    As in tiktoken, a match found in the vocabulary becomes a single token, and the leftmost pair merges first when
    ranks tie. There are no special tokens. Null or empty text yields an empty list. All rows are preserved, including
    duplicates, and an existing ``token_ids`` column is replaced.
    """
    limit_batch_bytes(docs.sparkSession)
    codec = share(docs.sparkSession, BytePairCodec(ranks_path))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        return codec.value.encode(texts)

    return docs.withColumn("token_ids", encode(valid_text()))


def decode_documents(encoded_docs: DataFrame, ranks_path: str) -> DataFrame:
    """Add or replace ``decoded``, the bytes of ``token_ids`` (empty for a null list). Unknown ids fail the job."""
    limit_batch_bytes(encoded_docs.sparkSession)
    codec = share(encoded_docs.sparkSession, BytePairCodec(ranks_path))

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.value.decode(ids)

    return encoded_docs.withColumn("decoded", decode("token_ids"))


def round_trip(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Run the equivalent of :func:`encode_documents` followed by :func:`decode_documents` in a single UDF.

    Also adds or replaces ``id_bytes``, the token ids serialised as little-endian unsigned 32-bit integers.
    """
    limit_batch_bytes(docs.sparkSession)
    codec = share(docs.sparkSession, BytePairCodec(ranks_path))
    names = ["token_ids", "decoded", "id_bytes"]

    @F.arrow_udf("token_ids array<int>, decoded binary, id_bytes binary")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        id_bytes = binary_array(
            ids.flatten().to_numpy().astype("<u4"), 4 * list_offsets(ids)
        )
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids), id_bytes], names
        )

    return unpack(
        pack(docs, trip=encode_and_decode(valid_text())),
        {name: F.col("trip")[name] for name in names},
    )
