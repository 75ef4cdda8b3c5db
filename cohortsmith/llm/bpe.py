"""Byte-level BPE encoding and decoding from a file of token ranks.

Encoding has two paths. Pre-tokens already in the vocabulary are looked up with a minimal perfect
hash. The rest are merged pair by pair, using a heap over a linked list of their bytes. Encoding and
decoding are both map-only (no shuffle), and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
import heapq
from array import array
from collections import defaultdict
from collections.abc import Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortsmith.errors import InvalidJobError, require_columns
from cohortsmith.llm.arrays import sizes_to_offsets, hash_strings
from cohortsmith.llm.perfect_hash import MinimalPerfectHash
from cohortsmith.llm.tasks import add_batch_columns, ship_package
from cohortsmith.sinks.location import Location

# The pre-tokenizer that the public 50k byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_VOCABULARY = 1 << 21
# Size limit for each worker's cache of merged pre-tokens and their token ids.
MEMO_BYTES = 24 << 20
_ID_LISTS = pa.list_(pa.int32())


class ByteBpe:
    """A byte-level BPE tokenizer. A token's id is also its rank, and lower ranks merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidJobError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if not 0 <= min(ranks.values()) <= max(ranks.values()) < MAX_VOCABULARY:
            raise InvalidJobError(f"ranks must be from 0 to {MAX_VOCABULARY - 1}")
        self._ranks = dict(ranks)
        self._splitter = regex.compile(pattern)
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        token_hashes = hash_strings(ranks.keys())
        self._perfect_hash = MinimalPerfectHash(token_hashes)
        self._slot_ids = np.empty(len(ranks), np.int32)
        self._slot_ids[self._perfect_hash.slots(token_hashes)] = list(ranks.values())
        self._forget()

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Load a `.tiktoken` file with one Base64 token and its rank per line."""
        lines = filter(None, Location(spark, path).read_bytes().splitlines())
        fields = (line.rpartition(b" ") for line in lines)
        return cls(
            {base64.b64decode(token): int(rank) for token, _, rank in fields}, pattern
        )

    def encode(self, texts: list[bytes]) -> pa.ListArray:
        """Encode each text as token ids, looking up each distinct pre-token once per call."""
        piece_to_index: dict[str, int] = defaultdict(count().__next__)
        piece_indices, text_offsets = array("i"), [0]
        for text in texts:
            pieces = self._splitter.findall(
                text.decode(errors="replace"), concurrent=False
            )
            piece_indices.extend(map(piece_to_index.__getitem__, pieces))
            text_offsets.append(len(piece_indices))
        distinct_encodings = self._encode_pieces(
            [piece.encode() for piece in piece_to_index]
        )
        encodings = distinct_encodings.take(np.asarray(piece_indices))
        return pa.ListArray.from_arrays(
            encodings.offsets.take(text_offsets), encodings.values
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each id list to bytes; return null if it is null or has a null or unknown id."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._tokens)))
        )
        offsets = sizes_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        token_lists = pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null())
        return pc.binary_join(token_lists, b"")

    def _encode_pieces(self, pieces: list[bytes]) -> pa.ListArray:
        """Return the token ids of each pre-token.

        The perfect hash maps any input to some token, so hits are verified by comparing bytes.
        """
        piece_array = pa.array(pieces, pa.binary())
        candidate_ids = self._slot_ids[self._perfect_hash.slots(hash_strings(pieces))]
        is_miss = pc.not_equal(self._tokens.take(candidate_ids), piece_array).to_numpy(
            zero_copy_only=False
        )
        single_ids = pa.ListArray.from_arrays(np.arange(len(pieces) + 1), candidate_ids)
        encodings = pa.concat_arrays(
            [single_ids, self._merge_all(piece_array.filter(is_miss))]
        )
        return encodings.take(
            np.where(
                is_miss, len(pieces) + is_miss.cumsum() - 1, np.arange(len(pieces))
            )
        )

    def _merge_all(self, pieces: pa.Array) -> pa.ListArray:
        if self._seen.nbytes + self._seen_ids.nbytes > MEMO_BYTES:
            self._forget()
        is_requested = pc.is_in(self._seen, pieces)
        cached = self._seen.filter(is_requested)
        cached_ids = self._seen_ids.filter(is_requested)
        uncached = pieces.filter(pc.invert(pc.is_in(pieces, cached)))
        uncached_ids = pa.array(map(self._merge, uncached.to_pylist()), _ID_LISTS)
        self._seen = pa.concat_arrays([self._seen, uncached])
        self._seen_ids = pa.concat_arrays([self._seen_ids, uncached_ids])
        indices = pc.index_in(pieces, pa.concat_arrays([cached, uncached]))
        return pa.concat_arrays([cached_ids, uncached_ids]).take(indices)

    def _forget(self) -> None:
        self._seen, self._seen_ids = pa.array([], pa.binary()), pa.array([], _ID_LISTS)

    def _merge(self, piece: bytes) -> list[int]:
        """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

        Parts are identified by their start offset. Stale heap entries are skipped.
        """
        size, get_rank = len(piece), self._ranks.get
        next_start = [*range(1, size + 1), -1]
        prev_start = list(range(-1, size))
        pairs = ((get_rank(piece[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(heap)
        while heap:
            _, left, right, end = heapq.heappop(heap)
            if next_start[left] != right or next_start[right] != end:
                continue
            next_start[left], next_start[right], prev_start[end] = end, -1, left
            if left and (rank := get_rank(piece[prev_start[left] : end])) is not None:
                heapq.heappush(heap, (rank, prev_start[left], left, end))
            if (
                end < size
                and (rank := get_rank(piece[left : next_start[end]])) is not None
            ):
                heapq.heappush(heap, (rank, left, end, next_start[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_start[start]]))
            start = next_start[start]
        return ids


def encode_texts(
    docs_df: DataFrame, tokenizer: ByteBpe, round_trip: bool = False
) -> DataFrame:
    """Tokenize `text` into a `token_ids` column, without truncation or special tokens.

    With `round_trip`, the same task also decodes the ids into a binary `decoded` column. New
    columns replace any with the same names, and every row is returned, including duplicates. A
    null or empty text yields no ids. Invalid UTF-8 bytes are encoded as U+FFFD.
    """
    require_columns(docs_df, ["text"], "encoding")
    tokenizer_bc = docs_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(texts: list[bytes]) -> list[pa.Array]:
        ids = tokenizer_bc.value.encode(texts)
        return [ids, tokenizer_bc.value.decode(ids)] if round_trip else [ids]

    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )
    return add_batch_columns(docs_df, "text", encode, schema, max_bytes=2 << 20)


def decode_tokens(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column, replacing any existing one.

    The result is null if the list is null or contains a null or unknown id.
    """
    require_columns(encoded_df, ["token_ids"], "decoding")
    ship_package(encoded_df.sparkSession)
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(id_lists: pa.Array) -> pa.Array:
        return tokenizer_bc.value.decode(id_lists)

    return encoded_df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))
