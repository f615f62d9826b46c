"""Compress embeddings to a few bytes each with product quantisation.

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the
nearest centroid in its subspace's codebook. All arithmetic uses integers, so codes do not depend on
partitioning or summation order. Vectors are never shuffled: each k-means iteration is a single scan
in which tasks emit only partial sums.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    asc_nulls_last,
    col,
    desc,
    lit,
    size,
)

from askloom.llm.slicing import SlicedCodebook
from askloom.llm.tasks import iter_text_slices, with_computed_columns

MAX_ENTRIES = 256

_COMPONENTS_PER_CHUNK = 1 << 18
_MAX_COMPONENT = 2**61
_MAX_LONG = 2**63 - 1


@dataclass(frozen=True)
class Codebooks:
    """Fitted codebooks, with at most `MAX_ENTRIES` integer centroids per subspace regardless of table size."""

    entries: np.ndarray  # indexed by (subspace, centroid, component)
    scale: int

    @property
    def dimensions(self) -> int:
        """The length of the vectors that can be encoded."""
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Return a digest of all centroids, for matching stored codes to their codebooks."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()


def _to_subvectors(vectors: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Convert equal-length vectors to fixed-point subvectors, indexed by (subspace, vector, component)."""
    bound = _MAX_COMPONENT / scale
    fixed_point = np.floor(
        vectors.flatten().to_numpy().clip(-bound, bound) * scale
    ).astype(np.int64)
    return fixed_point.reshape(len(vectors), parts, -1).swapaxes(0, 1)


def _as_double_array(vector: str) -> Column:
    return col(vector).cast("array<double>")


def _is_finite(vector: Column) -> Column:
    """Check that all components are finite. Null vectors and null components yield null, so filters drop them too."""
    return ~arrays_overlap(
        vector, array(*(lit(float(name)) for name in ("nan", "inf", "-inf")))
    )


def _filter_valid_vectors(df: DataFrame, vector: str, dimensions: int) -> DataFrame:
    return df.filter(
        (size(vector) == dimensions)
        & lit(dimensions > 0)
        & _is_finite(_as_double_array(vector))
    )


def _compute_partial_sums(
    books: Codebooks, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sum and count of assigned subvectors for each component of each centroid in use."""
    searchers = [SlicedCodebook(entries) for entries in books.entries]
    sums = np.zeros(books.entries.shape, object)
    counts = np.zeros(books.entries.shape, np.int64)
    for batch in batches:
        for row_slice in iter_text_slices(batch["vector"], _COMPONENTS_PER_CHUNK):
            for subspace, points in enumerate(
                _to_subvectors(batch["vector"][row_slice], len(searchers), books.scale)
            ):
                assignments, _ = searchers[subspace].nearest(points)
                counts[subspace] += np.bincount(assignments, minlength=counts.shape[1])[
                    :, None
                ]
                # Sum the high and low 32 bits separately to avoid overflow.
                for half, weight in zip(np.divmod(points, 1 << 32), (1 << 32, 1)):
                    total = np.zeros(sums.shape[1:], np.int64)
                    np.add.at(total, assignments, half)
                    sums[subspace] += total.astype(object) * weight
    used_slots = np.flatnonzero(counts)
    totals = pa.array(sums.ravel()[used_slots].tolist(), pa.decimal128(38))
    yield pa.record_batch(
        {"slot": used_slots, "total": totals, "n": counts.ravel()[used_slots]}
    )


def _refine_codebooks(vectors: DataFrame, books: Codebooks) -> Codebooks:
    partial_sums = vectors.mapInArrow(
        partial(_compute_partial_sums, books), "slot long, total decimal(38, 0), n long"
    )
    entries = books.entries.copy()
    for slot, total, count in partial_sums.groupBy("slot").sum("total", "n").collect():
        entries.flat[slot] = int(total) // count
    return Codebooks(entries, books.scale)


def fit_codebooks(
    df: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Fit one k-means codebook per subspace on all valid vectors, converting components to floor(`scale` * x).

    Centroids are initialised from the vectors with the smallest keys (nulls last, ties broken by vector).
    Each round assigns every subvector to its nearest centroid, then updates each centroid to the floored
    mean of its subvectors. Centroids of empty clusters are unchanged, and duplicate rows each count.

    A vector is valid if it is non-null, has only finite components and has the expected length: the most
    frequent length that is a positive multiple of `parts`, or the smallest such length on a tie. The number
    of centroids is capped at the number of valid vectors, which may be zero. Scaled components are clipped
    to [-2**61, 2**61].
    """
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(
            f"An index must fit in a byte, so entries must be from 1 to {MAX_ENTRIES}."
        )
    vectors = df.select(col(key).alias("key"), _as_double_array(vector).alias("vector"))
    length_counts = (
        vectors.filter(_is_finite(col("vector")))
        .groupBy(size("vector").alias("length"))
        .count()
    )
    most_common = (
        length_counts.filter(f"length > 0 AND length % {parts} = 0")
        .orderBy(desc("count"), "length")
        .first()
    )
    if most_common is None:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    valid_vectors = _filter_valid_vectors(vectors, "vector", most_common["length"])
    seed_rows = (
        valid_vectors.orderBy(asc_nulls_last("key"), "vector").limit(entries).collect()
    )
    books = Codebooks(
        np.ascontiguousarray(
            _to_subvectors(pa.array([row["vector"] for row in seed_rows]), parts, scale)
        ),
        scale,
    )
    for _ in range(rounds):
        books = _refine_codebooks(valid_vectors.select("vector"), books)
    return books


def _make_encoder(books: Codebooks) -> Callable[[pa.Array], dict[str, object]]:
    searchers = [SlicedCodebook(entries) for entries in books.entries if entries.size]

    def encode(vectors: pa.Array) -> dict[str, object]:
        subvectors = _to_subvectors(vectors, len(searchers), books.scale)
        centroid_ids, distances = zip(
            *(
                searcher.nearest(points)
                for searcher, points in zip(searchers, subvectors)
            )
        )
        errors = sum(distance.astype(object) for distance in distances)
        codes = [
            code.tobytes() for code in np.stack(centroid_ids, axis=1).astype(np.uint8)
        ]
        return {"code": codes, "error": np.where(errors <= _MAX_LONG, errors, None)}

    return encode


def encode_vectors(
    df: DataFrame, books: Codebooks, vector: str = "embedding"
) -> DataFrame:
    """Return the rows with a valid vector, adding `code` (one byte per subvector) and the squared quantisation `error`.

    Ties go to the lowest centroid index, and `error` is null if it overflows a long. Duplicate rows are each
    encoded, existing columns with the same names are replaced, and empty input returns no rows.
    """
    valid_vectors = _filter_valid_vectors(df, vector, books.dimensions)
    encoder_factory = partial(_make_encoder, books)
    return with_computed_columns(
        valid_vectors,
        encoder_factory,
        "code binary, error long",
        _as_double_array(vector),
        slice_bytes=_COMPONENTS_PER_CHUNK,
    )


def decode_vectors(df: DataFrame, books: Codebooks, code: str = "code") -> DataFrame:
    """Add `decoded`, the reconstructed vector, or null if the code is null or invalid for these codebooks."""
    parts, entries, _ = books.entries.shape

    def reconstruct_vector(centroid_ids: bytes | None) -> np.ndarray | None:
        if (
            centroid_ids is None
            or len(centroid_ids) != parts
            or max(centroid_ids) >= entries
        ):
            return None
        return (
            books.entries[np.arange(parts), list(centroid_ids)].ravel() + 0.5
        ) / books.scale

    def decode(codes: pa.Array) -> dict[str, object]:
        return {
            "decoded": [
                reconstruct_vector(centroid_ids) for centroid_ids in codes.to_pylist()
            ]
        }

    slice_bytes = _COMPONENTS_PER_CHUNK * parts // max(books.dimensions, 1)
    return with_computed_columns(
        df, lambda: decode, "decoded array<double>", col(code), slice_bytes=slice_bytes
    )
