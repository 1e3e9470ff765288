"""A compact, lossless encoding for shuffling high-dimensional vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tillwatch.functions.arrow import to_list_array, to_matrix, to_vectors

PACKED_TYPE = "struct<differs: array<tinyint>, own: array<double>>"

_SAMPLE_ROWS = 31


@dataclass(frozen=True)
class SparseVectorCodec:
    """Encodes a vector as a bitmask plus the values that differ from the baseline ``usual``.

    A baseline is needed because a standardised indicator feature is never zero, but has the same
    value in nearly every row.
    """

    usual: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, width: int) -> SparseVectorCodec:
        """Use the medians of a small sample of ``features`` as the baseline.

        The baseline affects only the packed size, never the decoded values.
        """
        sample = to_matrix(
            df.select("features").limit(_SAMPLE_ROWS).toArrow()[0], width
        )
        return cls(
            np.sort(sample, axis=0)[len(sample) // 2]
            if len(sample)
            else np.zeros(width)
        )

    def packed(self, features: Column) -> Column:
        """Encode a vector column as ``PACKED_TYPE``."""

        def pack(vectors: pa.Array) -> pa.Array:
            matrix = to_matrix(vectors, len(self.usual))
            mask = matrix != self.usual
            bits = to_vectors(np.packbits(mask, axis=1).view(np.int8))
            values = to_list_array(
                np.nonzero(mask)[0], pa.array(matrix[mask]), len(matrix)
            )
            return pa.StructArray.from_arrays([bits, values], ["differs", "own"])

        return arrow_udf(pack, PACKED_TYPE)(features)

    def unpack(self, packed: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a column of packed vectors into a matrix with one row per vector."""
        bits, values = packed.flatten()
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        width = len(self.usual)
        bits = to_matrix(bits, math.ceil(width / 8)).view(np.uint8)
        matrix = np.tile(self.usual, (len(packed), 1))
        matrix[np.unpackbits(bits, axis=1, count=width).view(bool)] = (
            values.flatten().to_numpy()
        )
        return matrix
