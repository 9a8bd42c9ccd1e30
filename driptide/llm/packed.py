"""Packed shuffle for workloads with one small record per word of the corpus.

As Spark rows, these records would take several times the space of the text. Instead, each task
packs records for the same bucket into one compressed value, and Spark shuffles the packs.

Bucket size is bounded, so a large corpus has more buckets than a block has records to pack.
Records are then shuffled in several hops, each resolving one digit of the target bucket id. One
hop handles 6 GB of text, two handle 6 TB, and three handle 6 PB.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from driptide.llm import arrays
from driptide.llm.tasks import Columns, arrow_schema, map_column_batches, to_batch

PACK_SCHEMA = "bucket bigint, n_records int, n_columns int, pack binary"
# Bytes of text whose records are packed together; also the approximate input size per bucket.
BLOCK_BYTES = 6 << 20
# Maximum number of packs per block.
FAN_OUT = 1024


@dataclass(frozen=True)
class Buckets:
    """A shuffle layout with ``radix ** n_hops`` buckets."""

    radix: int
    n_hops: int

    @classmethod
    def for_texts(cls, docs: DataFrame) -> "Buckets":
        """Size the layout so each bucket gets the records of about `BLOCK_BYTES` of ``text``."""
        n_buckets = (
            docs.agg(F.sum(octet_length("text"))).first()[0] or 0
        ) // BLOCK_BYTES + 1
        n_hops = max(math.ceil(math.log(n_buckets, FAN_OUT)), 1)
        return cls(math.ceil(n_buckets ** (1 / n_hops)), n_hops)

    def scatter(self, keys: np.ndarray, *columns: np.ndarray) -> Columns:
        """Pack 64-bit ``columns`` into `PACK_SCHEMA` rows, bucketed by uniform unsigned ``keys``."""
        n_buckets = self.radix**self.n_hops
        return self._hop(
            0,
            int(arrays.mix64(keys).sum()) % n_buckets,
            keys % np.uint64(n_buckets),
            *columns
        )

    def gather(
        self, packs: DataFrame, reduce: Callable[..., Columns], schema: str
    ) -> DataFrame:
        """Apply ``reduce`` to all records of each bucket and return its columns as a DataFrame."""
        for hop in range(1, self.n_hops):
            packs = _apply_per_bucket(packs, partial(self._hop, hop), PACK_SCHEMA)
        return _apply_per_bucket(packs, lambda _, *columns: reduce(*columns), schema)

    def _hop(
        self, hop: int, bucket: int, route: np.ndarray, *columns: np.ndarray
    ) -> Columns:
        """Forward records from ``bucket``. ``route`` holds their unresolved bucket id digits."""
        remaining_route, digits = np.divmod(route, self.radix)
        if hop + 1 < self.n_hops:
            columns = remaining_route, *columns
        order = np.argsort(digits.astype(np.uint16), kind="stable")
        bounds = arrays.run_offsets(digits[order])
        packs = [
            _pack([column[order[start:end]] for column in columns])
            for start, end in zip(bounds, bounds[1:])
        ]
        place_value = self.radix**hop
        digit_deltas = (
            digits[order[bounds[:-1]]].astype(np.int64)
            - bucket // place_value % self.radix
        )
        return (
            bucket + digit_deltas * place_value,
            np.diff(bounds),
            [len(columns)] * len(packs),
            packs,
        )


def scatter_to_buckets(
    texts: DataFrame, scatter_block: Callable[..., Iterable[Columns]]
) -> DataFrame:
    """Apply ``scatter_block`` to each block of rows to produce `PACK_SCHEMA` rows.

    Rows are sorted first, so a retried task builds the same blocks regardless of input order.
    """
    sorted_texts = texts.sortWithinPartitions(texts.columns)
    return map_column_batches(sorted_texts, scatter_block, PACK_SCHEMA, BLOCK_BYTES)


def _apply_per_bucket(
    packs: DataFrame, compute: Callable[..., Columns], schema: str
) -> DataFrame:
    output_schema = arrow_schema(schema)

    def process_bucket(key: tuple, bucket: pa.Table) -> pa.Table:
        rows = bucket.drop_columns("bucket").to_pylist()
        columns = np.concatenate([_unpack(**row) for row in rows], axis=1)
        return pa.Table.from_batches(
            [to_batch(compute(key[0].as_py(), *columns), output_schema)]
        )

    return packs.groupBy("bucket").applyInArrow(process_bucket, schema)


def _pack(columns: list[np.ndarray]) -> bytes:
    """Compress columns, grouping bytes by significance so unused bytes take almost no space."""
    byte_planes = np.stack(
        [column.view(np.uint8).reshape(-1, 8).T for column in columns]
    )
    return pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)


def _unpack(n_records: int, n_columns: int, pack: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(pack, 8 * n_records * n_columns, "zstd"), np.uint8
    )
    records = byte_planes.reshape(n_columns, 8, n_records).transpose(0, 2, 1)
    return np.ascontiguousarray(records).view(np.int64)[..., 0]
