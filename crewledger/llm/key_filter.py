"""Broadcastable summaries of a large table of hashes, to filter out most keys before a shuffle."""

from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, floor, log2, pmod, shiftright

from crewledger.llm.arrays import release_unused_memory
from crewledger.operators.joins import BROADCAST_BYTES_SETTING, DEFAULT_BROADCAST_BYTES

# Each key sets three bits in one 64-bit slot. Its low 18 bits select the bits, the rest the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12), 18
_KEYS_PER_SLOT = 2


class KeyFilter(NamedTuple):
    """A Bloom filter. It has no false negatives; smaller filters give more false positives."""

    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, max_bytes: int) -> Self:
        """Build a Bloom filter from the ``key`` column."""
        n_slots = max(1, min(df.count() // _KEYS_PER_SLOT, max_bytes // 8))
        slot = pmod(shiftright("key", _SLOT_SHIFT), n_slots).alias("slot")
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {n}) & 63))" for n in _BIT_SHIFTS
        )
        slot_bits = df.groupBy(slot).agg(bit_or(expr(mask)).alias("bits")).toArrow()
        slots = np.zeros(n_slots, np.int64)
        slots[slot_bits["slot"].to_numpy()] = slot_bits["bits"].to_numpy()
        return cls(slots)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the table."""
        bits = self.slots[(keys >> _SLOT_SHIFT) % len(self.slots)]
        may_exist = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            may_exist &= bits >> (keys >> shift & 63)
        return may_exist.astype(bool)


class KeySummary(NamedTuple):
    """A table's ``common`` rows, indexed by key, and a Bloom filter for its remaining keys."""

    common: pd.DataFrame
    others: KeyFilter

    @classmethod
    def of(cls, df: DataFrame, condition: Column) -> Self:
        """Summarise a table with ``key`` and ``count``. Few rows should match ``condition``."""
        bloom_filter = KeyFilter.of(df.filter(~condition), _broadcast_bytes(df))
        return cls(collect_by_key(df.filter(condition)), bloom_filter)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each key's index in ``common`` (or -1) and whether it may be in the table."""
        indices = self.common.index.get_indexer(keys)
        may_exist = indices >= 0
        misses = np.flatnonzero(indices < 0)
        may_exist[misses] = self.others.passes(keys[misses])
        return indices, may_exist


def collect_by_key(df: DataFrame) -> pd.DataFrame:
    """Collect a small table to pandas in row order, indexed by ``key`` and without ``count``."""
    release_unused_memory()
    table = df.drop("count").toArrow()
    values = {
        name: table[name].to_numpy() for name in table.column_names if name != "key"
    }
    return pd.DataFrame(values, index=table["key"].to_numpy(), copy=False)


def is_common(df: DataFrame, row_bytes: int) -> Column:
    """Return a predicate for the highest-``count`` rows that fit within the broadcast limit."""
    bucket = floor(16 * log2("count"))
    max_rows = _broadcast_bytes(df) // row_bytes
    histogram = sorted(df.groupBy(bucket).count().collect(), reverse=True)
    cumulative = accumulate(size for _, size in histogram)
    return bucket > next(
        (row[0] for row, n in zip(histogram, cumulative) if n > max_rows), -1
    )


def _broadcast_bytes(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
