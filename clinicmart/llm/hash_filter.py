"""Vectorised membership tests against Spark-built Bloom filters, for use in Python workers."""

import numpy as np
from pyspark import Broadcast

from clinicmart.operators.bloom import BIT_SHIFTS, WORD_SHIFT, BloomFilter


def broadcast_bloom_filter(bloom: BloomFilter) -> Broadcast:
    """Broadcast the Bloom filter's bit array as 64-bit words. The filter bounds the size of this array."""
    bit_array = bloom.table.toArrow()["words"].combine_chunks().flatten().to_numpy()
    return bloom.table.sparkSession.sparkContext.broadcast(bit_array.view(np.uint64))


def may_hold(bit_array: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test an array of unsigned hashes for possible membership, as in ``BloomFilter.may_hold``."""
    words = bit_array.take(((hashes >> WORD_SHIFT) % len(bit_array)).view(np.int64))
    all_bits_set = np.ones(len(hashes), np.uint64)
    for shift in BIT_SHIFTS:
        all_bits_set &= words >> (hashes >> shift & 63)
    return all_bits_set.astype(bool)
