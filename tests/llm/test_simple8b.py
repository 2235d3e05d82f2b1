import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clinicmart.llm.simple8b import BITS, COUNTS, pack, unpack
from clinicmart.llm.token_format import TokenFile, TokenFileWriter

RUNS = st.sampled_from([0, 1, 3, 8, 15, 16, 30, 60, 64]).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=9).map(
        lambda run: run * (30 if bits < 2 else 1)
    )
)
VALUES = st.lists(RUNS, max_size=6).map(
    lambda runs: [value for run in runs for value in run]
)


def word_by_word(values):
    words = []
    while values:
        if values[0] >> 60:
            words += [values[0] >> 60, 15 << 60 | values[0] % 2**60]
            values = values[1:]
            continue
        selector, count, bits = next(
            (selector, count, bits)
            for selector, (count, bits) in enumerate(zip(COUNTS, BITS))
            if 0 < count <= len(values) and max(values[:count]) < 2**bits
        )
        words.append(
            selector << 60
            | sum(value << index * bits for index, value in enumerate(values[:count]))
        )
        values = values[count:]
    return words


@settings(deadline=None, database=None, max_examples=200)
@given(VALUES, st.sampled_from([1, 7, 128, 1024]))
def test_blocks_are_packed_greedily_and_decode_independently(values, block_size):
    words, offsets = pack(np.array(values, np.uint64), block_size)
    blocks = [
        values[start : start + block_size]
        for start in range(0, len(values), block_size)
    ]
    packed_blocks = np.split(words, offsets)[1:]
    assert [block.tolist() for block in packed_blocks] == list(
        map(word_by_word, blocks)
    )
    assert [unpack(block).tolist() for block in packed_blocks] == blocks
    assert unpack(words).tolist() == values


def serialize_batches(*batches):
    stream = pa.BufferOutputStream()
    writer = TokenFileWriter(stream, block_size=8)
    for doc_ids, lengths, ids in batches:
        writer.add(
            pa.array(doc_ids, pa.int64()), np.array(lengths), np.array(ids, np.uint32)
        )
    writer.finish()
    return stream.getvalue()


def test_token_file_supports_arbitrary_range_reads():
    ids = [i**7 % 2**32 for i in range(32)]
    content = serialize_batches(
        ([None, -(2**63)], [3, 10], ids[:13]), ([2**63 - 1, 5, 5], [1, 2, 16], ids[13:])
    )
    token_file = TokenFile(pa.BufferReader(content))
    assert token_file.doc_ids.to_pylist() == [None, -(2**63), 2**63 - 1, 5, 5]
    assert token_file.starts.tolist() == [0, 3, 13, 14, 16, 32]
    assert all(
        token_file.ids(start, end).tolist() == ids[start:end]
        for end in range(33)
        for start in range(end + 1)
    )
    with pytest.raises(IndexError):
        token_file.ids(0, 33)


def test_token_file_accepts_zero_documents_but_rejects_truncation():
    assert len(TokenFile(pa.BufferReader(serialize_batches())).doc_ids) == 0
    for size in (0, -8):
        with pytest.raises(ValueError, match="not a complete"):
            TokenFile(
                pa.BufferReader(
                    serialize_batches(([1], [2], [3, 0])).to_pybytes()[:size]
                )
            )
