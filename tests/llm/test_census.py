import pytest

from tillstream.llm.census import MAX_BLOCK_BYTES, MIN_BLOCK_BYTES, choose_block_size


@pytest.mark.parametrize("corpus_bytes", [0, 10**9, 10**12, 10**14])
def test_block_size_is_bounded_and_yields_multiple_words_per_bucket(corpus_bytes):
    block_size = choose_block_size(corpus_bytes)
    words_per_block = block_size // 6
    num_buckets = corpus_bytes // block_size + 1
    assert MIN_BLOCK_BYTES <= block_size <= MAX_BLOCK_BYTES
    assert words_per_block / num_buckets > 5
