import tracemalloc

import numpy as np
import pytest
import xxhash

from cohortkit.llm import simhash


@pytest.mark.parametrize("text", [b"", b" \n", b"One", b"one TWO three", b"one two three four", b"\x0ba  \xff b\n\nC d e " * 90])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    words = text.lower().split()
    shingles = [words[i : i + 4] for i in range(len(words) - 3)] or [words]
    hashes = [xxhash.xxh64_intdigest(b" ".join(s), 42) for s in shingles] if words else []
    expected = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 4) == expected


def test_a_long_text_needs_little_memory_beside_its_words():
    text = b"some " * 300_000
    tracemalloc.start()
    simhash.fingerprint(text, 4)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * 300_000


def _groups(n, hot):
    """Random values of which some differ in a few bits, and ``hot`` near copies of one value."""
    rng = np.random.default_rng(n)
    values = rng.integers(0, 1 << 63, n, dtype=np.uint64)
    near = np.concatenate([values[: n // 3], np.full(hot, values[0])])
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, len(near)).astype(np.uint64))
    return rng.permutation(np.unique(np.concatenate([values, near])))


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
@pytest.mark.parametrize("part", [1, 3])
def test_groups_match_all_comparisons(radius, part):
    values = _groups(700, 200)
    split = len(values) // part
    near = np.bitwise_count(values[:, None] ^ values) <= radius
    if split < len(values):
        near[:split, :split] = near[split:, split:] = False
    root = np.arange(len(values))
    while True:
        least = np.minimum(root, np.where(near, root, len(values)).min(1))
        if (least == root).all():
            break
        root = least
    assert simhash.close_groups(values, split, radius).tolist() == root.tolist()


def test_only_tiles_with_a_common_block_are_compared(monkeypatch):
    """Random values of one bit count share few blocks, so most pairs are never compared."""
    rng = np.random.default_rng(1)
    values = np.packbits(rng.permuted(np.tile([0, 1], (20_000, 32)).astype(np.uint8), axis=1), axis=1).view(np.uint64).ravel()
    compared, count = [], np.bitwise_count

    def counted(bits, **options):
        compared.append(bits.size if bits.shape[-1] > 4 else 0)
        return count(bits, **options)

    monkeypatch.setattr(np, "bitwise_count", counted)
    simhash.close_groups(values, len(values), 4)
    assert 0 < sum(compared) < len(values) ** 2 / 12
