"""Deterministic pseudorandom values derived by hashing a row's key.

Unlike ``rand()``, they do not depend on partitioning, so results are reproducible across task
retries, job restarts and cluster sizes.
"""

import zlib


def derive_seed(*parts: object) -> int:
    """Derive a deterministic seed from ``parts``, e.g. for sampling within a single run."""
    return zlib.crc32("/".join(map(str, parts)).encode())


def uniform(key: str, seed: int) -> str:
    """Generate a uniform value in the open interval (0, 1) for each ``key``."""
    return f"((shiftrightunsigned(xxhash64({seed}L, {key}), 12) + 0.5D) / {2**52}D)"


def sample_indices(size: str, count: int, key: str, seed: int) -> str:
    """Sample ``min(count, size)`` indices below ``size`` without replacement, in random order.

    Each draw is uniform over the remaining indices, so the cost is independent of population size.
    """
    draw = f"int(pmod(xxhash64({seed}L, {key}, turn), {size} - turn))"
    steps = f"sequence(least({size}, {count}) - 1, 0)"
    # Fold the draws in reverse, incrementing later indices that are at or above the current draw.
    prepend = "(later, at) -> array_prepend(transform(later, it -> if(it < at, it, it + 1)), at)"
    indices = (
        f"aggregate(transform({steps}, turn -> {draw}), array_repeat(0, 0), {prepend})"
    )
    return f"if(least({size}, {count}) > 0, {indices}, array())"
