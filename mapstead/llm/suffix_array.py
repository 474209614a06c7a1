"""Build a shard's suffix array with the DC3 algorithm (Kärkkäinen and Sanders, 2003).

{1, 2} is a difference cover modulo 3: for any two suffixes, a common shift of at most two moves
both to positions in the cover. The suffixes at those positions (the sample) are sorted first, and
their ranks determine the order of the rest.
"""

import numpy as np

from mapstead.functions.ragged import changes


def _argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort ``keys``, using a much faster value sort when key and index pack into one int64."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)


def _dense_rank(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's 1-based dense rank and the indices that sort the keys."""
    order = _argsort(keys)
    ranks = np.empty_like(order)
    ranks[order] = np.cumsum(changes(keys[order]))
    return ranks, order


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. Symbols must be positive integers."""
    size = len(symbols)
    if size < 3:
        return np.array(
            sorted(range(size), key=lambda start: symbols[start:].tolist()), np.int64
        )
    text = np.concatenate((symbols, [0, 0, 0]), dtype=np.int64)
    alphabet_size = int(text.max()) + 1
    pairs = text[:-1] * alphabet_size + text[1:]
    if alphabet_size**2 * max(alphabet_size, size + 1) >= 1 << 63:
        pairs, _ = _dense_rank(pairs)

    # Rank the sampled triples and recurse on the ranks if there are ties. The mod-1 half of the
    # sample ends in a padded triple, so comparisons never cross into the mod-2 half.
    sample = np.concatenate((np.arange(1, size + 1, 3), np.arange(2, size, 3)))
    triple_ranks, order = _dense_rank(pairs[sample] * alphabet_size + text[sample + 2])
    if triple_ranks[order[-1]] < len(sample):
        order = build_suffix_array(triple_ranks)
    if size % 3 == 1:
        order = order[1:]
    is_mod1 = order < (size + 2) // 3
    sample = sample[order]
    suffix_ranks = np.zeros(size + 3, np.int64)
    suffix_ranks[sample] = np.arange(1, len(sample) + 1)

    # Merge by counting the mod-1 and mod-2 suffixes that sort before each mod-0 suffix.
    mod1_keys = text[:-1] * size + suffix_ranks[1:]
    mod2_keys = pairs[:-1] * size + suffix_ranks[2:]
    mod0_starts = 3 * _argsort(mod1_keys[:size:3])
    output_idx = np.arange(len(mod0_starts))
    for mask, keys in (is_mod1, mod1_keys), (~is_mod1, mod2_keys):
        output_idx += np.searchsorted(keys[sample.compress(mask)], keys[mod0_starts])
    suffix_array = np.full(size, -1)
    suffix_array[output_idx] = mod0_starts
    suffix_array[np.flatnonzero(suffix_array < 0)] = sample
    return suffix_array
