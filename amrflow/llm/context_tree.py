"""A context tree over bytes, mixed by context-tree weighting.

The context of a byte is the bytes before it, latest first.  Every byte is
eight binary decisions, and each node of the tree has a Krichevsky-Trofimov
estimate for each decision.  Weighting mixes the estimates of all depths by how
well each would have coded the training bytes, so no depth is chosen by hand.

A string's code holds its context and then one more byte, the latest lowest.
Nodes of two or more bytes belong to the subtree of the last two, which can be
handled without the others once the nodes above are known.  A decision is named
by a one and the bits before it.
"""

from __future__ import annotations

def log_gamma(x):
    """Natural logarithm of the gamma function for arrays of positive numbers."""
    import numpy as np

    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3) - shift


def _estimate(zero, one):
    """Natural log-probability that the estimate gives these numbers of zeros and ones."""
    import numpy as np

    return log_gamma(zero + .5) + log_gamma(one + .5) - log_gamma(zero + one + 1) - np.log(np.pi)


def _weigh(zero, one, below):
    """Weighted log-probability of nodes, and the share of their own estimate in it."""
    import numpy as np

    own = _estimate(zero, one)
    weighted = np.logaddexp(own, below) - np.log(2)
    return weighted, np.exp(own - np.log(2) - weighted)


def _mix(above, zero, one, share):
    """Go one level down: what is mixed, the weight left, and the estimate of the longest context seen."""
    import numpy as np

    mixed, left, last = above
    seen, own = zero + one > 0, (one + .5) / (zero + one + 1)
    return (mixed + np.where(seen, left * share * own, 0), left * np.where(seen, 1 - share, 1), np.where(seen, own, last))


def _levels(codes, n, depth, k):
    """For the decision on bit ``k``: place of each code among the longest nodes, and all levels, longest first.

    A level has its nodes' keys, zeros, ones, weighted log-probabilities, shares, and the place of each one's parent.
    """
    import numpy as np

    byte = codes & 255
    keys, place = np.unique(codes >> 8 << 8 | 1 << k | byte >> 8 - k, return_inverse=True)
    bit = byte >> 7 - k & 1
    zero, one = (np.bincount(place, n * (bit == b), len(keys)) for b in (0, 1))
    weighted, share, levels = _estimate(zero, one), np.ones(len(keys)), []
    for d in range(depth - 1, 1, -1):
        shorter, parent = np.unique(keys & (1 << 8 * d + 8) - 1, return_inverse=True)
        levels.append((keys, zero, one, weighted, share, parent))
        zero, one, below = (np.bincount(parent, x, len(shorter)) for x in (zero, one, weighted))
        keys = shorter
        weighted, share = _weigh(zero, one, below)
    return place, [*levels, (keys, zero, one, weighted, share, None)]


def subtree_roots(codes, n, depth):
    """Latest byte and decision (as one key), zeros, ones and weighted log-probability of all nodes of two bytes."""
    import numpy as np

    roots = [_levels(codes, n, depth, k)[1][-1][:4] for k in range(8)]
    keys, *sums = (np.concatenate(x) for x in zip(*roots))
    return keys & 0xffff, *sums


def top(keys, zero, one, weighted):
    """What ``_mix`` gives for every key of latest byte and decision, from summed ``subtree_roots``."""
    import numpy as np

    z, o, below = np.zeros((3, 256, 256))
    for table, values in ((z, zero), (o, one), (below, weighted)):
        table.ravel()[keys] = values
    inner, share = _weigh(z, o, below)
    z0, o0 = z.sum(0), o.sum(0)
    start = _mix((0., 1., .5), z0, o0, _weigh(z0, o0, inner.sum(0))[1])
    return tuple(x.ravel() for x in _mix(start, z, o, share))


def log10_probabilities(codes, n, depth, above):
    """log10 probability of each code's last byte after its context; ``above`` comes from ``top``."""
    import numpy as np

    total = np.zeros(len(codes))
    for k in range(8):
        place, levels = _levels(codes, n, depth, k)
        state = tuple(x[levels[-1][0] & 0xffff] for x in above)
        for keys, zero, one, _, share, parent in reversed(levels):
            state = _mix(state if parent is None else tuple(x[parent] for x in state), zero, one, share)
        mixed, left, last = state
        ones = np.clip(mixed + left * last, 1e-9, 1 - 1e-9)[place]
        total += np.log10(np.where(codes >> 7 - k & 1, ones, 1 - ones))
    return total
