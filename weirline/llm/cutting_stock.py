"""Plan sequence packing from a length histogram using the cutting-stock configuration LP.

A configuration is a multiset of chunk lengths that fits in one sequence. The linear program chooses
how often to use each configuration so that the demand for every length is met with the fewest
sequences. Its size depends only on the sequence capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from weirline.llm import ragged

Configuration = tuple[int, ...]

_MAX_ROUNDING_PASSES = 16

# Each solve runs pricing rounds that add configurations, then rounds that only update the weights.
_PRICING_ROUNDS, _SETTLING_ROUNDS = 8, 3
_UPDATES_PER_ROUND = 16
_KNAPSACKS_PER_ROUND = 3
_LENGTHS_PER_KNAPSACK = 160

# Early stopping for exact pricing: rounds to wait, and minimum relative drop in sequence count.
_PATIENCE, _LEAST_SAVING = 8, 1e-5

# Fraction of the demand initially assigned to the configurations from one knapsack.
_ENTRY_SHARE = 0.02

# Fraction of a round's final weight correction that carries over to the next round.
_SMOOTHING_FACTOR = 0.7


@dataclass(frozen=True)
class _Pool:
    """Sparse matrix with one row per configuration and entries of (``length``, ``copies``)."""

    length: np.ndarray
    copies: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, configurations: Iterable[Configuration]) -> "_Pool":
        entries = [list(Counter(config).items()) for config in configurations]
        length, copies = np.concatenate(entries).T
        return cls(
            length,
            copies.astype(float),
            ragged.lengths_to_offsets(list(map(len, entries))),
        )

    def __add__(self, other: "_Pool") -> "_Pool":
        return _Pool(
            np.append(self.length, other.length),
            np.append(self.copies, other.copies),
            np.append(self.bounds, self.bounds[-1] + other.bounds[1:]),
        )

    def totals(self, per_length: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.copies * per_length[self.length], self.bounds[:-1])

    def coverage(self, usage: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(
            self.length, self.copies * np.repeat(usage, np.diff(self.bounds)), size
        )

    def fair_uses(self, demand: np.ndarray) -> np.ndarray:
        """Return each configuration's maximum usage if every length's demand is split evenly."""
        total_copies = np.bincount(self.length, self.copies, len(demand))
        return np.minimum.reduceat(
            demand[self.length] / total_copies[self.length], self.bounds[:-1]
        )

    def select(self, mask: np.ndarray) -> "_Pool":
        sizes = np.diff(self.bounds)
        entry_mask = np.repeat(mask, sizes)
        return _Pool(
            self.length[entry_mask],
            self.copies[entry_mask],
            ragged.lengths_to_offsets(sizes[mask]),
        )


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter[Configuration]:
    """Return the number of sequences per configuration, covering the histogram exactly.

    Rounds the fractional solution and re-solves the LP on the residual demand until best-fit
    decreasing can pack the remainder within the lower bound. If pricing on sampled lengths does not
    reach the bound, restarts with exact pricing over all lengths. The result is deterministic and
    never worse than the solver's initial integer solution.
    """
    if any(not 0 < length <= capacity for length in histogram):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    demand = np.zeros(capacity + 1, np.int64)
    demand[list(histogram)] = list(histogram.values())
    min_sequences = lower_bound(histogram, capacity)
    best_plan = _best_fit_decreasing(demand)
    for exact_pricing in (False, True):
        for plan in _generate_rounded_plans(demand.copy(), exact_pricing):
            if plan.total() == min_sequences:
                return plan
            best_plan = min(best_plan, plan, key=Counter.total)
    return best_plan


def lower_bound(histogram: dict[int, int], capacity: int) -> int:
    """Return the Martello-Toth lower bound on the number of sequences."""
    lengths = np.array(list(histogram), np.int64)
    counts = np.array(list(histogram.values()))

    def compute_bound(threshold: int) -> int:
        sizes = np.where(
            lengths > capacity - threshold, capacity, lengths * (lengths >= threshold)
        )
        return -(-int(sizes @ counts) // capacity)

    return max(map(compute_bound, range((capacity + 1) // 2 + 1)))


def _generate_rounded_plans(
    demand: np.ndarray, exact_pricing: bool
) -> Iterator[Counter[Configuration]]:
    """Yield complete plans, each leaving less for best-fit decreasing. Mutates ``demand``."""
    capacity = len(demand) - 1
    rng = np.random.default_rng(0)
    rounded = Counter({(capacity,): int(demand[capacity])})
    demand[capacity] = 0
    for _ in range(_MAX_ROUNDING_PASSES):
        if not demand.any():
            return
        rounded += _round_solution(
            *_solve_lp_relaxation(demand, rng, exact_pricing), demand, rng
        )
        yield rounded + _best_fit_decreasing(demand)


def _solve_lp_relaxation(
    demand: np.ndarray, rng: np.random.Generator, exact_pricing: bool
) -> tuple[_Pool, np.ndarray]:
    """Solve the LP relaxation and return the configurations with their fractional usage.

    Runs multiplicative weight updates from a feasible solution. Each length's weight is multiplied
    by its demand-to-coverage ratio. Each configuration's usage is multiplied by the geometric mean
    of its chunks' weights, penalized for unused capacity. The log weights approach the LP's dual
    prices, which the knapsack subproblems use to find better configurations (column generation).
    Exact pricing adds a knapsack over all lengths to every pricing round and continues until the
    sequence count stops decreasing.
    """
    lengths = np.arange(len(demand))
    active_lengths = np.flatnonzero(demand)
    initial_plan = _best_fit_decreasing(demand)
    pool = _Pool.of(initial_plan)
    usage = np.array(list(initial_plan.values()), float)
    log_weights = np.zeros(len(demand))
    objectives, settling_rounds = [], 0
    while settling_rounds < _SETTLING_ROUNDS:
        mean_waste = lengths[-1] - np.average(pool.totals(lengths), weights=usage)
        temperature = max(1, 4 * mean_waste)
        objectives.append(demand @ lengths / (lengths[-1] - mean_waste))
        pricing_done = (
            _has_converged(objectives)
            if exact_pricing
            else len(objectives) > _PRICING_ROUNDS
        )
        if settling_rounds or pricing_done:
            settling_rounds += 1
        else:
            samples = [
                _sample_lengths(demand, rng) for _ in range(_KNAPSACKS_PER_ROUND)
            ]
            for item_lengths in (
                [*samples, active_lengths] if exact_pricing else samples
            ):
                new_configs = _solve_pricing_problem(
                    lengths + temperature * log_weights, demand, item_lengths
                )
                pool = pool + new_configs
                usage = np.append(usage, _ENTRY_SHARE * new_configs.fair_uses(demand))

        waste = lengths[-1] - pool.totals(lengths)
        chunk_counts = pool.totals(np.ones(len(demand)))
        prev_log_weights = log_weights[active_lengths]
        for _ in range(_UPDATES_PER_ROUND):
            correction = np.log(
                demand[active_lengths]
                / pool.coverage(usage, len(demand))[active_lengths]
            )
            log_weights[active_lengths] = prev_log_weights + correction
            gain = (pool.totals(log_weights) - waste / temperature) / chunk_counts
            usage = np.maximum(usage * np.exp(np.minimum(gain, 20)), 1e-9)
        log_weights[active_lengths] = prev_log_weights + _SMOOTHING_FACTOR * correction
        keep_mask = (usage > 1e-6) | (np.arange(len(usage)) < len(initial_plan))
        pool = pool.select(keep_mask)
        usage = usage[keep_mask]
    return pool, usage


def _has_converged(objectives: list[float]) -> bool:
    """Return whether the objective (fractional sequence count) has stopped improving."""
    earlier = objectives[1:-_PATIENCE]
    recent = objectives[-_PATIENCE:]
    return bool(earlier) and min(recent) >= (1 - _LEAST_SAVING) * min(earlier)


def _sample_lengths(demand: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    active_lengths = np.flatnonzero(demand)
    sample_size = min(_LENGTHS_PER_KNAPSACK, (len(active_lengths) + 1) // 2)
    return rng.choice(
        active_lengths,
        sample_size,
        replace=False,
        p=demand[active_lengths] / demand.sum(),
    )


def _solve_pricing_problem(
    prices: np.ndarray, demand: np.ndarray, item_lengths: np.ndarray
) -> _Pool:
    """Find the highest-value configurations with a bounded knapsack over ``item_lengths``.

    The DP table holds the optimum for every capacity, so each length outside ``item_lengths`` seeds
    a configuration that the table completes. If there are no such lengths, every length is used as
    a seed, provided its demand allows the extra chunk.
    """
    capacity = len(demand) - 1
    active_lengths = np.flatnonzero(demand)
    items = []
    for length in item_lengths.tolist():
        remaining = min(int(demand[length]), capacity // length)
        copies = 1
        while remaining:
            items.append((length, min(copies, remaining)))
            remaining = remaining - min(copies, remaining)
            copies = 2 * copies

    # Store one bit per item and capacity to keep the table small even when all lengths are used.
    best_values = np.zeros(capacity + 1)
    decisions = []
    for length, copies in items:
        size = length * copies
        with_item = np.append(
            best_values[:size], best_values[:-size] + copies * prices[length]
        )
        if (is_better := with_item > best_values).any():
            decisions.append((length, copies, np.packbits(is_better)))
            np.maximum(best_values, with_item, out=best_values)

    seeds = np.append(
        0,
        (
            np.setdiff1d(active_lengths, item_lengths)
            if len(item_lengths) < len(active_lengths)
            else active_lengths
        ),
    )
    free_space = capacity - seeds
    seed_copies = np.sign(seeds)
    entries = [np.stack([np.arange(len(seeds)), seeds, seed_copies])[:, 1:]]
    for length, copies, bits in reversed(decisions):
        if len(selected := np.flatnonzero(np.unpackbits(bits)[free_space])):
            entries.append(np.stack(np.broadcast_arrays(selected, length, copies)))
            free_space[selected] -= length * copies
            seed_copies[selected] += copies * (seeds[selected] == length)
    entries = np.concatenate(entries, axis=1)
    config_idx, length, copies = entries[:, np.argsort(entries[0], kind="stable")]
    sizes = np.bincount(config_idx, minlength=len(seeds))
    pool = _Pool(length, copies.astype(float), ragged.lengths_to_offsets(sizes))
    return pool.select((sizes > 0) & (seed_copies <= demand[seeds]))


def _round_solution(
    pool: _Pool, usage: np.ndarray, demand: np.ndarray, rng: np.random.Generator
) -> Counter[Configuration]:
    """Round ``usage``, largest first, capped by the remaining ``demand`` (updated in place).

    Values below 0.5 use randomized rounding so that a solution of many small values is not lost.
    """
    order = np.argsort(-usage, kind="stable")
    round_up = rng.random(len(usage)) < usage
    rounded = np.where(usage < 0.5, round_up, np.floor(usage + 0.5)).astype(np.int64)[
        order
    ]
    remaining, plan = demand.tolist(), Counter()
    lengths = pool.length.tolist()
    copies = pool.copies.astype(int).tolist()
    for config_idx, count in zip(
        order[rounded > 0].tolist(), rounded[rounded > 0].tolist()
    ):
        entries = range(pool.bounds[config_idx], pool.bounds[config_idx + 1])
        config = sorted(
            (lengths[e] for e in entries for _ in range(copies[e])), reverse=True
        )
        count = min(
            count,
            *(remaining[length] // config.count(length) for length in set(config)),
        )
        for length in config:
            remaining[length] -= count
        plan[tuple(config)] += count
    demand[:] = remaining
    return +plan


def _best_fit_decreasing(demand: np.ndarray) -> Counter[Configuration]:
    """Pack the demand with best-fit decreasing, filling identical sequences in batches."""
    capacity = len(demand) - 1
    groups: list[tuple[int, Configuration, int]] = []
    for length in np.flatnonzero(demand)[::-1].tolist():
        remaining = int(demand[length])
        while remaining:
            idx = bisect_left(groups, (length,))
            free_space, config, count = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), remaining)
            )
            copies = min(free_space // length, remaining)
            n_filled = min(count, remaining // copies)
            insort(
                groups,
                (free_space - copies * length, config + copies * (length,), n_filled),
            )
            if config and count > n_filled:
                insort(groups, (free_space, config, count - n_filled))
            remaining -= copies * n_filled
    plan = Counter()
    for _, config, count in groups:
        plan[config] += count
    return plan
