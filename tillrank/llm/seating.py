"""Sampling of per-dish table counts in a Pitman-Yor Chinese restaurant process.

With discount d, the seating arrangements of c customers at t tables have total weight S(c, t), a
generalised Stirling number (Teh, 2006). Given the new-table weight x, the probability of t tables is
proportional to S(c, t) x^t.
"""

import numpy as np

# Up to this many customers, sampling is exact and uses a lookup table of Stirling numbers.
MAX_EXACT_CUSTOMERS = 512

_CELL_BATCH_SIZE = 1 << 18


def log_stirling(max_customers: int, discount: float) -> np.ndarray:
    """Compute log S(c, t) for all c and t from 0 to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    np.fill_diagonal(log_s, 0)
    for c in range(1, max_customers):
        log_existing_weight = np.log(c - discount * np.arange(1, c + 1))
        log_s[c + 1, 1 : c + 1] = np.logaddexp(
            log_s[c, :c], log_s[c, 1 : c + 1] + log_existing_weight
        )
    return log_s


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and new-table weight."""
    table_counts = np.minimum(customers, 1)
    use_exact = (customers > 1) & (customers <= MAX_EXACT_CUSTOMERS)
    log_s = log_stirling(customers.max(where=use_exact, initial=1), discount)
    for power in range(1, MAX_EXACT_CUSTOMERS.bit_length()):
        width = 1 << power
        bucket_indices = np.flatnonzero((customers > width // 2) & (customers <= width))
        for offset in range(0, len(bucket_indices), _CELL_BATCH_SIZE // width):
            batch = bucket_indices[offset : offset + _CELL_BATCH_SIZE // width]
            logits = log_s[customers[batch], 1 : width + 1]
            logits += np.outer(np.log(weights[batch]), np.arange(logits.shape[1]))
            cum_weights = np.exp(logits - logits.max(1, keepdims=True)).cumsum(1)
            table_counts[batch] += (
                cum_weights < cum_weights[:, -1:] * rng.random((len(batch), 1))
            ).sum(1)
    use_approx = customers > MAX_EXACT_CUSTOMERS
    table_counts[use_approx] = sample_table_counts_approx(
        customers[use_approx], weights[use_approx], discount, rng
    )
    return table_counts


def sample_table_counts_approx(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts by saddle-point approximation, at a cost independent of customer count.

    The table sizes form a Poisson process conditioned on their sum. Exponential tilting by z^size,
    where x z (1 - z)^(d - 1) = c - 1, gives the mean number of tables beyond the first.
    """
    low = np.full(len(customers), -200.0)
    high = np.zeros(len(customers))
    for _ in range(50):
        mid = (low + high) / 2
        exceeds_target = np.log(-weights * np.expm1(mid)) + (
            discount - 1
        ) * mid > np.log(customers - 1)
        low = np.where(exceeds_target, mid, low)
        high = np.where(exceeds_target, high, mid)
    mean = -weights / discount * np.expm1(discount * low)
    return 1 + rng.binomial(customers - 1, np.minimum(mean / (customers - 1), 1))
