"""Task-local sampling of seating arrangements for the Pitman-Yor Chinese restaurant process.

Predictions depend only on the table count of each dish, not on individual customer assignments. All
customers of a dish are therefore resampled together, by drawing the table count from its exact
conditional distribution in a single blocked Gibbs step (Gasthaus and Teh, 2010).
"""

import numpy as np

# Above this count, a dish's customers are split into equal groups of at most this size. The groups
# have one table in common.
MAX_EXACT_CUSTOMERS = 1024

_CELLS_PER_BATCH = 2**18


def log_stirling_numbers(max_customers: int, discount: float) -> np.ndarray:
    """Compute the generalized Stirling numbers in log space.

    Entry `[c, t]` is the log of the total weight of all seatings of `c` customers at `t` tables.
    """
    log_stirling = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_stirling[1, 1] = 0.0
    for n in range(1, max_customers):
        table_counts = np.arange(1, n + 1)
        existing_table_term = log_stirling[n, 1 : n + 1] + np.log(
            n - discount * table_counts
        )
        log_stirling[n + 1, 1 : n + 1] = np.logaddexp(
            existing_table_term, log_stirling[n, :n]
        )
        log_stirling[n + 1, n + 1] = 0.0
    return log_stirling


def sample_table_counts(
    customer_counts: np.ndarray,
    new_table_weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each dish's table count, given its customer count and new-table weight.

    The probability of `t` tables is proportional to the corresponding Stirling number times
    `new_table_weights ** t`.
    """
    table_counts = np.ones(len(customer_counts), np.int64)
    n_groups = -(-customer_counts // MAX_EXACT_CUSTOMERS)
    group_sizes = customer_counts // n_groups
    log_weights = np.log(new_table_weights / n_groups)
    max_group_size = int(group_sizes.max(initial=1))
    log_stirling = log_stirling_numbers(max_group_size, discount)[:, 1:]
    prev_width = 1
    while prev_width < max_group_size:
        width = min(max_group_size, prev_width + 1 + prev_width // 2)
        dish_idx = np.flatnonzero((group_sizes > prev_width) & (group_sizes <= width))
        extra_tables = np.arange(width)
        for batch in np.array_split(
            dish_idx, 1 + len(dish_idx) * width // _CELLS_PER_BATCH
        ):
            probs = (
                log_stirling[group_sizes[batch], :width]
                + log_weights[batch, None] * extra_tables
            )
            probs = np.exp(probs - probs.max(axis=1, keepdims=True))
            probs /= probs.sum(axis=1, keepdims=True)
            table_counts[batch] += (
                rng.multinomial(n_groups[batch], probs) @ extra_tables
            )
        prev_width = width
    return table_counts


def sample_table_weight(
    table_counts: np.ndarray | int,
    discount: float,
    strength: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample each restaurant's new-table weight, with mean `strength + discount * table_counts`.

    Conditioned on this auxiliary variable, the dishes of a restaurant are independent.
    """
    if discount == 0:
        return np.full(np.shape(table_counts), strength)
    return discount * rng.standard_gamma(strength / discount + table_counts)
