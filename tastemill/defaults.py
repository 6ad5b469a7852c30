"""Default parameter values shared across jobs."""

SEED = 125
SAMPLE_FRACTION = 0.1

RANK = 8
REG = 0.01
ITERATIONS = 5

# Hyperparameter grid: every combination of rank and regularisation strength is evaluated.
GRID_RANKS = (10, 50, 100, 150)
GRID_REGS = (0.01, 0.1, 1.0, 1.5)

# Top-k cutoffs: long lists are used for model evaluation, short lists for serving.
LONG_LIST_K = 500
SHORT_LIST_K = 10

# Round fitted values to this many decimals to hide floating-point noise from summation order.
DECIMALS = 9
