"""Column-level helpers: safe arithmetic, rounding, guarded statistics and label classifiers."""

from dugout.functions.numeric import exact_mean, exact_sum, pop_corr, pop_slope, rnd, sdiv

__all__ = ["exact_mean", "exact_sum", "pop_corr", "pop_slope", "rnd", "sdiv"]
