"""Overlapping subsets of a DataFrame, encoded as a membership bitmask on each row.

Cross-validation trains on many subsets of the same rows. A bitmask lets all subsets be processed
in a single scan without duplicating rows.
"""

from collections.abc import Sequence

from cohortkit.functions.expressions import array

MEMBERSHIP = "_membership"

# Row blocks store the mask as a double, which can represent this many bits exactly.
MAX_SUBSETS = 52


def membership_mask(conditions: Sequence[str]) -> str:
    """Build a bitmask expression in which bit ``i`` is set when condition ``i`` is true."""
    if not 0 < len(conditions) <= MAX_SUBSETS:
        raise ValueError(
            f"A mask holds 1 to {MAX_SUBSETS} subsets, not {len(conditions)}"
        )
    return " | ".join(
        f"if({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )


def in_subset(subset: int | str, mask: str = MEMBERSHIP) -> str:
    return f"getbit({mask}, {subset}) = 1"


def count_per_subset(num_subsets: int) -> str:
    """Build an aggregate expression that returns an array of row counts, one per subset."""
    return array(f"sum(getbit({MEMBERSHIP}, {bit}))" for bit in range(num_subsets))
