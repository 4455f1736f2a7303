"""Item scores computed from upvote and total vote counts."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tallywise.functions.sqltext import literal, quote


def votes_valid(upvotes: str, total: str) -> Column:
    """Check that both counts are non-null and the upvote count is between zero and the total."""
    return expr(
        f"coalesce({quote(upvotes)} >= 0 AND {quote(upvotes)} <= {quote(total)}, false)"
    )


def vote_difference(upvotes: str, total: str) -> Column:
    """Return upvotes minus downvotes."""
    return expr(f"{quote(upvotes)} - ({quote(total)} - {quote(upvotes)})")


def vote_ratio(upvotes: str, total: str) -> Column:
    """Return the proportion of upvotes, or 0 if there are none."""
    return expr(
        f"if({quote(upvotes)} = 0, 0D, try_divide({quote(upvotes)}, {quote(total)}))"
    )


def wilson_lower_bound(upvotes: str, total: str, confidence: float = 0.95) -> Column:
    """Return the lower bound of the Wilson (1927) score interval for the upvote ratio, or 0 with no upvotes.

    Unlike the raw ratio, it ranks 90 of 100 above 2 of 2.
    """
    if not 0 < confidence < 1:
        raise ValueError(
            f"confidence must lie strictly between 0 and 1, not {confidence}"
        )
    z = NormalDist().inv_cdf((1 + confidence) / 2)
    u = f"double({quote(upvotes)})"
    n = f"double({quote(total)})"
    z2 = literal(z * z)
    margin = f"{literal(z)} * sqrt({z2} + try_divide(4 * {u} * ({n} - {u}), {n}))"
    return expr(f"if({u} = 0, 0D, (2 * {u} + {z2} - {margin}) / (2 * ({n} + {z2})))")
