"""In-game purchases: revenue reports and customer personas."""

from tallywise.jobs.games.personas import persona_lookup, persona_segments
from tallywise.jobs.games.revenue import game_price_pivot, game_revenue_breakdown

__all__ = [
    "game_price_pivot",
    "game_revenue_breakdown",
    "persona_lookup",
    "persona_segments",
]
