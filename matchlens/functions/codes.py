"""Column expressions that decode the text codes of the match table.

Every field of a match row is text. Codes are matched exactly (no trimming,
no numeric reading) so that unusual text is never mistaken for a real code;
numeric keys (cluster and game mode) are read with a strict base-10 rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Team codes of the match table: a hero cell or winner field holding exactly
# "1" means radiant, exactly "-1" means dire.
RADIANT_CODE = "1"
DIRE_CODE = "-1"
RADIANT = "radiant"
DIRE = "dire"
DRAW = "draw"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_team(code: Column | str) -> Column:
    """'radiant' for exactly '1', 'dire' for exactly '-1', else NULL."""
    code = as_column(code)
    return F.when(code == F.lit(RADIANT_CODE), F.lit(RADIANT)).when(
        code == F.lit(DIRE_CODE), F.lit(DIRE)
    )


def decode_winner(code: Column | str) -> Column:
    """Team label of a winner code; any unrecognised code (NULL included) is a draw."""
    return F.coalesce(decode_team(code), F.lit(DRAW))


def parse_base10(text: Column | str) -> Column:
    """Read text as an optionally signed base-10 integer after trimming white space.

    Anything else ('2.0', 'x', '1e3', empty text, NULL, out-of-range values)
    is NULL. Spark's ``try_cast`` to bigint implements exactly this rule
    (leading and trailing white space allowed, ASCII digits only, no
    fraction or exponent, NULL on overflow) without a regular expression.
    """
    return as_column(text).try_cast("bigint")


def win_rate(wins: Column | str, games: Column | str) -> Column:
    """100 * wins / games as a double, multiplying first; NULL when games is 0."""
    return F.try_divide(F.lit(100) * as_column(wins), as_column(games)).cast("double")
