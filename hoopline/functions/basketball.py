"""Basketball rules shared by all reports, as SQL expressions over the plays table."""

from __future__ import annotations

from hoopline.functions.numbers import INTEGER_PATTERN

# Length of regulation, and the late-game and close-game thresholds.
REGULATION_PERIODS = 4
PERIOD_SECONDS = 720
LATE_GAME_SECONDS = 300
CLOSE_GAME_POINTS = 5

# Sequence numbers can repeat within a game, so the play id is the tie-breaker.
PLAY_ORDER = ("sequence_number", "play_id")

HAS_SCORE = "(home_score IS NOT NULL AND away_score IS NOT NULL)"
# A play is eligible for scoring when all required model inputs are non-null.
IS_ELIGIBLE = (
    f"({HAS_SCORE} AND score_margin IS NOT NULL AND seconds_remaining IS NOT NULL)"
)
IS_LATE = f"(seconds_remaining <= {LATE_GAME_SECONDS})"
PHASE = (
    f"CASE {IS_LATE} WHEN true THEN 'late' WHEN false THEN 'early' ELSE 'unknown' END"
)


def is_valid_clock(clock: str) -> str:
    """Check whether a clock is in ``M:S`` format; false for null."""
    return rf"coalesce({clock} RLIKE r'^{INTEGER_PATTERN}:{INTEGER_PATTERN}\z', false)"


def seconds_remaining(clock: str, period: str) -> str:
    """Compute the seconds left in regulation, or in the current overtime, from an ``M:S`` clock.

    Any other format, such as the ``45.2`` shown in a period's last minute, returns null.
    """
    is_valid = is_valid_clock(clock)
    minutes = f"try_cast(substring_index({clock}, ':', 1) AS DOUBLE)"
    seconds = f"try_cast(substring_index({clock}, ':', -1) AS DOUBLE)"
    later_period_seconds = (
        f"greatest({REGULATION_PERIODS}L - {period}, 0) * {PERIOD_SECONDS}"
    )
    total = f"{later_period_seconds} + greatest(60 * {minutes} + {seconds}, 0)"
    return f"IF({period} IS NOT NULL AND {is_valid}, try_cast({total} AS INT), NULL)"


def regulation_period(seconds: str) -> str:
    """Return the regulation period for the given number of seconds remaining."""
    periods_left = (
        f"least(greatest(ceil({seconds} / {PERIOD_SECONDS}), 1), {REGULATION_PERIODS})"
    )
    return f"({REGULATION_PERIODS} + 1 - {periods_left})"


def margin(points: str, opponent_points: str) -> str:
    """Return the score difference; null if either score is null or the result overflows."""
    return f"try_subtract({points}, {opponent_points})"


def winner(home_score: str, away_score: str) -> str:
    """Return ``Home`` if the home team is strictly ahead, otherwise ``Away`` (including ties)."""
    return f"IF({home_score} > {away_score}, 'Home', 'Away')"


def lead_changed(previous_margin: str, current_margin: str) -> str:
    """Check whether two margins have opposite signs. A change to or from a tie does not count."""
    return f"(sign({previous_margin}) * sign({current_margin}) < 0)"
