"""Fixed thresholds and value lists shared by the jobs.

Every threshold is a default parameter of the function that uses it; these names
only keep the numbers in one place.
"""

from __future__ import annotations

# Cashtag: a dollar sign followed by one to five capital letters A-Z, no word boundary.
CASHTAG_PATTERN = r"\$([A-Z]{1,5})"

# Forum communities accepted by the staging data test.
ACCEPTED_COMMUNITIES = ("wallstreetbets", "investing", "stocks", "options")

# Default community stamped on posts loaded from an export.
DEFAULT_COMMUNITY = "wallstreetbets"

# Author names that stand for no real person; compared case-sensitively.
BLOCKED_AUTHORS = ("[deleted]", "AutoModerator")

# Posts scoring at least this many votes count as high engagement.
HIGH_ENGAGEMENT_SCORE = 1000

# Daily returns (percent) that count as a big and a huge move.
BIG_MOVE_PCT = 5.0
HUGE_MOVE_PCT = 10.0

# A ticker-day with at least this many mentions is a mention spike.
SPIKE_MENTIONS = 10

# Divergence: busy day with a falling price, or a quiet day with a rising price.
DIVERGENCE_BUSY = 10
DIVERGENCE_DROP_PCT = -2.0
DIVERGENCE_QUIET = 5
DIVERGENCE_RISE_PCT = 5.0

# A spike is predictive when the absolute three-day return reaches this.
PREDICTIVE_MOVE_PCT = 5.0

# Forward-return horizons in trading rows.
HORIZONS = (1, 3, 5, 10)

# Trailing baseline frame: this row and the six before it.
BASELINE_ROWS = 7

# Anomaly grades on the unrounded ratios.
HIGH_MENTION_RATIO = 3
HIGH_VOLUME_RATIO = 2
MEDIUM_MENTION_RATIO = 2

# Hours per day used for the mentions-per-hour rate.
HOURS_PER_DAY = 24

# Posts written more than this many days before their load count as late.
LATE_POST_DAYS = 14

# Load time stamped on rows loaded by the standalone jobs; later than every stored load.
DEFAULT_LOAD_TIME = "2024-01-01 00:00:00"
