"""Business constants shared across jobs."""

from datetime import timedelta

# A departure counts as delayed when it is at least this many minutes behind schedule.
DELAY_THRESHOLD_MIN = 15

# Predictions are made this long before the scheduled departure; that timestamp is the flight's cutoff.
PREDICTION_LEAD = timedelta(minutes=180)

# Snapshots loaded later than this after the scheduled departure no longer change a flight's label.
LABEL_HORIZON = timedelta(hours=6)

# A feed is stale when no data has been loaded for this long.
FRESHNESS_LIMIT = timedelta(minutes=75)

# The time range of departures requested by each poll.
POLL_WINDOW = timedelta(hours=3)

# The time between two scheduled runs.
RUN_INTERVAL = timedelta(hours=6)

# The maximum age at which a weather observation is still valid.
OBSERVATION_LIFETIME = timedelta(hours=6)

# Airports within this radius are assumed to have the same weather.
NEIGHBOUR_RADIUS_KM = 500.0

# HyperLogLog precision for approximate distinct counts: 2^13 buckets give a standard error near 1%.
SKETCH_BITS = 13

# Metadata added to every landed departure row.
DEPARTURE_PROVIDER = "boardfeed"
DEPARTURE_SCHEMA_VERSION = "1.0"

# SQL predicates on silver rows. A cancelled flight is never counted as delayed as well.
IS_CANCELLED = "(status_normalized = 'cancelled')"
IS_COMPLETED = "(status_normalized IN ('departed', 'arrived'))"
IS_LATE = f"(dep_delay_min >= {DELAY_THRESHOLD_MIN})"
IS_DELAYED = f"(NOT {IS_CANCELLED} AND {IS_LATE})"
IS_BAD_WEATHER = (
    "coalesce(condition_main IN ('Thunderstorm', 'Snow', 'Fog')"
    " OR wind_speed_mps >= 12 OR visibility_m < 1500, false)"
)
