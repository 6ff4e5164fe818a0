"""Business constants shared by the batch jobs, the streams and the warehouse loads.

Rule labels, category names and channel markers are output values or matching
keys, so they are kept exactly as the bank's feeds and reports spell them.
Thresholds and city lists are defaults; every operator takes them as parameters.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Channel markers looked for in a landed file's path, in priority order; the
# first one contained in the lower-cased path names the channel (upper-cased).
CHANNEL_MARKERS = ("atm", "upi", "imps", "neft")
UNKNOWN_CHANNEL = "UNKNOWN"
STORED_CHANNELS = ("ATM", "UPI")

# Candidate id and amount columns of a feed line, in the order they are tried.
ID_COLUMNS = ("TransactionID", "TxnID", "EventID")
AMOUNT_COLUMNS = ("TransactionAmount", "Amount", "TxnAmount")

# Batch fraud rule labels, in the order they are listed on a line.
HIGH_VALUE_LABEL = "High-value transaction"
LARGE_ATM_LABEL = "Large ATM withdrawal"
UNUSUAL_UPI_LABEL = "Unusual UPI Transfer"

# Real-time fraud rule labels, in the order they are listed on an alert.
ODD_HOUR_LABEL = "Odd login/txn time"
VERY_HIGH_LABEL = "Very high amount"
UNUSUAL_LOCATION_LABEL = "Unusual location"

# Cities where real-time card and UPI use is expected; compared exactly.
HOME_CITIES = ("HYDERABAD", "VIJAYAWADA")

# Business transaction types counted as spend and as savings in Customer 360.
SPEND_TYPES = ("WITHDRAWAL", "UPI", "CARD_SPEND")
SAVINGS_TYPES = ("DEPOSIT", "SALARY", "REFUND")

# Activity types counted as logins and failed logins.
LOGIN_TYPE = "LOGIN"
FAILED_LOGIN_TYPE = "FAILED_LOGIN"

# Real-time alert source tag and high-value envelope constants.
REALTIME_SOURCE = "RealTimeEngine"
HIGH_VALUE_EVENT_TYPE = "HighValueTransaction"
ENVELOPE_DATA_VERSION = "1.0"


@dataclass(frozen=True)
class BatchRules:
    """Thresholds of the batch rules; comparisons are strict (amount > threshold)."""

    high_value: float = 50000.0
    large_atm: float = 20000.0
    unusual_upi: float = 50000.0


@dataclass(frozen=True)
class RealtimeRules:
    """Parameters of the real-time rules; the amount test is inclusive (>=)."""

    very_high_amount: float = 100000.0
    day_start_hour: int = 6
    day_end_hour: int = 22
    home_cities: tuple[str, ...] = field(default=HOME_CITIES)


# Envelopes are published for transactions of at least this amount.
HIGH_VALUE_EVENT_THRESHOLD = 50000.0

# Severity bands of the gold fraud summary, by alerts per transaction and day.
SEVERITY_HIGH_COUNT = 5
SEVERITY_MEDIUM_COUNT = 3

# The batch's logical run time and reporting date. Jobs take them as arguments
# so a rerun of a past day reproduces its tables; these are the defaults of the
# half-year run that closes on 2025-06-30 and runs the next morning.
DEFAULT_RUN_TIME = "2025-07-02 01:00:00"
DEFAULT_AS_OF = "2025-06-30"
