"""Business rules and their defaults: cost rates, log levels and alert thresholds."""

from dataclasses import dataclass

# The lowest HTTP status of each error class.
CLIENT_ERROR_STATUS = 400
SERVER_ERROR_STATUS = 500

# Log level by HTTP status. All other statuses, including 502, are logged as INFO.
STATUS_LEVELS = {400: "WARN", 404: "WARN", 500: "ERROR", 503: "CRITICAL"}
DEFAULT_LEVEL = "INFO"

# Request health and anomaly severity labels.
HEALTHY = "HEALTHY"
NORMAL = "NORMAL"
WARNING = "WARNING"
CRITICAL = "CRITICAL"


@dataclass(frozen=True)
class CostRates:
    """Cost in USD per percent of CPU, per percent of memory and per millisecond of latency."""

    cpu: float = 0.000005
    memory: float = 0.000002
    latency: float = 0.000001


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for detecting tail latency and cost anomalies.

    ``anomaly_z`` is an exclusive threshold on the unrounded z-score and drives health labels.
    ``warning_z`` and ``critical_z`` apply to the displayed score, rounded to two decimals, and
    define the broader anomaly list. A score of 2.996 is therefore CRITICAL but not flagged.
    """

    frame_rows: int = 50
    tail_quantile: float = 0.95
    anomaly_z: float = 3.0
    warning_z: float = 2.0
    critical_z: float = 3.0

    def __post_init__(self) -> None:
        if self.frame_rows < 2:
            raise ValueError("a frame needs at least two rows to have a deviation")
        if not 0.0 <= self.tail_quantile <= 1.0:
            raise ValueError("tail_quantile must lie between 0 and 1")


@dataclass(frozen=True)
class FailureRule:
    """Server error count and rate thresholds. A period fails when it reaches both."""

    min_errors: int = 3
    min_share: float = 0.25
