"""Log run metrics, such as row counts per stage or test error, as single-line JSON."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

logger = logging.getLogger("playlist_engine")


def log_metrics(subject: str, metrics: Mapping[str, object]) -> None:
    """Log metrics at INFO. Handlers can read the raw values from `record.figures`."""
    logger.info(
        "%s: %s",
        subject,
        json.dumps(metrics),
        extra={"subject": subject, "figures": dict(metrics)},
    )
