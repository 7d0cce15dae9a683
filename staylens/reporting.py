"""Report job metrics to the user, separately from the job's output."""

import logging
import sys

_log = logging.getLogger("staylens")


def report(message: str) -> None:
    """Log the message at INFO level, or write it to stderr if INFO logging is disabled."""
    if _log.isEnabledFor(logging.INFO):
        _log.info(message)
    else:
        print(message, file=sys.stderr)
