"""Job result and failure types."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


class JobFailed(RuntimeError):
    """Raised when a job ran to completion but reported problems that need manual attention."""


@dataclass(frozen=True)
class JobResult:
    """A job's output `rows` and `problems` (failed pulls, rejected files, failed quality gates).

    Jobs do not fail fast: they finish the remaining work and leave error handling to the caller.
    """

    job: str
    rows: DataFrame
    problems: DataFrame

    def or_raise(self) -> DataFrame:
        if summary := self.summary():
            raise JobFailed(summary)
        return self.rows

    def or_warn(self) -> DataFrame:
        if summary := self.summary():
            log.warning(summary)
        return self.rows

    def summary(self) -> str | None:
        """Return a one-line summary of the problems, or None if there are none."""
        count, example = self.problems.selectExpr(
            "count(*)", "min(to_json(struct(*)))"
        ).first()
        return (
            f"{self.job} finished with {count} problem(s), such as {example}"
            if count
            else None
        )
