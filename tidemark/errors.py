"""Exceptions that fail a job."""


class TidemarkError(RuntimeError):
    """Base class for exceptions explicitly raised by this package."""


class InputError(TidemarkError):
    """A required table, column, catalog or setting is missing."""


class IncompleteTableError(InputError):
    """A write to the table has started but not finished, so it must not be read."""


class DownloadError(TidemarkError):
    """Provider requests failed. The current run ends, and the next run retries them."""


class StepFailedError(TidemarkError):
    """A step of a multi-step run failed. The original exception is chained as the cause."""

    def __init__(self, run_id: str, step: str, cause: Exception):
        reason = str(cause).strip().partition("\n")[0]
        super().__init__(
            f"run {run_id} failed in step '{step}' and will resume there: {reason}"
        )
        self.run_id = run_id
        self.step = step
