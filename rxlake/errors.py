"""Custom exceptions raised by jobs."""


class MissingInputError(FileNotFoundError):
    """Raised when an input table is missing or empty, or no input file matches."""


class MissingColumnsError(ValueError):
    """Raised when a table or file is missing required columns. The message lists them."""


class ChangedInputError(RuntimeError):
    """Raised when a file's header changes during a job. Rerunning the job reads the updated file."""


class ReconciliationError(RuntimeError):
    """Raised when cost totals in the stored tables do not match those of the source feed."""
