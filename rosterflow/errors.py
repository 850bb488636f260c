"""Exceptions raised by Rosterflow jobs."""


class FeedError(RuntimeError):
    """Base class for errors raised by this library."""


class CheckpointMismatchError(FeedError):
    """Raised when a checkpoint does not match the output."""


class CountMismatchError(FeedError):
    """Raised when row counts do not reconcile between two steps of a job."""


class DataLossError(FeedError):
    """Raised when messages expire from the topic before they are consumed."""


class IncompleteErasureError(FeedError):
    """Raised when a rewritten table still contains a user who requested erasure."""


class ConvergenceError(FeedError):
    """Raised when a fit does not converge within the iteration limit."""
