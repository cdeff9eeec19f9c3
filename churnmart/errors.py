"""Base exception for errors caused by invalid job input."""


class RejectedInputError(ValueError):
    """A job rejected its input. None of it was published, and the error is not retryable."""
