"""Exceptions that callers and schedulers are expected to handle."""


class CheckFailed(RuntimeError):
    """Stored or published data failed a job's validation check."""


class UnknownRole(ValueError):
    """The role is not in the role mapping."""


class UnreachableGrain(ValueError):
    """A measure was grouped or filtered by a column with no join path from its fact table."""


class RefusedStatement(ValueError):
    """The submitted SQL is not a read-only query restricted to the gold star schema."""
