"""Exception types for failures that an operator can fix."""


class CasecastError(Exception):
    """Base class for all casecast exceptions."""


class SchemaError(CasecastError):
    """A table or file is missing a column, or a column has the wrong type."""


class DataQualityError(CasecastError):
    """The data violates a quality rule that the job is configured to enforce."""


class ModelError(CasecastError):
    """A model cannot be fitted, or is incompatible with its encoder."""


class StorageError(CasecastError):
    """A directory required by the job cannot be used."""


class VersionNotFoundError(StorageError):
    """A table or model has no complete version yet."""
