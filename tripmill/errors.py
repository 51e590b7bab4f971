"""Exceptions raised when a job rejects its input or fails."""

from __future__ import annotations


class JobError(Exception):
    """Base class for job failures. The message explains what to fix."""


class MissingFileError(JobError):
    """A required monthly file is missing from the landing area."""


class MalformedFileError(JobError):
    """A file contains a line that does not match its declared schema."""


class ContractError(JobError):
    """A dataset does not have the declared column names and types."""


class ChecksFailedError(JobError):
    """At least one data quality check found a violation."""


class IncompleteLoadError(JobError):
    """A database table's row count does not match the number of rows written to it."""


class ConfigurationError(JobError):
    """A required session or table setting is missing."""
